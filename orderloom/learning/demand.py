"""Daily demand forecasts per category, based on the shop-wide trend and weekly seasonality."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_diff,
    greatest,
    lag,
    lit,
    median,
    posexplode,
    struct,
    when,
)

from orderloom.functions.numbers import count_or_zero
from orderloom.functions.times import Period
from orderloom.plans.staging import is_successful
from orderloom.sources.scratch import materialize

# Half-life, in days, of the exponential decay used to weight orders in a category's share.
SHARE_HALF_LIFE = 28

# Smoothing prior: the order count at which a category's own weekday seasonality gets 50% weight.
WEEKDAY_PRIOR_WEIGHT = 500


def demand_forecast(
    staged: DataFrame, train_period: Period, days_ahead: int = 14
) -> DataFrame:
    """Forecast each category's daily distinct order count for the days after the training period.

    A forecast is the shop's expected orders on that day times the category's share on that weekday.
    The result also includes the actual orders and a baseline, the category's mean over the training period.
    """
    forecast_period = Period(
        train_period.last + timedelta(days=1),
        train_period.last + timedelta(days=days_ahead),
    )
    demand = materialize(
        staged.where(
            is_successful()
            & Period(train_period.first, forecast_period.last).covers("event_ts")
        )
        .where(col("category").isNotNull())
        .groupBy("category", "order_date")
        .agg(count_distinct("order_id").alias("orders"))
    )
    history = demand.where(col("order_date") <= train_period.last)
    shop_orders = greatest(
        col("level") + col("slope") * _days_after(train_period), lit(0.0)
    )
    return (
        _compute_category_shares(history, train_period)
        .join(_fit_shop_trend(history, train_period), "weekday", "left")
        .join(
            forecast_period.calendar(staged.sparkSession, "order_date").withColumn(
                "weekday", _weekday()
            ),
            "weekday",
        )
        .join(demand, ["category", "order_date"], "left")
        .select(
            "category",
            col("order_date").alias("forecast_date"),
            count_or_zero("orders").alias("actual_orders"),
            "baseline_orders",
            when(col("level").isNull(), col("baseline_orders"))
            .otherwise(shop_orders * col("share"))
            .alias("forecast_orders"),
        )
    )


def _fit_shop_trend(history: DataFrame, train_period: Period) -> DataFrame:
    """Estimate the shop-wide ``slope`` and each weekday's ``level`` at the end of the training period.

    Both are medians, for robustness to sale days and outages. The slope is based on four-week differences.
    """
    daily_orders = (
        train_period.calendar(history.sparkSession, "order_date")
        .join(history, "order_date", "left")
        .groupBy("order_date")
        .agg(count_or_zero(F.sum("orders")).alias("orders"))
        .withColumn("weekday", _weekday())
    )
    four_week_lag = lag("orders", 4).over(
        Window.partitionBy("weekday").orderBy("order_date")
    )
    daily_orders = materialize(
        daily_orders.withColumn("change", (col("orders") - four_week_lag) / 28)
    )
    slope = coalesce(daily_orders.agg(median("change")).scalar(), lit(0.0))
    level = median(col("orders") - col("slope") * _days_after(train_period))
    return (
        daily_orders.withColumn("slope", slope)
        .groupBy("weekday", "slope")
        .agg(level.alias("level"))
    )


def _compute_category_shares(history: DataFrame, train_period: Period) -> DataFrame:
    """Compute each category's recency-weighted ``share`` of orders per weekday, and its ``baseline_orders``."""
    weighted_orders = col("orders") * F.pow(
        2, _days_after(train_period) / SHARE_HALF_LIFE
    )
    weekday_totals = (
        F.sum(when(_weekday() == weekday, weighted_orders).otherwise(0))
        for weekday in range(7)
    )
    aggs = [
        F.sum(weighted_orders).alias("recent"),
        array(*weekday_totals).alias("by_weekday"),
    ]
    shop = history.agg(struct(*aggs)).scalar()
    categories = history.groupBy("category").agg(
        *aggs, (F.sum("orders") / len(train_period)).alias("baseline_orders")
    )

    overall_share = col("recent") / col("shop.recent")
    expected = overall_share * col("shop.by_weekday")[col("weekday")]
    weekday_factor = (col("observed") + WEEKDAY_PRIOR_WEIGHT) / (
        expected + WEEKDAY_PRIOR_WEIGHT
    )
    return categories.select(
        "*", shop.alias("shop"), posexplode("by_weekday").alias("weekday", "observed")
    ).select(
        "category",
        "weekday",
        "baseline_orders",
        (overall_share * weekday_factor).alias("share"),
    )


def _days_after(period: Period) -> Column:
    return date_diff("order_date", lit(period.last))


def _weekday() -> Column:
    return F.weekday("order_date")
