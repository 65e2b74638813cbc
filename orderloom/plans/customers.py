"""Customer analytics over staged rows.

The guest checkout account is a hot key with a large share of all orders. To avoid skew, windows
partitioned by customer run either on daily or weekly aggregates, or in slices.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_diff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from orderloom.functions.numbers import count_or_zero, percent, ratio
from orderloom.functions.times import Period, seconds_between, week_start
from orderloom.operators.joins import join_lookup
from orderloom.operators.ordered import (
    group_sum,
    ordered_groups,
    lag_value,
    row_number,
    running_sum,
)
from orderloom.plans.staging import is_successful
from orderloom.schema import MONEY_TOTAL
from orderloom.sources.scratch import materialize

RFM_LEVELS = 5


def enrich_with_lookups(
    staged_df: DataFrame, profiles: DataFrame, catalog: DataFrame, cities: DataFrame
) -> DataFrame:
    """Enrich each staged row with customer, product and city attributes, which are null if unmatched."""
    base_cols = [
        "order_id",
        "user_id",
        "product_id",
        "status",
        "amount",
        "event_ts",
        "city",
    ]
    products_df = catalog.select(
        "product_id", col("product_name").alias("catalog_name"), "list_price"
    )
    return (
        staged_df.select(*base_cols)
        .transform(
            join_lookup,
            profiles.select("user_id", "membership", "signed_up_at"),
            "user_id",
        )
        .transform(join_lookup, products_df, "product_id")
        .transform(join_lookup, cities, "city")
        .select(
            *base_cols,
            "membership",
            date_diff(to_date("event_ts"), to_date("signed_up_at")).alias(
                "account_age_days"
            ),
            "catalog_name",
            "list_price",
            "sales_region",
            "city_tier",
        )
    )


def same_day_repeats(staged_df: DataFrame) -> DataFrame:
    """Number each customer's orders within a day and add the time since the previous order that day."""
    orders_df = materialize(
        staged_df.where(col("user_id").isNotNull())
        .groupBy("user_id", "order_id")
        .agg(F.min("event_ts").alias("ordered_at"))
        .withColumn("order_date", to_date("ordered_at"))
    )
    daily_groups = ordered_groups(
        orders_df, ["user_id", "order_date"], ["ordered_at", "order_id"]
    )
    return daily_groups.measure(
        day_sequence=row_number(), before=lag_value("ordered_at")
    ).rows.select(
        *orders_df.columns,
        "day_sequence",
        (col("day_sequence") > 1).alias("is_same_day_repeat"),
        seconds_between("before", "ordered_at").alias("seconds_since_previous"),
    )


def purchases(staged_df: DataFrame) -> DataFrame:
    """Return one row per customer and never-cancelled order, with its earliest date and highest amount."""
    customer_orders_df = (
        staged_df.where(is_successful() & col("user_id").isNotNull())
        .groupBy("user_id", "order_id")
        .agg(F.min("order_date").alias("purchase_date"), F.max("amount").alias("worth"))
    )
    # A cancellation excludes the order even if its user_id is different or null.
    cancelled_df = (
        staged_df.where(col("status") == "cancelled").select("order_id").distinct()
    )
    return customer_orders_df.join(cancelled_df, "order_id", "left_anti")


def lifetime_value(staged_df: DataFrame) -> DataFrame:
    """Compute purchase count, lifetime value and repeat-purchase metrics for each customer."""
    prev_purchase_date = lag("purchase_date").over(
        Window.partitionBy("user_id").orderBy("purchase_date")
    )
    daily_df = (
        purchases(staged_df)
        .groupBy("user_id", "purchase_date")
        .agg(count("*").alias("purchases"), F.sum("worth").alias("worth"))
        .withColumn("gap", date_diff("purchase_date", prev_purchase_date))
    )
    return daily_df.groupBy("user_id").agg(
        F.sum("purchases").alias("purchase_count"),
        F.sum("worth").cast(MONEY_TOTAL).alias("lifetime_value"),
        ratio(F.sum("worth"), F.sum("purchases")).alias("avg_purchase_value"),
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
        count("*").alias("purchase_days"),
        F.max("gap").alias("longest_gap_days"),
        (F.sum("purchases") > 1).alias("is_repeat_customer"),
    )


def cohort_retention(staged_df: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for customer cohorts defined by week of first purchase."""
    weekly_df = (
        purchases(staged_df)
        .groupBy("user_id", week_start("purchase_date").alias("week"))
        .agg(F.sum("worth").alias("worth"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_offset = (date_diff("week", "cohort_week") / 7).cast("int")
    return (
        weekly_df.groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(
            count("*").alias("active_customers"),
            F.sum("worth").cast(MONEY_TOTAL).alias("revenue"),
        )
        # The whole cohort is active in its first week, so the maximum is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .select(
            "cohort_week",
            "week_offset",
            "cohort_size",
            "active_customers",
            "revenue",
            percent("active_customers", "cohort_size").alias("retention_pct"),
        )
    )


def rolling_active_customers(
    staged_df: DataFrame, period: Period, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact daily counts of active customers over rolling windows of the given sizes in days.

    Stickiness is the shortest window's count divided by the longest's. On any date, a customer is counted
    only by their most recent active day. This makes the counts additive, so customers can be aggregated
    before the counts are exploded over the dates they contribute to.
    """
    max_window_size = max(window_sizes)
    next_active_date = lead("order_date").over(
        Window.partitionBy("user_id").orderBy("order_date")
    )
    intervals_df = (
        staged_df.where(
            is_successful()
            & period.reaching_back(max_window_size - 1).covers("event_ts")
        )
        .where(col("user_id").isNotNull())
        .select("user_id", "order_date")
        .distinct()
        .withColumn(
            "days",
            least(date_diff(next_active_date, "order_date"), lit(max_window_size)),
        )
        .groupBy("order_date", "days")
        .agg(count("*").alias("customers"))
    )
    exploded_df = intervals_df.withColumn(
        "age", explode(sequence(lit(0), col("days") - 1))
    ).select(
        date_add("order_date", col("age")).alias("activity_date"), "age", "customers"
    )

    def count_active(days: int) -> Column:
        return count_or_zero(F.sum(when(col("age") < days, col("customers")))).alias(
            f"active_{days}d"
        )

    return (
        period.calendar(staged_df.sparkSession, "activity_date")
        .join(exploded_df, "activity_date", "left")
        .groupBy("activity_date")
        .agg(*map(count_active, window_sizes))
        .withColumn(
            "stickiness",
            ratio(f"active_{min(window_sizes)}d", f"active_{max_window_size}d"),
        )
    )


def rfm_scores(staged_df: DataFrame, as_of: date) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value, by the share ranked strictly lower.

    This avoids sorting all customers. The threshold for each score is derived from a histogram of
    the metric, and these few thresholds are then applied without shuffling the customer rows.
    """
    customers_df = materialize(
        purchases(staged_df)
        .where(col("purchase_date") <= as_of)
        .groupBy("user_id")
        .agg(
            date_diff(lit(as_of), F.max("purchase_date")).alias("recency_days"),
            count("*").alias("frequency"),
            F.sum("worth").alias("monetary"),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    histogram_df = (
        customers_df.unpivot(
            [],
            [metric.alias(name) for name, metric in metrics.items()],
            "score",
            "merit",
        )
        .groupBy("score", "merit")
        .agg(count("*").alias("equal"))
    )
    cumulative_counts = ordered_groups(histogram_df, ["score"], ["merit"]).measure(
        no_better=running_sum("equal"), everyone=group_sum("equal")
    )
    levels = range(1, RFM_LEVELS)

    def compute_threshold(name: str, level: int) -> Column:
        meets_quantile = (col("no_better") - col("equal")) * RFM_LEVELS >= col(
            "everyone"
        ) * level
        return F.min(when((col("score") == name) & meets_quantile, col("merit"))).alias(
            f"{name}_{level}"
        )

    def compute_score(name: str) -> Column:
        increments = (
            when(metrics[name] >= col(f"marks.{name}_{level}"), 1).otherwise(0)
            for level in levels
        )
        return sum(increments, lit(1)).alias(name)

    thresholds = cumulative_counts.rows.agg(
        struct(
            *(compute_threshold(name, level) for name in metrics for level in levels)
        )
    ).scalar()
    return customers_df.withColumn("marks", thresholds).select(
        *customers_df.columns, *map(compute_score, metrics)
    )
