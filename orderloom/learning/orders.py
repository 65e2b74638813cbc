"""Cancellation risk and delivery time predictions for newly placed orders.

Both models train only on events before the cutoff and score orders placed at or after it, using
features from each order's first placed event and the city lookup.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit, log

from orderloom.functions.times import timestamp_literal
from orderloom.learning.linear import (
    Features,
    fit_ridge_regression,
    fit_logistic_regression,
)
from orderloom.operators.joins import join_lookup
from orderloom.plans.lifecycle import delivery_hours, placed_orders
from orderloom.sources.scratch import materialize

# Orders placed within these intervals before the cutoff are excluded from training: many outcomes
# are still unknown (right-censored), and the known ones are biased towards fast orders.
TIME_TO_CANCEL = timedelta(days=2)
TIME_TO_DELIVER = timedelta(days=7)

# Fallback estimate when the training set has no deliveries.
DEFAULT_DELIVERY_HOURS = 48.0

_CANCELLATION_FEATURES = Features(
    ["payment_method", "category", "city_tier"], ["log_amount"]
)
_DELIVERY_FEATURES = Features(
    ["city", "city_tier", "sales_region", "category", "payment_method"]
)


def cancellation_risk(
    staged: DataFrame, cities: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each new order's ``cancel_probability`` and actual ``was_cancelled`` outcome."""
    orders = _build_order_features(staged, cities)
    train_df = orders.where(
        col("placed_at") < timestamp_literal(cutoff - TIME_TO_CANCEL)
    ).withColumn(
        "label", (col("cancelled_at") < timestamp_literal(cutoff)).eqNullSafe(True)
    )
    model = fit_logistic_regression(train_df, _CANCELLATION_FEATURES, penalty=3)
    return model(orders.where(col("placed_at") >= timestamp_literal(cutoff))).select(
        "order_id",
        "placed_at",
        col("cancelled_at").isNotNull().alias("was_cancelled"),
        col("estimate").alias("cancel_probability"),
    )


def delivery_estimates(
    staged: DataFrame, cities: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each new order's ``predicted_hours`` to delivery, and its ``actual_hours`` where known.

    The model is fitted on log hours, so effects are multiplicative and predictions estimate the median.
    """
    orders = _build_order_features(staged, cities).withColumn(
        "actual_hours", delivery_hours()
    )
    train_df = orders.where(
        (col("placed_at") < timestamp_literal(cutoff - TIME_TO_DELIVER))
        & (col("delivered_at") < timestamp_literal(cutoff))
        & (col("actual_hours") > 0)
    ).withColumn("label", log("actual_hours"))
    model = fit_ridge_regression(train_df, _DELIVERY_FEATURES, penalty=1)
    return model(orders.where(col("placed_at") >= timestamp_literal(cutoff))).select(
        "order_id",
        "placed_at",
        "actual_hours",
        coalesce(exp("estimate"), lit(DEFAULT_DELIVERY_HOURS)).alias("predicted_hours"),
    )


def _build_order_features(staged: DataFrame, cities: DataFrame) -> DataFrame:
    orders = placed_orders(staged, ["category", "payment_method", "amount"])
    return materialize(
        join_lookup(orders, cities, "city").withColumn("log_amount", log("amount"))
    )
