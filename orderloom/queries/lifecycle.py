"""Order lifecycle and status transition queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.times import Period
from orderloom.plans import lifecycle
from orderloom.queries import season
from orderloom.queries.inputs import staged_orders


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history with validity periods (SCD Type 2)."""
    return lifecycle.status_history(staged_orders(spark, data_dir))


def ordered_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sequential order funnel (placed, confirmed, shipped, delivered) per placement date."""
    return lifecycle.ordered_funnel(staged_orders(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status transition counts and durations, flagging unexpected transitions."""
    return lifecycle.status_transitions(staged_orders(spark, data_dir))


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the hours from placement to delivery, per city."""
    return lifecycle.delivery_percentiles(staged_orders(spark, data_dir))


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first: date = season.FIRST_DAY,
    last: date = season.LAST_FULL_DAY,
) -> DataFrame:
    """Report the end-of-day backlog per status: open order count, value and stalled order count."""
    return lifecycle.open_backlog(staged_orders(spark, data_dir), Period(first, last))


def order_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an open order ends up delivered, cancelled or stalled, per payment method."""
    return lifecycle.outcome_probabilities(staged_orders(spark, data_dir))
