"""Revenue and demand trend queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.times import Period
from orderloom.plans import reconciliation, trends
from orderloom.queries import season
from orderloom.queries.inputs import staged_orders


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of orders and revenue by weekday and hour."""
    return trends.weekday_hour_demand(staged_orders(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals by month, city and category with exact distinct counts of orders and customers."""
    return trends.revenue_cube(staged_orders(spark, data_dir))


def daily_revenue_anomalies(
    spark: SparkSession,
    data_dir: str,
    first: date = season.FIRST_COMPARABLE_DAY,
    last: date = season.LAST_FULL_DAY,
) -> DataFrame:
    """Detect days when a category's revenue deviates sharply from its baseline for that weekday."""
    return trends.revenue_anomalies(staged_orders(spark, data_dir), Period(first, last))


def daily_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily gross to order-level revenue by deducting duplicates, later statuses and cancelled orders."""
    return reconciliation.revenue_bridge(staged_orders(spark, data_dir))


def daily_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how late-arriving rows restate daily revenue, to determine when a day can be finalized."""
    return reconciliation.revenue_restatements(staged_orders(spark, data_dir))
