"""Approximate queries based on bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import estimates
from orderloom.queries.inputs import raw_orders, staged_orders
from orderloom.sources.warehouse import Namespace


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per category by day, week, month and all time from persisted daily sketches."""
    namespace = Namespace.scratch(spark, "analytics")
    namespace.create()
    namespace.replace(
        "daily_customer_sketches",
        estimates.daily_customer_sketches(staged_orders(spark, data_dir)),
    )
    return estimates.unique_customers(namespace.read("daily_customer_sketches"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount quantiles per category, to validate the value buckets against the data."""
    return estimates.amount_quantiles(staged_orders(spark, data_dir))


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share_pct: float = 1
) -> DataFrame:
    """Find the customers, products and cities that account for a large share of the raw rows."""
    return estimates.heavy_hitters(raw_orders(spark, data_dir), share_pct=share_pct)


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of categories."""
    return estimates.category_overlap(staged_orders(spark, data_dir))
