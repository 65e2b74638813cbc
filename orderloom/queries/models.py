"""Queries for the staged and enriched views, the marts and their data tests."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom.functions.times import timestamp_literal
from orderloom.jobs import refresh
from orderloom.jobs.incremental import IncrementalRevenue
from orderloom.plans import quality
from orderloom.plans.marts import sort_by_date_and_measure
from orderloom.plans.staging import ENRICHED_VIEW, STAGED_VIEW, register_views
from orderloom.queries import season
from orderloom.queries.inputs import raw_orders, staged_orders, build_temp_marts
from orderloom.schema import STATUSES
from orderloom.sources.database import Database
from orderloom.sources.dataset import read_table
from orderloom.sources.scratch import new_scratch_path


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``stg_orders`` view: valid raw rows with normalized strings, order date and hour."""
    register_views(raw_orders(spark, data_dir))
    return spark.table(STAGED_VIEW)


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``int_orders_enriched`` view: staged rows with value bucket, payment type, success and weekday."""
    register_views(raw_orders(spark, data_dir))
    return spark.table(ENRICHED_VIEW)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three core marts and return each table's control totals: rows, orders and revenue."""
    return refresh.control_totals(build_temp_marts(raw_orders(spark, data_dir)))


def mart_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue mart: orders, customers, revenue and units per day, city and category, newest first."""
    return sort_by_date_and_measure(
        _build_and_read_mart(spark, data_dir, "mart_daily_revenue"), "gross_revenue"
    )


def mart_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel mart: status counts, rates and net revenue per day, city, payment type and value bucket."""
    return sort_by_date_and_measure(
        _build_and_read_mart(spark, data_dir, "mart_order_funnel"), "total_orders"
    )


def mart_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart: volume, revenue, cancellations and ranks, highest revenue first."""
    return _build_and_read_mart(spark, data_dir, "mart_top_products").orderBy(
        "revenue_rank"
    )


def mart_payment_method_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment mart: weekly usage, adoption, revenue and cancellations per payment method."""
    return _build_and_read_mart(spark, data_dir, "mart_payment_method_analysis")


def mart_city_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city mart: weekly revenue, revenue growth and cumulative revenue."""
    return _build_and_read_mart(spark, data_dir, "mart_city_growth")


def mart_customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer mart: purchases, lifetime value and repeat purchase metrics, counting each order once."""
    return _build_and_read_mart(spark, data_dir, "mart_customer_lifetime_value")


def mart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order mart: one row per order with its customer, product, city, milestones and latest state."""
    return _build_and_read_mart(spark, data_dir, "mart_orders")


def incremental_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    load_ends: Sequence[datetime] = season.REVENUE_LOAD_ENDS,
) -> DataFrame:
    """Build the revenue mart incrementally, recording the last load that updated each row."""
    raw = raw_orders(spark, data_dir)
    mart = IncrementalRevenue(spark, new_scratch_path(spark, "revenue"))
    for load_end in (*load_ends, None):
        mart.apply(raw, load_end)
    return mart.table.read()


def publish_marts_to_database(
    spark: SparkSession,
    data_dir: str,
    first_until: datetime = season.FIRST_PUBLICATION_END,
) -> DataFrame:
    """Publish the core marts to the configured database up to a cutoff, then in full, and read them back."""
    raw = raw_orders(spark, data_dir)
    configured_db = Database.from_settings(spark)
    database = replace(configured_db, schema=configured_db.schema or "analytics")
    for raw_snapshot in (
        raw.where(col("ingested_at") < timestamp_literal(first_until)),
        raw,
    ):
        refresh.publish_marts(build_temp_marts(raw_snapshot), database)
    return refresh.published_marts(database)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, then run the 16 data tests on them and on the staged view."""
    raw = raw_orders(spark, data_dir)
    return refresh.run_data_tests(raw, build_temp_marts(raw)).report


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("order_id", "user_id", "amount", "status", "city"),
) -> DataFrame:
    """Return the staged rows that fail not-null tests, with identifying columns for debugging."""
    failures = quality.check_not_null(staged_orders(spark, data_dir), columns)
    return failures.select(
        "column_name",
        "order_id",
        "user_id",
        "status",
        "amount",
        "event_ts",
        "ingested_at",
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ``order_id`` and ``(order_id, status)`` keys in the staged rows."""
    staged = staged_orders(spark, data_dir)
    keys = {"order_status": ["order_id", "status"], "order": ["order_id"]}
    duplicates = (
        quality.check_unique(staged, columns).select(lit(name).alias("key_name"), "*")
        for name, columns in keys.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), duplicates
    )


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    column: str = "status",
    values: Sequence[str] = STATUSES,
) -> DataFrame:
    """Count the occurrences of each raw column value that is not in the accepted list."""
    return quality.check_accepted_values(raw_orders(spark, data_dir), column, values)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per customer, product or city foreign key that is missing from its lookup table."""
    staged = staged_orders(spark, data_dir)
    lookup_tables = {
        "user_id": "user_profiles",
        "product_id": "product_catalog",
        "city": "city_lookup",
    }
    orphan_keys = (
        quality.check_relationship(
            staged, column, read_table(spark, data_dir, table)
        ).select(lit(column), "*")
        for column, table in lookup_tables.items()
    )
    return reduce(DataFrame.union, orphan_keys).toDF(
        "column_name", "missing_value", "row_count"
    )


def _build_and_read_mart(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    return build_temp_marts(raw_orders(spark, data_dir), [mart]).read(mart)
