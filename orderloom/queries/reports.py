"""Reports by ingest date over every raw row that has an order id."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import refresh
from orderloom.plans import reports
from orderloom.queries import season
from orderloom.queries.inputs import raw_orders


def stage_by_ingest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage rows with minimal validation: require an order id, uppercase the status and derive the ingest date."""
    return reports.stage_by_ingest_date(raw_orders(spark, data_dir))


def segment_orders(
    spark: SparkSession, data_dir: str, bounds: Sequence[int] = reports.SEGMENT_BOUNDS
) -> DataFrame:
    """Label each order row as high, medium or low value."""
    segmented = reports.segment_orders(stage_by_ingest_date(spark, data_dir), bounds)
    return segmented.select("order_id", "status_clean", "amount_usd", "order_segment")


def daily_order_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank order rows by descending amount within each ingest date."""
    return reports.daily_order_rank(stage_by_ingest_date(spark, data_dir))


def city_daily_revenue(
    spark: SparkSession, data_dir: str, clock: datetime = season.JOB_CLOCK
) -> DataFrame:
    """Aggregate amounts (count, sum, mean, max) per ingest date and city, with the refresh timestamp."""
    return reports.city_daily_revenue(stage_by_ingest_date(spark, data_dir), clock)


def status_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of order rows per status within each city."""
    return reports.status_share_by_city(stage_by_ingest_date(spark, data_dir))


def top_n_products(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` product ids by revenue, including cancelled rows."""
    return reports.top_n_products(stage_by_ingest_date(spark, data_dir), n)


def report_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 11 data tests for these reports and return each test's failure count and pass/fail status."""
    test_results = refresh.run_report_tests(raw_orders(spark, data_dir))
    return test_results.report.withColumnRenamed("column_name", "column_names")
