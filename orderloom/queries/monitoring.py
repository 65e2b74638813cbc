"""Queries for the monitoring snapshot and its individual panels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.refresh import take_snapshot
from orderloom.plans import monitor
from orderloom.queries import season
from orderloom.queries.inputs import raw_orders, staged_orders, build_temp_marts


def monitor_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = season.AS_OF
) -> DataFrame:
    """Build the marts, then report raw counts, freshness, statuses, top cities, mart sizes and revenue."""
    raw = raw_orders(spark, data_dir)
    return take_snapshot(raw, build_temp_marts(raw), as_of)


def recent_ingest_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = season.AS_OF
) -> DataFrame:
    """Report data freshness: raw row counts (total, last minute, last five minutes) and the latest ingest time."""
    return monitor.ingest_summary(raw_orders(spark, data_dir), as_of)


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and share of each raw status value, most frequent first."""
    return monitor.status_breakdown(raw_orders(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent raw city values with their share of rows."""
    return monitor.top_cities(raw_orders(spark, data_dir), k)


def ingest_throughput(
    spark: SparkSession, data_dir: str, as_of: datetime = season.AS_OF
) -> DataFrame:
    """Report recent event counts, events per second and mean ingestion latency."""
    return monitor.ingest_throughput(raw_orders(spark, data_dir), as_of)


def revenue_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = season.AS_OF
) -> DataFrame:
    """Report current-day revenue, all-time revenue and average order value."""
    return monitor.revenue_kpis(staged_orders(spark, data_dir), as_of)
