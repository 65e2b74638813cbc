"""Data quality audits of the raw table and the topic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import drift, lineage, raw_audits, topic_audits
from orderloom.queries.inputs import order_topic, raw_orders, staged_orders
from orderloom.sources.dataset import read_table


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw table's completeness, uniqueness and validity in one row."""
    return raw_audits.quality_profile(raw_orders(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column: nulls, blanks, padding, distinct values, lengths and most frequent value."""
    return raw_audits.column_profile(raw_orders(spark, data_dir))


def null_rate_alerts(
    spark: SparkSession, data_dir: str, threshold_pct: float = 5
) -> DataFrame:
    """Return each ingest date and event field whose null rate exceeds the threshold."""
    return raw_audits.null_rate_alerts(raw_orders(spark, data_dir), threshold_pct)


def ingest_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily histogram of event-to-ingestion latency."""
    return raw_audits.latency_histogram(raw_orders(spark, data_dir))


def ingest_outages(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Detect ingestion outages and count the events delayed by each."""
    return raw_audits.ingest_outages(
        raw_orders(spark, data_dir), timedelta(minutes=minutes)
    )


def amount_and_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with inconsistent amounts or prices that deviate from the product catalog."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return raw_audits.amount_and_price_audit(staged_orders(spark, data_dir), catalog)


def value_distribution_drift(
    spark: SparkSession, data_dir: str, baseline_days: int = drift.BASELINE_DAYS
) -> DataFrame:
    """Measure distribution drift per field and ingest date against a trailing baseline (four weeks by default)."""
    return drift.value_drift(staged_orders(spark, data_dir), baseline_days)


def message_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each message to its downstream mart rows, or to the layer that dropped it."""
    return lineage.message_lineage(order_topic(spark, data_dir).read())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed payload fields and JSON types with the declared schema."""
    return topic_audits.schema_drift(order_topic(spark, data_dir).read())


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and out-of-order messages per topic partition, to validate a replay."""
    return topic_audits.offset_audit(order_topic(spark, data_dir).read())


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys, wrong keys and misrouted messages per topic partition."""
    return topic_audits.key_audit(order_topic(spark, data_dir).read())


def lateness_tolerance_losses(
    spark: SparkSession,
    data_dir: str,
    minutes: Sequence[int] = (1, 5, 10, 30, 60, 360, 1440),
) -> DataFrame:
    """Estimate the messages and revenue dropped at each lateness tolerance, to help choose a watermark."""
    return topic_audits.estimate_drops_by_tolerance(
        order_topic(spark, data_dir).read(), minutes
    )
