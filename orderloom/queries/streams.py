"""Queries that run a streaming job until all archived topic messages are processed."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.queries.inputs import order_topic, raw_orders
from orderloom.sources.dataset import read_table
from orderloom.sources.scratch import new_scratch_path
from orderloom.streaming import alerts, dashboards, order_state, routing, sessions
from orderloom.streaming.job import StreamJob


def stream_dedup_within_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on-time events, dropping those within ten minutes of a previous event for the same order."""
    return _run_to_completion(spark, data_dir, sessions.WatermarkDedup)


def stream_drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate status events regardless of how often or how late they are resent."""
    return _run_to_completion(spark, data_dir, routing.DistinctEvents)


def stream_validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to the accepted table or the quarantine, and count them by day, stage and reason."""
    return _run_to_completion(spark, data_dir, routing.ValidateAndQuarantine)


def stream_upsert_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed events into order state initialized from the raw table, and return the current state."""
    return _run_to_completion(
        spark, data_dir, order_state.OrderState, raw=raw_orders(spark, data_dir)
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of orders and revenue per day and city."""
    return _run_to_completion(spark, data_dir, dashboards.DailyRevenue)


def stream_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per category in five-minute event-time windows, excluding duplicate and late events."""
    return _run_to_completion(spark, data_dir, dashboards.RevenueWindows)


def stream_arrival_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages over one- and five-minute windows that slide every minute."""
    return _run_to_completion(spark, data_dir, dashboards.ArrivalRate)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most ordered products per hour."""
    return _run_to_completion(spark, data_dir, dashboards.TrendingProducts)


def stream_approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per hour."""
    return _run_to_completion(spark, data_dir, dashboards.ActiveCustomers)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's placed orders into shopping sessions."""
    return _run_to_completion(spark, data_dir, sessions.CustomerSessions)


def stream_unconfirmed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on placed orders with no status update within 30 minutes."""
    return _run_to_completion(spark, data_dir, alerts.UnconfirmedOrders)


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on high-value placed orders, including the customer's membership and highest previous amount."""
    profiles = read_table(spark, data_dir, "user_profiles")
    raw = raw_orders(spark, data_dir)
    return _run_to_completion(
        spark, data_dir, alerts.HighValueAlerts, profiles=profiles, raw=raw
    )


def _run_to_completion(
    spark: SparkSession, data_dir: str, kind: type[StreamJob], **tables: DataFrame
) -> DataFrame:
    job = kind(spark, new_scratch_path(spark, "stream"), **tables)
    job.drain(order_topic(spark, data_dir))
    return job.result()
