"""Live tables of counts and revenue. Each micro-batch rewrites only the date partitions that changed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_trunc,
    desc,
    hll_sketch_estimate,
    lit,
    octet_length,
    timestamp_seconds,
    to_date,
    trim,
    window,
)

from orderloom.functions.numbers import count_or_zero
from orderloom.functions.sketches import distinct_sketch
from orderloom.functions.times import interval_index
from orderloom.operators.ordered import top_per_group
from orderloom.plans.events import decode_messages
from orderloom.plans.staging import filter_valid_orders, is_successful, stage_events
from orderloom.schema import EVENT_DDL, EVENT_FIELDS
from orderloom.sources.scratch import cached
from orderloom.sources.tables import MergeTable, get_partition_values
from orderloom.streaming.events import (
    dedup_by_aggregation,
    is_first_occurrence,
    with_batch_time,
)
from orderloom.streaming.job import StreamJob
from orderloom.streaming.settling import WindowedJob


class Dashboard(StreamJob):
    """A job that maintains one table, partitioned by an extra ``day`` column. Subclasses define its ``columns``."""

    output_mode = "update"
    columns: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = MergeTable(
            spark, f"{folder}/table", f"{self.columns}, day date", "day"
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("day")


class DailyRevenue(Dashboard):
    """Event count, exact distinct orders and revenue per day and city. Late events update their event date.

    Streaming queries do not support distinct counts. The state therefore holds running totals per day
    and city, plus one row per order that increments the table's order count when it is first seen.
    """

    columns = """
        order_date date, city string,
        event_count bigint, total_orders bigint, gross_revenue decimal(20,2), high_value_orders bigint
    """

    def plan(self, messages: DataFrame) -> DataFrame:
        city_keys = ["order_date", "city"]
        order_keys = ["order_date", "city", "order_id"]
        totals = (
            with_batch_time(_successful_events(messages))
            .groupingSets([city_keys, order_keys], *order_keys)
            .agg(
                count("*").alias("event_count"),
                F.sum("amount").alias("gross_revenue"),
                count_if("is_high_value").alias("high_value_orders"),
                is_first_occurrence().alias("is_new"),
            )
        )
        return totals.where(col("order_id").isNull() | col("is_new"))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        running_columns = ["event_count", "gross_revenue", "high_value_orders"]
        # max() selects the day and city totals, since no single order's totals can exceed them.
        changes = rows.groupBy(
            col("order_date").alias("day"), "order_date", "city"
        ).agg(
            count("order_id").alias("total_orders"),
            *(F.max(name).alias(name) for name in running_columns),
        )
        self.table.add(
            changes, batch_id, keys=["order_date", "city"], running=running_columns
        )


class RevenueWindows(WindowedJob):
    """Revenue per category in five-minute tumbling event-time windows, excluding duplicate and late events.

    A window is appended, and its events are evicted, once no unread on-time message can fall into it.
    """

    columns = "window_start timestamp, category string, event_count bigint, revenue decimal(20,2), units bigint"
    held_columns = f"window_start timestamp, {EVENT_DDL}"
    key, time, ahead = "window_start", "window_start", timedelta(minutes=5)

    def events(self, on_time: DataFrame) -> DataFrame:
        start = timestamp_seconds(
            interval_index("event_ts", self.ahead) * self.ahead.seconds
        )
        return (
            filter_valid_orders(on_time)
            .where(is_successful())
            .select(start.alias("window_start"), *EVENT_FIELDS)
        )

    def rows(self, events: DataFrame) -> DataFrame:
        return events.groupBy("window_start", trim("category").alias("category")).agg(
            count("*").alias("event_count"),
            F.sum("amount").alias("revenue"),
            F.sum("quantity").alias("units"),
        )


class ArrivalRate(Dashboard):
    """Message and byte counts over five-minute windows that slide every minute. State is one row per minute."""

    columns = "window_end timestamp, last_5m bigint, last_1m bigint, events_per_second double, payload_bytes bigint"

    def plan(self, messages: DataFrame) -> DataFrame:
        windowed = messages.select(
            window("broker_ts", "5 minutes", "1 minute").end.alias("window_end"),
            "broker_ts",
            octet_length("msg_value").alias("size"),
        )
        in_last_minute = col("broker_ts") >= col("window_end") - lit(
            timedelta(minutes=1)
        )
        return windowed.groupBy("window_end").agg(
            count("*").alias("last_5m"),
            count_if(in_last_minute).alias("last_1m"),
            (count("*") / 300).alias("events_per_second"),
            count_or_zero(F.sum("size")).alias("payload_bytes"),
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            rows.withColumn("day", to_date("window_end")), batch_id, ["window_end"]
        )


class ActiveCustomers(Dashboard):
    """Approximate distinct customers and orders per hour. State is two bounded-size HLL sketches per hour."""

    columns = "hour_start timestamp, event_count bigint, approx_customers bigint, approx_orders bigint"

    def plan(self, messages: DataFrame) -> DataFrame:
        events_by_hour = _successful_events(messages).groupBy(
            date_trunc("hour", "event_ts").alias("hour_start")
        )
        return events_by_hour.agg(
            count("*").alias("event_count"),
            hll_sketch_estimate(distinct_sketch("user_id")).alias("approx_customers"),
            hll_sketch_estimate(distinct_sketch("order_id")).alias("approx_orders"),
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            rows.withColumn("day", to_date("hour_start")), batch_id, ["hour_start"]
        )


class TrendingProducts(Dashboard):
    """The top ``k`` products per hour by exact distinct order count. Late placed events re-rank their hour."""

    columns = (
        "hour_start timestamp, hour_rank int, product_id string, order_count bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, k: int = 5) -> None:
        super().__init__(spark, folder)
        self.k = k
        self.counts = MergeTable(
            spark,
            f"{folder}/counts",
            "hour_start timestamp, product_id string, order_count bigint, day date",
            "day",
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        placements = (
            filter_valid_orders(decode_messages(messages), ["placed"])
            .where(col("product_id").isNotNull())
            .withColumn("hour_start", date_trunc("hour", "event_ts"))
        )
        new_orders = dedup_by_aggregation(
            placements, ["hour_start", "product_id", "order_id"]
        )
        return new_orders.select(
            to_date("hour_start").alias("day"), "hour_start", "product_id"
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        with cached(
            rows.groupBy(*rows.columns).agg(count("*").alias("order_count"))
        ) as increments:
            affected_days = get_partition_values(increments, "day")
            self.counts.add(increments, batch_id, keys=["hour_start", "product_id"])
            affected_hours = increments.select("hour_start").distinct()
            affected_counts = self.counts.read(only=affected_days).join(
                affected_hours, "hour_start", "left_semi"
            )
            rank_order = [desc("order_count"), "product_id"]
            rankings = top_per_group(
                affected_counts, ["hour_start"], rank_order, self.k, "hour_rank"
            )
            self.table.upsert(rankings, batch_id, ["hour_start"])


def _successful_events(messages: DataFrame) -> DataFrame:
    return stage_events(decode_messages(messages)).where(is_successful())
