"""Streaming alerts for high-value orders and unconfirmed orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from orderloom.functions.times import interval_index
from orderloom.operators.joins import join_salted
from orderloom.plans.events import decode_messages
from orderloom.plans.staging import filter_valid_orders
from orderloom.schema import MESSAGE_POSITION
from orderloom.sources.scratch import cached
from orderloom.sources.tables import (
    AppendTable,
    PartitionedTable,
    hash_bucket,
    get_partition_values,
)
from orderloom.streaming.job import StreamJob
from orderloom.streaming.seeding import seed_if_needed
from orderloom.streaming.settling import WindowedJob

CONFIRMATION_TIMEOUT = timedelta(minutes=30)


class HighValueAlerts(StreamJob):
    """Alert on every high-value placement, enriched with the customer's membership and previous maximum amount.

    The customer summary is built once, when the job first starts, and is not updated by the stream.
    It is hash-partitioned by ``user_id``, so each batch reads only the buckets containing its customers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profiles: DataFrame,
        raw: DataFrame,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        alert_schema = """
            msg_partition bigint, msg_offset bigint, order_id string, user_id string, amount decimal(10,2),
            membership string, previous_max_amount decimal(10,2), is_personal_record boolean
        """
        self.alerts = AppendTable(spark, f"{folder}/alerts", alert_schema)
        customer_schema = "user_id string, membership string, previous_max_amount decimal(10,2), bucket bigint"
        self.customers = PartitionedTable(
            spark, f"{folder}/customers", customer_schema, ["bucket"], ["user_id"]
        )
        self._buckets = seed_if_needed(
            self.customers,
            lambda count: _customer_summary(profiles, raw, count),
            buckets,
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        high_value_df = filter_valid_orders(
            decode_messages(messages), ["placed"]
        ).where("is_high_value")
        return high_value_df.select(*MESSAGE_POSITION, "order_id", "user_id", "amount")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            if not rows.count():
                return
            buckets_df = self.customers.read(
                only=get_partition_values(rows, hash_bucket("user_id", self._buckets))
            )
            # Filter to this batch's customers first to avoid shuffling entire buckets.
            customers_df = buckets_df.join(
                rows.select("user_id").distinct(), "user_id", "left_semi"
            )
            alerts_df = join_salted(rows, customers_df, "user_id")
            is_personal_record = col("amount") > col("previous_max_amount")
            self.alerts.write_batch(
                alerts_df.withColumn("is_personal_record", is_personal_record), batch_id
            )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")


class UnconfirmedOrders(WindowedJob):
    """Alert on each placement that is not followed by another status for the same order within 30 minutes.

    An alert is emitted only after every message that could contain an on-time confirmation has been read,
    regardless of partition lag. State retains only the events that pending placements can depend on.
    """

    fields = ("order_id", "event_ts", "status", "amount")
    columns = (
        "order_id string, placed_at timestamp, deadline timestamp, amount decimal(10,2)"
    )
    held_columns = "order_id string, event_ts timestamp, is_placement boolean, amount decimal(10,2)"
    key, time, ahead, wait_out = "order_id", "placed_at", CONFIRMATION_TIMEOUT, True

    def events(self, on_time_df: DataFrame) -> DataFrame:
        is_placement = (col("status") == "placed").alias("is_placement")
        return filter_valid_orders(on_time_df).select(
            "order_id", "event_ts", is_placement, "amount"
        )

    def rows(self, events: DataFrame) -> DataFrame:
        return find_unconfirmed_orders(events)


def find_unconfirmed_orders(events: DataFrame) -> DataFrame:
    """Return the placements that were not confirmed by their deadline, each with its maximum amount.

    Events are grouped into time buckets the size of the timeout, so a confirmation falls in the placement's
    bucket or the next. Only two timestamps per order and bucket are needed, regardless of the event count.
    """
    time_bucket = interval_index("event_ts", CONFIRMATION_TIMEOUT)
    confirmations_df = (
        events.where(~col("is_placement"))
        .withColumn("slot", explode(array(time_bucket, time_bucket - 1)))
        .groupBy("order_id", "slot")
        .agg(
            F.max(when(time_bucket == col("slot"), col("event_ts"))).alias(
                "last_in_slot"
            ),
            F.min(when(time_bucket > col("slot"), col("event_ts"))).alias(
                "first_in_next"
            ),
        )
    )
    deadline = col("event_ts") + lit(CONFIRMATION_TIMEOUT)
    is_confirmed = (col("last_in_slot") >= col("event_ts")) | (
        col("first_in_next") <= deadline
    )
    return (
        events.where("is_placement")
        .groupBy("order_id", "event_ts")
        .agg(F.max("amount").alias("amount"))
        .withColumn("slot", time_bucket)
        .join(confirmations_df, ["order_id", "slot"], "left")
        .where(~is_confirmed.eqNullSafe(True))
        .select(
            "order_id",
            col("event_ts").alias("placed_at"),
            deadline.alias("deadline"),
            "amount",
        )
    )


def _customer_summary(profiles: DataFrame, raw: DataFrame, buckets: int) -> DataFrame:
    max_amounts_df = (
        filter_valid_orders(raw)
        .groupBy("user_id")
        .agg(F.max("amount").alias("previous_max_amount"))
    )
    customers_df = profiles.select("user_id", "membership").join(
        max_amounts_df, "user_id", "full"
    )
    return customers_df.withColumn("bucket", hash_bucket("user_id", buckets))
