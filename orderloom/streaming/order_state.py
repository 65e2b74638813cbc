"""The current state of every order, kept up to date from the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, date_format, lit

from orderloom.functions.statuses import order_state_struct
from orderloom.plans.events import decode_messages
from orderloom.plans.staging import filter_valid_orders
from orderloom.schema import OPEN_STATUSES
from orderloom.sources.scratch import cached
from orderloom.sources.tables import MergeTable, hash_bucket, get_partition_values
from orderloom.streaming.job import StreamJob
from orderloom.streaming.seeding import seed_if_needed

_STATE_COLUMNS = """
    order_id string, status string, amount decimal(10,2), first_event_ts timestamp, last_event_ts timestamp,
    is_open boolean, shelf string
"""


class OrderState(StreamJob):
    """Maintain one row per order with its latest status and amount. An older event never overwrites newer state.

    The table is seeded from the raw table, and every batch is upserted into it. The partition column,
    ``shelf``, combines the hash bucket of the order id with the month of the order's earliest event at
    insert time, so an order never changes partition. A batch reads only the buckets of its orders, and
    rewrites only the partitions that contain them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw: DataFrame,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.table = MergeTable(
            spark, f"{folder}/table", _STATE_COLUMNS, "shelf", ["order_id"]
        )
        self._buckets = seed_if_needed(
            self.table,
            lambda count: _merge_states(_events_to_states(raw), count),
            buckets,
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        return _events_to_states(decode_messages(messages))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self.table.recover()
        # Caching gives the updates a known size, so a small batch is broadcast and the buckets are not shuffled.
        with cached(rows) as updates:
            buckets = set(
                get_partition_values(updates, hash_bucket("order_id", self._buckets))
            )
            partitions = {
                name
                for name in self.table.partitions()
                if name.partition("_")[0] in buckets
            }
            existing = self.table.read(only=partitions).join(
                updates.select("order_id").distinct(), "order_id", "left_semi"
            )
            self.table.upsert(
                _merge_states(
                    existing.drop("is_open").unionByName(updates), self._buckets
                ),
                batch_id,
                ["order_id"],
            )

    def result(self) -> DataFrame:
        return self.table.read().drop("shelf")


def _events_to_states(events: DataFrame) -> DataFrame:
    """Convert each valid event to a state row, as if it were the order's only event."""
    return filter_valid_orders(events).select(
        "order_id",
        "status",
        "amount",
        col("event_ts").alias("first_event_ts"),
        col("event_ts").alias("last_event_ts"),
        lit(None).cast("string").alias("shelf"),
    )


def _merge_states(states: DataFrame, buckets: int) -> DataFrame:
    """Merge the state rows of each order into one. Row order and duplicates do not affect the result."""
    latest = F.max(order_state_struct("last_event_ts"))
    new_partition = concat_ws(
        "_",
        hash_bucket("order_id", buckets),
        date_format(F.min("first_event_ts"), "yyyy-MM"),
    )
    return states.groupBy("order_id").agg(
        latest["status"].alias("status"),
        latest["amount"].alias("amount"),
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
        latest["status"].isin(*OPEN_STATUSES).alias("is_open"),
        coalesce(F.min("shelf"), new_partition).alias("shelf"),
    )
