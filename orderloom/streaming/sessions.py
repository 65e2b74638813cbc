"""Jobs based on the time gap between events: order deduplication and customer sessionization."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    to_date,
    unix_micros,
)

from orderloom.functions.times import (
    Period,
    from_micros,
    timestamp_literal,
    interval_index,
)
from orderloom.plans.staging import filter_valid_orders
from orderloom.schema import EVENT_DDL
from orderloom.sources.scratch import cached
from orderloom.sources.tables import AppendTable
from orderloom.streaming.events import (
    ON_TIME_TOLERANCE,
    dedup_within_watermark,
    is_on_time,
)
from orderloom.streaming.frontier import Step
from orderloom.streaming.settling import FinalizingJob, WindowedJob

SESSION_GAP = timedelta(minutes=30)


class WatermarkDedup(WindowedJob):
    """Deduplicate on-time messages, dropping any that follow another for the same order by ten minutes or less."""

    columns = EVENT_DDL
    held_columns = f"msg_partition bigint, msg_offset bigint, {columns}"
    key, time, back = "order_id", "event_ts", ON_TIME_TOLERANCE

    def events(self, on_time: DataFrame) -> DataFrame:
        return on_time.dropna(subset="order_id").drop("broker_ts")

    def rows(self, events: DataFrame) -> DataFrame:
        return dedup_within_watermark(events, [self.key], self.back)


class CustomerSessions(FinalizingJob):
    """Group each customer's on-time placed events into sessions that end after a gap of over 30 minutes.

    The guest account's session never ends, so state holds only the bounds of open sessions. The events are
    written to a table, and a batch join against it computes each session's distinct orders and revenue. A
    late-arriving message reopens the stored sessions around it.
    """

    fields = ("order_id", "user_id", "event_ts", "amount", "status")
    held_columns = "user_id string, session_start timestamp, session_end timestamp"
    columns = f"{held_columns}, order_count bigint, revenue decimal(20,2)"
    ahead = SESSION_GAP

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.placements = AppendTable(
            spark,
            f"{folder}/placements",
            "user_id string, order_id string, event_ts timestamp, amount decimal(10,2), day date",
            ["day"],
        )

    def settle(self, step: Step) -> None:
        placed = filter_valid_orders(step.messages, ["placed"]).where(
            is_on_time() & col("user_id").isNotNull()
        )
        events = placed.select(
            "user_id",
            "order_id",
            "event_ts",
            "amount",
            to_date("event_ts").alias("day"),
        )
        self.placements.write_batch(events.distinct(), step.number)

        # Events in one SESSION_GAP-sized slot share a session, so pre-aggregate to one row per customer and slot.
        intervals = (
            events.groupBy("user_id", interval_index("event_ts", SESSION_GAP))
            .agg(
                F.min("event_ts").alias("session_start"),
                F.max("event_ts").alias("session_end"),
            )
            .select(*step.held.columns)
            .union(step.held)
        )
        reopened = None
        if since := self.revisable_from(step):
            reopened = self._stored_sessions_near(events, step.number, since)
            intervals = intervals.union(reopened.select(*intervals.columns))
        is_closed = col("session_end") < timestamp_literal(
            self.stored_until(step.after)
        )
        with cached(_merge_sessions(intervals)) as sessions:
            self.hold(step, sessions.where(~is_closed))
            self.table.write_batch(
                self._with_totals(sessions.where(is_closed)), step.number, reopened
            )

    def _stored_sessions_near(
        self, events: DataFrame, step_number: int, since: datetime
    ) -> DataFrame:
        gap = lit(SESSION_GAP)
        user_bounds = events.groupBy("user_id").agg(
            (F.min("event_ts") - gap).alias("earliest"),
            (F.max("event_ts") + gap).alias("latest"),
        )
        stored = self.table.read_before(step_number).where(
            col("session_end") >= timestamp_literal(since)
        )
        overlaps = (col("session_end") >= col("earliest")) & (
            col("session_start") <= col("latest")
        )
        return (
            stored.join(user_bounds, "user_id").where(overlaps).select(*stored.columns)
        )

    def _with_totals(self, sessions: DataFrame) -> DataFrame:
        start_micros, end_micros = sessions.select(
            unix_micros(F.min("session_start")), unix_micros(F.max("session_end"))
        ).first()
        start = from_micros(start_micros or 0)
        end = from_micros(end_micros or 0)
        placements = (
            self.placements.read(
                only={day.isoformat() for day in Period(start.date(), end.date())}
            )
            .where(
                col("event_ts").between(
                    timestamp_literal(start), timestamp_literal(end)
                )
            )
            .select("user_id", "order_id", "event_ts", "amount")
            .distinct()
        )
        # A SESSION_GAP-sized slot overlaps at most one session per customer; joining on it avoids long-session skew.
        slots = sequence(
            interval_index("session_start", SESSION_GAP),
            interval_index("session_end", SESSION_GAP),
        )
        return (
            placements.withColumn("slot", interval_index("event_ts", SESSION_GAP))
            .join(sessions.withColumn("slot", explode(slots)), ["user_id", "slot"])
            .groupBy("user_id", "session_start", "session_end")
            .agg(
                count_distinct("order_id").alias("order_count"),
                F.sum("amount").alias("revenue"),
            )
        )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each customer's time intervals into sessions. Each interval must lie within a single session."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "follows_pause", col("session_start") > previous_end + lit(SESSION_GAP)
        )
        .withColumn("session", count_if("follows_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
        )
        .drop("session")
    )
