"""Jobs over on-time events whose result rows are appended once the frontier has passed them."""

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderloom.functions.times import from_micros, timestamp_literal
from orderloom.operators.joins import join_null_safe
from orderloom.sources.scratch import cached
from orderloom.sources.tables import RevisableTable
from orderloom.streaming.events import ON_TIME_TOLERANCE, is_on_time
from orderloom.streaming.frontier import FrontierJob, Progress, Step


class FinalizingJob(FrontierJob):
    """A job with a ``table`` of timestamped rows, each depending on events up to ``ahead`` after its timestamp.

    Unless ``wait_out`` is set, a flush also writes provisional results for rows that are not final yet.
    A late-arriving message, one that reaches the topic after the rows it affects were written,
    is never dropped: those rows are revised.
    """

    columns: str
    ahead = timedelta(0)
    wait_out = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = RevisableTable(spark, f"{folder}/table", self.columns)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def stored_until(self, progress: Progress) -> datetime:
        """Return the timestamp before which all rows have been written to the table."""
        cutoff = from_micros(progress.frontier) - ON_TIME_TOLERANCE - self.ahead
        return (
            cutoff
            if self.wait_out
            else max(cutoff, from_micros(progress.flushed_at + 1) + ON_TIME_TOLERANCE)
        )

    def revisable_from(self, step: Step) -> datetime | None:
        """Return the earliest timestamp at which the step's messages can affect stored rows, or None if they cannot."""
        if step.after.oldest is None:
            return None
        earliest = from_micros(step.after.oldest) - ON_TIME_TOLERANCE - self.ahead
        return earliest if earliest < self.stored_until(step.before) else None


class WindowedJob(FinalizingJob):
    """Compute each row from the events with its ``key``, from ``back`` before its ``time`` to ``ahead`` after it.

    An event is buffered only while an unwritten row can still depend on it. For a late-arriving message,
    the surrounding events are re-read from the topic, which must still retain them.
    """

    key: str
    time: str
    back = timedelta(0)

    @abstractmethod
    def events(self, on_time: DataFrame) -> DataFrame:
        """Filter to the relevant messages and select ``held_columns``, including the key and ``event_ts``."""

    @abstractmethod
    def rows(self, events: DataFrame) -> DataFrame:
        """Compute the result rows from distinct events."""

    def settle(self, step: Step) -> None:
        start = self.stored_until(step.before)
        end = self.stored_until(step.after)
        incoming = self.events(step.messages.where(is_on_time()))
        with cached(incoming.unionByName(step.held).distinct()) as events:
            self.hold(
                step,
                events.where(col("event_ts") >= timestamp_literal(end - self.back)),
            )
            inserts, retractions = (
                self.rows(events).where(self._is_between(start, end)),
                None,
            )
            if since := self.revisable_from(step):
                missing, retractions = self._revision(
                    incoming, step.number, since, start
                )
                inserts = inserts.unionByName(missing)
            self.table.write_batch(inserts, step.number, retractions)

    def _revision(
        self, incoming: DataFrame, step_number: int, start: datetime, end: datetime
    ) -> tuple[DataFrame, DataFrame]:
        """Recompute the rows in ``[start, end)`` affected by incoming events. Return the inserts and retractions."""
        key_bounds = (
            incoming.where(col("event_ts") < timestamp_literal(end + self.ahead))
            .groupBy(col(self.key).alias("reached_key"))
            .agg(F.min("event_ts").alias("earliest"), F.max("event_ts").alias("latest"))
        )
        key_matches = col(self.key) == col("reached_key")
        in_range = col(self.time).between(
            col("earliest") - lit(self.ahead), col("latest") + lit(self.back)
        )

        def filter_affected(rows: DataFrame) -> DataFrame:
            return rows.where(self._is_between(start, end)).join(
                key_bounds, key_matches & in_range, "left_semi"
            )

        replayed = self.topic.read(since=start - self.back - ON_TIME_TOLERANCE)
        messages = self.plan(
            replayed.where(
                col("broker_ts")
                <= timestamp_literal(end + self.ahead + ON_TIME_TOLERANCE)
            )
        )
        events = (
            self.events(messages.where(is_on_time()))
            .distinct()
            .join(key_bounds, key_matches, "left_semi")
        )
        recomputed = filter_affected(self.rows(events))
        stored = filter_affected(self.table.read_before(step_number))
        return (
            join_null_safe(
                recomputed, stored.drop("batch_id"), recomputed.columns, "left_anti"
            ),
            join_null_safe(stored, recomputed, recomputed.columns, "left_anti"),
        )

    def _is_between(self, start: datetime, end: datetime) -> Column:
        return (col(self.time) >= timestamp_literal(start)) & (
            col(self.time) < timestamp_literal(end)
        )
