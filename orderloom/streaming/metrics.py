"""An ingest job that records progress metrics in a table, for dashboards and consumer lag alerts."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, unix_micros

from orderloom.functions.times import from_micros, timestamp_literal, to_micros
from orderloom.sources.tables import AppendTable
from orderloom.sources.topic import Topic
from orderloom.streaming.frontier import Step
from orderloom.streaming.ingest import OrderIngest, RawTarget

_METRICS_SCHEMA = """
    started_at timestamp, duration_ms bigint, rows_read bigint, rows_dropped bigint, rows_written bigint,
    rows_held bigint, newest_broker_ts timestamp, lag_offsets bigint, lag_seconds double
"""


class MeteredIngest(OrderIngest):
    """An ingest job that also records each batch in :attr:`metrics`.

    Each input row is dropped as a duplicate, written, or buffered for the rest of its interval.
    Consumer lag is measured after the write: ``lag_offsets`` sums how far each partition's latest offset
    is ahead of the last one read, and ``lag_seconds`` is the difference in broker timestamp between
    the topic's latest message and the latest one read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: RawTarget,
        clock: datetime | None = None,
    ) -> None:
        super().__init__(spark, folder, target, clock)
        self.metrics = AppendTable(spark, f"{folder}/metrics", _METRICS_SCHEMA)

    def settle(self, step: Step) -> None:
        started_at = datetime.now(UTC)
        written_before = self.rows_written
        super().settle(step)
        duration = datetime.now(UTC) - started_at
        batch_ranges = _collect_partition_ranges(step.messages)
        rows_read = sum(stats.messages for stats in batch_ranges)
        rows_written = self.rows_written - written_before
        held_before, held_after = (
            df.where(~col("has_landed")).count() for df in (step.held, self.held())
        )
        if batch_ranges:
            self._lag.advance(batch_ranges)
        batch_metrics = {
            "started_at": timestamp_literal(started_at),
            "duration_ms": to_micros(duration) // 1000,
            "rows_read": rows_read,
            "rows_dropped": held_before + rows_read - rows_written - held_after,
            "rows_written": rows_written,
            "rows_held": held_after,
            "newest_broker_ts": timestamp_literal(from_micros(step.after.newest)),
            "lag_offsets": self._lag.offsets(),
            "lag_seconds": self._lag.seconds(),
        }
        columns = (lit(value).alias(name) for name, value in batch_metrics.items())
        self.metrics.write_batch(
            self.spark.range(1, numPartitions=1).select(*columns), step.number
        )

    def progress(self) -> DataFrame:
        """Return one row per non-empty batch, oldest first. A flush after a batch adds a second row with its id."""
        steps = self.metrics.read().orderBy("batch_id")
        return steps.select(
            floor(col("batch_id") / 2).alias("batch_id"),
            *steps.drop("batch_id").columns,
        )

    @cached_property
    def _lag(self) -> "_LagGauge":
        return _LagGauge(self.topic)


class _LagGauge:
    """Track the consumed offset and latest offset of each partition. Each message is scanned about once."""

    def __init__(self, topic: Topic) -> None:
        self._topic = topic
        self._last_read: dict[int, int] = {}
        self._last_sent: dict[int, int] = {}
        self.read_until = 0
        self.sent_until = 0

    def advance(self, batch_ranges: Sequence[Row]) -> None:
        """Mark a batch's partition ranges as consumed, then scan the messages produced since the last call."""
        for stats in batch_ranges:
            self._last_read[stats.msg_partition] = max(
                stats.last, self._last_read.get(stats.msg_partition, -1)
            )
            self.read_until = max(self.read_until, stats.newest)
        since = self.sent_until or min(stats.oldest for stats in batch_ranges)
        for stats in _collect_partition_ranges(
            self._topic.read(since=from_micros(since))
        ):
            self._last_read.setdefault(stats.msg_partition, stats.first - 1)
            self._last_sent[stats.msg_partition] = max(
                stats.last, self._last_sent.get(stats.msg_partition, -1)
            )
            self.sent_until = max(self.sent_until, stats.newest)

    def offsets(self) -> int:
        """Return the consumer lag in offsets, summed over all partitions."""
        return sum(
            max(0, offset - self._last_read[partition])
            for partition, offset in self._last_sent.items()
        )

    def seconds(self) -> float:
        """Return the consumer lag in seconds of broker time."""
        return max(0, self.sent_until - self.read_until) / 1e6


def _collect_partition_ranges(messages: DataFrame) -> list[Row]:
    """Collect each topic partition's message count, offset range and broker timestamp range in microseconds."""
    broker_micros = unix_micros("broker_ts")
    ranges = messages.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
        F.min(broker_micros).alias("oldest"),
        F.max(broker_micros).alias("newest"),
    )
    return ranges.collect()
