"""Transformations on a stream of decoded messages: lateness checks, watermarks and deduplication."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lag, lit, struct

from orderloom.functions.times import micros_between, interval_index, to_micros
from orderloom.schema import EVENT_FIELDS, MESSAGE_POSITION

# Maximum difference between event time and broker timestamp for a message to count as on time.
ON_TIME_TOLERANCE = timedelta(minutes=10)


def is_on_time() -> Column:
    """Return whether the event time is within the tolerance of the broker timestamp, in either direction."""
    return F.abs(micros_between("event_ts", "broker_ts")) <= to_micros(
        ON_TIME_TOLERANCE
    )


def with_event_watermark(
    stream: DataFrame, delay: timedelta = ON_TIME_TOLERANCE
) -> DataFrame:
    """Add a watermark so stateful operators can evict state more than ``delay`` behind the latest event time.

    These operators then also drop rows from any partition that lags by more. Where that matters, use
    :class:`~orderloom.streaming.frontier.FrontierJob` instead.
    """
    return stream.withWatermark("event_ts", f"{to_micros(delay)} microseconds")


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp. In a stream, ``current_timestamp`` is fixed per batch, even on replay."""
    return stream.withColumn("_batch_time", current_timestamp())


def is_first_occurrence() -> Column:
    """Return an aggregate that is true if a group has appeared in only one batch. Requires :func:`with_batch_time`."""
    return F.min("_batch_time") == F.max("_batch_time")


def dedup_by_aggregation(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, in the batch where it first appears. Requires the update output mode.

    This works like ``dropDuplicates``, but as an aggregation: duplicates are combined map-side,
    so a burst of resends for one key does not skew its shuffle partition.
    """
    seen_keys = (
        with_batch_time(stream)
        .groupBy(*keys)
        .agg(is_first_occurrence().alias("_is_new"))
    )
    return seen_keys.where("_is_new").select(*keys)


def dedup_within_watermark(
    decoded: DataFrame,
    keys: Sequence[str] = ("order_id",),
    within: timedelta = ON_TIME_TOLERANCE,
) -> DataFrame:
    """Drop events that follow another with the same keys by ``within`` or less. Topic position breaks ties.

    Unlike ``dropDuplicatesWithinWatermark``, this keeps the earliest event rather than the first to arrive.
    Only the first event in each time slot of that length can be kept, which bounds the sort for a hot key.
    :class:`~orderloom.streaming.sessions.WatermarkDedup` applies this across the batches of a stream.
    """
    other_fields = (name for name in EVENT_FIELDS if name != "event_ts")
    slots = decoded.groupBy(
        *keys, interval_index("event_ts", within).alias("slot")
    ).agg(
        F.min(struct("event_ts", *MESSAGE_POSITION, *other_fields)).alias("first"),
        F.max("event_ts").alias("last"),
    )
    duplicate_cutoff = lag("last").over(
        Window.partitionBy(*keys).orderBy("slot")
    ) + lit(within)
    flagged = slots.withColumn(
        "is_repeat", (col("first.event_ts") <= duplicate_cutoff).eqNullSafe(True)
    )
    return flagged.where(~col("is_repeat")).select(
        *(f"first.{name}" for name in EVENT_FIELDS)
    )
