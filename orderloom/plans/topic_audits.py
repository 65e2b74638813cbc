"""Topic audits for schema drift and for missing, misrouted, late or out-of-order messages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    shiftright,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from orderloom.functions.numbers import money_or_zero, percent
from orderloom.functions.payloads import (
    field_types,
    object_shape,
    parse_schemaless_object,
)
from orderloom.functions.times import micros_between, to_micros
from orderloom.plans.events import decode_events, decode_messages
from orderloom.plans.staging import filter_valid_orders, is_successful
from orderloom.schema import EVENT_FIELDS, PAYLOAD_SCHEMA

# Offsets are audited in blocks of 2**12, then in blocks of 2**28, then per partition.
_BLOCK_BITS = (12, 28)


def schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per top-level field name and JSON type, with first-seen and last-seen timestamps.

    Declared fields absent from a payload get the type 'missing'. Payloads that are not JSON objects
    get a null field name and the type 'unreadable'. Messages are pre-aggregated by payload schema,
    so fields are extracted once per schema instead of once per message.
    """
    missing_fields = array_except(lit(list(EVENT_FIELDS)), col("present.field_name"))
    field_entries = coalesce(
        concat(
            "present",
            transform(missing_fields, lambda name: _field_type_struct(name, "missing")),
        ),
        array(_field_type_struct(lit(None), "unreadable")),
    )
    return (
        messages.select(
            "broker_ts",
            explode(parse_schemaless_object(col("msg_value"))).alias("body"),
        )
        .groupBy(object_shape(col("body")).alias("shape"))
        .agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("first"),
            F.max("broker_ts").alias("last"),
        )
        .withColumn("present", field_types(col("shape")))
        .select("messages", "first", "last", inline(field_entries))
        .groupBy("field_name", "json_type")
        .agg(
            coalesce(col("field_name").isin(*EVENT_FIELDS), lit(False)).alias(
                "is_declared"
            ),
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def key_audit(messages: DataFrame) -> DataFrame:
    """Count messages whose key or partition breaks per-order event ordering, by topic partition.

    Messages without an order id are ignored. An order's primary partition is the one with most of
    its messages (ties go to the lowest partition). Its messages in other partitions count as
    ``stray_messages``.
    """
    has_wrong_key = col("msg_key") != col("order_id").cast("binary")
    order_partition_counts = (
        decode_events(messages, StructType([PAYLOAD_SCHEMA["order_id"]]))
        .dropna(subset="order_id")
        .groupBy("order_id", "msg_partition")
        .agg(
            count("*").alias("messages"),
            count_if(col("msg_key").isNull()).alias("missing"),
            count_if(has_wrong_key).alias("wrong"),
        )
    )
    rank_window = Window.partitionBy("order_id").orderBy(
        desc("messages"), "msg_partition"
    )
    misrouted_count = when(
        row_number().over(rank_window) > 1, col("messages")
    ).otherwise(0)
    return (
        order_partition_counts.withColumn("strays", misrouted_count)
        .groupBy("msg_partition")
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum("missing").alias("missing_keys"),
            F.sum("wrong").alias("wrong_keys"),
            F.sum("strays").alias("stray_messages"),
        )
    )


def estimate_drops_by_tolerance(
    messages: DataFrame, minutes: Sequence[int]
) -> DataFrame:
    """Estimate the valid messages and revenue dropped at each tolerance between event time and broker time.

    Jobs that process only on-time messages hold state in proportion to the tolerance. This measures
    the data lost in exchange for smaller state. ``early_messages`` are caused by clock skew.
    """
    delay_micros = micros_between("event_ts", "broker_ts")
    revenue = when(is_successful(), col("amount"))

    def build_drop_metrics(tolerance_minutes: int) -> Column:
        tolerance_micros = to_micros(timedelta(minutes=tolerance_minutes))
        is_dropped = F.abs(delay_micros) > tolerance_micros
        return struct(
            lit(tolerance_minutes).alias("tolerance_minutes"),
            count_if(delay_micros > tolerance_micros).alias("late_messages"),
            count_if(delay_micros < -tolerance_micros).alias("early_messages"),
            percent(count_if(is_dropped), count("*")).alias("dropped_pct"),
            money_or_zero(F.sum(when(is_dropped, revenue))).alias("dropped_revenue"),
        )

    return filter_valid_orders(decode_messages(messages)).select(
        inline(array(*map(build_drop_metrics, minutes)))
    )


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps and out-of-order broker timestamps per topic partition.

    To avoid sorting a whole partition in one task, each message starts as a single-offset range
    and adjacent ranges are merged in progressively larger blocks.
    """
    endpoint = struct("msg_offset", "broker_ts")
    ranges = messages.select(
        "msg_partition",
        lit(1).alias("message_count"),
        endpoint.alias("first"),
        endpoint.alias("last"),
        *(
            lit(0).alias(name)
            for name in ("gap_count", "largest_gap", "backward_steps")
        ),
    )
    for bits in _BLOCK_BITS:
        ranges = _merge_offset_ranges(
            ranges.withColumn("block", shiftright("first.msg_offset", bits)), "block"
        )
    first_offset = col("first.msg_offset")
    last_offset = col("last.msg_offset")
    return _merge_offset_ranges(ranges).select(
        "msg_partition",
        "message_count",
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        "gap_count",
        (last_offset - first_offset + 1 - col("message_count")).alias(
            "missing_offsets"
        ),
        "largest_gap",
        "backward_steps",
    )


def _merge_offset_ranges(ranges: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge ranges per partition and extra keys, counting gaps and timestamp regressions between adjacent ranges."""
    keys = ["msg_partition", *extra_keys]
    lagged = ranges.withColumn(
        "before",
        lag("last").over(Window.partitionBy(*keys).orderBy("first.msg_offset")),
    )
    gap_size = col("first.msg_offset") - col("before.msg_offset") - 1
    is_out_of_order = col("first.broker_ts") < col("before.broker_ts")
    return lagged.groupBy(*keys).agg(
        F.sum("message_count").alias("message_count"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        (F.sum("gap_count") + count_if(gap_size > 0)).alias("gap_count"),
        greatest(F.max("largest_gap"), F.max(gap_size)).alias("largest_gap"),
        (F.sum("backward_steps") + count_if(is_out_of_order)).alias("backward_steps"),
    )


def _field_type_struct(name: Column, json_type: str) -> Column:
    return struct(
        name.cast("string").alias("field_name"), lit(json_type).alias("json_type")
    )
