"""Encode and decode event messages and convert them to raw rows. All steps except deduplication support streaming."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, struct, to_json
from pyspark.sql.types import StringType, StructType

from orderloom.functions.numbers import round_to_cents
from orderloom.functions.payloads import (
    finite_or_null,
    format_iso_time,
    parse_iso_time,
    parse_json_object,
    restore_number_precision,
)
from orderloom.functions.times import timestamp_literal, interval_index
from orderloom.operators.ordered import first_per_group, nulls_last
from orderloom.schema import EVENT_FIELDS, MESSAGE_POSITION, PAYLOAD_SCHEMA

HIGH_VALUE_THRESHOLD = 5000
SENDING_INTERVAL = timedelta(seconds=30)


def encode_events(events: DataFrame, key_col: str = "order_id") -> DataFrame:
    """Serialize each event to a message: a key and a flat JSON object of all twelve fields, both as UTF-8 bytes."""
    payload_df = events.withColumns(
        {
            "unit_price": finite_or_null(col("unit_price")),
            "amount": finite_or_null(col("amount")),
            "event_ts": format_iso_time(col("event_ts")),
        }
    )
    json_value = to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return payload_df.select(
        col(key_col).cast("binary").alias("msg_key"),
        json_value.cast("binary").alias("msg_value"),
    )


def decode_events(
    messages: DataFrame, schema: StructType = PAYLOAD_SCHEMA
) -> DataFrame:
    """Parse each ``msg_value`` and add the schema's fields as columns.

    A field that is missing or has the wrong type becomes null without affecting the others. If the
    payload is not a single complete JSON object, all fields are null.
    """
    parsed_df = messages.select(
        "*", inline(parse_json_object(col("msg_value"), schema))
    )
    string_cols = [field.name for field in schema if field.dataType == StringType()]
    restored_df = parsed_df.withColumns(
        {name: restore_number_precision(name, col("msg_value")) for name in string_cols}
    )
    return restored_df.select(*messages.columns, *schema.names)


def cast_event_types(events: DataFrame) -> DataFrame:
    """Round monetary columns to cents and parse ``event_ts`` if it is a string. Unconvertible values become null."""
    typed_cols = {
        "unit_price": round_to_cents("unit_price"),
        "amount": round_to_cents("amount"),
    }
    if dict(events.dtypes)["event_ts"] == "string":
        typed_cols["event_ts"] = parse_iso_time(col("event_ts"))
    return events.withColumns(typed_cols)


def flag_high_value(
    events: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Add ``is_high_value``: whether the rounded amount exceeds the threshold, or null if the amount is null."""
    return events.withColumn("is_high_value", col("amount") > threshold)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the twelve typed event fields and ``is_high_value`` to each message."""
    return (
        messages.transform(decode_events)
        .transform(cast_event_types)
        .transform(flag_high_value)
    )


def stamp_ingestion(events: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add ``ingested_at``, defaulting to the current time."""
    return events.withColumn("ingested_at", timestamp_literal(now))


def sending_interval() -> Column:
    """Return the index of the sending interval that contains the message's broker timestamp."""
    return interval_index("broker_ts", SENDING_INTERVAL)


def dedup_order() -> list[Column | str]:
    """Return the ascending sort order for duplicates: event time (nulls last), then partition and offset."""
    return [*nulls_last("event_ts"), *MESSAGE_POSITION]


def dedup_batch(
    decoded_df: DataFrame,
    keys: Sequence[str] = ("order_id",),
    priority_cols: Sequence[Column] = (),
) -> DataFrame:
    """Keep the first message per key, ordered by ``priority_cols``, then :func:`dedup_order`. Null keys compare equal."""
    return first_per_group(decoded_df, keys, [*priority_cols, *dedup_order()])
