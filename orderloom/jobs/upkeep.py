"""Raw table maintenance: setup, loading, backfill and compaction."""

import secrets
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_trunc,
    month,
    unix_micros,
    year,
)

from orderloom.functions.times import from_micros, timestamp_literal
from orderloom.operators.joins import join_null_safe
from orderloom.operators.ordered import first_per_group
from orderloom.plans.events import (
    cast_event_types,
    decode_messages,
    flag_high_value,
    stamp_ingestion,
)
from orderloom.schema import (
    EVENT_FIELDS,
    EVENT_KEY,
    MESSAGE_POSITION,
    RAW_COLUMNS,
    RAW_SCHEMA,
)
from orderloom.sources.files import Location
from orderloom.sources.raw_store import RAW_SORT_ORDER, RawStore, with_event_date
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import AppendTable, get_partition_values
from orderloom.sources.typed_raw_table import TypedRawTable
from orderloom.sources.warehouse import Namespace


def create_raw_table(
    raw_namespace: Namespace, analytics_namespace: Namespace
) -> TypedRawTable:
    """Create both namespaces and the typed raw table if they do not exist. Existing rows are preserved."""
    analytics_namespace.create()
    table = TypedRawTable(raw_namespace)
    table.create()
    return table


def load_events(table: TypedRawTable, events_df: DataFrame) -> None:
    """Round monetary fields, flag high-value events and append the result. The table sets the ingestion time."""
    table.load(flag_high_value(cast_event_types(events_df.select(*EVENT_FIELDS))))


def filter_latest_month(raw_df: DataFrame) -> DataFrame:
    """Return rows from the latest ingestion month, using a filter that supports predicate pushdown."""
    (month_start_micros,) = raw_df.select(
        unix_micros(date_trunc("month", F.max("ingested_at")))
    ).first()
    return (
        raw_df
        if month_start_micros is None
        else raw_df.where(
            col("ingested_at") >= timestamp_literal(from_micros(month_start_micros))
        )
    )


def land_by_month(raw_df: DataFrame, store: RawStore) -> None:
    """Copy raw rows into the store in one pass, using the ingestion month (e.g. 202403) as the batch ID.

    The input must contain complete months, because reloading a month overwrites its previous batch.
    """
    ingestion_month = year("ingested_at") * 100 + month("ingested_at")
    store.replace_partitions(
        with_event_date(raw_df.select(*RAW_COLUMNS)).withColumn(
            "batch_id", ingestion_month
        )
    )


def replay_missing_events(
    messages_df: DataFrame, store: RawStore, clock: datetime | None = None
) -> DataFrame:
    """Insert and return the events missing from the store, using the earliest message for each event key."""
    decoded_df = decode_messages(messages_df).dropna(subset=["order_id", "event_ts"])
    deduplicated_df = first_per_group(
        decoded_df, EVENT_KEY, ["broker_ts", *MESSAGE_POSITION]
    )
    events_df = materialize(
        with_event_date(stamp_ingestion(deduplicated_df, clock).select(*RAW_COLUMNS))
    )
    existing_keys_df = (
        store.read(only=get_partition_values(events_df, "event_date"))
        .select(*EVENT_KEY)
        .distinct()
    )
    missing_df = materialize(
        join_null_safe(events_df, existing_keys_df, EVENT_KEY, "left_anti").select(
            *RAW_COLUMNS
        )
    )
    # Use a new batch ID so the replay is append-only. Reruns are idempotent because they find no missing events.
    store.write_batch(missing_df, batch_id=secrets.randbits(63))
    return missing_df


def deduplicate_raw_events(raw_df: DataFrame) -> DataFrame:
    """Deduplicate on all event fields, keeping the earliest ingestion time and the number of copies."""
    return raw_df.groupBy(*EVENT_FIELDS).agg(
        bool_or("is_high_value").alias("is_high_value"),
        F.min("ingested_at").alias("ingested_at"),
        count("*").alias("copies"),
    )


def compact(raw_df: DataFrame, path: str) -> AppendTable:
    """Write deduplicated raw rows to a new table partitioned by event date. The path must be empty or not exist.

    The output is a raw store with a single batch, so ingestion can resume into it from its checkpoint.
    """
    if Location(raw_df.sparkSession, path).names():
        raise FileExistsError(f"{path} is not empty; compaction writes a new table")
    schema = f"{RAW_SCHEMA.toDDL()}, copies bigint, event_date date"
    table = AppendTable(
        raw_df.sparkSession, path, schema, ["event_date"], RAW_SORT_ORDER
    )
    table.write_batch(with_event_date(deduplicate_raw_events(raw_df)), batch_id=0)
    return table
