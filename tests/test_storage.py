"""Tests for table storage: lossless round trips, partition pruning and idempotent writes."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from orderloom.jobs import upkeep
from orderloom.jobs.incremental import IncrementalRevenue, filter_by_event_dates
from orderloom.schema import RAW_COLUMNS
from orderloom.sources import scratch
from orderloom.sources.database import Database, DatabaseTable
from orderloom.sources.raw_store import RawStore, scan_raw, slice_raw
from orderloom.sources.tables import MergeTable, PartitionedTable
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_message,
    with_offsets,
    get_physical_plan,
    make_raw_row,
    collect_rows,
    corrupt_files,
)

DAY = 24 * 60


def make_raw_df(spark, *rows):
    return make_df(spark, "raw_orders", rows).select(*RAW_COLUMNS)


def test_database_writes_are_lossless_and_idempotent(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_row(
            city="",
            user_id=None,
            product_name=" É𝒜\t ",
            event_ts=datetime(2023, 10, 29, 1, 30, 0, 1),
        ),
        make_raw_row(amount=None, quantity=None, event_ts=None, ingested_at=at(DAY)),
    )
    table = DatabaseTable.from_settings(spark)
    table.create()
    assert table.read().count() == 0
    for batch_id, batch_df in [
        (0, raw_df),
        (1, raw_df.limit(0)),
        (2, raw_df),
        (2, raw_df),
        (0, raw_df),
    ]:
        table.write_batch(batch_df, batch_id)
    table.create()
    assert_same_rows(
        collect_rows(scan_raw(spark, table.database.url)), collect_rows(raw_df) * 2
    )
    timestamp_predicate = """"event_ts" = TIMESTAMP('2023-10-29 01:30:00.000001')"""
    assert (
        table.database.number(
            f"SELECT COUNT(*) FROM raw_orders WHERE {timestamp_predicate}"
        )
        == 2
    )


def test_database_timestamps_are_independent_of_jvm_timezone(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    table = DatabaseTable.from_settings(spark)
    dst_gap_df = make_raw_df(
        spark, make_raw_row(event_ts=datetime(2024, 3, 31, 2, 30, 59, 999999))
    )
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Europe/Berlin"))
    try:
        table.create()
        table.write_batch(dst_gap_df, 0)
        assert collect_rows(table.read()) == collect_rows(dst_gap_df)
    finally:
        timezone_cls.setDefault(original_timezone)


def test_length_limited_table_rejects_whole_batch_and_defaults_ingested_at(spark):
    database = replace(
        Database.from_settings(spark),
        properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    )
    table = DatabaseTable(database, limit_text=True)
    table.create()
    with pytest.raises(ValueError, match="too long"):
        table.write_batch(
            make_raw_df(spark, make_raw_row(), make_raw_row(city="x" * 51)), 0
        )
    with pytest.raises(
        Py4JJavaError, match="truncation"
    ), database.transaction() as statement:
        statement.execute(f"""INSERT INTO raw_orders ("city") VALUES ('{"𝒜" * 51}')""")
    table.write_batch(make_raw_df(spark, make_raw_row(city=None)), 0)
    with database.transaction() as statement:
        statement.execute("""INSERT INTO raw_orders ("order_id") VALUES ('by hand')""")
    assert sorted(
        collect_rows(table.read().dropna(subset="ingested_at"), "order_id")
    ) == [("by hand",), ("o1",)]


def test_replayed_batch_overwrites_only_its_own_rows(spark, tmp_path):
    store = RawStore(spark, str(tmp_path))
    store.write_batch(
        make_raw_df(
            spark,
            make_raw_row(order_id="early"),
            make_raw_row(order_id="undated", event_ts=None),
        ),
        1,
    )
    for _ in range(2):
        store.write_batch(make_raw_df(spark, make_raw_row(order_id="late")), 2)
    assert sorted(collect_rows(store.read(), "order_id", "batch_id")) == [
        ("early", 1),
        ("late", 2),
        ("undated", 1),
    ]


def test_slice_raw_prunes_partitions_and_pushes_down_filters(spark, tmp_path):
    RawStore(spark, str(tmp_path)).write_batch(
        make_raw_df(spark, *(make_raw_row(event_ts=at(n * DAY)) for n in range(3))), 0
    )
    corrupt_files(tmp_path.glob("event_date=2024-03-27/*/*.parquet"))
    slice_df = slice_raw(
        scan_raw(spark, str(tmp_path)),
        at(1),
        datetime(2024, 3, 27),
        ["placed"],
        ["Pune"],
    )
    assert collect_rows(slice_df, "event_ts") == [(at(DAY),)]
    assert all(
        name in get_physical_plan(slice_df).split("PushedFilters")[1]
        for name in ("event_ts", "status", "city")
    )


def test_interrupted_merge_recovers_without_double_counting(
    spark, tmp_path, monkeypatch
):
    table = MergeTable(
        spark, str(tmp_path), "key string, total bigint, day date", "day"
    )
    increments_df = spark.sql(
        "SELECT string(NULL) AS key, 1L AS total, DATE '2024-03-25' AS day"
    )
    table.add(increments_df, 0, ["key"])

    def replace_then_fail(self, rows):
        original_replace(self, rows)
        raise ConnectionError

    original_replace = PartitionedTable.replace_partitions
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(PartitionedTable, "replace_partitions", replace_then_fail)
        table.add(increments_df, 1, ["key"])
    table.add(increments_df, 1, ["key"])
    assert collect_rows(table.read()) == [(None, 2, date(2024, 3, 25))]


def test_merge_is_idempotent_and_does_not_sum_running_totals(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), "total bigint, so_far bigint, day date", "day"
    )
    for batch_id, running_total in [(0, 5), (0, 5), (1, 8), (1, 8)]:
        increments_df = spark.sql(
            f"SELECT 1L AS total, {running_total}L AS so_far, DATE '2024-03-25' AS day"
        )
        table.add(increments_df, batch_id, keys=[], running=["so_far"])
    assert collect_rows(table.read(), "total", "so_far") == [(2, 8)]


def test_read_lists_only_requested_partitions(spark, tmp_path):
    store = RawStore(spark, str(tmp_path))
    store.write_batch(
        make_raw_df(spark, *(make_raw_row(event_ts=at(n * DAY)) for n in range(3))), 7
    )
    pruned_df = store.read(only=["2024-03-26", "2030-01-01"])
    assert collect_rows(pruned_df, "event_date", "batch_id") == [(date(2024, 3, 26), 7)]
    assert len(pruned_df.inputFiles()) == 1
    assert store.read(only=[]).count() == 0


def test_incremental_load_is_idempotent_and_preserves_unaffected_partitions(
    spark, tmp_path
):
    raw_df = make_raw_df(
        spark,
        make_raw_row(order_id="o1"),
        make_raw_row(order_id="o2", event_ts=at(DAY)),
        make_raw_row(
            order_id="o2", event_ts=at(DAY), status="shipped", ingested_at=at(9 * DAY)
        ),
    )
    mart = IncrementalRevenue(spark, str(tmp_path))
    mart.apply(raw_df, until=at(1))
    original_files = set(tmp_path.glob("order_date=2024-03-25/*"))
    mart.apply(raw_df)
    mart.apply(raw_df)
    stored_rows = collect_rows(
        mart.table.read(), "total_orders", "gross_revenue", "last_load"
    )
    assert sorted(stored_rows) == [(1, 100, 1), (1, 200, 2)]
    assert set(tmp_path.glob("order_date=2024-03-25/*")) == original_files
    assert mart.last_load().until == at(9 * DAY).replace(tzinfo=UTC) + timedelta(
        microseconds=1
    )


def test_incremental_load_skips_unaffected_raw_store_partitions(spark, tmp_path):
    store = RawStore(spark, str(tmp_path / "raw rows"))
    mart = IncrementalRevenue(spark, str(tmp_path / "mart"))
    store.write_batch(
        make_raw_df(spark, make_raw_row(), make_raw_row(event_ts=at(DAY))), 0
    )
    mart.apply(store)
    corrupt_files(tmp_path.glob("raw rows/event_date=2024-03-25/*/*.parquet"))
    store.write_batch(
        make_raw_df(
            spark,
            *(make_raw_row(event_ts=at(DAY), ingested_at=at(n * DAY)) for n in (2, 4)),
        ),
        1,
    )
    for cutoff in (at(3 * DAY), None, None):
        mart.apply(store, cutoff)
    assert sorted(collect_rows(mart.table.read(), "gross_revenue", "last_load")) == [
        (100, 1),
        (300, 3),
    ]


def test_event_date_filter_is_pushed_down_for_unpartitioned_table(spark, awkward_shop):
    dates = ["2024-01-01", "2024-03-22", "2024-03-23"]
    df = filter_by_event_dates(
        scan_raw(spark, f"{awkward_shop}/raw_orders.parquet"), dates
    )
    assert (
        get_physical_plan(df)
        .split("PushedFilters")[1]
        .splitlines()[0]
        .count("GreaterThanOrEqual(event_ts")
        == 2
    )
    assert {
        event_ts.date().isoformat() for (event_ts,) in collect_rows(df, "event_ts")
    } == set(dates)


def test_replay_missing_events_is_idempotent(spark, tmp_path):
    store = RawStore(spark, str(tmp_path))
    store.write_batch(make_raw_df(spark, make_raw_row(status=None)), 0)
    messages = make_df(
        spark,
        "order_messages",
        with_offsets([make_message(status=None, amount=7), make_message(amount=8)]),
    )
    assert collect_rows(upkeep.replay_missing_events(messages, store), "amount") == [
        (8,)
    ]
    assert upkeep.replay_missing_events(messages, store).count() == 0
    assert sorted(collect_rows(store.read(), "amount")) == [(8,), (100,)]


def test_compaction_writes_one_file_per_small_partition_and_never_overwrites(
    spark, tmp_path
):
    raw_df = make_raw_df(
        spark, *(make_raw_row(order_id=f"o{n % 20}") for n in range(60))
    ).repartition(4)
    assert (
        collect_rows(upkeep.compact(raw_df, str(tmp_path)).read(), "copies")
        == [(3,)] * 20
    )
    assert len(list(tmp_path.glob("event_date=*/*/*.parquet"))) == 1
    with pytest.raises(FileExistsError):
        upkeep.compact(raw_df, str(tmp_path))


def test_scratch_context_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.own_scratch(spark):
        inner_file = scratch.materialize(spark.range(1)).inputFiles()[0]
        assert scratch.get_checkpoint_dir(spark) in inner_file
    assert not Path(inner_file.removeprefix("file://")).exists()
    assert collect_rows(outer_df.agg(F.sum("id"))) == [(3,)]
