"""Tests that streaming results are independent of micro-batch boundaries, restarts and crashes."""

import threading
from pathlib import Path

import pytest
from orderloom.jobs.full_run import run_full_pipeline
from orderloom.plans.events import decode_messages, stamp_ingestion
from orderloom.plans.staging import enrich_orders, stage_orders
from orderloom.queries.inputs import raw_orders
from orderloom.sources.dataset import read_table
from orderloom.sources.tables import hash_bucket
from orderloom.sources.topic import FolderTopic
from orderloom.streaming import alerts, dashboards, order_state, routing
from orderloom.streaming.events import with_event_watermark
from tests.support import (
    at,
    make_df,
    make_message,
    with_offsets,
    make_raw_row,
    collect_rows,
    corrupt_files,
)

BOUNDED_STATE_JOBS = (
    "stream_dedup_within_watermark",
    "stream_customer_sessions",
    "stream_revenue_windows",
    "stream_unconfirmed_orders",
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic")).create()


def send(topic, *messages):
    topic.append(
        make_df(
            topic.spark, "order_messages", with_offsets(messages, topic.read().count())
        ).coalesce(1)
    )


def delete_last_commit(job):
    """Delete commit markers to simulate a crash immediately after the job's last write."""
    commit_files = Path(job.checkpoint, "commits").glob(
        f"*{job.last_committed_batch()}*"
    )
    for file in [*commit_files, *Path(job.folder).glob("held/*/_done")]:
        file.unlink()


def raise_connection_error(*_):
    raise ConnectionError


def test_late_confirmation_suppresses_alert_and_overdue_alert_is_persisted(
    spark, topic, tmp_path
):
    send(topic, make_message(partition=1))
    send(topic, make_message(order_id="o2", event_ts=at(60)))
    send(topic, make_message(partition=1, status="confirmed", event_ts=at(5)))
    job = alerts.UnconfirmedOrders(spark, str(tmp_path / "job"))
    job.drain(topic, limit=1)
    assert job.table.is_empty()

    send(topic, make_message(order_id="o3", event_ts=at(105)))
    job.drain(topic)
    assert (
        collect_rows(job.table.read(), "order_id"),
        collect_rows(job.held(), "order_id"),
    ) == ([("o2",)], [("o3",)])

    send(
        topic,
        make_message(order_id="o2", partition=2, status="shipped", event_ts=at(90)),
    )
    job.drain(topic)
    assert job.table.read().collect() == []


def test_batch_without_revenue_leaves_dashboard_unchanged(spark, topic, tmp_path):
    for status in ("cancelled", "placed", "cancelled", "shipped"):
        send(topic, make_message(status=status))
    job = dashboards.DailyRevenue(spark, str(tmp_path / "job"))
    job.drain(topic, limit=1)
    assert collect_rows(
        job.result(), "event_count", "total_orders", "gross_revenue"
    ) == [(2, 1, 200)]


def test_order_state_table_has_latest_status_after_each_batch(spark, topic, tmp_path):
    job = order_state.OrderState(
        spark, str(tmp_path / "job"), make_df(spark, "raw_orders", [make_raw_row()])
    )
    late_event = make_message(status="confirmed", event_ts=at(-40 * 24 * 60))
    for batch, expected in [
        (
            [
                make_message(status="shipped", event_ts=at(5)),
                make_message(order_id="o2"),
            ],
            ["shipped", "placed"],
        ),
        (
            [late_event, make_message(order_id="o2", status="cancelled")],
            ["shipped", "cancelled"],
        ),
    ]:
        send(topic, *batch)
        job.drain(topic)
        assert sorted(collect_rows(job.table.read(), "order_id", "status")) == list(
            zip(["o1", "o2"], expected)
        )


def test_single_order_batch_reads_only_its_bucket(spark, topic, tmp_path):
    raw_df = make_df(
        spark,
        "raw_orders",
        [make_raw_row(order_id=f"k{n}", user_id=f"k{n}") for n in range(40)],
    )
    (bucket_id,) = (
        raw_df.where("order_id = 'k1'").select(hash_bucket("order_id", 4)).first()
    )
    state_job = order_state.OrderState(
        spark, str(tmp_path / "states"), raw_df, buckets=4
    )
    alert_job = alerts.HighValueAlerts(
        spark,
        str(tmp_path / "large"),
        make_df(spark, "user_profiles", []),
        raw_df,
        buckets=4,
    )
    corrupt_files(tmp_path.glob(f"states/table/shelf=[!{bucket_id}]*/*.parquet"))
    corrupt_files(tmp_path.glob(f"large/customers/bucket=[!{bucket_id}]/*.parquet"))
    send(topic, make_message(order_id="k1", user_id="k1", amount=6000))
    for job in (state_job, alert_job):
        job.drain(topic)
    assert ("k1", 6000) in collect_rows(
        state_job.table.read(only=[f"{bucket_id}_2024-03"]), "order_id", "amount"
    )
    assert collect_rows(alert_job.result(), "previous_max_amount") == [(100,)]


def test_deduplication_state_stores_only_event_keys(spark, topic, tmp_path):
    send(topic, make_message())
    job = routing.DistinctEvents(spark, str(tmp_path / "job"))
    job.drain(topic)
    state = str(spark.read.format("statestore").load(job.checkpoint).collect())
    assert (
        "o1" in state
        and "Lamp" not in state
        and collect_rows(job.result(), "product_name") == [("Lamp",)]
    )


def test_staging_and_enrichment_support_streaming_input(spark, topic, tmp_path):
    send(topic, make_message(city=" navi-mumbai"), make_message(status="Placed"))
    enriched = enrich_orders(
        stage_orders(
            stamp_ingestion(with_event_watermark(decode_messages(topic.stream())))
        )
    )
    writer = enriched.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.start(str(tmp_path / "rows"), "parquet").awaitTermination()
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "rows")), "city", "value_bucket"
    ) == [("Navi-Mumbai", "low")]
