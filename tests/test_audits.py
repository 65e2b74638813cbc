"""Tests for lineage, drift and report checks against hand-computed results."""

import pytest
from orderloom.plans.drift import value_drift
from orderloom.plans.lineage import message_lineage
from tests.support import (
    at,
    make_df,
    make_message,
    with_offsets,
    make_raw_row,
    collect_rows,
)

DAY = 24 * 60


def make_rows_for_day(day, *values):
    return [
        make_raw_row(ingested_at=at(day * DAY), city=city, quantity=quantity)
        for city, quantity in values
    ]


def compute_drift(spark, rows):
    drift_df = value_drift(
        make_df(spark, "raw_orders", rows), texts=["city"], numbers=["quantity"]
    )
    return {
        ((day - at().date()).days, column): tuple(metrics)
        for day, column, *metrics in collect_rows(drift_df)
    }


def test_lineage_traces_each_message_to_its_last_layer(spark):
    messages = [
        make_message(at(), event_ts=at(0, 2)),
        make_message(at(), event_ts=at(0, 1), amount=7, city=" new delhi"),
        make_message(at(), event_ts=None),
        make_message(at(0.5), status="cancelled"),
        make_message(order_id=None),
        make_message(order_id=None),
        make_message(order_id=""),
        make_message(order_id="o2", status="Placed"),
        make_message(order_id="o2"),
    ]
    lineage_df = message_lineage(
        make_df(spark, "order_messages", with_offsets(messages))
    )
    assert collect_rows(
        lineage_df.orderBy("msg_offset"), "kept_offset", "last_layer", "city", "revenue"
    ) == [
        (1, "topic", None, None),
        (1, "marts", "New Delhi", 7),
        (1, "topic", None, None),
        (3, "marts", "Pune", 0),
        (4, "raw", None, None),
        (4, "topic", None, None),
        (6, "marts", "Pune", 100),
        (7, "raw", None, None),
        (7, "topic", None, None),
    ]


def test_drift_compares_proportions_for_strings_and_cdfs_for_numbers(spark):
    baseline = make_rows_for_day(
        0, ("a", 1), ("c", 3), ("c", 3), ("e", 5), (None, None)
    )
    rows = baseline + make_rows_for_day(1, ("b", 2), ("e", 5))
    assert compute_drift(spark, rows) == {
        (1, "city"): (2, 4, 0.75),
        (1, "quantity"): (2, 4, 0.25),
    }


def test_drift_uses_28_day_baseline_and_is_exactly_zero_for_equal_distributions(spark):
    values = [("a", 1)] + [("b", 2)] * 2 + [("c", 3)] * 7
    rows = (
        make_rows_for_day(0, *values * 3)
        + make_rows_for_day(28, *values)
        + make_rows_for_day(57, *values)
        + make_rows_for_day(58, ("A", None))
    )
    assert compute_drift(spark, rows) == {
        (28, "city"): (10, 30, 0),
        (28, "quantity"): (10, 30, 0),
        (58, "city"): (1, 10, 1),
    }
    with pytest.raises(ValueError, match="at least one day"):
        value_drift(make_df(spark, "raw_orders", rows), baseline_days=0)
