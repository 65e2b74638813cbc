"""Tests that approximate aggregations match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from orderloom.queries import estimates, streams
from tests.support import collect_rows, collect_sql_rows


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_shop):
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_shop


def is_within_tolerance(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_unique_customers(spark, data_dir):
    exact = collect_sql_rows(
        data_dir,
        """
        SELECT grain, CASE grain WHEN 'day' THEN order_date WHEN 'week' THEN date_trunc('week', order_date)::DATE
                                 WHEN 'month' THEN date_trunc('month', order_date)::DATE END,
               category, count(DISTINCT user_id)
        FROM $successful_rows, unnest(['day', 'week', 'month', 'all']) AS grains(grain)
        WHERE user_id IS NOT NULL GROUP BY ALL
        """,
    )
    approx = {
        row[:3]: row[3]
        for row in collect_rows(estimates.approx_unique_customers(spark, data_dir))
    }
    assert approx.keys() == {row[:3] for row in exact}
    assert all(
        approx[row[:3]] >= 1 and is_within_tolerance(approx[row[:3]], row[3])
        for row in exact
    )


def test_amount_quantiles(spark, data_dir):
    amounts = dict(
        collect_sql_rows(
            data_dir,
            "SELECT category, list_sort(list(amount)) FROM $successful_rows GROUP BY 1",
        )
    )
    approx = collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert len(approx) == 6 * len(amounts)
    for category, percentile, count, amount in approx:
        min_rank = bisect_left(amounts[category], amount) + 1
        max_rank = bisect_right(amounts[category], amount)
        rank_tolerance = 0.002 * count + 1
        assert count == len(amounts[category]) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_heavy_hitters(spark, data_dir):
    exact = set()
    for column in ("user_id", "product_id", "city"):
        counts = Counter(
            collect_sql_rows(
                data_dir, f"SELECT {column} FROM raw_orders WHERE {column} IS NOT NULL"
            )
        )
        non_null_count = counts.total()
        exact |= {
            (column, value, count)
            for (value,), count in counts.items()
            if count * 100 >= non_null_count
        }
    assert set(collect_rows(estimates.approx_heavy_hitters(spark, data_dir))) == exact


def test_category_overlap(spark, data_dir):
    customers = defaultdict(set)
    for category, user_id in collect_sql_rows(
        data_dir, "SELECT category, user_id FROM $successful_rows"
    ):
        if category is not None and user_id is not None:
            customers[category].add(user_id)
    approx = collect_rows(estimates.approx_category_overlap(spark, data_dir))
    assert sorted(row[:2] for row in approx) == list(combinations(sorted(customers), 2))
    for left, right, union_size, intersection_size in approx:
        exact_union = len(customers[left] | customers[right])
        assert 0 <= intersection_size <= union_size
        assert is_within_tolerance(union_size, exact_union) and is_within_tolerance(
            intersection_size, len(customers[left] & customers[right]), exact_union
        )


def test_streaming_active_customers(spark, data_dir):
    exact = collect_sql_rows(
        data_dir,
        """
        SELECT date_trunc('hour', event_ts), count(*), count(DISTINCT user_id), count(DISTINCT order_id)
        FROM $decoded_messages WHERE is_valid AND status <> 'cancelled' GROUP BY 1
        """,
    )
    approx = collect_rows(streams.stream_approx_active_customers(spark, data_dir))
    for approx_row, exact_row in zip(sorted(approx), sorted(exact), strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert is_within_tolerance(approx_row[2], exact_row[2]) and is_within_tolerance(
            approx_row[3], exact_row[3]
        )
