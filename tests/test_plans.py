"""Tests that physical plans include the optimizations needed at scale."""

import re

import pytest

from orderloom.plans import marts, staging
from orderloom.queries import all_queries
from orderloom.queries.inputs import staged_orders
from tests.support import get_physical_plan

QUERIES = all_queries()


def test_revenue_mart_pushes_down_filters_and_prunes_columns(spark, awkward_shop):
    plan = get_physical_plan(
        marts.daily_revenue(staging.enrich_orders(staged_orders(spark, awkward_shop)))
    )
    (pushed_filters,), (read_schema,) = re.findall(
        "PushedFilters: (.*)", plan
    ), re.findall("ReadSchema: (.*)", plan)
    assert all(
        f"({name}" in pushed_filters
        for name in ("order_id", "event_ts", "amount", "status")
    )
    assert not any(
        name in read_schema
        for name in ("product_name", "unit_price", "payment_method", "ingested_at")
    )


@pytest.mark.parametrize("name", ["enrich_orders", "segment_orders", "check_not_null"])
def test_row_level_models_avoid_shuffles_and_python_udfs(spark, awkward_shop, name):
    assert not re.search(
        "Exchange|Python", get_physical_plan(QUERIES[name](spark, awkward_shop))
    )


def test_status_history_shuffles_once_without_skew(spark, data_root):
    plan = get_physical_plan(
        QUERIES["order_status_history"](spark, str(data_root / "sf0.01"))
    )
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize("name", ["top_cities", "top_n_products"])
def test_top_n_queries_apply_limit_per_partition(spark, awkward_shop, name):
    assert "TakeOrderedAndProject" in get_physical_plan(
        QUERIES[name](spark, awkward_shop)
    )
