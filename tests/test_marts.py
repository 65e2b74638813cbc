"""Tests for mart builds, data quality checks and monitoring, using twelve rows with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from orderloom.functions.numbers import rounded_percent
from orderloom.plans import reconciliation, staging
from orderloom.plans.marts import sort_by_date_and_measure
from orderloom.queries.inputs import build_temp_marts
from tests.support import make_df, make_raw_row, collect_rows

MONDAY = datetime(2024, 1, 1, 9, 30)
WEDNESDAY = datetime(2024, 1, 3, 8)

_COLUMNS = "order_id user_id product_id product_name category quantity amount status city payment_method event_ts"
_ROWS = [
    ("o1", "u1", "P1", " Lamp ", "Home", 1, 499.99, "placed", " pune ", "UPI", MONDAY),
    (
        "o2",
        "u1",
        "P1",
        "Lamp",
        " Home",
        1,
        500,
        "delivered",
        "PUNE",
        "Net Banking",
        MONDAY,
    ),
    (
        "o2",
        "u1",
        "P1",
        "Lamp",
        " Home",
        1,
        500,
        "delivered",
        "PUNE",
        "Net Banking",
        MONDAY,
    ),
    (
        "o3",
        "u2",
        "P2",
        "Desk",
        "Home",
        2,
        2000,
        "cancelled",
        "Pune",
        "Credit Card",
        MONDAY,
    ),
    (
        "o4",
        "u2",
        "P3",
        "Drum",
        "Music",
        2,
        5000,
        "shipped",
        "Pune",
        "Debit Card",
        MONDAY,
    ),
    (
        "o5",
        "u1",
        "P3",
        "Drum",
        "Music",
        1,
        5000.01,
        "delivered",
        "Pune",
        "Credit Card",
        MONDAY,
    ),
    (
        "o6",
        "u3",
        "P4",
        "Harp",
        "Music",
        1,
        6000,
        "confirmed",
        "navi-mumbai",
        "COD",
        WEDNESDAY,
    ),
    (
        "o7",
        "u3",
        "P4",
        "Harp",
        "Music",
        1,
        4000.01,
        "placed",
        "navi-mumbai",
        None,
        WEDNESDAY,
    ),
    (None, "u4", "P1", "Lamp", "Home", 1, 100, "placed", "Pune", "UPI", MONDAY),
    ("o8", "u4", "P1", "Lamp", "Home", 1, 0, "placed", "Pune", "UPI", MONDAY),
    ("o9", "u4", "P1", "Lamp", "Home", 1, 100, "Placed", "Pune", "UPI", MONDAY),
    ("o10", "u4", "P1", "Lamp", "Home", 1, 100, "placed", "Pune", "UPI", None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(
        spark,
        "raw_orders",
        [
            make_raw_row(**dict(zip(_COLUMNS.split(), row, strict=True)))
            for row in _ROWS
        ],
    )


@pytest.fixture(scope="module")
def marts(raw):
    return build_temp_marts(raw)


def test_daily_revenue(marts):
    assert collect_rows(
        sort_by_date_and_measure(marts.read("mart_daily_revenue"), "gross_revenue")
    ) == [
        (
            date(2024, 1, 3),
            "Navi-Mumbai",
            "Music",
            2,
            1,
            Decimal("10000.01"),
            Decimal("5000.005"),
            2,
            1,
        ),
        (
            date(2024, 1, 1),
            "Pune",
            "Music",
            2,
            2,
            Decimal("10000.01"),
            Decimal("5000.005"),
            3,
            1,
        ),
        (
            date(2024, 1, 1),
            "Pune",
            "Home",
            2,
            1,
            Decimal("1499.99"),
            Decimal("499.996667"),
            3,
            0,
        ),
    ]


def test_order_funnel_counts_duplicate_row_twice(marts):
    assert sorted(
        collect_rows(marts.read("mart_order_funnel").drop("order_date", "city"))
    ) == [
        (
            "card",
            "high",
            3,
            0,
            0,
            1,
            1,
            1,
            Decimal("33.33"),
            Decimal("33.33"),
            Decimal("10000.01"),
        ),
        ("cash_on_delivery", "premium", 1, 0, 1, 0, 0, 0, 0, 0, 6000),
        ("digital", "low", 1, 1, 0, 0, 0, 0, 0, 0, Decimal("499.99")),
        ("digital", "mid", 1, 0, 0, 0, 2, 0, 200, 0, 1000),
        ("other", "high", 1, 1, 0, 0, 0, 0, 0, 0, Decimal("4000.01")),
    ]


def test_top_products_assigns_same_rank_to_ties(marts):
    assert sorted(
        collect_rows(marts.read("mart_top_products").drop("product_id", "category"))
    ) == [
        ("Desk", 1, 0, 0, None, 1, 100, 4, 2),
        ("Drum", 2, Decimal("10000.01"), 3, Decimal("5000.005"), 0, 0, 1, 1),
        ("Harp", 2, Decimal("10000.01"), 2, Decimal("5000.005"), 0, 0, 1, 1),
        ("Lamp", 2, Decimal("1499.99"), 3, Decimal("499.996667"), 0, 0, 3, 1),
    ]


def test_revenue_bridge_reconciles_gross_to_booked_revenue(spark):
    rows = [
        make_raw_row(order_id="kept", amount=100),
        make_raw_row(order_id="kept", amount=90),
        make_raw_row(order_id="kept", amount=100, status="shipped"),
        make_raw_row(order_id="lost", amount=7),
        make_raw_row(order_id="lost", amount=7, status="cancelled"),
    ]
    bridge_df = reconciliation.revenue_bridge(
        staging.stage_orders(make_df(spark, "raw_orders", rows))
    )
    assert bridge_df.drop("order_date").first().asDict() == {
        "gross_revenue": 297,
        "resent_amount": 90,
        "later_steps_amount": 100,
        "cancelled_amount": 7,
        "booked_revenue": 100,
        "booked_orders": 1,
    }


def test_rounded_percent_rounds_half_up(spark):
    assert collect_rows(spark.range(1).select(rounded_percent(lit(23), lit(160)))) == [
        (Decimal("14.38"),)
    ]


def test_views_are_queryable_and_staging_is_idempotent(spark, raw):
    staged_df, _ = staging.register_views(raw)
    assert collect_rows(staging.stage_orders(staged_df)) == collect_rows(
        spark.sql("SELECT * FROM stg_orders")
    )
    weekday_counts_df = spark.sql(
        "SELECT day_of_week, count(*) FROM int_orders_enriched GROUP BY ALL"
    )
    assert dict(collect_rows(weekday_counts_df)) == {"Monday   ": 6, "Wednesday": 2}
