"""Tests that skew-aware operators return the same results as their naive equivalents."""

import random
from collections import Counter
from itertools import pairwise, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from orderloom.operators import ordered
from orderloom.operators.baskets import Baskets
from orderloom.operators.graph import connected_components, salt_links, page_rank
from orderloom.operators.joins import join_lookup
from orderloom.sources.scratch import own_scratch, new_scratch_path
from tests.support import assert_same_rows, get_physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("small_limits")


def table(spark, names, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(names, zip(*rows, strict=True), strict=True)))
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with about a third of its rows on one hot key and a sixth on the null key."""
    rng = random.Random(1)
    keys = ["hot", "hot", None]
    rows = [
        (rng.choice([*keys, *[f"k{rng.randrange(200)}"] * 3]), index, rng.randrange(9))
        for index in range(3000)
    ]
    return table(spark, ["key", "place", "value"], rows)


def test_sliced_windows_match_native_window_functions(spark, skewed):
    groups = ordered.ordered_groups(skewed, ["key"], ["place"])
    windowed = groups.measure(
        number=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        highest=ordered.running_max("value"),
        total=ordered.group_sum("value"),
        before=ordered.lag_value("value"),
        after=ordered.lead_value("value"),
    )
    expected_df = spark.sql(
        """
        SELECT *, row_number() OVER w AS a, sum(value) OVER w AS b, max(value) OVER w AS c,
               sum(value) OVER (PARTITION BY key) AS d, lag(value) OVER w AS e, lead(value) OVER w AS f
        FROM {rows} WINDOW w AS (PARTITION BY key ORDER BY place)
        """,
        rows=skewed,
    )
    assert "_slice" in get_physical_plan(windowed.rows)
    assert_same_rows(collect_rows(windowed.rows), collect_rows(expected_df))


def test_hot_key_is_distributed_across_partitions(skewed):
    numbered_df = (
        ordered.ordered_groups(skewed, ["key"], ["place"])
        .measure(number=ordered.row_number())
        .rows
    )
    skewed.sparkSession.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    try:
        row_counts = Counter(
            collect_rows(
                numbered_df.select(spark_partition_id().alias("task"), "number"), "task"
            )
        )
    finally:
        skewed.sparkSession.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(row_counts.values()) < 3000 / 3


def test_plan_stays_small_with_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr(ordered, "SLICES_PER_PARTITION", 1000)
    numbered_df = (
        ordered.ordered_groups(spark.range(20_000), [], ["id"])
        .measure(place=ordered.row_number())
        .rows
    )
    assert len(get_physical_plan(numbered_df)) < 20_000
    assert numbered_df.where(col("place") == col("id") + 1).count() == 20_000


def test_rank_handles_ties_across_slices(spark, skewed):
    ranked_df = ordered.with_rank(skewed, "rank", [], col("value"), ["place"])
    expected_df = spark.sql(
        "SELECT *, rank() OVER (ORDER BY value) AS rank FROM {rows}", rows=skewed
    )
    assert_same_rows(collect_rows(ranked_df), collect_rows(expected_df))


def test_salted_lookup_join_matches_left_join(spark, skewed):
    lookup_df = table(
        spark, ["key", "label"], [("hot", "h"), ("k1", "one"), (None, "never matches")]
    )
    joined_df = join_lookup(skewed, lookup_df.hint("merge"), "key")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", "left"))
    )


@pytest.mark.parametrize(("label_length", "is_salted"), [(10, False), (1000, True)])
def test_lookup_is_salted_only_when_too_large_to_broadcast(
    spark, skewed, label_length, is_salted
):
    lookup_df = table(spark, ["key", "label"], [("hot", "x" * label_length)])
    assert (
        "_salt" in get_physical_plan(join_lookup(skewed, lookup_df, "key"))
    ) == is_salted


@pytest.mark.parametrize(
    ("customers", "widths"),
    [(40, [1, 2, 3, 5, 6, 7, 25, 30]), (3000, [6] * 20 + [7]), (600, [2, 3, 8, 9, 30])],
)
def test_co_purchase_counts_are_exact_for_large_baskets(spark, customers, widths):
    rng = random.Random(2)
    products = [f"P{index:02}" for index in range(30)]
    baskets = {
        f"u{user}": rng.sample(products, rng.choice(widths))
        for user in range(customers)
    }
    for user in list(baskets)[::3]:
        baskets[user] = sorted({*baskets[user], "P00"})
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    expected = []
    for product in products:
        co_purchases = sorted(
            (-n, other)
            for (item, other), n in pair_counts.items()
            if item == product and n >= 2
        )
        expected += [
            (product, other, -neg_count, rank)
            for rank, (neg_count, other) in enumerate(co_purchases[:3], 1)
        ]
    purchases = table(
        spark,
        ["user_id", "product_id"],
        [(user, item) for user in baskets for item in baskets[user]],
    )
    assert_same_rows(
        collect_rows(Baskets(purchases).top_partners(k=3, min_shared=2)), expected
    )


def test_hot_product_lookups_are_distributed_across_partitions(spark):
    purchases = table(
        spark,
        ["user_id", "product_id"],
        [(user, item) for user in range(2100) for item in range(7)],
    )
    pairs = table(
        spark, ["product_id", "other_product_id"], [(0, other) for other in range(1, 7)]
    )
    lookups = (
        Baskets(purchases)
        .with_masks(pairs)
        .select(spark_partition_id().alias("task"), "mask")
    )
    row_counts = Counter(collect_rows(lookups, "task"))
    assert (
        row_counts.total() == 6 * 33
        and max(row_counts.values()) < row_counts.total() / 3
    )


def test_connected_components_converges_on_long_chain(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [*zip(chain, chain[1:], strict=False), (101, 100), (100, 101), (200, 200)]
    components_df = connected_components(table(spark, ["source", "target"], edges))
    assert dict(collect_rows(components_df)) == dict.fromkeys(range(1, 40), 0) | {
        101: 100
    }


def test_connected_components_cleans_up_intermediate_tables(spark):
    with own_scratch(spark):
        scratch_dir = Path(new_scratch_path(spark, "unused")).parent
        components_df = connected_components(
            table(spark, ["source", "target"], list(pairwise(range(4))))
        )
        assert len(list(scratch_dir.iterdir())) == 1
        assert dict(collect_rows(components_df)) == {1: 0, 2: 0, 3: 0}


def test_hub_edges_are_distributed_across_salts(spark):
    edges = [
        *((hub, node) for hub in (0, None) for node in range(1, 101)),
        (1, 0),
        (1, None),
    ]
    salted = collect_rows(
        salt_links(table(spark, ["source", "target"], edges)),
        "source",
        "target",
        "lane",
        "lanes",
    )
    assert_same_rows([row[:2] for row in salted], edges)
    assert max(Counter((source, salt) for source, _, salt, _ in salted).values()) < 10
    assert all(
        num_salts == (50 if target in (0, None) else 1)
        for _, target, _, num_salts in salted
    )


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 5)]
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(5, 1 / 5)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    ranks_df = page_rank(
        spark.range(5).toDF("node"),
        table(spark, ["source", "target", "weight"], edges),
        iterations=7,
    )
    assert_same_rows(collect_rows(ranks_df), enumerate(scores.tolist()))
