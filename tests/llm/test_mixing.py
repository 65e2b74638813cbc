import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when

from orderloom.llm.mixing import apply_mix, mix_sources, plan_mix
from orderloom.llm.queries import source_mix
from tests.llm.support import (
    PYTHON_OPERATOR_PATTERN,
    assert_columns_pass_through,
    make_documents_df,
    edge_case_documents,
    sample_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = [name for name in names if name not in capped]
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[name] for name in uncapped),
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if size_per_weight * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return {
                name: float(capped.get(name, size_per_weight * weights[name]))
                for name in names
            }
        capped |= newly_capped


def make_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.usefixtures("small_limits")
class TestWithManySources:
    def test_redistributes_excess_until_no_source_exceeds_its_cap(self, spark):
        sizes = {f"s{index}": int(1.12**index) for index in range(70)} | {
            None: 40,
            "": 0,
            "😀": 900,
            "￮": 7,
        }
        docs = make_corpus_df(
            spark,
            [
                (doc_id, "w " * size, name)
                for doc_id, (name, size) in enumerate(sizes.items())
            ],
        )
        assert_same_rows(
            collect_rows(plan_mix(docs, (1, 2, 3)), "source", "target"),
            compute_redistributed_targets(sizes).items(),
        )

    def test_fractional_rate_is_probability_of_extra_copy_regardless_of_partitioning(
        self, spark
    ):
        source = when(col("id") < 3000, "big").when(col("id") < 4000, "unwanted")
        base_df = (
            spark.range(5000)
            .select("id", lit("w"), source)
            .toDF("doc_id", "text", "source")
        )
        docs = with_conflicting_columns(base_df)
        plan = plan_mix(docs, {"big": 1, None: 1})
        mixed = collect_rows(apply_mix(docs, plan), "source", "doc_id", "copy")
        copies = Counter((source, copy) for source, _, copy in mixed)
        assert copies.keys() == {("big", 1), (None, 1), (None, 2), (None, 3)}
        assert (
            copies[None, 2] == 1000
            and abs(copies[None, 3] - 500) < 60
            and abs(copies["big", 1] - 2500) < 80
        )
        assert_same_rows(
            collect_rows(
                apply_mix(docs.repartition(3), plan), "source", "doc_id", "copy"
            ),
            mixed,
        )
        assert set(
            collect_rows(apply_mix(docs, plan, seed=1), "source", "doc_id", "copy")
        ) != set(mixed)


def test_report_has_exact_targets_and_sampled_sizes_within_tolerance(spark, data_root):
    report = source_mix(spark, str(data_root / "sf0.01"))
    docs_by_id = {
        doc_id: (len(split_words(text)), source)
        for doc_id, text, source in sample_documents(data_root, "source")
    }
    sizes = Counter()
    sum_squares = Counter()
    sampled_sizes = Counter()
    for size, source in docs_by_id.values():
        sizes[source] += size
        sum_squares[source] += size**2
    targets = compute_redistributed_targets(sizes)
    rows = report.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    for row in rows:
        size, source = docs_by_id[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        rate = targets[source] / sizes[source]
        assert row.taken in (size * math.floor(rate), size * math.ceil(rate))
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source])
        <= 2 * math.sqrt(sum_squares[source])
        for source in sizes
    )
    assert not re.search(PYTHON_OPERATOR_PATTERN, get_physical_plan(report))


def test_single_source_samples_each_edge_case_row_once(spark):
    docs = make_documents_df(spark, edge_case_documents()).withColumn(
        "source", lit(None).cast("string")
    )
    assert_same_rows(collect_rows(mix_sources(docs, (1, 2, 3))), collect_rows(docs))


def test_caps_upsampling_when_scale_exceeds_source_capacity(spark):
    docs = make_corpus_df(
        spark, [(1, "a b", "x"), (2, "c", "y"), (3, None, "wordless")]
    )
    assert Counter(collect_rows(mix_sources(docs, (1, 2), scale=10), "doc_id")) == {
        (1,): 3,
        (2,): 3,
    }


def test_handles_conflicting_columns_empty_input_and_invalid_weights(spark):
    docs = with_conflicting_columns(
        make_corpus_df(spark, [(1, "a", "x")]),
        "target",
        "copy",
        "document",
        "source_key",
    )
    assert_columns_pass_through(mix_sources(docs, (1,)), docs)
    assert mix_sources(make_corpus_df(spark, []), (1,)).collect() == []
    with pytest.raises(ValueError):
        plan_mix(docs, (1, -1))
