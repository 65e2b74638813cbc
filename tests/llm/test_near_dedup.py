import random
from itertools import combinations

import pytest

from orderloom.llm import neighbourhoods
from orderloom.llm.definitions import NEAR_DUPLICATES
from orderloom.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from orderloom.llm.queries import near_duplicates
from tests.llm.support import (
    assert_columns_pass_through,
    assert_matches_sql,
    make_documents_df,
    lower_ascii,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def shingles(text, size):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
        if words
    }


def brute_force(rows, shingle_size):
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(left_set & right_set)
        if (
            100 * overlap >= 80 * (len(left_set) + len(right_set) - overlap)
            and right_id not in components[left_id]
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_set),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, shingle_set in shingle_sets
    ]


def mutate_words(text, rate, rng):
    return " ".join(
        f"x{rng.randrange(3)}" if rng.random() < rate else word for word in text.split()
    )


def generate_near_duplicate_corpus():
    """Generate a large cluster of varying similarity, a long transitive chain, many small clusters and exact duplicates."""
    rng = random.Random(0)
    chain_words = generate_text(400, seed=2).split()
    texts = [
        mutate_words(generate_text(150, seed=1), rng.uniform(0, 0.12), rng)
        for _ in range(250)
    ]
    texts += [mutate_words(text, 0.04, rng) for text in texts[:100]]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        mutate_words(generate_text(20 + seed % 60, seed=10 + seed % 60), 0.04, rng)
        for seed in range(180)
    ]
    texts += [generate_text(50, seed=3)] * 100 + [
        "ONE",
        "a b",
        "A  B",
        "a b a b",
        "b a b",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -10),
        *edge_case_documents(),
        (9008, mutate_words(generate_text(70_000, seed=9002), 0.01, rng)),
    ]


@pytest.mark.usefixtures("small_limits")
class TestWithLargeGroups:
    @pytest.mark.parametrize("size", [2, 5])
    def test_clusters_match_brute_force(self, spark, monkeypatch, size):
        monkeypatch.setattr(neighbourhoods, "BLOCK_MEMBERS", 25)
        rows = generate_near_duplicate_corpus()
        clusters = cluster_near_duplicates(
            make_documents_df(spark, rows), NearDedupSettings(size)
        )
        assert_same_rows(collect_rows(clusters), brute_force(rows, size))


def test_deduplicates_pairs_at_similarity_threshold_but_not_below(spark):
    lengths = (104, 84, 104, 83)
    rows = [
        (doc_id, generate_text(lengths[doc_id % 4], seed=doc_id // 2))
        for doc_id in range(2000)
    ]
    rows += [
        rows[0],
        (None, rows[0][1]),
        (None, rows[0][1]),
        (0, "another text of the same document"),
        (5000, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert_same_rows(
        collect_rows(deduplicated, "doc_id", "text"),
        [row for row in rows[:2000] if row[0] % 4 != 1] + rows[-3:],
    )
    assert_columns_pass_through(deduplicated, docs)


def test_report_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(near_duplicates(spark, str(data_dir)), NEAR_DUPLICATES, data_dir)


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_half_key_count_is_derived_from_settings():
    assert (
        NearDedupSettings().half_keys == 33
        and NearDedupSettings(percent=100).half_keys == 2
    )
    with pytest.raises(ValueError):
        NearDedupSettings(percent=0)
