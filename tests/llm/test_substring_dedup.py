import pytest

from orderloom.llm.definitions import DEDUPLICATED_SUBSTRINGS
from orderloom.llm.queries import deduplicated_substrings
from orderloom.llm.substring_dedup import dedup_substrings
from tests.llm.support import (
    assert_columns_pass_through,
    assert_matches_sql,
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def brute_force(rows, window_size):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in get_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            position
            for start in starts
            for position in range(start, start + window_size)
        }
        remaining_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        yield doc_id, remaining_words, len(split_words(text)), len(removed_positions)


@pytest.mark.parametrize("window", [13, 8])
def test_matches_brute_force_at_every_alignment(spark, window):
    rows = [
        (seed - 20, generate_text(5 * seed, seed, vocabulary=2)) for seed in range(40)
    ]
    for case in range(3 * 49):
        passage = generate_text(window - 1 + case // 49, seed=case)
        rows.append(
            (
                100 + case,
                f"{generate_text(case % 7, 1000 + case)} {passage} {generate_text(case % 2, 2000 + case)}",
            )
        )
        rows.append(
            (
                500 + case,
                f"{generate_text(case // 7 % 7, 3000 + case)}\n{passage}\t{generate_text(case % 3, 4000 + case)}",
            )
        )
    rows += [
        (1000 + copy, f"{copy} {generate_text(30, seed=5000)}") for copy in range(300)
    ]
    rows += [*edge_case_documents(), (9008, generate_text(70_000, seed=9002)[1000:])]
    result = collect_rows(
        dedup_substrings(
            make_documents_df(spark, rows), window, shard_bytes=50_000
        ).drop("repeats")
    )
    assert_same_rows(
        [(doc_id, split_words(text), *counts) for doc_id, text, *counts in result],
        brute_force(rows, window),
    )
    assert {
        (doc_id, text) for doc_id, text, _, n_removed in result if not n_removed
    } <= set(rows)


def test_duplicate_spans_are_maximal_and_use_original_text_offsets(spark):
    passage = generate_text(60, seed=1)
    text = f"Émile 😀\n{passage}\n\nend"
    rows = [(7, text), (3, f"a b c {passage} d"), (5, passage[200:])]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "repeats")
    result = dedup_substrings(docs).where("doc_id = 7")
    expected_span = {"start": 8, "end": 8 + len(passage), "n_words": 60, "source_id": 3}
    assert collect_rows(result, "text", "repeats") == [
        ("Émile 😀\n\n\nend", [expected_span])
    ]
    assert_columns_pass_through(result, docs, ["repeats"])


@pytest.mark.usefixtures("small_limits")
class TestWithLargeGroups:
    def test_returns_one_result_per_row_when_duplicates_exceed_shard_size(self, spark):
        passage = generate_text(30, seed=1)
        rows = [(1, f"a {passage}"), (9, f"{generate_text(20, seed=2)} z"), (9, None)]
        rows += [(5, f"{passage} {generate_text(20, seed=2)}"), (None, passage)] * 150
        docs = with_conflicting_columns(
            make_documents_df(spark, rows), "identity", "repeat", "serial"
        )
        result = collect_rows(
            dedup_substrings(docs, shard_bytes=5000),
            "doc_id",
            "text",
            "n_words",
            "n_removed",
        )
        assert_same_rows(
            [(doc_id, split_words(text), *counts) for doc_id, text, *counts in result],
            brute_force(rows, 13),
        )


def test_report_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        deduplicated_substrings(spark, str(data_dir)), DEDUPLICATED_SUBSTRINGS, data_dir
    )


def test_handles_empty_input(spark):
    assert dedup_substrings(make_documents_df(spark, [])).collect() == []
