import re

import pytest

from orderloom.llm.decontamination import drop_contaminated, find_contamination
from orderloom.llm.definitions import BENCHMARK_CONTAMINATION
from orderloom.llm.queries import benchmark_contamination
from tests.llm.support import (
    assert_columns_pass_through,
    assert_matches_sql,
    make_documents_df,
    lower_ascii,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def items(spark, rows):
    return make_documents_df(spark, rows).toDF("item_id", "text")


def normalize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(text, benchmark):
    words = normalize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        item_words = normalize_words(item_text)
        n = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
            if item_words
        }
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
        bool(matched_positions),
    )


@pytest.mark.parametrize("automaton_bytes", [2**19, 400])
def test_hits_match_brute_force_with_single_or_multiple_scans(spark, automaton_bytes):
    benchmark = [(seed, generate_text(40, seed, vocabulary=2)) for seed in (2, 10, 11)]
    benchmark += [
        (3, "ONE!"),
        (3, "ONE!"),
        (4, None),
        (5, "?!"),
        (None, "😀"),
        (6, generate_text(40, 9000)[20:150]),
    ]
    benchmark += [(7, "ends begins"), (8, generate_text(40, 9000))]
    rows = [
        (seed, generate_text(3 * seed, 100 + seed, vocabulary=2).replace("w1 ", "W1, "))
        for seed in range(40)
    ]
    rows += [(50, "it ends"), (51, "begins anyone"), *edge_case_documents()]
    result = find_contamination(
        make_documents_df(spark, rows),
        items(spark, benchmark),
        automaton_bytes=automaton_bytes,
    )
    expected = [(doc_id, text, *brute_force(text, benchmark)) for doc_id, text in rows]
    assert_same_rows(collect_rows(result.drop("hits")), expected)
    assert "Exchange" not in get_physical_plan(result)


def test_hit_offsets_span_question_and_answer_in_original_text(spark):
    # The benchmark item is synthetic.
    benchmark = spark.createDataFrame(
        [("q1", "Which café is oldest?", "The Blue One")], ["item_id", "ask", "answer"]
    )
    text = (
        "Émile 😀 wrote: WHICH  café -- is\noldest (the blue one), voilà. the blue one"
    )
    result = find_contamination(
        make_documents_df(spark, [(1, "é"), (2, text)]).coalesce(1),
        benchmark,
        ["ask", "answer"],
        4,
    )
    (hit,) = result.where("contaminated").first().hits
    assert text[hit.start : hit.end] == "WHICH  café -- is\noldest (the blue one"


def test_report_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        benchmark_contamination(spark, str(data_dir)), BENCHMARK_CONTAMINATION, data_dir
    )


def test_handles_conflicting_columns_and_empty_inputs(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, "clean"), (2, "a leak")]), "hits", "contaminated"
    )
    benchmark = items(spark, [(1, "leak")])
    assert_columns_pass_through(
        find_contamination(docs, benchmark), docs, ["hits", "contaminated"]
    )
    assert (
        drop_contaminated(docs, benchmark).collect()
        == docs.where("doc_id = 1").collect()
    )
    assert drop_contaminated(docs, items(spark, [])).count() == 2
    assert find_contamination(make_documents_df(spark, []), benchmark).collect() == []
