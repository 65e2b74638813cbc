import re
from collections import Counter

import pyarrow.parquet as pq

from orderloom.llm.queries import repetition_quality
from orderloom.llm.repetition import (
    NGRAM_LIMITS,
    QualityRules,
    drop_repetitive,
    measure_repetition,
)
from tests.llm.support import (
    assert_columns_pass_through,
    make_documents_df,
    edge_case_documents,
    generate_text,
    sample_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def words_in_repeated_ngrams(words, n, include_first):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    seen = set()
    positions = set()
    for start, ngram in enumerate(ngrams):
        if ngram in seen or (include_first and counts[ngram] > 1):
            positions.update(range(start, start + n))
        seen.add(ngram)
    return [words[position] for position in positions]


def brute_force(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    n_chars = sum(map(len, words))
    repeated_lines = [
        line
        for index, line in enumerate(lines)
        if split_words(line) and line in lines[:index]
    ]
    line_coverage = sum(
        len(word) for line in repeated_lines for word in split_words(line)
    ) / max(n_chars, 1)
    ngram_coverage = {
        n: sum(map(len, words_in_repeated_ngrams(words, n, False))) / max(n_chars, 1)
        for n in NGRAM_LIMITS
    }
    n_repeated_words = len(words_in_repeated_ngrams(words, 8, True))
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    passed = (
        not base_failed
        and line_coverage <= 0.2
        and all(ngram_coverage[n] <= limit for n, limit in NGRAM_LIMITS.items())
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(repeated_lines),
        n_repeated_words,
        base_failed,
        passed,
        *ngram_coverage.values(),
        line_coverage,
    )


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rows = [
        (
            seed,
            generate_text(10 * seed, seed, vocabulary=2 + seed % 4).replace(
                "w1 ", "#\n"
            ),
        )
        for seed in range(40)
    ]
    rows += edge_case_documents()
    result = measure_repetition(make_documents_df(spark, rows))
    assert_same_rows(
        collect_rows(result),
        [(doc_id, text, *brute_force(text)) for doc_id, text in rows],
    )
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("piece_by_piece") == 1
    )


def test_report_matches_brute_force_and_keeps_high_quality_documents(spark, data_root):
    report = repetition_quality(spark, str(data_root / "sf0.01")).toArrow()
    assert_same_rows(
        collect_rows(report),
        [(doc_id, *brute_force(text)) for doc_id, text in sample_documents(data_root)],
    )
    quality_labels = dict(
        collect_rows(
            pq.read_table(data_root / "sf0.01/labels.parquet"), "doc_id", "quality"
        )
    )
    filter_results = collect_rows(report, "doc_id", "base_failed", "kept")
    high_quality_results = [
        passed
        for doc_id, base_failed, passed in filter_results
        if quality_labels.get(doc_id) and not base_failed
    ]
    assert sum(high_quality_results) >= 0.98 * len(high_quality_results) > 50


def test_each_rule_rejects_independently(spark):
    rows = [
        (1, generate_text(20, 1)),
        (2, generate_text(19, 2)),
        (
            3,
            " ".join(
                f"buy these fine things today {generate_text(4, seed)}"
                for seed in range(6)
            ),
        ),
        (4, "\n".join(f"{'=' * 40}\n{generate_text(8, seed)}" for seed in range(6))),
    ]
    docs = make_documents_df(spark, rows)
    filter_results = sorted(
        collect_rows(measure_repetition(docs), "doc_id", "base_failed", "kept")
    )
    assert filter_results == [
        (1, False, True),
        (2, True, False),
        (3, False, False),
        (4, False, False),
    ]
    assert collect_rows(drop_repetitive(docs)) == rows[:1]
    assert (
        drop_repetitive(
            docs, QualityRules(min_words=5, max_line_coverage=1, max_ngram_coverage={})
        ).count()
        == 4
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, generate_text(30, 1))]), "kept", "n_words"
    )
    assert_columns_pass_through(measure_repetition(docs), docs, ["kept", "n_words"])
    assert_columns_pass_through(drop_repetitive(docs), docs)
    assert measure_repetition(make_documents_df(spark, [])).collect() == []
