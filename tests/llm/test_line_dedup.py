import random
import re
from os.path import commonprefix

import pytest

from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.queries import deduplicated_lines
from tests.llm.support import (
    PYTHON_OPERATOR_PATTERN,
    assert_columns_pass_through,
    make_documents_df,
    edge_case_documents,
    generate_text,
    sample_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def within_one_edit(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def brute_force(rows):
    seen_by_length, removed_by_doc = {}, {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        for index, line in enumerate(text.split("\n")):
            if split_words(line):
                candidates = (
                    candidate
                    for delta in (-1, 0, 1)
                    for candidate in seen_by_length.get(len(line) + delta, ())
                )
                if any(within_one_edit(line, candidate) for candidate in candidates):
                    removed_by_doc.setdefault((doc_id, text), []).append(index)
                seen_by_length.setdefault(len(line), set()).add(line)
    for doc_id, text in rows:
        lines, removed = [] if text is None else text.split("\n"), removed_by_doc.get(
            (doc_id, text), []
        )
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        yield doc_id, text and deduplicated_text, len(lines), removed


def apply_random_edit(line, rng):
    position = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
    return (
        line[:position]
        + rng.choice(["", "a", "é", "😀"])
        + line[position + rng.randint(0, 1) :]
    )


@pytest.mark.usefixtures("small_limits")
class TestWithHotLines:
    def test_matches_brute_force_for_edits_at_any_position(self, spark):
        rng = random.Random(0)
        lines = [
            "".join(rng.choices("abé😀 ", k=length))
            for length in [*range(1, 40), 63, 64, 65, 100, 101, 500]
        ]
        for _ in range(900):
            line = apply_random_edit(rng.choice(lines), rng)
            lines.append(apply_random_edit(line, rng) if rng.random() < 0.4 else line)
        rng.shuffle(lines)
        rows = [
            (page - 5, "\n".join([*lines[page::120], f"page {page} of many", "menu"]))
            for page in range(120)
        ]
        rows += [
            *edge_case_documents(),
            (9008, generate_text(70_000, seed=9002).replace("w4999 ", "w499 ", 1)),
        ]
        result = dedup_lines(make_documents_df(spark, rows))
        assert_same_rows(collect_rows(result), brute_force(rows))
        assert not re.search(PYTHON_OPERATOR_PATTERN, get_physical_plan(result))


def test_report_matches_brute_force(spark, data_root):
    report = deduplicated_lines(spark, str(data_root / "sf0.01"))
    expected = [
        (doc_id, n_lines, len(removed), removed)
        for doc_id, _, n_lines, removed in brute_force(sample_documents(data_root))
    ]
    assert_same_rows(collect_rows(report.drop("kept_sha256")), expected)


def test_keeps_lines_below_min_chars_and_preserves_other_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, "}\nabcd\n}\nabed\nabef\nbacd")]),
        "n_lines",
        "removed_lines",
    )
    result = dedup_lines(docs, min_chars=2)
    assert collect_rows(result, "text", "removed_lines") == [
        ("}\nabcd\n}\nbacd", [3, 4])
    ]
    assert_columns_pass_through(result, docs, ["n_lines", "removed_lines"])


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
