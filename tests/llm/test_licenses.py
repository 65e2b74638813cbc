import random

import pytest

from orderloom.llm.license_notices import NOTICES
from orderloom.llm.licenses import ScanSettings, scan_licenses
from orderloom.llm.queries import license_notices
from tests.llm.support import (
    assert_columns_pass_through,
    make_documents_df,
    edge_case_documents,
    generate_text,
    sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def shingles(text):
    words = text.split()
    return set(zip(words, words[1:], words[2:]))


def test_detects_and_distinguishes_similar_notices_at_any_offset(spark):
    cases = [
        (name, notice, offset)
        for name, variants in NOTICES.items()
        for notice in variants
        for offset in range(33)
    ]
    texts = [
        f"{generate_text(offset, offset)} {notice.upper()}\n{generate_text(offset % 3 * 40, 1)}"
        for _, notice, offset in cases
    ]
    scanned = scan_licenses(make_documents_df(spark, enumerate(texts)))
    for row in scanned.collect():
        name, notice, _ = cases[row.doc_id]
        (match,) = row.license_matches
        assert (row.licenses, match.containment) == ([name], 1.0)
        assert row.text[match.start : match.end] == notice.upper().rstrip(".")
    assert "Exchange" not in get_physical_plan(scanned)


def test_edited_notices_match_exactly_when_containment_meets_threshold(spark):
    notices = {
        f"own-{length}": [generate_text(length, length).replace("w", "n")]
        for length in (6, 15, 28, 54, 120, 400)
    }
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(900):
        name = rng.choice(list(notices))
        (notice,) = notices[name]
        edited_words = [
            rng.choices([word, "", "other", f"{word} more"], [94, 2, 2, 2])[0]
            for word in notice.split()
        ]
        text = " ".join(
            [
                generate_text(rng.randrange(300), doc_id),
                *edited_words,
                generate_text(rng.randrange(30), 1),
            ]
        )
        containment = len(shingles(text) & shingles(notice)) / len(shingles(notice))
        rows.append((doc_id, text))
        expected += [(doc_id, name, containment)] * (containment >= 0.8)
    matches = scan_licenses(make_documents_df(spark, rows), notices).selectExpr(
        "doc_id", "inline(license_matches)"
    )
    assert 400 < len(expected) < 850
    assert_same_rows(
        collect_rows(matches, "doc_id", "license", "containment"), expected
    )


def test_detects_adjacent_notices_at_end_of_long_text(spark):
    names = ["GPL-3.0", "GPL-2.0", "MIT", "GPL-3.0"]
    text = "\n".join([generate_text(80_000, 1), *(NOTICES[name][0] for name in names)])
    assert [
        match.license
        for match in scan_licenses(make_documents_df(spark, [(1, text)]))
        .first()
        .license_matches
    ] == names


def test_report_includes_all_exact_substring_matches(spark, data_root):
    expected = [
        (
            doc_id,
            [
                name
                for name, variants in NOTICES.items()
                if any(notice in text for notice in variants)
            ],
        )
        for doc_id, text in sample_documents(data_root)
    ]
    actual = dict(
        collect_rows(
            license_notices(spark, str(data_root / "sf0.01")), "doc_id", "licenses"
        )
    )
    assert any(names for _, names in expected) and all(
        set(names) <= set(actual[doc_id]) for doc_id, names in expected
    )
    assert sum(map(len, actual.values())) <= 1.2 * sum(
        len(names) for _, names in expected
    )


@pytest.mark.parametrize("similarity", [0.1, 0.3, 0.5])
def test_uses_minimum_band_count_for_target_miss_probability(similarity):
    n_bands = ScanSettings().bands_for(similarity)
    assert (1 - similarity**2) ** n_bands <= 1e-6 < (1 - similarity**2) ** (n_bands - 1)


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    rows = [*edge_case_documents(), (1, "all rights"), (2, "reserved")]
    assert_same_rows(
        collect_rows(scan_licenses(make_documents_df(spark, rows))),
        [(*row, [], []) for row in rows],
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, "All rights reserved")]), "licenses"
    )
    assert_columns_pass_through(scan_licenses(docs), docs, ["licenses"])
    assert scan_licenses(docs, {}).first().licenses == []
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(docs, {"short": ["MIT"]})
