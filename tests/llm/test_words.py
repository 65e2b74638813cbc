import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.arrays import minhash_bands, mix64
from orderloom.llm.words import (
    ALPHANUMERIC_LOWER,
    WHITESPACE_DELIMITED,
    WHITESPACE_DELIMITED_LOWER,
    Words,
    iter_text_chunks,
)
from tests.llm.support import lower_ascii

TEXTS = st.lists(st.none() | st.text("aAb é😀\n\t.\x00 ", max_size=40), max_size=6)
RULES = st.sampled_from(
    [WHITESPACE_DELIMITED, WHITESPACE_DELIMITED_LOWER, ALPHANUMERIC_LOWER]
)


def find_matches(texts, rule):
    return [
        list(
            re.finditer(
                rule.pattern, lower_ascii(text) if rule.lower_case else text or ""
            )
        )
        for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, RULES)
def test_word_spans_match_regex_spans(texts, rule):
    words = Words(pa.array(texts, pa.string()), rule)
    expected = find_matches(texts, rule)
    indices = np.arange(len(words.starts))
    assert words.counts.tolist() == [len(matches) for matches in expected]
    assert list(zip(*words.characters(indices, indices + 1))) == [
        match.span() for matches in expected for match in matches
    ]


@settings(deadline=None)
@given(TEXTS, RULES, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, rule, length):
    words = Words(pa.array(texts, pa.string()), rule)
    hashes = words.rolling().at(words.windows(length)[0], length).tolist()
    tokenized = [
        [match[0] for match in matches] for matches in find_matches(texts, rule)
    ]
    ngrams = [
        tuple(tokens[start : start + length])
        for tokens in tokenized
        for start in range(len(tokens) - length + 1)
    ]
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=3), st.integers(1, 60))
def test_text_chunks_cover_all_rows_in_order(input_chunks, chunk_size):
    texts = pa.chunked_array(input_chunks, pa.string())
    chunks = list(iter_text_chunks(texts, chunk_size))
    assert [
        text for _, chunk in chunks for text in chunk.to_pylist()
    ] == texts.to_pylist()
    assert all(
        texts[row_slice].to_pylist() == chunk.to_pylist() != []
        for row_slice, chunk in chunks
    )


def test_band_collision_rate_approximates_jaccard_to_the_power_of_band_size():
    hashes = mix64(np.arange(1, 1001, dtype=np.uint64))
    left, right = minhash_bands(
        np.concatenate([hashes[:900], hashes[100:]]),
        np.array([0, 900]),
        bands=4000,
        rows=4,
    )
    assert abs((left == right).mean() - 0.8**4) < 0.03
