"""Quality filters based on repetition coverage: the fraction of a text that duplicates its own earlier content."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.arrays import (
    find_sorted,
    hash_spans,
    generate_odd_constants,
    counts_to_offsets,
)
from orderloom.llm.documents import apply_text_udf, with_text_metrics
from orderloom.llm.words import WHITESPACE_DELIMITED, Words, match_char_class

SYMBOLS = "#*$%&|<>"

# Maximum fraction of characters in duplicate n-grams, by n-gram length (Rae et al., 2021, table A1).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy to pass the quality filter."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)

    @property
    def columns(self) -> str:
        """The DDL schema of the metric columns added for these rules."""
        ngrams = "".join(
            f"dup_{length}gram_coverage double, "
            for length in sorted(self.max_ngram_coverage)
        )
        return f"""
            n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
            base_failed boolean, kept boolean, {ngrams} dup_line_coverage double
        """


def measure_repetition(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add counts, repetition coverage and the filter result to each document. Requires no shuffle.

    Words are split on ASCII whitespace, and characters are counted as code points within words.

    * ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, characters and :data:`SYMBOLS`.
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: the number of words in windows of ``repeat_window`` words that occur at least twice,
      including the first occurrence.
    * ``base_failed``: whether there are too few words or too many such repeated words.
    * ``dup_<n>gram_coverage`` and ``dup_line_coverage``: the fraction of characters in n-grams or
      lines that occurred earlier. Characters in overlapping matches are counted once.
    * ``kept``: whether the base rules pass and no coverage exceeds its threshold.

    A null or blank text has all-zero metrics, so it fails the minimum word count. Each row is evaluated
    independently on its full text; null and duplicate ids have no effect.
    """
    return with_text_metrics(docs, partial(_measure, rules), rules.columns)


def drop_repetitive(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that :func:`measure_repetition` marks as ``kept``, unchanged."""
    return docs.where(apply_text_udf(partial(_measure, rules), rules.columns)["kept"])


def _measure(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    words = Words(texts, WHITESPACE_DELIMITED)
    continuation_bytes = np.bincount(
        np.searchsorted(words.ends, words.continuations()), minlength=len(words.ends)
    )
    char_offsets = counts_to_offsets(words.ends - words.starts - continuation_bytes)
    word_chars = np.diff(char_offsets[words.firsts])

    def compute_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return words.per_text(
            starts, char_offsets[ends] - char_offsets[starts]
        ) / np.maximum(word_chars, 1)

    repeats = dict(
        _find_repeated_ngrams(words, {rules.repeat_window, *rules.max_ngram_coverage})
    )
    window_starts, _ = repeats[rules.repeat_window]
    starts, ends = words.merged(window_starts, window_starts + rules.repeat_window)
    repeat_words = words.per_text(starts, ends - starts)
    base_failed = (words.counts < rules.min_words) | (
        100 * repeat_words > rules.max_repeat_percent * words.counts
    )

    line_starts, line_ends = _find_repeated_lines(words)
    line_coverage = compute_coverage(line_starts, line_ends)
    passes_rules = ~base_failed & (line_coverage <= rules.max_line_coverage)
    ngram_coverages = {}
    for length, threshold in sorted(rules.max_ngram_coverage.items()):
        _, dups = repeats[length]
        ngram_coverages[f"dup_{length}gram_coverage"] = coverage = compute_coverage(
            *words.merged(dups, dups + length)
        )
        passes_rules &= coverage <= threshold

    columns = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(match_char_class(words.data, SYMBOLS)), words.text_starts
            )
        ),
        "n_dup_lines": words.per_text(line_starts),
        "n_repeat_words": repeat_words,
        "base_failed": base_failed,
        "kept": passes_rules,
        **ngram_coverages,
        "dup_line_coverage": line_coverage,
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _find_repeated_ngrams(
    words: Words, lengths: Iterable[int]
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield each length with the start indices of n-grams repeated within a text, with and without first occurrences.

    An n-gram can only repeat if its prefix does, so each length checks only the matches from the previous length.
    """
    rolling_hash = words.rolling()
    starts, text_indices = words.windows(min(lengths))
    for length in sorted(lengths):
        in_bounds = starts + length <= words.firsts[text_indices + 1]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        repeated, dups = _find_repeated_hashes(
            rolling_hash.at(starts, length), text_indices
        )
        yield length, (starts[repeated], starts[dups])
        starts = starts[repeated]
        text_indices = text_indices[repeated]


def _find_repeated_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open word ranges of lines that duplicate an earlier line in the same text."""
    newlines = np.flatnonzero(match_char_class(words.data, r"\n"))
    word_offsets = np.searchsorted(words.starts, newlines)
    lines = np.flatnonzero(np.diff(word_offsets))
    hashes = hash_spans(words.data, newlines[lines] + 1, newlines[lines + 1])
    _, dups = _find_repeated_hashes(hashes, words.text_of(word_offsets[lines]))
    return word_offsets[lines[dups]], word_offsets[lines[dups] + 1]


def _find_repeated_hashes(
    hashes: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of hashes repeated within a text, with and without their first occurrences."""
    keys = hashes + texts.view(np.uint64) * generate_odd_constants(1, seed=3)
    sorted_keys = np.sort(keys)
    repeated = np.flatnonzero(
        find_sorted(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], keys) >= 0
    )
    _, first_indices = np.unique(keys[repeated], return_index=True)
    return repeated, np.delete(repeated, first_indices)
