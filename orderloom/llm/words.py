"""Vectorized word splitting: represent a batch of texts as flat arrays to avoid per-word loops."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    RollingHash,
    hash_spans,
    merge_spans,
    counts_to_offsets,
    concat_ranges,
    find_run_offsets,
)

# Texts are processed in chunks of about this size to bound the arrays and keep them in the CPU cache.
CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class WordRule:
    """Tokenization rule: a word is a maximal sequence of characters outside a class of ASCII separators."""

    separators: str
    lower_case: bool = False

    @property
    def pattern(self) -> str:
        """A regular expression that matches one word."""
        return f"[^{self.separators}]+"


WHITESPACE_DELIMITED = WordRule(r"\x20\x09-\x0D")
WHITESPACE_DELIMITED_LOWER = WordRule(WHITESPACE_DELIMITED.separators, lower_case=True)
# Every non-alphanumeric ASCII character is a separator.
ALPHANUMERIC_LOWER = WordRule(r"\x00-\x2F\x3A-\x60\x7B-\x7F", lower_case=True)


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int | None = None
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield row slices and their texts in chunks of about ``chunk_bytes`` bytes, without splitting any text."""
    row_offset = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        sizes = pc.binary_length(chunk).fill_null(0).to_numpy() + 1
        for start, end in pairwise(
            find_run_offsets(
                counts_to_offsets(sizes)[:-1] // (chunk_bytes or CHUNK_BYTES)
            )
        ):
            yield slice(row_offset + start, row_offset + end), chunk[start:end]
        row_offset += len(chunk)


def match_char_class(data: bytes, char_class: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match a regex character class."""
    lookup_table = bytearray(256)
    for matched_byte in re.findall(f"[{char_class}]".encode(), bytes(range(256))):
        lookup_table[matched_byte[0]] = True
    return np.frombuffer(data.translate(lookup_table), dtype=bool)


class Words:
    """The words of a batch of texts, indexed consecutively across the batch. A null text has no words.

    ``data`` holds the UTF-8 texts with a newline before, between and after them. Text ``t``
    starts at byte ``text_starts[t]`` and has ``counts[t]`` words, starting at word index ``firsts[t]``.
    Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: pa.Array, rule: WordRule) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b"\n".join([b"", *encoded, b""])
        self.data = data.lower() if rule.lower_case else data
        self.text_starts = (
            counts_to_offsets(
                np.array([len(text) + 1 for text in encoded], dtype=np.int64)
            )
            + 1
        )
        self.is_separator = match_char_class(self.data, rule.separators)
        boundaries = np.flatnonzero(self.is_separator[1:] != self.is_separator[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        return hash_spans(self.data, self.starts, self.ends, seed)

    def rolling(self, seed: int = 0) -> RollingHash:
        """Build a rolling hash for word n-grams."""
        return RollingHash(self.hashes(seed))

    def windows(self, length: int, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``length``-word window, with stride ``step`` per text."""
        counts = np.maximum((self.counts - length) // step + 1, 0)
        return concat_ranges(self.firsts[:-1], counts, step), np.repeat(
            np.arange(len(counts)), counts
        )

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, length and text index of each shingle.

        A text with at least one word but fewer than ``length`` forms a single shingle.
        """
        lengths = np.minimum(self.counts, length)
        counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        return (
            concat_ranges(self.firsts[:-1], counts),
            np.repeat(lengths, counts),
            np.repeat(np.arange(len(counts)), counts),
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def merged(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge sorted half-open word spans into maximal spans that do not cross text boundaries."""
        return merge_spans(span_starts, span_ends, self.text_of(span_starts))

    def per_text(
        self, word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the given words per text, or sum their ``weights`` if provided."""
        return np.bincount(
            self.text_of(word_indices), weights, minlength=len(self.counts)
        ).astype(np.int64)

    def continuations(self) -> np.ndarray:
        """Return the offsets of the UTF-8 continuation bytes."""
        return np.flatnonzero(np.frombuffer(self.data, dtype=np.uint8) & 0xC0 == 0x80)

    def characters(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word spans to code point offsets into their original texts."""
        byte_offsets = np.stack(
            [
                self.text_starts[self.text_of(span_starts)],
                self.starts[span_starts],
                self.ends[span_ends - 1],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            self.continuations(), byte_offsets
        )
        return start - text_start, end - text_start
