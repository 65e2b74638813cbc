"""Encode texts as token ids using the ``tokenizers`` library."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderloom.llm.arrays import counts_to_offsets, concat_ranges
from orderloom.llm.words import WHITESPACE_DELIMITED, Words

# Each worker caches words in a 64 MB hash table, and resets it once their token ids take another 32 MB.
REMEMBERED_WORDS = 2**22
REMEMBERED_IDS = 2**23

_ENTRY_DTYPE = np.dtype(
    [("check", np.uint64), ("start", np.int32), ("count", np.int32)]
)
_TEXT_BATCH_SIZE = 256
_SPACING_PROBE = " It's  a\ttest,\r\n\n42 (two) words. "


class TextEncoder:
    """Encodes whole texts, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and the token count per text. Null texts have no tokens."""
        return self._tokenize(texts.fill_null("").to_pylist())

    def _tokenize(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoded.ids
            for offset in range(0, len(texts), _TEXT_BATCH_SIZE)
            for encoded in self.tokenizer.encode_batch_fast(
                texts[offset : offset + _TEXT_BATCH_SIZE], add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), dtype=np.uint32), np.fromiter(
            map(len, id_lists), dtype=np.int64
        )


class WordEncoder(TextEncoder):
    """Produces the same ids several times faster, provided the tokenizer splits on whitespace and discards it.

    A text's ids are then the concatenated ids of its words, so only words missing from the cache are tokenized.
    One hash of a word selects its cache slot, and an independent 64-bit fingerprint detects collisions.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        if not np.array_equal(
            self._tokenize([_SPACING_PROBE])[0],
            self._tokenize(_SPACING_PROBE.split())[0],
        ):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot be applied word by word"
            )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._n_ids >= REMEMBERED_IDS:
            self._forget()
        words = Words(texts, WHITESPACE_DELIMITED)
        slots = (words.hashes() % len(self._table)).view(np.int64)
        fingerprints = words.hashes(seed=1)
        entries = self._table.take(slots)
        misses = np.flatnonzero(entries["check"] != fingerprints)
        _, first_indices, inverse = np.unique(
            fingerprints[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        spans = zip(
            words.starts[unique_misses].tolist(),
            words.ends[unique_misses].tolist(),
            strict=True,
        )
        new_entries = self._remember(
            [words.data[start:end].decode() for start, end in spans],
            fingerprints[unique_misses],
        )
        self._table[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        ids = self._ids[concat_ranges(entries["start"], entries["count"])]
        return ids, np.diff(counts_to_offsets(entries["count"])[words.firsts])

    def _remember(self, words: Sequence[str], fingerprints: np.ndarray) -> np.ndarray:
        """Tokenize words, cache their ids, and return their hash table entries."""
        ids, counts = self._tokenize(words)
        offsets = self._n_ids + counts_to_offsets(counts)
        self._n_ids = offsets[-1]
        if self._n_ids > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._n_ids - len(self._ids)))
        self._ids[offsets[0] : offsets[-1]] = ids
        return np.rec.fromarrays(
            [fingerprints, offsets[:-1], counts], dtype=_ENTRY_DTYPE
        )

    def _forget(self) -> None:
        self._table = np.zeros(REMEMBERED_WORDS, dtype=_ENTRY_DTYPE)
        self._ids = np.empty(REMEMBERED_IDS, dtype=np.uint32)
        self._n_ids = 0
