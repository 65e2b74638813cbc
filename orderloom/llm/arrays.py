"""Array helpers used within a single task: runs, ranges and 64-bit hashes."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Approximate number of 64-bit values that fit in the CPU cache.
_CACHED_VALUES = 2**16

_LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(_LANE_BYTES + 1)], dtype=np.uint64
)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each group.

    Spans must be sorted by start, and spans from different groups must not overlap.
    """
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (groups[1:] != groups[:-1])
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def build_record_lists(
    rows: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group records into one list of structs per row. Records must be sorted by their row index in ``rows``."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), records
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def generate_odd_constants(count: int, seed: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd numbers. Multiplying by any of them permutes the 64-bit values."""
    return (
        mix64(
            (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
            * np.uint64(_GOLDEN_GAMMA)
        )
        | 1
    )


def hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each span of ``data``, reading eight bytes at a time. Spans must be non-empty."""
    lanes = np.ndarray(
        len(data), dtype="<u8", buffer=data + bytes(_LANE_BYTES), strides=1
    )
    lane_counts = (ends - starts + _LANE_BYTES - 1) // _LANE_BYTES
    offsets = concat_ranges(starts, lane_counts, _LANE_BYTES)
    bytes_left = np.repeat(ends, lane_counts) - offsets
    values = lanes[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, _LANE_BYTES)]
    prefix_sums = np.cumsum(
        mix64(values + bytes_left.view(np.uint64) * generate_odd_constants(1, seed))
    )
    return np.diff(prefix_sums[np.cumsum(lane_counts) - 1], prepend=np.uint64(0))


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes. A window of any length is hashed in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._totals = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), _GOLDEN_GAMMA, dtype=np.uint64)),
            out=self._totals[1:],
        )
        self._rewind = np.cumprod(
            np.full(len(values), pow(_GOLDEN_GAMMA, -1, 2**64), dtype=np.uint64)
        )

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the windows with the given start offsets and lengths."""
        return mix64(
            (self._totals[starts + lengths] - self._totals[starts])
            * self._rewind[starts]
        )


def minhash_bands(
    values: np.ndarray, starts: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Compute LSH band keys for each non-empty run of hashes. Each key combines ``rows`` MinHash values."""
    permutations = generate_odd_constants(bands * rows, seed=2)[:, None]
    batch_size = max(1, _CACHED_VALUES // max(1, len(values)))
    minhashes = [
        np.minimum.reduceat(
            permutations[offset : offset + batch_size] * values, starts, axis=1
        )
        for offset in range(0, len(permutations), batch_size)
    ]
    return (
        mix64(np.concatenate(minhashes)).reshape(bands, rows, len(starts)).sum(axis=1).T
    )
