"""The token file format: chunks of ids, transposed into independently compressed bit or byte planes.

A plane holds the same bit or byte position of every id in a chunk. The high bits of token ids are
far more predictable than the low bits, so they compress better when stored separately. A file contains:

1. one checksummed zstandard frame for each plane of each chunk, least significant plane first;
2. the chunk index: each frame's start offset and the last frame's end offset, as unsigned 64-bit integers;
3. a trailer: the number of ids (64 bits), the ids per chunk (32), the bits per id and per plane (8
   each), and the eight magic bytes ``IDPLANE1``.

All numbers are little-endian. Every chunk except the last is full, so any id can be located without a search.
"""

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

_MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<QIBB8s"
_TRAILER_SIZE = struct.calcsize(_TRAILER_FORMAT)
_ID, _OFFSET = np.dtype("<u4"), np.dtype("<u8")


@dataclass(frozen=True)
class PlaneLayout:
    """Token file layout: ids per chunk, bits per id, and bits per plane (1 or 8)."""

    chunk_ids: int = 2**16
    id_bits: int = 32
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bits <= 32
            or self.chunk_ids < 1
        ):
            raise ValueError(
                "planes have 1 or 8 bits, ids 1 to 32, and chunks at least one id"
            )

    @property
    def shifts(self) -> range:
        """The bit offset of each plane within an id."""
        return range(0, self.id_bits, self.plane_bits)

    def split(self, ids: np.ndarray) -> list[np.ndarray]:
        """Split a chunk of ids into planes, returned as byte arrays."""
        if int(ids.max()) >> self.id_bits:
            raise ValueError(f"id {ids.max()} does not fit into {self.id_bits} bits")
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1, bitorder="little") for plane in planes]
        )

    def join(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        """Reconstruct ``count`` ids from their planes."""
        if self.plane_bits == 1:
            planes = [
                np.unpackbits(plane, count=count, bitorder="little") for plane in planes
            ]
        ids = np.zeros(count, dtype=_ID)
        for shift, plane in zip(self.shifts, planes, strict=True):
            ids |= plane.astype(_ID) << shift
        return ids


class PlaneWriter:
    """Streaming token file writer that buffers less than one chunk. Call :meth:`finish` to complete the file."""

    def __init__(self, stream: BinaryIO, layout: PlaneLayout, level: int = 3) -> None:
        self.n_ids = 0
        self._stream = stream
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.empty(0, dtype=_ID)
        self._offsets = [0]

    def write(self, ids: np.ndarray) -> None:
        """Append ids."""
        self.n_ids += len(ids)
        ids = np.concatenate([self._waiting, ids])
        chunk_size = self._layout.chunk_ids
        *chunks, self._waiting = np.split(
            ids, range(chunk_size, len(ids) + 1, chunk_size)
        )
        for chunk in chunks:
            self._write_chunk(chunk)

    def finish(self) -> None:
        """Flush any buffered ids, then write the chunk index and the trailer."""
        if len(self._waiting):
            self._write_chunk(self._waiting)
        self._stream.write(np.array(self._offsets, dtype=_OFFSET).tobytes())
        self._stream.write(
            struct.pack(_TRAILER_FORMAT, self.n_ids, *astuple(self._layout), _MAGIC)
        )

    def _write_chunk(self, ids: np.ndarray) -> None:
        for plane in self._layout.split(ids):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Random-access token file reader that decompresses only the chunks overlapping the requested range."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        index_end = stream.seek(0, 2) - _TRAILER_SIZE
        trailer = self._bytes_at(index_end, _TRAILER_SIZE) if index_end >= 0 else b""
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.n_ids, *layout, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        self.layout = PlaneLayout(*layout)
        n_frames = -(-self.n_ids // self.layout.chunk_ids) * len(self.layout.shifts)
        index_size = (n_frames + 1) * _OFFSET.itemsize
        self._offsets = np.frombuffer(
            self._bytes_at(index_end - index_size, index_size), dtype=_OFFSET
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the ids at positions ``[start, end)`` as little-endian unsigned 32-bit integers."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"ids {start} to {end} are not among the file's {self.n_ids}"
            )
        chunk_size = self.layout.chunk_ids
        chunks = [
            self._chunk(chunk_index)
            for chunk_index in range(start // chunk_size, -(-end // chunk_size))
        ]
        return np.concatenate([np.empty(0, dtype=_ID), *chunks])[start % chunk_size :][
            : end - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        chunk_size = self.layout.chunk_ids
        n_planes = len(self.layout.shifts)
        offsets = self._offsets[
            chunk_index * n_planes : (chunk_index + 1) * n_planes + 1
        ]
        compressed = self._bytes_at(offsets[0], offsets[-1] - offsets[0])
        frames = [
            compressed[start - offsets[0] : end - offsets[0]]
            for start, end in pairwise(offsets)
        ]
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), dtype=np.uint8)
            for frame in frames
        ]
        return self.layout.join(
            planes, min(chunk_size, self.n_ids - chunk_index * chunk_size)
        )

    def _bytes_at(self, offset: int, count: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(count)
