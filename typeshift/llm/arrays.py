"""Vectorized hashing and indexing of byte strings."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment sizes."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment delimited by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given element offsets."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array that has no nulls."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def sliding_byte_view(data: np.ndarray, dtype: str, extra: int = 1) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte of ``data`` plus ``extra`` zero bytes."""
    padded = np.concatenate(
        [data, np.zeros(extra + np.dtype(dtype).itemsize, np.uint8)]
    )
    return np.ndarray(len(data) + extra, dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:stop]``, in 8-byte blocks."""
    blocks = sliding_byte_view(data, "<u8")
    lengths = stops - starts
    hashes = mix64(blocks[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * (places(n_tail_blocks) + 1)
    tail_blocks = blocks[np.repeat(starts[long_spans], n_tail_blocks) + tail_offsets]
    tail_blocks &= BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_spans], n_tail_blocks) - tail_offsets, 8)
    ]
    tail_blocks += tail_offsets.astype(np.uint64) * GOLDEN_GAMMA
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks), counts_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_strings(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


@dataclass(frozen=True)
class SortedHashTable:
    """A read-only lookup table that maps sorted 64-bit hashes to a value or a row of values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray, missing: float | tuple) -> Self:
        order = np.argsort(hashes)
        default = np.array([missing], values.dtype)
        return cls(hashes[order], np.concatenate([values[order], default]))

    def with_entries(self, hashes: np.ndarray, values: np.ndarray) -> Self:
        """Return a copy with the given entries inserted, without re-sorting existing entries."""
        order = np.argsort(hashes)
        positions = np.searchsorted(self.hashes, hashes[order])
        hashes = np.insert(self.hashes, positions, hashes[order])
        return SortedHashTable(
            hashes, np.insert(self.values, positions, values[order], axis=0)
        )

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash by binary search, returning the ``missing`` value if not found."""
        encoded = pa.array(hashes).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        positions = np.searchsorted(self.hashes, distinct)
        if len(self.hashes):
            positions[self.hashes.take(positions, mode="clip") != distinct] = len(
                self.hashes
            )
        return self.values[positions].take(encoded.indices.to_numpy(), axis=0)
