"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from typeshift.llm.arrays import GOLDEN_GAMMA, hash_strings, mix64


@dataclass(frozen=True)
class PerfectHash:
    """Maps n keys to n slots without collisions, so a lookup needs only one string comparison.

    A key's hash selects a bucket. The bucket's displacement is either a seed that maps all its keys
    to free slots or, if negative, the bitwise complement of the slot of its only key.
    """

    displacements: np.ndarray
    index_of_slot: np.ndarray
    keys: pa.Array

    @classmethod
    def of(cls, keys: pa.Array) -> Self:
        hashes, n = hash_strings(keys), len(keys)
        if len(np.unique(hashes)) < n:
            raise ValueError("the keys of a perfect hash must differ")
        buckets = (hashes % n).astype(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=n)[buckets]
        displacements = np.zeros(n, np.int64)
        index_of_slot = np.full(n, -1)
        # Place the largest buckets first, while most slots are free. Each seed is tried on all
        # pending buckets of the same size at once.
        for size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == size)
            seeds = count(1)
            while len(pending):
                displacements[buckets[pending]] = next(seeds)
                slots = _displaced_slots(
                    hashes[pending], displacements[buckets[pending]], n
                )
                collisions = (index_of_slot[slots] >= 0) | (
                    np.bincount(slots)[slots] > 1
                )
                needs_retry = np.isin(buckets[pending], buckets[pending[collisions]])
                index_of_slot[slots[~needs_retry]] = pending[~needs_retry]
                pending = pending[needs_retry]
        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(index_of_slot < 0)
        displacements[buckets[singletons]], index_of_slot[free_slots] = (
            ~free_slots,
            singletons,
        )
        return cls(displacements, index_of_slot, keys)

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string in ``keys``, or -1 if it is not found."""
        hashes, n = hash_strings(strings), len(self.keys)
        displacements = self.displacements[hashes % n]
        slots = np.where(
            displacements < 0,
            ~displacements,
            _displaced_slots(hashes, displacements, n),
        )
        indices = self.index_of_slot[slots]
        is_match = pc.equal(self.keys.take(indices), strings.cast(self.keys.type))
        return np.where(is_match.to_numpy(zero_copy_only=False), indices, -1)


def _displaced_slots(hashes: np.ndarray, seeds: np.ndarray, n_slots: int) -> np.ndarray:
    return (mix64(hashes + seeds.astype(np.uint64) * GOLDEN_GAMMA) % n_slots).astype(
        np.int64
    )
