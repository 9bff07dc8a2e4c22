"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions there is a shift below ``PERIOD`` that moves both onto sampled positions. Once
the sampled suffixes are ranked, two suffixes that share their first ``PERIOD`` bytes are ordered by
a single rank comparison, however long their common prefix. The suffix array can then be produced
one bucket at a time, without ever being fully materialized in memory.
"""

from collections.abc import Iterator

import numpy as np

from typeshift.llm.arrays import sliding_byte_view

# Every remainder modulo PERIOD is the difference of two members of DIFFERENCE_COVER.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
SUFFIXES_PER_BUCKET = 1 << 15
SPLITTER_SAMPLE_SIZE = 63

_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IN_COVER) - 1
_IN_COVER_AFTER_SHIFT = _IN_COVER[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
_SHIFTS = (_IN_COVER_AFTER_SHIFT[:, None] & _IN_COVER_AFTER_SHIFT[None]).argmax(axis=2)


class SuffixSorter:
    """Sorts any subset of the suffixes of the byte array ``data``."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        self.blocks = sliding_byte_view(data, ">u8", extra=PERIOD)
        self.prefixes = sliding_byte_view(data, f"S{PERIOD}")
        self.ranks = self._rank_sample()

    def buckets(
        self, positions: np.ndarray, max_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in order, in buckets of at most ``max_size``."""
        pending = [positions] if len(positions) else []
        while pending:
            bucket = pending.pop()
            if len(bucket) <= max_size:
                yield self._sort(bucket)
                continue
            sample = self._sort(bucket[:: max(1, len(bucket) // SPLITTER_SAMPLE_SIZE)])
            is_before = self._precede(bucket, sample[len(sample) // 2])
            pending += [bucket[~is_before], bucket[is_before]]

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes using prefix doubling."""
        sample = np.add.outer(
            np.arange(0, self.size + 2 * PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        # Ranks decrease past the end, so a suffix sorts before any longer one it is a prefix of.
        ranks = sample[-1] - sample
        first_rank = 3 * PERIOD
        order, heads = self._sort_by_prefix(sample[sample < self.size])
        changed = np.arange(len(order))
        tied = _find_ties(heads)
        prefix_len = PERIOD
        while True:
            group_starts = np.maximum.accumulate(np.where(heads[changed], changed, 0))
            ranks[_sample_index(order[changed])] = first_rank + group_starts
            if not len(tied):
                return ranks
            keys = ranks[_sample_index(order[tied] + prefix_len)]
            changed = tied
            tied = _refine_ties(order, heads, tied, keys)
            prefix_len = 2 * prefix_len

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort by prefix, then break ties with a vectorized quicksort on the sample ranks."""
        order, heads = self._sort_by_prefix(positions)
        tied = _find_ties(heads)
        while len(tied):
            starts = np.flatnonzero(heads[tied])
            sizes = np.diff(starts, append=len(tied))
            pivots = np.repeat(order[tied[starts + sizes // 2]], sizes)
            tied = _refine_ties(
                order, heads, tied, 1 + np.sign(self._compare_tied(order[tied], pivots))
            )
        return order

    def _sort_by_prefix(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first ``PERIOD`` bytes and flag the head of each group of equal prefixes."""
        # A fast integer presort leaves little work for the string merge sort.
        positions = positions[np.argsort(self.blocks[positions].astype(np.uint64))]
        prefixes = self.prefixes[positions]
        order = np.argsort(prefixes, kind="stable")
        prefixes = prefixes[order]
        heads = np.ones(len(order), bool)
        heads[1:] = prefixes[1:] != prefixes[:-1]
        return positions[order], heads

    def _precede(self, positions: np.ndarray, splitter: int) -> np.ndarray:
        """Return a mask of the suffixes that sort before the suffix at ``splitter``."""
        is_before = np.zeros(len(positions), bool)
        tied = np.arange(len(positions))
        for offset in range(0, PERIOD, 8):
            left = self.blocks[positions[tied] + offset]
            right = self.blocks[splitter + offset]
            is_before[tied] = left < right
            tied = tied[left == right]
        is_before[tied] = self._compare_tied(positions[tied], splitter) < 0
        return is_before

    def _compare_tied(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Compare suffixes with equal ``PERIOD``-byte prefixes; negative if ``left`` sorts first."""
        shifts = _SHIFTS[left % PERIOD, right % PERIOD]
        return (
            self.ranks[_sample_index(left + shifts)]
            - self.ranks[_sample_index(right + shifts)]
        )


def flag_repeated_windows(
    data: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Flag the ``positions`` whose window of ``width`` bytes also occurs at another given position.

    Such positions are adjacent in the suffix array. Returns one flag per byte of ``data``.
    """
    windows = sliding_byte_view(data, f"S{width}")
    repeated = np.zeros(len(data), bool)
    previous_tail = positions[:0]
    for bucket in SuffixSorter(data).buckets(positions):
        order = np.concatenate([previous_tail, bucket])
        sorted_windows = windows[order]
        matches = np.flatnonzero(sorted_windows[1:] == sorted_windows[:-1])
        repeated[order[matches]] = repeated[order[matches + 1]] = True
        previous_tail = bucket[-1:]
    return repeated


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[positions - periods * PERIOD]


def _find_ties(heads: np.ndarray) -> np.ndarray:
    """Return the indices of elements in groups of two or more."""
    return np.flatnonzero(~(heads & np.roll(heads, -1)))


def _refine_ties(
    order: np.ndarray, heads: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort and split the ``tied`` groups by ``keys`` in place, and return the remaining ties."""
    keys = np.cumsum(heads[tied]) << 32 | keys
    key_order = np.argsort(keys)
    order[tied] = order[tied[key_order]]
    heads[tied] = np.diff(keys[key_order], prepend=-1) != 0
    return tied[_find_ties(heads[tied])]
