"""Vectorized byte-pair encoding (BPE) merges, applied to many words at once over flat arrays.

Each round merges the best-ranked pair in every word, choosing the leftmost on ties. The arrays are
then compacted, dropping words that have no mergeable pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from typeshift.llm.arrays import (
    SortedHashTable,
    counts_to_offsets,
    count_per_segment,
    spans,
)

NO_PAIR = 1 << 30
# Each merge in a word takes one round, so words with more symbols than this are merged in windows.
WINDOW = 128
# Number of windows of a long word to merge in one batch.
WINDOWS_PER_BATCH = 4_096


@dataclass(frozen=True)
class Merges:
    """BPE merge table that maps each mergeable symbol pair to its rank and merged symbol."""

    pairs: SortedHashTable

    @classmethod
    def of(cls, entries: list[tuple[int, int, int, int]]) -> "Merges":
        """Build from (left, right, rank, merged). Lower ranks merge first; ties are allowed."""
        table = np.array(entries, np.int64).reshape(-1, 4)
        return cls(
            SortedHashTable.of(
                table[:, 0] << 32 | table[:, 1], table[:, 2:], (NO_PAIR, -1)
            )
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the new symbols and word lengths. Words must be non-empty."""
        result = symbols.astype(np.int32)
        offsets = counts_to_offsets(lengths)
        is_short = lengths <= WINDOW
        self._merge(result, offsets[:-1][is_short], lengths[is_short])
        for word_index in np.flatnonzero(~is_short):
            self._merge_long(result[offsets[word_index] : offsets[word_index + 1]])
        return result[result >= 0], count_per_segment(result >= 0, offsets)

    def _merge(
        self, result: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge words in place. Each merge overwrites the left symbol and sets the right to -1."""
        if not len(lengths):
            return
        positions = spans(starts, lengths)
        symbols = result[positions]
        ranks, merged = self._look_up(symbols, np.roll(symbols, -1)).astype(
            np.int32, order="C"
        )
        ranks[np.cumsum(lengths) - 1] = NO_PAIR
        while len(lengths):
            offsets = counts_to_offsets(lengths)
            sort_keys = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
            best_keys = np.minimum.reduceat(sort_keys, offsets[:-1])
            active = best_keys >> 32 < NO_PAIR
            left = best_keys[active] & 0xFFFFFFFF
            symbols[left] = result[positions[left]] = merged[left]
            result[positions[left + 1]], ranks[left] = -1, NO_PAIR

            left_with_prev = left[left > offsets[:-1][active]]
            left_with_next = left[left + 2 < offsets[1:][active]]
            changed = np.concatenate([left_with_prev - 1, left_with_next])
            neighbours = symbols[np.concatenate([left_with_prev, left_with_next + 2])]
            ranks[changed], merged[changed] = self._look_up(
                symbols[changed], neighbours
            )

            keep = np.repeat(active, lengths)
            keep[left + 1] = False
            keep = np.flatnonzero(keep)
            lengths = lengths[active] - 1
            positions = positions[keep]
            symbols = symbols[keep]
            ranks = ranks[keep]
            merged = merged[keep]

    def _merge_long(self, word: np.ndarray) -> None:
        """Merge a long word in place by splicing windows that overlap by half.

        A symbol sequence is the BPE encoding of its text if and only if the same holds for every
        adjacent pair. Two merged windows can therefore be spliced wherever they have the same
        symbol at the same position. If there is no such position, the later window is merged again
        from progressively earlier starts.
        """

        @lru_cache(WINDOW)
        def merge_window(window_bytes: bytes) -> np.ndarray:
            symbols = np.frombuffer(window_bytes, np.int32).copy()
            self._merge(symbols, np.array([0]), np.array([len(symbols)]))
            return symbols

        original, merged_end = word.copy(), 0
        for start, window in self._windows(original):
            stop, lookback = start + len(window), WINDOW // 4
            while True:
                overlap = window[: merged_end - start]
                matches = np.flatnonzero(
                    (overlap == word[start:merged_end]) & (overlap >= 0)
                )
                if start == 0 or len(matches):
                    break
                start = max(merged_end - lookback, 0)
                lookback = 2 * lookback
                while word[start] < 0:
                    start -= 1
                window = merge_window(original[start:stop].tobytes())
            splice_offset = matches[0] if start else 0
            word[start + splice_offset : stop], merged_end = (
                window[splice_offset:],
                stop,
            )

    def _windows(self, word: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start offset and independently merged symbols of each window of a word."""
        all_starts = np.arange(0, len(word) - WINDOW // 2, WINDOW // 2)
        for starts in np.split(
            all_starts, range(WINDOWS_PER_BATCH, len(all_starts), WINDOWS_PER_BATCH)
        ):
            lengths = np.minimum(len(word) - starts, WINDOW)
            symbols = word[spans(starts, lengths)]
            offsets = counts_to_offsets(lengths)
            self._merge(symbols, offsets[:-1], lengths)
            yield from zip(starts.tolist(), np.split(symbols, offsets[1:-1]))

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs[left.astype(np.int64) << 32 | right].T
