"""Vectorized word splitting, hashing and counting over batches of texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typeshift.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_strings,
    hash_spans,
    mix64,
    owners,
    places,
)
from typeshift.llm.execution import Batches, Columns, map_batches, iter_text_slices

# Number of partial counts a task buffers before merging and flushing them to Spark.
MAX_PENDING_COUNTS = 1 << 20


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts.

    ``data`` holds the concatenated, newline-terminated texts, delimited by ``text_bounds``. Word
    ``i`` is ``data[starts[i]:stops[i]]``, and ``bounds`` delimits the words of each text.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.stops)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int, pad: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each ``width``-word n-gram within a text, and per-text n-gram counts.

        With ``pad``, a shorter text with at least one word produces a single padded n-gram.
        """
        counts = self.counts
        pad_offsets = (width - 1) * np.arange(len(counts) + 1)
        padded = np.zeros(len(self.hashes) + pad_offsets[-1], np.uint64)
        padded[np.arange(len(self.hashes)) + np.repeat(pad_offsets[:-1], counts)] = (
            self.hashes
        )
        hashes = padded[: len(padded) - width + 1].copy()
        for shift in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes += padded[shift : shift + len(hashes)]
        ngram_counts = np.maximum(counts - width + 1, np.minimum(counts, int(pad)))
        ngram_starts = np.repeat(
            (self.bounds + pad_offsets)[:-1], ngram_counts
        ) + places(ngram_counts)
        return mix64(hashes[ngram_starts]), ngram_counts

    def with_ends(self, tokens: np.ndarray, end_token: int) -> np.ndarray:
        """Given one token per word, insert ``end_token`` at the end of each text."""
        terminated = np.full(len(tokens) + len(self.counts), end_token, tokens.dtype)
        terminated[np.arange(len(tokens)) + owners(self.counts)] = tokens
        return terminated


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab to carriage return)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def split_words(
    texts: pa.Array,
    lower: bool = False,
    in_word: Callable[[np.ndarray], np.ndarray] = is_not_space,
) -> Words:
    """Split texts into maximal runs of bytes matching ``in_word``.

    If ``lower`` is set, ASCII letters are lowercased first.
    """
    empty = pa.scalar(b"", texts.type)
    line_feed = pa.scalar(b"\n", texts.type)
    data, text_bounds = flatten_strings(
        pc.binary_join_element_wise(texts, empty, line_feed)
    )
    if lower:
        data = data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
    edges = np.flatnonzero(np.diff(in_word(data), prepend=False))
    starts = edges[0::2].copy()
    stops = edges[1::2].copy()
    return Words(data, text_bounds, starts, stops, np.searchsorted(starts, text_bounds))


def count_items(
    texts: DataFrame,
    extract_items: Callable[[pa.RecordBatch], Columns],
    **column_types: str,
) -> DataFrame:
    """Count item occurrences across ``texts``, returning the item columns and ``count``.

    ``extract_items`` returns the items in a batch of texts, and ``column_types`` maps their column
    names to SQL types. Counts are pre-aggregated map-side, so frequent items do not skew the
    shuffle.
    """
    names = list(column_types)

    def merge_counts(tables: list[pa.Table]) -> Columns:
        totals = pa.concat_tables(tables).group_by(names, use_threads=False)
        totals = totals.aggregate([("count_all", "sum")]).select(
            [*names, "count_all_sum"]
        )
        return [column.combine_chunks() for column in totals.columns]

    def iter_partial_counts(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in iter_text_slices(batches):
            items = pa.table(list(extract_items(batch)), names).group_by(
                names, use_threads=False
            )
            pending.append(items.aggregate([([], "count_all")]))
            if sum(map(len, pending)) >= MAX_PENDING_COUNTS:
                yield merge_counts(pending)
                pending = []
        if pending:
            yield merge_counts(pending)

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in (column_types | {"count": "long"}).items()
    )
    partial_counts = map_batches(texts, iter_partial_counts, schema)
    return partial_counts.groupBy(*names).agg(F.sum("count").alias("count"))
