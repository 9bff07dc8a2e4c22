"""Exact top-k retrieval for batches of queries over a length-stratified index.

A term's first run holds its highest frequency in a segment, which gives an upper bound on the score
of any document there. The short posting lists of rare terms tighten that bound. For each query, a
task scans its segments in descending order of upper bound and stops at the first one that cannot
reach the current top-k threshold. The index is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from typeshift.llm.arrays import counts_to_offsets, owners, spans
from typeshift.llm.execution import (
    Batches,
    Columns,
    batch_by_size,
    map_batches,
    find_run_boundaries,
    share,
    store,
)
from typeshift.llm.search_index import (
    SearchIndex,
    Segment,
    split_terms,
    read_segment_field,
)
from typeshift.runtime import union_all

# Approximate size of each query block sent to the tasks, including query text and hits.
QUERY_BLOCK_BYTES = 2 << 20
BYTES_PER_HIT = 24
# Memory budget for the segments a task sorts at once, counting only the data the query block needs.
MAX_BUFFERED_BYTES = 64 << 20
# Approximate maximum number of segments per task. The more a task sees, the more it can prune.
SEGMENTS_PER_TASK = 128
# A term is rare in a segment if it occurs in at most 1 / RARE_TERM_DIVISOR of the documents.
RARE_TERM_DIVISOR = 8
# Approximate number of array elements per batch when accumulating rare-term scores.
SCORING_BATCH_SIZE = 1 << 18

# Fixed-point scales: weights are stored in thousandths and impacts in millionths.
WEIGHT_SCALE = 1_000
IMPACT_SCALE = 1_000_000


def search(
    index: SearchIndex,
    queries: DataFrame,
    *,
    k: int = 20,
    saturation_tenths: int = 12,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each row of ``queries`` (item_id, text).

    The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. The score is the sum
    of weight times impact (see ``compute_term_impact``) over the query's terms, including repeats.
    A term that occurs in ``df`` of ``N`` documents has the IDF weight ``ln((2N + 2) / (2df + 1))``.
    Both weights and impacts are rounded down to fixed-point integers.

    Only positive scores are returned, so a query may get fewer than ``k`` rows, and one with null
    or empty text gets none. Ties are broken by ascending ``doc_id``, nulls first. Rows with a null
    or duplicate ``item_id`` are processed independently. Texts are never truncated, other columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    text_expr = "coalesce(binary(text), X'') AS text"
    queries = queries.selectExpr(
        "monotonically_increasing_id() AS query", "item_id", text_expr
    )
    queries = store(queries, "queries")
    n_bytes = (
        queries.agg(F.sum(octet_length("text") + lit(k * BYTES_PER_HIT))).first()[0]
        or 0
    )
    n_blocks = 1 + n_bytes // block_bytes
    n_documents = index.count_documents()
    hits = []
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_waves = 1 + index.segments.count() // (parallelism * SEGMENTS_PER_TASK)
    index = SearchIndex(index.segments.coalesce(parallelism * n_waves))
    for block_id in range(n_blocks):
        rows = queries.filter(pmod(xxhash64("query"), n_blocks) == block_id)
        block = _with_term_weights(
            QueryBlock.of(rows.select("query", "text").toArrow()), index, n_documents
        )
        hits.append(store(_retrieve_top_k(index, block, k, saturation_tenths), "hits"))
    results = union_all(hits).join(queries.select("query", "item_id"), "query")
    return results.select("item_id", "rank", "doc_id", "score")


def compute_term_impact(
    frequencies: np.ndarray, normaliser: int, saturation_tenths: int
) -> np.ndarray:
    """Compute ``tf / (tf + k1 * normaliser)``, scaled by ``IMPACT_SCALE``.

    ``k1`` is given in tenths and the normaliser in hundredths.
    """
    scaled_tf = 1_000 * frequencies.astype(np.int64)
    return IMPACT_SCALE * scaled_tf // (scaled_tf + saturation_tenths * normaliser)


@dataclass(frozen=True)
class QueryBlock:
    """A batch of queries and their sorted, distinct ``terms``.

    ``numbers`` holds the query ids. ``bounds`` holds each query's offsets into ``places`` (indices
    into ``terms``) and the corresponding ``weights``.
    """

    numbers: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table) -> Self:
        """Build a block, weighting each term by its frequency in the query."""
        tokens = split_terms(queries["text"].combine_chunks())
        terms, term_indices = np.unique(tokens.hashes, return_inverse=True)
        packed_pairs, frequencies = np.unique(
            owners(tokens.counts) << 32 | term_indices, return_counts=True
        )
        offsets = counts_to_offsets(
            np.bincount(packed_pairs >> 32, minlength=len(queries))
        )
        return cls(
            queries["query"].to_numpy(),
            terms,
            offsets,
            packed_pairs & 0xFFFFFFFF,
            frequencies,
        )

    def find_in(self, segment_terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching terms in ``self.terms`` and in ``segment_terms``."""
        positions = np.searchsorted(segment_terms, self.terms)
        matched = np.flatnonzero(
            segment_terms.take(positions, mode="clip") == self.terms
        )
        return matched, positions[matched]


class SegmentPostings:
    """A segment's posting runs for a query block, with per-query score upper bounds in ``bounds``."""

    def __init__(
        self, batch: pa.RecordBatch, row: int, block: QueryBlock, saturation_tenths: int
    ):
        segment = Segment(
            *(read_segment_field(batch, row, name) for name in Segment._fields)
        )
        matched, positions = block.find_in(segment.terms)
        self.n_runs, self.n_postings, max_impacts = np.zeros(
            (3, len(block.terms)), np.int64
        )
        self.n_runs[matched] = segment.n_runs[positions]
        self.n_postings[matched] = segment.n_documents[positions]
        self.run_starts, self.posting_starts = counts_to_offsets(
            self.n_runs
        ), counts_to_offsets(self.n_postings)

        run_indices = spans(
            counts_to_offsets(segment.n_runs)[positions], segment.n_runs[positions]
        )
        posting_indices = spans(
            counts_to_offsets(segment.n_documents)[positions],
            segment.n_documents[positions],
        )
        self.run_lengths = segment.run_lengths[run_indices]
        self.postings = segment.postings[posting_indices]
        frequencies, inverse = np.unique(
            segment.run_frequencies[run_indices], return_inverse=True
        )
        normaliser = batch["normaliser"][row].as_py()
        self.impacts = compute_term_impact(frequencies, normaliser, saturation_tenths)[
            inverse
        ]

        doc_ids = batch["doc_ids"][row].values
        self.documents = np.column_stack([doc_ids.is_valid(), doc_ids.fill_null(0)])

        max_impacts[matched] = self.impacts[self.run_starts[matched]]
        is_rare = self.n_postings[block.places] * RARE_TERM_DIVISOR <= len(doc_ids)
        max_common_scores = np.where(
            is_rare, 0, block.weights * max_impacts[block.places]
        )
        self.bounds = np.diff(
            counts_to_offsets(max_common_scores)[block.bounds]
        ) + self._best_sums(block, is_rare)

    @property
    def n_bytes(self) -> int:
        return sum(array.nbytes for array in vars(self).values())

    def hits(
        self, term_indices: np.ndarray, weights: np.ndarray, min_score: int
    ) -> np.ndarray:
        """Return a (score, has_id, doc_id) row for each document scoring at least ``min_score``."""
        run_indices = spans(self.run_starts[term_indices], self.n_runs[term_indices])
        run_scores = self.impacts[run_indices] * np.repeat(
            weights, self.n_runs[term_indices]
        )
        starts = self.posting_starts[term_indices]
        stops = self.posting_starts[term_indices + 1]
        postings = [
            self.postings[term_slice]
            for term_slice in map(slice, starts.tolist(), stops.tolist())
        ]
        scores = np.zeros(len(self.documents), np.int64)
        np.add.at(
            scores,
            np.concatenate(postings),
            np.repeat(run_scores, self.run_lengths[run_indices]),
        )
        candidates = np.flatnonzero(scores >= min_score)
        return np.column_stack([scores[candidates], self.documents[candidates]])

    def _best_sums(self, block: QueryBlock, is_rare: np.ndarray) -> np.ndarray:
        """Return each query's maximum document score from rare terms alone.

        A full segment contains most of a query's rare terms, but hardly ever in the same document.
        Summing their maximum impacts would give a bound too loose to prune the segment.
        """
        n_documents = len(self.documents)
        query_indices = owners(np.diff(block.bounds))
        n_runs, n_postings = (
            counts[block.places] * is_rare for counts in (self.n_runs, self.n_postings)
        )
        cumulative_sizes = counts_to_offsets(n_postings)[
            block.bounds
        ] + n_documents * np.arange(len(block.bounds))
        max_scores = np.zeros(len(block.numbers), np.int64)
        for start, stop in pairwise(
            find_run_boundaries(cumulative_sizes[:-1] // SCORING_BATCH_SIZE)
        ):
            batch_slice = slice(block.bounds[start], block.bounds[stop])
            run_indices = spans(
                self.run_starts[block.places[batch_slice]], n_runs[batch_slice]
            )
            run_scores = self.impacts[run_indices] * np.repeat(
                block.weights[batch_slice], n_runs[batch_slice]
            )
            postings = self.postings[
                spans(
                    self.posting_starts[block.places[batch_slice]],
                    n_postings[batch_slice],
                )
            ]
            flat_indices = (
                np.repeat(
                    (query_indices[batch_slice] - start) * n_documents,
                    n_postings[batch_slice],
                )
                + postings
            )
            scores = np.zeros((stop - start) * n_documents, np.int64)
            np.add.at(
                scores,
                flat_indices,
                np.repeat(run_scores, self.run_lengths[run_indices]),
            )
            max_scores[start:stop] = scores.reshape(-1, n_documents).max(axis=1)
        return max_scores


def update_top_k(
    top_hits: list[np.ndarray],
    segments: list[SegmentPostings],
    block: QueryBlock,
    k: int,
) -> None:
    """Update each query's ``top_hits`` in place, skipping segments that cannot change them."""
    for query, upper_bounds in enumerate(
        np.column_stack([segment.bounds for segment in segments])
    ):
        query_slice = slice(*block.bounds[query : query + 2])
        for i in np.argsort(-upper_bounds):
            min_score = top_hits[query][-1, 0] if len(top_hits[query]) == k else 1
            if upper_bounds[i] < min_score:
                break
            if len(
                hits := segments[i].hits(
                    block.places[query_slice], block.weights[query_slice], min_score
                )
            ):
                scores, has_id, doc_ids = (
                    hits := np.concatenate([top_hits[query], hits])
                ).T
                top_hits[query] = hits[np.lexsort((doc_ids, has_id, -scores))[:k]]


def _with_term_weights(
    block: QueryBlock, index: SearchIndex, n_documents: int
) -> QueryBlock:
    """Return ``block`` with its weights multiplied by corpus-wide IDF. No postings are read."""
    broadcast_block = share(index.segments.sparkSession, block)

    def count_doc_frequencies(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(len(broadcast_block.value.terms), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                matched, positions = broadcast_block.value.find_in(
                    read_segment_field(batch, row, "terms")
                )
                counts[matched] += read_segment_field(batch, row, "n_documents")[
                    positions
                ]
        yield np.flatnonzero(counts), counts[counts > 0]

    doc_frequencies = index.segments.select("terms", "n_documents")
    doc_frequencies = map_batches(
        doc_frequencies, count_doc_frequencies, "place long, df long"
    ).groupBy("place")
    idf_expr = f"floor({WEIGHT_SCALE} * ln({2 * n_documents + 2}D / (2 * sum(df) + 1))) AS weight"
    idf_table = store(doc_frequencies.agg(expr(idf_expr)), "weights").toArrow()
    idf_weights = np.zeros(len(block.terms), np.int64)
    idf_weights[idf_table["place"].to_numpy()] = idf_table["weight"].to_numpy()
    return replace(block, weights=block.weights * idf_weights[block.places])


def _retrieve_top_k(
    index: SearchIndex, block: QueryBlock, k: int, saturation_tenths: int
) -> DataFrame:
    broadcast_block = share(index.segments.sparkSession, block)

    def search_partition(batches: Batches) -> Iterator[Columns]:
        queries = broadcast_block.value
        top_hits = [np.zeros((0, 3), np.int64)] * len(queries.numbers)
        rows = ((batch, row) for batch in batches for row in range(len(batch)))
        segments = (
            SegmentPostings(batch, row, queries, saturation_tenths)
            for batch, row in rows
        )
        for segment_batch in batch_by_size(
            segments, lambda segment: segment.n_bytes, MAX_BUFFERED_BYTES
        ):
            update_top_k(top_hits, segment_batch, queries, k)
        if top_hits:
            scores, has_id, doc_ids = np.concatenate(top_hits).T
            query_ids = np.repeat(queries.numbers, list(map(len, top_hits)))
            yield query_ids, pa.array(doc_ids, mask=has_id == 0), scores

    hits = map_batches(
        index.segments, search_partition, "query long, doc_id long, score long"
    )
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
