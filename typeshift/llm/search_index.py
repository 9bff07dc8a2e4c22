"""An inverted index stratified by document length, for BM25 scoring in integer arithmetic.

In BM25, document length affects the score only through the length normaliser. Documents with the
same normaliser form a stratum, within which equal frequencies of a term give equal scores. Postings
are therefore stored in runs of equal term frequency and contain only a document index.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, xxhash64

from typeshift.llm.arrays import flatten_strings, count_per_segment, owners
from typeshift.llm.execution import (
    Batches,
    Columns,
    batch_by_size,
    map_batches,
    map_texts,
    find_run_boundaries,
    iter_sorted_groups,
    store,
    iter_text_slices,
    select_text_bytes,
)
from typeshift.llm.words import Words, split_words
from typeshift.operators.joins import lookup_join

# Target bytes of text per segment and per task. Each stratum is indexed as one or more segments.
SEGMENT_BYTES = 4 << 20
TASK_BYTES = 24 << 20


class Segment(NamedTuple):
    """Posting lists for a subset of the documents in one stratum.

    ``terms`` holds sorted term hashes. Each term occurs in ``n_documents`` documents, grouped into
    ``n_runs`` runs by descending term frequency. ``postings`` concatenates the segment-local
    document indices of all runs.
    """

    terms: np.ndarray
    n_documents: np.ndarray
    n_runs: np.ndarray
    run_frequencies: np.ndarray
    run_lengths: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, n_terms: np.ndarray) -> Self:
        """Build a segment from flattened term hashes and the number of terms in each document."""
        order, hashes = _stable_sort_hashes(hashes)
        doc_indices = owners(n_terms).astype(np.int32).take(order)
        posting_offsets = find_run_boundaries(hashes, doc_indices)
        hashes = hashes[posting_offsets[:-1]]
        doc_indices = doc_indices[posting_offsets[:-1]]
        term_offsets = find_run_boundaries(hashes)
        frequencies = np.diff(posting_offsets)
        term_indices = owners(np.diff(term_offsets))
        order = np.argsort((term_indices << 32) - frequencies, kind="stable")
        frequencies = frequencies[order]
        run_offsets = find_run_boundaries(term_indices, frequencies)
        counts = (
            np.diff(term_offsets),
            np.bincount(term_indices[run_offsets[:-1]]),
            frequencies[run_offsets[:-1]],
        )
        arrays = *counts, np.diff(run_offsets), doc_indices[order]
        return cls(
            hashes[term_offsets[:-1]], *(array.astype("<i4") for array in arrays)
        )


@dataclass(frozen=True)
class SearchIndex:
    """An index with one row per segment: ``normaliser``, ``doc_ids`` and the ``Segment`` fields.

    The table can be written to Parquet and reloaded for later searches.
    """

    segments: DataFrame

    def count_documents(self) -> int:
        return self.segments.agg(F.sum("size")).first()[0] or 0


def build_index(
    documents: DataFrame,
    *,
    length_percent: int = 25,
    segment_bytes: int = SEGMENT_BYTES,
) -> SearchIndex:
    """Build an inverted index of all terms in the full text of ``documents`` (doc_id, text).

    A document's normaliser is ``100 - length_percent`` plus ``length_percent`` times the ratio of
    its term count to the mean, rounded down. ``segment_bytes`` limits memory use without affecting
    results: a large stratum is split into many segments by a hash of ``doc_id`` and text.

    Texts that are null, empty or have no terms are excluded from the index and its statistics. Rows
    with null or duplicate ids are indexed as separate documents. Other columns are ignored
    regardless of name. Empty input produces an empty index.
    """
    if not 0 <= length_percent <= 100:
        raise ValueError("length_percent must be between 0 and 100")
    texts = select_text_bytes(documents)

    def compute_lengths(batch: pa.RecordBatch) -> Columns:
        return count_terms(batch["text"]), pc.binary_length(batch["text"])

    @arrow_udf("long")
    def count_terms_udf(text: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": text})])
        return pa.array(
            np.concatenate([count_terms(batch["text"]) for batch in slices])
        )

    lengths = (
        map_texts(texts, compute_lengths, "n long, n_bytes long")
        .filter("n > 0")
        .groupBy("n")
    )
    lengths = store(
        lengths.agg(count("*").alias("size"), F.sum("n_bytes").alias("n_bytes")), "n"
    )
    totals = lengths.selectExpr("sum(size)", "sum(size * n)", "sum(n_bytes)").first()
    n_documents, n_terms, n_bytes = (total or 1 for total in totals)
    relative_length_expr = (
        f"cast(n AS decimal(20)) * {length_percent * n_documents} DIV {n_terms}"
    )
    normaliser = expr(f"{100 - length_percent} + {relative_length_expr}").alias(
        "normaliser"
    )

    strata = lengths.groupBy(normaliser).agg(F.sum("n_bytes").alias("n_bytes"))
    # Mark the UDF as nondeterministic so Spark does not evaluate it again for the filter.
    non_empty_texts = texts.withColumn(
        "n", count_terms_udf.asNondeterministic()("text")
    ).filter("n > 0")
    partitioned_texts = _repartition_by_stratum(
        non_empty_texts.select("doc_id", "text", normaliser), strata, n_bytes
    )

    def build_segments(batches: Batches) -> Iterator[Columns]:
        for (stratum,), stratum_batches in iter_sorted_groups(batches, "normaliser"):
            for slices in batch_by_size(
                iter_text_slices(stratum_batches),
                lambda batch: batch.nbytes,
                segment_bytes,
            ):
                term_arrays = (
                    (t.hashes, t.counts)
                    for t in (split_terms(s["text"]) for s in slices)
                )
                segment = Segment.of(*map(np.concatenate, zip(*term_arrays)))
                ids = pa.concat_arrays([batch["doc_id"] for batch in slices])
                doc_ids = pa.ListArray.from_arrays([0, len(ids)], ids)
                yield [stratum], [len(ids)], doc_ids, *(
                    [_serialize_array(array)] for array in segment
                )

    segment_schema = ", ".join(f"{name} binary" for name in Segment._fields)
    schema = f"normaliser long, size long, doc_ids array<long>, {segment_schema}"
    return SearchIndex(
        store(map_batches(partitioned_texts, build_segments, schema), "index")
    )


def split_terms(texts: pa.Array, lowercase: bool = True) -> Words:
    """Split texts into maximal runs of ASCII letters, digits and non-ASCII characters."""
    return split_words(texts, lowercase, _is_term_byte)


def count_terms(texts: pa.Array) -> np.ndarray:
    """Count the terms ``split_terms`` would find in each text, without materialising them."""
    data, offsets = flatten_strings(texts)
    in_term = _is_term_byte(data)
    text_starts = offsets[offsets < len(data)]
    is_term_start = in_term > np.roll(in_term, 1)
    is_term_start[text_starts] = in_term[text_starts]
    return count_per_segment(is_term_start, offsets)


def read_segment_field(batch: pa.RecordBatch, row: int, name: str) -> np.ndarray:
    """Deserialize one ``Segment`` field from a row of the index."""
    data = batch[name][row].as_buffer()
    if len(data) % 2:
        return np.frombuffer(data, "<u2", len(data) // 2)
    return np.frombuffer(data, "<u8" if name == "terms" else "<i4")


def _serialize_array(array: np.ndarray) -> bytes:
    """Serialize an array, downcasting counts and postings to 16 bits if all values fit.

    A trailing byte marks the 16-bit encoding by making the length odd.
    """
    if array.dtype == "<i4" and array.max() < 1 << 16:
        return array.astype("<u2").tobytes() + b"\0"
    return array.tobytes()


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    return is_letter | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)


def _stable_sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of ``hashes`` and the sorted hashes.

    Sorting values is much faster than argsort, so each index is packed into the low bits of its
    hash. A second sort is needed only if two hashes differ solely in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        fallback_order = np.argsort(hashes, kind="stable")
        return order[fallback_order], hashes[fallback_order]
    return order, hashes


def _repartition_by_stratum(
    texts: DataFrame, strata: DataFrame, n_bytes: int
) -> DataFrame:
    """Repartition evenly by text size and sort each partition by stratum.

    Each stratum is assigned a contiguous byte range matching its text size, and the combined range
    is split into equal partitions. Strata are ordered by hash so that the many small strata of long
    documents do not end up in one partition.
    """
    n_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism, n_bytes // TASK_BYTES
    )
    end_offset = F.sum("n_bytes").over(
        Window.orderBy(xxhash64("normaliser"), "normaliser")
    )
    texts = lookup_join(
        texts, strata.withColumn("stop", end_offset), "normaliser", row_id="doc_id"
    )
    offset_expr = "stop - 1 - pmod(xxhash64(doc_id, text), n_bytes)"
    partition_id = expr(f"int(({offset_expr}) DIV {-(-n_bytes // n_partitions)})")
    assigned_texts = texts.select(
        "doc_id", "text", "normaliser", partition_id.alias("task")
    )
    return (
        assigned_texts.repartitionById(n_partitions, "task")
        .drop("task")
        .sortWithinPartitions("normaliser")
    )
