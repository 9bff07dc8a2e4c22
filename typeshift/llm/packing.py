"""Bin-pack tokenized documents into sequences, splitting only documents that exceed the capacity."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    struct,
    when,
)

from typeshift.llm.arrays import to_binary_array, counts_to_offsets, owners, places
from typeshift.llm.configuration_lp import plan_bins
from typeshift.llm.execution import Columns, map_texts, share, store, select_text_bytes
from typeshift.llm.tokenizing import ENCODE_BATCH_BYTES, FileTokenizer
from typeshift.runtime import create_local_table

# Target bucket size and maximum bucket count for ranking pieces of the same length.
BUCKET_PIECES = 1_000
MAX_BUCKETS = 1 << 20


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, *, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of up to ``capacity`` tokens.

    Each output row has the ``doc_id``, the ``piece`` index, the ``start`` and ``length`` of its
    tokens in the document, and their packed ``ids``. A null or empty text yields one piece
    containing only ``end_id``. Rows with null or duplicate ids are processed independently. Other
    columns are ignored.
    """
    tokenizer = share(documents.sparkSession, FileTokenizer(tokenizer_file))

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenizer.value.encode(batch["text"])
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        row_indices = owners(n_pieces)
        piece_indices = places(n_pieces)
        lengths = np.minimum(n_tokens[row_indices] - piece_indices * capacity, capacity)
        packed_ids = to_binary_array(
            np.insert(ids, offsets[1:], end_id), counts_to_offsets(lengths)
        )
        return (
            batch["doc_id"].take(row_indices),
            piece_indices,
            piece_indices * capacity,
            lengths,
            packed_ids,
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        select_text_bytes(documents), chunk_batch, schema, ENCODE_BATCH_BYTES
    )


def pack_pieces(pieces: DataFrame, *, capacity: int = 4096) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``pieces`` (doc_id, piece, length).

    Only the length histogram is collected to the driver. The resulting packing plan maps the n-th
    piece of each length to a slot, so its size depends only on ``capacity``. Sequences are numbered
    from 0 and filled without gaps. Existing ``sequence_id`` and ``offset`` columns are replaced,
    and other columns pass through.

    Length ties are broken by id, each duplicate row gets its own slot, and empty input returns an
    empty result. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )

    schema = "size long, first long, last long, per_sequence long, sequence long, offset long"
    slots = create_local_table(
        pieces.sparkSession, _build_slot_ranges(plan_bins(histogram)), schema
    )
    join_condition = expr("length = size AND rank BETWEEN first AND last")
    return (
        _rank_within_length(pieces, histogram)
        .join(broadcast(slots), join_condition)
        .selectExpr(
            "row.*",
            "sequence + (rank - first) DIV per_sequence AS sequence_id",
            "offset + (rank - first) % per_sequence * size AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its packed ``ids`` and its pieces' start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (before, ids) -> concat(before, ids)) AS ids",
            "parts.offset AS offsets",
        )
    )


def _build_slot_ranges(plan: Counter[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the range of piece ranks assigned to each length in each packing pattern."""
    slots = []
    n_assigned = defaultdict(int)
    sequence_id = 0
    for pattern, n_sequences in plan.items():
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            first_rank = n_assigned[length]
            n_assigned[length] += n_sequences * per_sequence
            slots.append(
                (
                    length,
                    first_rank,
                    n_assigned[length] - 1,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += length * per_sequence
        sequence_id += n_sequences
    return slots


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Return each piece as a ``row`` struct, with its ``length`` and ``rank`` within that length.

    To avoid skew, frequent lengths are split into hash buckets, which are ranked independently and
    then offset by a running total.
    """
    bucket_size = max(BUCKET_PIECES, int(histogram.sum()) // MAX_BUCKETS)
    counts = [
        (size, -(-n // bucket_size)) for size, n in enumerate(histogram.tolist()) if n
    ]
    bucket_counts = create_local_table(
        pieces.sparkSession, counts, "length long, n_buckets long"
    )
    rows = pieces.selectExpr(
        "struct(*) AS row", "length", "xxhash64(doc_id, piece) AS draw"
    )
    rows = rows.join(broadcast(bucket_counts), "length")
    rows = rows.selectExpr("row", "length", "pmod(draw, n_buckets) AS bucket")
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    offsets = rows.groupBy("length", "bucket").count()
    offsets = offsets.select(
        "length", "bucket", (running_total - col("count")).alias("shift")
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "row.doc_id", "row.piece"
    )
    rows = rows.join(broadcast(offsets), ["length", "bucket"])
    return rows.withColumn("rank", col("shift") + row_number().over(bucket_window) - 1)
