"""Exact substring deduplication of a corpus using sharded suffix arrays.

A single suffix array over the whole corpus would shuffle many bytes per byte of text. Instead,
suffixes are partitioned so that those starting with the same window of bytes land in the same
shard, and each shard builds its own suffix array:

1. A window's *anchor* (minimizer) is the minimum hash of the shorter seeds inside it, so equal
   windows have equal anchors. Consecutive windows with the same anchor form a *fragment*.
2. Only hashes are shuffled at first. Fragments whose anchor occurs only once cannot match and are
   dropped. Identical fragments are fetched once, weighted by their occurrence count.
3. Each shard holds complete anchor groups and is sorted blockwise. Adjacent suffixes that start
   with the same window identify the repeated windows.
4. A skewed anchor with too many distinct fragments for one shard, such as a footer on a third of
   all pages, is split by repeating these steps with longer seeds. The last seed is the full
   window, so the recursion terminates without skipping any window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct
from xxhash import xxh3_64_intdigest

from typeshift.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    flatten_strings,
    owners,
    places,
    sliding_byte_view,
)
from typeshift.llm.execution import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    row_key,
    find_run_boundaries,
    store,
    iter_text_slices,
    select_text_bytes,
)
from typeshift.llm.suffix_array import flag_repeated_windows
from typeshift.operators.joins import lookup_join

SHARD_BYTES = 1 << 19
# Seeds are hashed in chunks of about 2**SLAB_BITS to fit in the CPU cache.
SLAB_BITS = 15

_PIECE_SCHEMA = "piece struct<id: long, digest: long>"


def remove_repeats(
    documents: DataFrame, *, window: int = 200, anchor_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    Texts are processed as UTF-8 bytes. All occurrences are removed, including the first. They may
    overlap or be in the same document, but never cross document boundaries. For each input row,
    returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (start, stop) and the
    ``remaining`` bytes. ``anchor_bytes`` is a soft limit on how much a task sorts at once.

    Null text is treated as empty, and texts shorter than the window are unchanged. Duplicate rows
    count as copies of each other; rows with null ids, or with the same id and different texts, are
    separate documents. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    rows = _with_duplicate_spans(
        documents.select("doc_id", "text"), window, anchor_bytes
    )
    remaining_sql = f"binary({_concat_gaps_sql('gap.start', 'gap.stop')}) AS remaining"
    return rows.selectExpr(
        "row.doc_id", "bigint(length(data)) AS n_bytes", "spans", remaining_sql
    )


def with_deduplicated_text(
    documents: DataFrame, *, window: int = 200, anchor_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``documents`` with repeated substrings removed from ``text`` (see ``remove_repeats``).

    Partially removed characters are dropped entirely to keep the text valid UTF-8. Documents with
    no remaining text are filtered out, unless they were already null or empty. Other columns pass
    through regardless of name.
    """
    is_continuation = "substring(bytes, at + 1, 1) BETWEEN X'80' AND X'BF'"
    start, stop = (
        f"aggregate(sequence(1, 3), {edge}, (at, n) -> if({is_continuation}, at + {step}, at))"
        for edge, step in (("gap.start", 1), ("gap.stop", -1))
    )
    text = expr(f"if(size(spans) = 0, row.text, {_concat_gaps_sql(start, stop)})")
    rows = _with_duplicate_spans(documents, window, anchor_bytes).withColumn(
        "text", text
    )
    rows = rows.filter("size(spans) = 0 OR text != ''")
    return rows.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def _with_duplicate_spans(
    documents: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, its text as ``data`` and the ``spans`` to remove."""
    pieces = select_text_bytes(
        documents, row_key().alias("piece"), lit(1).cast("long").alias("weight")
    )
    seed_lengths = sorted({max(1, window // 4), max(1, window * 4 // 5), window})
    ranges = _find_repeated_ranges(
        pieces.drop("doc_id"), window, seed_lengths, anchor_bytes
    )
    spans = store(_merge_spans(ranges, window), "spans")
    rows = documents.select(struct("*").alias("row"), row_key().alias("piece"))
    return lookup_join(rows, spans, "piece", row_id="piece", screen=True).selectExpr(
        "row",
        "coalesce(binary(row.text), binary('')) AS data",
        "coalesce(spans, array()) AS spans",
    )


def _concat_gaps_sql(start: str, stop: str) -> str:
    """Build SQL that concatenates bytes ``start`` to ``stop`` of each ``gap`` between spans."""
    edges = "array_prepend(spans.stop, 0), array_append(spans.start, length(data))"
    gaps = f"zip_with({edges}, (start, stop) -> named_struct('start', start, 'stop', stop))"
    gap_text = f"string(substring(bytes, {start} + 1, {stop} - {start}))"
    return _bind_bytes_sql(
        "data", f"array_join(transform({gaps}, gap -> {gap_text}), '')"
    )


def _bind_bytes_sql(column: str, expression: str) -> str:
    """Bind a binary column to ``bytes`` in a SQL expression to avoid a copy on each reference."""
    return f"transform(array({column}), bytes -> {expression})[0]"


def _find_repeated_ranges(
    pieces: DataFrame, window: int, seed_lengths: list[int], anchor_bytes: int
) -> DataFrame:
    """Return the offset ranges (piece, start, stop) at which repeated windows start.

    Each input row has a ``piece`` key, a ``text`` and its occurrence count as ``weight``.
    """
    fragments = store(
        _split_into_fragments(pieces, window, seed_lengths[0]), "fragments"
    )
    anchors = fragments.groupBy("anchor").agg(
        F.sum(expr("weight * n_seeds")).alias("n")
    )
    anchors = store(anchors.filter("n > 1").select("anchor"), "anchors")
    fragments = lookup_join(
        fragments, anchors, "anchor", row_id="piece, start", how="inner", screen=True
    )
    fragments = fragments.withColumn("kind", expr("struct(anchor AS id, digest)"))
    fragments = store(
        fragments.select("kind", "piece", "start", "size", "weight"), "candidates"
    )

    representative = F.min(struct("piece", "start", "size")).alias("example")
    deduped = fragments.groupBy("kind").agg(
        F.sum("weight").alias("weight"), representative
    )
    deduped = store(
        deduped.select("kind", "weight", "example.*", expr("kind.id AS anchor")),
        "kinds",
    )
    skew_flags = deduped.groupBy("anchor").agg(
        (F.sum("size") > anchor_bytes).alias("crowded")
    )
    skewed_anchors = store(
        skew_flags.filter(col("crowded") & lit(len(seed_lengths) > 1)), "crowded"
    )
    deduped = lookup_join(deduped, skewed_anchors, "anchor", row_id="kind")

    repeats = _find_repeats_by_shard(
        _fetch_distinct_fragments(pieces, deduped.filter("crowded IS NULL")), window
    )
    repeats = store(repeats, "repeats")
    if not skewed_anchors.isEmpty():
        skewed = store(
            _fetch_distinct_fragments(pieces, deduped.filter("crowded")), "crowded-text"
        )
        skewed = _find_repeated_ranges(skewed, window, seed_lengths[1:], anchor_bytes)
        repeats = repeats.union(store(skewed, "repeats"))
    repeats = repeats.selectExpr("piece AS kind", "start AS first", "stop AS last")
    repeats = lookup_join(
        fragments, repeats, "kind", row_id="piece, start", how="inner"
    )
    return repeats.selectExpr("piece", "start + first AS start", "start + last AS stop")


def _split_into_fragments(pieces: DataFrame, window: int, seed: int) -> DataFrame:
    """Return one row of hashes per fragment. ``n_seeds`` counts the anchor's occurrences in it."""

    def split_batch(batch: pa.RecordBatch) -> Columns:
        data, bounds = flatten_strings(batch["text"])
        rows, starts, stops, anchors, n_seeds = _find_anchor_runs(
            data, bounds, window, seed
        )
        stops, view = stops + window - 1, memoryview(data)
        digests = [
            xxh3_64_intdigest(view[a:b])
            for a, b in zip(starts.tolist(), stops.tolist())
        ]
        return (
            *batch.select(["piece", "weight"]).take(rows).columns,
            starts - bounds[rows],
            stops - starts,
            anchors.view(np.int64),
            np.array(digests, np.uint64).view(np.int64),
            n_seeds,
        )

    schema = f"{_PIECE_SCHEMA}, weight long, start int, size int, anchor long, digest long, n_seeds int"
    return map_texts(pieces, split_batch, schema)


def _find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, window: int, seed: int
) -> Columns:
    """Find runs of windows that share an anchor within a text.

    Returns the text index, start, stop, anchor and seed count of each run.
    """
    changes, anchors = _find_anchor_changes(data, window, seed)
    limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    split_points = np.sort(np.concatenate([changes, bounds, limits]), kind="stable")
    starts = split_points[:-1]
    stops = split_points[1:]
    rows = np.searchsorted(bounds[:-1], starts, side="right") - 1
    is_valid = starts < np.minimum(stops, limits[rows])
    rows = rows[is_valid]
    starts = starts[is_valid]
    stops = stops[is_valid]
    anchors = anchors[np.searchsorted(changes, starts, side="right") - 1]
    # Periodic text repeats the same anchor. Merge its runs, up to a bounded length.
    run_bounds = find_run_boundaries(rows, anchors)
    lengths = starts - np.repeat(starts[run_bounds[:-1]], np.diff(run_bounds))
    run_bounds = find_run_boundaries(rows, anchors, lengths // (16 * window))
    heads = run_bounds[:-1]
    return (
        rows[heads],
        starts[heads],
        stops[run_bounds[1:] - 1],
        anchors[heads],
        np.diff(run_bounds),
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimum seed changes, and each new seed's hash."""
    step = max(1 << SLAB_BITS, window)
    offsets = np.arange(step + window, dtype=np.uint64)
    offset_mask = np.uint64((1 << len(offsets).bit_length()) - 1)
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    previous = -1
    for start in range(0, len(data) - window + 1, step):
        hashes = _seed_hashes(data[start : start + step + window - 1], seed)
        minima = hashes & ~offset_mask | offsets[: len(hashes)]
        width = 1
        while shift := min(width, window - seed + 1 - width):
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        run_starts = find_run_boundaries(minima)[:-1]
        seed_offsets = (minima[run_starts] & offset_mask).astype(np.int64)
        is_new = start + seed_offsets != previous
        changes.append(start + run_starts[is_new])
        anchors.append(hashes[seed_offsets[is_new]])
        previous = start + seed_offsets[-1]
    return np.concatenate(changes), np.concatenate(anchors)


def _seed_hashes(data: np.ndarray, seed: int) -> np.ndarray:
    """Hash every substring of ``seed`` bytes by repeatedly doubling the hashed width."""
    width = min(seed, 8)
    hashes = sliding_byte_view(data, "<u8")[: len(data) - width + 1] & BYTE_MASKS[width]
    while True:
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> 32
        if not (shift := min(width, seed - width)):
            return hashes
        hashes = hashes[:-shift] * GOLDEN_GAMMA + hashes[shift:]
        width = width + shift


def _fetch_distinct_fragments(
    pieces: DataFrame, distinct_fragments: DataFrame
) -> DataFrame:
    """Fetch the bytes of one occurrence of each distinct fragment, as a new table of pieces."""
    location_list = collect_list(struct("kind", "weight", "start", "size")).alias(
        "wanted"
    )
    locations = store(distinct_fragments.groupBy("piece").agg(location_list), "wanted")
    texts = lookup_join(
        pieces.drop("weight"),
        locations,
        "piece",
        row_id="piece",
        how="inner",
        screen=True,
    )
    fragment_sql = (
        "struct(substring(bytes, one.start + 1, one.size), one.kind, one.weight)"
    )
    array_sql = _bind_bytes_sql("text", f"transform(wanted, one -> {fragment_sql})")
    return texts.selectExpr(f"inline({array_sql}) AS (text, piece, weight)")


def _find_repeats_by_shard(fragments: DataFrame, window: int) -> DataFrame:
    """Find the repeated ranges in ``fragments``, partitioning by anchor (``piece.id``)."""

    def find_repeats(batches: Batches) -> Iterator[Columns]:
        for shard in _iter_shards(batches):
            data, bounds = flatten_strings(shard["text"])
            n_windows = np.diff(bounds) - window + 1
            rows = owners(n_windows)
            offsets = places(n_windows)
            positions = bounds[rows] + offsets
            repeated = flag_repeated_windows(data, positions, window)[positions]
            repeated |= (shard["weight"].to_numpy() > 1)[rows]
            runs = find_run_boundaries(rows, repeated)
            starts = runs[:-1][repeated[runs[:-1]]]
            sizes = np.diff(runs)[repeated[runs[:-1]]]
            yield shard["piece"].take(rows[starts]), offsets[starts], offsets[
                starts
            ] + sizes

    partitioned = fragments.repartition("piece.id").sortWithinPartitions("piece.id")
    return map_batches(
        partitioned, find_repeats, f"{_PIECE_SCHEMA}, start int, stop int"
    )


def _iter_shards(batches: Batches) -> Batches:
    """Rebatch fragments sorted by anchor into shards, keeping each anchor in a single shard."""
    buffered = []
    for batch in iter_text_slices(batches, SHARD_BYTES):
        anchors = batch["piece"].field("id").to_numpy()
        last_run_start = find_run_boundaries(anchors)[-2]
        if (
            last_run_start
            or buffered
            and buffered[-1]["piece"][-1]["id"].as_py() != anchors[0]
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_run_start)])
            buffered = []
        buffered.append(batch.slice(last_run_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _merge_spans(ranges: DataFrame, window: int) -> DataFrame:
    """Merge each piece's overlapping or adjacent repeated windows into maximal byte spans."""
    window_sql = (
        "PARTITION BY piece ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    byte_ranges = ranges.withColumn("stop", col("stop") + window - 1)
    is_new_span = expr(
        f"int(start > coalesce(max(stop) OVER ({window_sql} 1 PRECEDING), -1))"
    )
    span_id = expr(f"sum(opens) OVER ({window_sql} CURRENT ROW)")
    numbered = byte_ranges.withColumn("opens", is_new_span).withColumn(
        "number", span_id
    )
    span = struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
        "span"
    )
    spans = numbered.groupBy("piece", "number").agg(span)
    return spans.groupBy("piece").agg(sort_array(collect_list("span")).alias("spans"))
