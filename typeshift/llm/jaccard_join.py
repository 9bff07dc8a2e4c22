"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Comparing all tiles of similar size would be quadratic, so two lossless prefix filters first
partition the documents into small *blocks*, such that no similar pair spans two blocks:

1. With shingles sorted by hash, a document can only match if its prefix shares shingles with
   another document's prefix. This prunes most documents and deduplicates identical sets.
2. With shingles sorted by ascending frequency, the prefixes of two similar documents must overlap.
   Boilerplate sorts last, so it does not put unrelated documents in the same block.

Each block is split into size bands, and each band into tiles that fit in memory. Within a tile
pair, the Hamming distance between two signatures gives an upper bound on the overlap, and only
pairs that pass this check are intersected. Already connected pairs are skipped, so a cluster of
near duplicates needs roughly one intersection per member.

Shared paragraphs can chain any number of dissimilar documents into one block. Tiles are therefore
compared only with adjacent tiles, and the remaining pairs are resolved by re-blocking on each rare
shingle.
"""

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    ln,
    row_number,
    struct,
)

from typeshift.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    mix64,
    owners,
    places,
    flatten_lists,
)
from typeshift.llm.components import find_roots, with_component_ids
from typeshift.llm.execution import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    row_key,
    find_run_boundaries,
    iter_sorted_groups,
    store,
    select_text_bytes,
)
from typeshift.llm.words import split_words
from typeshift.operators.joins import lookup_join

# The first filter extends its prefix by this fraction of the required overlap, so that a common
# phrase or a footer is not enough to pass it.
EXTRA_PROBE_FRACTION = 1 / 8
BITS_PER_SHINGLE = 4
# Fixed per-set overhead, measured in shingles, which bounds the number of sets in a tile.
SET_OVERHEAD = 256
TILE_PAIRS_PER_BATCH = 256


def join_similar_documents(
    documents: DataFrame,
    *,
    width: int = 5,
    min_percent: int = 75,
    tile_shingles: int = 1 << 20,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``documents``.

    A text's shingle set holds its distinct ``width``-word sequences, with A-Z lowercased; a shorter
    text is a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``min_percent`` percent. ``component_id`` is the smallest id in the document's connected
    component. Shingles and sets are identified by 64-bit hashes; no link is lost to sampling or
    limits.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row. This requires an
    intersection for every link between distinct sets, which is quadratic in a large cluster.

    A text that is null or has no words has an empty set and no links. Repeated rows are treated as
    exact duplicates, and rows with the same id but different texts as separate documents. Rows with
    a null id are linked like any other. Other columns are ignored, regardless of their names. Empty
    input produces an empty result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    texts = select_text_bytes(documents, row_key().alias("key")).drop("doc_id")
    profiles = store(
        _build_shingle_sets(texts, width, min_percent, probes_only=True), "profiles"
    )
    candidates = store(_filter_candidates(profiles), "suspects")
    texts = lookup_join(
        texts, candidates, "key", row_id="key", how="inner", screen=True
    )
    sets = store(_build_shingle_sets(texts, width, min_percent).drop("key"), "sets")
    blocking_edges = store(_build_blocking_edges(sets), "ties")
    banded = store(
        _assign_size_bands(
            sets, find_roots(blocking_edges).toDF("node", "block"), min_percent
        ),
        "banded",
    )
    members = profiles.selectExpr("key.id AS doc_id", "size AS n_shingles", "node")
    if count_links:
        degrees = store(
            _count_links(members, sets, banded, min_percent, tile_shingles), "degrees"
        )
        members = lookup_join(members, degrees, "node", row_id="doc_id").fillna(
            0, "n_links"
        )
    edges = _find_spanning_edges(
        sets, banded, blocking_edges, min_percent, tile_shingles
    )
    return with_component_ids(members, edges, "doc_id")


def find_similar_pairs(
    shingles: np.ndarray,
    offsets: np.ndarray,
    groups: np.ndarray,
    min_percent: int,
    every: bool = False,
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of similar sets from different ``groups``. Each set must be sorted.

    If ``every`` is true, yield all such pairs; otherwise only enough to connect the groups.
    """
    sizes, groups = np.diff(offsets), groups.copy()
    n_bits = 64 * math.ceil(BITS_PER_SHINGLE * sizes.max() / 64)
    bitmaps = np.zeros((len(sizes), n_bits), bool)
    bitmaps[owners(sizes), shingles % n_bits] = True
    signatures = np.packbits(bitmaps, axis=1).view(np.uint64)
    sets = np.split(shingles, offsets[1:-1])
    for i in range(1, len(sets)):
        candidates = np.flatnonzero(groups[:i] != groups[i])
        size_sums = sizes[i] + sizes[candidates]
        min_overlap = -(-size_sums * min_percent // (100 + min_percent))
        # Each differing signature bit implies a shingle that is in only one of the two sets.
        hamming_distances = np.bitwise_count(
            signatures[candidates] ^ signatures[i]
        ).sum(axis=1, dtype=int)
        max_overlap = np.minimum(
            (size_sums - hamming_distances) // 2,
            np.minimum(sizes[i], sizes[candidates]),
        )
        for j, threshold in zip(
            candidates[max_overlap >= min_overlap],
            min_overlap[max_overlap >= min_overlap],
        ):
            if groups[j] != groups[i] and _overlap(sets[i], sets[j]) >= threshold:
                yield i, j
                if not every:
                    groups[groups == groups[i]] = groups[j]


def _overlap(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def _build_shingle_sets(
    texts: DataFrame, width: int, min_percent: int, probes_only: bool = False
) -> DataFrame:
    """Return each text's sorted ``shingles``, or just the first filter's prefix if ``probes_only``.

    ``node`` is a hash of the whole set, and ``required`` is the minimum overlap for any match.
    """

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        hashes, counts = split_words(batch["text"], lower=True).windows(width, pad=True)
        hashes, row_indices = hashes.view(np.int64), owners(counts)
        for row_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
            row_hashes.sort()
        distinct = find_run_boundaries(row_indices, hashes)[:-1]
        hashes, sizes = hashes[distinct], np.bincount(
            row_indices[distinct], minlength=len(batch)
        )
        prefix_sums = np.concatenate([[0], np.cumsum(mix64(hashes).view(np.int64))])
        nodes = pa.array(
            np.diff(prefix_sums[counts_to_offsets(sizes)]), mask=sizes == 0
        )
        min_overlap = -(-sizes * min_percent // 100)
        metadata = batch["key"], nodes, pa.array(sizes), pa.array(min_overlap)
        if probes_only:
            n_probes = (
                sizes
                - min_overlap
                + np.ceil(min_overlap * EXTRA_PROBE_FRACTION).astype(int)
            )
            probes = hashes[
                np.repeat(counts_to_offsets(sizes)[:-1], n_probes) + places(n_probes)
            ]
            return *metadata, to_list_array(probes, counts_to_offsets(n_probes))
        # Duplicate rows with the same id all reach this point, so keep one row per set.
        first_indices = np.unique(nodes.to_numpy(), return_index=True)[1]
        return [
            column.take(first_indices)
            for column in (*metadata, to_list_array(hashes, counts_to_offsets(sizes)))
        ]

    columns_ddl = "node long, size long, required long, shingles array<long>"
    return map_texts(
        texts, shingle_batch, f"{texts.select('key').schema.toDDL()}, {columns_ddl}"
    )


def _filter_candidates(profiles: DataFrame) -> DataFrame:
    """Return one document key per set, pruning sets with too many unshared probes to match."""
    probes = profiles.select("node", explode("shingles").alias("shingle"))
    node_ranges = probes.groupBy("shingle").agg(
        F.min("node").alias("node"), expr("max(node) last")
    )
    unshared_counts = node_ranges.filter("node = last").groupBy("node").count()
    sets = profiles.filter("size > 0").groupBy("node", "size", "required")
    sets = sets.agg(F.min("key").alias("key")).join(unshared_counts, "node", "left")
    return sets.filter("coalesce(count, 0) <= size - required").select("key")


def _build_blocking_edges(sets: DataFrame) -> DataFrame:
    """Connect each ``node`` to the smallest node (``other``) with each of its rarest shared shingles.

    Any two similar sets therefore have an edge to a common ``other``.
    """
    postings = sets.select("node", "required", explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").agg(
        count("*").alias("n"), F.min("node").alias("other")
    )
    shared = store(shared.filter("n > 1"), "shingles")
    postings = lookup_join(postings, shared, "shingle", row_id="node", how="inner")
    # The rarest shingle shared by two similar sets ranks after at least required - 1 others.
    frequency_window = Window.partitionBy("node").orderBy(desc("n"), "shingle")
    ranked = postings.withColumn("place", row_number().over(frequency_window))
    return ranked.filter("place >= required").select("node", "other").distinct()


def _assign_size_bands(
    sets: DataFrame, blocks: DataFrame, min_percent: int
) -> DataFrame:
    """Assign each set a ``band`` by block and size, and replicate it one band down as a ``guest``.

    Bands are wide enough that similar sets always fall in the same or adjacent bands.
    """
    band_width = math.log(100 / min_percent) + 0.01
    bucketed = sets.select("node", "size", floor(ln("size") / band_width).alias("step"))
    return bucketed.join(blocks, "node").selectExpr(
        "node",
        f"size + {SET_OVERHEAD} AS load",
        "false AS settled",
        "posexplode(array(struct(block, step), struct(block, step - 1 AS step))) AS (guest, band)",
    )


def _find_spanning_edges(
    sets: DataFrame,
    banded: DataFrame,
    blocking_edges: DataFrame,
    min_percent: int,
    tile_shingles: int,
) -> DataFrame:
    """Return verified edges that span every connected component of the similarity graph.

    The first pass compares only adjacent tiles, which connects any large cluster of near
    duplicates. Bands with more than two tiles are then re-blocked by the direct ``blocking_edges``
    instead of their transitive closure. In each new band the largest group is marked ``settled``,
    and the remaining sets are compared with all others.
    """

    def find_edges(batch: pa.RecordBatch) -> np.ndarray:
        pairs = find_similar_pairs(
            *flatten_lists(batch["shingles"]), batch["group"].to_numpy(), min_percent
        )
        return batch["node"].to_numpy()[np.fromiter(pairs, (int, 2))]

    bands = store(_count_tiles(banded, tile_shingles), "bands")
    adjacent_tiles_expr = (
        "filter(array(tile - 1, tile + 1), other -> other BETWEEN 0 AND n_tiles - 1)"
    )
    tile_pairs = _explode_tile_pairs(
        banded.withColumn("group", col("node")), bands, adjacent_tiles_expr
    )
    edges = store(_hold(tile_pairs, sets, find_edges, "other"), "links")
    large_bands = bands.filter("n_tiles > 2").select("band")
    if large_bands.isEmpty():
        return edges

    banded = lookup_join(banded, large_bands, "band", row_id="node", how="inner")
    banded = banded.join(find_roots(edges), "node", "left")
    banded = banded.withColumn("group", coalesce("root", "node"))
    refined_band = expr("struct(other AS block, band.step)")
    banded = store(
        banded.join(blocking_edges, "node")
        .withColumn("band", refined_band)
        .drop("other"),
        "banded",
    )
    group_loads = banded.groupBy("band", "group").agg(F.sum("load").alias("load"))
    largest_groups = group_loads.groupBy("band").agg(
        F.max(struct("load", "group"))["group"].alias("largest")
    )
    banded = lookup_join(
        banded, store(largest_groups, "largest"), "band", row_id="node"
    )
    banded = store(banded.withColumn("settled", expr("group = largest")), "banded")
    bands = store(_count_tiles(banded, tile_shingles).filter("n_loose > 0"), "bands")
    other_tiles_expr = (
        "array_remove(sequence(0, if(settled, n_loose, n_tiles) - 1), tile)"
    )
    return edges.union(
        _hold(
            _explode_tile_pairs(banded, bands, other_tiles_expr),
            sets,
            find_edges,
            "other",
        )
    )


def _count_links(
    members: DataFrame,
    sets: DataFrame,
    banded: DataFrame,
    min_percent: int,
    tile_shingles: int,
) -> DataFrame:
    """Compute the per-row ``n_links`` of each set by comparing all tile pairs in each band."""

    def count_degrees(batch: pa.RecordBatch) -> np.ndarray:
        row_counts = batch["copies"].to_pylist()
        is_replica = batch["guest"].to_pylist()
        groups = batch["group"].to_numpy()
        degrees = [0] * len(batch)
        for i, j in find_similar_pairs(
            *flatten_lists(batch["shingles"]), groups, min_percent, every=True
        ):
            if not (is_replica[i] and is_replica[j]):
                degrees[i] += row_counts[j]
                degrees[j] += row_counts[i]
        return np.column_stack([batch["node"], degrees])

    rows_per_set = members.groupBy("node").agg(count("*").alias("copies"))
    bands = store(_count_tiles(banded, tile_shingles), "bands")
    tile_pairs = _explode_tile_pairs(
        banded.join(rows_per_set, "node"), bands, "sequence(0, n_loose - 1)"
    )
    tile_pairs = tile_pairs.withColumn("group", expr("if(tile = partner, node, tile)"))
    counts = _hold(tile_pairs, sets, count_degrees, "n").union(
        rows_per_set.selectExpr("node", "copies - 1")
    )
    return counts.groupBy("node").agg(F.sum("n").alias("n_links")).filter("n_links > 0")


def _count_tiles(banded: DataFrame, tile_shingles: int) -> DataFrame:
    """Count the tiles each band needs, both in total and for sets not marked ``settled``."""
    n_unsettled_expr, n_settled_expr = (
        f"ceil(sum(if({predicate}, load, 0)) / {tile_shingles})"
        for predicate in ("NOT settled", "settled")
    )
    bands = banded.groupBy("band").agg(
        expr(f"{n_unsettled_expr} AS n_loose"),
        expr(f"greatest({n_unsettled_expr} + {n_settled_expr}, 2) AS n_tiles"),
        expr("min(guest) = 0 AND count(*) > 1 AS needed"),
    )
    return bands.filter("needed").drop("needed")


def _explode_tile_pairs(
    banded: DataFrame, bands: DataFrame, partners_expr: str
) -> DataFrame:
    """Assign each set a ``tile`` and emit one row per tile in the SQL array ``partners_expr``.

    The ``meeting`` column is a hash key that identifies the band and unordered tile pair.
    """
    tile_expr = (
        "if(settled, n_loose + pmod(node, n_tiles - n_loose), pmod(node, n_loose))"
    )
    return (
        lookup_join(banded, bands, "band", row_id="node", how="inner")
        .withColumn("tile", expr(tile_expr))
        .withColumn("partner", expr(f"explode({partners_expr})"))
        .selectExpr(
            "*",
            "xxhash64(band, least(tile, partner), greatest(tile, partner)) AS meeting",
        )
        .drop("band", "load", "n_loose", "n_tiles")
    )


def _hold(
    meetings: DataFrame,
    sets: DataFrame,
    compare: Callable[[pa.RecordBatch], np.ndarray],
    name: str,
) -> DataFrame:
    """Group sets by tile pair and apply ``compare``, which returns (node, ``name``) rows."""

    def compare_partition(batches: Batches) -> Iterator[Columns]:
        groups = iter_sorted_groups(batches, "meeting")
        results = (
            compare(pa.concat_batches(list(group_batches)))
            for _, group_batches in groups
        )
        while chunk := list(islice(results, TILE_PAIRS_PER_BATCH)):
            yield np.concatenate(chunk).T

    tiled_sets = sets.select("node", "shingles").join(
        meetings.hint("shuffle_hash"), "node"
    )
    tiled_sets = tiled_sets.repartition("meeting").sortWithinPartitions(
        "meeting", "node"
    )
    return map_batches(tiled_sets, compare_partition, f"node long, {name} long")
