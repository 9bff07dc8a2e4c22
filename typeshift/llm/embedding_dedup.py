"""Exact cosine similarity self-join of embeddings, using the pigeonhole principle over subspaces.

Unit vectors with cosine similarity ``c`` have a squared distance of ``2 - 2c``. A rotation
preserves that distance and spreads it across dimensions. If the dimensions are split into blocks,
each with a proportional distance budget, a similar pair is within budget in at least one block.
A range join per low-dimensional block thus finds all candidates, which the exact cosine verifies.

For the range join, a k-d tree partitions each block into balanced cells. Each vector has one home
cell and is replicated to cells within range. Cells are as large as a task can hold, since every
replica adds shuffle volume. Each task splits its cell into small leaves and compares a vector only
with the leaves in range. Pairs are verified, counted and merged into components within the task, so
they are never shuffled, however large a cluster of near-duplicates is.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, when, xxhash64

from typeshift.llm.arrays import counts_to_offsets, mix64, owners, places, flatten_lists
from typeshift.llm.components import merge_labels, with_component_ids
from typeshift.llm.execution import (
    Batches,
    Columns,
    map_batches,
    share,
    iter_sorted_groups,
    store,
)
from typeshift.operators.joins import lookup_join
from typeshift.runtime import repartition_for_parallelism

# Batch sizes for routing vectors and for comparing them with a leaf.
ROUTING_BATCH_ROWS = 2_048
COMPARISON_BATCH_ROWS = 2_048
# Distances are computed for this many rows at a time to fit in the CPU cache.
STRIP_ROWS = 64
# Approximate cap on the values held per task. Cells of high-dimensional vectors get fewer rows.
MAX_VALUES_PER_CELL = 1 << 23
SAMPLES_PER_LEAF = 64
# Added to distance thresholds so that rounding errors never drop a pair.
DISTANCE_TOLERANCE = 1e-5
# Upper bound on the routing perturbation that lets the tree split vectors with the same direction.
JITTER = 1e-9


@dataclass(frozen=True)
class Vectors:
    """Distinct vectors, zero-padded to a common width, and their rotated unit vectors by block."""

    nodes: np.ndarray
    copies: np.ndarray
    lengths: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, rotation: np.ndarray) -> Self:
        flat_values, offsets = flatten_lists(batch["embedding"])
        lengths = np.diff(offsets)
        values = np.zeros((len(batch), rotation.shape[1]))
        values[owners(lengths), places(lengths)] = flat_values
        # Scaling by a power of two preserves cosines and keeps squares from overflowing.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        norms = np.linalg.norm(values, axis=1)
        blocks = (values / norms[:, None]) @ rotation
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        return cls(nodes, copies, lengths, values, norms, blocks)

    def take(self, rows: np.ndarray | slice) -> Self:
        columns = self.nodes, self.copies, self.lengths, self.values, self.norms
        return type(self)(*(column[rows] for column in columns), self.blocks[:, rows])

    def routing_points(self, block: int) -> np.ndarray:
        return self.blocks[block] + (mix64(self.nodes) * (JITTER / 2**64))[:, None]


@dataclass(frozen=True)
class KdTree:
    """A complete k-d tree of bounding boxes. The root is box 1; box n splits into 2n and 2n + 1."""

    lows: np.ndarray
    highs: np.ndarray
    depth: int

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> Self:
        lows = np.full((2 << depth, points.shape[1]), -np.inf)
        highs, points_by_box = -lows, {1: points}
        for box in range(1, 1 << depth):
            subset = points_by_box.pop(box)
            children = [2 * box, 2 * box + 1]
            axis = subset.var(axis=0).argmax() if len(subset) else 0
            pivot = np.median(subset[:, axis]) if len(subset) else highs[box, axis]
            lows[children], highs[children] = lows[box], highs[box]
            highs[2 * box, axis] = lows[2 * box + 1, axis] = pivot
            points_by_box.update(
                zip(
                    children,
                    (subset[subset[:, axis] < pivot], subset[subset[:, axis] >= pivot]),
                )
            )
        return cls(lows, highs, depth)

    def reach(
        self, points: np.ndarray, max_sq_distance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, leaf) index pairs within ``max_sq_distance``, ordered by point."""
        rows = np.arange(len(points))
        boxes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            rows = np.repeat(rows, 2)
            boxes = (2 * boxes[:, None] + [0, 1]).ravel()
            gaps = np.maximum(
                self.lows[boxes] - points[rows], points[rows] - self.highs[boxes]
            )
            in_range = np.square(gaps.clip(min=0)).sum(axis=1) <= max_sq_distance
            rows, boxes = rows[in_range], boxes[in_range]
        return rows, boxes


@dataclass(frozen=True)
class SubspacePartitioner:
    """Partitions vectors into cells by block. Each tree leaf has ``n_slices`` cells."""

    min_cosine: float
    rotation: np.ndarray
    trees: list[KdTree]
    n_slices: int

    @property
    def budget(self) -> float:
        """One block's share of the maximum squared distance between matching vectors."""
        return (2 - 2 * self.min_cosine) / len(self.trees) + DISTANCE_TOLERANCE

    def route(
        self, vectors: Vectors, block: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign vectors to a block's cells, returning row indices, cell ids and replica flags."""
        points = vectors.routing_points(block)
        tree = self.trees[block]
        rows, leaves = tree.reach(points, 0)
        home_cells = leaves[np.searchsorted(rows, np.arange(len(points)))]
        home_cells = home_cells * self.n_slices + vectors.nodes % self.n_slices
        rows, leaves = tree.reach(points, self.budget + DISTANCE_TOLERANCE)
        cells = (leaves[:, None] * self.n_slices + np.arange(self.n_slices)).ravel()
        rows = np.repeat(rows, self.n_slices)
        # Replicate in only one direction per cell pair. Alternating by parity balances the load.
        selected = (home_cells[rows] <= cells) == ((home_cells[rows] + cells) % 2 == 0)
        return rows[selected], cells[selected], (cells != home_cells[rows])[selected]

    def links(
        self, probe: Vectors, build: Vectors, block: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching pairs for which ``block`` is the first block within budget."""
        left, right = _range_join(
            probe.blocks[block], build.blocks[block], self.budget + DISTANCE_TOLERANCE
        )
        cosines = _dot_products(probe.values, build.values, left, right)
        cosines /= probe.norms[left] * build.norms[right]
        is_match = (cosines >= self.min_cosine) & (
            probe.lengths[left] == build.lengths[right]
        )
        left, right = left[is_match], right[is_match]
        for block_idx in range(block + 1):
            probe_points = probe.blocks[block_idx]
            build_points = build.blocks[block_idx]
            sq_distances = (
                _squared_norms(probe_points)[left] + _squared_norms(build_points)[right]
            )
            sq_distances -= 2 * _dot_products(probe_points, build_points, left, right)
            mask = (sq_distances <= self.budget) == (block_idx == block)
            left, right = left[mask], right[mask]
            if not len(left):
                break
        return left, right


def find_near_duplicates(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.9,
    block_dims: int = 8,
    cell_rows: int = 65_536,
    leaf_rows: int = 1_024,
    sample_values: int = 1 << 22,
) -> DataFrame:
    """Cluster near-duplicate rows of ``embeddings`` (vec_id, embedding) by cosine similarity.

    Each row gets ``n_links``, the number of other rows with a double-precision cosine of at least
    ``min_cosine``; ``component_id``, the smallest id in its connected component; and ``kept``,
    whether that id is its own. The join is exact. Cells are fitted to a sample of at most
    ``sample_values`` values, which affects only load balancing. ``cell_rows`` and ``leaf_rows``
    do not affect the result either.

    A vector has no matches if it is null, empty or zero, or contains a null, NaN or infinity.
    Vectors of different lengths never match. Repeated rows count as duplicates of each other. A row
    with a null id matches like any other, and is kept only if its component has no non-null id.
    Other columns are ignored regardless of their names. Empty input gives an empty result.
    """
    is_finite = "x IS NOT NULL AND abs(x) < double('infinity')"
    is_valid = expr(
        f"forall(embedding, x -> {is_finite}) AND exists(embedding, x -> x != 0)"
    )
    node = when(is_valid, xxhash64("embedding")).alias("node")
    keyed_df = embeddings.select(col("vec_id").cast("long"), "embedding", node)
    vectors_df = keyed_df.filter("node IS NOT NULL").groupBy("node", "embedding")
    vectors_df = store(vectors_df.agg(count("*").alias("copies")), "vectors")

    partitioner = _fit_subspaces(
        vectors_df, min_cosine, block_dims, cell_rows, sample_values
    )
    edges_df = store(
        _join_cells(
            repartition_for_parallelism(vectors_df, "node"), partitioner, leaf_rows
        ),
        "neighbours",
    )
    degrees_df = edges_df.select("node", "n_links").union(
        vectors_df.selectExpr("node", "copies - 1")
    )
    degrees_df = (
        degrees_df.filter("n_links > 0")
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    members_df = lookup_join(
        keyed_df.drop("embedding"),
        store(degrees_df, "degrees"),
        "node",
        row_id="vec_id",
    )
    return with_component_ids(members_df, edges_df, "vec_id").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _fit_subspaces(
    vectors_df: DataFrame,
    min_cosine: float,
    block_dims: int,
    cell_rows: int,
    sample_values: int,
) -> SubspacePartitioner:
    n_rows, n_dims = vectors_df.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    cell_rows = min(cell_rows, max(1, MAX_VALUES_PER_CELL // n_dims))
    n_blocks = -(-n_dims // block_dims)
    n_cells = max(1, -(-n_rows // cell_rows))
    noise = np.random.default_rng(0).standard_normal((n_blocks * block_dims, n_dims))
    rotation = (
        np.linalg.qr(noise)
        .Q.reshape(n_blocks, block_dims, n_dims)
        .transpose(0, 2, 1)
        .copy()
    )

    n_samples = min(2 * n_cells * SAMPLES_PER_LEAF, max(1, sample_values // n_dims))
    sample = vectors_df.filter(pmod(xxhash64("node"), max(1, n_rows // n_samples)) == 0)
    sample = sample.orderBy("node").limit(n_samples).toArrow()
    depth = min(
        (n_cells - 1).bit_length(), (len(sample) // SAMPLES_PER_LEAF).bit_length()
    )
    columns = [column.combine_chunks() for column in sample.columns]
    vectors = Vectors.of(pa.record_batch(columns, sample.column_names), rotation)
    trees = [
        KdTree.fit(vectors.routing_points(block), depth) for block in range(n_blocks)
    ]
    return SubspacePartitioner(
        min_cosine, rotation, trees, n_slices=-(-n_cells >> depth)
    )


def _join_cells(
    vectors_df: DataFrame, partitioner: SubspacePartitioner, leaf_rows: int
) -> DataFrame:
    """Return a match count and a connected node for each vector and cell where it has matches."""
    partitioner_bc = share(vectors_df.sparkSession, partitioner)

    def route(batches: Batches) -> Iterator[Columns]:
        task_partitioner = partitioner_bc.value
        n_cells = task_partitioner.n_slices << task_partitioner.trees[0].depth
        for batch in _slice_batches(
            batches, max(1, min(ROUTING_BATCH_ROWS, 32 * ROUTING_BATCH_ROWS // n_cells))
        ):
            vectors = Vectors.of(batch, task_partitioner.rotation)
            for block in range(len(task_partitioner.trees)):
                rows, cells, is_replica = task_partitioner.route(vectors, block)
                yield np.full(len(rows), block), cells, is_replica.astype(
                    int
                ), *batch.take(rows).columns

    def join(batches: Batches) -> Iterator[Columns]:
        groups = iter_sorted_groups(batches, "block", "cell", "visits")
        for (block, _), cell_groups in groupby(groups, lambda group: group[0][:2]):
            (_, _, is_replica), first_group = next(cell_groups)
            if not is_replica:
                home_batch = pa.concat_batches(list(first_group))
                replicas = (
                    batch for _, replica_group in cell_groups for batch in replica_group
                )
                yield from _join_cell(
                    partitioner_bc.value, block, home_batch, replicas, leaf_rows
                )

    schema = f"block int, cell long, visits int, {vectors_df.schema.toDDL()}"
    routed_df = map_batches(vectors_df, route, schema).repartition("block", "cell")
    routed_df = routed_df.sortWithinPartitions("block", "cell", "visits")
    return map_batches(routed_df, join, "node long, other long, n_links long")


def _join_cell(
    partitioner: SubspacePartitioner,
    block: int,
    home_batch: pa.RecordBatch,
    replicas: Batches,
    leaf_rows: int,
) -> Iterator[Columns]:
    """Self-join a cell's home vectors, then probe them with replicas streamed from other cells."""
    build = Vectors.of(home_batch, partitioner.rotation)
    leaves = list(
        _split_into_leaves(build.blocks[block], np.arange(len(home_batch)), leaf_rows)
    )
    build = build.take(np.concatenate(leaves))
    leaf_offsets = counts_to_offsets(np.array([*map(len, leaves)]))
    labels = np.arange(len(home_batch))
    degrees = np.zeros(len(home_batch), np.int64)
    for probe in chain(
        [build], (Vectors.of(batch, partitioner.rotation) for batch in replicas)
    ):
        first_match, n_links = np.zeros((2, len(probe.nodes)), np.int64)
        for left, right in _find_edges_by_leaf(
            partitioner, block, probe, build, leaf_offsets
        ):
            is_first = n_links[left] == 0
            first_match[left[is_first]] = right[is_first]
            labels = merge_labels(labels, first_match[left], right)
            np.add.at(degrees, right, probe.copies[left])
            np.add.at(n_links, left, build.copies[right])
        matched = np.flatnonzero(n_links)
        yield probe.nodes[matched], build.nodes[labels[first_match[matched]]], n_links[
            matched
        ]
    matched = np.flatnonzero(degrees)
    yield build.nodes[matched], build.nodes[labels[matched]], degrees[matched]


def _split_into_leaves(
    points: np.ndarray, rows: np.ndarray, leaf_rows: int
) -> Iterator[np.ndarray]:
    """Bisect ``rows`` along the highest-variance axis until no leaf exceeds ``leaf_rows``."""
    if len(rows) <= leaf_rows:
        yield rows
        return
    subset = points[rows]
    for half in np.array_split(
        rows[np.argsort(subset[:, subset.var(axis=0).argmax()])], 2
    ):
        yield from _split_into_leaves(points, half, leaf_rows)


def _find_edges_by_leaf(
    partitioner: SubspacePartitioner,
    block: int,
    probe: Vectors,
    build: Vectors,
    leaf_offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching pairs per leaf, pruning by bounding box. A self-join yields each pair once."""
    points = np.ascontiguousarray(probe.blocks[block].T, np.float32)
    for start, stop in pairwise(leaf_offsets):
        leaf = build.take(slice(start, stop))
        leaf_points = leaf.blocks[block].astype(np.float32)
        probe_points = points[:, :stop] if probe is build else points
        gaps = probe_points - probe_points.clip(
            leaf_points.min(axis=0)[:, None], leaf_points.max(axis=0)[:, None]
        )
        candidates = np.flatnonzero(
            _squared_norms(gaps.T) <= partitioner.budget + DISTANCE_TOLERANCE
        )
        for offset in range(0, len(candidates), COMPARISON_BATCH_ROWS):
            rows = candidates[offset : offset + COMPARISON_BATCH_ROWS]
            left, right = partitioner.links(probe.take(rows), leaf, block)
            left, right = rows[left], start + right
            if probe is build:
                left, right = left[left < right], right[left < right]
            if len(left):
                yield left, right


def _range_join(
    left: np.ndarray, right: np.ndarray, max_sq_distance: float
) -> tuple[np.ndarray, ...]:
    """Return index pairs of points within ``max_sq_distance``, computed in single precision."""
    left = np.column_stack(
        [left, np.ones(len(left)), _squared_norms(left) - max_sq_distance]
    ).astype(np.float32)
    right = np.array(
        [*-2 * right.T, _squared_norms(right), np.ones(len(right))], np.float32
    )
    in_range = np.empty((len(left), right.shape[1]), bool)
    for start in range(0, len(left), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        np.less_equal(left[strip] @ right, 0, out=in_range[strip])
    # Matches are sparse, so bit-pack the mask and scan eight pairs at a time.
    packed = np.packbits(in_range)
    hits = np.flatnonzero(packed != 0)
    hit_idx, bit_idx = np.divmod(np.flatnonzero(np.unpackbits(packed[hits]) != 0), 8)
    return np.divmod(8 * hits[hit_idx] + bit_idx, right.shape[1])


def _dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute dot products for the given index pairs, using a full matrix product if cheaper."""
    if len(left_idx) * left.shape[1] > len(left) * len(right):
        return (left @ right.T)[left_idx, right_idx]
    return np.einsum("ij,ij->i", left[left_idx], right[right_idx])


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _slice_batches(batches: Batches, n_rows: int) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            yield batch.slice(start, n_rows)
