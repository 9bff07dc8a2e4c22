"""Count tables too large for one machine, sharded by key with one sorted array per shard.

Executors build the arrays and serve lookups. Only the head, a bounded set of the most frequent
keys, is collected to the driver. Broadcasting it keeps most lookups local and avoids hot-key skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from typeshift.llm import exchange
from typeshift.llm.arrays import SortedHashTable
from typeshift.llm.exchange import (
    Kind,
    MessageParts,
    serialize_items,
    receive,
    shuffle_to_shards,
    deserialize_items,
)
from typeshift.llm.execution import (
    Batches,
    Columns,
    batch_by_size,
    map_batches,
    find_run_boundaries,
    share,
    store,
    iter_text_slices,
)

# These limits bound memory use without affecting results. Maximum keys broadcast per table:
MAX_BROADCAST_KEYS = 1 << 17
# Number of values a task buffers before aggregating, and number of items it processes at a time.
AGGREGATION_BUFFER_VALUES = 3 << 19
ITEMS_PER_CHUNK = 1 << 18
# Costs are summed as integer multiples of this unit, so the result is independent of order.
COST_UNIT = 2.0**-20

# Lower bounds of the count histogram buckets: every small integer, then steps of 19%.
_COUNT_THRESHOLDS = np.unique(np.round(2 ** np.arange(0, 62, 0.25)).astype(np.int64))


@dataclass(frozen=True)
class CountTable:
    """A sharded table that maps each key to ``width`` sums. The first is a positive count."""

    shards: DataFrame
    n_shards: int
    width: int
    histogram: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        extract_items: Callable[[Batches], Iterable[np.ndarray]],
        n_shards: int,
        width: int = 1,
    ) -> Self:
        """Sum by key the matrices from ``extract_items``: one key row and ``width`` value rows."""

        def emit_items(batches: Batches) -> MessageParts:
            return ((Kind.ITEMS, items) for items in extract_items(batches))

        def aggregate_shard(batches: Batches) -> Iterator[Columns]:
            totals = _merge_counts(batches, width)
            buckets = np.searchsorted(_COUNT_THRESHOLDS, totals[1], side="right") - 1
            shard_id = TaskContext.get().partitionId()
            yield [shard_id], [Kind.OWNED], [serialize_items(totals, n_shards)], [
                np.bincount(buckets)
            ]

        shuffled = shuffle_to_shards(df, emit_items, n_shards, combine=summed)
        shards = store(
            map_batches(
                shuffled,
                aggregate_shard,
                f"{exchange.MESSAGE_SCHEMA}, sizes array<long>",
            ),
            "shards",
        )
        histogram = np.zeros(len(_COUNT_THRESHOLDS), np.int64)
        for bucket, size in (
            shards.select(posexplode("sizes")).groupBy("pos").sum("col").collect()
        ):
            histogram[bucket] = size
        return cls(shards, n_shards, width, histogram)

    def derived(
        self, transform: Callable[[np.ndarray], np.ndarray], width: int = 1
    ) -> "CountTable":
        """Build a new table by applying ``transform`` to each shard's keys and values."""

        def transform_shards(batches: Batches) -> Iterator[np.ndarray]:
            for items in receive_arrays(batches):
                for start in range(0, items.shape[1], ITEMS_PER_CHUNK):
                    yield summed(transform(items[:, start : start + ITEMS_PER_CHUNK]))

        return CountTable.of(self.shards, transform_shards, self.n_shards, width)

    def rows(
        self, to_columns: Callable[[np.ndarray], Columns], schema: str
    ) -> DataFrame:
        """Build a DataFrame by applying ``to_columns`` to each shard's keys and values."""

        def read_shards(batches: Batches) -> Iterator[Columns]:
            return map(to_columns, receive_arrays(batches))

        return map_batches(self.shards, read_shards, schema)

    def head(self, max_keys: int) -> SortedHashTable:
        """Collect up to ``max_keys`` of the most frequent keys. All other keys map to zeros."""
        cumulative_keys = np.cumsum(self.histogram[::-1])[::-1]
        min_count = _COUNT_THRESHOLDS[np.argmax(cumulative_keys <= max_keys)]
        parts = self.rows(
            lambda items: [[serialize_items(items[:, items[1] >= min_count])]],
            "part binary",
        )
        empty = np.zeros((1 + self.width, 0), np.int64)
        rows = parts.collect() if max_keys else []
        items = np.hstack([empty, *(deserialize_items(row.part) for row in rows)])
        return SortedHashTable.of(items[0], items[1:].T, missing=(0,) * self.width)


class Lookup(NamedTuple):
    """A count table and the function that computes each item's lookup key."""

    table: CountTable
    key_of: Callable[[np.ndarray], np.ndarray]


def receive_arrays(batches: Batches) -> Iterator[np.ndarray]:
    return (items for _, items in receive(batches))


def summed(items: np.ndarray) -> np.ndarray:
    """Group by the keys in the first row and sum the other rows. The result is sorted by key."""
    items = items.take(np.argsort(items[0]), axis=1)
    starts = find_run_boundaries(items[0])[:-1]
    return np.vstack([items[0, starts], np.add.reduceat(items[1:], starts, axis=1)])


def counted(occurrences: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield partial key counts for ``CountTable.of``, pre-aggregated so hot keys cause no skew."""
    for buffered in batch_by_size(occurrences, len, AGGREGATION_BUFFER_VALUES):
        yield np.stack(np.unique(np.concatenate(buffered), return_counts=True))


def sum_costs(
    texts: DataFrame,
    extract_items: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    lookups: Sequence[Lookup],
    cost_fn: Callable[[np.ndarray, list[np.ndarray]], np.ndarray],
    head_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the total ``cost`` of each text's items, keyed by its unique ``digest``.

    ``extract_items`` returns the source row indices and the items for a batch of texts. ``cost_fn``
    takes items and their values from each lookup. Items that miss the broadcast heads are shuffled
    to the shards of each partially broadcast table, largest first, until their cost is known.
    """
    heads = [lookup.table.head(head_keys) for lookup in lookups]
    sizes = [lookup.table.histogram.sum() for lookup in lookups]
    lookup_order = [
        i for i in np.argsort(sizes)[::-1].tolist() if len(heads[i].hashes) < sizes[i]
    ]
    key_fns = [lookup.key_of for lookup in lookups]
    pipeline = share(
        texts.sparkSession, _CostLookupPipeline(heads, key_fns, lookup_order, cost_fn)
    )

    def start_lookups(batches: Batches) -> MessageParts:
        next_id = TaskContext.get().partitionId() << 32
        for batch in iter_text_slices(batches):
            text_ids, (rows, items) = next_id + np.arange(len(batch)), extract_items(
                batch
            )
            yield Kind.RESULTS, np.stack(
                [text_ids, 0 * text_ids, batch["digest"].to_numpy()]
            )
            yield from pipeline.value.settle(0, text_ids[rows], items[:0], items)
            next_id += len(batch)

    def run_lookup_stage(stage: int, batches: Batches) -> MessageParts:
        return pipeline.value.visit(stage, receive(batches))

    def key_by_text(batches: Batches) -> MessageParts:
        return ((Kind.ITEMS, results) for _, results in emit_messages(batches))

    def aggregate_costs(batches: Batches) -> Iterator[Columns]:
        _, costs, digests = _merge_counts(batches, width=2)
        yield digests, costs * COST_UNIT

    # Items reference their text by a sequential id, which compresses far better than its digest.
    # Sorting keeps the ids deterministic across task retries.
    df, emit_messages = texts.sortWithinPartitions("digest"), start_lookups
    for stage, table in enumerate(lookups[i].table for i in lookup_order):
        df = shuffle_to_shards(
            df, emit_messages, table.n_shards, owned=table.shards.drop("sizes")
        )
        emit_messages = partial(run_lookup_stage, stage)
    partial_sums = shuffle_to_shards(
        df, key_by_text, lookups[0].table.n_shards, combine=summed
    )
    return store(
        map_batches(partial_sums, aggregate_costs, "digest long, cost double"), "costs"
    )


@dataclass(frozen=True)
class _CostLookupPipeline:
    """Routes items between shards as the rows: next key, text id, values fetched so far, item data.

    The first row of item data is delta-encoded against the key, so it usually takes no space.
    """

    heads: list[SortedHashTable]
    keys_of: list[Callable]
    visited: list[int]
    cost_of: Callable

    def visit(self, stage: int, parts: MessageParts) -> MessageParts:
        n_fetched = sum(self.heads[i].values.shape[1] for i in self.visited[:stage])
        _, shard = next(parts)
        shard = SortedHashTable(shard[0], np.pad(shard[1:].T, ((0, 1), (0, 0))))
        for kind, group in groupby(parts, itemgetter(0)):
            for buffered in batch_by_size(
                map(itemgetter(1), group), _n_items, ITEMS_PER_CHUNK
            ):
                if kind == Kind.RESULTS:
                    yield kind, np.hstack(buffered)
                    continue
                (keys, text_ids), fetched, items = np.split(
                    np.hstack(buffered), [2, 2 + n_fetched]
                )
                items[0] += keys
                yield from self.settle(
                    stage + 1, text_ids, np.vstack([fetched, shard[keys].T]), items
                )

    def settle(
        self, stage: int, text_ids: np.ndarray, fetched: np.ndarray, items: np.ndarray
    ) -> MessageParts:
        """Emit costs for items that need no shard lookups from ``stage`` on; forward the rest."""
        keys = [self.keys_of[i](items) for i in self.visited[stage:]]
        head_misses = [
            self.heads[i][table_keys][:, 0] == 0
            for i, table_keys in zip(self.visited[stage:], keys)
        ]
        if (unresolved := np.any(head_misses, axis=0)).any():
            # Head keys may be hot, so spread their items across shards using keys not in the table.
            next_keys = np.where(head_misses[0], keys[0], ~text_ids)
            rows = np.vstack(
                [next_keys, text_ids, fetched, items[0] - next_keys, items[1:]]
            )
            yield Kind.ITEMS, rows.compress(unresolved, axis=1)
            text_ids, fetched, items = (
                a.compress(~unresolved, axis=-1) for a in (text_ids, fetched, items)
            )
        if len(text_ids):
            yield _build_cost_results(text_ids, self._costs(fetched, items))

    def _costs(self, fetched: np.ndarray, items: np.ndarray) -> np.ndarray:
        inverse_indices = slice(None)
        if len(items) == 1:
            # Each item is a single number, so deduplicate and compute each cost only once.
            inverse_indices = pa.array(items[0]).dictionary_encode().indices.to_numpy()
            unique_indices = np.zeros(inverse_indices.max() + 1, np.int64)
            unique_indices[inverse_indices] = np.arange(len(inverse_indices))
            fetched, items = fetched.take(unique_indices, axis=1), items.take(
                unique_indices, axis=1
            )
        values = [
            head[key_fn(items)].T for head, key_fn in zip(self.heads, self.keys_of)
        ]
        for row, fetched_row in zip(
            (row for i in self.visited for row in values[i]), fetched
        ):
            row += fetched_row
        return self.cost_of(items, values)[inverse_indices]


def _build_cost_results(
    text_ids: np.ndarray, costs: np.ndarray
) -> tuple[Kind, np.ndarray]:
    encoded = pa.array(text_ids).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(
        totals, encoded.indices.to_numpy(), np.rint(costs / COST_UNIT).astype(np.int64)
    )
    return Kind.RESULTS, np.stack([encoded.dictionary.to_numpy(), totals, 0 * totals])


def _merge_counts(batches: Batches, width: int) -> np.ndarray:
    totals = np.zeros((1 + width, 0), np.int64)
    for buffered in batch_by_size(
        receive_arrays(batches), np.size, AGGREGATION_BUFFER_VALUES
    ):
        totals = summed(np.hstack([totals, *buffered]))
    return totals


def _n_items(items: np.ndarray) -> int:
    return items.shape[1]
