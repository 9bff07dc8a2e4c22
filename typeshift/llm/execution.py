"""Running array code inside Spark tasks with bounded memory, and keeping results between steps."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from typeshift.runtime import (
    Item,
    estimate_size_bytes,
    materialize,
    setting,
    repartition_for_parallelism,
)

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# Array code needs some tens of bytes for each byte of text, so texts are worked off in slices.
SLICE_BYTES = 1 << 20
# Spark buffers a batch several times outside its heap, so batches for Python are kept small too.
BATCH_BYTES = 7 << 19
# Up to this size, a table in a single file is worth a shuffle to keep all cores busy.
SMALL_TABLE_BYTES = 32 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_text_bytes(documents: DataFrame, *others: Column | str) -> DataFrame:
    """``doc_id``, the UTF-8 bytes of ``text`` (none for null), and the ``others``."""
    if estimate_size_bytes(documents) <= SMALL_TABLE_BYTES:
        documents = repartition_for_parallelism(documents, "doc_id")
    text = coalesce(col("text").cast("binary"), lit(b""))
    return documents.select(col("doc_id").cast("long"), text.alias("text"), *others)


def row_key() -> Column:
    """A key that tells documents apart even if ids are null or repeated. Equal rows share it."""
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("digest")
    )


def map_batches(
    frame: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Pass each partition's batches to ``function``, which yields the columns of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches: Batches) -> Batches:
        for columns in function(batches):
            arrays = [
                (
                    column.cast(kind)
                    if isinstance(column, pa.Array)
                    else pa.array(column, kind)
                )
                for column, kind in zip(columns, arrow_schema.types, strict=True)
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    evaluate.__name__ = function.__name__
    return frame.mapInArrow(evaluate, schema)


def map_texts(
    frame: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to slices of ``frame`` that hold about ``slice_bytes`` of ``text``."""

    def evaluate(batches: Batches) -> Iterator[Columns]:
        return map(function, iter_text_slices(batches, slice_bytes))

    evaluate.__name__ = function.__name__
    return map_batches(frame, evaluate, schema)


def iter_text_slices(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Cut batches into even slices of at most ``slice_bytes`` plus one text. Texts stay whole."""
    for batch in filter(len, batches):
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64)
        n_slices = -(-ends[-1] // slice_bytes)
        for start, stop in pairwise(
            find_run_boundaries((ends - 1) * n_slices // ends[-1])
        ):
            yield batch.slice(start, stop - start)


def batch_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], size: int
) -> Iterator[list[Item]]:
    """Consecutive items in lists, each closed by the item with which it reaches ``size``."""
    held, total = [], 0
    for item in items:
        held.append(item)
        if (total := total + size_of(item)) >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def iter_sorted_groups(batches: Batches, *keys: str) -> Iterator[tuple[tuple, Batches]]:
    """Each value of the integer ``keys``, by which rows are sorted, and a stream of its rows."""

    def parts() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise(find_run_boundaries(*columns)):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, stop - start
                )

    for key, group in groupby(parts(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and at last the number of rows."""
    starts = np.ones(len(columns[0]) + 1, bool)
    starts[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(starts)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code. A worker unpacks it only once."""

    class Parcel:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(Parcel())


def store(frame: DataFrame, label: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Write a step's result to the shared folder, and free the shuffle files that led to it.

    Later steps start from that table, also after an executor is lost.
    """
    spark = frame.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), setting(
        spark, _ARROW_BATCH_BYTES_CONF, str(batch_bytes)
    ):
        return materialize(frame, label)
