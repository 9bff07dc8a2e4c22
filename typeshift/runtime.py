"""Cluster runtime utilities: shared scratch storage, size estimates and concurrency."""

import atexit
import json
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from typeshift.errors import RepositoryError

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12
# Target range for the stored payload bytes processed by one Python task.
MIN_TASK_BYTES = 384 * 1024
MAX_TASK_BYTES = 128 * 1024 * 1024

_scratch_tables: list[str] = []
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# For each overridden config key: the session's original value, followed by the active overrides.
_settings: dict[tuple[SparkSession, str], list[str]] = {}
_settings_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts as
    long as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RepositoryError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    shared_dir = tempfile.mkdtemp(prefix="typeshift-")
    atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    sc.setCheckpointDir(shared_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Compute ``frame`` once by writing it to a shared scratch table and reading it back.

    The table survives executor loss, gives the optimizer accurate size statistics, and enables
    column pruning in later queries.
    """
    path = new_scratch_path(frame.sparkSession, f"scratch-{label}")
    _scratch_tables.append(path)
    frame.write.parquet(path)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _scratch_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed.

    Only the exact DataFrame objects returned by ``materialize`` are released. Others are ignored.
    """
    for df in dfs:
        if scratch_path := _scratch_paths.pop(df, None):
            fs, hadoop_path = resolve_hadoop_path(df.sparkSession, scratch_path)
            fs.delete(hadoop_path, True)


def drop_scratch_tables(spark: SparkSession) -> None:
    """Delete all scratch tables created by this process, invalidating DataFrames built on them."""
    while _scratch_tables:
        fs, hadoop_path = resolve_hadoop_path(spark, _scratch_tables.pop())
        fs.delete(hadoop_path, True)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for queries started inside the block.

    Blocks may overlap across threads. The original value is restored when the last one exits.
    """
    with _settings_lock:
        values = _settings.setdefault((spark, key), [spark.conf.get(key)])
        spark.conf.set(key, value)
        values.append(value)
    try:
        yield
    finally:
        with _settings_lock:
            del values[values.index(value, 1)]
            spark.conf.set(key, values[-1])
            if len(values) == 1:
                del _settings[spark, key]


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run the callables concurrently so that independent Spark jobs share the cluster."""
    if len(funcs) < 2:
        return [func() for func in funcs]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item using ``run_concurrently`` and return the results by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(func, item) for item in items)))
    )


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``. Does not trigger a Spark job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_partitioned_by(frame: DataFrame, key: str) -> bool:
    """Return whether ``frame`` needs no shuffle to join on ``key``, e.g. because it is bucketed.

    Does not trigger a Spark job.
    """
    partitioning = (
        frame._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    )
    return bool(re.fullmatch(rf"hashpartitioning\({key}#\w+, \d+\)", partitioning))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def repartition_for_parallelism(frame: DataFrame, key: str) -> DataFrame:
    """Repartition a medium-sized table across the available cores before expensive per-row work.

    A table with enough bytes or files to give every core its own split is not shuffled.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(frame)
    n_partitions = min(n_cores, size_bytes // MIN_TASK_BYTES)
    if (
        n_partitions < 2
        or size_bytes >= n_cores * MAX_TASK_BYTES
        or len(frame.inputFiles()) >= n_partitions
    ):
        return frame
    return frame.repartition(n_partitions, key)


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small parameter table that is embedded in the query plan and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of any size from one JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def map_literal(entries: dict[str, object], value_type: str) -> Column:
    """Build a map literal with string keys."""
    return nested_literal(entries, f"map<string,{value_type}>")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def quoted(column: str) -> str:
    """Quote and escape a column name for safe use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"
