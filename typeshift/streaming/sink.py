"""A streaming file source and a multi-table sink that commits each micro-batch exactly once."""

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from typeshift.errors import ResumeError
from typeshift.schema import Repository
from typeshift.sources.layout import STANDARD_LAYOUT, Layout
from typeshift.sources.snapshots import Snapshot, open_snapshot

Append = Callable[[str, DataFrame], DataFrame]

_NO_FILES_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int = 1000,
    schema: StructType | str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Read the Parquet files under a directory or glob as a stream. Unknown columns pass through.

    ``schema`` is fixed when the stream starts. It defaults to the merged schema of existing files,
    or the table's required columns if there are none. Pass it if later files will add columns.
    A backlog is processed ``files_per_batch`` files at a time, which bounds the work on restart.
    """
    try:
        schema = schema or spark.read.option("mergeSchema", True).parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() not in _NO_FILES_ERRORS:
            raise
        schema = layout.required_schema(table)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return layout.adopt(table, reader.parquet(path))


def prepare_target(
    stream: DataFrame,
    target: str,
    purpose: str,
    schemas: dict[str, StructType],
    initial: Repository,
) -> Snapshot:
    """Commit a stream's initial tables, or validate that a restart has the same ``purpose``.

    The manifest records the stream's schema. A restart may add columns, which are null in
    existing rows, but is rejected if it would drop a column or change its data type.
    """
    snapshot = open_snapshot(stream.sparkSession, target)
    dtypes = dict(stream.dtypes)
    if not snapshot.version:
        staged = snapshot.declare(schemas).stage(initial)
        return staged.commit(purpose=purpose, columns=dtypes, runs={})
    if snapshot.state.get("purpose") != purpose or "runs" not in snapshot.state:
        raise ResumeError(
            f"{target} was written by another job or under another mapping"
        )
    committed_dtypes = snapshot.state.get("columns", {})
    if incompatible := [
        name for name, dtype in committed_dtypes.items() if dtypes.get(name) != dtype
    ]:
        raise ResumeError(
            f"{target} has columns that the stream would lose: {', '.join(incompatible)}"
        )
    return replace(snapshot, state=snapshot.state | {"columns": dtypes})


def start_batch_sink(
    stream: DataFrame,
    snapshot: Snapshot,
    write_batch: Callable[[DataFrame, Append], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, append)`` and commits, per micro-batch.

    ``append(table, df)`` writes one partition to a plain Parquet table and reads it back.
    Tables are partitioned by run id and batch id, and a commit only records the last batch id of
    each run. An interrupted batch therefore stays invisible in all tables, a replayed batch is
    skipped, and nothing is ever rewritten. The checkpoint is stored alongside the tables.
    Without a trigger ``interval`` such as "1 minute", the query processes available data and stops.
    """
    run_id = f"r{uuid.uuid4().hex[:12]}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal snapshot
        last_batch_by_run, staged = snapshot.state["runs"], snapshot
        if batch_id <= max(last_batch_by_run.values(), default=-1):
            # Already committed, but stateful operators still need to process the rows.
            batch_df.write.format("noop").mode("append").save()
            return
        last_batch_by_run = last_batch_by_run | {run_id: batch_id}
        when_clauses = " ".join(
            f"WHEN '{run}' THEN {last_id}" for run, last_id in last_batch_by_run.items()
        )

        def append(table: str, df: DataFrame) -> DataFrame:
            nonlocal staged
            partition_path = f"{snapshot.root}/{table}/_run={run_id}/_batch={batch_id}"
            df.write.parquet(partition_path)
            partition_filter = f"_batch <= CASE _run {when_clauses} END"
            staged = staged.including(table, df.schema, table, partition_filter)
            return df.sparkSession.read.schema(df.schema).parquet(partition_path)

        write_batch(batch_df, append)
        snapshot = staged.commit(**snapshot.state | {"runs": last_batch_by_run})

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{snapshot.root}/_stream")
        .trigger(**trigger)
        .start()
    )
