"""Change data capture (CDC) from the source system's write log between export and cutover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from typeshift.operators.changes import (
    get_latest_changes,
    merge_changes,
    get_invalid_writes,
    get_valid_writes,
)
from typeshift.operators.declarations import get_declared_types
from typeshift.operators.entities import final_type
from typeshift.plans.actions import Mapping, RenameType
from typeshift.plans.routes import build_type_routes
from typeshift.runtime import setting
from typeshift.schema import ENTITIES
from typeshift.sources.snapshots import Snapshot, open_snapshot
from typeshift.streaming.sink import Append, start_batch_sink, prepare_target

RETIRED_WRITES = "retired_type_writes"

_UPDATES = "updated_counts"
_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_catch_up(
    log: DataFrame,
    entities: DataFrame,
    mapping: Mapping,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep a replica of the exported ``entities`` in sync, applying a rename-only mapping.

    The replica is stored as the migrated export plus keyed changes. Each batch appends its latest
    change per entity, so its cost depends only on its own size, and a single aggregation drops
    superseded changes at cutover. Deletes are kept as tombstones so that a late-arriving older
    change cannot restore a deleted entity. Invalid writes go to ``quarantine``.
    """
    mapping.require_only(RenameType)
    new_type = final_type(build_type_routes(mapping.steps))
    schemas = {
        "changed_entities": get_valid_writes(log).schema,
        "quarantine": get_invalid_writes(log).schema,
    }
    initial_tables = {"exported_entities": entities.withColumn("type", new_type)}
    snapshot = prepare_target(log, target, mapping.fingerprint, schemas, initial_tables)

    def write_batch(batch_df: DataFrame, append: Append) -> None:
        latest_changes = get_latest_changes(
            get_valid_writes(batch_df).withColumn("type", new_type)
        )
        append("changed_entities", latest_changes)
        append("quarantine", get_invalid_writes(batch_df))

    return start_batch_sink(log, snapshot, write_batch, interval)


def read_current_entities(snapshot: Snapshot) -> DataFrame:
    """Read the ``start_catch_up`` replica as of ``snapshot``. Safe while the stream is running."""
    latest_changes = get_latest_changes(snapshot["changed_entities"])
    return merge_changes(snapshot["exported_entities"], latest_changes)


def cut_over(spark: SparkSession, target: str) -> Snapshot:
    """Publish the replica as the plain table ``entities``. Call after the stream stops."""
    snapshot = open_snapshot(spark, target)
    return snapshot.stage({ENTITIES: read_current_entities(snapshot)}).commit(
        **snapshot.state
    )


def start_retired_type_watch(
    log: DataFrame, plugin_types: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of writes with undeclared types, read by ``read_current_counts``.

    Writes are deduplicated without a watermark, so each counts once however often or late it is
    delivered. The deduplication state is stored on disk in RocksDB rather than on the executor
    heap. Each batch appends only the counts it updated.
    """
    hour_start = window("changed_at", "1 hour").start
    counts = (
        log.filter(
            "op IN ('insert', 'update') AND changed_at IS NOT NULL AND type IS NOT NULL"
        )
        .join(get_declared_types(plugin_types, "entity"), "type", "left_anti")
        .select("change_id", "op", "type", hour_start.alias("hour_start"))
        .dropDuplicates(["change_id"])
        .groupBy("hour_start", "type")
        .agg(
            expr("count_if(op = 'insert') AS n_inserts"),
            expr("count_if(op = 'update') AS n_updates"),
            expr("max(change_id) AS last_change_id"),
        )
    )
    snapshot = prepare_target(
        counts, target, RETIRED_WRITES, {_UPDATES: counts.schema}, initial={}
    )

    def write_batch(batch_df: DataFrame, append: Append) -> None:
        append(_UPDATES, batch_df)

    with setting(log.sparkSession, _STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER):
        return start_batch_sink(
            counts, snapshot, write_batch, interval, output_mode="update"
        )


def read_current_counts(snapshot: Snapshot) -> DataFrame:
    """Read the counts maintained by ``start_retired_type_watch`` as of ``snapshot``.

    All three metrics increase monotonically, so the maximum of each is its current value.
    """
    metrics = (
        F.max(name).alias(name) for name in ("n_inserts", "n_updates", "last_change_id")
    )
    return snapshot[_UPDATES].groupBy("hour_start", "type").agg(*metrics)


def publish_counts(spark: SparkSession, target: str) -> Snapshot:
    """Publish counts as the plain table ``retired_type_writes``. Call after the stream stops."""
    snapshot = open_snapshot(spark, target)
    return snapshot.stage({RETIRED_WRITES: read_current_counts(snapshot)}).commit(
        **snapshot.state
    )
