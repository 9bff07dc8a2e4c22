"""Streaming jobs. Each processes all available files and then returns its output table.

When rerun with the same ``output_dir``, a job resumes and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from typeshift.migrations.document import DocumentMigration
from typeshift.plans.actions import (
    DeleteEntities,
    DeleteProperty,
    Mapping,
    RenameProperty,
)
from typeshift.runtime import new_scratch_path
from typeshift.schema import ENTITIES, PROPERTIES
from typeshift.sources.mappings import read_stored_mapping
from typeshift.sources.repository import read_table
from typeshift.sources.snapshots import open_snapshot
from typeshift.streaming import exports, write_log
from typeshift.streaming.sink import read_file_stream


def stream_release_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the plugin replacement to the release stream and return each release's outcome."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_replace")
    output_path = output_dir or new_scratch_path(spark, "release-stream")
    releases = _read_table_stream(spark, data_dir, "releases")
    task_index = read_table(spark, data_dir, "tasks")
    exports.start_release_migration(
        releases, task_index, mapping, output_path
    ).awaitTermination()
    migration = DocumentMigration.stored_in(open_snapshot(spark, output_path), mapping)
    return migration.outcomes("releases").select(
        "release_id", "rewrites", "failures", "json"
    )


def stream_property_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply deletes and renames to the property stream and return the remaining rows."""
    mapping = Mapping.of(
        DeleteEntities("attic.Agent"),
        DeleteProperty("kiln.App", "legacyRoute"),
        RenameProperty("core.Dictionary", "entry", "entries"),
        RenameProperty("kiln.BundleModule", "space", "spaceName"),
    )
    output_path = output_dir or new_scratch_path(spark, "property-stream")
    properties = _read_table_stream(spark, data_dir, PROPERTIES)
    entities = read_table(spark, data_dir, ENTITIES)
    exports.start_property_migration(
        properties, entities, mapping, output_path
    ).awaitTermination()
    return open_snapshot(spark, output_path)[PROPERTIES]


def stream_entity_catch_up(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the write log to the entities migrated to the new namespace and return the result."""
    mapping = read_stored_mapping(spark, data_dir, "namespace_move")
    output_path = output_dir or new_scratch_path(spark, "catch-up")
    changes = _read_table_stream(spark, data_dir, "entity_changes")
    entities = read_table(spark, data_dir, ENTITIES)
    write_log.start_catch_up(changes, entities, mapping, output_path).awaitTermination()
    return write_log.cut_over(spark, output_path)[ENTITIES]


def stream_retired_type_writes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly counts of writes that still use entity types not declared by any plugin."""
    output_path = output_dir or new_scratch_path(spark, "retired-types")
    changes = _read_table_stream(spark, data_dir, "entity_changes")
    plugin_types = read_table(spark, data_dir, "plugin_types")
    write_log.start_retired_type_watch(
        changes, plugin_types, output_path
    ).awaitTermination()
    return write_log.publish_counts(spark, output_path)[write_log.RETIRED_WRITES]


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    return read_file_stream(spark, f"{data_dir}/{{{table}}}.parquet", table)
