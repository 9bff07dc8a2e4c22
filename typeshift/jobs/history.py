"""Point-in-time jobs over the entity history, from the export to the end of the write log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from typeshift.migrations.point_in_time import HISTORY_TABLE, migrate_as_of
from typeshift.operators.entities import final_type
from typeshift.operators.history import (
    VERSION_COLUMNS,
    join_as_of,
    filter_valid_writes,
    is_valid_at,
    build_version_history,
)
from typeshift.plans.actions import RenameType
from typeshift.plans.routes import build_type_routes
from typeshift.runtime import materialize, new_scratch_path, quoted
from typeshift.schema import ENTITIES
from typeshift.sources.mappings import read_stored_mapping
from typeshift.sources.repository import read_tables

EXPORTED_AT = datetime(2025, 1, 1)
CUTOVER_AT = datetime(2025, 1, 8)


def point_in_time_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exported_at: datetime = EXPORTED_AT,
    cutover_at: datetime = CUTOVER_AT,
) -> DataFrame:
    """Apply the namespace move to the entities as of ``cutover_at`` and publish them.

    Returns every entity version with its old and new type.
    """
    mapping = read_stored_mapping(spark, data_dir, "namespace_move")
    mapping.require_only(RenameType)
    entities, write_log = read_tables(spark, data_dir, ENTITIES, "entity_changes")
    target_dir = output_dir or new_scratch_path(spark, "point-in-time")
    history = migrate_as_of(
        {ENTITIES: entities},
        write_log,
        mapping,
        target_dir,
        exported_at=exported_at,
        cutover_at=cutover_at,
    )[HISTORY_TABLE]
    return history.select(
        "id",
        *VERSION_COLUMNS,
        is_valid_at(cutover_at).alias("at_cutover"),
        col("type").alias("old_type"),
        final_type(build_type_routes(mapping.steps)).alias("type"),
        *map(quoted, entities.drop("id", "type").columns),
    )


def parents_at_write_time(
    spark: SparkSession, data_dir: str, exported_at: datetime = EXPORTED_AT
) -> DataFrame:
    """Join each write that references a parent to that parent as of the write time, if it existed.

    A cutover just after a write whose parent did not exist would publish an orphan.
    """
    entities, write_log = read_tables(spark, data_dir, ENTITIES, "entity_changes")
    projected_log = write_log.select(
        "change_id", "op", "changed_at", "entity_id", "type", "path"
    )
    history = build_version_history(
        entities.select("id", "type", "path"), projected_log, exported_at
    )
    writes = filter_valid_writes(write_log).filter(
        "op <> 'delete' AND parent_id IS NOT NULL"
    )
    writes = writes.select(
        "change_id", "entity_id", "changed_at", "parent_id"
    ).distinct()
    joined = join_as_of(
        writes, materialize(history, "history"), "parent_id", "changed_at", "parent"
    )
    return joined.selectExpr(
        "* EXCEPT (parent)",
        "parent IS NOT NULL AS parent_existed",
        "parent.type AS parent_type",
        "parent.path AS parent_path",
    )
