"""Detect writes made since an export and flag those that migrating the export would overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from typeshift.migrations.entity import EntityMigration
from typeshift.operators.digests import DigestTree, changed_rows
from typeshift.plans.actions import Mapping
from typeshift.runtime import quoted, run_concurrently
from typeshift.schema import ENTITIES
from typeshift.sources.repository import write_table


def find_conflicts(
    exported: DataFrame,
    live: DataFrame,
    mapping: Mapping,
    export_digests: DigestTree | None = None,
) -> DataFrame:
    """Return one row per ``id`` that differs between the ``live`` and ``exported`` entities.

    ``live_op`` and ``changed_columns`` describe the live change. ``migration_op`` is the operation,
    if any, that ``mapping`` applies to that id in the export. ``conflict`` is true if writing the
    result back would alter the live row, e.g. by overwriting an update or giving a clone the id of
    an inserted row. No change log is required. ``export_digests`` is the export's precomputed
    digest tree, if available.
    """
    migration = EntityMigration({ENTITIES: exported}, mapping)
    live_changes, planned_changes = run_concurrently(
        exported.sparkSession,
        lambda: changed_rows(exported, live, known=export_digests),
        lambda: migration.changeset(ENTITIES),
    )
    row_state = struct(expr("op = 'delete' AS _absent"), *map(quoted, exported.columns))
    live_changes = live_changes.select(
        "id", expr("op AS live_op"), "changed_columns", row_state.alias("live")
    )
    planned_changes = planned_changes.select(
        "id", expr("op AS migration_op"), row_state.alias("migrated")
    )
    return live_changes.join(planned_changes, "id", "left").selectExpr(
        "* EXCEPT (live, migrated)",
        "migration_op IS NOT NULL AND NOT (live <=> migrated) AS conflict",
    )


def publish_conflicts(
    exported: DataFrame, live: DataFrame, mapping: Mapping, target: str
) -> DataFrame:
    """Write ``find_conflicts`` output to ``cutover_conflicts`` under ``target`` and read it back."""
    return write_table(
        find_conflicts(exported, live, mapping), "cutover_conflicts", target
    )
