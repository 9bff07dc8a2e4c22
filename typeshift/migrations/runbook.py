"""The routine for upgrading a document repository: preview, back up, migrate, verify."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from typeshift.audit.verification import remaining_types
from typeshift.migrations.preview import preview_migration
from typeshift.migrations.run import run_migration
from typeshift.plans.actions import Mapping, MigrateTasks
from typeshift.runtime import materialize
from typeshift.schema import Repository, session_of
from typeshift.sources.backup import back_up, verify_backup


def run_upgrade(
    repo: Repository, mapping: Mapping, backup_folder: str, target: str
) -> DataFrame:
    """Take ``mapping`` through the whole routine, and return one row per step.

    ``previewed`` and ``altered`` are its live rows in the dry run and in the real one.
    ``index_left`` and ``scripts_left`` count what still has its old task type in the published
    tables; they are null for a step that retires no task type. Nothing is migrated unless the
    backup reads back as it should.
    """
    mapping.require_system("document")
    preview = materialize(preview_migration(repo, mapping), "preview")
    back_up(repo, backup_folder)
    verify_backup(session_of(repo), backup_folder)
    published = run_migration(repo, mapping, target)

    altered = published["migration_report"].filter(
        "table_name IN ('configurations', 'tasks')"
    )
    types = [step.action.type for step in mapping.steps_of(MigrateTasks)]
    left = remaining_types(published.read(*repo), types).withColumnRenamed(
        "type", "old_type"
    )
    retires = "target = 'task' AND old_type <> new_type"
    # Both broadcast sides have at most one row per step.
    return (
        preview.join(broadcast(altered.select("step", "rows_affected")), "step")
        .join(broadcast(left), "old_type", "left")
        .selectExpr(
            "step",
            "old_type",
            "new_type",
            "rows_matched AS previewed",
            "rows_affected AS altered",
            f"if({retires}, coalesce(index_left, 0), NULL) AS index_left",
            f"if({retires}, coalesce(scripts_left, 0), NULL) AS scripts_left",
        )
    )
