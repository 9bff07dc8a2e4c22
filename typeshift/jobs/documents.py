"""Jobs that apply a single migration action to the document repository."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from typeshift.functions.edits import AddField, DropField, RenameField, SetValue
from typeshift.functions.values import Kind
from typeshift.migrations.document import DocumentMigration
from typeshift.migrations.run import run_migration
from typeshift.operators import documents
from typeshift.operators.documents import (
    RenderMode,
    rewrite_tasks,
    with_outcome_columns,
)
from typeshift.plans.actions import Mapping, MigrateTasks, RetypeDocuments
from typeshift.runtime import new_scratch_path
from typeshift.schema import ARCHIVE_TABLES, TASK_BACKUPS, TASK_TABLES, union_tables
from typeshift.sources.repository import read_repository, read_table, read_tables

_RENAME_SERVER = RenameField("ferryServer", "server", Kind.STRING)
_ADD_FAILURE_COUNT = AddField("failureCount", "0", Kind.INTEGER)


def retype_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ``ferry.Server`` to ``barge.Server`` in both the type column and the payload."""
    mapping = Mapping.of(RetypeDocuments("ferry.Server", "barge.Server"))
    retyped = documents.retype_documents(
        read_table(spark, data_dir, "configurations"), mapping
    )
    return with_outcome_columns(retyped).select(
        "id", "type", "status", "json", "content"
    )


def affected_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the releases affected by a ship task migration, with their payload size in bytes."""
    releases, task_index = read_tables(spark, data_dir, "releases", "tasks")
    sizes = releases.selectExpr(
        "release_id", "bigint(octet_length(content)) AS content_bytes"
    )
    affected = documents.find_affected_releases(sizes, task_index, "ferry.ShipTask")
    return affected.select("release_id", "n_indexed", "content_bytes")


def rewrite_nested_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retype and edit the top-level ship tasks in each release, and return all releases."""
    edits = [
        _RENAME_SERVER,
        _ADD_FAILURE_COUNT,
        RenameField("pollSeconds", "pollEvery", Kind.INTEGER),
        DropField("extraProps"),
    ]
    mapping = Mapping.of(MigrateTasks("ferry.ShipTask", "barge.Ship", edits))
    rewritten = rewrite_tasks(
        *read_tables(spark, data_dir, "releases", "tasks"), mapping
    )
    return with_outcome_columns(rewritten).select(
        "release_id", "status", "n_matched", "n_skipped", "json", "content"
    )


def rewrite_tasks_any_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate ship tasks, including those nested in groups, and return the processed releases."""
    edits = [_RENAME_SERVER, _ADD_FAILURE_COUNT]
    mapping = Mapping.of(
        MigrateTasks("ferry.ShipTask", "barge.Ship", edits, subtasks=True)
    )
    releases, task_index = read_tables(spark, data_dir, "releases", "tasks")
    rewritten = rewrite_tasks(releases, task_index, mapping, render=RenderMode.TEXT)
    processed = with_outcome_columns(rewritten.filter("_outcome IS NOT NULL"))
    return processed.select("release_id", "status", "n_matched", "max_depth", "json")


def rewrite_task_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate ship task backups so that restored tasks have the new type; return all backups."""
    edits = [
        _RENAME_SERVER,
        RenameField("undoOnError", "undoOnFailure", Kind.BOOLEAN),
        SetValue("overrides", "{}", Kind.OBJECT),
    ]
    mapping = Mapping.of(MigrateTasks("ferry.ShipTask", "barge.Ship", edits))
    backups, task_index = read_tables(spark, data_dir, "task_backups", "tasks")
    rewritten = rewrite_tasks(backups, task_index, mapping, TASK_BACKUPS)
    return with_outcome_columns(rewritten).select(
        "task_id", "release_id", "status", "json", "content"
    )


def retype_task_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the ship task type in the task index, flagging changed rows as ``altered``."""
    mapping = Mapping.of(MigrateTasks("ferry.ShipTask", "barge.Ship"))
    retyped = documents.retype_task_index(read_table(spark, data_dir, "tasks"), mapping)
    return retyped.selectExpr(
        "task_id", "release_id", "type", "_steps IS NOT NULL AS altered"
    )


def migrate_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate sweep tasks in the archive only, publish, and return the outcome of each release."""
    edits = [_RENAME_SERVER, RenameField("keepDays", "retainDays", Kind.INTEGER)]
    mapping = Mapping.of(MigrateTasks("ferry.SweepTask", "barge.Sweep", edits))
    repo = read_repository(spark, data_dir, ARCHIVE_TABLES)
    published = run_migration(
        repo, mapping, output_dir or new_scratch_path(spark, "archive")
    )
    migration = DocumentMigration.stored_in(published, mapping)
    retyped = migration.outcomes("archive_tasks").filter("status = 'retyped'")
    counts = retyped.groupBy("release_id").agg(expr("count(*) AS n_retyped"))
    release_outcomes = migration.outcomes("archive_releases").join(
        counts, "release_id", "left"
    )
    return release_outcomes.fillna(0, "n_retyped").select(
        "release_id", "status", "n_retyped", "json"
    )


def migrate_task_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate control tasks in all five task tables, publish, and return the affected rows."""
    edits = [
        _RENAME_SERVER,
        RenameField("controlName", "command", Kind.STRING),
        AddField("attempts", '{"polled":0}', Kind.OBJECT),
    ]
    mapping = Mapping.of(MigrateTasks("ferry.ControlTask", "barge.Control", edits))
    repo = read_repository(spark, data_dir, TASK_TABLES)
    published = run_migration(
        repo, mapping, output_dir or new_scratch_path(spark, "control-tasks")
    )
    migration = DocumentMigration.stored_in(published, mapping)
    affected = {
        name: migration.outcomes(name).filter("status <> 'kept'")
        for name in TASK_TABLES
    }
    return union_tables(affected, "row_key", "release_key", "status", "json")
