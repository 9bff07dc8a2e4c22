"""Recovery drills that verify migration resume and rollback against real data."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from typeshift.audit.inventory import table_summaries
from typeshift.migrations.resume import run_resumable
from typeshift.operators.payloads import decode_payloads
from typeshift.operators.properties import with_property_counts
from typeshift.runtime import create_local_table, new_scratch_path
from typeshift.schema import (
    ARCHIVE_TABLES,
    DOCUMENT_TABLES,
    ENTITIES,
    ENTITY_TABLES,
    LIVE_TASK_TABLES,
    PROPERTIES,
    TASK_TABLES,
    Repository,
    get_payload_tables,
    union_tables,
)
from typeshift.sources.backup import back_up, restore
from typeshift.sources.mappings import read_stored_mapping
from typeshift.sources.repository import read_repository


class InjectedFailure(Exception):
    """Raised to simulate a failure during a recovery drill."""


def inject_failure_at(target: str, step: int) -> Callable[[str, int], None]:
    """Return a ``before_commit`` hook that fails a run just before ``target`` commits ``step``."""

    def failure_hook(commit_target: str, commit_step: int) -> None:
        if (commit_target, commit_step) == (target, step):
            raise InjectedFailure

    return failure_hook


def entity_migration_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_step: int = 5,
) -> DataFrame:
    """Interrupt the plugin upgrade mid-step, resume it, then rerun it to check idempotency.

    Returns each published entity with its property count and maximum property ID, which would
    reveal any step that was applied twice.
    """
    mapping = read_stored_mapping(spark, data_dir, "plugin_upgrade")
    repo = read_repository(spark, data_dir, ENTITY_TABLES)
    target = output_dir or new_scratch_path(spark, "entity-drill")
    commit_steps = (stop_step - 1, stop_step)
    start = partial(
        run_resumable, repo, mapping, {target: ENTITY_TABLES}, commit_after=commit_steps
    )
    with suppress(InjectedFailure):
        start(before_commit=inject_failure_at(target, stop_step))
    start()
    snapshot = start()[target]
    entities_df = with_property_counts(snapshot[ENTITIES], snapshot[PROPERTIES])
    return entities_df.select(
        "id", "type", "name", "path", "n_properties", "max_property_id"
    )


def document_migration_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_step: int = 1,
) -> DataFrame:
    """Interrupt the field reshape after the archive commits a step but before the live store does.

    Then resume the migration and return the text of every readable published payload.
    """
    mapping = read_stored_mapping(spark, data_dir, "field_reshape")
    repo = read_repository(spark, data_dir, TASK_TABLES)
    output_dir = output_dir or new_scratch_path(spark, "document-drill")
    archive_path = f"{output_dir}/archive"
    live_path = f"{output_dir}/live"
    stores = {archive_path: ARCHIVE_TABLES, live_path: LIVE_TASK_TABLES}
    start = partial(run_resumable, repo, mapping, stores, commit_after=(stop_step,))
    with suppress(InjectedFailure):
        start(before_commit=inject_failure_at(live_path, stop_step))
    snapshots = start()
    tables = snapshots[archive_path].read(*ARCHIVE_TABLES) | snapshots[live_path].read(
        *LIVE_TASK_TABLES
    )
    decoded = {
        t.name: decode_payloads(tables[t.name], t.codec)
        for t in get_payload_tables(tables)
    }
    json_expr = "if(status = 'ok', text, NULL) AS json"
    return union_tables(decoded, "row_key", "status", "text").selectExpr(
        "table_name", "row_key", json_expr
    )


def repository_backup_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up both repositories, restore them to a new location, and summarize the restored tables."""
    repo = read_repository(spark, data_dir, ENTITY_TABLES + DOCUMENT_TABLES)
    output_dir = output_dir or new_scratch_path(spark, "restore-drill")
    back_up(repo, f"{output_dir}/backup")
    summary_df = None

    def collect_summaries(restored_repo: Repository) -> None:
        nonlocal summary_df
        summaries = table_summaries(restored_repo)
        summary_df = create_local_table(spark, summaries.collect(), summaries.schema)

    restore(
        spark,
        f"{output_dir}/backup",
        f"{output_dir}/restored",
        reader=collect_summaries,
    )
    return summary_df
