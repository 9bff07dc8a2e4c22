"""Jobs that run the stored mappings end to end and publish the tables and audit record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from typeshift.errors import MappingError
from typeshift.migrations.collation import under_collation
from typeshift.migrations.document import TOTALS_NAME, DocumentMigration
from typeshift.migrations.run import apply_migration, run_mapping_file, run_migration
from typeshift.migrations.runbook import run_upgrade
from typeshift.migrations.strict import run_strict
from typeshift.migrations.tolerance import run_within_tolerance
from typeshift.operators.changes import merge_changes
from typeshift.operators.documents import RenderMode
from typeshift.plans.actions import Mapping
from typeshift.runtime import (
    map_concurrently,
    create_local_table,
    new_scratch_path,
    union_all,
)
from typeshift.schema import (
    DOCUMENT_TABLES,
    ENTITIES,
    ENTITY_TABLES,
    TASK_PAYLOAD_TABLES,
    TASK_TABLES,
    VALUE_COLUMNS,
    union_tables,
)
from typeshift.sources.mappings import (
    export_mappings,
    load_mapping,
    read_stored_mapping,
)
from typeshift.sources.repository import read_repository, write_repository, write_table
from typeshift.sources.snapshots import Snapshot

LENIENT_COLLATION = "UTF8_LCASE_RTRIM"


def entity_migration_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upgrade the entity repository to the new plugin version; return both published tables."""
    _, published = _run(spark, data_dir, "plugin_upgrade", ENTITY_TABLES, output_dir)
    columns = ("id", "name", "type", "path", "parent_id", "entity_id", *VALUE_COLUMNS)
    return union_tables(published.read(*ENTITY_TABLES), *columns)


def entity_migration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upgrade the entity repository; return the changed row counts per action and table."""
    _, published = _run(spark, data_dir, "plugin_upgrade", ENTITY_TABLES, output_dir)
    return published["migration_report"]


def namespace_move_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move a customised plugin's types to another namespace so the new plugin can coexist."""
    _, published = _run(spark, data_dir, "namespace_move", (ENTITIES,), output_dir)
    return published[ENTITIES]


def document_migration_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace a plugin in all six document tables; return the outcome of each row."""
    return _outcomes(
        *_run(spark, data_dir, "plugin_replace", DOCUMENT_TABLES, output_dir)
    )


def document_migration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace a plugin; return the processed, rewritten and failed row counts per action."""
    _, published = _run(spark, data_dir, "plugin_replace", DOCUMENT_TABLES, output_dir)
    return published["migration_report"]


def document_migration_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_failed_share: float = 1.0,
) -> DataFrame:
    """Replace a plugin if the payload failure rate is within tolerance; return per-table totals."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_replace")
    repo = read_repository(spark, data_dir, DOCUMENT_TABLES)
    target_dir = output_dir or new_scratch_path(spark, "counted")
    return run_within_tolerance(repo, mapping, target_dir, max_failed_share)[
        TOTALS_NAME
    ]


def collated_entity_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    collation: str = LENIENT_COLLATION,
) -> DataFrame:
    """Run the namespace move, matching types with ``collation``.

    The default collation emulates a database that ignores case and trailing spaces.
    """
    mapping = read_stored_mapping(spark, data_dir, "namespace_move")
    repo = read_repository(spark, data_dir, [ENTITIES])
    collated_mapping = under_collation(mapping, repo, collation)
    return run_migration(
        repo, collated_mapping, output_dir or new_scratch_path(spark, "collated")
    )[ENTITIES]


def collated_document_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    collation: str = LENIENT_COLLATION,
) -> DataFrame:
    """Replace a plugin, matching types with ``collation``; return the outcome of each row."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_replace")
    repo = read_repository(spark, data_dir, DOCUMENT_TABLES)
    collated_mapping = under_collation(mapping, repo, collation)
    published = run_migration(
        repo, collated_mapping, output_dir or new_scratch_path(spark, "collated")
    )
    return _outcomes(collated_mapping, published)


def field_reshape_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate task fields to a new plugin version; return the rewritten and failed payloads."""
    mapping, published = _run(spark, data_dir, "field_reshape", TASK_TABLES, output_dir)
    migration = DocumentMigration.stored_in(published, mapping)
    outcomes = map_concurrently(spark, migration.outcomes, TASK_PAYLOAD_TABLES)
    combined = union_tables(outcomes, "row_key", "rewrites", "failures", "json")
    return combined.filter("rewrites > 0 OR failures > 0")


def edit_warnings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each field edit that the plugin replacement skips, with the reason."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_replace")
    repo = read_repository(spark, data_dir, TASK_TABLES)
    warnings = DocumentMigration.of(repo, mapping, RenderMode.NONE).warnings
    return write_table(
        warnings, "edit_warnings", output_dir or new_scratch_path(spark, "warnings")
    )


def document_migration_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the staged cutover up to its first failing action; return the status of each action."""
    mapping = read_stored_mapping(spark, data_dir, "staged_cutover")
    repo = read_repository(spark, data_dir, DOCUMENT_TABLES)
    return run_strict(
        repo, mapping, output_dir or new_scratch_path(spark, "cutover")
    ).summary()


def migration_runbook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Execute the runbook for ``field_reshape``: preview, back up, migrate and verify."""
    mapping = read_stored_mapping(spark, data_dir, "field_reshape")
    repo = read_repository(spark, data_dir, TASK_TABLES)
    output_dir = output_dir or new_scratch_path(spark, "runbook")
    return run_upgrade(repo, mapping, f"{output_dir}/backup", f"{output_dir}/migrated")


def write_changeset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the input and the upgrade's keyed changesets, then merge them into the copy."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_upgrade")
    repo = read_repository(spark, data_dir, ENTITY_TABLES)
    migration = apply_migration(repo, mapping)
    changesets = {f"{name}_changeset": migration.changeset(name) for name in repo}
    snapshot = write_repository(
        repo | changesets, output_dir or new_scratch_path(spark, "changeset")
    )
    changes = {name: snapshot[f"{name}_changeset"] for name in repo}
    snapshot.stage(
        {name: merge_changes(snapshot[name], changes[name]) for name in repo}
    ).commit()
    return union_tables(changes, "id", "op", "changed_columns")


def migration_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each stored mapping file; return its total matched rows or its validation error."""
    paths = export_mappings(spark, data_dir, new_scratch_path(spark, "mappings"))

    def preview_mapping(name: str) -> tuple[tuple, list[DataFrame]]:
        try:
            counts = run_mapping_file(spark, paths[name], data_dir, preview=True)
        except MappingError as error:
            return (name, False, None, None, str(error)), []
        mapping = load_mapping(spark, paths[name])
        mapping_counts = counts.select(lit(name).alias("name"), "rows_matched")
        return (name, True, mapping.system, len(mapping.steps), None), [mapping_counts]

    previews = map_concurrently(spark, preview_mapping, paths).values()
    schema = (
        "name string, valid boolean, system_type string, n_actions int, error string"
    )
    validation_results = create_local_table(
        spark, [result for result, _ in previews], schema
    )
    default_counts = validation_results.selectExpr(
        "name", "if(valid, 0L, NULL) AS rows_matched"
    )
    counts = union_all(
        [default_counts, *(df for _, count_dfs in previews for df in count_dfs)]
    )
    totals = counts.groupBy("name").agg(expr("sum(rows_matched) AS rows_matched"))
    return (
        broadcast(validation_results)
        .join(totals, "name")
        .selectExpr("* EXCEPT (error)", "error")
    )


def _outcomes(mapping: Mapping, published: Snapshot) -> DataFrame:
    migration = DocumentMigration.stored_in(published, mapping)
    outcomes = map_concurrently(published.spark, migration.outcomes, DOCUMENT_TABLES)
    return union_tables(outcomes, "row_key", "type", "rewrites", "failures", "json")


def _run(
    spark: SparkSession,
    data_dir: str,
    name: str,
    tables: tuple[str, ...],
    output_dir: str | None,
) -> tuple[Mapping, Snapshot]:
    mapping = read_stored_mapping(spark, data_dir, name)
    repo = read_repository(spark, data_dir, tables)
    return mapping, run_migration(
        repo, mapping, output_dir or new_scratch_path(spark, name)
    )
