"""Jobs that validate the output of the stored mappings against the new plugins."""

from pyspark.sql import DataFrame, SparkSession

from typeshift.audit import conformance, verification
from typeshift.migrations.document import DocumentMigration
from typeshift.migrations.entity import EntityMigration
from typeshift.operators.documents import RenderMode, should_open_configuration
from typeshift.operators.trials import migrated_tasks
from typeshift.runtime import new_scratch_path
from typeshift.schema import ENTITIES, ENTITY_TABLES, PROPERTIES, RELEASES, TASK_TABLES
from typeshift.sources.mappings import read_stored_mapping, read_stored_mappings
from typeshift.sources.repository import (
    read_repository,
    read_table,
    read_tables,
    write_table,
)


def type_census_after_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entities and properties per type before and after the plugin upgrade."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_upgrade")
    repo = read_repository(spark, data_dir, ENTITY_TABLES)
    return verification.reconcile_types(repo, EntityMigration(repo, mapping).tables)


def residual_old_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks that still have a ferry type after the plugin replacement, with the reason."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_replace")
    repo = read_repository(spark, data_dir, TASK_TABLES)
    return verification.find_residual_scripts(repo, mapping, "ferry.")


def field_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a log of the release values that the plugin replacement adds, drops or overwrites."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_replace")
    releases, task_index = read_tables(spark, data_dir, "releases", "tasks")
    changes = verification.diff_script_fields(releases, task_index, mapping)
    return write_table(
        changes, "field_change_log", output_dir or new_scratch_path(spark, "change-log")
    )


def undeclared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored types the new plugins would reject, before and after all three mappings."""
    mapping_names = ("plugin_upgrade", "plugin_replace", "field_reshape")
    upgrade, replace, reshape = read_stored_mappings(spark, data_dir, *mapping_names)
    repo = read_repository(spark, data_dir, [*conformance.CATEGORIES, "plugin_types"])
    combined_mapping = replace.then(reshape)
    document_migration = DocumentMigration.of(repo, combined_mapping, RenderMode.NONE)
    migrated = EntityMigration(repo, upgrade).tables | document_migration.tables
    skipped_configs = repo["configurations"].filter(
        ~should_open_configuration(combined_mapping).eqNullSafe(True)
    )
    migrated["configurations"] = migrated["configurations"].unionByName(skipped_configs)
    return conformance.count_undeclared_types(repo, migrated, repo["plugin_types"])


def property_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, undeclared and incorrectly typed properties in the upgraded entities."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_upgrade")
    repo = read_repository(spark, data_dir, [*ENTITY_TABLES, "plugin_types"])
    migrated = EntityMigration(repo, mapping).tables
    return conformance.find_property_violations(
        migrated[ENTITIES], migrated[PROPERTIES], repo["plugin_types"]
    )


def script_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find migrated task fields that still need edits: missing, undeclared or incorrectly typed."""
    replace, reshape = read_stored_mappings(
        spark, data_dir, "plugin_replace", "field_reshape"
    )
    releases, task_index, plugin_types = read_tables(
        spark, data_dir, "releases", "tasks", "plugin_types"
    )
    combined_mapping = replace.then(reshape)
    tasks = migrated_tasks(
        releases, task_index, combined_mapping, RELEASES, *conformance.SCRIPT_COLUMNS
    )
    return conformance.find_script_violations(tasks, plugin_types)


def verification_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently modified entities per type renamed by the namespace move."""
    mapping = read_stored_mapping(spark, data_dir, "namespace_move")
    return verification.get_recently_modified_entities(
        read_table(spark, data_dir, ENTITIES), mapping
    )
