"""Five short jobs that show the full migration workflow for a mapping defined in Python."""

from pyspark.sql import DataFrame, SparkSession

from typeshift.audit.inventory import count_by_entity_type, table_summaries
from typeshift.functions.values import Kind
from typeshift.migrations import preview, run
from typeshift.plans.actions import (
    AddProperty,
    CopyEntities,
    DeleteEntities,
    Mapping,
    RenameProperty,
    RenameType,
)
from typeshift.runtime import new_scratch_path
from typeshift.schema import DOCUMENT_TABLES, ENTITY_TABLES, Repository
from typeshift.sources import repository

SPLIT_APPS = Mapping.of(
    RenameType("kiln.App", "legacy.App"),
    CopyEntities("legacy.App", "kiln.AppNext", suffix="-v2"),
    AddProperty("kiln.AppNext", "verified", "true", Kind.BOOLEAN),
    RenameProperty("legacy.App", "memoryMb", "memory"),
    DeleteEntities("attic.Agent", message="Children of the agents need a new parent."),
)


def read_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all eight tables are readable and return a summary of each."""
    tables = ENTITY_TABLES + DOCUMENT_TABLES
    return table_summaries(repository.read_repository(spark, data_dir, tables))


def preview_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each step matches, both in the source tables and after the preceding steps."""
    return preview.preview_migration(
        _read_entity_tables(spark, data_dir), SPLIT_APPS, chained=True
    )


def apply_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps and return the entity and property counts per type."""
    return count_by_entity_type(
        run.apply_migration(_read_entity_tables(spark, data_dir), SPLIT_APPS).tables
    )


def migration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed row counts per step and table."""
    return run.apply_migration(_read_entity_tables(spark, data_dir), SPLIT_APPS).report


def write_repository(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both migrated tables in one snapshot, read them back, and return their summaries."""
    migrated = run.apply_migration(
        _read_entity_tables(spark, data_dir), SPLIT_APPS
    ).tables
    published = repository.write_repository(
        migrated, output_dir or new_scratch_path(spark, "apps")
    )
    return table_summaries(published.read(*ENTITY_TABLES))


def _read_entity_tables(spark: SparkSession, data_dir: str) -> Repository:
    return repository.read_repository(spark, data_dir, ENTITY_TABLES)
