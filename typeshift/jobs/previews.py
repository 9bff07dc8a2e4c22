"""Dry runs and preflight checks for the stored mappings. None of them modifies a source table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from typeshift.audit import rehearsals
from typeshift.audit.extract import extract_examples
from typeshift.audit.preflight import run_preflight
from typeshift.migrations.document import DocumentMigration
from typeshift.migrations.preview import PREVIEW_TABLES, preview_migration
from typeshift.operators.documents import RenderMode
from typeshift.runtime import map_concurrently, new_scratch_path, union_all
from typeshift.schema import (
    DOCUMENT_TABLES,
    ENTITIES,
    ENTITY_TABLES,
    INDEX_TABLES,
    union_tables,
)
from typeshift.sources.mappings import read_stored_mapping
from typeshift.sources.repository import (
    read_repository,
    read_table,
    read_tables,
    write_repository,
)


def entity_migration_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each plugin upgrade action matches in the source tables."""
    counts = _preview(spark, data_dir, "plugin_upgrade")
    return counts.select("step", "verb", "target", "rows_matched", "message")


def document_migration_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the configurations or indexed tasks that each plugin replacement action matches."""
    counts = _preview(spark, data_dir, "plugin_replace")
    return counts.select("step", "target", "old_type", "new_type", "rows_matched")


def chained_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare plain and chained match counts to show where the plain preview is inaccurate."""
    names = ("plugin_upgrade", "plugin_replace")
    previews = map_concurrently(
        spark, partial(_preview, spark, data_dir, chained=True), names
    )
    return union_all(
        counts.selectExpr(
            f"'{name}' AS mapping_name",
            "step",
            "rows_matched AS plain_count",
            "rows_matched_chained AS chained_count",
            "rows_matched <> rows_matched_chained AS differs",
        )
        for name, counts in previews.items()
    )


def migration_preflight(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all preflight checks for the plugin replacement, then publish and count the findings."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_replace")
    repo = read_repository(spark, data_dir, DOCUMENT_TABLES)
    return run_preflight(
        repo, mapping, output_dir or new_scratch_path(spark, "preflight")
    )


def rehearsal_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a small sample that covers every stored record structure.

    Returns the key of each sampled row and the reason it was selected.
    """
    samples = extract_examples(
        read_repository(spark, data_dir, ENTITY_TABLES + DOCUMENT_TABLES)
    )
    tables = {name: df.drop("_reason") for name, df in samples.items()}
    write_repository(tables, output_dir or new_scratch_path(spark, "extract"))
    return union_tables(samples, "row_key", "_reason").withColumnRenamed(
        "_reason", "reason"
    )


def migration_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payloads and values that would fail a strict run of the plugin replacement."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_replace")
    repo = read_repository(spark, data_dir, DOCUMENT_TABLES)
    return DocumentMigration.of(repo, mapping, RenderMode.NONE).failures


def copy_path_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gateways whose clones would collide with an existing path."""
    return rehearsals.find_path_collisions(
        read_table(spark, data_dir, ENTITIES), "kiln.Gateway", "-v2"
    )


def property_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the plugin upgrade's property additions and renames that collide with existing names."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_upgrade")
    return rehearsals.name_collisions(
        read_repository(spark, data_dir, ENTITY_TABLES), mapping
    )


def broken_entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the parent and access references that the plugin upgrade's deletes would break."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_upgrade")
    return rehearsals.broken_links(read_table(spark, data_dir, ENTITIES), mapping)


def near_miss_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored types that the plugin replacement misses only due to case or whitespace."""
    mapping = read_stored_mapping(spark, data_dir, "plugin_replace")
    repo = read_repository(spark, data_dir, ["configurations", *INDEX_TABLES])
    return rehearsals.near_misses(repo, mapping)


def rerun_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the releases for which the ``field_reshape`` mapping is not idempotent."""
    mapping = read_stored_mapping(spark, data_dir, "field_reshape")
    return rehearsals.find_non_idempotent_releases(
        *read_tables(spark, data_dir, "releases", "tasks"), mapping
    )


def reverse_namespace_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entities whose type would not be restored by reversing the namespace move."""
    mapping = read_stored_mapping(spark, data_dir, "namespace_move")
    return rehearsals.find_irreversible_renames(
        read_table(spark, data_dir, ENTITIES), mapping
    )


def _preview(
    spark: SparkSession, data_dir: str, name: str, chained: bool = False
) -> DataFrame:
    mapping = read_stored_mapping(spark, data_dir, name)
    repo = read_repository(spark, data_dir, PREVIEW_TABLES[mapping.system])
    return preview_migration(repo, mapping, chained)
