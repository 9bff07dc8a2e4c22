"""Data profiling and integrity checks to run on a repository before writing a mapping."""

from pyspark.sql import DataFrame, SparkSession

from typeshift.audit import estimates, integrity, inventory
from typeshift.schema import (
    ENTITY_TABLES,
    INDEX_TABLES,
    PAYLOAD_TABLES,
    PROPERTIES,
    TASK_TABLES,
)
from typeshift.sources.repository import read_repository, read_table, read_tables

_RELEASE_TABLES = ("releases", "archive_releases")


def type_usage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every type in use across both repositories, with usage counts."""
    tables = (*ENTITY_TABLES, "configurations", *INDEX_TABLES)
    return inventory.type_usage(read_repository(spark, data_dir, tables))


def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each entity type's stored properties, their kinds and their most common values."""
    return inventory.profile_properties(*read_tables(spark, data_dir, *ENTITY_TABLES))


def script_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each task type's stored fields and their JSON kinds."""
    return inventory.profile_script_fields(
        *read_tables(spark, data_dir, *_RELEASE_TABLES)
    )


def configuration_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tasks and releases that depend on each configuration."""
    tables = read_tables(spark, data_dir, "configurations", *_RELEASE_TABLES)
    return inventory.configuration_dependents(*tables)


def task_index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find releases whose index does not match their document. Migrations rely on the index."""
    return integrity.index_drift(
        read_repository(spark, data_dir, _RELEASE_TABLES + INDEX_TABLES)
    )


def configuration_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find configurations whose type column and payload type differ. Retyping uses the column."""
    return integrity.type_mismatches(read_table(spark, data_dir, "configurations"))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to entities and releases that do not exist."""
    repo = read_repository(spark, data_dir, ENTITY_TABLES + TASK_TABLES)
    return integrity.find_dangling_references(repo)


def approx_property_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entity and value counts per property to identify constant properties."""
    return estimates.estimate_property_cardinality(
        read_table(spark, data_dir, PROPERTIES)
    )


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate decoded document sizes to plan memory and the maintenance window."""
    tables = [table.name for table in PAYLOAD_TABLES]
    return estimates.estimate_payload_sizes(read_repository(spark, data_dir, tables))


def sampled_rewrite_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the match rate among the indexed releases of each ferry task type."""
    releases_df, index_df = read_tables(spark, data_dir, "releases", "tasks")
    return estimates.estimate_match_rate(releases_df, index_df, "ferry.")
