"""Jobs that apply a single migration action to the entity repository."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from typeshift.functions.values import Kind
from typeshift.operators import entities as entity_ops
from typeshift.operators import ids
from typeshift.operators import properties as property_ops
from typeshift.runtime import new_scratch_path
from typeshift.schema import (
    ENTITIES,
    ENTITY_TABLES,
    PROPERTIES,
    VALUE_COLUMNS,
    union_tables,
)
from typeshift.sources.repository import (
    read_repository,
    read_table,
    read_tables,
    write_repository,
)


def rename_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ``kiln.App`` to ``kilnOld.App``, merging the two types if the target is in use."""
    return entity_ops.rename_type(
        read_table(spark, data_dir, ENTITIES), "kiln.App", "kilnOld.App"
    )


def remap_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap, merge and shift type names, and return each entity's old and new type."""
    swap = [
        ("kiln.App", "tmp.Swap"),
        ("kilnOld.App", "kiln.App"),
        ("tmp.Swap", "kilnOld.App"),
    ]
    merge = [("web.Route", "web.Listener"), ("web.Listener", "web.Endpoint")]
    shift = [("vat.Change", "vat.Patch"), ("vat.Script", "vat.Change")]
    entities = read_table(spark, data_dir, ENTITIES).selectExpr(
        "id", "type AS old_type", "type"
    )
    return entity_ops.remap_types(entities, swap + merge + shift)


def copy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entities plus a ``kiln.GatewayNext`` clone of each gateway."""
    entities = read_table(spark, data_dir, ENTITIES)
    return entity_ops.copy_entities(entities, "kiln.Gateway", "kiln.GatewayNext", "-v2")


def copy_entities_with_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clone each dictionary and its properties as a vault, publish, and return the new rows."""
    repo = read_repository(spark, data_dir, ENTITY_TABLES)
    clones = entity_ops.clone_entities(
        repo[ENTITIES], "core.Dictionary", "core.Vault", "-v2"
    )
    added = {
        ENTITIES: clones,
        PROPERTIES: entity_ops.clone_properties(repo[PROPERTIES], clones),
    }
    combined = {
        name: repo[name].unionByName(df.drop("source_id")) for name, df in added.items()
    }
    write_repository(combined, output_dir or new_scratch_path(spark, "vaults"))
    return union_tables(
        added, "id", "source_id", "name", "type", "path", "entity_id", *VALUE_COLUMNS
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived release the ID it would get when restored to the live table."""
    releases, archived = read_tables(spark, data_dir, "releases", "archive_releases")
    archive_ids = archived.select(col("release_id").alias("archive_id"))
    return ids.assign_ids(
        archive_ids, releases, "archive_id", key="release_id", into="new_id"
    )


def delete_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the retired agents and their properties; return the remaining rows of both tables."""
    entities, properties = read_tables(spark, data_dir, *ENTITY_TABLES)
    remaining = entity_ops.delete_entities(entities, properties, "attic.Agent")
    tables = dict(zip(ENTITY_TABLES, remaining))
    return union_tables(tables, "id", "name", "type", "parent_id", "entity_id")


def add_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one constant property of each kind to every gateway and return all properties."""
    constants = [
        ("region", "north", Kind.STRING),
        ("checkPeer", "yes", Kind.BOOLEAN),
        ("poolSize", "8", Kind.INTEGER),
        ("reviewAt", "2025-03-01 17:30:00.250", Kind.DATE),
    ]
    entities, properties = read_tables(spark, data_dir, *ENTITY_TABLES)
    return property_ops.add_properties(entities, properties, "kiln.Gateway", constants)


def add_property_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a default ``memoryMb`` for apps that have none and return all properties."""
    entities, properties = read_tables(spark, data_dir, *ENTITY_TABLES)
    return property_ops.add_property(
        entities,
        properties,
        "kiln.App",
        "memoryMb",
        "512",
        Kind.INTEGER,
        if_absent=True,
    )


def rename_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the dictionary property ``entry`` to ``entries`` and return all properties."""
    entities, properties = read_tables(spark, data_dir, *ENTITY_TABLES)
    return property_ops.rename_property(
        entities, properties, "core.Dictionary", "entry", "entries"
    )


def delete_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete ``legacyRoute`` from every app and return the remaining properties."""
    entities, properties = read_tables(spark, data_dir, *ENTITY_TABLES)
    return property_ops.delete_property(entities, properties, "kiln.App", "legacyRoute")
