"""Jobs that repair a repository before a migration, or delete or copy entire subtrees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from typeshift.operators import changes, hierarchy, tasks
from typeshift.operators import properties as property_ops
from typeshift.operators.payloads import payload_text
from typeshift.repair.payloads import DEFAULT_CHARSET, salvage_repository
from typeshift.repair.spellings import repair_spellings
from typeshift.runtime import new_scratch_path
from typeshift.schema import (
    DOCUMENT_TABLES,
    ENTITIES,
    ENTITY_TABLES,
    PAYLOAD_TABLES,
    PROPERTIES,
    union_tables,
)
from typeshift.sources.repository import (
    read_repository,
    read_table,
    read_tables,
    write_repository,
)


def merge_entity_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the write log into the exported entities and publish, quarantining invalid writes."""
    entities, write_log = read_tables(spark, data_dir, ENTITIES, "entity_changes")
    tables = {
        ENTITIES: changes.merge_write_log(entities, write_log),
        "quarantine": changes.get_invalid_writes(write_log),
    }
    return write_repository(tables, output_dir or new_scratch_path(spark, "merged"))[
        ENTITIES
    ]


def rebuild_task_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the task index from release payloads and publish it with ``unreadable_releases``."""
    task_index, unreadable = tasks.rebuild_task_index(
        *read_tables(spark, data_dir, "releases", "tasks")
    )
    tables = {"tasks": task_index, "unreadable_releases": unreadable}
    return write_repository(
        tables, output_dir or new_scratch_path(spark, "task-index")
    )["tasks"]


def salvage_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    charset: str = DEFAULT_CHARSET,
) -> DataFrame:
    """Repair payloads where possible and publish; return the payloads that were unreadable."""
    repo = read_repository(spark, data_dir, [table.name for table in PAYLOAD_TABLES])
    published = salvage_repository(
        repo, output_dir or new_scratch_path(spark, "salvaged"), charset
    )
    return published["salvaged_payloads"].drop("original")


def repair_type_spellings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise type name spellings in both repositories, publish, and return the changed rows."""
    repo = read_repository(
        spark, data_dir, [ENTITIES, *DOCUMENT_TABLES, "plugin_types"]
    )
    declared_types = repo.pop("plugin_types")
    published = repair_spellings(
        repo, declared_types, output_dir or new_scratch_path(spark, "respelt")
    )
    n_fixed = expr("_repair.in_column + _repair.in_payload")
    with_counts = {
        name: published.with_marks(name).withColumn("n_fixed", n_fixed) for name in repo
    }
    changed = {name: df.filter("n_fixed > 0") for name, df in with_counts.items()}
    rewritten_content = expr("if(_repair.in_payload > 0, content, NULL)")
    for table in PAYLOAD_TABLES:
        json_expr = payload_text(rewritten_content, table.codec)
        changed[table.name] = changed[table.name].withColumn("json", json_expr)
    return union_tables(changed, "row_key", "n_fixed", "type", "json")


def dedupe_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicate property rows created by running an add action twice."""
    return property_ops.deduplicate_properties(read_table(spark, data_dir, PROPERTIES))


def rebuild_entity_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each entity's root, depth and path to detect stale paths, orphans and cycles."""
    return hierarchy.rebuild_paths(read_table(spark, data_dir, ENTITIES))


def delete_entities_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade-delete the retired agents, publish both tables, and return the deleted entities."""
    entities, properties = read_tables(spark, data_dir, *ENTITY_TABLES)
    to_delete = hierarchy.select_subtrees(
        entities.select("id", "type", "parent_id"), "attic.Agent"
    )
    remaining = dict(
        zip(ENTITY_TABLES, hierarchy.delete_subtrees(entities, properties, to_delete))
    )
    write_repository(remaining, output_dir or new_scratch_path(spark, "without-agents"))
    return property_ops.with_property_counts(to_delete, properties).selectExpr(
        "id", "type", "_distance AS distance", "_anchor_id AS agent_id", "n_properties"
    )


def copy_entity_subtrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clones of the gateways and their descendants, with remapped references and paths."""
    entities = read_table(spark, data_dir, ENTITIES)
    clones = hierarchy.clone_subtrees(
        entities, "kiln.Gateway", "kiln.GatewayNext", "-v2"
    )
    return clones.select("id", "source_id", "type", "name", "path", "parent_id")
