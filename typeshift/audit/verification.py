"""Verify migration results before the old plugin is removed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    expr,
    row_number,
    try_element_at,
)

from typeshift.audit.inventory import count_by_entity_type
from typeshift.functions.tasktree import SCRIPT_KEY
from typeshift.operators.entities import final_type
from typeshift.operators.tasks import flatten_tasks
from typeshift.operators.trials import find_changed_tasks, migrated_tasks
from typeshift.plans.actions import Mapping, MigrateTasks
from typeshift.plans.routes import build_type_routes
from typeshift.runtime import map_literal, union_all
from typeshift.schema import (
    INDEX_TABLES,
    PayloadTable,
    Repository,
    get_payload_tables,
    row_identifier_columns,
)


def reconcile_types(before: Repository, after: Repository) -> DataFrame:
    """Return per-type entity and property counts before and after migration, and the new max id."""
    counts = union_all(
        count_by_entity_type(repo).selectExpr(
            "type",
            f"n_entities AS entities_{suffix}",
            f"n_properties AS properties_{suffix}",
            *extra_columns,
        )
        for suffix, repo, extra_columns in (
            ("before", before, []),
            ("after", after, ["max_entity_id"]),
        )
    )
    metric_columns = (
        "entities_before",
        "entities_after",
        "properties_before",
        "properties_after",
    )
    return counts.groupBy("type").agg(
        *(expr(f"coalesce(sum({column}), 0) AS {column}") for column in metric_columns),
        expr("max(max_entity_id) AS max_entity_id"),
    )


def find_residual_scripts(repo: Repository, mapping: Mapping, prefix: str) -> DataFrame:
    """Find scripts whose type still starts with ``prefix`` after applying ``mapping``.

    ``cause`` is ``unmapped`` if no action targets the type, ``subtask`` if the script is nested and
    the actions skip subtasks, ``unindexed`` if none of them read the row, and ``failed`` otherwise.
    """
    actions = {}
    for step_no, action in mapping.steps_of(MigrateTasks):
        if action.parent_key == SCRIPT_KEY:
            actions.setdefault(action.type, []).append(
                {"step": step_no, "deep": action.subtasks}
            )

    def get_migrated_scripts(table: PayloadTable) -> DataFrame:
        columns = ("phase_no", "task_path", "script_type")
        tasks = migrated_tasks(
            repo[table.name], repo[table.index], mapping, table, *columns
        )
        return tasks.select(*row_identifier_columns(table.name), "_opened_by", *columns)

    scripts = union_all(
        get_migrated_scripts(t) for t in get_payload_tables(repo) if t.index
    )
    actions_by_type = map_literal(actions, "array<struct<step:int,deep:boolean>>")
    cause_expr = """CASE WHEN actions IS NULL THEN 'unmapped'
                    WHEN contains(task_path, '.') AND NOT array_max(actions.deep) THEN 'subtask'
                    WHEN arrays_overlap(actions.step, _opened_by) THEN 'failed'
                    ELSE 'unindexed' END AS cause"""
    return (
        scripts.filter(col("script_type").startswith(prefix))
        .withColumn("actions", try_element_at(actions_by_type, "script_type"))
        .selectExpr(
            "table_name",
            "row_key",
            "phase_no",
            "task_path",
            "script_type AS type",
            cause_expr,
        )
    )


def count_remaining_types(repo: Repository, types: list[str]) -> DataFrame:
    """Count index rows and scripts for each of the task ``types`` still present."""
    indexed_types = (
        repo[n].selectExpr("type", "true AS indexed") for n in INDEX_TABLES if n in repo
    )
    tables = [table for table in get_payload_tables(repo) if table.index]
    scripts = (
        flatten_tasks(repo[table.name], table, "script_type") for table in tables
    )
    stored_types = (
        df.selectExpr("script_type AS type", "false AS indexed") for df in scripts
    )
    remaining = union_all([*indexed_types, *stored_types]).filter(
        col("type").isin(types)
    )
    return remaining.groupBy("type").agg(
        expr("count_if(indexed) AS index_left"),
        expr("count_if(NOT indexed) AS scripts_left"),
    )


def diff_script_fields(
    releases: DataFrame, index: DataFrame, mapping: Mapping
) -> DataFrame:
    """Return the old and new value of each top-level script field that ``mapping`` changes."""
    pairs_expr = (
        "map_zip_with(old, new, (_, a, b) -> struct(a AS old_value, b AS new_value))"
    )
    change_expr = """CASE WHEN pair.old_value IS NULL THEN 'added'
                     WHEN pair.new_value IS NULL THEN 'removed' ELSE 'changed' END AS change"""
    return (
        find_changed_tasks(releases, index, mapping, "field_json")
        .selectExpr("release_id", "inline(changes)")
        .selectExpr(
            "release_id",
            "phase_no",
            "task_no",
            f"explode({pairs_expr}) AS (field, pair)",
        )
        .filter("NOT (pair.old_value <=> pair.new_value)")
        .selectExpr("release_id", "phase_no", "task_no", "field", change_expr, "pair.*")
    )


def get_recently_modified_entities(
    entities: DataFrame, mapping: Mapping, limit_per_type: int = 5
) -> DataFrame:
    """Return the most recently modified entities of each renamed type, for manual spot checks."""
    routes = build_type_routes(mapping.steps)
    renamed_types = [
        source_type
        for source_type, route in routes.items()
        if route.end != source_type and not route.deleted
    ]
    affected_entities = entities.filter(col("type").isin(renamed_types)).select(
        "type", "id", "path", "modified_at"
    )
    recency_window = Window.partitionBy("type").orderBy(
        desc_nulls_last("modified_at"), "id"
    )
    # Only types in the mapping are counted, so the counts are small enough to broadcast.
    return (
        affected_entities.withColumn("rank", row_number().over(recency_window))
        .filter(f"rank <= {limit_per_type}")
        .join(broadcast(affected_entities.groupBy("type").count()), "type")
        .withColumn("new_type", final_type(routes))
        .withColumnsRenamed({"type": "old_type", "count": "n_migrated"})
        .select(
            "old_type", "rank", "new_type", "id", "path", "modified_at", "n_migrated"
        )
    )
