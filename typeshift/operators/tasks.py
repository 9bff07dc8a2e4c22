"""Flatten release documents into task rows so downstream logic can use plain Spark SQL."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline

from typeshift.functions.codecs import read_document
from typeshift.functions.jsontext import (
    JSON_KINDS,
    escape_surrogates,
    stored_form,
    get_string,
)
from typeshift.functions.tasktree import Task, find_tasks
from typeshift.functions.udf import map_rows
from typeshift.operators.joins import lookup_join
from typeshift.runtime import materialize, repartition_for_parallelism
from typeshift.schema import RELEASES, PayloadTable


def _task_type(task: Task) -> str | None:
    script_type = get_string(task.script, "type")
    return get_string(task.body, "type") if script_type is None else script_type


def _script_json(task: Task) -> str | None:
    return None if task.script is None else stored_form(task.script)


def _make_field_map_reader(transform_value: Callable) -> Callable[[Task], list | None]:
    def read_entries(task: Task) -> list | None:
        if (script := task.script) is None:
            return None
        return [
            (escape_surrogates(name), transform_value(value))
            for name, value in script.items()
        ]

    return read_entries


def _field_strings(task: Task) -> list[str]:
    fields = (task.script or {}).items()
    return sorted(
        {
            escape_surrogates(v)
            for name, v in fields
            if isinstance(v, str) and name != "type"
        }
    )


# Spark type and reader for each task column. Only the columns a job requests are computed.
TASK_COLUMNS: dict[str, tuple[str, Callable[[Task], object]]] = {
    "phase_no": ("int", lambda task: task.phase_no),
    "task_no": ("int", lambda task: task.task_no),
    "task_path": ("string", lambda task: ".".join(map(str, task.path))),
    "depth": ("int", lambda task: task.depth),
    "task_id": ("string", lambda task: get_string(task.body, "id")),
    "task_type": ("string", _task_type),
    "title": ("string", lambda task: get_string(task.body, "title")),
    "status": ("string", lambda task: get_string(task.body, "status")),
    "sorted_json": ("string", lambda task: stored_form(task.body, sort_keys=True)),
    "script_type": ("string", lambda task: get_string(task.script, "type")),
    "script_json": ("string", _script_json),
    "field_kinds": (
        "map<string,string>",
        _make_field_map_reader(lambda value: JSON_KINDS[type(value)]),
    ),
    "field_json": ("map<string,string>", _make_field_map_reader(stored_form)),
    "field_strings": ("array<string>", _field_strings),
}


def make_task_reader(
    table: PayloadTable, columns: Sequence[str], subtasks: bool
) -> tuple[Callable[[dict], list], str]:
    """Return a function that reads ``columns`` from each task in a document, and its Spark type."""
    readers = [TASK_COLUMNS[column][1] for column in columns]
    fields_ddl = ", ".join(f"{column}:{TASK_COLUMNS[column][0]}" for column in columns)

    def read_tasks(document: dict) -> list:
        tasks = find_tasks(document, table.single_task, subtasks)
        return list(zip(*(map(reader, tasks) for reader in readers)))

    return read_tasks, f"array<struct<{fields_ddl}>>"


def extract_tasks(table: PayloadTable, *columns: str, subtasks: bool = True) -> Column:
    """Parse ``content`` into an array of task structs with ``columns``, or null if unreadable."""
    read_tasks, data_type = make_task_reader(table, columns, subtasks)

    def parse_tasks(blob: bytes | None) -> list | None:
        document = read_document(blob, table.codec)
        return None if document is None else read_tasks(document)

    return map_rows(parse_tasks, data_type, "content")


def flatten_tasks(payloads: DataFrame, table: PayloadTable, *columns: str) -> DataFrame:
    """Explode readable payloads into one row per task at any depth: table key and ``columns``."""
    tasks = extract_tasks(table, *columns).alias("tasks")
    return (
        repartition_for_parallelism(payloads, table.key)
        .select(table.key, tasks)
        .select(table.key, inline("tasks"))
    )


def rebuild_task_index(
    releases: DataFrame, index: DataFrame, table: PayloadTable = RELEASES
) -> tuple[DataFrame, DataFrame]:
    """Return the task index rebuilt from the documents, and the ids of unreadable releases.

    Every task with a string id gets one row. Old rows of unreadable releases are deduplicated and
    kept; all other old rows are dropped. ``was_indexed`` flags rows present in the old index.
    Any extra columns in the old index are dropped, as they cannot be derived from the documents.
    """
    tasks = extract_tasks(table, "task_id", "task_type")
    release_tasks = repartition_for_parallelism(releases, table.key).select(
        "release_id", tasks.alias("tasks")
    )
    release_tasks = materialize(release_tasks, "release-tasks")
    unreadable_ids = release_tasks.filter("tasks IS NULL").select("release_id")

    document_tasks = release_tasks.select("release_id", inline("tasks")).filter(
        "task_id IS NOT NULL"
    )
    merged_df = (
        document_tasks.selectExpr(
            "task_id", "release_id", "task_type AS type", "true AS stored"
        )
        .unionByName(
            index.selectExpr("task_id", "release_id", "type", "false AS stored")
        )
        .groupBy("task_id", "release_id", "type")
        .agg(
            expr("bool_or(stored) AS stored"),
            expr("NOT bool_and(stored) AS was_indexed"),
        )
    )
    merged_df = materialize(merged_df, "index-rows")
    index_only_df = merged_df.filter("NOT stored")
    retained_df = lookup_join(
        index_only_df, unreadable_ids, "release_id", row_id="task_id", how="left_semi"
    )
    return merged_df.filter("stored").union(retained_df).drop("stored"), unreadable_ids
