"""Helpers for building small document repositories in tests."""

import json
import zlib

from pyspark.sql import SparkSession

from tests.support.tables import create_table_df
from typeshift.schema import Repository


def script(type_name: str, **fields: object) -> dict:
    """Build a script task. The ``type`` key comes last to match the key order after a migration."""
    return {"pythonScript": {**fields, "type": type_name}}


def release(*tasks: dict) -> bytes:
    return _to_compact_json({"phases": [{"tasks": tasks}]})


def build_document_repository(
    spark: SparkSession, releases: dict[int, list[dict]]
) -> Repository:
    """Build all six tables with identical live and archived releases, fully indexed and backed up."""
    tasks = [
        (
            f"{release_id}-{i}",
            release_id,
            task["pythonScript"]["type"],
            zlib.compress(_to_compact_json(task)),
        )
        for release_id, release_tasks in releases.items()
        for i, task in enumerate(release_tasks)
    ]
    rows_by_table = {
        "configurations": [(1, "Server", zlib.compress(b'{"type":"Server"}'))],
        "tasks": [
            (task_id, release_id, type_name)
            for task_id, release_id, type_name, _ in tasks
        ],
        "releases": [
            (release_id, zlib.compress(release(*release_tasks)))
            for release_id, release_tasks in releases.items()
        ],
        "task_backups": [
            (task_id, release_id, blob) for task_id, release_id, _, blob in tasks
        ],
        "archive_tasks": [
            (task_id, f"R{release_id}", type_name)
            for task_id, release_id, type_name, _ in tasks
        ],
        "archive_releases": [
            (f"R{release_id}", release(*release_tasks))
            for release_id, release_tasks in releases.items()
        ],
    }
    return {
        table: create_table_df(spark, table, rows)
        for table, rows in rows_by_table.items()
    }


def _to_compact_json(document: dict) -> bytes:
    return json.dumps(document, separators=(",", ":")).encode()
