"""Dry-run a mapping to preview the resulting tasks without building new payloads.

Results match rewriting the payloads and then reading their tasks, but need only a single parse.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from typeshift.functions.codecs import read_document
from typeshift.functions.jsontext import stored_form
from typeshift.functions.rewrite import apply_steps
from typeshift.functions.udf import map_rows
from typeshift.operators.documents import get_steps_by_release
from typeshift.operators.joins import lookup_join, materialize_lookup
from typeshift.operators.tasks import TASK_COLUMNS, make_task_reader
from typeshift.plans.actions import Mapping
from typeshift.runtime import repartition_for_parallelism
from typeshift.schema import RELEASES, PayloadTable


def migrated_tasks(
    payloads: DataFrame,
    index: DataFrame,
    mapping: Mapping,
    table: PayloadTable,
    *columns: str,
) -> DataFrame:
    """Return one row per task after ``mapping``: the table key, ``_opened_by`` and ``columns``."""
    steps = {step.number: step for step in mapping.steps}
    read_tasks, data_type = make_task_reader(table, columns, subtasks=True)

    def preview_tasks(
        blob: bytes | None, step_numbers: list[int] | None
    ) -> list | None:
        document = read_document(blob, table.codec)
        if document is None:
            return None
        if step_numbers:
            apply_steps(document, [steps[n] for n in step_numbers], table.single_task)
        return read_tasks(document)

    tasks = map_rows(preview_tasks, data_type, "content", "_opened_by").alias("tasks")
    joined_df = _with_steps(payloads, index, mapping, table, how="left")
    return (
        joined_df.select(table.key, "_opened_by", tasks)
        .select("*", inline("tasks"))
        .drop("tasks")
    )


def find_changed_tasks(
    releases: DataFrame,
    index: DataFrame,
    mapping: Mapping,
    column: str,
    *,
    since: int = 0,
    with_text: bool = False,
) -> DataFrame:
    """Return the releases where steps after ``since`` change ``column`` of a top-level task.

    ``changes`` lists each changed task's ``phase_no`` and ``task_no`` with the column's ``old`` and
    ``new`` values. ``json`` holds the migrated release JSON when ``with_text`` is set.
    """
    steps = {step.number: step for step in mapping.steps}
    read_tasks, _ = make_task_reader(
        RELEASES, ("phase_no", "task_no", column), subtasks=False
    )

    def diff_tasks(blob: bytes | None, step_numbers: list[int]) -> tuple | None:
        document = read_document(blob, RELEASES.codec)
        if document is None or step_numbers[-1] <= since:
            return None
        apply_steps(
            document, [steps[n] for n in step_numbers if n <= since], single_task=False
        )
        tasks_before = read_tasks(document)
        apply_steps(
            document, [steps[n] for n in step_numbers if n > since], single_task=False
        )
        # Edits never reorder tasks, so the two versions can be matched by position.
        changes = [
            (*old, new[-1])
            for old, new in zip(tasks_before, read_tasks(document))
            if old != new
        ]
        return (
            (changes, stored_form(document) if with_text else None) if changes else None
        )

    value_type = TASK_COLUMNS[column][0]
    change_schema = (
        f"struct<phase_no:int, task_no:int, old:{value_type}, new:{value_type}>"
    )
    diff = map_rows(
        diff_tasks,
        f"changes array<{change_schema}>, json string",
        "content",
        "_opened_by",
    )
    joined_df = _with_steps(releases, index, mapping, RELEASES, how="inner")
    changed_df = joined_df.select("release_id", diff.alias("found")).filter(
        "found IS NOT NULL"
    )
    return changed_df.select("release_id", "found.*")


def _with_steps(
    payloads: DataFrame,
    index: DataFrame,
    mapping: Mapping,
    table: PayloadTable,
    how: str,
) -> DataFrame:
    df = repartition_for_parallelism(payloads, table.key)
    steps_by_release = get_steps_by_release(index, mapping)
    steps_by_release = materialize_lookup(steps_by_release, "opened")
    return lookup_join(
        df, steps_by_release, "release_id", row_id=table.key, how=how, screen=True
    )
