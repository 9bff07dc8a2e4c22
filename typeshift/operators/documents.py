"""Retype configurations, rewrite the tasks inside releases, and rename task types in the index.

Each payload is parsed once for all steps that open it. Rewritten payloads are stored as compact
JSON; all others stay byte-identical. Steps are atomic per row: a failed step leaves the row
unchanged, and later steps continue from that state.

The payload operators add ``_json``, the text of a rewritten payload, and the ``_outcome`` struct,
which is null if no step opened the row. ``with_outcome_columns`` flattens both into plain columns.
"""

from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, try_element_at, when

from typeshift.functions.codecs import Codec, encode_blob, read_document
from typeshift.functions.jsontext import stored_form
from typeshift.functions.rewrite import OUTCOME_SCHEMA, apply_steps, retyped, unreadable
from typeshift.functions.udf import map_rows
from typeshift.operators.entities import final_type
from typeshift.operators.joins import lookup_join, materialize_lookup
from typeshift.plans.actions import Mapping, MigrateTasks, RetypeDocuments
from typeshift.plans.routes import build_type_routes
from typeshift.runtime import map_literal, repartition_for_parallelism
from typeshift.schema import CONFIGURATIONS, RELEASES, PayloadTable

_RESULT_SCHEMA = f"{OUTCOME_SCHEMA}, json string, content binary"


class RenderMode(Enum):
    """The output to produce for a rewritten document. Serializing and compressing is half the cost.

    ``STORED`` produces the JSON text and the new ``content``, ``TEXT`` the text, and ``NONE`` only
    the outcome. The last two are for dry runs: they leave ``content`` unchanged and filter out
    rows that no step opens.
    """

    STORED = auto()
    TEXT = auto()
    NONE = auto()


def retype_documents(
    configurations: DataFrame, mapping: Mapping, render: RenderMode = RenderMode.STORED
) -> DataFrame:
    """Apply a mapping's retype steps to the ``type`` column and each payload's root ``type`` key.

    Rows are matched on the column only. The key is added if it is missing.
    """
    steps = mapping.steps_of(RetypeDocuments)
    routes = build_type_routes(steps)
    codec = CONFIGURATIONS.codec

    def retype_payload(blob: bytes | None, type_name: str | None) -> dict | None:
        if type_name is None:
            return None
        document = read_document(blob, codec)
        if document is None:
            return unreadable(
                [step for step in steps if type_name in step.action.types]
            )
        route = routes[type_name]
        payload = _render_document(retyped(document, route.end), codec, render)
        return {"opened": route.numbers, "rewritten": route.numbers, **payload}

    should_open = should_open_configuration(mapping)
    if render is not RenderMode.STORED:
        configurations = configurations.filter(should_open)
    masked_inputs = (when(should_open, col(column)) for column in ("content", "type"))
    new_type = when(expr("_outcome.rewritten IS NOT NULL"), final_type(routes))
    return _with_new_content(
        configurations, map_rows(retype_payload, _RESULT_SCHEMA, *masked_inputs)
    ).withColumn("type", coalesce(new_type, "type"))


def should_open_configuration(mapping: Mapping) -> Column:
    """Return a predicate for the configurations that any step of ``mapping`` opens."""
    return col("type").isin(list(build_type_routes(mapping.steps_of(RetypeDocuments))))


def find_affected_releases(
    releases: DataFrame, task_index: DataFrame, type_name: str
) -> DataFrame:
    """Return the releases indexed under a task type, with their index row count in ``n_indexed``."""
    entries_by_release = task_index.filter(col("type") == type_name).groupBy(
        "release_id"
    )
    return releases.join(
        entries_by_release.agg(expr("count(*) AS n_indexed")), "release_id"
    )


def retype_task_index(task_index: DataFrame, mapping: Mapping) -> DataFrame:
    """Rename task types in the index and add each row's matching step numbers as ``_steps``."""
    routes = build_type_routes(mapping.steps_of(MigrateTasks))
    steps_by_type = map_literal(
        {old_type: route.numbers for old_type, route in routes.items()}, "array<int>"
    )
    matched_steps = try_element_at(steps_by_type, "type")
    return task_index.withColumns({"_steps": matched_steps, "type": final_type(routes)})


def get_steps_by_release(task_index: DataFrame, mapping: Mapping) -> DataFrame:
    """Return the numbers of the steps that open each release, as ``_opened_by``.

    Each step matches against the types as renamed by earlier steps.
    """
    types = mapping.types(MigrateTasks)
    matched_entries = task_index.filter(col("type").isin(types)).filter(
        "release_id IS NOT NULL"
    )
    # collect_set holds only step numbers, so the mapping bounds its size even for a huge release.
    return (
        retype_task_index(matched_entries, mapping)
        .selectExpr("release_id", "explode_outer(_steps) AS step")
        .groupBy("release_id")
        .agg(expr("sort_array(collect_set(step)) AS _opened_by"))
    )


def rewrite_tasks(
    payloads: DataFrame,
    task_index: DataFrame,
    mapping: Mapping,
    table: PayloadTable = RELEASES,
    render: RenderMode = RenderMode.STORED,
) -> DataFrame:
    """Apply a mapping's task actions to releases, backups or archived releases.

    An action opens only the rows whose ``release_id`` is indexed under its type.
    """
    steps_by_release = materialize_lookup(
        get_steps_by_release(task_index, mapping), "opened"
    )
    return rewrite_tasks_with_steps(
        repartition_for_parallelism(payloads, table.key),
        steps_by_release,
        mapping,
        table,
        render,
    )


def rewrite_tasks_with_steps(
    payloads: DataFrame,
    steps_by_release: DataFrame,
    mapping: Mapping,
    table: PayloadTable,
    render: RenderMode,
) -> DataFrame:
    """Rewrite tasks like ``rewrite_tasks``, using a precomputed ``get_steps_by_release`` result."""
    steps_by_number = {step.number: step for step in mapping.steps_of(MigrateTasks)}

    def rewrite_payload(
        blob: bytes | None, step_numbers: list[int] | None
    ) -> dict | None:
        if not step_numbers:
            return None
        matched_steps = [steps_by_number[number] for number in step_numbers]
        document = read_document(blob, table.codec)
        if document is None:
            return unreadable(matched_steps)
        outcome = apply_steps(document, matched_steps, table.single_task)
        return outcome | (
            _render_document(document, table.codec, render)
            if outcome["rewritten"]
            else {}
        )

    join_type = "left" if render is RenderMode.STORED else "inner"
    joined = lookup_join(
        payloads,
        steps_by_release,
        "release_id",
        row_id=table.key,
        how=join_type,
        screen=True,
    )
    masked_content = expr("if(_opened_by IS NULL, NULL, content)")
    outcome = map_rows(rewrite_payload, _RESULT_SCHEMA, masked_content, "_opened_by")
    return _with_new_content(joined, outcome).drop("_opened_by")


def with_outcome_columns(rewritten: DataFrame) -> DataFrame:
    """Flatten the ``_outcome`` struct into summary columns.

    ``status`` is ``failed`` if any step failed on the row, otherwise ``rewritten`` or ``kept``.
    ``rewrites`` and ``failures`` are step counts. ``n_matched``, ``max_depth`` and ``n_skipped``
    describe the matched tasks and their skipped edits. ``json`` is the rewritten text, if any.
    """
    with_counts = rewritten.selectExpr(
        "* EXCEPT (_outcome, _json)",
        "coalesce(array_size(_outcome.rewritten), 0) AS rewrites",
        "coalesce(array_size(_outcome.failures), 0) AS failures",
        "coalesce(_outcome.n_matched, 0) AS n_matched",
        "coalesce(_outcome.max_depth, 0) AS max_depth",
        "coalesce(array_size(_outcome.warnings), 0) AS n_skipped",
        "_json AS json",
    )
    status_sql = "if(failures > 0, 'failed', if(rewrites > 0, 'rewritten', 'kept'))"
    return with_counts.withColumn("status", expr(status_sql))


def _with_new_content(df: DataFrame, outcome: Column) -> DataFrame:
    return df.withColumn("_outcome", outcome).withColumns(
        {
            "content": coalesce("_outcome.content", "content"),
            "_outcome": col("_outcome").dropFields("content", "json"),
            "_json": col("_outcome.json"),
        }
    )


def _render_document(document: dict, codec: Codec, render: RenderMode) -> dict:
    if render is RenderMode.NONE:
        return {}
    text = stored_form(document)
    return {
        "json": text,
        "content": encode_blob(text, codec) if render is RenderMode.STORED else None,
    }
