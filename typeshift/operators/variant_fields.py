"""The five field edits, implemented with Spark built-ins for documents stored as variants.

No Python UDFs are used, and edited values match the text-based implementation. However, variants
sort keys and lose the original number formatting, so use ``edit_fields`` for payloads written back
as text. This module is intended for copies of the archive kept for querying.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    get,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    parse_json,
    posexplode,
    to_json,
    to_variant_object,
    transform_values,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

from typeshift.functions.edits import (
    AddField,
    DropField,
    Edit,
    RenameField,
    SetValue,
    StringToList,
)
from typeshift.functions.jsontext import stored_form
from typeshift.functions.tasktree import SCRIPT_KEY
from typeshift.functions.values import Kind
from typeshift.functions.variants import (
    as_fields,
    converted,
    unwrap_scalar,
    get_string,
    quote_numbers,
)
from typeshift.runtime import materialize, quoted, setting

_VARIANT_MAP_COLUMNS = ("fields", "spellings")
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_payloads(df: DataFrame, column: str = "content") -> DataFrame:
    """Replace uncompressed payloads by two ``map<string,variant>`` columns, in a scratch table.

    ``fields`` is the root object, and null if the payload is unreadable, or beyond Spark's limits
    for the size and depth of a variant. ``spellings`` is the same with every number as the string
    that spelt it. Only edits read that, to turn ``1.10`` into ``"1.10"`` and not ``"1.1"``.
    """
    text = try_validate_utf8(col(column).cast("string"))
    sentinel = uuid.uuid4().hex

    def parse_with_sentinel(json: Column) -> Column:
        # The parser ignores trailing content after a top-level value, so wrap it in an array.
        wrapped = try_parse_json(concat(lit("["), json, lit(f',"{sentinel}"]')))
        return try_variant_get(wrapped, "$", "array<variant>")

    parsed_arrays = {
        "fields": parse_with_sentinel(text),
        "spellings": parse_with_sentinel(quote_numbers(text)),
    }
    is_fully_parsed = get("fields", 1).try_cast("string") == sentinel
    roots = {
        name: when(is_fully_parsed, as_fields(get(name, 0)))
        for name in _VARIANT_MAP_COLUMNS
    }
    with setting(df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF, "true"):
        return materialize(
            df.withColumns(parsed_arrays).withColumns(roots).drop(column), "variants"
        )


def extract_top_level_scripts(
    releases: DataFrame, parent_key: str = SCRIPT_KEY
) -> DataFrame:
    """Explode parsed releases into one row per top-level task with an object under ``parent_key``.

    ``fields`` and ``spellings`` hold that object. ``phase_no`` and ``task_no`` are 1-based.
    """
    df = releases
    for key, position_column in (("phases", "phase_no"), ("tasks", "task_no")):
        arrays = (
            col(name)[key].try_cast("array<variant>").alias(name)
            for name in _VARIANT_MAP_COLUMNS
        )
        other_columns = map(quoted, df.drop(*_VARIANT_MAP_COLUMNS).columns)
        df = df.select(
            *other_columns,
            posexplode(arrays_zip(*arrays)).alias(position_column, "_item"),
        )
        item_maps = {
            name: as_fields(col("_item")[name]) for name in _VARIANT_MAP_COLUMNS
        }
        df = df.withColumns(
            {position_column: col(position_column) + 1, **item_maps}
        ).drop("_item")
    scripts = df.withColumns(
        {name: as_fields(col(name)[parent_key]) for name in _VARIANT_MAP_COLUMNS}
    )
    return scripts.filter("fields IS NOT NULL")


def edit_variant_fields(
    df: DataFrame, edits: Sequence[Edit], *, where_type: str | None = None
) -> DataFrame:
    """Apply ``edits`` in order to the ``map<string,variant>`` column ``fields``.

    Adds ``status``, ``failed_field``, ``n_applied`` and ``n_skipped``, as ``edit_fields`` does.
    Only a row that is ``ok`` changes. A column ``spellings``, if there is one, is kept in step;
    without it, a number that becomes a string gets its shortest spelling.
    """
    map_columns = [name for name in _VARIANT_MAP_COLUMNS if name in df.columns]
    initial_state = {"_applied": lit(0), "failed_field": lit(None).cast("string")}
    matches_type = (
        lit(True)
        if where_type is None
        else get_string(col("fields"), "type") == where_type
    )
    df = df.withColumns(
        initial_state
        | {f"_{name}": when(matches_type, col(name)) for name in map_columns}
    )
    for edit in edits:
        df = _apply_edit(df, edit, [f"_{name}" for name in map_columns])

    status = expr("""
        CASE WHEN fields IS NULL THEN 'unreadable' WHEN _fields IS NULL THEN 'other_type'
             WHEN failed_field IS NULL THEN 'ok' ELSE 'failed' END
    """)
    is_ok = col("status") == "ok"
    updates = {
        name: when(is_ok, col(f"_{name}")).otherwise(col(name)) for name in map_columns
    }
    updates["n_applied"] = when(is_ok, col("_applied"))
    updates["n_skipped"] = when(is_ok, len(edits) - col("_applied"))
    edited_df = df.withColumn("status", status).withColumns(updates)
    return edited_df.drop("_applied", "_fields", "_spellings")


def _apply_edit(df: DataFrame, edit: Edit, map_columns: list[str]) -> DataFrame:
    """Apply one edit to ``map_columns``: ``_fields``, optionally followed by ``_spellings``."""
    targets = [_get_nested_fields(col(name), edit.within) for name in map_columns]
    has_field = map_contains_key(targets[0], edit.name)
    should_apply = (~has_field if isinstance(edit, AddField) else has_field).eqNullSafe(
        True
    )
    df, values = _with_edit_values(
        df.withColumn("_applies", should_apply), edit, targets
    )

    updates = {"_applied": col("_applied") + col("_applies").cast("int")}
    if isinstance(edit, (RenameField, StringToList)):
        failed_field = when(col("_applies") & values[0].isNull(), edit.name)
        updates["failed_field"] = coalesce("failed_field", failed_field)
    for name, value in zip(map_columns, values):
        updated_map = _update_nested_fields(
            col(name), edit.within, partial(_edit_map, edit, value)
        )
        updates[name] = when(col("_applies"), updated_map).otherwise(col(name))
    return df.withColumns(updates).drop("_applies", "_old", "_spelt", "_value")


def _with_edit_values(
    df: DataFrame, edit: Edit, targets: list[Column]
) -> tuple[DataFrame, tuple[Column | None, Column | None]]:
    """Compute the values an edit writes to ``fields`` and ``spellings``; null if conversion fails."""
    if isinstance(edit, DropField):
        return df, (None, None)
    if isinstance(edit, (AddField, SetValue)):
        json = lit(stored_form(edit.value))
        return df, (parse_json(json), parse_json(quote_numbers(json)))
    old_value = targets[0][edit.name]
    raw_value = targets[-1][edit.name]
    kind = edit.kind if isinstance(edit, RenameField) else Kind.STRING
    if kind in (Kind.OBJECT, Kind.LIST):
        matches_kind = to_json(old_value).startswith(
            "{" if kind is Kind.OBJECT else "["
        )
        return df.withColumn("_value", when(matches_kind, old_value)), (
            col("_value"),
            raw_value,
        )
    df = df.withColumns(
        {
            "_old": unwrap_scalar(old_value),
            "_spelt": unwrap_scalar(raw_value).cast("string"),
        }
    )
    value = converted(col("_old"), col("_spelt"), kind)
    if isinstance(edit, StringToList):
        items = F.filter(array(value), lambda text: text.rlike(r"[^\x00-\x20]"))
        value = when(value.isNotNull(), to_variant_object(items))
    return df.withColumn("_value", value.cast("variant")), (col("_value"),) * 2


def _edit_map(edit: Edit, value: Column | None, fields: Column) -> Column:
    name = edit.new_name if isinstance(edit, RenameField) else edit.name
    other_fields = map_filter(fields, lambda key, _: ~key.isin(edit.name, name))
    return (
        other_fields
        if value is None
        else map_concat(other_fields, create_map(lit(name), value))
    )


def _get_nested_fields(fields: Column, path: Sequence[str]) -> Column:
    return _get_nested_fields(as_fields(fields[path[0]]), path[1:]) if path else fields


def _update_nested_fields(
    fields: Column, path: Sequence[str], transform: Callable[[Column], Column]
) -> Column:
    if not path:
        return transform(fields)

    def update_entry(key: Column, value: Column) -> Column:
        updated_value = to_variant_object(
            _update_nested_fields(as_fields(value), path[1:], transform)
        )
        return when(key == path[0], updated_value).otherwise(value)

    return transform_values(fields, update_entry)
