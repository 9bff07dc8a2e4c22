"""Change data capture: derive keyed changes from table snapshots or a write log, and merge them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, struct, when

from typeshift.runtime import quoted

VALID_WRITE_PREDICATE = (
    "coalesce(entity_id IS NOT NULL AND op IN ('insert', 'update', 'delete'), false)"
)


def diff_tables(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Return the changeset from ``before`` to ``after``, with one row per changed ``key``.

    Each row holds the new values (null for a delete), ``op`` (``insert``, ``update`` or
    ``delete``) and, for an update, the comma-separated ``changed_columns``.
    """
    value_columns = [column for column in before.columns if column != key]
    row_struct = struct(*map(quoted, value_columns))
    old_df = before.select(key, row_struct.alias("_old"))
    new_df = after.select(key, row_struct.alias("_new"))
    changed_columns = (
        when(expr(f"NOT (_old.{quoted(column)} <=> _new.{quoted(column)})"), column)
        for column in value_columns
    )
    op_sql = "CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old_df.join(new_df, key, "full")
        .filter("NOT (_old <=> _new)")
        .withColumn("op", expr(op_sql))
        .select(
            *(
                key if column == key else f"_new.{quoted(column)}"
                for column in before.columns
            ),
            "op",
            when(expr("op = 'update'"), concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )


def merge_changes(target: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Merge ``changes``, at most one per ``key``, into ``target``. The merge is idempotent.

    A delete removes the row if it exists. Any other change upserts the whole row.
    """
    unchanged = target.join(changes.select(key), key, "left_anti")
    merged = unchanged.unionByName(
        changes.filter("op <> 'delete'"), allowMissingColumns=True
    )
    return merged.select(*map(quoted, target.columns))


def get_valid_writes(write_log: DataFrame) -> DataFrame:
    """Return the writes that have an entity id and a known operation, as changes keyed by ``id``."""
    writes = write_log.filter(VALID_WRITE_PREDICATE).drop("changed_at")
    return writes.withColumnsRenamed({"entity_id": "id", "change_id": "last_change_id"})


def get_invalid_writes(write_log: DataFrame) -> DataFrame:
    """Return the writes that cannot be applied, each with its rejection ``reason``."""
    reason = expr("if(entity_id IS NULL, 'no_entity', 'unknown_op')")
    return write_log.filter(f"NOT {VALID_WRITE_PREDICATE}").withColumn("reason", reason)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each entity, by ``last_change_id``.

    Uses an aggregate instead of a window so that partial aggregation reduces a frequently changed
    entity to one row per task before the shuffle.
    """
    latest = changes.groupBy("id").agg(
        expr("max_by(struct(*), last_change_id) AS change")
    )
    return latest.select("change.*")


def merge_write_log(entities: DataFrame, write_log: DataFrame) -> DataFrame:
    """Apply a write log to exported entities. ``last_change_id`` is null for unchanged entities."""
    if "last_change_id" not in entities.columns:
        entities = entities.withColumn("last_change_id", expr("bigint(NULL)"))
    return merge_changes(entities, get_latest_changes(get_valid_writes(write_log)))
