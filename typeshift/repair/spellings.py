"""Normalize type name spellings that a database with a lenient collation treats as equal.

Type names occur in ``type`` columns, at the root of a configuration, and in scripts at any depth.
Every payload is read once to count these occurrences. Only payloads that need repair are decoded
again, each with only its own replacements, so the full list of spellings never has to fit in memory.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, inline, lower, rtrim, zeroifnull

from typeshift.functions.codecs import encode_blob, read_document
from typeshift.functions.jsontext import stored_form, get_string
from typeshift.functions.tasktree import find_tasks
from typeshift.functions.udf import map_rows
from typeshift.migrations.collation import collated
from typeshift.operators.joins import lookup_join
from typeshift.runtime import (
    map_concurrently,
    materialize,
    repartition_for_parallelism,
    union_all,
)
from typeshift.schema import (
    CONFIGURATIONS,
    ENTITIES,
    INDEX_TABLES,
    PayloadTable,
    Repository,
    key_of,
    get_payload_tables,
    get_spark_session,
)
from typeshift.sources.snapshots import Snapshot, open_snapshot

REPLACEMENTS = "replaced_spellings"

_TYPED_TABLES = (ENTITIES, CONFIGURATIONS.name, *INDEX_TABLES)


def repair_spellings(
    repo: Repository,
    plugin_types_df: DataFrame,
    target: str,
    collation: str | None = None,
) -> Snapshot:
    """Normalize each type to its most frequent spelling and publish all tables as one snapshot.

    Spellings are equivalent if they differ only in case and trailing spaces or, when ``collation``
    is given, if they are equal under it. Ties resolve to the first spelling in code point order.
    Spellings listed in ``plugin_types_df`` are never replaced. The repair is idempotent.

    ``replaced_spellings`` lists each ``spelling``, its ``replacement`` and its ``n_uses``. An
    updated key moves to the end of its JSON object. All other payloads remain byte-identical.
    The ``_repair`` marker counts the replacements per row, as ``in_column`` and ``in_payload``.
    """
    spark = get_spark_session(repo)
    payload_tables = {table.name: table for table in get_payload_tables(repo)}
    grouping_key = lower(rtrim("spelling"))
    if collation:
        grouping_key = collated(spark, "spelling", collation)
    payload_usage = map_concurrently(
        spark,
        lambda name: _count_payload_spellings(repo[name], payload_tables[name]),
        payload_tables,
    )
    typed_dfs = [
        repo[name].filter("type IS NOT NULL") for name in _TYPED_TABLES if name in repo
    ]
    usage_dfs = [df.selectExpr("type AS spelling", "1 AS n_uses") for df in typed_dfs]
    usage_dfs += [df.select("spelling", "n_uses") for df in payload_usage.values()]
    report_df = _build_replacements(union_all(usage_dfs), plugin_types_df, grouping_key)
    staged = open_snapshot(spark, target).stage({REPLACEMENTS: report_df})
    replacements_df = staged[REPLACEMENTS].drop("n_uses")

    def repair_table(name: str) -> DataFrame:
        df = repo[name].withColumn(
            "_repair", expr("struct(0 AS in_column, 0 AS in_payload)")
        )
        if name in _TYPED_TABLES:
            df = _repair_type_column(df, replacements_df, key_of(name))
        if name in payload_tables:
            df = _repair_payload_spellings(
                df, replacements_df, payload_usage[name], payload_tables[name]
            )
        return df

    return staged.stage(map_concurrently(spark, repair_table, repo)).commit()


def _build_replacements(
    usage_df: DataFrame, plugin_types_df: DataFrame, grouping_key: Column
) -> DataFrame:
    counts_df = usage_df.groupBy("spelling").agg(expr("sum(n_uses) AS n_uses"))
    counts_df = materialize(counts_df, "spellings").withColumn("likeness", grouping_key)
    most_frequent = expr("min(struct(-n_uses, spelling)).spelling AS replacement")
    canonical_df = counts_df.groupBy("likeness").agg(
        most_frequent, expr("count(*) AS n_spellings")
    )
    return (
        counts_df.join(canonical_df.filter("n_spellings > 1"), "likeness")
        .filter("spelling <> replacement")
        .join(plugin_types_df.selectExpr("type AS spelling"), "spelling", "left_anti")
        .select("spelling", "replacement", "n_uses")
    )


def _find_typed_objects(
    document: dict | None, table: PayloadTable
) -> list[tuple[str, dict]]:
    """Return a ``(spelling, object)`` pair for each object in the document that references a type."""
    objects = [document]
    if document and table.index:
        objects = [
            task.script
            for task in find_tasks(document, table.single_task, subtasks=True)
        ]
    candidates = ((get_string(obj, "type"), obj) for obj in objects)
    return [(spelling, obj) for spelling, obj in candidates if spelling is not None]


def _count_payload_spellings(df: DataFrame, table: PayloadTable) -> DataFrame:
    """Return one row per payload key and ``spelling``, with the occurrence count in ``n_uses``."""

    def count_spellings(blob: bytes | None) -> list[tuple]:
        typed_objects = _find_typed_objects(read_document(blob, table.codec), table)
        return list(Counter(spelling for spelling, _ in typed_objects).items())

    spelling_counts = map_rows(
        count_spellings, "array<struct<spelling:string,n_uses:int>>", "content"
    )
    usage_df = repartition_for_parallelism(
        df.select(table.key, "content"), table.key
    ).withColumn("uses", spelling_counts)
    return materialize(usage_df.select(table.key, inline("uses")), "uses")


def _repair_type_column(
    df: DataFrame, replacements_df: DataFrame, key: str
) -> DataFrame:
    joined_df = lookup_join(
        df, replacements_df.toDF("type", "_new"), "type", row_id=key, screen=True
    )
    repair_marker = col("_repair").withField("in_column", expr("int(_new IS NOT NULL)"))
    return joined_df.withColumns(
        {"type": coalesce("_new", "type"), "_repair": repair_marker}
    ).drop("_new")


def _repair_payload_spellings(
    df: DataFrame, replacements_df: DataFrame, usage_df: DataFrame, table: PayloadTable
) -> DataFrame:
    def replace_spellings(blob: bytes | None, fixes: list[dict] | None) -> tuple | None:
        if not fixes:
            return None
        replacements = {fix["spelling"]: fix["replacement"] for fix in fixes}
        document = read_document(blob, table.codec)
        n_fixed = 0
        for spelling, obj in _find_typed_objects(document, table):
            if spelling in replacements:
                del obj["type"]
                obj["type"], n_fixed = replacements[spelling], n_fixed + 1
        return n_fixed, encode_blob(stored_form(document), table.codec)

    # Each collected list holds the spellings of a single payload, so the payload bounds its size.
    misspellings_df = lookup_join(
        usage_df,
        replacements_df,
        "spelling",
        row_id=table.key,
        how="inner",
        screen=True,
    )
    fixes_agg = expr("collect_list((spelling, replacement)) AS _fixes")
    fixes_df = materialize(misspellings_df.groupBy(table.key).agg(fixes_agg), "fixes")
    joined_df = lookup_join(
        repartition_for_parallelism(df, table.key),
        fixes_df,
        table.key,
        row_id=table.key,
        screen=True,
    )
    content_to_repair = expr("if(_fixes IS NULL, NULL, content)")
    joined_df = joined_df.withColumn(
        "_new",
        map_rows(
            replace_spellings, "n int, content binary", content_to_repair, "_fixes"
        ),
    )
    repair_marker = col("_repair").withField("in_payload", zeroifnull("_new.n"))
    column_updates = {
        "content": coalesce("_new.content", "content"),
        "_repair": repair_marker,
    }
    return joined_df.withColumns(column_updates).drop("_fixes", "_new")
