"""Evidence about each task type's fields, from stored scripts and earlier mappings."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from typeshift.audit.inventory import extract_scripts
from typeshift.functions.edits import AddField, DropField, RenameField
from typeshift.operators.joins import lookup_join
from typeshift.operators.tasks import flatten_tasks
from typeshift.plans.actions import Mapping, MigrateTasks
from typeshift.plans.routes import build_type_routes
from typeshift.runtime import create_local_table, materialize, union_all
from typeshift.schema import TASK_BACKUPS

_JSON_KIND_SQL = """CASE left(value, 1) WHEN '"' THEN 'string' WHEN '{' THEN 'object'
    WHEN '[' THEN 'array' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
# Normalize a value to a pattern by collapsing each run of letters or digits to one character.
_VALUE_PATTERN_SQL = (
    r"regexp_replace(regexp_replace(value, '[\\p{L} ]+', 'a'), '[0-9]+', '9')"
)


class MappingHistory(NamedTuple):
    """Changes made by earlier mappings. The tables are mapping-sized, so they are broadcast."""

    successors: DataFrame
    renames: DataFrame
    defaults: DataFrame
    deletes: DataFrame


def build_mapping_history(
    spark: SparkSession, mappings: Sequence[Mapping]
) -> MappingHistory:
    """Collect the successors, renames, defaults and deletes in ``mappings``. Later defaults win."""
    successors = set()
    renames = set()
    defaults = {}
    deletes = set()
    for steps in (mapping.steps_of(MigrateTasks) for mapping in mappings):
        successors |= {
            (old_type, route.end)
            for old_type, route in build_type_routes(steps).items()
        }
        for edit in (edit for step in steps for edit in step.action.edits):
            if isinstance(edit, RenameField):
                renames.add((edit.name, edit.new_name, True))
            elif isinstance(edit, AddField):
                defaults[edit.name, edit.kind.value] = edit.text
            elif isinstance(edit, DropField):
                deletes.add((edit.name, True))

    def create_broadcast_table(rows: set[tuple], schema: str) -> DataFrame:
        return broadcast(create_local_table(spark, sorted(rows), schema))

    default_rows = {(*key, value) for key, value in defaults.items()}
    return MappingHistory(
        create_broadcast_table(successors, "old_type string, new_type string"),
        create_broadcast_table(
            renames, "field string, new_field string, renamed_before boolean"
        ),
        create_broadcast_table(
            default_rows, "new_field string, kind string, earlier_value string"
        ),
        create_broadcast_table(deletes, "field string, deleted_before boolean"),
    )


def field_values(
    releases: DataFrame,
    archive_releases: DataFrame,
    pilots: DataFrame | None,
    declared_types: DataFrame,
) -> DataFrame:
    """Return the ``count`` of scripts for each ``type``, ``field`` and non-null JSON ``value``.

    ``pilots`` are individual tasks; only those with a type in ``declared_types`` are included.
    """
    scripts = extract_scripts(releases, archive_releases, "field_json")
    if pilots is not None:
        tasks = pilots.selectExpr("id AS task_id", "content")
        tasks = flatten_tasks(tasks, TASK_BACKUPS, "script_type", "field_json")
        tasks = tasks.withColumnRenamed("script_type", "type").join(
            declared_types, "type", "left_semi"
        )
        scripts = union_all([scripts, tasks])
    values = scripts.selectExpr("type", "explode(field_json) AS (field, value)")
    value_counts = (
        values.filter("value <> 'null'").groupBy("type", "field", "value").count()
    )
    return materialize(value_counts, "field-values")


def profile_fields(value_counts: DataFrame) -> DataFrame:
    """Profile each type's fields, with the number and ``share`` of its scripts that contain them.

    ``json_kind`` is a field's most frequent kind, ``kind_share`` is that kind's relative frequency,
    and ``top`` is the most frequent value of that kind with its count.
    """
    kind_stats = value_counts.groupBy(
        "type", "field", expr(f"{_JSON_KIND_SQL} AS json_kind")
    ).agg(expr("sum(count) AS n"), expr("max(struct(count, value)) AS top"))
    field_stats = kind_stats.groupBy("type", "field").agg(
        expr("sum(n) AS n_scripts"),
        expr("max(n) / sum(n) AS kind_share"),
        expr("max(struct(n, json_kind, top)) AS usual"),
    )
    type_counts = value_counts.filter("field = 'type'").selectExpr(
        "type", "count AS n_of_type"
    )
    profiles = field_stats.join(type_counts, "type").selectExpr(
        "* EXCEPT (usual)",
        "usual.json_kind",
        "usual.top",
        "n_scripts / n_of_type AS share",
    )
    return materialize(profiles, "fields")


def compute_value_overlap(
    pairs: DataFrame, value_counts: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the histogram intersection (``overlap``, 0 to 1) of each old and new field pair.

    Exact values and value patterns are weighted equally, so two fields of paths or addresses
    can match without sharing any value. The candidates for an old field are limited to the fields
    declared by a single type, so the collected list stays small.
    """
    bins_sql = (
        f"explode(array(xxhash64(value), xxhash64(1, {_VALUE_PATTERN_SQL}))) AS bin"
    )
    histograms = (
        value_counts.selectExpr("type", "field", "count", bins_sql)
        .groupBy("type", "field", "bin")
        .agg(expr("sum(count) AS n"))
    )
    field_counts = profiles.select("type", "field", "n_scripts")
    candidates = (
        pairs.join(
            field_counts.toDF("old_type", "field", "n_old"), ["old_type", "field"]
        )
        .join(
            field_counts.toDF("new_type", "new_field", "n_new"),
            ["new_type", "new_field"],
        )
        .groupBy(expr("to_json(array(old_type, field)) AS source"))
        .agg(expr("collect_list(struct(new_type, new_field, n_old, n_new)) AS options"))
    )
    old_histograms = histograms.withColumn(
        "source", expr("to_json(array(type, field))")
    )
    new_histograms = histograms.toDF("new_type", "new_field", "bin", "m")
    return (
        lookup_join(
            old_histograms,
            materialize(candidates, "field-options"),
            "source",
            row_id="bin",
            how="inner",
        )
        .selectExpr("type AS old_type", "field", "bin", "n", "inline(options)")
        .join(new_histograms, ["new_type", "new_field", "bin"])
        .groupBy(*pairs.columns)
        .agg(expr("sum(least(n / n_old, m / n_new)) / 2 AS overlap"))
    )
