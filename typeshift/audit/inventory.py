"""Profile a repository's contents as a starting point for writing a mapping."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from typeshift.operators.joins import lookup_join, salt_hot_keys
from typeshift.operators.payloads import extract_root_strings
from typeshift.operators.properties import with_property_counts
from typeshift.operators.tasks import flatten_tasks
from typeshift.runtime import (
    materialize,
    quoted,
    repartition_for_parallelism,
    run_concurrently,
    union_all,
)
from typeshift.schema import (
    ARCHIVE_RELEASES,
    CONFIGURATIONS,
    ENTITIES,
    PROPERTIES,
    RELEASES,
    VALUE_COLUMNS,
    Repository,
    key_of,
)


def table_summaries(repo: Repository) -> DataFrame:
    """Return each table's row, distinct key and null counts, plus payload size and checksum."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        null_count_expr = " + ".join(
            f"int({quoted(column)} IS NULL)" for column in df.columns
        )
        content_expr = "content" if "content" in df.columns else "binary(NULL)"
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            f"count(DISTINCT {key_of(name)}) AS n_keys",
            f"coalesce(sum({null_count_expr}), 0) AS n_nulls",
            f"coalesce(sum(octet_length({content_expr})), 0) AS payload_bytes",
            f"coalesce(bit_xor(crc32({content_expr})), 0) AS payload_checksum",
        )

    return union_all(summarize_table(name, df) for name, df in repo.items())


def count_by_entity_type(repo: Repository) -> DataFrame:
    """Return ``n_entities``, ``n_properties`` and ``max_entity_id`` for each entity ``type``."""
    entities = with_property_counts(repo[ENTITIES], repo[PROPERTIES])
    return entities.groupBy("type").agg(
        expr("count(*) AS n_entities"),
        expr("sum(n_properties) AS n_properties"),
        expr("max(id) AS max_entity_id"),
    )


def type_usage(repo: Repository) -> DataFrame:
    """Return the namespace and usage counts of every type used in either repository."""
    counts = union_all(
        [
            count_by_entity_type(repo).drop("max_entity_id"),
            repo["configurations"]
            .groupBy("type")
            .agg(expr("count(*) AS n_configurations")),
            _index_usage(repo["tasks"], "n_tasks", "n_releases"),
            _index_usage(
                repo["archive_tasks"], "n_archive_tasks", "n_archive_releases"
            ),
        ]
    )
    metric_columns = counts.columns[1:]
    totals = counts.groupBy("type").agg(
        *(expr(f"coalesce(sum({c}), 0) AS {c}") for c in metric_columns)
    )
    before_last_dot = (
        "left(type, length(type) - length(substring_index(type, '.', -1)) - 1)"
    )
    namespace_expr = f"if(contains(type, '.'), {before_last_dot}, NULL) AS namespace"
    return totals.selectExpr("type", namespace_expr, *metric_columns)


def profile_properties(entities: DataFrame, properties: DataFrame) -> DataFrame:
    """Return coverage, value kind counts and the most common string per entity type and property."""
    kind_predicates = {
        f"n_{c.removesuffix('_value')}": f"{c} IS NOT NULL" for c in VALUE_COLUMNS
    }
    kind_predicates["n_empty"] = " AND ".join(
        f"{column} IS NULL" for column in VALUE_COLUMNS
    )
    entity_types = entities.selectExpr("id AS entity_id", "type")
    df, entity_types = salt_hot_keys(properties, entity_types, "entity_id")
    flags = (f"{predicate} AS {name}" for name, predicate in kind_predicates.items())
    df = df.selectExpr("entity_id", "name", "string_value", *flags)
    df = lookup_join(df, entity_types, "entity_id", row_id="entity_id", how="inner")
    # The join co-locates each entity's rows, so this window needs no additional shuffle.
    # Only hot entities span several salt buckets; keep their ids so each is counted once.
    df = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY entity_id, type, name ORDER BY name) = 1 AS is_first",
        "if(entity_id.slice IS NULL, NULL, entity_id.value) AS hot_id",
    )
    # Compute property totals and per-string counts in a single pass over the join.
    grouping_sets = [("type", "name", "hot_id"), ("type", "name", "string_value")]
    partial_counts = df.groupingSets(
        grouping_sets, "type", "name", "hot_id", "string_value"
    ).agg(
        expr("grouping(string_value) = 1 AS is_total"),
        expr("count(*) AS n_rows"),
        expr("count_if(is_first) AS n_first"),
        *(expr(f"count_if({name}) AS {name}") for name in kind_predicates),
    )
    mode_expr = "min_by(string_value, struct(-n_rows, string_value))"
    usage = partial_counts.groupBy("type", "name").agg(
        expr(
            "sum(if(hot_id IS NULL, n_first, 1)) FILTER (WHERE is_total) AS n_entities"
        ),
        expr(f"{mode_expr} FILTER (WHERE string_value IS NOT NULL) AS top_string"),
        *(
            expr(f"sum({c}) FILTER (WHERE is_total) AS {c}")
            for c in ("n_rows", *kind_predicates)
        ),
    )
    entity_counts = entities.groupBy(expr("type AS sized_type")).agg(
        expr("count(*) AS n_of_type")
    )
    return (
        usage.join(entity_counts, expr("type <=> sized_type"))
        .withColumn("coverage", expr("n_entities / n_of_type"))
        .select(
            "type",
            "name",
            "n_rows",
            "n_entities",
            "coverage",
            *kind_predicates,
            "top_string",
        )
    )


def extract_scripts(
    releases: DataFrame, archive_releases: DataFrame, *columns: str
) -> DataFrame:
    """Return ``type`` and ``columns`` for every typed script, ``live`` or archived, at any depth."""
    scripts = union_all(
        flatten_tasks(df, table, "script_type", *columns).selectExpr(
            "script_type AS type", *columns, f"{table is RELEASES} AS live"
        )
        for df, table in ((releases, RELEASES), (archive_releases, ARCHIVE_RELEASES))
    )
    return scripts.filter("type IS NOT NULL")


def profile_script_fields(
    releases: DataFrame, archive_releases: DataFrame
) -> DataFrame:
    """Return the count and fraction of each type's scripts, by field and JSON kind."""
    counts = materialize(
        extract_scripts(releases, archive_releases, "field_kinds")
        .selectExpr("type", "live", "explode(field_kinds) AS (field, json_kind)")
        .groupBy("type", "field", "json_kind")
        .agg(expr("count_if(live) AS n_live"), expr("count_if(NOT live) AS n_archive")),
        "script-fields",
    )
    # Every script here has the key "type", so that key's count is the number of scripts.
    totals = counts.filter("field = 'type'").selectExpr(
        "type", "n_live + n_archive AS n_scripts"
    )
    fields = lookup_join(
        counts.filter("field <> 'type'"), totals, "type", row_id="field"
    )
    return fields.withColumn("share", expr("(n_live + n_archive) / n_scripts")).drop(
        "n_scripts"
    )


def configuration_dependents(
    configurations: DataFrame, releases: DataFrame, archive_releases: DataFrame
) -> DataFrame:
    """Count the live and archived tasks and releases that reference each configuration.

    A script references a configuration if any top-level field holds its payload id (``ref``).
    """
    stores = {
        "live": (releases, RELEASES),
        "archived": (archive_releases, ARCHIVE_RELEASES),
    }
    ref_counts = union_all(
        flatten_tasks(df, table, "field_strings")
        .selectExpr("release_id", "explode(field_strings) AS ref")
        .groupBy("ref")
        .agg(
            expr(f"count(*) AS {store}_tasks"),
            expr(f"count(DISTINCT release_id) AS {store}_releases"),
        )
        for store, (df, table) in stores.items()
    )
    metric_columns = ref_counts.columns[1:]
    root = extract_root_strings(col("content"), CONFIGURATIONS.codec, "id")
    config_refs = repartition_for_parallelism(configurations, "id").select(
        "id", "type", root["id"].alias("ref")
    )
    totals = ref_counts.groupBy("ref").agg(
        *(expr(f"sum({c}) AS {c}") for c in metric_columns)
    )
    config_refs, totals = run_concurrently(
        config_refs.sparkSession,
        partial(materialize, config_refs, "refs"),
        partial(materialize, totals, "uses"),
    )
    return lookup_join(config_refs, totals, "ref").fillna(0, metric_columns)


def _index_usage(
    index: DataFrame, task_count_alias: str, release_count_alias: str
) -> DataFrame:
    return index.groupBy("type").agg(
        count("*").alias(task_count_alias),
        count_distinct("release_id").alias(release_count_alias),
    )
