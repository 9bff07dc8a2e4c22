"""Extract a small subset of both repositories covering every record schema, for testing mappings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    isnull,
    lit,
    map_entries,
    sort_array,
    struct,
    xxhash64,
)

from typeshift.operators.hierarchy import find_reachable_ids
from typeshift.operators.joins import lookup_join
from typeshift.operators.payloads import extract_root_strings
from typeshift.operators.tasks import flatten_tasks
from typeshift.runtime import (
    map_concurrently,
    materialize,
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
    PayloadTable,
    Repository,
    key_of,
    get_spark_session,
)

# Child tables extracted along with their parent rows: child -> (foreign key, parent table).
_DEPENDENTS = {
    PROPERTIES: ("entity_id", ENTITIES),
    "tasks": ("release_id", RELEASES.name),
    "task_backups": ("release_id", RELEASES.name),
    "archive_tasks": ("release_id", ARCHIVE_RELEASES.name),
}


def extract_examples(repo: Repository) -> Repository:
    """Extract unmodified rows for a dry run from all eight tables, tagged with a ``_reason``.

    An ``example`` is the first row with a given signature: an entity's type and property names, a
    configuration's type, or a release script's type, fields and JSON kinds. ``needed`` rows are
    those the examples reference or own, which make the extract self-contained.
    """
    spark = get_spark_session(repo)
    entities, live, archived = run_concurrently(
        spark,
        lambda: _extract_entities(repo[ENTITIES], repo[PROPERTIES]),
        lambda: _releases(repo[RELEASES.name], RELEASES),
        lambda: _releases(repo[ARCHIVE_RELEASES.name], ARCHIVE_RELEASES),
    )
    extracted = {
        ENTITIES: entities,
        RELEASES.name: live,
        ARCHIVE_RELEASES.name: archived,
    }

    def extract_dependents(name: str) -> DataFrame:
        if name == CONFIGURATIONS.name:
            return _extract_configurations(repo[name], extracted)
        foreign_key, parent = _DEPENDENTS[name]
        keys = extracted[parent].selectExpr(
            f"{key_of(parent)} AS {foreign_key}", "'needed' AS _reason"
        )
        return _select_rows_by_id(repo[name], keys, key_of(name))

    return extracted | map_concurrently(
        spark, extract_dependents, [*_DEPENDENTS, CONFIGURATIONS.name]
    )


def _extract_entities(entities: DataFrame, properties: DataFrame) -> DataFrame:
    # Fingerprint each entity's property names with an order-independent 128-bit hash to avoid
    # collecting them.
    hashes = (bit_xor(xxhash64(lit(seed), "name", isnull("name"))) for seed in (1, 2))
    names = properties.select("entity_id", "name").distinct()
    fingerprints = names.groupBy(col("entity_id").alias("id")).agg(
        struct(*hashes).alias("names")
    )
    signatures = entities.select("id", "type").join(fingerprints, "id", "left")
    examples = (
        signatures.groupBy("type", "names").agg(F.min("id").alias("id")).select("id")
    )
    examples = materialize(examples, "examples")
    dependencies = find_reachable_ids(entities, examples, "parent_id", "secured_ci")
    return _select_rows_by_id(entities, _assign_reasons(examples, dependencies), "id")


def _releases(releases: DataFrame, table: PayloadTable) -> DataFrame:
    scripts = flatten_tasks(releases, table, "script_type", "field_kinds")
    fields = sort_array(map_entries("field_kinds"))
    by_signature = scripts.filter("field_kinds IS NOT NULL").groupBy(
        "script_type", fields
    )
    example_keys = by_signature.agg(F.min(table.key).alias(table.key))
    reasons = example_keys.selectExpr(table.key, "'example' AS _reason").distinct()
    return _select_rows_by_id(releases, reasons, table.key)


def _extract_configurations(
    configurations: DataFrame, extracted: Repository
) -> DataFrame:
    script_refs = union_all(
        flatten_tasks(extracted[table.name], table, "field_strings").selectExpr(
            "explode(field_strings) AS ref"
        )
        for table in (RELEASES, ARCHIVE_RELEASES)
    )
    root = extract_root_strings(col("content"), CONFIGURATIONS.codec, "id")
    config_refs = materialize(
        repartition_for_parallelism(configurations, "id").select(
            "id", root["id"].alias("ref")
        ),
        "refs",
    )
    dependencies = lookup_join(
        config_refs,
        materialize(script_refs.distinct(), "mentions"),
        "ref",
        how="left_semi",
    )
    examples = configurations.groupBy("type").agg(F.min("id").alias("id"))
    return _select_rows_by_id(
        configurations, _assign_reasons(examples, dependencies), "id"
    )


def _assign_reasons(examples: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Assign one ``_reason`` per id, with ``example`` taking precedence over ``needed``."""
    tagged_ids = examples.selectExpr("id", "'example' AS why").union(
        dependencies.selectExpr("id", "'needed'")
    )
    return tagged_ids.groupBy("id").agg(F.min("why").alias("_reason"))


def _select_rows_by_id(df: DataFrame, reasons: DataFrame, row_id: str) -> DataFrame:
    """Inner join ``df`` to ``reasons``, using the first column of ``reasons`` as the join key."""
    join_key = reasons.columns[0]
    reasons = materialize(reasons, "reasons")
    matched = lookup_join(
        df, reasons, join_key, row_id=row_id, how="inner", screen=True
    )
    return materialize(matched, "extract")
