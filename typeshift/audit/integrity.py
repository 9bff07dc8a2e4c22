"""Disagreements inside a repository that make type-based actions miss or mishandle rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from typeshift.operators.joins import lookup
from typeshift.operators.payloads import root_strings
from typeshift.operators.tasks import task_list
from typeshift.runtime import concurrently, materialize, spread, union_all
from typeshift.schema import (
    ARCHIVE_RELEASES,
    CONFIGURATIONS,
    ENTITIES,
    PROPERTIES,
    RELEASES,
    Repository,
    key_of,
    session_of,
)

# Referring table and column, referred table, and whether the column may be null.
REFERENCES = (
    (ENTITIES, "parent_id", ENTITIES, True),
    (ENTITIES, "secured_ci", ENTITIES, True),
    (PROPERTIES, "entity_id", ENTITIES, False),
    ("tasks", "release_id", "releases", False),
    ("task_backups", "release_id", "releases", False),
    ("archive_tasks", "release_id", "archive_releases", False),
)
_STORES = {"live": RELEASES, "archive": ARCHIVE_RELEASES}


def index_drift(repo: Repository) -> DataFrame:
    """The readable releases and types for which index and document count differently.

    ``problem`` is ``unindexed`` if a migration would miss the release, ``stale`` if it would open
    it in vain, else ``miscounted``.
    """
    compared = concurrently(
        session_of(repo), lambda store: _type_counts(repo, store), _STORES
    )
    problem = """CASE WHEN n_indexed = 0 THEN 'unindexed'
                      WHEN n_stored = 0 THEN 'stale'
                      ELSE 'miscounted' END"""
    drifted = union_all(compared.values()).filter("n_indexed <> n_stored")
    return drifted.withColumn("problem", expr(problem))


def type_mismatches(configurations: DataFrame) -> DataFrame:
    """The configurations whose type column and payload do not name the same type."""
    root = root_strings(col("content"), CONFIGURATIONS.codec, "type")
    problem = """CASE WHEN root IS NULL THEN 'unreadable'
                      WHEN type IS NULL THEN 'no_column_type'
                      WHEN root.type IS NULL THEN 'no_payload_type'
                      WHEN type <> root.type THEN 'different' END AS problem"""
    return (
        spread(configurations, "id")
        .withColumn("root", root)
        .selectExpr("id", "type AS column_type", "root.type AS payload_type", problem)
        .filter("problem IS NOT NULL")
    )


def dangling_references(repo: Repository) -> DataFrame:
    """Each value that refers to no entity or release, with the number of rows that hold it."""
    return union_all(_dangling(repo, *reference) for reference in REFERENCES)


def _dangling(
    repo: Repository, table: str, column: str, referred: str, nullable: bool
) -> DataFrame:
    values = repo[table].selectExpr(f"{column} AS key")
    counts = (values.dropna() if nullable else values).groupBy("key").count()
    keys = repo[referred].selectExpr(f"{key_of(referred)} AS key")
    return counts.join(keys, "key", "left_anti").selectExpr(
        f"'{table}' AS table_name",
        f"'{column}' AS column_name",
        "string(key) AS missing_key",
        "count AS n_rows",
    )


def _type_counts(repo: Repository, store: str) -> DataFrame:
    table = _STORES[store]
    types = task_list(table, "task_type")["task_type"].alias("types")
    readable = spread(repo[table.name], table.key).select("release_id", types).dropna()
    readable = materialize(readable, "task-types")
    stored = readable.selectExpr(
        "release_id", "explode(types) AS type", "true AS stored"
    )
    indexed = repo[table.index].groupBy("release_id", "type").count()
    keys = readable.select("release_id")
    indexed = lookup(indexed, keys, "release_id", row_id="type", how="left_semi")
    return (
        union_all([stored, indexed])
        .groupBy(
            lit(store).alias("store"), expr("string(release_id) AS release_key"), "type"
        )
        .agg(
            expr("coalesce(sum(count), 0) AS n_indexed"),
            expr("count(stored) AS n_stored"),
        )
    )
