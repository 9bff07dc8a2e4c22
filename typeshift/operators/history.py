"""Entity version history (SCD Type 2), built from an export and the write log that follows it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, xxhash64

from typeshift.operators.changes import VALID_WRITE_PREDICATE, get_invalid_writes
from typeshift.operators.joins import lookup_join
from typeshift.operators.ordered import with_following_min
from typeshift.runtime import materialize, quoted, run_concurrently, union_all

VERSION_COLUMNS = ("valid_from", "valid_to", "change_id")


def build_version_history(
    entities: DataFrame, write_log: DataFrame, exported_at: datetime
) -> DataFrame:
    """Return one row per entity version, valid over the interval ``[valid_from, valid_to)``.

    An entity's versions are its exported row, if any, then its writes by ascending ``change_id``
    (null for the export). A version ends as soon as any later one starts, so versions never
    overlap even under clock skew, and out-of-order or duplicate deliveries have no effect.
    ``valid_to`` is null for a current version. A deleted entity has no version until recreated.

    Most exported rows without writes skip the shuffle, and a frequently changed entity is spread
    across many tasks. Columns missing from the log are null in the versions that come from it.
    """
    writes = filter_valid_writes(write_log).withColumnsRenamed(
        {"entity_id": "id", "changed_at": "valid_from"}
    )
    first_writes = writes.groupBy("id").agg(expr("min(valid_from) AS valid_to"))
    log_versions, export_versions = run_concurrently(
        entities.sparkSession,
        lambda: with_following_min(
            writes, "id", ["change_id"], "valid_from", "valid_to"
        ),
        lambda: lookup_join(
            entities, materialize(first_writes, "first-writes"), "id", screen=True
        ),
    )
    export_versions = export_versions.withColumn("valid_from", _moment(exported_at))
    versions = union_all([export_versions, log_versions.filter("op <> 'delete'")])
    effective_versions = versions.filter("valid_to IS NULL OR valid_to > valid_from")
    return effective_versions.select(*map(quoted, entities.columns), *VERSION_COLUMNS)


def filter_valid_writes(write_log: DataFrame) -> DataFrame:
    """Return the writes that have an entity id, a known operation and a timestamp."""
    return write_log.filter(f"{VALID_WRITE_PREDICATE} AND changed_at IS NOT NULL")


def filter_invalid_writes(write_log: DataFrame) -> DataFrame:
    """Return the writes excluded from the history, each with its rejection ``reason``."""
    missing_timestamp = write_log.filter(
        f"{VALID_WRITE_PREDICATE} AND changed_at IS NULL"
    )
    return get_invalid_writes(write_log).unionByName(
        missing_timestamp.withColumn("reason", lit("no_time"))
    )


def is_valid_at(timestamp: datetime) -> Column:
    """Return a predicate for the history rows that are valid at ``timestamp``."""
    as_of = _moment(timestamp)
    return (col("valid_from") <= as_of) & (
        col("valid_to").isNull() | (col("valid_to") > as_of)
    )


def get_entities_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the entity table as of ``timestamp``. The filter is pushed down to the history scan."""
    return history.filter(is_valid_at(timestamp)).drop(*VERSION_COLUMNS)


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, time_column: str, into: str
) -> DataFrame:
    """Join each row to the version of entity ``key`` valid at ``time_column``, as struct ``into``.

    The struct is null if the entity did not exist at that time or either column is null. Rows and
    versions are unioned and sorted instead of joined pairwise, so the cost is linear even for an
    entity with many of both. Versions do not overlap, so the only candidate is the first one to
    end after the row's timestamp.
    """
    version_struct = struct(
        "valid_from", *map(quoted, history.drop("valid_from").columns)
    )
    versions = history.select(
        "id",
        expr("valid_to IS NULL AS open"),
        expr("valid_to AS at"),
        version_struct.alias("version"),
    )
    probe_rows = df.select(
        col(key).alias("id"),
        lit(False).alias("open"),
        col(time_column).alias("at"),
        xxhash64(to_json(struct("*"))).alias("tie"),
        struct("*").alias("row"),
    )
    # A version has a null ``tie``, so it sorts before rows whose timestamp equals its ``valid_to``.
    sort_columns = ["open", "at", "tie"]
    with_next_version = with_following_min(
        union_all([versions, probe_rows]), "id", sort_columns, "version", "next"
    )
    matched_version = expr("if(next.valid_from <= at, next, NULL)")
    return with_next_version.filter("tie IS NOT NULL").select(
        "row.*", matched_version.alias(into)
    )


def _moment(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal.

    Stored timestamps have no time zone, so the session time zone must not be applied.
    """
    if timestamp.tzinfo:
        raise ValueError("give the time as the repository stores it, without a zone")
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
