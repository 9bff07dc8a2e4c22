"""Back up and restore repositories, verifying every copy against row counts and checksums."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from typeshift.errors import JVM_ERRORS, BackupError
from typeshift.migrations.tally import WriteMetrics
from typeshift.runtime import quoted, union_all
from typeshift.schema import Repository, get_spark_session
from typeshift.sources.snapshots import Snapshot, open_snapshot

Fingerprints = dict[str, dict[str, int]]
Reader = Callable[[Repository], None]


def fingerprints(repo: Repository, reader: Reader | None = None) -> Fingerprints:
    """Compute each table's row count and a checksum of all values, independent of row order.

    Row hashes are summed because duplicate rows would cancel out under XOR. The hash function
    skips nulls, so null flags are hashed as well.

    If given, ``reader`` must fully scan every table in a single action, and the fingerprints are
    computed during that scan. Rows may be double-counted if Spark reruns one of its stages.
    """
    if reader:
        return _fingerprints_during(reader, repo)
    summary_dfs = []
    for name, df in repo.items():
        agg_exprs = (
            f"{aggregate} AS {metric}" for metric, aggregate in _figures(df).items()
        )
        summary_dfs.append(df.selectExpr(f"'{name}' AS name", *agg_exprs))
    return {
        row.name: _fingerprint_from_metrics(row.asDict())
        for row in union_all(summary_dfs).collect()
    }


def back_up(repo: Repository, folder: str) -> Snapshot:
    """Copy all tables to ``folder``, then write a manifest with the source fingerprints."""
    staged, expected = _copy(repo, open_snapshot(get_spark_session(repo), folder))
    return staged.commit(fingerprints=expected)


def verify_backup(
    spark: SparkSession,
    folder: str,
    measure: Callable[[Repository], Fingerprints] = fingerprints,
) -> Snapshot:
    """Open the latest backup in ``folder``, raising ``BackupError`` if incomplete or modified.

    Callers that already scan every table can pass ``measure`` to fingerprint them in the same pass.
    """
    backup = open_snapshot(spark, folder)
    if "fingerprints" not in backup.state:
        raise BackupError(f"{folder} holds no finished backup")
    _verify_fingerprints(backup, backup.state["fingerprints"], measure)
    return backup


def restore(
    spark: SparkSession, folder: str, target: str, reader: Reader | None = None
) -> Snapshot:
    """Restore a backup to ``target``, publishing only if both backup and copy match the manifest.

    The backup is verified during the copy, so a failed check may leave unpublished files in
    ``target``. If given, ``reader`` receives the copy before it is published and must fully scan
    every table in a single action. The copy is then verified during that scan.
    """
    restored = open_snapshot(spark, target)

    def copy_and_fingerprint(tables: Repository) -> Fingerprints:
        nonlocal restored
        restored, actual = _copy(tables, restored)
        return actual

    try:
        backup = verify_backup(spark, folder, measure=copy_and_fingerprint)
    except BackupError as error:
        if error.__cause__ is None:
            raise
        # A copy can fail on read or write. If the backup is readable on its own, the write failed.
        verify_backup(spark, folder)
        raise error.__cause__ from None
    expected = backup.state["fingerprints"]

    def fingerprint_restored_tables(tables: Repository) -> Fingerprints:
        actual = fingerprints(tables, reader)
        # A rerun reader stage double-counts rows, so confirm any mismatch with a separate scan.
        return fingerprints(tables) if reader and actual != expected else actual

    _verify_fingerprints(restored, expected, fingerprint_restored_tables)
    return restored.commit(restored_from=backup.root)


def _fingerprints_during(reader: Reader, repo: Repository) -> Fingerprints:
    metrics = {name: WriteMetrics(_figures(df)) for name, df in repo.items()}
    reader({name: metrics[name].watch(df) for name, df in repo.items()})
    observed_names = [name for name in repo if metrics[name].arrived()]
    observed = {
        name: _fingerprint_from_metrics(metrics[name].figures(repo[name]))
        for name in observed_names
    }
    unobserved_tables = {
        name: df for name, df in repo.items() if name not in observed_names
    }
    return observed | fingerprints(unobserved_tables) if unobserved_tables else observed


def _copy(repo: Repository, base_snapshot: Snapshot) -> tuple[Snapshot, Fingerprints]:
    """Stage the tables on top of ``base_snapshot`` and fingerprint them in the same pass."""
    metrics = {name: WriteMetrics(_figures(df)) for name, df in repo.items()}
    staged = base_snapshot.stage(repo, watch=lambda name, df: metrics[name].watch(df))
    return staged, {
        name: _fingerprint_from_metrics(metrics[name].figures(df))
        for name, df in repo.items()
    }


def _figures(table: DataFrame) -> dict[str, str]:
    hash_args = ", ".join(
        f"{column}, isnull({column})" for column in map(quoted, table.columns)
    )
    checksum = f"coalesce(sum(CAST(xxhash64({hash_args}) AS decimal(28, 0))), 0)"
    return {"rows": "count(*)", "checksum": checksum}


def _fingerprint_from_metrics(metrics: dict) -> dict[str, int]:
    return {"rows": int(metrics["rows"]), "checksum": int(metrics["checksum"])}


def _verify_fingerprints(
    snapshot: Snapshot,
    expected: Fingerprints,
    measure: Callable[[Repository], Fingerprints],
) -> None:
    try:
        actual = measure(snapshot.read(*expected))
    except JVM_ERRORS as error:
        raise BackupError(f"the tables under {snapshot.root} cannot be read") from error
    if mismatched := [name for name in expected if actual[name] != expected[name]]:
        raise BackupError(
            f"{snapshot.root}: {', '.join(mismatched)} differ from the manifest"
        )
