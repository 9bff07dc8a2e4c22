"""Tests for reading exports, publishing snapshots, and backup and restore."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.tables import assert_rows_equal, create_table_df, write_rows
from typeshift import (
    Layout,
    back_up,
    open_snapshot,
    read_repository,
    restore,
    write_repository,
)
from typeshift.errors import JVM_ERRORS, BackupError, CommitError, RepositoryError
from typeshift.runtime import (
    drop_scratch_tables,
    materialize,
    new_scratch_path,
    release,
    setting,
)
from typeshift.sources import files
from typeshift.sources.backup import fingerprints
from typeshift.sources.snapshots import Snapshot

ROWS = [("a", 1, "A"), ("a", 1, "A"), ("b", None, None)]


@pytest.fixture
def tasks(spark):
    return create_table_df(spark, "tasks", ROWS)


def test_read_maps_source_names_and_widens_types(spark, tmp_path):
    source_df = spark.sql(
        "SELECT 'a' AS TASK_ID, 1 AS plan_no, 'A' AS kind, true AS extra"
    )
    source_df.write.parquet(f"{tmp_path}/steps.parquet")
    layout = Layout(
        {"tasks": "steps"}, {"tasks": {"release_id": "PLAN_NO", "type": "kind"}}
    )
    result_df = read_repository(spark, tmp_path, ["tasks"], layout)["tasks"]
    assert result_df.dtypes == [
        *create_table_df(spark, "tasks", []).dtypes,
        ("extra", "boolean"),
    ]
    assert_rows_equal(result_df, [("a", 1, "A", True)])


def test_rejects_missing_tables_and_columns(spark, tmp_path, tasks):
    tasks.drop("type").write.parquet(f"{tmp_path}/tasks.parquet")
    with pytest.raises(RepositoryError, match="tasks lacks type"):
        read_repository(spark, tmp_path, ["tasks"])
    with pytest.raises(RepositoryError, match="no table releases"):
        read_repository(spark, tmp_path, ["releases"])


def test_failed_write_publishes_no_tables(spark, tmp_path, tasks):
    write_repository({"tasks": tasks}, tmp_path)
    failing_df = spark.range(1).selectExpr("string(raise_error('disk full')) AS x")
    with pytest.raises(JVM_ERRORS, match="disk full"):
        write_repository({"tasks": tasks.limit(1), "other": failing_df}, tmp_path)
    snapshot = open_snapshot(spark, tmp_path)
    assert (snapshot.version, list(snapshot.tables)) == (1, ["tasks"])
    assert_rows_equal(snapshot["tasks"], ROWS)


def test_versions_share_unchanged_tables_and_stay_readable(spark, tmp_path, tasks):
    first = write_repository({"tasks": tasks, "other": tasks}, tmp_path)
    second = first.stage(append={"tasks": tasks}).commit(note="grown")
    assert second.folders("other") == first.folders("other")
    assert open_snapshot(spark, tmp_path).state == {"note": "grown"}
    assert_rows_equal(second["tasks"], ROWS * 2)
    assert_rows_equal(open_snapshot(spark, tmp_path, version=1)["tasks"], ROWS)


def test_appended_directories_can_be_compacted(spark, tmp_path, tasks):
    appended = (
        write_repository({"tasks": tasks}, tmp_path)
        .stage(append={"tasks": tasks})
        .commit(n=1)
    )
    compacted = appended.stage({"tasks": appended.with_marks("tasks")}).commit(
        **appended.state
    )
    assert (len(compacted.folders("tasks")), compacted.state) == (1, {"n": 1})
    assert_rows_equal(compacted["tasks"], ROWS * 2)


def test_rejects_commit_from_stale_snapshot(spark, tmp_path, tasks):
    stale_snapshot = open_snapshot(spark, tmp_path).stage({"tasks": tasks.limit(1)})
    write_repository({"tasks": tasks}, tmp_path)
    with pytest.raises(CommitError):
        stale_snapshot.commit()
    assert_rows_equal(open_snapshot(spark, tmp_path)["tasks"], ROWS)


def test_backup_and_restore_round_trip(spark, tmp_path, tasks):
    back_up({"tasks": tasks}, tmp_path / "backup")
    assert_rows_equal(
        restore(spark, tmp_path / "backup", tmp_path / "restored")["tasks"], ROWS
    )


@pytest.mark.parametrize("damage", ["unfinished", "added rows", "cut file"])
def test_restore_rejects_incomplete_or_corrupt_backup(spark, tmp_path, tasks, damage):
    backup_dir = tmp_path / "backup"
    if damage == "unfinished":
        open_snapshot(spark, backup_dir).stage({"tasks": tasks})
    else:
        table_dir = Path(back_up({"tasks": tasks}, backup_dir).folders("tasks")[0])
        if damage == "added rows":
            write_rows(table_dir / "more.parquet", "tasks", ROWS[:2])
        else:
            next(table_dir.glob("*.parquet")).write_bytes(b"PAR1")
    with pytest.raises(BackupError):
        restore(spark, backup_dir, tmp_path / "restored")
    assert open_snapshot(spark, tmp_path / "restored").version == 0


def test_tables_are_copied_and_fingerprinted_in_one_pass(
    spark, tmp_path, monkeypatch, tasks
):
    rows_read = spark.sparkContext.accumulator(0)
    original_with_marks = Snapshot.with_marks

    def track_reads(df):
        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    back_up({"tasks": track_reads(tasks)}, tmp_path / "backup")
    assert rows_read.value == len(ROWS)
    monkeypatch.setattr(
        Snapshot,
        "with_marks",
        lambda snapshot, name: track_reads(original_with_marks(snapshot, name)),
    )
    restore(spark, tmp_path / "backup", tmp_path / "restored")
    # The source, the backup and the restored copy are each read once.
    assert rows_read.value == 3 * len(ROWS)


def test_manifest_fingerprints_cover_duplicates_nulls_and_empty_tables(
    spark, tmp_path, tasks
):
    repo = {"tasks": tasks, "releases": create_table_df(spark, "releases", [])}
    repo["configurations"] = create_table_df(
        spark, "configurations", [(None,), (1, "A", b""), (1, "A", b"")]
    )
    assert back_up(repo, tmp_path / "backup").state["fingerprints"] == fingerprints(
        repo
    )
    restored = restore(spark, tmp_path / "backup", tmp_path / "restored")
    assert fingerprints(restored.read()) == fingerprints(repo)


def test_unwritable_target_is_not_reported_as_backup_error(spark, tmp_path, tasks):
    back_up({"tasks": tasks}, tmp_path / "backup")
    (tmp_path / "file").touch()
    with pytest.raises(JVM_ERRORS):
        restore(spark, tmp_path / "backup", tmp_path / "file")


def test_checksums_detect_value_moved_to_null_column(spark):
    versions = {"before": [(1, "x", None)], "after": [(1, None, "x")]}
    result = fingerprints(
        {
            name: create_table_df(spark, "entities", rows)
            for name, rows in versions.items()
        }
    )
    assert result["before"] != result["after"]


def test_cleanup_drops_only_scratch_tables_from_checkpoint_dir(spark, tasks):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    snapshot = write_repository(
        {"tasks": materialize(tasks, "probe")}, new_scratch_path(spark, "kept")
    )
    assert list(checkpoint_dir.glob("scratch-probe-*"))
    drop_scratch_tables(spark)
    assert not list(checkpoint_dir.glob("scratch-probe-*"))
    assert_rows_equal(snapshot["tasks"], ROWS)


def test_rejects_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RepositoryError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    retained_df = materialize(source_df, "kept")
    released_df = materialize(source_df, "released")
    release(source_df, retained_df.select("id"), released_df)
    assert source_df.count() == retained_df.count() == 3
    assert not files.exists(spark, released_df.inputFiles()[0])


def test_overlapping_config_overrides_restore_original_value(spark):
    key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(key)
    first = ExitStack()
    second = ExitStack()
    first.enter_context(setting(spark, key, "3"))
    second.enter_context(setting(spark, key, "5"))
    first.close()
    assert spark.conf.get(key) == "5"
    second.close()
    assert spark.conf.get(key) == original
