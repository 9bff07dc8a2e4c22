"""Tests that the restore drill validates and summarizes restored tables in a single scan."""

import pytest

from tests.support.tables import assert_rows_equal, create_table_df
from typeshift import back_up, open_snapshot, restore
from typeshift.audit.inventory import table_summaries
from typeshift.errors import BackupError
from typeshift.jobs import recovery
from typeshift.sources import backup
from typeshift.sources.snapshots import Snapshot

ROWS = [("a", 1, "A"), ("a", 1, "A"), (None, None, None)]


@pytest.fixture
def drill(spark, tmp_path, monkeypatch):
    def run_drill(**rows_by_table):
        repo = {
            name: create_table_df(spark, name, rows)
            for name, rows in rows_by_table.items()
        }
        monkeypatch.setattr(recovery, "read_repository", lambda *_: repo)
        return recovery.repository_backup_restore(spark, "unused", str(tmp_path))

    return run_drill


def test_backup_and_restored_tables_are_each_scanned_once(spark, monkeypatch, drill):
    rows_read = spark.sparkContext.accumulator(0)
    original_with_marks = Snapshot.with_marks

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def with_marks_spy(snapshot, name):
        df = original_with_marks(snapshot, name)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(Snapshot, "with_marks", with_marks_spy)
    drill(tasks=ROWS).collect()
    assert rows_read.value == 2 * len(ROWS)


def test_summary_handles_null_keys_duplicates_and_empty_tables(drill):
    expected = [("tasks", 3, 1, 3, 0, 0), ("releases", 0, 0, 0, 0, 0)]
    assert_rows_equal(drill(tasks=ROWS, releases=[]), expected)


@pytest.mark.parametrize("kept", ["type IS NULL", "type = 'B'"])
def test_restore_with_missing_rows_is_not_published(
    spark, tmp_path, monkeypatch, drill, kept
):
    original_with_marks = Snapshot.with_marks

    def simulate_row_loss(snapshot, name):
        df = original_with_marks(snapshot, name)
        return df.filter(kept) if snapshot.root.endswith("restored") else df

    monkeypatch.setattr(Snapshot, "with_marks", simulate_row_loss)
    with pytest.raises(BackupError, match="differ from the manifest"):
        drill(tasks=ROWS)
    assert open_snapshot(spark, tmp_path / "restored").version == 0


def test_double_counted_rows_do_not_fail_valid_restore(spark, tmp_path, monkeypatch):
    back_up({"tasks": create_table_df(spark, "tasks", ROWS)}, tmp_path / "backup")
    double_counted_fingerprints = backup.fingerprints(
        {"tasks": create_table_df(spark, "tasks", 2 * ROWS)}
    )
    monkeypatch.setattr(
        backup, "_fingerprints_during", lambda *_: double_counted_fingerprints
    )
    paths = tmp_path / "backup", tmp_path / "restored"
    restored = restore(
        spark, *paths, reader=lambda tables: table_summaries(tables).collect()
    )
    assert_rows_equal(restored["tasks"], ROWS)
