"""Tests that streaming matches batch results regardless of micro-batch boundaries and restarts."""

import zlib
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.documents import release, script
from tests.support.tables import assert_rows_equal, create_table_df, write_rows
from typeshift import (
    CopyEntities,
    DeleteEntities,
    Mapping,
    MappingError,
    MigrateTasks,
    RenameProperty,
    RenameType,
    open_snapshot,
)
from typeshift.errors import ResumeError
from typeshift.sources.snapshots import Snapshot
from typeshift.streaming import exports, write_log
from typeshift.streaming.sink import read_file_stream


@pytest.fixture(params=["before", "after"])
def deliver(request, spark, tmp_path, monkeypatch):
    """Stream two files, injecting a failure just before or after the second commit, then restart.

    Both files have an extra ``site`` column outside the library's schema; the second also has ``added``.
    """
    original_commit = Snapshot.commit

    def fail_on_commit(snapshot, **state):
        if request.param == "after":
            original_commit(snapshot, **state)
        raise RuntimeError("power cut")

    def run_with_restart(table, first_batch, second_batch, start_query, *args):
        source_dir = tmp_path / "in"
        target = str(tmp_path / "out")

        def process_available_files():
            start_query(
                read_file_stream(spark, str(source_dir), table), *args, target
            ).awaitTermination()

        write_rows(source_dir / "1.parquet", table, first_batch, site="first")
        process_available_files()
        write_rows(
            source_dir / "2.parquet", table, second_batch, site="second", added="x"
        )
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Snapshot, "commit", fail_on_commit)
            process_available_files()
        process_available_files()
        return open_snapshot(spark, target)

    return run_with_restart


def test_releases_and_quarantined_failures_are_written_exactly_once(spark, deliver):
    old_payload, new_payload = (zlib.compress(release(script(name))) for name in "AB")
    index_df = create_table_df(spark, "tasks", [("t", key, "A") for key in (1, 3, 4)])
    # The unreadable payload is synthetic.
    batches = [(1, old_payload), (2, old_payload)], [(3, old_payload), (4, b"junk")]
    mapping = Mapping.of(MigrateTasks("A", "B"))
    result = deliver(
        "releases", *batches, exports.start_release_migration, index_df, mapping
    )
    first_extras = ("first", None)
    second_extras = ("second", "x")
    expected = [
        (1, new_payload, *first_extras),
        (2, old_payload, *first_extras),
        (3, new_payload, *second_extras),
        (4, b"junk", *second_extras),
    ]
    assert_rows_equal(result["releases"], expected)
    assert_rows_equal(
        result["quarantine"].select("row_key", "reason"), [("4", "unreadable")]
    )


def test_properties_are_written_exactly_once(spark, deliver):
    entities_df = create_table_df(spark, "entities", [(1, "A"), (2, "X")])
    mapping = Mapping.of(
        RenameType("A", "B"), RenameProperty("B", "p", "q"), DeleteEntities("X")
    )
    batches = [(1, 1, "p"), (2, 2, "p")], [(3, 1, "p"), (4, None, "p")]
    start_query = exports.start_property_migration
    properties_df = deliver(
        "entity_properties", *batches, start_query, entities_df, mapping
    )["entity_properties"]
    expected = [
        (1, "q", "first", None),
        (3, "q", "second", "x"),
        (4, "p", "second", "x"),
    ]
    assert_rows_equal(properties_df.select("id", "name", "site", "added"), expected)


def test_late_change_does_not_restore_deleted_entity(spark, deliver):
    entities_df = create_table_df(spark, "entities", [(1, "A"), (2, "A"), (3, "A")])
    entities_df = entities_df.selectExpr("*", "'export' AS site")
    first_batch = [
        (20, "delete", None, 1),
        (21, "update", None, 2, "C"),
        (22, "delete", None, 4),
    ]
    late_batch = [
        (10, "update", None, 1, "A"),
        (11, "delete", None, 2),
        (30, "insert", None, 4, "A"),
    ]
    late_batch += [first_batch[1], (31, "merge", None, 3, "Z")]
    mapping = Mapping.of(RenameType("A", "B"))
    result = deliver(
        "entity_changes",
        first_batch,
        late_batch,
        write_log.start_catch_up,
        entities_df,
        mapping,
    )
    current_df = write_log.read_current_entities(result).select("id", "type", "site")
    assert_rows_equal(
        current_df, [(2, "C", "first"), (3, "B", "export"), (4, "B", "second")]
    )
    assert_rows_equal(
        result["quarantine"].select("change_id", "reason"), [(31, "unknown_op")]
    )


def test_late_and_duplicate_writes_are_counted_exactly_once(spark, deliver):
    early_hour = datetime(2025, 3, 9, 2)
    late_hour = datetime(2025, 6, 1, 12)
    first_batch = [
        (1, "insert", early_hour.replace(minute=59), 1, "Old"),
        (9, "update", late_hour, 1, "Old"),
    ]
    second_batch = [
        first_batch[0],
        (2, "update", early_hour, 1, "Old"),
        (3, "update", early_hour, 1, "Known"),
    ]
    plugin_types_df = create_table_df(
        spark, "plugin_types", [("Known", "entity", []), ("Old", "task", [])]
    )
    result = deliver(
        "entity_changes",
        first_batch,
        second_batch,
        write_log.start_retired_type_watch,
        plugin_types_df,
    )
    expected = [(early_hour, "Old", 1, 1, 2), (late_hour, "Old", 0, 1, 9)]
    assert_rows_equal(write_log.read_current_counts(result), expected)
    # The second batch does not rewrite the unchanged count for late_hour.
    assert_rows_equal(
        result["updated_counts"].select("hour_start"),
        [(early_hour,), (late_hour,), (early_hour,)],
    )
    assert "RocksDB" in Path(result.root, "_stream", "offsets", "1").read_text()


def test_rows_written_per_batch_do_not_grow_with_log_size(spark, tmp_path):
    for n in range(10):
        changes = [
            (2 * n, "insert", None, 100 + n, "A"),
            (2 * n + 1, "update", None, 1, f"T{n}"),
        ]
        write_rows(tmp_path / "in" / f"{n}.parquet", "entity_changes", changes)
    change_stream = read_file_stream(
        spark, f"{tmp_path}/in", "entity_changes", files_per_batch=1
    )
    entities_df = create_table_df(spark, "entities", [(1, "A")])
    mapping = Mapping.of(RenameType("A", "B"))
    write_log.start_catch_up(
        change_stream, entities_df, mapping, f"{tmp_path}/out"
    ).awaitTermination()

    result = open_snapshot(spark, f"{tmp_path}/out")
    row_counts = [
        len(pq.read_table(part)) for part in tmp_path.glob("out/changed_entities/*/*")
    ]
    assert row_counts == [2] * 10
    assert len(result.folders("changed_entities")) == len(result.state["runs"]) == 1
    expected = [(1, "T9"), *((100 + n, "B") for n in range(10))]
    assert_rows_equal(
        write_log.read_current_entities(result).select("id", "type"), expected
    )


def test_rejects_restart_that_would_drop_column(spark, tmp_path):
    table = "entity_properties"
    source_dir = tmp_path / "in"
    source_dir.mkdir()
    base_schema_stream = read_file_stream(spark, str(source_dir), table)
    write_rows(source_dir / "1.parquet", table, [(1, 1, "p")], site="north")
    args = (
        create_table_df(spark, "entities", []),
        Mapping.of(DeleteEntities("A")),
        f"{tmp_path}/out",
    )
    stream = read_file_stream(spark, str(source_dir), table)
    exports.start_property_migration(stream, *args).awaitTermination()
    with pytest.raises(ResumeError, match="would lose: site"):
        exports.start_property_migration(base_schema_stream, *args)


def test_rejects_unsupported_and_changed_mappings(spark, tmp_path):
    write_rows(tmp_path / "in" / "1.parquet", "entity_properties", [(1, 1, "p")])
    stream = read_file_stream(
        spark, f"{tmp_path}/in", "entity_properties", files_per_batch=1
    )
    entities_df = create_table_df(spark, "entities", [(1, "A")])

    def start_query(action):
        mapping = Mapping.of(action)
        return exports.start_property_migration(
            stream, entities_df, mapping, f"{tmp_path}/out"
        )

    with pytest.raises(MappingError, match="cannot copy"):
        start_query(CopyEntities("A", "B", "-2"))
    start_query(DeleteEntities("A")).awaitTermination()
    with pytest.raises(ResumeError):
        start_query(DeleteEntities("B"))
