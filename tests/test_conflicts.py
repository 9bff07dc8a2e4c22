"""Tests for hash-tree table comparison and conflicts between live writes and a migration."""

import pytest

from tests.support.tables import assert_rows_equal, create_table_df, write_export
from typeshift import (
    CopyEntities,
    DeleteEntities,
    Mapping,
    RenameType,
    cli,
    find_conflicts,
)
from typeshift.runtime import create_local_table
from typeshift.sources.snapshots import open_snapshot


@pytest.fixture
def copies(spark):
    """Return two versions of a table with sparse IDs.

    In the second, one value moves to the next column, one row is deleted and two are inserted.
    """
    columns = "id * 1000003 AS id", "'x' AS a", "string(NULL) AS b"
    before_df = spark.range(-10_000, 10_000).selectExpr(*columns)
    new_rows = [(0, None, "x"), (5, None, None), (2**63 - 1, "", "")]
    unchanged_df = before_df.filter("id NOT IN (0, -7000021)")
    return before_df, unchanged_df.union(
        create_local_table(spark, new_rows, "id bigint, a string, b string")
    )


def test_live_write_to_migrated_row_conflicts_unless_results_match(spark):
    exported = [
        (1, "A"),
        (2, "A"),
        (3, "A"),
        (4, "Gone"),
        (5, "Gone"),
        (6, "Z"),
        (8, "C"),
    ]
    live = [
        (1, "A", "renamed"),
        (2, "B"),
        (5, None),
        (6, "z"),
        (8, "C"),
        (9, "New"),
        (10,),
    ]
    mapping = Mapping.of(
        RenameType("A", "B"), DeleteEntities("Gone"), CopyEntities("C", "D", "-2")
    )
    conflicts_df = find_conflicts(
        *(create_table_df(spark, "entities", rows) for rows in (exported, live)),
        mapping,
    )
    expected = [
        (1, "update", "name", "update", True),
        (2, "update", "type", "update", False),
        (3, "delete", None, "update", True),
        (4, "delete", None, "delete", False),
        (5, "update", "type", "delete", True),
        (6, "update", "type", None, False),
        (9, "insert", None, "insert", True),
        (10, "insert", None, None, False),
    ]
    assert_rows_equal(conflicts_df, expected)


def test_conflicts_command_compares_export_with_later_export(spark, tmp_path):
    old, new = (
        write_export(tmp_path / name, {"entities": [(1, "A", name)]}) for name in "ab"
    )
    delete_action = '{"action": "delete", "type": "ci", "properties": {"ciName": "a"}}'
    (tmp_path / "map.json").write_text(
        f'{{"systemType": "entity", "actions": [{delete_action}]}}'
    )
    path_args = ["--export", old, "--source", new, "--target", f"{tmp_path}/out"]
    mapping_args = [f"{tmp_path}/map.json", "--collation", "UTF8_LCASE"]
    assert cli.main(["conflicts", *mapping_args, *path_args]) == 0
    conflicts_df = open_snapshot(spark, tmp_path / "out")["cutover_conflicts"]
    assert_rows_equal(conflicts_df, [(1, "update", "name", "delete", True)])
