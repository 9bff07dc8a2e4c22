"""Tests for collation-aware migration and normalizing spellings that are equal under a collation."""

import random
import unicodedata
import zlib

import pytest

from tests.support import brute_force
from tests.support.documents import build_document_repository, script
from tests.support.tables import assert_rows_equal, create_table_df
from typeshift import (
    Mapping,
    MappingError,
    MigrateTasks,
    RenameType,
    apply_migration,
    repair_spellings,
    under_collation,
)

COLLATION_NORMALIZERS = {
    "UTF8_BINARY": str,
    "UTF8_BINARY_RTRIM": lambda name: name.rstrip(" "),
    "UTF8_LCASE_RTRIM": brute_force.lenient,
    "UNICODE_CI_AI": lambda name: unicodedata.normalize("NFD", name.lower()).replace(
        "\u0301", ""
    ),
}


def test_index_matches_by_collation_but_script_matches_exactly(spark):
    repo = build_document_repository(spark, {1: [script("a")], 2: [script("A")]})
    repo["tasks"] = create_table_df(spark, "tasks", [("t", 1, "a"), ("u", 2, "a ")])
    exact = Mapping.of(MigrateTasks("A", "B"))
    collated = under_collation(exact, repo, "utf8_lcase_rtrim")
    assert (
        exact.fingerprint != collated.fingerprint == collated.between(1, 1).fingerprint
    )
    for mapping, expected in ((exact, [(0, 0), (0, 0)]), (collated, [(0, 2), (2, 1)])):
        report_df = apply_migration(repo, mapping).report.filter(
            "table_name IN ('tasks', 'releases')"
        )
        assert_rows_equal(report_df.select("rows_opened", "rows_affected"), expected)


def test_rejects_unknown_collation(spark):
    repo = {"entities": create_table_df(spark, "entities", [])}
    with pytest.raises(MappingError, match="no collation"):
        under_collation(Mapping.of(RenameType("A", "B")), repo, "SLOPPY")


def test_repair_uses_most_frequent_spelling_and_is_idempotent(
    spark, tmp_path, no_broadcast
):
    nested_payload = b'{"tasks":[{"pythonScript":{"type":"a.b ","n":1.10}}],"failureScript":{"type":"a.b"}}'
    types = [
        "a.B",
        "a.B",
        "A.B",
        " a.b",
        "tie",
        "Tie",
        "é",
        "É",
        "É",
        "e",
        "",
        " ",
        " ",
        None,
    ]
    tables = {
        "entities": list(enumerate(types)),
        "task_backups": [("t", 1, zlib.compress(nested_payload))],
        # The unreadable payload is synthetic.
        "configurations": [
            (1, "a.b", b"junk"),
            (2, "x", zlib.compress(b'{ "type": "x" }')),
        ],
    }
    repo = {
        name: create_table_df(spark, name, tables[name]).selectExpr("*", "7 AS n")
        for name in tables
    }
    plugin_types_df = create_table_df(spark, "plugin_types", [("A.B", "entity", [])])
    snapshot = repair_spellings(repo, plugin_types_df, tmp_path)

    replacements = [
        ("a.b ", "a.B"),
        ("a.b", "a.B"),
        ("tie", "Tie"),
        ("é", "É"),
        ("", " "),
    ]
    assert_rows_equal(
        snapshot["replaced_spellings"], [(*pair, 1) for pair in replacements]
    )
    expected = [
        (key, dict(replacements).get(name, name), 7) for key, name in enumerate(types)
    ]
    assert_rows_equal(snapshot["entities"].select("id", "type", "n"), expected)
    assert_rows_equal(
        snapshot["configurations"], repo["configurations"].replace("a.b", "a.B")
    )
    expected_payload = b'{"tasks":[{"pythonScript":{"n":1.10,"type":"a.B"}}],"failureScript":{"type":"a.b"}}'
    assert_rows_equal(
        snapshot["task_backups"], [("t", 1, zlib.compress(expected_payload), 7)]
    )

    rerun_snapshot = repair_spellings(snapshot.read(*repo), plugin_types_df, tmp_path)
    assert rerun_snapshot["replaced_spellings"].isEmpty()
    collated_snapshot = repair_spellings(
        snapshot.read("entities"), plugin_types_df, tmp_path, "UNICODE_CI_AI"
    )
    assert_rows_equal(collated_snapshot["replaced_spellings"], [("e", "É", 1)])
