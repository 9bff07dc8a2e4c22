"""Tests for document migrations on hand-written payloads. Corrupt payloads are synthetic."""

import json
import random
import zlib

import pytest
from pyspark.sql.functions import lit

from tests.support import brute_force
from tests.support.documents import build_document_repository, release, script
from tests.support.tables import assert_rows_equal, create_table_df, read_export
from typeshift import (
    AddField,
    Kind,
    Mapping,
    MigrateTasks,
    RenameField,
    RetypeDocuments,
    apply_migration,
    parse_mapping,
    read_repository,
    run_migration,
    run_strict,
)
from typeshift.errors import StrictRunError
from typeshift.operators.payloads import decode_payloads
from typeshift.operators.tasks import flatten_tasks, rebuild_task_index
from typeshift.schema import DOCUMENT_TABLES, RELEASES, TASK_TABLES

TO_INTEGER = RenameField("n", "count", Kind.INTEGER)


def collect_content_by_key(df) -> dict:
    return {row[0]: row.content for row in df.collect()}


def random_mapping(seed: int) -> str:
    """Generate a mapping of random task actions over few types and fields, so they interact."""
    choice = random.Random(seed).choice
    types = ["ferry.ShipTask", "barge.Ship", "tally.OpenTicket", "chirp.Notify"]
    fields = ["ferryServer", "server", "target", "title", "summary", "type"]
    constants = {
        "integer_value": "+7",
        "boolean_value": "True",
        "list_of_string_value": "[1.50]",
    }

    def random_edit() -> dict:
        kind = choice(list(constants))
        parameters = {
            "create": {"value": constants[kind], "valueDataType": kind},
            "delete": {},
            "updateName": {
                "newName": choice(fields),
                "valueDataType": choice([kind, "string_value"]),
            },
            "updateValue": {"newValue": constants[kind], "valueDataType": kind},
            "updateKind": {
                "oldKindType": "string_value",
                "newKindType": "list_of_string_value",
            },
        }
        verb = choice(list(parameters))
        return {
            "action": verb,
            "properties": {"name": choice(fields), **parameters[verb]},
        }

    def random_action() -> dict:
        parent_type = choice(["pythonScript"] * 4 + ["failureScript", ""])
        properties = {
            "oldValue": choice(types),
            "newValue": choice(types),
            "taskParentType": parent_type,
        }
        edits = [random_edit() for _ in range(choice(range(5)))]
        return {
            "action": "update",
            "type": "task",
            "properties": properties,
            "contentActions": edits,
        }

    return json.dumps(
        {"systemType": "document", "actions": [random_action() for _ in range(12)]}
    )


@pytest.mark.parametrize("seed", range(3))
def test_migration_matches_sequential_execution(spark, awkward_dir, seed):
    actions = brute_force.parse_actions(random_mapping(seed))
    expected = brute_force.apply_document_actions(read_export(awkward_dir), actions)
    repo = read_repository(spark, awkward_dir, TASK_TABLES)
    for name, df in apply_migration(
        repo, parse_mapping(random_mapping(seed))
    ).tables.items():
        assert_rows_equal(
            df, [[row[column] for column in df.columns] for row in expected[name]]
        )


def test_unmodified_payloads_stay_byte_identical(spark):
    indented_blob = zlib.compress(
        json.dumps(json.loads(release(script("A"))), indent=2).encode(), 1
    )
    payloads = {1: indented_blob, 2: indented_blob, 3: indented_blob, 4: b"junk"}
    repo = {
        "releases": create_table_df(spark, "releases", payloads.items()),
        "tasks": create_table_df(
            spark, "tasks", [("listed", 1, "A"), ("stale", 2, "X")]
        ),
    }
    migration = apply_migration(
        repo, Mapping.of(MigrateTasks("A", "B"), MigrateTasks("X", "Y"))
    )
    rewritten_blob = zlib.compress(release(script("B")))
    assert collect_content_by_key(migration.tables["releases"]) == payloads | {
        1: rewritten_blob
    }
    assert migration.failures.isEmpty()


def test_failed_step_leaves_row_unchanged_and_later_steps_run(spark):
    tasks = [script("A", n="1"), script("A"), script("A", n="many")]
    repo = build_document_repository(spark, {1: [*tasks, script("X")]})
    mapping = Mapping.of(MigrateTasks("A", "B", [TO_INTEGER]), MigrateTasks("X", "Y"))
    migration = apply_migration(repo, mapping)
    assert collect_content_by_key(migration.tables["archive_releases"]) == {
        "R1": release(*tasks, script("Y"))
    }
    assert_rows_equal(
        migration.failures.filter("table_name = 'releases'"),
        [(1, "releases", "1", "conversion", 1, 3, "n", '"many"')],
    )
    assert_rows_equal(
        migration.warnings.select("table_name", "row_key"), [("task_backups", "1-1")]
    )
    assert_rows_equal(migration.tables["tasks"].select("type"), "BBBY")


def test_corrupt_configuration_keeps_its_type_for_later_steps(spark):
    rows = [
        (1, "A", b"junk"),
        (2, "A", zlib.compress(b'{"type":0,"k":1.10}')),
        (3, "Z", b"junk"),
    ]
    retype_actions = [RetypeDocuments(old, new) for old, new in ("AB", "BC", "AD")]
    repo = {"configurations": create_table_df(spark, "configurations", rows)}
    migration = apply_migration(repo, Mapping.of(*retype_actions))
    retyped_row = (2, "C", zlib.compress(b'{"k":1.10,"type":"C"}'))
    assert_rows_equal(
        migration.tables["configurations"], [rows[0], retyped_row, rows[2]]
    )
    assert_rows_equal(
        migration.failures.select("step", "row_key"), [(1, "1"), (3, "1")]
    )


def test_published_tables_preserve_schema_and_can_be_migrated_again(spark, tmp_path):
    def build_repo_with_extra_column(type_name):
        repo = build_document_repository(spark, {1: [script(type_name)]})
        return {name: df.withColumn("odd.name", lit(7)) for name, df in repo.items()}

    run_migration(
        build_repo_with_extra_column("A"), Mapping.of(MigrateTasks("A", "B")), tmp_path
    )
    published_repo = read_repository(spark, tmp_path, DOCUMENT_TABLES)
    snapshot = run_migration(
        published_repo, Mapping.of(MigrateTasks("B", "C")), tmp_path
    )
    assert snapshot.version == 2
    for name, expected_df in build_repo_with_extra_column("C").items():
        assert snapshot[name].dtypes == expected_df.dtypes
        assert "json" not in snapshot.with_marks(name).schema.simpleString()
        assert_rows_equal(snapshot[name], expected_df)


def test_strict_run_publishes_only_steps_before_first_failure(spark, tmp_path):
    def build_repo(first_type):
        releases = {1: [script(first_type), script("X")], 2: [script("B", n=1)]}
        return build_document_repository(spark, releases | {3: [script("B", n=None)]})

    steps = [
        MigrateTasks("A", "A2"),
        MigrateTasks("B", "B2", [TO_INTEGER]),
        MigrateTasks("X", "Y"),
    ]
    run = run_strict(build_repo("A"), Mapping.of(*steps), tmp_path)
    assert list(map(run.outcome, (1, 2, 3))) == ["committed", "rolled_back", "not_run"]
    for name, expected_df in build_repo("A2").items():
        assert_rows_equal(run.snapshot[name], expected_df)
    with pytest.raises(StrictRunError, match="step 2 fails on archive_releases:R3"):
        run.raise_if_stopped()


@pytest.mark.parametrize(
    ("value", "summary"),
    [
        (1, ("committed", 0, 2, 3, None)),
        ("x", ("rolled_back", 2, 0, 0, "archive_releases:R1")),
    ],
)
def test_strict_run_summary_reports_full_commit_or_rollback(
    spark, tmp_path, value, summary
):
    repo = build_document_repository(spark, {1: [script("A", n=value)]})
    run = run_strict(repo, Mapping.of(MigrateTasks("A", "B", [TO_INTEGER])), tmp_path)
    assert_rows_equal(run.summary(), [(1, *summary)])


@pytest.mark.parametrize(("subtasks", "deepest"), [(False, "A"), (True, "B")])
def test_subtasks_are_migrated_only_when_enabled(spark, subtasks, deepest):
    task = script("A")
    for _ in range(300):
        task = {"tasks": [None, task]}
    repo = {
        "releases": create_table_df(
            spark, "releases", [(1, zlib.compress(release(task)))]
        ),
        "tasks": create_table_df(spark, "tasks", [("t", 1, "A")]),
    }
    action = MigrateTasks(
        "A", "B", [AddField("n", "1", Kind.INTEGER)], subtasks=subtasks
    )
    releases_df = apply_migration(repo, Mapping.of(action)).tables["releases"]
    typed_tasks_df = flatten_tasks(releases_df, RELEASES, "depth", "task_type").dropna()
    assert_rows_equal(typed_tasks_df, [(1, 301, deepest)])


def test_nesting_depth_is_unlimited(spark):
    def build_nested_json(type_name):
        task = (
            '{"tasks":[' * 20_000
            + '{"pythonScript":{"type":"%s"}}' % type_name
            + "]}" * 20_000
        )
        return '{"phases":[{"tasks":[%s]}]}' % task

    repo = {
        "releases": create_table_df(
            spark, "releases", [(1, zlib.compress(build_nested_json("A").encode()))]
        ),
        "tasks": create_table_df(spark, "tasks", [("t", 1, "A")]),
    }
    mapping = Mapping.of(MigrateTasks("A", "B", subtasks=True))
    releases_df = apply_migration(repo, mapping).tables["releases"]
    decoded_df = decode_payloads(releases_df, RELEASES.codec)
    assert_rows_equal(
        decoded_df.select("status", "text"), [("ok", build_nested_json("B"))]
    )
    typed_tasks_df = flatten_tasks(releases_df, RELEASES, "depth", "task_type").dropna()
    assert_rows_equal(typed_tasks_df, [(1, 20_001, "B")])


def test_unpaired_surrogate_does_not_fail_job(spark):
    repo = build_document_repository(
        spark, {1: [{**script("A", note="\ud83d"), "title": "\ud83d"}]}
    )
    releases_df = apply_migration(repo, Mapping.of(MigrateTasks("A", "B"))).tables[
        "releases"
    ]
    tasks_df = flatten_tasks(releases_df, RELEASES, "title", "script_json")
    assert_rows_equal(tasks_df, [(1, r"\ud83d", r'{"note":"\ud83d","type":"B"}')])


def test_rebuild_task_index_is_idempotent(spark):
    release_rows = [
        (1, zlib.compress(release({"id": "t", **script("A")}))),
        (2, b"junk"),
    ]
    releases_df = create_table_df(spark, "releases", release_rows)
    stale_index_df = create_table_df(
        spark,
        "tasks",
        [("t", 1, "stale"), ("u", 2, None), ("u", 2, None), ("v", 3, "A")],
    )
    first_index_df, unreadable_df = rebuild_task_index(releases_df, stale_index_df)
    assert_rows_equal(first_index_df, [("t", 1, "A", False), ("u", 2, None, True)])
    assert_rows_equal(unreadable_df, [(2,)])
    second_index_df, _ = rebuild_task_index(releases_df, first_index_df)
    assert_rows_equal(
        second_index_df, first_index_df.withColumn("was_indexed", lit(True))
    )
