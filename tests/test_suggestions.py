"""Tests for type predictions and suggested field edits, evaluated on held-out data."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from tests.support.documents import build_document_repository, script
from tests.support.tables import assert_rows_equal, create_table_df, read_export
from typeshift import Mapping, MigrateTasks, RenameField, apply_migration, parse_mapping
from typeshift.audit.conformance import SCRIPT_COLUMNS, find_script_violations
from typeshift.jobs.suggestions import infer_missing_types, suggest_field_edits
from typeshift.operators.tasks import flatten_tasks
from typeshift.runtime import map_concurrently
from typeshift.schema import RELEASES
from typeshift.sources.mappings import read_stored_mapping
from typeshift.sources.repository import read_tables
from typeshift.suggest.field_edits import suggest_edits
from typeshift.suggest.missing_types import predict_types


def build_draft_mapping(edits) -> Mapping:
    actions = {}
    for edit in sorted(edit for edit in edits if edit.verb != "review"):
        types = {"oldValue": edit.old_type, "newValue": edit.new_type}
        parameters = {"taskParentType": "pythonScript", **types}
        new_action = {
            "action": "update",
            "type": "task",
            "properties": parameters,
            "contentActions": [],
        }
        actions.setdefault(edit.old_type, new_action)["contentActions"].append(
            json.loads(edit.edit)
        )
    return parse_mapping(
        json.dumps({"systemType": "document", "actions": [*actions.values()]})
    )


def test_type_predictions_match_or_beat_lookup_baseline(spark, sample_dir):
    property_names = defaultdict(frozenset)
    for row in read_export(sample_dir)["entity_properties"]:
        property_names[row["entity_id"]] |= {row["name"]} - {None}
    rows = infer_missing_types(spark, sample_dir).collect()
    assert len(rows) == len(read_export(sample_dir)["entities"])

    train_counts = defaultdict(Counter)
    predictions_by_names = defaultdict(set)
    for row in rows:
        assert row.role == (
            "untyped" if row.type is None else "train" if row.id % 5 else "test"
        )
        predictions_by_names[property_names[row.id]].add(
            (row.predicted_type, row.confidence)
        )
        if row.role == "train":
            train_counts[property_names[row.id]][row.type] += 1
    overall_counts = sum(train_counts.values(), Counter())
    assert all(len(predictions) == 1 for predictions in predictions_by_names.values())
    assert all(
        row.predicted_type in overall_counts and 0 <= row.confidence <= 1
        for row in rows
    )

    def predict_baseline(row):
        counts = train_counts.get(property_names[row.id], overall_counts)
        return min(counts, key=lambda name: (-counts[name], name))

    held_out = [row for row in rows if row.role == "test"]
    n_correct = sum(row.predicted_type == row.type for row in held_out)
    assert n_correct >= sum(predict_baseline(row) == row.type for row in held_out)


@pytest.mark.parametrize(("held_out", "answer"), [("id > 3", "A"), ("true", None)])
def test_unseen_property_names_fall_back_to_most_frequent_type_if_any(
    spark, held_out, answer
):
    entities_df = create_table_df(
        spark, "entities", [(1, "A"), (2, "A"), (3, "B"), (4, None)]
    )
    properties_df = create_table_df(
        spark, "entity_properties", [(1, 3, "known"), (2, 4, "never seen")]
    )
    predictions_df = predict_types(entities_df, properties_df, expr(held_out))
    assert_rows_equal(
        predictions_df.filter("id = 4").select("predicted_type"), [(answer,)]
    )


def test_renames_of_held_out_types_are_recovered(spark, sample_dir):
    steps = read_stored_mapping(spark, sample_dir, "plugin_replace").steps_of(
        MigrateTasks
    )
    actions = [step.action for step in steps]
    held_out_types = (
        "ferry.ShipTask",
        "ferry.ControlTask",
        "ferry.MakeItem",
        "ferry.SetLabels",
    )
    training_mapping = Mapping.of(
        *(action for action in actions if action.type not in held_out_types)
    )
    expected = {
        (action.type, action.new_type, edit.name, edit.new_name)
        for action in actions
        for edit in action.edits
        if action.type in held_out_types and isinstance(edit, RenameField)
    }
    tables = read_tables(
        spark, sample_dir, "releases", "archive_releases", "plugin_types"
    )
    actual = {
        (row.old_type, row.new_type, row.field, row.new_field)
        for row in suggest_edits(*tables, [training_mapping]).collect()
        if row.old_type in held_out_types and row.verb == "updateName"
    }
    assert len(actual & expected) >= 0.8 * max(len(actual), len(expected)), (
        actual ^ expected
    )


def test_held_out_renames_are_never_suggested_as_deletes(spark, sample_dir):
    """Hold out each type in one of two folds, then hold out all types together."""
    steps = read_stored_mapping(spark, sample_dir, "plugin_replace").steps_of(
        MigrateTasks
    )
    tables = read_tables(
        spark, sample_dir, "releases", "archive_releases", "plugin_types"
    )
    migrated_tasks_df = spark.read.parquet(f"{sample_dir}/migrated_tasks.parquet")
    declared_types = {row["type"] for row in read_export(sample_dir)["plugin_types"]}
    types = tuple(sorted({step.action.type for step in steps}))

    def suggest_for_fold(held_out_types):
        training_mapping = Mapping(
            "document", tuple(s for s in steps if s.action.type not in held_out_types)
        )
        return suggest_edits(*tables, [training_mapping], migrated_tasks_df).collect()

    for held_out_types, rows in map_concurrently(
        spark, suggest_for_fold, [types[::2], types[1::2], types]
    ).items():
        expected = {
            (action.type, edit.name): edit.new_name
            for _, action in steps
            for edit in action.edits
            if action.type in held_out_types and action.new_type in declared_types
            if isinstance(edit, RenameField)
        }
        matched_rows = [row for row in rows if (row.old_type, row.field) in expected]
        assert not [row for row in matched_rows if row.verb == "delete"]
        renames = [row for row in matched_rows if row.verb == "updateName"]
        n_correct = sum(
            row.new_field == expected[row.old_type, row.field] for row in renames
        )
        assert n_correct >= 0.8 * len(matched_rows) > 0


def test_inconclusive_suggestions_are_flagged_for_review(spark):
    def build_scripts(n):
        old_script = script("old.Mail", subject="s", p=f"{n}", q=f"{n}-", options={})
        return [
            old_script,
            script("new.Mail", subject="s", server=f"/{n}"),
            script("old.Zzz", z=1),
        ]

    repo = build_document_repository(spark, {n: build_scripts(n) for n in range(9)})
    fields = [(name, "string_value", True) for name in ("subject", "server", "options")]
    plugin_types_df = create_table_df(
        spark, "plugin_types", [("new.Mail", "task", fields)]
    )
    suggestions_df = suggest_edits(
        repo["releases"], repo["archive_releases"], plugin_types_df, earlier=[]
    )
    assert_rows_equal(
        suggestions_df.select("old_type", "verb", "field", "new_field", "evidence"),
        [
            ("old.Mail", "review", "p", "server", "weak_rename"),
            ("old.Mail", "review", "q", "server", "weak_rename"),
            ("old.Mail", "review", None, "server", "no_default"),
            ("old.Mail", "review", "options", "options", "no_conversion"),
            ("old.Zzz", "review", None, None, "no_successor"),
        ],
    )


def test_every_suggested_edit_passes_validation(spark, data_dir):
    edits = suggest_field_edits(spark, data_dir).collect()
    n_actionable = sum(edit.verb != "review" for edit in edits)
    assert (
        sum(len(action.edits) for action in build_draft_mapping(edits).actions)
        == n_actionable
        > 0
    )
    assert all((edit.edit is None) == (edit.verb == "review") for edit in edits)
    assert all(0 <= edit.confidence <= 1 and edit.n_scripts > 0 for edit in edits)


def test_draft_mapping_migrates_old_tasks_to_declared_schema(spark):
    def build_old_script(n):
        return script(
            "old.Mail", subject="s", who=f"user{n}", cc="x", tries=str(n), junk=0
        )

    def build_new_script(n):
        fields = {
            "recipient": f"user{n + 50}",
            "cc": [],
            "tries": n,
            "mode": 'say "hi"',
        }
        return script("new.Mail", subject="s", **fields)

    repo = build_document_repository(
        spark, {n: [build_old_script(n), build_new_script(n)] for n in range(9)}
    )
    kinds = {"subject": "string", "recipient": "string", "mode": "string"}
    kinds |= {"cc": "list_of_string", "tries": "integer"}
    fields = [(name, f"{kind}_value", True) for name, kind in kinds.items()]
    distractor_fields = [
        ("subject", "string_value", False),
        (None, None, None),
        ("room", "json_value", True),
    ]
    plugins = [("new.Mail", "task", fields), ("new.Chat", "task", distractor_fields)]
    plugin_types_df = create_table_df(spark, "plugin_types", plugins)

    suggestions_df = suggest_edits(
        repo["releases"], repo["archive_releases"], plugin_types_df, earlier=[]
    )
    edits = suggestions_df.orderBy("edit_no").collect()
    assert [
        (edit.verb, edit.field, edit.new_field or edit.value) for edit in edits
    ] == [
        ("updateName", "tries", "tries"),
        ("updateName", "who", "recipient"),
        ("updateKind", "cc", None),
        ("create", "mode", 'say "hi"'),
        ("delete", "junk", None),
    ]
    migrated = apply_migration(repo, build_draft_mapping(edits)).tables
    assert_rows_equal(migrated["tasks"].select("type").distinct(), [("new.Mail",)])
    tasks_df = flatten_tasks(migrated["releases"], RELEASES, *SCRIPT_COLUMNS)
    assert find_script_violations(tasks_df, plugin_types_df).isEmpty()
