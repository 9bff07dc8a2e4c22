"""Tests for mapping file parsing and validation."""

import json

import pytest

from typeshift import (
    DropField,
    Kind,
    Mapping,
    MappingError,
    MigrateTasks,
    RenameType,
    parse_mapping,
)


def entry(action_spec: str, properties: dict, **extra) -> dict:
    return dict(
        zip(("action", "type"), action_spec.split()), properties=properties, **extra
    )


def rename(old: str = "a", **extra) -> dict:
    return entry("update ci", {"oldValue": old, "newValue": "z"}, **extra)


def add(**constants) -> dict:
    return entry(
        "create ci_property", {"ciName": "a", "propertyName": "p", **constants}
    )


def task(*edits: dict, key: str = "contentActions") -> dict:
    parameters = {"oldValue": "a", "newValue": "b", "taskParentType": "pythonScript"}
    return entry("update task", parameters, **{key: list(edits)})


def text(system_type: str, *actions) -> str:
    return json.dumps({"systemType": system_type, "actions": actions})


def test_actions_are_sorted_by_order_then_position():
    actions = [
        rename("d", order=9),
        rename("b"),
        rename("a", order=-1),
        rename("c", order=2),
    ]
    mapping = parse_mapping(text("Entity", *actions))
    assert [(step, action.type) for step, action in mapping.steps] == list(
        enumerate("abcd", 1)
    )


def test_edits_preserve_list_order():
    edits = [
        entry("DELETE", {"name": name}, order=order)
        for name, order in (("x", 2), ("y", 1))
    ]
    (action,) = parse_mapping(text("document", task(*edits))).actions
    assert action == MigrateTasks("a", "b", [DropField("x"), DropField("y")])


@pytest.mark.parametrize(
    ("constants", "kind", "value"),
    [
        ({"integer_value": 8}, Kind.INTEGER, 8),
        ({"boolean_value": True}, Kind.BOOLEAN, True),
        ({"integer_value": "1", "string_value": 2}, Kind.STRING, "2"),
        ({"string_value": None, "boolean_value": "no"}, Kind.BOOLEAN, False),
    ],
)
def test_highest_precedence_non_null_constant_is_used(constants, kind, value):
    (action,) = parse_mapping(text("entity", add(**constants))).actions
    assert (action.kind, action.value) == (kind, value)


@pytest.mark.parametrize(
    ("body", "complaint"),
    [
        ('{"systemType": "entity"', "not valid JSON"),
        ("[]", "must be a JSON object"),
        ('{"systemType": "entity"}', "actions must be an array"),
        (text("ledger"), "unknown systemType"),
        (
            text("entity", rename(), "rename"),
            "action 2: an action must be a JSON object",
        ),
        (text("entity", rename(order=1.5)), "not a valid integer"),
        (text("entity", rename(old=["a"])), "oldValue must be text"),
        (text("entity", {**rename(), "action": "copy"}), "newNameSuffix is required"),
        (text("entity", entry("create ci", {"ciName": "a"})), "no action 'create ci'"),
        (text("entity", task()), "no action 'update task'"),
        (text("entity", add(json_value="{}")), "one of string_value"),
        (text("entity", add(integer_value=2**31)), "not a valid integer_value"),
        (
            text("document", entry("delete ci", {"ciName": "a"})),
            "no action 'delete ci'",
        ),
    ],
)
def test_invalid_mappings_are_rejected(body, complaint):
    with pytest.raises(MappingError, match=complaint):
        parse_mapping(body)


@pytest.mark.parametrize(
    ("verb", "parameters"),
    [
        ("split", {}),
        ("updateName", {"newName": "y"}),
        ("create", {"value": "", "valueDataType": "json_value"}),
        ("create", {"value": "2020-01-01", "valueDataType": "date_value"}),
        (
            "updateKind",
            {"oldKindType": "boolean_value", "newKindType": "list_of_string_value"},
        ),
    ],
)
def test_invalid_edits_are_rejected(verb, parameters):
    with pytest.raises(MappingError, match="action 1: edit 1: "):
        parse_mapping(text("document", task(entry(verb, {"name": "x", **parameters}))))


def test_unknown_keys_are_ignored_with_warning(caplog):
    mapping = parse_mapping(text("entity", rename(ticket=7, description="known")))
    assert mapping == Mapping.of(RenameType("a", "z"))
    assert caplog.messages == ["ignoring unknown key 'ticket' in an action"]


def test_aliases_resolve_to_canonical_names():
    edit = entry("delete", {"name": "x"})
    aliased_json = text("FLOWS", task(edit, key="fieldEdits"))
    mapping = parse_mapping(
        aliased_json, {"flows": "document", "fieldEdits": "contentActions"}
    )
    assert mapping == parse_mapping(text("document", task(edit)))


def test_fingerprint_depends_on_content_not_formatting():
    body = text("document", task(entry("delete", {"name": "x"})))
    variants = (body, body.replace(", ", ",\n"), body.replace('"x"', '"y"'))
    original, reformatted, edited = (
        parse_mapping(variant).fingerprint for variant in variants
    )
    assert original == reformatted != edited


def test_mixed_system_types_are_rejected():
    with pytest.raises(MappingError, match="step 2"):
        Mapping.of(RenameType("a", "b"), MigrateTasks("a", "b"))
