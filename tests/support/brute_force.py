"""Pure-Python reference implementation of migrations, applied one action and one row at a time.

This shares no code with the library.
"""

import json
import re
import zlib
from collections.abc import Iterator
from copy import deepcopy
from datetime import datetime
from fractions import Fraction

VALUE_COLUMNS = ("string_value", "boolean_value", "integer_value", "date_value")
INDEX_BY_TABLE = {
    "releases": "tasks",
    "task_backups": "tasks",
    "archive_releases": "archive_tasks",
}
_SHORT_ESCAPES = dict(zip('"\\\b\f\n\r\t', '"\\bfnrt'))


class NumberLiteral:
    def __init__(self, text):
        self.text = text

    def __eq__(self, other):
        return isinstance(other, NumberLiteral) and other.text == self.text


class ConversionError(Exception):
    pass


def loads(text):
    return json.loads(
        text, parse_int=NumberLiteral, parse_float=NumberLiteral, parse_constant=int
    )


def dumps(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{dumps(key)}:{dumps(item)}" for key, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(dumps, value)) + "]"
    if isinstance(value, str):
        return '"' + re.sub(r'["\\\x00-\x1f]', _escape, value) + '"'
    return value.text if isinstance(value, NumberLiteral) else json.dumps(value)


def _escape(match) -> str:
    return "\\" + _SHORT_ESCAPES.get(match[0], f"u{ord(match[0]):04x}")


def decode(table: str, content: bytes | None) -> tuple[str, str | None]:
    if not content:
        return "missing", None
    try:
        text = (
            content if table == "archive_releases" else zlib.decompress(content)
        ).decode()
    except zlib.error:
        return "bad_compression", None
    except UnicodeDecodeError:
        return "bad_encoding", None
    try:
        return "ok" if isinstance(loads(text), dict) else "not_object", text
    except ValueError:
        return "bad_json", text


def document(table: str, row: dict) -> dict | None:
    status, text = decode(table, row["content"])
    return loads(text) if status == "ok" else None


def key_text(row: dict) -> str:
    return str(next(iter(row.values())))


def get_string(node, key) -> str | None:
    value = node.get(key) if isinstance(node, dict) else None
    return value if isinstance(value, str) else None


def get_script(task: dict) -> dict | None:
    return task["pythonScript"] if isinstance(task.get("pythonScript"), dict) else None


def get_task_type(task: dict) -> str | None:
    script_type = get_string(get_script(task), "type")
    return get_string(task, "type") if script_type is None else script_type


def iter_tasks(
    table: str, root: dict | None, deep: bool = True
) -> Iterator[tuple[int, list, dict]]:
    """Yield (phase number, position path, task) for each task in a document."""

    def get_children(node, key):
        items = node.get(key) if isinstance(node.get(key), list) else []
        return [(i + 1, item) for i, item in enumerate(items) if isinstance(item, dict)]

    def visit(phase_no, path, task):
        yield phase_no, path, task
        for position, subtask in get_children(task, "tasks") if deep else []:
            yield from visit(phase_no, [*path, position], subtask)

    if root is not None and table == "task_backups":
        yield from visit(0, [0], root)
    elif root is not None:
        for phase_no, phase in get_children(root, "phases"):
            for position, task in get_children(phase, "tasks"):
                yield from visit(phase_no, [position], task)


def converted(value, data_type: str):
    if data_type in ("json_value", "list_of_string_value"):
        if isinstance(value, dict if data_type == "json_value" else list):
            return value
    elif isinstance(value, list) and len(value) == 1:
        return converted(value[0], data_type)
    elif isinstance(value, (str, bool, NumberLiteral)):
        text = value if isinstance(value, str) else dumps(value)
        if data_type == "string_value":
            return text
        if data_type == "boolean_value":
            return text.lower() == "true"
        if isinstance(value, NumberLiteral):
            low_bits = int(Fraction(text)) & 0xFFFFFFFF
            return NumberLiteral(
                str(low_bits - (1 << 32) if low_bits >> 31 else low_bits)
            )
        if re.fullmatch("[-+]?[0-9]+", text) and int(text) in range(-(2**31), 2**31):
            return NumberLiteral(str(int(text)))
    raise ConversionError


def _parse_constant(text: str, data_type: str):
    if data_type not in ("json_value", "list_of_string_value"):
        return converted(text, data_type)
    return loads(text) if text.strip() else {} if data_type == "json_value" else []


def apply_edit(target: dict, edit: dict) -> bool:
    """Apply one edit in place. Return False if it is skipped."""
    verb = edit["verb"]
    name = edit["name"]
    data_type = edit.get("valueDataType", "").lower()
    if (name in target) == (verb == "create"):
        return False
    old_value = target.pop(name, None)
    if verb in ("create", "updatevalue"):
        target[name] = _parse_constant(
            edit["value" if verb == "create" else "newValue"], data_type
        )
    elif verb == "updatename":
        target[edit["newName"]] = converted(old_value, data_type)
    elif verb == "updatekind":
        text = converted(old_value, "string_value")
        target[name] = [text] if re.search(r"[^\x00-\x20]", text) else []
    return True


def action(action_spec: str, **parameters) -> dict:
    """Build an action from a spec such as "update ci", in the format ``parse_actions`` returns."""
    verb, target = action_spec.split()
    return {"verb": verb, "target": target, "message": None, "edits": [], **parameters}


def parse_actions(body: str) -> list[dict]:
    """Parse a valid mapping into actions in execution order, with their parameters flattened."""

    def flatten(entry):
        properties = entry["properties"].items()
        parameters = {
            key: v if isinstance(v, str) else json.dumps(v) for key, v in properties
        }
        return {"verb": entry["action"].lower(), **parameters}

    numbered_entries = enumerate(json.loads(body)["actions"], 1)
    return [
        {
            **flatten(entry),
            "target": entry["type"].lower(),
            "message": entry.get("message"),
            "edits": [flatten(edit) for edit in entry.get("contentActions", [])],
        }
        for _, entry in sorted(
            numbered_entries, key=lambda item: item[1].get("order", item[0])
        )
    ]


def _column_matches(column_value: str | None, name: str, action: dict) -> bool:
    """Return whether a value matches ``name``. The action's optional ``fold`` emulates a collation."""
    collation_key = action.get("fold", str)
    return column_value is not None and collation_key(column_value) == collation_key(
        name
    )


def lenient(name: str) -> str:
    return name.rstrip(" ").lower()


def find_entity_matches(tables: dict, action: dict) -> tuple[list, list]:
    """Return the entity rows and property rows matched by an entity action."""
    type_name = action.get("ciName", action.get("oldValue"))
    entities = [
        row
        for row in tables["entities"]
        if _column_matches(row["type"], type_name, action)
    ]
    entity_ids = {row["id"] for row in entities}
    properties = [
        row for row in tables["entity_properties"] if row["entity_id"] in entity_ids
    ]
    if action["target"] == "ci_property":
        name = action.get("propertyName", action.get("oldValue"))
        properties = [
            row for row in properties if _column_matches(row["name"], name, action)
        ]
    return sorted(entities, key=lambda row: row["id"]), properties


def preview_count(tables: dict, action: dict, system: str) -> int:
    if system == "document":
        table = "tasks" if action["target"] == "task" else "configurations"
        return sum(
            _column_matches(row["type"], action["oldValue"], action)
            for row in tables[table]
        )
    entities, properties = find_entity_matches(tables, action)
    count_properties = action["target"] == "ci_property" and action["verb"] != "create"
    return len(properties if count_properties else entities)


def apply_entity_actions(
    source_tables: dict, actions: list[dict]
) -> tuple[dict, list[tuple]]:
    """Return both migrated entity tables and a report of (step, table, rows affected) tuples."""
    tables = {
        name: list(map(dict, source_tables[name]))
        for name in ("entities", "entity_properties")
    }
    report = []

    def insert_rows(table, rows):
        next_id = max((row["id"] for row in tables[table]), default=-1) + 1
        tables[table] += [{**row, "id": next_id + i} for i, row in enumerate(rows)]

    def delete_rows(table, rows):
        deleted_ids = {row["id"] for row in rows}
        tables[table] = [row for row in tables[table] if row["id"] not in deleted_ids]

    for step, action in enumerate(actions, 1):
        entities, properties = find_entity_matches(tables, action)
        targets_entities = action["target"] == "ci"
        table, rows = (
            ("entities", entities)
            if targets_entities
            else ("entity_properties", properties)
        )
        if action["verb"] == "update":
            for row in rows:
                row["type" if targets_entities else "name"] = action["newValue"]
        elif action["verb"] == "delete":
            delete_rows(table, rows)
            if targets_entities:
                delete_rows("entity_properties", properties)
                report.append((step, "entity_properties", len(properties)))
        else:
            rows = [
                (_clone if targets_entities else _new_property)(row, action)
                for row in entities
            ]
            insert_rows(table, rows)
        report.append((step, table, len(rows)))
    return tables, report


def _clone(row: dict, action: dict) -> dict:
    suffix = action["newNameSuffix"]
    suffixed_fields = {
        key: row[key] + suffix for key in ("name", "path") if row[key] is not None
    }
    return {**row, **suffixed_fields, "type": action["newValue"]}


def _new_property(owner: dict, action: dict) -> dict:
    column = next(column for column in VALUE_COLUMNS if column in action)
    parsers = (str, lambda text: text.lower() == "true", int, datetime.fromisoformat)
    row = {"id": None, "entity_id": owner["id"], "name": action["propertyName"]}
    return {
        **row,
        **dict.fromkeys(VALUE_COLUMNS),
        column: parsers[VALUE_COLUMNS.index(column)](action[column]),
    }


def apply_document_actions(
    source_tables: dict, actions: list[dict], deep: bool = False
) -> dict:
    """Return the six migrated document tables, with a per-step audit trail on each row."""
    audit_fields = ("opened", "rewritten", "failures", "warnings", "depths")
    table_names = ("configurations", *INDEX_BY_TABLE, "tasks", "archive_tasks")
    tables = {
        name: [
            {**row, **{key: [] for key in audit_fields}, "json": None}
            for row in source_tables[name]
        ]
        for name in table_names
    }
    for step, action in enumerate(actions, 1):
        if action["target"] == "ci":
            for row in tables["configurations"]:
                if _column_matches(row["type"], action["oldValue"], action):
                    _open("configurations", row, step, action, deep)
            continue
        for table, index_table in INDEX_BY_TABLE.items():
            matched_rows = (
                r
                for r in tables[index_table]
                if _column_matches(r["type"], action["oldValue"], action)
            )
            release_ids = {r["release_id"] for r in matched_rows}
            for row in tables[table]:
                if row["release_id"] is not None and row["release_id"] in release_ids:
                    _open(table, row, step, action, deep)
        for row in tables["tasks"] + tables["archive_tasks"]:
            if _column_matches(row["type"], action["oldValue"], action):
                row["type"] = action["newValue"]
                row["rewritten"].append(step)
    return tables


def _open(table: str, row: dict, step: int, action: dict, deep: bool) -> None:
    row["opened"].append(step)
    root = document(table, row)
    if root is None:
        row["failures"].append((step, "unreadable", None, None, None, None))
        return
    if table == "configurations":
        matches = [(0, [0], root)]
        row["type"] = action["newValue"]
    else:
        parent_key = action["taskParentType"]
        candidates = [
            (phase, path, task.get(parent_key))
            for phase, path, task in iter_tasks(table, root, deep)
        ]
        matches = [
            m
            for m in candidates
            if parent_key and get_string(m[2], "type") == action["oldValue"]
        ]
    warnings = []
    for phase_no, path, target in matches:
        target.pop("type", None)
        target["type"] = action["newValue"]
        for edit_no, edit in enumerate(action["edits"], 1):
            old_value = deepcopy(target.get(edit["name"]))
            try:
                if not apply_edit(target, edit):
                    reason = "exists" if edit["verb"] == "create" else "missing"
                    skipped_edit = edit_no, edit["verb"], edit["name"], reason
                    warnings.append((step, phase_no, path[0], *skipped_edit))
            except ConversionError:
                failure = (
                    step,
                    "conversion",
                    phase_no,
                    path[0],
                    edit["name"],
                    dumps(old_value),
                )
                row["failures"].append(failure)
                return
    if matches:
        row["json"] = dumps(root)
        data = row["json"].encode()
        row["content"] = data if table == "archive_releases" else zlib.compress(data)
        row["rewritten"].append(step)
        row["warnings"] += warnings
        row["depths"] += [len(path) for _, path, _ in matches]


def undo(
    source_tables: dict, first_actions: list[dict], second_actions: list[dict]
) -> dict:
    """Apply two migrations, roll back the first, and return the six tables with each row's ``outcome``."""
    after_first = apply_document_actions(source_tables, first_actions)
    after_second = apply_document_actions(after_first, second_actions)

    def get_state(table, row):
        return row.get("type"), decode(table, row.get("content"))[1]

    def get_rollback_key(table, row_index, row):
        release_id = row.get("release_id")
        return (
            (table, row_index)
            if release_id is None
            else (table.startswith("archive"), release_id)
        )

    row_versions = [
        (table, get_rollback_key(table, i, original), original, migrated, current)
        for table in after_first
        for i, (original, migrated, current) in enumerate(
            zip(source_tables[table], after_first[table], after_second[table])
        )
    ]
    conflicting_keys = {
        rollback_key
        for table, rollback_key, original, migrated, current in row_versions
        if get_state(table, original)
        != get_state(table, migrated)
        != get_state(table, current)
    }
    tables = {table: [] for table in after_first}
    for table, rollback_key, original, migrated, current in row_versions:
        outcome = "untouched" if migrated["opened"] else None
        if get_state(table, original) != get_state(table, migrated):
            outcome = "conflict" if rollback_key in conflicting_keys else "restored"
        final_row = (
            original
            if outcome == "restored"
            else {column: current[column] for column in original}
        )
        tables[table].append({**final_row, "outcome": outcome})
    return tables
