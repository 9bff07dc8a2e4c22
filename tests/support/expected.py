"""Brute-force expected results for the jobs that have no equivalent SQL query.

Each public job function takes the export as lists of row dicts keyed by table name and produces
the expected rows for the job of the same name.
"""

import zlib
from collections import Counter, defaultdict
from contextlib import suppress
from functools import reduce
from itertools import compress
from operator import xor

from tests.support import brute_force as model
from tests.support.brute_force import (
    INDEX_BY_TABLE,
    VALUE_COLUMNS,
    key_text,
    get_script,
    iter_tasks,
    get_string,
)

_PAYLOAD_TABLES = ("configurations", *INDEX_BY_TABLE)
_RELEASE_TABLES = ("releases", "archive_releases")
_JSON_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def _load_actions(export, *mapping_names):
    bodies = {row["name"]: row["body"] for row in export["mappings"]}
    return [
        action for name in mapping_names for action in model.parse_actions(bodies[name])
    ]


def _upgrade_entities(export):
    return model.apply_entity_actions(export, _load_actions(export, "plugin_upgrade"))[
        0
    ]


def _migrate_documents(export, *mapping_names):
    return model.apply_document_actions(export, _load_actions(export, *mapping_names))


def _apply_task_action(export, old, new, *edits, deep=False):
    action = {
        "target": "task",
        "taskParentType": "pythonScript",
        "oldValue": old,
        "newValue": new,
    }
    return model.apply_document_actions(export, [{**action, "edits": edits}], deep)


def _edit(verb, name, kind, **parameters):
    return {"verb": verb, "name": name, "valueDataType": f"{kind}_value", **parameters}


def _rename(name, new_name, kind):
    return _edit("updatename", name, kind, newName=new_name)


def _create(name, value, kind):
    return _edit("create", name, kind, value=value)


def _set(name, value, kind):
    return _edit("updatevalue", name, kind, newValue=value)


def _drop(name):
    return {"verb": "delete", "name": name}


_RENAME_SERVER = _rename("ferryServer", "server", "string")
_ADD_FAILURE_COUNT = _create("failureCount", "0", "integer")


def _status(row):
    return "failed" if row["failures"] else "rewritten" if row["rewritten"] else "kept"


def _iter_rows(tables, table_names):
    return ((name, row) for name in table_names for row in tables[name])


def _tasks(tables, table_names, deep=True):
    for name, row in _iter_rows(tables, table_names):
        for phase_no, path, task in iter_tasks(name, model.document(name, row), deep):
            yield name, row, phase_no, path, task


def _iter_configurations(export):
    return (
        (row, model.document("configurations", row)) for row in export["configurations"]
    )


def _group_properties_by_entity(tables):
    properties_by_entity = defaultdict(list)
    for row in tables["entity_properties"]:
        properties_by_entity[row["entity_id"]].append(row)
    return (
        (entity, properties_by_entity[entity["id"]]) for entity in tables["entities"]
    )


def _get_declared_fields(export, category):
    return {
        row["type"]: {
            field["name"]: field
            for field in reversed(row["declared"])
            if field and field["name"] is not None and field["kind"] is not None
        }
        for row in export["plugin_types"]
        if row["category"] == category
    }


def _get_json_kind(value):
    return _JSON_KINDS.get(type(value), "number")


def _format_path(path):
    return ".".join(map(str, path))


def entity_migration_run(export):
    for name, row in _iter_rows(
        _upgrade_entities(export), ("entities", "entity_properties")
    ):
        yield name, *map(
            row.get,
            ("id", "name", "type", "path", "parent_id", "entity_id", *VALUE_COLUMNS),
        )


def entity_migration_report(export):
    return _entity_report(export, _load_actions(export, "plugin_upgrade"))


def _entity_report(export, actions):
    for step, table, n_rows in model.apply_entity_actions(export, actions)[1]:
        action = actions[step - 1]
        yield step, table, action["verb"], action["target"], n_rows, action["message"]


def entity_migration_resume(export):
    for entity, properties in _group_properties_by_entity(_upgrade_entities(export)):
        max_id = max((row["id"] for row in properties), default=None)
        yield entity["id"], entity["type"], entity["name"], entity["path"], len(
            properties
        ), max_id


def write_changeset(export):
    for name, rows in _upgrade_entities(export).items():
        before, after = (
            {row["id"]: row for row in version} for version in (export[name], rows)
        )
        for key in before.keys() | after.keys():
            old, new = before.get(key), after.get(key)
            if old is None or new is None:
                yield name, key, "insert" if new else "delete", None
            elif old != new:
                yield name, key, "update", ",".join(c for c in old if old[c] != new[c])


def type_census_after_upgrade(export):
    counts = defaultdict(lambda: [0, 0, 0, 0])
    ids = defaultdict(list)
    for is_upgraded, tables in enumerate((export, _upgrade_entities(export))):
        for entity, properties in _group_properties_by_entity(tables):
            counts[entity["type"]][is_upgraded] += 1
            counts[entity["type"]][2 + is_upgraded] += len(properties)
            ids[entity["type"]] += [entity["id"]] * is_upgraded
    return (
        (name, *totals, max(ids[name], default=None)) for name, totals in counts.items()
    )


def property_name_collisions(export):
    tagged = [{**row, "origin": row["name"]} for row in export["entity_properties"]]
    tables = {**export, "entity_properties": tagged}
    for step, action in enumerate(_load_actions(export, "plugin_upgrade")):
        tables = model.apply_entity_actions(tables, [action])[0]
        for row in tables["entity_properties"]:
            row.setdefault("origin", step)
    for entity, properties in _group_properties_by_entity(tables):
        for name in {row["name"] for row in properties} - {None}:
            rows = [row for row in properties if row["name"] == name]
            origins = {row["origin"] for row in rows}
            values = {tuple(row[column] for column in VALUE_COLUMNS) for row in rows}
            if len(origins) > 1:
                yield entity["id"], name, entity["type"], len(rows), len(origins), len(
                    values
                )


def property_conformance(export):
    declared = _get_declared_fields(export, "entity")
    for entity, properties in _group_properties_by_entity(_upgrade_entities(export)):
        if (schema := declared.get(entity["type"])) is None:
            continue
        problems = Counter()
        for row in properties:
            if row["name"] not in schema:
                problems[row["name"], "undeclared"] += 1
            elif any(
                row[c] is not None and c != schema[row["name"]]["kind"]
                for c in VALUE_COLUMNS
            ):
                problems[row["name"], "wrong_kind"] += 1
        for name in schema.keys() - {row["name"] for row in properties}:
            if schema[name]["required"]:
                problems[name, "missing"] = 0
        for (name, problem), n_rows in problems.items():
            yield entity["id"], name, entity["type"], problem, n_rows


def chained_preview(export):
    for name, system in (("plugin_upgrade", "entity"), ("plugin_replace", "document")):
        tables = dict(export)
        for step, action in enumerate(_load_actions(export, name), 1):
            baseline, chained = (
                model.preview_count(state, action, system) for state in (export, tables)
            )
            yield name, step, baseline, chained, baseline != chained
            if system == "entity":
                tables = model.apply_entity_actions(tables, [action])[0]
            else:
                table = "tasks" if action["target"] == "task" else "configurations"
                renames = {action["oldValue"]: action["newValue"]}
                tables[table] = [
                    {"type": renames.get(r["type"], r["type"])} for r in tables[table]
                ]


def undeclared_types(export):
    after = {
        **_upgrade_entities(export),
        **_migrate_documents(export, "plugin_replace", "field_reshape"),
    }
    categories = {"entities": "entity", "configurations": "configuration"}
    for name in (*categories, "tasks", "archive_tasks"):
        old, new = (
            Counter(row["type"] for row in tables[name]) for tables in (export, after)
        )
        for type_name in (old.keys() | new.keys()) - _get_declared_fields(
            export, categories.get(name, "task")
        ).keys():
            yield name, type_name, old[type_name], new[type_name]


def document_migration_run(export):
    tables = _migrate_documents(export, "plugin_replace")
    for name, row in _iter_rows(tables, tables):
        counts = len(row["rewritten"]), len(row["failures"])
        yield name, key_text(row), row.get("type"), *counts, row["json"]


def field_reshape_run(export):
    for name, row in _iter_rows(
        _migrate_documents(export, "field_reshape"), INDEX_BY_TABLE
    ):
        if _status(row) != "kept":
            yield name, key_text(row), len(row["rewritten"]), len(row["failures"]), row[
                "json"
            ]


def stream_release_migration(export):
    for row in _migrate_documents(export, "plugin_replace")["releases"]:
        yield row["release_id"], len(row["rewritten"]), len(row["failures"]), row[
            "json"
        ]


def document_migration_resume(export):
    for name, row in _iter_rows(
        _migrate_documents(export, "field_reshape"), INDEX_BY_TABLE
    ):
        status, text = model.decode(name, row["content"])
        yield name, key_text(row), text if status == "ok" else None


def document_migration_report(export):
    tables = _migrate_documents(export, "plugin_replace")
    for step, action in enumerate(_load_actions(export, "plugin_replace"), 1):
        for name, rows in tables.items():
            if (name == "configurations") == (action["target"] == "ci"):
                counts = (
                    sum(step in row[key] for row in rows)
                    for key in ("opened", "rewritten")
                )
                n_failed = sum(
                    failure[0] == step for row in rows for failure in row["failures"]
                )
                yield step, name, *counts, n_failed, action["message"]


def edit_warnings(export):
    for name, row in _iter_rows(
        _migrate_documents(export, "plugin_replace"), INDEX_BY_TABLE
    ):
        yield from (
            (step, name, key_text(row), *rest) for step, *rest in row["warnings"]
        )


def migration_blockers(export):
    for name, row in _iter_rows(
        _migrate_documents(export, "plugin_replace"), _PAYLOAD_TABLES
    ):
        yield from (
            (step, name, key_text(row), *rest) for step, *rest in row["failures"]
        )


def document_migration_strict(export):
    actions = _load_actions(export, "staged_cutover")
    tables, outcomes = export, []
    for action in actions:
        staged = model.apply_document_actions(tables, [action])
        rows = list(_iter_rows(staged, _PAYLOAD_TABLES))
        if failed := [(name, key_text(row)) for name, row in rows if row["failures"]]:
            outcomes.append(("rolled_back", 0, ":".join(min(failed))))
            break
        outcomes.append(
            ("committed", sum(len(row["rewritten"]) for _, row in rows), None)
        )
        tables = staged
    outcomes += [("not_run", 0, None)] * len(actions)
    for step, (action, (outcome, *rest)) in enumerate(zip(actions, outcomes), 1):
        table_names = (
            ["configurations"]
            if action["target"] == "ci"
            else ["tasks", "archive_tasks"]
        )
        type_counts = Counter(row["type"] for _, row in _iter_rows(tables, table_names))
        yield step, outcome, type_counts[action["oldValue"]], type_counts[
            action["newValue"]
        ], *rest


def migration_runbook(export):
    tables = _migrate_documents(export, "field_reshape")
    index_counts = Counter(
        row["type"] for _, row in _iter_rows(tables, ("tasks", "archive_tasks"))
    )
    script_counts = Counter(
        get_string(get_script(task), "type")
        for *_, task in _tasks(tables, INDEX_BY_TABLE)
    )
    for step, action in enumerate(_load_actions(export, "field_reshape"), 1):
        old, new = action["oldValue"], action["newValue"]
        n_rewritten = sum(step in row["rewritten"] for row in tables["tasks"])
        remaining = (
            (None, None) if old == new else (index_counts[old], script_counts[old])
        )
        yield step, old, new, model.preview_count(
            export, action, "document"
        ), n_rewritten, *remaining


def retype_documents(export):
    action = {
        "target": "ci",
        "oldValue": "ferry.Server",
        "newValue": "barge.Server",
        "edits": [],
    }
    for row in model.apply_document_actions(export, [action])["configurations"]:
        yield row["id"], row["type"], _status(row), row["json"], row["content"]


def rewrite_nested_tasks(export):
    edits = (
        _RENAME_SERVER,
        _ADD_FAILURE_COUNT,
        _rename("pollSeconds", "pollEvery", "integer"),
        _drop("extraProps"),
    )
    for row in _apply_task_action(export, "ferry.ShipTask", "barge.Ship", *edits)[
        "releases"
    ]:
        counts = len(row["depths"]), len(row["warnings"])
        yield row["release_id"], _status(row), *counts, row["json"], row["content"]


def rewrite_tasks_any_depth(export):
    tables = _apply_task_action(
        export,
        "ferry.ShipTask",
        "barge.Ship",
        _RENAME_SERVER,
        _ADD_FAILURE_COUNT,
        deep=True,
    )
    for row in tables["releases"]:
        if row["opened"]:
            counts = len(row["depths"]), max(row["depths"], default=0)
            yield row["release_id"], _status(row), *counts, row["json"]


def rewrite_task_backups(export):
    rename_undo = _rename("undoOnError", "undoOnFailure", "boolean")
    edits = _RENAME_SERVER, rename_undo, _set("overrides", "", "json")
    for row in _apply_task_action(export, "ferry.ShipTask", "barge.Ship", *edits)[
        "task_backups"
    ]:
        yield row["task_id"], row["release_id"], _status(row), row["json"], row[
            "content"
        ]


def migrate_archive(export):
    edits = _RENAME_SERVER, _rename("keepDays", "retainDays", "integer")
    tables = _apply_task_action(export, "ferry.SweepTask", "barge.Sweep", *edits)
    retyped_counts = Counter(
        row["release_id"] for row in tables["archive_tasks"] if row["rewritten"]
    )
    for row in tables["archive_releases"]:
        yield row["release_id"], _status(row), retyped_counts[row["release_id"]], row[
            "json"
        ]


def migrate_task_type(export):
    rename_control = _rename("controlName", "command", "string")
    edits = _RENAME_SERVER, rename_control, _create("attempts", '{"polled":0}', "json")
    tables = _apply_task_action(export, "ferry.ControlTask", "barge.Control", *edits)
    for name, row in _iter_rows(tables, tables):
        if _status(row) != "kept":
            release_id = None if row["release_id"] is None else str(row["release_id"])
            status = _status(row) if name in INDEX_BY_TABLE else "retyped"
            yield name, key_text(row), release_id, status, row["json"]


def decode_payloads(export):
    for name, row in _iter_rows(export, _PAYLOAD_TABLES):
        status, text = model.decode(name, row["content"])
        yield name, key_text(row), status, text, (
            None if text is None else len(text.encode())
        )


def encode_payloads(export):
    for name, row in _iter_rows(export, _RELEASE_TABLES):
        text = model.decode(name, row["content"])[1]
        encode = bytes if name == "releases" else zlib.compress
        yield name, key_text(row), None if text is None else encode(text.encode()), text


def _apply_and_count_edits(export, edits, predicate=lambda root: True):
    for row, root in _iter_configurations(export):
        if root is None or not predicate(root):
            yield row["id"], None, None, None
            continue
        n_applied = 0
        for edit in edits:
            target = root.get(edit["in"]) if "in" in edit else root
            n_applied += isinstance(target, dict) and model.apply_edit(target, edit)
        yield row["id"], n_applied, len(edits) - n_applied, model.dumps(root)


def json_add_field(export):
    edits = [
        _create("retries", "3", "integer"),
        _create("verifyTls", "true", "boolean"),
        _create("proxy.host", "none", "string"),
        _create("mirrors", '["main"]', "list_of_string"),
        _create("headers", '{"trace":0.50}', "json"),
    ]
    return _apply_and_count_edits(export, edits)


def json_drop_field(export):
    edits = [_drop("timeout"), _drop("proxy.host")]
    return _apply_and_count_edits(
        export, edits, lambda root: get_string(root, "type") == "ferry.Server"
    )


def json_set_value(export):
    edits = [
        _set("timeout", "60", "integer"),
        _set("verifyTls", "true", "boolean"),
        _set("mirrors", "", "list_of_string"),
        _set("headers", "", "json"),
        {**_set("host", "none", "string"), "in": "proxy"},
    ]
    return _apply_and_count_edits(export, edits)


def json_rename_field(export):
    edits = [
        _rename("account", "login", "string"),
        _rename("timeout", "retries", "integer"),
        _rename("verifyTls", "checkPeer", "boolean"),
        _rename("mirrors", "fallbacks", "list_of_string"),
        _rename("headers", "extraHeaders", "json"),
    ]

    def apply_renames(root):
        n_skipped = 0
        for edit in edits:
            try:
                n_skipped += not model.apply_edit(root, edit)
            except model.ConversionError:
                return "failed", edit["name"], None, None
        return "ok", None, n_skipped, model.dumps(root)

    for row, root in _iter_configurations(export):
        yield row["id"], *(
            ("unreadable", None, None, None) if root is None else apply_renames(root)
        )


def json_convert_kind(export):
    for row, root in _iter_configurations(export):
        try:
            if root is not None and model.apply_edit(
                root, _edit("updatekind", "labels", "string")
            ):
                yield row["id"], "converted", len(root["labels"]), model.dumps(root)
            else:
                yield row["id"], "unreadable" if root is None else "skipped", None, None
        except model.ConversionError:
            yield row["id"], "failed", None, None


def flatten_release_tasks(export):
    for _, row, phase_no, path, task in _tasks(export, ["releases"]):
        script = None if get_script(task) is None else model.dumps(get_script(task))
        task_id, title, status = (
            get_string(task, key) for key in ("id", "title", "status")
        )
        task_fields = task_id, model.get_task_type(task), title, status
        yield row["release_id"], phase_no, _format_path(path), len(
            path
        ), *task_fields, script


def script_field_profile(export):
    script_counts = Counter()
    field_counts = defaultdict(Counter)
    for name, *_, task in _tasks(export, _RELEASE_TABLES):
        if (script_type := get_string(get_script(task), "type")) is not None:
            script_counts[script_type] += 1
            for field, value in get_script(task).items():
                field_counts[script_type, field, _get_json_kind(value)][name] += 1
    for key, counts in field_counts.items():
        if key[1] != "type":
            yield *key, *(
                counts[name] for name in _RELEASE_TABLES
            ), counts.total() / script_counts[key[0]]


def configuration_usage(export):
    referencing_releases = defaultdict(list)
    for name, row, *_, task in _tasks(export, _RELEASE_TABLES):
        script = get_script(task) or {}
        for ref in {
            get_string(script, field) for field in script if field != "type"
        } - {None}:
            referencing_releases[ref, name].append(row["release_id"])
    for row, root in _iter_configurations(export):
        ref = get_string(root, "id")
        live, archived = (referencing_releases[ref, name] for name in _RELEASE_TABLES)
        counts = len(live), len(set(live)), len(archived), len(set(archived))
        yield row["id"], row["type"], ref, *counts


def configuration_type_mismatch(export):
    for row, root in _iter_configurations(export):
        payload_type = get_string(root, "type")
        checks = {
            "unreadable": root is None,
            "no_column_type": row["type"] is None,
            "no_payload_type": payload_type is None,
            "different": payload_type != row["type"],
        }
        if problems := [problem for problem, applies in checks.items() if applies]:
            yield row["id"], row["type"], payload_type, problems[0]


def task_index_drift(export):
    for store, name in zip(("live", "archive"), _RELEASE_TABLES):
        readable_ids = {
            row["release_id"]
            for row in export[name]
            if model.document(name, row) is not None
        }
        tasks = _tasks(export, [name])
        stored = Counter(
            (row["release_id"], model.get_task_type(task)) for _, row, *_, task in tasks
        )
        indexed = Counter(
            (row["release_id"], row["type"]) for row in export[INDEX_BY_TABLE[name]]
        )
        for key in stored.keys() | indexed.keys():
            if key[0] in readable_ids and stored[key] != indexed[key]:
                unmatched_problem = "stale" if indexed[key] else "unindexed"
                problem = (
                    "miscounted" if stored[key] and indexed[key] else unmatched_problem
                )
                yield store, str(key[0]), key[1], indexed[key], stored[key], problem


def rebuild_task_index(export):
    old_index = {
        (row["task_id"], row["release_id"], row["type"]) for row in export["tasks"]
    }
    unreadable_ids = {
        r["release_id"]
        for r in export["releases"]
        if model.document("releases", r) is None
    }
    new_index = {row for row in old_index if row[1] in unreadable_ids}
    for _, row, *_, task in _tasks(export, ["releases"]):
        if get_string(task, "id") is not None:
            new_index.add((task["id"], row["release_id"], model.get_task_type(task)))
    return ((*row, row in old_index) for row in new_index)


def residual_old_types(export):
    steps_by_type = defaultdict(set)
    for step, action in enumerate(_load_actions(export, "plugin_replace"), 1):
        if action.get("taskParentType") == "pythonScript":
            steps_by_type[action["oldValue"]].add(step)
    for name, row, phase_no, path, task in _tasks(
        _migrate_documents(export, "plugin_replace"), INDEX_BY_TABLE
    ):
        script_type = get_string(get_script(task), "type") or ""
        causes = {
            "unmapped": not steps_by_type[script_type],
            "subtask": len(path) > 1,
            "unindexed": steps_by_type[script_type].isdisjoint(row["opened"]),
            "failed": True,
        }
        if script_type.startswith("ferry."):
            cause = next(filter(causes.get, causes))
            yield name, key_text(row), phase_no, _format_path(path), script_type, cause


def _pair_top_level_tasks(before, after):
    for old, new in zip(before, after):
        roots = (model.document("releases", row) for row in (old, new))
        versions = (iter_tasks("releases", root, deep=False) for root in roots)
        yield new, [
            (phase_no, path[0], a, b) for (phase_no, path, a), (*_, b) in zip(*versions)
        ]


def field_change_log(export):
    for row, pairs in _pair_top_level_tasks(
        export["releases"], _migrate_documents(export, "plugin_replace")["releases"]
    ):
        for phase_no, task_no, *versions in pairs:
            scripts = [get_script(task) or {} for task in versions]
            for field in set().union(*scripts):
                old, new = (
                    model.dumps(s[field]) if field in s else None for s in scripts
                )
                if old != new:
                    change = (
                        "added"
                        if old is None
                        else "removed" if new is None else "changed"
                    )
                    yield row["release_id"], phase_no, task_no, field, change, old, new


def rerun_safety(export):
    first_run, second_run = (
        _migrate_documents(export, *["field_reshape"] * n_runs)["releases"]
        for n_runs in (1, 2)
    )
    for row, pairs in _pair_top_level_tasks(first_run, second_run):
        if n_changed := sum(first != second for *_, first, second in pairs):
            yield row["release_id"], n_changed, row["json"]


def script_conformance(export):
    expected_json_kinds = {
        "string_value": "string",
        "date_value": "string",
        "integer_value": "number",
        "boolean_value": "boolean",
        "json_value": "object",
        "list_of_string_value": "array",
    }
    declared = _get_declared_fields(export, "task")
    violations = defaultdict(list)
    for _, row, *_, task in _tasks(
        _migrate_documents(export, "plugin_replace", "field_reshape"), ["releases"]
    ):
        script = get_script(task)
        if (schema := declared.get(get_string(script, "type"))) is None:
            continue
        fields = {k: v for k, v in script.items() if k != "type" and v is not None}
        for field in fields.keys() | schema.keys():
            if field not in fields:
                problem = schema[field]["required"] and "missing"
            elif field not in schema:
                problem = "undeclared"
            else:
                problem = (
                    _get_json_kind(fields[field])
                    != expected_json_kinds.get(schema[field]["kind"])
                    and "wrong_kind"
                )
            if problem:
                violations[script["type"], field, problem].append(row["release_id"])
    return (
        (*key, len(release_ids), len(set(release_ids)))
        for key, release_ids in violations.items()
    )


def _summarize_tables(tables, table_names):
    for name in table_names:
        rows = tables[name]
        blobs = [row["content"] for row in rows if row.get("content") is not None]
        n_nulls = sum(cell is None for row in rows for cell in row.values())
        checksum = reduce(xor, map(zlib.crc32, blobs), 0)
        yield name, len(rows), len(set(map(key_text, rows))), n_nulls, sum(
            map(len, blobs)
        ), checksum


def read_repository(export):
    return _summarize_tables(
        export,
        ("entities", "entity_properties", "tasks", "archive_tasks", *_PAYLOAD_TABLES),
    )


def repository_backup_restore(export):
    return read_repository(export)


_SPLIT_APPS = [
    model.action("update ci", oldValue="kiln.App", newValue="legacy.App"),
    model.action(
        "copy ci", oldValue="legacy.App", newValue="kiln.AppNext", newNameSuffix="-v2"
    ),
    model.action(
        "create ci_property",
        ciName="kiln.AppNext",
        propertyName="verified",
        boolean_value="true",
    ),
    model.action(
        "update ci_property",
        ciName="legacy.App",
        oldValue="memoryMb",
        newValue="memory",
    ),
    model.action(
        "delete ci",
        ciName="attic.Agent",
        message="Children of the agents need a new parent.",
    ),
]


def preview_migration(export):
    for index, action in enumerate(_SPLIT_APPS):
        states = export, model.apply_entity_actions(export, _SPLIT_APPS[:index])[0]
        counts = (model.preview_count(state, action, "entity") for state in states)
        old = action.get("ciName") or action["oldValue"]
        new = None if "ciName" in action else action["newValue"]
        yield index + 1, action["verb"], action["target"], old, new, action[
            "message"
        ], *counts


def apply_migration(export):
    property_counts_by_type = defaultdict(dict)
    for entity, properties in _group_properties_by_entity(
        model.apply_entity_actions(export, _SPLIT_APPS)[0]
    ):
        property_counts_by_type[entity["type"]][entity["id"]] = len(properties)
    return (
        (name, len(by_id), sum(by_id.values()), max(by_id))
        for name, by_id in property_counts_by_type.items()
    )


def migration_report(export):
    return _entity_report(export, _SPLIT_APPS)


def write_repository(export):
    tables = model.apply_entity_actions(export, _SPLIT_APPS)[0]
    return _summarize_tables(tables, tables)


def broken_entity_links(export):
    agent_ids = {
        row["id"] for row in export["entities"] if row["type"] == "attic.Agent"
    }
    after = {row["id"]: row for row in _upgrade_entities(export)["entities"]}
    for row in after.values():
        for column in ("parent_id", "secured_ci"):
            if row[column] in agent_ids:
                problem = "rebound" if row[column] in after else "dangling"
                yield row["id"], row["type"], column, row[
                    column
                ], "attic.Agent", problem


def extracted_rows(export):
    """Yield (table, row, reason) for each row expected in a rehearsal extract."""

    def get_min_id_per_group(group_id_pairs):
        return set(
            dict(
                sorted(group_id_pairs, key=lambda pair: pair[1], reverse=True)
            ).values()
        )

    def get_schema_signature(script):
        return get_string(script, "type"), frozenset(
            (k, type(v)) for k, v in script.items()
        )

    scripts = [
        (name, row["release_id"], get_script(task))
        for name, row, _, _, task in _tasks(export, _RELEASE_TABLES)
        if get_script(task) is not None
    ]
    sample_ids = {
        "entities": get_min_id_per_group(
            (
                (entity["type"], frozenset(row["name"] for row in properties)),
                entity["id"],
            )
            for entity, properties in _group_properties_by_entity(export)
        ),
        "configurations": get_min_id_per_group(
            (row["type"], row["id"]) for row in export["configurations"]
        ),
    }
    for table in _RELEASE_TABLES:
        sample_ids[table] = get_min_id_per_group(
            (get_schema_signature(s), key) for name, key, s in scripts if name == table
        )

    references = {
        row["id"]: {row["parent_id"], row["secured_ci"]} for row in export["entities"]
    }
    entity_ids, frontier = set(), sample_ids["entities"]
    while frontier:
        entity_ids |= frontier
        frontier = (
            set.union(*map(references.get, frontier)) & references.keys()
        ) - entity_ids
    config_refs = {
        get_string(script, field)
        for name, key, script in scripts
        for field in script.keys() - {"type"}
        if key in sample_ids[name]
    } - {None}
    dependency_filters = {
        "entities": lambda row: row["id"] in entity_ids,
        "entity_properties": lambda row: row["entity_id"] in entity_ids,
        "configurations": lambda r: get_string(
            model.document("configurations", r), "id"
        )
        in config_refs,
        **dict.fromkeys(_RELEASE_TABLES, lambda row: False),
        "tasks": lambda row: row["release_id"] in sample_ids["releases"],
        "task_backups": lambda row: row["release_id"] in sample_ids["releases"],
        "archive_tasks": lambda row: row["release_id"]
        in sample_ids["archive_releases"],
    }
    for name, row in _iter_rows(export, dependency_filters):
        if next(iter(row.values())) in sample_ids.get(name, ()):
            yield name, row, "example"
        elif dependency_filters[name](row):
            yield name, row, "needed"


def rehearsal_extract(export):
    return (
        (name, key_text(row), reason) for name, row, reason in extracted_rows(export)
    )


def document_migration_totals(export):
    for name, rows in _migrate_documents(export, "plugin_replace").items():
        metrics = ("opened", "rewritten", "failures")
        counts = (sum(bool(row[metric]) for row in rows) for metric in metrics)
        yield name, len(rows), *counts, sum(len(row["warnings"]) for row in rows)


def collated_document_migration(export):
    actions = [
        {**action, "fold": model.lenient}
        for action in _load_actions(export, "plugin_replace")
    ]
    tables = model.apply_document_actions(export, actions)
    for name, row in _iter_rows(tables, tables):
        counts = len(row["rewritten"]), len(row["failures"])
        yield name, key_text(row), row.get("type"), *counts, row["json"]


def _decompress_bytewise(blob):
    decompressor, data = zlib.decompressobj(), b""
    with suppress(zlib.error):
        for byte in blob:
            data += decompressor.decompress(bytes([byte]))
    return data, decompressor.eof and not decompressor.unused_data


def _decode_with_fallback(data):
    text, used_latin1 = "", False
    while True:
        try:
            return text + data.decode(), used_latin1
        except UnicodeDecodeError as error:
            text += data[: error.start].decode()
            if error.reason == "unexpected end of data":
                return text, used_latin1
            text, data, used_latin1 = (
                text + chr(data[error.start]),
                data[error.start + 1 :],
                True,
            )


def salvage_payloads(export):
    """Yield the expected recovery result for each unreadable payload.

    Lenient JSON parsing is not modeled: the exports never need it, and it is tested separately.
    """
    for name, row in _iter_rows(export, _PAYLOAD_TABLES):
        if model.document(name, row) is not None:
            continue
        data, root = row["content"] or b"", None
        is_compressed = data[:2] in (b"x\x01", b"x^", b"x\x9c", b"x\xda")
        data, is_intact = _decompress_bytewise(data) if is_compressed else (data, True)
        text, used_latin1 = _decode_with_fallback(data)
        with suppress(ValueError):
            root = model.loads(text)
        is_wrapped = isinstance(root, list) and list(map(type, root)) == [dict]
        root = root[0] if is_wrapped else root
        method_flags = [
            is_compressed == (name == "archive_releases"),
            not is_intact,
            used_latin1,
            is_wrapped,
        ]
        methods = ",".join(
            compress(["codec", "stream", "charset", "unwrap"], method_flags)
        )
        if isinstance(root, dict):
            yield name, key_text(row), "repaired", methods, text, model.dumps(root)
        elif text:
            yield name, key_text(row), "partial", methods, text, None
        else:
            yield name, key_text(row), "lost", None, None, None


def repair_type_spellings(export):
    rows = []
    for name, row in _iter_rows(
        export, ("entities", "tasks", "archive_tasks", *_PAYLOAD_TABLES)
    ):
        root = model.document(name, row) if "content" in row else None
        scripts = [get_script(task) for _, _, task in iter_tasks(name, root)]
        records = [row := dict(row), *([root] if name == "configurations" else scripts)]
        rows.append(
            (name, row, root, [r for r in records if get_string(r, "type") is not None])
        )
    type_counts = Counter(record["type"] for *_, records in rows for record in records)
    canonical = {}
    declared = {row["type"] for row in export["plugin_types"]}
    for spelling in sorted(
        type_counts, key=lambda spelling: (-type_counts[spelling], spelling)
    ):
        canonical.setdefault(model.lenient(spelling), spelling)
    for name, row, root, records in rows:
        undeclared = (record for record in records if record["type"] not in declared)
        misspelled = [
            r for r in undeclared if r["type"] != canonical[model.lenient(r["type"])]
        ]
        for record in misspelled:
            record["type"] = canonical[model.lenient(record.pop("type"))]
        if misspelled:
            json = (
                model.dumps(root)
                if any(record is not row for record in misspelled)
                else None
            )
            yield name, key_text(row), len(misspelled), row.get("type"), json
