"""Generator for a small export in which nearly every row covers an edge case.

All data is synthetic, including the deliberately corrupted payloads. Type and field names come
from the supplied mappings so that their actions match many rows.
"""

import json
import random
import zlib
from datetime import datetime, timedelta

from tests.support.brute_force import VALUE_COLUMNS, parse_actions

_EDGE_CASE_NAMES = [None, "", "kiln.App ", "KILN.APP", "it's", "nodot", ".dot\nted."]
_EDGE_CASE_NAMES += ["caf\xe9", "cafe\u0301"]
_PLAIN_VALUES = ['"7"', "12", '["5"]', '"+007"']
_EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "false",
        "-0",
        "1.10",
        "1e2",
        "-2.9E+0",
        "4294967297",
        "1" + "0" * 30,
    ),
    *(
        '""',
        '" \\t"',
        '"\\u00a0"',
        '"TRUE"',
        '" 7"',
        '"2147483648"',
        '"ref1"',
        '"ref2"',
    ),
    *(
        '"a\\/b \\u00e9 \\ud83d\\ude00 \\u001F \\"q\\" \\\\"',
        "[]",
        "[[true]]",
        "[1, 2]",
        "[null]",
    ),
    *("{}", '{"host": 1.50, "type": "ferry.ShipTask", "host": null}'),
]
_SETTINGS = (
    "account timeout retries verifyTls mirrors headers labels proxy proxy.host".split()
)
_KINDS = [*VALUE_COLUMNS, "json_value", "list_of_string_value"]
_START = datetime(2025, 3, 9)


class EdgeCaseExport:
    def __init__(self, mappings: list[dict], seed: int):
        self._random = random.Random(seed)
        self._mappings = mappings
        bodies = [
            row["body"] for row in mappings if not row["name"].startswith("draft")
        ]
        actions = [action for body in bodies for action in parse_actions(body)]
        self._fields = {"ferry.Unmapped": {"server"}, "ferry.SweepTask": {"keepDays"}}
        for action in (action for action in actions if action["target"] == "task"):
            field_names = {
                edit.get(key) for edit in action["edits"] for key in ("name", "newName")
            }
            for key in ("oldValue", "newValue"):
                self._fields.setdefault(action[key], {"other"}).update(
                    field_names - {None}
                )
        self._task_types = (
            sorted(self._fields) + ["ferry.ShipTask", "tally.OpenTicket"] * 6
        )
        referenced_names = {
            a.get(key, "")
            for a in actions
            for key in ("ciName", "oldValue", "newValue")
        }
        self._entity_types = [
            *sorted(name for name in referenced_names if name.startswith("kiln")),
            *["kiln.Gateway", "kiln.App", "attic.Agent", "core.Dictionary"] * 3,
            *(
                "tmp.Swap",
                "web.Route",
                "web.Listener",
                "vat.Change",
                "vat.Script",
                *_EDGE_CASE_NAMES,
            ),
        ]
        self._names = [
            None,
            "",
            "Entry",
            *"entry entries space spaceName legacyRoute".split(),
        ]
        self._names += "memoryMb summary rotated".split()

    def tables(self) -> dict[str, list[tuple]]:
        choice = self._random.choice
        ids = sorted(self._random.sample(range(-50, 2**40), 300))
        entities = [
            (key, *self._entity(ids[max(i - 3, 0) : i + 2]))
            for i, key in enumerate(ids)
        ]
        # Assign the largest IDs to a type that gets deleted to exercise ID reuse.
        entities[-1] = (ids[-2] + 1, "attic.Agent", *entities[-1][2:])
        entities[7] = (ids[7], "core.Dictionary", *entities[7][2:])
        owner_ids = ids + [ids[7]] * 150 + [None, -99] * 10
        properties = [
            (3 * i, choice(owner_ids), *self._property()) for i in range(1500)
        ]
        properties += [(4498 + i, entities[-1][0], *self._property()) for i in range(3)]
        releases, task_index = self._releases(range(0, 240, 3), zlib.compress)
        archive_ids = [
            "R",
            "r",
            "R ",
            "",
            "it's",
            "\uffff",
            "\U0001f600",
            *map(str, range(50)),
        ]
        archive_releases, archive_task_index = self._releases(archive_ids, bytes)
        backups = [
            (
                f"B{i}",
                choice([None, *range(0, 250, 3)]),
                self._blob(self._task([]), zlib.compress),
            )
            for i in range(400)
        ]
        task_index += [("gone", key, "ferry.ShipTask") for key in (None, 243, 246)]
        archive_task_index += [("gone", key, "ferry.ShipTask") for key in (None, "?")]
        return {
            "entities": entities,
            "entity_properties": properties,
            "entity_changes": self._write_log(ids),
            "configurations": [self._configuration(i) for i in range(200)],
            "releases": releases,
            "tasks": task_index,
            "task_backups": backups,
            "archive_releases": archive_releases,
            "archive_tasks": archive_task_index,
            "plugin_types": self._plugin_types(),
            "mappings": [(row["name"], row["body"]) for row in self._mappings],
        }

    def _moment(self) -> datetime | None:
        return self._random.choice(
            [None, *(_START + timedelta(minutes=30 * n) for n in range(9))]
        )

    def _entity(self, parent_ids: list[int]) -> tuple:
        choice = self._random.choice
        name = choice([None, "", "a/b", *"abcdefghijklmnopqrstuvwxyz\xfc"])
        path = choice([None, "/a", "/b", "/a-v2", "/A-v2", f"/{name}"])
        parent_id = choice([None, -99, *parent_ids, *parent_ids[:3] * 5])
        audit_values = (
            choice([None, "t"]),
            self._moment(),
            "ann",
            self._moment(),
            None,
        )
        return (
            choice(self._entity_types),
            name,
            path,
            parent_id,
            *audit_values,
            choice([None, -98, parent_id]),
        )

    def _property(self) -> tuple:
        choice = self._random.choice
        string_value = choice([None, None, "", "x", "x ", "X", "\uffff", "\U0001f600"])
        other_values = (choice([None] * 6 + [value]) for value in (False, 0, _START))
        return (choice(self._names), string_value, *other_values)

    def _write_log(self, ids: list[int]) -> list[tuple]:
        choice = self._random.choice
        ops = ["insert", "update", "delete"] * 3 + [None, "UPDATE"]
        target_ids = ids[:60] + [ids[0]] * 30 + [None, 1, 2, 3]
        change_log = [
            (
                2**33 + n,
                choice(ops),
                self._moment(),
                choice(target_ids),
                *self._entity(ids),
            )
            for n in range(300)
        ]
        change_log += change_log[::4]
        self._random.shuffle(change_log)
        return change_log

    def _object(self, members: list[tuple[str, str]], keep: float = 0.9) -> str:
        sampled = [member for member in members if self._random.random() < keep]
        self._random.shuffle(sampled)
        return (
            "{"
            + self._random.choice([",", " ,\n"]).join(f'"{k}": {v}' for k, v in sampled)
            + "}"
        )

    def _value(self) -> str:
        return self._random.choice(
            _EDGE_CASE_VALUES if self._random.random() < 0.4 else _PLAIN_VALUES
        )

    def _array(self, items: list[str]) -> str:
        if self._random.random() < 0.05:
            return self._value()
        return (
            "["
            + ",".join(self._random.choice([[], [], ["null"], ["[]", "3"]]) + items)
            + "]"
        )

    def _task(self, index_entries: list[tuple], depth: int = 1) -> str:
        choice = self._random.choice
        type_name = choice(self._task_types)
        task_id = f"T{self._random.randrange(40)}"
        index_entries += [(task_id, type_name)] * choice([0, 1, 1, 1, 1, 2])
        fields = [
            (name, self._value())
            for name in sorted(self._fields[type_name])
            if choice([0, 1])
        ]
        script = self._object([("type", json.dumps(type_name)), *fields], keep=0.97)
        members = [
            ("id", choice([f'"{task_id}"'] * 9 + ["5"])),
            ("type", choice(['"flow.Task"', "7"])),
        ]
        members += [("title", self._value()), ("status", '"done"')]
        parent_key = choice(["pythonScript"] * 8 + ["failureScript", ""])
        members.append((parent_key, choice([script] * 20 + ["[]"])))
        if depth < 4 and self._random.random() < 0.25:
            subtasks = [self._task(index_entries, depth + 1) for _ in range(2)]
            members.append(("tasks", self._array(subtasks)))
        return self._object(members)

    def _releases(self, release_ids, encoder) -> tuple[list[tuple], list[tuple]]:
        releases, task_index = [], []
        for release_id in release_ids:
            index_entries = [
                (
                    "stale",
                    self._random.choice([None, "ferry.ShipTask ", *self._task_types]),
                )
            ]
            phases = [
                self._object(
                    [
                        (
                            "tasks",
                            self._array(
                                [self._task(index_entries) for _ in range(n_tasks)]
                            ),
                        )
                    ]
                )
                for n_tasks in self._random.choices(range(6), k=3)
            ]
            text = self._object(
                [("risk", self._value()), ("phases", self._array(phases))]
            )
            releases.append((release_id, self._blob(text, encoder)))
            task_index += [
                (task_id, release_id, type_name) for task_id, type_name in index_entries
            ]
        return releases, task_index

    def _configuration(self, config_id: int) -> tuple:
        choice = self._random.choice
        types = ["ferry.Server"] * 2 + [
            "ferry.ShellConfig",
            "barge.ShellConfig",
            "x.Y",
            None,
        ]
        members = [("id", choice(['"ref1"', '"ref2"', '"7"', '""', "7"]))]
        members += [("type", json.dumps(choice(types)))]
        members += [
            (name, choice(_EDGE_CASE_VALUES))
            for name in self._random.sample(_SETTINGS, 4)
        ]
        return (
            config_id,
            choice(types),
            self._blob(self._object(members), zlib.compress),
        )

    def _blob(self, text: str, encoder) -> bytes | None:
        data = text.encode()
        if self._random.random() < 0.85:
            return encoder(data)
        wrong_codec_blob = data if encoder is zlib.compress else zlib.compress(data)
        invalid_payloads = (
            b"",
            b"[]",
            b'{"a":"\xe9"}',
            b'{"a":NaN}',
            data + b"{}",
            b"\xef\xbb\xbf" + data,
        )
        return self._random.choice(
            [
                None,
                b"",
                encoder(data)[:-3],
                wrong_codec_blob,
                *map(encoder, invalid_payloads),
            ]
        )

    def _plugin_types(self) -> list[tuple]:
        choice = self._random.choice

        def generate_property_definitions(names: list) -> list:
            sampled_names = self._random.choices(names, k=self._random.randrange(7))
            return [
                (name, choice([None, *_KINDS]), choice([True, False, None]))
                for name in sampled_names
            ]

        rows = [("barge.Server", "configuration", [])]
        for name in sorted(set(self._entity_types) - {None}):
            rows.append(
                (
                    name,
                    choice(["entity", "entity", "task"]),
                    generate_property_definitions(self._names),
                )
            )
        for name, fields in self._fields.items():
            if not name.startswith("ferry."):
                rows.append(
                    (
                        name,
                        "task",
                        generate_property_definitions([None, "type", *sorted(fields)]),
                    )
                )
        return rows
