"""Variant edits using built-in functions produce the same values as JSON text edits."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, from_json, to_json

from tests.support import brute_force
from tests.support.tables import assert_rows_equal, read_export
from typeshift import AddField, DropField, Kind, RenameField, SetValue, StringToList
from typeshift.functions.codecs import Codec
from typeshift.functions.values import FIELD_KINDS
from typeshift.jobs.payloads import variant_script_edits
from typeshift.operators.json_fields import edit_fields
from typeshift.operators.variant_fields import edit_variant_fields, parse_payloads
from typeshift.runtime import create_local_table

VALUES = r"""
    null true false 0 -0 -0.0 7 1.10 1e2 -2.9E+0 1e-3 1E40 4294967297 -2147483649.5
    123456789012345678901234567890 0.10000000000000000001 "" "\t" "\u00a0" "TRUE" "7" "+007" "7\n"
    "2147483648" "1.5" "null" "[" "{" "é\"\\1.10" [] [[true]] [1.50] ["5"] [1,2] [[1],2] [null] [[]]
    [{}] {} {"v":1.50,"v":"8"} {"n":{"v":2.50,"x":null}} {"n":7}
""".split()
# Synthetic payloads that cannot be parsed as a JSON object.
UNREADABLE = [
    None,
    b"",
    b"[{}]",
    b"{}{}",
    b"{},{}",
    b'{"v":',
    b'{"v":NaN}',
    b'{"v":"\xe9"}',
]
EDITS = [
    *([RenameField("v", "w", kind)] for kind in FIELD_KINDS),
    [StringToList("v"), DropField("a.b"), DropField("absent")],
    [AddField("v", "1", Kind.INTEGER), AddField("new", '{"k":[0.5]}', Kind.OBJECT)],
    [SetValue("v", " ", Kind.LIST), SetValue("w", "it's", Kind.STRING)],
    [
        RenameField("v", "w", Kind.LIST),
        RenameField("w", "w", Kind.STRING),
        StringToList("a.b"),
    ],
    [
        RenameField("v", "x", Kind.STRING, within=("v", "n")),
        DropField("v", within=("v",)),
    ],
]


def normalize_json(text):
    """Normalize key order and number formatting so JSON strings can be compared."""

    def normalize_number(literal):
        return ["number", str(Decimal(literal).as_integer_ratio())]

    value = json.loads(
        text or "null", parse_int=normalize_number, parse_float=normalize_number
    )
    return json.dumps(value, sort_keys=True)


@pytest.fixture(scope="module")
def payloads(spark):
    texts = [
        f'{{"type":"T","w":1,"v":{value},"a.b":{{}}}}'.encode() for value in VALUES
    ]
    texts += [b"{}", b' {"type": ["T"], "v": 1, "v": 2} ', *UNREADABLE]
    raw_df = create_local_table(
        spark, list(enumerate(texts)), "id int, content binary"
    ).coalesce(1)
    return raw_df, parse_payloads(raw_df)


@pytest.mark.parametrize(
    ("edits", "where_type"), [*((e, None) for e in EDITS), (EDITS[0], "T")]
)
def test_variant_edits_match_json_text_edits(payloads, edits, where_type):
    raw_df, parsed_df = payloads
    text_df = edit_fields(raw_df, edits, where_type=where_type, codec=Codec.PLAIN)
    variant_df = edit_variant_fields(parsed_df, edits, where_type=where_type)
    variant_df = variant_df.withColumn(
        "json", expr("if(status = 'ok', to_json(fields), NULL)")
    )
    columns = ("id", "status", "failed_field", "n_applied", "n_skipped", "json")
    results = (df.select(*columns).collect() for df in (variant_df, text_df))
    assert_rows_equal(
        *([(*row[:-1], normalize_json(row.json)) for row in rows] for rows in results)
    )


def test_failed_row_is_unchanged_and_original_number_literals_are_optional(spark):
    raw_df = create_local_table(
        spark, [('{"a":1.10,"b":"x"}',), ('{"a":1.10}',)], "json string"
    )
    parsed_df = raw_df.select(from_json("json", "map<string,variant>").alias("fields"))
    edits = [RenameField("a", "c", Kind.STRING), RenameField("b", "b", Kind.INTEGER)]
    edited_df = edit_variant_fields(parsed_df, edits).select(
        "failed_field", to_json("fields")
    )
    assert_rows_equal(edited_df, [("b", '{"a":1.1,"b":"x"}'), (None, '{"c":"1.1"}')])


def test_job_matches_brute_force_and_uses_no_python_udfs(spark, data_dir, capsys):
    renames = "ferryServer server string, pollSeconds pollEvery integer, "
    renames += "undoOnError undoOnFailure boolean, budget budgetText string"
    edits = [
        {
            "verb": "updatename",
            "name": old,
            "newName": new,
            "valueDataType": f"{kind}_value",
        }
        for old, new, kind in map(str.split, renames.split(","))
    ] + [
        {
            "verb": "create",
            "name": "failureCount",
            "value": "0",
            "valueDataType": "integer_value",
        },
        {
            "verb": "updatevalue",
            "name": "overrides",
            "newValue": "",
            "valueDataType": "json_value",
        },
        {"verb": "updatekind", "name": "watchers"},
        {"verb": "delete", "name": "extraProps"},
    ]

    def compute_expected_result(script):
        edited, n_applied = dict(script), 0
        for edit in edits:
            try:
                n_applied += brute_force.apply_edit(edited, edit)
            except brute_force.ConversionError:
                return edit["name"], None, normalize_json(brute_force.dumps(script))
        return None, n_applied, normalize_json(brute_force.dumps(edited))

    table, expected = "archive_releases", []
    for row in read_export(data_dir)[table]:
        root = brute_force.document(table, row)
        for phase_no, path, task in brute_force.iter_tasks(table, root, deep=False):
            script = brute_force.get_script(task)
            if brute_force.get_string(script, "type") == "ferry.ShipTask":
                expected.append(
                    (
                        row["release_id"],
                        phase_no,
                        *path,
                        *compute_expected_result(script),
                    )
                )
    result_df = variant_script_edits(spark, data_dir)
    actual_df = result_df.select(
        "release_id", "phase_no", "task_no", "failed_field", "n_applied", "json"
    )
    assert expected
    assert_rows_equal(
        [(*row[:-1], normalize_json(row.json)) for row in actual_df.collect()], expected
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
