"""Unit tests for lossless JSON, codecs, value parsing and conversion, and the five field edits."""

import zlib
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import brute_force
from typeshift import (
    AddField,
    DropField,
    Kind,
    MappingError,
    RenameField,
    SetValue,
    StringToList,
)
from typeshift.functions.codecs import Codec, diagnose_blob, encode_blob, read_text
from typeshift.functions.edits import ConversionFailed
from typeshift.functions.jsontext import (
    escape_surrogates,
    parse,
    parse_without_recursion,
    stored_form,
    write_without_recursion,
)
from typeshift.functions.values import FIELD_KINDS, convert, parse_constant

NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,40})(\.[0-9]{1,9})?([eE][-+]?[0-9]{1,2})?", fullmatch=True
)
VALUES = st.recursive(
    st.none() | st.booleans() | st.text() | NUMBERS.map(brute_force.NumberLiteral),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=10,
)


@given(VALUES)
def test_compact_json_round_trip(value):
    text = brute_force.dumps(value)
    assert stored_form(parse(text)) == text


@pytest.mark.parametrize(
    ("text", "stored"),
    [
        ('{ "b" : 1.10,\n "a" : [ 1e2, -0, null ] }', '{"b":1.10,"a":[1e2,-0,null]}'),
        ('{"a":1,"b":2,"a":3}', '{"a":3,"b":2}'),
        (r'"\u00e9\/\u001F\u000a\ud83d\ude00"', '"\xe9/\\u001f\\n\U0001f600"'),
        (r'"half a pair \ud83d"', r'"half a pair \ud83d"'),
        pytest.param("9" * 5000, "9" * 5000, id="huge integer"),
        pytest.param(
            "[" * 2000 + "]" * 2000, "[" * 2000 + "]" * 2000, id="deep nesting"
        ),
    ],
)
def test_stored_form(text, stored):
    assert stored_form(parse(text)) == stored
    assert (
        escape_surrogates(write_without_recursion(parse_without_recursion(text)))
        == stored
    )


@given(
    st.lists(
        st.sampled_from([*"[]{},: \n", '"a"', '"b"', '"a":', "1.50", "null", "{}", "x"])
    )
)
def test_iterative_parser_matches_default_parser(tokens):
    def try_round_trip(deserialize, serialize, text):
        try:
            return [
                serialize(deserialize(text), sort_keys) for sort_keys in (False, True)
            ]
        except ValueError:
            return None

    for template in ("%s", "[%s]", '{"b":[1,{}],%s}', '[{"b":0,"a":%s},2]'):
        text = template % "".join(tokens)
        iterative_result = try_round_trip(
            parse_without_recursion, write_without_recursion, text
        )
        assert iterative_result == try_round_trip(parse, stored_form, text)


@pytest.mark.parametrize(
    "text", ["2025-03-01X17:30", "0001-01-01T00:00:00+01:00", "20250301"]
)
def test_malformed_dates_are_rejected(text):
    with pytest.raises(MappingError):
        parse_constant(text, Kind.DATE)


@pytest.mark.parametrize(
    "text", ["NaN", "-Infinity", "{a:1}", "[1,]", "01", "{}{}", '"\t"', ""]
)
def test_nonstandard_json_is_rejected(text):
    with pytest.raises(ValueError):
        parse(text)


@given(st.text(min_size=1), st.sampled_from(Codec))
def test_codec_round_trip(text, codec):
    assert read_text(encode_blob(text, codec), codec) == ("ok", text)


# The corrupt blobs below are synthetic.
@pytest.mark.parametrize(
    ("blob", "status"),
    [
        (None, "missing"),
        (b"", "missing"),
        (b"{}", "bad_compression"),
        (zlib.compress(b"{}")[:-1], "bad_compression"),
        (zlib.compress(b"{}") + b"x", "bad_compression"),
        (zlib.compress(b'"\xe9"'), "bad_encoding"),
        (zlib.compress(b""), "bad_json"),
        (zlib.compress(b"[]"), "not_object"),
        (zlib.compress(b"{}"), "ok"),
    ],
)
def test_diagnose_blob_status(blob, status):
    assert diagnose_blob(blob, Codec.ZLIB)[0] == status


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        (" x ", Kind.STRING, " x "),
        ("TRUE", Kind.BOOLEAN, True),
        ("yes", Kind.BOOLEAN, False),
        ("+007", Kind.INTEGER, 7),
        ("-2147483648", Kind.INTEGER, -(2**31)),
        (
            "2020-01-02 12:30:00.250",
            Kind.DATE,
            datetime(2020, 1, 2, 12, 30, 0, 250_000),
        ),
        ("2020-01-02T12:30:00+02:00", Kind.DATE, datetime(2020, 1, 2, 10, 30)),
    ],
)
def test_parse_constant(text, kind, value):
    assert parse_constant(text, kind) == value


@pytest.mark.parametrize(
    ("text", "kind"),
    [
        *(
            (text, Kind.INTEGER)
            for text in ("2147483648", " 7", "7\n", "1.0", "1_0", "\u0663", "")
        ),
        ("next week", Kind.DATE),
        ("2021-02-30", Kind.DATE),
        ("[]", Kind.OBJECT),
        ("{}", Kind.LIST),
    ],
)
def test_malformed_constants_are_rejected(text, kind):
    with pytest.raises(MappingError):
        parse_constant(text, kind)


@given(VALUES | st.sampled_from(["True", "-12", ["7"]]), st.sampled_from(FIELD_KINDS))
def test_conversions_match_exact_arithmetic(value, kind):
    parsed = parse(brute_force.dumps(value))
    try:
        expected = brute_force.dumps(brute_force.converted(value, kind.value))
    except brute_force.ConversionError:
        with pytest.raises(ValueError):
            convert(parsed, kind)
    else:
        assert stored_form(convert(parsed, kind)) == expected


@pytest.mark.parametrize(
    ("number", "integer"),
    [
        ("-2.9", "-2"),
        ("1.5e2", "150"),
        ("2147483648", "-2147483648"),
        ("1e999999999", "0"),
    ],
)
def test_integer_conversion_truncates_and_wraps_on_overflow(number, integer):
    assert convert(parse(number), Kind.INTEGER).literal == integer


@pytest.mark.parametrize(
    ("before", "edit", "after"),
    [
        ('{"a":1}', AddField("a.b", "{ }", Kind.OBJECT), '{"a":1,"a.b":{}}'),
        ('{"a":null,"b":{"a":1}}', DropField("a"), '{"b":{"a":1}}'),
        ('{"a":7,"z":0}', RenameField("a", "b", Kind.STRING), '{"z":0,"b":"7"}'),
        ('{"b":1,"z":0,"a":7}', RenameField("a", "b", Kind.STRING), '{"b":"7","z":0}'),
        ('{"a":"7","z":0}', RenameField("a", "a", Kind.INTEGER), '{"z":0,"a":7}'),
        ('{"a":null,"z":0}', SetValue("a", " \t", Kind.OBJECT), '{"z":0,"a":{}}'),
        ('{"a":1}', SetValue("a", "", Kind.LIST), '{"a":[]}'),
        ('{"p":{"a":1},"z":0}', DropField("a", within=("p",)), '{"p":{},"z":0}'),
        ('{"a":" x,y "}', StringToList("a"), '{"a":[" x,y "]}'),
        (r'{"a":" \t\u0001"}', StringToList("a"), '{"a":[]}'),
        ('{"a":"\xa0"}', StringToList("a"), '{"a":["\xa0"]}'),
    ],
)
def test_edits_produce_expected_json(before, edit, after):
    fields = parse(before)
    assert edit.apply(fields)
    assert stored_form(fields) == after


@pytest.mark.parametrize(
    "edit",
    [
        AddField("a", "1", Kind.INTEGER),
        DropField("A"),
        DropField("a", within=("a",)),
        RenameField("b", "a", Kind.STRING),
        SetValue("b", "x", Kind.STRING),
        StringToList("b"),
    ],
)
def test_skipped_edit_is_noop(edit):
    fields = {"a": None}
    assert not edit.apply(fields)
    assert fields == {"a": None}


def test_conversion_error_includes_field_name_and_value():
    with pytest.raises(ConversionFailed) as exc_info:
        StringToList("a").apply({"a": ["x", "y"]})
    assert (exc_info.value.name, exc_info.value.value) == ("a", ["x", "y"])


def test_nested_edit_does_not_mutate_shared_constant():
    add_field = AddField("p", '{"a":true}', Kind.OBJECT)
    first, second = {}, {}
    add_field.apply(first)
    DropField("a", within=("p",)).apply(first)
    add_field.apply(second)
    assert (first, second) == ({"p": {}}, {"p": {"a": True}})
