"""Tests for recovering unreadable payloads. All corrupt payloads are synthetic."""

import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.tables import assert_rows_equal, write_export
from typeshift import (
    DOCUMENT_TABLES,
    Mapping,
    RetypeDocuments,
    apply_migration,
    cli,
    open_snapshot,
)
from typeshift.errors import RepositoryError
from typeshift.functions.codecs import Codec
from typeshift.functions.salvage import build_fallback_table, salvage

LATIN1_FALLBACK = build_fallback_table("latin-1")
OBJECT = '{"a":"é","n":1.10}'
COMPRESSED_OBJECT = zlib.compress(OBJECT.encode())
PAYLOAD_WITH_ALL_DEFECTS = zlib.compress(b"[{a:'\xe9',n:1.10}]")[:-1]


@pytest.mark.parametrize(
    ("blob", "codec", "methods"),
    [
        (OBJECT.encode(), Codec.ZLIB, "codec"),
        (COMPRESSED_OBJECT, Codec.PLAIN, "codec"),
        (COMPRESSED_OBJECT[:-3], Codec.ZLIB, "stream"),
        (COMPRESSED_OBJECT[:-4] + b"\0\0\0\0", Codec.ZLIB, "stream"),
        (COMPRESSED_OBJECT + b"\0", Codec.ZLIB, "stream"),
        (OBJECT.encode("latin-1"), Codec.PLAIN, "charset"),
        (f" [{OBJECT}] ".encode(), Codec.PLAIN, "unwrap"),
        (
            "/* { */ {a : 'é', // \"\n 'n' /**/: 1.10} # end".encode(),
            Codec.PLAIN,
            "lenient",
        ),
        (PAYLOAD_WITH_ALL_DEFECTS, Codec.PLAIN, "codec,stream,charset,lenient,unwrap"),
    ],
)
def test_reports_applied_repair_methods(blob, codec, methods):
    result = salvage(blob, codec, LATIN1_FALLBACK)
    assert (result["status"], result["methods"], result["json"]) == (
        "repaired",
        methods,
        OBJECT,
    )


def test_string_contents_are_not_parsed_as_syntax():
    text = r"""{url: 'http://x/*#', 'it\'s': 'a "b": é\\', "k": "c: 'd' // e", true: null}"""
    expected = (
        r"""{"url":"http://x/*#","it's":"a \"b\": é\\","k":"c: 'd' // e","true":null}"""
    )
    assert salvage(text.encode(), Codec.PLAIN, LATIN1_FALLBACK)["json"] == expected


@pytest.mark.parametrize(
    "text",
    [
        '{"a":1',
        "{a:b}",
        '{"a":1,}',
        '{"a":NaN}',
        "[{},{}]",
        "[[{}]]",
        "{}{}",
        "{} /*",
        "{a:1/**/2}",
    ]
    + ["\ufeff{}", " ", "'\\" * 50_000, '"\\' * 50_000, "/* " * 50_000, "a" * 100_000],
    ids=lambda text: ascii(text[:12]),
)
def test_unrepairable_text_is_returned_unchanged_as_partial(text):
    result = salvage(text.encode(), Codec.PLAIN, LATIN1_FALLBACK)
    assert result == {"status": "partial", "methods": "", "text": text}


@pytest.mark.parametrize(
    "blob",
    [None, b"", b"\xc3", COMPRESSED_OBJECT[:2], b"x\x9c\xff", zlib.compress(b"")],
)
def test_payload_without_recoverable_text_is_marked_lost(blob):
    assert salvage(blob, Codec.ZLIB, LATIN1_FALLBACK) == {"status": "lost"}


@given(st.text(min_size=1), st.integers(2, 200))
def test_truncated_stream_recovers_text_prefix(text, length):
    result = salvage(zlib.compress(text.encode())[:length], Codec.ZLIB, LATIN1_FALLBACK)
    assert text.startswith(result.get("text", "")) and "charset" not in result.get(
        "methods", ""
    )


@pytest.mark.parametrize("text", ["x", "all before the damage " * 10_000], ids=len)
def test_recovers_all_text_before_stream_corruption(text):
    compressor = zlib.compressobj()
    blob = (
        compressor.compress(text.encode())
        + compressor.flush(zlib.Z_FULL_FLUSH)
        + b"\xff" * 9
    )
    result = salvage(blob, Codec.ZLIB, LATIN1_FALLBACK)
    assert result == {"status": "partial", "methods": "stream", "text": text}


@pytest.mark.parametrize("charset", ["no-such", "utf-16", "utf-8", "cp037"])
def test_rejects_unsupported_fallback_charset(charset):
    with pytest.raises(RepositoryError):
        build_fallback_table(charset)


def test_payloads_repaired_by_cli_can_be_migrated(spark, tmp_path):
    blobs = [
        zlib.compress(b'{ "kept": 1 }', 1),
        b'{"cost":"\x80\x81"}',
        COMPRESSED_OBJECT[:12],
        None,
    ]
    tables = dict.fromkeys(DOCUMENT_TABLES, []) | {
        "configurations": [(key, "A", blob) for key, blob in enumerate(blobs)],
        "archive_releases": [("R", COMPRESSED_OBJECT)],
    }
    path_args = [
        "--source",
        write_export(tmp_path / "in", tables),
        "--target",
        f"{tmp_path}/out",
    ]
    assert cli.main(["salvage", "--charset", "cp1252", *path_args]) == 0

    snapshot = open_snapshot(spark, tmp_path / "out")
    expected_blobs = list(blobs)
    expected_blobs[1] = zlib.compress('{"cost":"€\x81"}'.encode())
    assert_rows_equal(
        snapshot["configurations"].drop("type"), enumerate(expected_blobs)
    )
    assert_rows_equal(snapshot["archive_releases"], [("R", OBJECT.encode())])
    expected_audit_rows = [
        *zip(["repaired", "partial", "lost"], blobs[1:]),
        ("repaired", COMPRESSED_OBJECT),
    ]
    assert_rows_equal(
        snapshot["salvaged_payloads"].select("status", "original"), expected_audit_rows
    )
    mapping = Mapping.of(RetypeDocuments("A", "B"))
    migration = apply_migration(snapshot.read("configurations"), mapping)
    assert_rows_equal(migration.failures.select("row_key"), ["2", "3"])
