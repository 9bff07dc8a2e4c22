"""Tests for Merkle manifest construction, verification and diffing against a Python reference."""

import pytest
from pyspark.sql.functions import array, col, get, lit, reverse

from tests.llm import merkle
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    with_edge_case_rows,
)
from tests.support.tables import assert_rows_equal
from typeshift.llm.manifest import (
    MerkleTreeShape,
    build_manifest,
    compare_manifests,
    verify_copy,
    verify_texts,
)
from typeshift.runtime import create_local_table

SMALL_BLOCKS = MerkleTreeShape(3, 2)


def table(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    extra_columns = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return create_local_table(spark, rows, schema).selectExpr("*", *extra_columns)


@pytest.fixture(scope="module")
def rows():
    """Return rows for one large source with edge cases and others sized near powers of three."""
    text_rows = with_edge_case_rows(
        [generate_text(0, 50_000), *(generate_text(n, 5) for n in range(70))]
    )
    rows = [
        (doc_id, "hot", None, text and len(text) or None, text)
        for doc_id, text in text_rows
    ]
    source_sizes = {None: 1, "": 2, "a": 3, "B": 4, "￿": 9, "\U0001f600": 10, "é": 28}
    for source, size in source_sizes.items():
        rows += [(997 * n % 101, source, "en", 1, "x") for n in range(size)]
    return rows


@pytest.mark.parametrize(
    "shape", [MerkleTreeShape(), SMALL_BLOCKS, MerkleTreeShape(2, 3)]
)
def test_digests_and_proofs_match_reference(spark, no_broadcast, rows, shape):
    actual = build_manifest(table(spark, rows), shape=shape).collect()
    expected = [
        (*row[:2], merkle.leaf(row), subroot, root, repr(proof))
        for row, subroot, root, proof in merkle.build_expected_manifest(
            rows, shape.arity
        )
    ]
    assert_rows_equal(
        [(*row[:-1], repr(list(map(tuple, row.proof)))) for row in actual], expected
    )


def test_single_document_leaf_equals_root(spark):
    (entry,) = build_manifest(table(spark, [(None,) * 5]), shape=SMALL_BLOCKS).collect()
    assert (entry.leaf, entry.subroot, entry.root) == (merkle.digest("-----"),) * 3
    assert entry.proof == []


def test_only_unmodified_text_passes_verification(spark):
    text_pairs = [("a", "a"), ("a", "A"), (None, None), (None, ""), ("", None)]
    docs_df = table(
        spark, [(n, "s", "en", 1, text) for n, (text, _) in enumerate(text_pairs)]
    )
    received_col = get(
        array(*(lit(text) for _, text in text_pairs)), col("doc_id").cast("int")
    )
    actual_df = verify_texts(
        docs_df.withColumn("received", received_col), "received", SMALL_BLOCKS
    )
    expected = [
        (n, original == received) for n, (original, received) in enumerate(text_pairs)
    ]
    assert_rows_equal(actual_df.select("doc_id", "verified"), expected)


def test_verify_copy_uses_trusted_root_despite_tampered_manifest(spark):
    rows = [(n, "s", "en", 1, f"text {n}") for n in range(5)]
    copied_rows = [
        rows[0],
        rows[0],
        (1, "s", "de", 1, "text 1"),
        (2, "s", "en", 1, "forged"),
        rows[4],
    ]
    manifest_df = build_manifest(table(spark, rows), shape=SMALL_BLOCKS)
    tampered_df = manifest_df.replace(
        merkle.leaf(rows[2]), merkle.leaf(copied_rows[3]), "leaf"
    )
    actual_df = verify_copy(
        table(spark, copied_rows),
        tampered_df,
        merkle.build_expected_manifest(rows)[0][2],
    )
    assert_rows_equal(
        actual_df, [(0, True), (0, True), (1, False), (2, False), (4, True)]
    )


def listed(spark, rows):
    """Build a manifest DataFrame without proofs using the reference implementation."""
    entries = [
        (*row[:2], merkle.leaf(row), subroot, 7)
        for row, subroot, *_ in merkle.build_expected_manifest(rows)
    ]
    schema = "doc_id long, source string, leaf string, subroot string, sign int"
    return create_local_table(spark, entries, schema)


def test_diff_reports_only_added_changed_and_removed_rows(spark, no_broadcast, rows):
    duplicate_row = 5, "new", "en", 1, "x"
    before = [duplicate_row, (None, None, "en", 0, None), (900, "a", "en", 1, "moves")]
    after = [
        duplicate_row,
        duplicate_row,
        duplicate_row,
        (None, None, "en", 0, ""),
        (900, "z", "en", 1, "moves"),
    ]
    new_manifest_df = build_manifest(table(spark, rows + after), shape=SMALL_BLOCKS)
    expected = [
        ("new", 5, 0, 2, "added"),
        (None, None, 1, 1, "changed"),
        ("a", 900, 1, 0, "removed"),
        ("z", 900, 0, 1, "added"),
    ]
    assert_rows_equal(
        compare_manifests(listed(spark, rows + before), new_manifest_df), expected
    )


def test_diff_skips_leaves_under_matching_subroots(spark, rows):
    manifest_df = listed(spark, rows)
    assert compare_manifests(
        manifest_df, manifest_df.withColumn("leaf", reverse("leaf"))
    ).isEmpty()


def test_diff_against_empty_manifest_reports_all_documents(spark):
    manifest_df = listed(spark, [(1, "s", "en", 1, "x")] * 2)
    assert_rows_equal(
        compare_manifests(manifest_df, manifest_df.limit(0)),
        [("s", 1, 2, 0, "removed")],
    )
    assert compare_manifests(manifest_df.limit(0), manifest_df.limit(0)).isEmpty()


def test_empty_input_returns_empty_manifest(spark):
    assert build_manifest(table(spark, []), shape=SMALL_BLOCKS).isEmpty()


def test_rejects_arity_below_two():
    with pytest.raises(ValueError, match="arity"):
        MerkleTreeShape(arity=1)
