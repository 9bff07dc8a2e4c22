"""Tests that compare suffix sorting and substring deduplication with brute-force implementations."""

from collections import Counter
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support.tables import assert_rows_equal
from typeshift.llm import jobs, substring_dedup
from typeshift.llm.substring_dedup import remove_repeats, with_deduplicated_text
from typeshift.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray([1]) * len(text)
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                keep_mask[i : i + window] = bytes(window)
        removed_runs = (
            [*run]
            for is_kept, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not is_kept
        )
        spans = tuple((run[0], run[-1] + 1) for run in removed_runs)
        yield doc_id, len(text), spans, bytes(compress(text, keep_mask))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([b"\0", b"a", b"ab", b"\xff"]), st.integers(1, 150)),
        max_size=6,
    ),
    st.integers(1, 3),
    st.sampled_from([20, 10_000]),
)
def test_concatenated_buckets_equal_suffix_array(runs, step, max_bucket_size):
    data = b"".join(pattern * repeats for pattern, repeats in runs)
    positions = np.arange(0, len(data), step)
    buckets = list(
        SuffixSorter(np.frombuffer(data, np.uint8)).buckets(positions, max_bucket_size)
    )
    assert all(len(bucket) <= max_bucket_size for bucket in buckets)
    expected = sorted(positions, key=lambda offset: data[offset:])
    assert [offset for bucket in buckets for offset in bucket] == expected


def test_matches_brute_force_with_skewed_anchors_and_edge_cases(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 300)
    footer = generate_text(0, 30)
    shared = "The first forty bytes of this are shared"
    texts = [
        generate_text(n, 20) + footer[: 15 + 2 * n] + generate_text(99 + n, 9)
        for n in range(1, 80)
    ]
    texts += [f"<{shared}>", f"[{shared}]", f"({shared[1:]})", shared[:20], shared[20:]]
    texts += ["ab" * 20 + "a", "cd" * 21, "é" * 30 + "ü", generate_text(200, 20_000)]
    texts += [generate_text(201, 50)] * 40
    rows = with_edge_case_rows(texts)
    actual = remove_repeats(
        documents(spark, rows), window=40, anchor_bytes=400
    ).collect()
    actual = [(*row[:2], tuple(map(tuple, row.spans)), row.remaining) for row in actual]
    assert_rows_equal(actual, brute_force(rows, 40))


def test_deduplication_preserves_valid_utf8_and_other_columns(spark):
    # The accented characters share their first or last UTF-8 byte with those in the other text.
    rows = [
        (1, "aé0123456789é!"),
        (2, "bũ0123456789è?"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
    ]
    expected = [(1, "a!"), (2, "b?"), (4, None), (5, "")]
    deduplicated_df = with_deduplicated_text(documents(spark, rows), window=10)
    assert_rows_equal(
        deduplicated_df, [(*row, None, *CONFLICTING_COLUMN_NAMES) for row in expected]
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_repeated_passages_job_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in brute_force(
            [*zip(table["doc_id"], table["text"])], 200
        )
    ]
    assert_rows_equal(jobs.repeated_passages(spark, sample_dir), expected)
