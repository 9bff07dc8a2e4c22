"""Tests for the bin packing LP against known optima, and for lossless sequence packing."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_text, with_edge_case_rows, words_of
from tests.support.tables import assert_rows_equal
from typeshift.llm import jobs, packing
from typeshift.llm.configuration_lp import (
    find_best_configuration,
    plan_bins,
    solve_knapsack,
    solve_configuration_lp,
)
from typeshift.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from typeshift.llm.tokenizing import ID_TYPE, count_tokens, tokenizer_path
from typeshift.runtime import create_local_table


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(2, 20), st.integers(0, 9), min_size=1, max_size=4))
def test_knapsack_matches_brute_force_optimum(items):
    sizes, values = np.array(list(items.items())).T
    best_value = max(
        counts @ values
        for counts in product(*map(range, 20 // sizes + 1))
        if counts @ sizes <= 20
    )
    prices = np.bincount(sizes, values, 21)
    selected_sizes = list(
        find_best_configuration(prices, solve_knapsack(prices), [20] * 21).elements()
    )
    assert prices[selected_sizes].sum() == best_value and sum(selected_sizes) <= 20
    assert set(
        find_best_configuration(prices, solve_knapsack(prices), [1] * 21).values()
    ) <= {1}


@settings(deadline=None, max_examples=40)
@given(
    st.dictionaries(st.integers(1, 100), st.sampled_from([1, 2, 7, 10**9]), max_size=12)
)
def test_plan_assigns_each_item_exactly_once(counts):
    plan = plan_bins(np.array([counts.get(length, 0) for length in range(101)]))
    assigned_counts = Counter()
    for configuration, n_bins in plan.items():
        assert 0 < sum(configuration) <= 100
        assigned_counts.update(
            {
                length: n_per_bin * n_bins
                for length, n_per_bin in Counter(configuration).items()
            }
        )
    assert assigned_counts == counts


def test_lp_outperforms_best_fit_decreasing_worst_case():
    """Best-fit decreasing needs 11/9 of the optimal bin count on this input (Johnson, 1973)."""
    demand = np.bincount(
        [230, 260, 270, 510], [12_000, 6_000, 6_000, 6_000], 1_001
    ).astype(int)
    solution = solve_configuration_lp(demand)
    covered_demand = sum(
        n_bins * np.bincount(configuration, None, 1_001)
        for configuration, n_bins in solution.items()
    )
    assert (covered_demand >= demand - 1e-3).all() and solution.total() <= 9_000 * 1.05
    assert plan_bins(demand).total() <= 9_000 * 1.02


def test_plan_distinguishes_lengths_that_differ_by_one():
    """Only some triples of these lengths fit in a bin. Best fit alone needs over 22,000 bins."""
    demand = np.zeros(4_097, int)
    demand[1_333:1_398] = 1_000
    assert plan_bins(demand).total() <= 21_700


def test_plan_pairs_small_items_with_large_items():
    """Four length-25 items fill a bin exactly, but packing those first uses 25% more bins."""
    assert (
        plan_bins(np.bincount([25, 51], [1_000, 1_000], 101).astype(int)).total()
        <= 1_010
    )


def test_small_plans_are_close_to_brute_force_optimum():
    @cache
    def compute_min_bins(items, free_space=0):
        choices = ((items[:i] + items[i + 1 :], item) for i, item in enumerate(items))
        costs = (
            (
                compute_min_bins(rest, free_space - item)
                if item <= free_space
                else 1 + compute_min_bins(rest, 40 - item)
            )
            for rest, item in choices
        )
        return min(costs, default=0)

    cases = np.sort(np.random.default_rng(0).integers(5, 28, (100, 9)))
    excess_bins = [
        plan_bins(np.bincount(sizes, None, 41)).total() - compute_min_bins(tuple(sizes))
        for sizes in cases
    ]
    assert set(excess_bins) <= {0, 1} and sum(excess_bins) <= 2


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_counts_match_reference_tokenizer(spark, name):
    ids, texts = zip(*with_edge_case_rows([generate_text(0, 5_000)]))
    expected = zip(
        ids, map(len, map(words_of, texts)), map(len, reference_token_ids(name, texts))
    )
    assert_rows_equal(
        count_tokens(documents(spark, [*zip(ids, texts)]), tokenizer_path(name)),
        expected,
    )


def test_sequences_contain_each_token_once_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "BUCKET_PIECES", 7)
    texts = (
        [generate_text(n, n) for n in range(80)]
        + ["a " * n for n in (62, 63, 64, 127)]
        + ["b c"] * 50
    )
    rows, expected = with_edge_case_rows(texts), []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(jobs.WORD_TOKENIZER_FILE, [text for _, text in rows])
    ):
        for chunk_index, start in enumerate(range(0, len(ids) + 1, 64)):
            chunk = np.array([*ids, 1][start : start + 64], ID_TYPE)
            expected.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    tokenizer_file = tokenizer_path(jobs.WORD_TOKENIZER_FILE)
    chunks_df = tokenize_and_chunk(documents(spark, rows), tokenizer_file, capacity=64)
    packed_df = pack_pieces(
        chunks_df.selectExpr("*", "'old' AS offset", "'extra' AS rank"), capacity=64
    )
    packed_rows = packed_df.collect()
    assert_rows_equal(
        (row[:6] for row in packed_rows), ((*chunk, "extra") for chunk in expected)
    )

    by_sequence = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        by_sequence[row.sequence_id].append(row)
    assert len(by_sequence) <= sum(row.length for row in packed_rows) // 64 + 2
    for sequence_id, ids, offsets in assemble_sequences(packed_df).collect():
        *expected_offsets, total_length = accumulate(
            (row.length for row in by_sequence[sequence_id]), initial=0
        )
        assert (offsets, ids) == (
            expected_offsets,
            b"".join(row.ids for row in by_sequence[sequence_id]),
        )
        assert total_length <= 64


def test_empty_input_returns_empty_result(spark, sample_dir):
    assert jobs.packed_sequences(spark, sample_dir, documents(spark, [])).isEmpty()


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = create_local_table(
        spark, [(1, 0, 5000), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(chunks_df)


def test_job_sequence_count_is_within_one_of_lower_bound(spark, sample_dir):
    packed_df = jobs.packed_sequences(spark, sample_dir)
    stats_df = packed_df.selectExpr(
        "count(DISTINCT sequence_id)", "ceil(sum(length) / 4096)"
    )
    n_sequences, lower_bound = stats_df.first()
    assert n_sequences <= lower_bound + 1


def test_job_checksums_match_reference_token_ids(spark, sample_dir):
    rows = with_edge_case_rows([generate_text(0, 5_000)])
    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(jobs.WORD_TOKENIZER_FILE, [text for _, text in rows])
    ):
        tokens, starts = np.array([*ids, 1], "<u4"), range(0, len(ids) + 1, 4_096)
        expected += [
            (doc_id, start, zlib.crc32(tokens[start : start + 4_096]))
            for start in starts
        ]
    packed_df = jobs.packed_sequences(spark, sample_dir, documents(spark, rows))
    assert_rows_equal(packed_df.select("doc_id", "start", "ids_crc32"), expected)
