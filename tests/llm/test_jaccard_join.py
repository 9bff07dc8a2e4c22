"""Tests for the tiled Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    brute_force_components,
    documents,
    generate_text,
    run_sql,
    with_edge_case_rows,
    words_of,
)
from tests.support.tables import assert_rows_equal
from typeshift.llm import jaccard_join, jobs
from typeshift.llm.arrays import counts_to_offsets
from typeshift.llm.jaccard_join import join_similar_documents, find_similar_pairs


def shingles(text):
    words = words_of(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def meets_jaccard_threshold(left, right, threshold_pct=75):
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for n in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}-{n}"
    return " ".join(words)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(-4, 4), min_size=1), min_size=1), st.integers(1, 100)
)
def test_signature_collisions_preserve_connected_components(sets, threshold_pct):
    ids = list(range(len(sets)))
    values = np.concatenate(
        [16 * np.array(sorted(shingle_set)) for shingle_set in sets]
    )
    edges = list(
        find_similar_pairs(
            values,
            counts_to_offsets(list(map(len, sets))),
            np.array(ids),
            threshold_pct,
        )
    )
    assert all(
        meets_jaccard_threshold(sets[a], sets[b], threshold_pct) for a, b in edges
    )
    expected, _ = brute_force_components(
        ids, lambda a, b: meets_jaccard_threshold(sets[a], sets[b], threshold_pct)
    )
    assert brute_force_components(ids, lambda a, b: (b, a) in edges)[0] == expected


def test_near_duplicate_cluster_needs_one_intersection_per_member(monkeypatch):
    original_overlap = jaccard_join._overlap
    calls = []
    monkeypatch.setattr(
        jaccard_join,
        "_overlap",
        lambda *sets: calls.append(1) or original_overlap(*sets),
    )
    values = np.concatenate([[*range(50), 100 + n] for n in range(500)])
    edges = list(find_similar_pairs(values, 51 * np.arange(501), np.arange(500), 75))
    assert len(edges) == len(calls) == 499


def test_components_and_degrees_match_brute_force(spark, no_broadcast):
    numbers = [str(n) for n in range(400)]
    texts = [apply_random_edits(generate_text(n % 6, 100), n, n % 5) for n in range(90)]
    texts += [apply_random_edits(generate_text(7, 150), n, n % 7) for n in range(80)]
    # Each consecutive pair has a similarity exactly at or just below the threshold.
    texts += [" ".join(numbers[: size + 4]) for size in (81, 108, 144, 192, 257, 342)]
    texts += [
        generate_text(8, 60) + " " + generate_text(100 + n, 25) for n in range(40)
    ]
    texts += ["two words", "TWO\twords", "words two", "À b", "à b", None]
    texts += [
        generate_text(9, 20_000),
        apply_random_edits(generate_text(9, 20_000), 0, 200),
    ]
    rows = with_edge_case_rows(texts) + [(None, texts[3])]
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text) for _, text in rows]
    component_ids, degrees = brute_force_components(
        ids, lambda a, b: meets_jaccard_threshold(sets[a], sets[b])
    )
    actual_df = join_similar_documents(
        documents(spark, rows), tile_shingles=2_000, count_links=True
    )
    assert_rows_equal(actual_df, zip(ids, map(len, sets), degrees, component_ids))


def test_join_cost_scales_linearly_with_shared_paragraphs(spark, monkeypatch):
    """Each text has ten paragraphs, each shared by about ten texts: too little overlap to match."""
    original_hold = jaccard_join._hold
    assignment_counts = []

    def spy_hold(assignments_df, *args):
        assignment_counts[-1] += assignments_df.count()
        return original_hold(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_hold", spy_hold)
    for size in (300, 1_200):
        paragraphs = [" ".join(f"w{n}-{i}" for i in range(20)) for n in range(size)]
        texts = [" ".join(random.Random(n).sample(paragraphs, 10)) for n in range(size)]
        rows = list(enumerate([*texts, f"{texts[7]} again"]))
        assignment_counts.append(0)
        components_df = join_similar_documents(
            documents(spark, rows), tile_shingles=20_000
        )
        assert_rows_equal(
            components_df.filter("doc_id <> component_id").drop("n_shingles"),
            [(size, 7)],
        )
    assert assignment_counts[1] < 4.5 * assignment_counts[0]


def test_empty_input_returns_empty_result(spark):
    assert join_similar_documents(documents(spark, [])).isEmpty()


def test_job_matches_equivalent_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "near_duplicate_documents")
    assert_rows_equal(jobs.near_duplicate_documents(spark, sample_dir), expected)
