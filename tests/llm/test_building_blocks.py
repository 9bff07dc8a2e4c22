"""Tests for helpers shared by multiple operators."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, sort_array

from tests.llm.corpus import words_of
from typeshift.llm.arrays import SortedHashTable
from typeshift.llm.components import find_roots
from typeshift.llm.exchange import serialize_items, deserialize_items
from typeshift.llm.execution import iter_text_slices
from typeshift.llm.words import split_words
from typeshift.runtime import create_local_table

TEXTS = st.lists(st.text(" \n\t\x00aAbé", max_size=40), min_size=1)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_word_hashes_match_iff_words_are_equal(texts, lower):
    actual = split_words(pa.array(["skipped", *texts]).cast(pa.binary())[1:], lower)
    expected = [words_of(text, lower) for text in texts]
    assert actual.counts.tolist() == list(map(len, expected))
    words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(words, actual.hashes)))
        == len(set(words))
        == len(set(actual.hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 100))
def test_slices_preserve_texts_and_have_bounded_size(texts, max_bytes):
    batch = pa.record_batch([pa.array(texts).cast(pa.binary())], ["text"])
    slices = [part["text"].to_pylist() for part in iter_text_slices([batch], max_bytes)]
    assert sum(slices, []) == batch["text"].to_pylist()
    assert all(sum(map(len, part[1:])) <= max_bytes for part in slices)


def test_sorted_hash_table_returns_default_for_missing_keys():
    lookup_keys = np.array([9, 0, 5, 2**64 - 1, 5], np.uint64)
    assert SortedHashTable.of(lookup_keys[[0, 2]], np.array([1, 2]), -1)[
        lookup_keys
    ].tolist() == [1, -1, 2, -1, 2]
    assert (
        SortedHashTable.of(lookup_keys[:0], np.zeros(0), -1)[lookup_keys].tolist()
        == [-1] * 5
    )


@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)] * 3)))
def test_item_serialization_round_trips(columns):
    items = np.array(columns, np.int64).reshape(-1, 3).T
    assert deserialize_items(serialize_items(items)).tolist() == items.tolist()


def test_finds_connected_components_when_edges_span_tasks(spark):
    chain = [(n, n + 1) for n in range(100)]
    star = [(1_000, 1_001 + n) for n in range(150)]
    pairs = [(-n, -n - 1) for n in range(1, 60, 2)]
    edges = random.Random(0).sample(chain + star + pairs + pairs + [(7, 7)], k=311)
    roots_df = find_roots(
        create_local_table(spark, edges, "node long, other long"), task_links=80
    )
    components = (
        roots_df.groupBy("root").agg(sort_array(collect_list("node"))).collect()
    )
    expected = [list(range(101)), list(range(1_000, 1_151)), *map(sorted, pairs)]
    assert sorted(nodes for _, nodes in components) == sorted(expected)
