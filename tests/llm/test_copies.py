"""Tests for text deduplication: representative selection and shuffle behavior."""

import re

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import documents
from tests.support.tables import assert_rows_equal
from typeshift.llm import copies
from typeshift.llm.execution import store, select_text_bytes
from typeshift.operators import joins

LEADING_TEXTS = [f"leading {n}" for n in range(300)]
NEAR_DUPLICATE_TEXTS = [f"near copy {n}" for n in range(30)]


@pytest.fixture
def corpus(spark):
    """Return DataFrames of texts, their digests and the cluster representatives' digests.

    All ids are null or duplicated. Null texts are treated as empty.
    """
    rows = [
        (n % 7 or None, text)
        for n, text in enumerate(LEADING_TEXTS + NEAR_DUPLICATE_TEXTS)
    ]
    rows += [(1, LEADING_TEXTS[1])] * 40 + [
        (None, NEAR_DUPLICATE_TEXTS[0]),
        (2, None),
        (3, ""),
        (None, None),
    ]
    texts_df = select_text_bytes(documents(spark, rows)).withColumn(
        "digest", xxhash64("text")
    )
    representatives_df = (
        texts_df.filter("string(text) NOT LIKE 'near%'").select("digest").distinct()
    )
    return texts_df, texts_df.select("digest"), representatives_df


@pytest.mark.parametrize("filter_words", [1, 4, joins.FILTER_WORDS])
def test_deduplicates_texts_regardless_of_filter_saturation(
    monkeypatch, corpus, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    distinct_df, representatives_df = copies.deduplicate_texts(*corpus)
    assert_rows_equal(
        distinct_df.selectExpr("string(text)"),
        [(text,) for text in ["", *LEADING_TEXTS, *NEAR_DUPLICATE_TEXTS]],
    )
    assert_rows_equal(
        representatives_df.selectExpr("string(text)"),
        [(text,) for text in ["", *LEADING_TEXTS]],
    )


def test_shuffles_only_exact_duplicates_in_one_exchange(
    monkeypatch, no_broadcast, corpus
):
    stored_dfs = {}

    def spy_store(df, label):
        stored_dfs[label] = df
        return store(df, label)

    monkeypatch.setattr(copies, "store", spy_store)
    copies.deduplicate_texts(*corpus)
    assert_rows_equal(
        stored_dfs["texts"].selectExpr("string(text)"),
        [("",), (LEADING_TEXTS[1],), (NEAR_DUPLICATE_TEXTS[0],)],
    )
    plan = stored_dfs["texts"]._jdf.queryExecution().executedPlan().toString()
    # Expect one exchange for the texts and one for the digests they are joined to.
    assert len(re.findall(r"Exchange hashpartitioning\(digest", plan)) == 2
