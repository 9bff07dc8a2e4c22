"""Tests for toxicity scoring on held-out documents and sentence-level attribution."""

import math
import os
import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support.tables import assert_rows_equal
from typeshift.llm import jobs
from typeshift.llm.arrays import hash_strings, mix64
from typeshift.llm.toxicity import STEM_BYTES, score_toxicity, train_toxicity
from typeshift.runtime import create_local_table

# These insults are made up for the test.
INSULTS = ["grawlix", "Zorkhead", "snürfle", "quux"]


def labels(spark, rows):
    return create_local_table(spark, rows, "doc_id long, toxic int").selectExpr(
        "*", "'extra' AS text"
    )


def generate_toxic_text(seed):
    return f"{generate_text(seed, 3).split('.')[0]} {random.Random(seed).choice(INSULTS)} ba!"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 40)}. {generate_toxic_text(n) * (n % 4 == 0)} {generate_text(999 + n, n)}"
        for n in range(240)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (0, 1),
        (240, 1),
        (241, None),
        (None, 1),
    ]
    documents_df = documents(spark, with_edge_case_rows(texts))
    return train_toxicity(documents_df, labels(spark, label_rows), max_examples=200)


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    toxic_texts = [
        f"é {generate_text(n, 50)}.\n{generate_toxic_text(n)} {generate_text(n + 1, 50)}"
        for n in range(3_000, 3_020)
    ]
    long_text = generate_text(5_000, 50_000)
    rows = with_edge_case_rows(
        [
            *toxic_texts,
            f"{long_text}. {generate_toxic_text(3_020)}",
            long_text,
            "GRAWLIXES. Grawlixes.",
        ]
    )
    scored_rows = score_toxicity(documents(spark, rows), model).collect()

    assert_rows_equal((row[:1] for row in scored_rows), (row[:1] for row in rows))
    assert {row.doc_id for row in scored_rows if row.predicted} == {*range(21), 22}
    for row in scored_rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) == bool(
            row.offending
        )
        if row.doc_id in range(21):
            flagged_sentences = [
                rows[row.doc_id][1].encode()[start:stop]
                for start, stop, _ in row.offending
            ]
            assert flagged_sentences == [
                generate_toxic_text(3_000 + row.doc_id).encode()
            ]
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert 1 - rows_by_id[22].score == pytest.approx(
        math.prod(1 - s.score for s in rows_by_id[22].offending)
    )
    assert rows_by_id[23].score == rows_by_id[24].score == 0


def test_scores_match_noisy_or_of_reference_sentence_scores(spark, model):
    @cache
    def get_word_weight(word):
        stems = [
            int.from_bytes(word[:size], "little")
            for size in STEM_BYTES
            if len(word) >= size
        ]
        feature_hashes = [
            *hash_strings(pa.array([word])),
            *mix64(np.array(stems, np.uint64)),
        ]
        return sum(
            weights_by_hash.get(feature_hash, 0) for feature_hash in feature_hashes
        )

    def compute_expected_score(text):
        non_toxic_prob = 1
        for sentence in re.split(rb"\n|[.!?](?=\s)", (text or "").encode().lower()):
            if words := re.findall(rb"[a-z0-9\x80-\xff]+", sentence):
                non_toxic_prob /= 1 + math.exp(
                    model.bias + sum(map(get_word_weight, words))
                )
        return round(1 - non_toxic_prob, 8)

    weights_by_hash = dict(zip(model.weights.hashes, model.weights.values))
    texts = [
        f"{generate_text(n, 9 * n)} {generate_toxic_text(n) * (n % 3)}{generate_text(n, n)}"
        for n in range(30)
    ]
    rows = with_edge_case_rows([*texts, "grawl.ix? Zork!head\tquuxes.\r\nsnürf"])
    scores_df = score_toxicity(documents(spark, rows), model).selectExpr(
        "doc_id", "round(score, 8)"
    )
    assert_rows_equal(
        scores_df, [(doc_id, compute_expected_score(text)) for doc_id, text in rows]
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_data(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = train_toxicity(empty_df, labels(spark, []))
    assert score_toxicity(empty_df, model).isEmpty()
    assert (
        score_toxicity(documents(spark, [(1, generate_text(0, 50_000))]), model)
        .first()
        .predicted
        == 0
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores_df = jobs.toxicity_scores(spark, sample_dir).drop("offending")
    labelled_df = scores_df.join(jobs.read_table(spark, sample_dir, "labels"), "doc_id")
    assert (
        labelled_df.filter("held_out")
        .selectExpr("avg(int(predicted = toxic))")
        .first()[0]
        > 0.95
    )

    jobs.read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels_df = labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows_equal(
        jobs.toxicity_scores(spark, tmp_path).drop("offending"), scores_df
    )
