"""Tests that compare the SentencePiece codec with the sentencepiece library."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support.tables import assert_rows_equal
from typeshift.llm import jobs, merge_rounds
from typeshift.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
)
from typeshift.llm.tokenizing import WordCache, tokenizer_path
from typeshift.runtime import create_local_table

PIECES = st.sampled_from(
    [" ", "  ", "▁", "\r", "\n", "a", "the", "é", "\U0001f9ff", "<s>", "1"]
)


@pytest.fixture(scope="module")
def codec():
    codec = SentencePieceCodec(tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))
    codec.cache = WordCache(max_bytes=2_000)
    return codec


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.binary() | (st.text() | st.lists(PIECES).map("".join)).map(str.encode))
)
def test_encode_matches_library_for_arbitrary_bytes(codec, library, texts):
    ids = codec.encode(pa.array([b"skipped", *texts])[1:])
    assert ids.to_pylist() == list(map(library.encode, texts))
    assert codec.decode(ids).to_pylist() == list(map(library.decode, ids.to_pylist()))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2)), st.lists(st.integers(3, 300) | st.integers(3, 31_999))
)
def test_decode_matches_library_for_arbitrary_ids(codec, library, special_ids, ids):
    ids = special_ids + ids + special_ids
    assert codec.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == library.decode(ids)


@pytest.mark.parametrize(
    "letters", ["x", " ", "-", "ab", "ACGT", "etaoin", "=-", "的一\U0001f9ff"]
)
def test_encode_matches_library_for_very_long_words(codec, library, letters):
    random_text = "".join(random.Random(0).choices(letters, k=20_000))
    texts = [random_text, letters * 10_001, "q" + letters * 257 + "q"]
    assert codec.encode(
        pa.array(texts).cast(pa.binary())
    ).to_pylist() == library.encode(texts)


def test_merge_at_end_of_long_word_can_affect_its_start():
    """With synthetic ranks decreasing left to right, an odd-length word's first symbol stays unmerged."""
    n = 5 * merge_rounds.WINDOW + 1
    merges = merge_rounds.Merges.of([(s, s + 1, n - s, n + s) for s in range(n)])
    symbols, _ = merges.apply(np.arange(n), np.array([n]))
    assert symbols.tolist() == [0, *range(n + 1, 2 * n - 1, 2)]


def test_documents_round_trip_without_truncation(spark, codec, library):
    rows = with_edge_case_rows([generate_text(0, 200_000)])
    encoded_df = encode_pieces(documents(spark, rows), codec, decode=True)
    expected = [
        (doc_id, tuple(library.encode(text or "")), text or "") for doc_id, text in rows
    ]
    assert_rows_equal(
        [(doc_id, tuple(ids), text) for doc_id, ids, text in encoded_df.collect()],
        expected,
    )
    assert_rows_equal(
        decode_pieces(encoded_df, codec),
        [(doc_id, text) for doc_id, _, text in expected],
    )


def test_null_ids_decode_to_empty_text(spark, codec):
    ids_df = create_local_table(
        spark, [(1, None), (None, [None, 264])], "doc_id long, ids array<long>"
    )
    assert_rows_equal(decode_pieces(ids_df, codec), [(1, ""), (None, "a")])


def test_empty_input_returns_empty_result(spark, codec):
    assert decode_pieces(encode_pieces(documents(spark, []), codec), codec).isEmpty()


def test_rejects_model_that_normalises_text(monkeypatch):
    original_encode = SentencePieceProcessor.encode
    monkeypatch.setattr(
        SentencePieceProcessor,
        "encode",
        lambda self, text: original_encode(self, text.strip()),
    )
    with pytest.raises(ValueError, match="leaves text as it is"):
        SentencePieceCodec(tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))


def test_round_trip_job_digests_match_library(spark, sample_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "")
        digest_inputs = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in digest_inputs),
        )

    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [build_expected_row(*row) for row in rows]
    assert_rows_equal(jobs.sentence_piece_round_trip(spark, sample_dir), expected)
