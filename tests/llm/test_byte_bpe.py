"""Tests that the byte-level BPE codec matches tiktoken and round-trips losslessly."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support.tables import assert_rows_equal
from typeshift.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from typeshift.llm.jobs import BYTE_BPE_RANKS_FILE, byte_pair_round_trip, read_table
from typeshift.llm.perfect_hash import PerfectHash
from typeshift.llm.tokenizing import ID_TYPE, WordCache, tokenizer_path


@pytest.fixture(scope="module")
def codec():
    codec = BytePairCodec(tokenizer_path(BYTE_BPE_RANKS_FILE))
    codec.cache = WordCache(max_bytes=2_000)
    return codec


@pytest.fixture(scope="module")
def library_ids(codec):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), ID_TYPE
    ).tobytes()


@settings(deadline=None)
@given(st.sets(st.binary(max_size=20), min_size=1), st.lists(st.binary(max_size=3)))
def test_perfect_hash_is_minimal_and_matches_only_known_keys(keys, probe_keys):
    keys = list(keys)
    table = PerfectHash.of(pa.array(keys))
    assert sorted(table.index_of_slot) == list(range(len(keys)))
    expected = [keys.index(key) if key in keys else -1 for key in keys + probe_keys]
    assert table.find(pa.array(keys + probe_keys)).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aab 's\n\xa0\x1c1é."), min_size=1, max_size=5))
def test_codec_matches_tiktoken_and_round_trips(codec, library_ids, texts):
    text_bytes = pa.array(texts).cast(pa.binary())
    ids = codec.encode(text_bytes)
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert codec.decode(ids).to_pylist() == text_bytes.to_pylist()


def test_pretokenization_matches_tiktoken_for_all_characters(codec, library_ids):
    all_chars = "".join(chr(n) for n in range(0x110000) if not 0xD800 <= n < 0xE000)
    single_bytes = {bytes([n]): n for n in range(256)}
    alnum_encoding = tiktoken.Encoding(
        "classes",
        pat_str=r"[\p{L}\p{N}]",
        mergeable_ranks=single_bytes,
        special_tokens={},
    )
    tiktoken_alnum_chars = set(
        bytes(alnum_encoding.encode_ordinary(all_chars)).decode()
    )
    assert (
        set(regex.findall(r"[\p{L}\p{N}]", all_chars)) - codec.too_new
        == tiktoken_alnum_chars
    )
    texts = [f"a{char}'s {char}1" for char in sorted(codec.too_new)]
    assert codec.encode(pa.array(["", *texts]).cast(pa.binary()))[1:].to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_job_digests_match_tiktoken(spark, sample_dir, library_ids):
    def build_expected_row(doc_id, text):
        payloads = library_ids(text), (text or "").encode()
        return (
            doc_id,
            len(payloads[0]) // 4,
            *(sha256(payload).hexdigest() for payload in payloads),
        )

    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert_rows_equal(
        byte_pair_round_trip(spark, sample_dir),
        [build_expected_row(*row) for row in rows],
    )


def test_documents_round_trip_without_truncation(spark, codec, library_ids):
    rows = with_edge_case_rows([generate_text(0, 100_000), "ab" * 20_000])
    encoded_df = encode_texts(documents(spark, rows), codec, decode=True)
    expected = [
        (doc_id, library_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert_rows_equal(encoded_df, [(*row, len(row[1]) // 4) for row in expected])
    assert_rows_equal(
        decode_ids(encoded_df, codec), [(doc_id, data) for doc_id, _, data in expected]
    )


def test_empty_input_returns_empty_result(spark, codec):
    assert decode_ids(encode_texts(documents(spark, []), codec), codec).isEmpty()


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        BytePairCodec(tmp_path / "ranks")
