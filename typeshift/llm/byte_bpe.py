"""Byte-level BPE encoding and decoding based on a rank file.

A regex splits each text into pre-tokens, which are encoded in one of two ways. Those already in the
vocabulary are looked up with a minimal perfect hash. The rest fall back to BPE merging, using a
linked list of their bytes and a min-heap of adjacent pairs.
"""

import base64
import re
import sys
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from typeshift.llm.arrays import to_binary_array, flatten_strings, to_list_array
from typeshift.llm.execution import Columns, map_texts, share, select_text_bytes
from typeshift.llm.perfect_hash import PerfectHash
from typeshift.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    ID_BYTES,
    ID_TYPE,
    WordCache,
    decode_utf8,
)

# The pre-tokenization pattern that GPT-2 style vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    """A BPE tokenizer loaded from a rank file with one base64 token and its rank per line.

    A token's rank is also its id. There are no special tokens.
    """

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if sorted(self.ranks.values()) != list(range(len(entries))):
            raise ValueError(f"the ranks in {rank_file} do not count up from 0")
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(f"{rank_file} lacks a token for some single byte")
        self.tokens = pa.array(
            sorted(self.ranks, key=self.ranks.get), pa.large_binary()
        )
        self.whole_tokens = PerfectHash.of(self.tokens)
        self.pattern = regex.compile(pattern)
        self.too_new = _unsupported_unicode_chars()
        max_char = chr(sys.maxunicode)
        self.possibly_new = re.compile(
            f"[{min(self.too_new, default=max_char)}-{max_char}]"
        )
        self.cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as packed token ids."""
        list_type = pa.list_(pa.large_string())
        pre_tokens = [
            pa.array([self.split(text)], list_type) for text in decode_utf8(texts)
        ]
        return to_binary_array(
            *self.cache.encode(pa.concat_arrays(pre_tokens), self._encode_pre_tokens)
        )

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens, treating unsupported letters and numbers as symbols."""
        if text.isascii() or self.too_new.isdisjoint(self.possibly_new.findall(text)):
            return self.pattern.findall(text)
        masked = "".join("\ufffd" if char in self.too_new else char for char in text)
        return [text[slice(*match.span())] for match in self.pattern.finditer(masked)]

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes. Unknown ids raise an error."""
        data, offsets = flatten_strings(packed_ids)
        decoded, token_offsets = flatten_strings(self.tokens.take(data.view(ID_TYPE)))
        return to_binary_array(decoded, token_offsets[offsets // ID_BYTES])

    def merge(self, pre_token: bytes) -> list[int]:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, and return token ids.

        Each part is identified by the offset of its first byte. A heap entry is stale once its
        left part has been merged into another or its right part has grown.
        """
        get_rank, size = self.ranks.get, len(pre_token)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pre_token[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = next_start[start]
            if middle < 0 or next_start[middle] != stop:
                continue
            next_start[start], next_start[middle], prev_start[stop] = stop, -1, start
            if (
                start
                and (rank := get_rank(pre_token[prev_start[start] : stop])) is not None
            ):
                heappush(heap, (rank, prev_start[start], stop))
            if (
                stop < size
                and (rank := get_rank(pre_token[start : next_start[stop]])) is not None
            ):
                heappush(heap, (rank, start, next_start[stop]))
        parts = enumerate(next_start[:size])
        return [get_rank(pre_token[start:stop]) for start, stop in parts if stop >= 0]

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        ids, offsets = array("I"), [0]
        for rank, pre_token in zip(
            self.whole_tokens.find(pre_tokens).tolist(), pre_tokens.to_pylist()
        ):
            ids.extend(self.merge(pre_token) if rank < 0 else (rank,))
            offsets.append(len(ids))
        return to_list_array(np.array(ids, ID_TYPE), np.array(offsets))


def encode_texts(
    documents: DataFrame, codec: BytePairCodec, *, decode: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id``, ``n_tokens`` and packed ``ids``.

    If ``decode`` is set, the ids are also decoded in the same pass into a binary ``decoded`` column.
    Null text is treated as empty and yields no ids. Rows are encoded independently, regardless of
    ``doc_id``, and other columns are ignored. Empty input gives an empty result. Does not shuffle.
    """
    shared_codec = share(documents.sparkSession, codec)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = shared_codec.value.encode(batch["text"])
        return (
            batch["doc_id"],
            ids,
            *([shared_codec.value.decode(ids)] if decode else []),
        )

    schema = "doc_id long, ids binary" + (", decoded binary" if decode else "")
    encoded = map_texts(
        select_text_bytes(documents), encode_batch, schema, ENCODE_BATCH_BYTES
    )
    return encoded.withColumn("n_tokens", expr(f"octet_length(ids) DIV {ID_BYTES}"))


def decode_ids(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode packed ``ids`` and return ``doc_id`` and ``decoded`` bytes (empty for null ids)."""
    shared_codec = share(encoded.sparkSession, codec)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], shared_codec.value.decode(batch["text"])

    packed = select_text_bytes(encoded.selectExpr("doc_id", "ids AS text"))
    return map_texts(packed, decode_batch, "doc_id long, decoded binary")


def _unsupported_unicode_chars() -> frozenset[str]:
    """Return the letters and numbers recognized by ``regex`` but not yet by Arrow or tiktoken."""
    regex_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    return frozenset(
        regex_chars.filter(pc.invert(pc.utf8_is_alnum(regex_chars))).to_pylist()
    )
