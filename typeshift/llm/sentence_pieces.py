"""Encoding and decoding using a SentencePiece BPE model with byte fallback.

The ``sentencepiece`` library is used only on the driver, to load and validate the model. Tasks split
texts into words and apply BPE merges to uncached words in vectorised rounds.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from sentencepiece import SentencePieceProcessor

from typeshift.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_strings,
    count_per_segment,
    to_list_array,
    flatten_lists,
)
from typeshift.llm.execution import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    share,
    select_text_bytes,
)
from typeshift.llm.merge_rounds import Merges
from typeshift.llm.tokenizing import ID_TYPE, WordCache

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
N_CODE_POINTS = 0x110000
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
# Any normalisation, trimming or lack of byte fallback changes the token ids of this text.
_VALIDATION_TEXT = "  Probe ﬁ  Ａé\t\U0010fffd 2024 "


class SentencePieceCodec:
    """Encoder and decoder for a SentencePiece model. Rejects models it cannot reproduce.

    The model must use BPE, apply no normalisation, prepend a space to the text, have no pieces
    that cross word boundaries, and use byte fallback for unknown characters.
    """

    def __init__(self, model_file: str):
        processor = SentencePieceProcessor(model_file=str(model_file))
        ids = range(processor.get_piece_size())
        pieces = processor.id_to_piece(list(ids))
        special_token_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            pieces[i]: i
            for i in ids
            if not any(check(i) for check in special_token_checks)
        }
        byte_ids = {int(pieces[i][1:-1], 16): i for i in ids if processor.is_byte(i)}
        if len(byte_ids) < 256 or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocab
        ):
            raise ValueError(
                f"{model_file} lacks byte fallback, or has pieces of several words"
            )
        vocab = {piece.replace(SPACE_MARKER, " "): i for piece, i in vocab.items()}

        self.size, self.cache = len(ids), WordCache()
        self.byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        # Map out-of-vocabulary characters to vocabulary size + code point so they can be recovered.
        self.symbols = np.arange(self.size, self.size + N_CODE_POINTS, dtype=np.int32)
        for char in (piece for piece in vocab if len(piece) == 1):
            self.symbols[ord(char)] = vocab[char]
        self.merges = _build_merges(vocab, processor.get_score(list(ids)), self.symbols)

        id_to_bytes = {i: piece.encode() for piece, i in vocab.items()}
        id_to_bytes |= {i: bytes([byte]) for byte, i in byte_ids.items()}
        surfaces = [id_to_bytes.get(i) or processor.decode([i]).encode() for i in ids]
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.opens_word = np.array([piece.startswith(SPACE_MARKER) for piece in pieces])

        validation_text = _VALIDATION_TEXT + "".join(list(vocab)[::8])
        if self.encode(pa.array([validation_text.encode()]))[
            0
        ].as_py() != processor.encode(validation_text):
            raise ValueError(f"{model_file} is no BPE model that leaves text as it is")
        self.cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts as token ids, treating each invalid byte as a replacement character."""
        texts = _decode_utf8_lossy(texts)
        if SPACE_MARKER.encode() in flatten_strings(texts)[0].tobytes():
            texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        data, offsets = flatten_strings(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + counts_to_offsets(non_empty)

        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] > is_space[:-1]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_list_array(
            to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
        )
        ids, id_offsets = self.cache.encode(words, self._encode_words)
        return to_list_array(ids.view(np.int32), id_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, stripping the leading space added during encoding."""
        flat_ids, offsets = flatten_lists(ids)
        data, piece_offsets = flatten_strings(self.surfaces.take(flat_ids))
        offsets = piece_offsets[offsets]
        has_prefix_space = np.diff(offsets) > 0
        # Control tokens decode to empty strings, so the last piece at a text's start offset is its
        # first non-empty piece.
        first_pieces = (
            np.searchsorted(piece_offsets, offsets[:-1][has_prefix_space], side="right")
            - 1
        )
        has_prefix_space[has_prefix_space] = self.opens_word[flat_ids[first_pieces]]
        data = np.delete(data, offsets[:-1][has_prefix_space])
        return _decode_utf8_lossy(
            to_binary_array(data, offsets - counts_to_offsets(has_prefix_space))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_strings(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        lengths = count_per_segment(data & 0xC0 != 0x80, offsets)
        symbols, lengths = self.merges.apply(self.symbols[code_points], lengths)

        is_unknown = symbols >= self.size
        n_ids = np.ones(len(symbols), np.int64)
        code_points = (symbols[is_unknown] - self.size).astype("<u4")
        n_ids[is_unknown] += np.searchsorted(
            UTF8_LENGTH_THRESHOLDS, code_points, side="right"
        )
        fallback_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols, n_ids)
        ids[ids >= self.size] = self.byte_ids[fallback_bytes]
        return to_list_array(
            ids.astype(ID_TYPE), counts_to_offsets(n_ids)[counts_to_offsets(lengths)]
        )


def encode_pieces(
    documents: DataFrame, codec: SentencePieceCodec, *, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full ``text``, without BOS or EOS tokens.

    If ``decode`` is set, the ids are also decoded into a ``decoded`` column in the same pass. Null
    text is treated as empty and produces no ids. When pairs have equal scores, the leftmost merges
    first. Rows are encoded independently regardless of ``doc_id``, and other columns are ignored
    regardless of name. Empty input produces an empty result. No shuffle is required.
    """
    broadcast_codec = share(documents.sparkSession, codec)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = broadcast_codec.value.encode(batch["text"])
        return (
            batch["doc_id"],
            ids,
            *([broadcast_codec.value.decode(ids)] if decode else []),
        )

    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return map_texts(select_text_bytes(documents), encode_batch, schema)


def decode_pieces(encoded: DataFrame, codec: SentencePieceCodec) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and the ``decoded`` text.

    Null ids, null lists and control tokens produce no text. Invalid UTF-8 bytes become replacement
    characters. An id outside the model's vocabulary raises an error.
    """
    broadcast_codec = share(encoded.sparkSession, codec)

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        return (
            (batch["doc_id"], broadcast_codec.value.decode(batch["ids"]))
            for batch in batches
        )

    ids = expr("cast(coalesce(array_compact(ids), array()) AS array<int>) AS ids")
    rows = encoded.select(col("doc_id").cast("long"), ids)
    return map_batches(rows, decode_batches, "doc_id long, decoded string")


def _build_merges(
    vocab: dict[str, int], scores: list[float], symbols: np.ndarray
) -> Merges:
    """Build a merge rule for each symbol pair that forms a piece, ranked by descending piece score."""
    ranks = np.unique(-np.array(scores), return_inverse=True)[1].tolist()
    symbol_ids = {char: int(symbols[ord(char)]) for char in set("".join(vocab))} | vocab
    return Merges.of(
        [
            (
                symbol_ids[piece[:split]],
                symbol_ids[piece[split:]],
                ranks[piece_id],
                piece_id,
            )
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        ]
    )


def _decode_utf8_lossy(texts: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array(
            [_ESCAPED_BYTE.sub("�", text) for text in escaped], pa.large_string()
        )
