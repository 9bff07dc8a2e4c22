"""Corpus tokenization with a word-level cache to avoid re-encoding repeated words.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers.
Training jobs read this format directly, and Spark can move it without processing individual ids.
"""

import os
from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from typeshift.llm.arrays import (
    SortedHashTable,
    to_binary_array,
    counts_to_offsets,
    flatten_strings,
    hash_strings,
    to_list_array,
    flatten_lists,
)
from typeshift.llm.execution import (
    Columns,
    map_texts,
    share,
    iter_text_slices,
    select_text_bytes,
)
from typeshift.llm.words import split_words

ID_TYPE, ID_BYTES = "<u4", 4
TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Maximum size of each worker's cache of words and their token ids.
CACHE_BYTES = 48 << 20
# Bytes of text per batch. Each distinct word is looked up once per batch.
ENCODE_BATCH_BYTES = 2 << 20
# Uncached words per tokenizer call. They are joined with a marker that delimits their ids.
WORDS_PER_CALL = 64
WORD_MARKER = "~"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8, substituting replacement characters for invalid bytes."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


class _ByteStringPool:
    """A growable buffer of byte strings. Slot 0 holds the empty string."""

    def __init__(self) -> None:
        self.data = bytearray()
        self.bounds = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def n_bytes(self) -> int:
        return len(self.data) + self.bounds.itemsize * len(self)

    def extend(self, strings: pa.Array) -> None:
        data, bounds = flatten_strings(strings)
        self.bounds.frombytes((len(self.data) + bounds[1:]).astype(np.int32).tobytes())
        self.data += data.data

    def take(self, slots: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(slots)

    def keep(self, n_slots: int) -> None:
        del self.data[self.bounds[n_slots] :], self.bounds[n_slots + 1 :]


class WordCache:
    """A size-bounded, per-worker cache that maps words to token ids."""

    def __init__(self, max_bytes: int = CACHE_BYTES):
        self.max_bytes = max_bytes
        self.words = _ByteStringPool()
        self.ids = _ByteStringPool()
        self.slots = SortedHashTable.of(
            np.zeros(0, np.uint32), np.zeros(0, np.int32), missing=0
        )

    def encode(
        self, texts: pa.ListArray, encode_words: Callable[[pa.Array], pa.ListArray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts given as word lists. Return flattened token ids and per-text offsets."""
        dict_array = texts.flatten().cast(pa.binary()).dictionary_encode()
        # 32-bit hashes suffice: comparing the cached word catches collisions before ids are used.
        hashes = hash_strings(dict_array.dictionary).astype(np.uint32)
        slots = self.slots[hashes]
        misses = np.flatnonzero(
            pc.not_equal(self.words.take(slots), dict_array.dictionary)
        )
        slots[misses], new_words = len(self.words) + np.arange(
            len(misses)
        ), dict_array.dictionary.take(misses)
        self.ids.extend(to_binary_array(*flatten_lists(encode_words(new_words))))
        self.words.extend(new_words)
        self.slots = self.slots.with_entries(hashes[misses], slots[misses])
        packed, word_bounds = flatten_strings(
            self.ids.take(slots).take(dict_array.indices)
        )
        self._trim()
        text_bounds = word_bounds[counts_to_offsets(texts.value_lengths().to_numpy())]
        return packed.view(ID_TYPE), text_bounds // ID_BYTES

    def _trim(self) -> None:
        """Evict down to ``max_bytes``, newest first, since frequent words tend to appear early."""
        while (
            len(self.words) > 1
            and self.words.n_bytes + self.ids.n_bytes > self.max_bytes
        ):
            n_retained = len(self.words) * 3 // 4
            self.words.keep(n_retained)
            self.ids.keep(n_retained)
            mask = self.slots.values < n_retained
            self.slots = SortedHashTable(
                self.slots.hashes[mask[:-1]], self.slots.values[mask]
            )


class FileTokenizer:
    """A tokenizer loaded from a ``tokenizers`` file. Does not add special tokens.

    Tokenizers that drop whitespace encode each word independently, so their output is cached per
    word. Other tokenizers encode whole texts. The ids match the library's in both cases.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = WordCache()
        probe = " Two  words,\n'tis \t 12.\r\n"
        self.drops_white_space = self._ids(probe) == list(
            chain(*map(self._ids, probe.split()))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts. Return flattened token ids and per-text offsets."""
        # Each Spark task has one core, so disable the library's own thread pool.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not self.drops_white_space:
            ids = [np.array(self._ids(text), ID_TYPE) for text in decode_utf8(texts)]
            return flatten_lists(pa.array(ids, TOKEN_IDS_TYPE))
        strings = texts.cast(pa.large_binary()).view(pa.large_string())
        return self.cache.encode(pc.ascii_split_whitespace(strings), self._encode_words)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        parts = [pa.array([], TOKEN_IDS_TYPE)]
        marker_ids = self._ids(WORD_MARKER)
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = decode_utf8(words.slice(start, WORDS_PER_CALL))
            ids = np.array(
                self._ids(f" {WORD_MARKER} ".join(["", *batch, ""])), ID_TYPE
            )
            markers = (
                np.flatnonzero(ids == marker_ids[0]) if len(marker_ids) == 1 else []
            )
            if len(markers) == len(batch) + 1:
                parts.append(
                    to_list_array(
                        ids[ids != marker_ids[0]], markers - np.arange(len(markers))
                    )
                )
            else:
                parts.append(pa.array(list(map(self._ids, batch)), TOKEN_IDS_TYPE))
        return pa.concat_arrays(parts)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, *passthrough_cols: str
) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols``, ``n_words`` and ``n_tokens`` for each full text.

    Null or empty text has counts of 0. Rows with null or duplicate ids are counted independently,
    other columns are ignored, and empty input returns no rows.
    """
    tokenizer = share(documents.sparkSession, FileTokenizer(tokenizer_file))

    def count_batch(batch: pa.RecordBatch) -> Columns:
        _, bounds = tokenizer.value.encode(batch["text"])
        n_words = [
            split_words(part["text"]).counts for part in iter_text_slices([batch])
        ]
        return (
            *batch.drop_columns("text").columns,
            np.concatenate(n_words),
            np.diff(bounds),
        )

    texts = select_text_bytes(documents, *passthrough_cols)
    schema = f"{texts.drop('text').schema.toDDL()}, n_words long, n_tokens long"
    return map_texts(texts, count_batch, schema, ENCODE_BATCH_BYTES)
