"""Corpus vocabulary: token ids for frequent words and a cost model for rare words.

A word that is too rare for useful n-gram statistics is replaced by its *shape* token. The word
itself is then scored separately given its shape, using its exact count in other texts and relying
more on a spelling model the lower that count is.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, expr, lit, xxhash64

from typeshift.llm.arrays import (
    SortedHashTable,
    counts_to_offsets,
    mix64,
    owners,
    places,
    spans,
    flatten_lists,
)
from typeshift.llm.count_tables import CountTable, Lookup, counted, sum_costs, summed
from typeshift.llm.execution import (
    Batches,
    Columns,
    map_texts,
    find_run_boundaries,
    share,
    store,
    iter_text_slices,
)
from typeshift.llm.words import Words, is_not_space, split_words
from typeshift.operators.ids import number_rows
from typeshift.operators.joins import lookup_join
from typeshift.runtime import release, union_all

# Maximum number of words in the broadcast vocabulary. Bounds memory without affecting results.
BROADCAST_WORDS = 1 << 20
# Spelling costs are quantized to this many steps per nat.
SPELLING_STEPS = 4

# A word's shape combines the character classes of its first and last bytes with its length class.
# There are two additional character classes: other ASCII bytes, and non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".!?",
    ",;:'\"()-",
)
_LENGTH_CLASSES = (6, 12)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES) + byte // 128,
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Token 0 marks the start and end of a text. Shape tokens come next, followed by word tokens.
BOUNDARY_TOKEN_ID = 0
FIRST_WORD_ID = 1 + _N_CHAR_CLASSES**2 * (len(_LENGTH_CLASSES) + 1)


def compute_word_keys(words: Words) -> np.ndarray:
    """Return the hash of each word, with its shape token in the lowest byte."""
    first_class = _BYTE_TO_CHAR_CLASS[words.data[words.starts]]
    last_class = _BYTE_TO_CHAR_CLASS[words.data[words.stops - 1]]
    length_class = sum(
        (words.stops - words.starts >= min_length).view(np.uint8)
        for min_length in _LENGTH_CLASSES
    )
    return (
        words.hashes.view(np.int64) & ~0xFF
        | 1
        + (length_class * _N_CHAR_CLASSES + first_class) * _N_CHAR_CLASSES
        + last_class
    )


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to token ids and encodes n-grams as integers in base ``size``."""

    known: SortedHashTable
    size: int

    def tokens(self, words: Words) -> np.ndarray:
        token_ids = self.known[keys := compute_word_keys(words)]
        return np.where(token_ids < 0, keys & 0xFF, token_ids)

    def ngrams(self, words: Words, order: int) -> np.ndarray:
        """Encode the n-gram ending at each word and at each end-of-text token."""
        ngrams, *context = _windows(words, self.tokens(words), order)
        for lag, token_ids in enumerate(context, 1):
            ngrams += token_ids * self.size**lag
        return ngrams

    def unknown_words(self, words: Words, order: int) -> list[np.ndarray]:
        """Return each n-gram's out-of-vocabulary word keys, last word first, with 0 elsewhere."""
        token_ids = self.known[keys := compute_word_keys(words)]
        return _windows(words, np.where(token_ids < 0, keys, 0), order)

    def read(self, batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and encoded n-grams for a batch of ``Lexicon.completed`` rows."""
        words = split_words(batch["text"])
        row_indices = owners(words.counts + 1)
        ngrams = self.ngrams(words, order)
        if "resolved" not in batch.schema.names:
            return row_indices, ngrams
        resolved, offsets = flatten_lists(batch["resolved"])
        n_resolved = np.diff(offsets)
        keep_mask = ~np.any(self.unknown_words(words, order), axis=0) & (
            n_resolved[row_indices] == 0
        )
        return np.append(row_indices[keep_mask], owners(n_resolved)), np.append(
            ngrams[keep_mask], resolved
        )


@dataclass(frozen=True)
class Lexicon:
    """The ``counts`` of all words, and token ids for those seen at least ``min_count`` times.

    ``head`` is a broadcast ``Vocabulary`` of the most frequent tokens, and ``rest`` holds any
    others. ``counts`` also includes every byte bigram, under keys with shape 0.
    """

    counts: CountTable
    min_count: int
    head: Broadcast
    rest: DataFrame | None
    size: int

    def completed(
        self, texts: DataFrame, order: int, key: str | None = None
    ) -> DataFrame:
        """Append rows to ``texts`` for the n-grams that the broadcast vocabulary cannot encode.

        Only those n-grams are joined to ``rest``; the texts are not shuffled. If a unique ``key``
        column is given, each text gets at most one extra row.
        """
        if self.rest is None:
            return texts
        keyed_texts = texts.select(
            (col(key) if key else xxhash64("text")).alias("key"), "text"
        )
        ngrams = self._resolved(keyed_texts, order)
        if key:
            ngram_rows = (
                ngrams.groupBy("key").agg(collect_list("ngram")).toDF(key, "resolved")
            )
        else:
            ngram_rows = ngrams.select(array("ngram").alias("resolved"))
        text_rows = texts.withColumn("resolved", array().cast("array<long>"))
        return union_all([text_rows, ngram_rows.withColumn("text", lit(b""))])

    def _resolved(self, texts: DataFrame, order: int) -> DataFrame:
        """Return the text ``key`` and encoded ``ngram`` for n-grams with a word not in ``head``."""
        broadcast_vocab = self.head
        word_cols = [f"word{lag}" for lag in range(order)]

        def extract_unresolved_ngrams(batch: pa.RecordBatch) -> Columns:
            words = split_words(batch["text"])
            keys = np.repeat(batch["key"].to_numpy(), words.counts + 1)
            oov_keys = broadcast_vocab.value.unknown_words(words, order)
            is_unresolved = np.any(oov_keys, axis=0)
            return [
                column[is_unresolved]
                for column in (
                    keys,
                    broadcast_vocab.value.ngrams(words, order),
                    *oov_keys,
                )
            ]

        schema = ", ".join(f"{name} long" for name in ("key", "ngram", *word_cols))
        ngrams = store(map_texts(texts, extract_unresolved_ngrams, schema), "ngrams")
        for lag, word_col in enumerate(word_cols):
            tokens = self.rest.withColumnRenamed("word", word_col)
            joined = lookup_join(
                ngrams, tokens, word_col, row_id="key", only=col(word_col) != 0
            )
            # Replace the placeholder shape token with the word's own token, if it has one.
            ngram = expr(
                f"ngram + coalesce(token - ({word_col} & 255), 0) * {self.size**lag}L"
            )
            updated = store(
                joined.withColumn("ngram", ngram).drop(word_col, "token"), "ngrams"
            )
            release(ngrams)
            ngrams = updated
        return ngrams


def build_lexicon(
    texts: DataFrame,
    min_count: int,
    n_shards: int,
    broadcast_words: int = BROADCAST_WORDS,
) -> Lexicon:
    """Count all words in ``texts`` and assign token ids to frequent words by descending count."""

    def count_words(batches: Batches) -> Iterator[np.ndarray]:
        pair_counts = np.zeros(1 << 16, np.int64)

        def process_batch(batch: pa.RecordBatch) -> np.ndarray:
            words = split_words(batch["text"])
            pair_counts[:] += np.bincount(
                _byte_pairs(words.data), minlength=len(pair_counts)
            )
            return compute_word_keys(words)

        yield from counted(map(process_batch, iter_text_slices(batches)))
        yield np.stack([np.flatnonzero(pair_counts) << 8, pair_counts[pair_counts > 0]])

    def filter_frequent_words(items: np.ndarray) -> Columns:
        word_keys, counts = items[:, (items[1] >= min_count) & (items[0] & 0xFF > 0)]
        return word_keys, -counts

    table = CountTable.of(texts, count_words, n_shards)
    frequent_words = store(
        table.rows(filter_frequent_words, "word long, rarity long"), "words"
    )
    ranked = number_rows(frequent_words, ["rarity", "word"], "rank")
    tokens = ranked.select("word", (col("rank") + FIRST_WORD_ID).alias("token"))
    vocab_size = FIRST_WORD_ID + frequent_words.count()
    broadcast_cutoff = FIRST_WORD_ID + broadcast_words
    word_keys, token_ids = (
        c.to_numpy()
        for c in tokens.filter(col("token") < broadcast_cutoff).toArrow().columns
    )
    broadcast_vocab = share(
        texts.sparkSession,
        Vocabulary(SortedHashTable.of(word_keys, token_ids, missing=-1), vocab_size),
    )
    tail_tokens = (
        tokens.filter(col("token") >= broadcast_cutoff)
        if vocab_size > broadcast_cutoff
        else None
    )
    return Lexicon(table, min_count, broadcast_vocab, tail_tokens, vocab_size)


def compute_rare_word_costs(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the total ``cost`` of rare words, given their shapes, for each ``digest``.

    With Witten-Bell smoothing, a word has probability ``(c + T * s) / (N + T)``. Here ``c`` is its
    leave-one-out count, excluding the current text so that no text inflates its own score, and
    ``s`` is the probability of its spelling under a byte bigram model. Its shape has ``N``
    occurrences of ``T - 1`` distinct rare words.
    """
    min_count = lexicon.min_count
    broadcast_vocab = lexicon.head
    pair_costs, n_occurrences, n_words = _rare_word_statistics(lexicon)

    def extract_oov_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(batch["text"])
        oov_indices = np.flatnonzero(
            broadcast_vocab.value.known[keys := compute_word_keys(words)] < 0
        )
        keys = keys[oov_indices]
        row_indices = owners(words.counts)[oov_indices]
        n_pairs = words.stops[oov_indices] - words.starts[oov_indices] + 1
        pairs = _byte_pairs(words.data[spans(words.starts[oov_indices], n_pairs)])
        spelling_costs = np.add.reduceat(
            pair_costs[pairs], counts_to_offsets(n_pairs)[:-1], dtype=np.int64
        )
        sort_order = np.argsort(
            row_word_keys := keys + mix64(row_indices).view(np.int64)
        )
        run_boundaries = find_run_boundaries(row_word_keys[sort_order])
        first_indices = sort_order[run_boundaries[:-1]]
        return row_indices[first_indices], np.stack(
            [
                keys[first_indices],
                np.diff(run_boundaries),
                spelling_costs[first_indices],
            ]
        )

    def compute_costs(
        items: np.ndarray, lookup_results: list[np.ndarray]
    ) -> np.ndarray:
        (keys, term_freqs, spelling_costs), ((corpus_counts,),) = items, lookup_results
        log_prior = np.log(n_words)[keys & 0xFF] - spelling_costs / SPELLING_STEPS
        log_weights = np.log(
            corpus_counts - term_freqs + np.exp(log_prior),
            out=log_prior,
            where=corpus_counts > term_freqs,
        )
        costs = np.log(n_occurrences + n_words)[keys & 0xFF] - log_weights
        return np.where(corpus_counts < min_count, term_freqs * costs, 0)

    # Rare words are never hot keys, so no part of this table needs to be broadcast.
    word_lookup = Lookup(lexicon.counts, lambda items: items[0])
    return sum_costs(
        texts, extract_oov_words, [word_lookup], compute_costs, head_keys=0
    )


def _windows(words: Words, values: np.ndarray, order: int) -> list[np.ndarray]:
    """Return each n-gram's ``values``, last word first, padded with ``BOUNDARY_TOKEN_ID``."""
    padded = words.with_ends(values, BOUNDARY_TOKEN_ID)
    positions = places(words.counts + 1)
    return [
        padded,
        *(
            np.where(positions < lag, BOUNDARY_TOKEN_ID, np.roll(padded, lag))
            for lag in range(1, order)
        ),
    ]


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode the bigram ending at each byte, normalizing whitespace to U+0020.

    ``data`` must end in whitespace.
    """
    data = np.where(is_not_space(data), data, np.uint8(ord(" "))).astype(np.uint16)
    return np.roll(data, 1) << 8 | data


def _rare_word_statistics(lexicon: Lexicon) -> tuple[np.ndarray, ...]:
    """Return byte bigram costs and, per shape, rare word occurrences and distinct words plus one."""
    min_count = lexicon.min_count

    def aggregate_counts(items: np.ndarray) -> Columns:
        keys, counts = items[:, (items[1] < min_count) | (items[0] & 0xFF == 0)]
        group_keys = np.where(keys & 0xFF > 0, keys & 0xFF, keys)
        return summed(np.stack([group_keys, counts, np.ones_like(counts)]))

    grouped = lexicon.counts.rows(
        aggregate_counts, "key long, count long, n long"
    ).groupBy("key")
    keys, counts, n_keys = (
        c.to_numpy() for c in grouped.sum("count", "n").toArrow().columns
    )
    is_pair = keys & 0xFF == 0
    pair_counts = np.ones((256, 256))
    shape_stats = np.zeros((2, FIRST_WORD_ID))
    pair_counts.ravel()[keys[is_pair] >> 8] += counts[is_pair]
    shape_stats[:, keys[~is_pair]] = counts[~is_pair], n_keys[~is_pair]
    costs = np.rint(
        -SPELLING_STEPS * np.log(pair_counts / pair_counts.sum(axis=1, keepdims=True))
    )
    costs[ord(" "), ord(" ")] = 0
    return costs.astype(np.uint8).ravel(), shape_stats[0], shape_stats[1] + 1
