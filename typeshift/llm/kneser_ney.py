"""A word n-gram model with interpolated, modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts every n-gram in the corpus and derives all statistics; nothing is sampled or pruned.
Frequent words get their own token, and all other words map to a word-shape token. The model is
stored as one sorted hash array per shard, built and queried on the executors.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from typeshift.llm.count_tables import (
    MAX_BROADCAST_KEYS,
    CountTable,
    Lookup,
    counted,
    sum_costs,
)
from typeshift.llm.execution import Batches, iter_text_slices
from typeshift.llm.lexicon import (
    BROADCAST_WORDS,
    BOUNDARY_TOKEN_ID,
    Lexicon,
    build_lexicon,
)
from typeshift.runtime import release

# Bytes of input text per table shard, which limits each shard to a few million keys.
SHARD_TEXT_BYTES = 32 << 20
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model, with ``discounts`` and two ``lookups`` per order, starting from unigrams.

    The first lookup returns an n-gram's count. The second returns the total count of its context,
    and the number of n-grams with that context that have a count of 1, 2 and 3+.
    """

    lexicon: Lexicon
    lookups: list[Lookup]
    discounts: list[tuple[float, ...]]

    def release(self) -> None:
        """Delete the model's tables. Call this only after all texts have been scored."""
        release(
            self.lexicon.counts.shards,
            *(lookup.table.shards for lookup in self.lookups),
        )


def train_kneser_ney(
    texts: DataFrame,
    order: int,
    min_count: int,
    *,
    broadcast_words: int = BROADCAST_WORDS,
) -> KneserNeyModel:
    """Train a Kneser-Ney model on all ``texts``.

    Words that occur at least ``min_count`` times get their own token. Including rarer words would
    let the model memorize individual texts. Raises ``ValueError`` if the n-grams cannot be encoded
    in 63 bits.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = min(texts.sparkSession.sparkContext.defaultParallelism, n_bytes >> 20)
    n_shards = max(parallelism, 1 + n_bytes // SHARD_TEXT_BYTES)
    lexicon = build_lexicon(
        texts, min_count, _coprime_shard_count(n_shards, 2), broadcast_words
    )
    broadcast_vocab = lexicon.head
    vocab_size = lexicon.size
    if vocab_size**order >= 1 << 63:
        raise ValueError(f"{vocab_size} tokens allow too many n-grams of order {order}")

    def extract_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        return broadcast_vocab.value.read(batch, order)[1]

    def count_ngrams(batches: Batches) -> Iterator[np.ndarray]:
        return counted(map(extract_ngrams, iter_text_slices(batches)))

    counts = CountTable.of(
        lexicon.completed(texts, order),
        count_ngrams,
        _coprime_shard_count(n_shards, vocab_size),
    )
    lookups, discounts_by_order = [], []
    for n in range(order, 0, -1):
        discounts_by_order.insert(0, discounts(counts.histogram[:4].tolist()))
        contexts = counts.derived(partial(_context_statistics, vocab_size), width=4)
        lookups[:0] = [
            Lookup(counts, partial(_extract_key_digits, vocab_size**n, 1)),
            Lookup(contexts, partial(_extract_key_digits, vocab_size**n, vocab_size)),
        ]
        if n > 1:
            counts = counts.derived(partial(_continuation_counts, vocab_size, n - 1))
    return KneserNeyModel(lexicon, lookups, discounts_by_order)


def compute_ngram_costs(
    texts: DataFrame, model: KneserNeyModel, head_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Compute the ``cost`` of each ``text``, keyed by its unique ``digest``.

    The cost is the negative natural log probability of its tokens, including the end-of-text token.
    """
    broadcast_vocab = model.lexicon.head
    vocab_size = model.lexicon.size
    discounts_by_order = model.discounts

    def extract_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        row_indices, ngrams = broadcast_vocab.value.read(batch, len(discounts_by_order))
        return row_indices, ngrams[None]

    def compute_costs(_: np.ndarray, lookup_results: list[np.ndarray]) -> np.ndarray:
        return -np.log(
            compute_ngram_probabilities(lookup_results, discounts_by_order, vocab_size)
        )

    resolved_texts = model.lexicon.completed(texts, len(discounts_by_order), "digest")
    costs = sum_costs(
        resolved_texts, extract_ngrams, model.lookups, compute_costs, head_keys
    )
    return (
        costs
        if resolved_texts is texts
        else costs.groupBy("digest").agg(F.sum("cost").alias("cost"))
    )


def compute_ngram_probabilities(
    lookup_results: list[np.ndarray], discounts_by_order: list[tuple], size: int
) -> np.ndarray:
    """Compute interpolated n-gram probabilities from the results of the model's lookups."""
    probabilities = 1 / size
    for order_discounts, (count,), (total, *n_followers) in zip(
        discounts_by_order, lookup_results[::2], lookup_results[1::2]
    ):
        discounted_count = count - np.take([0, *order_discounts], count, mode="clip")
        backoff_mass = sum(
            discount * n for discount, n in zip(order_discounts, n_followers)
        )
        probabilities = np.where(
            total > 0,
            (discounted_count + backoff_mass * probabilities) / np.maximum(total, 1),
            probabilities,
        )
    return probabilities


def discounts(count_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    if 0 in count_of_counts:
        return FALLBACK_DISCOUNTS
    n = dict(enumerate(count_of_counts, 1))
    base_discount = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(k - (k + 1) * base_discount * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _coprime_shard_count(min_shards: int, base: int) -> int:
    """Return a shard count coprime to ``base``, so that every digit of a key affects its shard."""
    return next(n for n in itertools.count(min_shards) if math.gcd(n, base) == 1)


def _extract_key_digits(modulus: int, divisor: int, items: np.ndarray) -> np.ndarray:
    # Integer division by a constant is several times faster than the modulo operator.
    return (items[0] - items[0] // modulus * modulus) // divisor


def _context_statistics(size: int, items: np.ndarray) -> np.ndarray:
    ngrams, counts = items
    return np.stack([ngrams // size, counts, counts == 1, counts == 2, counts > 2])


def _continuation_counts(size: int, order: int, longer: np.ndarray) -> np.ndarray:
    """Count distinct tokens preceding each n-gram. N-grams that start a text keep their raw count."""
    ngrams = longer[0] % size**order
    is_text_start = (order > 1) & (ngrams // size ** (order - 1) == BOUNDARY_TOKEN_ID)
    return np.stack([ngrams, np.where(is_text_start, longer[1], 1)])
