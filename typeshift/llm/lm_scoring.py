"""Train a recurrent language model on a full corpus and use it to score documents.

The most frequent words get their own tokens. Every other word maps to a fallback token (its
``family``) based on its prefix and suffix. The network predicts the fallback token, and corpus
counts give the word's probability within it. This keeps the vocabulary open and makes scores
comparable with the unigram baseline.

Training is data parallel. In each phase, every replica trains on its shard of the texts, and the
replicas' parameters are averaged. Sharding and ordering are hash-based, so the model depends only
on the input rows, not on file layout or cluster size.
"""

import math
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from typeshift.llm.arrays import (
    BYTE_MASKS,
    SortedHashTable,
    to_binary_array,
    counts_to_offsets,
    flatten_strings,
    to_list_array,
    mix64,
    owners,
    sliding_byte_view,
)
from typeshift.llm.execution import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    share,
    store,
    iter_text_slices,
    select_text_bytes,
)
from typeshift.llm.gru import END, Gru
from typeshift.llm.optimizer import Adam
from typeshift.llm.words import Words, count_items, split_words
from typeshift.operators.joins import lookup_join
from typeshift.runtime import release

# (hash percentile range, learning rate) for each phase. Each text is used in exactly one phase.
TRAINING_PHASES = (
    (range(0, 5), 0.03),
    (range(5, 15), 0.02),
    (range(15, 30), 0.014),
    (range(30, 50), 0.01),
    (range(50, 75), 0.006),
    (range(75, 100), 0.003),
)
# Target number of corpus tokens per model replica.
TOKENS_PER_REPLICA = 3 << 20
# Training and scoring chunk sizes, large enough for the network to batch many texts together.
STREAM_TOKENS = 1 << 20
SCORING_PARTITION_BYTES = 32 << 20
# Maximum fan-in of the tree aggregation that sums the replicas' parameters.
NETWORKS_PER_MERGE = 32

# A fallback token encodes a word's prefix hash and whether it ends a sentence, a clause or neither.
_N_PREFIX_BUCKETS = 256
_BYTE_TO_SUFFIX_CLASS = np.array(
    [(byte in b".!?") + 2 * (byte in b",;:") for byte in range(256)]
)
FIRST_WORD_ID = 1 + 3 * _N_PREFIX_BUCKETS


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the word counts of its training corpus.

    ``counts`` holds each distinct ``word``, as a 64-bit hash, with its ``count``. ``masses`` holds,
    for each token, the total add-one smoothed count of the words that map to it.
    """

    network: Gru
    token_of_word: SortedHashTable
    masses: np.ndarray
    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def train_language_model(
    documents: DataFrame,
    *,
    n_tokens: int = 2_048,
    class_size: int = 64,
    n_hidden: int = 16,
) -> LanguageModel:
    """Count the words in ``documents`` and train a network on them for one epoch.

    Words are split on ASCII whitespace, A-Z is lowercased, and each text gets one end token. Null
    texts are treated as empty and duplicate rows are kept. Empty input returns an untrained model.
    """
    if not FIRST_WORD_ID <= n_tokens <= 1 << 15:
        raise ValueError(f"n_tokens must be from {FIRST_WORD_ID} to {1 << 15}")
    texts = select_text_bytes(documents)

    def extract_words(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], lower=True)
        hashes = words.hashes.view(np.int64)
        return words.with_ends(hashes, 0), words.with_ends(
            _fallback_token_ids(words), END
        )

    counts = store(
        count_items(texts, extract_words, word="long", family="short"), "words"
    )
    masses = np.ones(FIRST_WORD_ID)
    n_texts = 0
    total_tokens = 0
    n_distinct = 0
    by_family = counts.groupBy("family").agg(F.sum("count"), F.count("*"))
    for family, count, n_words in by_family.collect():
        # Masses start at 1, which reserves one count per family for unseen words.
        masses[family] += count if family == END else count + n_words
        n_texts += count * (family == END)
        total_tokens = total_tokens + count
        n_distinct = n_distinct + n_words

    counts = counts.filter(col("family") != END)
    hashes, families, vocab_counts = _most_frequent_words(
        counts, n_tokens - FIRST_WORD_ID
    )
    np.subtract.at(masses, families, vocab_counts + 1)
    masses = np.concatenate([masses, vocab_counts + 1])
    vocab = SortedHashTable.of(
        hashes, np.arange(FIRST_WORD_ID, len(masses), dtype=np.int16), -1
    )

    network = Gru.initial(masses, class_size, n_hidden)
    tokenized = _tokenize_texts(texts, vocab)
    percentile = pmod("draw", lit(100))
    for percentiles, learning_rate in TRAINING_PHASES:
        phase_texts = tokenized.filter(
            percentile.between(percentiles[0], percentiles[-1])
        )
        network = _train_phase(
            phase_texts, 1 + total_tokens // TOKENS_PER_REPLICA, network, learning_rate
        )
    release(tokenized)
    return LanguageModel(
        network, vocab, masses, counts, n_texts, total_tokens, n_distinct
    )


def score_documents(
    documents: DataFrame, model: LanguageModel, *, broadcast_words: int = 1 << 19
) -> DataFrame:
    """Compute ``score``, the log10 probability of each row's full text, including its end token.

    ``base_score`` is the same measure under an add-one smoothed unigram model. ``n_tokens`` counts
    the words plus the end token, and ``n_known`` counts those seen in training. Counts for up to
    ``broadcast_words`` of the most frequent words are broadcast and the rest are joined; this limit
    does not affect the result.

    A null text is treated as empty and has only the end token. Rows with null or duplicate ids are
    scored independently, and other columns are ignored. Empty input returns an empty result.
    """
    hashes, _, counts = _most_frequent_words(model.counts, broadcast_words)
    word_counts = SortedHashTable.of(hashes, counts, missing=0)
    scoring_state = (
        model.network,
        model.token_of_word,
        word_counts,
        np.log10(model.masses),
    )
    broadcast_state = share(documents.sparkSession, scoring_state)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        network, *lookups = broadcast_state.value
        parts = [
            _prepare_scoring_inputs(part["text"], *lookups)
            for part in iter_text_slices([batch])
        ]
        streams, lengths, log_counts, log_masses, rare_words = zip(*parts)
        lengths, log_counts, log_masses = map(
            np.concatenate, (lengths, log_counts, log_masses)
        )
        log_probs = network.log_likelihoods(np.concatenate(streams), lengths) / np.log(
            10
        )
        return (
            batch["doc_id"],
            lengths,
            log_counts,
            log_probs - log_masses,
            pa.concat_arrays(rare_words),
        )

    schema = "doc_id long, n_tokens long, log_counts double, predicted double, rare array<long>"
    scored = map_texts(
        select_text_bytes(documents), score_batch, schema, SCORING_PARTITION_BYTES
    )
    # Materialize the generated row ids so they stay stable across evaluations.
    scored = scored.withColumn("row", monotonically_increasing_id())
    scored = store(scored, "scores", batch_bytes=SCORING_PARTITION_BYTES * 7 // 8)
    rare_words = scored.select("row", explode("rare").alias("word"))
    rare_words = lookup_join(
        rare_words, model.counts.drop("family"), "word", row_id="row", how="inner"
    )
    rare_words = rare_words.groupBy("row").agg(
        F.count("*").alias("n"), expr("sum(log10(count + 1)) AS logs")
    )

    log_counts = expr("log_counts + coalesce(logs, 0)")
    log_end_count = math.log10(model.n_texts + 1)
    log_total = float(np.log10(model.n_tokens + model.n_distinct + 1))
    n_known = expr("n_tokens - size(rare) + coalesce(n, 0)") - int(model.n_texts == 0)
    return scored.join(rare_words, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts + log_end_count - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("predicted")).alias("score"),
    )


def _fallback_token_ids(words: Words) -> np.ndarray:
    prefix_lengths = np.minimum(words.stops - words.starts, 3)
    prefix_buckets = (
        mix64(
            sliding_byte_view(words.data, "<u4")[words.starts]
            & BYTE_MASKS[prefix_lengths]
        )
        % _N_PREFIX_BUCKETS
    )
    suffix_classes = _BYTE_TO_SUFFIX_CLASS[words.data[words.stops - 1]]
    return (
        1
        + prefix_buckets.astype(np.int16)
        + _N_PREFIX_BUCKETS * suffix_classes.astype(np.int16)
    )


def _lookup_token_ids(words: Words, vocab: SortedHashTable) -> np.ndarray:
    tokens = vocab[words.hashes]
    return np.where(tokens < 0, _fallback_token_ids(words), tokens)


def _prepare_scoring_inputs(
    texts: pa.Array,
    vocab: SortedHashTable,
    word_counts: SortedHashTable,
    log_masses: np.ndarray,
) -> Columns:
    """Return the token stream, plus each text's length, count-based score terms and rare words.

    A word's probability given its token is ``(count + 1) / mass``. Rare words are those missing
    from ``word_counts``.
    """
    words = split_words(texts, lower=True)
    tokens = _lookup_token_ids(words, vocab)
    counts = word_counts[words.hashes]
    row_indices = owners(words.counts)
    rare_indices = np.flatnonzero(counts == 0)
    return (
        words.with_ends(tokens, END),
        words.counts + 1,
        np.bincount(row_indices, np.log10(counts + 1), len(texts)),
        np.bincount(row_indices, log_masses[tokens], len(texts)),
        to_list_array(
            words.hashes[rare_indices].view(np.int64),
            np.searchsorted(rare_indices, words.bounds),
        ),
    )


def _most_frequent_words(counts: DataFrame, max_words: int) -> tuple[np.ndarray, ...]:
    """Return the hashes, families and counts of up to ``max_words`` of the most frequent words.

    Words with equal counts are either all included or all excluded.
    """
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*"))
        .orderBy(desc("count"))
        .limit(max_words)
    )
    frequencies, n_words = (column.to_numpy() for column in histogram.toArrow().columns)
    thresholds = frequencies[np.cumsum(n_words) <= max_words]
    table = counts.filter(
        col("count") >= int(thresholds[-1]) if len(thresholds) else "false"
    ).toArrow()
    hashes = table["word"].to_numpy().view(np.uint64)
    order = np.lexsort((hashes, -table["count"].to_numpy()))
    return (
        hashes[order],
        table["family"].to_numpy()[order],
        table["count"].to_numpy()[order],
    )


def _tokenize_texts(texts: DataFrame, vocab: SortedHashTable) -> DataFrame:
    """Return each text's packed ``tokens`` and ``draw``, a deterministic hash of its row."""
    broadcast_vocab = share(texts.sparkSession, vocab)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], lower=True)
        stream = words.with_ends(
            _lookup_token_ids(words, broadcast_vocab.value), END
        ).astype(np.int16)
        return batch["draw"], to_binary_array(
            stream, counts_to_offsets(words.counts + 1)
        )

    hashed_texts = texts.select(xxhash64("doc_id", "text").alias("draw"), "text")
    return store(
        map_texts(hashed_texts, tokenize_batch, "draw long, tokens binary"), "tokens"
    )


def _iter_token_chunks(batches: Batches) -> Iterator[np.ndarray]:
    """Yield all tokens in fixed-size chunks plus a remainder, regardless of batch boundaries."""
    pending = np.zeros(0, np.int16)
    for batch in batches:
        pending = np.concatenate(
            [pending, flatten_strings(batch["tokens"])[0].view(np.int16)]
        )
        while len(pending) >= STREAM_TOKENS * 3 // 2:
            chunk, pending = np.split(pending, [STREAM_TOKENS])
            yield chunk
    if len(pending):
        yield pending


def _train_phase(
    texts: DataFrame, n_replicas: int, network: Gru, learning_rate: float
) -> Gru:
    """Train one replica per partition and average their parameters, weighted by token count."""
    broadcast_network = share(texts.sparkSession, network)
    replica_id = pmod(xxhash64("draw"), n_replicas).cast("int")
    texts = texts.repartitionById(n_replicas, replica_id).sortWithinPartitions("draw")

    def train_replica(batches: Batches) -> Iterator[Columns]:
        replica = deepcopy(broadcast_network.value)
        optimizer, n_tokens = Adam(replica.parameters), 0
        for chunk in _iter_token_chunks(batches):
            replica.learn(chunk, optimizer, learning_rate)
            n_tokens += len(chunk)
        if n_tokens:
            weights = np.concatenate(
                [*map(np.ravel, replica.parameters), [1]], dtype=np.float32
            )
            yield ([(weights * n_tokens).tobytes()],)

    sizes = [parameter.size for parameter in network.parameters]
    weights_rdd = map_batches(texts, train_replica, "weights binary").rdd
    total = weights_rdd.map(
        lambda row: np.frombuffer(row.weights, np.float32).astype(float)
    )
    depth = math.ceil(math.log(total.getNumPartitions() + 1, NETWORKS_PER_MERGE))
    total = total.treeAggregate(0, add, add, depth=max(2, depth))
    if np.isscalar(total):
        return network
    means = np.split((total[:-1] / total[-1]).astype(np.float32), np.cumsum(sizes)[:-1])
    return Gru(
        *(
            mean.reshape(parameter.shape)
            for mean, parameter in zip(means, network.parameters)
        )
    )
