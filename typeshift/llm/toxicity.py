"""Toxicity scoring with sentence-level attribution, using multiple-instance learning.

A document is a bag of sentences and is toxic if any of them is, so its score is their noisy-OR:
``1 - prod(1 - p)``. Each sentence's ``p`` is a logistic function of its *cues*: word and
word-prefix features. Training only needs document-level labels.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, length, ln, when, xxhash64

from typeshift.llm.arrays import (
    BYTE_MASKS,
    SortedHashTable,
    counts_to_offsets,
    to_list_array,
    mix64,
    owners,
    sliding_byte_view,
    flatten_lists,
)
from typeshift.llm.execution import (
    Columns,
    map_texts,
    find_run_boundaries,
    share,
    store,
    select_text_bytes,
)
from typeshift.llm.optimizer import Adam
from typeshift.llm.words import count_items, is_not_space, split_words

# Word prefixes of these lengths are also cues, so inflected forms share evidence.
STEM_BYTES = (4, 6)
# Minimum odds ratio and likelihood-ratio statistic for a cue to be selected.
MIN_ODDS_RATIO = 3.0
MIN_CUE_SIGNIFICANCE = 8.0
# L1 penalty on the log-likelihood. Zeroes out cues that merely co-occur with predictive ones.
SPARSITY_PENALTY = 0.2
# Each cue in a toxic example also counts, with this weight, as a toxic sentence with no other cue.
# Otherwise a predictive cue that always co-occurs with others would get no weight. Duplicate
# passages count once.
SOLO_CREDIT = 0.015
TRAINING_STEPS = 400
LEARNING_RATE = 0.4
INITIAL_BIAS, LEAST_BIAS = -6.0, -15.0

_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Sentences:
    """The sentences with at least one word in a batch of texts, and their candidate cues.

    ``bounds`` delimits the sentences of each text. ``starts`` and ``stops`` are byte offsets within
    the text. Each cue comes from a word, and ``settings`` holds each word's context hash, computed
    from the previous and next words.
    """

    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    sentence_of_word: np.ndarray
    settings: np.ndarray
    cues: np.ndarray
    word_of_cue: np.ndarray

    @property
    def sentence_of_cue(self) -> np.ndarray:
        return self.sentence_of_word[self.word_of_cue]

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words = split_words(texts, lower=True, in_word=_IS_WORD_BYTE.take)
        data = words.data
        terminators = np.flatnonzero(
            np.logical_or.reduce([data == byte for byte in b".!?\n"])
        )
        is_line_end = data[terminators] == ord("\n")
        before_space = ~is_not_space(data.take(terminators + 1, mode="clip"))
        ends = (terminators + ~is_line_end)[is_line_end | before_space]
        n_words = np.diff(np.searchsorted(words.starts, ends), prepend=0)
        ends = ends[n_words > 0]
        n_words = n_words[n_words > 0]
        starts = words.starts[counts_to_offsets(n_words)[:-1]]
        sentence_ids = owners(n_words)

        cues = [words.hashes]
        word_ids = [np.arange(len(sentence_ids))]
        blocks = sliding_byte_view(data, "<u8")
        for size in STEM_BYTES:
            long_words = np.flatnonzero(words.stops - words.starts >= size)
            cues.append(mix64(blocks[words.starts[long_words]] & BYTE_MASKS[size]))
            word_ids.append(long_words)
        bounds = np.searchsorted(starts, words.text_bounds)
        text_starts = np.repeat(words.text_bounds[:-1], np.diff(bounds))
        contexts = np.roll(words.hashes, 1) - np.roll(words.hashes, -1)
        cues = np.concatenate(cues)
        word_ids = np.concatenate(word_ids)
        return cls(
            bounds,
            starts - text_starts,
            ends - text_starts,
            sentence_ids,
            contexts,
            cues,
            word_ids,
        )


@dataclass(frozen=True)
class ToxicityModel:
    weights: SortedHashTable
    bias: float

    def hazards(self, sentences: Sentences) -> np.ndarray:
        """Return each sentence's hazard, ``-log(1 - p)``. These sum to the document's hazard."""
        weights = self.weights[sentences.cues]
        logits = np.bincount(sentences.sentence_of_cue, weights, len(sentences.starts))
        return np.logaddexp(0, self.bias + logits)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 40_000,
    max_occurrences: int = 4_000_000,
) -> ToxicityModel:
    """Train a model on the ``documents`` whose ``toxic`` value in ``labels`` is 0 or 1.

    Training uses a deterministic random sample of at most ``max_examples`` labelled ids. Spark
    selects all predictive cues in the sample and reduces each text to its cue occurrences. If
    their total exceeds ``max_occurrences``, the examples are downsampled. Texts are not truncated.

    Null labels and ids are ignored, an id with conflicting labels counts as toxic, and texts are
    deduplicated. With no toxic examples, the model predicts that nothing is toxic.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = select_text_bytes(documents).join(broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("text").agg((F.max("toxic") == 1).alias("toxic"))
    examples = store(examples.withColumn("draw", xxhash64("text")), "examples")
    cues = _select_predictive_cues(examples)
    weights, bias = _fit_cue_weights(
        _build_cue_bags(examples, cues, max_occurrences), len(cues)
    )
    return ToxicityModel(
        SortedHashTable.of(cues[weights > 0], weights[weights > 0], missing=0), bias
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and the ``offending`` sentences for each row.

    ``predicted`` is 1 for scores of 0.5 or more. A sentence is flagged if its own score meets that
    threshold, or if it has the highest score (including ties) in a document predicted toxic. Each
    is returned as (start, stop, score), with offsets into the text's UTF-8 bytes.

    Scores depend only on the full text. Text that is null or has no words scores 0. Rows with null
    or duplicate ids are scored independently, and other columns are ignored regardless of name.
    Empty input returns no rows.
    """
    shared_model = share(documents.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        sentences = Sentences.of(batch["text"])
        hazards = shared_model.value.hazards(sentences)
        rows = owners(np.diff(sentences.bounds))
        sentence_scores = -np.expm1(-hazards)
        doc_scores = -np.expm1(-np.bincount(rows, hazards, len(batch)))
        max_scores = np.zeros(len(batch))
        np.maximum.at(max_scores, rows, sentence_scores)
        flagged = np.flatnonzero(
            (doc_scores[rows] >= 0.5)
            & (sentence_scores >= max_scores.clip(max=0.5)[rows])
        )
        fields = [
            sentences.starts[flagged],
            sentences.stops[flagged],
            sentence_scores[flagged],
        ]
        offending = pa.StructArray.from_arrays(fields, ["start", "stop", "score"])
        offending = to_list_array(offending, np.searchsorted(flagged, sentences.bounds))
        return (
            batch["doc_id"],
            np.abs(doc_scores),
            (doc_scores >= 0.5).astype(int),
            offending,
        )

    offending_ddl = "offending array<struct<start: int, stop: int, score: double>>"
    schema = f"doc_id long, score double, predicted int, {offending_ddl}"
    return map_texts(select_text_bytes(documents), score_batch, schema)


def _select_predictive_cues(examples: DataFrame) -> np.ndarray:
    """Select cues significantly overrepresented in toxic texts, adjusting for text length."""

    def extract_distinct_cues(batch: pa.RecordBatch) -> Columns:
        sentences = Sentences.of(batch["text"])
        rows = owners(np.diff(sentences.bounds))[sentences.sentence_of_cue]
        keys = sentences.cues + mix64(rows + (1 << 62))
        order = np.argsort(keys)
        unique_indices = order[find_run_boundaries(keys[order])[:-1]]
        return sentences.cues[unique_indices].view(np.int64), batch["toxic"].take(
            rows[unique_indices]
        )

    bytes_by_label = dict(
        examples.groupBy("toxic").agg(F.sum(length("text"))).collect()
    )
    prior_odds = (bytes_by_label.get(True, 0) + 1) / (bytes_by_label.get(False, 0) + 1)
    counts = (
        count_items(examples, extract_distinct_cues, cue="long", toxic="boolean")
        .groupBy("cue")
        .agg(
            expr("sum(if(toxic, count, 0)) AS hits"),
            expr("sum(if(toxic, 0, count)) AS misses"),
        )
    )
    n_pos, n_neg = col("hits"), col("misses")
    expected_neg = (n_pos + n_neg) / (1 + prior_odds)
    g_stat = 2 * n_pos * ln(n_pos / (prior_odds * expected_neg))
    g_stat += when(n_neg > 0, 2 * n_neg * ln(n_neg / expected_neg)).otherwise(0)
    selected = counts.filter(
        (n_pos > MIN_ODDS_RATIO * prior_odds * n_neg) & (g_stat >= MIN_CUE_SIGNIFICANCE)
    )
    return np.sort(selected.select("cue").toArrow()["cue"].to_numpy()).view(np.uint64)


def _build_cue_bags(
    examples: DataFrame, cues: np.ndarray, max_occurrences: int
) -> pa.Table:
    """Encode each example as its sentence count and the cue occurrences in each sentence."""
    cue_index = share(
        examples.sparkSession,
        SortedHashTable.of(cues, np.arange(len(cues)), missing=-1),
    )

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        sentences = Sentences.of(batch["text"])
        cue_ids = cue_index.value[sentences.cues]
        word_ids, cue_ids = sentences.word_of_cue[cue_ids >= 0], cue_ids[cue_ids >= 0]
        order = np.argsort(word_ids, kind="stable")
        sentence_ids = sentences.sentence_of_word[word_ids[order]]
        bounds = np.searchsorted(sentence_ids, sentences.bounds)
        sentence_ids -= np.repeat(sentences.bounds[:-1], np.diff(bounds))
        contexts = sentences.settings[word_ids[order]] >> 33
        list_cols = (
            to_list_array(values, bounds)
            for values in (sentence_ids, cue_ids[order], contexts)
        )
        return batch["draw"], batch["toxic"], np.diff(sentences.bounds), *list_cols

    schema = "draw long, toxic boolean, n_sentences int, "
    schema += "sentences array<int>, cues array<int>, settings array<int>"
    bags = store(map_texts(examples, featurize_batch, schema), "bags")
    sizes = bags.select("draw", F.size("cues").alias("size")).toArrow().sort_by("draw")
    n_within_limit = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), max_occurrences, side="right"
    )
    if n_within_limit < len(sizes):
        bags = bags.filter(col("draw") < sizes["draw"][n_within_limit].as_py())
    return bags.toArrow().sort_by("draw")


def _fit_cue_weights(bags: pa.Table, n_cues: int) -> tuple[np.ndarray, float]:
    """Fit non-negative cue weights and a bias by penalized maximum likelihood."""
    toxic = bags["toxic"].to_numpy()
    n_sentences = bags["n_sentences"].to_numpy()
    cues, bounds = flatten_lists(bags["cues"].combine_chunks())
    sentence_keys = (
        owners(np.diff(bounds)) << 32
        | flatten_lists(bags["sentences"].combine_chunks())[0]
    )
    runs = find_run_boundaries(sentence_keys)
    sentence_of_cue = owners(np.diff(runs))
    bag_of_sentence = sentence_keys[runs[:-1]] >> 32
    # Sentences without cues all have the same baseline score, so only their count is needed.
    n_baseline = n_sentences - np.bincount(bag_of_sentence, minlength=len(bags))
    cue_contexts = (
        cues.astype(np.int64) << 32
        | flatten_lists(bags["settings"].combine_chunks())[0]
    )
    pseudocounts = SOLO_CREDIT * np.bincount(
        np.unique(cue_contexts[toxic[sentence_keys >> 32]]) >> 32, minlength=n_cues
    )

    weights = np.zeros(n_cues)
    bias = np.array([INITIAL_BIAS])
    optimizer = Adam([weights, bias], memory=0.9)
    for step in range(TRAINING_STEPS):
        logits = bias + np.bincount(
            sentence_of_cue, weights[cues], len(bag_of_sentence)
        )
        hazards = np.logaddexp(0, logits)
        baseline_hazard = np.logaddexp(0, bias)
        bag_hazards = n_baseline * baseline_hazard + np.bincount(
            bag_of_sentence, hazards, len(bags)
        )
        bag_grads = np.where(toxic, -1 / np.expm1(bag_hazards.clip(1e-12, 50)), 1)
        logit_grads = bag_grads[bag_of_sentence] * -np.expm1(-hazards)
        weight_grads = (
            np.bincount(cues, logit_grads[sentence_of_cue], n_cues) + SPARSITY_PENALTY
        )
        weight_grads -= pseudocounts * np.exp(-np.logaddexp(0, bias + weights))
        bias_grad = logit_grads.sum() + (bag_grads @ n_baseline + 1) * -np.expm1(
            -baseline_hazard
        )
        optimizer.step(
            [weight_grads, bias_grad], LEARNING_RATE * (1 - step / TRAINING_STEPS)
        )
        weights.clip(min=0, out=weights)
        bias.clip(min=LEAST_BIAS, out=bias)
    return weights, bias.item()
