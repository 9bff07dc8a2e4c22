"""Document quality filtering by length, repetition and perplexity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile, struct, xxhash64

from typeshift.llm.arrays import count_per_segment, hash_spans, mix64, owners, places
from typeshift.llm.copies import (
    deduplicate_texts,
    select_representative_digests,
    compute_minhash_signatures,
)
from typeshift.llm.execution import Columns, map_texts, store, select_text_bytes
from typeshift.llm.kneser_ney import (
    KneserNeyModel,
    compute_ngram_costs,
    train_kneser_ney,
)
from typeshift.llm.lexicon import compute_rare_word_costs
from typeshift.llm.words import Words, is_not_space, split_words
from typeshift.operators.joins import lookup_join
from typeshift.runtime import union_all

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Log perplexities are rounded to this many decimals before computing exact quartiles.
DECIMALS = 3
# Minimum multiplicative margin around the quartiles, for languages with few or very uniform documents.
MIN_BAND_FACTOR = 1.5


def evaluate_quality(
    documents: DataFrame,
    *,
    order: int = 2,
    min_count: int = 100,
    lower_iqr_factor: float = 3.0,
    upper_iqr_factor: float = 4.0,
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each row of ``documents`` (doc_id, text, lang).

    A document is ``base_failed`` if it has too few words, or too many words in repeated trigrams.
    The others are ``kept`` if their ``perplexity``, under a Kneser-Ney model of the whole corpus,
    lies between their language's ``min_perplexity`` and ``max_perplexity``. Lower values indicate
    menus, markup and other boilerplate; higher values indicate noise. The bounds lie
    ``lower_iqr_factor`` and ``upper_iqr_factor`` interquartile ranges beyond the quartiles of the
    language's log perplexities, so a clean corpus does not lose a fixed fraction of its documents.

    In the n-grams, words that occur fewer than ``min_count`` times are replaced by their word
    shapes. ``word_perplexity`` adds the cost of these rare words, based on their counts in other
    texts and their spelling. It must not exceed ``max_word_perplexity``, which is derived in the
    same way as ``max_perplexity``.

    Exact and near-duplicates within a language contribute one representative text to the model and
    the quartiles, so duplicates do not shift the bounds. Each row is still evaluated on its own text.

    Null text is treated as empty and fails the minimum word count. A null language forms its own
    group. A language whose documents all fail has no bounds. Texts are never truncated, and rows
    with null or duplicate ids are evaluated independently. Bounds are inclusive. Other columns are
    ignored regardless of name. Empty input produces an empty result.
    """
    texts = select_text_bytes(documents, col("lang").cast("string"))
    texts = texts.withColumn("digest", xxhash64("text"))

    def compute_batch_stats(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        keys = batch["doc_id"], batch["lang"], batch["digest"]
        return (
            *keys,
            compute_minhash_signatures(words),
            *_compute_text_statistics(words),
        )

    schema = "doc_id long, lang string, digest long, signature array<long>, "
    stats = map_texts(
        texts,
        compute_batch_stats,
        schema + ", ".join(f"{name} long" for name in STATISTIC_COLUMNS),
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    stats = store(stats.withColumn("base_failed", expr(failure_condition)), "quality")
    representatives = store(
        select_representative_digests(stats, "lang", "base_failed"), "leaders"
    )
    distinct_texts, representative_texts = deduplicate_texts(
        texts, stats, representatives
    )

    model = train_kneser_ney(representative_texts.select("text"), order, min_count)
    scores = _compute_log_perplexities(distinct_texts, stats, model)
    model.release()
    representative_scores = representatives.filter("NOT base_failed").join(
        scores, "digest"
    )
    bounds = store(
        _compute_perplexity_bounds(
            representative_scores, lower_iqr_factor, upper_iqr_factor
        ),
        "bands",
    )
    stats = lookup_join(stats, scores, "digest", row_id="doc_id")
    stats = stats.withColumn("language", struct("lang"))
    return lookup_join(stats, bounds, "language", row_id="doc_id").selectExpr(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "NOT base_failed AND by_token BETWEEN low AND high AND by_word <= word_high AS kept",
        "exp(by_word) AS word_perplexity",
        "exp(word_high) AS max_word_perplexity",
        "exp(by_token) AS perplexity",
        "exp(low) AS min_perplexity",
        "exp(high) AS max_perplexity",
    )


def _compute_log_perplexities(
    texts: DataFrame, stats: DataFrame, model: KneserNeyModel
) -> DataFrame:
    """Compute each text's log perplexity without (``by_token``) and with (``by_word``) rare-word costs."""
    cost_inputs = [
        stats.select("digest", "n_words"),
        compute_ngram_costs(texts, model),
        compute_rare_word_costs(texts, model.lexicon).withColumnRenamed(
            "cost", "word_cost"
        ),
    ]
    log_perplexities = (
        union_all(cost_inputs)
        .groupBy("digest")
        .agg(
            expr("max(cost) / (max(n_words) + 1) AS by_token"),
            expr(
                "(max(cost) + zeroifnull(max(word_cost))) / (max(n_words) + 1) AS by_word"
            ),
        )
    )
    return store(log_perplexities, "perplexities")


def _compute_perplexity_bounds(
    scores: DataFrame, lower_iqr_factor: float, upper_iqr_factor: float
) -> DataFrame:
    """Compute each language's accepted log perplexity range from histograms of its scores."""

    def compute_iqr_bounds(column: str) -> DataFrame:
        histogram = scores.groupBy(
            "lang", F.round(column, DECIMALS).alias("value")
        ).count()
        quartiles = histogram.groupBy("lang").agg(
            percentile("value", 0.25, col("count")).alias("first"),
            percentile("value", 0.75, col("count")).alias("third"),
        )
        min_margin = f"ln({MIN_BAND_FACTOR})"
        return quartiles.selectExpr(
            "struct(lang) AS language",
            f"first - greatest({lower_iqr_factor} * (third - first), {min_margin}) AS low",
            f"third + greatest({upper_iqr_factor} * (third - first), {min_margin}) AS high",
        )

    word_bounds = compute_iqr_bounds("by_word").selectExpr(
        "language", "high AS word_high"
    )
    return compute_iqr_bounds("by_token").join(word_bounds, "language")


def _compute_text_statistics(words: Words) -> tuple[np.ndarray, ...]:
    is_char_start = is_not_space(words.data) & (words.data & 0xC0 != 0x80)
    is_symbol = np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    return (
        words.counts,
        count_per_segment(is_char_start, words.text_bounds),
        count_per_segment(is_symbol, words.text_bounds),
        _count_duplicate_lines(words),
        _count_repeated_words(words),
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    stops = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], stops[:-1] + 1])
    has_word = np.diff(np.searchsorted(words.starts, stops), prepend=0) > 0
    starts, stops = starts[has_word], stops[has_word]
    text_indices = np.searchsorted(words.text_bounds, starts, side="right") - 1
    duplicates, _ = _find_duplicate_hash_pairs(
        mix64(hash_spans(words.data, starts, stops)) + mix64(text_indices)
    )
    return np.bincount(text_indices[duplicates], minlength=len(words.counts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    hashes, n_windows = words.windows(REPEAT_WINDOW)
    text_indices = owners(n_windows)
    duplicates = np.concatenate(
        _find_duplicate_hash_pairs(hashes + mix64(text_indices))
    )
    window_starts = (
        words.bounds[text_indices[duplicates]] + places(n_windows)[duplicates]
    )
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[window_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return count_per_segment(is_repeated, words.bounds)


def _find_duplicate_hash_pairs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the original indices of each pair of equal hashes that are adjacent in sorted order."""
    order = np.argsort(hashes)
    pair_starts = np.flatnonzero(np.diff(hashes[order]) == 0)
    return order[pair_starts + 1], order[pair_starts]
