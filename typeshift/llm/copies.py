"""Exact and near-duplicate removal: keep one text per group, without pairwise comparisons.

Near-duplicates are texts whose MinHash signatures match in at least one LSH band. The probability
of a match is 99.98% for texts that share 80% of their shingles, and 0.01% for those that share 5%.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, posexplode

from typeshift.llm.arrays import counts_to_offsets, to_list_array, mix64
from typeshift.llm.execution import store
from typeshift.llm.words import Words
from typeshift.operators.joins import split_by_bloom_filter

SHINGLE_WORDS = 3
N_BANDS = 16
HASHES_PER_BAND = 4

_FACTORS = mix64(np.arange(1, N_BANDS * HASHES_PER_BAND + 1)).astype(np.uint32) | 1


def compute_minhash_signatures(words: Words) -> pa.ListArray:
    """Compute each text's MinHash signature, reduced to one hash per LSH band."""
    shingles, n_shingles = words.windows(SHINGLE_WORDS, pad=True)
    shingles = shingles.astype(np.uint32)
    nonempty_rows = np.flatnonzero(n_shingles)
    starts = counts_to_offsets(n_shingles)[nonempty_rows]
    bands = np.zeros((len(n_shingles), N_BANDS), np.uint64)
    for i, factor in enumerate(_FACTORS):
        band = nonempty_rows, i % N_BANDS
        bands[band] = mix64(
            bands[band] + np.minimum.reduceat(shingles * factor, starts)
        )
    return to_list_array(
        bands.ravel().view(np.int64), N_BANDS * np.arange(len(bands) + 1)
    )


def select_representative_digests(signatures: DataFrame, *within: str) -> DataFrame:
    """Return each distinct ``digest`` that is the minimum in every LSH bucket of its ``signature``.

    Rows only count as duplicates if they also match on the ``within`` columns.
    """
    bands = signatures.select(
        *within, "digest", posexplode("signature").alias("number", "band")
    )
    min_digests = bands.groupBy(*within, "number", "band").agg(
        F.min("digest").alias("digest")
    )
    return (
        min_digests.groupBy(*within, "digest")
        .count()
        .filter(col("count") == N_BANDS)
        .drop("count")
    )


def deduplicate_texts(
    texts: DataFrame, digests: DataFrame, representative_digests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``digest`` and ``text`` rows, and the subset that are representatives.

    ``digests`` holds the digest of every row of ``texts``. The shuffle is mostly limited to exact
    duplicates, which are shuffled only once. A Bloom filter identifies near-duplicates among the
    rest; representatives that would be false positives go through the shuffle too.
    """
    rows = digests.selectExpr("digest", "1 AS n_rows", "false AS leads")
    rows = rows.union(representative_digests.selectExpr("digest", "0", "true")).groupBy(
        "digest"
    )
    duplicates = rows.agg(
        F.sum("n_rows").alias("n_rows"), bool_or("leads").alias("leads")
    )
    duplicates = store(duplicates.filter("n_rows > 1 OR NOT leads"), "copies")
    exact_duplicates = duplicates.filter("n_rows > 1")
    near_duplicates = duplicates.filter("n_rows = 1")
    false_positives, _ = split_by_bloom_filter(
        representative_digests.select("digest"), near_duplicates, "digest"
    )
    candidate_digests = store(
        exact_duplicates.select("digest").union(false_positives), "unsure"
    )

    candidates, unique_texts = split_by_bloom_filter(
        texts.select("digest", "text"), candidate_digests, "digest"
    )
    # Group by digest alone so that the join can reuse the partitioning.
    candidates = candidates.groupBy("digest").agg(F.min("text").alias("text"))
    candidates = candidates.join(duplicates.drop("n_rows"), "digest", "left").fillna(
        {"leads": True}
    )
    candidates = store(candidates, "texts")
    _, representatives = split_by_bloom_filter(unique_texts, near_duplicates, "digest")
    representatives = representatives.unionByName(
        candidates.filter("leads").drop("leads")
    )
    return unique_texts.unionByName(candidates.drop("leads")), representatives
