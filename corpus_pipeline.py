"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the raw
``documents`` and ``labels`` tables. Every stage except the last returns the retained documents with
the same columns, and empty input produces empty output. Filtering is keyed on ``doc_id``: rows that
share an id (including a null id) are all dropped if any of them is toxic or low quality, and are
retained together if any of them is the representative of its near-duplicate cluster.
Texts are never truncated, and extra columns are passed through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    length,
    lit,
    min_by,
    struct,
    to_json,
)

from typeshift.llm import jobs
from typeshift.llm.execution import store
from typeshift.llm.jaccard_join import join_similar_documents
from typeshift.llm.quality import evaluate_quality
from typeshift.llm.substring_dedup import with_deduplicated_text
from typeshift.operators.joins import lookup_join


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are predicted to be toxic.

    A score of exactly 0.5 counts as toxic. Null texts, empty texts and non-toxic duplicate rows
    are retained.
    """
    return _drop_rejected(
        docs, jobs.toxicity_scores(spark, sf_dir, docs).filter("predicted = 1")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove null, short and repetitive texts, as well as perplexity outliers.

    The perplexity bounds are inclusive. Duplicate rows that pass the checks are all retained.
    """
    return _drop_rejected(docs, evaluate_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate its rows.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON. Null
    and empty texts never match. The 75% Jaccard similarity threshold is inclusive.
    """
    doc_stats_df = (
        join_similar_documents(docs)
        .groupBy("doc_id")
        .agg(
            bool_or(expr("doc_id <=> component_id")).alias("leads"),
            count("*").alias("n_rows"),
        )
    )
    labeled_df = _join_labels(
        docs, doc_stats_df.filter("NOT leads OR n_rows > 1"), "leads"
    )
    first_row = min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    deduplicated_df = (
        labeled_df.filter("leads").groupBy("id", "row.text").agg(first_row)
    )
    return (
        labeled_df.filter("leads IS NULL")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte substrings and drop documents that become empty as a result.

    All occurrences are removed, including those in duplicate rows. Texts that were already null or
    empty are retained.
    """
    deduplicated_df = with_deduplicated_text(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 4096-token sequences.

    A null or empty text produces a single one-token chunk. Duplicate rows are packed independently.
    """
    return jobs.packed_sequences(spark, sf_dir, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    rejected_df = rejected_df.select("doc_id", lit(True).alias("rejected")).distinct()
    return (
        _join_labels(docs, rejected_df, "rejected")
        .filter("rejected IS NULL")
        .select("row.*")
    )


def _join_labels(docs: DataFrame, labels_df: DataFrame, label_col: str) -> DataFrame:
    """Left join labels to documents wrapped as ``row``. Most unlabeled rows skip the shuffle."""
    join_key = struct(col("doc_id").cast("long").alias("doc_id")).alias("id")
    labels_df = store(labels_df.select(join_key, label_col), "verdicts")
    keyed_df = docs.select(struct("*").alias("row"), join_key)
    return lookup_join(keyed_df, labels_df, "id", row_id="row.text", screen=True)
