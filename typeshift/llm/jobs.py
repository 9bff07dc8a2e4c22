"""Jobs that run each corpus operator with production settings on a directory of Parquet tables.

The jobs return digests instead of large outputs, so that runs can be compared and audited.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from typeshift.llm.byte_bpe import BytePairCodec, encode_texts
from typeshift.llm.embedding_dedup import find_near_duplicates
from typeshift.llm.jaccard_join import join_similar_documents
from typeshift.llm.licenses import scan_licenses
from typeshift.llm.lm_scoring import score_documents, train_language_model
from typeshift.llm.packing import tokenize_and_chunk, pack_pieces
from typeshift.llm.quality import evaluate_quality
from typeshift.llm.search import search
from typeshift.llm.search_index import build_index
from typeshift.llm.sentence_pieces import SentencePieceCodec, encode_pieces
from typeshift.llm.substring_dedup import remove_repeats
from typeshift.llm.tokenizing import tokenizer_path
from typeshift.llm.toxicity import score_toxicity, train_toxicity

BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def equivalent_sql(name: str) -> str:
    """Return a job's reference DuckDB SQL, used to validate its output on a small corpus."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text()


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word statistics, perplexity and quality filter result."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that are linked by a cosine similarity of at least 0.9."""
    return find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE token ids and of the decoded bytes."""
    codec = BytePairCodec(tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizer_dir))
    return encode_texts(
        read_table(spark, data_dir, "documents"), codec, decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (n, span) -> n + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, documents: DataFrame | None = None
) -> DataFrame:
    """Train a toxicity model on ``data_dir`` and score ``documents`` (default: the same corpus).

    Labels for one fifth of the ids are ``held_out`` for evaluation.
    """
    corpus = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = train_toxicity(
        corpus, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = score_toxicity(corpus if documents is None else documents, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    documents: DataFrame | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack ``documents`` into 4096-token sequences and return the position of each chunk.

    ``documents`` defaults to the table in ``data_dir``.
    """
    documents = (
        read_table(spark, data_dir, "documents") if documents is None else documents
    )
    chunks = tokenize_and_chunk(
        documents, tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 75% on five-word shingles."""
    return join_similar_documents(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability with a model trained with a seventh ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    model = train_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, for contamination review."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return search(index, read_table(spark, data_dir, "benchmark"))


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    codec = SentencePieceCodec(tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir))
    return encode_pieces(
        read_table(spark, data_dir, "documents"), codec, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign a deterministic fold by hashing ``doc_id``. Null ids get -1 (no fold)."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(-1))
