"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a subset
of them (doc_id, toxic) and the ``benchmark`` that must not leak into training (item_id, text). Jobs
whose operator rewrites the text output a digest instead of the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from aulario.llm import (
    decontamination,
    exact_dedup,
    language_model,
    mixing,
    near_dedup,
    substring_dedup,
    suffix_dedup,
    token_counts,
    toxicity,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test if the id string's CRC-32 modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    clusters = near_dedup.cluster_near_duplicates(
        read_table(spark, data_dir), width=4, percent=80
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and text digest, after whitespace normalization."""
    docs = read_table(spark, data_dir)
    docs = docs.select("doc_id", "text", exact_dedup.text_digest().alias("text_sha256"))
    marked = exact_dedup.mark_exact_duplicates(docs, keep_text=False)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    marked = decontamination.mark_contaminated(docs, benchmark)
    return marked.select("doc_id", "contaminated", "coverage", "item_id")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train on four fifths of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~in_fold(0, 5)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_table(spark, data_dir)
    return toxicity.score_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus."""
    return language_model.score_texts(
        read_table(spark, data_dir), ~in_fold(2, 7)
    ).select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"),
    )


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    path = tokenizer_path or token_counts.resolve_tokenizer_path("byte_bpe_50k.json")
    counts = token_counts.count_tokens(read_table(spark, data_dir), path)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping first occurrences, and summarize each document."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir), window=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words taken per document, with source weights 1, 2, 3, 1, ... and up to 3 epochs."""
    docs = read_table(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and summarize each document."""
    return suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir), length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
