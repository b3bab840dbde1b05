"""Build a training mix from raw documents in five stages.

Each stage consumes the previous stage's output. The first four only filter rows and leave every
column unchanged. In all stages, null text is treated as empty, null ids sort last, rows that
share an id are separate documents, and empty input produces empty output.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from aulario.llm import decontamination, exact_dedup, jobs, mixing, near_dedup, toxicity
from aulario.scratch import new_scratch_folder, scratch_scope, store
from aulario.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled data in ``sf_dir``."""
    model = jobs.train_toxicity_model(spark, jobs.read_table(spark, sf_dir), sf_dir)
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, at 80% similarity of five-word shingles."""
    return near_dedup.drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources at weights 1, 2, 3, 1, ..., with a row per sample of a full or partial text."""
    mix = mixing.apply_mix_plan(mixing.plan_mix(docs, mixing.cyclic_weights(docs)))
    return mix.withColumn("n_chars", length("text").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing and reading back each result."""
    docs = jobs.read_table(spark, sf_dir)
    for name, stage in STAGES:
        folder = new_scratch_folder(spark, name)
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), folder, compression="zstd")
    return docs


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    run(build_session(), data_folder).write.parquet(output_folder)
