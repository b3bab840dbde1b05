"""Exact deduplication of wide rows, with a bounded number of rows per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from aulario.operators.columns import column, with_columns_evaluated_once
from aulario.operators.joins import split_hot_keys

ROWS_PER_TASK = 250_000

_FINGERPRINT = "_fingerprint"
_DUPLICATE_COUNT = "_copies"


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count targeting ``ROWS_PER_TASK`` rows each, and at least one per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / ROWS_PER_TASK))


def deduplicate_with_counts(
    df: DataFrame, position_col: str, num_partitions: int
) -> DataFrame:
    """Deduplicate on all columns but ``position_col``, keeping its minimum and a ``copies`` count.

    A plain map-side aggregation would hold an entire input split in memory even though nearly all
    rows are distinct. Instead, only very frequent rows are pre-aggregated, and the rest are
    aggregated after repartitioning into ``num_partitions``.
    """
    value_cols = [column(name) for name in df.drop(position_col).columns]
    hashed_df = with_columns_evaluated_once(df, {_FINGERPRINT: xxhash64(*value_cols)})
    hot_df, remaining_df = split_hot_keys(
        hashed_df.withColumn(_DUPLICATE_COUNT, lit(1)), col(_FINGERPRINT)
    )

    def aggregate_duplicates(input_df: DataFrame) -> DataFrame:
        agg_exprs = F.min(position_col).alias(position_col), F.sum(
            _DUPLICATE_COUNT
        ).alias(_DUPLICATE_COUNT)
        return input_df.groupBy(_FINGERPRINT, *value_cols).agg(*agg_exprs)

    repartitioned_df = remaining_df.unionByName(
        aggregate_duplicates(hot_df)
    ).repartition(num_partitions, _FINGERPRINT)
    return (
        aggregate_duplicates(repartitioned_df)
        .drop(_FINGERPRINT)
        .withColumnRenamed(_DUPLICATE_COUNT, "copies")
    )
