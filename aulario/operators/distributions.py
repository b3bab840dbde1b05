"""Exact order statistics for groups of any size.

Spark's ``percentile`` holds all the distinct values of a group in one task's memory. These
operators instead count each distinct value and derive its ranks from a blockwise running total.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    try_divide,
    when,
)

from aulario.operators.numbering import with_running_total

_BLOCKS_PER_LOG_UNIT = 64


def compute_value_rank_ranges(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the rank range and any ``extra_aggs`` for each distinct finite value in a group.

    Ranks are zero-based and ascending, from ``below`` (inclusive) to ``running_total`` (exclusive).
    ``copies`` is the value's frequency and ``group_total`` is the group's row count.
    """
    value = col(value_col)
    block = floor(signum(value) * log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)
    counts_df = df.groupBy(*group_cols, value_col).agg(
        count("*").alias("copies"), *extra_aggs
    )
    ranked_df = with_running_total(
        counts_df, group_cols, value_col, block, col("copies")
    )
    return ranked_df.withColumn("below", col("running_total") - col("copies"))


def compute_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute each group's size ``n`` and named percentiles, interpolated at ``p * (n - 1)``."""

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = (col("below") <= rank) & (rank < col("running_total"))
        return F.max(when(contains_rank, col(value_col)))

    def interpolate(quantile: float) -> Column:
        rank = (col("group_total") - 1) * quantile
        lower = get_value_at_rank(floor(rank))
        upper = get_value_at_rank(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return (
        compute_value_rank_ranges(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("n"),
            *[
                interpolate(quantile).alias(name)
                for name, quantile in quantiles.items()
            ],
        )
    )


def compute_concentration(
    df: DataFrame, group_cols: Sequence[str], size_col: str
) -> DataFrame:
    """Compute ``n``, ``total``, ``gini`` and ``top_tenth_share`` per group of positive integers.

    In the sum of pairwise differences, each size is added once per smaller size and subtracted once
    per larger size. The sum can therefore be computed from ranks, without a self-join.
    """
    frequency = col("copies")
    num_above = col("group_total") - col("running_total")
    weighted_size = col(size_col) * frequency
    differences = weighted_size.cast("decimal(19,0)") * (col("below") - num_above).cast(
        "decimal(18,0)"
    )
    top_decile_count = least(
        frequency, greatest(ceil(col("group_total") / 10) - num_above, lit(0))
    )
    return (
        compute_value_rank_ranges(df, group_cols, size_col)
        .groupBy(*group_cols)
        .agg(
            F.sum(frequency).alias("n"),
            F.sum(weighted_size).alias("total"),
            (
                F.sum(differences).cast("double")
                / F.sum(frequency)
                / F.sum(weighted_size)
            ).alias("gini"),
            (F.sum(col(size_col) * top_decile_count) / F.sum(weighted_size)).alias(
                "top_tenth_share"
            ),
        )
    )


def area_under_roc(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ``auc`` per group: the probability that a positive scores higher than a negative.

    Ties count as 0.5.
    """
    num_positives = F.sum("hits").cast("double")
    num_negatives = F.sum("copies") - num_positives
    rank_sum = F.sum(col("hits") * (col("below") + col("copies") / 2))
    return (
        compute_value_rank_ranges(
            df, group_cols, score_col, count_if(label_col).alias("hits")
        )
        .groupBy(*group_cols)
        .agg(
            try_divide(
                rank_sum - num_positives * num_positives / 2,
                num_positives * num_negatives,
            ).alias("auc")
        )
    )
