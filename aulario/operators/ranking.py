"""Selection of top-ranked rows per group, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, max_by, struct


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    non_key_struct = struct(*[name for name in df.columns if name not in keys])
    max_df = df.groupBy(*keys).agg(
        max_by(non_key_struct, struct(*order_by)).alias("_winner")
    )
    return max_df.select(*keys, "_winner.*")


def first_per_key(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Return the row with the lowest integer ``position_col`` for each key."""
    return greatest_per_key(df, keys, [bitwise_not(position_col)])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], period_col: str, position_col: str
) -> DataFrame:
    """Return the latest row by ``period_col`` for each key, breaking ties by lowest position."""
    return greatest_per_key(df, keys, [period_col, bitwise_not(position_col)])


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``position``.

    Spark plans this as a ``WindowGroupLimit``: each task keeps its local top ``k`` rows per group,
    and only those are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(col("position") <= k)
