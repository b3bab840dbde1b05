"""Consecutive row numbers and running totals that never send a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
    when,
)

from aulario.operators.joins import join_null_safe, lookup_join
from aulario.scratch import materialize, store
from aulario.session import get_shuffle_partitions

SORT_KEY = "sort_key"

# ``monotonically_increasing_id`` stores the row index in the low 33 bits, the partition id above.
_INDEX_BITS = 33
# Spark pads part file numbers to five digits, so more files than this won't sort correctly by name.
_MAX_PARTITIONS = 100_000


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    folder: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Prepend a bigint ``output_col`` of consecutive numbers from ``start``, in ``order_by`` order.

    Rows are range-partitioned, sorted and written once, so the numbering is stable across retries.
    A row's number is its index within its partition plus the sizes of all preceding partitions.
    If ``folder`` is set, the sorted files are kept there, with an ascending ``sort_key`` column.
    ``partitions`` is the number of sort partitions and defaults to the session configuration.
    """
    if not partitions and get_shuffle_partitions(df.sparkSession) <= _MAX_PARTITIONS:
        sorted_df = df.orderBy(*order_by)
    else:
        num_partitions = min(partitions or _MAX_PARTITIONS, _MAX_PARTITIONS)
        sorted_df = df.repartitionByRange(
            num_partitions, *order_by
        ).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.withColumn(SORT_KEY, monotonically_increasing_id())
    return add_row_numbers_from_sort_key(
        store(sorted_df, folder) if folder else materialize(sorted_df),
        output_col,
        start,
    )


def add_row_numbers_from_sort_key(
    stored_df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Replace ``sort_key`` with consecutive numbers in ``output_col``, without shuffling the rows.

    The key must be a ``monotonically_increasing_id`` written with the data, with no rows removed.
    """
    partition_id = shiftright(SORT_KEY, _INDEX_BITS).cast("int")
    row_index = col(SORT_KEY).bitwiseAND(2**_INDEX_BITS - 1)

    partition_sizes = dict(stored_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=start,
    )
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    return stored_df.select((offset + row_index).alias(output_col), "*").drop(SORT_KEY)


def with_sort_key(df: DataFrame, position_col: str, condition: Column) -> DataFrame:
    """Add a sort key to the rows that match ``condition``.

    The result must be stored before it is passed to ``add_row_numbers_by_split``.
    """
    sort_key = when(condition, monotonically_increasing_id())
    return df.sortWithinPartitions(position_col).withColumn(SORT_KEY, sort_key)


def add_row_numbers_by_split(
    stored_df: DataFrame, position_col: str, output_col: str, start: int = 1
) -> DataFrame:
    """Number rows by ``position_col``, avoiding a global sort if they are still in scan order.

    The high bits of a position identify the input split. Rows from the same split and partition
    form a segment, and a row's number is its index within the segment plus the sizes of all
    preceding segments. Falls back to ``add_row_numbers`` if segments overlap or have gaps, for
    example after a shuffle or filter.
    """
    segment_cols = {"_split": position_col, "_partition": SORT_KEY}
    segmented_df = stored_df.withColumns(
        {k: shiftright(v, _INDEX_BITS) for k, v in segment_cols.items()}
    )
    agg_exprs = (
        F.min(position_col),
        F.max(position_col),
        F.min(SORT_KEY),
        F.max(SORT_KEY),
        count("*"),
    )
    segments = segmented_df.groupBy(*segment_cols).agg(*agg_exprs)
    segments = segments.toDF(
        "split", "partition", "first", "last", "low", "high", "size"
    ).collect()
    segments.sort(key=lambda segment: segment.first)
    all_contiguous = all(
        segment.high - segment.low + 1 == segment.size for segment in segments
    )
    if not (
        segments
        and all_contiguous
        and all(a.last < b.first for a, b in pairwise(segments))
    ):
        return add_row_numbers(
            stored_df.drop(SORT_KEY), [position_col], output_col, start
        )

    segment_starts = accumulate((segment.size for segment in segments), initial=start)
    offsets = [
        (segment.split, segment.partition, n - segment.low)
        for segment, n in zip(segments, segment_starts)
    ]
    offset_table = pa.table(list(map(list, zip(*offsets))), [*segment_cols, "_shift"])
    offset_table = stored_df.sparkSession.createDataFrame(offset_table)
    joined_df = lookup_join(
        segmented_df, offset_table, list(segment_cols), spread_by=position_col
    )
    row_number = (col(SORT_KEY) + col("_shift")).alias(output_col)
    return joined_df.select(row_number, *stored_df.drop(SORT_KEY).columns)


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    block: Column,
    weight: Column,
) -> DataFrame:
    """Add ``running_total`` (in ``order_by`` order) and ``group_total`` of ``weight`` per group.

    ``block`` must be non-decreasing in ``order_by``. It splits each group into blocks that are
    summed separately, so the group-level window only processes one row per block.
    """
    block_keys = [*group_cols, "_block"]
    df = df.withColumn("_block", block)
    group_window = Window.partitionBy(*group_cols)
    block_totals_df = df.groupBy(*block_keys).agg(F.sum(weight).alias("_total"))
    offsets_df = block_totals_df.select(
        *block_keys,
        (F.sum("_total").over(group_window.orderBy("_block")) - col("_total")).alias(
            "_before"
        ),
        F.sum("_total").over(group_window).alias("group_total"),
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(df, offsets_df, block_keys)
        .withColumn(
            "running_total", col("_before") + F.sum(weight).over(running_window)
        )
        .drop("_block", "_before")
    )
