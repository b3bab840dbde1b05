"""School-year labels. A regular one is spelled exactly like ``2023-2024 Inicio``."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, substring, when

from aulario.schema import LABEL

PERIOD = "period"

_YEAR_RANGE_PATTERN = "[0-9]{4}-[0-9]{4}"
_SUFFIX = " Inicio"
_REGULAR_LABEL_PATTERN = _YEAR_RANGE_PATTERN + _SUFFIX
_IRREGULAR_PERIOD = "other"


def is_regular(label: Column) -> Column:
    return label.rlike(rf"\A{_REGULAR_LABEL_PATTERN}\z")


def start_year(label: Column) -> Column:
    """Return the first year of a regular label, or null for any other label."""
    return when(is_regular(label), substring(label, 1, 4).cast("int"))


def period(label: Column) -> Column:
    """Return the partition value for a label's facts.

    The value is ``2023-2024`` for a regular label, ``2023-2024-other`` for any other label starting
    with those years, and ``other`` otherwise. Raw labels make poor partition directory names: they
    may be empty or very long, or differ only in case or whitespace.
    """
    years = substring(label, 1, 9)
    return (
        when(is_regular(label), years)
        .when(
            years.rlike(_YEAR_RANGE_PATTERN),
            concat(years, lit(f"-{_IRREGULAR_PERIOD}")),
        )
        .otherwise(_IRREGULAR_PERIOD)
    )


def label_to_period(label: str) -> str:
    """Return the ``period`` of a label given as a Python string."""
    if re.fullmatch(_REGULAR_LABEL_PATTERN, label):
        return label[:9]
    return (
        f"{label[:9]}-{_IRREGULAR_PERIOD}"
        if re.match(_YEAR_RANGE_PATTERN, label)
        else _IRREGULAR_PERIOD
    )


def with_period(df: DataFrame) -> DataFrame:
    return df.withColumn(PERIOD, period(col(LABEL)))


def with_label_partition_pruning(
    df: DataFrame, partition_col: str = PERIOD
) -> DataFrame:
    """Let label filters prune ``period`` partitions, and drop the partition column.

    Regular labels are rebuilt from the partition value, which turns any predicate on them into a
    partition filter. For irregular labels, restating the partitioning expression lets Catalyst
    infer the only partition that can contain a given label.
    """
    partition = col(partition_col)
    regular_df = df.filter(~partition.endswith(_IRREGULAR_PERIOD))
    irregular_df = df.filter(
        partition.endswith(_IRREGULAR_PERIOD) & (partition == period(col(LABEL)))
    )
    rebuilt_df = regular_df.withColumn(LABEL, concat(partition, lit(_SUFFIX)))
    return rebuilt_df.unionByName(irregular_df).drop(partition_col)
