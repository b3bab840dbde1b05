"""Data profiling for tables with any schema. Each profile takes a single pass over the data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    grouping,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    when,
)

from aulario.functions.sketches import distinct_sketch, sketch_key
from aulario.operators.columns import (
    FRACTIONAL_TYPES,
    INTEGER_TYPES,
    column,
    has_any_value,
    nan_to_null_exprs,
    with_columns_evaluated_once,
)
from aulario.operators.ranking import top_per_group


def shape(df: DataFrame) -> DataFrame:
    """Count the rows, the columns, and the rows in which every value is missing."""
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        count_if(~has_any_value(df)).alias("n_empty_rows"),
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, non-null count, and max length or numeric range."""

    def build_metrics(position: int, dtype: str, value: Column) -> dict[str, Column]:
        string_value = value if dtype == "string" else lit(None)
        numeric_value = (
            value if dtype in FRACTIONAL_TYPES + INTEGER_TYPES else lit(None)
        )
        return {
            "position": lit(position),
            "data_type": lit(dtype),
            "non_null": count(value),
            "max_length": F.max(length(string_value)),
            "min_value": F.min(numeric_value.cast("double")),
            "max_value": F.max(numeric_value.cast("double")),
        }

    return _aggregate_per_column(df, build_metrics)


def count_missing_values(df: DataFrame, by: str) -> DataFrame:
    """Count missing values per column, overall and per label in ``by``, omitting zero counts."""

    def build_metrics(position: int, dtype: str, value: Column) -> dict[str, Column]:
        return {"n_missing": count("*") - count(value), "n_rows": count("*")}

    scope = when(grouping(by) == 1, "all").otherwise("label").alias("scope")
    return (
        _aggregate_per_column(df, build_metrics, [by])
        .groupingSets([["column_name"], ["column_name", by]], "column_name", by)
        .agg(
            scope,
            F.sum("n_missing").alias("n_missing"),
            F.sum("n_rows").alias("n_rows"),
        )
        .filter(col("n_missing") > 0)
        .select("scope", by, "column_name", "n_missing", "n_rows")
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""

    def build_metrics(position: int, dtype: str, value: Column) -> dict[str, Column]:
        distinct_count = hll_sketch_estimate(distinct_sketch(value))
        return {"non_null": count(value), "distinct_values": distinct_count}

    # Sketch aggregates evaluate their arguments in interpreted mode, so hash first to use codegen.
    exprs = nan_to_null_exprs(df, df.columns).values()
    keys = {f"_key_{index}": sketch_key(expr) for index, expr in enumerate(exprs)}
    return _aggregate_per_column(
        with_columns_evaluated_once(df, keys).select(*keys).toDF(*df.columns),
        build_metrics,
    )


def get_top_values(df: DataFrame, k: int) -> DataFrame:
    """Return each string column's ``k`` most frequent values and their share of non-null rows."""
    string_cols = [column(name) for name, dtype in df.dtypes if dtype == "string"]
    counts_df = (
        df.unpivot([], string_cols, "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
    )
    totals_df = counts_df.groupBy("column_name").agg(F.sum("n_rows").alias("total"))
    top_df = top_per_group(counts_df, ["column_name"], [desc("n_rows"), "value"], k)
    share = (col("n_rows") / col("total")).alias("share")
    return top_df.join(totals_df, "column_name").select(
        "column_name", "position", "value", "n_rows", share
    )


def _aggregate_per_column(
    df: DataFrame,
    build_metrics: Callable[[int, str, Column], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute metrics for all columns in one aggregation, then unpivot to one row per column."""
    exprs = nan_to_null_exprs(df, df.columns)
    summaries = [
        struct(
            lit(name).alias("column_name"),
            *[
                metric.alias(key)
                for key, metric in build_metrics(position, dtype, exprs[name]).items()
            ],
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return (
        df.groupBy(*by).agg(array(*summaries).alias("_all")).select(*by, inline("_all"))
    )
