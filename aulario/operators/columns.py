"""Generic operators for selecting, renaming, casting and cleaning DataFrame columns."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, zeroifnull

from aulario.functions.numbers import nan_to_null, parse_number, whole_number

FRACTIONAL_TYPES = ("float", "double")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins with it are optimized away."""
    return spark.sql(
        f"SELECT CAST(NULL AS struct<{schema}>) AS row WHERE false"
    ).select("row.*")


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns by case-sensitive match. Keys that match no column are ignored."""
    return _with_column_names(df, [renames.get(name, name) for name in df.columns])


def lowercase_columns(df: DataFrame) -> DataFrame:
    return _with_column_names(df, [name.lower() for name in df.columns])


def select_required_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select ``names``, or raise a ``ValueError`` listing all missing columns."""
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise ValueError(f"Required columns are missing: {', '.join(missing_cols)}")
    return df.select(*names)


def select_existing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select ``names`` in the given order, skipping missing columns."""
    return df.select(*[name for name in names if name in df.columns])


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Reorder and cast columns to ``schema``. Missing columns become null; unknown ones raise."""
    unknown_cols = [name for name in df.columns if name not in schema]
    if unknown_cols:
        raise ValueError(f"The table has no column for: {', '.join(unknown_cols)}")
    return df.selectExpr(
        *[
            f"CAST({name if name in df.columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        ]
    )


def nan_to_null_exprs(df: DataFrame, names: Iterable[str]) -> dict[str, Column]:
    """Return an expression per named column, replacing NaN with null in floating-point columns."""
    dtypes = dict(df.dtypes)
    return {
        name: (
            nan_to_null(column(name))
            if dtypes[name] in FRACTIONAL_TYPES
            else column(name)
        )
        for name in names
    }


def nans_to_null(df: DataFrame) -> DataFrame:
    float_cols = [name for name, dtype in df.dtypes if dtype in FRACTIONAL_TYPES]
    return df.withColumns(nan_to_null_exprs(df, float_cols))


def has_any_value(df: DataFrame, ignore: Sequence[str] = ()) -> Column:
    """Return a predicate that is true if any column not in ``ignore`` is neither null nor NaN."""
    exprs = nan_to_null_exprs(df, [name for name in df.columns if name not in ignore])
    return any_of(expr.isNotNull() for expr in exprs.values())


def drop_empty_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows where every column not in ``ignore`` is null or NaN."""
    # Filter on a flag column. With a direct filter, Catalyst's constraint propagation expands every
    # subset of the column aliases, which hangs once twenty columns have been renamed.
    flagged_df = with_columns_evaluated_once(
        df, {"_has_value": has_any_value(df, ignore)}
    )
    return flagged_df.filter("_has_value").drop("_has_value")


def cast_to_bigint(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the named columns, if present, to bigint. Fill missing values with 0 and truncate.

    Non-numeric strings and values that overflow 64 bits raise an error.
    """

    def cast_column(name: str, dtype: str) -> Column:
        value = col(name)
        if dtype in INTEGER_TYPES:
            return zeroifnull(value).cast("bigint")
        return whole_number(parse_number(value) if dtype == "string" else value)

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in df.dtypes if name in names}
    )


def with_columns_evaluated_once(
    df: DataFrame, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns through a single-row generator so that they are evaluated once.

    With ``withColumns``, Catalyst would inline each expression wherever a downstream filter uses
    it, and codegen would fuse it all into one method that may be too large for the JVM to compile.
    A generator is evaluated once, in a separate method.
    """
    struct_expr = struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select("*", inline(array(struct_expr)))


def _with_column_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    duplicate_names = [name for name, count in Counter(names).items() if count > 1]
    if duplicate_names:
        raise ValueError(
            f"Several columns would be named: {', '.join(duplicate_names)}"
        )
    return df.toDF(*names)
