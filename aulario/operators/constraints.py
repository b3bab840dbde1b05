"""Queries that find violations of primary key, foreign key and column type constraints."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    rtrim,
    substring,
    when,
)

from aulario.functions.numbers import truncated
from aulario.operators.columns import any_of, with_columns_evaluated_once
from aulario.operators.joins import lookup_join


class ColumnConstraint(NamedTuple):
    """A column constraint requiring ``measured`` to lie between two exclusive bounds."""

    column_name: str
    rule: str
    measured: Column
    too_low: int | None
    too_high: int


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate values of ``key``, with ``problem`` and ``n_rows`` columns."""
    is_null = col(key).isNull()
    return (
        df.groupBy(key)
        .agg(count("*").alias("n_rows"))
        .filter(is_null | (col("n_rows") > 1))
        .select(
            key, when(is_null, "null").otherwise("repeated").alias("problem"), "n_rows"
        )
    )


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: str, child_key: str
) -> DataFrame:
    """Return child rows whose ``foreign_key`` matches no parent. Null foreign keys are allowed."""
    non_null_df = child_df.filter(col(foreign_key).isNotNull())
    return lookup_join(
        non_null_df,
        parent_df.select(foreign_key),
        [foreign_key],
        "left_anti",
        spread_by=child_key,
    )


def build_constraints(
    exprs: Mapping[str, Column], sql_types: Mapping[str, str]
) -> list[ColumnConstraint]:
    """Build the constraints that ``sql_types`` impose on ``exprs``, which must not contain NaN.

    Trailing spaces and fractions in integer columns are ignored, as they are truncated on write.
    """
    constraints = []
    for name, expr in exprs.items():
        base_type, *type_params = re.findall(r"\w+", sql_types[name])
        if base_type == "varchar":
            # Check byte length first: it avoids counting characters, and nearly all strings pass.
            length = when(
                octet_length(expr) > int(type_params[0]), F.length(rtrim(expr))
            )
            constraints.append(
                ColumnConstraint(name, "length", length, None, int(type_params[0]) + 1)
            )
        elif base_type == "int":
            constraints.append(
                ColumnConstraint(name, "range", expr, -(2**31) - 1, 2**31)
            )
        elif base_type == "decimal":
            bound = 10 ** (int(type_params[0]) - int(type_params[1]))
            constraints.append(ColumnConstraint(name, "precision", expr, -bound, bound))
    return constraints


def violates_any_constraint(constraints: Sequence[ColumnConstraint]) -> Column:
    """Return a predicate that is true if a row violates any constraint.

    Expressions with the same bounds are checked together. Separate checks would push Spark's
    generated method past the JVM's JIT compilation size limit and run ten times slower.
    """
    exprs_by_bounds = defaultdict(list)
    for constraint in constraints:
        exprs_by_bounds[constraint.too_low, constraint.too_high].append(
            constraint.measured
        )
    conditions = []
    for (lower_bound, upper_bound), exprs in exprs_by_bounds.items():
        conditions.append(greatest(*exprs, lit(0)) >= upper_bound)
        if lower_bound is not None:
            conditions.append(least(*exprs, lit(0)) <= lower_bound)
    return any_of(conditions)


def find_constraint_violations(
    df: DataFrame, constraints: Sequence[ColumnConstraint], key: str
) -> DataFrame:
    """Return one row per violation, with ``key``, ``column_name``, ``rule`` and ``measured``."""
    names, rules, exprs, lower_bounds, upper_bounds = map(list, zip(*constraints))
    index = col("index")
    measured = col("measured")
    rule = lit(rules)[index]
    return (
        with_columns_evaluated_once(
            df, {"_broken": violates_any_constraint(constraints)}
        )
        .filter("_broken")
        .select(key, posexplode(array(*exprs)).alias("index", "measured"))
        .filter(
            (measured <= lit(lower_bounds)[index])
            | (measured >= lit(upper_bounds)[index])
        )
        .select(
            key,
            lit(names)[index].alias("column_name"),
            rule.alias("rule"),
            when(rule == "range", truncated(measured))
            .otherwise(measured)
            .alias("measured"),
        )
    )


def truncate_to_lengths(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Truncate strings to their declared lengths. Validated strings only lose trailing spaces."""
    return df.withColumns(
        {
            name: substring(name, 1, max_length)
            for name, max_length in max_lengths.items()
            if name in df.columns
        }
    )
