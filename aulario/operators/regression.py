"""Regressions that aggregate the data in Spark and solve only a small system on the driver."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import compress

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_list,
    count,
    exp,
    inline,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from aulario.operators.joins import lookup_join
from aulario.scratch import materialize

# Prior precision used to shrink each category level's effect toward zero.
_PRIOR_INFORMATION = 5.0


def fit_with_category_effects(
    df: DataFrame,
    features: Sequence[Column],
    categorical_cols: Sequence[str],
    target: Column,
    weight: Column,
    family: str,
    ridge: float,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a binomial or gaussian model with an effect for each level of each categorical column.

    An effect is the level's smoothed residual from a baseline fit on ``features``. Effects are
    joined back from a lookup table, so cardinality is unbounded, and a second fit uses each
    column's effects as an additional feature. Unseen levels have zero effect. Returns a function
    that adds the linear ``predictor`` column to a DataFrame.
    """
    baseline = fit_linear_predictor(df, features, target, weight, family, ridge)
    mean = 1 / (1 + exp(-baseline)) if family == "binomial" else baseline
    variance = mean * (1 - mean) if family == "binomial" else lit(1.0)
    stat_exprs = {
        "residual": weight * (target - mean),
        "information": weight * variance,
    }
    effects_df = materialize(
        df.withColumns(stat_exprs)
        .unpivot(list(stat_exprs), list(categorical_cols), "category", "value")
        .groupBy("category", "value")
        .agg(
            (F.sum("residual") / (F.sum("information") + _PRIOR_INFORMATION)).alias(
                "effect"
            )
        )
    )

    def with_effects(input_df: DataFrame) -> DataFrame:
        input_df = input_df.withColumn("_spread", xxhash64("*"))
        for name in categorical_cols:
            lookup_df = effects_df.filter(col("category") == name).drop("category")
            lookup_df = lookup_df.toDF(name, f"_{name}_effect")
            input_df = lookup_join(
                input_df, lookup_df, [name], "left", spread_by="_spread", null_safe=True
            )
        return input_df

    features = [
        *features,
        *(zeroifnull(f"_{name}_effect") for name in categorical_cols),
    ]
    predictor = fit_linear_predictor(
        with_effects(df), features, target, weight, family, ridge
    )
    return lambda input_df: with_effects(input_df).select(
        *input_df.columns, predictor.alias("predictor")
    )


def fit_linear_predictor(
    df: DataFrame,
    features: Sequence[Column],
    target: Column,
    weight: Column,
    family: str,
    ridge: float,
) -> Column:
    """Fit a generalized linear model and return its linear predictor as a column expression."""
    features = [feature.cast("double") for feature in features]
    max_weight, *non_constant_mask = df.agg(
        F.max(weight), *[F.min(x) < F.max(x) for x in features]
    ).first()
    # Drop constant features: rounding gives them a tiny variance, which breaks standardization.
    features = list(compress(features, non_constant_mask)) or [lit(0.0)]
    # Spark initializes a binomial fit closer to 0 and 1 as weights grow, and diverges when they are
    # large counts. Normalizing the weights changes the initialization but not the solution.
    training_df = df.select(
        array_to_vector(array(*features)).alias("features"),
        target.cast("double").alias("label"),
        (weight / max_weight).alias("weight"),
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=ridge
    )
    model = estimator.fit(training_df)
    terms = (
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def estimate_period_effects(
    df: DataFrame, unit_col: str, period_col: str, value: Column
) -> DataFrame:
    """Estimate each period's ``effect`` on ``value`` by two-way fixed effects least squares.

    ``df`` must have one row per unit and period, with a small number of integer periods. Effects
    are relative to the first period, and null for periods not connected to it through shared units.
    Demeaning within each unit eliminates the unit effects, leaving one equation per period.
    """
    histories_df = df.groupBy(unit_col).agg(
        sort_array(collect_list(struct(period_col, value.alias("value")))).alias(
            "history"
        ),
        avg(value).alias("mean"),
    )
    patterns_df = materialize(
        histories_df.select(
            col("history")[period_col].alias("periods"), "mean", inline("history")
        )
        .groupBy("periods", period_col)
        .agg(count("*").alias("n"), F.sum(col("value") - col("mean")).alias("excess"))
    )
    periods = sorted(
        period for (period,) in patterns_df.select(period_col).distinct().collect()
    )
    totals_df = patterns_df.groupBy(period_col).agg(F.sum("n").alias("n"))
    if not periods:
        return totals_df.withColumn("effect", lit(None).cast("double"))

    overlap_weight = col("n") / size("periods")
    overlap_weights = transform(
        lit(periods),
        lambda period: when(
            array_contains("periods", period), overlap_weight
        ).otherwise(0.0),
    )
    equations_df = patterns_df.groupBy(period_col).agg(
        F.sum("n"), F.sum("excess"), Summarizer.sum(array_to_vector(overlap_weights))
    )
    _, counts, demeaned_sums, overlaps = zip(
        *sorted(equations_df.collect(), key=lambda row: row[0])
    )
    effects = _solve_grounded_laplacian(
        np.diag(counts) - np.array(overlaps), np.array(demeaned_sums)
    )
    effect_by_period = map_from_arrays(lit(periods), lit(effects))
    return totals_df.withColumn("effect", effect_by_period[col(period_col)])


def _solve_grounded_laplacian(
    laplacian: np.ndarray, rhs: np.ndarray
) -> list[float | None]:
    """Solve with the first unknown fixed at 0, returning None for unknowns not connected to it."""
    visited = np.zeros(len(rhs), dtype=bool)
    frontier = np.array([0])
    while frontier.size:
        visited[frontier] = True
        frontier = np.flatnonzero(laplacian[frontier].any(axis=0) & ~visited)
    free_indices = np.flatnonzero(visited)[1:]
    solution = np.zeros(len(rhs))
    solution[free_indices] = np.linalg.solve(
        laplacian[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return [
        float(value) if is_connected else None
        for value, is_connected in zip(solution, visited)
    ]
