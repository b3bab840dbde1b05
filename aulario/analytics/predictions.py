"""Models trained on the fact table: closure risk, teacher count imputation and clustering."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    stddev_pop,
    struct,
    tanh,
    when,
    zeroifnull,
)

from aulario.analytics.breakdowns import (
    sum_counts_by_code_and_label,
    get_latest_regular_label,
)
from aulario.analytics.reports import REPORT_LABEL
from aulario.analytics.trends import with_adjacent_years, yearly_students
from aulario.functions.numbers import rounded_ratio
from aulario.model.star import StarSchema
from aulario.operators.distributions import area_under_roc
from aulario.operators.joins import lookup_join
from aulario.operators.regression import fit_with_category_effects
from aulario.schema import (
    CATEGORY_COLUMNS,
    CODE,
    FACT_ID,
    LABEL,
    PROVINCE,
    STUDENTS,
    TEACHERS,
    YEAR,
)
from aulario.scratch import materialize

# Knots of the piecewise-linear staffing model, in number of students.
_STAFFING_KNOTS = (8, 16, 32, 128, 1024, 4096)
# A fact's sample weight approaches 1 as enrollment grows, and is 0.5 at this size. This favors the
# schools where most teachers work while limiting the influence of mistyped counts.
_HALF_WEIGHT_STUDENTS = 150


class ModelResult(NamedTuple):
    """Row-level model output and a summary table for evaluation or interpretation."""

    rows: DataFrame
    summary: DataFrame


def predict_closure_risk(star: StarSchema) -> ModelResult:
    """Predict the probability that a code from the second-to-last year doesn't report in the last.

    Trains a logistic regression on size, recent growth and attributes using earlier years. The
    summary compares it on the holdout year with two baselines: ranking by lowest enrollment and
    the training set's closure rate.
    """
    enrollments = yearly_students(star.facts).join(
        star.institutions.select(CODE, *CATEGORY_COLUMNS), CODE
    )
    students = col("students")
    prev_students = col("students_before")
    growth = when(
        (students > 0) & (prev_students > 0), tanh(4 * log(students / prev_students))
    )
    features_df = materialize(
        with_adjacent_years(enrollments).select(
            CODE,
            YEAR,
            students,
            (~col("goes_on")).alias("closed"),
            *CATEGORY_COLUMNS,
            when(students > 0, log(students)).alias("size"),
            growth.alias("growth"),
            prev_students.isNull().alias("is_new"),
        )
    )
    holdout_year = lit(features_df.agg(F.max(YEAR) - 1).first()[0])

    train_df = features_df.filter(col(YEAR) < holdout_year)
    test_df = features_df.filter(col(YEAR) == holdout_year)
    closed = col("closed").cast("int")
    base_rate = train_df.agg(zeroifnull(avg(closed))).first()[0]
    risk = lit(base_rate)
    if 0 < base_rate < 1:
        log_students = zeroifnull("size")
        features = [
            least(log_students, lit(math.log(50))),
            log_students,
            isnull("size"),
            zeroifnull("growth"),
            col("is_new"),
        ]
        predict = fit_with_category_effects(
            train_df, features, CATEGORY_COLUMNS, closed, lit(1), "binomial", ridge=2e-3
        )
        test_df = predict(test_df)
        risk = 1 / (1 + exp(-col("predictor")))

    predictions = test_df.select(CODE, students, "closed", risk.alias("risk"))
    return ModelResult(predictions, _evaluate_closure_model(predictions, base_rate))


def impute_missing_teachers(star: StarSchema) -> ModelResult:
    """Estimate teacher counts for facts that report none, and for the latest year as a test set.

    Fits a regression of log teachers on attributes and a piecewise-linear function of log
    students, using only the remaining facts. The summary reports mean absolute error on the test
    set for the model and for a baseline that applies a single overall ratio.
    """
    students = col(STUDENTS)
    teachers = col(TEACHERS)
    enrollments = star.facts.filter(students > 0).withColumn(
        "is_missing", zeroifnull(teachers) <= 0
    )
    institutions = star.institutions.select(CODE, *CATEGORY_COLUMNS)

    # Pre-aggregate facts with identical features: least squares only needs their count and mean.
    grouped_facts = materialize(
        lookup_join(enrollments, institutions, [CODE], spread_by=FACT_ID)
        .groupBy(LABEL, "is_missing", STUDENTS, *CATEGORY_COLUMNS)
        .agg(
            count("*").alias("n"),
            F.sum(teachers).alias("all_teachers"),
            avg(log(teachers)).alias("log_teachers"),
        )
    )
    is_test = coalesce(
        col(LABEL) == get_latest_regular_label(grouped_facts), lit(False)
    )
    needs_estimate = col("is_missing") | is_test
    train_df = grouped_facts.filter(~needs_estimate)
    baseline_ratio = train_df.agg(
        F.sum("all_teachers") / F.sum(students * col("n"))
    ).first()[0]

    scoring_df = lookup_join(
        enrollments.filter(needs_estimate), institutions, [CODE], spread_by=FACT_ID
    )
    estimate = lit(1.0)
    if baseline_ratio:
        scoring_df = _fit_staffing_model(train_df)(scoring_df)
        estimate = greatest(least(exp("predictor"), lit(sys.float_info.max)), estimate)
    role = when(col("is_missing"), "missing").otherwise("test")
    predictions = materialize(
        scoring_df.select(
            FACT_ID, role.alias("role"), STUDENTS, TEACHERS, estimate.alias("estimate")
        )
    )
    metrics = predictions.filter("role = 'test'").agg(
        count("*").alias("test_facts"),
        avg(F.abs(col("estimate") - teachers)).alias("model_error"),
        avg(F.abs(students * lit(baseline_ratio) - teachers)).alias(
            "single_ratio_error"
        ),
    )
    return ModelResult(predictions, metrics)


def adjusted_teacher_load(
    star: StarSchema, estimates: DataFrame, label: str = REPORT_LABEL
) -> DataFrame:
    """Compute teacher load by province with and without ``impute_missing_teachers`` estimates."""
    imputations = estimates.filter("role = 'missing'").select(FACT_ID, "estimate")
    adjusted_teachers = coalesce(F.round("estimate").cast("bigint"), TEACHERS)
    facts = star.facts.filter(col(LABEL) == label).join(imputations, FACT_ID, "left")
    return (
        lookup_join(facts, star.placed_institutions(), [CODE], spread_by=FACT_ID)
        .groupBy(PROVINCE)
        .agg(
            count("estimate").alias("facts_estimated"),
            F.sum(TEACHERS).alias("reported_teachers"),
            F.sum(adjusted_teachers).alias("adjusted_teachers"),
            rounded_ratio(F.sum(STUDENTS), F.sum(TEACHERS)).alias("reported_ratio"),
            rounded_ratio(F.sum(STUDENTS), F.sum(adjusted_teachers)).alias(
                "adjusted_ratio"
            ),
        )
    )


def cluster_institutions(
    facts: DataFrame, label: str = REPORT_LABEL, k: int = 6
) -> ModelResult:
    """Cluster institutions with k-means on standardized size, teacher load and share of women.

    The summary reports the institution count and mean feature values for each cluster.
    """
    schools = materialize(
        sum_counts_by_code_and_label(
            facts.filter(isnotnull(CODE) & (col(LABEL) == label))
        )
        .select(CODE, STUDENTS, TEACHERS, "estudiantes_f")
        .toDF(CODE, "students", "teachers", "women")
        .filter("students > 0 AND teachers > 0")
    )
    features = {
        "log_students": log("students"),
        "log_load": log(col("students") / col("teachers")),
        "share_of_women": col("women") / col("students"),
    }
    # Detect constant features with min and max, since rounding error can make stddev nonzero.
    moments = [
        struct(avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature)))
        for feature in features.values()
    ]
    n_schools, *feature_stats = schools.agg(count("*"), *moments).first()

    clustered = schools.withColumn("segment", lit(0))
    if n_schools:
        standardized = [
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(features.values(), feature_stats)
        ]
        features_df = schools.withColumn(
            "features", array_to_vector(array(*standardized))
        )
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=k,
            predictionCol="segment",
            solver="row",
            seed=1,
            initSteps=3,
            maxIter=100,
            tol=0.01,
        )
        clustered = kmeans.fit(features_df).transform(features_df).drop("features")

    profiles = clustered.groupBy("segment").agg(
        count("*").alias("institutions"),
        *[avg(feature).alias(f"mean_{name}") for name, feature in features.items()],
    )
    return ModelResult(clustered, profiles)


def _fit_staffing_model(train_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit the model and return a function that adds predicted log teachers as ``predictor``."""
    log_students = log(STUDENTS)
    features = [
        log_students,
        *[
            greatest(log_students - math.log(knot), lit(0.0))
            for knot in _STAFFING_KNOTS
        ],
    ]
    weight = col("n") / (1 + _HALF_WEIGHT_STUDENTS / col(STUDENTS))
    target = col("log_teachers")
    return fit_with_category_effects(
        train_df, features, CATEGORY_COLUMNS, target, weight, "gaussian", ridge=1e-5
    )


def _evaluate_closure_model(predictions: DataFrame, base_rate: float) -> DataFrame:
    risk, rate = col("risk"), lit(base_rate)
    methods = {
        "model": (log(risk + 1e-300), risk),
        "fewest_students": (-col("students").cast("double"), lit(None)),
        "training_rate": (rate, rate),
    }
    method_structs = [
        struct(
            lit(method).alias("method"),
            score.alias("score"),
            probability.alias("chance"),
        )
        for method, (score, probability) in methods.items()
    ]
    method_scores = predictions.select("closed", inline(array(*method_structs)))
    error = col("chance") - col("closed").cast("int")
    metrics = method_scores.groupBy("method").agg(
        avg(error * error).alias("mean_squared_error")
    )
    return area_under_roc(method_scores, ["method"], "score", "closed").join(
        metrics, "method"
    )
