"""Test sketches and models against exact results and holdout data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from aulario.analytics import predictions, reports
from aulario.plans import predictions as prediction_jobs
from aulario.plans import profiles, trends
from aulario.plans.common_sql import IS_REGULAR_YEAR, RELEASE_CTES, START_YEAR
from aulario.schema import LABEL, STUDENTS, TEACHERS
from aulario.sources.datasets import read_snapshot
from tests.odd_data import SCHEMAS
from tests.support import assert_same_rows, create_dataframe, query, rows_of
from tests.worked_example import label

LAST_LABEL = "2023-2024 Inicio"
YEARLY_ENROLLMENT_SQL = f"""
SELECT cod_amie, {START_YEAR} AS year, sum(coalesce(total_estudiantes, 0)) AS students
FROM wh_matricula WHERE cod_amie IS NOT NULL AND {IS_REGULAR_YEAR} GROUP BY ALL
"""


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_column_cardinalities(spark, data_dir):
    estimates = rows_of(profiles.approx_column_cardinality(spark, data_dir))
    count_exprs = ", ".join(
        f"[count({name}), count(DISTINCT {name})]" for name, *_ in estimates
    )
    (exact,) = query(data_dir, f"WITH {RELEASE_CTES} SELECT {count_exprs} FROM raw")
    assert len(estimates) == 20
    for (_, non_null, approx_distinct), (n_values, n_distinct) in zip(estimates, exact):
        assert non_null == n_values and is_within_tolerance(approx_distinct, n_distinct)


def test_active_institutions(spark, data_dir):
    rows = rows_of(profiles.approx_active_institutions(spark, data_dir))
    estimates = {row[:2]: row[2:] for row in rows}
    groups = query(
        data_dir,
        """SELECT provincia, anio_lectivo, list(amie) FROM enrollment_raw
        WHERE amie IS NOT NULL AND anio_lectivo IS NOT NULL GROUP BY ALL ORDER BY 2""",
    )
    assert len(estimates) == len(groups)
    seen = {}
    for province, label, codes in groups:
        seen.setdefault(province, set()).update(codes)
        n_rows, active, cumulative = estimates[province, label]
        assert n_rows == len(codes)
        assert is_within_tolerance(active, len(set(codes))) and is_within_tolerance(
            cumulative, len(seen[province])
        )


def test_teacher_load_quantiles(spark, data_dir):
    estimates = rows_of(profiles.approx_teacher_load_quantiles(spark, data_dir))
    ratios = dict(
        query(
            data_dir,
            """SELECT anio_lectivo, list_sort(list(total_estudiantes / total_docentes))
            FROM wh_matricula WHERE total_docentes > 0 AND total_estudiantes NOT NULL GROUP BY 1""",
        )
    )
    assert len(estimates) == 4 * len(ratios)
    for label, percentile, n, ratio in estimates:
        min_rank = bisect_left(ratios[label], ratio) + 1
        max_rank = bisect_right(ratios[label], ratio)
        assert n == len(ratios[label]) and min_rank <= max_rank
        assert (
            min_rank - (0.005 * n + 1)
            <= n * percentile / 100
            <= max_rank + (0.005 * n + 1)
        )


def test_like_for_like_index_has_zero_mean_residual_per_year(spark, data_dir):
    rows = rows_of(trends.like_for_like_trend(spark, data_dir))
    result = {year: (n, index) for year, n, index in rows}
    residuals = {year: [] for year in result}
    sql = f"SELECT list(year), list(students) FROM ({YEARLY_ENROLLMENT_SQL}) WHERE students > 0 GROUP BY cod_amie"
    for years, enrollments in query(data_dir, sql):
        deflated = np.log(np.array(enrollments) / [result[year][1] for year in years])
        for year, residual in zip(years, deflated - deflated.mean()):
            residuals[year].append(residual)
    assert result[min(result)][1] == 100
    for year, (n, _) in result.items():
        assert len(residuals[year]) == n and abs(np.mean(residuals[year])) < 1e-10


def test_closure_risk_scores_holdout_year(spark, data_dir):
    scored_df = prediction_jobs.closure_risk(spark, data_dir)
    expected_sql = f"""
    SELECT cod_amie, max(students) FILTER (year = 2022), max(year) = 2022
    FROM ({YEARLY_ENROLLMENT_SQL}) JOIN wh_institucion USING (cod_amie) GROUP BY 1 HAVING bool_or(year = 2022)
    """
    assert_same_rows(rows_of(scored_df.drop("risk")), query(data_dir, expected_sql))
    assert all(0 <= risk <= 1 for (risk,) in rows_of(scored_df, "risk"))


def test_closure_risk_outperforms_baselines(spark, large_dir):
    summary_df = predictions.predict_closure_risk(
        read_snapshot(spark, large_dir)
    ).summary
    metrics = {row.method: row for row in summary_df.collect()}
    assert metrics["model"].auc > metrics["fewest_students"].auc > 0.55
    assert (
        metrics["model"].mean_squared_error
        < metrics["training_rate"].mean_squared_error
    )


def test_closure_risk_has_no_leakage_from_final_year(spark, small_dir):
    star = read_snapshot(spark, small_dir)
    filtered_df = star.facts.filter((col(LABEL) != LAST_LABEL) | (col(STUDENTS) > 200))
    risks = [
        rows_of(
            predictions.predict_closure_risk(star._replace(facts=facts_df)).rows,
            "cod_amie",
            "risk",
        )
        for facts_df in (star.facts, filtered_df)
    ]
    assert_same_rows(*risks)


def test_teacher_imputation_covers_missing_and_test_rows(spark, data_dir):
    imputed_df = prediction_jobs.estimate_missing_teachers(spark, data_dir)
    expected_sql = f"""
    SELECT id_matricula, if(total_docentes > 0, 'test', 'missing') AS role,
        total_estudiantes, total_docentes
    FROM wh_matricula JOIN wh_institucion USING (cod_amie)
    WHERE total_estudiantes > 0 AND (role = 'missing' OR anio_lectivo = '{LAST_LABEL}')
    """
    assert_same_rows(
        rows_of(imputed_df.drop("estimate")), query(data_dir, expected_sql)
    )
    assert all(
        1 <= estimate < np.inf for (estimate,) in rows_of(imputed_df, "estimate")
    )


def test_teacher_imputation_outperforms_ratio_baseline_without_leakage(
    spark, medium_dir
):
    star = read_snapshot(spark, medium_dir)
    result = predictions.impute_missing_teachers(star)
    metrics = result.summary.first()
    assert (
        metrics.test_facts >= 500
        and metrics.model_error < 0.8 * metrics.single_ratio_error
    )

    perturbed_teachers = when(col(LABEL) == LAST_LABEL, 3).otherwise(1) * col(TEACHERS)
    perturbed_star = star._replace(
        facts=star.facts.withColumn(TEACHERS, perturbed_teachers)
    )
    perturbed_result = predictions.impute_missing_teachers(perturbed_star)
    assert_same_rows(
        rows_of(perturbed_result.rows.drop(TEACHERS)),
        rows_of(result.rows.drop(TEACHERS)),
    )


def test_adjusted_teacher_load_corrects_for_masked_teacher_counts(spark, large_dir):
    star = read_snapshot(spark, large_dir)
    complete_df = star.facts.filter(col(TEACHERS) > 0)
    true_loads_df = reports.teacher_load(star._replace(facts=complete_df)).filter(
        col(TEACHERS) > 3000
    )
    masked_teachers = when(F.hash("id_matricula") % 4 != 0, col(TEACHERS)).otherwise(0)
    masked_star = star._replace(facts=complete_df.withColumn(TEACHERS, masked_teachers))

    adjusted_df = predictions.adjusted_teacher_load(
        masked_star, predictions.impute_missing_teachers(masked_star).rows
    )
    joined_df = adjusted_df.join(true_loads_df, "provincia")
    ratios = rows_of(
        joined_df, "ratio_estudiantes_por_docente", "reported_ratio", "adjusted_ratio"
    )
    assert len(ratios) >= 5
    assert all(
        abs(adjusted - actual) < (reported - actual) / 3
        for actual, reported, adjusted in ratios
    )


def test_models_handle_high_cardinality_and_rare_education_levels(spark, folder_with):
    """Use 40 levels of 12 schools each. Schools in odd-numbered levels have small classes and close."""
    schools = [(f"S{level}-{n}", level, n) for level in range(40) for n in range(12)]
    facts = [
        (code, label(year), students, 0, 0, students // (10 if level % 2 else 40))
        for code, level, n in schools
        for students in [200 + 40 * n]
        for year in ([2020 + n % 4] if level % 2 else range(2020 + n % 4, 2024))
    ]
    facts.append(("S1-3", LAST_LABEL, 3000, 0, 0, None))
    star = read_snapshot(
        spark,
        folder_with(
            wh_institucion=[
                (code, None, None, None, f"L{level}") for code, level, _ in schools
            ],
            wh_matricula=[(fact_id, *fact) for fact_id, fact in enumerate(facts)],
        ),
    )
    estimates = rows_of(
        predictions.impute_missing_teachers(star).rows, TEACHERS, "estimate"
    )
    # The last school is far larger than any in the training data; its estimate must not be capped.
    assert all(
        estimate == pytest.approx(actual or 300, rel=0.25)
        for actual, estimate in estimates
    )
    risks = rows_of(predictions.predict_closure_risk(star).rows, "closed", "risk")
    assert all((risk > 0.5) == closed for closed, risk in risks)


def test_models_handle_empty_or_constant_training_data(spark, small_dir):
    star = read_snapshot(spark, small_dir)
    last_year_df = star.facts.filter(col(LABEL) == LAST_LABEL)
    fallback_df = predictions.impute_missing_teachers(
        star._replace(facts=last_year_df)
    ).rows
    assert set(rows_of(fallback_df, "estimate")) == {(1.0,)}

    constant_columns = {STUDENTS: lit(40), TEACHERS: lit(2), "estudiantes_f": lit(13)}
    two_years_df = star.facts.filter(col(LABEL) >= "2022").withColumns(constant_columns)
    imputed_df = predictions.impute_missing_teachers(
        star._replace(facts=two_years_df)
    ).rows
    assert all(
        estimate == pytest.approx(2) for (estimate,) in rows_of(imputed_df, "estimate")
    )
    scored_df = predictions.predict_closure_risk(star._replace(facts=two_years_df)).rows
    assert set(rows_of(scored_df, "risk")) == {(0.0,)}
    deduplicated_df = two_years_df.dropDuplicates(["cod_amie", LABEL])
    assert set(
        rows_of(predictions.cluster_institutions(deduplicated_df).rows, "segment")
    ) == {(0,)}


@pytest.mark.parametrize("n_schools", [1, 3])
def test_fewer_schools_than_clusters_yields_singleton_clusters(spark, n_schools):
    rows = [(n, f"S{n}", LAST_LABEL, 10 * n, n, n, 2) for n in range(1, n_schools + 1)]
    clustered_df = predictions.cluster_institutions(
        create_dataframe(spark, rows, SCHEMAS["wh_matricula"])
    ).rows
    assert sorted(rows_of(clustered_df, "segment")) == [(n,) for n in range(n_schools)]


def test_clustering_converges_to_compact_clusters(spark, data_dir, tmp_path):
    rows = rows_of(
        prediction_jobs.school_segments(spark, data_dir, str(tmp_path / "profiles"))
    )
    expected_sql = f"""
    SELECT cod_amie, sum(total_estudiantes) AS s, sum(total_docentes) AS t,
        sum(coalesce(estudiantes_f, 0))
    FROM wh_matricula WHERE anio_lectivo = '{LAST_LABEL}' AND cod_amie IS NOT NULL
    GROUP BY 1 HAVING s > 0 AND t > 0
    """
    assert_same_rows([row[:4] for row in rows], query(data_dir, expected_sql))

    students, teachers, female_students, cluster_ids = np.array(
        [row[1:] for row in rows]
    ).T
    features = np.column_stack(
        [np.log(students), np.log(students / teachers), female_students / students]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster_ids) == set(range(6))
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.97
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.6 * (features**2).sum()
    cluster_sizes = rows_of(
        spark.read.parquet(str(tmp_path / "profiles")), "segment", "institutions"
    )
    assert_same_rows(cluster_sizes, enumerate(np.bincount(cluster_ids).tolist()))
