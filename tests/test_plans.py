"""Test each SQL-expressible job against its reference query on typical, edge-case and empty data."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from aulario import cli
from aulario.plans import (
    extracts,
    extracts_sql,
    modeling,
    modeling_sql,
    profiles,
    profiles_sql,
)
from tests.support import assert_matches_sql, get_query_plan, query, rows_of

JOBS = cli.discover_jobs()


def _get_reference_sql(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if _get_reference_sql(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


def _check_jobs_concurrently(subtests, job_names, check_job) -> None:
    """Run job checks concurrently, since Spark scheduling overhead dominates small jobs."""
    with ThreadPoolExecutor(6) as pool:
        for name, future in [
            (name, pool.submit(check_job, name)) for name in job_names
        ]:
            with subtests.test(name):
                future.result()


@pytest.mark.parametrize("data", ["small_dir", "odd_dir", "empty_dir"])
def test_jobs_match_reference_sql(spark, subtests, request, data):
    data_dir = request.getfixturevalue(data)
    _check_jobs_concurrently(
        subtests,
        JOBS_WITH_SQL,
        lambda name: assert_matches_sql(
            JOBS[name](spark, data_dir), _get_reference_sql(name), data_dir
        ),
    )


def test_reports_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(JOBS["teacher_load_by_province"](spark, small_dir))
    assert "EqualTo(anio_lectivo,2023-2024 Inicio)" in plan
    assert "nombre_institucion" not in plan and "estudiantes_f" not in plan
    plan = get_query_plan(JOBS["enrollment_trend"](spark, small_dir))
    assert (
        "EqualTo(provincia,LOJA)" in plan and "GreaterThanOrEqual(anio_lectivo," in plan
    )


def test_jobs_without_reference_sql_handle_empty_input(spark, subtests, empty_dir):
    def check_job(name):
        rows = rows_of(JOBS[name](spark, empty_dir))
        if name == "approx_column_cardinality":
            assert [row[1:] for row in rows] == [(0, 0)] * 20
        else:
            assert rows == []

    _check_jobs_concurrently(subtests, JOBS_WITHOUT_SQL, check_job)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (profiles.head_rows, profiles_sql.HEAD_ROWS),
        (modeling.sort_newest_first, modeling_sql.SORT_NEWEST_FIRST),
        (extracts.facts_newest_first, extracts_sql.FACTS_NEWEST_FIRST),
        (extracts.institutions_by_load, extracts_sql.INSTITUTIONS_BY_TEACHER_LOAD),
        (
            extracts.institutions_by_gender_share,
            extracts_sql.INSTITUTIONS_BY_GENDER_SHARE,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_sorted_jobs_match_reference_row_order(spark, odd_dir, as_if_large, job, sql):
    assert rows_of(job(spark, odd_dir)) == query(odd_dir, sql)
