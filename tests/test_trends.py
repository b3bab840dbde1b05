"""Test trends, histories and lineage against hand-computed expected rows."""

from __future__ import annotations

import pytest

from aulario.plans import identity, trends
from tests.support import assert_same_rows, rows_of
from tests.worked_example import WAREHOUSE, label, release


def facts(**students_by_code: list) -> list[tuple]:
    """Build fact rows from each school code's yearly student counts, starting in 2010.

    ``...`` skips a year, and a tuple produces multiple facts for the same year.
    """
    rows = [
        (code, label(year), students)
        for code, yearly_counts in students_by_code.items()
        for year, counts in enumerate(yearly_counts, 2010)
        for students in (counts if isinstance(counts, tuple) else [counts])
        if counts is not ...
    ]
    ignored_rows = [("A", "2019-2020 Fin", 999), (None, label(2010), 999)]
    return [(fact_id, *row) for fact_id, row in enumerate(rows + ignored_rows)]


def returns(*rows: tuple, columns: str) -> list[dict]:
    """Build raw rows from tuples of a school code, a year and the values for ``columns``."""
    column_names = ["amie", "anio_lectivo", *columns.split()]
    labeled_rows = [
        (code, year and label(year), *values) for code, year, *values in rows
    ]
    return release(*[dict(zip(column_names, row)) for row in labeled_rows])


@pytest.fixture
def provinces_dir(folder_with):
    rows = facts(
        A=[16, (9, 6), ..., 20], B=[..., None, ..., ...], C=[..., 5, 8], E=[1] * 9
    )
    return folder_with(**WAREHOUSE | {"wh_matricula": rows})


def test_province_trend_fills_missing_years(spark, provinces_dir):
    assert_same_rows(
        rows_of(trends.enrollment_trend_by_province(spark, provinces_dir)),
        [
            ("LOJA", 2010, 1, 16, None, None),
            ("LOJA", 2011, 2, 15, -1, -6.3),
            ("LOJA", 2012, 0, 0, -15, -100.0),
            ("LOJA", 2013, 1, 20, 20, None),
            (None, 2010, 0, 0, None, None),
            (None, 2011, 1, 5, 5, None),
            (None, 2012, 1, 8, 3, 60.0),
            (None, 2013, 0, 0, -8, -100.0),
        ],
    )


def test_reporting_gap_counts_as_closure_and_opening(spark, provinces_dir):
    assert_same_rows(
        rows_of(trends.openings_and_closures(spark, provinces_dir)),
        [
            ("LOJA", 2011, 1, 0, 1, 0, 0, -1),
            ("LOJA", 2012, 0, 2, 0, 0, 15, 0),
            ("LOJA", 2013, 1, 0, 0, 20, 0, 0),
            (None, 2011, 1, 0, 0, 5, 0, 0),
            (None, 2012, 0, 0, 1, 0, 0, 3),
            (None, 2013, 0, 1, 0, 0, 8, 0),
        ],
    )


def test_classifies_reporting_spells_as_resumed_open_or_closed(spark, folder_with):
    rows = facts(A=[1, (1, 1), ..., None, 0], B=[1, ..., 1])
    assert_same_rows(
        rows_of(trends.reporting_spells(spark, folder_with(wh_matricula=rows))),
        [
            ("A", 1, 2010, 2011, "resumed"),
            ("A", 2, 2013, 2014, "open"),
            ("B", 1, 2010, 2010, "resumed"),
            ("B", 2, 2012, 2012, "closed"),
        ],
    )


def test_unchanged_or_missing_year_ends_decline(spark, folder_with):
    rows = facts(A=[9, (4, 4), 7, 6, 6, 5, 4, 3, None], B=[9, 8, 7, ..., 6, 5, 4])
    assert_same_rows(
        rows_of(trends.declining_schools(spark, folder_with(wh_matricula=rows))),
        [("A", 2010, 2013, 3, 9, 6), ("A", 2014, 2018, 4, 6, 0)],
    )


def test_outlier_threshold_is_inclusive_at_four_times_median(spark, folder_with):
    rows = facts(A=[3, 10, 14, (40, 8)], B=[4, 12, 47], C=[1, 900], D=[0, None, 50])
    assert_same_rows(
        rows_of(trends.enrollment_outliers(spark, folder_with(wh_matricula=rows))),
        [("A", 2010, 3, 12.0, "low"), ("A", 2013, 48, 12.0, "high")],
    )


def test_forecast_skips_missing_years_and_clamps_at_zero(spark, folder_with):
    rows = facts(
        A=[10, 12, ..., (8, 8)], B=[..., ..., 9, 2], C=[..., ..., ..., 5], D=[1, 2]
    )
    assert_same_rows(
        rows_of(trends.enrollment_forecast(spark, folder_with(wh_matricula=rows))),
        [
            ("A", 3, 2.0, 2014, 18.0),
            ("B", 2, -7.0, 2014, 0.0),
            ("C", 1, 0.0, 2014, 5.0),
        ],
    )


def test_detects_moves_from_last_known_province(spark, folder_with):
    rows = returns(
        ("A", 2010, 11, 5),
        ("A", 2011, 0, 6),
        ("A", 2013, 3.5, 7.9),
        ("A", 2013, 11, 8),
        ("A", 2014, 11, None),
        ("B", 2012, 11, 1),
        ("B", 2013, 3, 2),
        columns="cod_provincia total_estudiantes",
    )
    assert_same_rows(
        rows_of(trends.province_moves(spark, folder_with(enrollment_raw=rows))),
        [(2013, 11, 3, 2, 9), (2014, 3, 11, 1, 0)],
    )


def test_reverting_to_earlier_values_creates_new_version(spark, folder_with):
    rows = returns(
        ("A", 2010, "Alba"),
        ("A", 2010, "Ignored"),
        ("A", 2013, "Alba"),
        ("A", 2014, None),
        ("A", 2015, None),
        ("A", 2016, "Alba"),
        ("B", None, "Undated"),
        columns="nombre_institucion",
    )
    assert_same_rows(
        rows_of(
            trends.dim_institution_history(spark, folder_with(enrollment_raw=rows))
        ),
        [
            ("A", 1, label(2010), label(2014), "Alba", *[None] * 6),
            ("A", 2, label(2014), label(2016), None, *[None] * 6),
            ("A", 3, label(2016), None, "Alba", *[None] * 6),
        ],
    )


def test_enrollment_uses_point_in_time_province(spark, folder_with):
    rows = returns(
        ("A", 2011, "LOJA"), ("A", 2013, None), ("B", 2010, "LOJA"), columns="provincia"
    )
    data_dir = folder_with(
        enrollment_raw=rows, wh_matricula=facts(A=[1, 2, (3, 4), 5], B=[..., 10])
    )
    assert_same_rows(
        rows_of(trends.enrollment_by_province_as_of(spark, data_dir)),
        [
            (label(2011), "LOJA", 2, 12, 2),
            (label(2012), "LOJA", 1, 7, 7),
            (label(2013), None, 1, 5, 0),
            ("2019-2020 Fin", None, 1, 999, 0),
        ],
    )


def test_lineage_links_schools_across_code_and_name_changes(spark, folder_with):
    rows = returns(
        ("C", 2010, "Alba", "LOJA", "SUCRE"),
        ("B", 2011, "Alba", "LOJA", "SUCRE"),
        ("B", None, "Brisa", "LOJA", "SUCRE"),
        ("D", 2012, "Brisa", "LOJA", "SUCRE"),
        ("A", 2010, "Alba", "LOJA", None),
        ("E", 2011, "Alba", "LOJA", None),
        columns="nombre_institucion canton parroquia",
    )
    data_dir = folder_with(enrollment_raw=rows)
    assert_same_rows(
        rows_of(identity.school_lineage(spark, data_dir)),
        [("A", "A", 1), ("B", "B", 3), ("C", "B", 3), ("D", "B", 3), ("E", "E", 1)],
    )
    assert_same_rows(
        rows_of(identity.closures_net_of_recoding(spark, data_dir)),
        [(2010, 2, 2, 2, 1), (2011, 2, 2, 2, 1), (2012, 1, 1, None, None)],
    )
