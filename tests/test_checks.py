"""Test data quality checks against hand-computed expected rows."""

from __future__ import annotations

from math import nan

from aulario.plans import checks
from tests.support import assert_same_rows, rows_of
from tests.worked_example import WAREHOUSE, Y21, Y23, release


def test_primary_key_check_reports_null_and_duplicate_keys(spark, folder_with):
    data_dir = folder_with(
        wh_ubicacion=[(1,), (None,), (None,)],
        wh_matricula=[(-5,), (-5,), (6,)],
        wh_institucion=[("A",), ("B",)],
        enrollment_updates=[(7,), (7,), (7,), (8,)],
        enrollment_raw=release(
            {"amie": "A"}, {"amie": "A"}, {"amie": "b"}, {"zona": ""}, {}
        ),
    )
    assert_same_rows(
        rows_of(checks.check_primary_key(spark, data_dir)),
        [
            ("wh_ubicacion", None, "null", 2),
            ("wh_matricula", "-5", "repeated", 2),
            ("enrollment_updates", "7", "repeated", 3),
            ("institutions_after_append", "A", "repeated", 2),
            ("institutions_after_append", None, "null", 1),
        ],
    )


def test_foreign_keys_allow_nulls_and_are_checked_independently(spark, example_dir):
    assert_same_rows(
        rows_of(checks.check_foreign_key(spark, example_dir)),
        [("wh_institucion", "E", "99"), ("wh_matricula", "8", "a ")],
    )


def test_totals_check_reports_first_violation_per_total(spark, example_dir):
    assert_same_rows(
        rows_of(checks.check_totals(spark, example_dir)),
        [
            (4, "estudiantes", "no_split", None, None, 1, None),
            (4, "docentes", "mismatch", 1, 2, 4, 1),
            (7, "estudiantes", "negative", -1, 6, 5, 0),
        ],
    )


def test_coverage_classifies_facts_as_reported_or_by_failed_join(spark, example_dir):
    assert_same_rows(
        rows_of(checks.report_coverage(spark, example_dir)),
        [
            (Y23, "reported", 4, 81),
            (Y21, "reported", 1, 0),
            (Y23, "no_location", 1, 7),
            (Y23, "unknown_location", 1, 5),
            (Y23, "unknown_institution", 1, 9),
            (None, "no_code", 1, 0),
        ],
    )


def test_unused_dimension_check_evaluates_duplicate_locations_by_id(spark, example_dir):
    assert_same_rows(
        rows_of(checks.find_unused_dimension_rows(spark, example_dir)),
        [("wh_ubicacion", "4", "SUCRE"), ("wh_institucion", "U", "Unused")],
    )


def test_duplicate_submissions_are_compared_after_cleaning(spark, folder_with):
    key_2021 = {"amie": "A", "anio_lectivo": Y21}
    key_2023 = {"amie": "A", "anio_lectivo": Y23}
    rows = release(
        key_2021 | {"total_estudiantes": 10.2},
        key_2021
        | {"total_estudiantes": 10.9, "total_docentes": nan, "cod_canton": 0.0},
        key_2021 | {"total_estudiantes": 4.0},
        key_2023 | {"area": "Rural"},
        key_2023,
        {"amie": "B", "anio_lectivo": Y23},
        *[{"anio_lectivo": Y23}, {"amie": "B"}] * 2,
    )
    assert_same_rows(
        rows_of(
            checks.check_duplicate_submissions(spark, folder_with(enrollment_raw=rows))
        ),
        [("A", Y21, 3, 2, 1, 14, False), ("A", Y23, 2, 1, 2, 0, True)],
    )


def test_canonical_place_name_is_most_frequent_with_lexicographic_tiebreak(
    spark, folder_with
):
    rows = release(
        {"cod_provincia": 11.0, "provincia": "Loja", "cod_canton": 5.0, "canton": "b"},
        {"cod_provincia": 11.8, "provincia": "Loja", "cod_canton": 5.0, "canton": "B"},
        {"cod_provincia": 11.0, "provincia": "LOJA", "cod_canton": 0.5, "canton": "X"},
        {"cod_provincia": 3.0, "provincia": "CAÑAR", "cod_canton": nan, "canton": "Y"},
        {"cod_provincia": 3.0},
    )
    assert_same_rows(
        rows_of(checks.check_place_names(spark, folder_with(enrollment_raw=rows))),
        [
            ("provincia", 11, "Loja", 2, "Loja"),
            ("provincia", 11, "LOJA", 1, "Loja"),
            ("canton", 5, "b", 1, "B"),
            ("canton", 5, "B", 1, "B"),
        ],
    )


def test_reconciliation_compares_row_counts_and_all_six_sums(spark, folder_with):
    def make_row(code, year, *counts):
        columns = "total_{0} {0}_femenino {0}_masculino "
        columns = (columns.format("estudiantes") + columns.format("docentes")).split()
        return {"amie": code, "anio_lectivo": year} | dict(zip(columns, counts))

    rows = release(
        make_row("A", Y23, 40, 25, 15, 2, 1, 1),
        make_row("B", Y23, 40, 15, 25, 2, 1, 1),
        make_row("C", Y23, 1.5, nan, 0, 4, 1, 2),
        make_row("N", Y23, 3),
        make_row(None, Y23, 3),
    )
    data_dir = folder_with(
        enrollment_raw=rows, wh_matricula=WAREHOUSE["wh_matricula"][:5]
    )
    assert_same_rows(
        rows_of(checks.reconcile_release(spark, data_dir)),
        [
            ("A", Y23, "changed", 1, 2, 40, 40, 2, 2),
            ("B", Y23, "changed", 1, 1, 40, 40, 2, 2),
            ("N", Y23, "only_release", 1, None, 3, None, 0, None),
            ("A", Y21, "only_stored", None, 1, None, 0, None, 0),
        ],
    )
