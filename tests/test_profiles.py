"""Test profiles and lookups against hand-computed expected rows."""

from __future__ import annotations

from math import nan

import pytest

from aulario.plans import modeling, profiles
from tests.support import assert_same_rows, rows_of
from tests.worked_example import NO_PARISH, SUCRE, WAREHOUSE, Y23, placed, release


@pytest.fixture
def raw_dir(folder_with):
    rows = release(
        {"anio_lectivo": Y23, "amie": "b", "total_docentes": 2.5},
        {"total_docentes": nan},
        {"anio_lectivo": Y23, "amie": "😀 ", "total_docentes": nan},
        {},
        {"anio_lectivo": Y23, "amie": "b", "total_docentes": 2.5},
        {"amie": ""},
        {"total_docentes": 0.0},
    )
    return folder_with(enrollment_raw=rows)


def test_row_is_empty_only_if_all_values_are_null_or_nan(spark, raw_dir, empty_dir):
    assert rows_of(profiles.profile_shape(spark, raw_dir)) == [(7, 20, 2)]
    assert rows_of(profiles.profile_shape(spark, empty_dir)) == [(0, 20, 0)]


def test_column_profile_reports_position_type_and_min_max(spark, raw_dir):
    column_stats = {
        row[0]: row[1:] for row in rows_of(profiles.profile_columns(spark, raw_dir))
    }
    assert len(column_stats) == 20
    assert column_stats["anio_lectivo"] == (1, "string", 3, 16, None, None)
    assert column_stats["cod_canton"] == (6, "double", 0, None, None, None)
    assert column_stats["amie"] == (9, "string", 4, 2, None, None)
    assert column_stats["total_docentes"] == (16, "double", 3, None, 0.0, 2.5)
    assert column_stats["jornada"] == (20, "string", 0, None, None, None)


def test_null_counts_by_label_sum_to_total(spark, raw_dir):
    null_counts_df = profiles.profile_nulls(spark, raw_dir)
    assert null_counts_df.count() == 7 + 17 * 3
    assert_same_rows(
        rows_of(
            null_counts_df.filter(
                "column_name IN ('anio_lectivo', 'amie', 'total_docentes')"
            )
        ),
        [
            ("all", None, "anio_lectivo", 4, 7),
            ("label", None, "anio_lectivo", 4, 4),
            ("all", None, "amie", 3, 7),
            ("label", None, "amie", 3, 4),
            ("all", None, "total_docentes", 4, 7),
            ("label", None, "total_docentes", 3, 4),
            ("label", Y23, "total_docentes", 1, 3),
        ],
    )


def test_top_values_break_ties_by_code_point(spark, raw_dir):
    assert_same_rows(
        rows_of(profiles.profile_top_values(spark, raw_dir, k=2)),
        [
            ("anio_lectivo", 1, Y23, 3, 1.0),
            ("amie", 1, "b", 2, 0.5),
            ("amie", 2, "", 1, 0.25),
        ],
    )


def test_deduplication_keeps_first_position_and_treats_nan_as_null(spark, raw_dir):
    assert_same_rows(
        rows_of(modeling.distinct_rows(spark, raw_dir)),
        [
            (10, 1, 2, "b", Y23),
            (20, 2, 2, None, None),
            (30, 3, 1, "😀 ", Y23),
            (60, 4, 1, "", None),
            (70, 5, 1, None, None),
        ],
    )


def test_partition_count_scales_with_distinct_row_count(spark, tmp_path):
    num_rows, num_empty = 1_300_000, 100_000
    spark.range(num_rows).selectExpr(
        "id AS src_pos",
        f"IF(id < {num_empty}, NULL, STRING(id)) AS amie",
        "STRING(NULL) AS anio_lectivo",
    ).write.parquet(str(tmp_path / "enrollment_raw.parquet"))
    result_df = modeling.distinct_rows(spark, str(tmp_path), str(tmp_path / "out"))
    anomalies_df = result_df.filter(
        f"copies != 1 OR position != src_pos - {num_empty} + 2"
    )
    assert rows_of(anomalies_df) == [(0, 1, num_empty, None, None)]
    counts_df = (
        spark.read.parquet(str(tmp_path / "out")).groupBy("_metadata.file_name").count()
    )
    rows_per_file = [row_count for _, row_count in rows_of(counts_df)]
    assert sum(rows_per_file) == num_rows - num_empty + 1
    assert max(rows_per_file) < 280_000


def test_deduplication_treats_signed_zeros_as_equal_for_hot_and_rare_keys(
    spark, folder_with
):
    zeros = [{"total_docentes": 0.0}, {"total_docentes": -0.0}]
    rows = release(*[zero | {"amie": "rare"} for zero in zeros], *zeros * 3000)
    result_df = modeling.distinct_rows(spark, folder_with(enrollment_raw=rows))
    assert_same_rows(rows_of(result_df, "position", "copies"), [(1, 2), (2, 6000)])


def test_location_lookup_uses_lowest_id_and_distinguishes_zero_from_null(
    spark, folder_with
):
    rows = release(
        placed(SUCRE) | {"amie": "A", "cod_canton": 1101.7},
        placed(NO_PARISH),
        placed(SUCRE) | {"parroquia": "Sucre"},
        {},
        {"amie": "C"},
    )
    data_dir = folder_with(enrollment_raw=rows, wh_ubicacion=WAREHOUSE["wh_ubicacion"])
    assert_same_rows(
        rows_of(modeling.location_lookup(spark, data_dir)),
        [(10, "A", 1), (20, None, 2), (30, None, None), (50, "C", None)],
    )
