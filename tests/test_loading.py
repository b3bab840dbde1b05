"""Test loading the sample file into warehouse tables and reports, including validation failures."""

from __future__ import annotations

import logging
import math
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from aulario.analytics import reports
from aulario.model import records, star
from aulario.operators import numbering
from aulario.operators.constraints import find_constraint_violations
from aulario.plans import modeling
from aulario.schema import FACTS
from aulario.scratch import materialize
from aulario.sources.csv_files import read_csv_release
from aulario.warehouse.stores import ParquetWarehouse
from tests import sample_file
from tests.odd_data import RELEASE_SCHEMA
from tests.support import assert_same_rows, create_dataframe, rows_of
from tests.worked_example import release


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    return read_csv_release(
        spark, sample_file.write(tmp_path_factory.mktemp("raw") / "a.csv")
    )


@pytest.fixture(scope="module")
def batch(raw):
    return star.build_star_schema(records.clean_records(raw))


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


def assert_matches_sample(actual: star.StarSchema) -> None:
    assert rows_of(actual.locations.orderBy("id_ubicacion")) == [
        (1, "LOJA", 11, "LOJA", 1101, "SUCRE", "Zona 7", "Sierra"),
        (2, "CAÑAR", 3, "AZOGUES", 301, "BORRERO", "Zona 6", "Sierra"),
        (3, "LOJA", 11, "CALVAS", 1102, None, "Zona 7", "Sierra"),
        (4, "GALAPAGOS", 20, "ISABELA", 0, "VILLAMIL", "Zona 5", "Costa"),
        (5, "LOJA", 11, "LOJA", 1101, "EL VALLE", "Zona 7", "Sierra"),
        (6, "LOJA", 11, "LOJA", 1101, "MALACATOS", "Zona 7", "Sierra"),
    ]
    assert rows_of(actual.institutions.orderBy("cod_amie")) == [
        ("11H00001", "Unidad Nueva", "Fiscal", None, "Ordinario", 1),
        ("11H00002", "Escuela Móvil", "Fiscal", "Rural", "Especial", 2),
        ("11H00003", 'Colegio "Sol; Luna"', "Particular", "Rural", "Artística", 3),
        ("11H00004", "Primera", "Fiscal", "Urbana", "Ordinario", 5),
        ("20H00001", "Centro Isla", "Municipal", "Rural", "Popular", 4),
    ]
    assert rows_of(actual.facts.orderBy("id_matricula")) == [
        (1, "11H00001", "2014-2015 Inicio", 100, 50, 50, 5, 3, 2, Decimal("20.00")),
        (2, "11H00001", "2015-2016 Inicio", 110, 60, 50, 5, 3, 2, Decimal("22.00")),
        (3, "11H00001", "2023-2024 Inicio", 101, 51, 50, 8, 4, 4, Decimal("12.62")),
        (4, "11H00002", "2015-2016 Inicio", 40, 20, 20, 2, 1, 1, Decimal("20.00")),
        (5, "11H00002", "2023-2024 Inicio", 23, 10, 12, 40, 20, 20, Decimal("0.57")),
        (6, "11H00003", "2023-2024 Inicio", 16, 1, 15, 0, 0, 0, Decimal("0.00")),
        (7, "11H00003", "2022-2023 Inicio", 10, 5, 5, 2, 1, 1, Decimal("5.00")),
        (8, "20H00001", "2023-2024 Inicio", 0, 0, 0, 0, 0, 0, Decimal("0.00")),
        (9, "11H00004", "2024-2025 Inicio", 8, 4, 4, 2, 1, 1, Decimal("4.00")),
        (10, "11H00004", "2024-2025 Inicio", 10, 5, 5, 3, 1, 2, Decimal("3.33")),
    ]


def read_rows_in_file_order(directory: Path) -> list[tuple]:
    tables = [pq.read_table(path) for path in sorted(directory.glob("part-*"))]
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


@pytest.mark.parametrize(("partitions", "kept"), [(3, "true"), (1, "id % 4 = 0")])
def test_row_numbers_stay_ordered_for_shuffled_or_filtered_splits(
    spark, partitions, kept
):
    df = spark.range(40).repartition(partitions)
    filtered_df = materialize(numbering.with_sort_key(df, "id", lit(True))).filter(kept)
    numbered_rows = sorted(
        rows_of(numbering.add_row_numbers_by_split(filtered_df, "id", "number"))
    )
    assert numbered_rows == list(
        enumerate(sorted(row.id for row in filtered_df.collect()), 1)
    )


def test_reports_are_published_in_order(batch, tmp_path, as_if_large):
    reports.publish(batch, str(tmp_path))
    assert read_rows_in_file_order(tmp_path / "teacher_load") == [
        ("GALAPAGOS", 0, 0, None),
        ("LOJA", 117, 8, 14.6),
        ("CAÑAR", 23, 40, 0.6),
    ]
    assert read_rows_in_file_order(tmp_path / "gender_share") == [
        ("Artística", 1, 15, 6.3),
        ("Especial", 10, 12, 43.5),
        ("Ordinario", 51, 50, 50.5),
        ("Popular", 0, 0, None),
    ]
    assert read_rows_in_file_order(tmp_path / "trend") == [
        ("2015-2016 Inicio", 1, 110),
        ("2022-2023 Inicio", 1, 10),
        ("2023-2024 Inicio", 2, 117),
        ("2024-2025 Inicio", 1, 18),
    ]


def test_clean_records_is_idempotent(raw):
    clean_df = records.clean_records(raw.withColumn("Jornada", col("Area")))
    assert clean_df.columns[-1] == "jornada"
    assert_same_rows(rows_of(records.clean_records(clean_df)), rows_of(clean_df))


def test_missing_gender_column_is_stored_as_null(raw, warehouse):
    facts_df = star.build_facts(records.clean_records(raw.drop("Docentes_Femenino")))
    assert "docentes_f" not in facts_df.columns
    warehouse.append(FACTS, facts_df)
    assert set(rows_of(warehouse.read(FACTS), "docentes_f")) == {(None,)}


@pytest.mark.parametrize(
    ("header", "build"),
    [
        ("Total_Docentes", star.build_facts),
        ("Total_Estudiantes", star.build_facts),
        ("Zona", star.build_locations),
    ],
)
def test_missing_required_column_raises(raw, header, build):
    with pytest.raises(ValueError, match=header.lower()):
        build(records.clean_records(raw.drop(header)))


def test_infinite_values_violate_constraints_without_raising(spark):
    base_row = {"amie": "A", "total_docentes": 2.0}
    rows = [
        base_row | {"src_pos": 1, "total_estudiantes": -math.inf},
        base_row | {"src_pos": 2},
    ]
    validated_df = records.validate_records(
        create_dataframe(spark, rows, RELEASE_SCHEMA)
    )
    assert rows_of(records.accepted(validated_df), "src_pos") == [(2,)]
    limits = records.get_record_limits(validated_df.columns)
    assert rows_of(find_constraint_violations(validated_df, limits, "src_pos")) == [
        (1, "total_estudiantes", "range", -math.inf),
        (1, "ratio_est_docente", "precision", -math.inf),
    ]


def test_part_file_names_preserve_sort_order(spark, small_dir, tmp_path, as_if_large):
    sorted_df = modeling.sort_newest_first(spark, small_dir, str(tmp_path / "sorted"))
    written_rows = read_rows_in_file_order(tmp_path / "sorted")
    assert len(list(tmp_path.glob("sorted/part-*"))) > 1
    assert [row[:1] for row in written_rows] == rows_of(sorted_df, "src_pos")
