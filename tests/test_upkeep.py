"""Test warehouse refresh, warehouse repair and file audits against hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from aulario import cli
from aulario.model import records
from aulario.plans.merges import refresh_sql_warehouse, repair_warehouse
from aulario.schema import (
    CODE,
    FACT_ID,
    FACTS,
    LABEL,
    LOCATION_ID,
    LOCATIONS,
    NAME,
    STUDENTS,
)
from aulario.sources.datasets import read_release, read_snapshot
from aulario.warehouse.merges import restore_snapshot
from aulario.warehouse.refresh import refresh_warehouse
from aulario.warehouse.repair import repair_dimensions
from aulario.warehouse.stores import CatalogWarehouse, ParquetWarehouse
from tests import sample_file
from tests.sample_file import HEADER, LINES, ROWS, changed
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    metered,
    get_query_plan,
    rows_of,
)
from tests.worked_example import SUCRE, Y23, placed, release

Y24 = "2024-2025 Inicio"
TENA = ("NAPO", 15, "TENA", 1501, None, "Zona 2", "Sierra")
PUYO = ("PASTAZA", 16, "PASTAZA", 1601, "PUYO", "Zona 3", "Sierra")
MACAS = ("MORONA", 14, "MORONA", 1401, "MACAS", "Zona 6", "Sierra")


def _make_return(code, label, students=1, place=SUCRE, name=None):
    return placed(place) | {"amie": code, LABEL: label, STUDENTS: students, NAME: name}


def _make_fact(fact_id, code, label, students=1):
    return (fact_id, code, label, students, 0, 0, 0, 0, 0)


def test_refresh_replaces_only_revised_records(spark, folder_with, tmp_path):
    stored = [
        ("A", Y23, 1),
        ("A", Y23, 2),
        ("B", Y23, 3),
        ("B", None, 4),
        (None, Y23, 5),
    ]
    data_dir = folder_with(
        wh_ubicacion=[(7, *SUCRE)],
        wh_institucion=[
            ("A", "Old", None, None, None, 7),
            ("Z", "N" * 300, None, None, None, 99),
        ],
        wh_matricula=[_make_fact(10 * n, *fact) for n, fact in enumerate(stored, 1)],
        enrollment_raw=release(
            _make_return("A", Y23, 2),
            _make_return("A", Y23, 1),
            _make_return("B", Y23, 3),
            _make_return("A", Y24, 6, TENA, "New"),
            _make_return("B", Y23, 3),
            _make_return("B", None, 4.9),
            _make_return(None, Y23, 9),
        ),
    )
    first_dir = tmp_path / "first"
    result_df = refresh_sql_warehouse(spark, data_dir, str(first_dir), "refreshed")
    assert_same_rows(
        rows_of(
            result_df,
            FACT_ID,
            CODE,
            LABEL,
            STUDENTS,
            NAME,
            LOCATION_ID,
            "provincia",
            "action",
        ),
        [
            (10, "A", Y23, 1, "New", 8, "NAPO", "kept"),
            (20, "A", Y23, 2, "New", 8, "NAPO", "kept"),
            (40, "B", None, 4, None, 7, "LOJA", "kept"),
            (50, None, Y23, 5, None, None, None, "kept"),
            (51, "B", Y23, 3, None, 7, "LOJA", "revised"),
            (52, "A", Y24, 6, "New", 8, "NAPO", "added"),
            (53, "B", Y23, 3, None, 7, "LOJA", "revised"),
        ],
    )
    assert spark.read.parquet(f"{first_dir}/fact_matricula").count() == 7
    partition_df = spark.read.parquet(f"{first_dir}/fact_matricula/period=2024-2025")
    assert rows_of(partition_df, FACT_ID) == [(52,)]

    warehouse = CatalogWarehouse(spark, "refreshed", str(first_dir))
    rows_before = list(map(rows_of, warehouse.star()))
    mtimes_before = get_file_mtimes(first_dir)
    second_refresh = refresh_warehouse(
        spark,
        warehouse,
        read_release(spark, data_dir),
        str(tmp_path / "second"),
        "refreshed",
    )
    assert second_refresh.changes.isEmpty()
    assert rows_of(second_refresh.set_aside, "reason") == [("missing_code",)]
    for df, expected in zip(second_refresh.warehouse.star(), rows_before):
        assert_same_rows(rows_of(df), expected)
    assert all(
        "/second/" in path for path in second_refresh.warehouse.read(FACTS).inputFiles()
    )
    assert get_file_mtimes(first_dir) == mtimes_before


def test_refresh_handles_hot_keys_and_writes_facts_without_extra_shuffle(
    spark, folder_with, tmp_path, monkeypatch, as_if_large
):
    stored = [("same", Y23, 1), ("more", None, 2)] * 3000 + [
        ("A", Y23, 3),
        ("B", Y23, 4),
    ]
    incoming = [
        *stored[:-1],
        ("more", None, 2),
        ("B", Y23, 5),
        *[("new", Y24, 6)] * 6000,
    ]
    data_dir = folder_with(
        wh_matricula=[_make_fact(n, *fact) for n, fact in enumerate(stored, 1)],
        enrollment_raw=release(*[_make_return(*row) for row in incoming]),
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        if path.endswith(f"{tmp_path}/fact_matricula"):
            plans.append(get_query_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = refresh_sql_warehouse(spark, data_dir, str(tmp_path))
    actions = {"more": "revised", "B": "revised", "new": "added"}
    unchanged_rows = [
        (n, *row, "kept") for n, row in enumerate(stored, 1) if row[0] not in actions
    ]
    new_rows = enumerate(
        [row for row in incoming if row[0] in actions], len(stored) + 1
    )
    assert_same_rows(
        rows_of(result_df, FACT_ID, CODE, LABEL, STUDENTS, "action"),
        unchanged_rows + [(n, *row, actions[row[0]]) for n, row in new_rows],
    )
    (write_plan,) = plans
    assert "Exchange" not in write_plan


def test_refresh_scans_stored_facts_at_most_four_times(
    spark, folder_with, tmp_path, monkeypatch
):
    stored = [("hot", Y23, 1)] * 3000 + [("A", Y23, 3)]
    data_dir = folder_with(
        wh_matricula=[_make_fact(n, *fact) for n, fact in enumerate(stored, 1)],
        enrollment_raw=release(*[_make_return(*row) for row in stored[1:]]),
    )
    warehouse = ParquetWarehouse(spark, str(tmp_path / "stored"))
    restore_snapshot(warehouse, read_snapshot(spark, data_dir))
    original_star = warehouse.star()
    facts_df, rows_read = metered(original_star.facts)
    monkeypatch.setattr(
        warehouse, "star", lambda: original_star._replace(facts=facts_df)
    )
    refresh_result = refresh_warehouse(
        spark,
        warehouse,
        read_release(spark, data_dir),
        str(tmp_path / "edition"),
        "metered",
    )
    assert rows_of(refresh_result.changes) == [("hot", Y23, "revised")]
    assert len(stored) <= rows_read.value <= 4 * len(stored)


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_refresh_handles_null_duplicate_and_padded_keys(
    spark, folder_with, tmp_path, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The invalid keys are synthetic test data.
    code, label = "P".ljust(30), "2020".ljust(60)
    stored = [
        (None, "A", Y23),
        (3, None, None),
        (3, "B", Y23),
        (4, code, Y23),
        (5, "A", label),
    ]
    data_dir = folder_with(
        wh_ubicacion=[(7, *SUCRE), (None, *TENA)],
        wh_institucion=[
            ("B", "Twice", None, None, None, location_id) for location_id in (7, None)
        ],
        wh_matricula=[_make_fact(*fact) for fact in [*stored, (9, "A", None)]],
        enrollment_raw=release(
            _make_return(code, Y23),
            _make_return("A", label),
            {},
            _make_return("A", None, 2),
            _make_return(code + " ", label + " "),
        ),
    )
    result_df = refresh_sql_warehouse(spark, data_dir, str(tmp_path))
    assert_same_rows(
        rows_of(result_df, FACT_ID, CODE, LABEL, "provincia", "action"),
        [
            (None, "A", Y23, "LOJA", "kept"),
            (3, None, None, None, "kept"),
            (3, "B", Y23, "LOJA", "kept"),
            (3, "B", Y23, None, "kept"),
            (4, code, Y23, "LOJA", "kept"),
            (5, "A", label, "LOJA", "kept"),
            (10, "A", None, "LOJA", "revised"),
            (11, code[:20], label[:50], "LOJA", "added"),
        ],
    )
    plan = get_query_plan(result_df)
    assert (
        "GreaterThan(id_matricula,9)" in plan
        and "LessThanOrEqual(id_matricula,9)" in plan
    )
    location_shuffles = [
        node for node in plan.split("\n\n") if "hashpartitioning(id_ubicacion" in node
    ]
    assert not any(FACT_ID in node for node in location_shuffles)


def test_publish_never_drops_managed_table(spark, empty_dir, tmp_path):
    spark.sql("CREATE DATABASE owned")
    spark.range(3).write.saveAsTable("owned.dim_institucion")
    with pytest.raises(ValueError, match="isn't external"):
        CatalogWarehouse.publish(
            read_snapshot(spark, empty_dir), "owned", str(tmp_path)
        )
    assert spark.table("owned.dim_institucion").count() == 3
    assert not get_file_mtimes(tmp_path)


def test_refresh_from_csv_preserves_quoted_line_breaks(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "edition")
    first_csv = sample_file.write(tmp_path / "first.csv", LINES[:3])
    revised_row = changed(
        ROWS[1], Nombre_Institucion='"Two\nlines"', Total_Estudiantes="7"
    )
    second_csv = sample_file.write(tmp_path / "second.csv", [*LINES[:2], revised_row])
    assert cli.main(["load", first_csv, warehouse_dir]) == 0
    assert cli.main(["repair", first_csv, warehouse_dir]) == 0
    assert "|kept|1|" in capsys.readouterr().out.replace(" ", "")

    assert (
        cli.main(
            ["refresh", second_csv, warehouse_dir, output_dir, "--database", "edition"]
        )
        == 0
    )
    facts_df = spark.sql(
        """SELECT id_matricula, total_estudiantes, nombre_institucion
        FROM edition.fact_matricula JOIN edition.dim_institucion USING (cod_amie) ORDER BY 1"""
    )
    assert rows_of(facts_df) == [(1, 100, "Two\nlines"), (3, 7, "Two\nlines")]


def test_repair_fixes_each_integrity_violation_and_is_idempotent(
    spark, folder_with, tmp_path
):
    location_ids = {"A": 2, "B": 9, "C": 77, "D": None, "E": 77}
    data_dir = folder_with(
        wh_ubicacion=[(2, *TENA), (9, *TENA)],
        wh_institucion=[
            (code, "Old", None, None, None, location_id)
            for code, location_id in location_ids.items()
        ],
        wh_matricula=[
            _make_fact(n, code, Y23)
            for n, code in enumerate(["A", "F", "F", "G", None])
        ],
        enrollment_raw=release(
            _make_return("A", Y24, place=MACAS, name="Unused"),
            _make_return("C", Y23, place=MACAS),
            _make_return("F", Y23, place=PUYO, name="Found"),
            _make_return("F", Y24, place=MACAS, name="N" * 256),
            _make_return("C", Y24, place=SUCRE, name="Unused"),
            _make_return("D", None, place=TENA),
        ),
    )
    result_df = repair_warehouse(spark, data_dir, str(tmp_path))
    assert_same_rows(
        rows_of(result_df, CODE, NAME, LOCATION_ID, "provincia", "action"),
        [
            ("A", "Old", 2, "NAPO", "kept"),
            ("B", "Old", 2, "NAPO", "repointed"),
            ("C", "Old", 11, "LOJA", "relocated"),
            ("D", "Old", 2, "NAPO", "relocated"),
            ("E", "Old", None, None, "unlocated"),
            ("F", "Found", 10, "PASTAZA", "restored"),
            ("G", None, None, None, "placeholder"),
        ],
    )
    warehouse = ParquetWarehouse(spark, f"{tmp_path}/warehouse")
    assert_same_rows(
        rows_of(warehouse.read(LOCATIONS), LOCATION_ID), [(2,), (10,), (11,)]
    )
    assert warehouse.read(FACTS).count() == 5

    rows_before = list(map(rows_of, warehouse.star()))
    repair_dimensions(
        warehouse,
        records.accepted(records.validate_records(read_release(spark, data_dir))),
    )
    for df, expected in zip(warehouse.star(), rows_before):
        assert_same_rows(rows_of(df), expected)


def test_audit_records_each_malformed_line(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        HEADER,
        changed(ROWS[0], Nombre_Institucion='5" wide', Total_Docentes="5.0"),
        "",
        changed(ROWS[0], Nombre_Institucion='"Two\nlines"'),
        changed(ROWS[0], Cod_Canton="NA", Total_Docentes="-0.5"),
        changed(ROWS[0], AMIE="", Total_Docentes="2.5", Total_Estudiantes='"9'),
    ]
    sample_file.write(tmp_path / "in/a.csv", lines)
    sample_file.write(tmp_path / "in/b.csv", ['AMIE;"Zona'])
    assert cli.main(["audit", str(tmp_path / "in"), str(tmp_path / "audit")]) == 0

    files_df = (
        spark.read.parquet(f"{tmp_path}/audit/files").orderBy("file_id").drop("file_id")
    )
    assert rows_of(files_df) == [
        (True, 5, 2, 3, 1, 1, 2, 1),
        (False, 0, 1, 0, 0, 0, 0, 0),
    ]
    malformed_df = spark.read.parquet(f"{tmp_path}/audit/lines").orderBy(
        "file_id", "line_no"
    )
    assert rows_of(malformed_df, "line_no", "damage") == [
        (4, ["unclosed", "short", "zero_filled"]),
        (6, ["zero_filled", "cut"]),
        (7, ["unclosed"]),
        (1, ["unclosed"]),
    ]
