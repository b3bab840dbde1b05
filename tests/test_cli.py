"""End-to-end CLI tests, from source files to printed reports."""

from __future__ import annotations

from aulario import cli
from aulario.warehouse.stores import ParquetWarehouse
from tests import sample_file
from tests.sample_file import LINES, ROWS, changed
from tests.support import rows_of


def test_load_then_report_then_query(spark, tmp_path, capsys):
    source = sample_file.write(tmp_path / "a.csv")
    warehouse = str(tmp_path / "warehouse")
    assert cli.main(["load", source, warehouse]) == 0
    assert cli.main(["report", warehouse, "--label", "2015-2016 Inicio"]) == 0
    assert "|LOJA|110|5|22.0|" in capsys.readouterr().out.replace(" ", "")

    assert cli.main(["load", source, warehouse]) == 1
    assert "Load refused" in capsys.readouterr().err
    assert cli.main(["sql", warehouse, "SELECT count(*) AS n FROM fact_matricula"]) == 0
    assert "|10|" in capsys.readouterr().out.replace(" ", "")


def test_audit_is_written_to_warehouse_dir_by_default(spark, tmp_path, caplog):
    malformed_row = changed(ROWS[0], Nombre_Institucion='"Two ""long""\nlines"')
    source = sample_file.write(
        tmp_path / "a.csv", [*LINES, malformed_row, changed(ROWS[0], AMIE="")]
    )
    assert cli.main(["load", source, str(tmp_path / "warehouse")]) == 0
    (audit_dir,) = tmp_path.glob("warehouse/audit_*")
    assert rows_of(spark.read.parquet(f"{audit_dir}/files"), "unclosed_quotes") == [
        (1,)
    ]
    assert ("missing_code",) in rows_of(
        spark.read.parquet(f"{audit_dir}/rejected"), "reason"
    )
    assert "1 lines end inside a quote" in caplog.text


def test_catalog_load_is_queryable_with_spark_sql(spark, tmp_path, capsys):
    source = sample_file.write(tmp_path / "a.csv")
    warehouse = str(tmp_path / "warehouse")
    assert cli.main(["load", source, warehouse, "--catalog", "schools"]) == 0
    joined_df = spark.sql("""SELECT sum(total_estudiantes) FROM schools.fact_matricula
        JOIN schools.dim_institucion USING (cod_amie)
        JOIN schools.dim_ubicacion USING (id_ubicacion)
        WHERE provincia = 'LOJA' AND period = '2023-2024'""")
    assert rows_of(joined_df) == [(117,)]
    assert spark.read.parquet(f"{warehouse}/fact_matricula").count() == 10

    # A new catalog discovers the existing tables in the warehouse directory.
    count_sql = "SELECT count(*) FROM reopened.fact_matricula"
    capsys.readouterr()
    assert cli.main(["sql", warehouse, count_sql, "--catalog", "reopened"]) == 0
    assert "|10|" in capsys.readouterr().out.replace(" ", "")


def test_merge_appends_new_years_and_replaces_only_requested_years(
    spark, tmp_path, capsys
):
    warehouse = str(tmp_path / "warehouse")
    revised_rows = [changed(row, Total_Estudiantes="7") for row in ROWS[:3]]
    first_csv = sample_file.write(tmp_path / "first.csv", LINES[:3])
    second_csv = sample_file.write(tmp_path / "second.csv", [LINES[0], *revised_rows])
    assert cli.main(["merge", second_csv, warehouse]) == 1
    assert "no warehouse" in capsys.readouterr().err

    assert cli.main(["load", first_csv, warehouse]) == 0
    assert (
        cli.main(["merge", second_csv, warehouse, "--replace-year", "2015-2016 Inicio"])
        == 0
    )
    facts_df = (
        ParquetWarehouse(spark, warehouse).star().flattened().orderBy("anio_lectivo")
    )
    assert rows_of(
        facts_df, "id_matricula", "total_estudiantes", "nombre_institucion"
    ) == [
        (1, 100, "Unidad Nueva"),
        (3, 7, "Unidad Nueva"),
        (4, 7, "Unidad Nueva"),
    ]


def test_load_with_quoted_line_breaks(spark, tmp_path, capsys):
    lines = [*LINES, changed(ROWS[0], Nombre_Institucion='"Two\nlines"')]
    source = sample_file.write(tmp_path / "a.csv", lines)
    assert cli.main(["load", source, str(tmp_path / "warehouse"), "--multiline"]) == 0
    assert "|fact_matricula|11|" in capsys.readouterr().out.replace(" ", "")


def test_database_load_requires_connection_settings(spark, monkeypatch, capsys):
    monkeypatch.setenv("DB_NAME", "schools")
    monkeypatch.delenv("DB_PASSWORD", raising=False)
    assert cli.main(["load", "unread.csv", "postgres"]) == 1
    assert "Missing connection settings: password" in capsys.readouterr().err


def test_run_passes_job_parameters_and_saves_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["run", "head_rows", small_dir, "--n", "3", "--save", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3
