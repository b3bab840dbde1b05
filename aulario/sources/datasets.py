"""Readers for a data folder's Parquet datasets, each a file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulario.model.star import StarSchema
from aulario.schema import FACTS, INSTITUTIONS, LOCATIONS, RATIO

_SUBMISSION_COLUMNS_DDL = """
    anio_lectivo string, zona string, provincia string, cod_provincia double, canton string,
    cod_canton double, parroquia string, regimen_escolar string, amie string,
    nombre_institucion string, tipo_educacion string, sostenimiento string, area string,
    docentes_femenino double, docentes_masculino double, total_docentes double,
    estudiantes_femenino double, estudiantes_masculino double, total_estudiantes double
"""
UPDATES_SCHEMA = f"""
    update_id bigint, reported_at timestamp_ntz, received_at timestamp_ntz, {_SUBMISSION_COLUMNS_DDL}
"""
LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"


def read_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest release, parsed but not cleaned, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/enrollment_raw.parquet")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of new and corrected submissions."""
    return _read_parquet(spark, data_dir, "enrollment_updates", UPDATES_SCHEMA)


def read_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered files, with one row per line and one character per byte."""
    return _read_parquet(spark, data_dir, "csv_lines", LINES_SCHEMA)


def read_snapshot(spark: SparkSession, data_dir: str) -> StarSchema:
    """Load the read-only warehouse snapshot. Its fact table has no ratio column."""
    return StarSchema(
        _read_parquet(spark, data_dir, "wh_ubicacion", LOCATIONS.schema),
        _read_parquet(spark, data_dir, "wh_institucion", INSTITUTIONS.schema),
        _read_parquet(spark, data_dir, "wh_matricula", FACTS.schema).drop(RATIO),
    )


def _read_parquet(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
