"""Enrollment submission column names and schemas of the three warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

POSITION = "src_pos"
CODE = "cod_amie"
LABEL = "anio_lectivo"
YEAR = "start_year"
PROVINCE = "provincia"
LEVEL = "nivel_educacion"
NAME = "nombre_institucion"
STUDENTS = "total_estudiantes"
TEACHERS = "total_docentes"
RATIO = "ratio_est_docente"
LOCATION_ID = "id_ubicacion"
FACT_ID = "id_matricula"

LOCATION = (
    "provincia",
    "cod_provincia",
    "canton",
    "cod_canton",
    "parroquia",
    "zona",
    "regimen_escolar",
)
PLACE_NAMES = (PROVINCE, "canton", "parroquia")
CATEGORY_COLUMNS = ("sostenimiento", "area", LEVEL)
ATTRIBUTES = (NAME, *CATEGORY_COLUMNS)
COUNT_COLUMNS = (
    STUDENTS,
    "estudiantes_f",
    "estudiantes_m",
    TEACHERS,
    "docentes_f",
    "docentes_m",
)
NUMERIC_COLUMNS = ("cod_provincia", "cod_canton", *COUNT_COLUMNS)

# Submission columns, in the order they appear in a release.
KNOWN_COLUMNS = (
    "anio_lectivo",
    "zona",
    "provincia",
    "cod_provincia",
    "canton",
    "cod_canton",
    "parroquia",
    "regimen_escolar",
    "cod_amie",
    "nombre_institucion",
    "nivel_educacion",
    "sostenimiento",
    "area",
    "docentes_f",
    "docentes_m",
    "total_docentes",
    "estudiantes_f",
    "estudiantes_m",
    "total_estudiantes",
)
OPTIONAL_COLUMNS = ("docentes_f", "docentes_m", "estudiantes_f", "estudiantes_m")
REQUIRED_COLUMNS = tuple(name for name in KNOWN_COLUMNS if name not in OPTIONAL_COLUMNS)

# The three bytes of the UTF-8 byte-order mark, decoded as Latin-1.
BYTE_ORDER_MARK = "ï»¿"

# Headers that need more than lowercasing to get their model name. Matching is case-sensitive.
HEADER_RENAMES = {
    "ï»¿Anio_lectivo": "anio_lectivo",
    "AMIE": "cod_amie",
    "Tipo_Educacion": "nivel_educacion",
    "Docentes_Femenino": "docentes_f",
    "Docentes_Masculino": "docentes_m",
    "Estudiantes_Femenino": "estudiantes_f",
    "Estudiantes_Masculino": "estudiantes_m",
}


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table. The first column is the primary key; a foreign key references ``parent``."""

    name: str
    columns: Mapping[str, str]
    parent: Table | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def lengths(self) -> dict[str, int]:
        """The maximum length of each varchar column, in code points."""
        return {
            name: int(sql_type.removeprefix("varchar(").removesuffix(")"))
            for name, sql_type in self.columns.items()
            if sql_type.startswith("varchar(")
        }

    @property
    def types(self) -> dict[str, str]:
        """The DataFrame type of each column, with varchar mapped to string."""
        return {**self.columns, **dict.fromkeys(self.lengths, "string")}

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())


LOCATIONS = Table(
    "dim_ubicacion",
    {
        "id_ubicacion": "bigint",
        "provincia": "varchar(100)",
        "cod_provincia": "int",
        "canton": "varchar(100)",
        "cod_canton": "int",
        "parroquia": "varchar(100)",
        "zona": "varchar(50)",
        "regimen_escolar": "varchar(50)",
    },
)
INSTITUTIONS = Table(
    "dim_institucion",
    {
        "cod_amie": "varchar(20)",
        "nombre_institucion": "varchar(255)",
        "sostenimiento": "varchar(50)",
        "area": "varchar(50)",
        "nivel_educacion": "varchar(100)",
        "id_ubicacion": "bigint",
    },
    parent=LOCATIONS,
)
FACTS = Table(
    "fact_matricula",
    {
        "id_matricula": "bigint",
        "cod_amie": "varchar(20)",
        "anio_lectivo": "varchar(50)",
        "total_estudiantes": "int",
        "estudiantes_f": "int",
        "estudiantes_m": "int",
        "total_docentes": "int",
        "docentes_f": "int",
        "docentes_m": "int",
        "ratio_est_docente": "decimal(10,2)",
    },
    parent=INSTITUTIONS,
)

# Write order: parent tables come before the tables that reference them.
TABLES = (LOCATIONS, INSTITUTIONS, FACTS)
