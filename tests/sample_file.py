"""A synthetic twelve-row CSV source file, small enough to verify results by hand."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

HEADER = (
    "Anio_lectivo;Zona;Provincia;Cod_Provincia;Canton;Cod_Canton;Parroquia;Regimen_Escolar;AMIE;"
    "Nombre_Institucion;Tipo_Educacion;Sostenimiento;Area;Docentes_Femenino;Docentes_Masculino;"
    "Total_Docentes;Estudiantes_Femenino;Estudiantes_Masculino;Total_Estudiantes"
)
ROWS = [
    "2014-2015 Inicio;Zona 7;LOJA;11;LOJA;1101;SUCRE;Sierra;"
    "11H00001;Escuela Vieja;Ordinario;Fiscal;Urbana;3;2;5;50;50;100",
    "2015-2016 Inicio;Zona 7;LOJA;11;LOJA;1101;SUCRE;Sierra;"
    "11H00001;Escuela Vieja;Ordinario;Fiscal;Urbana;3;2;5;60;50;110",
    "2023-2024 Inicio;Zona 7;LOJA;11;LOJA;1101;SUCRE;Sierra;"
    "11H00001;Unidad Nueva;Ordinario;Fiscal;;4;4;8;51;50;101",
    ";;;;;;;;;;;;;;;;;;",
    "2015-2016 Inicio;Zona 7;LOJA;11;LOJA;1101;SUCRE;Sierra;"
    "11H00002;Escuela Móvil;Ordinario;Fiscal;Rural;1;1;2;20;20;40",
    "2023-2024 Inicio;Zona 6;CAÑAR;03;AZOGUES;0301;BORRERO;Sierra;"
    "11H00002;Escuela Móvil;Especial;Fiscal;Rural;20;20;40;10;12;23",
    "2023-2024 Inicio;Zona 7;LOJA;11;CALVAS;1102;;Sierra;"
    '11H00003;"Colegio ""Sol; Luna""";Artística;Particular;Rural;;;;1;15;16',
    "2022-2023 Inicio;Zona 7;LOJA;11;CALVAS;1102;NA;Sierra;"
    "11H00003;Colegio Sol;Artística;Particular;Rural;1;1;2.9;5;5;10.0",
    "2023-2024 Inicio;Zona 5;GALAPAGOS;20;ISABELA;;VILLAMIL;Costa;"
    "20H00001;Centro Isla;Popular;Municipal;Rural;0;0;0;0;0;0",
    "2024-2025 Inicio;Zona 7;LOJA;11;LOJA;1101;EL VALLE;Sierra;"
    "11H00004;Primera;Ordinario;Fiscal;Urbana;1;1;2;4;4;8",
    "2024-2025 Inicio;Zona 7;LOJA;11;LOJA;1101;MALACATOS;Sierra;"
    "11H00004;Segunda;Ordinario;Fiscal;Rural;1;2;3;5;5;10",
    "NULL;;;;;;N/A;;;;;;;;;;;;",
]
LINES = [HEADER, *ROWS]


def write(path: Path, lines: Iterable[str] = LINES, line_ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode("latin-1"))
    return str(path)


def changed(row: str, **overrides: str) -> str:
    """Replace fields in an unquoted CSV row by header name."""
    return ";".join((dict(zip(HEADER.split(";"), row.split(";"))) | overrides).values())
