"""Generate small datasets in which nearly every value is an edge case.

All data is synthetic, including the deliberately mis-encoded text.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from aulario.plans.common_sql import RAW_COLUMNS, RAW_NUMERIC_COLUMNS
from aulario.schema import COUNT_COLUMNS, FACTS, INSTITUTIONS, LOCATION, LOCATIONS
from aulario.sources.datasets import LINES_SCHEMA, UPDATES_SCHEMA
from tests.sample_file import HEADER
from tests.support import create_arrow_table

RELEASE_SCHEMA = "src_pos bigint, " + ", ".join(
    f"{name} {'double' if name in RAW_NUMERIC_COLUMNS else 'string'}"
    for name in RAW_COLUMNS
)
SCHEMAS = {
    "enrollment_raw": RELEASE_SCHEMA,
    "csv_lines": LINES_SCHEMA,
    "enrollment_updates": UPDATES_SCHEMA,
    "wh_ubicacion": LOCATIONS.schema,
    "wh_institucion": INSTITUTIONS.schema,
    "wh_matricula": FACTS.schema.rpartition(", ")[0],
}

_VALID_LABELS = [
    f"{year}-{year + 1} Inicio" for year in (2014, 2015, 2019, 2020, 2021, 2022, 2023)
]
_LABELS = _VALID_LABELS * 5 + [
    "2021-2025 Inicio",
    "2023-2024 Inicio ",
    "2023-2024 inicio",
    "2023-2024 Inicio\n",
    "٢٠٢٣-٢٠٢٤ Inicio",
    "__HIVE_DEFAULT_PARTITION__",
    "a/b=%20",
    "",
    None,
]
_CODES = [f"C{n}" for n in range(30)] + ["HOT"] * 15
_CODES += ["C1 ", "c1", "", "😀" * 20, "\uffff", "P" + " " * 25, "L" * 21, None, None]
_NAMES = [f"ESCUELA {n}" for n in range(200)] + [
    'SOL; "LUNA"',
    '"',
    '""',
    "A\r\nB\rC\n",
    "\\",
    '\\"',
    " NA",
    "NA",
    "",
    "\ufeffX",
    "N" + " " * 300,
    "N" * 256,
    "😀" * 255,
    None,
] * 3
_EDGE_CASE_NUMBERS = [0.0, -0.0, -0.5, -1.5, 2.9, nan, None, 2147483647.9, 2147483648.0]
_EDGE_CASE_NUMBERS += [-2147483648.9, -2147483649.0, 99999999.0, 1e8, 1e15]
_LOCATIONS = [
    ("LOJA", 11, "LOJA", 1101, "SUCRE", "Zona 7", "Sierra"),
    ("LOJA", 11, "CALVAS", 1102, None, "Zona 7", "Sierra"),
    ("Loja", 11, "LOJA ", 1101, "SUCRE", "Zona 7", "Sierra"),
    ("CAÑAR", 3, "AZOGUES", 301, "BORRERO", "Zona 6", "Sierra"),
    ("CAÃ\x91AR", 3, "AZOGUES", None, "BORRERO", "", "Sierra"),
    (None, None, None, None, None, None, None),
    (None, 0, None, 0, None, None, None),
    ("ORO", 7, "PASAJE", 701, "P" * 101, "Zona 7", "Costa"),
    ("ORO", 7, "PASAJE", 701, "CENTRO", "Z" + " " * 60, "Costa"),
    ("ORO", 7, "PIÑAS", 702, "CENTRO", "Zona 7", "Costa"),
]
_STORED_LOCATIONS = [*_LOCATIONS[:-2], *_LOCATIONS[:2], _LOCATIONS[-2]]
_EDGE_CASE_CSV_FIELDS = [
    "NA",
    '"NA"',
    " NA",
    '""',
    '"a;b"',
    '"a""b"',
    '"a"b"c',
    'a"b',
    '"open;',
    "\\",
    "S/D",
]
_EDGE_CASE_CSV_FIELDS += [
    " 12 ",
    "+.5e1",
    "5.",
    "1e999",
    "12,5",
    "12\x85",
    "\t3",
    "0x10",
    "1d",
    "Infinity",
    "é",
]


def write_data_folder(folder: Path, **rows: list) -> str:
    """Write one Parquet file per dataset. Omitted datasets are written as empty tables."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_datasets(seed: int) -> dict[str, list]:
    rng = Random(seed)
    return {
        "enrollment_raw": _generate_release(rng),
        "csv_lines": _generate_csv_lines(rng),
        "enrollment_updates": _generate_updates(rng),
        "wh_ubicacion": [
            (3 * n - 4, *location) for n, location in enumerate(_STORED_LOCATIONS)
        ],
        "wh_institucion": _generate_institutions(rng),
        "wh_matricula": _generate_facts(rng),
    }


def _generate_return(rng: Random, edge_case_numbers: list) -> dict:
    row = {name: float(rng.randrange(60)) for name in RAW_NUMERIC_COLUMNS}
    row.update(zip(LOCATION, rng.choice(_LOCATIONS)))
    row.update(
        {
            name: rng.choice(edge_case_numbers)
            for name in RAW_NUMERIC_COLUMNS
            if rng.random() < 0.06
        }
    )
    return row | {
        "anio_lectivo": rng.choice(_LABELS + ["2024-2025 Inicio", "2024-2025 Fin"] * 2),
        "amie": rng.choice(_CODES),
        "nombre_institucion": rng.choice(_NAMES),
        "tipo_educacion": rng.choice(["Ordinario", "Especial", "", None]),
        "sostenimiento": rng.choice(["Fiscal", "fiscal", None]),
        "area": rng.choice(["Urbana", "Rural", None]),
    }


def _generate_release(rng: Random) -> list[dict]:
    rows = [_generate_return(rng, _EDGE_CASE_NUMBERS) for _ in range(500)]
    rows += rng.sample(rows, 30)
    rows += [rows[0] | {"total_estudiantes": 1e8, "total_docentes": 1.9}]
    rows += [
        {},
        {},
        {"jornada": ""},
        *[{"cod_canton": value} for value in (nan, 0.0, -0.0)],
    ]
    positions = [-(2**63), 2**63 - 1] + rng.sample(range(-(2**61), 2**61), len(rows))
    rows += [{"amie": "C0", "anio_lectivo": "2024-2025 Inicio", "provincia": "NAPO"}]
    return [row | {"src_pos": position} for row, position in zip(rows, positions)]


def _generate_updates(rng: Random) -> list[dict]:
    rows = []
    for update_id in rng.sample(range(-50, 900), 300):
        # This date range spans the end of daylight saving time in New York.
        reported_at = datetime(2024, 11, 1) + timedelta(hours=12 * rng.randrange(8))
        delay_seconds = rng.choice([-5.5, 0, 0.999999, 86400, 86400.000001, 84600, 3e6])
        metadata = {
            "update_id": update_id,
            "reported_at": reported_at if rng.random() < 0.9 else None,
            "received_at": reported_at + timedelta(seconds=delay_seconds),
        }
        rows.append(_generate_return(rng, _EDGE_CASE_NUMBERS) | metadata)
    rows[0] |= {"amie": None, "total_estudiantes": inf, "total_docentes": 2.0**63}
    return rows + rng.choices(rows, k=60)


def _generate_institutions(rng: Random) -> list[dict]:
    codes = [code for code in dict.fromkeys(_CODES) if code not in (None, "C0", "C7")]
    rows = [
        _generate_return(rng, [0.0]) | {"cod_amie": code} for code in [*codes, "UNUSED"]
    ]
    location_ids = [-4, -4, -1, 2, 5, 8, 11, 17, 20, 99, None]
    return [
        row
        | {
            "nivel_educacion": row["tipo_educacion"],
            "id_ubicacion": rng.choice(location_ids),
        }
        for row in rows
    ]


def _generate_facts(rng: Random) -> list[dict]:
    counts = list(range(40)) + [0, 0, 0, None, None, None, -1, -7, 2**31 - 1]
    return [
        {"id_matricula": fact_id, "cod_amie": rng.choice(_CODES)}
        | {"anio_lectivo": rng.choice(_LABELS)}
        | {name: rng.choice(counts) for name in COUNT_COLUMNS}
        for fact_id in rng.sample(range(-100, 5000), 700)
    ]


def _generate_csv_lines(rng: Random) -> list[tuple]:
    base_header = HEADER.split(";")
    headers = [
        base_header,
        base_header[::-1] + ["Jornada"],
        ["ï»¿" + base_header[0], *base_header[1:]],
        [f'"{name}"' for name in base_header],
        [
            name.replace("Zona", "ZONA")
            for name in base_header
            if "Femenino" not in name
        ],
        [*base_header, "", "a.`b"],
        ["ï»¿AMIE"] + [name for name in base_header if name != "AMIE"],
        [*base_header, "Nivel_Educacion"],
        [""],
    ]
    files = [_generate_csv_file(rng, header, 40, 0.02) for header in headers]
    files += [
        _generate_csv_file(rng, base_header, n_rows, 0)
        for n_rows in (0, 1, 2, 2, 3, 3, 4, 4, 6, 6)
    ]
    return [
        (7 * index - 10, 3 * line_no - 5, text)
        for index, lines in enumerate(files)
        for line_no, text in enumerate(lines)
    ]


def _generate_csv_file(
    rng: Random, header: list[str], n_rows: int, edge_case_rate: float
) -> list[str]:
    def format_field(value: object) -> str:
        if rng.random() < edge_case_rate:
            return rng.choice(_EDGE_CASE_CSV_FIELDS)
        text = "" if value is None else " ".join(str(value).splitlines())
        text = text.encode().decode("latin-1")
        return '"' + text.replace('"', '""') + '"' if set(text) & set('";') else text

    columns = [name.strip('"').removeprefix("ï»¿").lower() for name in header]
    records = [_generate_return(rng, _EDGE_CASE_NUMBERS) for _ in range(n_rows)]
    rows = [
        ";".join(format_field(record.get(name)) for name in columns)
        for record in records
    ]
    if edge_case_rate:
        rows += [
            "",
            "  ",
            "\t",
            ";;NA",
            ";" * 30,
            ";" * 30 + "NA",
            ";".join(header),
            rows[0][:40],
        ]
        rows += [rows[1] + ';;""', rows[2] + ";;;x", rows[3], "ï»¿" + rows[4]]
        rng.shuffle(rows)
    return [";".join(header), *rows]
