"""A sample warehouse small enough to verify by hand, and helpers for building similar test data."""

from __future__ import annotations

from aulario.schema import LOCATION


def label(year: int) -> str:
    return f"{year}-{year + 1} Inicio"


def release(*rows: dict) -> list[dict]:
    """Return the raw rows with ``src_pos`` set to 10, 20, 30 and so on."""
    return [row | {"src_pos": 10 * position} for position, row in enumerate(rows, 1)]


def placed(location: tuple) -> dict:
    return dict(zip(LOCATION, location))


Y21, Y23 = label(2021), label(2023)
SUCRE = ("LOJA", 11, "LOJA", 1101, "SUCRE", "Zona 7", "Sierra")
NO_PARISH = ("LOJA", 11, "LOJA", 1101, None, "Zona 7", "Sierra")
NULL_LOCATION = (None,) * 7
DEFAULT_ATTRIBUTES = ("Fiscal", "Urbana", "Básica")

WAREHOUSE = {
    "wh_ubicacion": [(1, *SUCRE), (2, *NO_PARISH), (3, *NULL_LOCATION), (4, *SUCRE)],
    "wh_institucion": [
        ("A", "Alba", *DEFAULT_ATTRIBUTES, 1),
        ("B", "Brisa", "Fiscal", None, "Inicial", 2),
        ("C", "Cumbre", *DEFAULT_ATTRIBUTES, 3),
        ("D", None, *DEFAULT_ATTRIBUTES, None),
        ("E", "Eco", *DEFAULT_ATTRIBUTES, 99),
        ("U", "Unused", *DEFAULT_ATTRIBUTES, 1),
    ],
    # Measure columns: students (total, female, male), then teachers (total, female, male).
    "wh_matricula": [
        (1, "A", Y23, 30, 20, 10, 1, 1, 0),
        (2, "A", Y23, 10, 5, 5, 1, 0, 1),
        (3, "B", Y23, 40, 15, 25, 2, 2, 0),
        (4, "C", Y23, 1, None, None, 4, 1, 2),
        (5, "A", Y21, None, 3, 2, 0, 0, 0),
        (6, "D", Y23, 7, 3, 4, 1, 1, 0),
        (7, "E", Y23, 5, -1, 6, 1, 1, 0),
        (8, "a ", Y23, 9, 4, 5, 0, 0, 0),
        (9, None, None, None, None, None, None, None, None),
    ],
}
