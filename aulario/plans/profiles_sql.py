"""DuckDB reference queries for the exact (non-approximate) jobs in ``profiles``."""

from aulario.plans.common_sql import RAW_COLUMNS, RAW_NUMERIC_COLUMNS, RELEASE_CTES


def _select_column_cells(position: int, name: str) -> str:
    is_numeric = name in RAW_NUMERIC_COLUMNS
    data_type, text_expr, numeric_expr = (
        ("double", "NULL", name) if is_numeric else ("string", name, "NULL")
    )
    return f"""
    SELECT anio_lectivo, '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
        {text_expr}::VARCHAR AS text, {numeric_expr}::DOUBLE AS number, {name} IS NULL AS is_missing,
        src_pos IS NOT NULL AS is_row
    FROM (SELECT 1) LEFT JOIN raw ON true
    """


_CELLS_CTE = "cells AS ({})".format(
    " UNION ALL ".join(
        _select_column_cells(*column) for column in enumerate(RAW_COLUMNS, start=1)
    )
)

HEAD_ROWS = f"WITH {RELEASE_CTES} SELECT * FROM raw ORDER BY src_pos LIMIT 5"

PROFILE_SHAPE = f"""
WITH {RELEASE_CTES}
SELECT count(*) AS n_rows, {len(RAW_COLUMNS)} AS n_columns,
    count(*) - (SELECT count(*) FROM non_empty) AS n_empty_rows
FROM raw
"""

PROFILE_COLUMNS = f"""
WITH {RELEASE_CTES}, {_CELLS_CTE}
SELECT column_name, position, data_type, count(*) FILTER (NOT is_missing) AS non_null,
    max(length(text))::INT AS max_length, min(number) AS min_value, max(number) AS max_value
FROM cells GROUP BY ALL
"""

PROFILE_NULLS = f"""
WITH {RELEASE_CTES}, {_CELLS_CTE},
scoped AS (
    SELECT 'label' AS scope, anio_lectivo, column_name, is_missing FROM cells WHERE is_row
    UNION ALL
    SELECT 'all', NULL, column_name, is_missing FROM cells WHERE is_row)
SELECT scope, anio_lectivo, column_name, count(*) FILTER (is_missing) AS n_missing,
    count(*) AS n_rows
FROM scoped GROUP BY ALL HAVING n_missing > 0
"""

PROFILE_TOP_VALUES = f"""
WITH {RELEASE_CTES}, {_CELLS_CTE},
counts AS (
    SELECT column_name, text AS value, count(*) AS n_rows
    FROM cells WHERE text IS NOT NULL GROUP BY ALL)
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value)::INT AS position,
    value, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share
FROM counts QUALIFY position <= 10
"""
