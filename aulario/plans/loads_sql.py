"""DuckDB reference queries for the jobs in ``loads``."""

from aulario.plans import reports_sql
from aulario.plans.common_sql import (
    DELIVERY_CTES,
    MAX_LENGTHS,
    RELEASE_CTES,
    build_star_schema_ctes,
    total,
)
from aulario.schema import FACTS, INSTITUTIONS, LOCATIONS, RATIO, Table

_CTE_NAMES = {LOCATIONS: "locations", INSTITUTIONS: "institutions", FACTS: "facts"}
_FROM_FILES = f"WITH {DELIVERY_CTES}, {build_star_schema_ctes('delivered')}"
_FROM_RELEASE = f"WITH {RELEASE_CTES}, {build_star_schema_ctes('loadable')}"


def _build_length_check(table: Table) -> str:
    return " AND ".join(
        f"coalesce(length(rtrim({name}, ' ')), 0) <= {MAX_LENGTHS[name]}"
        for name in table.lengths
    )


def _build_load_summary(table: Table, source: str) -> str:
    null_count = " + ".join(
        f"count(*) - count({name})" for name in table.columns if name != RATIO
    )
    student_total = "sum(total_estudiantes)" if table is FACTS else "NULL"
    return f"""
    SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {source}) AS rows_offered,
        (SELECT count(*) FROM {source}) - count(*) AS rows_held_back, count(*) AS rows_stored,
        {null_count} AS null_cells, {student_total}::BIGINT AS students
    FROM {_CTE_NAMES[table]}
    """


_COLUMN_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, {position} AS position,
        '{data_type}' AS declared_type, count(*) AS n_rows, count({name}) AS non_null,
        {f"sum({name})" if data_type == "int" else "NULL"}::BIGINT AS total
    FROM {cte_name}
    """
    for table, cte_name in _CTE_NAMES.items()
    for position, (name, data_type) in enumerate(table.columns.items(), start=1)
)

CSV_TO_WAREHOUSE = f"{_FROM_FILES} SELECT * FROM flattened"

CSV_TO_DATABASE = CSV_TO_WAREHOUSE

CSV_STRICT_LOAD = f"""
WITH {DELIVERY_CTES},
verdicts AS (
    SELECT file_id, CASE
        WHEN NOT files.usable THEN 'unusable'
        WHEN bool_or(overlong OR has_junk) THEN 'malformed'
        WHEN bool_or(reason = 'missing_code') THEN 'missing_code'
        WHEN bool_or(reason = 'over_limit') THEN 'over_limit'
        ELSE 'loaded' END AS status
    FROM files LEFT JOIN screened USING (file_id) GROUP BY file_id, files.usable)
SELECT v.file_id, status, count(line_no) AS facts_loaded,
    {total("total_estudiantes")} AS students_loaded
FROM verdicts v LEFT JOIN delivered d ON v.file_id = d.file_id AND status = 'loaded' GROUP BY ALL
"""

CSV_TO_REPORTS = f"""
{_FROM_FILES},
reports (report, group_value, value_a, value_b, ratio) AS (
    SELECT 'teacher_load', * FROM ({reports_sql.teacher_load("flattened")})
    UNION ALL SELECT 'gender_share', * FROM ({reports_sql.gender_share("flattened")})
    UNION ALL SELECT 'trend', *, NULL FROM ({reports_sql.trend("flattened")}))
SELECT * FROM reports
"""

LOAD_RESTART = f"""
{_FROM_RELEASE}
SELECT id_matricula, cod_amie, anio_lectivo, total_estudiantes, total_docentes, ratio_est_docente,
    nombre_institucion, id_ubicacion, provincia
FROM flattened
"""

LOAD_RERUN_REFUSED = f"""
{_FROM_RELEASE},
sizes (table_name, n) AS (
    SELECT 'dim_ubicacion', count(*) FROM locations
    UNION ALL SELECT 'dim_institucion', count(*) FROM institutions
    UNION ALL SELECT 'fact_matricula', count(*) FROM facts)
SELECT 1 AS attempt, table_name, 'loaded' AS status, n AS rows_offered, 0 AS clashing_keys,
    n AS rows_stored
FROM sizes
UNION ALL
SELECT 2, table_name, if(n > 0, 'refused', 'loaded'), n, n, n FROM sizes
"""

RELEASE_TO_CATALOG = f"{_FROM_RELEASE} {_COLUMN_TOTALS}"

WAREHOUSE_TABLES = f"""
WITH locations AS (SELECT * FROM wh_ubicacion WHERE {_build_length_check(LOCATIONS)}),
institutions AS (SELECT * FROM wh_institucion WHERE {_build_length_check(INSTITUTIONS)}),
facts AS (SELECT *, NULL AS ratio_est_docente FROM wh_matricula WHERE {_build_length_check(FACTS)})
{_COLUMN_TOTALS}
"""

DATABASE_APPEND = f"""
WITH locations AS (SELECT * FROM wh_ubicacion WHERE {_build_length_check(LOCATIONS)}),
institutions AS (
    SELECT * FROM wh_institucion WHERE {_build_length_check(INSTITUTIONS)}
        AND (id_ubicacion IS NULL OR id_ubicacion IN (SELECT id_ubicacion FROM locations))),
facts AS (
    SELECT * FROM wh_matricula WHERE {_build_length_check(FACTS)}
        AND (cod_amie IS NULL OR cod_amie IN (SELECT cod_amie FROM institutions)))
{_build_load_summary(LOCATIONS, "wh_ubicacion")}
UNION ALL {_build_load_summary(INSTITUTIONS, "wh_institucion")}
UNION ALL {_build_load_summary(FACTS, "wh_matricula")}
"""
