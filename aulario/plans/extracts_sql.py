"""DuckDB reference queries for the jobs in ``extracts``."""

from aulario.plans.common_sql import (
    RELEASE_CTES,
    COUNT_COLUMNS_SQL,
    SNOWFLAKE_JOIN,
    STORED_RATIO,
    rounded_ratio_sql,
)

_TEACHER_LOAD = (
    rounded_ratio_sql("sum(total_estudiantes)", "sum(total_docentes)") + " AS ratio"
)
_FEMALE_SHARE = (
    rounded_ratio_sql("100 * sum(estudiantes_f)", "sum(total_estudiantes)")
    + " AS pct_mujeres"
)


def _aggregate_by_year(metrics: str) -> str:
    return f"SELECT anio_lectivo, {metrics} FROM wh_matricula GROUP BY anio_lectivo"


def _rank_institutions(metric: str, order_by: str) -> str:
    return f"""
    WITH codes AS (
        SELECT cod_amie, {metric} FROM wh_matricula
        WHERE anio_lectivo = '2023-2024 Inicio' AND cod_amie IS NOT NULL GROUP BY cod_amie)
    SELECT row_number() OVER (ORDER BY {order_by}, cod_amie) AS position, * FROM codes ORDER BY 1
    """


def _select_facts_with_ratio(ratio: str) -> str:
    return f"""
    SELECT id_matricula, total_estudiantes, total_docentes, {ratio} AS ratio FROM wh_matricula
    """


FACTS_FOR_YEAR = "SELECT * FROM wh_matricula WHERE anio_lectivo = '2023-2024 Inicio'"

PROVINCE_SUBMISSIONS = f"""
WITH {RELEASE_CTES}
SELECT src_pos, cod_amie, anio_lectivo, {COUNT_COLUMNS_SQL} FROM clean
WHERE provincia = 'LOJA' AND anio_lectivo >= '2015-2016 Inicio'
"""

FACTS_WITH_INSTITUTION = """
SELECT cod_amie, * EXCLUDE (cod_amie) FROM wh_matricula JOIN wh_institucion USING (cod_amie)
"""

FACTS_WITH_LOCATION = f"SELECT * FROM {SNOWFLAKE_JOIN}"

NATIONAL_TOTALS = _aggregate_by_year(
    "sum(total_estudiantes)::BIGINT AS total_estudiantes, "
    "sum(total_docentes)::BIGINT AS total_docentes"
)

NATIONAL_INSTITUTIONS = _aggregate_by_year("count(DISTINCT cod_amie) AS institutions")

NATIONAL_TEACHER_LOAD = _aggregate_by_year(_TEACHER_LOAD)

NATIONAL_GENDER_SHARE = _aggregate_by_year(_FEMALE_SHARE)

FACTS_NEWEST_FIRST = """
SELECT * FROM wh_matricula ORDER BY anio_lectivo DESC NULLS LAST, id_matricula
"""

INSTITUTIONS_BY_TEACHER_LOAD = _rank_institutions(
    _TEACHER_LOAD, "ratio DESC NULLS FIRST"
)

INSTITUTIONS_BY_GENDER_SHARE = _rank_institutions(
    _FEMALE_SHARE, "pct_mujeres NULLS LAST"
)

FACT_TEACHER_LOADS = _select_facts_with_ratio(
    "CASE WHEN total_docentes > 0 THEN total_estudiantes / total_docentes ELSE 0 END"
)

FACT_TEACHER_LOADS_AS_STORED = _select_facts_with_ratio(STORED_RATIO)

FACT_TEACHER_LOADS_NULLABLE = _select_facts_with_ratio(
    "total_estudiantes / nullif(total_docentes, 0)"
)

FACT_TEACHER_LOADS_AS_REPORTED = _select_facts_with_ratio(
    rounded_ratio_sql("total_estudiantes", "total_docentes")
)
