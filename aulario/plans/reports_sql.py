"""DuckDB reference queries for the jobs in ``reports``."""

from aulario.plans.common_sql import (
    IS_REGULAR_YEAR,
    RELEASE_CTES,
    SNOWFLAKE_JOIN,
    rounded_ratio_sql,
    build_star_schema_ctes,
    total,
)

_STUDENTS = total("total_estudiantes")
_TEACHERS = total("total_docentes")


def teacher_load(source: str) -> str:
    return f"""
    SELECT provincia, sum(total_estudiantes)::BIGINT AS total_estudiantes,
        sum(total_docentes)::BIGINT AS total_docentes,
        {rounded_ratio_sql("sum(total_estudiantes)", "sum(total_docentes)")} AS ratio_estudiantes_por_docente
    FROM {source} WHERE anio_lectivo = '2023-2024 Inicio'
    GROUP BY provincia ORDER BY 4 DESC NULLS FIRST
    """


def gender_share(source: str) -> str:
    return f"""
    SELECT nivel_educacion, sum(estudiantes_f)::BIGINT AS mujeres,
        sum(estudiantes_m)::BIGINT AS hombres,
        {rounded_ratio_sql("100 * sum(estudiantes_f)", "sum(total_estudiantes)")} AS pct_mujeres
    FROM {source} WHERE anio_lectivo = '2023-2024 Inicio'
    GROUP BY nivel_educacion ORDER BY 4 NULLS LAST
    """


def trend(source: str) -> str:
    return f"""
    SELECT anio_lectivo, count(DISTINCT cod_amie) AS instituciones_activas,
        sum(total_estudiantes)::BIGINT AS total_estudiantes
    FROM {source} WHERE provincia = 'LOJA' AND anio_lectivo >= '2015-2016 Inicio'
    GROUP BY anio_lectivo ORDER BY anio_lectivo
    """


TEACHER_LOAD_BY_PROVINCE = teacher_load(SNOWFLAKE_JOIN)

GENDER_SHARE_BY_LEVEL = gender_share(
    "wh_matricula JOIN wh_institucion USING (cod_amie)"
)

ENROLLMENT_TREND = trend(SNOWFLAKE_JOIN)

RELEASE_TEACHER_LOAD = f"WITH {RELEASE_CTES}, {build_star_schema_ctes('loadable')} {teacher_load('flattened')}"

TEACHER_LOAD_ROLLUP = f"""
SELECT anio_lectivo,
    CASE grouping(provincia, canton, parroquia)
        WHEN 7 THEN 'country' WHEN 3 THEN 'province' WHEN 1 THEN 'canton' ELSE 'parish'
    END AS level,
    provincia, canton, parroquia, count(DISTINCT cod_amie) AS institutions,
    {_STUDENTS} AS total_estudiantes, {_TEACHERS} AS total_docentes,
    {rounded_ratio_sql(_STUDENTS, _TEACHERS)} AS ratio
FROM {SNOWFLAKE_JOIN}
GROUP BY anio_lectivo, ROLLUP (provincia, canton, parroquia)
"""

OVERCROWDED_SCHOOLS = f"""
WITH staffed AS (
    SELECT provincia, anio_lectivo, cod_amie, nombre_institucion,
        {_STUDENTS} AS students, {_TEACHERS} AS teachers
    FROM {SNOWFLAKE_JOIN}
    WHERE anio_lectivo = (SELECT max(anio_lectivo) FROM wh_matricula WHERE {IS_REGULAR_YEAR})
    GROUP BY ALL HAVING teachers > 0)
SELECT provincia,
    row_number() OVER (
        PARTITION BY provincia ORDER BY students / teachers DESC, cod_amie)::INT AS position,
    anio_lectivo, cod_amie, nombre_institucion, students, teachers, students / teachers AS ratio,
    sum(students) OVER province / sum(teachers) OVER province AS province_ratio
FROM staffed WINDOW province AS (PARTITION BY provincia) QUALIFY position <= 10
"""

TEACHER_SHORTFALL = f"""
WITH staffed AS (
    SELECT provincia, cod_amie, {_STUDENTS} AS students, {_TEACHERS} AS teachers
    FROM {SNOWFLAKE_JOIN} WHERE anio_lectivo = '2023-2024 Inicio'
    GROUP BY ALL HAVING students > 0 AND teachers > 0)
SELECT provincia, count(*) AS institutions,
    count(*) FILTER (students > 25 * teachers) AS over_target,
    {total("if(students > 25 * teachers, students, 0)")} AS students_affected,
    {total("greatest((students + 24) // 25 - teachers, 0)")} AS teachers_needed,
    {total("greatest(teachers - (students + 24) // 25, 0)")} AS teachers_to_spare
FROM staffed GROUP BY provincia
"""

TEACHER_LOAD_PERCENTILES = f"""
WITH loads AS (
    SELECT anio_lectivo, sostenimiento, area, cod_amie, {_STUDENTS} / {_TEACHERS} AS ratio
    FROM wh_matricula JOIN wh_institucion USING (cod_amie)
    GROUP BY ALL HAVING {_TEACHERS} > 0)
SELECT anio_lectivo, sostenimiento, area, count(*) AS institutions,
    quantile_cont(ratio, 0.25) AS p25, quantile_cont(ratio, 0.5) AS p50,
    quantile_cont(ratio, 0.75) AS p75, quantile_cont(ratio, 0.9) AS p90
FROM loads GROUP BY ALL
"""

GENDER_GAP_RANKING = f"""
WITH sums AS (
    SELECT anio_lectivo, provincia, nivel_educacion, {total("estudiantes_f")} AS mujeres,
        {total("estudiantes_m")} AS hombres, {_STUDENTS} AS students
    FROM {SNOWFLAKE_JOIN} GROUP BY ALL),
gaps AS (
    SELECT * EXCLUDE (students), {rounded_ratio_sql("100 * (mujeres - hombres)", "students")} AS gap_points
    FROM sums)
SELECT *, CASE WHEN gap_points IS NOT NULL THEN rank() OVER (
    PARTITION BY anio_lectivo, provincia ORDER BY abs(gap_points) DESC NULLS LAST)::INT
    END AS gap_rank
FROM gaps
"""

ENROLLMENT_CONCENTRATION = f"""
WITH sizes AS (
    SELECT anio_lectivo, provincia, cod_amie, {_STUDENTS} AS size
    FROM {SNOWFLAKE_JOIN} GROUP BY ALL HAVING size > 0),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY anio_lectivo, provincia) AS n,
        row_number() OVER (PARTITION BY anio_lectivo, provincia ORDER BY size) AS place
    FROM sizes)
SELECT anio_lectivo, provincia, count(*) AS institutions, sum(size)::BIGINT AS students,
    sum((2 * place - n - 1) * size) / (count(*) * sum(size)) AS gini,
    sum(size) FILTER (place > n - ceil(n / 10)) / sum(size) AS top_tenth_share
FROM ranked GROUP BY anio_lectivo, provincia
"""

ENROLLMENT_CUBE = f"""
SELECT anio_lectivo, grouping(sostenimiento, area, nivel_educacion)::INT AS rolled_up,
    sostenimiento, area, nivel_educacion, count(DISTINCT cod_amie) AS institutions,
    {_STUDENTS} AS students, {_TEACHERS} AS teachers,
    {rounded_ratio_sql("100 * " + total("estudiantes_f"), _STUDENTS)} AS pct_students_f,
    {rounded_ratio_sql("100 * " + total("docentes_f"), _TEACHERS)} AS pct_teachers_f
FROM wh_matricula JOIN wh_institucion USING (cod_amie)
GROUP BY anio_lectivo, CUBE (sostenimiento, area, nivel_educacion)
"""

ENROLLMENT_WIDE = f"SELECT * FROM {SNOWFLAKE_JOIN}"
