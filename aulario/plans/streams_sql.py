"""DuckDB reference queries for the final output of the jobs in ``streams``."""

from aulario.plans.common_sql import (
    ATTRIBUTES,
    DELIVERY_CTES,
    IS_LAST_REPORTED,
    VIOLATES_CONSTRAINTS,
    UPDATES_CTE,
    rounded_ratio_sql,
    total,
)

_STUDENTS = total("total_estudiantes::BIGINT")
_TEACHERS = total("total_docentes::BIGINT")

STREAM_CSV_INGEST = f"""
WITH {DELIVERY_CTES}
SELECT anio_lectivo, count(DISTINCT file_id) AS n_files, count(*) AS n_rows,
    count(DISTINCT cod_amie) AS institutions, {_STUDENTS} AS students, {_TEACHERS} AS teachers
FROM delivered GROUP BY anio_lectivo
"""

STREAM_VALIDATE_UPDATES = f"""
WITH {UPDATES_CTE}
SELECT update_id,
    CASE WHEN cod_amie IS NULL OR anio_lectivo IS NULL THEN 'missing_key'
        WHEN {VIOLATES_CONSTRAINTS} THEN 'over_limit'
        WHEN cod_amie NOT IN (SELECT cod_amie FROM wh_institucion) THEN 'unknown_institution'
        ELSE 'accepted' END AS outcome,
    cod_amie, anio_lectivo, TRY_CAST(total_estudiantes AS BIGINT) AS total_estudiantes,
    TRY_CAST(total_docentes AS BIGINT) AS total_docentes
FROM updates
"""

STREAM_DIM_INSTITUTION = f"""
WITH {UPDATES_CTE}
SELECT cod_amie, update_id, anio_lectivo, {ATTRIBUTES}, provincia, canton, parroquia
FROM updates WHERE cod_amie IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cod_amie
    ORDER BY anio_lectivo DESC NULLS LAST, reported_at DESC NULLS LAST, update_id DESC) = 1
"""

STREAM_TEACHER_LOAD = f"""
WITH {UPDATES_CTE},
winners AS (SELECT * FROM updates WHERE anio_lectivo IS NOT NULL QUALIFY {IS_LAST_REPORTED})
SELECT anio_lectivo, l.provincia, count(*) AS institutions, {_STUDENTS} AS total_estudiantes,
    {_TEACHERS} AS total_docentes, {rounded_ratio_sql(_STUDENTS, _TEACHERS)} AS ratio_estudiantes_por_docente
FROM winners JOIN wh_institucion USING (cod_amie) JOIN wh_ubicacion l USING (id_ubicacion)
GROUP BY anio_lectivo, l.provincia
"""

STREAM_DAILY_INTAKE = f"""
WITH {UPDATES_CTE}
SELECT reported_at::DATE AS report_day, zona, count(*) AS updates,
    count(*) FILTER (received_at > reported_at + INTERVAL 24 HOURS) AS late_updates,
    greatest(max(epoch_us(received_at) - epoch_us(reported_at)), 0) // 1000000 AS max_delay_seconds
FROM updates WHERE reported_at IS NOT NULL GROUP BY ALL
"""
