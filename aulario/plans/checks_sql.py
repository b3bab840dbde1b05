"""DuckDB reference queries for the jobs in ``checks``."""

from aulario.plans.common_sql import (
    ATTRIBUTES,
    MAX_LENGTHS,
    LOCATION,
    RELEASE_CTES,
    COUNT_COLUMNS_SQL,
    STORED_RATIO,
    expand_template,
    total,
)
from aulario.schema import COUNT_COLUMNS, NUMERIC_COLUMNS

_KEYS_NOT_NULL = "cod_amie IS NOT NULL AND anio_lectivo IS NOT NULL"
_TOO_LONG = " UNION ALL ".join(
    f"""SELECT src_pos, '{name}', 'length', length(rtrim({name}, ' ')) AS n FROM filled
    WHERE n > {max_length}""" for name, max_length in MAX_LENGTHS.items()
)
_OUT_OF_RANGE = expand_template(
    "SELECT src_pos, '@', 'range', @ FROM filled WHERE @ NOT BETWEEN -2147483648 AND 2147483647",
    NUMERIC_COLUMNS,
    " UNION ALL ",
)
_PAIR_SUMS = f"""cod_amie, anio_lectivo, count(*) AS n, [{expand_template(total("@"), COUNT_COLUMNS)}] AS sums,
    {total("total_estudiantes")} AS students, {total("total_docentes")} AS teachers"""

CHECK_PRIMARY_KEY = f"""
WITH {RELEASE_CTES},
keys (check_name, key_value) AS (
    SELECT 'wh_ubicacion', id_ubicacion::VARCHAR FROM wh_ubicacion
    UNION ALL SELECT 'wh_matricula', id_matricula::VARCHAR FROM wh_matricula
    UNION ALL SELECT 'enrollment_updates', update_id::VARCHAR FROM enrollment_updates
    UNION ALL SELECT 'institutions_after_append', cod_amie FROM wh_institucion
    UNION ALL SELECT DISTINCT 'institutions_after_append', amie FROM non_empty)
SELECT check_name, key_value,
    CASE WHEN key_value IS NULL THEN 'null' ELSE 'repeated' END AS problem, count(*) AS n_rows
FROM keys GROUP BY ALL HAVING key_value IS NULL OR n_rows > 1
"""

CHECK_FOREIGN_KEY = """
SELECT 'wh_institucion' AS child_table, cod_amie AS child_key,
    id_ubicacion::VARCHAR AS missing_parent
FROM wh_institucion ANTI JOIN wh_ubicacion USING (id_ubicacion) WHERE id_ubicacion IS NOT NULL
UNION ALL
SELECT 'wh_matricula', id_matricula::VARCHAR, cod_amie
FROM wh_matricula ANTI JOIN wh_institucion USING (cod_amie) WHERE cod_amie IS NOT NULL
"""

CHECK_COLUMN_DOMAINS = f"""
WITH {RELEASE_CTES}
SELECT src_pos, 'ratio_est_docente' AS column_name, 'precision' AS rule, {STORED_RATIO} AS measured
FROM filled WHERE NOT isnan(measured) AND abs(measured) >= 100000000
UNION ALL {_TOO_LONG}
UNION ALL {_OUT_OF_RANGE}
"""

CHECK_TOTALS = """
WITH measures (id_matricula, measure, women, men, total) AS (
    SELECT id_matricula, 'estudiantes', estudiantes_f, estudiantes_m, total_estudiantes
    FROM wh_matricula
    UNION ALL
    SELECT id_matricula, 'docentes', docentes_f, docentes_m, total_docentes FROM wh_matricula)
SELECT id_matricula, measure,
    CASE WHEN women < 0 OR men < 0 OR total < 0 THEN 'negative'
        WHEN total > 0 AND coalesce(women, 0) = 0 AND coalesce(men, 0) = 0 THEN 'no_split'
        WHEN women::BIGINT + men <> total THEN 'mismatch' END AS problem,
    women, men, total, total::BIGINT - women - men AS difference
FROM measures WHERE problem IS NOT NULL
"""

CHECK_DUPLICATE_SUBMISSIONS = f"""
WITH {RELEASE_CTES}
SELECT cod_amie, anio_lectivo, count(*) AS n_rows,
    count(DISTINCT ({COUNT_COLUMNS_SQL})) AS count_versions,
    count(DISTINCT ({ATTRIBUTES}, {LOCATION})) AS attribute_versions,
    (sum(total_estudiantes) - arg_min(total_estudiantes, src_pos))::BIGINT AS extra_students,
    anio_lectivo = max(anio_lectivo) OVER (PARTITION BY cod_amie) AS is_latest
FROM clean WHERE {_KEYS_NOT_NULL} GROUP BY cod_amie, anio_lectivo QUALIFY n_rows > 1
"""

CHECK_PLACE_NAMES = f"""
WITH {RELEASE_CTES},
pairs (level, place_code, name) AS (
    SELECT 'provincia', cod_provincia, provincia FROM clean
    UNION ALL SELECT 'canton', cod_canton, canton FROM clean),
counts AS (
    SELECT *, count(*) AS n_rows FROM pairs WHERE place_code <> 0 AND name IS NOT NULL GROUP BY ALL)
SELECT *, first(name) OVER (PARTITION BY level, place_code ORDER BY n_rows DESC, name) AS usual_name
FROM counts QUALIFY count(*) OVER (PARTITION BY level, place_code) > 1
"""

REPORT_COVERAGE = f"""
SELECT anio_lectivo,
    CASE WHEN f.cod_amie IS NULL THEN 'no_code'
        WHEN i.cod_amie IS NULL THEN 'unknown_institution'
        WHEN i.id_ubicacion IS NULL THEN 'no_location'
        WHEN l.id_ubicacion IS NULL THEN 'unknown_location'
        ELSE 'reported' END AS outcome,
    count(*) AS facts, {total("total_estudiantes")} AS students
FROM wh_matricula f
LEFT JOIN wh_institucion i ON f.cod_amie = i.cod_amie
LEFT JOIN wh_ubicacion l ON i.id_ubicacion = l.id_ubicacion
GROUP BY ALL
"""

UNUSED_DIMENSION_ROWS = """
SELECT 'wh_ubicacion' AS table_name, id_ubicacion::VARCHAR AS key_value, parroquia AS name
FROM wh_ubicacion ANTI JOIN wh_institucion USING (id_ubicacion)
UNION ALL
SELECT 'wh_institucion', cod_amie, nombre_institucion
FROM wh_institucion ANTI JOIN wh_matricula USING (cod_amie)
"""

RECONCILE_RELEASE = f"""
WITH {RELEASE_CTES},
r AS (SELECT {_PAIR_SUMS} FROM clean WHERE {_KEYS_NOT_NULL} GROUP BY cod_amie, anio_lectivo),
s AS (SELECT {_PAIR_SUMS} FROM wh_matricula WHERE {_KEYS_NOT_NULL} GROUP BY cod_amie, anio_lectivo)
SELECT cod_amie, anio_lectivo,
    CASE WHEN s.n IS NULL THEN 'only_release' WHEN r.n IS NULL THEN 'only_stored'
        ELSE 'changed' END AS status,
    r.n AS release_rows, s.n AS stored_rows,
    r.students AS release_students, s.students AS stored_students,
    r.teachers AS release_teachers, s.teachers AS stored_teachers
FROM r FULL JOIN s USING (cod_amie, anio_lectivo)
WHERE r.n IS DISTINCT FROM s.n OR r.sums <> s.sums
"""
