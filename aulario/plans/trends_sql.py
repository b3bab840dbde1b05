"""DuckDB reference queries for the jobs in ``trends``."""

from aulario.plans.common_sql import (
    ATTRIBUTES,
    IS_REGULAR_YEAR,
    RELEASE_CTES,
    SNOWFLAKE_JOIN,
    START_YEAR,
    rounded_ratio_sql,
    total,
)

_STUDENTS = total("total_estudiantes")
_YEARLY_CTE = f"""
yearly AS (
    SELECT cod_amie, {START_YEAR} AS start_year, {_STUDENTS} AS students
    FROM wh_matricula WHERE cod_amie IS NOT NULL AND {IS_REGULAR_YEAR} GROUP BY ALL)
"""
_PROVINCE_YEARLY_CTE = f"""
placed AS (
    SELECT provincia, cod_amie, {START_YEAR} AS start_year, {_STUDENTS} AS students
    FROM {SNOWFLAKE_JOIN} WHERE {IS_REGULAR_YEAR} GROUP BY ALL),
span AS (SELECT min(start_year) AS first_year, max(start_year) AS last_year FROM placed)
"""
_FIRST_SUBMISSIONS_CTES = f"""
{RELEASE_CTES},
first_returns AS (
    SELECT * FROM renamed WHERE cod_amie IS NOT NULL AND anio_lectivo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cod_amie, anio_lectivo ORDER BY src_pos) = 1)
"""
_TRACKED_COLUMNS = f"{ATTRIBUTES}, provincia, canton, parroquia"

ENROLLMENT_TREND_BY_PROVINCE = f"""
WITH {_PROVINCE_YEARLY_CTE},
grid AS (
    SELECT provincia, unnest(generate_series(first_year, last_year))::INT AS start_year
    FROM (SELECT DISTINCT provincia FROM placed), span),
series AS (
    SELECT g.provincia, g.start_year, count(cod_amie) AS institutions,
        {total("students")} AS students
    FROM grid g LEFT JOIN placed p
        ON g.provincia IS NOT DISTINCT FROM p.provincia AND g.start_year = p.start_year
    GROUP BY ALL),
lagged AS (
    SELECT *, lag(students) OVER (PARTITION BY provincia ORDER BY start_year) AS earlier
    FROM series)
SELECT * EXCLUDE (earlier), students - earlier AS students_change,
    {rounded_ratio_sql("100 * (students - earlier)", "earlier")} AS change_pct
FROM lagged
"""

OPENINGS_AND_CLOSURES = f"""
WITH {_PROVINCE_YEARLY_CTE},
pairs AS (
    SELECT coalesce(a.provincia, b.provincia) AS provincia,
        coalesce(a.start_year + 1, b.start_year) AS start_year,
        a.students AS earlier, b.students AS later
    FROM placed a FULL JOIN placed b ON a.cod_amie = b.cod_amie AND a.start_year + 1 = b.start_year)
SELECT provincia, start_year,
    count(*) FILTER (earlier IS NULL) AS opened,
    count(*) FILTER (later IS NULL) AS closed,
    count(later - earlier) AS continued,
    {total("CASE WHEN earlier IS NULL THEN later END")} AS students_gained,
    {total("CASE WHEN later IS NULL THEN earlier END")} AS students_lost,
    {total("later - earlier")} AS students_shift
FROM pairs, span WHERE start_year > first_year AND start_year <= last_year GROUP BY ALL
"""

REPORTING_SPELLS = f"""
WITH {_YEARLY_CTE},
starts AS (
    SELECT *, lag(start_year) OVER in_time IS DISTINCT FROM start_year - 1 AS is_start
    FROM yearly WINDOW in_time AS (PARTITION BY cod_amie ORDER BY start_year)),
numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY cod_amie ORDER BY start_year)::INT AS spell_no
    FROM starts)
SELECT cod_amie, spell_no, min(start_year) AS first_year, max(start_year) AS last_year,
    CASE WHEN spell_no < max(spell_no) OVER (PARTITION BY cod_amie) THEN 'resumed'
        WHEN last_year = (SELECT max(start_year) FROM yearly) THEN 'open'
        ELSE 'closed' END AS ending
FROM numbered GROUP BY cod_amie, spell_no
"""

DECLINING_SCHOOLS = f"""
WITH {_YEARLY_CTE},
steps AS (
    SELECT *, coalesce(
        lag(start_year) OVER in_time = start_year - 1 AND lag(students) OVER in_time > students,
        false) AS is_fall
    FROM yearly WINDOW in_time AS (PARTITION BY cod_amie ORDER BY start_year)),
runs AS (
    SELECT *, sum((NOT is_fall)::INT) OVER (PARTITION BY cod_amie ORDER BY start_year) AS run
    FROM steps)
SELECT cod_amie, min(start_year) AS from_year, max(start_year) AS to_year,
    (count(*) - 1)::INT AS falls, arg_min(students, start_year) AS students_from,
    arg_max(students, start_year) AS students_to
FROM runs GROUP BY cod_amie, run HAVING falls >= 3
"""

ENROLLMENT_OUTLIERS = f"""
WITH {_YEARLY_CTE},
medians AS (
    SELECT cod_amie, median(students::DOUBLE) AS median_students
    FROM yearly GROUP BY cod_amie HAVING count(*) >= 3 AND median_students > 0)
SELECT *, CASE WHEN students > median_students THEN 'high' ELSE 'low' END AS direction
FROM yearly JOIN medians USING (cod_amie)
WHERE students >= 4 * median_students OR students <= median_students / 4
"""

ENROLLMENT_FORECAST = f"""
WITH {_YEARLY_CTE}
SELECT cod_amie, count(*)::INT AS n_years,
    CASE WHEN count(*) = 1 THEN 0
        ELSE (count(*) * sum(start_year * students) - sum(start_year) * sum(students))
            / (count(*) * sum(start_year * start_year) - sum(start_year) * sum(start_year))
    END AS slope,
    max(start_year) + 1 AS forecast_year,
    greatest(0, avg(students) + slope * (forecast_year - avg(start_year))) AS forecast
FROM yearly GROUP BY cod_amie HAVING max(start_year) = (SELECT max(start_year) FROM yearly)
"""

PROVINCE_MOVES = f"""
WITH {RELEASE_CTES},
kept AS (
    SELECT cod_amie, {START_YEAR} AS start_year, cod_provincia AS to_province, total_estudiantes
    FROM clean WHERE cod_amie IS NOT NULL AND cod_provincia <> 0 AND {IS_REGULAR_YEAR}
    QUALIFY row_number() OVER (PARTITION BY cod_amie, start_year ORDER BY src_pos) = 1),
lagged AS (
    SELECT *, lag(to_province) OVER (PARTITION BY cod_amie ORDER BY start_year) AS from_province
    FROM kept)
SELECT start_year, from_province, to_province, count(*) AS institutions, {_STUDENTS} AS students
FROM lagged WHERE from_province <> to_province GROUP BY ALL
"""

DIM_INSTITUTION_HISTORY = f"""
WITH {_FIRST_SUBMISSIONS_CTES},
changes AS (
    SELECT * FROM first_returns QUALIFY [{_TRACKED_COLUMNS}] IS DISTINCT FROM
        lag([{_TRACKED_COLUMNS}]) OVER (PARTITION BY cod_amie ORDER BY anio_lectivo))
SELECT cod_amie, (row_number() OVER in_time)::INT AS version, anio_lectivo AS valid_from,
    lead(anio_lectivo) OVER in_time AS valid_to, {_TRACKED_COLUMNS}
FROM changes WINDOW in_time AS (PARTITION BY cod_amie ORDER BY anio_lectivo)
"""

ENROLLMENT_BY_PROVINCE_AS_OF = f"""
WITH {_FIRST_SUBMISSIONS_CTES},
sightings AS (
    SELECT cod_amie, anio_lectivo AS seen_in, provincia,
        first(provincia) OVER (PARTITION BY cod_amie ORDER BY anio_lectivo DESC) AS last_province
    FROM first_returns),
placed AS (
    SELECT * FROM wh_matricula JOIN sightings USING (cod_amie) WHERE seen_in <= anio_lectivo
    QUALIFY row_number() OVER (PARTITION BY id_matricula ORDER BY seen_in DESC) = 1)
SELECT anio_lectivo, provincia, count(DISTINCT cod_amie) AS institutions, {_STUDENTS} AS students,
    {total("CASE WHEN provincia IS DISTINCT FROM last_province THEN total_estudiantes END")}
        AS students_now_elsewhere
FROM placed GROUP BY anio_lectivo, provincia
"""
