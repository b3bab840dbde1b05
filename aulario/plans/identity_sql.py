"""DuckDB reference queries for the lineage jobs in ``identity``."""

from aulario.plans.common_sql import IS_REGULAR_YEAR, START_YEAR

_SCHOOLS_CTES = """
RECURSIVE identities AS (
    SELECT DISTINCT amie, nombre_institucion, canton, parroquia
    FROM enrollment_raw WHERE amie IS NOT NULL),
links AS (
    SELECT DISTINCT a.amie AS here, b.amie AS there
    FROM identities a JOIN identities b USING (nombre_institucion, canton, parroquia)),
reachable (amie, other) AS (
    SELECT amie, amie FROM identities
    UNION
    SELECT amie, there FROM reachable JOIN links ON other = here),
schools AS (
    SELECT amie, min(other) AS school_code, count(*) AS n_codes FROM reachable GROUP BY amie)
"""

SCHOOL_LINEAGE = (
    f"WITH {_SCHOOLS_CTES} SELECT amie AS cod_amie, school_code, n_codes FROM schools"
)

CLOSURES_NET_OF_RECODING = f"""
WITH {_SCHOOLS_CTES},
active AS (
    SELECT amie, school_code, {START_YEAR} AS start_year,
        max(start_year) OVER (PARTITION BY amie) AS code_end,
        max(start_year) OVER (PARTITION BY school_code) AS school_end,
        start_year < max(start_year) OVER () AS has_future
    FROM enrollment_raw JOIN schools USING (amie) WHERE {IS_REGULAR_YEAR})
SELECT start_year, count(DISTINCT amie) AS active_codes,
    count(DISTINCT school_code) AS active_schools,
    CASE WHEN has_future THEN count(DISTINCT amie) FILTER (start_year = code_end)
    END AS codes_ended,
    CASE WHEN has_future THEN count(DISTINCT school_code) FILTER (start_year = school_end)
    END AS schools_closed
FROM active GROUP BY start_year, has_future
"""
