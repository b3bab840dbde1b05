"""DuckDB reference queries for the jobs in ``modeling``."""

from aulario.plans.common_sql import (
    ATTRIBUTES,
    IS_LATEST_PER_CODE,
    LOCATION,
    RAW_COLUMNS,
    RELEASE_CTES,
    COUNT_COLUMNS_SQL,
    expand_template,
    same,
    build_star_schema_ctes,
)
from aulario.schema import NUMERIC_COLUMNS

_MODEL = f"WITH {RELEASE_CTES}, {build_star_schema_ctes('clean')}"


def _build_location_lookup(location_table: str) -> str:
    return f"""
    {_MODEL}
    SELECT src_pos, cod_amie, min(id_ubicacion) AS id_ubicacion
    FROM clean r LEFT JOIN {location_table} l ON {same(LOCATION, "r", "l")} GROUP BY ALL
    """


CLEAN_RECORDS = f"{_MODEL} SELECT * FROM clean"

DIM_LOCATION = f"{_MODEL} SELECT * FROM locations"

DIM_INSTITUTION = f"{_MODEL} SELECT * FROM institutions"

FACT_ENROLLMENT = f"{_MODEL} SELECT * FROM facts"

LOCATION_LOOKUP = _build_location_lookup("wh_ubicacion")

DISTINCT_ROWS = f"""
{_MODEL}
SELECT min(src_pos) AS src_pos, row_number() OVER (ORDER BY min(src_pos)) AS position,
    count(*) AS copies, amie, anio_lectivo
FROM raw GROUP BY {", ".join(RAW_COLUMNS)}
"""

SORT_NEWEST_FIRST = f"""
{_MODEL}
SELECT row_number() OVER (ORDER BY anio_lectivo DESC NULLS LAST, src_pos) AS position,
    src_pos, anio_lectivo, amie AS cod_amie
FROM non_empty ORDER BY position
"""

NON_EMPTY_ROWS = f"{_MODEL} SELECT * FROM non_empty"

RENAMED_RELEASE = f"{_MODEL} SELECT * FROM renamed"

INTEGER_COLUMNS = f"""
{_MODEL} SELECT src_pos, {expand_template("trunc(coalesce(@, 0))::BIGINT AS @", NUMERIC_COLUMNS)} FROM renamed
"""

RECORD_LOCATIONS = f"{_MODEL} SELECT src_pos, {LOCATION} FROM clean"

RECORD_MEASURES = (
    f"{_MODEL} SELECT src_pos, cod_amie, anio_lectivo, {COUNT_COLUMNS_SQL} FROM clean"
)

RECORD_LOCATION_IDS = _build_location_lookup("locations")

RECORD_FACT_IDS = f"""
{_MODEL} SELECT row_number() OVER (ORDER BY src_pos) AS id_matricula, src_pos FROM non_empty
"""

LATEST_SUBMISSIONS = f"""
{_MODEL}
SELECT cod_amie, anio_lectivo, src_pos, {ATTRIBUTES}, {LOCATION} FROM clean QUALIFY {IS_LATEST_PER_CODE}
"""
