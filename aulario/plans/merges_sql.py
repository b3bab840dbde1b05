"""DuckDB reference queries for the jobs in ``merges``."""

from aulario.plans.common_sql import (
    INT_CASTS,
    ATTRIBUTES,
    IS_LAST_REPORTED,
    IS_LATEST_PER_CODE,
    MAX_LENGTHS,
    LOCATION,
    VIOLATES_CONSTRAINTS,
    RELEASE_CTES,
    COUNT_COLUMNS_SQL,
    STORED_RATIO,
    UPDATES_CTE,
    same,
)


def _truncate_unmatched_keys(source: str, target: str, keys: str) -> str:
    """Build a subquery that truncates the string ``keys`` of ``source`` rows not in ``target``."""
    has_match = f"EXISTS (FROM {target} s WHERE {same(keys, 'r', 's')})"
    string_keys = [key for key in keys.split(", ") if key in MAX_LENGTHS]
    replacements = ", ".join(
        f"if({has_match}, {k}, left({k}, {MAX_LENGTHS[k]})) AS {k}" for k in string_keys
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {source} r)"


_TRUNCATED_CHANGES = ", ".join(
    f"if(r.{name} = o.{name}, o.{name}, left(r.{name}, {MAX_LENGTHS[name]})) AS {name}"
    for name in ATTRIBUTES.split(", ")
)
_MAX_FACT_ID = "(SELECT coalesce(max(id_matricula), 0) FROM wh_matricula)"
_NEW_FACT_COLUMNS = f"""{_MAX_FACT_ID} + row_number() OVER (ORDER BY src_pos) AS id_matricula,
    cod_amie, anio_lectivo, {COUNT_COLUMNS_SQL}"""
_MERGED_LOCATIONS_CTES = f"""
{RELEASE_CTES},
located AS {_truncate_unmatched_keys("accepted", "wh_ubicacion", LOCATION)},
merged AS (
    SELECT *, false AS is_new FROM wh_ubicacion
    UNION ALL
    SELECT (SELECT coalesce(max(id_ubicacion), 0) FROM wh_ubicacion)
            + row_number() OVER (ORDER BY min(src_pos)),
        {LOCATION}, true
    FROM located r ANTI JOIN wh_ubicacion l ON {same(LOCATION, "r", "l")} GROUP BY {LOCATION})
"""

MERGE_DIM_LOCATION = f"WITH {_MERGED_LOCATIONS_CTES} SELECT * FROM merged"

UPSERT_DIM_INSTITUTION = f"""
WITH {_MERGED_LOCATIONS_CTES},
coded AS (FROM {_truncate_unmatched_keys("located", "wh_institucion", "cod_amie")} QUALIFY {IS_LATEST_PER_CODE}),
latest AS (
    SELECT cod_amie, {_TRUNCATED_CHANGES}, {LOCATION}
    FROM coded r LEFT JOIN wh_institucion o USING (cod_amie)),
incoming AS (
    SELECT cod_amie, {ATTRIBUTES}, min(id_ubicacion) AS id_ubicacion
    FROM latest r JOIN merged l ON {same(LOCATION, "r", "l")} GROUP BY ALL)
SELECT n.*, CASE WHEN o.cod_amie IS NULL THEN 'inserted'
    WHEN {same(ATTRIBUTES + ", id_ubicacion", "n", "o")} THEN 'unchanged'
    ELSE 'updated' END AS action
FROM incoming n LEFT JOIN wh_institucion o ON n.cod_amie = o.cod_amie
UNION ALL
SELECT *, 'unchanged' FROM wh_institucion ANTI JOIN incoming USING (cod_amie)
"""

APPEND_NEW_YEARS = f"""
WITH {RELEASE_CTES},
labelled AS {_truncate_unmatched_keys("accepted", "wh_matricula", "anio_lectivo")},
coded AS {_truncate_unmatched_keys("labelled", "wh_institucion", "cod_amie")}
SELECT {_NEW_FACT_COLUMNS}, ({STORED_RATIO})::DECIMAL(10, 2) AS ratio_est_docente,
    cod_amie NOT IN (SELECT cod_amie FROM wh_institucion) AS new_institution
FROM coded ANTI JOIN wh_matricula USING (anio_lectivo) WHERE anio_lectivo IS NOT NULL
"""

REPLACE_FACT_YEAR = f"""
WITH {RELEASE_CTES}
SELECT * FROM wh_matricula WHERE anio_lectivo IS DISTINCT FROM '2023-2024 Inicio'
UNION ALL
SELECT {_NEW_FACT_COLUMNS} FROM loadable WHERE anio_lectivo = '2023-2024 Inicio'
"""

MERGE_CORRECTIONS = f"""
WITH {UPDATES_CTE},
sound AS (
    SELECT * REPLACE ({INT_CASTS}) FROM updates
    WHERE cod_amie IS NOT NULL AND anio_lectivo IS NOT NULL AND NOT {VIOLATES_CONSTRAINTS}),
winners AS (
    FROM {_truncate_unmatched_keys("sound", "wh_matricula", "cod_amie, anio_lectivo")} QUALIFY {IS_LAST_REPORTED}),
lowest AS (SELECT cod_amie, anio_lectivo, min(id_matricula) AS id FROM wh_matricula GROUP BY ALL)
SELECT *, 'kept' AS action FROM wh_matricula ANTI JOIN winners USING (cod_amie, anio_lectivo)
UNION ALL
SELECT id, cod_amie, anio_lectivo, {COUNT_COLUMNS_SQL}, 'updated'
FROM winners JOIN lowest USING (cod_amie, anio_lectivo)
UNION ALL
SELECT {_MAX_FACT_ID} + row_number() OVER (ORDER BY update_id), cod_amie, anio_lectivo,
    {COUNT_COLUMNS_SQL}, 'inserted'
FROM winners ANTI JOIN lowest USING (cod_amie, anio_lectivo)
"""

_ALL_CODES = (
    "(SELECT cod_amie FROM wh_institucion UNION SELECT cod_amie FROM wh_matricula)"
)
_SUBMISSION_KEY = "cod_amie, anio_lectivo"
_SORTED_COUNT_TUPLES = f"list_sort(list([{COUNT_COLUMNS_SQL}]::VARCHAR)) AS tuples"

REFRESH_SQL_WAREHOUSE = f"""
WITH {_MERGED_LOCATIONS_CTES},
coded AS {_truncate_unmatched_keys("located", _ALL_CODES, "cod_amie")},
offered AS {_truncate_unmatched_keys("coded", "wh_matricula", "anio_lectivo")},
latest AS (
    SELECT cod_amie, {_TRUNCATED_CHANGES}, {LOCATION}
    FROM (FROM offered QUALIFY {IS_LATEST_PER_CODE}) r LEFT JOIN wh_institucion o USING (cod_amie)),
institutions AS (
    SELECT cod_amie, {ATTRIBUTES}, min(id_ubicacion) AS id_ubicacion
    FROM latest r JOIN merged l ON {same(LOCATION, "r", "l")} GROUP BY ALL
    UNION ALL
    FROM wh_institucion ANTI JOIN latest USING (cod_amie)),
changes AS (
    SELECT n.cod_amie, n.anio_lectivo, if(o.tuples IS NULL, 'added', 'revised') AS action
    FROM (SELECT {_SUBMISSION_KEY}, {_SORTED_COUNT_TUPLES} FROM offered GROUP BY {_SUBMISSION_KEY}) n
    LEFT JOIN (SELECT {_SUBMISSION_KEY}, {_SORTED_COUNT_TUPLES} FROM wh_matricula GROUP BY {_SUBMISSION_KEY}) o
        ON {same(_SUBMISSION_KEY, "n", "o")}
    WHERE n.tuples IS DISTINCT FROM o.tuples),
facts AS (
    SELECT *, 'kept' AS action FROM wh_matricula f ANTI JOIN changes c ON {same(_SUBMISSION_KEY, "f", "c")}
    UNION ALL
    SELECT {_NEW_FACT_COLUMNS}, action
    FROM (SELECT r.*, action FROM offered r JOIN changes c ON {same(_SUBMISSION_KEY, "r", "c")}))
SELECT id_matricula, {_SUBMISSION_KEY}, {COUNT_COLUMNS_SQL}, nombre_institucion, id_ubicacion, provincia, action
FROM facts LEFT JOIN institutions USING (cod_amie) LEFT JOIN merged USING (id_ubicacion)
"""

_TRUNCATED_ATTRIBUTES = ", ".join(
    f"left({name}, {MAX_LENGTHS[name]})" for name in ATTRIBUTES.split(", ")
)

REPAIR_WAREHOUSE = f"""
WITH {RELEASE_CTES},
merged AS (SELECT min(id_ubicacion) AS id_ubicacion, {LOCATION} FROM wh_ubicacion GROUP BY ALL),
placed AS (
    SELECT i.* EXCLUDE (id_ubicacion), m.id_ubicacion,
        if(m.id_ubicacion = i.id_ubicacion, 'kept', 'repointed') AS action
    FROM wh_institucion i JOIN wh_ubicacion l ON i.id_ubicacion = l.id_ubicacion
    JOIN merged m ON {same(LOCATION, "l", "m")}),
unplaced AS (FROM {_ALL_CODES} c ANTI JOIN placed USING (cod_amie) WHERE cod_amie IS NOT NULL),
coded AS {_truncate_unmatched_keys("accepted", _ALL_CODES, "cod_amie")},
latest AS (FROM coded SEMI JOIN unplaced USING (cod_amie) QUALIFY {IS_LATEST_PER_CODE}),
located AS {_truncate_unmatched_keys("latest", "wh_ubicacion", LOCATION)},
locations AS (
    FROM merged
    UNION ALL
    SELECT (SELECT coalesce(max(id_ubicacion), 0) FROM wh_ubicacion)
            + row_number() OVER (ORDER BY min(src_pos)), {LOCATION}
    FROM located r ANTI JOIN merged l ON {same(LOCATION, "r", "l")} GROUP BY {LOCATION}),
sources AS (
    SELECT cod_amie, {ATTRIBUTES}, id_ubicacion
    FROM located r JOIN locations l ON {same(LOCATION, "r", "l")}),
mended AS (
    FROM placed
    UNION ALL
    SELECT i.* EXCLUDE (id_ubicacion), s.id_ubicacion,
        if(s.id_ubicacion IS NULL, 'unlocated', 'relocated')
    FROM (FROM wh_institucion SEMI JOIN unplaced USING (cod_amie)) i
    LEFT JOIN sources s ON i.cod_amie = s.cod_amie
    UNION ALL
    SELECT cod_amie, {_TRUNCATED_ATTRIBUTES}, id_ubicacion,
        if(id_ubicacion IS NULL, 'placeholder', 'restored')
    FROM (FROM unplaced ANTI JOIN wh_institucion USING (cod_amie))
    LEFT JOIN sources USING (cod_amie))
SELECT cod_amie, {ATTRIBUTES}, id_ubicacion, {LOCATION}, action
FROM mended LEFT JOIN locations USING (id_ubicacion)
"""
