"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They deliberately use simple constructs, such as global windows and self-joins, so that they
validate the Spark jobs with an independent implementation.
"""

from collections.abc import Iterable

from aulario.functions.delimited import NULL_TOKENS
from aulario.schema import (
    COUNT_COLUMNS,
    KNOWN_COLUMNS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
)

LOCATION = (
    "provincia, cod_provincia, canton, cod_canton, parroquia, zona, regimen_escolar"
)
ATTRIBUTES = "nombre_institucion, sostenimiento, area, nivel_educacion"
COUNT_COLUMNS_SQL = ", ".join(COUNT_COLUMNS)

# The declared maximum length of each string column.
MAX_LENGTHS = {
    "cod_amie": 20,
    "anio_lectivo": 50,
    "zona": 50,
    "regimen_escolar": 50,
    "sostenimiento": 50,
    "area": 50,
    "provincia": 100,
    "canton": 100,
    "parroquia": 100,
    "nivel_educacion": 100,
    "nombre_institucion": 255,
}

IS_REGULAR_YEAR = "regexp_full_match(anio_lectivo, '[0-9]{4}-[0-9]{4} Inicio')"
START_YEAR = "TRY_CAST(left(anio_lectivo, 4) AS INT)"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def total(column: str) -> str:
    """Build a BIGINT sum expression that treats nulls as 0."""
    return f"coalesce(sum({column}), 0)::BIGINT"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build an exact ratio rounded half away from zero to one decimal; null on a zero divisor."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    tenths = f"(20 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"((sign({dividend}) * sign({divisor}) * ({tenths}))::DOUBLE / 10)"


def same(columns: str, left: str, right: str) -> str:
    """Build a null-safe equality condition on ``columns`` between two table aliases."""
    return expand_template(
        f"{left}.@ IS NOT DISTINCT FROM {right}.@", columns.split(", "), " AND "
    )


STORED_RATIO = """CASE WHEN total_docentes > 0
    THEN round_even(total_estudiantes::DOUBLE / total_docentes * 100, 0) / 100 ELSE 0 END"""

VIOLATES_CONSTRAINTS = "coalesce({}, false)".format(
    " OR ".join(
        [
            f"length(rtrim({name}, ' ')) > {max_length}"
            for name, max_length in MAX_LENGTHS.items()
        ]
        + [f"{name} NOT BETWEEN -2147483648 AND 2147483647" for name in NUMERIC_COLUMNS]
        + [f"abs({STORED_RATIO}) >= 100000000"]
    )
)
INT_CASTS = expand_template("TRY_CAST(@ AS INT) AS @", NUMERIC_COLUMNS)
STORAGE_CASTS = ", ".join(
    [f"left({name}, {n}) AS {name}" for name, n in MAX_LENGTHS.items()] + [INT_CASTS]
)

_MODEL_RENAMES = """RENAME (
    amie AS cod_amie, tipo_educacion AS nivel_educacion,
    docentes_femenino AS docentes_f, docentes_masculino AS docentes_m,
    estudiantes_femenino AS estudiantes_f, estudiantes_masculino AS estudiantes_m)"""
_ZERO_FILLED_NUMBERS = expand_template(
    "trunc(coalesce(if(isnan(@), NULL, @), 0)) AS @", NUMERIC_COLUMNS
)

RAW_NUMERIC_COLUMNS = (
    "cod_provincia cod_canton docentes_femenino docentes_masculino total_docentes "
    "estudiantes_femenino estudiantes_masculino total_estudiantes"
).split()
RAW_COLUMNS = (
    "anio_lectivo zona provincia cod_provincia canton cod_canton parroquia regimen_escolar amie "
    "nombre_institucion tipo_educacion sostenimiento area docentes_femenino docentes_masculino "
    "total_docentes estudiantes_femenino estudiantes_masculino total_estudiantes jornada"
).split()
RAW_STRING_COLUMNS = [name for name in RAW_COLUMNS if name not in RAW_NUMERIC_COLUMNS]

RELEASE_CTES = f"""
raw AS (SELECT * REPLACE ({expand_template("if(isnan(@), NULL, @) AS @", RAW_NUMERIC_COLUMNS)}) FROM enrollment_raw),
non_empty AS (SELECT * FROM raw WHERE {expand_template("@ IS NOT NULL", RAW_COLUMNS, " OR ")}),
renamed AS (SELECT * {_MODEL_RENAMES} FROM raw),
filled AS (SELECT * REPLACE ({_ZERO_FILLED_NUMBERS}) FROM renamed SEMI JOIN non_empty USING (src_pos)),
clean AS (SELECT * REPLACE ({expand_template("@::BIGINT AS @", NUMERIC_COLUMNS)}) FROM filled),
accepted AS (
    SELECT * REPLACE ({INT_CASTS}) FROM filled WHERE cod_amie IS NOT NULL AND NOT {VIOLATES_CONSTRAINTS}),
loadable AS (SELECT * REPLACE ({STORAGE_CASTS}) FROM accepted)
"""

UPDATES_CTE = f"""
updates AS (
    SELECT DISTINCT * REPLACE ({_ZERO_FILLED_NUMBERS}) FROM (SELECT * {_MODEL_RENAMES} FROM enrollment_updates))
"""

IS_LATEST_PER_CODE = """row_number() OVER (
    PARTITION BY cod_amie ORDER BY anio_lectivo DESC NULLS LAST, src_pos) = 1"""
IS_LAST_REPORTED = """row_number() OVER (
    PARTITION BY cod_amie, anio_lectivo ORDER BY reported_at DESC NULLS LAST, update_id DESC) = 1"""


def build_star_schema_ctes(source: str) -> str:
    """Build CTEs for the three tables from ``source``, plus ``flattened``, their join as stored."""
    return f"""
    locations AS (
        SELECT row_number() OVER (ORDER BY min(src_pos)) AS id_ubicacion, {LOCATION}
        FROM {source} GROUP BY {LOCATION}),
    institutions AS (
        SELECT cod_amie, {ATTRIBUTES}, id_ubicacion
        FROM {source} r JOIN locations l ON {same(LOCATION, "r", "l")} QUALIFY {IS_LATEST_PER_CODE}),
    facts AS (
        SELECT row_number() OVER (ORDER BY src_pos) AS id_matricula, cod_amie, anio_lectivo,
            {COUNT_COLUMNS_SQL}, {STORED_RATIO} AS ratio_est_docente
        FROM {source}),
    flattened AS (
        SELECT * REPLACE (ratio_est_docente::DECIMAL(10, 2) AS ratio_est_docente)
        FROM facts JOIN institutions USING (cod_amie) JOIN locations USING (id_ubicacion))
    """


SNOWFLAKE_JOIN = """wh_matricula
    JOIN wh_institucion USING (cod_amie) JOIN wh_ubicacion USING (id_ubicacion)"""

NUMERIC_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_QUOTED_FIELD_PATTERN = """'^"((?:[^"]|"")*)"?'"""
NULL_TOKENS_SQL = expand_template("'@'", NULL_TOKENS)
_NUMBER_IF_PRESENT = (
    "if('@' IN names, trunc(coalesce(TRY_CAST(@ AS DOUBLE), 0)), NULL) AS @"
)

DELIVERY_CTES = f"""
marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        CASE WHEN is_header AND starts_with(line_text, 'ï»¿') THEN 'ï»¿' ELSE '' END AS mark
    FROM csv_lines),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(';' || line_text[length(mark) + 1:], ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1),
        lambda f: replace(regexp_extract(f, {_QUOTED_FIELD_PATTERN}, 1), '""', '"')
            || regexp_replace(f, {_QUOTED_FIELD_PATTERN}, '')) AS fields
    FROM marked),
files AS (
    SELECT file_id, [mark || fields[1]] || fields[2:] AS header,
        list_transform(header, lambda h: CASE h
            WHEN 'ï»¿Anio_lectivo' THEN 'anio_lectivo'
            WHEN 'AMIE' THEN 'cod_amie'
            WHEN 'Tipo_Educacion' THEN 'nivel_educacion'
            WHEN 'Docentes_Femenino' THEN 'docentes_f'
            WHEN 'Docentes_Masculino' THEN 'docentes_m'
            WHEN 'Estudiantes_Femenino' THEN 'estudiantes_f'
            WHEN 'Estudiantes_Masculino' THEN 'estudiantes_m'
            ELSE lower(h) END) AS names,
        list_has_all(names, [{expand_template("'@'", REQUIRED_COLUMNS)}]) AND list_unique(names) = len(names) AS usable
    FROM split WHERE is_header),
data_rows AS (
    SELECT file_id, line_no, line_text, names, usable,
        row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS row_no,
        row_number() OVER (ORDER BY file_id, line_no) AS src_pos,
        len(list_filter(fields[len(names) + 1:], lambda f: f <> '')) > 0 AS overlong,
        list_transform(fields, lambda f: CASE WHEN f NOT IN ({NULL_TOKENS_SQL}) THEN f END) AS cells,
        NOT overlong AND list_count(cells) = 0 AS is_empty
    FROM split JOIN files USING (file_id)
    WHERE NOT is_header AND trim(line_text, ' ') <> ''),
texts AS (SELECT *, {expand_template("cells[list_position(names, '@')] AS @", KNOWN_COLUMNS)} FROM data_rows),
typed AS (
    SELECT * REPLACE ({expand_template(_NUMBER_IF_PRESENT, NUMERIC_COLUMNS)}),
        {expand_template(f"NOT regexp_full_match(texts.@, {NUMERIC_PATTERN})", NUMERIC_COLUMNS, " OR ")} AS has_junk
    FROM texts),
screened AS (
    SELECT *, CASE
        WHEN NOT usable THEN 'unusable_file'
        WHEN overlong THEN 'overlong'
        WHEN has_junk THEN 'not_a_number'
        WHEN cod_amie IS NULL AND NOT is_empty THEN 'missing_code'
        WHEN {VIOLATES_CONSTRAINTS} THEN 'over_limit' END AS reason
    FROM typed),
delivered AS (SELECT * REPLACE ({STORAGE_CASTS}) FROM screened WHERE reason IS NULL AND NOT is_empty)
"""
