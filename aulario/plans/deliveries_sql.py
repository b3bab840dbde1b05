"""DuckDB reference queries for the jobs in ``deliveries``."""

from aulario.plans.common_sql import (
    DELIVERY_CTES,
    NUMERIC_PATTERN,
    RAW_STRING_COLUMNS,
    RELEASE_CTES,
    NULL_TOKENS_SQL,
    expand_template,
)
from aulario.schema import KNOWN_COLUMNS, NUMERIC_COLUMNS, OPTIONAL_COLUMNS

_KNOWN_COLUMNS_SQL = f"[{expand_template(repr('@'), KNOWN_COLUMNS)}]"
_OPTIONAL_COLUMNS_SQL = f"[{expand_template(repr('@'), OPTIONAL_COLUMNS)}]"
_CORRUPTION_TYPES = ("unclosed", "short", "zero_filled", "cut")

_CELLS_CTES = f"""
{DELIVERY_CTES},
file_columns AS (
    SELECT file_id, usable, len(names)::INT AS n_columns, unnest(names) AS column_name,
        unnest(header) AS raw_header,
        unnest(generate_series(1, len(names)))::INT AS position
    FROM files),
all_cells AS (
    SELECT c.*, cells[position] AS field, CASE
        WHEN row_no IS NULL THEN NULL
        WHEN field IS NULL THEN 'missing'
        WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') THEN 'integer'
        WHEN regexp_full_match(field, {NUMERIC_PATTERN}) THEN 'float'
        ELSE 'text' END AS kind,
        CASE WHEN kind IN ('integer', 'float') THEN TRY_CAST(field AS DOUBLE) END AS number
    FROM file_columns c LEFT JOIN (SELECT * FROM data_rows WHERE NOT overlong) USING (file_id))
"""
_INFERRED_TYPE = """
CASE WHEN count(kind) = 0 OR bool_or(kind = 'text') THEN 'text'
    WHEN bool_and(kind = 'integer') THEN 'integer' ELSE 'float' END AS inferred_type
"""

CSV_SCAN = f"""
WITH {DELIVERY_CTES} SELECT file_id, row_no, {", ".join(KNOWN_COLUMNS)} FROM texts WHERE usable AND NOT overlong
"""

CSV_SCAN_INFERRED = f"""
WITH {_CELLS_CTES}
SELECT column_name, {_INFERRED_TYPE}, count(DISTINCT file_id) AS n_files,
    {expand_template("count(*) FILTER (kind = '@') AS n_@", ["missing", "integer", "float", "text"])},
    min(number) AS min_number, max(number) AS max_number
FROM all_cells WHERE usable GROUP BY column_name
"""

EXPLORE_CSV = f"""
WITH {_CELLS_CTES}
SELECT file_id, position, regexp_replace(raw_header, '^ï»¿', '') AS header,
    count(kind) AS n_rows, n_columns,
    count(*) FILTER (kind = 'missing') AS n_missing, {_INFERRED_TYPE}
FROM all_cells GROUP BY file_id, position, raw_header, n_columns
"""

CSV_HEADER_AUDIT = f"""
WITH {DELIVERY_CTES},
listed AS (SELECT *, unnest(list_distinct(names || {_KNOWN_COLUMNS_SQL})) AS column_name FROM files)
SELECT file_id, column_name,
    CASE len(list_filter(names, lambda n: n = column_name))
        WHEN 0 THEN if(column_name IN {_OPTIONAL_COLUMNS_SQL}, 'missing_optional', 'missing_required')
        WHEN 1 THEN if(column_name IN {_KNOWN_COLUMNS_SQL}, 'known', 'unknown')
        ELSE 'colliding' END AS status,
    list_position(names, column_name) AS position, header[position] AS raw_header,
    usable AS file_usable
FROM listed
"""

HEADER_SPELLINGS = f"""
WITH {_CELLS_CTES}
SELECT column_name, raw_header, count(DISTINCT file_id) AS n_files, count(field) AS n_values
FROM all_cells GROUP BY ALL
"""

CSV_REJECTED_ROWS = f"""
WITH {DELIVERY_CTES} SELECT file_id, line_no, reason, line_text FROM screened WHERE reason IS NOT NULL
"""

_UNCLOSED_QUOTE_PATTERN = """'(("([^"]|"")*"([^";][^;]*)?|[^";][^;]*|);)*"([^"]|"")*'"""

CSV_DELIVERY_AUDIT = f"""
WITH {DELIVERY_CTES},
quotes AS (
    SELECT file_id, count(*) FILTER (regexp_full_match(line_text, {_UNCLOSED_QUOTE_PATTERN})) AS n
    FROM csv_lines GROUP BY file_id),
judged AS (
    SELECT file_id, line_no, s.reason IS NULL AND NOT s.is_empty AS loadable,
        regexp_full_match(t.line_text, {_UNCLOSED_QUOTE_PATTERN}) AS is_unclosed,
        len(t.cells) < len(t.names) AS is_short,
        {expand_template("('@' IN t.names AND t.@ IS NULL)", NUMERIC_COLUMNS, " OR ")} AS is_zero_filled,
        {expand_template("TRY_CAST(t.@ AS DOUBLE) <> s.@", NUMERIC_COLUMNS, " OR ")} AS is_cut
    FROM texts t JOIN screened s USING (file_id, line_no))
SELECT file_id, usable, count(line_no) AS data_rows, n AS unclosed_quotes,
    count(*) FILTER (loadable) AS loadable_rows,
    {expand_template("count(*) FILTER (loadable AND is_@) AS @_rows", _CORRUPTION_TYPES)}
FROM files JOIN quotes USING (file_id) LEFT JOIN judged USING (file_id)
GROUP BY file_id, usable, n
"""

CSV_ROUND_TRIP = f"""
WITH {RELEASE_CTES}
SELECT * REPLACE ({expand_template(f"CASE WHEN @ NOT IN ({NULL_TOKENS_SQL}) THEN @ END AS @", RAW_STRING_COLUMNS)}) FROM raw
"""
