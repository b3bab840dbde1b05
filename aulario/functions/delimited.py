"""Parse semicolon-delimited lines and classify their field values."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    call_function,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    left,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    size,
    split,
    when,
)

LATIN_1 = "ISO-8859-1"

# Field values treated as null: the empty string and the usual spreadsheet and pandas markers.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches a delimiter, the field's optional quoted prefix and its unquoted remainder.
_FIELD_PATTERN = r';(?:"((?:[^"]++|"")*+)"?)?([^;]*+)'
_NUMERIC_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def split_fields(line: Column) -> Column:
    """Split a line into a variable-length array of unquoted fields.

    Quoting starts only at the beginning of a field, a doubled quote inside it is an escaped quote,
    and an unclosed quote extends to the end of the line. ``from_csv`` can't be used because it
    needs the field count up front, and one scan reads files with different column counts.
    """
    # Lines never contain a line feed, so it can mark the start of each field and its unquoted part.
    marked = regexp_replace(concat(lit(";"), line), _FIELD_PATTERN, "\n;$1\n>$2")
    unquoted = regexp_replace(marked, r'\n>([^\n]*+)|"(")|\A\n;', "$1$2")
    return when(line.contains('"'), split(unquoted, "\n;")).otherwise(split(line, ";"))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line's last field has an opening quote but no closing quote."""
    quoted = r'"(?:[^"]++|"")*+'
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{quoted}"|(?!"))[^;]*+;)*+{quoted}\z'
    )


def is_blank(line: Column) -> Column:
    return ltrim(line) == ""


def strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def null_if_missing(field: Column) -> Column:
    return when(~field.isin(*_null_token_literals()), field)


def all_missing(fields: Column) -> Column:
    """Check whether all fields are null tokens. Usually short-circuits on the first field."""
    values = array_except(fields, array(*_null_token_literals()))
    return get(fields, 0).isin(*_null_token_literals()) & (size(values) == 0)


def is_overlong(fields: Column, width: Column) -> Column:
    """Check whether any field beyond the first ``width`` is non-empty."""
    n_extra = size(fields) - width
    return when(
        n_extra > 0, array_max(F.slice(fields, width + 1, n_extra)) != ""
    ).otherwise(False)


def is_overlong_line(line: Column, width: Column) -> Column:
    """Apply ``is_overlong`` to a line, splitting it only if it has enough delimiters to qualify."""
    prefix = call_function("substring_index", line, lit(";"), width)
    has_extra_delimiters = octet_length(prefix) < octet_length(line)
    return has_extra_delimiters & is_overlong(split_fields(line), width)


def is_numeric(field: Column) -> Column:
    """Check whether a field is numeric. Numbers sort before ":", so most text skips the regex."""
    return (field < ":") & field.rlike(rf"\A{_NUMERIC_PATTERN}\z")


def has_point_or_exponent(field: Column) -> Column:
    return field.contains(".") | field.contains("e") | field.contains("E")


def all_numeric(fields: Iterable[Column]) -> Column:
    """Check whether all of a line's ``fields`` are numeric or null, using a single regex match."""
    return concat_ws("\n", lit(""), *fields).rlike(rf"\A(?:\n{_NUMERIC_PATTERN})*+\z")


def decode_latin1(raw_line: Column) -> Column:
    """Decode a line from Spark's text source as Latin-1, one character per byte."""
    return decode(raw_line.cast("binary"), LATIN_1)


def encode_latin1(text: Column) -> Column:
    """Invert ``decode_latin1``, returning a string that Spark's text sink writes unchanged."""
    return encode(text, LATIN_1).cast("string")


def reread_as_utf8(text: Column) -> Column:
    """Decode text that holds one character per UTF-8 byte. Invalid bytes become U+FFFD."""
    return make_valid_utf8(encode_latin1(text))


@cache
def _null_token_literals() -> tuple[Column, ...]:
    """Return the null token literals, cached as each costs a JVM call and every field uses all."""
    return tuple(map(lit, NULL_TOKENS))
