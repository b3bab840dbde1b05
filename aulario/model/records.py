"""Raw record cleaning: column renaming, integer casting and warehouse constraint validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nanvl, when

from aulario.functions.numbers import (
    parse_number,
    stored_ratio,
    truncated,
    zero_if_missing,
)
from aulario.operators import columns
from aulario.operators.constraints import (
    ColumnConstraint,
    violates_any_constraint,
    truncate_to_lengths,
    build_constraints,
)
from aulario.schema import (
    CODE,
    HEADER_RENAMES,
    KNOWN_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    POSITION,
    RATIO,
    STUDENTS,
    TABLES,
    TEACHERS,
)

REASON = "reason"

# Releases that were parsed upstream have lowercase headers.
RENAMES = {
    **HEADER_RENAMES,
    **{header.lower(): name for header, name in HEADER_RENAMES.items()},
}

_DECLARED = {name: dtype for table in TABLES for name, dtype in table.columns.items()}
_LENGTHS = {
    name: max_length for table in TABLES for name, max_length in table.lengths.items()
}


def with_model_names(raw: DataFrame) -> DataFrame:
    return columns.lowercase_columns(columns.rename_columns(raw, RENAMES))


def normalize_records(raw: DataFrame) -> DataFrame:
    """Rename columns to their model names and drop empty rows, leaving values unchanged."""
    return columns.drop_empty_rows(with_model_names(raw), ignore=[POSITION])


def clean_records(raw: DataFrame) -> DataFrame:
    """Drop empty rows, rename columns to their model names and cast numeric columns to bigint.

    Duplicate rows and unknown columns are preserved, and text is never trimmed or repaired.
    """
    return columns.cast_to_bigint(normalize_records(raw), NUMERIC_COLUMNS)


def clean_keyed_records(raw: DataFrame) -> DataFrame:
    """Return cleaned records with a non-null code and label.

    These rows can't be empty, so unlike ``clean_records`` this skips the empty-row check and allows
    column pruning.
    """
    return columns.cast_to_bigint(
        with_model_names(raw).dropna(subset=[CODE, LABEL]), NUMERIC_COLUMNS
    )


def prepare_unvalidated_records(raw: DataFrame) -> DataFrame:
    """Normalize records and zero-fill numeric columns, keeping doubles so that no cast can fail."""
    records = normalize_records(raw)
    return records.withColumns(
        {
            name: zero_if_missing(
                parse_number(col(name)) if dtype == "string" else col(name)
            )
            for name, dtype in records.dtypes
            if name in NUMERIC_COLUMNS
        }
    )


def get_record_limits(column_names: Sequence[str]) -> list[ColumnConstraint]:
    """Return the warehouse constraints for unvalidated records with the given columns."""
    values = {name: col(name) for name in KNOWN_COLUMNS if name in column_names}
    ratio = stored_ratio(truncated(col(STUDENTS)), truncated(col(TEACHERS)))
    return build_constraints({**values, RATIO: nanvl(ratio, lit(0.0))}, _DECLARED)


def rejection_reason(
    column_names: Sequence[str], keys: Sequence[str] = (CODE,)
) -> Column:
    """Return the rejection reason for an unvalidated record, or null if it is valid."""
    has_null_key = columns.any_of(col(key).isNull() for key in keys)
    null_key_reason = "missing_code" if list(keys) == [CODE] else "missing_key"
    return when(has_null_key, null_key_reason).when(
        violates_any_constraint(get_record_limits(column_names)), "over_limit"
    )


def validate_records(raw: DataFrame, keys: Sequence[str] = (CODE,)) -> DataFrame:
    """Prepare records and add a ``reason`` column for null ``keys`` or constraint violations."""
    records = prepare_unvalidated_records(raw)
    return columns.with_columns_evaluated_once(
        records, {REASON: rejection_reason(records.columns, keys)}
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return records that passed validation, with numbers cast to int and text unchanged."""
    records = validated.filter(col(REASON).isNull()).drop(REASON)
    return records.withColumns(
        {
            name: col(name).try_cast("int")
            for name in NUMERIC_COLUMNS
            if name in records.columns
        }
    )


def trim_excess_padding(records: DataFrame) -> DataFrame:
    """Trim trailing spaces beyond each column's maximum length from accepted records.

    A full load applies this first so that distinct keys can't collide once stored.
    """
    return truncate_to_lengths(records, _LENGTHS)


def set_aside(validated: DataFrame) -> DataFrame:
    return validated.filter(col(REASON).isNotNull())
