"""Integer conversions and the two kinds of ratio that the warehouse uses.

The ratio stored with each fact is computed in floating point, rounds half to even and is 0 for
a zero denominator. Ratios in reports are exact, round half away from zero and are null for a
zero denominator. They differ on real inputs, so they are not interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnan,
    lit,
    nanvl,
    nullifzero,
    raise_error,
    rint,
    try_divide,
    when,
)

_BIGINT_UPPER_BOUND = 2.0**63


def nan_to_null(number: Column) -> Column:
    return when(~isnan(number), number)


def zero_if_missing(number: Column) -> Column:
    """Replace null and NaN with 0, returning a double."""
    zero = lit(0.0)
    return coalesce(nanvl(number, zero), zero)


def truncated(number: Column) -> Column:
    """Truncate a double toward zero. Never raises, so it is safe for values of unknown range."""
    return number - nanvl(number % 1, lit(0.0))


def whole_number_or_null(number: Column) -> Column:
    """A bigint: missing is 0 and fractions are cut toward zero. Null beyond 64 bits."""
    filled = zero_if_missing(number)
    return when(
        (filled >= -_BIGINT_UPPER_BOUND) & (filled < _BIGINT_UPPER_BOUND),
        filled.cast("bigint"),
    )


def whole_number(number: Column) -> Column:
    """Like ``whole_number_or_null``, but a number beyond 64 bits fails."""
    return whole_number_or_null(number).otherwise(
        _raise_error("Number beyond 64 bits: ", number)
    )


def parse_number(text: Column) -> Column:
    """Parse text as a double, preserving nulls and raising an error on non-numeric values."""
    return when(
        text.isNotNull(),
        coalesce(text.try_cast("double"), _raise_error("Not a number: ", text)),
    )


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide in floating point, returning 0 unless the denominator is positive."""
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


def round_half_even(number: Column, places: int = 2) -> Column:
    """Scale, round half to even and scale back, all in double precision.

    ``bround`` rounds the decimal representation instead, so 23/40 becomes 0.58 rather than 0.57.
    """
    return rint(number * 10**places) / 10**places


def stored_ratio(students: Column, teachers: Column) -> Column:
    """Compute the student-teacher ratio as stored in the fact table."""
    return round_half_even(divide_or_zero(students, teachers))


def divide_or_null(numerator: Column, denominator: Column) -> Column:
    """Divide integers to 18 decimal places, returning null if the denominator is 0."""
    return try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )


def rounded_ratio(numerator: Column, denominator: Column, times: int = 1) -> Column:
    """Return ``times * numerator / denominator`` as a double rounded to one decimal place.

    Ties round away from zero. Tenths are computed in integer arithmetic to avoid double rounding
    near a tie, however large the sums are. The result is null if the denominator is 0.
    """
    dividend = F.abs(numerator.cast("decimal(20,0)"))
    divisor = F.abs(nullifzero(denominator).cast("decimal(20,0)"))
    shifted = dividend * (20 * times) + divisor
    step = divisor * 2
    magnitude = (shifted - shifted % step) / (step * 10)
    same_sign = (numerator < 0) == (denominator < 0)
    return when(same_sign, magnitude).otherwise(-magnitude).cast("double")


def rounded_percent(part: Column, total: Column) -> Column:
    return rounded_ratio(part, total, times=100)


def sum_or_zero(number: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(number), lit(0))


def _raise_error(message: str, value: Column) -> Column:
    return raise_error(concat(lit(message), value.cast("string")))
