"""Test column expressions against Python reference implementations."""

from __future__ import annotations

import csv
import itertools
import math
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, when

from aulario.functions import delimited, labels, numbers, text
from tests.support import create_dataframe, rows_of

BIGINTS = st.integers(-(2**63), 2**63 - 1)


def evaluate(spark, function, values, data_type="string"):
    df = create_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in rows_of(df.select(function(col("x"))))]


def evaluate_pairs(spark, function, pairs):
    df = create_dataframe(spark, pairs, "a bigint, b bigint")
    return [result for (result,) in rows_of(df.select(function(col("a"), col("b"))))]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def round_to_tenth(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 10 + Fraction(1, 2)) / 10, value)


def test_whole_number_fills_missing_values_and_truncates_toward_zero(spark):
    values = [2.9, -1.5, -0.5, math.nan, None, -(2.0**63)]
    assert evaluate(spark, numbers.whole_number, values, "double") == [
        2,
        -1,
        0,
        0,
        0,
        -(2**63),
    ]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("value", [2.0**63, -1e19, math.inf])
def test_bigint_overflow_raises_or_returns_null(spark, configure, ansi, value):
    configure("spark.sql.ansi.enabled", ansi)
    assert evaluate(spark, numbers.whole_number_or_null, [value], "double") == [None]
    with pytest.raises(SparkRuntimeException, match="beyond 64 bits"):
        evaluate(spark, numbers.whole_number, [value], "double")


def test_truncation_preserves_values_outside_bigint_range(spark):
    values = [2.9, -2.9, 1e300, -math.inf]
    assert evaluate(spark, numbers.truncated, values, "double") == [
        2,
        -2,
        1e300,
        -math.inf,
    ]


def test_stored_ratio_rounds_like_numpy(spark):
    pairs = list(itertools.product(range(-3, 250), range(-1, 81)))
    expected = [float(np.round(a / b, 2)) if b > 0 else 0.0 for a, b in pairs]
    assert evaluate_pairs(spark, numbers.stored_ratio, pairs) == expected


def test_report_ratios_round_half_away_from_zero(spark):
    pairs = [
        (25, 4),
        (-25, 4),
        (25, -4),
        (1, 0),
        (None, 1),
        (1, None),
        (10**17 - 1, 2 * 10**18),
    ]
    expected = [6.3, -6.3, -6.3, None, None, None, 0.0]
    assert evaluate_pairs(spark, numbers.rounded_ratio, pairs) == expected


@given(st.lists(st.tuples(BIGINTS, BIGINTS.filter(bool)), min_size=100, max_size=100))
def test_report_percentages_are_exact_across_bigint_range(spark, pairs):
    expected = [round_to_tenth(Fraction(100 * a, b)) for a, b in pairs]
    assert evaluate_pairs(spark, numbers.rounded_percent, pairs) == expected


def test_split_fields_matches_csv_module(spark):
    lines = generate_all_strings('a;" \\', 6) + ['"' + 'é""' * 20_000 + '";\x85']
    expected = [next(csv.reader([line], delimiter=";")) for line in lines]
    assert evaluate(spark, delimited.split_fields, lines) == expected


def test_numeric_strings_are_detected_and_cast_to_double(spark):
    fields = generate_all_strings("1.e- d\x85", 5)
    numeric_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    expected = [
        float(field) if numeric_pattern.fullmatch(field) else None for field in fields
    ]

    def cast_if_numeric(field):
        return when(delimited.is_numeric(field), field.cast("double"))

    def cast_if_all_numeric(field):
        row = [lit("1"), lit(None), field]
        return when(delimited.all_numeric(row), field.cast("double"))

    assert evaluate(spark, cast_if_numeric, fields) == expected
    assert evaluate(spark, cast_if_all_numeric, fields) == expected


def test_invalid_utf8_replacement_matches_python(spark):
    values = generate_all_strings(
        "a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff", 4
    )
    expected = [value.encode("latin-1").decode(errors="replace") for value in values]
    assert evaluate(spark, delimited.reread_as_utf8, values) == expected


def test_year_label_parsing_requires_exact_format(spark):
    irregular_labels = [
        "2019-2020 Fin",
        "2019-2020 inicio",
        "2019-2020 Inicio ",
        "2019-2020 Inicio\n",
        "",
    ]
    values = ["2019-2020 Inicio", *irregular_labels]
    assert evaluate(spark, labels.start_year, values) == [2019] + [None] * len(
        irregular_labels
    )
    assert evaluate(spark, labels.period, values) == [
        labels.label_to_period(value) for value in values
    ]


def test_name_variants_normalize_to_same_value(spark):
    # Synthetic spelling variants, including one with deliberate mojibake.
    decomposed = "El Can\N{COMBINING TILDE}ar"
    spellings = ["EL CAÑAR", " el  cañar\xa0", decomposed, "EL CAÃ\x91AR", "EL-CANAR."]
    assert set(evaluate(spark, text.folded, spellings)) == {"EL CANAR"}
    assert evaluate(spark, text.folded, ["東京 2", "SÍ\xa0", None]) == [
        "東京 2",
        "SI",
        None,
    ]
