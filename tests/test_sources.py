"""Test reading CSV releases and exports from disk."""

from __future__ import annotations

import csv
import gzip
import itertools
import math
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from aulario.functions.delimited import NULL_TOKENS
from aulario.sources import csv_files
from tests import sample_file
from tests.support import assert_same_rows, create_dataframe, query, rows_of


def test_export_round_trip_preserves_all_but_nan_and_null_tokens(spark, tmp_path):
    alphabet = 'a;" \\\r\n\x00#\N{BOM}😀'
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    texts += [*NULL_TOKENS, None, "x" * 100_000]
    numbers = itertools.cycle(
        [0.1, -0.0, 5e-324, 1e308, math.inf, -math.inf, math.nan, None]
    )
    rows = [
        (n, text, number, text) for n, (text, number) in enumerate(zip(texts, numbers))
    ]
    schema = "n bigint, first string, number double, last string"

    csv_files.write_export(
        create_dataframe(spark, rows, schema), str(tmp_path / "out"), rows_per_file=3000
    )
    actual = rows_of(
        csv_files.read_export(spark, str(tmp_path / "out"), schema).orderBy("n")
    )
    assert actual == [
        tuple(v if v == v and v not in NULL_TOKENS else None for v in r) for r in rows
    ]


def test_read_release_accepts_quoted_line_breaks_and_short_rows(spark, tmp_path):
    lines = ["A;B.b;C", '1;"two\nlines";NA', "2", "3;x;y;;"]
    release_df = csv_files.read_csv_release(
        spark, sample_file.write(tmp_path / "a.csv", lines), multiline=True
    )
    assert release_df.columns == ["src_pos", "A", "B.b", "C"]
    expected = [(1, "1", "two\nlines", None), (2, "2", None, None), (3, "3", "x", "y")]
    assert_same_rows(rows_of(release_df), expected)


def test_read_release_fails_on_extra_field_or_header_mismatch(spark, tmp_path):
    extra_field_path = sample_file.write(tmp_path / "a.csv", ["A;B", "1;2;;4"])
    with pytest.raises(ValueError, match="more than 2 fields"):
        csv_files.read_csv_release(spark, extra_field_path)
    sample_file.write(tmp_path / "b.csv", ["B;A", "1;2"])
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        csv_files.read_csv_release(spark, str(tmp_path))
