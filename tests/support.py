"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing columns are filled with nulls."""
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def metered(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts every row read from it."""
    read_count = rows.sparkSession.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(_):
        read_count.add(1)
        return True

    # Nondeterministic, so Spark can't push later filters below the UDF and drop rows uncounted.
    return rows.filter(count_read.asNondeterministic()(rows.columns[0])), read_count


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map each file under the folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def list_temp_files(spark: SparkSession) -> set[Path]:
    """Return all paths in the temporary directories that are removed when the session ends."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("work_*/**/*"))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal, ignoring order and allowing for floating-point error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(rows: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert rows.columns == expected.columns
        assert_same_rows(rows_of(rows), expected.fetchall())


def _sort_key(row: Sequence) -> list[str]:
    return [
        f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
