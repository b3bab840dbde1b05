"""Read and write semicolon-delimited files with a common header using Spark's CSV data source.

Unlike delivered files, these may contain line breaks in quoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, translate
from pyspark.sql.types import StringType, StructField, StructType

from aulario.functions.delimited import LATIN_1, is_overlong_line, null_if_missing
from aulario.operators.columns import column, nans_to_null
from aulario.operators.numbering import add_row_numbers
from aulario.schema import POSITION

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark populates this column when a row's field count differs from the header's.
_CORRUPT_RECORD_COLUMN = "_uneven_line"
_SOURCE_POSITION_EXPRS = {
    "_path": "_metadata.file_path",
    "_split_start": "_metadata.file_block_start",
    "_scan_id": "monotonically_increasing_id()",
}


def write_export(df: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write UTF-8 CSV files with a header.

    Multiline CSV files aren't splittable on read, so the number of rows per file is capped.
    """
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=rows_per_file
    )
    writer.csv(folder, quoteAll=True)


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read ``write_export`` output, converting NaN, empty strings and null tokens to null."""
    reader = spark.read.options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True, mode="FAILFAST"
    )
    return _tokens_to_null(
        nans_to_null(reader.csv(folder, schema, enforceSchema=False))
    )


def read_csv_release(
    spark: SparkSession, path: str, encoding: str = LATIN_1, multiline: bool = False
) -> DataFrame:
    """Read a release as strings with its original headers, adding ``src_pos`` in file order.

    Short rows are padded with nulls. Rows with extra fields and files with mismatched headers raise
    an error. ``multiline`` allows quoted line breaks but limits parallelism to one task per file.
    """
    options = {**_CSV_OPTIONS, "encoding": encoding, "multiLine": multiline}
    headers = spark.read.options(**options).csv(path).columns
    schema = StructType(
        [StructField(name, StringType()) for name in [*headers, _CORRUPT_RECORD_COLUMN]]
    )
    raw_df = spark.read.options(**options).csv(
        path,
        schema,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    with_position_df = raw_df.select(
        "*",
        *[F.expr(expr).alias(name) for name, expr in _SOURCE_POSITION_EXPRS.items()],
    )
    numbered_df = add_row_numbers(
        with_position_df, list(_SOURCE_POSITION_EXPRS), POSITION
    ).drop(*_SOURCE_POSITION_EXPRS)

    has_extra_fields = is_overlong_line(
        translate(_CORRUPT_RECORD_COLUMN, "\n", " "), lit(len(headers))
    )
    malformed_row = (
        numbered_df.select(_CORRUPT_RECORD_COLUMN).filter(has_extra_fields).first()
    )
    if malformed_row:
        raise ValueError(
            f"A row has more than {len(headers)} fields: {malformed_row[0]}"
        )
    return _tokens_to_null(numbered_df.drop(_CORRUPT_RECORD_COLUMN))


def _tokens_to_null(df: DataFrame) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: null_if_missing(column(name)) for name in string_columns}
    )
