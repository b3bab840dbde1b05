"""Profiling of raw input files before cleaning: headers, shapes, types and missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    lit,
    nullifzero,
    posexplode,
    regexp_replace,
    sequence,
    size,
    struct,
    when,
)

from aulario.functions import delimited
from aulario.operators.columns import with_columns_evaluated_once
from aulario.operators.ranking import top_per_group
from aulario.schema import BYTE_ORDER_MARK, KNOWN_COLUMNS, OPTIONAL_COLUMNS
from aulario.sources.deliveries import Delivery, split_lines, with_picked

_TYPE_COUNT_COLUMNS = ("n_missing", "n_integer", "n_float", "n_text")


def audit_headers(delivery: Delivery) -> DataFrame:
    """Compare each file's header with the expected schema and report the status of every column."""
    name = col("column_name")
    occurrences = size("names") - size(array_remove("names", name))
    position = nullifzero(array_position("names", name).cast("int"))
    status = (
        when(occurrences > 1, "colliding")
        .when(~name.isin(*KNOWN_COLUMNS), "unknown")
        .when(occurrences == 1, "known")
        .when(name.isin(*OPTIONAL_COLUMNS), "missing_optional")
        .otherwise("missing_required")
    )
    names = explode(array_union("names", lit(list(KNOWN_COLUMNS))))
    return delivery.files.withColumn("column_name", names).select(
        "file_id",
        name,
        status.alias("status"),
        position.alias("position"),
        get("header", position - 1).alias("raw_header"),
        col("usable").alias("file_usable"),
    )


def summarize_header_variants(delivery: Delivery) -> DataFrame:
    """Count files and non-missing values for each raw header variant of a column."""
    n_values = F.sum(col("n_integer") + col("n_float") + col("n_text"))
    return (
        _profile_columns(delivery)
        .groupBy("column_name", col("header").alias("raw_header"))
        .agg(count_distinct("file_id").alias("n_files"), n_values.alias("n_values"))
    )


def find_skipped_lines(delivery: Delivery) -> DataFrame:
    """List the unusable files (by header line) and overlong rows that a scan skips."""
    unusable_files = delivery.files.filter(~col("usable")).select(
        "file_id",
        col("header_line_no").alias("line_no"),
        lit("unusable_file").alias("reason"),
    )
    overlong_rows = delivery.usable().data_lines().filter(_is_overlong())
    return unusable_files.unionByName(
        overlong_rows.select("file_id", "line_no", lit("overlong").alias("reason"))
    )


def preview(delivery: Delivery, n: int = 5) -> DataFrame:
    """Return the parsed fields of each file's first ``n`` rows."""
    lines = delivery.data_lines().filter(~_is_overlong())
    first_lines = top_per_group(lines, ["file_id"], ["line_no"], n)
    return split_lines(first_lines).select("file_id", "position", "line_no", "fields")


def describe_files(delivery: Delivery) -> DataFrame:
    """Report the header, file shape, missing value count and inferred type per file and column."""
    header_without_bom = regexp_replace("header", rf"\A{BYTE_ORDER_MARK}", "")
    return _profile_columns(delivery).select(
        "file_id",
        (col("index") + 1).alias("position"),
        header_without_bom.alias("header"),
        sum(map(col, _TYPE_COUNT_COLUMNS)).alias("n_rows"),
        col("width").alias("n_columns"),
        "n_missing",
        _inferred_type(),
    )


def infer_schema(delivery: Delivery) -> DataFrame:
    """Infer one type per column name across usable files, including the supporting counts."""
    min_max_columns = ("min_number", "max_number")
    return (
        _profile_columns(delivery.usable())
        .groupBy("column_name")
        .agg(
            count("*").alias("n_files"),
            *[F.sum(name).alias(name) for name in _TYPE_COUNT_COLUMNS],
            F.min("min_number").alias("min_number"),
            F.max("max_number").alias("max_number"),
        )
        .select(
            "column_name",
            _inferred_type(),
            "n_files",
            *_TYPE_COUNT_COLUMNS,
            *min_max_columns,
        )
    )


def apply_inferred_schema(delivery: Delivery, schema: DataFrame) -> DataFrame:
    """Parse usable files into ``file_id``, ``line_no`` and a ``row`` struct cast to ``schema``.

    ``schema`` is the result of ``infer_schema``. Integer columns that overflow bigint use double.
    """
    fits_bigint = greatest(F.abs("min_number"), F.abs("max_number")) < 2.0**63
    spark_type = (
        when(col("inferred_type") == "text", "string")
        .when((col("inferred_type") == "integer") & fits_bigint, "bigint")
        .otherwise("double")
    )
    types = dict(sorted(schema.select("column_name", spark_type).collect()))
    field_indices = {f"text_{index}": index for index in range(len(types))}
    rows = with_picked(
        delivery.usable().rows(list(types)).filter(~col("overlong")), field_indices
    )
    values = [
        col(raw_column).try_cast(types[name]).alias(name)
        for raw_column, name in zip(field_indices, types)
    ]
    return rows.select(
        "file_id", "line_no", *([struct(*values).alias("row")] if values else [])
    )


def _profile_columns(delivery: Delivery) -> DataFrame:
    """Compute value counts by type and the numeric min and max for each column of each file."""
    cells = (
        delivery.rows()
        .filter(~col("overlong"))
        .withColumn("index", explode(sequence(lit(0), col("width") - 1)))
        .withColumn("field", delimited.null_if_missing(get("fields", "index")))
    )
    field, number = col("field"), col("number")
    numeric_value = when(delimited.is_numeric(field), field.cast("double"))
    cells = with_columns_evaluated_once(cells, {"number": numeric_value})
    n_integer = count_if(number.isNotNull() & ~delimited.has_point_or_exponent(field))
    stats = cells.groupBy("file_id", "index").agg(
        (count("*") - count(field)).alias("n_missing"),
        n_integer.alias("n_integer"),
        (count(number) - n_integer).alias("n_float"),
        (count(field) - count(number)).alias("n_text"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
    )
    columns = delivery.files.select(
        "file_id", "width", "header", posexplode("names").alias("index", "column_name")
    ).withColumn("header", get("header", "index"))
    return columns.join(stats, ["file_id", "index"], "left").fillna(
        0, list(_TYPE_COUNT_COLUMNS)
    )


def _is_overlong() -> Column:
    return delimited.is_overlong_line(col("line_text"), col("width"))


def _inferred_type() -> Column:
    """Infer the column type: any text yields text, and missing values promote integer to float."""
    return (
        when(col("n_text") > 0, "text")
        .when(col("n_float") + col("n_missing") > 0, "float")
        .when(col("n_integer") > 0, "integer")
        .otherwise("text")
        .alias("inferred_type")
    )
