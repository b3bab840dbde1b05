"""Institution history, for point-in-time queries that need more than the latest attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, last, lead, row_number, struct, when

from aulario.functions.labels import is_regular, start_year
from aulario.functions.numbers import sum_or_zero
from aulario.operators.ranking import first_per_key
from aulario.schema import (
    ATTRIBUTES,
    CODE,
    LABEL,
    PLACE_NAMES,
    POSITION,
    PROVINCE,
    STUDENTS,
    YEAR,
)


def first_returns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by code and label, keeping the first record for each non-null key."""
    keyed_records = records.dropna(subset=[CODE, LABEL]).select(
        CODE, LABEL, POSITION, *columns
    )
    return first_per_key(keyed_records, [CODE, LABEL], POSITION).drop(POSITION)


def build_institution_versions(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 institution versions, each valid from its first label until the next's."""
    tracked_columns = [*ATTRIBUTES, *PLACE_NAMES]
    history_window = Window.partitionBy(CODE).orderBy(LABEL)
    state = struct(*tracked_columns)
    changes = (
        first_returns(records, tracked_columns)
        .withColumn("changed", ~state.eqNullSafe(lag(state).over(history_window)))
        .filter("changed")
    )
    return changes.select(
        CODE,
        row_number().over(history_window).alias("version"),
        col(LABEL).alias("valid_from"),
        lead(LABEL).over(history_window).alias("valid_to"),
        *tracked_columns,
    )


def enrollment_as_of(facts: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate enrollment by label and by each school's province as of that label.

    The as-of join unions both sides into one timeline per code and forward-fills the last known
    province, which avoids joining each fact to every earlier record.
    """
    province_history = first_returns(records, [PROVINCE]).select(
        CODE, LABEL, struct(PROVINCE).alias("seen")
    )
    enrollment = (
        facts.dropna(subset=[CODE, LABEL])
        .groupBy(CODE, LABEL)
        .agg(sum_or_zero(STUDENTS).alias("students"))
    )
    history_window = Window.partitionBy(CODE).orderBy(LABEL, col("seen").isNull())
    as_of_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_province = last("seen", ignorenulls=True)
    has_moved = col("then") != col("now")
    return (
        province_history.unionByName(enrollment, allowMissingColumns=True)
        .withColumns(
            {
                "then": last_province.over(as_of_window),
                "now": last_province.over(full_window),
            }
        )
        .dropna(subset=["students", "then"])
        .groupBy(LABEL, col("then")[PROVINCE].alias(PROVINCE))
        .agg(
            count("*").alias("institutions"),
            F.sum("students").alias("students"),
            sum_or_zero(when(has_moved, col("students"))).alias(
                "students_now_elsewhere"
            ),
        )
    )


def province_moves(records: DataFrame) -> DataFrame:
    """Count institutions and students that changed province code, by year, origin and target."""
    yearly_records = records.filter(
        col(CODE).isNotNull() & (col("cod_provincia") != 0) & is_regular(col(LABEL))
    ).select(
        CODE,
        start_year(col(LABEL)).alias(YEAR),
        POSITION,
        col("cod_provincia").alias("to_province"),
        STUDENTS,
    )
    prev_province = lag("to_province").over(Window.partitionBy(CODE).orderBy(YEAR))
    return (
        first_per_key(yearly_records, [CODE, YEAR], POSITION)
        .withColumn("from_province", prev_province)
        .filter(col("from_province") != col("to_province"))
        .groupBy(YEAR, "from_province", "to_province")
        .agg(count("*").alias("institutions"), F.sum(STUDENTS).alias("students"))
    )
