"""Reports and summary tables built from the warehouse snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulario.analytics import breakdowns, reports
from aulario.analytics.reports import REPORT_LABEL, TREND_PROVINCE, TREND_START
from aulario.functions.labels import PERIOD, with_label_partition_pruning, with_period
from aulario.model import records
from aulario.model.star import build_star_schema
from aulario.scratch import materialize, resolve_output_folder, store
from aulario.sources.datasets import read_release, read_snapshot


def teacher_load_by_province(
    spark: SparkSession, data_dir: str, label: str = REPORT_LABEL
) -> DataFrame:
    """Compute student-teacher ratios by province for one school year, to find overcrowding."""
    return reports.teacher_load(read_snapshot(spark, data_dir), label)


def gender_share_by_level(
    spark: SparkSession, data_dir: str, label: str = REPORT_LABEL
) -> DataFrame:
    """Compute enrollment by gender and percent female per education level for one school year."""
    return reports.gender_share(read_snapshot(spark, data_dir), label)


def enrollment_trend(
    spark: SparkSession,
    data_dir: str,
    province: str = TREND_PROVINCE,
    start: str = TREND_START,
) -> DataFrame:
    """Count one province's active institutions and students per school year from ``start``."""
    return reports.enrollment_trend(read_snapshot(spark, data_dir), province, start)


def release_teacher_load(
    spark: SparkSession, data_dir: str, label: str = REPORT_LABEL
) -> DataFrame:
    """Preview the student-teacher ratio report that loading the latest release would produce."""
    valid_df = records.accepted(records.validate_records(read_release(spark, data_dir)))
    return reports.teacher_load(
        build_star_schema(materialize(records.trim_excess_padding(valid_df))), label
    )


def teacher_load_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly student-teacher ratios at parish, canton, province and country level."""
    return breakdowns.teacher_load_rollup(read_snapshot(spark, data_dir))


def overcrowded_schools(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each province's top ``k`` schools by student-teacher ratio in the latest year."""
    return breakdowns.overcrowded_schools(read_snapshot(spark, data_dir), k)


def teacher_shortfall(
    spark: SparkSession,
    data_dir: str,
    label: str = REPORT_LABEL,
    target_ratio: int = 25,
) -> DataFrame:
    """Count the teachers each province needs so that no school exceeds ``target_ratio``."""
    return breakdowns.teacher_shortfall(
        read_snapshot(spark, data_dir), label, target_ratio
    )


def teacher_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute student-teacher ratio percentiles across schools; a ratio of sums hides the spread."""
    return breakdowns.teacher_load_percentiles(read_snapshot(spark, data_dir))


def gender_gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank education levels by absolute gender gap within each year and province."""
    return breakdowns.gender_gap_ranking(read_snapshot(spark, data_dir))


def enrollment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated enrollment is in large institutions, by province and year."""
    return breakdowns.enrollment_concentration(read_snapshot(spark, data_dir))


def enrollment_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of yearly aggregates by funding type, area and education level."""
    cube_df = breakdowns.enrollment_cube(read_snapshot(spark, data_dir))
    return store(cube_df, resolve_output_folder(spark, output_dir, "enrollment_cube"))


def enrollment_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized table of the facts and both dimensions, partitioned by school year."""
    folder = resolve_output_folder(spark, output_dir, "enrollment_wide")
    wide_df = with_period(read_snapshot(spark, data_dir).flattened())
    wide_df.write.parquet(folder, partitionBy=PERIOD)
    return with_label_partition_pruning(
        spark.read.schema(wide_df.schema).parquet(folder)
    )
