"""Jobs that analyze year-over-year changes in enrollment and institutions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulario.analytics import trends
from aulario.model import history
from aulario.model.records import clean_keyed_records, with_model_names
from aulario.scratch import resolve_output_folder, store
from aulario.sources.datasets import read_release, read_snapshot


def enrollment_trend_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each province's gap-filled series of institutions, students and yearly change."""
    return trends.province_series(read_snapshot(spark, data_dir))


def openings_and_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each province's enrollment change by opened, closed and continuing schools."""
    return trends.openings_and_closures(read_snapshot(spark, data_dir))


def reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each institution's runs of consecutive reporting years, to tell gaps from closures."""
    return trends.reporting_spells(read_snapshot(spark, data_dir).facts)


def declining_schools(
    spark: SparkSession, data_dir: str, min_years: int = 3
) -> DataFrame:
    """Find institutions whose enrollment fell for at least ``min_years`` consecutive years."""
    return trends.find_enrollment_declines(
        read_snapshot(spark, data_dir).facts, min_years
    )


def enrollment_outliers(
    spark: SparkSession, data_dir: str, factor: float = 4.0
) -> DataFrame:
    """Find years far from an institution's median enrollment, which suggest data entry errors."""
    return trends.find_enrollment_outliers(read_snapshot(spark, data_dir).facts, factor)


def enrollment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's enrollment for each active institution from its linear trend."""
    return trends.forecast(read_snapshot(spark, data_dir).facts)


def like_for_like_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like enrollment index that excludes openings and closures."""
    return trends.like_for_like_index(read_snapshot(spark, data_dir).facts)


def province_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count institutions and students that changed province, to explain breaks in the trends."""
    return history.province_moves(clean_keyed_records(read_release(spark, data_dir)))


def dim_institution_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each institution's attributes with its validity period (SCD Type 2)."""
    versions_df = history.build_institution_versions(
        with_model_names(read_release(spark, data_dir))
    )
    return store(
        versions_df, resolve_output_folder(spark, output_dir, "institution_history")
    )


def enrollment_by_province_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate warehouse enrollment by point-in-time province, and how much has since moved."""
    renamed_df = with_model_names(read_release(spark, data_dir))
    return history.enrollment_as_of(read_snapshot(spark, data_dir).facts, renamed_df)
