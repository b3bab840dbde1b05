"""Jobs that profile a release and compute approximate statistics to sanity-check a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulario.analytics import estimates
from aulario.model.records import with_model_names
from aulario.operators import profiling
from aulario.operators.columns import nans_to_null
from aulario.schema import LABEL, POSITION
from aulario.scratch import resolve_output_folder, store
from aulario.sources.datasets import read_release, read_snapshot


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` raw rows of the release in source order."""
    return nans_to_null(read_release(spark, data_dir)).orderBy(POSITION).limit(n)


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the release's rows and columns, and the empty rows that cleaning will drop."""
    return profiling.shape(_read_source_columns(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's type, non-null count, max length and range, to size the schema."""
    return profiling.describe_columns(_read_source_columns(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each raw column that has any, overall and by school year."""
    return profiling.count_missing_values(
        _read_source_columns(spark, data_dir), by=LABEL
    )


def profile_top_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each string column's most frequent values, to reveal categories and misspellings."""
    return profiling.get_top_values(_read_source_columns(spark, data_dir), k)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality, to distinguish keys from categorical columns."""
    return profiling.estimate_cardinalities(_read_source_columns(spark, data_dir))


def approx_active_institutions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches of institution codes per province and year, then estimate distinct counts."""
    sketches_df = estimates.code_sketches(
        with_model_names(read_release(spark, data_dir))
    )
    stored_df = store(
        sketches_df, resolve_output_folder(spark, output_dir, "code_sketches")
    )
    return estimates.estimate_active_institutions(stored_df)


def approx_teacher_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate student-teacher ratio quantiles across all submissions in each school year."""
    return estimates.estimate_teacher_load_quantiles(
        read_snapshot(spark, data_dir).facts
    )


def _read_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_release(spark, data_dir).drop(POSITION)
