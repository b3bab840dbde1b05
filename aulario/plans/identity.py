"""Entity resolution for schools and parishes that appear under different codes and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulario.analytics import lineage, parishes
from aulario.model.records import with_model_names
from aulario.operators.columns import cast_to_bigint
from aulario.schema import STUDENTS
from aulario.scratch import materialize
from aulario.sources.datasets import read_release


def school_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the institution codes that belong to the same school across code and name changes."""
    return lineage.build_school_lineage(_read_records(spark, data_dir))


def closures_net_of_recoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count school closures per year, excluding schools that continued under another code."""
    return lineage.closures_net_of_recoding(_read_records(spark, data_dir))


def harmonize_parishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each misspelled, garbled or changed parish name to its canonical parish."""
    return parishes.harmonize(_read_records(spark, data_dir))


def parish_enrollment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly institution and student counts per canonical parish, across name changes."""
    records = _read_records(spark, data_dir)
    return parishes.place_series(records, materialize(parishes.harmonize(records)))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the release without filtering empty rows, so that Spark can prune unused columns.

    Empty rows have no code or parish, so they are dropped downstream anyway.
    """
    renamed_df = with_model_names(read_release(spark, data_dir))
    return cast_to_bigint(renamed_df, ["cod_canton", STUDENTS])
