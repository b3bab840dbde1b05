"""Jobs that train a model. Those that take ``output_dir`` write the model summary there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulario.analytics import predictions
from aulario.analytics.reports import REPORT_LABEL
from aulario.scratch import resolve_output_folder, store
from aulario.sources.datasets import read_snapshot


def closure_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which institutions stop reporting and evaluate the model on a held-out year."""
    result = predictions.predict_closure_risk(read_snapshot(spark, data_dir))
    store(
        result.summary, resolve_output_folder(spark, output_dir, "closure_risk_quality")
    )
    return result.rows


def estimate_missing_teachers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute unreported teacher counts, since those zeros inflate the student-teacher ratio."""
    result = predictions.impute_missing_teachers(read_snapshot(spark, data_dir))
    store(
        result.summary,
        resolve_output_folder(spark, output_dir, "teacher_estimate_errors"),
    )
    return result.rows


def adjusted_teacher_load(
    spark: SparkSession, data_dir: str, label: str = REPORT_LABEL
) -> DataFrame:
    """Estimate how much unreported teachers inflate each province's student-teacher ratio."""
    snapshot = read_snapshot(spark, data_dir)
    return predictions.adjusted_teacher_load(
        snapshot, predictions.impute_missing_teachers(snapshot).rows, label
    )


def school_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = REPORT_LABEL,
    k: int = 6,
) -> DataFrame:
    """Cluster institutions by size, student-teacher ratio and female share."""
    result = predictions.cluster_institutions(
        read_snapshot(spark, data_dir).facts, label, k
    )
    store(result.summary, resolve_output_folder(spark, output_dir, "segment_profiles"))
    return result.rows
