"""Streaming jobs that replay the archived campaign in micro-batches, with a stop and restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulario.schema import CODE, LABEL, STUDENTS, TEACHERS
from aulario.scratch import resolve_output_folder
from aulario.sources.archive import archived_file_id
from aulario.sources.datasets import read_line_archive, read_snapshot, read_updates
from aulario.streaming import updates
from aulario.streaming.files import FileIngestJob
from aulario.streaming.replay import replay_files, replay_updates


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each delivered file's cleaned rows exactly once and summarize by school year."""
    job = FileIngestJob(
        spark, resolve_output_folder(spark, output_dir, "file_ingest"), archived_file_id
    )
    replay_files(job, read_line_archive(spark, data_dir))
    return job.summary()


def stream_validate_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate submissions and route each one to the accepted or quarantine table."""
    folder = resolve_output_folder(spark, output_dir, "update_validation")
    job = updates.UpdateValidationJob(
        spark, folder, read_snapshot(spark, data_dir).institutions
    )
    replay_updates(job, read_updates(spark, data_dir))
    return job.routed().select("update_id", "outcome", CODE, LABEL, STUDENTS, TEACHERS)


def stream_dim_institution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each institution's latest attributes, handling out-of-order submissions."""
    job = updates.InstitutionUpsertJob(
        spark, resolve_output_folder(spark, output_dir, "live_institutions")
    )
    replay_updates(job, read_updates(spark, data_dir))
    return job.institutions.read().drop("reported_at")


def stream_teacher_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain student-teacher ratios by province, with corrections replacing earlier values."""
    folder = resolve_output_folder(spark, output_dir, "live_teacher_load")
    job = updates.TeacherLoadJob(spark, folder, read_snapshot(spark, data_dir))
    replay_updates(job, read_updates(spark, data_dir))
    return job.report.read()


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count submissions by report date and zone, updating past days as late data arrives."""
    job = updates.DailyIntakeJob(
        spark, resolve_output_folder(spark, output_dir, "daily_intake")
    )
    replay_updates(job, read_updates(spark, data_dir))
    return job.days.read()
