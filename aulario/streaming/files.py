"""Streaming ingestion of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import DataStreamReader

from aulario.concurrency import run_concurrently
from aulario.model import intake, records
from aulario.schema import (
    CODE,
    KNOWN_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    STUDENTS,
    TEACHERS,
)
from aulario.scratch import materialize
from aulario.sources.deliveries import FileId, from_scan, scan_text
from aulario.streaming.base import StreamJob

_SOURCE_POSITION_DDL = "file_id string, line_no bigint"
_RECORD_DDL = ", ".join(
    f"{name} {'int' if name in NUMERIC_COLUMNS else 'string'}" for name in KNOWN_COLUMNS
)


class FileIngestJob(StreamJob):
    """Appends valid rows to ``records`` and rejected lines to ``quarantine``, exactly once.

    Files must land atomically, e.g. by rename. ``file_id`` defaults to the file path; pass a
    function to map the parts of a large file to one id. Those parts must land together, e.g. by
    renaming their folder. Each batch then reads all available parts, so no file spans batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_id: FileId | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._file_id = file_id
        self.records = self.table("records", f"{_SOURCE_POSITION_DDL}, {_RECORD_DDL}")
        self.quarantine = self.table(
            "quarantine", f"{_SOURCE_POSITION_DDL}, reason string, line_text string"
        )

    def read(self, reader: DataStreamReader, landing: str) -> DataFrame:
        if self._file_id:
            reader = reader.option("maxFilesPerTrigger", 2**31 - 1)
        return scan_text(reader, landing)

    def write(self, rows: DataFrame, batch: int) -> None:
        validated_df = materialize(
            intake.screen_delivery(from_scan(rows, self._file_id))
        )
        accepted_df = records.trim_excess_padding(records.accepted(validated_df))
        run_concurrently(
            self.spark,
            lambda: self.records.append(
                accepted_df.select("file_id", "line_no", *KNOWN_COLUMNS), batch
            ),
            lambda: self.quarantine.append(intake.rejected_lines(validated_df), batch),
        )

    def summary(self) -> DataFrame:
        """Summarize the ingested records by school year label."""
        return (
            self.records.read()
            .groupBy(LABEL)
            .agg(
                count_distinct("file_id").alias("n_files"),
                count("*").alias("n_rows"),
                count_distinct(CODE).alias("institutions"),
                F.sum(STUDENTS).alias("students"),
                F.sum(TEACHERS).alias("teachers"),
            )
        )
