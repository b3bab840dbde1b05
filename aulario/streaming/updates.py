"""Streaming jobs for a reporting campaign with late, out-of-order and duplicate submissions.

Submissions count no matter how late they arrive, so there is no watermark and state never expires.
The jobs therefore keep state in their tables. Spark's state store would grow without bound on the
executors, and its deduplication would shuffle all copies of an update to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    isnotnull,
    lit,
    make_dt_interval,
    pmod,
)
from pyspark.sql.streaming import DataStreamReader

from aulario.analytics.reports import sums
from aulario.concurrency import run_concurrently
from aulario.functions.labels import period
from aulario.functions.numbers import rounded_ratio, whole_number_or_null
from aulario.model import records
from aulario.model.star import StarSchema
from aulario.operators.columns import cast_to_bigint, union_all
from aulario.operators.joins import lookup_join
from aulario.schema import (
    ATTRIBUTES,
    CODE,
    KNOWN_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    PLACE_NAMES,
    PROVINCE,
    STUDENTS,
    TEACHERS,
)
from aulario.scratch import materialize
from aulario.sources.datasets import UPDATES_SCHEMA
from aulario.streaming.base import KeyedTable, StreamJob

_UPDATE_METADATA_DDL = "update_id bigint, reported_at timestamp_ntz"
_RECENCY_ORDER = ("reported_at", "update_id")


def deduplicate_updates(rows: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the distinct updates in ``rows`` whose ids aren't in ``processed_df``.

    Only the batch's range of ids is looked up, so Parquet statistics skip most of the history.
    """
    min_id, max_id = rows.agg(F.min("update_id"), F.max("update_id")).first()
    in_range_df = processed_df.filter(col("update_id").between(min_id, max_id))
    return rows.distinct().join(in_range_df, "update_id", "left_anti")


class UpdateJob(StreamJob):
    """Base class for jobs that read Parquet update files from a landing folder."""

    def read(self, reader: DataStreamReader, landing: str) -> DataFrame:
        return records.with_model_names(reader.schema(UPDATES_SCHEMA).parquet(landing))


class UpdateValidationJob(UpdateJob):
    """Routes each distinct update to ``accepted`` or to ``quarantine``, with its ``outcome``."""

    def __init__(
        self, spark: SparkSession, folder: str, institutions_df: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._codes = institutions_df.select(CODE, lit("accepted").alias("outcome"))
        record_ddl = ", ".join(
            f"{name} {'bigint' if name in NUMERIC_COLUMNS else 'string'}"
            for name in KNOWN_COLUMNS
        )
        schema = f"{_UPDATE_METADATA_DDL}, received_at timestamp_ntz, outcome string, {record_ddl}"
        self.accepted = self.table("accepted", schema)
        self.quarantine = self.table("quarantine", schema)

    def write(self, rows: DataFrame, batch: int) -> None:
        new_updates_df = deduplicate_updates(rows, self.routed())
        validated_df = materialize(
            records.validate_records(new_updates_df, keys=[CODE, LABEL])
        )
        # An inner join lets Spark broadcast a small batch and avoid shuffling the institutions.
        known_codes_df = materialize(
            self._codes.join(validated_df.select(CODE).distinct(), CODE)
        )
        outcome = coalesce(records.REASON, "outcome", lit("unknown_institution"))
        numeric_exprs = {
            name: whole_number_or_null(col(name)) for name in NUMERIC_COLUMNS
        }
        routed_df = (
            lookup_join(
                validated_df, known_codes_df, [CODE], "left", spread_by="update_id"
            )
            .withColumns({"outcome": outcome, **numeric_exprs})
            .drop(records.REASON)
        )
        run_concurrently(
            self.spark,
            lambda: self.accepted.append(
                routed_df.filter("outcome = 'accepted'"), batch
            ),
            lambda: self.quarantine.append(
                routed_df.filter("outcome != 'accepted'"), batch
            ),
        )

    def routed(self) -> DataFrame:
        return self.accepted.read().unionByName(self.quarantine.read())


class InstitutionUpsertJob(UpdateJob):
    """Upserts each code's latest update for its latest school year label into ``institutions``."""

    _TEXTS = (LABEL, *ATTRIBUTES, *PLACE_NAMES)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        string_columns_ddl = ", ".join(f"{name} string" for name in self._TEXTS)
        table = self.table(
            "institutions",
            f"{CODE} string, {_UPDATE_METADATA_DDL}, {string_columns_ddl}",
        )
        self.institutions = KeyedTable(table, [CODE], [LABEL, *_RECENCY_ORDER])

    def read(self, reader: DataStreamReader, landing: str) -> DataFrame:
        updates_df = super().read(reader, landing).filter(isnotnull(CODE))
        return updates_df.select(CODE, *_RECENCY_ORDER, *self._TEXTS)

    def write(self, rows: DataFrame, batch: int) -> None:
        self.institutions.upsert(rows, batch)


class TeacherLoadJob(UpdateJob):
    """Maintains the student-teacher ratio by school year label and province in ``report``.

    Each batch retracts superseded submissions from the report and adds their replacements, so only
    its institution codes are joined and reaggregated. The latest submissions are stored in
    ``returns``, partitioned by school year and ``num_buckets`` hash buckets of the code. A batch
    reads only the affected partitions.
    """

    _RETURN = [CODE, LABEL]
    _FIGURES = ("institutions", STUDENTS, TEACHERS)

    def __init__(
        self, spark: SparkSession, folder: str, star: StarSchema, num_buckets: int = 4
    ) -> None:
        super().__init__(spark, folder)
        self._provinces = materialize(star.placed_institutions().select(CODE, PROVINCE))
        group_ddl = f"{LABEL} string, {PROVINCE} string"
        totals_ddl = f"{STUDENTS} bigint, {TEACHERS} bigint"
        partition = concat_ws(
            "_", period(col(LABEL)), pmod(F.hash(CODE), lit(num_buckets))
        )
        submissions_table = self.table(
            "returns",
            f"{CODE} string, {group_ddl}, {_UPDATE_METADATA_DDL}, {totals_ddl}",
            partition,
        )
        self.returns = KeyedTable(submissions_table, self._RETURN, _RECENCY_ORDER)
        self.report = self.table(
            "report",
            f"{group_ddl}, institutions bigint, {totals_ddl}, ratio_estudiantes_por_docente double",
        )

    def read(self, reader: DataStreamReader, landing: str) -> DataFrame:
        updates_df = super().read(reader, landing).dropna(subset=self._RETURN)
        return cast_to_bigint(
            updates_df.select(CODE, LABEL, *_RECENCY_ORDER, STUDENTS, TEACHERS),
            NUMERIC_COLUMNS,
        )

    def write(self, rows: DataFrame, batch: int) -> None:
        incoming_df = materialize(
            self.returns.winners(rows).join(self._provinces, CODE)
        )
        existing_df = materialize(self.returns.read_keys_of(incoming_df))
        latest_df = self.returns.winners(existing_df.unionByName(incoming_df))

        previous_report_df = self.report.read().select(LABEL, PROVINCE, *self._FIGURES)
        report_df = (
            union_all(
                [
                    previous_report_df,
                    self._entries(existing_df, -1),
                    self._entries(latest_df, 1),
                ]
            )
            .groupBy(LABEL, PROVINCE)
            .agg(*sums(self._FIGURES))
        )
        ratio = rounded_ratio(col(STUDENTS), col(TEACHERS))
        # Write the report first: a retry of this batch must still find the superseded submissions.
        self.report.replace(
            report_df.withColumn("ratio_estudiantes_por_docente", ratio), batch=batch
        )
        self.returns.upsert(incoming_df, batch)

    def _entries(self, submissions_df: DataFrame, sign: int) -> DataFrame:
        deltas = [lit(sign), col(STUDENTS) * sign, col(TEACHERS) * sign]
        return submissions_df.select(LABEL, PROVINCE, *deltas).toDF(
            LABEL, PROVINCE, *self._FIGURES
        )


class DailyIntakeJob(UpdateJob):
    """Maintains counts of distinct and late updates by report date and zone in ``days``."""

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = 24
    ) -> None:
        super().__init__(spark, folder)
        self._late_after = make_dt_interval(hours=lit(late_after_hours))
        self._counted = self.table("counted", "update_id bigint")
        metrics_ddl = "updates bigint, late_updates bigint, max_delay_seconds bigint"
        self.days = self.table("days", f"report_day date, zona string, {metrics_ddl}")

    def read(self, reader: DataStreamReader, landing: str) -> DataFrame:
        updates_df = super().read(reader, landing).filter(isnotnull("reported_at"))
        return updates_df.select("update_id", "reported_at", "received_at", "zona")

    def write(self, rows: DataFrame, batch: int) -> None:
        new_updates_df = materialize(deduplicate_updates(rows, self._counted.read()))
        delay = col("received_at") - col("reported_at")
        metrics_df = new_updates_df.select(
            col("reported_at").cast("date").alias("report_day"),
            "zona",
            lit(1).alias("updates"),
            (delay > self._late_after).cast("int").alias("late_updates"),
            greatest(delay.cast("bigint"), lit(0)).alias("max_delay_seconds"),
        )
        daily_metrics_df = (
            metrics_df.unionByName(self.days.read())
            .groupBy("report_day", "zona")
            .agg(
                *sums(["updates", "late_updates"]),
                F.max("max_delay_seconds").alias("max_delay_seconds"),
            )
        )
        # Write the counts first: a retry of this batch must still treat its updates as new.
        self.days.replace(daily_metrics_df, batch=batch)
        self._counted.append(new_updates_df.select("update_id"), batch)
