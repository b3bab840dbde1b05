"""Test that streaming jobs produce the same tables regardless of arrival order or crashes."""

from __future__ import annotations

import os
from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aulario.plans import streams, streams_sql
from aulario.sources.datasets import read_snapshot, read_updates
from aulario.streaming import updates
from aulario.streaming.base import KeyedTable
from aulario.streaming.files import FileIngestJob
from aulario.streaming.replay import replay_updates
from aulario.warehouse.parquet_table import ParquetTable
from tests import sample_file
from tests.sample_file import HEADER, ROWS, changed
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    rows_of,
    list_temp_files,
)
from tests.worked_example import Y21, Y23


@pytest.fixture
def shuffled(odd_dir, tmp_path):
    """Return a landing directory with the updates split across three files in random order."""
    update_log = pq.read_table(f"{odd_dir}/enrollment_updates.parquet")
    indices = Random(4).sample(range(len(update_log)), len(update_log))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for n in range(3):
        pq.write_table(update_log.take(indices[n::3]), landing_dir / f"{n}.parquet")
    return str(landing_dir)


@pytest.fixture
def run_with_crash(monkeypatch):
    """Return a runner that crashes a job once its second batch writes one table, then restarts it."""
    original_replace = ParquetTable.replace

    def run(job, landing_dir, table_name):
        def replace_and_fail(self, df, partitions=None, batch=None):
            if batch != 1 or self._path.endswith(f"/{table_name}"):
                original_replace(self, df, partitions, batch)
            if batch == 1:
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(ParquetTable, "replace", replace_and_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job.start(landing_dir, files_per_batch=1).awaitTermination()
        job.start(landing_dir, files_per_batch=1).awaitTermination()

    return run


def test_validation_routes_each_update_once(
    spark, odd_dir, tmp_path, shuffled, run_with_crash
):
    institutions_df = read_snapshot(spark, odd_dir).institutions
    job = updates.UpdateValidationJob(spark, str(tmp_path / "job"), institutions_df)
    run_with_crash(job, shuffled, "accepted")
    assert set(rows_of(job.accepted.read(), "outcome")) == {("accepted",)}
    routed_df = job.routed().select(
        "update_id",
        "outcome",
        "cod_amie",
        "anio_lectivo",
        "total_estudiantes",
        "total_docentes",
    )
    assert_matches_sql(routed_df, streams_sql.STREAM_VALIDATE_UPDATES, odd_dir)


def test_institution_upsert_keeps_latest_record(
    spark, odd_dir, tmp_path, shuffled, run_with_crash
):
    job = updates.InstitutionUpsertJob(spark, str(tmp_path / "job"))
    run_with_crash(job, shuffled, "institutions")
    current_df = job.institutions.read().drop("reported_at")
    assert_matches_sql(current_df, streams_sql.STREAM_DIM_INSTITUTION, odd_dir)


def test_corrections_replace_earlier_values(
    spark, odd_dir, tmp_path, shuffled, run_with_crash
):
    job = updates.TeacherLoadJob(
        spark, str(tmp_path / "job"), read_snapshot(spark, odd_dir)
    )
    run_with_crash(job, shuffled, "report")
    assert_matches_sql(job.report.read(), streams_sql.STREAM_TEACHER_LOAD, odd_dir)


def test_late_updates_revise_earlier_days(
    spark, odd_dir, tmp_path, shuffled, run_with_crash
):
    job = updates.DailyIntakeJob(spark, str(tmp_path / "job"))
    run_with_crash(job, shuffled, "days")
    assert_matches_sql(job.days.read(), streams_sql.STREAM_DAILY_INTAKE, odd_dir)


def test_ingests_each_file_exactly_once_regardless_of_age(
    spark, tmp_path, run_with_crash
):
    landing_dir = tmp_path / "landing"
    bad_row = changed(ROWS[0], AMIE="")
    for name in ("a.csv", "b.csv"):
        sample_file.write(landing_dir / name, [HEADER, ROWS[0], bad_row])
    job = FileIngestJob(spark, str(tmp_path / "job"))
    run_with_crash(job, str(landing_dir), "records")

    os.utime(sample_file.write(landing_dir / "old.csv", [HEADER, ROWS[0]]), (1e9, 1e9))
    job.start(str(landing_dir)).awaitTermination()
    assert rows_of(job.summary()) == [("2014-2015 Inicio", 3, 3, 1, 300, 15)]
    assert (
        rows_of(job.quarantine.read().drop("file_id"))
        == [(3, "missing_code", bad_row)] * 2
    )


def test_replay_commits_multiple_batches(spark, small_dir, tmp_path):
    job = updates.InstitutionUpsertJob(spark, str(tmp_path))
    replay_updates(job, read_updates(spark, small_dir), sittings=(2, 2))
    assert sorted(
        path.name for path in tmp_path.glob("progress/commits/[0-9]")
    ) == list("0123")


@pytest.mark.parametrize(
    "last_arrival", [datetime(2024, 11, 3, 1, 30), datetime(2999, 1, 1)]
)
def test_replay_balances_batches_despite_timestamp_skew(
    spark, folder_with, tmp_path, last_arrival
):
    arrivals = [datetime(2024, 11, 3, 1, 30)] * 8 + [last_arrival]
    update_log = [
        {"update_id": n, "received_at": ts, "amie": "A"}
        for n, ts in enumerate(arrivals)
    ]
    events = []

    class RecordingJob(updates.UpdateJob):
        def start(self, *args, **kwargs):
            events.append("start")
            return super().start(*args, **kwargs)

        def write(self, df, batch):
            events.append(sorted(row.update_id for row in df.collect()))

    update_log = read_updates(spark, folder_with(enrollment_updates=update_log))
    replay_updates(RecordingJob(spark, str(tmp_path)), update_log)
    assert events == ["start", [0, 1, 2], [3, 4, 5], "start", [6, 7, 8]]


def test_multipart_file_is_ingested_in_one_batch(spark, folder_with, tmp_path):
    bad_row = changed(ROWS[0], AMIE="")
    long_file = [HEADER, *[ROWS[0]] * 17_000, bad_row]
    files = {7: long_file, 8: [HEADER, ROWS[0]], 9: [HEADER, bad_row]}
    lines = [
        (file_id, *line)
        for file_id, texts in files.items()
        for line in enumerate(texts, 1)
    ]
    summary_df = streams.stream_csv_ingest(
        spark, folder_with(csv_lines=lines), str(tmp_path)
    )
    assert len(list(tmp_path.glob("landing/*/file=7.*"))) == 3
    assert rows_of(summary_df, "n_files", "n_rows") == [(2, 17_001)]

    job = FileIngestJob(spark, str(tmp_path))
    quarantined = rows_of(job.quarantine.read(), "file_id", "line_no")
    assert_same_rows(quarantined, [("7", 17_002), ("9", 2)])
    assert [spark.read.parquet(path).count() for path in job.records.folders()] == [
        17_000,
        1,
        0,
    ]


def test_stream_leaves_no_temp_files_after_many_batches(spark, odd_dir, tmp_path):
    update_log = pq.read_table(f"{odd_dir}/enrollment_updates.parquet")
    (tmp_path / "landing").mkdir()
    for n in range(10):
        pq.write_table(update_log.slice(n, 1), tmp_path / "landing" / f"{n}.parquet")
    sample_file.write(tmp_path / "files" / "a.csv")
    files_before = list_temp_files(spark)
    job = updates.DailyIntakeJob(spark, str(tmp_path / "job"))
    job.start(str(tmp_path / "landing"), files_per_batch=1).awaitTermination()
    FileIngestJob(spark, str(tmp_path / "ingest")).start(
        str(tmp_path / "files")
    ).awaitTermination()
    assert len(list(tmp_path.glob("job/progress/commits/[0-9]"))) == 10
    assert list_temp_files(spark) == files_before


def test_batch_reads_only_stored_records_with_matching_keys(
    spark, example_dir, tmp_path
):
    job = updates.TeacherLoadJob(
        spark, str(tmp_path), read_snapshot(spark, example_dir), 64
    )
    schema = "cod_amie string, anio_lectivo string, update_id bigint, reported_at timestamp_ntz"
    df = create_dataframe(
        spark, [(code, year, 1, None) for code in "ABC" for year in (Y21, Y23)], schema
    )
    job.write(
        df.selectExpr("*", "5L AS total_estudiantes", "1L AS total_docentes"), batch=0
    )
    matched_df = job.returns.read_keys_of(
        create_dataframe(spark, [("B", Y23, 2, None)], schema)
    )
    assert rows_of(matched_df, "cod_amie", "anio_lectivo") == [("B", Y23)]
    assert (len(matched_df.inputFiles()), len(job.returns.read().inputFiles())) == (
        1,
        6,
    )


def test_keyed_table_compaction_drops_superseded_rows(spark, tmp_path):
    schema = "key string, rank int"
    table = ParquetTable(spark, str(tmp_path), schema)
    keyed_table = KeyedTable(table, ["key"], ["rank"], most_folders=2)
    for batch_id, rows in enumerate(
        [[("a", 5), (None, 1)], [("a", 3)], [(None, 2), ("b", None)]]
    ):
        keyed_table.upsert(create_dataframe(spark, rows, schema), batch_id)
    assert len(table.folders()) == 1
    assert_same_rows(rows_of(table.read()), [("a", 5), (None, 2), ("b", None)])
