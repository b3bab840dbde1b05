"""Test the warehouse storage backends and merge operations."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from aulario import scratch
from aulario.concurrency import run_concurrently
from aulario.folders import Folder
from aulario.model import records
from aulario.schema import CODE, FACT_ID, FACTS, LABEL, LOCATIONS, TABLES
from aulario.sources.datasets import read_release, read_snapshot, read_updates
from aulario.warehouse import merges
from aulario.warehouse.parquet_table import ParquetTable
from aulario.warehouse.stores import CatalogWarehouse, ParquetWarehouse
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    create_dataframe,
    rows_of,
    list_temp_files,
)


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path), "id bigint", partition=col("id") % 2)


@pytest.fixture
def restored(spark, odd_dir, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    merges.restore_snapshot(warehouse, read_snapshot(spark, odd_dir))
    return warehouse


@pytest.fixture(scope="module")
def release(spark, odd_dir):
    return scratch.materialize(
        records.accepted(records.validate_records(read_release(spark, odd_dir)))
    )


def ids(df):
    return sorted(row_id for (row_id,) in rows_of(df))


def test_scratch_folders_are_under_session_checkpoint_dir(spark):
    assert scratch.new_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_shared_storage_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/home/analyst/spark-warehouse"}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(
            SimpleNamespace(conf=conf, sparkContext=spark_context), "x"
        )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(2))
    files_before = list_temp_files(spark)
    with scratch.scratch_scope(spark):
        run_concurrently(spark, *[lambda: scratch.materialize(outer_df)] * 2)
        assert list_temp_files(spark) > files_before
    assert list_temp_files(spark) == files_before and ids(outer_df) == [0, 1]
    scratch.release(outer_df)
    assert list_temp_files(spark) < files_before


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(failing_df)
    assert ids(table.read()) == [0, 1, 2]


def test_replacing_partition_from_its_own_rows_preserves_old_files(
    spark, table, tmp_path
):
    table.append(spark.range(4))
    snapshot_df = table.read()
    mtimes_before = get_file_mtimes(tmp_path)
    table.replace(table.read(["1"]).selectExpr("id + 10 AS id"), ["1"])
    assert ids(table.read()) == [0, 2, 11, 13]
    assert ids(snapshot_df) == [0, 1, 2, 3]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_replayed_batch_is_ignored(spark, table):
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(table.read()) == [0, 1]


def test_writes_are_visible_across_table_instances(spark, table, tmp_path):
    assert not table.exists()
    ParquetTable(spark, str(tmp_path), "id bigint").append(spark.range(1), batch=0)
    table.append(spark.range(5), batch=0)
    assert ids(table.read()) == [0]


def test_restore_snapshot_rejects_existing_warehouse(spark, restored, odd_dir):
    with pytest.raises(ValueError, match="new warehouse"):
        merges.restore_snapshot(restored, read_snapshot(spark, odd_dir))


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "first")


def test_catalog_tables_append_by_column_name_and_support_sql(spark, tmp_path):
    warehouse = CatalogWarehouse(spark, "by_name", str(tmp_path / "it's here"))
    schema = "total_docentes int, total_estudiantes int, id_matricula int"
    warehouse.append(FACTS, create_dataframe(spark, [(5, 100, 1)], schema))
    result_df = spark.sql(
        "SELECT total_estudiantes, total_docentes FROM by_name.fact_matricula"
    )
    assert rows_of(result_df) == [(100, 5)]


def test_upsert_is_idempotent(restored, release):
    first_df = merges.upsert_institutions(restored, release)
    locations_before = rows_of(restored.read(LOCATIONS))
    second_df = merges.upsert_institutions(restored, release)
    assert set(rows_of(first_df, "action")) == {
        ("inserted",),
        ("updated",),
        ("unchanged",),
    }
    assert set(rows_of(second_df, "action")) == {("unchanged",)}
    assert_same_rows(rows_of(restored.read(LOCATIONS)), locations_before)


def test_append_new_years_adds_dimension_rows_without_rewriting(restored, release):
    folders_before = {table: set(restored.tables[table].folders()) for table in TABLES}
    appended_df = merges.append_new_years(restored, release)
    assert appended_df.filter("new_institution").count() > 0
    assert all(
        folders_before[table] < set(restored.tables[table].folders())
        for table in TABLES
    )

    new_star = restored.star()._replace(facts=appended_df.filter("new_institution"))
    assert new_star.flattened().count() == new_star.facts.count()
    assert merges.append_new_years(restored, release).isEmpty()


@pytest.mark.parametrize("label", ["2022-2023 Inicio", "2023-2024 inicio"])
def test_replace_year_leaves_other_years_unchanged(restored, release, label):
    is_replaced = col(LABEL).eqNullSafe(label)
    other_year_rows = rows_of(restored.read(FACTS).filter(~is_replaced))
    folders_before = set(restored.tables[FACTS].folders())
    merges.replace_year(restored, release, label)
    assert len(folders_before - set(restored.tables[FACTS].folders())) == 1

    first_run_rows = rows_of(restored.read(FACTS).filter(is_replaced).drop(FACT_ID))
    assert len(first_run_rows) == release.filter(is_replaced).count() > 0
    merges.replace_year(restored, release, label)
    assert_same_rows(
        rows_of(restored.read(FACTS).filter(is_replaced).drop(FACT_ID)), first_run_rows
    )

    merges.replace_year(restored, release.filter("false"), label)
    assert_same_rows(rows_of(restored.read(FACTS)), other_year_rows)


def test_corrections_rewrite_only_affected_years_and_are_idempotent(
    spark, restored, odd_dir
):
    updates_df = records.accepted(
        records.validate_records(read_updates(spark, odd_dir), [CODE, LABEL])
    )
    updates_df = updates_df.filter(
        col(LABEL).isin("2022-2023 Inicio", "2024-2025 Inicio")
    )
    folders_before = set(restored.tables[FACTS].folders())
    first_df = merges.merge_corrections(restored, updates_df)
    assert len(folders_before - set(restored.tables[FACTS].folders())) == 1
    second_df = merges.merge_corrections(restored, updates_df)
    assert_same_rows(
        rows_of(second_df.drop("action")), rows_of(first_df.drop("action"))
    )
