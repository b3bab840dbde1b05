"""Test partition pruning by school year and filter pushdown ahead of shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from aulario.analytics import reports
from aulario.plans import merges as merge_jobs
from aulario.plans.reports import enrollment_wide
from aulario.schema import FACT_ID, LABEL, TABLES
from aulario.sources.datasets import read_snapshot
from aulario.warehouse import merges
from aulario.warehouse.stores import CatalogWarehouse, ParquetWarehouse
from tests.support import assert_same_rows, get_query_plan, rows_of
from tests.worked_example import WAREHOUSE, Y21, Y23

LABELS = [Y23, "2023-2024 Fin", Y21, "2021-2022 inicio", "", None]


@pytest.fixture
def data_dir(folder_with):
    facts = [(fact_id, "A", label, 10, 4, 6, 2) for fact_id, label in enumerate(LABELS)]
    return folder_with(**WAREHOUSE | {"wh_matricula": facts})


def corrupt_partitions(root_dir, *periods):
    """Corrupt the Parquet files of the given periods so that reading any of them fails."""
    files = [
        file for period in periods for file in root_dir.rglob(f"*={period}/*.parquet")
    ]
    assert len(files) == len(periods)
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


@pytest.mark.parametrize("in_catalog", [False, True])
def test_reports_and_sql_prune_partitions_by_year(
    spark, data_dir, tmp_path, in_catalog
):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    if in_catalog:
        warehouse = CatalogWarehouse(spark, "years", str(tmp_path))
    for table, df in zip(TABLES, read_snapshot(spark, data_dir)):
        warehouse.append(table, df)
    star = warehouse.star()
    assert_same_rows(rows_of(star.facts, FACT_ID, LABEL), enumerate(LABELS))

    corrupt_partitions(tmp_path, "2021-2022")
    trend_df = reports.enrollment_trend(star, start="2022")
    assert rows_of(trend_df) == [("2023-2024 Fin", 1, 10), (Y23, 1, 10)]

    corrupt_partitions(tmp_path, "2021-2022-other", "other")
    assert rows_of(reports.teacher_load(star, "2023-2024 Fin")) == [
        ("LOJA", 10, 2, 5.0)
    ]

    corrupt_partitions(tmp_path, "2023-2024-other")
    assert rows_of(reports.teacher_load(star)) == [("LOJA", 10, 2, 5.0)]
    assert rows_of(reports.gender_share(star)) == [("Básica", 4, 6, 40.0)]
    warehouse.register_views()
    assert (
        spark.sql("FROM fact_matricula SELECT * WHERE anio_lectivo = ?", [Y23]).count()
        == 1
    )


def test_wide_table_prunes_partitions_by_year(spark, data_dir, tmp_path):
    wide_df = enrollment_wide(spark, data_dir, str(tmp_path / "wide"))
    corrupt_partitions(
        tmp_path, "2021-2022", "2021-2022-other", "2023-2024-other", "other"
    )
    assert rows_of(wide_df.filter(col(LABEL) == Y23), FACT_ID) == [(0,)]


def test_replace_year_pushes_label_filter_down_to_release_scan(
    spark, data_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        merges, "replace_year", lambda _, df, label: plans.append(get_query_plan(df))
    )
    merge_jobs.replace_fact_year(spark, data_dir)
    assert f"EqualTo(anio_lectivo,{Y23})" in plans[0]


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_trend_filters_provinces_before_aggregating(
    spark, medium_dir, configure, can_broadcast
):
    if not can_broadcast:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_query_plan(reports.enrollment_trend(read_snapshot(spark, medium_dir)))
    # The plan lists operator details bottom-up, starting from the scans.
    assert plan.index("Join type: LeftSemi") < plan.index("partial_sum")
    assert ("_salt" in plan) != can_broadcast
