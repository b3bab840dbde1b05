"""Incremental warehouse updates. Each job modifies a writable copy of the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from aulario.analytics.reports import REPORT_LABEL
from aulario.model import records
from aulario.operators.joins import can_broadcast, lookup_join
from aulario.schema import (
    CODE,
    COUNT_COLUMNS,
    FACT_ID,
    FACTS,
    INSTITUTIONS,
    LABEL,
    LOCATION_ID,
    LOCATIONS,
    NAME,
    PROVINCE,
    RATIO,
    TABLES,
    Table,
)
from aulario.scratch import (
    resolve_output_folder,
    new_scratch_folder,
    scratch_scope,
    store,
    unique_name,
)
from aulario.sources.datasets import read_release, read_snapshot, read_updates
from aulario.warehouse import merges, refresh, repair
from aulario.warehouse.stores import ParquetWarehouse


def merge_dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the release's new locations into the dimension, preserving existing surrogate keys."""
    warehouse = _restore_warehouse(
        spark, data_dir, resolve_output_folder(spark, output_dir, "merge"), LOCATIONS
    )
    return merges.add_locations(warehouse, _read_loadable_records(spark, data_dir))


def upsert_dim_institution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed institutions from the release, leaving the rest unchanged."""
    folder = resolve_output_folder(spark, output_dir, "merge")
    warehouse = _restore_warehouse(spark, data_dir, folder, LOCATIONS, INSTITUTIONS)
    return merges.upsert_institutions(
        warehouse, _read_loadable_records(spark, data_dir)
    )


def append_new_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append only the school years missing from the warehouse, continuing its fact ID sequence."""
    warehouse = _restore_warehouse(
        spark, data_dir, resolve_output_folder(spark, output_dir, "merge"), *TABLES
    )
    return merges.append_new_years(warehouse, _read_loadable_records(spark, data_dir))


def replace_fact_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = REPORT_LABEL,
) -> DataFrame:
    """Reload one school year from the release, leaving other years unchanged."""
    warehouse = _restore_warehouse(
        spark, data_dir, resolve_output_folder(spark, output_dir, "merge"), FACTS
    )
    # Filter before validating so that predicate pushdown skips the other years.
    year_df = read_release(spark, data_dir).filter(col(LABEL) == label)
    merges.replace_year(
        warehouse, records.accepted(records.validate_records(year_df)), label
    )
    return warehouse.read(FACTS).drop(RATIO)


def merge_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late and corrected submissions into the facts, and quarantine invalid ones."""
    folder = resolve_output_folder(spark, output_dir, "merge")
    warehouse = _restore_warehouse(spark, data_dir, folder, FACTS)
    validated_df = records.validate_records(
        read_updates(spark, data_dir), keys=[CODE, LABEL]
    )
    store(records.set_aside(validated_df), f"{folder}/audit/set_aside")
    return merges.merge_corrections(warehouse, records.accepted(validated_df)).drop(
        RATIO
    )


def refresh_sql_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the warehouse as catalog tables, replacing only the submissions the release revises.

    Returns each fact read back through SQL, with its institution, province and ``action``: kept,
    revised or added.
    """
    folder = resolve_output_folder(spark, output_dir, "refresh")
    with scratch_scope(spark):
        snapshot_copy = _restore_warehouse(
            spark, data_dir, new_scratch_folder(spark, "copy"), *TABLES
        )
        warehouse, changes, _, last_id = refresh.refresh_warehouse(
            spark,
            snapshot_copy,
            read_release(spark, data_dir),
            folder,
            database or unique_name("aulario"),
        )
    warehouse.register_views()
    locations, institutions, facts = (
        spark.sql("SELECT * FROM IDENTIFIER(?)", [warehouse.name_of(table)])
        for table in TABLES
    )
    # Simple predicates are pushed down to Parquet, so each of the two scans skips the other's rows.
    is_new = col(FACT_ID) > last_id
    unchanged_facts = facts.filter(~is_new | isnull(FACT_ID)).withColumn(
        "action", lit("kept")
    )
    new_facts = facts.filter(is_new)
    revisions = changes.filter("action = 'revised'")
    new_facts = lookup_join(
        new_facts, revisions, [CODE, LABEL], "left", spread_by=FACT_ID, null_safe=True
    )
    facts = unchanged_facts.unionByName(new_facts.fillna({"action": "added"}))
    if can_broadcast(locations):
        facts = lookup_join(facts, institutions, [CODE], "left", spread_by=FACT_ID)
        facts = lookup_join(facts, locations, [LOCATION_ID], "left", spread_by=FACT_ID)
    else:
        # Join the dimensions first to avoid probing and shuffling all the facts again by location.
        joined_dimensions = lookup_join(
            institutions, locations, [LOCATION_ID], "left", spread_by=CODE
        )
        facts = lookup_join(facts, joined_dimensions, [CODE], "left", spread_by=FACT_ID)
    output_columns = [
        FACT_ID,
        CODE,
        LABEL,
        *COUNT_COLUMNS,
        NAME,
        LOCATION_ID,
        PROVINCE,
        "action",
    ]
    return facts.select(*output_columns)


def repair_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate locations and backfill missing institutions to restore referential integrity."""
    warehouse = _restore_warehouse(
        spark, data_dir, resolve_output_folder(spark, output_dir, "repair"), *TABLES
    )
    return repair.repair_dimensions(warehouse, _read_loadable_records(spark, data_dir))


def _restore_warehouse(
    spark: SparkSession, data_dir: str, folder: str, *tables: Table
) -> ParquetWarehouse:
    warehouse = ParquetWarehouse(spark, f"{folder}/warehouse")
    merges.restore_snapshot(warehouse, read_snapshot(spark, data_dir), tables)
    return warehouse


def _read_loadable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.accepted(records.validate_records(read_release(spark, data_dir)))
