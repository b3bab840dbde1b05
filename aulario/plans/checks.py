"""Data quality checks for keys, column constraints and consistency. Each returns the issues found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aulario.analytics import quality
from aulario.model import records
from aulario.operators import constraints
from aulario.operators.columns import cast_to_bigint, union_all
from aulario.schema import CODE, FACT_ID, LOCATION_ID, NAME, POSITION
from aulario.sources.datasets import read_release, read_snapshot, read_updates


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate primary keys, including any that appending the release would cause."""
    snapshot = read_snapshot(spark, data_dir)
    incoming_codes = (
        records.normalize_records(read_release(spark, data_dir)).select(CODE).distinct()
    )
    checks = {
        "wh_ubicacion": (snapshot.locations, LOCATION_ID),
        "wh_matricula": (snapshot.facts, FACT_ID),
        "enrollment_updates": (read_updates(spark, data_dir), "update_id"),
        "institutions_after_append": (
            snapshot.institutions.select(CODE).union(incoming_codes),
            CODE,
        ),
    }
    return union_all(
        constraints.find_primary_key_violations(df, key).select(
            lit(check_name).alias("check_name"),
            col(key).cast("string").alias("key_value"),
            "problem",
            "n_rows",
        )
        for check_name, (df, key) in checks.items()
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored institutions and facts that reference a missing parent row."""
    snapshot = read_snapshot(spark, data_dir)
    relationships = {
        "wh_institucion": (
            snapshot.institutions,
            snapshot.locations,
            LOCATION_ID,
            CODE,
        ),
        "wh_matricula": (snapshot.facts, snapshot.institutions, CODE, FACT_ID),
    }
    return union_all(
        constraints.find_orphans(child_df, parent_df, foreign_key, primary_key).select(
            lit(table_name).alias("child_table"),
            col(primary_key).cast("string").alias("child_key"),
            col(foreign_key).cast("string").alias("missing_parent"),
        )
        for table_name, (
            child_df,
            parent_df,
            foreign_key,
            primary_key,
        ) in relationships.items()
    )


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find release values that violate their column's length, range or precision constraint."""
    unvalidated_df = records.prepare_unvalidated_records(read_release(spark, data_dir))
    return constraints.find_constraint_violations(
        unvalidated_df, records.get_record_limits(unvalidated_df.columns), POSITION
    )


def check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose totals are negative or differ from the sum of female and male counts."""
    return quality.find_inconsistent_totals(read_snapshot(spark, data_dir).facts)


def check_duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find institutions with multiple submissions for a school year, which inflate the totals."""
    return quality.find_duplicate_submissions(
        records.clean_keyed_records(read_release(spark, data_dir))
    )


def check_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find province and canton codes with conflicting names, which split report groups."""
    renamed_df = records.with_model_names(read_release(spark, data_dir))
    return quality.find_conflicting_place_names(
        cast_to_bigint(renamed_df, ["cod_provincia", "cod_canton"])
    )


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts and students that the province reports silently drop at each join."""
    return quality.report_coverage(read_snapshot(spark, data_dir))


def find_unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that no institution references, and institutions that have no facts."""
    snapshot = read_snapshot(spark, data_dir)
    unused_by_table = {
        "wh_ubicacion": (
            quality.find_unused_locations(snapshot),
            LOCATION_ID,
            "parroquia",
        ),
        "wh_institucion": (quality.find_unused_institutions(snapshot), CODE, NAME),
    }
    return union_all(
        df.select(
            lit(table_name).alias("table_name"),
            col(key).cast("string").alias("key_value"),
            col(name_column).alias("name"),
        )
        for table_name, (df, key, name_column) in unused_by_table.items()
    )


def reconcile_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submissions that the release adds, removes or changes relative to the stored facts."""
    release = records.clean_keyed_records(read_release(spark, data_dir))
    return quality.reconcile(release, read_snapshot(spark, data_dir).facts)
