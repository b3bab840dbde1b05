"""Jobs that clean a release and build the star schema, including each intermediate step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from aulario.model import records, star
from aulario.operators import columns, copies
from aulario.operators.numbering import add_row_numbers
from aulario.schema import (
    CODE,
    FACT_ID,
    FACTS,
    LABEL,
    LOCATION,
    LOCATION_ID,
    NUMERIC_COLUMNS,
    POSITION,
)
from aulario.scratch import resolve_output_folder
from aulario.sources.datasets import read_release, read_snapshot


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the release's empty rows, apply model column names and cast numbers to integers."""
    return records.clean_records(read_release(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per distinct location, with ids assigned in order of first appearance."""
    return star.build_locations(clean_records(spark, data_dir))


def dim_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per institution code, with its latest attributes and location id."""
    clean_df = clean_records(spark, data_dir)
    return star.build_institutions(clean_df, star.build_locations(clean_df))


def fact_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact per cleaned record, with a consecutive id and the student-teacher ratio."""
    return star.build_facts(clean_records(spark, data_dir))


def location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each record's location id in the warehouse snapshot, or null if unmatched."""
    locations_df = read_snapshot(spark, data_dir).locations
    joined_df = star.with_location_id(clean_records(spark, data_dir), locations_df)
    return joined_df.select(POSITION, CODE, LOCATION_ID)


def distinct_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the release without exact duplicates, keeping each row's first occurrence."""
    raw_df = columns.nans_to_null(read_release(spark, data_dir))
    num_partitions = copies.estimate_num_partitions(raw_df)
    deduplicated_df = copies.deduplicate_with_counts(raw_df, POSITION, num_partitions)
    folder = resolve_output_folder(spark, output_dir, "distinct_rows")
    numbered_df = add_row_numbers(
        deduplicated_df,
        [POSITION],
        "position",
        folder=folder,
        partitions=num_partitions,
    )
    return numbered_df.select(POSITION, "position", "copies", "amie", LABEL)


def sort_newest_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the release sorted by descending school year, with file names in the same order."""
    normalized_df = records.normalize_records(read_release(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "newest_first")
    numbered_df = add_row_numbers(
        normalized_df, [desc_nulls_last(LABEL), POSITION], "position", folder=folder
    )
    return numbered_df.select("position", POSITION, LABEL, CODE).orderBy("position")


def non_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw release rows that have at least one non-missing value."""
    non_empty_df = columns.drop_empty_rows(
        read_release(spark, data_dir), ignore=[POSITION]
    )
    return columns.nans_to_null(non_empty_df)


def renamed_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw release with its columns renamed to match the model."""
    return columns.nans_to_null(records.with_model_names(read_release(spark, data_dir)))


def integer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the eight numeric columns to integers, filling missing values with 0."""
    renamed_df = records.with_model_names(read_release(spark, data_dir))
    return columns.cast_to_bigint(
        columns.select_existing_columns(renamed_df, [POSITION, *NUMERIC_COLUMNS]),
        NUMERIC_COLUMNS,
    )


def record_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the location columns of each cleaned record. Fails if any column is missing."""
    return columns.select_required_columns(
        clean_records(spark, data_dir), [POSITION, *LOCATION]
    )


def record_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fact table columns that are present in the cleaned release."""
    return columns.select_existing_columns(
        clean_records(spark, data_dir), [POSITION, *FACTS.columns]
    )


def record_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location id (never null) assigned to each cleaned record in an initial load."""
    clean_df = clean_records(spark, data_dir)
    joined_df = star.with_location_id(clean_df, star.build_locations(clean_df))
    return joined_df.select(POSITION, CODE, LOCATION_ID)


def record_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cleaned record's fact id to its source position, for lineage."""
    positions_df = records.normalize_records(read_release(spark, data_dir)).select(
        POSITION
    )
    return add_row_numbers(positions_df, [POSITION], FACT_ID)


def latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest submission per code, which supplies the institution's attributes."""
    return star.get_latest_submissions(clean_records(spark, data_dir))
