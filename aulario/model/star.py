"""The three star schema tables and the transformations that build them from records.

Facts reference institutions, and institutions reference locations. Institutions keep only their
latest attributes (SCD type 1), so a school's past enrollment is attributed to its latest location.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aulario.concurrency import run_concurrently
from aulario.functions.numbers import stored_ratio
from aulario.operators.columns import select_existing_columns, select_required_columns
from aulario.operators.joins import lookup_join
from aulario.operators.numbering import (
    SORT_KEY,
    add_row_numbers,
    add_row_numbers_by_split,
)
from aulario.operators.ranking import latest_per_key
from aulario.schema import (
    ATTRIBUTES,
    CODE,
    COUNT_COLUMNS,
    FACT_ID,
    LABEL,
    LOCATION,
    LOCATION_ID,
    POSITION,
    RATIO,
    STUDENTS,
    TEACHERS,
)
from aulario.scratch import materialize


class StarSchema(NamedTuple):
    """The dimension and fact tables, in foreign key dependency order."""

    locations: DataFrame
    institutions: DataFrame
    facts: DataFrame

    def placed_institutions(self) -> DataFrame:
        """Inner join institutions to their locations."""
        return lookup_join(
            self.institutions, self.locations, [LOCATION_ID], spread_by=CODE
        )

    def flattened(self) -> DataFrame:
        """Denormalize the facts by inner joining them to institutions and locations."""
        joined_df = lookup_join(
            self.facts, self.institutions, [CODE], spread_by=FACT_ID
        )
        denormalized_df = lookup_join(
            joined_df, self.locations, [LOCATION_ID], spread_by=FACT_ID
        )
        return denormalized_df.select(
            *self.facts.columns, *ATTRIBUTES, LOCATION_ID, *LOCATION
        )


def build_star_schema(records: DataFrame) -> StarSchema:
    """Build and materialize all three tables so that validation and writing don't recompute them.

    Each table scans ``records`` separately, so materialize it first if it is expensive to compute.
    """

    def build_dimensions() -> tuple[DataFrame, DataFrame]:
        locations = build_locations(records)
        return locations, materialize(build_institutions(records, locations))

    dimensions, facts = run_concurrently(
        records.sparkSession, build_dimensions, lambda: build_facts(records)
    )
    return StarSchema(*dimensions, facts)


def get_first_seen_locations(records: DataFrame) -> DataFrame:
    """Return each distinct location with its first source position. Nulls compare as equal."""
    locations = select_required_columns(records, [*LOCATION, POSITION])
    return locations.groupBy(*LOCATION).agg(F.min(POSITION).alias(POSITION))


def assign_location_ids(first_seen_df: DataFrame, start: int = 1) -> DataFrame:
    return add_row_numbers(first_seen_df, [POSITION], LOCATION_ID, start).drop(POSITION)


def build_locations(records: DataFrame) -> DataFrame:
    """Build the location dimension, with ids assigned from 1 in order of first appearance."""
    return assign_location_ids(get_first_seen_locations(records))


def with_location_id(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the lowest matching location id using a null-safe join. Unmatched rows get null."""
    location_ids_df = locations.groupBy(*LOCATION).agg(
        F.min(LOCATION_ID).alias(LOCATION_ID)
    )
    return lookup_join(
        records, location_ids_df, LOCATION, "left", spread_by=POSITION, null_safe=True
    )


def get_latest_submissions(records: DataFrame) -> DataFrame:
    """Return the attributes and location from the latest record for each institution code."""
    submissions_df = select_required_columns(
        records, [CODE, LABEL, POSITION, *ATTRIBUTES, *LOCATION]
    )
    return latest_per_key(submissions_df, [CODE], LABEL, POSITION)


def build_institutions(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one row per institution code, with its latest attributes and location id."""
    latest_df = with_location_id(get_latest_submissions(records), locations)
    return latest_df.select(CODE, *ATTRIBUTES, LOCATION_ID)


def build_facts(records: DataFrame, start: int = 1) -> DataFrame:
    """Build one fact per record, numbered in source order.

    Only the student and teacher totals are required.
    """
    select_required_columns(records, [STUDENTS, TEACHERS])
    measures_df = select_existing_columns(
        records, [POSITION, SORT_KEY, CODE, LABEL, *COUNT_COLUMNS]
    )
    if SORT_KEY in measures_df.columns:
        return with_ratio(
            add_row_numbers_by_split(measures_df, POSITION, FACT_ID, start).drop(
                POSITION
            )
        )
    return with_ratio(
        add_row_numbers(measures_df, [POSITION], FACT_ID, start).drop(POSITION)
    )


def with_ratio(facts: DataFrame) -> DataFrame:
    return facts.withColumn(RATIO, stored_ratio(col(STUDENTS), col(TEACHERS)))
