"""Data quality checks for issues that violate no key or limit constraint but distort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from aulario.functions.numbers import sum_or_zero
from aulario.model.star import StarSchema
from aulario.operators.joins import lookup_join
from aulario.schema import (
    ATTRIBUTES,
    CODE,
    COUNT_COLUMNS,
    FACT_ID,
    LABEL,
    LOCATION,
    LOCATION_ID,
    POSITION,
    STUDENTS,
    TEACHERS,
)
from aulario.scratch import materialize


def find_inconsistent_totals(facts: DataFrame) -> DataFrame:
    """Find student and teacher counts that are negative, lack a gender split or don't add up."""
    measures = [
        struct(
            lit(measure).alias("measure"),
            col(f"{measure}_f").alias("women"),
            col(f"{measure}_m").alias("men"),
            col(f"total_{measure}").alias("total"),
        )
        for measure in ("estudiantes", "docentes")
    ]
    women = col("women")
    men = col("men")
    total = col("total")
    difference = total.cast("bigint") - women - men
    problem = (
        when(least(women, men, total) < 0, "negative")
        .when(
            (total > 0) & (zeroifnull(women) == 0) & (zeroifnull(men) == 0), "no_split"
        )
        .when(difference != 0, "mismatch")
    )
    return (
        facts.select(FACT_ID, inline(array(*measures)))
        .select(FACT_ID, "measure", problem.alias("problem"), women, men, total)
        .filter(col("problem").isNotNull())
        .withColumn("difference", difference)
    )


def find_duplicate_submissions(records: DataFrame) -> DataFrame:
    """Find duplicate (code, label) keys and summarize how their records differ."""
    valid_records = records.dropna(subset=[CODE, LABEL])
    key_columns = [CODE, LABEL]
    extra_students = F.sum(STUDENTS) - min_by(STUDENTS, POSITION)
    duplicates = materialize(
        valid_records.groupBy(*key_columns)
        .agg(count("*").alias("n_rows"), extra_students.alias("extra_students"))
        .withColumn(
            "is_latest", col(LABEL) == F.max(LABEL).over(Window.partitionBy(CODE))
        )
        .filter(col("n_rows") > 1)
    )
    # Filter to duplicate keys first to limit the cost of distinct counts over wide rows.
    versions = (
        lookup_join(
            valid_records,
            duplicates.select(key_columns),
            key_columns,
            "left_semi",
            spread_by=POSITION,
        )
        .groupBy(*key_columns)
        .agg(
            count_distinct(struct(*COUNT_COLUMNS)).alias("count_versions"),
            count_distinct(struct(*ATTRIBUTES, *LOCATION)).alias("attribute_versions"),
        )
    )
    return duplicates.join(versions, key_columns).select(
        *key_columns,
        "n_rows",
        "count_versions",
        "attribute_versions",
        "extra_students",
        "is_latest",
    )


def find_conflicting_place_names(records: DataFrame) -> DataFrame:
    """List the conflicting names for each province or county code, with the most frequent name."""
    key_columns = ["level", "place_code"]
    stack_args = "'provincia', cod_provincia, provincia, 'canton', cod_canton, canton"
    name_counts = materialize(
        records.selectExpr(f"stack(2, {stack_args}) AS (level, place_code, name)")
        .filter((col("place_code") != 0) & col("name").isNotNull())
        .groupBy(*key_columns, "name")
        .agg(count("*").alias("n_rows"))
    )
    most_frequent_name = min_by("name", struct(-col("n_rows"), "name"))
    conflicts = (
        name_counts.groupBy(*key_columns)
        .agg(most_frequent_name.alias("usual_name"), count("*").alias("n_names"))
        .filter(col("n_names") > 1)
        .drop("n_names")
    )
    return lookup_join(name_counts, conflicts, key_columns, spread_by="name")


def report_coverage(star: StarSchema) -> DataFrame:
    """Count facts and students by label and first failed institution or location lookup, if any."""
    institutions = star.institutions.select(
        CODE, LOCATION_ID, lit(True).alias("is_known")
    )
    locations = star.locations.select(LOCATION_ID, lit(True).alias("is_placed"))
    outcome = (
        when(isnull(CODE), "no_code")
        .when(isnull("is_known"), "unknown_institution")
        .when(isnull(LOCATION_ID), "no_location")
        .when(isnull("is_placed"), "unknown_location")
        .otherwise("reported")
    )
    enriched_facts = lookup_join(
        star.facts, institutions, [CODE], "left", spread_by=FACT_ID
    )
    return (
        lookup_join(enriched_facts, locations, [LOCATION_ID], "left", spread_by=FACT_ID)
        .groupBy(LABEL, outcome.alias("outcome"))
        .agg(count("*").alias("facts"), sum_or_zero(STUDENTS).alias("students"))
    )


def find_unused_locations(star: StarSchema) -> DataFrame:
    referenced_ids = star.institutions.select(LOCATION_ID).distinct()
    return star.locations.join(referenced_ids, LOCATION_ID, "left_anti")


def find_unused_institutions(star: StarSchema) -> DataFrame:
    return star.institutions.join(star.facts.select(CODE).distinct(), CODE, "left_anti")


def reconcile(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Find (code, label) keys whose row counts or totals differ between release and fact table."""

    def aggregate_totals(df: DataFrame, side: str) -> DataFrame:
        metrics = struct(
            count("*").alias("rows"),
            *[sum_or_zero(name).alias(name) for name in COUNT_COLUMNS],
        )
        return (
            df.dropna(subset=[CODE, LABEL])
            .groupBy(CODE, LABEL)
            .agg(metrics.alias(side))
        )

    status = (
        when(isnull("stored"), "only_release")
        .when(isnull("release"), "only_stored")
        .otherwise("changed")
    )
    output_columns = [
        col(side)[field].alias(f"{side}_{metric}")
        for metric, field in (
            ("rows", "rows"),
            ("students", STUDENTS),
            ("teachers", TEACHERS),
        )
        for side in ("release", "stored")
    ]
    return (
        aggregate_totals(records, "release")
        .join(aggregate_totals(facts, "stored"), [CODE, LABEL], "full")
        .filter(~col("release").eqNullSafe(col("stored")))
        .select(CODE, LABEL, status.alias("status"), *output_columns)
    )
