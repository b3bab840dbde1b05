"""Enrollment trends by province and by institution.

Only regular labels are included. Windows partitioned by code run over yearly totals, so each
partition holds one row per year regardless of how many facts the code has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    log,
    map_from_entries,
    row_number,
    sequence,
    struct,
    substring,
    try_element_at,
    when,
    zeroifnull,
)

from aulario.functions.labels import is_regular, start_year
from aulario.functions.numbers import divide_or_zero, rounded_percent, sum_or_zero
from aulario.model.star import StarSchema
from aulario.operators.regression import estimate_period_effects
from aulario.schema import CODE, LABEL, PROVINCE, STUDENTS, YEAR
from aulario.scratch import materialize


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null code and a regular label, and add the label's ``start_year``."""
    regular_df = df.filter(col(CODE).isNotNull() & is_regular(col(LABEL)))
    return regular_df.withColumn(YEAR, substring(LABEL, 1, 4).try_cast("int"))


def yearly_students(facts: DataFrame) -> DataFrame:
    """Sum ``students`` for each code and year that has facts, treating nulls as 0."""
    return (
        filter_dated_rows(facts)
        .groupBy(CODE, YEAR)
        .agg(sum_or_zero(STUDENTS).alias("students"))
    )


def code_year_window() -> WindowSpec:
    return Window.partitionBy(CODE).orderBy(YEAR)


def with_adjacent_years(yearly_df: DataFrame) -> DataFrame:
    """Add ``students_before`` (null if inactive last year) and ``goes_on`` (active next year)."""
    window, year = code_year_window(), col(YEAR)
    was_active = lag(year).over(window) == year - 1
    return yearly_df.withColumns(
        {
            "students_before": when(was_active, lag("students").over(window)),
            "goes_on": lead(year).over(window).eqNullSafe(year + 1),
        }
    )


def province_series(star: StarSchema) -> DataFrame:
    """Return institution and student counts by province and year, with year-over-year change."""
    metrics = struct(
        count("*").alias("institutions"), F.sum("students").alias("students")
    )
    totals_df = materialize(
        _yearly_students_with_province(star)
        .groupBy(PROVINCE, YEAR)
        .agg(metrics.alias("figures"))
    )
    first_year, last_year = _year_span(totals_df)
    by_year = map_from_entries(collect_list(struct(YEAR, "figures")))
    grid_df = (
        totals_df.groupBy(PROVINCE)
        .agg(by_year.alias("by_year"))
        .withColumn(YEAR, explode(sequence(first_year, last_year)))
    )

    def get_metric(name: str, year: Column) -> Column:
        return zeroifnull(try_element_at("by_year", year)[name])

    year = col(YEAR)
    students = get_metric("students", year)
    previous = when(year > first_year, get_metric("students", year - 1))
    return grid_df.select(
        PROVINCE,
        YEAR,
        get_metric("institutions", year).alias("institutions"),
        students.alias("students"),
        (students - previous).alias("students_change"),
        rounded_percent(students - previous, previous).alias("change_pct"),
    )


def openings_and_closures(star: StarSchema) -> DataFrame:
    """Count opened, closed and continuing codes by province and year, with enrollment changes.

    A reporting gap counts as a closure followed by an opening.
    """
    students = col("students")
    previous = col("students_before")
    is_opening = previous.isNull()
    is_closure = ~col("goes_on")
    counts_df = materialize(
        with_adjacent_years(_yearly_students_with_province(star))
        .groupBy(PROVINCE, YEAR)
        .agg(
            count_if(is_opening).alias("opened"),
            count_if(is_closure).alias("closed"),
            count(previous).alias("continued"),
            F.sum(when(is_opening, students)).alias("students_gained"),
            F.sum(when(is_closure, students)).alias("students_lost"),
            F.sum(students - previous).alias("students_shift"),
        )
    )
    first_year, last_year = _year_span(counts_df)
    # Attribute each closure to the year after the code was last active.
    closures_df = counts_df.filter(col("closed") > 0).select(
        PROVINCE, (col(YEAR) + 1).alias(YEAR), "closed", "students_lost"
    )
    return (
        counts_df.drop("closed", "students_lost")
        .unionByName(closures_df, allowMissingColumns=True)
        .filter(col(YEAR).between(first_year + 1, last_year))
        .groupBy(PROVINCE, YEAR)
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in counts_df.drop(PROVINCE, YEAR).columns
            ]
        )
    )


def reporting_spells(facts: DataFrame) -> DataFrame:
    """Return each code's runs of consecutive years, classified as resumed, open or closed."""
    spell_window = Window.partitionBy(CODE).orderBy("first_year")
    end_status = (
        when(lead("first_year").over(spell_window).isNotNull(), "resumed")
        .when(col("last_year") == _last_year(facts), "open")
        .otherwise("closed")
    )
    return (
        _with_run_id(yearly_students(facts))
        .groupBy(CODE, "run")
        .agg(F.min(YEAR).alias("first_year"), F.max(YEAR).alias("last_year"))
        .select(
            CODE,
            row_number().over(spell_window).alias("spell_no"),
            "first_year",
            "last_year",
            end_status.alias("ending"),
        )
    )


def find_enrollment_declines(facts: DataFrame, min_years: int = 3) -> DataFrame:
    """Find runs in which a code's enrollment fell for at least ``min_years`` consecutive years."""
    declines_df = with_adjacent_years(yearly_students(facts)).filter(
        "students < students_before"
    )
    return (
        _with_run_id(declines_df)
        .groupBy(CODE, "run")
        .agg(
            (F.min(YEAR) - 1).alias("from_year"),
            F.max(YEAR).alias("to_year"),
            count("*").cast("int").alias("falls"),
            F.max("students_before").alias("students_from"),
            F.min("students").alias("students_to"),
        )
        .filter(col("falls") >= min_years)
        .drop("run")
    )


def find_enrollment_outliers(
    facts: DataFrame, factor: float = 4, min_years: int = 3
) -> DataFrame:
    """Find years in which a code's enrollment is at least ``factor``-fold off its median."""
    code_window = Window.partitionBy(CODE)
    students = col("students")
    median = col("median_students")
    direction = when(students >= median * factor, "high").when(
        students * factor <= median, "low"
    )
    return (
        yearly_students(facts)
        .withColumns(
            {
                "median_students": F.median(students).over(code_window),
                "n_years": count("*").over(code_window),
            }
        )
        .withColumn("direction", direction)
        .filter((col("n_years") >= min_years) & (median > 0) & isnotnull("direction"))
        .drop("n_years")
    )


def forecast(facts: DataFrame) -> DataFrame:
    """Forecast next year's enrollment by linear regression per code active in the latest year."""
    # Use exact sums: ``regr_slope`` loses a small slope to rounding when one year's value is huge.
    x, y = col(YEAR) - 2000, col("students")
    n, sx, sy, sxx, sxy = (
        F.sum(term).cast("decimal(19,0)") for term in (lit(1), x, y, x * x, x * y)
    )
    slope = divide_or_zero(
        (n * sxy - sx * sy).cast("double"), (n * sxx - sx * sx).cast("double")
    )
    next_year = F.max(YEAR) + 1
    projected = avg("students") + slope * (next_year - avg(YEAR))
    return (
        yearly_students(facts)
        .groupBy(CODE)
        .agg(
            count("*").cast("int").alias("n_years"),
            slope.alias("slope"),
            next_year.alias("forecast_year"),
            greatest(projected, lit(0.0)).alias("forecast"),
        )
        .filter(col("forecast_year") == _last_year(facts) + 1)
    )


def like_for_like_index(facts: DataFrame) -> DataFrame:
    """Compute an enrollment index (first year = 100) that controls for openings and closures.

    The index is the year effect in a regression of log enrollment on code and year fixed effects.
    """
    enrolled_df = yearly_students(facts).filter(col("students") > 0)
    return estimate_period_effects(enrolled_df, CODE, YEAR, log("students")).select(
        YEAR,
        col("n").alias("institutions"),
        (100 * exp("effect")).alias("enrollment_index"),
    )


def _yearly_students_with_province(star: StarSchema) -> DataFrame:
    return yearly_students(star.facts).join(
        star.placed_institutions().select(CODE, PROVINCE), CODE
    )


def _with_run_id(yearly_df: DataFrame) -> DataFrame:
    """Add ``run``, an ID shared by a code's consecutive years (gaps and islands)."""
    return yearly_df.withColumn(
        "run", col(YEAR) - row_number().over(code_year_window())
    )


def _last_year(facts: DataFrame) -> Column:
    labels_df = facts.filter(isnotnull(CODE)).select(LABEL).distinct()
    return labels_df.agg(F.max(start_year(col(LABEL)))).scalar()


def _year_span(df: DataFrame) -> tuple[Column, Column]:
    first_year, last_year = df.agg(F.min(YEAR), F.max(YEAR)).first()
    return lit(first_year).cast("int"), lit(last_year).cast("int")
