"""Small extracts for analysts: filters, joins, national totals, rankings and ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc_nulls_first,
    desc_nulls_last,
    isnotnull,
)

from aulario.analytics.reports import REPORT_LABEL, TREND_PROVINCE, TREND_START, sums
from aulario.functions import numbers
from aulario.model.records import with_model_names
from aulario.operators.columns import cast_to_bigint
from aulario.operators.joins import lookup_join
from aulario.operators.numbering import add_row_numbers
from aulario.schema import (
    CODE,
    COUNT_COLUMNS,
    FACT_ID,
    LABEL,
    POSITION,
    PROVINCE,
    STUDENTS,
    TEACHERS,
)
from aulario.sources.datasets import read_release, read_snapshot


def facts_for_year(
    spark: SparkSession, data_dir: str, label: str = REPORT_LABEL
) -> DataFrame:
    """Return the stored facts whose school year exactly matches ``label``."""
    return _read_facts(spark, data_dir).filter(col(LABEL) == label)


def province_submissions(
    spark: SparkSession,
    data_dir: str,
    province: str = TREND_PROVINCE,
    start_label: str = TREND_START,
) -> DataFrame:
    """Return one province's release submissions from ``start_label`` onward, in string order."""
    submissions = with_model_names(read_release(spark, data_dir))
    filtered_df = submissions.filter(
        (col(PROVINCE) == province) & (col(LABEL) >= start_label)
    )
    return cast_to_bigint(
        filtered_df.select(POSITION, CODE, LABEL, *COUNT_COLUMNS), COUNT_COLUMNS
    )


def facts_with_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the facts to the institution dimension."""
    snapshot = read_snapshot(spark, data_dir)
    return lookup_join(snapshot.facts, snapshot.institutions, [CODE], spread_by=FACT_ID)


def facts_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the facts to the institution and location dimensions."""
    return read_snapshot(spark, data_dir).flattened()


def national_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum students and teachers per school year."""
    return _read_facts(spark, data_dir).groupBy(LABEL).agg(*sums([STUDENTS, TEACHERS]))


def national_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct institution codes per school year."""
    return (
        _read_facts(spark, data_dir)
        .groupBy(LABEL)
        .agg(count_distinct(CODE).alias("institutions"))
    )


def national_teacher_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of total students to total teachers per school year."""
    return _read_facts(spark, data_dir).groupBy(LABEL).agg(_aggregate_teacher_load())


def national_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of female students per school year."""
    return _read_facts(spark, data_dir).groupBy(LABEL).agg(_female_share())


def facts_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored facts by school year, descending, with nulls last."""
    return _read_facts(spark, data_dir).orderBy(desc_nulls_last(LABEL), FACT_ID)


def institutions_by_load(
    spark: SparkSession, data_dir: str, label: str = REPORT_LABEL
) -> DataFrame:
    """Rank one year's institutions by student-teacher ratio, descending.

    Institutions without teachers sort first.
    """
    facts = facts_for_year(spark, data_dir, label)
    return _rank_institutions(
        facts, _aggregate_teacher_load(), desc_nulls_first("ratio")
    )


def institutions_by_gender_share(
    spark: SparkSession, data_dir: str, label: str = REPORT_LABEL
) -> DataFrame:
    """Rank one year's institutions by percentage of female students, ascending.

    Institutions without students sort last.
    """
    facts = facts_for_year(spark, data_dir, label)
    return _rank_institutions(facts, _female_share(), asc_nulls_last("pct_mujeres"))


def fact_teacher_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's unrounded student-teacher ratio, or 0 without a positive teacher count."""
    return _select_facts_with_ratio(
        spark, data_dir, numbers.divide_or_zero(col(STUDENTS), col(TEACHERS))
    )


def fact_teacher_loads_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fact's ratio as the fact table stores it; the snapshot omits this column."""
    return _select_facts_with_ratio(
        spark, data_dir, numbers.stored_ratio(col(STUDENTS), col(TEACHERS))
    )


def fact_teacher_loads_nullable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's unrounded student-teacher ratio, or null if the teacher count is 0."""
    return _select_facts_with_ratio(
        spark, data_dir, numbers.divide_or_null(col(STUDENTS), col(TEACHERS))
    )


def fact_teacher_loads_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's student-teacher ratio, rounded as in the reports."""
    return _select_facts_with_ratio(
        spark, data_dir, numbers.rounded_ratio(col(STUDENTS), col(TEACHERS))
    )


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshot(spark, data_dir).facts


def _aggregate_teacher_load() -> Column:
    return numbers.rounded_ratio(F.sum(STUDENTS), F.sum(TEACHERS)).alias("ratio")


def _female_share() -> Column:
    return numbers.rounded_percent(F.sum("estudiantes_f"), F.sum(STUDENTS)).alias(
        "pct_mujeres"
    )


def _rank_institutions(facts: DataFrame, metric: Column, order_by: Column) -> DataFrame:
    metrics_by_code = facts.filter(isnotnull(CODE)).groupBy(CODE).agg(metric)
    return add_row_numbers(metrics_by_code, [order_by, CODE], "position").orderBy(
        "position"
    )


def _select_facts_with_ratio(
    spark: SparkSession, data_dir: str, ratio: Column
) -> DataFrame:
    facts = _read_facts(spark, data_dir)
    return facts.select(
        FACT_ID, STUDENTS, TEACHERS, ratio.cast("double").alias("ratio")
    )
