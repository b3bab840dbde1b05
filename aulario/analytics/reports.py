"""The three published reports: teacher load, gender share and enrollment trend.

Facts are pre-aggregated to one row per code before joining to institutions, which avoids join
skew. The trend report first filters facts to the province's codes. Sums ignore nulls, and nulls
sort as the greatest value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_first,
)

from aulario.functions.numbers import rounded_percent, rounded_ratio
from aulario.model.star import StarSchema
from aulario.operators.joins import can_broadcast, lookup_join
from aulario.schema import CODE, FACT_ID, LABEL, LEVEL, PROVINCE, STUDENTS, TEACHERS
from aulario.scratch import materialize, store_all

REPORT_LABEL = "2023-2024 Inicio"
TREND_PROVINCE = "LOJA"
TREND_START = "2015-2016 Inicio"


def sums(columns: Sequence[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def teacher_load(star: StarSchema, label: str = REPORT_LABEL) -> DataFrame:
    """Compute the student-teacher ratio by province for one school year, sorted descending."""
    agg_exprs = sums([STUDENTS, TEACHERS])
    ratio = rounded_ratio(col(STUDENTS), col(TEACHERS))
    return (
        _sum_by_code(star.facts, label, agg_exprs)
        .join(star.placed_institutions(), CODE)
        .groupBy(PROVINCE)
        .agg(*agg_exprs)
        .withColumn("ratio_estudiantes_por_docente", ratio)
        .orderBy(desc_nulls_first("ratio_estudiantes_por_docente"))
    )


def gender_share(star: StarSchema, label: str = REPORT_LABEL) -> DataFrame:
    """Compute gender counts and women's percentage of total enrollment by level, lowest first."""
    women = F.sum("estudiantes_f")
    return (
        _sum_by_code(
            star.facts, label, sums(["estudiantes_f", "estudiantes_m", STUDENTS])
        )
        .join(star.institutions, CODE)
        .groupBy(LEVEL)
        .agg(
            women.alias("mujeres"),
            F.sum("estudiantes_m").alias("hombres"),
            rounded_percent(women, F.sum(STUDENTS)).alias("pct_mujeres"),
        )
        .orderBy(asc_nulls_last("pct_mujeres"))
    )


def enrollment_trend(
    star: StarSchema, province: str = TREND_PROVINCE, start: str = TREND_START
) -> DataFrame:
    """Count reporting institutions and students in a province for each label from ``start`` onward.

    Labels are compared as strings. An institution's history is attributed to its current province.
    """
    institution_codes = (
        star.placed_institutions().filter(col(PROVINCE) == province).select(CODE)
    )
    recent_facts = star.facts.filter(col(LABEL) >= start)
    # Spark can't estimate the join's output size, so use all institution codes as an upper bound.
    if can_broadcast(star.institutions.select(CODE)):
        province_facts = recent_facts.join(
            broadcast(institution_codes), CODE, "left_semi"
        )
    else:
        province_facts = lookup_join(
            recent_facts,
            materialize(institution_codes),
            [CODE],
            "left_semi",
            spread_by=FACT_ID,
        )
    return (
        province_facts.groupBy(CODE, LABEL)
        .agg(*sums([STUDENTS]))
        .groupBy(LABEL)
        .agg(count("*").alias("instituciones_activas"), *sums([STUDENTS]))
        .orderBy(LABEL)
    )


def publish(
    star: StarSchema,
    output_dir: str,
    label: str = REPORT_LABEL,
    province: str = TREND_PROVINCE,
    start: str = TREND_START,
) -> dict[str, DataFrame]:
    """Write the three reports to ``output_dir``, preserving sort order, and return them by name."""
    return store_all(
        output_dir,
        teacher_load=teacher_load(star, label),
        gender_share=gender_share(star, label),
        trend=enrollment_trend(star, province, start),
    )


def _sum_by_code(
    facts: DataFrame, label: str, agg_exprs: Sequence[Column]
) -> DataFrame:
    return facts.filter(col(LABEL) == label).groupBy(CODE).agg(*agg_exprs)
