"""Teacher load, gender balance and school size at a finer grain than the published reports.

Breakdowns that count or compare institutions pre-aggregate facts to one row per code and label.
This avoids join skew from codes with many facts and replaces distinct counts with row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    grouping,
    grouping_id,
    isnotnull,
    lit,
    rank,
    when,
)

from aulario.analytics.reports import sums
from aulario.functions.labels import is_regular
from aulario.functions.numbers import rounded_percent, rounded_ratio, sum_or_zero
from aulario.model.star import StarSchema
from aulario.operators import distributions
from aulario.operators.joins import join_null_safe
from aulario.operators.ranking import top_per_group
from aulario.schema import (
    CATEGORY_COLUMNS,
    CODE,
    COUNT_COLUMNS,
    LABEL,
    LEVEL,
    NAME,
    PLACE_NAMES,
    PROVINCE,
    STUDENTS,
    TEACHERS,
)

_GEO_LEVELS = ("country", "province", "canton", "parish")


def sum_counts_by_code_and_label(facts: DataFrame) -> DataFrame:
    """Sum the six count columns by code and label, treating nulls as 0."""
    return facts.groupBy(CODE, LABEL).agg(
        *[sum_or_zero(name).alias(name) for name in COUNT_COLUMNS]
    )


def get_latest_regular_label(facts: DataFrame) -> str | None:
    labels = facts.select(LABEL).distinct()
    return labels.agg(F.max(when(is_regular(col(LABEL)), col(LABEL)))).first()[0]


def teacher_load_rollup(star: StarSchema) -> DataFrame:
    """Compute the student-teacher ratio per label at country, province, county and parish level."""
    depth = len(PLACE_NAMES) - sum(grouping(name) for name in PLACE_NAMES)
    grouping_sets = [[LABEL, *PLACE_NAMES[:n]] for n in range(len(_GEO_LEVELS))]
    return (
        _get_totals_with_location(star)
        .groupBy(LABEL, *PLACE_NAMES)
        .agg(count("*").alias("institutions"), *sums([STUDENTS, TEACHERS]))
        .groupingSets(grouping_sets, LABEL, *PLACE_NAMES)
        .agg(
            lit(list(_GEO_LEVELS))[depth].alias("level"),
            *sums(["institutions", STUDENTS, TEACHERS]),
        )
        .select(LABEL, "level", *PLACE_NAMES, "institutions", STUDENTS, TEACHERS)
        .withColumn("ratio", rounded_ratio(col(STUDENTS), col(TEACHERS)))
    )


def overcrowded_schools(star: StarSchema, k: int = 10) -> DataFrame:
    """Return each province's top ``k`` institutions by student-teacher ratio in the latest year."""
    staffed = _get_staffed_institutions(star, get_latest_regular_label(star.facts))
    staffed = staffed.withColumn("ratio", col("students") / col("teachers"))
    province_ratios = staffed.groupBy(PROVINCE).agg(
        (F.sum("students") / F.sum("teachers")).alias("province_ratio")
    )
    top_schools = top_per_group(staffed, [PROVINCE], [desc("ratio"), CODE], k)
    return join_null_safe(top_schools, province_ratios, [PROVINCE]).select(
        PROVINCE,
        "position",
        LABEL,
        CODE,
        NAME,
        "students",
        "teachers",
        "ratio",
        "province_ratio",
    )


def teacher_shortfall(star: StarSchema, label: str, target_ratio: int) -> DataFrame:
    """Compute teacher shortfall and surplus by province at ``target_ratio`` students per teacher.

    Schools with no teachers are excluded, since that usually means the count was not reported.
    """
    shortfall = ceil(col("students") / target_ratio) - col("teachers")
    return (
        _get_staffed_institutions(star, label)
        .filter(col("students") > 0)
        .groupBy(PROVINCE)
        .agg(
            count("*").alias("institutions"),
            count_if(shortfall > 0).alias("over_target"),
            sum_or_zero(when(shortfall > 0, col("students"))).alias(
                "students_affected"
            ),
            sum_or_zero(when(shortfall > 0, shortfall)).alias("teachers_needed"),
            sum_or_zero(when(shortfall < 0, -shortfall)).alias("teachers_to_spare"),
        )
    )


def teacher_load_percentiles(star: StarSchema) -> DataFrame:
    """Compute exact percentiles of school student-teacher ratios by label, funding and area."""
    ratios = (
        sum_counts_by_code_and_label(star.facts)
        .filter(col(TEACHERS) > 0)
        .withColumn("load", col(STUDENTS) / col(TEACHERS))
        .join(star.institutions, CODE)
    )
    fractions = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    percentiles = distributions.compute_percentiles(
        ratios, [LABEL, "sostenimiento", "area"], "load", fractions
    )
    return percentiles.withColumnRenamed("n", "institutions")


def gender_gap_ranking(star: StarSchema) -> DataFrame:
    """Rank education levels by absolute gender gap within each label and province."""
    women = sum_or_zero("estudiantes_f")
    men = sum_or_zero("estudiantes_m")
    gap_window = Window.partitionBy(LABEL, PROVINCE).orderBy(
        F.abs("gap_points").desc_nulls_last()
    )
    return (
        star.flattened()
        .groupBy(LABEL, PROVINCE, LEVEL)
        .agg(
            women.alias("mujeres"),
            men.alias("hombres"),
            rounded_percent(women - men, F.sum(STUDENTS)).alias("gap_points"),
        )
        .withColumn("gap_rank", when(isnotnull("gap_points"), rank().over(gap_window)))
    )


def enrollment_cube(star: StarSchema) -> DataFrame:
    """Aggregate yearly metrics for every combination of funding type, area and education level.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with values 4, 2 and 1 respectively.
    """
    grouping_sets = [[LABEL]]
    for category in CATEGORY_COLUMNS:
        grouping_sets += [[*grouping_set, category] for grouping_set in grouping_sets]
    return (
        sum_counts_by_code_and_label(star.facts)
        .join(star.institutions, CODE)
        .groupBy(LABEL, *CATEGORY_COLUMNS)
        .agg(count("*").alias("institutions"), *sums(COUNT_COLUMNS))
        .groupingSets(grouping_sets, LABEL, *CATEGORY_COLUMNS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *sums(["institutions", STUDENTS, TEACHERS, "estudiantes_f", "docentes_f"]),
        )
        .select(
            LABEL,
            "rolled_up",
            *CATEGORY_COLUMNS,
            "institutions",
            col(STUDENTS).alias("students"),
            col(TEACHERS).alias("teachers"),
            rounded_percent(col("estudiantes_f"), col(STUDENTS)).alias(
                "pct_students_f"
            ),
            rounded_percent(col("docentes_f"), col(TEACHERS)).alias("pct_teachers_f"),
        )
    )


def enrollment_concentration(star: StarSchema) -> DataFrame:
    """Measure enrollment concentration across institutions by label and province."""
    enrollments = _get_totals_with_location(star).filter(col(STUDENTS) > 0)
    concentration = distributions.compute_concentration(
        enrollments, [LABEL, PROVINCE], STUDENTS
    )
    return concentration.withColumnsRenamed({"n": "institutions", "total": "students"})


def _get_staffed_institutions(star: StarSchema, label: str | None) -> DataFrame:
    """Return institutions with a known location and at least one teacher for ``label``."""
    return (
        star.facts.filter(col(LABEL) == label)
        .groupBy(CODE)
        .agg(sum_or_zero(STUDENTS).alias("students"), F.sum(TEACHERS).alias("teachers"))
        .filter(col("teachers") > 0)
        .join(star.placed_institutions(), CODE)
        .withColumn(LABEL, lit(label).cast("string"))
    )


def _get_totals_with_location(star: StarSchema) -> DataFrame:
    return sum_counts_by_code_and_label(star.facts).join(
        star.placed_institutions(), CODE
    )
