"""Fast approximate aggregations using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from aulario.functions.sketches import distinct_sketch, sketch_key
from aulario.schema import CODE, LABEL, PROVINCE, STUDENTS, TEACHERS

# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def code_sketches(records: DataFrame) -> DataFrame:
    """Compute the record count and an HLL ``sketch`` of codes for each province and label."""
    return (
        records.dropna(subset=[CODE, LABEL])
        .groupBy(PROVINCE, LABEL)
        .agg(
            count("*").alias("n_rows"),
            distinct_sketch(sketch_key(col(CODE))).alias("sketch"),
        )
    )


def estimate_active_institutions(sketches: DataFrame) -> DataFrame:
    """Estimate per-label and cumulative distinct code counts by province from ``code_sketches``."""
    cumulative_window = Window.partitionBy(PROVINCE).orderBy(LABEL)
    return sketches.select(
        PROVINCE,
        LABEL,
        "n_rows",
        hll_sketch_estimate("sketch").alias("active"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "seen_so_far"
        ),
    )


def estimate_teacher_load_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of fact-level student-teacher ratios for each label."""
    ratio = col(STUDENTS) / col(TEACHERS)
    quantiles = percentile_approx(ratio, [p / 100 for p in percentiles], _RANK_ACCURACY)
    ratio_by_percentile = map_from_arrays(lit(list(percentiles)), quantiles)
    return (
        facts.filter((col(TEACHERS) > 0) & col(STUDENTS).isNotNull())
        .groupBy(LABEL)
        .agg(count("*").alias("n_facts"), ratio_by_percentile.alias("ratios"))
        .select(LABEL, "n_facts", explode("ratios").alias("percentile", "ratio"))
        .select(LABEL, "percentile", "n_facts", "ratio")
    )
