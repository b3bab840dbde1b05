"""Entity resolution for schools across code and name changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from aulario.analytics.trends import filter_dated_rows
from aulario.concurrency import run_concurrently
from aulario.operators.components import connected_components
from aulario.operators.joins import lookup_join
from aulario.schema import CODE, NAME, YEAR
from aulario.scratch import materialize

_IDENTITY_COLUMNS = [NAME, "canton", "parroquia"]


def build_school_lineage(records: DataFrame) -> DataFrame:
    """Map each code to its school's canonical (lowest) code and total number of codes.

    Two codes belong to the same school if they ever shared a name, county and parish, or are
    transitively connected by such matches.
    """
    identities = _get_distinct_identities(records)
    linked_codes = _link_codes(identities)
    schools = linked_codes.groupBy("school").agg(
        F.min(CODE).alias("school_code"), count("*").alias("n_codes")
    )
    code_mapping = lookup_join(linked_codes, schools, ["school"], spread_by=CODE)
    return (
        identities.select(CODE)
        .distinct()
        .join(code_mapping, CODE, "left")
        .select(
            CODE,
            coalesce("school_code", CODE).alias("school_code"),
            coalesce("n_codes", lit(1)).alias("n_codes"),
        )
    )


def closures_net_of_recoding(records: DataFrame) -> DataFrame:
    """Count the codes and schools active in each year, and those last seen in that year.

    Closures can't be determined for the final year of data, so both closure counts are null there.
    """
    code_years, linked_codes = run_concurrently(
        records.sparkSession,
        lambda: materialize(filter_dated_rows(records).select(CODE, YEAR).distinct()),
        lambda: _link_codes(_get_distinct_identities(records)),
    )
    school_years = (
        code_years.join(linked_codes, CODE, "left")
        .select(coalesce("school", CODE).alias(CODE), YEAR)
        .distinct()
    )
    is_before_max_year = col(YEAR) < lit(code_years.agg(F.max(YEAR)).first()[0])

    def count_by_year(
        df: DataFrame, active_column: str, ended_column: str
    ) -> DataFrame:
        is_last = col(YEAR) == F.max(YEAR).over(Window.partitionBy(CODE))
        return (
            df.withColumn("is_last", is_last)
            .groupBy(YEAR)
            .agg(
                count("*").alias(active_column),
                when(is_before_max_year, count_if("is_last")).alias(ended_column),
            )
        )

    return (
        count_by_year(code_years, "active_codes", "codes_ended")
        .join(count_by_year(school_years, "active_schools", "schools_closed"), YEAR)
        .select(YEAR, "active_codes", "active_schools", "codes_ended", "schools_closed")
    )


def _get_distinct_identities(records: DataFrame) -> DataFrame:
    return materialize(
        records.filter(isnotnull(CODE)).select(CODE, *_IDENTITY_COLUMNS).distinct()
    )


def _link_codes(identities: DataFrame) -> DataFrame:
    """Assign a ``school`` component ID to each code that is linked to another code.

    Codes that share an identity are each linked to the lowest code in the group. This needs one
    edge per code, whereas pairwise edges would grow quadratically for a common placeholder name.
    """
    shared_identities = (
        identities.dropna()
        .groupBy(*_IDENTITY_COLUMNS)
        .agg(F.min(CODE).alias("lowest"), count("*").alias("n_codes"))
        .filter(col("n_codes") > 1)
    )
    edges = lookup_join(
        identities, shared_identities, _IDENTITY_COLUMNS, spread_by=CODE
    ).select(CODE, "lowest")
    return connected_components(edges).toDF(CODE, "school")
