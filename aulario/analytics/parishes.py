"""Entity resolution for parishes: map every spelling to a canonical place.

Spellings that normalize to the same text under the same county code form one parish *name*. Two
names are merged into one *place* only if schools report first under one and then under the other.
String similarity alone is not enough, since parish and county names repeat across the country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    floor,
    greatest,
    isnotnull,
    lag,
    length,
    levenshtein,
    lit,
    max_by,
    nullifzero,
    struct,
    when,
)

from aulario.analytics.trends import code_year_window, filter_dated_rows
from aulario.functions.labels import start_year
from aulario.functions.text import folded
from aulario.operators.columns import any_of
from aulario.operators.components import connected_components
from aulario.operators.joins import lookup_join
from aulario.schema import CODE, LABEL, POSITION, STUDENTS, YEAR
from aulario.scratch import materialize

SPELLING_COLUMNS = ("cod_canton", "canton", "parroquia")

# Fuzzy matching allows one edit per this many characters, and always at least one edit.
_LETTERS_PER_EDIT = 6


def harmonize(records: DataFrame) -> DataFrame:
    """Map each parish spelling to its canonical ``place`` and that place's current spelling.

    ``relation`` compares the two spellings: ``current`` if identical, ``variant`` if they differ
    only in formatting or by a missing county, ``former`` for a retired name or county code, and
    ``misspelled`` for an incorrect name used alongside the correct one. A name seen in only one
    year that no school links to another becomes its own place and is marked ``unresolved``.
    """
    spellings = materialize(_summarize_spellings(records))
    names = materialize(_aggregate_by_name(spellings))
    edges = _find_renames(_find_dominant_transitions(records, spellings), names)
    names = names.join(
        connected_components(edges).toDF("name", "group"), "name", "left"
    )
    names = materialize(names.withColumn("group", coalesce("group", "name")))

    resolved_names = lookup_join(
        names, _resolve_current_names(names), ["group"], spread_by="name"
    )
    relation = (
        when(col("is_stray"), "unresolved")
        .when(struct(*SPELLING_COLUMNS) == col("current.usual"), "current")
        .when(col("name") == col("current.name"), "variant")
        .when(col("is_established"), "former")
        .otherwise("misspelled")
    )
    is_unresolved = expr("n_names = 1 AND first_year <=> last_year").alias("is_stray")
    places = resolved_names.select(
        "name", "current", is_unresolved, _is_established().alias("is_established")
    )
    return lookup_join(spellings, places, ["name"], spread_by="parroquia").select(
        *SPELLING_COLUMNS,
        "n_rows",
        "first_year",
        "last_year",
        col("current.name").alias("place"),
        *[
            col(f"current.usual.{column}").alias(f"place_{column}")
            for column in SPELLING_COLUMNS
        ],
        relation.alias("relation"),
    )


def place_series(records: DataFrame, places: DataFrame) -> DataFrame:
    """Count institutions and students by year for each place returned by ``harmonize``."""
    place_columns = ["place", *[f"place_{column}" for column in SPELLING_COLUMNS]]
    mapping = places.select(*SPELLING_COLUMNS, *place_columns)
    return (
        lookup_join(
            filter_dated_rows(records),
            mapping,
            SPELLING_COLUMNS,
            spread_by=POSITION,
            null_safe=True,
        )
        .groupBy(*place_columns, YEAR)
        .agg(
            count_distinct(CODE).alias("institutions"),
            F.sum(STUDENTS).alias("students"),
        )
    )


def _summarize_spellings(records: DataFrame) -> DataFrame:
    """Derive each spelling's ``name`` key, imputing missing county codes from matching names."""
    year = start_year(col(LABEL))
    spellings = (
        records.filter(isnotnull("parroquia"))
        .groupBy(*SPELLING_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
        )
        .withColumns(
            {"county": folded(col("canton")), "parish": folded(col("parroquia"))}
        )
    )
    county_code = nullifzero(col("cod_canton").try_cast("int"))
    frequency_key = when(
        county_code.isNotNull() & isnotnull("county"), struct("n_rows", county_code)
    )
    imputed_code = max_by(county_code, frequency_key).over(
        Window.partitionBy("county", "parish")
    )
    spellings = spellings.withColumn("number", coalesce(county_code, imputed_code))
    county_key = coalesce(col("number").cast("string"), "county", lit(""))
    return spellings.withColumn("name", concat_ws("/", county_key, "parish"))


def _aggregate_by_name(spellings: DataFrame) -> DataFrame:
    frequency_key = struct("n_rows", *SPELLING_COLUMNS)
    return spellings.groupBy("name", "parish").agg(
        F.max("number").alias("number"),
        max_by("county", frequency_key).alias("county"),
        max_by(struct(*SPELLING_COLUMNS), frequency_key).alias("usual"),
        F.sum("n_rows").alias("n_rows"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def _find_dominant_transitions(records: DataFrame, spellings: DataFrame) -> DataFrame:
    """Find each ``other`` name with at least half of a name's outgoing or incoming transitions.

    ``left`` and ``came`` count schools that switched to and from ``other``, and ``schools`` counts
    all that ever adopted the name.
    """
    observations = lookup_join(
        filter_dated_rows(records),
        spellings.select(*SPELLING_COLUMNS, "name"),
        SPELLING_COLUMNS,
        spread_by=POSITION,
        null_safe=True,
    )
    # Exclude years in which a code reports from multiple parishes, since they are ambiguous.
    unambiguous = (
        observations.groupBy(CODE, YEAR)
        .agg(F.min("name").alias("name"), F.max("name").alias("last_name"))
        .filter("name = last_name")
    )
    transitions = (
        unambiguous.withColumn("before", lag("name").over(code_year_window()))
        .filter("before IS DISTINCT FROM name")
        .selectExpr(
            "stack(2, before, name, 1, 0, name, before, 0, 1) AS (name, other, left, came)"
        )
        .filter("name IS NOT NULL")
        .groupBy("name", "other")
        .agg(F.sum("left").alias("left"), F.sum("came").alias("came"))
    )
    name_window = Window.partitionBy("name")
    is_dominant = any_of(
        (col(direction) > 0)
        & (2 * col(direction) >= F.sum(direction).over(name_window))
        for direction in ("left", "came")
    )
    return (
        transitions.withColumn("schools", F.sum("came").over(name_window))
        .filter("other IS NOT NULL")
        .withColumn("is_main", is_dominant)
        .filter("is_main")
    )


def _find_renames(transitions: DataFrame, names: DataFrame) -> DataFrame:
    """Return the transitions within a county that are name changes rather than relocations."""
    name_details = struct(*names.columns)
    other_names = names.select(col("name").alias("other"), name_details.alias("b"))
    pairs = lookup_join(
        transitions.join(names.select("name", name_details.alias("a")), "name"),
        other_names,
        ["other"],
        spread_by="name",
    )
    is_same_county = expr(
        "a.number = b.number OR a.county = b.county OR a.number IS NULL"
    )
    max_edits = greatest(lit(1), floor(length("b.parish") / _LETTERS_PER_EDIT))
    is_similar = levenshtein("a.parish", "b.parish") <= max_edits
    # A name is a data entry error only if most of its schools also used the other name, or used
    # this one temporarily. In a school's first or last year, only one transition is observable.
    is_misspelled = is_similar & expr("2 * greatest(left, came) > schools")
    is_round_trip = expr("2 * least(left, came) > schools OR schools = 1")
    is_transient = is_round_trip & expr("a.first_year = a.last_year")
    is_entry_error = (is_misspelled | is_transient) & expr(
        "a.parish = b.parish OR 4 * a.n_rows <= b.n_rows"
    )
    has_disjoint_years = expr(
        "a.last_year < b.first_year OR b.last_year < a.first_year"
    )
    # Keep one match per entry error, so an error in a relocation year can't merge two parishes.
    best_match = max_by("other", struct(is_similar, "left", "b.n_rows", "other")).alias(
        "other"
    )
    candidates = pairs.filter(is_same_county & (is_entry_error | has_disjoint_years))
    grouped_candidates = candidates.groupBy(
        "name", when(is_entry_error, None).otherwise(col("other"))
    )
    return grouped_candidates.agg(best_match).select("name", "other")


def _resolve_current_names(names: DataFrame) -> DataFrame:
    """Return each group's ``peak`` rows per year and its most recently used established name."""
    peaks = names.groupBy("group").agg(F.max(_rows_per_year()).alias("peak"))
    sort_key = struct(_is_established(), "last_year", "n_rows", "name")
    n_names = count("*").alias("n_names")
    return (
        lookup_join(names, peaks, ["group"], spread_by="name")
        .groupBy("group", "peak")
        .agg(max_by(struct("name", "usual"), sort_key).alias("current"), n_names)
    )


def _rows_per_year() -> Column:
    return expr("coalesce(n_rows / (last_year - first_year + 1), 0)")


def _is_established() -> Column:
    return 3 * _rows_per_year() > col("peak")
