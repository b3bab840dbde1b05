"""Repair a warehouse's dimensions to restore referential integrity without dropping facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, substring, when

from aulario.model import star
from aulario.model.star import StarSchema
from aulario.operators.joins import lookup_join
from aulario.schema import (
    ATTRIBUTES,
    CODE,
    INSTITUTIONS,
    LOCATION,
    LOCATION_ID,
    LOCATIONS,
    POSITION,
)
from aulario.scratch import materialize
from aulario.warehouse import loading, merges
from aulario.warehouse.stores import ParquetWarehouse


def repair_dimensions(warehouse: ParquetWarehouse, records: DataFrame) -> DataFrame:
    """Deduplicate locations, and backfill missing dimension rows from accepted ``records``.

    A code's *source* is its latest record. Returns every institution with its location and an
    ``action``:

    - ``repointed``: its location was a duplicate, so it now references the lowest id.
    - ``relocated``: its location was null or unknown, and was replaced with its source's location.
    - ``unlocated``: like ``relocated`` but with no source, so its location is null.
    - ``restored``: its code appeared only in the facts, and it was inserted from its source.
    - ``placeholder``: like ``restored`` but with no source, so every column but its code is null.
    - ``kept``: it needed no repair.

    Locations are inserted before the institutions are written and deduplicated afterwards, so an
    interrupted repair breaks no foreign keys and is safe to rerun. The facts are never modified.
    """
    existing = warehouse.star()
    status = materialize(_get_institution_status(existing))
    unresolved_codes = status.filter(isnull("lowest_id")).select(CODE)
    normalized = merges.truncate_keys_unless_stored(
        records, status, INSTITUTIONS, [CODE]
    )
    candidates = lookup_join(
        normalized,
        materialize(unresolved_codes),
        [CODE],
        "left_semi",
        spread_by=POSITION,
    )
    sources = materialize(star.get_latest_submissions(candidates))

    locations = merges.add_locations(warehouse, sources)
    repaired = materialize(
        _repair_institutions(status, merges.get_latest_institutions(sources, locations))
    )
    warehouse.tables[INSTITUTIONS].replace(repaired.drop("action"))
    warehouse.tables[LOCATIONS].replace(_deduplicate_locations(locations, LOCATION_ID))

    updated = warehouse.star()
    empty_star = StarSchema(*[df.limit(0) for df in updated])
    if violations := loading.violations(
        updated, empty_star, ("primary_key", "foreign_key")
    ):
        raise ValueError(f"Keys are still broken after the repair: {violations}")
    with_location = lookup_join(
        updated.institutions, updated.locations, [LOCATION_ID], "left", spread_by=CODE
    )
    actions = repaired.select(CODE, "action")
    return with_location.join(actions, CODE).select(
        *INSTITUTIONS.columns, *LOCATION, "action"
    )


def _deduplicate_locations(locations: DataFrame, id_alias: str) -> DataFrame:
    return locations.groupBy(*LOCATION).agg(F.min(LOCATION_ID).alias(id_alias))


def _get_institution_status(existing: StarSchema) -> DataFrame:
    """Return each institution or fact code with ``is_stored`` and its location's ``lowest_id``."""
    deduplicated = _deduplicate_locations(existing.locations, "lowest_id")
    id_mapping = lookup_join(
        existing.locations,
        deduplicated,
        LOCATION,
        spread_by=LOCATION_ID,
        null_safe=True,
    )
    id_mapping = materialize(id_mapping.drop(*LOCATION))
    with_lowest_id = lookup_join(
        existing.institutions, id_mapping, [LOCATION_ID], "left", spread_by=CODE
    )
    fact_codes = existing.facts.select(CODE).dropna().distinct()
    flagged = with_lowest_id.withColumn("is_stored", lit(True))
    return flagged.join(fact_codes, CODE, "full").fillna({"is_stored": False})


def _repair_institutions(status: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.select(CODE, struct(*ATTRIBUTES, LOCATION_ID).alias("source"))
    source = col("source")
    is_stored = col("is_stored")
    attributes = [
        when(is_stored, col(name))
        .otherwise(substring(source[name], 1, INSTITUTIONS.lengths[name]))
        .alias(name)
        for name in ATTRIBUTES
    ]
    action = (
        when(~is_stored, when(source.isNull(), "placeholder").otherwise("restored"))
        .when(
            isnull("lowest_id"),
            when(source.isNull(), "unlocated").otherwise("relocated"),
        )
        .when(col("lowest_id") != col(LOCATION_ID), "repointed")
        .otherwise("kept")
    )
    location_id = coalesce("lowest_id", source[LOCATION_ID]).alias(LOCATION_ID)
    joined = status.join(sources, CODE, "left")
    return joined.select(CODE, *attributes, location_id, action.alias("action"))
