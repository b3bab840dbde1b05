"""Incremental merges into a Parquet warehouse. Each is safe to rerun with the same input.

All merges take accepted records (``model.records.accepted``), never change an existing id, and
rewrite only the affected school years.

Trailing spaces beyond a column's length are truncated on write, but older rows may still have them.
Keys are therefore matched as received first, then truncated and retried only if there is no match.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    struct,
    substring,
    when,
)

from aulario.concurrency import run_concurrently
from aulario.functions.labels import label_to_period
from aulario.model import star
from aulario.model.star import StarSchema
from aulario.operators.columns import any_of, union_all
from aulario.operators.constraints import truncate_to_lengths
from aulario.operators.joins import join_null_safe, lookup_join
from aulario.operators.numbering import add_row_numbers
from aulario.operators.ranking import greatest_per_key
from aulario.schema import (
    ATTRIBUTES,
    CODE,
    COUNT_COLUMNS,
    FACT_ID,
    FACTS,
    INSTITUTIONS,
    LABEL,
    LOCATION,
    LOCATION_ID,
    LOCATIONS,
    POSITION,
    RATIO,
    TABLES,
    Table,
)
from aulario.scratch import materialize
from aulario.warehouse.stores import ParquetWarehouse

_RETURN = [CODE, LABEL]


def restore_snapshot(
    warehouse: ParquetWarehouse,
    snapshot: StarSchema,
    tables: Collection[Table] = TABLES,
) -> None:
    """Fill ``tables`` of a new warehouse from a snapshot, deriving the ratio that it lacks."""
    if warehouse.exists():
        raise ValueError("A snapshot can only be restored to a new warehouse")
    facts_df = star.with_ratio(snapshot.facts)
    facts_df = facts_df.withColumn(RATIO, col(RATIO).try_cast(FACTS.columns[RATIO]))
    dfs_by_table = dict(zip(TABLES, snapshot._replace(facts=facts_df)))
    writes = [partial(warehouse.append, table, dfs_by_table[table]) for table in tables]
    run_concurrently(facts_df.sparkSession, *writes)


def find_new_locations(
    existing_df: DataFrame, records: DataFrame, start: int
) -> DataFrame:
    """Return the records' locations missing from ``existing_df``, with ids in first-seen order."""
    locations_df = star.get_first_seen_locations(
        truncate_keys_unless_stored(records, existing_df, LOCATIONS, LOCATION)
    )
    return star.assign_location_ids(
        join_null_safe(locations_df, existing_df, LOCATION, "left_anti"), start
    )


def add_locations(warehouse: ParquetWarehouse, records: DataFrame) -> DataFrame:
    """Insert new locations and return the full dimension with an ``is_new`` flag."""
    existing_df = warehouse.read(LOCATIONS)
    max_id = get_max_id(existing_df, LOCATION_ID)
    warehouse.append(LOCATIONS, find_new_locations(existing_df, records, max_id + 1))
    return warehouse.read(LOCATIONS).withColumn("is_new", col(LOCATION_ID) > max_id)


def upsert_institutions(warehouse: ParquetWarehouse, records: DataFrame) -> DataFrame:
    """Insert new locations, then upsert each institution's latest attributes.

    Returns the full dimension with an ``action`` column: inserted, updated or unchanged.
    """
    add_locations(warehouse, records)
    values = struct(*ATTRIBUTES, LOCATION_ID)
    existing_df = warehouse.read(INSTITUTIONS)
    normalized_df = truncate_keys_unless_stored(
        records, existing_df, INSTITUTIONS, [CODE]
    )
    latest_df = get_latest_institutions(normalized_df, warehouse.read(LOCATIONS))
    warehouse.tables[INSTITUTIONS].replace(
        merge_institutions(existing_df, latest_df).drop("is_latest")
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("old") != values, "updated")
        .otherwise("unchanged")
    )
    before_df = existing_df.select(CODE, values.alias("old"))
    after_df = warehouse.read(INSTITUTIONS).join(before_df, CODE, "left")
    return after_df.withColumn("action", action).drop("old")


def merge_institutions(existing_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Merge institutions by code, preferring ``latest_df`` rows and flagging them ``is_latest``."""
    values = struct(*ATTRIBUTES, LOCATION_ID)
    before_df = existing_df.select(CODE, values.alias("old"))
    merged_df = before_df.join(
        latest_df.select(CODE, values.alias("new")), CODE, "full"
    )
    resolved = coalesce("new", "old")
    old = col("old")
    attributes = [
        when(resolved[name] == old[name], old[name])
        .otherwise(substring(resolved[name], 1, INSTITUTIONS.lengths[name]))
        .alias(name)
        for name in ATTRIBUTES
    ]
    is_latest = isnotnull("new").alias("is_latest")
    return merged_df.select(
        CODE, *attributes, resolved[LOCATION_ID].alias(LOCATION_ID), is_latest
    )


def append_new_years(warehouse: ParquetWarehouse, records: DataFrame) -> DataFrame:
    """Append facts for new school year labels, inserting missing institutions and locations first.

    Returns the appended facts with a ``new_institution`` flag.
    """
    snapshot = warehouse.star()
    labels_df = materialize(
        snapshot.facts.groupBy(LABEL).agg(F.max(FACT_ID).alias(FACT_ID))
    )
    max_id = get_max_id(labels_df, FACT_ID)
    normalized_df = truncate_keys_unless_stored(
        records.filter(col(LABEL).isNotNull()), labels_df, FACTS, [LABEL]
    )
    new_records_df = lookup_join(
        normalized_df, labels_df, [LABEL], "left_anti", spread_by=POSITION
    )
    new_records_df = materialize(
        truncate_keys_unless_stored(
            new_records_df, snapshot.institutions, INSTITUTIONS, [CODE]
        )
    )

    new_institutions_df = materialize(
        star.get_latest_submissions(new_records_df).join(
            snapshot.institutions, CODE, "left_anti"
        )
    )
    add_locations(warehouse, new_institutions_df)
    warehouse.append(
        INSTITUTIONS,
        get_latest_institutions(new_institutions_df, warehouse.read(LOCATIONS)),
    )
    warehouse.append(FACTS, star.build_facts(new_records_df, max_id + 1))

    appended_df = warehouse.read(FACTS).filter(col(FACT_ID) > max_id)
    flags_df = new_institutions_df.select(CODE, lit(True).alias("new_institution"))
    flagged_df = lookup_join(appended_df, flags_df, [CODE], "left", spread_by=FACT_ID)
    return flagged_df.select(*FACTS.columns, "new_institution").fillna(
        {"new_institution": False}
    )


def replace_year(warehouse: ParquetWarehouse, records: DataFrame, label: str) -> None:
    """Overwrite the facts for ``label`` with its records, or delete them if it has no records."""
    fact_table = warehouse.tables[FACTS]
    max_id = get_max_id(fact_table.read(), FACT_ID)
    revised_df = star.build_facts(records.filter(col(LABEL) == label), max_id + 1)
    label_variants = (label, label[: max(FACTS.lengths[LABEL], len(label.rstrip(" ")))])
    # A year's nonstandard labels share a partition, so overwriting one must preserve the others.
    periods = [label_to_period(label)]
    retained_df = fact_table.read(periods).filter(
        ~any_of(map(col(LABEL).eqNullSafe, label_variants))
    )
    fact_table.replace(
        retained_df.unionByName(truncate_to_lengths(revised_df, FACTS.lengths)), periods
    )


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the last reported update for each code and label, breaking ties by highest id."""
    return greatest_per_key(updates_df, _RETURN, ["reported_at", "update_id"])


def merge_corrections(warehouse: ParquetWarehouse, updates_df: DataFrame) -> DataFrame:
    """Upsert the latest update for each (code, label) key as the only fact row for that key.

    An existing key keeps its lowest id. Returns the full table with an ``action`` column: updated,
    inserted or kept.
    """
    fact_table = warehouse.tables[FACTS]
    max_id = get_max_id(fact_table.read(), FACT_ID)
    latest_df = materialize(
        get_latest_updates(
            updates_df.select(*_RETURN, "reported_at", "update_id", *COUNT_COLUMNS)
        )
    )
    periods = fact_table.partitions_of(latest_df)
    existing_df = fact_table.read(periods)
    latest_df = get_latest_updates(
        truncate_keys_unless_stored(
            latest_df, existing_df, FACTS, _RETURN, spread_by="update_id"
        )
    )

    min_ids_df = existing_df.groupBy(*_RETURN).agg(F.min(FACT_ID).alias(FACT_ID))
    joined_df = materialize(latest_df.join(min_ids_df, _RETURN, "left"))
    updated_df = joined_df.filter(col(FACT_ID).isNotNull())
    unmatched_df = joined_df.filter(col(FACT_ID).isNull()).drop(FACT_ID)
    inserted_df = add_row_numbers(unmatched_df, ["update_id"], FACT_ID, max_id + 1)
    corrected_df = star.with_ratio(updated_df.unionByName(inserted_df)).select(
        *FACTS.columns
    )
    unchanged_df = lookup_join(
        existing_df, joined_df.select(_RETURN), _RETURN, "left_anti", spread_by=FACT_ID
    )
    fact_table.replace(union_all([unchanged_df, corrected_df]), periods)

    actions_df = updated_df.select(FACT_ID, lit("updated").alias("action"))
    default_action = when(col(FACT_ID) > max_id, "inserted").otherwise("kept")
    after_df = fact_table.read().join(actions_df, FACT_ID, "left")
    return after_df.withColumn("action", coalesce("action", default_action))


def truncate_keys_unless_stored(
    records: DataFrame,
    existing_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    spread_by: str = POSITION,
) -> DataFrame:
    """Truncate ``keys`` to their lengths in ``table``, unless ``existing_df`` has them as is."""
    lengths = {key: table.lengths[key] for key in keys if key in table.lengths}
    exceeds_length = any_of(
        length(key) > max_length for key, max_length in lengths.items()
    )
    overlong_keys_df = (
        existing_df.filter(exceeds_length)
        .select(*keys, lit(True).alias("_uncut"))
        .distinct()
    )
    overlong_keys_df = materialize(overlong_keys_df)
    if overlong_keys_df.isEmpty():
        # Common case: let Spark eliminate the join instead of broadcasting an empty file each time.
        overlong_keys_df = overlong_keys_df.limit(0)
    joined_df = lookup_join(
        records, overlong_keys_df, keys, "left", spread_by=spread_by, null_safe=True
    )
    return joined_df.withColumns(
        {
            key: when(col("_uncut"), col(key)).otherwise(substring(key, 1, max_length))
            for key, max_length in lengths.items()
        }
    ).drop("_uncut")


def get_latest_institutions(records: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return each institution's latest attributes and lowest matching id in ``locations_df``."""
    return star.build_institutions(
        truncate_keys_unless_stored(records, locations_df, LOCATIONS, LOCATION),
        locations_df,
    )


def get_max_id(rows: DataFrame, name: str) -> int:
    """Return the maximum value of an id column, or 0 if there are no rows."""
    return rows.agg(coalesce(F.max(name), lit(0))).first()[0]
