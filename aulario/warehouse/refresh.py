"""Refresh a whole warehouse from a release and publish it as plain Parquet tables.

Each refresh writes a full snapshot to its own folder, so a plain Parquet read of that folder
returns exactly the current rows. Readers of the previous snapshot are unaffected, and a refresh
that fails while writing leaves the catalog unchanged.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    isnull,
    length,
    lit,
    when,
    xxhash64,
)

from aulario.concurrency import run_concurrently
from aulario.model import records, star
from aulario.model.star import StarSchema
from aulario.operators.columns import conform_to_schema
from aulario.operators.joins import join_null_safe, split_hot_keys
from aulario.schema import (
    CODE,
    COUNT_COLUMNS,
    FACT_ID,
    FACTS,
    LABEL,
    LOCATION_ID,
    OPTIONAL_COLUMNS,
    POSITION,
    TABLES,
)
from aulario.scratch import materialize, scratch_scope, store
from aulario.sources.csv_files import read_csv_release
from aulario.warehouse import loading, merges
from aulario.warehouse.stores import CatalogWarehouse, Warehouse

_RETURN = [CODE, LABEL]


class RefreshResult(NamedTuple):
    """The published tables, the ``action`` for each changed (code, label), and the rejected rows.

    ``last_id`` is the maximum fact id before the refresh, so facts with higher ids are new.
    """

    warehouse: CatalogWarehouse
    changes: DataFrame
    set_aside: DataFrame
    last_id: int


def refresh_warehouse(
    spark: SparkSession,
    warehouse: Warehouse,
    release: DataFrame | str,
    folder: str,
    database: str,
) -> RefreshResult:
    """Merge ``release`` with ``warehouse``, write to a new ``folder`` and publish in ``database``.

    ``release`` is a DataFrame, or the path of CSV files that share a header and may contain quoted
    line breaks. New locations are inserted, and institutions are upserted with their latest
    attributes. The facts for a (code, label) key are replaced only if the release has different
    counts, and new ids continue from the current maximum, so a rerun changes no rows. ``database``
    may be the one that ``warehouse`` uses. If a new row violates a key constraint or a limit,
    ``LoadRefused`` is raised before any table is written. The changes and the rejected rows are
    saved in ``folder/audit``.
    """
    with scratch_scope(spark):
        if isinstance(release, str):
            release = read_csv_release(spark, release, multiline=True)
        existing = warehouse.star()
        fact_keys = materialize(_summarize_fact_keys(existing.facts))
        last_id = merges.get_max_id(fact_keys, FACT_ID)
        validated = materialize(records.validate_records(release))
        returns, rejected = run_concurrently(
            spark,
            lambda: _with_stored_keys(
                records.accepted(validated), existing.institutions, fact_keys
            ),
            lambda: store(records.set_aside(validated), f"{folder}/audit/set_aside"),
        )
        merged = materialize(_merge_returns(existing.facts, returns))
        changed = merged.filter("NOT is_stored")
        actions = changed.select(*_RETURN, "action").distinct()
        (locations, institutions), facts, changes = run_concurrently(
            spark,
            lambda: _build_dimensions(existing, returns),
            lambda: star.build_facts(changed, last_id + 1),
            lambda: store(actions, f"{folder}/audit/changes"),
        )
        incoming = StarSchema(
            locations, institutions.filter("is_latest").drop("is_latest"), facts
        )
        retained = StarSchema(
            existing.locations,
            institutions.filter("NOT is_latest").drop("is_latest"),
            merged.filter("is_stored").select(*existing.facts.columns),
        )
        if violations := loading.violations(incoming, retained):
            raise loading.LoadRefused(violations)
        refreshed = [
            old.unionByName(conform_to_schema(new, t.types))
            for t, old, new in zip(TABLES, retained, incoming)
        ]
        published = CatalogWarehouse.publish(StarSchema(*refreshed), database, folder)
        return RefreshResult(published, changes, rejected, last_id)


def find_changed_returns(facts: DataFrame, returns: DataFrame) -> DataFrame:
    """Find the (code, label) keys in ``returns`` whose counts differ from those in ``facts``.

    Rows are compared as multisets. The ``action`` is ``revised``, or ``added`` if the key has no
    facts. Both sides are counted in one aggregation, and partial aggregation before the shuffle
    keeps a code with many returns from overloading a task.
    """
    existing = facts.select(*_RETURN, *COUNT_COLUMNS, lit(True).alias("is_stored"))
    incoming = returns.select(*_RETURN, *COUNT_COLUMNS, lit(False).alias("is_stored"))
    old_count = count_if("is_stored")
    new_count = count_if(~col("is_stored"))
    return (
        existing.unionByName(incoming)
        .groupBy(*_RETURN, *COUNT_COLUMNS)
        .agg(old_count.alias("old"), new_count.alias("new"))
        .groupBy(*_RETURN)
        .agg(
            ((F.max("new") > 0) & bool_or(col("old") != col("new"))).alias("differs"),
            when(F.max("old") > 0, "revised").otherwise("added").alias("action"),
        )
        .filter("differs")
        .drop("differs")
    )


def _merge_returns(facts: DataFrame, returns: DataFrame) -> DataFrame:
    """Combine unchanged facts, flagged ``is_stored``, with changed returns and their ``action``.

    Rows are shuffled once by (code, label), then compared and filtered within each key. The few hot
    keys that would overload a task skip that shuffle and use ``find_changed_returns`` instead.
    """
    is_stored = col("is_stored")
    incoming = returns.select(
        POSITION, *_RETURN, *COUNT_COLUMNS, lit(False).alias("is_stored")
    )
    combined = facts.withColumn("is_stored", lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    hot, regular = split_hot_keys(combined, xxhash64(*_RETURN))
    hot = materialize(hot)
    changes = materialize(
        find_changed_returns(hot.filter(is_stored), hot.filter(~is_stored))
    )
    hot = join_null_safe(hot, broadcast(changes), _RETURN, "left")

    key_window = Window.partitionBy(*_RETURN)
    counts_window = Window.partitionBy(*_RETURN, *COUNT_COLUMNS)
    row_count_diff = F.sum(when(is_stored, -1).otherwise(1)).over(counts_window)
    has_changed = bool_or(~is_stored).over(key_window) & bool_or(
        col("surplus") != 0
    ).over(key_window)
    action = when(bool_or(is_stored).over(key_window), "revised").otherwise("added")
    regular = regular.repartition(*_RETURN).withColumn("surplus", row_count_diff)
    regular = regular.withColumn("action", when(has_changed, action)).drop("surplus")
    return regular.unionByName(hot).filter(is_stored == isnull("action"))


def _summarize_fact_keys(facts: DataFrame) -> DataFrame:
    """Return the over-length stored codes and labels with their maximum fact ids, in one scan.

    Keys within their length limit are grouped as null, so the result is usually a single row.
    """
    long_keys = [
        when(length(key) > FACTS.lengths[key], col(key)).alias(key) for key in _RETURN
    ]
    return facts.groupBy(*long_keys).agg(F.max(FACT_ID).alias(FACT_ID))


def _with_stored_keys(
    returns: DataFrame, institutions: DataFrame, fact_keys: DataFrame
) -> DataFrame:
    """Add missing count columns as null, and truncate keys unless already stored in full."""
    missing_cols = {
        name: lit(None).cast("int")
        for name in OPTIONAL_COLUMNS
        if name not in returns.columns
    }
    codes = institutions.select(CODE).union(fact_keys.select(CODE))
    normalized = merges.truncate_keys_unless_stored(
        returns.withColumns(missing_cols), codes, FACTS, [CODE]
    )
    return merges.truncate_keys_unless_stored(normalized, fact_keys, FACTS, [LABEL])


def _build_dimensions(
    existing: StarSchema, returns: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new locations, and all institutions with an ``is_latest`` flag."""
    last_id = merges.get_max_id(existing.locations, LOCATION_ID)
    new_locations = merges.find_new_locations(existing.locations, returns, last_id + 1)
    latest = merges.get_latest_institutions(
        returns, existing.locations.unionByName(new_locations)
    )
    return new_locations, materialize(
        merges.merge_institutions(existing.institutions, latest)
    )
