"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from aulario.operators.columns import all_of
from aulario.session import get_shuffle_partitions

_SALT = "_salt"
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 32
_KEYS_PER_PARTITION = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping the join keys from ``left`` only."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, whose keys must be unique.

    If ``lookup_df`` is within the session's broadcast threshold, it is broadcast and ``df`` is not
    shuffled. Otherwise a shuffle join is used, and hot keys are salted by hashing ``spread_by``, a
    column that must vary within each key. ``how`` is inner or any left join type.
    """
    if not can_broadcast(lookup_df):
        df, lookup_df = _salt_hot_keys(df, lookup_df, keys, spread_by)
        keys = [*keys, _SALT]
    if null_safe:
        return join_null_safe(df, lookup_df, keys, how).drop(_SALT)
    return df.join(lookup_df, list(keys), how).drop(_SALT)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_in_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def split_hot_keys(df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with hot keys, which could skew a partition, and all other rows.

    Keys are identified by ``key_hash``. Sampling only affects which output a key's rows go to.
    """
    is_hot = key_hash.isin([value for value, _ in _sample_frequent_keys(df, key_hash)])
    return df.filter(is_hot), df.filter(~is_hot)


def _sample_frequent_keys(df: DataFrame, key_hash: Column) -> list[tuple[int, int]]:
    """Return the most frequent key hashes in a sample of ``df``, with their sample counts."""
    max_hot_keys = _KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("fingerprint"))
        .count()
        .filter(col("count") >= min(max_hot_keys, _MIN_SAMPLE_COUNT))
        .orderBy(desc("count"))
        .take(max_hot_keys)
    )


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``df`` and replicate their ``lookup_df`` rows for each salt value.

    Sampling only affects which keys are salted, not the join result. Up to four keys per shuffle
    partition are salted, so an unsalted key holds under a quarter of an average partition, or a
    few thousand rows. Each key's number of salts is proportional to its frequency.
    """
    salt_budget = _KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    # Cast to string so that equal keys of different integer widths hash the same on both sides.
    key_hash = xxhash64(*[col(key).cast("string") for key in keys])
    hot_key_counts = _sample_frequent_keys(df.select(*keys), key_hash)
    total_hot_count = sum(count for _, count in hot_key_counts)
    keys_by_num_salts = defaultdict(list)
    for key, count in hot_key_counts:
        keys_by_num_salts[
            2 ** (salt_budget * count // total_hot_count).bit_length()
        ].append(key)
    num_salts = coalesce(
        *[
            when(key_hash.isin(hot_keys), n)
            for n, hot_keys in keys_by_num_salts.items()
        ],
        lit(1),
    )
    return (
        df.withColumn(_SALT, pmod(F.hash(spread_by), num_salts)),
        lookup_df.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1))),
    )
