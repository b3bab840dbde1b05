"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from aulario.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BITMAP_WORDS = 2**20

_cleanup_lock = Lock()
_saved_cleanup_settings: dict[SparkSession, list[str]] = defaultdict(list)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def row_key() -> Column:
    """Return a join key that distinguishes rows with duplicate or null ids if their texts differ."""
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    return struct(col("doc_id").cast("bigint").alias("doc_id"), text_hash).alias("key")


def set_aside(
    docs: DataFrame,
    added_cols: Sequence[str] = (),
    used_cols: Sequence[str] = ("doc_id", "text"),
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Give an operator's pass-through columns temporary aliases to avoid name collisions.

    Also returns a function that restores the original names and appends ``added_cols``, which
    replace any input columns of the same names.
    """
    names = docs.columns
    aliases = [
        name if name.lower() in used_cols else f"_carried_{i}"
        for i, name in enumerate(names)
    ]
    alias_to_name = {
        alias: name
        for alias, name in zip(aliases, names)
        if name.lower() not in added_cols
    }

    def restore_columns(df: DataFrame) -> DataFrame:
        return df.select(
            *[col(alias).alias(name) for alias, name in alias_to_name.items()],
            *added_cols,
        )

    return docs.toDF(*aliases).select(*alias_to_name), restore_columns


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its upstream shuffle files, which are no longer needed."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df)


def split_by_ids(
    docs: DataFrame, ids: DataFrame, eligible: Column | bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into the ``eligible`` rows whose ``doc_id`` may be in ``ids``, and the rest.

    To avoid shuffling text, the ids are hashed into a broadcast bitmap of at most 2^20 words. The
    more ids there are, the more false positives the first DataFrame contains.
    """
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    word_index = pmod(shiftright(id_hash, 6), lit(_BITMAP_WORDS)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap = materialize_and_clean_shuffle(
        ids.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    )
    probed = docs.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_candidate = (zeroifnull("_bits").bitwiseAND(bit_mask) != 0) & eligible
    return tuple(
        probed.filter(condition).drop("_word", "_bits")
        for condition in (is_candidate, ~is_candidate)
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The last thread to exit restores the original setting."""
    with _cleanup_lock:
        _saved_cleanup_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_cleanup_settings[spark].pop())
