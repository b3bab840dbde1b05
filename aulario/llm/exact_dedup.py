"""Exact deduplication by progressive refinement, in built-in functions only.

Documents are grouped by length, then by a hash of their beginning, and only those that still have
company are hashed in full. The others are known to be unique and never enter a shuffle.

Texts are equal if they are identical once each run of ASCII white space is one space. A null text
is empty. Of equal texts exactly one row stays: that with the smallest id, a null id counting as
the largest, and any one of rows that share it. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    xxhash64,
)

from aulario.llm.frames import (
    set_aside,
    materialize_and_clean_shuffle,
    split_by_ids,
    text_or_empty,
)
from aulario.operators.joins import lookup_join

PREFIX_BYTES = 64


def normalized_text() -> Column:
    # A lone space is already right, and not matching it spares a replacement for each word.
    return regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def text_digest() -> Column:
    """The SHA-256 of the normalized text, in hexadecimal."""
    return sha2(normalized_text(), 256)


def mark_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES, keep_text: bool = True
) -> DataFrame:
    """All rows, with ``keep_id``, the id of the equal row that stays, ``group_size`` and ``kept``.

    These replace any input columns of the same names. Without ``keep_text``, no text is moved.
    """
    docs, restore = set_aside(docs, ("keep_id", "group_size", "kept"))
    suspects, unique = _split_duplicate_candidates(docs, prefix_bytes)
    text = col("text") if keep_text else lit("")
    suspects = materialize_and_clean_shuffle(
        suspects.withColumns(
            {
                "digest": text_digest(),
                "row": monotonically_increasing_id(),
                "text": text,
            }
        )
    )
    groups = suspects.groupBy("digest").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "row")).alias("first"),
        count("*").alias("group_size"),
    )
    judged = lookup_join(suspects, groups, ["digest"], spread_by="row").withColumns(
        {"keep_id": col("first.doc_id"), "kept": col("first.row") == col("row")}
    )
    alone = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1), "kept": lit(True)}
    )
    marked = restore(judged).union(restore(alone))
    return marked if keep_text else marked.drop("text")


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """The rows that stay, unchanged. Each task keeps one row of a group before the shuffle."""
    docs, restore = set_aside(docs)
    suspects, unique = _split_duplicate_candidates(docs, prefix_bytes)
    first = min_by(struct(*docs.columns), struct(isnull("doc_id"), "doc_id"))
    firsts = suspects.groupBy(text_digest()).agg(first.alias("first")).select("first.*")
    return restore(firsts).union(restore(unique))


def _split_duplicate_candidates(
    docs: DataFrame, prefix_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """The rows that must be hashed in full, and those that length or beginning prove unique."""
    content = docs.select("doc_id", normalized_text().cast("binary").alias("content"))
    survivors = materialize_and_clean_shuffle(
        content.select(
            "doc_id",
            length("content").alias("length"),
            xxhash64(substring("content", 1, prefix_bytes)).alias("prefix"),
            monotonically_increasing_id().alias("row"),
        )
    )
    for keys in (["length"], ["length", "prefix"]):
        shared = survivors.groupBy(*keys).count().filter("count > 1")
        survivors = materialize_and_clean_shuffle(
            lookup_join(survivors, shared, keys, "left_semi", spread_by="row")
        )
    return split_by_ids(docs, survivors)
