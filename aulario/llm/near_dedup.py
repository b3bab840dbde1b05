"""Near-duplicate detection with MinHash and an LSH forest (Bawa, Condie and Ganesan, 2005).

Documents with identical shingle sets are collapsed into one *node*. Each tree sorts the nodes by a
slice of their signatures, and nodes that share its first few hashes form a *region* (an LSH bucket).
Search depth adapts to region size. In a small region, all pairs are candidates. In a hot
(oversized) region, a node is compared only with the neighbour sharing its longest prefix in any
tree, and with the lowest-ID node of its regions. Every candidate is verified on the full sets.

This usually connects a hot region into one component with two comparisons per node. Otherwise, an
exact prefix filter finds all remaining edges between its components, so hot regions lose no recall.
With the default config, two sets at 80% similarity share no region with probability 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from aulario.llm import arrays, shingles
from aulario.llm.frames import (
    WORD_PATTERN,
    row_key,
    set_aside,
    materialize_and_clean_shuffle,
    split_by_ids,
    text_or_empty,
)
from aulario.operators.components import connected_components
from aulario.operators.joins import lookup_join
from aulario.scratch import release

_LABEL_BITS = 10
# Hot regions are salted into partitions of about this many nodes to spread the sort across tasks.
_REGION_PART = 128
_CANDIDATE_JOIN_CONDITION = """
    a_component != b_component AND b_need <= a_need AND b_need <= a_room AND a_need <= b_room
"""


class LSHForestConfig(NamedTuple):
    """LSH forest settings. A region shares ``root_depth`` hashes and is hot above ``leaf_size`` nodes."""

    trees: int = 32
    root_depth: int = 5
    extra_depth: int = 3
    leaf_size: int = 8
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have at least ``percent`` Jaccard similarity.

    Each output row has ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its connected
    component) and ``kept``, which is true for exactly one row with that ID per component. Only
    ``doc_id`` and ``text`` are read. Texts that are null or have no words never match. Null IDs sort
    last, and rows with duplicate IDs are separate documents. Empty input returns an empty result.
    """
    return _compute_clusters(docs, width, percent, forest).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return the input rows that ``cluster_near_duplicates`` marks as ``kept``, unchanged."""
    duplicate_keys = materialize_and_clean_shuffle(
        _compute_clusters(docs, width, percent, forest)
        .filter("n_shingles > 0")
        .groupBy("key")
        .agg(F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay"))
        .filter(~col("all_stay"))
    )
    docs, restore = set_aside(docs)
    has_words = text_or_empty().rlike(WORD_PATTERN)
    affected_docs, unaffected_docs = split_by_ids(
        docs, duplicate_keys.select("key.doc_id"), has_words
    )
    distinct_docs = affected_docs.select("*", row_key()).dropDuplicates(["key"])
    retained_docs = distinct_docs.join(
        duplicate_keys.filter(~col("one_stays")), "key", "left_anti"
    )
    return restore(retained_docs).union(restore(unaffected_docs))


def _compute_clusters(
    docs: DataFrame, width: int, percent: int, forest: LSHForestConfig
) -> DataFrame:
    docs = docs.select("doc_id", row_key(), text_or_empty().alias("text"))
    sketches = materialize_and_clean_shuffle(
        docs.drop("doc_id")
        .mapInArrow(
            partial(_compute_lsh_keys, width, forest),
            """key struct<doc_id: bigint, text_hash: bigint>, size bigint, digest binary,
            region array<bigint>, path array<bigint>""",
        )
        .withColumn("row", monotonically_increasing_id())
    )
    node_by_digest = (
        sketches.filter("size > 0").groupBy("digest").agg(F.min("row").alias("node"))
    )
    doc_nodes = lookup_join(
        sketches.drop("region", "path"),
        node_by_digest,
        ["digest"],
        "left",
        spread_by="row",
    )
    doc_nodes = materialize_and_clean_shuffle(
        doc_nodes.select("key", "row", "size", coalesce("node", "row").alias("node"))
    )
    nodes = doc_nodes.filter("size > 0 AND row = node")

    leaves = _find_shared_leaves(sketches.join(nodes.select("row", "node"), "row"))
    release(sketches)
    texts = _fetch_node_texts(
        docs, nodes.join(leaves.select("node").distinct(), "node")
    )
    verify = partial(_verify_pairs, texts, width, percent)
    components = connected_components(verify(_generate_candidate_pairs(leaves, forest)))
    hot_leaves = leaves.filter(col("members") > forest.leaf_size)
    prefixes = _build_prefix_index(
        _find_unresolved_hot_regions(hot_leaves, components).join(texts, "node"),
        width,
        percent,
    )
    for find_candidates in (
        _find_best_candidate_pairs,
        _find_remaining_candidate_pairs,
    ):
        if prefixes.isEmpty():
            break
        pairs = materialize_and_clean_shuffle(
            find_candidates(
                *_build_prefix_join_sides(
                    _with_component(prefixes, components), percent
                )
            )
        )
        if not pairs.isEmpty():
            components = _merge_components(
                components, verify(pairs).select("a_component", "b_component")
            )

    doc_nodes = materialize_and_clean_shuffle(
        _with_component(doc_nodes, components).withColumn("doc_id", col("key.doc_id"))
    )
    representative = F.min(struct(isnull("doc_id"), "doc_id", "row"))
    representatives = doc_nodes.groupBy("component").agg(representative.alias("first"))
    return lookup_join(
        doc_nodes, representatives, ["component"], spread_by="row"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        (col("first.row") == col("row")).alias("kept"),
        "key",
    )


def _compute_lsh_keys(
    width: int, forest: LSHForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's ``region`` (signature prefix hash) and ``path`` (suffix) per tree."""
    depth = forest.root_depth + forest.extra_depth
    for chunk in arrays.iter_chunks(batches, shingles.CHUNK_BYTES):
        shingle_sets = shingles.compute_shingle_sets(chunk["text"], width)
        signatures = shingles.compute_minhash_signatures(
            shingle_sets, depth * forest.trees, forest.seed
        )
        signatures = arrays.mix64(signatures).reshape(
            depth, forest.trees, len(shingle_sets)
        )
        region = np.arange(forest.trees, dtype=np.uint64)[:, None]
        for level in signatures[: forest.root_depth]:
            region = arrays.mix64(region + level)
        path = np.zeros(region.shape, np.int64)
        for level in signatures[forest.root_depth :]:
            path = (path << _LABEL_BITS) + arrays.hash_to_shard(level, 2**_LABEL_BITS)
        to_list_array = partial(
            pa.ListArray.from_arrays, np.arange(len(shingle_sets) + 1) * forest.trees
        )
        yield pa.record_batch(
            {
                "key": chunk["key"].combine_chunks(),
                "size": [len(shingle_set) for shingle_set in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
                ],
                "region": to_list_array(region.T.ravel().view(np.int64)),
                "path": to_list_array(path.T.ravel()),
            }
        )


def _find_shared_leaves(nodes: DataFrame) -> DataFrame:
    """Return one row per node and tree, keeping only regions with multiple ``members``."""
    leaves = nodes.select("node", inline(arrays_zip("region", "path")))
    regions = materialize_and_clean_shuffle(
        leaves.groupBy("region")
        .agg(count("*").alias("members"), F.min("node").alias("first"))
        .filter("members > 1")
    )
    return materialize_and_clean_shuffle(
        lookup_join(leaves, regions, ["region"], spread_by="node")
    )


def _generate_candidate_pairs(leaves: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Generate distinct candidate node pairs (``a``, ``b``) from the LSH forest."""
    salt = pmod(xxhash64("node"), ceil(col("members") / _REGION_PART))
    region_window = Window.partitionBy("region", "part").orderBy("path", "node")
    leaf = struct("node", "path")
    offsets = [-1, *range(1, max(forest.leaf_size, 2))]
    with_neighbours = leaves.withColumns({"part": salt, "leaf": leaf}).withColumn(
        "around",
        array(*[lead("leaf", offset).over(region_window) for offset in offsets]),
    )
    is_hot = col("members") > forest.leaf_size
    neighbours = when(is_hot, F.slice("around", 1, 2)).otherwise(col("around"))
    candidates = with_neighbours.select("*", explode(neighbours).alias("other")).filter(
        "other IS NOT NULL"
    )

    path_xor = col("path").bitwiseXOR(col("other.path"))
    shifts = range(0, forest.extra_depth * _LABEL_BITS, _LABEL_BITS)
    common_prefix_len = sum(
        ((shiftright(path_xor, shift) == 0).cast("int") for shift in shifts), lit(0)
    )
    # Each small-region neighbour gets its own group, so all are kept. Hot-region neighbours share
    # one group, which keeps the one with the longest common prefix.
    best_candidates = candidates.groupBy("node", when(~is_hot, col("other.node"))).agg(
        F.max(struct(common_prefix_len, "other.node"))["node"].alias("deepest"),
        F.min("first").alias("first"),
    )
    pairs = best_candidates.select(
        "node", explode(array("deepest", "first")).alias("other")
    )
    pairs = pairs.select(least("node", "other"), greatest("node", "other")).toDF(
        "a", "b"
    )
    return materialize_and_clean_shuffle(pairs.filter("a < b").distinct())


def _fetch_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    nodes = materialize_and_clean_shuffle(nodes.select("key", "node"))
    matched_docs, _ = split_by_ids(docs, nodes.select("key.doc_id"))
    return materialize_and_clean_shuffle(
        matched_docs.dropDuplicates(["key"]).join(nodes, "key").select("node", "text")
    )


def _verify_pairs(
    texts: DataFrame, width: int, percent: int, pairs: DataFrame
) -> DataFrame:
    """Return the ``pairs`` whose full shingle sets meet the similarity threshold."""
    columns = pairs.columns

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, shingles.CHUNK_BYTES):
            sets_by_side = (
                shingles.compute_shingle_sets(chunk[text_col], width)
                for text_col in ("a_text", "text")
            )
            is_similar = [
                shingles.are_similar(left, right, percent)
                for left, right in zip(*sets_by_side)
            ]
            yield from chunk.select(columns).filter(is_similar).to_batches()

    with_a_text = lookup_join(pairs, texts.toDF("a", "a_text"), ["a"], spread_by="b")
    with_both_texts = lookup_join(
        with_a_text, texts.toDF("b", "text"), ["b"], spread_by="a"
    )
    return with_both_texts.mapInArrow(filter_similar, pairs.schema)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated node assignments."""
    merges = connected_components(edges)
    joined = lookup_join(
        components,
        merges.toDF("component", "into"),
        ["component"],
        "left",
        spread_by="node",
    )
    reassigned = joined.select("node", coalesce("into", "component").alias("component"))
    return materialize_and_clean_shuffle(reassigned.union(merges).distinct())


def _find_unresolved_hot_regions(
    hot_leaves: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the nodes in hot regions that still span multiple components."""
    hot_leaves = materialize_and_clean_shuffle(
        _with_component(hot_leaves.select("region", "node"), components)
    )
    unresolved_regions = (
        hot_leaves.groupBy("region")
        .agg(_has_multiple_values("component"))
        .filter("several")
    )
    members = lookup_join(
        hot_leaves, unresolved_regions, ["region"], "left_semi", spread_by="node"
    )
    return members.select("node", "component").distinct()


def _build_prefix_index(nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Build an inverted index of each node's rarest shingles for prefix filtering.

    With a node's shingles ordered rarest first, ``left`` counts the current one and those after it.
    Similar sets overlap in at least ``percent`` of each, so ``left`` is at least that large at their
    rarest shared shingle. Shingles found in only one component can't match across components and
    aren't counted.
    """

    def add_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, shingles.CHUNK_BYTES):
            shingle_sets = [
                hashes.view(np.int64)
                for hashes in shingles.compute_shingle_sets(chunk["text"], width)
            ]
            yield from chunk.drop_columns("text").append_column(
                "set", pa.array(shingle_sets)
            ).to_batches()

    shingle_sets = materialize_and_clean_shuffle(
        nodes.select("node", "component", "text").mapInArrow(
            add_shingle_sets, "node bigint, component bigint, set array<bigint>"
        )
    )
    postings = shingle_sets.select(
        "node", "component", size("set").cast("bigint").alias("size"), explode("set")
    ).withColumnRenamed("col", "shingle")
    shared_shingles = materialize_and_clean_shuffle(
        postings.groupBy("shingle")
        .agg(count("*").alias("uses"), _has_multiple_values("component"))
        .filter("several")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("uses"), "shingle")
    return materialize_and_clean_shuffle(
        lookup_join(postings, shared_shingles, ["shingle"], spread_by="node")
        .withColumn("left", row_number().over(frequency_window).cast("bigint"))
        .filter(100 * col("left") >= percent * col("size"))
        .select("shingle", "node", "size", "left")
    )


def _build_prefix_join_sides(
    prefixes: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the prefix postings for the larger (``a``) and smaller (``b``) set of a candidate pair.

    Sets of sizes m and n must share percent * (m + n) / (100 + percent) shingles. At their rarest
    shared shingle, each set's ``need`` (its scaled size) must therefore be at most the other's
    ``room`` (the largest scaled size it can still match).
    """
    max_scaled_size = (100 + percent) * col("left") - percent * col("size")
    postings = materialize_and_clean_shuffle(
        prefixes.select(
            "shingle", "node", "component", percent * col("size"), max_scaled_size
        )
    )
    larger = postings.toDF("shingle", "a", "a_component", "a_need", "a_room")
    smaller = postings.toDF("shingle", "b", "b_component", "b_need", "b_room")
    return larger, smaller.filter("b_room >= b_need")


def _find_best_candidate_pairs(larger: DataFrame, smaller: DataFrame) -> DataFrame:
    """Pair each node with the best posting for each of its shingles, if in a different component.

    The best posting maximizes ``b_room - b_need``. This yields at most one row per prefix shingle
    and finds most of the possible merges.
    """
    best_posting = F.max(
        struct(col("b_room") - col("b_need"), *smaller.drop("shingle").columns)
    )
    best_by_shingle = materialize_and_clean_shuffle(
        smaller.groupBy("shingle")
        .agg(best_posting.alias("best"))
        .select("shingle", "best.*")
    )
    candidates = lookup_join(larger, best_by_shingle, ["shingle"], spread_by="a")
    candidates = candidates.filter(
        "a_component != b_component AND b_need <= a_room AND a_need <= b_room"
    )
    return candidates.select("a", "a_component", "b_component", "b").distinct()


def _find_remaining_candidate_pairs(larger: DataFrame, smaller: DataFrame) -> DataFrame:
    """Return all cross-component pairs that pass the prefix filter.

    Nodes are joined to per-component summaries before individual members, so pairs within a
    component are never enumerated.
    """
    summaries = materialize_and_clean_shuffle(
        smaller.groupBy("shingle", "b_component").agg(
            F.min("b_need").alias("b_need"), F.max("b_room").alias("b_room")
        )
    )
    component_matches = (
        larger.join(summaries, "shingle")
        .filter(_CANDIDATE_JOIN_CONDITION)
        .drop("b_need", "b_room")
    )
    pairs = component_matches.join(smaller, ["shingle", "b_component"]).filter(
        _CANDIDATE_JOIN_CONDITION
    )
    return pairs.select("a", "a_component", "b_component", "b").distinct()


def _has_multiple_values(col_name: str) -> Column:
    return (F.min(col_name) != F.max(col_name)).alias("several")
