"""Connected components by iterative graph contraction.

In each pass, every node picks the highest-ranked node among itself and its neighbours as its
representative, and edges are rewritten to connect representatives. Ranking by a reseeded hash
shrinks any graph by a constant factor in expectation (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020), so n nodes take O(log n) passes over successively smaller
graphs. Most passes rank by degree first, so a hub merges with all its neighbours in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from aulario.operators.joins import lookup_join
from aulario.scratch import materialize

_HASH_ONLY_EVERY = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by a member node.

    ``edges`` must have two non-null columns of the same type.
    """
    edges = materialize(_canonicalize_edges(edges.toDF("a", "b")))
    assignments = edges.toDF("node", "head")
    pass_no = 0
    while not edges.isEmpty():
        representatives = materialize(_heads(edges, pass_no))
        assignments = (
            _map_to_representatives(assignments, "head", "node", representatives)
            if pass_no
            else representatives
        )
        partly_mapped_edges = _map_to_representatives(edges, "a", "b", representatives)
        edges = materialize(
            _canonicalize_edges(
                _map_to_representatives(partly_mapped_edges, "b", "a", representatives)
            )
        )
        pass_no += 1
    return materialize(assignments.select("node", col("head").alias("component")))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _heads(edges: DataFrame, pass_no: int) -> DataFrame:
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    degree = count("*") if (pass_no + 1) % _HASH_ONLY_EVERY else lit(0)
    rank = struct(degree, xxhash64(lit(pass_no), "neighbour"), "neighbour")
    ranks = symmetric_edges.groupBy("neighbour").agg(rank.alias("rank"))
    candidates = lookup_join(
        symmetric_edges, ranks, ["neighbour"], spread_by="node"
    ).drop("neighbour")
    return (
        candidates.unionByName(ranks.withColumnRenamed("neighbour", "node"))
        .groupBy("node")
        .agg(F.max("rank")["neighbour"].alias("head"))
    )


def _map_to_representatives(
    pairs: DataFrame, node_col: str, other: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, if it has one."""
    mapping_df = representatives.select(
        col("node").alias(node_col), col("head").alias("_target")
    )
    joined_df = lookup_join(pairs, mapping_df, [node_col], "left", spread_by=other)
    return joined_df.select(other, coalesce("_target", node_col).alias(node_col))
