from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa

from aulario.llm import shingles
from aulario.llm.near_dedup import (
    LSHForestConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    id_order,
    generate_edge_case_docs,
    generate_words,
    with_extra_columns,
    words_of,
)
from tests.support import assert_same_rows, rows_of


def _shingles(text, width):
    words = words_of(text, lower=True)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def _brute_force(docs, width):
    """Return (document, shingle count, cluster ID, keep flag) tuples by comparing all pairs."""
    docs = sorted(docs, key=id_order)
    shingle_sets = [_shingles(text, width) for _, text in docs]
    roots = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc, len(shingle_sets[i]), docs[roots[i]][0], roots[i] == i)
        for i, doc in enumerate(docs)
    ]


def _assert_clusters(spark, docs, width, **options):
    expected = [(doc[0], *rest) for doc, *rest in _brute_force(docs, width)]
    clusters_df = cluster_near_duplicates(documents(spark, docs), width, **options)
    assert_same_rows(rows_of(clusters_df), expected)
    return expected


def test_clusters_edge_case_rows_and_pairs_at_jaccard_threshold(spark):
    words = [f"w{i}" for i in range(103)]
    at_threshold = [(3000, " ".join(words)), (3001, " ".join(words[:83]))]
    below_threshold = [(3002, " ".join(words[21:]))]
    expected = _assert_clusters(
        spark, generate_edge_case_docs() + at_threshold + below_threshold, width=4
    )
    assert {(3001, 80, 3000, False), (3002, 79, 3002, True)} <= set(expected)


def test_clusters_match_brute_force_with_oversized_buckets(spark, as_if_large):
    """Variants of one text share LSH buckets, but only some of them are near duplicates."""
    rng = random.Random(5)
    base_words = generate_words(rng, 120)
    variants = [
        apply_random_edits(rng, base_words, rng.randint(1, 4)) for _ in range(150)
    ]
    for _ in range(150):
        variants.append(
            apply_random_edits(rng, rng.choice(variants), rng.randint(2, 3))
        )
    docs = [(doc_id, " ".join(words)) for doc_id, words in enumerate(variants)]
    shallow_forest = LSHForestConfig(trees=16, root_depth=1, extra_depth=0, leaf_size=2)
    expected = _assert_clusters(spark, docs, width=5, forest=shallow_forest)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 270


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    deduped_df = drop_near_duplicates(documents(spark, generate_edge_case_docs()))
    expected = [
        doc
        for doc, *_, is_kept in _brute_force(generate_edge_case_docs(), 5)
        if is_kept
    ]
    assert_same_rows(rows_of(deduped_df), with_extra_columns(expected))


def test_minhash_match_rate_approximates_jaccard_similarity():
    words = [f"w{i}" for i in range(500)]
    shingle_sets = shingles.compute_shingle_sets(
        pa.array([" ".join(words[:450]), " ".join(words[50:])]), 1
    )
    signatures = shingles.compute_minhash_signatures(shingle_sets, 5 * 4000, seed=0)
    matches = signatures[:, 0] == signatures[:, 1]
    assert abs(matches.mean() - 0.8) < 0.01
    assert abs(matches.reshape(5, -1).all(axis=0).mean() - 0.8**5) < 0.025
