from __future__ import annotations

import re
from collections import defaultdict

from aulario.llm import exact_dedup
from tests.llm.corpus import (
    documents,
    id_order,
    generate_edge_case_docs,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_query_plan, rows_of


def _group_duplicates(docs):
    groups = defaultdict(list)
    for doc in sorted(docs, key=id_order):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", doc[1] or "")].append(doc)
    return groups.values()


def test_marks_every_row_and_keeps_one_per_duplicate_group(spark, as_if_large):
    docs = generate_edge_case_docs() + [
        (3000, "x" * 99 + "a"),
        (3001, "x" * 99 + "b"),
        (3002, "y" * 100),
    ]
    marked = exact_dedup.mark_exact_duplicates(documents(spark, docs))
    assert_same_rows(
        rows_of(marked, "doc_id", "text", "keep_id", "group_size", "kept", "digest"),
        [
            (*doc, group[0][0], len(group), index == 0, "digest")
            for group in _group_duplicates(docs)
            for index, doc in enumerate(group)
        ],
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(marked))


def test_drop_exact_duplicates_leaves_retained_rows_unchanged(spark):
    deduplicated = exact_dedup.drop_exact_duplicates(
        documents(spark, generate_edge_case_docs())
    )
    assert_same_rows(
        rows_of(deduplicated),
        with_extra_columns(
            group[0] for group in _group_duplicates(generate_edge_case_docs())
        ),
    )


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    texts = ["abcX", "abcY", "abdX", "abcXX", "z  z", "z\nz"]
    docs = documents(spark, enumerate(texts)).select("doc_id", "text")
    candidates, _ = exact_dedup._split_duplicate_candidates(docs, prefix_bytes=3)
    assert sorted(rows_of(candidates, "doc_id")) == [(0,), (1,), (4,), (5,)]
