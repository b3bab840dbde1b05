from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from aulario.llm.mixing import apportion, cyclic_weights, apply_mix_plan, plan_mix
from tests.llm.corpus import (
    documents,
    generate_edge_case_docs,
    generate_words,
    words_of,
)
from tests.support import assert_same_rows, create_dataframe, get_query_plan, rows_of

_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def compute_redistributed_targets(sizes, weights, total, max_epochs=3):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = total - sum(capped.values())
        targets = {
            s: remaining * weight / sum(uncapped.values())
            for s, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, target in targets.items()
            if target > max_epochs * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_apportion_assigns_seats_by_highest_quotient(spark):
    rng, rows, expected = random.Random(8), [], []
    for group in range(150):
        votes = [
            rng.choice([0, 1, 3, 9, rng.randrange(10**6)]) for _ in range(1 + group % 9)
        ]
        total_seats, seats = rng.choice([0, 1, 2, 7, 300]), [0] * len(votes)
        for _ in range(total_seats if any(votes) else 0):
            seats[
                max(
                    range(len(votes)),
                    key=lambda p: Fraction(votes[p], 2 * seats[p] + 1),
                )
            ] += 1
        rows += [
            (group, party, vote_count, total_seats)
            for party, vote_count in enumerate(votes)
        ]
        expected += [
            (group, party, seat_count) for party, seat_count in enumerate(seats)
        ]
    parties_df = create_dataframe(
        spark, rows, "area int, party int, votes bigint, house bigint"
    )
    seats_df = apportion(parties_df, ["area"], "party", "votes", "house")
    assert_same_rows(rows_of(seats_df, "area", "party", "seats"), expected)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    counts = {"B": 200, "a": 3, "b": 40, "é": 25, "😀": 12, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [
        (i, " ".join(generate_words(rng, rng.randint(0, 90))), s)
        for i, s in enumerate(sources)
    ]
    return docs + [
        (1000, None, "empty"),
        (1001, " ".join(generate_words(rng, 3000)), "B"),
    ]


def test_plan_meets_source_targets_regardless_of_partitioning(
    spark, corpus, as_if_large
):
    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += len(words_of(text))
    weights = {"B": 1, "a": 2, "b": 3, "empty": 1, "é": 2, "😀": 3, None: 1}
    targets = compute_redistributed_targets(sizes, weights, sizes.total())
    assert targets["a"] == 3 * sizes["a"] and targets["B"] < sizes["B"]

    def collect_plan(df, seed):
        plan_df = plan_mix(
            df, cyclic_weights(df), block_words=8, shard_docs=16, seed=seed
        )
        assert not re.search("Python|Arrow|Pandas", get_query_plan(plan_df))
        return sorted(plan_df.collect())

    docs_df = create_dataframe(spark, corpus, _DOCS_SCHEMA)
    plan_rows = collect_plan(docs_df, seed=0)
    sampled_counts = Counter()
    assert [row[:3] for row in plan_rows] == corpus
    for row in plan_rows:
        assert (row.size, row.source_size) == (
            len(words_of(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 8 for source, target in targets.items()
    )
    assert (
        collect_plan(docs_df.repartition(7), seed=0)
        == plan_rows
        != collect_plan(docs_df, seed=1)
    )


def test_mix_contains_exactly_the_planned_words(spark, corpus):
    weights_df = create_dataframe(
        spark, [("B", 0.5), ("b", 0.7), ("a", 0.0)], "source string, weight double"
    )
    plan_df = plan_mix(
        create_dataframe(spark, corpus, _DOCS_SCHEMA), weights_df, budget=0.4
    )
    expected = []
    for row in plan_df.collect():
        words = words_of(row.text)
        extra_words = [
            word for start, end in row.extra_spans for word in words[start:end]
        ]
        copies = [words] * row.epochs + [extra_words] * bool(extra_words)
        assert sum(map(len, copies)) == row.taken and (
            row.source in ("B", "b") or not copies
        )
        expected += [
            (row.doc_id, epoch, len(c), " ".join(c)) for epoch, c in enumerate(copies)
        ]
    assert_same_rows(
        rows_of(apply_mix_plan(plan_df), "doc_id", "epoch", "taken", "text"), expected
    )


def test_single_source_mix_includes_each_nonempty_edge_case_row_once(spark):
    docs_df = documents(spark, generate_edge_case_docs()).withColumn(
        "source", lit(None).cast("string")
    )
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df), block_words=1)
    assert_same_rows(
        rows_of(apply_mix_plan(plan_df), "doc_id", "text", "taken", "shard"),
        [
            (*doc, len(words_of(doc[1])), "shard")
            for doc in generate_edge_case_docs()
            if words_of(doc[1])
        ],
    )
