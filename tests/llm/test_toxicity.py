from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aulario.llm.segments import GumbelDistribution, find_maximal_segments
from aulario.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_edge_case_docs,
    generate_words,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_dataframe, rows_of

_LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults used as toxic terms.
_INSULTS = ["grobwit", "snarlpox", "snarlpoxy", "blug"]


def _brute_force_segments(scores, start, end):
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if (score := sum(scores[a:b])) <= 0:
        return []
    before = _brute_force_segments(scores, start, a)
    after = _brute_force_segments(scores, b, end)
    return [*before, (a, b, score), *after]


@settings(max_examples=500)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(scores) == _brute_force_segments(
        scores, 0, len(scores)
    )


def test_gumbel_fit_predicts_tail_probability_of_max_score():
    scores = np.array([1.0, -1.0])
    probs = np.array([0.25, 0.75])
    sequences = np.random.default_rng(1).choice(scores, (1500, 400), p=probs).tolist()
    max_scores = np.array(
        [
            max(segment.score for segment in find_maximal_segments(seq))
            for seq in sequences
        ]
    )
    gumbel = GumbelDistribution.fit(scores, probs, max_scores, [400] * len(max_scores))
    assert gumbel.decay == pytest.approx(np.log(3))
    predicted = 1 - np.exp(-np.exp(-gumbel.surprise(6.5, 400)))
    assert (max_scores > 6.5).mean() == pytest.approx(predicted, rel=0.3)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(2)
    docs = []
    labels = [(None, 1), (1, None), (0, 0), (9999, 1)]
    for doc_id in range(300):
        words = generate_words(rng, rng.randint(30, 200))
        for _ in range(3 if doc_id % 6 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(_INSULTS))
        docs.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % 6 == 0)))
    spam_words = ["harmless", *generate_words(rng, 400), *_INSULTS]
    docs += [
        (doc_id, " ".join(apply_random_edits(rng, spam_words, 1)))
        for doc_id in range(300, 400)
    ]
    return docs, labels + [(doc_id, 1) for doc_id in range(300, 400)]


@pytest.fixture(scope="module")
def model(spark, training):
    docs, labels = training
    return fit_toxicity(
        documents(spark, docs + [(5, None)]),
        create_dataframe(spark, labels, _LABELS_SCHEMA),
    )


def test_toxic_near_duplicates_do_not_add_benign_terms_to_model(model):
    assert set(_INSULTS) <= set(model.terms.to_pylist())
    assert "harmless" not in model.terms.to_pylist()


def test_learns_only_stems_shared_by_multiple_toxic_words(model):
    assert {"snarl-", "grobw-"} & set(model.terms.to_pylist()) == {"snarl-"}


def test_finds_all_toxic_passages_in_long_text(spark, model):
    words = ["plain"] * 30_000
    words[100:103] = ["Grobwit,", "you", "BLUG!"]
    words[-2:] = ["snarlpoxes", "blug"]
    row = score_toxicity(documents(spark, [(1, " ".join(words))]), model).first()
    assert row.score > 0.9
    assert [(passage.start, passage.end) for passage in row.passages] == [
        (100, 103),
        (29_998, 30_000),
    ]
    assert all(passage.e_value < 0.05 for passage in row.passages)


def test_drops_toxic_rows_and_preserves_edge_case_rows(spark, model):
    docs_df = documents(
        spark,
        generate_edge_case_docs()
        + [(2000, "blug grobwit"), (None, "what a snarlpox blug")],
    )
    assert_same_rows(
        rows_of(drop_toxic(docs_df, model)),
        with_extra_columns(generate_edge_case_docs()),
    )


def test_no_documents_are_flagged_without_labels(spark, training):
    docs_df = documents(spark, training[0])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_dataframe(spark, [], _LABELS_SCHEMA))
    )
    assert all(0 < score < 0.5 for (score,) in rows_of(scored_df, "score"))
