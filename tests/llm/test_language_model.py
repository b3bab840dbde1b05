from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from aulario.llm.language_model import SamplerConfig, score_texts
from aulario.llm.seating import sample_tables
from tests.llm.corpus import (
    documents,
    generate_edge_case_docs,
    generate_near_duplicate_pairs,
    measure_largest_group,
    words_of,
)
from tests.support import assert_same_rows, rows_of

_FAST_SAMPLER = SamplerConfig(burn_in=0, samples=2)


def _table_count_distribution(customers, rate, discount):
    """Return the exact probabilities of 1, 2, ... tables in the Chinese restaurant process."""
    log_weights = np.zeros(1)
    for num_seated in range(1, customers):
        existing_table = log_weights + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        log_weights = np.logaddexp(
            [*existing_table, -np.inf], [-np.inf, *(log_weights + np.log(rate))]
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


def test_table_counts_for_three_customers_match_partition_weights():
    tables = sample_tables(
        np.full(60_000, 3), np.full(60_000, 2.0), 0.5, np.random.default_rng(0)
    )
    weights = np.array([2 * 0.5 * 1.5, 3 * 2**2 * 0.5, 2**3])
    assert np.bincount(tables)[1:] / 60_000 == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("customers", [1, 40, 256, 257, 1500])
@pytest.mark.parametrize("rate", [0.01, 5.0, 80.0, 3000.0])
def test_table_counts_match_exact_distribution(customers, rate):
    pmf = _table_count_distribution(customers, rate, 0.75)
    counts = np.arange(1, customers + 1)
    mean = pmf @ counts
    std = math.sqrt(pmf @ (counts - mean) ** 2)
    sampler_args = np.full(4000, customers), np.full(4000, rate)
    samples = sample_tables(*sampler_args, 0.75, np.random.default_rng(0))
    assert samples.mean() == pytest.approx(mean, abs=0.2 * std + 0.01)
    assert samples.std() == pytest.approx(std, rel=0.2)


def test_counts_and_base_scores_match_brute_force(spark):
    docs = [
        (doc_id, [*words_of(text, lower=True), None])
        for doc_id, text in generate_edge_case_docs()
    ]
    train_mask = [doc_id is not None and doc_id % 3 != 0 for doc_id, _ in docs]
    counts = Counter(
        token
        for (_, tokens), is_train in zip(docs, train_mask)
        if is_train
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    scored_rows = rows_of(
        score_texts(
            documents(spark, generate_edge_case_docs()),
            col("doc_id") % 3 != 0,
            _FAST_SAMPLER,
            40_000,
        )
    )
    assert_same_rows(
        [row[:6] for row in scored_rows],
        [
            (
                doc_id,
                is_train,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
                sum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                ),
            )
            for (doc_id, tokens), is_train in zip(docs, train_mask)
        ],
    )
    assert all(
        -math.inf < score < 0 and perplexity > 1
        for *_, score, perplexity in scored_rows
    )


def test_probabilities_approximate_source_distribution(spark):
    """Texts cycle through the vocabulary, continuing after each word with probability 0.8."""
    rng = random.Random(4)
    vocab = [f"w{i}" for i in range(6)]
    texts = []
    for _ in range(1500):
        start, length = rng.randrange(6), 1 + int(math.log(rng.random(), 0.8))
        texts.append(" ".join(vocab[(start + offset) % 6] for offset in range(length)))
    eval_texts = ["w0 w1 w2 w3", "w3 w2 w1 w0", "", "?", "? ?", *vocab]
    docs_df = documents(spark, [*enumerate(texts), *enumerate(eval_texts, 5000)])
    scored_df = score_texts(docs_df, col("doc_id") < 5000, block_bytes=8000).filter(
        "doc_id >= 5000"
    )
    probs = {
        eval_texts[i - 5000]: 10**score
        for i, score in rows_of(scored_df, "doc_id", "score")
    }
    assert probs["w0 w1 w2 w3"] == pytest.approx(0.8**3 * 0.2 / 6, rel=0.2)
    assert probs["w3 w2 w1 w0"] < 1e-6
    assert sum(probs[word] for word in vocab) == pytest.approx(0.2, rel=0.1)
    assert 0 < probs["? ?"] < probs["?"] < probs[""] < 0.01


def test_unique_word_corpus_matches_closed_form_score(spark):
    """Each training token occurs once, so the table assignment is deterministic."""
    sampler = _FAST_SAMPLER._replace(discount=0.5, strength=2.0, parent_discount=0.25)
    docs_df = documents(spark, [(1, "a b"), (2, "A c")])
    oov_prob = (1 + 0.25 * 3) / 4 / (1 + 3)
    unigram_prob = 0.75 / (1 + 3) + oov_prob
    assert 3 * unigram_prob + oov_prob == 1
    bigram_prob = (0.5 + 2.5 * unigram_prob) / 3
    assert_same_rows(
        rows_of(score_texts(docs_df, col("doc_id") == 1, sampler), "doc_id", "score"),
        [
            (1, math.log10(bigram_prob**3)),
            (2, math.log10(bigram_prob * 2.5 * oov_prob / 3 * unigram_prob)),
        ],
    )


def test_all_tokens_are_unknown_without_training_rows(spark):
    scored_df = score_texts(
        documents(spark, [(1, "a b"), (2, None)]), lit(False), _FAST_SAMPLER
    )
    assert sorted(rows_of(scored_df)) == [
        (1, False, 3, 0, 0, 0.0, 0.0, 1.0),
        (2, False, 1, 0, 0, 0.0, 0.0, 1.0),
    ]


def test_scores_match_and_memory_is_bounded_when_blocks_exceed_fan_out(spark):
    def run_scoring():
        return score_texts(
            documents(spark, generate_near_duplicate_pairs()),
            lit(True),
            _FAST_SAMPLER,
            2000,
        )

    baseline_rows, baseline_size = measure_largest_group(spark, 512, run_scoring)
    low_fan_out_rows, max_group_size = measure_largest_group(spark, 20, run_scoring)
    assert sorted(low_fan_out_rows) == sorted(baseline_rows)
    assert max_group_size <= 2 * baseline_size
