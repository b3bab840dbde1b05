"""Toxic passage detection using maximal-scoring segments of word log-odds.

Lexicon words are scored by their log-odds of appearing in a toxic versus a clean document, under a
Dirichlet prior; all other words incur a small penalty. A single scan finds every maximal segment
(see ``segments``), and an extreme value distribution determines which are significant for the text
length. Their surprisals are summed into a document-level evidence score, which a logistic function
maps to a probability. This detects a short insult in a long text without treating length itself as
evidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    concat,
    exp,
    explode,
    greatest,
    left,
    length,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from aulario.llm import arrays, shingles
from aulario.llm.frames import set_aside, materialize_and_clean_shuffle, text_or_empty
from aulario.llm.segments import GumbelDistribution, Segment, find_maximal_segments

_CHUNK_BYTES = 2**22
# Longer words also emit prefix stems of these lengths, so rare inflections share evidence.
_STEM_LENGTHS = (3, 5, 7)
_TERMS_PER_WORD = 1 + len(_STEM_LENGTHS)
_WORD_COST = 0.05
_MIN_LOG_ODDS = 0.5
# A passage is significant if its E-value (expected count in equally long clean text) is below this.
_SIGNIFICANCE = 0.05
_NUM_DEDUP_KEYS = 3

_PREDICTION_SCHEMA = """struct<
    score: double, passages: array<struct<start: bigint, end: bigint, e_value: double>>
>"""


class ToxicityModel(NamedTuple):
    terms: pa.Array
    log_odds: np.ndarray
    chance: GumbelDistribution = GumbelDistribution(1.0, 1.0)
    intercept: float = 0.0
    slope: float = 0.0

    def segments(self, texts: pa.ChunkedArray) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the word count and maximal segments of each text."""
        words = arrays.tokenize_normalized(texts)
        term_idx = (
            pc.index_in(_extract_terms(words), self.terms).fill_null(-1).to_numpy()
        )
        scores = (
            np.append(self.log_odds, 0)[term_idx]
            .reshape(_TERMS_PER_WORD, -1)
            .max(axis=0)[words.codes]
        )
        hits = np.flatnonzero(scores)
        bounds = np.searchsorted(hits, words.offsets).tolist()
        for doc_idx, n_words in enumerate(np.diff(words.offsets).tolist()):
            doc_hits = hits[bounds[doc_idx] : bounds[doc_idx + 1]]
            yield n_words, (
                _find_segments(doc_hits - words.offsets[doc_idx], scores[doc_hits])
                if len(doc_hits)
                else []
            )

    def significant(self, n_words: int, segments: list[Segment]) -> list[Segment]:
        """Return the statistically significant segments, rescored by surprisal."""
        rescored = (
            Segment(start, end, self.chance.surprise(s, n_words))
            for start, end, s in segments
        )
        return [
            passage for passage in rescored if passage.score > -math.log(_SIGNIFICANCE)
        ]

    def judge(self, n_words: int, segments: list[Segment]) -> tuple[float, list[tuple]]:
        passages = self.significant(n_words, segments)
        logit = self.intercept + self.slope * _evidence(passages)
        return _sigmoid(logit), [
            (start, end, math.exp(-s)) for start, end, s in passages
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    prior_docs: float = 10.0,
) -> ToxicityModel:
    """Fit a model on documents joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    At most ``max_examples`` labelled documents are sampled by hash, which also bounds the model
    size. The prior has the weight of ``prior_docs`` documents. Exact and near duplicates count once
    so that their neutral words don't appear toxic. Null IDs and labels are ignored, and an ID with
    conflicting labels is treated as toxic. Without toxic examples, every text scores below 0.5.
    """
    examples = _sample_distinct_examples(docs, labels, max_examples)
    lexicon = _build_lexicon(examples, prior_docs).toArrow().sort_by("term")
    terms = lexicon["term"].cast(pa.large_string()).combine_chunks()
    model, loo_toxic_model, loo_clean_model = (
        ToxicityModel(terms, lexicon[name].to_numpy())
        for name in ("log_odds", "without_toxic", "without_clean")
    )

    def score_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute leave-one-out (LOO) scores for each example to approximate unseen text."""
        for chunk in arrays.iter_chunks(batches, _CHUNK_BYTES):
            for is_toxic, scorer in ((True, loo_toxic_model), (False, loo_clean_model)):
                results = list(
                    scorer.segments(chunk.filter(pc.field("toxic") == is_toxic)["text"])
                )
                scores = [
                    [segment.score for segment in segments] for _, segments in results
                ]
                yield pa.record_batch(
                    {
                        "toxic": np.full(len(results), is_toxic),
                        "size": np.array([n_words for n_words, _ in results], np.int64),
                        "scores": pa.array(scores, pa.list_(pa.float64())),
                    }
                )

    schema = "toxic boolean, size bigint, scores array<double>"
    scored_rows = sorted(examples.mapInArrow(score_segments, schema).collect())
    return _calibrate(model, lexicon["clean_rate"].to_numpy(), scored_rows)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the significant ``passages`` to every row.

    Scoring uses only the text. Each passage has start and end word offsets (zero-based,
    end-exclusive) and an E-value, the number of such passages expected by chance. Null or empty
    text has no passages and gets the same score as any other text without them. Both columns
    overwrite input columns of the same name.
    """
    result_type = to_arrow_type(DataType.fromDDL(_PREDICTION_SCHEMA))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = arrays.iter_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        segmented_docs = (
            doc for chunk in chunks for doc in model.segments(chunk["text"])
        )
        return pa.array([model.judge(*doc) for doc in segmented_docs], result_type)

    docs, restore = set_aside(docs, ("score", "passages"))
    predictions = docs.withColumn(
        "judgement", predict(make_valid_utf8(text_or_empty()))
    )
    return restore(predictions.select("*", "judgement.*"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    docs, restore = set_aside(docs)
    return restore(score_toxicity(docs, model).where(col("score") < threshold))


def _extract_terms(words: arrays.EncodedWords) -> pa.Array:
    """Return the vocabulary followed by its stems of each length (null if a word is too short)."""
    vocab = words.spellings.cast(pa.large_string())
    lengths = pc.utf8_length(vocab)
    stems = [
        pc.if_else(
            pc.greater(lengths, n), pc.utf8_replace_slice(vocab, n, 2**30, "-"), None
        )
        for n in _STEM_LENGTHS
    ]
    return pa.concat_arrays([vocab, *stems])


def _find_segments(positions: np.ndarray, scores: np.ndarray) -> list[Segment]:
    """Find maximal segments over the scored words, collapsing each gap into a single penalty."""
    gap_penalties = _WORD_COST * (np.diff(positions, append=positions[-1] + 1) - 1)
    segments = find_maximal_segments(
        np.column_stack([scores, -gap_penalties]).ravel().tolist()
    )
    return [
        Segment(int(positions[a // 2]), int(positions[b // 2]) + 1, s)
        for a, b, s in segments
    ]


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def add_minhash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, shingles.CHUNK_BYTES):
            shingle_sets = shingles.compute_shingle_sets(chunk["text"], 5)
            salts = np.arange(_NUM_DEDUP_KEYS, dtype=np.uint64)[:, None]
            keys = [
                arrays.mix64(hashes + salts).max(axis=1, initial=0).view(np.int64)
                for hashes in shingle_sets
            ]
            yield from chunk.append_column("keys", pa.array(keys)).to_batches()

    examples = materialize_and_clean_shuffle(
        docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .mapInArrow(add_minhash_keys, "text string, toxic boolean, keys array<bigint>")
        .withColumn("row", struct(xxhash64("text"), monotonically_increasing_id()))
    )
    # Keep rows that rank first for every MinHash key; near duplicates of earlier rows rarely do.
    deduplicated = materialize_and_clean_shuffle(
        examples.select("row", "toxic", posexplode("keys"))
        .groupBy("toxic", "pos", "col")
        .agg(F.min("row").alias("row"))
        .groupBy("row")
        .count()
        .where(col("count") == _NUM_DEDUP_KEYS)
        .orderBy("row")
        .limit(max_examples)
    )
    return examples.join(broadcast(deduplicated), "row").select("text", "toxic")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document frequencies per chunk."""
    for chunk in arrays.iter_chunks(batches, _CHUNK_BYTES):
        words = arrays.tokenize_normalized(chunk["text"])
        terms = _extract_terms(words).dictionary_encode(null_encoding="encode")
        codes = (
            terms.indices.to_numpy()
            .reshape(_TERMS_PER_WORD, -1)[:, words.codes]
            .astype(np.int64)
        )
        pair_keys = np.sort(
            (codes * len(chunk) + arrays.parent_indices(words.offsets)).ravel()
        )
        term_idx, doc_idx = np.divmod(pair_keys[arrays.changes(pair_keys)], len(chunk))
        is_toxic = chunk["toxic"].to_numpy()[doc_idx]
        count_docs = partial(np.bincount, minlength=len(terms.dictionary))
        counts = {
            "toxic": count_docs(term_idx[is_toxic]),
            "clean": count_docs(term_idx[~is_toxic]),
        }
        yield pa.record_batch(
            {"term": terms.dictionary.cast(pa.string())} | counts
        ).drop_null()


def _build_lexicon(examples: DataFrame, prior_docs: float) -> DataFrame:
    """Return terms that indicate toxicity, with their ``log_odds`` and rate in clean documents.

    Also includes leave-one-out log-odds, excluding one toxic or one clean document with the term.
    """
    label_counts = dict(examples.groupBy("toxic").count().collect())
    class_sizes = (label_counts.get(True, 0), label_counts.get(False, 0))
    counts = materialize_and_clean_shuffle(
        examples.mapInArrow(_count_terms, "term string, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic > 1")
    )
    n_tests = counts.count() + 1

    def deviance(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    def score_term(*observed: Column) -> Column:
        pooled = sum(observed) / max(sum(class_sizes), 1)
        rates = [
            (k + prior_docs * pooled) / (n + prior_docs)
            for k, n in zip(observed, class_sizes)
        ]
        llr = sum(
            deviance(k, n * pooled) + deviance(n - k, n * (1 - pooled))
            for k, n in zip(observed, class_sizes)
        )
        # Correct for multiple testing: weight each term by the probability that its association is
        # real, given its log-likelihood ratio (LLR). The prior assumes about one real association,
        # whose documents could be split between the classes in any proportion.
        log_odds = log(rates[0] / rates[1]) / (
            1 + n_tests * (sum(observed) + 1) * exp(-llr)
        )
        return struct(
            when(log_odds >= _MIN_LOG_ODDS, log_odds).otherwise(0.0).alias("log_odds"),
            rates[1].alias("clean_rate"),
        )

    n_toxic, n_clean = col("toxic"), col("clean")
    scored_terms = _exclude_top_word_from_stems(counts).select(
        "term",
        score_term(n_toxic, n_clean).alias("whole"),
        score_term(n_toxic - 1, n_clean)["log_odds"].alias("without_toxic"),
        score_term(n_toxic, greatest(n_clean - 1, lit(0)))["log_odds"].alias(
            "without_clean"
        ),
    )
    return (
        scored_terms.select("*", "whole.*")
        .drop("whole")
        .where("log_odds + without_clean > 0")
    )


def _exclude_top_word_from_stems(counts: DataFrame) -> DataFrame:
    """Subtract each stem's top toxic word from its counts, so "worthless" doesn't flag "work"."""
    term_length = length("term")
    stems = [
        when(term_length > n, concat(left("term", lit(n)), lit("-")))
        for n in _STEM_LENGTHS
    ]
    top_counts = (
        counts.where(~col("term").endswith("-"))
        .select(explode(array_compact(array(*stems))).alias("term"), "toxic", "clean")
        .groupBy("term")
        .agg(F.max(struct("toxic", "clean")).alias("top"))
    )
    adjusted = {
        name: col(name) - zeroifnull(f"top.{name}") for name in ("toxic", "clean")
    }
    return (
        counts.join(top_counts, "term", "left").withColumns(adjusted).where("toxic > 1")
    )


def _calibrate(
    model: ToxicityModel, clean_rates: np.ndarray, scored_rows: list
) -> ToxicityModel:
    clean_lengths = [row.size for row in scored_rows if not row.toxic]
    max_scores = [max(row.scores, default=0.0) for row in scored_rows if not row.toxic]
    term_probs = clean_rates * len(clean_lengths) / max(sum(clean_lengths), 1)
    null_dist = GumbelDistribution.fit(
        np.append(model.log_odds, -_WORD_COST),
        np.append(term_probs, max(1 - term_probs.sum(), 0)),
        max_scores,
        clean_lengths,
    )
    # A term may be absent from the clean examples, but the prior still bounds its rate from below.
    term_rates = (
        term_probs * np.exp(null_dist.decay * model.log_odds) * (model.log_odds > 0)
    )
    model = model._replace(
        chance=null_dist._replace(rate=term_rates.max(initial=null_dist.rate))
    )
    evidence = [
        _evidence(
            model.significant(row.size, [Segment(0, 0, score) for score in row.scores])
        )
        for row in scored_rows
    ]
    # Add a synthetic clean example so texts without passages default to clean if data is lacking.
    features = np.column_stack([np.ones(len(scored_rows) + 1), [*evidence, 0.0]])
    targets = np.array([*(row.toxic for row in scored_rows), False], float)
    weights, ridge = np.zeros(2), 0.1
    for _ in range(50):
        fitted = _sigmoid(features @ weights)
        hessian = (features.T * fitted * (1 - fitted)) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - fitted) - ridge * weights
        )
        weights += step / max(np.abs(step).max(), 1)
    return model._replace(intercept=float(weights[0]), slope=float(weights[1]))


def _evidence(passages: list[Segment]) -> float:
    return math.log1p(sum(passage.score for passage in passages))


def _sigmoid(logit):
    return (1 + np.tanh(logit / 2)) / 2
