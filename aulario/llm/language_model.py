"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006).

The model uses the Chinese restaurant process (CRP) representation. Each context word has a
restaurant, where a "dish" is a following word and a "customer" is one occurrence of that bigram.
Each CRP table adds one customer to a parent restaurant shared by all contexts, whose base
distribution is uniform over the vocabulary plus one unknown word. A Gibbs sweep has two stages:

1. *Pair shards* resample the table count of each (context, word) pair (see ``seating``).
2. *Word shards* aggregate the table counts, resample the parent's tables, and sample the parent's
   probabilities and each context's auxiliary weight for the next sweep.

Pairs are hash-partitioned across all shards, so frequent context words don't cause skew. A pair
seen once always has one table and is excluded from the sweeps. Nothing is pruned, and only a few
totals are collected to the driver. Words are identified by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from aulario.llm import arrays
from aulario.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    Part,
    Parts,
    make_response,
    make_request,
    make_bulk_request,
    partition_into_blocks,
    restore_request_order,
)
from aulario.llm.frames import select_id_and_text
from aulario.llm.records import Records, count, decode_doc_ids, encode_doc_ids, take
from aulario.llm.seating import sample_tables
from aulario.scratch import release

# Hash of the end-of-text token, which is also the context of the next text's first token.
_END_TOKEN_HASH = np.uint64(0)
# A block has far fewer distinct words than distinct pairs.
_PAIR_SHARDS_PER_WORD_SHARD = 6


class SamplerConfig(NamedTuple):
    """Model hyperparameters and the number of burn-in and sampling sweeps.

    If ``discount`` is None, the context discount is estimated from the pairs seen once and twice.
    """

    discount: float | None = None
    strength: float = 1.0
    parent_discount: float = 0.7
    parent_strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0


class _SweepResult(NamedTuple):
    """A Gibbs sweep's number and its totals across all word shards."""

    number: int
    parent_customers: float
    parent_tables: float
    parent_weight: float


def score_texts(
    docs: DataFrame,
    train: Column,
    sampler: SamplerConfig = SamplerConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``train`` is true, then score all rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    Each output row has ``doc_id``, ``trained`` (whether it was a training row), ``n_tokens``,
    ``n_known`` (its tokens seen in training), ``train_tokens`` (the corpus-wide training token
    count), the text's log10 probability under an add-one unigram model (``base_score``) and under
    the bigram model (``score``), and the bigram ``perplexity``. Token probabilities are averaged
    over the Gibbs samples.

    Null text is treated as empty and has only the end-of-text token. IDs only label the output, so
    they may be null or duplicated. With no training rows, every token is the unknown word and has
    probability 1. Empty input returns an empty result. Scores are deterministic for the same
    input, blocks and seed.
    """
    trained = coalesce(train, lit(False)).alias("trained")
    corpus, num_pair_shards = partition_into_blocks(
        select_id_and_text(docs, trained), _encode_tokens, block_bytes
    )
    layout = _ShardLayout(
        math.ceil(num_pair_shards / _PAIR_SHARDS_PER_WORD_SHARD), num_pair_shards
    )

    ids = corpus.in_place("words").apply(layout.ask_ids).apply(_assign_ids).settled()
    tokens = corpus.only("docs", "tokens") + ids
    counts = (
        tokens.apply(layout.ask_pairs).apply(_count_pairs).apply(_count_words).settled()
    )
    totals = _collect_totals(counts, "tokens", "vocabulary", "once", "twice")
    if sampler.discount is None:
        n_once, n_twice = totals["once"], totals["twice"]
        sampler = sampler._replace(discount=(n_once + 1) / (n_once + 2 * n_twice + 2))
    model = _Model(sampler, totals["tokens"], totals["vocabulary"])

    sweeps, samples = _run_sampler(model, counts)
    release(counts.rows)
    pairs = tokens.apply(layout.ask_pairs) + samples.only("seated")
    pair_counts = pairs.apply(model.answer_pairs).settled()
    words = samples.only("words", *[f"tables_{sweep.number}" for sweep in sweeps])
    word_counts = (ids.apply(_request_word_counts) + words).apply(
        partial(_serve_word_counts, sweeps)
    )
    return (tokens + pair_counts + word_counts).to_frame(
        partial(model.score, layout, sweeps),
        """doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
        base_score double, score double, perplexity double""",
    )


def _run_sampler(model: _Model, counts: Blocks) -> tuple[list[_SweepResult], Blocks]:
    """Run Gibbs sampling and return the post-burn-in sweeps with their pair and word table counts."""
    history: list[tuple[_SweepResult, Blocks]] = []
    last_sweep = _SweepResult(-1, 0.0, model.vocabulary, 1.0)
    table_counts = counts.in_place("dishes").apply(
        partial(model.tally_tables, last_sweep)
    )
    for sweep_number in range(model.sampler.burn_in + model.sampler.samples + 1):
        output = (
            (counts.only("words") + table_counts)
            .apply(partial(model.seat_parent, last_sweep))
            .settled()
        )
        last_sweep = _SweepResult(
            sweep_number, **_collect_totals(output, *_SweepResult._fields[1:])
        )
        history.append((last_sweep, output))
        if len(history) > model.sampler.samples + 1:
            release(history.pop(0)[1].rows)
        repeated_pairs = counts.only("dishes") + output.only(f"rates_{sweep_number}")
        table_counts = repeated_pairs.apply(partial(model.tally_tables, last_sweep))
    sweeps, outputs = zip(*history)
    combined = sum(outputs, counts)
    repeated_pairs = combined.only(
        "dishes", *[f"rates_{sweep.number}" for sweep in sweeps[:-1]]
    )
    words = combined.only("words", *[f"tables_{sweep.number}" for sweep in sweeps[1:]])
    samples = (
        repeated_pairs.apply(partial(model.seat_samples, sweeps[:-1])) + words
    ).settled()
    release(*[output.rows for output in outputs])
    return list(sweeps[1:]), samples


def _collect_totals(blocks: Blocks, *names: str) -> dict[str, float]:
    schema = ", ".join(f"{name} double" for name in names)
    shard_totals = blocks.in_place("totals").to_frame(
        lambda _, parts: [parts["totals"]], schema
    )
    # Sum as decimals so that floating-point summation order can't affect later sampling.
    sums = shard_totals.agg(
        *[F.sum(col(name).cast("decimal(28, 9)")) for name in names]
    ).first()
    return {name: float(total or 0) for name, total in zip(names, sums)}


def _make_totals_part(shard: int, **totals: float) -> Part:
    return Part(
        "totals",
        shard,
        {name: np.array([total], float) for name, total in totals.items()},
    )


def _encode_tokens(docs: pa.Table) -> Parts:
    """Encode a block's tokens as indexes into its sorted word hashes. Index 0 is end-of-text."""
    words = arrays.tokenize_whitespace(pc.ascii_lower(docs["text"]))
    hashes = np.append(arrays.hash_strings(words.spellings), _END_TOKEN_HASH)
    hashes, codes = np.unique(hashes, return_inverse=True)
    doc_metadata = {
        "trained": docs["trained"].to_numpy(),
        "n_tokens": np.diff(words.offsets) + 1,
    }
    return {
        "docs": encode_doc_ids(docs) | doc_metadata,
        "words": {"hash": hashes},
        "tokens": {
            "code": np.insert(codes[words.codes], words.offsets[1:], 0).astype(np.int32)
        },
    }


def _get_block_pairs(parts: Parts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context and word codes of a block's distinct pairs, and each token's pair index."""
    codes = parts["tokens"]["code"].astype(np.int64)
    pairs, pair_indexes = np.unique(
        (np.roll(codes, 1) << 32) + codes, return_inverse=True
    )
    return pairs >> 32, _local_index(pairs), pair_indexes


def _local_index(ids: np.ndarray) -> np.ndarray:
    """Extract the shard-local index (low 32 bits) from word IDs. The high 32 bits are the shard."""
    return ids & (2**32 - 1)


class _ShardLayout(NamedTuple):
    words: int
    pairs: int

    def ask_ids(self, block: int, parts: Parts) -> Iterator[Part]:
        words = parts["words"]
        yield make_request(
            "words", block, arrays.hash_to_shard(words["hash"], self.words), words
        )

    def ask_pairs(self, block: int, parts: Parts) -> Iterator[Part]:
        ids = restore_request_order(parts["ids"])["id"]
        context_codes, word_codes, pair_indexes = _get_block_pairs(parts)
        is_trained = np.repeat(parts["docs"]["trained"], parts["docs"]["n_tokens"])
        pairs = {
            "context": ids[context_codes],
            "word": ids[word_codes],
            "count": np.bincount(
                pair_indexes[is_trained], minlength=len(word_codes)
            ).astype(np.int32),
        }
        yield make_bulk_request(
            "pairs", block, self.of_pairs(pairs["context"], pairs["word"]), pairs
        )

    def of_pairs(self, context_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        keys = arrays.mix64(
            arrays.mix64(context_ids.view(np.uint64)) + word_ids.view(np.uint64)
        )
        return arrays.hash_to_shard(keys, self.pairs)


def _assign_ids(shard: int, parts: Parts) -> Iterator[Part]:
    _, indexes = np.unique(parts["words"]["hash"], return_inverse=True)
    yield make_response("ids", parts["words"], {"id": (shard << 32) + indexes})


def _aggregate_shard_pairs(requests: Records) -> tuple[Records, np.ndarray]:
    """Return a shard's sorted distinct pairs with training counts, and each request's pair index."""
    order = np.lexsort([requests["word"], requests["context"]])
    is_new = arrays.changes(requests["context"][order], requests["word"][order])
    pair_indexes = np.empty(len(order), np.int64)
    pair_indexes[order] = np.cumsum(is_new) - 1
    pairs = {name: requests[name][order[is_new]] for name in ("context", "word")}
    return (
        pairs | {"count": _sum_by_group(pair_indexes, requests["count"])},
        pair_indexes,
    )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(group_ids, values, min_length).astype(np.int64)


def _index_pair_words(pairs: Records) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word IDs in ``pairs``, and each context's and word's index into them."""
    ids, inverse = np.unique(
        np.concatenate([pairs["context"], pairs["word"]]), return_inverse=True
    )
    return ids, *inverse.reshape(2, -1)


def _count_pairs(shard: int, parts: Parts) -> Iterator[Part]:
    """Keep repeated pairs for sampling, and send counts over all pairs to the word shards."""
    pairs, _ = _aggregate_shard_pairs(parts.pop("pairs"))
    yield Part("dishes", shard, take(pairs, pairs["count"] > 1))
    ids, context_indexes, word_indexes = _index_pair_words(pairs)
    counts = {
        "id": ids,
        "count": _sum_by_group(word_indexes, pairs["count"], len(ids)),
        "once_as_context": _sum_by_group(
            context_indexes, pairs["count"] == 1, len(ids)
        ),
        "once_as_word": _sum_by_group(word_indexes, pairs["count"] == 1, len(ids)),
    }
    yield Part("counts", ids >> 32, counts)


def _count_words(shard: int, parts: Parts) -> Iterator[Part]:
    totals = dict(tokens=0, vocabulary=0, once=0, twice=0)
    if "dishes" in parts:
        yield Part("dishes", shard, parts["dishes"])
        totals["twice"] = (parts["dishes"]["count"] == 2).sum()
    if "counts" in parts:
        indexes = _local_index(parts["counts"].pop("id"))
        words = {
            name: _sum_by_group(indexes, column)
            for name, column in parts["counts"].items()
        }
        yield Part("words", shard, words)
        totals["tokens"], totals["once"] = (
            words["count"].sum(),
            words["once_as_word"].sum(),
        )
        totals["vocabulary"] = np.count_nonzero(words["count"])
    yield _make_totals_part(shard, **totals)


def _request_word_counts(block: int, parts: Parts) -> Iterator[Part]:
    ids = restore_request_order(parts["ids"])["id"]
    yield make_request("asked", block, ids >> 32, {"id": ids})


def _serve_word_counts(
    sweeps: Sequence[_SweepResult], shard: int, parts: Parts
) -> Iterator[Part]:
    columns = {"count": parts["words"]["count"]}
    for sample, sweep in enumerate(sweeps):
        columns |= {
            f"{name}_{sample}": v for name, v in parts[f"tables_{sweep.number}"].items()
        }
    yield make_response(
        "word_counts", parts["asked"], take(columns, _local_index(parts["asked"]["id"]))
    )


class _Model(NamedTuple):
    sampler: SamplerConfig
    tokens: float
    vocabulary: float

    def seat(
        self, prev_sweep: _SweepResult, shard: int, parts: Parts
    ) -> tuple[np.ndarray, ...]:
        """Sample table counts for a shard's repeated pairs in the sweep after ``prev_sweep``.

        Returns the table counts followed by the output of ``_index_pair_words``. Sampling is
        deterministic given the arguments, so the counts are recomputed instead of stored.
        """
        repeated_pairs = parts["dishes"]
        discount = self.sampler.discount
        ids, context_indexes, word_indexes = _index_pair_words(repeated_pairs)
        if prev_sweep.number < 0:
            return (
                np.round(repeated_pairs["count"] ** discount).astype(np.int64),
                ids,
                context_indexes,
                word_indexes,
            )
        rates = restore_request_order(parts[f"rates_{prev_sweep.number}"])
        parent_prob = rates["parent_weight"][word_indexes] / prev_sweep.parent_weight
        rate = (
            discount
            * rates["context_weight"][context_indexes].astype(float)
            * parent_prob
        ).clip(min=1e-30)
        rng = np.random.default_rng(
            [self.sampler.seed, prev_sweep.number + 1, 0, shard]
        )
        return (
            sample_tables(repeated_pairs["count"], rate, discount, rng),
            ids,
            context_indexes,
            word_indexes,
        )

    def tally_tables(
        self, prev_sweep: _SweepResult, shard: int, parts: Parts
    ) -> Iterator[Part]:
        tables, ids, context_indexes, word_indexes = self.seat(prev_sweep, shard, parts)
        table_counts = {
            "id": ids,
            "as_context": _sum_by_group(context_indexes, tables, len(ids)),
            "as_word": _sum_by_group(word_indexes, tables, len(ids)),
        }
        yield make_request("tallies", shard, ids >> 32, table_counts)

    def seat_parent(
        self, prev_sweep: _SweepResult, shard: int, parts: Parts
    ) -> Iterator[Part]:
        sampler = self.sampler
        words = parts["words"]
        sweep_number = prev_sweep.number + 1
        context_tables = words["once_as_context"]
        customers = words["once_as_word"]
        if table_counts := parts.get("tallies"):
            context_tables += _sum_by_group(
                _local_index(table_counts["id"]),
                table_counts["as_context"],
                count(words),
            )
            customers += _sum_by_group(
                _local_index(table_counts["id"]), table_counts["as_word"], count(words)
            )

        discount = sampler.parent_discount
        strength = sampler.parent_strength
        shared_rng = np.random.default_rng([sampler.seed, sweep_number, 1, 0])
        aux_weight = shared_rng.gamma(strength / discount + prev_sweep.parent_tables)
        shard_rng = np.random.default_rng([sampler.seed, sweep_number, 2, shard])
        rate = discount * aux_weight / (self.vocabulary + 1)
        tables = sample_tables(
            customers, np.full(count(words), rate), discount, shard_rng
        )
        # Unnormalized parent probabilities: the tables' mass plus the base distribution's mass.
        parent_weight = shard_rng.gamma(customers - discount * tables) + rate * (
            customers > 0
        )
        context_weight = shard_rng.gamma(
            sampler.strength / sampler.discount + context_tables
        )

        counts = {
            "as_context": context_tables,
            "customers": customers,
            "tables": tables,
        }
        yield Part(f"tables_{sweep_number}", shard, counts)
        yield _make_totals_part(
            shard,
            parent_customers=customers.sum(),
            parent_tables=tables.sum(),
            parent_weight=parent_weight.sum() + rate * (shard == 0),
        )
        if table_counts:
            weights = {"parent_weight": parent_weight, "context_weight": context_weight}
            weights = {
                name: column.astype(np.float32) for name, column in weights.items()
            }
            yield make_response(
                f"rates_{sweep_number}",
                table_counts,
                take(weights, _local_index(table_counts["id"])),
            )

    def seat_samples(
        self, prev_sweeps: Sequence[_SweepResult], shard: int, parts: Parts
    ) -> Iterator[Part]:
        tables = {
            f"tables_{i}": self.seat(sweep, shard, parts)[0]
            for i, sweep in enumerate(prev_sweeps)
        }
        yield Part("seated", shard, tables)

    def answer_pairs(self, shard: int, parts: Parts) -> Iterator[Part]:
        """Respond with each pair's training count and, per sample, that count minus its table count."""
        pairs, pair_indexes = _aggregate_shard_pairs(parts["pairs"])
        counts = pairs["count"]
        columns = {"count": counts}
        for sample in range(self.sampler.samples):
            columns[f"joined_{sample}"] = joined = np.zeros_like(counts)
            if "seated" in parts:
                joined[counts > 1] = (
                    counts[counts > 1] - parts["seated"][f"tables_{sample}"]
                )
        yield make_response(
            "pair_counts", parts.pop("pairs"), take(columns, pair_indexes)
        )

    def score(
        self,
        layout: _ShardLayout,
        sweeps: Sequence[_SweepResult],
        block: int,
        parts: Parts,
    ) -> Iterator[dict]:
        sampler, docs = self.sampler, parts["docs"]
        context_codes, word_codes, pair_indexes = _get_block_pairs(parts)
        ids = restore_request_order(parts["ids"])["id"]
        pairs = restore_request_order(
            parts.pop("pair_counts"),
            layout.of_pairs(ids[context_codes], ids[word_codes]),
        )
        words = restore_request_order(parts.pop("word_counts"))
        mean_prob = np.zeros(len(word_codes))
        for i, sweep in enumerate(sweeps):
            base_mass = (
                sampler.parent_strength + sampler.parent_discount * sweep.parent_tables
            )
            parent_prob = (
                words[f"customers_{i}"] - sampler.parent_discount * words[f"tables_{i}"]
            )
            parent_prob += base_mass / (self.vocabulary + 1)
            parent_prob /= sampler.parent_strength + sweep.parent_customers
            backoff = sampler.strength + sampler.discount * words[f"as_context_{i}"]
            mean_prob += pairs["count"] - sampler.discount * (
                pairs["count"] - pairs[f"joined_{i}"]
            )
            mean_prob += backoff[context_codes] * parent_prob[word_codes]
        mean_prob /= len(sweeps) * (sampler.strength + words["count"])[context_codes]

        doc_offsets = arrays.sizes_to_offsets(docs["n_tokens"])[:-1]
        codes = parts["tokens"]["code"]
        unigram_log_prob = np.log10(
            (words["count"] + 1) / (self.tokens + self.vocabulary + 1)
        )
        score = np.add.reduceat(np.log10(mean_prob)[pair_indexes], doc_offsets)
        yield {
            "doc_id": decode_doc_ids(docs),
            "trained": docs["trained"],
            "n_tokens": docs["n_tokens"],
            "n_known": np.add.reduceat(
                (words["count"] > 0)[codes], doc_offsets, dtype=np.int64
            ),
            "train_tokens": np.full(len(doc_offsets), int(self.tokens)),
            "base_score": np.add.reduceat(unigram_log_prob[codes], doc_offsets),
            "score": score,
            "perplexity": 10 ** (-score / docs["n_tokens"]),
        }
