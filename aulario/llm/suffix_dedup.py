"""Exact substring deduplication using distributed prefix doubling.

Each position is initially ranked by its first few bytes. Every pass pairs that rank with the rank
at an increasing offset, shuffles the pairs to shards to be sorted and reranked, and returns the new
ranks to their source blocks. Positions with a unique rank are pruned. After the last pass, equal
ranks imply equal full-length substrings: these suffixes would be adjacent in a suffix array, with a
common prefix that meets the threshold. Since only equality matters, pairs are hash-partitioned,
which avoids skew from frequent prefixes.

Ranking every byte would shuffle dozens of times the corpus size, so two exact reductions run first
(see ``repeats``): positions that cannot start a repeat are filtered out, and byte-identical spans
are ranked only once, with later copies marked entirely as duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aulario.llm import arrays
from aulario.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    Part,
    Parts,
    make_response,
    make_bulk_request,
    restore_request_order,
)
from aulario.llm.records import Records, count, take
from aulario.llm.repeats import (
    SPANS,
    WindowConfig,
    filter_possible_overlaps,
    corpus_order,
    cut,
    first_of_equal,
    make_removal_part,
    find_candidate_runs,
)
from aulario.scratch import release

_RANK_BYTES = 8
_UNIQUE_RANK = 0
# Ranking uses about 100 bytes of memory per position.
_BYTES_PER_POSITION = 8


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs earlier in the corpus.

    Texts are treated as UTF-8 bytes, and substrings never cross document boundaries. Occurrences
    are ordered by document ID, then start offset. Matches may overlap and are evaluated against
    the original input.

    Each output row has ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` byte spans
    (zero-based, end-exclusive) and the remaining bytes in ``kept``, which is binary because a
    removal may split a character. Only the ID and text columns are read. Null text is treated as
    empty, null IDs sort last, and ties on ID are broken by input order. Empty input returns an
    empty result.
    """
    if length < 1:
        raise ValueError("A repeat needs at least one byte")
    first_length, steps = length, []
    while first_length > _RANK_BYTES:
        steps.insert(0, first_length // 2)
        first_length -= steps[0]
    window_config = WindowConfig(_ByteSymbols, length, anchor_length=(length + 1) // 2)
    corpus, candidates = find_candidate_runs(docs, window_config, block_bytes)

    positions = max(block_bytes // _BYTES_PER_POSITION, 1)
    reduced = candidates.apply(partial(_pack_spans_into_blocks, positions)).settled()
    duplicates = _run_prefix_doubling(reduced, first_length, steps or [0])

    def apply_removals(block: int, parts: Parts) -> Iterator[dict]:
        data, offsets = arrays.strings_to_buffers(parts["texts"]["text"])
        columns, keep_mask, offsets = cut(parts, offsets, length)
        yield columns | {"kept": arrays.buffers_to_strings(data[keep_mask], offsets)}

    schema = (
        f"doc_id bigint, size bigint, n_removed bigint, removed {SPANS}, kept binary"
    )
    result = (corpus + reduced.only("removed") + duplicates).to_frame(
        apply_removals, schema
    )
    return result.withColumnRenamed("size", "n_bytes")


class _ByteSymbols:
    def __init__(self, texts: pa.Array) -> None:
        self._data, self.offsets = arrays.strings_to_buffers(texts)

    def hashes(self, start: int, end: int, width: int) -> np.ndarray:
        prefix_len = min(width, _RANK_BYTES)
        return arrays.window_hashes(
            arrays.mix64(_heads(self._data[start:end], prefix_len)), width, prefix_len
        )

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        data = self._data.tobytes()
        substrings = [
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pa.array(substrings, pa.large_binary())


def _heads(data: np.ndarray, width: int) -> np.ndarray:
    """Encode each ``width``-byte window as an integer that preserves lexicographic order."""
    padded = np.concatenate([data, np.zeros(_RANK_BYTES, np.uint8)])
    packed = np.ndarray(max(len(data) - width + 1, 0), ">u8", padded, strides=(1,))
    return packed >> np.uint64(8 * (_RANK_BYTES - width))


def _pack_spans_into_blocks(positions: int, shard: int, parts: Parts) -> Iterator[Part]:
    """Concatenate a shard's distinct spans into blocks of about ``positions`` bytes."""
    if "removed" in parts:
        yield Part("removed", shard, parts["removed"])
    if "runs" not in parts:
        return
    distinct_runs, removals = first_of_equal(parts["runs"])
    yield removals
    runs = filter_possible_overlaps(distinct_runs)
    # Colocate runs with the same anchor: they share most pairs, which are then shuffled only once.
    runs = take(runs, np.argsort(runs["anchor"], kind="stable"))
    chunk_ids = arrays.strings_to_buffers(runs["content"])[1][:-1] // positions
    for chunk_id in np.unique(chunk_ids).tolist():
        chunk = take(runs, chunk_ids == chunk_id)
        data, offsets = arrays.strings_to_buffers(chunk.pop("content"))
        is_candidate = arrays.spans_to_mask(
            len(data), offsets[:-1], offsets[:-1] + chunk["windows"]
        )
        block = shard + (chunk_id << 32)
        yield Part("stretches", block, chunk | {"offset": offsets[:-1]})
        yield Part("suffixes", block, {"byte": data, "wanted": is_candidate})


def _run_prefix_doubling(
    reduced: Blocks, first_length: int, steps: Sequence[int]
) -> Blocks:
    """Rerank suffixes at each offset in ``steps`` and mark later duplicates for removal."""
    state = reduced
    for step_idx in range(len(steps) - 1):
        pairs_of = partial(_build_rank_pairs, first_length, steps[step_idx:])
        shards = _count_shards(state)
        requests = state.in_place("suffixes").apply(
            partial(_request_ranks, pairs_of, shards)
        )
        with_ranks = state.only("suffixes") + requests.apply(_rank_pairs)
        prev_state = state
        state = with_ranks.apply(partial(_rerank, pairs_of, shards)).settled()
        if prev_state is not reduced:
            release(prev_state.rows)
        if state.rows.isEmpty():
            return state

    emit_earliest = partial(
        _emit_earliest_positions,
        partial(_build_rank_pairs, first_length, steps[-1:]),
        _count_shards(state),
    )
    occurrences = (state.only("suffixes") + reduced.only("stretches")).apply(
        emit_earliest
    )
    return occurrences.apply(_remove_later_occurrences).settled()


def _count_shards(state: Blocks) -> int:
    return max(state.only("suffixes").rows.count(), 1)


def _build_rank_pairs(
    first_length: int, steps: Sequence[int], suffixes: Records
) -> Records:
    """Pair the rank at each active position with the rank ``steps[0]`` positions ahead.

    A ``wanted`` position starts a full-length candidate substring and is pruned once any part of
    that substring is unique. Other positions stay active only while a candidate depends on them.
    """
    if "byte" in suffixes:
        ranks = _heads(suffixes["byte"], first_length)
        is_repeated = np.ones(len(ranks), bool)
    else:
        ranks = suffixes["rank"]
        is_repeated = ranks != _UNIQUE_RANK
    for step in steps:
        is_repeated = (
            is_repeated[: max(len(is_repeated) - step, 0)] & is_repeated[step:]
        )
    is_candidate = np.zeros(len(ranks), bool)
    is_candidate[: len(is_repeated)] = (
        suffixes["wanted"][: len(is_repeated)] & is_repeated
    )
    is_active = is_candidate.copy()
    for step in steps[1:]:
        is_active[step:] |= is_active[:-step].copy()
    idx = np.flatnonzero(is_active)
    return {
        "at": idx,
        "wanted": is_candidate[idx],
        "left": ranks[idx],
        "right": ranks[idx + steps[0]],
    }


def _sort_pairs(pairs: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct pair, in sorted order, and the inverse indices."""
    order = np.lexsort([pairs["right"], pairs["left"]])
    is_first = arrays.changes(pairs["left"][order], pairs["right"][order])
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def _assign_pair_shards(pairs: Records, shards: int) -> np.ndarray:
    return arrays.hash_to_shard(
        arrays.mix64(arrays.mix64(pairs["left"]) + pairs["right"]), shards
    )


def _request_ranks(pairs_of, shards: int, block: int, parts: Parts) -> Iterator[Part]:
    pairs = pairs_of(parts["suffixes"])
    first_idx, inverse = _sort_pairs(pairs)
    distinct = {name: pairs[name][first_idx] for name in ("left", "right")}
    distinct["several"] = np.bincount(inverse) > 1
    yield make_bulk_request(
        "pairs", block, _assign_pair_shards(distinct, shards), distinct
    )


def _rank_pairs(shard: int, parts: Parts) -> Iterator[Part]:
    pairs = parts["pairs"]
    _, inverse = _sort_pairs(pairs)
    is_repeated = np.bincount(inverse, 1 + pairs["several"]) > 1
    ranks = np.where(is_repeated, (shard << 32) + np.cumsum(is_repeated), _UNIQUE_RANK)
    yield make_response("ranks", pairs, {"rank": ranks.astype(np.uint64)[inverse]})


def _rerank(pairs_of, shards: int, block: int, parts: Parts) -> Iterator[Part]:
    if "ranks" not in parts:
        return
    pairs = pairs_of(parts["suffixes"])
    first_idx, inverse = _sort_pairs(pairs)
    ranks = restore_request_order(
        parts["ranks"], _assign_pair_shards(take(pairs, first_idx), shards)
    )["rank"]
    size = count(parts["suffixes"])
    suffixes = {"rank": np.zeros(size, np.uint64), "wanted": np.zeros(size, bool)}
    suffixes["rank"][pairs["at"]] = ranks[inverse]
    suffixes["wanted"][pairs["at"]] = pairs["wanted"]
    if suffixes["rank"].any():
        yield Part("suffixes", block, suffixes)


def _emit_earliest_positions(
    pairs_of, shards: int, block: int, parts: Parts
) -> Iterator[Part]:
    """Deduplicate a block's final-pass pairs and emit each with its earliest corpus position."""
    if "suffixes" not in parts:
        return
    pairs = pairs_of(parts["suffixes"])
    spans = parts["stretches"]
    span_idx = np.searchsorted(spans["offset"], pairs["at"], side="right") - 1
    occurrences = {
        name: spans[name][span_idx] for name in ("block", "doc_id", "no_id")
    } | {
        "start": (spans["start"] - spans["offset"])[span_idx] + pairs["at"],
        "windows": np.ones(len(span_idx), np.int64),
        "left": pairs["left"],
        "right": pairs["right"],
    }
    earliest, removals = _deduplicate_positions(occurrences)
    yield removals
    yield Part("places", _assign_pair_shards(earliest, shards), earliest)


def _remove_later_occurrences(shard: int, parts: Parts) -> Iterator[Part]:
    if "removed" in parts:
        yield Part("removed", shard, parts["removed"])
    if "places" in parts:
        yield _deduplicate_positions(parts["places"])[1]


def _deduplicate_positions(occurrences: Records) -> tuple[Records, Part]:
    occurrences = take(occurrences, corpus_order(occurrences))
    is_duplicate = np.ones(count(occurrences), bool)
    is_duplicate[_sort_pairs(occurrences)[0]] = False
    return take(occurrences, ~is_duplicate), make_removal_part(
        occurrences, is_duplicate
    )
