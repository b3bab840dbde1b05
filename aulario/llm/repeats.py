"""Find candidate duplicate windows in a corpus and remove repeated spans.

A window's *anchor* is its minimizer: the shorter n-gram within it that has the smallest hash.
Identical windows have identical anchors, so an anchor occurs at least as often as any of its
windows. Adjacent windows usually share an anchor and form a *run*, which is counted and shuffled as
a unit.

Anchors are counted in a count-min sketch. Each block builds a local sparse sketch, the sketches are
merged per shard, and each block receives the estimates for its own anchors. The sketch has one
shard per block of text, so its selectivity does not depend on corpus size, and it is never
broadcast. It can only overestimate, so there are no false negatives.

Runs overlap, so their materialized content can be several times larger than the source text. Blocks
and shards therefore process them in batches, each a fraction of the block size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aulario.llm import arrays
from aulario.llm.blocks import (
    Blocks,
    Part,
    Parts,
    make_response,
    make_request,
    partition_into_blocks,
    restore_request_order,
)
from aulario.llm.frames import select_id_and_text
from aulario.llm.records import (
    Records,
    concat,
    count,
    decode_doc_ids,
    encode_doc_ids,
    take,
)

SKETCH_DEPTH = 2
SKETCH_WIDTH = 2**22
# Counters saturate here. Runs of such hot anchors are partitioned by content instead of by anchor.
HOT_COUNT = 4096

SPANS = "array<struct<start: bigint, end: bigint>>"

_WINDOWS_AT_ONCE = 2**15
_LONGEST_RUN = 512
_PORTIONS_PER_BLOCK = 8
_LOW_HALF = np.uint64(2**32 - 1)


class Symbols(Protocol):
    """A block's texts, represented as a single sequence of words or bytes."""

    offsets: np.ndarray

    def hashes(self, start: int, end: int, width: int) -> np.ndarray:
        """Hash each window of ``width`` symbols between ``start`` and ``end``."""

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert spans to strings that are equal if and only if the spans' symbols are equal."""


class WindowConfig(NamedTuple):
    """The tokenizer, and the window and anchor lengths in symbols."""

    read: Callable[[pa.Array], Symbols]
    length: int
    anchor_length: int


def first_of_equal(runs: Records) -> tuple[Records, Part]:
    """Deduplicate runs by content.

    Return the first occurrences in corpus order and a removal part for the duplicates.
    """
    order = corpus_order(runs)
    content_ids = runs["content"].dictionary_encode().indices.to_numpy()
    is_first = np.zeros(len(order), bool)
    is_first[np.unique(content_ids[order], return_index=True)[1]] = True
    return take(runs, order[is_first]), make_removal_part(runs, order[~is_first])


def find_candidate_runs(
    docs: DataFrame,
    windows: WindowConfig,
    block_bytes: int,
    split_hot: Callable[[Records], tuple[Records, Part]] = first_of_equal,
) -> tuple[Blocks, Blocks]:
    """Return the corpus as blocks of "texts", and the runs whose anchors are estimated to repeat.

    A run that duplicates an earlier run in its block stays in that block as "removed". The rest are
    shuffled to shards as "runs", with their ``content``, number of ``windows`` and position. Runs
    are partitioned by anchor, or by content if the anchor is ``hot``. Hot runs first pass through
    ``split_hot``, which returns the runs to shuffle instead and a removal part for the rest.
    """
    corpus, num_shards = partition_into_blocks(
        select_id_and_text(docs),
        lambda chunk: {"texts": encode_doc_ids(chunk) | {"text": chunk["text"]}},
        block_bytes,
    )
    hot_count = HOT_COUNT

    def build_sketch(block: int, parts: Parts) -> Iterator[Part]:
        runs = _build_runs(windows.read(parts["texts"]["text"]), windows)
        anchors, anchor_indices = np.unique(runs["anchor"], return_inverse=True)
        counts = (
            np.bincount(anchor_indices, 1 + runs["recurs"])
            .clip(max=hot_count)
            .astype(np.uint16)
        )
        buckets = {
            f"row_{row}": _sketch_buckets(anchors, row) for row in range(SKETCH_DEPTH)
        }
        yield make_request(
            "sketch",
            block,
            arrays.hash_to_shard(anchors, num_shards),
            buckets | {"count": counts},
        )

    def select_candidates(block: int, parts: Parts) -> Iterator[Part]:
        if "estimates" not in parts:
            return
        texts = parts["texts"]
        symbols = windows.read(texts["text"])
        runs = _build_runs(symbols, windows)
        _, anchor_indices = np.unique(runs["anchor"], return_inverse=True)
        estimates = restore_request_order(parts["estimates"])["count"][anchor_indices]
        runs = take(runs | {"hot": estimates >= hot_count}, estimates > 1)
        # Sort so that duplicate runs share a batch and each batch targets only a subset of shards.
        order = np.lexsort([runs["anchor"], runs["hot"]])
        symbol_offsets = np.empty(len(order))
        symbol_offsets[order] = arrays.sizes_to_offsets(
            runs["windows"][order] + windows.length - 1
        )[:-1]
        bytes_per_symbol = texts["text"].nbytes / symbols.offsets[-1]
        for batch in _split_into_batches(
            runs, symbol_offsets * bytes_per_symbol, block_bytes
        ):
            doc_indices = (
                np.searchsorted(symbols.offsets, batch["start"], side="right") - 1
            )
            ends = batch["start"] + batch["windows"] + windows.length - 1
            batch |= {
                "content": symbols.spell(batch["start"], ends),
                "block": np.full(len(doc_indices), block),
                "doc_id": texts["doc_id"][doc_indices],
                "no_id": texts["no_id"][doc_indices],
            }
            yield from deduplicate_and_partition(batch)

    def deduplicate_and_partition(runs: Records) -> Iterator[Part]:
        runs, removals = first_of_equal(runs)
        yield removals
        hot_runs, removals = split_hot(take(runs, runs["hot"]))
        yield removals
        cold_runs = take(runs, ~runs["hot"])
        for subset, keys in (
            (cold_runs, cold_runs["anchor"]),
            (hot_runs, arrays.hash_strings(hot_runs["content"])),
        ):
            # 32 bits are enough within a shard: anchor collisions only add comparisons.
            subset["anchor"] = subset["anchor"].astype(np.uint32)
            yield Part("runs", arrays.hash_to_shard(keys, num_shards), subset)

    merge = partial(_merge_sketches, hot_count)
    estimates = corpus.in_place("texts").apply(build_sketch).apply(merge).settled()
    return corpus, (corpus + estimates).apply(select_candidates)


def corpus_order(places: Records) -> np.ndarray:
    """Return the indices that sort by document ID (nulls last), then by input position."""
    return np.lexsort([places[name] for name in ("start", "block", "doc_id", "no_id")])


def make_removal_part(runs: Records, selector: np.ndarray) -> Part:
    """Build a part that marks all windows of the selected runs as duplicates in their blocks."""
    spans = {name: runs[name][selector] for name in ("start", "windows")}
    return Part("removed", runs["block"][selector], spans)


def batch_by_anchor(runs: Records, block_bytes: int) -> Iterator[Records]:
    """Batch a shard's runs, keeping each anchor's runs (and thus identical windows) together."""
    _, anchor_indices = np.unique(runs["anchor"], return_inverse=True)
    sizes = np.bincount(
        anchor_indices, np.diff(arrays.strings_to_buffers(runs["content"])[1])
    )
    return _split_into_batches(
        runs, arrays.sizes_to_offsets(sizes)[anchor_indices], block_bytes
    )


def filter_possible_overlaps(distinct_runs: Records) -> Records:
    """Keep a shard's distinct runs that may share a window with another run or repeat their own."""
    _, anchor_indices, counts = np.unique(
        distinct_runs["anchor"], return_inverse=True, return_counts=True
    )
    return take(
        distinct_runs,
        (counts[anchor_indices] > 1) | distinct_runs["recurs"] | distinct_runs["hot"],
    )


def cut(
    parts: Parts, offsets: np.ndarray, length: int
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return a block's output columns, a mask of the retained symbols, and their offsets."""
    empty = np.zeros(0, np.int64)
    runs = parts.get("removed", {"start": empty, "windows": empty})
    is_removed = arrays.spans_to_mask(
        offsets[-1], runs["start"], runs["start"] + runs["windows"] + length - 1
    )
    starts, ends, span_offsets = arrays.mask_to_spans(is_removed, offsets)
    text_starts = offsets[arrays.parent_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    cumulative_removed = arrays.sizes_to_offsets(ends - starts)[span_offsets]
    columns = {
        "doc_id": decode_doc_ids(parts["texts"]),
        "size": np.diff(offsets),
        "n_removed": np.diff(cumulative_removed),
        "removed": pa.ListArray.from_arrays(span_offsets, spans),
    }
    return columns, ~is_removed, offsets - cumulative_removed


def _split_into_batches(
    runs: Records, byte_offsets: np.ndarray, block_bytes: int
) -> Iterator[Records]:
    batch_ids = byte_offsets * _PORTIONS_PER_BLOCK // block_bytes
    return (take(runs, batch_ids == batch_id) for batch_id in np.unique(batch_ids))


def _sketch_buckets(anchors: np.ndarray, row: int) -> np.ndarray:
    return arrays.hash_to_shard(
        arrays.mix64(anchors + np.uint64(row + 1)), SKETCH_WIDTH
    )


def _merge_sketches(hot_count: int, shard: int, parts: Parts) -> Iterator[Part]:
    sketches = parts["sketch"]
    estimates = np.full(count(sketches), hot_count)
    for row in range(SKETCH_DEPTH):
        buckets = sketches[f"row_{row}"]
        estimates = np.minimum(
            estimates, np.bincount(buckets, sketches["count"])[buckets]
        )
    yield make_response("estimates", sketches, {"count": estimates.astype(np.uint16)})


def _build_runs(symbols: Symbols, windows: WindowConfig) -> Records:
    """Group a block's windows into runs. ``recurs`` flags runs with their anchor at several offsets."""
    offsets = symbols.offsets
    start_limits = np.maximum(offsets[1:] - windows.length + 1, offsets[:-1])
    is_start = arrays.spans_to_mask(offsets[-1], offsets[:-1], start_limits)
    chunks = []
    for start in range(0, max(offsets[-1], 1), _WINDOWS_AT_ONCE):
        end = min(start + _WINDOWS_AT_ONCE + windows.length - 1, offsets[-1])
        hashes = symbols.hashes(start, end, windows.anchor_length)
        runs = _select_anchor_runs(
            hashes, is_start[start:], windows.length - windows.anchor_length + 1
        )
        chunks.append(runs | {"start": runs["start"] + start})
    return concat(chunks)


def _select_anchor_runs(
    hashes: np.ndarray, is_start: np.ndarray, hashes_per_window: int
) -> Records:
    # Store the position in the low 32 bits so that ties resolve to the leftmost minimum hash.
    min_keys = (hashes & ~_LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
    for step in arrays.doubling_steps(hashes_per_window):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
    change_points = np.flatnonzero(arrays.changes(min_keys, is_start[: len(min_keys)]))
    anchors = hashes[min_keys[change_points] & _LOW_HALF]
    # In periodic text the anchor shifts every period but keeps its hash. Treat that as one run.
    run_starts = np.flatnonzero(
        arrays.changes(anchors, is_start[change_points], change_points // _LONGEST_RUN)
    )
    runs = {
        "start": change_points[run_starts],
        "windows": np.diff(change_points[run_starts], append=len(min_keys)),
        "anchor": arrays.mix64(anchors[run_starts]),
        "recurs": np.diff(run_starts, append=len(change_points)) > 1,
    }
    return take(runs, is_start[runs["start"]])
