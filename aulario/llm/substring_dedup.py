"""Word-level substring deduplication with a count-min sketch prefilter.

The first pass estimates window frequencies from merged sketches (see ``repeats``). The second
shuffles only the windows estimated to repeat and groups them by exact content, so hashes select the
candidates for comparison but never determine what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aulario.llm import arrays
from aulario.llm.blocks import BLOCK_BYTES, Part, Parts
from aulario.llm.records import Records, take
from aulario.llm.repeats import (
    SPANS,
    WindowConfig,
    batch_by_anchor,
    filter_possible_overlaps,
    cut,
    first_of_equal,
    find_candidate_runs,
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. "Earlier" means a
    smaller ID, or an earlier start in the same document. Windows are matched against the original
    input, not the text left after removal.

    Each output row has ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans (0-based,
    end-exclusive) and ``text``, the remaining words joined by spaces. No other column is read. Null
    text has no words, null IDs sort last, and rows with the same ID are taken in input order, so
    the second of two identical rows is the duplicate. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    split_hot_runs = partial(_deduplicate_into_single_windows, window)
    window_config = WindowConfig(_WordSymbols, window, anchor_length=(window + 1) // 2)
    corpus, candidates = find_candidate_runs(
        docs, window_config, block_bytes, split_hot=split_hot_runs
    )

    def find_exact_duplicates(shard: int, parts: Parts) -> Iterator[Part]:
        if "removed" in parts:
            yield Part("removed", shard, parts["removed"])
        if "runs" in parts:
            for runs in batch_by_anchor(parts["runs"], block_bytes):
                # Deduplicating whole runs handles all their windows at once. Hot runs have a single
                # window, so they need no further check.
                distinct_runs, removals = first_of_equal(runs)
                yield removals
                runs = filter_possible_overlaps(
                    take(distinct_runs, ~distinct_runs["hot"])
                )
                yield _deduplicate_windows(
                    window, runs, arrays.tokenize_whitespace(runs["content"])
                )[1]
        # Free memory now: workers idle while Spark shuffles the texts, when its heap usage peaks.
        pa.default_memory_pool().release_unused()

    def apply_removals(block: int, parts: Parts) -> Iterator[dict]:
        words = arrays.tokenize_whitespace(parts["texts"]["text"])
        columns, keep_mask, offsets = cut(parts, words.offsets, window)
        yield columns | {
            "text": _join_words(words.spellings.take(words.codes[keep_mask]), offsets)
        }

    removed = candidates.apply(find_exact_duplicates).settled()
    schema = (
        f"doc_id bigint, size bigint, n_removed bigint, removed {SPANS}, text binary"
    )
    result = (
        (corpus + removed)
        .to_frame(apply_removals, schema)
        .withColumnRenamed("size", "n_words")
    )
    return result.withColumn("text", result["text"].cast("string"))


class _WordSymbols:
    def __init__(self, texts: pa.Array) -> None:
        self._words = arrays.tokenize_whitespace(texts)
        self._hashes = self._words.hashes()
        self.offsets = self._words.offsets

    def hashes(self, start: int, end: int, width: int) -> np.ndarray:
        return arrays.window_hashes(self._hashes[start:end], width)

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return _spans_to_strings(self._words, starts, ends - starts)


def _deduplicate_into_single_windows(
    window: int, runs: Records
) -> tuple[Records, Part]:
    """Return each window's first occurrence as its own run, and a removal part for duplicates."""
    words = arrays.tokenize_whitespace(runs["content"])
    distinct_windows, removals = _deduplicate_windows(window, runs, words)
    starts = distinct_windows.pop("at")
    return (
        distinct_windows
        | {"content": _spans_to_strings(words, starts, np.full(len(starts), window))},
        removals,
    )


def _deduplicate_windows(
    window: int, runs: Records, words: arrays.EncodedWords
) -> tuple[Records, Part]:
    """Explode runs into windows and deduplicate them with ``first_of_equal``.

    The ``at`` column holds each window's start offset in ``words``. The ``content`` column holds
    its rank, because materializing the text would repeat every word ``window`` times.
    """
    starts = arrays.concat_ranges(words.offsets[:-1], runs["windows"])
    run_metadata = {name: column for name, column in runs.items() if name != "content"}
    window_records = take(
        run_metadata, arrays.parent_indices(arrays.sizes_to_offsets(runs["windows"]))
    ) | {
        "start": arrays.concat_ranges(runs["start"], runs["windows"]),
        "windows": np.ones(len(starts), np.int64),
        "content": pa.array(arrays.window_ranks(words.codes, window)[starts]),
        "at": starts,
    }
    return first_of_equal(window_records)


def _spans_to_strings(
    words: arrays.EncodedWords, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Convert word spans to strings. Spans overlap, so they are batched to limit memory use."""
    chunks = []
    for batch in np.array_split(np.arange(len(starts)), 1 + sizes.sum() // 2**19):
        codes = words.codes[arrays.concat_ranges(starts[batch], sizes[batch])]
        chunks.append(
            _join_words(
                words.spellings.take(codes), arrays.sizes_to_offsets(sizes[batch])
            )
        )
    return pa.concat_arrays(chunks)


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, words), pa.scalar(" ", words.type)
    )
