"""Detect benchmark contamination in a corpus using greedy string tiling.

A *seed* is a short word n-gram. Documents are joined to benchmark items on shared seeds, and each
candidate pair is tiled with its longest matches (see ``tiling``). Tiles may appear in any order, so
an item is detected even if its sentences were reordered or scattered. Only the document spans
covered by candidate seeds are shuffled.

Matching ignores case and punctuation. A null text has no words, and an item shorter than a seed
never matches. Ids may be null or duplicated on either side: each row is evaluated on its own text.
If the benchmark is empty, all documents are clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    zeroifnull,
)

from aulario.llm import arrays
from aulario.llm.frames import (
    row_key,
    set_aside,
    materialize_and_clean_shuffle,
    split_by_ids,
    text_or_empty,
)
from aulario.llm.tiling import greedy_tiles
from aulario.operators.joins import lookup_join

_TILE_FIELDS = ("item_start", "doc_start", "length")
_TILES = "array<struct<item_start: bigint, doc_start: bigint, length: bigint>>"
_CHUNK_BYTES = 2**21
# The seed Bloom filter has 2^21 64-bit words (16 MB), regardless of benchmark size.
_BLOOM_INDEX_BITS = 21
# Seeds that occur in more items than this are boilerplate, such as "which of the following".
_COMMON_SEED_THRESHOLD = 16


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    seed_words: int = 4,
) -> DataFrame:
    """Return the document-item pairs whose tiles cover at least ``min_coverage`` of the item.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, ``coverage``
    and ``tiles``. Tiles are at least ``seed_words`` long and their starts are 0-based word offsets.
    """
    overlaps = _compute_overlaps(docs, benchmark, min_coverage, seed_words)
    return overlaps.select("key.doc_id", "item_id", "coverage", "tiles")


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    seed_words: int = 4,
) -> DataFrame:
    """Return all rows, flagging those matched by ``find_benchmark_overlaps`` as ``contaminated``.

    Also adds the highest ``coverage`` and its ``item_id`` (the smallest on ties), which are 0 and
    null for clean rows. These three columns replace any input columns of the same names.
    """
    overlaps = _compute_overlaps(docs, benchmark, min_coverage, seed_words)
    best_match = F.min(
        struct(-col("coverage"), isnull("item_id"), "item_id", "coverage")
    )
    matches = materialize_and_clean_shuffle(
        overlaps.groupBy("key").agg(best_match.alias("best"))
    )
    docs, restore_columns = set_aside(docs, ("contaminated", "coverage", "item_id"))
    candidates, clean_docs = split_by_ids(docs, matches.select("key.doc_id"))
    candidates = (
        candidates.select("*", row_key()).join(matches, "key", "left").drop("key")
    )
    marked = candidates.unionByName(clean_docs, allowMissingColumns=True).select(
        "*",
        isnotnull("best").alias("contaminated"),
        zeroifnull("best.coverage").alias("coverage"),
        "best.item_id",
    )
    return restore_columns(marked)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    seed_words: int = 4,
) -> DataFrame:
    """Drop contaminated rows and return the rest unchanged."""
    docs, restore_columns = set_aside(docs)
    marked = mark_contaminated(docs, benchmark, min_coverage, seed_words)
    return restore_columns(marked.filter(~col("contaminated")))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float, seed_words: int
) -> DataFrame:
    valid_text = make_valid_utf8(text_or_empty()).alias("text")
    item_id_ddl = f"item_id {benchmark.select('item_id').dtypes[0][1]}"
    items = materialize_and_clean_shuffle(
        benchmark.select("item_id", valid_text)
        .mapInArrow(
            partial(_extract_item_seeds, seed_words),
            f"{item_id_ddl}, pattern array<bigint>, seeds array<bigint>",
        )
        .withColumn("item", monotonically_increasing_id())
    )
    seed_index = _build_seed_index(items, min_coverage, seed_words)
    candidate_spans = materialize_and_clean_shuffle(
        docs.select(row_key(), valid_text)
        .mapInArrow(
            partial(_extract_candidate_spans, _build_bloom_filter(items), seed_words),
            """key struct<doc_id: bigint, text_hash: bigint>,
            places array<bigint>, words array<bigint>, seeds array<bigint>""",
        )
        .withColumn("row", monotonically_increasing_id())
    )

    doc_seeds = candidate_spans.select(
        "row", explode(array_distinct("seeds")).alias("seed")
    )
    seed_matches = lookup_join(doc_seeds, seed_index, ["seed"], spread_by="row").select(
        "row", inline("items")
    )
    candidate_pairs = materialize_and_clean_shuffle(
        seed_matches.groupBy("row", "item", "missing")
        .agg(F.sum("times").alias("times"))
        .filter(col("times") * seed_words >= col("missing"))
        .select("row", "item")
    )
    return (
        lookup_join(candidate_pairs, items.drop("seeds"), ["item"], spread_by="row")
        .join(candidate_spans.drop("seeds"), "row")
        .mapInArrow(
            partial(_tile_candidate_pairs, seed_words),
            f"key struct<doc_id: bigint, text_hash: bigint>, {item_id_ddl}, "
            f"coverage double, tiles {_TILES}",
        )
        .filter(col("coverage") >= min_coverage)
    )


def _build_seed_index(
    items: DataFrame, min_coverage: float, seed_words: int
) -> DataFrame:
    """Build an inverted index from each ``seed`` to its candidate ``items``.

    ``missing`` is the number of words an item needs beyond its boilerplate to reach
    ``min_coverage``. If it is positive, a matching document must also share a non-boilerplate seed,
    so the item's boilerplate seeds are left out. This avoids a many-to-many join on common seeds.
    """
    seeds = items.select("item", size("pattern").alias("size"), posexplode("seeds"))
    seeds = seeds.withColumnRenamed("col", "seed")
    common_flags = seeds.groupBy("seed").agg(
        (count_distinct("item") > _COMMON_SEED_THRESHOLD).alias("common")
    )
    seeds = seeds.join(common_flags, "seed")
    boilerplate_positions = when(
        col("common"), sequence("pos", col("pos") + (seed_words - 1))
    )
    num_boilerplate_words = size(
        array_distinct(flatten(collect_list(boilerplate_positions)))
    )
    missing_counts = seeds.groupBy("item").agg(
        (floor(min_coverage * F.max("size")) - num_boilerplate_words).alias("missing")
    )
    return materialize_and_clean_shuffle(
        seeds.join(missing_counts, "item")
        .filter("NOT common OR missing <= 0")
        .groupBy("seed", "item", "missing")
        .agg(count("*").alias("times"))
        .groupBy("seed")
        .agg(collect_list(struct("item", "missing", "times")).alias("items"))
    )


def _build_bloom_filter(items: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter: a seed's high bits select a word, its lower bits three bits in it."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (16, 22, 28)
    )
    nonzero_words = (
        items.select(explode("seeds").alias("seed"))
        .groupBy(shiftrightunsigned("seed", 64 - _BLOOM_INDEX_BITS).alias("word"))
        .agg(bit_or(expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(2**_BLOOM_INDEX_BITS, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint64))


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    filter_words = bloom_filter[seeds >> (64 - _BLOOM_INDEX_BITS)]
    hits = np.flatnonzero(filter_words)
    for shift in (16, 22, 28):
        hits = hits[(filter_words[hits] >> ((seeds[hits] >> shift) & 63)) & 1 == 1]
    return hits


def _gather_lists(
    values: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather ``values`` at the ascending ``indices`` into one list per text."""
    return pa.ListArray.from_arrays(
        np.searchsorted(indices, offsets), values[indices].view(np.int64)
    )


def _extract_item_seeds(
    seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, _CHUNK_BYTES):
        words = arrays.tokenize_normalized(chunk["text"])
        hashes, offsets = words.hashes(), words.offsets
        starts = arrays.concat_ranges(
            offsets[:-1], (np.diff(offsets) - seed_words + 1).clip(min=0)
        )
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"].combine_chunks(),
                "pattern": _gather_lists(hashes, np.arange(len(hashes)), offsets),
                "seeds": _gather_lists(
                    arrays.window_hashes(hashes, seed_words), starts, offsets
                ),
            }
        )


def _extract_candidate_spans(
    seed_filter: Broadcast, seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document with Bloom filter hits, yield those seeds and the words they cover."""
    for chunk in arrays.iter_chunks(batches, _CHUNK_BYTES):
        words = arrays.tokenize_normalized(chunk["text"])
        hashes, offsets = words.hashes(), words.offsets
        seeds = arrays.window_hashes(hashes, seed_words)
        starts = _probe_bloom_filter(seed_filter.value, seeds)
        starts = starts[
            starts + seed_words <= offsets[np.searchsorted(offsets, starts, "right")]
        ]
        covered_indices = np.flatnonzero(
            arrays.spans_to_mask(len(hashes), starts, starts + seed_words)
        )
        positions = arrays.concat_ranges(
            np.zeros(len(chunk), np.int64), np.diff(offsets)
        )
        spans = {
            "key": chunk["key"].combine_chunks(),
            "places": _gather_lists(positions, covered_indices, offsets),
            "words": _gather_lists(hashes, covered_indices, offsets),
            "seeds": _gather_lists(seeds, starts, offsets),
        }
        yield pa.record_batch(spans).filter(
            np.diff(np.searchsorted(starts, offsets)) > 0
        )


def _tile_candidate_pairs(
    seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles_type = pa.list_(pa.struct([(name, pa.int64()) for name in _TILE_FIELDS]))
    for batch in batches:
        coverages, tilings = [], []
        for pattern, positions, words in zip(
            batch["pattern"], batch["places"], batch["words"]
        ):
            positions = positions.values.to_numpy()
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            text = np.insert(words.values.to_numpy().astype(object), gaps, None)
            positions = np.insert(positions, gaps, -1)
            tiles = greedy_tiles(pattern.as_py(), text, seed_words)
            coverages.append(sum(tile.length for tile in tiles) / len(pattern))
            tilings.append(
                [
                    (item_start, int(positions[text_start]), length)
                    for item_start, text_start, length in tiles
                ]
            )
        result = batch.select(["key", "item_id"])
        result = result.append_column("coverage", pa.array(coverages, pa.float64()))
        yield result.append_column("tiles", pa.array(tilings, tiles_type))
