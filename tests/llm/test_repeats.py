from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.accumulators import AddingAccumulatorParam

from aulario.llm import repeats, substring_dedup, suffix_dedup
from aulario.llm.substring_dedup import remove_repeated_passages
from aulario.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    id_order,
    generate_edge_case_docs,
    generate_near_duplicate_pairs,
    generate_words,
    measure_largest_group,
    words_of,
)
from tests.support import assert_same_rows, rows_of


def brute_force(docs, window_size, split, join):
    """Return each document's ID, symbol count, removed count, removed spans and remaining content."""
    seen, rows = set(), []
    for doc_id, text in sorted(docs, key=id_order):
        symbols = split(text)
        removal_mask = [False] * len(symbols)
        for start in range(len(symbols) - window_size + 1):
            window = join(symbols[start : start + window_size])
            if window in seen:
                removal_mask[start : start + window_size] = [True] * window_size
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(removal_mask)), removal_mask.__getitem__
            )
            if is_removed
        ]
        remaining = join(
            [
                symbol
                for symbol, is_removed in zip(symbols, removal_mask)
                if not is_removed
            ]
        )
        rows.append(
            (
                doc_id,
                len(removal_mask),
                sum(removal_mask),
                [(run[0], run[-1] + 1) for run in runs],
                remaining,
            )
        )
    return rows


def utf8(text):
    return (text or "").encode()


def _collect_as_tuples(df):
    return [(*row[:3], [tuple(span) for span in row[3]], row[4]) for row in rows_of(df)]


_SETTINGS = pytest.mark.parametrize(
    "scale, block_bytes, hot_count",
    [(1, 2**23, 4096), (1, 20_000, 4), (0.05, 60_000, 4096)],
)


@_SETTINGS
def test_repeated_words_match_brute_force(
    spark, monkeypatch, scale, block_bytes, hot_count
):
    monkeypatch.setattr(repeats, "HOT_COUNT", hot_count)
    window_size = round(20 * scale)
    result_df = remove_repeated_passages(
        documents(spark, generate_edge_case_docs()), window_size, block_bytes
    )
    assert_same_rows(
        _collect_as_tuples(result_df),
        brute_force(generate_edge_case_docs(), window_size, words_of, " ".join),
    )


@_SETTINGS
def test_repeated_bytes_match_brute_force(
    spark, monkeypatch, scale, block_bytes, hot_count
):
    monkeypatch.setattr(repeats, "HOT_COUNT", hot_count)
    window_size = round(100 * scale)
    result_df = remove_repeated_bytes(
        documents(spark, generate_edge_case_docs()), window_size, block_bytes
    )
    assert_same_rows(
        _collect_as_tuples(result_df),
        brute_force(generate_edge_case_docs(), window_size, utf8, bytes),
    )


def test_repeats_can_overlap_but_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark, [(1, "abcdefgh"), (2, "ijklmnop"), (3, "cdefghijklmn"), (4, "z" * 13)]
    )
    assert sorted(
        rows_of(remove_repeated_bytes(docs_df, length=12), "doc_id", "kept")
    ) == [
        (1, b"abcdefgh"),
        (2, b"ijklmnop"),
        (3, b"cdefghijklmn"),
        (4, b"z"),
    ]


def test_nothing_is_removed_from_null_or_empty_texts(spark):
    docs_df = documents(spark, [(1, None), (2, "")])
    assert sorted(_collect_as_tuples(remove_repeated_passages(docs_df))) == [
        (1, 0, 0, [], ""),
        (2, 0, 0, [], ""),
    ]
    assert sorted(_collect_as_tuples(remove_repeated_bytes(docs_df))) == [
        (1, 0, 0, [], b""),
        (2, 0, 0, [], b""),
    ]


def test_sketch_has_few_false_positives(spark):
    docs = [
        (n, " ".join(f"w{n}_{position}" for position in range(1000))) for n in range(30)
    ]
    window_config = repeats.WindowConfig(substring_dedup._WordSymbols, 20, 10)
    _, candidates = repeats.find_candidate_runs(
        documents(spark, docs), window_config, 2**16
    )
    assert candidates.records("runs") < 10


def _assert_bounded_group_size(spark, dedup_fn, expected):
    def run_dedup():
        return dedup_fn(
            documents(spark, generate_near_duplicate_pairs()), block_bytes=2000
        )

    _, baseline_size = measure_largest_group(spark, 512, run_dedup)
    low_fan_out_rows, max_group_size = measure_largest_group(spark, 20, run_dedup)
    assert sorted(low_fan_out_rows) == expected
    assert max_group_size <= 2 * baseline_size


def test_word_dedup_memory_is_bounded_when_blocks_exceed_fan_out(spark):
    expected = brute_force(generate_near_duplicate_pairs(), 20, words_of, " ".join)
    _assert_bounded_group_size(spark, remove_repeated_passages, expected)


def test_byte_dedup_memory_is_bounded_when_blocks_exceed_fan_out(spark):
    expected = brute_force(generate_near_duplicate_pairs(), 100, utf8, bytes)
    _assert_bounded_group_size(spark, remove_repeated_bytes, expected)


def _generate_repetitive_docs(kind):
    """Generate synthetic documents: near-duplicate pairs, one large cluster, or a repeated word."""
    rng = random.Random(0)
    if kind == "pairs":
        return generate_near_duplicate_pairs(80)
    if kind == "crowd":
        base_words = generate_words(rng, 180)
        return [
            (n, " ".join(apply_random_edits(rng, base_words, 5))) for n in range(160)
        ]
    return [(n, f"start{n}" + " la" * (200 + n) + f" end{n}") for n in range(40)]


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator of the content size, in bytes, of each batch that tasks compare."""
    batch_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    original_corpus_order = repeats.corpus_order

    def corpus_order_spy(occurrences):
        if "content" in occurrences:
            batch_sizes.add([occurrences["content"].nbytes])
        return original_corpus_order(occurrences)

    monkeypatch.setattr(repeats, "corpus_order", corpus_order_spy)
    return batch_sizes


@pytest.mark.parametrize(
    "kind, hot_count", [("pairs", 4096), ("crowd", 16), ("periodic", 4096)]
)
def test_word_comparison_batches_do_not_exceed_block_size(
    spark, monkeypatch, compared, kind, hot_count
):
    monkeypatch.setattr(repeats, "HOT_COUNT", hot_count)
    docs = _generate_repetitive_docs(kind)
    result_df = remove_repeated_passages(documents(spark, docs), block_bytes=40_000)
    assert_same_rows(
        _collect_as_tuples(result_df), brute_force(docs, 20, words_of, " ".join)
    )
    assert max(compared.value) <= 40_000


def test_byte_comparison_batches_do_not_exceed_block_size(spark, compared):
    window_config = repeats.WindowConfig(suffix_dedup._ByteSymbols, 100, 50)
    _, candidates = repeats.find_candidate_runs(
        documents(spark, _generate_repetitive_docs("pairs")), window_config, 40_000
    )
    assert candidates.records("runs") > 0
    assert max(compared.value) <= 40_000
