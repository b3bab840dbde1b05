from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aulario.llm import arrays, blocks, records
from aulario.llm.blocks import Part, make_response, make_request, restore_request_order
from aulario.llm.frames import select_id_and_text, set_aside, split_by_ids
from aulario.llm.records import encode_doc_ids
from tests.llm.corpus import documents, measure_largest_group, words_of
from tests.support import assert_same_rows, create_dataframe, rows_of

_TEXTS = st.lists(st.text(" \t\n\x0b\x0c\r\x1c\0aBé ", max_size=12), max_size=6)


@settings(max_examples=200)
@given(_TEXTS)
def test_tokenize_whitespace_splits_on_ascii_whitespace_and_text_boundaries(texts):
    words = arrays.tokenize_whitespace(pa.array(["skipped", *texts])[1:])
    tokens = [word.decode() for word in words.spellings.take(words.codes).to_pylist()]
    actual = [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]
    assert actual == [words_of(text) for text in texts]


def test_tokenize_normalized_lowercases_and_strips_punctuation():
    words = arrays.tokenize_normalized(pa.array(["¿QUÉ? “Yes”—it's 42…"]))
    tokens = words.spellings.take(words.codes).cast(pa.string()).to_pylist()
    assert tokens == ["qué", "yes", "it", "s", "42"]


@settings(max_examples=200)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 6)), max_size=6))
def test_spans_to_mask_marks_positions_covered_by_any_span(spans):
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    expected = [
        any(start <= pos < start + size for start, size in spans) for pos in range(26)
    ]
    assert arrays.spans_to_mask(26, starts, starts + sizes).tolist() == expected


@settings(max_examples=200)
@given(st.lists(st.sampled_from([0, 1, 2**31 - 1]), max_size=30), st.integers(1, 7))
def test_window_ranks_are_equal_iff_windows_are_equal(codes, width):
    ranks = arrays.window_ranks(np.array(codes, np.int32), width).tolist()
    windows = [codes[start : start + width] for start in range(len(codes) - width + 1)]
    assert list(map(ranks.index, ranks)) == list(map(windows.index, windows))


@settings(max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.binary(max_size=5)), max_size=8
    )
)
def test_pack_unpack_round_trip(rows):
    numbers = np.array([number for number, _ in rows], np.int64)
    columns = {
        "any": numbers,
        "rising": np.sort(numbers.view(np.uint64)),
        "flag": np.sort(numbers > 0),
        "real": numbers.astype(np.float32),
        "text": pa.array([text for _, text in rows], pa.large_binary()),
    }
    for name, column in records.unpack(records.pack(columns)).items():
        assert column.tolist() == columns.pop(name).tolist()
    assert not columns


@pytest.mark.parametrize("sizes", [[1, 1, 1], [3, 1, 2], [700, 2, 300]])
def test_pieces_unpack_individually_or_combined(sizes):
    offsets = arrays.sizes_to_offsets(np.array(sizes))
    numbers = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, offsets[-1])
    columns = {
        "any": numbers,
        "rising_in_each": np.concatenate(
            [2**40 // size + 7 * np.arange(size) for size in sizes]
        ),
        "flag": arrays.parent_indices(offsets) != 1,
        "text": pa.array([b"\n" * (n % 3) for n in numbers], pa.large_binary()),
        "more_text": pa.array([b"%d" % n for n in numbers], pa.large_binary()),
    }
    pieces = records.pack_pieces(columns, offsets)
    for piece_indices in ([0], [1], [2], [2, 0, 1]):
        row_indices = np.concatenate(
            [np.arange(offsets[n], offsets[n + 1]) for n in piece_indices]
        )
        actual = records.unpack(*[pieces[n] for n in piece_indices])
        assert pa.table(actual) == pa.table(records.take(columns, row_indices))


@pytest.mark.parametrize("receivers", ["all", "first", "own"])
def test_relay_size_is_bounded_by_largest_block(spark, receivers):
    docs = spark.range(0, 36, 1, 2).selectExpr("id AS doc_id", "'' AS text")
    corpus, _ = blocks.partition_into_blocks(
        docs, lambda rows: {"ids": encode_doc_ids(rows)}, 1
    )
    targets_per_block = {"all": 36, "first": 6, "own": 1}[receivers]

    def send_values(block, parts):
        values = np.arange(360)
        yield Part(
            "sent",
            values % targets_per_block if targets_per_block > 1 else block,
            {"value": values},
        )

    def sum_values(block, parts):
        yield {"sum": [parts["sent"]["value"].sum()]}

    sums, peak_bytes = measure_largest_group(
        spark,
        32,
        lambda: corpus.in_place("ids")
        .apply(send_values)
        .to_frame(sum_values, "sum bigint"),
    )
    num_receivers = targets_per_block if targets_per_block > 1 else 36
    fan_in = 36 if targets_per_block > 1 else 1
    expected = [
        (fan_in * sum(range(block % targets_per_block, 360, targets_per_block)),)
        for block in range(num_receivers)
    ]
    assert_same_rows(sums, expected)
    # In a relay, each 8-byte value also carries an 8-byte destination address.
    assert peak_bytes <= 16 * 360 * 36 // num_receivers


@pytest.mark.parametrize("fan_out", [3, 512])
def test_each_block_receives_its_responses_in_request_order(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    docs = select_id_and_text(documents(spark, [(doc_id, "") for doc_id in range(60)]))
    corpus, _ = blocks.partition_into_blocks(
        docs, lambda rows: {"ids": encode_doc_ids(rows)}, 300
    )
    assert corpus.count > 9

    def request_sums(block, parts):
        yield make_request("asked", block, parts["ids"]["doc_id"] % 7, parts["ids"])

    def respond_with_sums(shard, parts):
        ids = parts["asked"]["doc_id"]
        yield make_response(
            "sums", parts["asked"], {"sum": np.full(len(ids), ids.sum())}
        )

    def attach_sums(block, parts):
        yield {
            "id": parts["ids"]["doc_id"],
            "sum": restore_request_order(parts["sums"])["sum"],
        }

    sums = (
        corpus + corpus.in_place("ids").apply(request_sums).apply(respond_with_sums)
    ).to_frame(attach_sums, "id bigint, sum bigint")
    assert_same_rows(rows_of(sums), [(n, sum(range(n % 7, 60, 7))) for n in range(60)])


def test_passthrough_columns_are_restored_unless_replaced(spark):
    docs = create_dataframe(
        spark, [(1, "t", 2, 3)], "doc_id bigint, text string, Score int, other int"
    )
    renamed, restore = set_aside(docs, ["score"])
    restored = restore(renamed.selectExpr("*", "9 AS score", "8 AS other"))
    assert restored.first().asDict() == {
        "doc_id": 1,
        "text": "t",
        "other": 3,
        "score": 9,
    }


def test_split_by_ids_preserves_all_rows(spark):
    docs = create_dataframe(
        spark, [(None,), *((doc_id,) for doc_id in range(200))], "doc_id int"
    )
    matched, unmatched = split_by_ids(
        docs, create_dataframe(spark, [(None,), (7,), (500,)], "doc_id bigint")
    )
    assert_same_rows(rows_of(matched), [(None,), (7,)])
    assert unmatched.count() == 199
