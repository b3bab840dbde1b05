from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from aulario.llm.token_counts import count_tokens, resolve_tokenizer_path
from tests.llm.corpus import documents, generate_edge_case_docs
from tests.support import assert_same_rows, rows_of

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x85\xa0\u1680\u2028\u3000",
    *[
        "  ",
        "\n\n",
        "'s",
        "'",
        "ll",
        "don",
        "'t",
        "The",
        "é",
        "ß",
        "日本",
        "😀",
        "42",
        "٣",
        ".",
    ],
    *["!?", "<", "|", "<|endoftext|>", "<|endoftext", "\0"],
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_match_tokenizers_library(spark, name):
    rng = random.Random(6)
    docs = generate_edge_case_docs() + [
        (doc_id, "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(1, 14))))
        for doc_id in range(3000, 9000)
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = [text or "" for _, text in docs]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert_same_rows(
        rows_of(
            count_tokens(
                documents(spark, docs),
                resolve_tokenizer_path(name),
                block_bytes=100_000,
            )
        ),
        [
            (doc[0], len(text.encode()), len(encoding))
            for doc, text, encoding in zip(docs, texts, encodings)
        ],
    )


def test_null_and_empty_texts_have_no_tokens(spark):
    docs_df = documents(spark, [(1, None), (2, "")])
    counts_df = count_tokens(docs_df, resolve_tokenizer_path("byte_bpe_50k.json"))
    assert sorted(rows_of(counts_df)) == [(1, 0, 0), (2, 0, 0)]
