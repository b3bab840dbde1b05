"""Per-document token counts without tokenizing the full corpus.

Texts are split into *pre-tokens* at boundaries that no token can span. Each distinct pre-token in
the corpus is tokenized once, and its token count is joined back to the per-document pre-token
frequencies. Token IDs are never materialized per document.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length
from tokenizers import Tokenizer

from aulario.llm import arrays
from aulario.llm.blocks import (
    BLOCK_BYTES,
    Part,
    Parts,
    make_response,
    make_request,
    partition_into_blocks,
    restore_request_order,
)
from aulario.llm.frames import select_id_and_text
from aulario.llm.records import count, decode_doc_ids, encode_doc_ids

_PRE_TOKEN_BATCH_SIZE = 4096

_UNSURE, _SPACE, _LETTER, _PUNCTUATION, _VISIBLE = range(5)
_BYTE_CLASSES = np.full(256, _UNSURE, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _LETTER
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
# UTF-8 lead bytes that cannot start a whitespace character: all except C2, E1, E2 and E3.
_BYTE_CLASSES[0xC3:0xE1] = _BYTE_CLASSES[0xE4:] = _VISIBLE


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 size) and ``n_tokens`` for each row.

    The tokenizer is loaded on the driver from a ``tokenizers`` JSON file. No special tokens are
    added, and truncation and padding are disabled. A special token's string in a text counts as
    that token. Splitting is only known to be safe for GPT-2-style byte-level tokenizers; others
    tokenize each distinct text in full, which is still exact but slower.

    Only the ID and text columns are read. Null text is treated as empty and has no tokens. IDs are
    only passed through, so they may be null or duplicated. Empty input returns an empty result.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    texts = select_id_and_text(docs).select(
        "doc_id",
        octet_length("text").alias("n_bytes"),
        make_valid_utf8("text").alias("text"),
    )
    count_pre_tokens = partial(
        _count_pre_tokens, _get_added_tokens(json.loads(tokenizer.to_str()))
    )
    corpus, shards = partition_into_blocks(texts, count_pre_tokens, block_bytes)

    def request_token_counts(block: int, parts: Parts) -> Iterator[Part]:
        pre_tokens = parts["pre_tokens"]
        target_shards = arrays.hash_to_shard(
            arrays.hash_strings(pre_tokens["text"]), shards
        )
        yield make_request("pre_tokens", block, target_shards, pre_tokens)

    def compute_token_counts(shard: int, parts: Parts) -> Iterator[Part]:
        requested = parts["pre_tokens"]["text"].dictionary_encode()
        distinct = requested.dictionary.cast(pa.large_string())
        counts = []
        for start in range(0, len(distinct), _PRE_TOKEN_BATCH_SIZE):
            batch = distinct[start : start + _PRE_TOKEN_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            counts += [
                len(tokenizer_bc.value.encode(text, add_special_tokens=False))
                for text in batch
            ]
        response = {"pieces": np.array(counts)[requested.indices.to_numpy()]}
        yield make_response("pieces", parts["pre_tokens"], response)

    def sum_tokens_per_doc(block: int, parts: Parts) -> Iterator[dict]:
        block_docs = parts["docs"]
        freqs = parts["frequencies"]
        counts = (
            restore_request_order(parts["pieces"])["pieces"]
            if "pieces" in parts
            else np.zeros(0)
        )
        totals = np.bincount(
            freqs["doc"], freqs["times"] * counts[freqs["pre_token"]], count(block_docs)
        )
        yield {
            "doc_id": decode_doc_ids(block_docs),
            "n_bytes": block_docs["n_bytes"],
            "n_tokens": totals.astype(int),
        }

    token_counts = (
        corpus.in_place("pre_tokens")
        .apply(request_token_counts)
        .apply(compute_token_counts)
    )
    joined = corpus.only("docs", "frequencies") + token_counts
    return joined.to_frame(
        sum_tokens_per_doc, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def _get_added_tokens(config: dict) -> list[bytes] | None:
    """Return the added tokens if the tokenizer uses GPT-2-style pre-tokenization, else ``None``."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    is_gpt2_style = (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    return [token["content"].encode() for token in added] if is_gpt2_style else None


def _find_safe_split_points(data: np.ndarray, added: list[bytes]) -> np.ndarray:
    """Return a mask of byte offsets where a text can be split without changing its tokenization.

    GPT-2's regex ends a word before punctuation, and separates the last whitespace character before
    a word from any preceding whitespace. Added tokens are matched first, so no split may touch one.
    """
    byte_classes = _BYTE_CLASSES[data]
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (byte_classes[:-1] == _LETTER) & (
        byte_classes[1:] == _PUNCTUATION
    )
    split_mask[:-2] |= (byte_classes[:-1] == _SPACE) & (byte_classes[1:] > _SPACE)
    raw_bytes = data.tobytes()
    for token in added:
        pos = -1
        while (pos := raw_bytes.find(token, pos + 1)) >= 0:
            split_mask[max(pos - 1, 0) : pos + len(token)] = False
    return split_mask


def _count_pre_tokens(added: list[bytes] | None, docs: pa.Table) -> Parts:
    """Return a block's distinct pre-tokens and their per-document frequencies (``times``)."""
    data, offsets = arrays.strings_to_buffers(docs["text"])
    split_mask = (
        np.zeros(len(data) + 1, bool)
        if added is None
        else _find_safe_split_points(data, added)
    )
    # Don't split before a text's last byte, since the lookahead there reads into the next text.
    split_mask[offsets - 1] = False
    split_mask[offsets] = True
    starts = np.flatnonzero(split_mask)
    pre_tokens = arrays.buffers_to_strings(data, starts).dictionary_encode()
    codes = pre_tokens.indices.to_numpy().astype(np.int64)
    doc_idx = arrays.parent_indices(np.searchsorted(starts, offsets))
    pair_keys, counts = np.unique(codes * len(docs) + doc_idx, return_counts=True)
    return {
        "docs": encode_doc_ids(docs) | {"n_bytes": docs["n_bytes"].to_numpy()},
        "pre_tokens": {"text": pre_tokens.dictionary},
        "frequencies": {
            "pre_token": pair_keys // len(docs),
            "doc": pair_keys % len(docs),
            "times": counts,
        },
    }
