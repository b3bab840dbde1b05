"""Vectorized tokenization, hashing and span operations on batches of texts, for use in tasks.

Ragged data is one flat array plus ``offsets``: text i maps to ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WIDTH_BITS = np.uint64(32)
# Per-row overhead added to the text size, so that chunks of tiny texts are bounded too.
_ROW_BYTES = 64


class EncodedWords(NamedTuple):
    """Dictionary-encoded tokens of a batch of texts: ``codes`` index into ``spellings``."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.spellings)[self.codes]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about ``chunk_bytes`` of ``text``, never splitting a text."""
    pending, remaining = [], chunk_bytes
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            pending.append(batch.slice(start, end - start))
            remaining -= offsets[end] - offsets[start]
            start = end
            if remaining <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining = [], chunk_bytes
    if pending:
        yield pa.Table.from_batches(pending)


def strings_to_buffers(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``strings_to_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent text for each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def tokenize_whitespace(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    """Split texts on ASCII whitespace, without normalizing the tokens."""
    data, offsets = strings_to_buffers(texts)
    return _words(data, offsets, ~is_space(data))


def tokenize_normalized(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    """Split texts into lowercase tokens without punctuation. The texts must be valid UTF-8."""
    data, offsets = strings_to_buffers(pc.utf8_lower(texts))
    word_mask = (
        (data >= 0x80)
        | ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
    )
    # Latin-1 symbols (U+0080 to U+00BF) and punctuation (U+2000 to U+203F) also delimit tokens.
    symbols = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    word_mask[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = (
        False
    )
    return _words(data, offsets, word_mask)


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the starts, ends and offsets of the maximal runs of true values within each text."""
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    return (
        starts,
        np.flatnonzero(mask & ~continues_span[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any span. Spans may overlap."""
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate(np.concatenate([[0], ends[order]]))
    boundaries = np.column_stack(
        [np.maximum(starts[order], max_ends[:-1]), max_ends[1:]]
    ).ravel()
    lengths = np.diff(boundaries, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> _HALF_WIDTH_BITS
    mixed *= _HASH_MULTIPLIER
    return mixed


def doubling_steps(width: int, current_width: int = 1) -> Iterator[int]:
    """Yield the offsets at which to pair windows to grow from ``current_width`` to ``width``."""
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step


def window_hashes(hashes: np.ndarray, width: int, input_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols, given hashes of ``input_width`` symbols."""
    for step in doubling_steps(width, input_width):
        hashes = mix64(mix64(hashes[:-step]) + hashes[step:])
    return hashes


def window_ranks(codes: np.ndarray, width: int) -> np.ndarray:
    """Assign IDs to sliding windows of ``width`` 31-bit codes. IDs match iff the windows do."""
    for step in doubling_steps(width):
        pairs = (codes[:-step].astype(np.int64) << 32) | codes[step:]
        codes = pa.array(pairs).dictionary_encode().indices.to_numpy()
    return codes


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition uniformly distributed 64-bit hashes into shards, preserving order."""
    return (
        ((hashes >> _HALF_WIDTH_BITS) * np.uint64(n_shards)) >> _HALF_WIDTH_BITS
    ).astype(np.int64)


def _words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> EncodedWords:
    starts, ends, word_offsets = mask_to_spans(word_mask, offsets)
    encoded = buffers_to_strings(
        data[word_mask], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)
