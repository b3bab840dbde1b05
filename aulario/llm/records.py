"""Columnar serialization of many small records into a single binary value.

One Spark row per token or byte of a corpus would take many times the size of the text itself. With
columnar encoding and compression, each record takes only a few bytes.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from aulario.llm.arrays import strings_to_buffers, sizes_to_offsets, buffers_to_strings

# Equal-length columns: numeric NumPy arrays, or Arrow string arrays without nulls.
Records = dict[str, np.ndarray | pa.Array]

# Below this record count, a separate code table per byte plane costs more space than it saves.
_SEPARATE_CODE_TABLES_THRESHOLD = 256


def count(records: Records) -> int:
    return len(next(iter(records.values())))


def take(records: Records, selector: np.ndarray) -> Records:
    """Select records by boolean mask or index array."""
    indices = np.flatnonzero(selector) if selector.dtype == bool else selector
    return {name: column.take(indices) for name, column in records.items()}


def concat(chunks: Sequence[Records]) -> Records:
    def concat_columns(columns: list):
        is_arrow = isinstance(columns[0], pa.Array)
        return pa.concat_arrays(columns) if is_arrow else np.concatenate(columns)

    return {
        name: concat_columns([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def pack(records: Records) -> bytes:
    return pack_pieces(records, np.array([0, count(records)]))[0]


def pack_pieces(records: Records, boundaries: np.ndarray) -> list[bytes]:
    """Split records at ``boundaries`` and serialize them as independently decodable chunks.

    Non-decreasing columns are delta-encoded, and numbers are split into byte planes. Encoding is
    vectorized across chunks, so thousands of small chunks cost little more than one large one.
    """
    starts = boundaries[:-1]
    num_records = count(records)
    layout, headers, planes, text_buffers = [], [np.diff(boundaries)], [], []
    for name, column in records.items():
        is_text = not isinstance(column, np.ndarray)
        if is_text:
            data, offsets = strings_to_buffers(column)
            text_buffers.append((data, offsets[boundaries].tolist()))
            column = np.diff(offsets)
        values = np.ascontiguousarray(column).view(f"<u{column.itemsize}")
        non_decreasing = values[1:] >= values[:-1]
        non_decreasing[starts[1:] - 1] = True
        use_delta = num_records > len(starts) and bool(non_decreasing.all())
        if use_delta:
            headers.append(values[starts])
            values = np.diff(values, prepend=values[0])
            values[starts] = 0
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        planes += [
            values.view(np.uint8)[byte :: column.itemsize].copy()
            for byte in range(width)
        ]
        layout.append((name, column.dtype.str, width, int(use_delta), int(is_text)))

    layout_json = json.dumps(layout, separators=(",", ":")).encode() + b"\n"
    headers = np.column_stack([header.astype("<u8") for header in headers])
    planes = np.array(planes, np.uint8).reshape(len(planes), num_records)
    compressor = zstandard.ZstdCompressor(level=1)
    chunks = []
    for i, (start, end) in enumerate(pairwise(boundaries.tolist())):
        header, chunk_planes = headers[i].tobytes(), planes[:, start:end]
        is_small = end - start < _SEPARATE_CODE_TABLES_THRESHOLD
        sections = (
            [header + chunk_planes.tobytes()] if is_small else [header, *chunk_planes]
        )
        sections += [data[bounds[i] : bounds[i + 1]] for data, bounds in text_buffers]
        chunks.append(layout_json + _compress_sections(compressor, sections))
    return chunks


def unpack(*chunks: bytes) -> Records:
    """Deserialize and concatenate chunks. Record order is guaranteed only within each chunk."""
    decompressor = zstandard.ZstdDecompressor()
    by_layout = defaultdict(list)
    for chunk in chunks:
        layout_json, _, body = chunk.partition(b"\n")
        by_layout[layout_json].append(decompressor.decompress(body))
    decoded = [
        _decode_pieces(json.loads(layout_json), by_layout.pop(layout_json))
        for layout_json in list(by_layout)
    ]
    return decoded[0] if len(decoded) == 1 else concat(decoded)


def encode_doc_ids(docs: pa.Table) -> Records:
    """Encode the nullable ``doc_id`` as a non-null value column and a null mask."""
    ids = docs["doc_id"]
    return {"doc_id": ids.fill_null(0).to_numpy(), "no_id": ids.is_null().to_numpy()}


def decode_doc_ids(records: Records) -> pa.Array:
    """Restore the nullable ``doc_id`` from the output of ``encode_doc_ids``."""
    return pa.array(records["doc_id"], mask=records["no_id"])


def _compress_sections(
    compressor: zstandard.ZstdCompressor, sections: Sequence[bytes]
) -> bytes:
    """Compress the sections into one frame, with a separate code table for each section."""
    if len(sections) == 1:
        return compressor.compress(sections[0])
    stream = compressor.compressobj(size=sum(map(len, sections)))
    compressed = []
    for section in sections:
        compressed += [
            stream.compress(section),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*compressed, stream.flush()])


def _decode_pieces(layout: Sequence[list], chunks: Sequence[bytes]) -> Records:
    """Decode chunks that share a layout.

    Each chunk's header holds its record count and the first value of each delta-encoded column.
    """
    _, _, widths, delta_flags, _ = zip(*layout)
    header_size = 8 * (1 + sum(delta_flags))
    num_planes = sum(widths)
    headers = np.frombuffer(b"".join([chunk[:header_size] for chunk in chunks]), "<i8")
    sizes, *base_values = headers.reshape(len(chunks), -1).T
    boundaries = sizes_to_offsets(sizes)
    ends = header_size + num_planes * sizes
    planes = [
        np.ndarray((num_planes, n), np.uint8, buf, header_size)
        for buf, n in zip(chunks, sizes.tolist())
    ]
    planes = iter(np.concatenate(planes, axis=1))
    records = {}
    for name, dtype, width, use_delta, is_text in layout:
        column = np.zeros(boundaries[-1], dtype)
        for byte in range(width):
            column.view(np.uint8)[byte :: column.itemsize] = next(planes)
        if use_delta:
            values = column.view(f"<u{column.itemsize}")
            np.cumsum(values, dtype=values.dtype, out=values)
            values += np.repeat(
                base_values.pop(0).astype(values.dtype) - values[boundaries[:-1]], sizes
            )
        if is_text:
            offsets = sizes_to_offsets(column)
            starts = ends
            ends = ends + np.diff(offsets[boundaries])
            spans = zip(map(memoryview, chunks), starts.tolist(), ends.tolist())
            data = b"".join([chunk[start:end] for chunk, start, end in spans])
            column = buffers_to_strings(np.frombuffer(data, np.uint8), offsets)
        records[name] = column
    return records
