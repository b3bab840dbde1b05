"""Block-wise processing of packed records: ``groupBy(block).applyInArrow`` on compressed columns.

A *block* is a numbered group of bounded size: a few megabytes of documents, or the keys that hash
to one shard. It contains named *parts*, each a set of records. A *step* is a function that takes a
block's id and parts and yields ``Part``s addressed to any blocks. Steps are deterministic, so Spark
can recompute them after a failure, but they must not depend on the order of incoming records.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aulario.llm.arrays import changes, iter_chunks
from aulario.llm.frames import materialize_and_clean_shuffle
from aulario.llm.records import Records, count, pack, pack_pieces, take, unpack
from aulario.operators.numbering import SORT_KEY, add_row_numbers_from_sort_key

BLOCK_BYTES = 8 * 2**20
# Maximum number of partitions a block's records are split into per shuffle. Larger block counts use
# extra shuffle rounds, so the number of packed rows doesn't grow quadratically with corpus size.
FAN_OUT = 4096

_PACKED = "part string, records bigint, packed binary"
_ROWS = f"block bigint, sender bigint, {_PACKED}"

Parts = dict[str, Records]


class Part(NamedTuple):
    """Named records and their destination ``to``: a single block id, or one per record."""

    name: str
    to: int | np.ndarray
    records: Records


Step = Callable[[int, Parts], Iterable[Part]]


@dataclass(frozen=True)
class Blocks:
    """Packed ``rows`` for approximately ``count`` blocks."""

    rows: DataFrame
    count: int
    one_row_each: bool = False

    def only(self, *parts: str) -> Blocks:
        return replace(self, rows=self.rows.where(col("part").isin(*parts)))

    def in_place(self, part: str) -> Blocks:
        """Select a part stored as one row per block, so the next step can skip the shuffle."""
        return replace(self.only(part), one_row_each=True)

    def __add__(self, other: Blocks) -> Blocks:
        return Blocks(self.rows.unionByName(other.rows), max(self.count, other.count))

    def settled(self) -> Blocks:
        return replace(self, rows=materialize_and_clean_shuffle(self.rows))

    def records(self, part: str) -> int:
        return self.only(part).rows.agg(F.sum("records")).first()[0] or 0

    def apply(self, step: Step) -> Blocks:
        """Run ``step`` on each block and route the parts it yields to their destination blocks."""
        num_hops = 1
        while FAN_OUT**num_hops < self.count:
            num_hops += 1
        fan_out = math.ceil(self.count ** (1 / num_hops))
        bucket_counts = [*(fan_out**hop for hop in range(1, num_hops)), None]

        def run_step(block_id: int, parts: Parts) -> Iterator[dict]:
            return (
                _partition_and_pack(part, block_id, bucket_counts[0])
                for part in step(block_id, parts)
            )

        rows = self.to_frame(run_step, _ROWS)
        for num_buckets in bucket_counts[1:]:
            rows = _merge_and_repartition(rows, fan_out, num_buckets)
        return Blocks(rows, self.count)

    def to_frame(
        self, block_fn: Callable[[int, Parts], Iterable[dict]], schema: str
    ) -> DataFrame:
        """Build a DataFrame from the column dicts that ``block_fn`` yields for each block."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_group(rows: pa.Table) -> pa.Table:
            return _table(
                block_fn(rows["block"][0].as_py(), _opened(rows)), arrow_schema
            )

        def process_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from process_group(batch.slice(row_index, 1)).to_batches()

        rows = self.rows.select("block", "part", "packed")
        if self.one_row_each:
            return rows.mapInArrow(process_rows, schema)
        return rows.groupBy("block").applyInArrow(
            lambda group: process_group(group), schema
        )


def partition_into_blocks(
    docs: DataFrame, build_parts: Callable[[pa.Table], Parts], block_bytes: int
) -> tuple[Blocks, int]:
    """Materialize the output of ``build_parts`` for each ``block_bytes`` of consecutive documents.

    Also returns the number of full blocks the texts would fill. Partitioning keys derived from the
    texts into that many shards gives each shard about one block's worth of keys.
    """
    schema = StructType.fromDDL(f"size bigint, parts array<struct<{_PACKED}>>")
    arrow_schema = to_arrow_schema(schema)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, block_bytes):
            parts = [
                {"part": name, "records": count(records), "packed": pack(records)}
                for name, records in build_parts(chunk).items()
            ]
            yield pa.record_batch(
                {"size": [chunk.nbytes], "parts": [parts]}, arrow_schema
            )

    packed = docs.mapInArrow(pack_blocks, schema)
    materialized = materialize_and_clean_shuffle(
        packed.withColumn(SORT_KEY, monotonically_increasing_id())
    )
    num_blocks, total_bytes = materialized.agg(F.count("*"), F.sum("size")).first()
    rows = add_row_numbers_from_sort_key(materialized, "block", start=0).select(
        "block", col("block").alias("sender"), inline("parts")
    )
    return Blocks(rows, num_blocks), math.ceil((total_bytes or 1) / block_bytes)


def make_request(
    name: str, asker: int, receivers: np.ndarray, records: Records
) -> Part:
    """Build a request part. The receiving blocks reply with ``make_response``."""
    return Part(
        name,
        receivers,
        records
        | {"asker": np.full(len(receivers), asker), "slot": np.arange(len(receivers))},
    )


def make_bulk_request(
    name: str, asker: int, receivers: np.ndarray, records: Records
) -> Part:
    """Like ``make_request``, but with consecutive slots per receiver, which compress very well.

    The caller must pass the same ``receivers`` to ``restore_request_order``.
    """
    order = _argsort_by_receiver(receivers)
    return make_request(name, asker, receivers[order], take(records, order))


def make_response(name: str, requests: Records, values: Records) -> Part:
    """Build a response part with one record per request, addressed to the requesting block."""
    return Part(name, requests["asker"], values | {"slot": requests["slot"]})


def restore_request_order(
    responses: Records, receivers: np.ndarray | None = None
) -> Records:
    slots = (
        responses["slot"]
        if receivers is None
        else _argsort_by_receiver(receivers)[responses["slot"]]
    )
    order = np.empty(count(responses), np.int64)
    order[slots] = np.arange(len(order))
    return take(responses, order)


def _argsort_by_receiver(receivers: np.ndarray) -> np.ndarray:
    return np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), kind="stable"
    )


def _partition_and_pack(part: Part, sender: int, num_buckets: int | None) -> dict:
    """Pack the records into one row per destination block, or per bucket of blocks.

    A block's bucket is its id modulo ``num_buckets``. This keeps buckets balanced even if only the
    first blocks receive records, or if adjacent senders each send to themselves.
    """
    receivers = np.broadcast_to(part.to, count(part.records))
    group_ids, records = (
        (receivers % num_buckets, part.records | {"_to": receivers})
        if num_buckets
        else (receivers, part.records)
    )
    if (group_ids[1:] < group_ids[:-1]).any():
        order = _argsort_by_receiver(group_ids)
        group_ids = group_ids[order]
        records = take(records, order)
    offsets = np.append(np.flatnonzero(changes(group_ids)), len(group_ids))
    packed = pack_pieces(records, offsets)
    return {
        "block": group_ids[offsets[:-1]],
        "sender": [sender] * len(packed),
        "part": [part.name] * len(packed),
        "records": np.diff(offsets),
        "packed": packed,
    }


def _merge_and_repartition(
    rows: DataFrame, fan_out: int, num_buckets: int | None
) -> DataFrame:
    """Merge each bucket's rows from ``fan_out`` senders and repartition them into finer buckets.

    Each sender split its records ``fan_out`` ways, so a group is about the size of one's output.
    """
    schema = to_arrow_schema(rows.schema)

    def repartition_group(group):
        sender = group["sender"][0].as_py()
        parts = [
            Part(name, records.pop("_to"), records)
            for name, records in _opened(group).items()
        ]
        return _table(
            (_partition_and_pack(part, sender, num_buckets) for part in parts), schema
        )

    merged = rows.withColumn("sender", expr(f"sender DIV {fan_out}"))
    return merged.groupBy("block", "sender").applyInArrow(repartition_group, _ROWS)


def _opened(rows: pa.Table | pa.RecordBatch) -> Parts:
    packed_by_part = defaultdict(list)
    for name, packed in zip(rows["part"].to_pylist(), rows["packed"].to_pylist()):
        packed_by_part[name].append(packed)
    return {name: unpack(*packed_by_part.pop(name)) for name in list(packed_by_part)}


def _table(pieces: Iterable[dict], schema: pa.Schema) -> pa.Table:
    return pa.concat_tables(
        [pa.table(columns, schema) for columns in pieces] or [schema.empty_table()]
    )
