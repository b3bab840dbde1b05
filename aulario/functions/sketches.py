"""Distinct-count sketches that can be stored and merged later."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^14 registers take 16 KiB at most and have a standard error of 0.8%.
_PRECISION = 14


def sketch_key(value: Column) -> Column:
    """Hash non-null values for a sketch, which would skip empty strings and reject doubles."""
    return when(value.isNotNull(), xxhash64(value))


def distinct_sketch(key: Column) -> Column:
    """Aggregate non-null ``sketch_key`` values into a HyperLogLog sketch."""
    return hll_sketch_agg(key, _PRECISION)
