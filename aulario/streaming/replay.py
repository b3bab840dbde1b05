"""Replay an archived reporting campaign through a streaming job to rebuild its tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import islice, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, xxhash64

from aulario.folders import Folder
from aulario.scratch import unique_name
from aulario.sources.archive import restore_files
from aulario.streaming.base import StreamJob

# Number of batches in each run of a replay. The job is stopped and restarted between runs.
_BATCHES_PER_RUN = (2, 1)
# Batch boundaries are quantiles of this many arrival keys, sampled by hash.
_QUANTILE_SAMPLE_SIZE = 1000


def replay_updates(
    job: StreamJob, updates_df: DataFrame, sittings: Sequence[int] = _BATCHES_PER_RUN
) -> None:
    """Replay the update log through ``job`` in arrival order."""
    epoch_seconds = expr("bigint(received_at - TIMESTAMP_NTZ '1970-01-01')")
    batches = _split_into_batches(
        updates_df, [epoch_seconds, col("update_id")], sum(sittings)
    )
    _replay_batches(
        job, batches, lambda batch_df, folder: batch_df.write.parquet(folder), sittings
    )


def replay_files(
    job: StreamJob, lines_df: DataFrame, sittings: Sequence[int] = _BATCHES_PER_RUN
) -> None:
    """Replay the archived files through ``job`` in delivery order."""
    _replay_batches(
        job,
        _split_into_batches(lines_df, [col("file_id")], sum(sittings)),
        restore_files,
        sittings,
    )


def _split_into_batches(
    df: DataFrame, order_by: Sequence[Column], num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_batches`` non-empty ranges with similar distinct key counts."""
    key = array(*order_by)
    sample_df = df.select(key.alias("key")).distinct().orderBy(xxhash64("key"))
    keys = sorted(row.key for row in sample_df.take(_QUANTILE_SAMPLE_SIZE))
    split_indices = sorted(
        {len(keys) * i // num_batches for i in range(num_batches)} - {0}
    )
    boundary_conditions = [
        lit(True),
        *(key >= lit(keys[i]) for i in split_indices),
        lit(False),
    ]
    return (
        [df.filter(start & ~end) for start, end in pairwise(boundary_conditions)]
        if keys
        else []
    )


def _replay_batches(
    job: StreamJob,
    batches: Sequence[DataFrame],
    write_batch: Callable[[DataFrame, str], None],
    sittings: Sequence[int],
) -> None:
    """Land each batch atomically after the previous one finishes, so it forms one micro-batch."""
    landing = Folder(job.spark, f"{job.folder}/landing")
    pending_batches = iter(batches)
    for num_batches in sittings:
        query = None
        try:
            for batch_df in islice(pending_batches, num_batches):
                staging_path = f"{job.folder}/{unique_name('wave')}"
                write_batch(batch_df, staging_path)
                landing.adopt(staging_path)
                query = query or job.start(
                    landing.path, None, interval="100 milliseconds"
                )
                # The first call may return based on a file listing from before the batch landed.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            if query:
                query.stop()
