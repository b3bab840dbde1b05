"""Shared table storage, checkpointing and query setup for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from aulario.operators.joins import join_null_safe
from aulario.operators.ranking import greatest_per_key
from aulario.scratch import scratch_scope
from aulario.warehouse.parquet_table import ParquetTable


class StreamJob(ABC):
    """A job that monitors a landing folder and stores its tables and checkpoint under ``folder``.

    Each table records its last committed batch, and Spark checkpoints the files in each batch, so
    the job can restart from the same ``folder`` after stopping or crashing at any point.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read(self, reader: DataStreamReader, landing: str) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``write``."""

    @abstractmethod
    def write(self, rows: DataFrame, batch: int) -> None:
        """Write one micro-batch. A failed batch is retried with the same rows and id."""

    def start(
        self,
        landing: str,
        files_per_batch: int | None = 1000,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Poll for new files every ``interval``, or if unset, process available files and stop."""
        # By default the source skips a file that lands with a timestamp more than a week old.
        reader = self.spark.readStream.options(
            maxFileAge="36500d", recursiveFileLookup=True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.read(reader, landing)
            .writeStream.foreachBatch(self._write_and_tidy)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def table(
        self, name: str, schema: str, partition: Column | None = None
    ) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/{name}", schema, partition)

    def _write_and_tidy(self, rows: DataFrame, batch: int) -> None:
        with scratch_scope(self.spark):
            self.write(rows, batch)


class KeyedTable:
    """A merge-on-read table that keeps the greatest row by ``order`` for each key.

    Upserts append, so their cost scales with batch size rather than table size. Reads deduplicate
    by key, and a partition is compacted to drop superseded rows once it reaches ``most_folders``
    folders. A row's partition must be determined by its key.
    """

    def __init__(
        self,
        table: ParquetTable,
        keys: Sequence[str],
        order: Sequence[str],
        most_folders: int = 16,
    ) -> None:
        self._table = table
        self._keys = keys
        self._order = order
        self._most_folders = most_folders

    def winners(self, rows: DataFrame) -> DataFrame:
        return greatest_per_key(rows, self._keys, self._order)

    def read(self) -> DataFrame:
        return self.winners(self._table.read())

    def read_keys_of(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose keys occur in ``rows``, scanning only their partitions."""
        candidates_df = self._table.read(self._table.partitions_of(rows))
        return self.winners(
            join_null_safe(candidates_df, rows, self._keys, "left_semi")
        )

    def upsert(self, rows: DataFrame, batch: int) -> None:
        partitions_to_compact = self._table.fragmented(self._most_folders)
        self._table.replace(
            self.winners(self._table.read(partitions_to_compact).unionByName(rows)),
            partitions_to_compact,
            batch,
        )
