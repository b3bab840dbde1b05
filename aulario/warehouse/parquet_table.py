"""A Parquet table with atomic commits.

Spark writes each change to a new folder. The change is then committed by adding a small version
file that lists the table's active folders. As a result, a failed job leaves the table unchanged,
a job can read the rows it is replacing, and files are never deleted or overwritten. Concurrent
writers are not supported.

Data files are stored under ``_data``, so reading the table's root folder directly fails to find
them instead of silently including superseded rows.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from aulario.folders import Folder
from aulario.operators.columns import conform_to_schema, empty_dataframe

PARTITION = "part"
_CHANGE = "change"


class _Version(NamedTuple):
    number: int = 0
    folders: tuple[str, ...] = ()
    last_batch: int = -1


class ParquetTable:
    """A versioned table at ``path``. ``partition`` must evaluate to a plain subfolder name.

    Streaming jobs pass their ``batch`` id to ``append`` and ``replace``. Both skip batches that
    are already committed, so replaying a batch after a failure is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._data = f"{self._path}/_data"
        self._no_rows = empty_dataframe(spark, schema)
        self._partition = partition
        self._versions = Folder(spark, f"{self._path}/_versions")
        self._known: _Version | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self._current().number > 0

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data folders of ``partitions`` (default: all), excluding superseded ones."""
        active = self._current().folders
        return [
            f"{self._data}/{folder}"
            for folder in active
            if _is_in_partitions(folder, partitions)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of ``partitions`` (default: all) that later writes do not affect."""
        return self.read_with_partition(partitions).drop(PARTITION)

    def read_with_partition(
        self, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the ``part`` column if there is partitioned data to read."""
        folders = self.folders(partitions)
        if not folders:
            return self._no_rows
        schema = StructType(list(self._no_rows.schema))
        if self._partition is None:
            return self._spark.read.schema(schema).parquet(*folders)
        reader = self._spark.read.schema(
            schema.add(_CHANGE, "string").add(PARTITION, "string")
        )
        return reader.option("basePath", self._data).parquet(*folders).drop(_CHANGE)

    def partitions_of(self, rows: DataFrame) -> set[str] | None:
        """Return the partition values of ``rows``, or ``None`` if the table is unpartitioned."""
        if self._partition is None:
            return None
        return {
            str(name) for (name,) in rows.select(self._partition).distinct().collect()
        }

    def fragmented(self, min_folders: int) -> set[str] | None:
        """Return partitions with at least ``min_folders`` folders; ``None`` means the whole table."""
        active = self._current().folders
        if self._partition is None:
            return None if len(active) >= min_folders else set()
        return {
            name
            for name, n in Counter(map(_partition_of, active)).items()
            if n >= min_folders
        }

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append ``rows``, matching columns by name."""
        self.replace(rows, partitions=(), batch=batch)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        batch: int | None = None,
    ) -> None:
        """Replace ``partitions`` (default: all) with ``rows``, without rewriting the others."""
        current = self._current()
        if batch is not None and batch <= current.last_batch:
            return
        retained = [
            folder
            for folder in current.folders
            if not _is_in_partitions(folder, partitions)
        ]
        version = _Version(
            number=current.number + 1,
            folders=(*retained, *self._write(rows)),
            last_batch=current.last_batch if batch is None else batch,
        )
        self._versions.create_text(
            _file_name(version.number), json.dumps(version._asdict())
        )
        self._known = version

    def _write(self, rows: DataFrame) -> list[str]:
        name = f"{_CHANGE}={uuid.uuid4().hex}"
        target = f"{self._data}/{name}"
        rows = conform_to_schema(rows, dict(self._no_rows.dtypes))
        if self._partition is None:
            rows.write.parquet(target)
            return [name]
        rows.withColumn(PARTITION, self._partition).write.parquet(
            target, partitionBy=PARTITION
        )
        return [
            f"{name}/{partition}" for partition in Folder(self._spark, target).names()
        ]

    def _current(self) -> _Version:
        """Return the latest version, listing the history only if the cache is empty or stale."""
        if self._known is None or self._versions.has(
            _file_name(self._known.number + 1)
        ):
            names = self._versions.names()
            fields = json.loads(self._versions.read_text(names[-1])) if names else {}
            self._known = _Version(**fields)
        return self._known


def _file_name(version_number: int) -> str:
    return f"{version_number:012d}.json"


def _is_in_partitions(folder: str, partitions: Collection[str] | None) -> bool:
    return partitions is None or _partition_of(folder) in partitions


def _partition_of(folder: str) -> str:
    return folder.rpartition(f"/{PARTITION}=")[2]
