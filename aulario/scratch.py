"""Persist intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from aulario.concurrency import run_concurrently
from aulario.folders import TemporaryFolder

log = logging.getLogger(__name__)

_run_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def unique_name(prefix: str) -> str:
    """Return a folder, table or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new folder path accessible to all executors, valid until the scope or run ends."""
    return f"{_get_work_folder(spark).path}/{unique_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the block on exit. It must not be read afterwards."""
    folder = TemporaryFolder(spark, _get_work_folder(spark).path, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, output_name: str
) -> str:
    """Return ``output_folder`` if given, otherwise a new path in shared storage."""
    folder = output_folder or f"{_get_shared_root(spark)}/{unique_name(output_name)}"
    log.info("Writing %s to %s", output_name, folder)
    return folder


def store(rows: DataFrame, folder: str, compression: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a folder that doesn't exist yet, and read them back."""
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def store_all(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently with ``store``, each to a subfolder named after it."""
    writes = [partial(store, df, f"{folder}/{name}") for name, df in tables.items()]
    return dict(
        zip(tables, run_concurrently(next(iter(tables.values())).sparkSession, *writes))
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them to scratch storage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives Spark accurate size
    statistics for choosing broadcast joins.
    """
    folder = TemporaryFolder(
        rows.sparkSession, _get_work_folder(rows.sparkSession).path, "table"
    )
    table = store(rows, folder.path, compression="zstd")
    _table_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call only after their last read."""
    for table in tables:
        _table_folders.pop(table).remove()


def _get_work_folder(spark: SparkSession) -> TemporaryFolder:
    if scoped_folder := _scope_folder.get():
        return scoped_folder
    root = _get_shared_root(spark)
    if root not in _run_folders:
        folder = TemporaryFolder(spark, root, "work")
        folder.remove_at_exit()
        _run_folders.setdefault(root, folder)
    return _run_folders[root]


def _get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a SQL warehouse subfolder if it is shared."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir.rstrip('/')}/aulario"
