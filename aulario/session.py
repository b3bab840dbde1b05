"""SparkSession builders for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing each Column's call site and printing full plans are both slow for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # One load overflows the default 100-class codegen cache, so a stream would keep recompiling.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session whose master and resources come from ``spark-submit`` or ``settings``."""
    options = {**_DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("aulario").config(map=options).getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Local files are cheap to open, so even those of a few megabytes are worth splitting.
        "spark.sql.files.openCostInBytes": "1m",
    }
    return build_session({**local_settings, **(settings or {})})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
