"""SparkSession builder and scoped configuration overrides for this library's jobs."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import SparkSession

# Results never depend on these settings; they affect performance and display only.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load generates more classes than the default cache size of 100, and streaming repeats it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    # Scaled with maxPartitionBytes so that a task reads as many small files as it does by default.
    "spark.sql.files.openCostInBytes": 2**19,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}
_TASK_ROWS = 500_000


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    app_name: str = "macroloom",
) -> SparkSession:
    """Get or create a SparkSession. `settings` override `RECOMMENDED_SETTINGS`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Repartitioning with an explicit count stops AQE from coalescing partitions by size, which helps
    stages whose cost does not depend on data size.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the partition count needed for `rows` narrow rows, at least the session's own."""
    return max(shuffle_partitions(spark), math.ceil(rows / _TASK_ROWS))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def limit_task_size(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily cap the target size of input and shuffle partitions at 16 MB.

    Spark sizes tasks by compressed bytes. Observations and responses compress so well that sorting
    or grouping them takes at least ten times that size. AQE coalesces shuffle partitions but never
    adds any, so the partition count is also raised if it is too low for `rows` rows.
    """
    with ExitStack() as stack:
        if (required := partition_count_for_rows(spark, rows)) > shuffle_partitions(
            spark
        ):
            stack.enter_context(
                _override_conf(spark, "spark.sql.shuffle.partitions", str(required))
            )
        for name, max_bytes in _TASK_BYTES.items():
            if _parse_byte_size(spark.conf.get(name)) > max_bytes:
                stack.enter_context(_override_conf(spark, name, str(max_bytes)))
        yield


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily run partition discovery with one task per core instead of one per directory."""
    cores = str(spark.sparkContext.defaultParallelism)
    return _override_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


def standard_parquet_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write timestamps as TIMESTAMP_MICROS instead of the slower, deprecated INT96."""
    return _override_conf(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def allow_subset_key_bucket_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let a table bucketed by a subset of the join keys skip its shuffle."""
    return _override_conf(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete a query's shuffle files as soon as the query ends."""
    return _override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
