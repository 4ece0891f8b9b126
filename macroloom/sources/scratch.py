"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss, and gives the
optimizer accurate size statistics.
"""

from __future__ import annotations

import copy
import itertools
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from macroloom.errors import ConfigurationError
from macroloom.session import eager_shuffle_cleanup
from macroloom.sources import parquet
from macroloom.sources.files import ManagedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="macroloom-"))
    return context.getCheckpointDir()


def unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Return a new folder under the checkpoint directory, deleted when the application exits."""
    folder = ManagedFolder(spark, unique_path(spark, label))
    folder.remove_at_exit()
    return folder.path


class ScratchSpace:
    """Temporary storage for one job's intermediate tables.

    Tables are deleted when the application exits or, in a `with` block, when the block exits.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = ManagedFolder(spark, unique_path(spark, label))
        self._folder.remove_at_exit()
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def for_session(self, spark: SparkSession) -> ScratchSpace:
        """Return a copy that shares this storage but reads tables back with the given session."""
        clone = copy.copy(self)
        clone._spark = spark
        return clone

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and read the result back."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        with eager_shuffle_cleanup(rows.sparkSession):
            parquet.write(rows, path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def measured_table(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize `rows` and return the result with `metrics` computed in the same pass."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return self.table(rows.observe(observation, *metric_columns)), observation.get


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a temporary table kept until the application exits, and read it back."""
    return ScratchSpace(rows.sparkSession, label).table(rows)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory. Much faster than Parquet for long arrays."""
    context = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
