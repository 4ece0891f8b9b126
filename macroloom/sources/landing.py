"""Batch and streaming readers for raw Parquet files in landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.schemas import Table
from macroloom.sources import files


def read_landing(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Recursively read all Parquet files in a landing directory."""
    return (
        spark.read.schema(table.ddl).option("recursiveFileLookup", True).parquet(path)
    )


def stream_landing(
    spark: SparkSession, path: str, table: Table, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet data from a landing directory and its subdirectories, or from one file."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    # By default, Spark ignores files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if files.exists(spark, path) and not files.is_folder(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        parent_dir, _, filename = path.rpartition("/")
        path = f"{parent_dir}/{{{filename}}}"
    return reader.parquet(path)
