"""Helpers for writing Parquet and repartitioning Parquet input."""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

from macroloom.session import standard_parquet_timestamps

WriteMode = Literal["error", "append", "overwrite", "overwrite_partitions"]


def _float_columns(path: str, kind: DataType) -> Iterator[str]:
    if isinstance(kind, FloatType | DoubleType):
        yield path
    elif isinstance(kind, ArrayType):
        yield from _float_columns(f"{path}.list.element", kind.elementType)
    elif isinstance(kind, StructType):
        for field in kind:
            yield from _float_columns(f"{path}.{field.name}", field.dataType)


def options(rows: DataFrame, mode: WriteMode) -> dict[str, str]:
    """Build the options for a single write. They take precedence over session defaults."""
    write_options = {
        "partitionOverwriteMode": (
            "dynamic" if mode == "overwrite_partitions" else "static"
        ),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        # With a shared attempt ID, this job would also commit files left behind by a killed job.
        "mapreduce.job.application.attempt.id": str(secrets.randbits(31)),
    }
    # Floats rarely repeat, and dictionary encoding makes embeddings much slower to write.
    for field in rows.schema:
        for column in _float_columns(field.name, field.dataType):
            write_options[f"parquet.enable.dictionary#{column}"] = "false"
    return write_options


def write(
    rows: DataFrame,
    path: str,
    mode: WriteMode = "error",
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write Parquet with the library's `options`. Compression defaults to the session's codec."""
    with standard_parquet_timestamps(rows.sparkSession):
        writer = rows.write.options(**options(rows, mode)).partitionBy(*partition_by)
        writer.parquet(path, mode.removesuffix("_partitions"), compression=compression)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if there are fewer input files than cores.

    Use before expensive per-row work, since a Parquet row group is read by one task regardless of
    its size. Tables with many files already have enough parallelism and are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if len(rows.inputFiles()) < cores else rows
