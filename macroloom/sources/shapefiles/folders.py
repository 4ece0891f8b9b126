"""Read shapefile component files of any size from a folder.

A small file is loaded as one row with its `content`. A large file produces one row per `split`,
which identifies the range a task should read, so no task holds the whole file in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    regexp_replace,
    substr,
    substring_index,
)

from macroloom.session import shuffle_partitions
from macroloom.sources import files
from macroloom.sources.scratch import ScratchSpace
from macroloom.sources.shapefiles.splits import Split, plan_splits

SPLIT_BYTES = 32 * 2**20
_EXTENSION_GLOB = "*.{shp,shx,dbf,prj,cpg,SHP,SHX,DBF,PRJ,CPG}"
_SPLIT_COLUMNS = "path string, skipped long, offset long, count long"
_SPLIT_SCHEMA = pa.schema(
    {"path": pa.string(), **dict.fromkeys(Split._fields, pa.int64())}
)


def path_stem(path_column: str) -> Column:
    """Strip the extension from a path. The resulting stem identifies the file set."""
    return regexp_replace(path_column, r"\.[^./]*\z", "")


def read_files(
    spark: SparkSession, folder: str, layer: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read component files recursively as one layer: (file_path, content, split, layer)."""

    def plan_split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            file_splits = plan_splits(file["path"], file["index_path"], split_bytes)
            yield pa.RecordBatch.from_pylist(
                [file | s._asdict() for s in file_splits], _SPLIT_SCHEMA
            )

    reader = spark.read.format("binaryFile")
    all_files = reader.load(
        folder, recursiveFileLookup=True, pathGlobFilter=_EXTENSION_GLOB
    )
    is_index = lower("path").endswith(".shx")
    is_large = col("length") > split_bytes
    with_stem = all_files.withColumn("stem", path_stem("path"))
    indexes = (
        with_stem.filter(is_index)
        .groupBy("stem")
        .agg(F.max("path").alias("index_path"))
    )
    large_files = (
        with_stem.filter(is_large)
        .join(indexes, "stem", "left")
        .select("path", "index_path")
    )
    splits, metrics = ScratchSpace(spark, "splits").measured_table(
        large_files.mapInArrow(plan_split_batches, _SPLIT_COLUMNS), rows=count("*")
    )
    components = all_files.filter(~is_large).selectExpr("path AS file_path", "content")
    if metrics["rows"]:
        splits = splits.repartition(min(metrics["rows"], 4 * shuffle_partitions(spark)))
        splits = splits.selectExpr("path AS file_path", "struct(*) AS split")
        components = components.unionByName(splits, allowMissingColumns=True)
    return components.withColumn("layer", lit(layer))


def read_layers(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Like `read_files`, but read each subfolder as a layer named after it, with relative paths.

    A file set directly under `folder` forms its own layer.
    """
    root = files.qualify_path(spark, folder).rstrip("/")
    relative_path = substr("file_path", lit(len(root) + 2))
    components = read_files(spark, folder, "", split_bytes).withColumn(
        "file_path", relative_path
    )
    return components.withColumns(
        {
            "layer": substring_index(path_stem("file_path"), "/", 1),
            "file_path": regexp_replace("file_path", r"\A[^/]*/", ""),
        }
    )
