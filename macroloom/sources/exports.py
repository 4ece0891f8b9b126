"""Exports for downstream tools: one CSV file per series, and GeoJSON for maps.

Each export writes to its own subdirectory of `folder` and overwrites only that subdirectory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    from_csv,
    get_json_object,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    struct,
    to_csv,
    to_json,
    transform,
    when,
)

from macroloom.schemas import VALUE_TYPE
from macroloom.session import batched_listing, shuffle_partitions
from macroloom.sources import files, parquet, task_files

SERIES_CSV_DIR = "series_csv"
_MANIFEST_PATH = "_exported/series"
_MANIFEST_SCHEMA = "series_id bigint"
_FILE_TEXT_SCHEMA = "series_id bigint, value string"
_FILES_PER_BATCH = 64


def export_series_csv(observations: DataFrame, folder: str) -> None:
    """Write each series to one file, sorted by date, in `series_csv/series_id=<id>/`.

    On a local or mounted filesystem, Spark's writer spawns processes to set each file's permissions
    and then renames the files serially. To avoid that, tasks write local files directly and record
    their series in a manifest, so readers need no directory listing. On any filesystem, `_SUCCESS`
    marks a complete export.
    """
    spark = observations.sparkSession
    target = files.qualify_path(spark, f"{folder}/{SERIES_CSV_DIR}")
    df = observations.select("series_id", "observation_date", "value")
    partitioned_df = df.repartition(shuffle_partitions(spark), "series_id")
    if not _is_local_path(target):
        _overwrite_csv(
            partitioned_df.sortWithinPartitions("series_id", "observation_date"), target
        )
        return
    _overwrite_csv(df.limit(0), target, is_whole=False)
    history = sort_array(collect_list(struct("observation_date", "value")))
    lines = array_join(transform(history, lambda row: to_csv(row)), "\n")
    csv_df = partitioned_df.groupBy("series_id").agg(lines.alias("value"))
    manifest_df = csv_df.mapInArrow(
        partial(_write_files, target=target), _MANIFEST_SCHEMA
    )
    parquet.write(manifest_df, f"{target}/{_MANIFEST_PATH}")
    files.write_text(spark, f"{target}/_SUCCESS", "")


def read_series_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `export_series_csv`. `line_no` starts at 1 after each file's header."""
    contents_df = _read_file_texts(
        spark, files.qualify_path(spark, f"{folder}/{SERIES_CSV_DIR}")
    )
    fields = from_csv("line", f"observation_date date, value {VALUE_TYPE}")
    return (
        contents_df.select(
            "series_id", posexplode(split("value", "\n")).alias("line_no", "line")
        )
        .filter("line_no > 0 AND line != ''")
        .select("series_id", col("line_no").cast("bigint"), fields.alias("fields"))
        .select("series_id", "line_no", "fields.*")
    )


def _is_local_path(target: str) -> bool:
    return target.startswith("file:")


def _overwrite_csv(df: DataFrame, target: str, is_whole: bool = True) -> None:
    (
        df.write.partitionBy("series_id")
        .options(partitionOverwriteMode="static", maxRecordsPerFile=0)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", is_whole)
        .csv(target, mode="overwrite", header=True)
    )


def _read_file_texts(spark: SparkSession, target: str) -> DataFrame:
    if _is_local_path(target) and files.exists(spark, f"{target}/{_MANIFEST_PATH}"):
        manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{target}/{_MANIFEST_PATH}"
        )
        partitioned_df = manifest_df.repartition(shuffle_partitions(spark), "series_id")
        return partitioned_df.mapInArrow(
            partial(_read_files, target=target), _FILE_TEXT_SCHEMA
        )
    with batched_listing(spark):
        contents_df = spark.read.text(target, wholetext=True, recursiveFileLookup=True)
    series_id = regexp_extract("_metadata.file_path", r"=(-?\d+)/[^/]*$", 1).cast(
        "bigint"
    )
    return contents_df.select(series_id.alias("series_id"), "value")


def _series_file_path(
    target: str, series_id: int | None, filename: str = "history.csv"
) -> str:
    partition_value = "__HIVE_DEFAULT_PARTITION__" if series_id is None else series_id
    return f"{target}/series_id={partition_value}/{filename}"


def _write_files(
    batches: Iterator[pa.RecordBatch], target: str
) -> Iterator[pa.RecordBatch]:
    """Write each file atomically via a hidden temp file, so a task can safely fail or run twice."""
    fs, root = task_files.locate(target)
    temp_name = f".{uuid.uuid4().hex}"
    for batch in batches:
        for series_id, lines in zip(batch["series_id"].to_pylist(), batch["value"]):
            temp_path = _series_file_path(root, series_id, temp_name)
            with task_files.create_file(temp_path) as file:
                file.write(f"observation_date,value\n{lines.as_py()}\n".encode())
            fs.move(temp_path, _series_file_path(root, series_id))
        yield pa.record_batch({"series_id": batch["series_id"].cast(pa.int64())})


def _read_files(
    batches: Iterator[pa.RecordBatch], target: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            ids = batch["series_id"][start : start + _FILES_PER_BATCH]
            contents = []
            for series_id in ids.to_pylist():
                with task_files.open_file(_series_file_path(target, series_id)) as file:
                    contents.append(file.read())
            yield pa.record_batch(
                {"series_id": ids, "value": pa.array(contents, pa.string())}
            )


def export_geojson(
    regions: DataFrame, folder: str, name: str, properties: Mapping[str, str]
) -> None:
    """Write regions to `<name>.geojsonl/`, one MultiPolygon Feature per line.

    A feature's id is its `region_id`; `properties` maps property names to columns. Coordinates
    are not reprojected, and GeoJSON readers interpret them as EPSG:4326.
    """
    coordinates = expr(
        "transform(geom, polygon -> transform(polygon, ring ->"
        " transform(ring, point -> array(point.lon, point.lat))))"
    )
    geometry = struct(
        lit("MultiPolygon").alias("type"), coordinates.alias("coordinates")
    )
    feature = struct(
        lit("Feature").alias("type"),
        col("region_id").alias("id"),
        struct(*(col(c).alias(key) for key, c in properties.items())).alias(
            "properties"
        ),
        when(isnotnull("geom"), geometry).alias("geometry"),
    )
    lines_df = regions.select(to_json(feature, {"ignoreNullFields": "false"}))
    lines_df.write.mode("overwrite").text(f"{folder}/{name}.geojsonl")


def read_geojson(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the output of `export_geojson` as (region_id, feature)."""
    return spark.read.text(f"{folder}/{name}.geojsonl").select(
        get_json_object("value", "$.id").cast("bigint").alias("region_id"),
        col("value").alias("feature"),
    )
