"""Decode shapefiles into a single table of features.

Files whose paths differ only by extension form a file set. Each file, or each split of a large
file, is parsed into records by the task that reads it. Shapes and attributes are then joined on
file set and record number, which distributes geometry decoding for a large set across the cluster.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    decode,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    substring_index,
    try_element_at,
    when,
)

from macroloom.functions.arrays import build_list_array
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.schemas import MULTIPOLYGON
from macroloom.sources.parquet import ensure_parallelism
from macroloom.sources.scratch import ScratchSpace
from macroloom.sources.shapefiles import records
from macroloom.sources.shapefiles.folders import path_stem
from macroloom.sources.shapefiles.polygons import Shape, read_shape
from macroloom.sources.shapefiles.projections import read_projection
from macroloom.sources.shapefiles.splits import Split
from macroloom.sources.task_files import FileBytes

_RECORDS_PER_BATCH = 2048
_BYTES_PER_BATCH = 16 * 2**20
# One record can hold an entire coastline, so salt at a much lower row count than in other joins.
_RECORDS_PER_SALT = 512
_RECORD_KEY = ["stem", "record_no"]
# Non-attribute feature columns, used either during decoding or in the stored table.
_RESERVED_COLUMNS = frozenset(
    "file_path record_no shape has_fields prj polygon_count hole_count geom problem srid".split()
)
# Record 0 holds file-level metadata: the file's text, its field types, or a read error.
_RAW_RECORD_COLUMNS = (
    "file_path string, record_no int, problem string, text string, shape binary,"
    " fields map<string,binary>"
)
_RAW_RECORD_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("record_no", pa.int32()),
        ("problem", pa.string()),
        ("text", pa.string()),
        ("shape", pa.binary()),
        ("fields", pa.map_(pa.string(), pa.binary())),
    ]
)


@dataclass(frozen=True)
class Layer:
    """A layer's name, the .dbf fields to keep with their SQL types, and whether it needs a .prj.

    If `fields` is None, all fields declared in the files are kept.
    """

    name: str
    fields: Mapping[str, str] | None
    projected: bool


class Attribute(NamedTuple):
    """A .dbf field's lowercase name, with its output column name and SQL type."""

    field: str
    column: str
    kind: str
    is_numeric: bool


class DecodedLayer(NamedTuple):
    """Records from the valid file sets, and (file_path, problem) errors for the invalid ones.

    A record's `problem` is null if it was decoded successfully.
    """

    records: DataFrame
    bad_files: DataFrame
    attributes: list[Attribute]


def decode_layer(files: DataFrame, layer: Layer, scratch: ScratchSpace) -> DecodedLayer:
    """Decode the files of a layer into attributes and multipolygons in degrees."""
    input_columns = [
        name for name in ("file_path", "content", "split") if name in files.columns
    ]
    contents = files.filter(col("layer") == layer.name).select(input_columns)
    contents = contents if "split" in input_columns else ensure_parallelism(contents)
    raw_records = scratch.table(
        contents.mapInArrow(_extract_record_batches, _RAW_RECORD_COLUMNS).withColumns(
            {
                "stem": path_stem("file_path"),
                "ending": lower(substring_index("file_path", ".", -1)),
            }
        )
    )
    file_sets = scratch.table(
        _describe_file_sets(raw_records.filter("record_no = 0"), layer)
    )
    valid_sets = file_sets.filter("size(faults) = 0").drop("faults")
    salted_records = SaltedRows(raw_records, ["stem"], ["record_no"], _RECORDS_PER_SALT)
    if layer.fields is None:
        attributes = _infer_attributes(salted_records.join(valid_sets, "left_semi"))
    else:
        attributes = [
            Attribute(name.lower(), name, sql_type, is_numeric=sql_type != "string")
            for name, sql_type in layer.fields.items()
        ]

    def select_records(extension: str, column: str) -> DataFrame:
        file_records = raw_records.filter(
            (col("ending") == extension) & (col("record_no") > 0)
        )
        return file_records.select(*_RECORD_KEY, column)

    joined = select_records("shp", "shape").join(
        select_records("dbf", "fields"), _RECORD_KEY, "full"
    )
    raw_features = (
        salted_records.reuse_for(joined)
        .join(valid_sets)
        .select(
            col("shp").alias("file_path"),
            "record_no",
            *map(_decode_attribute, attributes),
            "shape",
            isnotnull("fields").alias("has_fields"),
            "prj",
        )
    )
    passthrough_ddl = ", ".join(
        f"`{name}` {sql_type}" for name, sql_type in raw_features.dtypes[:-3]
    )
    schema = f"{passthrough_ddl}, polygon_count int, hole_count int, geom {MULTIPOLYGON}, problem string"
    features = scratch.table(raw_features.mapInArrow(_decode_shapes, schema))
    return DecodedLayer(features, file_sets.select(inline("faults")), attributes)


def _describe_file_sets(files: DataFrame, layer: Layer) -> DataFrame:
    """Return each file set's .shp path, projection, encoding and validation errors (`faults`)."""

    def file_value_sql(extension: str, column: str) -> str:
        return f"max(if(ending = '{extension}', {column}, NULL))"

    def error_sql(extension: str) -> str:
        path = file_value_sql(extension, "file_path")
        return f"""struct(
            coalesce({path}, concat(stem, '.{extension}')) AS file_path,
            if({path} IS NULL, 'missing file', {file_value_sql(extension, "problem")}) AS problem)"""

    required = ("shp", "dbf", "prj") if layer.projected else ("shp", "dbf")
    errors = f"filter(array({', '.join(map(error_sql, required))}), f -> f.problem IS NOT NULL)"
    return files.groupBy("stem").agg(
        expr(file_value_sql("shp", "file_path")).alias("shp"),
        expr(file_value_sql("prj", "text") if layer.projected else "''").alias("prj"),
        expr(
            f"({file_value_sql('cpg', 'text')} RLIKE '(?i)utf[-_ ]?8|65001') IS TRUE"
        ).alias("is_utf8"),
        expr(errors).alias("faults"),
    )


def _infer_attributes(raw_records: DataFrame) -> list[Attribute]:
    """Infer the attribute schema from all .dbf files.

    A field is numeric if every file containing it declares it numeric. It is stored as the first of
    bigint, double and decimal that loses no precision, falling back to string. An invalid or
    reserved column name is replaced by one longer than any .dbf field name, so it cannot collide.
    """

    def all_castable_sql(sql_type: str) -> str:
        return f"bool_and(record_no = 0 OR text = '' OR try_cast(text AS {sql_type}) IS NOT NULL)"

    def max_length_sql(pattern: str, text: str = "text") -> str:
        return f"max(length(regexp_extract({text}, '{pattern}')))"

    precision = max_length_sql("0*([0-9]*?)0*([eE]|$)", "replace(text, '.', '')")
    integer_digits = max_length_sql("^[+-]?0*([0-9]*)")
    scale = max_length_sql("[.]([0-9]*)")
    all_fixed_point = "bool_and(record_no = 0 OR text RLIKE '^[+-]?[0-9.]*$')"
    narrowest_type = f"""CASE WHEN {all_castable_sql("bigint")} THEN 'bigint'
        WHEN NOT {all_castable_sql("double")} THEN 'string' WHEN {precision} <= 15 THEN 'double'
        WHEN {all_fixed_point} AND {integer_digits} + {scale} <= 38 THEN concat('decimal(38,', {scale}, ')')
        ELSE 'string' END"""
    fields = (
        raw_records.select("record_no", explode("fields").alias("name", "raw"))
        .withColumn("text", decode("raw", "ISO-8859-1"))
        .groupBy("name")
        .agg(
            expr("bool_and(record_no > 0 OR text IN ('N', 'F'))"), expr(narrowest_type)
        )
    )
    attributes = []
    for position, (name, is_numeric, sql_type) in enumerate(
        sorted(fields.collect()), start=1
    ):
        sanitized = re.sub("[^a-z0-9]", "_", name)
        is_valid_name = name and name == sanitized and name not in _RESERVED_COLUMNS
        column = name if is_valid_name else f"attribute_{position}_{sanitized}"
        attributes.append(
            Attribute(name, column, sql_type if is_numeric else "string", is_numeric)
        )
    return attributes


def _decode_attribute(attribute: Attribute) -> Column:
    raw = try_element_at("fields", lit(attribute.field))
    sql_type = attribute.kind
    text = when(col("is_utf8"), make_valid_utf8(raw.cast("string"))).otherwise(
        decode(raw, "ISO-8859-1")
    )
    text = nullif(text, lit(""))
    # Integers are often written with decimal places, so cast through decimal.
    value = text.try_cast("decimal(38,10)") if sql_type in ("int", "bigint") else text
    return value.try_cast(sql_type).alias(attribute.column)


def _iter_file_records(
    path: str, content: records.Content, split: Split = Split()
) -> Iterator[dict]:
    extension = path.rpartition(".")[2].lower()
    file_metadata = {"file_path": path, "record_no": 0}
    readers = {
        "shp": ("shape", records.iter_shape_records(content, split.offset)),
        "dbf": ("fields", records.iter_attribute_records(content, split.skipped)),
    }
    try:
        if extension == "dbf":
            file_metadata["fields"] = records.read_attribute_header(content).types
        if extension in readers:
            column, reader = readers[extension]
            for record_no, record in enumerate(
                islice(reader, split.count), start=split.skipped + 1
            ):
                yield {"file_path": path, "record_no": record_no, column: record}
        elif extension in ("prj", "cpg"):
            file_metadata["text"] = content[:].decode("utf-8-sig", errors="replace")
            if extension == "prj":
                read_projection(file_metadata["text"])
        elif extension != "shx":
            return
    except records.UnreadableError as error:
        file_metadata["problem"] = str(error)
    if not split.skipped:
        yield file_metadata


def _iter_raw_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for (row,) in (
            batch.slice(index, 1).to_pylist() for index in range(len(batch))
        ):
            if split := row.get("split"):
                with FileBytes(split.pop("path")) as content:
                    yield from _iter_file_records(
                        row["file_path"], content, Split(**split)
                    )
            else:
                yield from _iter_file_records(row["file_path"], row["content"])


def _extract_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in _iter_raw_records(batches):
        buffer.append(record)
        buffered_bytes += len(record.get("shape") or b"")
        if len(buffer) >= _RECORDS_PER_BATCH or buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, _RAW_RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RAW_RECORD_SCHEMA)


def _decode_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes, problems = [], []
        for record, has_fields in zip(
            batch["shape"].to_pylist(), batch["has_fields"].to_pylist()
        ):
            shape, problem = Shape([], 0, 0), "cut off"
            if record is not None and has_fields:
                try:
                    shape, problem = read_shape(record), None
                except records.UnreadableError as error:
                    problem = str(error)
            shapes.append(shape)
            problems.append(problem)
        problem_column = pa.array(problems, pa.string())
        new_columns = {
            "polygon_count": pa.array(
                [shape.shell_count for shape in shapes], pa.int32()
            ),
            "hole_count": pa.array([shape.hole_count for shape in shapes], pa.int32()),
            "geom": _build_multipolygons(
                shapes, batch["prj"], problem_column.is_valid()
            ),
            "problem": problem_column,
        }
        passthrough = batch.drop_columns(["shape", "has_fields", "prj"])
        yield pa.record_batch(
            [*passthrough.columns, *new_columns.values()],
            [*passthrough.schema.names, *new_columns],
        )


def _build_multipolygons(
    shapes: list[Shape], wkt: pa.Array, is_null: pa.Array
) -> pa.Array:
    """Convert shapes to nested Arrow lists in degrees, applying each distinct projection once."""
    polygons = [polygon for shape in shapes for polygon in shape.polygons]
    rings = [ring for polygon in polygons for ring in polygon]
    points = np.concatenate([np.empty((0, 2)), *rings])
    point_counts = [
        sum(len(ring) for polygon in shape.polygons for ring in polygon)
        for shape in shapes
    ]
    encoded_wkt = wkt.dictionary_encode()
    crs_indices = np.repeat(encoded_wkt.indices.to_numpy(), point_counts)
    for index, text in enumerate(encoded_wkt.dictionary.to_pylist()):
        if text:
            points[crs_indices == index] = read_projection(text)(
                points[crs_indices == index]
            )
    coords = pa.StructArray.from_arrays([points[:, 0], points[:, 1]], ["lon", "lat"])
    polygon_array = build_list_array(
        build_list_array(coords, [len(ring) for ring in rings]),
        [len(p) for p in polygons],
    )
    return build_list_array(
        polygon_array, [len(shape.polygons) for shape in shapes], is_null
    )
