"""Tests for reading large shapefiles in splits. Some generated files are deliberately corrupt."""

import struct
from decimal import Decimal

import pytest

from macroloom.jobs import boundaries
from macroloom.jobs.density import activity_density
from macroloom.schemas import OBSERVATIONS, SERIES
from macroloom.sources import task_files
from macroloom.sources.scratch import ScratchSpace
from macroloom.sources.shapefiles import layers, records, splits
from macroloom.sources.shapefiles.folders import read_layers
from tests.support.geometry import make_square_ring
from tests.support.rows import observations, series, collect_sorted_tuples
from tests.test_shapefiles import GEOGRAPHIC_WKT, SHELL, dbf, files, shp

RECORD_COUNT = 2000
SHP_BYTES = shp(
    *(
        None if n == 7 else [make_square_ring(n % 50, n // 50, 1, clockwise=True)]
        for n in range(RECORD_COUNT)
    )
)
DBF_BYTES = dbf(*((f"Plot {n}", str(n)) for n in range(RECORD_COUNT)))
SHX_BYTES = SHP_BYTES[:100] + b"".join(
    struct.pack(">ii", start // 2, (end - start - 8) // 2)
    for start, end in records.iter_shape_offsets(SHP_BYTES)
)
SPLIT_BYTES = 20_000


@pytest.mark.parametrize(
    ("ending", "content", "index"),
    [
        ("shp", SHP_BYTES, SHX_BYTES),
        ("shp", SHP_BYTES, None),
        ("shp", SHP_BYTES, SHX_BYTES[:5003]),
        ("shp", SHP_BYTES, SHX_BYTES[:900] + SHX_BYTES[908:]),
        ("shp", SHP_BYTES, SHX_BYTES[::-1]),
        ("shp", SHP_BYTES[:150_001], SHX_BYTES),
        ("dbf", DBF_BYTES, None),
        ("dbf", DBF_BYTES[:30_000], None),
    ],
    ids=[
        "index",
        "no index",
        "short",
        "shifted",
        "junk",
        "cut shapes",
        "fields",
        "cut fields",
    ],
)
def test_split_reads_match_whole_file_read(tmp_path, ending, content, index):
    path = tmp_path / f"a.{ending}"
    index_path = tmp_path / "a.shx"
    path.write_bytes(content)
    index_path.write_bytes(index or b"")
    planned_splits = splits.plan_splits(
        str(path), index and str(index_path), SPLIT_BYTES
    )
    assert len(planned_splits) >= len(content) // SPLIT_BYTES
    with task_files.FileBytes(str(path), window_bytes=1000) as file_bytes:
        actual = [
            record
            for split in planned_splits
            for record in layers._iter_file_records(path.name, file_bytes, split)
        ]
    assert sorted(map(str, actual)) == sorted(
        map(str, layers._iter_file_records(path.name, content))
    )


def test_valid_index_avoids_sequential_record_scan(tmp_path, monkeypatch):
    (tmp_path / "a.shp").write_bytes(SHP_BYTES)
    (tmp_path / "a.shx").write_bytes(SHX_BYTES)
    scanned_splits = splits.plan_splits(f"{tmp_path}/a.shp", None, SPLIT_BYTES)
    monkeypatch.delattr(splits, "_walked_cuts")
    assert (
        splits.plan_splits(f"{tmp_path}/a.shp", f"{tmp_path}/a.shx", SPLIT_BYTES)
        == scanned_splits
    )


def test_reads_shapefile_in_parallel_and_computes_activity_density(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "landed files" / "plots"
    folder.mkdir(parents=True)
    contents = {
        "a.shp": SHP_BYTES,
        "a.shx": SHX_BYTES,
        "a.dbf": DBF_BYTES,
        "a.prj": GEOGRAPHIC_WKT.encode(),
    }
    contents |= {
        "b.shp": b"junk" * 9000,
        "b.dbf": DBF_BYTES,
        "b.prj": GEOGRAPHIC_WKT.encode(),
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    splits_df = read_layers(spark, str(folder.parent), SPLIT_BYTES).filter(
        "file_path = 'a.shp'"
    )
    partition_rows = collect_sorted_tuples(
        splits_df.selectExpr("spark_partition_id()", "content")
    )
    assert len(set(partition_rows)) > 4 and not any(
        content for _, content in partition_rows
    )

    def make_housing_series(point, frequency="M"):
        return {"series_type": "Housing", "frequency": frequency, "location": point}

    last_plot = (49.5, 39.5)
    series_rows = [
        make_housing_series(last_plot),
        make_housing_series(last_plot),
        make_housing_series(last_plot, "m"),
        make_housing_series((1.0, 0.5)),
    ]
    warehouse.replace(SERIES, series(spark, *series_rows))
    observation_rows = [(n, "2024-01-01", n) for n in range(1, 5)] + [
        (1, "2024-02-01", "0.5")
    ]
    warehouse.replace(
        OBSERVATIONS, observations(spark, [*observation_rows, (2, "2023-01-01", None)])
    )
    density_df, skipped_df = activity_density(
        warehouse, str(folder.parent), split_bytes=SPLIT_BYTES
    )

    *inactive_rows, active_row = collect_sorted_tuples(density_df)
    assert [row[2] for row in inactive_rows] == [
        n for n in range(1, RECORD_COUNT) if n != 8
    ]
    assert {(*row[3:6], row[7]) for row in inactive_rows} == {(None, 0, None, None)}
    area_and_density = pytest.approx(9549, rel=1e-3), pytest.approx(
        3.5 / 9549, rel=1e-3
    )
    assert active_row == (
        "plots",
        "a.shp",
        RECORD_COUNT,
        2024,
        2,
        Decimal("3.5"),
        *area_and_density,
    )
    assert collect_sorted_tuples(skipped_df) == [
        ("plots", "a.shp", 8, "no polygon shape"),
        ("plots", "b.shp", None, "invalid header"),
    ]


def test_shapefile_decoding_is_distributed_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    files_df = files(
        session, {"a.shp": SHP_BYTES, "a.dbf": DBF_BYTES, "b.shp": SHP_BYTES}
    )
    with ScratchSpace(session, "plots") as scratch:
        decoded = layers.decode_layer(files_df, layers.Layer("L", None, False), scratch)
        # Each task writes its own file, so rows per file equal rows per task.
        task_counts_df = (
            decoded.records.selectExpr("input_file_name() AS file")
            .groupBy("file")
            .count()
        )
        row_counts = [
            count for (count,) in collect_sorted_tuples(task_counts_df, "count")
        ]
        assert sum(row_counts) == RECORD_COUNT and max(row_counts) < RECORD_COUNT / 2
        assert collect_sorted_tuples(decoded.bad_files) == [("b.dbf", "missing file")]


def test_wide_numeric_fields_preserve_precision(spark, warehouse):
    columns = {
        "ID": ["12345678901234567890", "12345678901234567891"],
        "RATE": ["0.25000000000000000000", "-1.5e3"],
        "FINE": ["0.1234567890123456789", "-10.5"],
        "HUGE": ["9" * 39 + "1", "9" * 39 + "2"],
    }
    dbf_bytes = struct.pack(
        "<B3xIHH20x", 3, 2, 33 + 32 * len(columns), 1 + 40 * len(columns)
    )
    dbf_bytes += b"".join(
        struct.pack("11sc4xB15x", name.encode(), b"N", 40) for name in columns
    )
    dbf_bytes += b"\r"
    for row in zip(*columns.values()):
        dbf_bytes += b" " + "".join(value.rjust(40) for value in row).encode()
    contents = {
        "a.shp": shp([SHELL], [SHELL]),
        "a.dbf": dbf_bytes,
        "a.prj": GEOGRAPHIC_WKT.encode(),
    }
    report = boundaries.load_named_layers(warehouse, files(spark, contents))
    assert collect_sorted_tuples(report, "distinct_count") == [(2,)] * 4
    first_row = (
        spark.read.parquet(f"{warehouse.root}/L")
        .orderBy("record_no")
        .select(*columns)
        .first()
    )
    assert first_row == (
        12345678901234567890,
        0.25,
        Decimal(columns["FINE"][0]),
        columns["HUGE"][0],
    )
