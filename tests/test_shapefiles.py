"""Round-trip tests using generated shapefiles, some of which are intentionally corrupt."""

import math
import struct
from itertools import accumulate

import numpy as np
import pytest

from macroloom import cli
from macroloom.errors import ShapefileError
from macroloom.jobs import boundaries
from macroloom.operators.geo import maps
from macroloom.plans.places import queries
from macroloom.schemas import BOUNDARIES, BOUNDARY_FILES
from macroloom.sources.shapefiles.folders import read_files
from macroloom.sources.shapefiles.layers import Layer
from macroloom.sources.shapefiles.projections import read_projection
from tests.support.geometry import make_square_ring
from tests.support.rows import table, collect_sorted_tuples

FIELDS = {"name": "string", "area": "bigint"}
STRICT = Layer("L", FIELDS, projected=True)
SHARDED = Layer("L", FIELDS, projected=False)
GEOGRAPHIC_WKT = 'GEOGCS["G",DATUM["D",SPHEROID["Clarke",6378206.4,294.9786982]],UNIT["Degree",0.0174533]]'
# The worked example for the ellipsoid in Snyder's manual.
LAMBERT_WKT = (
    f'PROJCS["P",{GEOGRAPHIC_WKT},PROJECTION["Lambert_Conformal_Conic"],'
    'PARAMETER["False_Easting",100.0],PARAMETER["False_Northing",0.0],'
    'PARAMETER["Central_Meridian",-96.0],'
    'PARAMETER["Standard_Parallel_1",33.0],PARAMETER["Standard_Parallel_2",45.0],'
    'PARAMETER["Latitude_Of_Origin",23.0],UNIT["Meter",1.0]]'
)
EXAMPLE_METRES = (1894510.9, 1564649.5)
EXAMPLE_DEGREES = (-75.0, 35.0)
SHELL = make_square_ring(0, 0, 1, clockwise=True)


def shp(*shapes):
    body = b""
    for record_no, rings in enumerate(shapes, start=1):
        record = struct.pack("<i", 0)
        if rings is not None:
            coords = [
                coordinate for ring in rings for point in ring for coordinate in point
            ]
            *ring_offsets, point_count = accumulate(map(len, rings), initial=0)
            layout = f"<i32xii{len(rings)}i{len(coords)}d"
            record = struct.pack(
                layout, 5, len(rings), point_count, *ring_offsets, *coords
            )
        body += struct.pack(">ii", record_no, len(record) // 2) + record
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + body
    )


def dbf(*rows, encoding="latin-1"):
    header = struct.pack("<B3xIHH20x", 3, len(rows), 97, 21)
    fields = struct.pack("11sc4xB15x" * 2, b"AREA", b"N", 8, b"Name", b"C", 12) + b"\r"
    records = (
        b" " + area.encode().rjust(8) + name.encode(encoding).ljust(12)
        for name, area in rows
    )
    return header + fields + b"".join(records) + b"\x1a"


def files(spark, contents):
    return table(
        spark,
        BOUNDARY_FILES,
        [(path, "L", None, data) for path, data in contents.items()],
    )


def test_inverse_projection_matches_published_example():
    degrees = read_projection(LAMBERT_WKT)(np.array([EXAMPLE_METRES, (100.0, 0.0)]))
    assert degrees == pytest.approx(np.array([EXAMPLE_DEGREES, (-96, 23)]), abs=1e-6)


def test_folder_load_assigns_holes_to_smallest_enclosing_shell(
    spark, warehouse, tmp_path
):
    outer = make_square_ring(0, 0, 10, clockwise=True)
    lake = [(0, 0), (9, 1), (9, 9), (1, 9), (0, 0)]
    island = make_square_ring(3, 3, 4, clockwise=True)
    pond = make_square_ring(4, 4, 1)
    contents = {
        "a.shp": shp([pond, outer, island, lake], None),
        "a.dbf": dbf(("Gaspé", "12"), ("", "")),
        "a.prj": GEOGRAPHIC_WKT.encode(),
        "b.shp": shp([make_square_ring(*EXAMPLE_METRES, 1, clockwise=True)]),
        "b.dbf": dbf(("Île", "3.00"), encoding="utf-8"),
        "b.cpg": b"UTF-8",
        "b.prj": LAMBERT_WKT.encode(),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    features_df = boundaries.load_layer(
        warehouse, read_files(spark, str(tmp_path), "L"), STRICT, "layer"
    )

    nested, empty, projected = features_df.orderBy("file_path", "record_no").collect()
    assert nested.geom == [[outer, lake], [island, pond]]
    assert projected.geom[0][0][0] == pytest.approx(EXAMPLE_DEGREES, abs=1e-6)
    assert empty.geom is None
    summary_df = boundaries.describe_features(features_df)
    assert collect_sorted_tuples(
        summary_df, "name", "area", "polygon_count", "hole_count", "point_count"
    ) == [
        (None, None, 0, 0, 0),
        ("Gaspé", 12, 2, 2, 20),
        ("Île", 3, 1, 0, 5),
    ]

    for layer in ("one", "two", "one"):
        regions_df = boundaries.publish_regions(warehouse, features_df, layer)
    assert regions_df.count() == regions_df.select("region_id").distinct().count() == 6


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("a.dbf", None),
        ("a.shp", shp([SHELL])[:-1]),
        ("a.prj", b'PROJCS["P",PROJECTION["Mercator"]]'),
    ],
)
def test_strict_load_fails_on_invalid_file_and_preserves_table(
    spark, warehouse, name, content
):
    warehouse.save("layer", spark.range(3))
    contents = {
        "a.shp": shp([SHELL]),
        "a.dbf": dbf(("A", "1")),
        "a.prj": GEOGRAPHIC_WKT.encode(),
    }
    contents = {
        path: data for path, data in {**contents, name: content}.items() if data
    }
    with pytest.raises(ShapefileError, match=name):
        boundaries.load_layer(warehouse, files(spark, contents), STRICT, "layer")
    assert spark.read.parquet(f"{warehouse.root}/layer").count() == 3


def test_sharded_load_skips_and_reports_corrupt_records_and_files(spark, warehouse):
    shapes = [
        [SHELL],
        None,
        [SHELL[:-1]],
        [SHELL, [(0, 0), (1, 1), (0, 0)]],
        [SHELL],
        [SHELL],
    ]
    contents = {
        "a.shp": shp(*shapes)[:-5],
        "a.dbf": dbf(*((str(n), "1") for n in range(1, 7))),
        "b.shp": shp([SHELL], [SHELL]),
        "b.dbf": dbf(("b1", "1"), ("b2", "2"))[:-4],
        "b.prj": b"junk",
        "c.shp": b"junk" * 50,
        "c.dbf": dbf(("c", "1")),
        "d.shp": shp([SHELL]),
        "e.shp": shp([SHELL]),
        "e.dbf": b"\x03" + b"junk" * 50,
    }
    features_df, skipped_df = boundaries.load_sharded_layer(
        warehouse, files(spark, contents), SHARDED, "t"
    )
    assert collect_sorted_tuples(features_df, "file_path", "record_no", "name") == [
        ("a.shp", 1, "1"),
        ("a.shp", 5, "5"),
        ("b.shp", 1, "b1"),
    ]
    assert collect_sorted_tuples(skipped_df) == [
        ("a.shp", 2, "no polygon shape"),
        ("a.shp", 3, "open ring"),
        ("a.shp", 4, "ring with under four points"),
        ("a.shp", 6, "cut off"),
        ("b.shp", 2, "cut off"),
        ("c.shp", None, "invalid header"),
        ("d.dbf", None, "missing file"),
        ("e.dbf", None, "invalid header"),
    ]


def test_sample_layers_match_shx_index_files(spark, data_dir, snapshot):
    """The loader ignores .shx files and record bounding boxes, so they are an independent check."""
    contents = dict(
        snapshot.read(BOUNDARY_FILES).select("file_path", "content").collect()
    )
    for row in queries.load_sharded_layer(spark, data_dir).collect():
        (word_offset,) = struct.unpack_from(
            ">i", contents[row.file_path[:-1] + "x"], 92 + 8 * row.record_no
        )
        *bbox, ring_count, point_count = struct.unpack_from(
            "<4dii", contents[row.file_path], 2 * word_offset + 12
        )
        assert bbox == [row.west, row.south, row.east, row.north]
        assert (ring_count, point_count) == (
            row.polygon_count + row.hole_count,
            row.point_count,
        )

    divisions = queries.load_boundary_layer(spark, data_dir).collect()
    index_paths = {row.file_path[:-1] + "x" for row in divisions}
    assert len(divisions) == sum(
        (len(contents[path]) - 100) // 8 for path in index_paths
    )
    assert all(
        math.dist((row.west, row.south), (row.east, row.north)) < 20
        for row in divisions
    )


def test_cli_loads_any_polygon_layer_by_name(warehouse, tmp_path):
    folder = tmp_path / "download"
    folder.mkdir()
    contents = {
        "shp": shp([SHELL]),
        "dbf": dbf(("Here", "12")),
        "prj": GEOGRAPHIC_WKT.encode(),
    }
    for extension, content in contents.items():
        (folder / f"a.{extension}").write_bytes(content)
    command = [
        "--warehouse",
        warehouse.root,
        "load-boundaries",
        "--folder",
        str(folder),
        "--layer",
    ]
    assert cli.main([*command, "us_states"]) == 0
    assert cli.main([*command, "districts", "--field", "NAME", "--field", "area"]) == 0
    regions = collect_sorted_tuples(warehouse.read(BOUNDARIES), "layer", "name")
    assert regions == [("districts", "Here"), ("us_states", "Here")]


def make_shapefile_set(layer, stem, shapes, field_types, *rows, prj=GEOGRAPHIC_WKT):
    """Build landing rows for a shapefile with an 8-byte .dbf field per `field_types` entry."""
    sizes = (len(rows), 33 + 32 * len(field_types), 1 + 8 * len(field_types))
    dbf_bytes = struct.pack("<B3xIHH20x", 3, *sizes)
    for name, type_code in field_types.items():
        dbf_bytes += struct.pack("11sc4xB15x", name.encode(), type_code.encode(), 8)
    dbf_bytes += (
        b"\r" + "".join(" " + "".join(v.ljust(8) for v in row) for row in rows).encode()
    )
    contents = {"shp": shp(*shapes), "dbf": dbf_bytes, "prj": prj.encode()}
    return [
        (f"{stem}.{extension}", layer, None, data)
        for extension, data in contents.items()
    ]


def test_named_layers_infer_schema_from_valid_shapefiles(spark, warehouse):
    far_shell = make_square_ring(4, 5, 1, clockwise=True)
    first_schema = {"NAME": "C", "CODE": "N", "SIZE": "N"}
    second_schema = {"size": "F", "Code": "C", "GEOM": "C", "a.`b": "N"}
    rows = [
        *make_shapefile_set(
            "us_states",
            "a",
            [[SHELL], None],
            first_schema,
            ("x", "1", "7"),
            ("lost", "2", "8"),
        ),
        *make_shapefile_set("us_states", "b", [[SHELL]], first_schema, (" X", "", "7")),
        *make_shapefile_set(
            "us_states", "c", [[far_shell]], second_schema, ("7.5", "01", "g", "***")
        ),
        *make_shapefile_set(
            "us_states",
            "d",
            [[SHELL]],
            {"SIZE": "C", "MORE": "C"},
            ("a", "b"),
            prj="junk",
        ),
        *make_shapefile_set("boundaries", "e", [[far_shell]], {"ID": "N"}, ("3",)),
        *make_shapefile_set("no shapes", "f", [None], {"ID": "N"}, ("4",)),
    ]
    files_df = table(spark, BOUNDARY_FILES, rows)
    report_df = boundaries.load_named_layers(warehouse, files_df)
    assert collect_sorted_tuples(report_df) == [
        ("boundaries", "id", "number", 1, 1, 1, 4, 5, 5, 6),
        ("us_states", "a.`b", "number", 1, 1, 3, 0, 0, 5, 6),
        ("us_states", "code", "text", 2, 2, 3, 0, 0, 5, 6),
        ("us_states", "geom", "text", 1, 1, 3, 0, 0, 5, 6),
        ("us_states", "name", "text", 2, 2, 3, 0, 0, 5, 6),
        ("us_states", "size", "number", 3, 2, 3, 0, 0, 5, 6),
    ]
    skipped_df = spark.read.parquet(f"{warehouse.root}/us_states_skipped")
    assert collect_sorted_tuples(skipped_df, "file_path", "record_no") == [
        ("a.shp", 2),
        ("d.prj", None),
    ]
    assert not warehouse.holds(BOUNDARIES)

    target_tables = {"us_states": "states", "not landed": "nothing"}
    assert (
        boundaries.load_named_layers(
            warehouse, files_df, target_tables, publish=True
        ).count()
        == 5
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{warehouse.root}/states"), "size"
    ) == [(7,), (7,), (7.5,)]
    assert maps.build_admin1_layer(warehouse.read(BOUNDARIES)).count() == 3


def test_sample_layers_match_with_inferred_and_explicit_schemas(spark, data_dir):
    expected = []
    for layer, query in [
        (boundaries.CENSUS_DIVISIONS, queries.load_boundary_layer),
        (boundaries.CENSUS_TRACTS, queries.load_sharded_layer),
    ]:
        pdf = query(spark, data_dir).toPandas()
        layer_stats = (
            len(pdf),
            pdf.west.min(),
            pdf.south.min(),
            pdf.east.max(),
            pdf.north.max(),
        )
        for name, data_type in layer.fields.items():
            field = (layer.name, name, "text" if data_type == "string" else "number")
            expected.append(
                (*field, pdf[name].count(), pdf[name].nunique(), *layer_stats)
            )
    assert collect_sorted_tuples(queries.load_named_layers(spark, data_dir)) == sorted(
        expected
    )


def test_cli_loads_landed_layer_into_target_table(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    rows = make_shapefile_set("L", "a", [[SHELL]], {"ID": "N"}, ("3",))
    table(spark, BOUNDARY_FILES, rows).write.parquet(landing_dir)
    command = [
        "--warehouse",
        warehouse.root,
        "load-layers",
        "--landing",
        landing_dir,
        "L=lakes",
    ]
    assert cli.main(command) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(f"{warehouse.root}/lakes"), "id", "srid"
    ) == [(3, 4269)]
