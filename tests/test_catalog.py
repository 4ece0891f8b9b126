"""Tests for the asset catalog, vocabulary validation and series attributes."""

import csv
import json
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.errors import HeaderError
from macroloom.jobs import setup
from macroloom.jobs.catalog import load_catalog, reconcile_catalog
from macroloom.operators import catalog
from macroloom.schemas import CATALOG_LINES, OBSERVATIONS, ONTOLOGY, SERIES, Table
from macroloom.sources.catalog_csv import read_csv, write_csv
from tests.support.rows import (
    NOW,
    TODAY,
    observations,
    series,
    table,
    collect_sorted_tuples,
)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
        "two\nlines",
        "a\r\nb",
        "\tü ",
        "#x",
        "null",
    ]
    lines_df = table(
        spark, CATALOG_LINES, [{"line_no": i, "name": t} for i, t in enumerate(texts)]
    )
    write_csv(lines_df, str(tmp_path / "csv"), CATALOG_LINES)
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "csv"), CATALOG_LINES)
    ) == collect_sorted_tuples(lines_df)


def test_load_catalog_tolerates_blank_records_and_malformed_fields(warehouse, tmp_path):
    setup.initialize(warehouse, NOW)
    assets_path = tmp_path / "assets.csv"
    terms_path = tmp_path / "terms.csv"
    lines = [
        ",".join(CATALOG_LINES.columns),
        '1, GDP ,time-series,"Output, real",Valet,,,,Planned,, 3 ,2024-01-02 03:04:05',
        "2, ,,,,,,,,,,",
        "3,X,time-series,,elsewhere,,,,Planned,,2.5,last spring",
    ]
    assets_path.write_bytes("\r\n".join(lines).encode())
    terms_path.write_text(
        ",".join(ONTOLOGY.columns) + "\n1,Asset Type,,time-series,,,,one,true\n"
    )

    for _ in range(2):
        catalog_df = load_catalog(warehouse, str(assets_path), str(terms_path))
    columns = (
        "asset_id",
        "name",
        "sprint",
        "created_timestamp",
        "source_id",
        "to_ingest",
    )
    assert collect_sorted_tuples(catalog_df, *columns) == [
        ("GDP", "Output, real", 3, datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC), 2, True),
        ("X", None, None, None, None, False),
    ]
    stored_terms = collect_sorted_tuples(
        warehouse.read(ONTOLOGY), "term", "version", "is_active"
    )
    assert stored_terms == [("time-series", None, True)]


def test_load_catalog_maps_columns_by_header_and_generates_missing_line_numbers(
    warehouse, tmp_path
):
    setup.initialize(warehouse, NOW)
    assets_path = tmp_path / "assets.csv"
    terms_path = tmp_path / "terms.csv"
    header = [
        name.title() for name in reversed(CATALOG_LINES.columns) if name != "line_no"
    ]
    lines = [
        ",,,Planned,,,,FRED,Output,time-series,GDP",
        ',,"a\nb",,,,,,Map,geospatial,A',
    ]
    assets_path.write_text("\n".join([", ".join(header), *lines]), encoding="utf-8-sig")
    terms_path.write_text(
        ",".join(list(ONTOLOGY.columns)[1:]) + "\nAsset Type,,time-series,,,,1,true\n"
    )
    catalog_df = load_catalog(warehouse, str(assets_path), str(terms_path))
    expected = [(1, "GDP", "Output", True), (2, "A", "Map", False)]
    assert (
        collect_sorted_tuples(catalog_df, "line_no", "asset_id", "name", "to_ingest")
        == expected
    )

    assets_path.write_text("id,kind\n1,2\n")
    terms_path.write_text(",".join(ONTOLOGY.columns) + "\n")
    with pytest.raises(HeaderError, match="asset_id.*kind"):
        load_catalog(warehouse, str(assets_path), str(terms_path))
    assert collect_sorted_tuples(warehouse.read(ONTOLOGY), "line_no", "term") == [
        (1, "time-series")
    ]


def test_empty_lines_outside_quotes_are_numbered_as_records(spark, tmp_path):
    notes_table = Table(
        "notes", {"line_no": "bigint", "id": "bigint", "a": "string", "b": "string"}
    )
    fields = [
        "",
        " ",
        "x",
        '5" pipe',
        '""',
        '"a,b"',
        '"\n"',
        '"a\n\nb"',
        '"""\n\n,"""',
        '",\n,"',
    ]
    rng, records = random.Random(5), []
    for file_index, line_ending in enumerate(["\n", "\r\n", "\n"]):
        lines = [",".join([str(n), *rng.choices(fields, k=2)]) for n in range(100)] + [
            ""
        ] * 40
        rng.shuffle(lines)
        text = "\n".join(
            [
                *[""] * (file_index == 2),
                "id,a,b",
                *[""] * file_index,
                *lines,
                *[""] * file_index,
            ]
        )
        (tmp_path / f"{file_index}.csv").write_text(text, newline=line_ending)
        records += list(csv.reader(text.lstrip().splitlines(keepends=True)))[1:]
    expected = [
        (n, int(record[0]) if record else None) for n, record in enumerate(records, 1)
    ]
    assert (
        collect_sorted_tuples(
            read_csv(spark, str(tmp_path), notes_table), "line_no", "id"
        )
        == expected
    )


def test_reports_vocabulary_violations(spark):
    terms = [
        ("Data Status", "Planned ", True),
        ("Data Status", "Planned", False),
        ("Data Status", "Retired", None),
        ("Energy Sub-Domain", "Gas", True),
        ("Asset Type", "Oil", True),
    ]
    columns = ("domain", "term", "is_active")
    ontology_df = table(spark, ONTOLOGY, [dict(zip(columns, term)) for term in terms])
    lines = [
        {
            "line_no": 1,
            "asset_id": "A",
            "status": " Planned",
            "sub_category": "Gas",
            "source": " ",
        },
        {"line_no": 2, "asset_id": " A", "status": "Retired", "sub_category": "Oil"},
        {"line_no": 3, "asset_id": ""},
        {"line_no": 4, "asset_id": "", "status": "planned"},
    ]
    assert collect_sorted_tuples(
        catalog.find_vocabulary_violations(
            table(spark, CATALOG_LINES, lines), ontology_df
        )
    ) == [
        (2, "A", "asset_id", "A", "duplicate_id"),
        (2, "A", "status", "Retired", "inactive_term"),
        (2, "A", "sub_category", "Oil", "unknown_term"),
        (4, None, "status", "planned", "unknown_term"),
    ]


def collect_attributes(spark, attribute_strings):
    series_df = series(spark, *({"metadata_json": text} for text in attribute_strings))
    attributes = [{} for _ in attribute_strings]
    for series_id, key, value in collect_sorted_tuples(
        catalog.extract_series_attributes(series_df)
    ):
        assert key not in attributes[series_id - 1]
        attributes[series_id - 1][key] = value
    return attributes


def test_parses_attribute_lists_and_ignores_malformed_input(spark):
    cases = {
        'a=>1, "b c" => "x, y=>z" ,A=>"",a=>2': {"a": "1", "b c": "x, y=>z", "A": ""},
        'a=>null, b=>"NULL", NULL=>x, a=>1': {"a": None, "b": "NULL", "NULL": "x"},
        r'a=>"\"q\" \\ \n", b=>c\d': {"a": '"q" \\ n', "b": "c\\d"},
    }
    malformed = [
        "a=>1,",
        "a=>1 b=>2",
        "a=>",
        'a=>"open',
        "a=>b=>c",
        "a=1",
        'a=>1, b=>"x"y',
        "",
        None,
    ]
    cases |= {text: {} for text in malformed}
    assert collect_attributes(spark, list(cases)) == list(cases.values())


def test_long_attribute_list_is_not_truncated(spark):
    attributes = {f"k{n}": "v" for n in range(3000)} | {"long": '"\\' * 20_000}
    text = ", ".join(f"{key}=>{json.dumps(value)}" for key, value in attributes.items())
    assert collect_attributes(spark, [text]) == [attributes]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.dictionaries(*[st.text('a"\\,=> \né', max_size=6)] * 2), min_size=20)
)
def test_quoted_attributes_round_trip(spark, dictionaries):
    def quote(text):
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'

    attribute_strings = [
        ", ".join(f"{quote(k)}=>{quote(v)}" for k, v in d.items()) for d in dictionaries
    ]
    assert collect_attributes(spark, attribute_strings) == dictionaries


def test_reconciliation_counts_blank_records_and_keeps_last_record_per_code(
    spark, warehouse, tmp_path
):
    setup.initialize(warehouse, NOW)
    warehouse.replace(SERIES, series(spark, "A", "B", "C", "FXD"))
    warehouse.replace(
        OBSERVATIONS, observations(spark, [(1, TODAY, None), (2, TODAY, 1)])
    )
    lines = [
        ",".join(list(CATALOG_LINES.columns)[1:]),
        'A,time-series,"two\nlines",FRED,,,,Planned,,,',
        ",,,,,,,,,,",
        " A ,time-series,,fred,,,,Ingested,,,",
        "B,time-series,,FRED,,,,Ingested,,,",
        "B,time-series,,FRED,,,,,,,",
        "C,time-series,,FRED,,,,Ingested,,,",
        "FXD,time-series,,FRED,,,,ingested,,,",
        "FXD,geospatial,,Valet,,,,Ingested,,,",
        "E,time-series,,elsewhere,,,,Ingested,,,",
    ]
    (tmp_path / "assets.csv").write_text("\n".join(lines))
    assert collect_sorted_tuples(
        reconcile_catalog(warehouse, str(tmp_path / "assets.csv"))
    ) == [
        (1, "A", 3, "Ingested", 1, 1, "consistent"),
        (1, "B", 5, None, 2, 1, "not_marked"),
        (1, "C", 6, "Ingested", 3, 0, "not_loaded"),
        (1, "FXD", 7, "ingested", None, 0, "consistent"),
        (2, "FXD", None, None, 4, 0, "uncatalogued"),
    ]
