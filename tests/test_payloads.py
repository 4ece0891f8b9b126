"""Tests for parsing provider responses. The malformed response bodies are synthetic."""

import pytest

from macroloom.operators.ingestion import evaluate_runs
from macroloom.schemas import RESPONSES
from macroloom.sources import payloads
from macroloom.sources.providers.fred import Fred
from tests.support.rows import (
    day,
    metadata,
    number,
    make_response,
    table,
    collect_sorted_tuples,
    values,
)


def parse_response_rows(spark, rows, **bounds):
    return payloads.parse_responses(table(spark, RESPONSES, rows), **bounds)


def test_parses_all_three_valet_value_formats(spark):
    entries = [
        {"d": "2024-01-02", "A.b": {"v": "1.33"}},
        {"d": "2024-1-3", "A.b": 1.34, "v": "9"},
        {"d": "2024-01-04", "v": " 1.35e0 "},
        {"d": "2024-01-05", "A.b": None, "v": "9"},
        {"d": "2024-01-06", "A.b": {}, "v": "9"},
        {"d": "2024-01-07", "A": {"b": 1}},
        {"d": "2024-01-08", "A.b": True},
        {"d": "2024-01-09", "A.b": [1]},
        {"d": "not a date", "A.b": "NaN"},
        {"A.b": {"v": "1.37"}},
        5,
        None,
    ]
    parsed_df = parse_response_rows(
        spark,
        [make_response(1, "VALET", "A.b", "observations", {"observations": entries})]
        * 2,
    )
    assert collect_sorted_tuples(
        payloads.accepted_entries(parsed_df), "position", "observation_date", "value"
    ) == [
        (1, day("2024-01-02"), number("1.33")),
        (2, day("2024-01-03"), number("1.34")),
        (3, day("2024-01-04"), number("1.35")),
    ]
    rejected = collect_sorted_tuples(
        payloads.rejected_entries(parsed_df), "position", "reason", "raw_text"
    )
    assert [row[:2] for row in rejected] == list(
        enumerate(["bad_value"] * 5 + ["bad_date"] * 4, 4)
    )
    assert rejected[0][2] == '{"A.b":null,"d":"2024-01-05","v":"9"}'


def test_fred_missing_value_sentinel_is_not_rejected(spark):
    entries = [
        ("2024-01-01", "."),
        ("someday", "."),
        ("2024-01-03", ""),
        ("2024-01-04", 2),
    ]
    parsed_df = parse_response_rows(spark, [values(1, "FRED", "A", entries)])
    assert collect_sorted_tuples(
        payloads.accepted_entries(parsed_df), "position", "value"
    ) == [(4, 2)]
    assert collect_sorted_tuples(
        payloads.rejected_entries(parsed_df), "position", "reason"
    ) == [(3, "bad_value")]


def test_body_must_be_exactly_one_json_object(spark):
    valid_bodies = [
        "{}",
        ' {"observations": 5}\n',
        '{"observations": null}',
        '{"observations": []}',
    ]
    invalid_bodies = [
        None,
        "",
        "null",
        "[{}]",
        "<html>",
        '{"a": [1,',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
    ]
    rows = [
        make_response(i, "FRED", "A", "observations", body)
        for i, body in enumerate(valid_bodies + invalid_bodies)
    ]
    rows += [make_response(90, "FRED", "A", "observations", "<html>", http_status=500)]
    rows += [make_response(91, "OTHER", "A", "observations", "<html>")]
    rejected_df = payloads.rejected_entries(parse_response_rows(spark, rows))
    assert collect_sorted_tuples(
        rejected_df, "response_id", "position", "reason", "raw_text"
    ) == [
        (response_id, 0, "bad_body", body)
        for response_id, body in enumerate(invalid_bodies, len(valid_bodies))
    ]


@pytest.mark.parametrize(
    ("source", "when", "what"), [("FRED", "date", "value"), ("VALET", "d", "A")]
)
def test_parses_duplicate_keys_and_high_precision_numeric_literals(
    spark, source, when, what
):
    literals = [
        "1.2345678901234567891e13",
        "-12345678901234567891E-6 ",
        "0.0000004" + "9" * 40,
        "2e1",
    ]
    entries = [
        f'{{"{when}": "2024-01-02", "{what}": 7, "{what}": {literal}}}'
        for literal in literals
    ]
    note = r'"a \" quote, 1.2345678901234567891e13, and a backslash \\"'
    body = f'{{"note": {note}, "observations": [], "observations": [{", ".join(entries)}]}}'
    bodies = [body, '{"a": 01234567890123456789}', '{"a": 1, 1234567890123456789: 2}']
    parsed_df = parse_response_rows(
        spark,
        [
            make_response(n, source, "A", "observations", b)
            for n, b in enumerate(bodies)
        ],
    )
    assert collect_sorted_tuples(parsed_df, "response_id", "good") == [
        (0, True),
        (1, False),
        (2, False),
    ]
    assert collect_sorted_tuples(
        payloads.accepted_entries(parsed_df), "position", "value"
    ) == [
        (1, number("12345678901234.567891")),
        (2, number("-12345678901234.567891")),
        (3, 0),
        (4, 20),
    ]


def test_entries_outside_date_bounds_are_neither_accepted_nor_rejected(spark):
    entries = [
        ("2024-01-01", "x"),
        ("2024-01-02", "2"),
        ("2024-01-03", "3"),
        ("2024-01-04", "4"),
    ]
    bounds = {"start": day("2024-01-02"), "end": day("2024-01-03")}
    parsed_df = parse_response_rows(
        spark, [values(1, "FRED", "A", [*entries, ("?", "5")])], **bounds
    )
    assert collect_sorted_tuples(payloads.accepted_entries(parsed_df), "position") == [
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(payloads.rejected_entries(parsed_df), "position") == [
        (5,)
    ]


def test_invalid_entry_fails_run_only_for_strict_provider(spark):
    rows = [
        metadata(1, "FRED", "A"),
        values(2, "FRED", "A", [("2024-01-01", "1"), ("?", "2")]),
    ]
    parsed_df = parse_response_rows(spark, rows).withColumnRenamed("run_id", "run_key")
    for provider, expected in (
        (Fred(), ("failed", 0)),
        (Fred(strict=False), ("success", 1)),
    ):
        assert collect_sorted_tuples(
            evaluate_runs(parsed_df, [provider]), "status", "records_inserted"
        ) == [expected]


def test_valet_metadata_falls_back_to_series_code(spark):
    detail = {"label": "Euro", "description": "Daily rate", "frequency": "Business"}
    rows = [
        make_response(
            1, "VALET", "FXEURCAD", "metadata", {"seriesDetail": {"FXEURCAD": detail}}
        ),
        make_response(
            2, "VALET", "Bond.rate", "metadata", {"seriesDetail": {"OTHER": detail}}
        ),
        make_response(3, "VALET", "X", "metadata", {"seriesDetail": "none"}),
        make_response(4, "VALET", "Y", "metadata", {}, http_status=None),
    ]
    descriptions_df = payloads.descriptions(parse_response_rows(spark, rows))
    assert collect_sorted_tuples(
        descriptions_df, "response_id", "series_name", "frequency", "units"
    ) == [
        (1, "Euro", "B", "CAD per EUR"),
        (2, "Bond.rate", "D", "Percent"),
        (3, "X", "D", None),
    ]
