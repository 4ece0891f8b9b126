"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array

from macroloom.functions import codes, dates, numbers, sphere, text
from tests.support.rows import make_df, number


def evaluate_expression(spark, expression, ddl, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return make_df(spark, ddl, rows).select(expression).toArrow().column(0).to_pylist()


def assert_cases(spark, function, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, function("x"), "x string", cases)))
        == cases
    )


def test_parse_value_rounds_half_away_from_zero_and_rejects_overflow(spark):
    valid_cases = {
        " 1.5\t": "1.5",
        "1e3": "1000",
        "+.5": "0.5",
        "5.": "5",
        "1.0000005": "1.000001",
        "-1.0000005": "-1.000001",
        "99999999999999.9999994": "99999999999999.999999",
        "1e-999999999": "0",
        "0e400": "0",
    }
    invalid_inputs = [
        "99999999999999.9999995",
        "1e999999999",
        "NaN",
        "inf",
        "",
        ".",
        "1,5",
        "1d",
        "٣",
        None,
    ]
    cases = {raw: number(value) for raw, value in valid_cases.items()} | dict.fromkeys(
        invalid_inputs
    )
    assert_cases(spark, numbers.parse_value, cases)


def test_parse_date_rejects_invalid_and_partial_dates(spark):
    invalid_inputs = [
        "2023-02-29",
        "2024-01",
        "2024-01-02T00:00",
        " 2024-01-02",
        "24-1-2",
        "0000-01-01",
    ]
    cases = {
        "2024-1-2": date(2024, 1, 2),
        "2024-02-29": date(2024, 2, 29),
        "2024-01-02\n": None,
    }
    assert_cases(spark, dates.parse_date, cases | dict.fromkeys(invalid_inputs))


def test_timestamps_are_parsed_as_utc(spark):
    invalid_inputs = [
        "2024-02-30 01:02:03",
        "2024-01-02 24:00:00",
        "2024-1-2 01:02:03",
        "2024-01-02",
    ]
    cases = {"2024-09-29 02:30:00": datetime(2024, 9, 29, 2, 30, tzinfo=UTC)}
    assert_cases(
        spark, dates.parse_utc_timestamp, cases | dict.fromkeys(invalid_inputs)
    )


def test_utc_day_handles_midnight_and_epoch_boundaries(spark):
    timestamps = [
        datetime(2025, 1, 1, 23, 59, 59, 999_999, UTC),
        datetime(2025, 1, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert evaluate_expression(
        spark, dates.utc_day("x"), "x timestamp", timestamps
    ) == [timestamp.date() for timestamp in timestamps]


def test_fixed_width_buckets_align_before_and_after_origin(spark):
    input_dates = [
        date(2000, 1, 2),
        date(2000, 1, 3),
        date(2000, 1, 12),
        date(2000, 1, 13),
    ]
    expected = [
        date(1999, 12, 24),
        date(2000, 1, 3),
        date(2000, 1, 3),
        date(2000, 1, 13),
    ]
    assert (
        evaluate_expression(spark, dates.bucket_start("x", 10), "x date", input_dates)
        == expected
    )
    with pytest.raises(ValueError, match="bucket width"):
        dates.bucket_start("x", 0)


def test_percent_change_rounds_half_away_from_zero(spark):
    cases = {
        (105, 100): 5.0,
        (2, 0.01): 19900.0,
        (103.456, 100): 3.46,
        (101.005, 100): 1.01,
        (98.995, 100): -1.01,
        (1e9, 9e8): 11.11,
        (-50, -100): -50.0,
        (100, 0): None,
        (None, 1): None,
        (99999999999999, 0.000001): 9.9999999999999e21,
    }
    rows = [tuple(map(number, pair)) for pair in cases]
    pct_change = numbers.rounded_percent_change("a", "b")
    assert evaluate_expression(
        spark, pct_change, "a decimal(20,6), b decimal(20,6)", rows
    ) == list(cases.values())


def test_safe_divide_returns_same_result_for_equivalent_fractions(spark):
    rows = [
        tuple(map(number, pair)) for pair in [(0.3, 0.1), (3, 1), (3.3, 1.1), (1, 0)]
    ]
    actual = evaluate_expression(
        spark, numbers.safe_divide("a", "b"), "a decimal(20,6), b decimal(20,6)", rows
    )
    assert actual == [3.0, 3.0, 3.0, None]


def test_normalizes_frequencies_and_infers_valet_units(spark):
    assert_cases(
        spark,
        codes.normalize_frequency,
        {"Business": "B", "ANNUAL": "A", "odd": "D", None: "D"},
    )
    expected_units = {
        "FXUSDCAD": "CAD per USD",
        "fxEurcad_2": "cad per Eur",
        "FXRATE": "Exchange rate",
        "v122530": "Percent",
        "Bond.rate": "Percent",
        "V39079": None,
    }
    assert_cases(spark, codes.infer_units, expected_units)


def test_trigrams_ignore_case_punctuation_and_duplicates(spark):
    cases = {
        "Été, a_été!": ["  é", " ét", "été", "té ", "  a", " a "],
        "𝒳1": ["  𝒳", " 𝒳1", "𝒳1 "],
        "%_ --": [],
        "": [],
        None: None,
    }
    assert_cases(spark, text.trigrams, cases)


def test_parse_wkt_point_ignores_case_and_extra_whitespace(spark):
    cases = {
        " point ( -79.5   4.3e1 ) ": {"lon": -79.5, "lat": 43.0},
        "POINT(1 2)": {"lon": 1.0, "lat": 2.0},
    }
    invalid_inputs = [
        "POINT(1,2)",
        "POINT(1)",
        "POINT(1 2 3)",
        "POINT(1e999 2)",
        "POINT EMPTY",
        None,
    ]
    assert_cases(spark, sphere.parse_wkt_point, cases | dict.fromkeys(invalid_inputs))


def test_wkt_round_trip_preserves_coordinates(spark):
    points = [(0.1 + 0.2, -1e-7), (179.99999999999997, 0.0)]
    parsed = sphere.parse_wkt_point(sphere.wkt_point("a", "b"))
    actual = evaluate_expression(
        spark, array(parsed["lon"], parsed["lat"]), "a double, b double", points
    )
    assert list(map(tuple, actual)) == points


def test_great_circle_distances(spark):
    cases = {
        (-79.3832, 43.6532, -74.0060, 40.7128): pytest.approx(550.4, abs=0.1),
        (179.5, 0.0, -179.5, 0.0): pytest.approx(sphere.KM_PER_DEGREE),
        (0.0, 89.5, 180.0, 89.5): pytest.approx(sphere.KM_PER_DEGREE),
        (10.0, 20.0, -170.0, -20.0): pytest.approx(180 * sphere.KM_PER_DEGREE),
        (180.0, 12.0, -180.0, 12.0): 0.0,
        (1.0, None, 2.0, 3.0): None,
    }
    distance = sphere.great_circle_km("a", "b", "c", "d")
    actual = evaluate_expression(
        spark, distance, "a double, b double, c double, d double", cases
    )
    assert actual == list(cases.values())
