"""Tests for the predefined queries on small snapshots with hand-computed expected results.

Covers boundary values, ties, nulls and ordering. All rows are synthetic, and the reporting date
is Monday 2025-06-30.
"""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroloom import schemas
from macroloom.functions.sphere import KM_PER_DEGREE
from macroloom.plans.exchange import queries as exchange
from macroloom.plans.places import queries as places
from macroloom.plans.quality import queries as quality
from macroloom.plans.summaries import queries as summaries
from macroloom.plans.timeseries import queries as timeseries
from tests.support.geometry import make_square_ring
from tests.support.rows import NOW, TODAY, day, number


def days_ago(days):
    return str(TODAY - timedelta(days))


def one(code, values=(), **columns):
    """Return a series' metadata and values by date. `snapshot_of` assigns IDs in order from 1."""
    source = {"source_id": 2 if code.startswith("FX") else 1}
    return {**source, "source_series_id": code, "series_name": code, **columns}, dict(
        values
    )


def plain(value):
    if isinstance(value, Decimal | float):
        return pytest.approx(float(value), abs=1e-9)
    return str(value) if type(value) is date else value


@pytest.fixture
def snapshot_of(spark, tmp_path):
    """Provide a factory that writes a snapshot and returns a function to collect query results."""

    def write_snapshot(*series, feed=(), log=(), boundaries=()):
        indexed_series = list(enumerate(series, start=1))
        tables = [
            (schemas.SOURCES, [(1, "FRED"), (2, "VALET")]),
            (
                schemas.SERIES,
                [{"series_id": n, **columns} for n, (columns, _) in indexed_series],
            ),
            (
                schemas.OBSERVATIONS,
                [
                    (n, day(d), number(v))
                    for n, (_, values) in indexed_series
                    for d, v in values.items()
                ],
            ),
            (schemas.FEED, feed),
            (schemas.RUN_LOG, log),
            (
                schemas.BOUNDARIES,
                [{"region_id": n, **row} for n, row in enumerate(boundaries, 1)],
            ),
        ]
        for table, rows in tables:
            records = [
                row if isinstance(row, dict) else dict(zip(table.columns, row))
                for row in rows
            ]
            schema = to_arrow_schema(StructType.fromDDL(table.ddl))
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                tmp_path / f"{table.name}.parquet",
            )
        return run_query

    def run_query(query, columns, preserve_order=False):
        result_df = query(spark, str(tmp_path)).select(columns.split())
        rows = (
            (result_df if preserve_order else result_df.orderBy(result_df.columns))
            .toArrow()
            .to_pylist()
        )
        return [tuple(map(plain, row.values())) for row in rows]

    return write_snapshot


def test_freshness_thresholds_are_inclusive_and_results_are_sorted(snapshot_of):
    ages = [31, -1, 91, 7, 90, 8, 30]
    run_query = snapshot_of(
        one("EMPTY"), *(one(f"S{age}", {days_ago(age): None}) for age in ages)
    )
    age_band_rows = run_query(
        quality.data_quality_age_bands, "days_since_update freshness_status", True
    )
    labels = [
        label for label in ("fresh", "recent", "stale", "very_stale") for _ in range(2)
    ]
    assert age_band_rows == list(zip([*sorted(ages), None], labels))
    fixed_threshold_rows = run_query(
        quality.data_quality_fixed, "days_since_last_update freshness_status", True
    )
    labels = ["STALE", "WARNING", "WARNING", *["FRESH"] * 4, "NO DATA"]
    assert fixed_threshold_rows == list(
        zip([*sorted(ages, reverse=True), None], labels)
    )


def test_summaries_keep_empty_series_and_count_null_values(snapshot_of):
    run_query = snapshot_of(
        one("LATE", {"2024-01-01": 1, "2024-12-29": None}),
        one("JUST", {"2024-12-30": None}),
        one("FXOLD", {"2020-01-01": 1}),
        one("EMPTY", source_id=9),
        one("MOVED", {"2026-01-01": 5}, series_id=50),
    )
    assert run_query(quality.lagging_series, "*") == [("LATE", "2024-12-29")]
    assert run_query(quality.warehouse_totals, "*") == [(4, 5)]
    assert run_query(
        quality.series_summary, "series_id source_name observation_count latest_date"
    ) == [
        (1, "FRED", 2, "2024-12-29"),
        (2, "FRED", 1, "2024-12-30"),
        (3, "VALET", 1, "2020-01-01"),
        (4, None, 0, None),
        (50, "FRED", 0, None),
    ]
    latest = run_query(timeseries.latest_observations, "series_id series_name value")
    assert latest == [
        (1, "LATE", None),
        (2, "JUST", None),
        (3, "FXOLD", 1),
        (5, None, 5),
    ]


def test_value_range_violations_at_boundary_values(snapshot_of):
    run_query = snapshot_of(
        one("DGS2", {days_ago(1): -5, days_ago(2): -5.000001, days_ago(3): None}),
        one("dgs5", {days_ago(1): -9}),
        one(
            "FXUSDCAD",
            {days_ago(1): 0, days_ago(2): 0.5, days_ago(3): 0.500001, days_ago(4): 2},
        ),
    )
    assert run_query(quality.value_range_violations, "rule value") == [
        ("fx_not_positive", 0),
        *(("usd_cad_out_of_range", value) for value in (0, 0.5, 2)),
        ("yield_below_floor", -5.000001),
    ]


def test_series_gaps_and_merge_preview(snapshot_of):
    updates = [(0, 9), (11, 2), (16, 3.5), (20, None), (30, 1)]
    feed = [
        (n, 1, day(days_ago(age)), number(v), None, NOW)
        for n, (age, v) in enumerate(updates)
    ]
    existing_values = {
        days_ago(20): 1,
        days_ago(16): 1,
        days_ago(13): None,
        days_ago(11): 2,
    }
    run_query = snapshot_of(
        one("A", existing_values, frequency="D"),
        one("UNKNOWN", existing_values),
        feed=feed,
    )
    assert run_query(quality.series_gaps, "series_id last_before gap_days") == [
        (1, days_ago(16), 5)
    ]
    assert run_query(quality.merge_preview, "*") == [(1, 2, 1, 2, 1, 2.5)]


def test_ingestion_runs_are_grouped_by_exact_status_and_sorted_by_id(snapshot_of):
    log = [
        {
            "log_id": n,
            "status": "success",
            "ingestion_start": NOW - timedelta(seconds=n / 2),
        }
        | ({"ingestion_end": NOW, "records_inserted": 2} if n < 12 else {})
        for n in range(1, 13)
    ]
    run_query = snapshot_of(
        log=[*log, {"log_id": 20, "status": "SUCCESS"}, {"log_id": 21}]
    )
    expected_stats = [
        (None, 1, None, 0),
        ("SUCCESS", 1, None, 0),
        ("success", 12, NOW, 22),
    ]
    assert run_query(quality.ingestion_run_stats, "*") == expected_stats
    recent = run_query(quality.recent_ingestion_runs, "log_id duration_seconds", True)
    assert recent == [(12, None), *((n, n / 2) for n in range(11, 2, -1))]


def test_recent_observation_queries_respect_lookback_limits(snapshot_of):
    old_values = {days_ago(age): 0 for age in range(40, 50)}
    run_query = snapshot_of(
        one(
            "A",
            {
                **old_values,
                days_ago(31): 1,
                days_ago(30): 2,
                days_ago(5): None,
                days_ago(-1): 4,
            },
        )
    )
    recent = run_query(
        timeseries.recent_performance, "observation_date value prev_value"
    )
    assert recent == [
        (days_ago(30), 2, None),
        (days_ago(5), None, 2),
        (days_ago(-1), 4, None),
    ]
    latest = run_query(timeseries.latest_n_observations, "recency days_ago")
    assert latest == list(enumerate([-1, 5, 30, 31, *range(40, 46)], start=1))


def test_latest_yoy_requires_same_date_in_prior_year(snapshot_of):
    run_query = snapshot_of(
        one("LEAP", {"2023-02-28": 800, "2024-02-29": 799}, series_type="Macro"),
        one("NEAR", {"2023-03-02": 1, "2024-03-01": 2}, series_type="FX"),
        one("ZERO", {"2023-03-01": 0, "2024-03-01": 2}, series_type="FX"),
        one("OTHER", {"2024-03-01": 2}, series_type="fx"),
    )
    growth = run_query(
        timeseries.latest_with_yoy, "series_id latest_value yoy_change_pct"
    )
    assert growth == [(1, 799, -0.13), (2, 2, None), (3, 2, None)]


def test_quartiles_interpolate_and_crosstab_does_not_fill_nulls(snapshot_of):
    run_query = snapshot_of(
        one("GDP", {days_ago(1): 1, days_ago(2): 1, days_ago(3): 3, days_ago(4): 7}),
        one("FXUSDCAD", {days_ago(9): None}),
        one("UNRATE", {days_ago(1): 5}, source_id=2),
    )
    assert run_query(timeseries.describe_series, "*") == [
        (1, 4, 3, math.sqrt(8), 1, 1, 2, 4, 7),
        (2, 0, *[None] * 7),
        (3, 1, 5, None, 5, 5, 5, 5, 5),
    ]
    crosstab = run_query(timeseries.series_crosstab, "observation_date gdp unrate")
    assert crosstab == [
        (days_ago(n), gdp, None)
        for n, gdp in ((9, None), (4, 7), (3, 3), (2, 1), (1, 1))
    ]


def test_weekly_buckets_start_on_monday_across_year_boundary(snapshot_of):
    values = {"1999-12-27": -1, "2000-01-01": 3, "2000-01-02": None, "2000-01-03": None}
    run_query = snapshot_of(one("A", values, series_type="Interest Rate"))
    assert run_query(summaries.interest_rate_weekly, "*") == [
        (1, "1999-12-27", 2, 1, 3)
    ]
    assert run_query(
        summaries.resample, "width bucket_start row_count avg_value volatility"
    ) == [
        ("7 days", "1999-12-27", 3, 1, math.sqrt(8)),
        ("7 days", "2000-01-03", 1, None, None),
        ("month", "1999-12-01", 1, -1, None),
        ("month", "2000-01-01", 3, 3, None),
    ]


def test_yield_spread_requires_both_rates_in_same_week_within_last_twelve_weeks(
    snapshot_of,
):
    run_query = snapshot_of(
        one("FEDFUNDS", {"2025-04-06": 9, "2025-04-13": 4, "2025-05-01": 4}),
        one(
            "DGS30",
            {"2025-04-06": 9, "2025-04-07": 4, "2025-04-08": 5, "2025-04-14": 6},
        ),
    )
    assert run_query(summaries.yield_spread, "*") == [
        ("DGS30", "2025-04-07", 4, 4.5, 0.5)
    ]


def test_volatility_alerts_use_corrected_quotes_and_sort_most_volatile_first(
    snapshot_of,
):
    quotes = [
        (22, 1, 1),
        (22, 2, 3),
        (23, 1, 1),
        (23, 2, 9),
        (23, 2, 1.2),
        (24, 1, 1),
        (24, 2, 2),
    ]
    quotes += [(25, 1, 1), (25, 2, 1.007), (26, 1, 5)]
    feed = [
        (
            n,
            1,
            date(2025, 6, d),
            number(value),
            datetime(2025, 6, d, hour, tzinfo=UTC),
            NOW,
        )
        for n, (d, hour, value) in enumerate(quotes)
    ]
    run_query = snapshot_of(one("FXA", series_type="FX"), feed=feed)
    assert run_query(
        summaries.volatility_alerts, "day volatility daily_change", True
    ) == [
        ("2025-06-24", math.sqrt(0.5), 0.4),
        ("2025-06-23", math.sqrt(0.02), -0.9),
    ]


def test_cross_rates_require_anchor_rate_on_same_date(snapshot_of):
    dates = ["2023-12-31", "2024-09-30", "2024-10-01", "2024-10-02"]
    run_query = snapshot_of(
        one("FXUSDCAD", zip(dates, [2, 2, 2, 0])),
        one("FXEURCAD", zip(dates, [3, 3, 2.5, 3])),
        one("FXGBPCAD", {dates[2]: 3.5}),
        one("DEXUSEU", {dates[2]: 1.2, dates[3]: 1}),
        one("DEXUSUK", {dates[0]: 1.75}),
    )
    assert run_query(exchange.fx_reconciliation, "*") == [
        (dates[2], 1.2, 1.25, 0.05),
        (dates[3], 1, None, None),
    ]
    expected_basket = [(dates[1], 1, 1.5, None), (dates[2], 2, 1.5, math.sqrt(0.125))]
    assert run_query(exchange.fx_basket, "*") == expected_basket
    assert run_query(
        exchange.cross_source_check, "fred_code valet_date diff_pct consistent"
    ) == [
        ("DEXUSEU", dates[2], 25, False),
        ("DEXUSUK", dates[2], 0, True),
    ]


def test_centroids_are_unweighted_means_of_series_with_both_coordinates(snapshot_of):
    usa_metadata = {"geography": "USA", "series_type": "Macro"}
    run_query = snapshot_of(
        one(
            "A",
            {days_ago(3): 1, days_ago(2): None},
            location=(0.0, 0.0),
            last_updated=NOW,
            **usa_metadata,
        ),
        one("B", location=(0.0, 0.0), **usa_metadata),
        one("C", location=(30.0, 0.0), geography="usa", series_type="Macro"),
        one("FXD", location=(10.0, 5.0)),
        one("FXE", location=(None, 80.0), geography="USA", series_type="FX"),
    )
    assert run_query(places.distance_between_sources, "*") == [
        ("FRED", "VALET", 5 * KM_PER_DEGREE)
    ]
    expected_geographies = [
        (None, 1, []),
        ("USA", 3, ["FX", "Macro"]),
        ("usa", 1, ["Macro"]),
    ]
    assert run_query(places.series_by_geography, "*") == expected_geographies
    assert run_query(places.series_type_centroid, "*") == [
        ("Macro", 3, 0, 10, ["USA", "usa"])
    ]
    assert run_query(
        places.regional_clusters, "geography series_count bbox_north bbox_east"
    ) == [
        (None, 1, 5, 10),
        ("USA", 2, 0, 0),
        ("usa", 1, 0, 30),
    ]
    markers = run_query(
        places.series_map_data, "series_id observation_count last_updated"
    )
    assert markers == [(1, 2, days_ago(2)), (2, 0, None), (3, 0, None), (4, 0, None)]


def test_admin_1_boundaries_distances_and_inflation(snapshot_of):
    def make_price_series(code, lon, current_value):
        values = {"2024-01-01": 100, "2025-01-01": current_value}
        return one(
            code, values, series_type="Inflation", frequency="M", location=(lon, 0.0)
        )

    regions = [
        {
            "layer": "us_states",
            "name": "West",
            "statefp": "01",
            "geom": [[make_square_ring(-1, -1, 2)]],
        },
        {
            "layer": "ca_provinces",
            "prname": "East",
            "pruid": "01",
            "geom": [[make_square_ring(1, -1, 2)]],
        },
        {"layer": "us_states", "prname": "unused"},
        {
            "layer": "us_counties",
            "name": "Part",
            "geom": [[make_square_ring(-1, -1, 2)]],
        },
    ]
    series = [
        make_price_series("A", 0.0, 102),
        make_price_series("B", 0.5, 106),
        make_price_series("C", 2.0, 105),
    ]
    run_query = snapshot_of(
        *series, make_price_series("ON_BORDER", 1.0, 900), boundaries=regions
    )
    admin_rows = run_query(
        places.admin_1_boundaries, "region_id country_code admin_1_name admin_1_code"
    )
    assert admin_rows == [
        (1, "USA", "West", "01"),
        (2, "CAN", "East", "01"),
        (3, "USA", None, None),
    ]
    assert run_query(places.region_distances, "*") == [(1, 2, True, 2 * KM_PER_DEGREE)]
    assert run_query(places.regional_inflation_map, "*") == [
        (1, "USA", "2025-01-01", 2, 4, 2, 6),
        (2, "CAN", "2025-01-01", 1, 5, 5, 5),
    ]
    assert run_query(places.cross_border_inflation, "*") == [(1, 2, 1, -1, 1)]


def test_counties_are_dense_ranked_by_latest_valid_affordability_ratio(snapshot_of):
    prices = {"01001": 30, "01003": 30, "01005": 20, "01007": None}
    series = [
        one(code, {"2023-01-01": prior_value, "2024-01-01": latest_value})
        for geoid, price in prices.items()
        for code, prior_value, latest_value in (
            (f"ATNHPIUS{geoid}A", price, 99),
            (f"MHIAL{geoid}A052NCEN", 10, 0),
        )
    ]
    county = {
        "layer": "us_counties",
        "statefp": "01",
        "geom": [[make_square_ring(0, 2, 2)]],
    }
    run_query = snapshot_of(
        *series, boundaries=[{**county, "geoid": geoid} for geoid in prices]
    )
    assert run_query(
        places.housing_stress_map, "region_id latitude affordability_ratio state_rank"
    ) == [
        (1, 3, 3, 1),
        (2, 3, 3, 1),
        (3, 3, 2, 2),
        (4, 3, None, None),
    ]
