"""Tests for growth, history, rollups and exports on hand-built series."""

from datetime import date, timedelta

import pytest

from macroloom.operators import growth, history, housing, rollups, selection
from macroloom.schemas import FEED, OBSERVATIONS
from macroloom.sources import exports
from tests.support import rows as build
from tests.support.rows import (
    NOW,
    TODAY,
    day,
    make_df,
    collect_as_dict,
    number,
    observations,
    series,
    collect_sorted_tuples,
)


def test_yoy_lag_depends_on_series_frequency(spark):
    frequencies = ["Q", "Q", "A", "q", "A", "A"]
    series_df = series(
        spark, *({"frequency": code} for code in frequencies), {"is_active": None}
    )
    histories = [
        [100, None, 1, 1, 105],
        [1] * 4,
        [0, 5],
        [50, *[1] * 11, 100],
        [1, None],
        [],
        [1],
    ]
    rows = [
        (series_id, TODAY + timedelta(offset), value)
        for series_id, values in enumerate(histories, start=1)
        for offset, value in enumerate(values)
    ]
    latest_df = growth.get_latest_indicators(observations(spark, rows), series_df)
    assert collect_sorted_tuples(
        latest_df, "series_id", "yoy_growth_pct", "yoy_change_absolute"
    ) == [
        (1, 5.0, 5.0),
        (2, None, None),
        (3, None, 5.0),
        (4, 100.0, 50.0),
        (5, None, None),
    ]
    ranking = collect_sorted_tuples(
        growth.rank_by_growth(latest_df), "position", "series_id"
    )
    assert ranking == list(enumerate([2, 3, 5, 4, 1], start=1))


def test_yoy_growth_handles_leap_day(spark):
    dates = [
        "2023-02-28",
        "2023-03-01",
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
        "2025-02-28",
    ]
    obs_df = observations(
        spark, [(1, obs_date, value) for value, obs_date in enumerate(dates, start=1)]
    )
    base_values = collect_as_dict(
        growth.compute_yoy_growth(obs_df), "current_value", "value_year_ago"
    )
    assert base_values == {1: None, 2: None, 3: 1, 4: 1, 5: 2, 6: 3}


def test_yoy_growth_at_handles_dates_without_observations(spark):
    obs_df = observations(spark, [(1, "2023-01-01", 4), (1, "2024-01-01", 5)])
    probe_rows = [(1, day("2024-01-01")), (1, day("2025-01-01")), (2, TODAY)]
    probes_df = make_df(spark, "series_id bigint, observation_date date", probe_rows)
    result_rows = collect_sorted_tuples(growth.compute_yoy_growth_at(obs_df, probes_df))
    assert [row[2:] for row in result_rows] == [
        (5, 4, 25.0, 1),
        (None, 5, None, None),
        (None,) * 4,
    ]


def test_latest_yoy_growth_finds_base_in_daily_series_spanning_leap_day(spark):
    start = date(2023, 2, 1)
    obs_df = observations(spark, [(1, start + timedelta(n), n) for n in range(400)])
    latest_df = growth.compute_latest_yoy_growth(obs_df, series(spark, "A"))
    assert collect_sorted_tuples(latest_df, "current_value", "value_year_ago") == [
        (399, 399 - 366)
    ]


@pytest.mark.parametrize("current", [date(2023, 6, 15), date(2024, 6, 15)])
def test_nearest_date_growth_matches_within_week_and_prefers_earlier_on_tie(
    spark, current
):
    target = current.replace(year=current.year - 1)
    series_offsets = [
        [-1, 1],
        [-2, 1],
        [-7, 8],
        [-8, 7],
        [-8, 8],
        [-1, 0, 1],
        [-3, 2, 5],
    ]
    rows = [
        (i, target + timedelta(n), n)
        for i, offsets in enumerate(series_offsets)
        for n in offsets
    ]
    rows += [(i, current, 100) for i in range(len(series_offsets))] + [
        (4, target, None)
    ]
    result_df = growth.compute_nearest_date_growth(observations(spark, rows)).filter(
        "current_value = 100"
    )
    assert list(collect_as_dict(result_df, "series_id", "base_value").values()) == [
        -1,
        1,
        -7,
        7,
        None,
        0,
        2,
    ]


def test_moving_average_window_spans_days_not_rows(spark):
    rows = [
        (1, "2025-05-01", 10),
        (1, "2025-05-30", 20),
        (1, "2025-05-31", None),
        (2, TODAY, 7),
    ]
    obs_df = observations(spark, [*rows, (2, "2025-07-01", 9)])
    assert collect_sorted_tuples(
        history.moving_average(obs_df, 30, history.build_probes_for_date(obs_df, TODAY))
    ) == [
        (1, day("2025-05-01"), 1, 10.0),
        (1, day("2025-05-30"), 2, 15.0),
        (1, day("2025-05-31"), 1, 20.0),
        (1, TODAY, 0, None),
        (2, TODAY, 1, 7.0),
        (2, day("2025-07-01"), 2, 8.0),
    ]


def test_mom_change_is_zero_for_flat_series_and_pct_is_null_for_zero_mean(spark):
    flat_rows = [
        (1, "2025-01-01", 0.1),
        (1, "2025-01-02", 0.1),
        (1, "2025-01-03", 0.1),
        (1, TODAY, 0.1),
    ]
    zero_mean_rows = [
        (2, "2025-01-01", 0.1),
        (2, "2025-01-02", 0.2),
        (2, "2025-01-03", -0.3),
        (2, TODAY, 1),
    ]
    june_df = rollups.build_monthly_summary(
        observations(spark, flat_rows + zero_mean_rows)
    ).filter("month(month) = 6")
    assert collect_sorted_tuples(june_df, "series_id", "mom_change", "mom_pct") == [
        (1, 0.0, 0.0),
        (2, 1.0, None),
    ]


def test_daily_quote_summary_uses_latest_version_of_each_quote(spark):
    def make_quote(feed_id, hour, value, fetched_minute):
        quoted_at = NOW + timedelta(hours=hour)
        fetched_at = NOW + timedelta(2, 60 * fetched_minute)
        return (feed_id, 1, None, number(value), quoted_at, fetched_at)

    corrected = [make_quote(1, 0, 9, 0), make_quote(2, 0, 1, 0), make_quote(2, 0, 1, 0)]
    withdrawn = [make_quote(4, 5, 7, 0), make_quote(3, 5, None, 1)]
    feed_df = build.table(
        spark,
        FEED,
        [*corrected, *withdrawn, make_quote(5, 23, 3, 0), make_quote(6, 24, 5, 0)],
    )
    summary_df = rollups.build_daily_quote_summary(
        feed_df, series(spark, {"series_type": "FX"})
    )
    assert collect_sorted_tuples(
        summary_df, "day", "quote_count", "open_rate", "close_rate", "daily_change"
    ) == [
        (day("2025-07-01"), 2, 1, 3, None),
        (day("2025-07-02"), 1, 5, 5, 3.0),
    ]


def test_recent_quote_summary_finds_previous_quote_across_gaps(spark):
    quotes = [
        (1, -1, 1),
        (1, 0, 3),
        (2, -90, 1),
        (2, -2, None),
        (2, 0, 5),
        (2, 1, 6),
        (3, 0, 1),
    ]
    rows = [
        (feed_id, series_id, None, number(value), NOW + timedelta(day_offset), NOW)
        for feed_id, (series_id, day_offset, value) in enumerate(quotes)
    ]
    series_df = series(spark, *[{"series_type": "FX"}] * 3)
    summary_df = rollups.build_recent_quote_summary(
        build.table(spark, FEED, rows), series_df, NOW.date()
    )
    assert collect_sorted_tuples(summary_df, "series_id", "daily_change") == [
        (1, 2),
        (2, 1),
        (2, 4),
        (3, None),
    ]


def test_affordability_requires_income_on_same_date(spark):
    series_df = series(
        spark, "ATNHPIUS17031A", "MHIIL17031A052NCEN", "MHIIL017031A052NCEN"
    )
    prices = [
        (1, f"{year}-01-01", v)
        for year, v in enumerate([150, None, 1, 1, 1], start=2020)
    ]
    incomes = [
        (2, f"{year}-01-01", v) for year, v in enumerate([600, 5, 0, None], start=2020)
    ]
    obs_df = observations(spark, [*prices, *incomes, (3, "2020-01-01", 1)])
    result_df = housing.compute_affordability(obs_df, series_df)
    assert collect_sorted_tuples(
        result_df, "observation_date", "county_code", "affordability_ratio"
    ) == [
        (day("2020-01-01"), "17031", 0.25),
        (day("2021-01-01"), "17031", None),
        (day("2022-01-01"), "17031", None),
    ]


def test_series_history_prunes_partitions_and_pushes_down_series_filter(
    spark, warehouse, capsys
):
    rows = [
        (series_id, f"{year}-06-01", year)
        for series_id in (1, 2)
        for year in range(2018, 2023)
    ]
    obs_df = warehouse.replace(OBSERVATIONS, observations(spark, rows))
    history_df = selection.series_history(
        obs_df,
        series(spark, "A", "B"),
        code="B",
        start=day("2019-06-01"),
        end=day("2021-05-31"),
    )
    history_df.explain("formatted")
    plan = capsys.readouterr().out
    assert ">= 2019)" in plan.partition("PartitionFilters")[2].splitlines()[0]
    assert "EqualTo(series_id,2)" in plan
    assert collect_sorted_tuples(history_df, "series_id", "value") == [
        (2, 2019),
        (2, 2020),
    ]


def test_filter_observations_handles_large_series_set(spark):
    obs_df = observations(spark, [(n, TODAY, n) for n in (1, 700, 5000)])
    filtered_df = selection.filter_observations_by_series(
        obs_df, spark.range(1000).toDF("series_id")
    )
    assert collect_sorted_tuples(filtered_df, "series_id") == [(1,), (700,)]


def test_csv_export_writes_sorted_file_per_series_and_overwrites_only_prior_export(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not part of the export")
    exports.export_series_csv(observations(spark, [(9, TODAY, 1)]), str(tmp_path))
    rows = [
        (-1, "2025-01-03", "0.000001"),
        (-1, "2025-01-01", None),
        (-1, "2025-01-02", 10**13),
    ]
    exports.export_series_csv(observations(spark, rows), str(tmp_path))

    (csv_file,) = tmp_path.glob("series_csv/*/*.csv")
    assert csv_file.parent.name == "series_id=-1"
    assert csv_file.read_text().splitlines() == [
        "observation_date,value",
        "2025-01-01,",
        "2025-01-02,10000000000000.000000",
        "2025-01-03,0.000001",
    ]
    assert (tmp_path / "notes.txt").exists()


def test_csv_export_round_trips_without_listing_csv_files(spark, tmp_path):
    export_dir = tmp_path / "a b%20"
    rows = [
        (1, TODAY, 0),
        (1, "1500-03-01", -2),
        (1, TODAY, 0),
        (2, None, None),
        (3, TODAY, 4),
    ]
    obs_df = observations(spark, rows).select("series_id", "observation_date", "value")
    exports.export_series_csv(obs_df, str(export_dir))
    result_df = exports.read_series_csv(spark, str(export_dir))
    assert not [name for name in result_df.inputFiles() if name.endswith(".csv")]
    assert collect_sorted_tuples(result_df.drop("line_no")) == collect_sorted_tuples(
        obs_df
    )
    assert collect_sorted_tuples(
        result_df.filter("series_id = 1"), "line_no", "value"
    ) == [(1, -2), (2, 0), (3, 0)]
    assert (export_dir / "series_csv/_SUCCESS").exists()
    assert spark.read.csv(str(export_dir / "series_csv"), header=True).count() == len(
        rows
    )

    exports.export_series_csv(obs_df.limit(0), str(export_dir))
    assert exports.read_series_csv(spark, str(export_dir)).isEmpty()
