"""Tests for exchange-rate calculations on synthetic quotes."""

from datetime import timedelta

import pytest
from pytest import approx

from macroloom.operators import currency_index, fx
from tests.support.rows import (
    TODAY,
    day,
    collect_as_dict,
    observations,
    series,
    collect_sorted_tuples,
)


def test_normalizes_each_quote_convention_to_usd_per_unit(spark):
    quotes = {
        "FXUSDCAD": 1.4,
        "FXGBPCAD": 1.75,
        "FXNOKCAD": -0.14,
        "DEXUSEU": 1.1,
        "DEXJPUS": 150,
        "DEXINUS": 80,
        "DEXXXUS": 7,
        "fxeurcad": 1.5,
        "GDP": 5,
    }
    rows = [
        (series_id, TODAY, value)
        for series_id, value in enumerate(quotes.values(), start=1)
    ]
    rates_df = fx.normalize_rates(observations(spark, rows), series(spark, *quotes))
    columns = (
        "source_series_id",
        "usd_per_fx",
        "transformation_type",
        "rate_description",
    )
    assert collect_sorted_tuples(rates_df, *columns) == [
        ("DEXINUS", 0.0125, "unknown", "USD per XINUS"),
        ("DEXJPUS", approx(1 / 150), "inverted", "USD per 100 JPY (FRED)"),
        ("DEXUSEU", 1.1, "none", "USD per EUR"),
        ("DEXXXUS", 7.0, "unknown", "USD per XXXUS"),
        ("FXGBPCAD", 1.25, "cross_rate", "USD per GBP (via CAD cross-rate)"),
        ("FXNOKCAD", -0.1, "cross_rate", "USD per NOKCAD"),
        ("FXUSDCAD", approx(1 / 1.4), "inverted", "USD per CAD (Bank of Canada)"),
    ]
    assert collect_sorted_tuples(rates_df.select("usd_cad_rate_used").distinct()) == [
        (approx(1 / 1.4),)
    ]


def test_cross_rate_requires_same_day_valet_usd_cad_rate(spark):
    fred_usd_cad = {"source_series_id": "FXUSDCAD", "source_name": "FRED"}
    series_df = series(
        spark,
        "FXUSDCAD",
        {"source_series_id": "FXEURCAD", "is_active": False},
        fred_usd_cad,
    )
    usd_cad_rows = [
        (1, "2025-01-01", 1.25),
        (1, "2025-01-02", 0),
        (1, "2025-01-03", None),
    ]
    eur_cad_rows = [(2, f"2025-01-0{n}", 1.5) for n in range(1, 5)]
    rates_df = fx.normalize_rates(
        observations(spark, [*usd_cad_rows, *eur_cad_rows, (3, "2025-01-04", 2)]),
        series_df,
    )
    assert collect_sorted_tuples(
        rates_df, "series_id", "observation_date", "usd_per_fx", "usd_cad_rate_used"
    ) == [
        (1, day("2025-01-01"), 0.8, 0.8),
        (2, day("2025-01-01"), 1.2, 0.8),
        (3, day("2025-01-04"), 0.5, None),
    ]


def test_keeps_only_direct_quotes_when_usd_cad_series_is_missing(spark):
    quotes_df = observations(spark, [(1, TODAY, 1.5), (2, TODAY, 1.1)])
    rates_df = fx.normalize_rates(quotes_df, series(spark, "FXEURCAD", "DEXUSEU"))
    assert collect_sorted_tuples(rates_df, "source_series_id") == [("DEXUSEU",)]


def test_conventions_can_be_overridden(spark):
    custom_conventions = fx.QuoteConventions(
        inverted=["DEXNOUS"], descriptions={"DEXNOUS": "USD per NOK"}
    )
    rates_df = fx.normalize_rates(
        observations(spark, [(1, TODAY, 10)]),
        series(spark, "DEXNOUS"),
        custom_conventions,
    )
    assert collect_sorted_tuples(rates_df, "usd_per_fx", "rate_description") == [
        (0.1, "USD per NOK")
    ]


def test_legacy_normalization_uses_series_name(spark):
    names = ["FXEURCAD", "FXUSDCAD", " FXEURCAD", "FX to CAD"]
    series_df = series(
        spark, *({"series_name": name, "series_type": "FX"} for name in names)
    )
    quotes_df = observations(
        spark, [(1, TODAY, 2), (2, TODAY, 2), (3, TODAY, 2), (4, TODAY, 0)]
    )
    actual = collect_as_dict(
        fx.normalize_rates_by_name(quotes_df, series_df), "series_id", "usd_rate"
    )
    assert actual == {1: 0.5, 2: 2.0, 3: 2.0, 4: None}


def test_trend_is_stable_for_equal_cross_rates_from_different_quotes(spark):
    usd_cad_rates = [1.1, 0.1, 1.0, 1.0]
    eur_cad_rates = [3.3, 0.3, 3.3, 3.0]
    rows = [
        (series_id, TODAY + timedelta(offset), value)
        for series_id, values in ((1, usd_cad_rates), (2, eur_cad_rates))
        for offset, value in enumerate(values)
    ]
    series_df = series(spark, "FXUSDCAD", "FXEURCAD")
    index_df = fx.compute_strength_index(
        observations(spark, rows), series_df, ["FXEURCAD"], quotes_back=1
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            index_df, "observation_date", "trend", "pct_change_30d"
        )
    ] == [
        (fx.STABLE, 0.0),
        (fx.STRENGTHENING, 10.0),
        (fx.WEAKENING, -9.09),
    ]


def test_volatility_uses_last_rate_before_window_and_has_no_end_date(spark):
    rows = [(1, "2024-01-01", 5), (1, "2025-03-31", 1), (1, "2025-04-01", 1.1)]
    rows += [
        (1, "2025-08-01", 0.88),
        (2, "2020-01-01", 2),
        (2, TODAY, 1),
        (3, TODAY, 1),
    ]
    series_df = series(spark, "DEXUSEU", "DEXUSUK", "DEXUSAL")
    volatility_df = fx.volatility(
        fx.normalize_rates(observations(spark, rows), series_df), TODAY
    )
    assert collect_sorted_tuples(volatility_df.drop("source_series_id")) == [
        (1, 2, 15.0, 7.0711, 20.0, day("2025-04-01"), day("2025-08-01")),
        (2, 1, 50.0, None, 50.0, TODAY, TODAY),
    ]


def test_trade_weighted_index_uses_geometric_mean_fills_gaps_and_flags_spikes(spark):
    usd_cad_rates = {0: 1.0, 1: 1.1, 2: 11.0, 3: 1.1, 4: 1.21}
    eur_cad_rates = {0: 2.0, 1: 1.8, 3: -1.0, 4: 2.2}
    rows = [
        (series_id, TODAY + timedelta(offset), value)
        for series_id, quotes in ((1, usd_cad_rates), (2, eur_cad_rates))
        for offset, value in quotes.items()
    ]
    index_df = currency_index.compute_trade_weighted_index(
        observations(spark, rows),
        series(spark, "FXUSDCAD", "FXEURCAD"),
        {"two": {"FXUSDCAD": 3, "FXEURCAD": 1, "FXJPYCAD": 5}},
        window_days=2,
    )
    second_level = 100 * (1 / 1.1) ** 0.75 * (2 / 1.8) ** 0.25
    last_level = 100 * (1 / 1.21) ** 0.75 * (2 / 2.2) ** 0.25
    _, levels, rolling_means = zip(
        *collect_sorted_tuples(
            index_df, "observation_date", "index_value", "rolling_index"
        )
    )
    spike_level = second_level / 10**0.75
    assert levels == approx([100, second_level, spike_level, second_level, last_level])
    assert rolling_means == approx(
        [100, *((a + b) / 2 for a, b in zip(levels, levels[1:]))]
    )
    assert [
        n
        for _, n in collect_sorted_tuples(index_df, "observation_date", "suspect_moves")
    ] == [0, 0, 1, 1, 0]


@pytest.mark.parametrize("rates", [(1, 1.4, 1.96, 1, 1), (1, 1, 1.6, 1.6)])
def test_trade_weighted_index_includes_large_rate_changes(spark, rates):
    rows = [(1, TODAY + timedelta(offset), rate) for offset, rate in enumerate(rates)]
    index_df = currency_index.compute_trade_weighted_index(
        observations(spark, rows), series(spark, "FXUSDCAD")
    )
    levels = [
        level
        for _, level in collect_sorted_tuples(
            index_df, "observation_date", "index_value"
        )
    ]
    assert levels == approx([100 / rate for rate in rates])
