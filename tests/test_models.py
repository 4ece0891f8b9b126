"""Tests for correlations, seasonal adjustment, forecasting and regime detection."""

import statistics
from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest
from pytest import approx

from macroloom.operators import correlation, forecast, regimes, seasonal
from macroloom.operators.scaling.tiles import TILE_KEY, assign_overlap_tiles
from macroloom.plans.models import queries
from macroloom.plans.statements import statement
from tests.support.compare import assert_same_result, run_sql
from tests.support.rows import (
    make_df,
    links,
    observations,
    series,
    collect_sorted_tuples,
)

PATTERN = [6, -6, 3, -3, 0, 0, 1, -1, 2, -2, 5, -5]


def monthly(spark, *histories):
    """Build monthly observations from January 2015, with series IDs from 1. None skips a month."""
    rows = [
        (series_id, date(2015 + month // 12, month % 12 + 1, 1), round(float(value), 6))
        for series_id, values in enumerate(histories, start=1)
        for month, value in enumerate(values)
        if value is not None
    ]
    return observations(spark, rows)


@pytest.mark.parametrize("block_rows", [1, 100], ids=["tiled", "broadcast"])
def test_correlations_use_only_overlapping_months_and_skip_zero_variance(
    spark, block_rows
):
    random_walk = np.random.default_rng(7).integers(-9, 9, 60).cumsum()
    linear = 0.1 * np.arange(60)
    with_outlier = [1e13, *[None] * 29, *random_walk[30:]]
    with_drift = 1e9 * np.arange(60) - random_walk
    observations_df = monthly(
        spark, random_walk, linear, with_outlier, with_drift, linear, random_walk[:24]
    )
    series_df = series(spark, *"ABCDEF")
    result_df = correlation.find_correlated_pairs(
        observations_df,
        series_df.where("series_id <= 2"),
        series_df.where("series_id > 2"),
        block_rows=block_rows,
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 3, 29, approx(1)),
        (1, 4, 59, approx(-1)),
    ]


@pytest.mark.parametrize("block_rows", [4, 100], ids=["tiled", "broadcast"])
def test_correlations_of_staggered_series_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(9)
    levels = (rng.integers(-9, 9, 150) + rng.integers(-5, 5, (50, 150))).cumsum(
        axis=1
    ) * 1.0
    for row, start in zip(levels, rng.integers(0, 120, len(levels))):
        row[:start] = row[start + rng.integers(20, 70) :] = row[rng.integers(150)] = (
            np.nan
        )
    diffs, expected = np.diff(levels), []
    for a, b in product(range(25), range(25, 50)):
        overlap = diffs[[a, b]][:, ~np.isnan(diffs[a] + diffs[b])]
        if overlap.shape[1] >= 24 and abs(r := np.corrcoef(overlap)[0, 1]) > 0.7:
            expected.append((a + 1, b + 1, overlap.shape[1], approx(r)))
    assert len(expected) > 30

    observations_df = monthly(spark, *np.where(np.isnan(levels), None, levels))
    left_df, right_df = (
        spark.range(first_id, first_id + 25).toDF("series_id") for first_id in (1, 26)
    )
    result_df = correlation.find_correlated_pairs(
        observations_df, left_df, right_df, block_rows=block_rows
    )
    assert collect_sorted_tuples(result_df) == expected


def test_tile_join_returns_each_overlapping_pair_once_with_few_false_positives(spark):
    spans_df = spark.range(-100, 100).selectExpr(
        "id", "struct(id AS first, id + 29 AS last) AS span"
    )
    probes_df, corpus_df = assign_overlap_tiles(
        spans_df, spans_df, min_overlap=24, block_rows=5
    )
    joined_df = probes_df.join(corpus_df.withColumnRenamed("id", "other"), TILE_KEY)
    pairs = collect_sorted_tuples(joined_df, "id", "other")
    overlapping = {
        (a, b) for a, b in product(range(-100, 100), repeat=2) if abs(a - b) <= 6
    }
    assert overlapping <= set(pairs) and len(pairs) == len(set(pairs)) < 1.5 * len(
        overlapping
    )


def test_lag_is_positive_for_leading_series_and_on_ties(spark):
    random_walk = np.random.default_rng(8).integers(-9, 9, 60).cumsum()
    periodic = [0, 1, 0, -1] * 15
    observations_df = monthly(
        spark,
        random_walk,
        [None] * 3 + list(-random_walk),
        periodic,
        [None, *periodic],
        [1] * 60,
    )
    pairs = [(1, 2), (1, 2), (2, 1), (3, 4), (1, 1), (1, 5), (1, 9)]
    result_df = correlation.compute_lead_lag(
        observations_df, links(spark, "LEADS", [(a, b, None) for a, b in pairs])
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 2, 3, approx(-1), 59),
        (2, 1, -3, approx(-1), 59),
        (3, 4, 1, approx(1), 59),
    ]


def test_seasonal_adjustment_recovers_synthetic_pattern(spark):
    synthetic = [100 + month + PATTERN[month % 12] for month in range(48)]
    with_gaps = [
        None if month % 18 == 17 else value for month, value in enumerate(synthetic)
    ]
    result_df = seasonal.seasonally_adjust(
        monthly(spark, synthetic, with_gaps, synthetic[:23]), series(spark, *"ABC")
    )
    ids, _, trends, seasonal_terms, adjusted = zip(
        *collect_sorted_tuples(result_df.drop("value"))
    )
    assert set(ids) == {1}
    assert seasonal_terms == approx(PATTERN * 4)
    assert adjusted == approx(list(range(100, 148)))
    assert trends == approx([None] * 6 + list(range(106, 142)) + [None] * 6)


def test_forecast_extrapolates_trend_and_seasonality_without_data_leakage(spark):
    synthetic = [-20 + month + PATTERN[month % 12] for month in range(72)]
    rescaled = [
        value * 1000 if month < 20 else value for month, value in enumerate([5] * 60)
    ]
    observations_df = monthly(
        spark, synthetic, synthetic[:60] + [1e6] * 3, rescaled, [None] * 13 + [1] * 47
    )
    result_df = forecast.forecast(
        observations_df, series(spark, *"ABCD"), origin=date(2019, 12, 31)
    )
    forecasts = defaultdict(list)
    for series_id, _, value in collect_sorted_tuples(
        result_df, "series_id", "month", "forecast"
    ):
        forecasts[series_id].append(value)
    assert forecasts == {
        1: approx(synthetic[60:]),
        2: forecasts[1],
        3: approx([5] * 12),
    }


def test_forecast_extrapolates_trend_without_consecutive_months(spark):
    rows = [
        (1, date(2000 + n // 12, n % 12 + 1, 1), round(1.01**n, 6))
        for n in range(2, 180, 3)
    ]
    result_df = forecast.forecast(
        observations(spark, rows), series(spark, "A"), date(2014, 12, 31)
    )
    forecasts = [
        value for _, value in collect_sorted_tuples(result_df, "horizon", "forecast")
    ]
    assert forecasts == approx([1.01**n for n in range(180, 192)])


def test_forecast_beats_naive_baseline_on_holdout_year(spark, data_dir, duck):
    sql = """SELECT series_id, avg(value) AS last FROM economic_observations
             WHERE date_trunc('month', observation_date) = DATE '2024-06-01' GROUP BY series_id"""
    last_values = {
        row["series_id"]: row["last"] for row in run_sql(duck, sql).to_pylist()
    }
    errors = defaultdict(lambda: np.zeros(2))
    for row in queries.series_forecast(spark, data_dir).collect():
        assert np.isfinite(row.forecast)
        if row.actual is not None:
            errors[row.series_id] += np.abs(
                np.array([row.forecast, last_values[row.series_id]]) - row.actual
            )
    assert (
        statistics.median(
            model_error / naive_error
            for model_error, naive_error in errors.values()
            if naive_error
        )
        <= 0.9
    )


def within_cluster_sse(points, cluster_mask):
    clusters = (
        cluster
        for cluster in (points[cluster_mask], points[~cluster_mask])
        if len(cluster)
    )
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def best_two_means_sse(points):
    rng, sse_values = np.random.default_rng(9), []
    for _ in range(50):
        centroids = rng.choice(np.unique(points, axis=0), 2, replace=False)
        for _ in range(20):
            cluster_mask = (
                np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == 0
            )
            centroids = np.array(
                [points[cluster_mask].mean(axis=0), points[~cluster_mask].mean(axis=0)]
            )
        sse_values.append(within_cluster_sse(points, cluster_mask))
    return min(sse_values)


def test_regime_features_match_sql_and_clusters_are_near_optimal(spark, data_dir, duck):
    labelled = queries.regime_detection(spark, data_dir).toArrow()
    assert_same_result(
        labelled.drop_columns("regime"), run_sql(duck, statement("quarterly_growth"))
    )
    for _, quarters_pdf in labelled.to_pandas().groupby("geography"):
        features = quarters_pdf[list(regimes.FEATURES)].to_numpy()
        standardized = (features - features.mean(axis=0)) / features.std(axis=0)
        is_expansion = (quarters_pdf["regime"] == "expansion").to_numpy()
        assert within_cluster_sse(
            standardized, is_expansion
        ) <= 1.001 * best_two_means_sse(standardized)
        assert features[is_expansion, 0].mean() > features[~is_expansion, 0].mean()


def test_constant_features_do_not_affect_regime_labels(spark):
    ddl = "geography string, quarter date, " + ", ".join(
        f"{n} double" for n in regimes.FEATURES
    )
    rows = [
        ("A", date(2000 + n, 1, 1), 3.0 if n < 15 else -1.0, 0.1, 0.1)
        for n in range(20)
    ]
    short_history_rows = [("B", *row[1:]) for row in rows[:19]]
    result_df = regimes.label_regimes(make_df(spark, ddl, rows + short_history_rows))
    assert [row[-1] for row in collect_sorted_tuples(result_df)] == [
        "expansion"
    ] * 15 + ["contraction"] * 5
