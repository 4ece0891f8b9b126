"""Tests for freshness statuses, plausibility flags, constraints and feed profiling."""

import json
import math
from datetime import timedelta

import pytest

from macroloom.errors import ConstraintError
from macroloom.operators import constraints, freshness, plausibility
from macroloom.operators.freshness import FRESH, NO_DATA, STALE, WARNING
from macroloom.plans.quality import queries
from macroloom.schemas import FEED, SERIES
from tests.support.compare import run_sql
from tests.support.rows import (
    TODAY,
    feed,
    make_df,
    collect_as_dict,
    observations,
    series,
    collect_sorted_tuples,
)


def test_dashboard_uses_exclusive_thresholds_and_sorts_stalest_first(spark):
    ages = [3, 4, 7, 8, -2, 30]
    series_df = series(spark, *[{"frequency": "D"}] * 7)
    observations_df = observations(
        spark, [(i, TODAY - timedelta(n), 1) for i, n in enumerate(ages, start=1)]
    )
    report = freshness.build_dashboard(observations_df, series_df, TODAY)
    actual = report.select(
        "days_since_last_update", "freshness_status", "days_until_stale"
    ).collect()
    assert list(map(tuple, actual)) == [
        (30, STALE, -23),
        (8, STALE, -1),
        (7, WARNING, 0),
        (4, WARNING, 3),
        (3, FRESH, 4),
        (-2, FRESH, 9),
        (None, NO_DATA, None),
    ]


def test_null_percentage_for_partially_null_and_empty_series(spark):
    rows = [(1, TODAY - timedelta(n), None if n < 7 else 1) for n in range(123)]
    report = freshness.build_dashboard(
        observations(spark, rows), series(spark, "SOME", "EMPTY"), TODAY
    )
    assert collect_sorted_tuples(
        report, "source_series_id", "total_observations", "null_count", "null_pct"
    ) == [
        ("EMPTY", 0, 1, 100.0),
        ("SOME", 123, 7, 5.69),
    ]


def test_staleness_thresholds_are_stricter_for_monthly_series(spark):
    observations_df = observations(
        spark, [(n, TODAY - timedelta(31), 1) for n in (1, 2, 3)]
    )
    series_df = series(
        spark, {"frequency": "M"}, {"frequency": "m"}, {"frequency": "Q"}
    )
    statuses = collect_as_dict(
        freshness.compute_staleness(observations_df, series_df, TODAY),
        "frequency",
        "status",
    )
    assert statuses == {"M": WARNING, "m": STALE, "Q": FRESH}


def test_empty_warehouse_reports_zeros(spark):
    report = freshness.build_metric_report(
        observations(spark, []), series(spark), TODAY
    )
    assert collect_sorted_tuples(report, "value") == [("0",)] * 4


def test_red_flags_are_raised_only_when_thresholds_are_exceeded(spark):
    histories = [
        [10, 10.000001],
        [0.2, 0.3, None, 0.15, *[0.15] * 16],
        [0, 0, 1, None, 2],
        [5],
    ]
    rows = [
        (
            series_id,
            TODAY - timedelta(7 + (series_id == 4) + len(values) - 1 - offset),
            value,
        )
        for series_id, values in enumerate(histories, start=1)
        for offset, value in enumerate(values)
    ]
    series_df = series(
        spark, {"series_type": "FX"}, {"frequency": "D"}, {}, {"frequency": "B"}
    )
    flags = plausibility.find_red_flags(observations(spark, rows), series_df, TODAY)
    assert collect_sorted_tuples(flags, "series_id", "flag", "flag_count") == [
        (1, "fx_level", 1),
        (3, "jump", 2),
        (3, "null_share", 1),
        (4, "silent", 8),
    ]


def test_constraints_reject_invalid_batch_and_report_invalid_rows(spark):
    rows = [
        (1, 1, TODAY, 1, 0),
        (2, 1, TODAY, 2, 0),
        (3, 9, TODAY, 3, 0),
        (4, None, TODAY, 4, 0),
    ]
    tables = {
        FEED.name: feed(spark, [*rows, rows[-1]]),
        SERIES.name: series(spark, "é" * 100),
    }
    with pytest.raises(
        ConstraintError, match="2 rows of observation_feed break the rule 'not_null'"
    ):
        constraints.enforce_constraints(tables)

    invalid_rows = collect_sorted_tuples(
        constraints.find_invalid_rows(tables), "rule", "record"
    )
    assert [(rule, json.loads(record)["feed_id"]) for rule, record in invalid_rows] == [
        ("not_null", 4),
        ("not_null", 4),
        ("reference", 3),
        ("unique", 1),
        ("unique", 2),
    ]
    constraints.enforce_constraints({**tables, FEED.name: feed(spark, rows[:1])})


def test_constraint_checks_scan_each_large_table_once(spark, data_dir, capsys):
    queries.constraint_violations(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    for name in ("observation_feed", "economic_observations", "ingestion_log"):
        assert plan.count(f"/{name}.parquet") == 1


def test_counts_violations_for_multiple_unique_keys_and_separate_foreign_key(spark):
    rows = [(1, 1, 7), (1, 2, 8), (1, 2, 8), (None, 2, None), (None, 3, 7)]
    tables = {
        "t": make_df(spark, "a int, b int, c int", rows),
        "p": make_df(spark, "c int", [(7,)] * 2),
    }
    rules = [constraints.Unique("t", "a"), constraints.Unique("t", "b")]
    report = constraints.build_violation_report(
        tables, [*rules, constraints.ForeignKey("t", "c", "p")]
    )
    assert collect_as_dict(report, "column_name", "violations") == {
        "a": 2,
        "b": 2,
        "c": 2,
    }


def test_approx_feed_quartiles_have_rank_error_within_one_percent(
    spark, data_dir, duck
):
    sql = """SELECT series_id, list(value::DOUBLE ORDER BY value) AS sorted FROM observation_feed
             WHERE series_id IS NOT NULL AND value IS NOT NULL GROUP BY series_id"""
    values_by_series = {
        row["series_id"]: row["sorted"] for row in run_sql(duck, sql).to_pylist()
    }
    profiles = queries.describe_feed_approx(spark, data_dir).collect()
    assert {row.series_id: row.value_count for row in profiles} == {
        series_id: len(values) for series_id, values in values_by_series.items()
    }
    for row in profiles:
        values, n = values_by_series[row.series_id], row.value_count
        assert [float(row.min_value), float(row.max_value)] == pytest.approx(
            [values[0], values[-1]]
        )
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            low = values[max(math.floor((quantile - 0.01) * n), 1) - 1]
            high = values[min(math.ceil((quantile + 0.01) * n) + 1, n) - 1]
            assert low - 1e-9 * abs(low) <= estimate <= high + 1e-9 * abs(high)
