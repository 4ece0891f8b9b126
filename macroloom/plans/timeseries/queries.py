"""Queries for series history, latest values, growth rates and summary statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macroloom import sql
from macroloom.operators import growth, history, housing, profiles, selection
from macroloom.operators.selection import SeriesName
from macroloom.plans.defaults import AS_OF
from macroloom.sources import exports
from macroloom.sources.scratch import create_temp_folder
from macroloom.sources.tables import Snapshot

HEADLINE_SERIES = {
    "gdp": SeriesName("FRED", "GDP"),
    "unrate": SeriesName("FRED", "UNRATE"),
    "cpiaucsl": SeriesName("FRED", "CPIAUCSL"),
    "fedfunds": SeriesName("FRED", "FEDFUNDS"),
    "dgs10": SeriesName("FRED", "DGS10"),
    "fxusdcad": SeriesName("VALET", "FXUSDCAD"),
}

_DASHBOARD_SQL = """
    WITH latest AS (
        SELECT series_id, source_name, source_series_id, latest_date, freshness_status,
               calculate_moving_average(series_id, latest_date, 30) AS ma_30_day
        FROM series_metadata
        JOIN data_sources USING (source_id)
        JOIN data_quality_dashboard USING (source_name, source_series_id)
    )
    SELECT source_name, source_series_id, latest_date, growth.current_value AS latest_value,
           freshness_status, growth.yoy_change_pct, ma_30_day
    FROM latest JOIN LATERAL calculate_yoy_growth(latest.series_id, latest_date) AS growth
"""


def series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations for the quarterly US series from 2020 through 2024."""
    tables = Snapshot(spark, data_dir)
    return selection.series_history(
        tables.observations,
        tables.series,
        geography="USA",
        frequency="Q",
        start=date(2020, 1, 1),
        end=date(2024, 12, 31),
    )


def series_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot six headline indicators into columns for charts and models."""
    tables = Snapshot(spark, data_dir)
    return selection.crosstab(
        tables.observations, tables.sourced_series, HEADLINE_SERIES
    )


def export_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV file per series and return the exported lines."""
    output_dir = create_temp_folder(spark, "export")
    exports.export_series_csv(Snapshot(spark, data_dir).observations, output_dir)
    return exports.read_series_csv(spark, output_dir)


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each series."""
    tables = Snapshot(spark, data_dir)
    return history.get_latest_observations(tables.observations, tables.series)


def latest_n_observations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the ten latest observations for each series, with their ages."""
    return history.get_latest_n_observations(
        Snapshot(spark, data_dir).observations, as_of
    )


def recent_performance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the last 30 days of observations, each with the previous value in its series."""
    tables = Snapshot(spark, data_dir)
    return history.recent_performance(tables.observations, tables.series, as_of)


def moving_average(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the trailing 30-day average per series at each observation date and at `as_of`."""
    observations = Snapshot(spark, data_dir).observations
    return history.moving_average(
        observations, 30, history.build_probes_for_date(observations, as_of)
    )


def macro_indicators_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active series' latest value and its YoY growth, approximated by row offset."""
    tables = Snapshot(spark, data_dir)
    return growth.get_latest_indicators(
        tables.observations, tables.sourced_series
    ).drop("series_id")


def growth_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all active series by their latest growth rate."""
    tables = Snapshot(spark, data_dir)
    return growth.rank_by_growth(
        growth.get_latest_indicators(tables.observations, tables.sourced_series)
    )


def latest_calendar_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' latest non-null value with the value on the same date a year earlier."""
    tables = Snapshot(spark, data_dir)
    return growth.compute_latest_yoy_growth(tables.observations, tables.series)


def latest_with_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation and its YoY change for the FX and macro dashboards."""
    tables = Snapshot(spark, data_dir)
    return growth.get_latest_with_growth(tables.observations, tables.series)


def yoy_growth_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute YoY growth for each observation against the same date a year earlier."""
    return growth.compute_yoy_growth(Snapshot(spark, data_dir).observations)


def yoy_nearest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute YoY growth using the nearest prior-year date to handle weekends and holidays."""
    return growth.compute_nearest_date_growth(Snapshot(spark, data_dir).observations)


def housing_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of house prices to household income for each county that has both."""
    tables = Snapshot(spark, data_dir)
    return housing.compute_affordability(tables.observations, tables.sourced_series)


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each series, including exact quartiles."""
    return profiles.describe_series(Snapshot(spark, data_dir).observations)


def sql_surface(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Register the SQL views and lookup functions, then run the dashboard query against them."""
    sql.publish(Snapshot(spark, data_dir), as_of)
    return spark.sql(_DASHBOARD_SQL)
