"""Seasonal adjustment, forecasts and economic regimes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macroloom.operators import forecast, regimes, seasonal
from macroloom.plans.defaults import create_temp_warehouse
from macroloom.sources.tables import Snapshot


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the seasonal component from the unadjusted monthly series."""
    tables = Snapshot(spark, data_dir)
    return seasonal.seasonally_adjust(
        tables.observations, seasonal.filter_unadjusted_monthly(tables.series)
    )


def series_forecast(
    spark: SparkSession, data_dir: str, origin: date = date(2024, 6, 30)
) -> DataFrame:
    """Return a 12-month forecast for each monthly series, alongside the actual values."""
    tables = Snapshot(spark, data_dir)
    return forecast.forecast(
        tables.observations, tables.series.filter("frequency = 'M'"), origin
    )


def regime_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each geography's quarters as expansion or contraction and save the result."""
    warehouse = create_temp_warehouse(spark, data_dir)
    growth = regimes.quarterly_growth(warehouse.observations, warehouse.series)
    return warehouse.save("regimes", regimes.label_regimes(growth))
