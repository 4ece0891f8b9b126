"""Exchange rates in US dollars, and how they move."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macroloom.operators import currency_index, fx
from macroloom.plans.defaults import AS_OF
from macroloom.sources.tables import Snapshot


def fx_rates_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every quote to USD per currency unit and record how it was derived."""
    tables = Snapshot(spark, data_dir)
    return fx.normalize_rates(tables.observations, tables.sourced_series)


def fx_rates_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy USD rates for reports that still identify series by name."""
    tables = Snapshot(spark, data_dir)
    return fx.normalize_rates_by_name(tables.observations, tables.series)


def currency_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether major currencies strengthened or weakened against USD over 30 quotes."""
    tables = Snapshot(spark, data_dir)
    return fx.compute_strength_index(tables.observations, tables.sourced_series)


def fx_daily_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each USD rate from the previous quote."""
    return fx.compute_daily_moves(fx_rates_normalized(spark, data_dir))


def fx_volatility(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the size and dispersion of each currency's daily moves over the last 90 days."""
    return fx.volatility(fx_rates_normalized(spark, data_dir), as_of)


def fx_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the direct EUR rate with the cross rate via CAD, from October 2024 onwards."""
    tables = Snapshot(spark, data_dir)
    return fx.reconcile_cross_rates(
        tables.observations, tables.sourced_series, date(2024, 10, 1)
    )


def fx_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean USD rate of EUR, GBP and JPY, from 2024 onwards."""
    tables = Snapshot(spark, data_dir)
    return fx.basket(tables.observations, tables.sourced_series, date(2024, 1, 1))


def cross_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the two providers' latest rates agree within a 2% tolerance."""
    tables = Snapshot(spark, data_dir)
    return fx.compare_rates_across_sources(tables.observations, tables.sourced_series)


def trade_weighted_currency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade-weighted CAD index, with and without the United States."""
    tables = Snapshot(spark, data_dir)
    return currency_index.compute_trade_weighted_index(
        tables.observations, tables.sourced_series
    )
