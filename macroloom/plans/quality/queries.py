"""Freshness, plausibility, constraint and catalog vocabulary checks, and run log reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macroloom.operators import (
    catalog,
    completeness,
    constraints,
    freshness,
    plausibility,
    profiles,
    runs,
)
from macroloom.operators.merge import get_feed_changes
from macroloom.plans.defaults import AS_OF
from macroloom.schemas import (
    CATALOG_LINES,
    FEED,
    OBSERVATIONS,
    ONTOLOGY,
    RUN_LOG,
    SERIES,
    SOURCES,
)
from macroloom.sources.tables import Snapshot


def data_quality_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report coverage, null rate and freshness for active series, worst first."""
    tables = Snapshot(spark, data_dir)
    return freshness.build_dashboard(tables.observations, tables.sourced_series, as_of)


def freshness_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count active series by dashboard freshness status."""
    tables = Snapshot(spark, data_dir)
    return freshness.summarize_by_status(
        tables.observations, tables.sourced_series, as_of
    )


def data_quality_age_bands(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Bucket all series into four age bands and report their null rates."""
    tables = Snapshot(spark, data_dir)
    return freshness.bucket_by_age(tables.observations, tables.series, as_of)


def data_quality_fixed(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Classify the freshness of all series using fixed 30-day and 90-day thresholds."""
    tables = Snapshot(spark, data_dir)
    return freshness.classify_by_fixed_thresholds(
        tables.observations, tables.sourced_series, as_of
    )


def check_staleness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Check all series for staleness using the stricter alerting thresholds."""
    tables = Snapshot(spark, data_dir)
    return freshness.compute_staleness(tables.observations, tables.series, as_of)


def lagging_series(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the FRED series with no observations in the last six months."""
    tables = Snapshot(spark, data_dir)
    fred_series = tables.sourced_series.filter("source_name = 'FRED'")
    return freshness.find_lagging_series(tables.observations, fred_series, as_of)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation count and date range of each series."""
    tables = Snapshot(spark, data_dir)
    return freshness.series_summary(tables.observations, tables.series, tables.sources)


def warehouse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of series with observations and the total observation count."""
    return freshness.totals(Snapshot(spark, data_dir).observations)


def metric_report(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the totals for the post-load report as (metric, value) rows."""
    tables = Snapshot(spark, data_dir)
    return freshness.build_metric_report(tables.observations, tables.series, as_of)


def value_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yields and exchange rates outside their plausible ranges."""
    tables = Snapshot(spark, data_dir)
    return plausibility.find_range_violations(
        tables.observations, tables.series, tables.sources
    )


def quality_red_flags(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the series flagged for manual review, with the reasons."""
    tables = Snapshot(spark, data_dir)
    return plausibility.find_red_flags(tables.observations, tables.series, as_of)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each series' history that need a backfill."""
    tables = Snapshot(spark, data_dir)
    return completeness.find_gaps(tables.observations, tables.series)


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, revised and unchanged feed values per series without merging them."""
    tables = Snapshot(spark, data_dir)
    changes = get_feed_changes(tables.read(FEED), tables.series)
    return completeness.preview_merge(tables.observations, changes)


def _read_constrained_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    tables = Snapshot(spark, data_dir)
    return {
        t.name: tables.read(t) for t in (SOURCES, SERIES, OBSERVATIONS, FEED, RUN_LOG)
    }


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint in the stored tables and the incoming feed."""
    return constraints.build_violation_report(_read_constrained_tables(spark, data_dir))


def constraint_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that violate a constraint, for row-level repair."""
    stored_tables = _read_constrained_tables(spark, data_dir)
    del stored_tables[FEED.name]
    return constraints.find_invalid_rows(stored_tables)


def describe_feed_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate summary statistics for the incoming feed before it is merged."""
    return profiles.describe_feed(Snapshot(spark, data_dir).read(FEED))


def ingestion_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count and latest end time for each status."""
    return runs.compute_run_stats(Snapshot(spark, data_dir).read(RUN_LOG))


def recent_ingestion_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent successful runs and their durations."""
    return runs.get_recent_runs(Snapshot(spark, data_dir).read(RUN_LOG))


def catalog_vocabulary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate asset IDs and catalog fields that match no active ontology term."""
    tables = Snapshot(spark, data_dir)
    return catalog.find_vocabulary_violations(
        tables.read(CATALOG_LINES), tables.read(ONTOLOGY)
    )


def series_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each series' key-value metadata into rows for filtering and joining."""
    return catalog.extract_series_attributes(Snapshot(spark, data_dir).series)
