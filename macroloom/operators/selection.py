"""Series and date range filters that use Parquet predicate pushdown and partition pruning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from macroloom.operators.scaling.joins import broadcast_if_small, fits_broadcast
from macroloom.session import partition_count_for_rows

_MAX_PUSHDOWN_IDS = 500


class SeriesName(NamedTuple):
    """Natural key of a series. A code is unique only within its source."""

    source: str
    code: str

    def matches(self) -> Column:
        """Return a predicate matching this series on `source_name` and `source_series_id`."""
        return (col("source_name") == self.source) & (
            col("source_series_id") == self.code
        )


def filter_series_by_name(series: DataFrame, names: Iterable[SeriesName]) -> DataFrame:
    """Filter to the named series. `series` must have a `source_name` column."""
    return series.filter(reduce(or_, (name.matches() for name in names), lit(False)))


def filter_observations_by_series(
    observations: DataFrame, series: DataFrame
) -> DataFrame:
    """Filter observations to the given series, which are expected to be few.

    The ids are collected and pushed down to the scan so that Parquet statistics can skip other
    series. Falls back to a semi join if there are more than `_MAX_PUSHDOWN_IDS` ids.
    """
    series_ids = series.select("series_id")
    collected_ids = [
        series_id for (series_id,) in series_ids.take(_MAX_PUSHDOWN_IDS + 1)
    ]
    if len(collected_ids) > _MAX_PUSHDOWN_IDS:
        return observations.join(series_ids, "series_id", "left_semi")
    return observations.filter(col("series_id").isin(collected_ids))


def filter_date_range(
    observations: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter observations by optional, inclusive date bounds, pruning any `year` partitions."""
    has_year_column = "year" in observations.columns
    if start is not None:
        observations = observations.filter(col("observation_date") >= start)
        if has_year_column:
            observations = observations.filter(col("year") >= start.year)
    if end is not None:
        observations = observations.filter(col("observation_date") <= end)
        if has_year_column:
            observations = observations.filter(col("year") <= end.year)
    return observations


def series_history(
    observations: DataFrame,
    series: DataFrame,
    *,
    code: str | None = None,
    geography: str | None = None,
    frequency: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return observations for the series whose metadata matches all the given filters."""
    filters = {"source_series_id": code, "geography": geography, "frequency": frequency}
    for column, value in filters.items():
        if value is not None:
            series = series.filter(col(column) == value)
    metadata = series.select("series_id", "source_series_id", "series_name", "units")
    if code is not None:
        observations = filter_observations_by_series(observations, metadata)
    return (
        filter_date_range(observations, start, end)
        .join(broadcast_if_small(metadata), "series_id")
        .select(*metadata.columns, "observation_date", "value")
    )


def crosstab(
    observations: DataFrame, series: DataFrame, columns: Mapping[str, SeriesName]
) -> DataFrame:
    """Pivot to one column per series and one row per date present in any of those series."""
    selected_series = filter_series_by_name(series, columns.values())
    pivot_columns = [
        F.max(when(name.matches(), col("value"))).alias(c)
        for c, name in columns.items()
    ]
    return (
        filter_observations_by_series(observations, selected_series)
        .join(selected_series, "series_id")
        .groupBy("observation_date")
        .agg(*pivot_columns)
    )


def join_series_metadata(
    observations: DataFrame, series: DataFrame, *columns: str
) -> DataFrame:
    """Inner join the given metadata columns from `series` onto the observations.

    The join strategy is chosen up front. If Spark switched to a broadcast join after shuffling, it
    would assign shuffle files to tasks by index, and one task would get all the large ones. When
    the metadata is too large to broadcast, the partition count scales with the observation count.
    """
    metadata = series.select("series_id", *columns)
    if fits_broadcast(metadata):
        return observations.join(broadcast(metadata), "series_id")
    num_partitions = partition_count_for_rows(
        observations.sparkSession, observations.count()
    )
    observations, metadata = (
        df.repartition(num_partitions, "series_id") for df in (observations, metadata)
    )
    return observations.join(metadata.hint("merge"), "series_id")
