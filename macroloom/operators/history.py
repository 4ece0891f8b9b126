"""Latest observations and trailing moving averages per series."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lit,
    row_number,
    struct,
    unix_date,
)

from macroloom.functions.dates import age_in_days
from macroloom.functions.numbers import safe_divide
from macroloom.operators.selection import filter_date_range


def get_latest_rows(observations: DataFrame, n: int) -> DataFrame:
    """Return the latest `n` rows per series, ranked by `recency` starting at 1.

    Older rows are dropped before the shuffle.
    """
    recency_window = Window.partitionBy("series_id").orderBy(desc("observation_date"))
    return observations.withColumn("recency", row_number().over(recency_window)).filter(
        col("recency") <= n
    )


def get_latest_n_observations(
    observations: DataFrame, as_of: date, n: int = 10
) -> DataFrame:
    """Return the latest `n` observations per series, with their age in days."""
    return get_latest_rows(observations, n).select(
        "series_id",
        "recency",
        "observation_date",
        "value",
        age_in_days("observation_date", as_of).alias("days_ago"),
    )


def get_latest_observations(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Return the latest observation per series, including unregistered series and null values."""
    latest = F.max(struct("observation_date", "value", "quality_flag"))
    return (
        observations.groupBy("series_id")
        .agg(latest.alias("newest"))
        .join(series, "series_id", "left")
        .select("series_id", "source_series_id", "series_name", "newest.*")
    )


def recent_performance(
    observations: DataFrame, series: DataFrame, as_of: date, lookback_days: int = 30
) -> DataFrame:
    """Return observations in the lookback period, each with the previous value in that period."""
    date_window = Window.partitionBy("series_id").orderBy("observation_date")
    return (
        filter_date_range(observations, as_of - timedelta(lookback_days), None)
        .join(series, "series_id")
        .select(
            "series_id",
            "series_name",
            "observation_date",
            "value",
            lag("value").over(date_window).alias("prev_value"),
        )
    )


def moving_average(
    observations: DataFrame, window_days: int = 30, extra_dates: DataFrame | None = None
) -> DataFrame:
    """Compute the mean over the `window_days` calendar days ending on each observation date.

    `extra_dates` holds additional (series_id, window_end) rows to report. Each window's sum is the
    difference of two exact cumulative sums, so the cost does not grow with the window size.
    """
    if window_days < 1:
        raise ValueError("window_days must be at least 1")
    points = observations.selectExpr(
        "series_id", "observation_date AS window_end", "value"
    )
    if extra_dates is not None:
        extra_points = extra_dates.select("series_id", "window_end").distinct()
        points = points.unionByName(extra_points, allowMissingColumns=True)

    day_window = Window.partitionBy("series_id").orderBy("day_number")
    cumulative = day_window.rangeBetween(Window.unboundedPreceding, 0)
    expired = day_window.rangeBetween(Window.unboundedPreceding, -window_days)
    count = F.count("value").over(cumulative) - F.count("value").over(expired)
    total = F.sum("value").over(cumulative) - coalesce(
        F.sum("value").over(expired), lit(0)
    )
    is_duplicate_day = lag("day_number").over(day_window).eqNullSafe(col("day_number"))
    return (
        points.withColumn("day_number", unix_date("window_end"))
        .withColumns(
            {"value_count": count, "total": total, "repeats_day": is_duplicate_day}
        )
        .filter("NOT repeats_day")
        .select(
            "series_id",
            "window_end",
            "value_count",
            safe_divide("total", "value_count").alias(f"ma_{window_days}_day"),
        )
    )


def build_probes_for_date(observations: DataFrame, window_end: date) -> DataFrame:
    """Build the extra rows that make `moving_average` report every series on the given date."""
    return observations.select("series_id", lit(window_end).alias("window_end"))
