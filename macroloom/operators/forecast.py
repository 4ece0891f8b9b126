"""Forecast monthly series using a random walk with drift and seasonality."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from macroloom.functions.arrays import from_matrix, items, list_lengths
from macroloom.functions.dates import month_number
from macroloom.operators.rollups import summarize_by_period


def forecast(
    observations: DataFrame,
    series: DataFrame,
    origin: date,
    horizon: int = 12,
    min_history: int = 48,
    outlier_factor: float | None = 4.0,
) -> DataFrame:
    """Return forecasts and `actual` values for the `horizon` months after the `origin` month.

    A series needs a value in the `origin` month and `min_history` months of data up to it. Later
    data is not used for fitting. A change whose absolute deviation from the median exceeds
    `outlier_factor` times the 90th percentile deviation is treated as a spike or unit change and
    excluded from the fit. Pass None to disable outlier filtering.
    """

    @arrow_udf("array<double>")
    def predict(histories: pa.Array) -> pa.Array:
        months, values = (field.to_numpy() for field in items(histories).flatten())
        ends = np.cumsum(list_lengths(histories))
        forecasts = [
            _forecast_series(
                months[start:end], values[start:end], horizon, outlier_factor
            )
            for start, end in zip([0, *ends], ends)
        ]
        return from_matrix(np.reshape(forecasts, (len(histories), horizon)))

    origin_month = lit(origin.replace(day=1))
    offset = col("offset")
    point = struct("offset", "avg_value")
    return (
        summarize_by_period(
            observations.join(series, "series_id", "left_semi"), "month"
        )
        .withColumn("offset", month_number("month") - month_number(origin_month))
        .filter(offset <= horizon)
        .groupBy("series_id")
        .agg(
            sort_array(collect_list(when(offset <= 0, point))).alias("history"),
            map_from_entries(collect_list(when(offset > 0, point))).alias("actuals"),
            bool_or(offset == 0).alias("is_current"),
        )
        .filter(col("is_current") & (size("history") >= min_history))
        .select(
            "series_id",
            "actuals",
            posexplode(predict("history")).alias("index", "forecast"),
        )
        .withColumn("horizon", col("index") + 1)
        .select(
            "series_id",
            add_months(origin_month, "horizon").alias("month"),
            "horizon",
            "forecast",
            try_element_at("actuals", "horizon").alias("actual"),
        )
    )


def _forecast_series(
    months: np.ndarray, values: np.ndarray, horizon: int, outlier_factor: float | None
) -> np.ndarray:
    """Forecast a single series whose last month has offset 0.

    Positive series are modelled on a log scale. A change across a gap is spread evenly over its
    months. It contributes to the drift estimate but not to the seasonal effects.
    """
    use_log = values.min() > 0
    intervals = np.diff(months)
    diffs = np.diff(np.log(values) if use_log else values) / intervals
    is_inlier = np.ones(len(diffs), bool)
    if outlier_factor is not None and len(diffs):
        deviations = np.abs(diffs - np.sort(diffs)[len(diffs) // 2])
        is_inlier = (
            deviations
            <= outlier_factor * np.sort(deviations)[int(0.9 * len(deviations))]
        )

    seasonal_mask = is_inlier & (intervals == 1)
    seasonality = _estimate_seasonal_effects(
        diffs[seasonal_mask], months[1:][seasonal_mask] % 12
    )
    deseasonalized = diffs * intervals - np.diff(np.cumsum(seasonality)[months % 12])
    drift = deseasonalized[is_inlier].sum() / max(intervals[is_inlier].sum(), 1)
    cumulative_change = np.cumsum(drift + seasonality[np.arange(1, horizon + 1) % 12])
    return (
        values[-1] * np.exp(cumulative_change)
        if use_log
        else values[-1] + cumulative_change
    )


def _estimate_seasonal_effects(diffs: np.ndarray, seasons: np.ndarray) -> np.ndarray:
    """Estimate twelve monthly effects that are added to the drift and sum to zero.

    Effects are shrunk by the fraction of their variance attributable to noise (James and Stein,
    1961), so non-seasonal series get no seasonal component.
    """
    counts = np.bincount(seasons, minlength=12)
    n_seasons = np.count_nonzero(counts)
    means = np.bincount(seasons, diffs, 12) / np.maximum(counts, 1)
    effects = np.where(counts > 0, means - means.sum() / max(n_seasons, 1), 0)
    noise = (n_seasons - 1) * ((diffs - means[seasons]) ** 2).sum()
    signal = (len(diffs) - n_seasons) * (counts * effects**2).sum()
    return effects * (1 - noise / signal if signal > noise else 0)
