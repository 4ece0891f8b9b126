"""Pairwise correlation and lead-lag analysis of month-over-month changes in series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    element_at,
    inline,
    size,
    sort_array,
    struct,
)

from macroloom.functions.arrays import ArrowColumn, items, list_lengths
from macroloom.functions.dates import month_number
from macroloom.operators.rollups import summarize_by_period, with_change
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.operators.scaling.tiles import Kernel, compare_overlapping
from macroloom.sources.parquet import ensure_parallelism
from macroloom.sources.scratch import materialize

MIN_MONTHS = 24
_SERIES_PER_BLOCK = 2048
_SERIES_PER_PRODUCT = 128
_PAIRS_PER_CHECK = 2048
_PAIRS_PER_SALT = 20_000
# Larger than any month number, so a row index and a month can be packed into one sortable key.
_MONTHS_PER_ROW = 1 << 24


def monthly_changes(observations: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Return a sorted (month, change) array of month-over-month changes in mean per series `id`.

    The result is materialized because pairwise comparison reads it several times.
    """
    return materialize(
        with_change(summarize_by_period(observations, "month"), "month")
        .filter("previous_bucket = add_months(month, -1)")
        .select(
            col("series_id").alias("id"),
            struct(month_number("month").alias("month"), "change").alias("step"),
        )
        .groupBy("id")
        .agg(sort_array(collect_list("step")).alias("changes"))
        .filter(size("changes") >= min_months),
        "monthly-changes",
    )


def with_span(changes: DataFrame) -> DataFrame:
    """Add a `span` struct with each series' `first` and `last` month to `monthly_changes`."""
    first, last = (element_at("changes", index)["month"] for index in (1, -1))
    return changes.withColumn("span", struct(first.alias("first"), last.alias("last")))


def find_correlated_pairs(
    observations: DataFrame,
    left_series: DataFrame,
    right_series: DataFrame,
    threshold: float = 0.7,
    min_months: int = MIN_MONTHS,
    block_rows: int = _SERIES_PER_BLOCK,
) -> DataFrame:
    """Return (left_id, right_id, month_count, correlation) where |correlation| > `threshold`.

    Each pair uses exactly the months in which both series have a change value. Series are grouped
    by date range, and a series is never shuffled to a group that it cannot overlap by at least
    `min_months`.
    """
    left, right = (
        series.selectExpr("series_id AS id") for series in (left_series, right_series)
    )
    series_ids = left.union(right).toDF("series_id")
    changes = monthly_changes(
        observations.join(series_ids, "series_id", "left_semi"), min_months
    )
    return compare_overlapping(
        with_span(changes).join(left, "id", "left_semi"),
        with_span(changes).join(right, "id", "left_semi"),
        min_months,
        _make_correlation_kernel(threshold, min_months),
        "left_id bigint, right_id bigint, month_count bigint, correlation double",
        block_rows,
    )


def compute_lead_lag(
    observations: DataFrame,
    links: DataFrame,
    max_lag: int = 6,
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Find the lag at which the changes of each linked pair correlate most strongly.

    A positive lag means that the source leads. Ties go to the shorter lag, then the positive one.
    """
    lags = sorted(range(-max_lag, max_lag + 1), key=lambda lag: (abs(lag), -lag))

    @arrow_udf("best_lag_months int, correlation double, month_count bigint")
    def best_lag(sources: pa.Array, targets: pa.Array) -> pa.Array:
        return _find_best_lags(sources, targets, lags, min_months)

    pair_keys = ["src_series_id", "dst_series_id"]
    pairs = links.filter("src_series_id != dst_series_id").select(pair_keys).distinct()
    changes = monthly_changes(observations, min_months)
    salted_by_source, salted_by_target = (
        SaltedRows(pairs, [key], pair_keys, _PAIRS_PER_SALT) for key in pair_keys
    )
    with_source = salted_by_source.reuse_for(ensure_parallelism(pairs)).join(
        changes.toDF("src_series_id", "source")
    )
    return (
        salted_by_target.reuse_for(with_source)
        .join(changes.toDF("dst_series_id", "target"))
        .select(*pair_keys, inline(array(best_lag("source", "target"))))
        .filter("month_count > 0")
    )


def _flatten(changes: ArrowColumn) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a `monthly_changes` column into parallel (row, month, change) arrays."""
    months, values = items(changes).flatten()
    rows = np.repeat(np.arange(len(changes)), list_lengths(changes))
    return rows, months.to_numpy(), values.to_numpy()


def _pearson(
    pair_ids: np.ndarray, x: np.ndarray, y: np.ndarray, pair_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample count and Pearson correlation of each pair.

    `pair_ids` must be sorted ascending. The correlation is NaN if either side is constant.
    """
    counts = np.bincount(pair_ids, minlength=pair_count)
    sizes = counts[counts > 0]
    starts = np.cumsum(sizes) - sizes

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Shift by the first sample so that constant values become exactly zero.
        values = values - np.repeat(values[starts], sizes)
        return values - np.repeat(np.add.reduceat(values, starts) / sizes, sizes)

    x, y = subtract_mean(x), subtract_mean(y)
    xy, xx, yy = (np.add.reduceat(product, starts) for product in (x * y, x * x, y * y))
    correlations = np.full(pair_count, np.nan)
    with np.errstate(invalid="ignore"):
        correlations[counts > 0] = np.clip(xy / np.sqrt(xx * yy), -1, 1)
    return counts, correlations


def _find_best_lags(
    sources: pa.Array, targets: pa.Array, lags: list[int], min_months: int
) -> pa.Array:
    pair_ids, months, x = _flatten(sources)
    target_pair_ids, target_months, y = _flatten(targets)
    keys = pair_ids * _MONTHS_PER_ROW + months
    target_keys = target_pair_ids * _MONTHS_PER_ROW + target_months
    best_lag = np.zeros(len(sources), np.int32)
    best_count = np.zeros(len(sources), np.int64)
    best_corr = np.zeros(len(sources))
    for lag in lags:
        target_idx = np.minimum(
            np.searchsorted(target_keys, keys + lag), len(target_keys) - 1
        )
        matched = target_keys[target_idx] == keys + lag
        counts, correlations = _pearson(
            pair_ids[matched], x[matched], y[target_idx[matched]], len(sources)
        )
        cutoff = np.where(best_count > 0, np.abs(best_corr) + 1e-12, -1)
        improved = (counts >= min_months) & (np.abs(correlations) > cutoff)
        best_lag[improved], best_corr[improved], best_count[improved] = (
            lag,
            correlations[improved],
            counts[improved],
        )
    return pa.StructArray.from_arrays(
        [best_lag, best_corr, best_count],
        ["best_lag_months", "correlation", "month_count"],
    )


def _make_correlation_kernel(threshold: float, min_months: int) -> Kernel:
    """Build a kernel that finds the correlated pairs in a tile.

    Masked matrix products select candidate pairs, which are then verified with `_pearson`.
    """

    def kernel(left: pa.Table, right: pa.Table) -> Iterator[list]:
        flattened = _flatten(left["changes"]), _flatten(right["changes"])
        all_months = np.union1d(flattened[0][1], flattened[1][1])
        all_x, all_y = (
            _to_monthly_matrix(*entries, all_months) for entries in flattened
        )
        left_ids = left["id"].to_numpy()
        right_ids = right["id"].to_numpy()
        # Batch series with similar date ranges so each matrix product covers only their months.
        first, last = (bound.to_numpy() for bound in left["span"].flatten())
        span_order = np.lexsort([first, last // max(min_months, 1)])
        for start in range(0, len(span_order), _SERIES_PER_PRODUCT):
            left_idx = span_order[start : start + _SERIES_PER_PRODUCT]
            month_mask = ~np.isnan(all_x[left_idx]).all(axis=0)
            x = all_x[left_idx][:, month_mask]
            y = all_y[:, month_mask]
            right_idx = np.flatnonzero((~np.isnan(y)).sum(axis=1) >= min_months)
            y = y[right_idx]
            candidates = np.argwhere(_find_candidate_pairs(x, y, threshold, min_months))
            for offset in range(0, len(candidates), _PAIRS_PER_CHECK):
                rows, columns = candidates[offset : offset + _PAIRS_PER_CHECK].T
                overlap = ~np.isnan(x[rows] + y[columns])
                counts, correlations = _pearson(
                    np.nonzero(overlap)[0],
                    x[rows][overlap],
                    y[columns][overlap],
                    len(rows),
                )
                result = [
                    left_ids[left_idx[rows]],
                    right_ids[right_idx[columns]],
                    counts,
                    correlations,
                ]
                yield [column[np.abs(correlations) > threshold] for column in result]

    return kernel


def _to_monthly_matrix(
    rows: np.ndarray, months: np.ndarray, values: np.ndarray, all_months: np.ndarray
) -> np.ndarray:
    matrix = np.full((rows[-1] + 1, len(all_months)), np.nan)
    matrix[rows, np.searchsorted(all_months, months)] = values
    return matrix


def _find_candidate_pairs(
    x: np.ndarray, y: np.ndarray, threshold: float, min_months: int
) -> np.ndarray:
    """Return a mask of row pairs that may exceed the threshold, allowing for rounding error."""
    has_x = (~np.isnan(x)).astype(float)
    has_y = (~np.isnan(y)).T.astype(float)
    x, y = np.nan_to_num(x), np.nan_to_num(y).T
    n_months = has_x @ has_y
    sum_x, sum_y = x @ has_y, has_x @ y
    # Underestimate the sums of squares so that cancellation error cannot drop a valid pair.
    var_x = np.maximum((1 - 1e-9) * n_months * ((x * x) @ has_y) - sum_x**2, 0)
    var_y = np.maximum((1 - 1e-9) * n_months * (has_x @ (y * y)) - sum_y**2, 0)
    covariance = n_months * (x @ y) - sum_x * sum_y
    is_nonzero = ((var_x > 0) | (sum_x != 0)) & ((var_y > 0) | (sum_y != 0))
    return (
        (n_months >= min_months)
        & is_nonzero
        & (covariance**2 >= threshold**2 * var_x * var_y)
    )
