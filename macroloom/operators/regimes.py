"""Labelling quarters as expansion or contraction, by clustering the growth of three indicators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, trunc, when

from macroloom.functions.numbers import percent_change
from macroloom.operators.growth import with_year_ago
from macroloom.operators.scaling.ranking import exact_median

# Maps each feature to the series type whose growth it measures.
FEATURES = {
    "output_growth": "Macro",
    "price_growth": "Inflation",
    "employment_growth": "Employment",
}
_NUM_STARTS = 64


def quarterly_growth(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Compute the exact median YoY growth of all three series types per geography and quarter.

    The data may be skewed towards one geography, so the medians use a distributed sort.
    """
    selected_series = series.where(
        isnotnull("geography") & col("series_type").isin(*FEATURES.values())
    )
    enriched = observations.select("series_id", "observation_date", "value").join(
        selected_series.select("series_id", "geography", "series_type"), "series_id"
    )
    growth = (
        with_year_ago(enriched)
        .where("value IS NOT NULL AND value_year_ago > 0")
        .withColumn("quarter", trunc("observation_date", "quarter"))
        .withColumn("growth", percent_change("value", "value_year_ago"))
    )
    medians = exact_median(
        growth,
        ["geography", "quarter", "series_type"],
        "growth",
        ["series_id", "observation_date"],
    )
    features = [
        F.max(when(col("series_type") == series_type, col("median"))).alias(name)
        for name, series_type in FEATURES.items()
    ]
    return medians.groupBy("geography", "quarter").agg(*features).dropna()


def label_regimes(growth: DataFrame, min_quarters: int = 20) -> DataFrame:
    """Cluster each geography's quarters into 'expansion' and 'contraction' regimes.

    The cluster with higher mean output growth is 'expansion'. Each geography has only one row per
    calendar quarter, so it is clustered within a single task.
    """

    def label_quarters(quarters: pd.DataFrame) -> pd.DataFrame:
        if len(quarters) < min_quarters:
            return quarters.iloc[:0].assign(regime="")
        quarters = quarters.sort_values("quarter")
        mask = _cluster_two_means(quarters[list(FEATURES)].to_numpy())
        output_growth = quarters["output_growth"].to_numpy()
        is_expansion = (
            mask if output_growth[mask].mean() >= output_growth[~mask].mean() else ~mask
        )
        return quarters.assign(
            regime=np.where(is_expansion, "expansion", "contraction")
        )

    return growth.groupBy("geography").applyInPandas(
        label_quarters, f"{growth.schema.toDDL()}, regime string"
    )


def _cluster_two_means(features: np.ndarray) -> np.ndarray:
    """Run multi-start k-means (k=2) on standardized features and return one cluster's mask.

    The optimal clusters are separated by a hyperplane. Each start projects the points onto a random
    direction, finds the best split using cumulative sums, then realigns the direction with the two
    centroids. An update never worsens the objective, and iteration stops when no start improves.
    """
    points = features - features[0]
    points = (points - points.mean(axis=0)) / np.where(
        points.any(axis=0), points.std(axis=0), 1
    )
    num_points = len(points)
    split_sizes = np.arange(1, num_points)
    directions = np.random.default_rng(0).normal(size=(_NUM_STARTS, points.shape[1]))
    best_gains = np.zeros(_NUM_STARTS)
    while True:
        sort_indices = np.argsort(-directions @ points.T, axis=1, kind="stable")
        cumulative_sums = np.cumsum(points[sort_indices], axis=1)[:, :-1]
        gains = (cumulative_sums**2).sum(axis=2) / (
            split_sizes * (num_points - split_sizes)
        )
        splits = gains.argmax(axis=1)
        if (gains.max(axis=1) <= best_gains * (1 + 1e-12)).all():
            break
        directions = cumulative_sums[np.arange(_NUM_STARTS), splits]
        best_gains = np.maximum(best_gains, gains.max(axis=1))
    best_start = gains.max(axis=1).argmax()
    return np.isin(
        np.arange(num_points), sort_indices[best_start, : splits[best_start] + 1]
    )
