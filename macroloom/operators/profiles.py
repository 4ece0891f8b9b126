"""Summary statistics of the values in each series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile, percentile_approx, stddev_samp

from macroloom.functions.numbers import safe_divide

_QUARTILES = [0.25, 0.5, 0.75]
_FIVE_NUMBER_SUMMARY = (
    "min_value",
    "quartiles[0] AS p25",
    "quartiles[1] AS p50",
    "quartiles[2] AS p75",
    "max_value",
)


def describe_series(observations: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact interpolated quartiles per stored series."""
    return (
        observations.groupBy("series_id")
        .agg(
            count("value").alias("value_count"),
            safe_divide(F.sum("value"), count("value")).alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            percentile(col("value").cast("double"), _QUARTILES).alias("quartiles"),
        )
        .selectExpr(
            "series_id", "value_count", "mean_value", "std_value", *_FIVE_NUMBER_SUMMARY
        )
    )


def describe_feed(feed: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute exact count, min and max, and approximate quartiles per series in an incoming batch.

    A feed can contain any number of rows per series, so the quartiles come from mergeable
    sketches. Each quartile's rank is off by at most `rank_error` times the series' row count.
    """
    quartiles = percentile_approx(
        col("value").cast("double"), _QUARTILES, int(1 / rank_error)
    )
    return (
        feed.dropna(subset=["series_id", "value"])
        .groupBy("series_id")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            quartiles.alias("quartiles"),
        )
        .selectExpr("series_id", "value_count", *_FIVE_NUMBER_SUMMARY)
    )
