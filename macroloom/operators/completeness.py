"""Completeness checks for stored series: date gaps and differences from incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag

from macroloom.functions.columns import map_lookup
from macroloom.operators.merge import OBSERVATION_KEY

# Maximum expected days between observations, by frequency. Daily series may skip a long weekend.
MAX_INTERVAL_DAYS = {
    "D": 4,
    "B": 4,
    "W": 7,
    "BW": 14,
    "M": 31,
    "Q": 92,
    "SA": 184,
    "A": 366,
}


def find_gaps(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Find gaps between consecutive values that are longer than the series' frequency allows.

    Null values count as missing. Series with an unknown frequency are skipped.
    """
    series_window = Window.partitionBy("series_id").orderBy("observation_date")
    return (
        observations.filter("value IS NOT NULL")
        .select(
            "series_id",
            lag("observation_date").over(series_window).alias("last_before"),
            col("observation_date").alias("first_after"),
        )
        .withColumn("gap_days", datediff("first_after", "last_before"))
        .join(series, "series_id")
        .filter(col("gap_days") > map_lookup("frequency", MAX_INTERVAL_DAYS, "int"))
        .select(
            "series_id",
            "source_series_id",
            "frequency",
            "last_before",
            "first_after",
            "gap_days",
        )
    )


def preview_merge(observations: DataFrame, changes: DataFrame) -> DataFrame:
    """Summarize a dry-run merge per series. `changes` must have one value per series and date.

    `backfill_count` is the number of new dates earlier than the series' latest stored date. A
    nonzero count means the stored history is incomplete rather than just stale.
    """
    existing = observations.selectExpr(*OBSERVATION_KEY, "value", "true AS stored")
    max_dates = observations.groupBy("series_id").agg(
        F.max("observation_date").alias("last_stored")
    )
    return (
        changes.withColumnRenamed("value", "new_value")
        .join(max_dates, "series_id", "left")
        .join(existing, list(OBSERVATION_KEY), "left")
        .groupBy("series_id")
        .agg(
            expr("count_if(stored IS NULL) AS new_count"),
            expr(
                "count_if(stored IS NULL AND observation_date < last_stored) AS backfill_count"
            ),
            expr("count_if(stored AND NOT (value <=> new_value)) AS revised_count"),
            expr("count_if(stored AND value <=> new_value) AS confirmed_count"),
            expr("max(abs(new_value - value)) AS largest_revision"),
        )
    )
