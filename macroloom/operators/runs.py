"""Ingestion log reports. They expect one row per run, as returned by `get_latest_run_states`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    unix_micros,
)


def get_latest_run_states(log: DataFrame) -> DataFrame:
    """Return the latest event for each run in the append-only log."""
    latest_first = Window.partitionBy("log_id").orderBy(desc("event_no"))
    return (
        log.withColumn("age", row_number().over(latest_first))
        .filter("age = 1")
        .drop("age")
    )


def compute_run_stats(runs: DataFrame) -> DataFrame:
    """Compute the run count, latest end time and total records inserted for each status."""
    return runs.groupBy("status").agg(
        count("*").alias("run_count"),
        F.max("ingestion_end").alias("most_recent"),
        coalesce(F.sum("records_inserted"), lit(0)).alias("records_inserted"),
    )


def get_recent_runs(
    runs: DataFrame, status: str = "success", limit: int = 10
) -> DataFrame:
    """Return the most recently logged runs with the given status, including their duration."""
    duration_micros = unix_micros("ingestion_end") - unix_micros("ingestion_start")
    return (
        runs.filter(col("status") == status)
        .orderBy(desc("log_id"))
        .limit(limit)
        .select(
            "log_id",
            "status",
            "series_count",
            "records_inserted",
            (duration_micros / 1e6).alias("duration_seconds"),
        )
    )
