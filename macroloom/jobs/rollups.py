"""Materialize the monthly rollup and refresh it incrementally."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trunc

from macroloom.functions.dates import bucket_start
from macroloom.operators.rollups import monthly_rollup
from macroloom.operators.selection import filter_date_range
from macroloom.schemas import OBSERVATIONS, VALUE_TYPE, Table, by_year_and_series
from macroloom.sources.warehouse import Warehouse, get_partition_paths

MONTHLY_ROLLUP = Table(
    "monthly_rollup",
    {
        "series_id": "bigint",
        "month": "date",
        "value_count": "bigint",
        "avg_value": "double",
        "min_value": VALUE_TYPE,
        "max_value": VALUE_TYPE,
        "month_end_value": VALUE_TYPE,
    },
    key=("series_id", "month"),
    partitioning=by_year_and_series("month"),
)


def _with_month(observations: DataFrame) -> DataFrame:
    return observations.withColumn("month", trunc("observation_date", "month"))


def refresh_range(
    warehouse: Warehouse, start: date | None = None, end: date | None = None
) -> None:
    """Recompute the months whose first day is in [start, end); None means unbounded.

    Other months are left unchanged, even if their observations have changed.
    """
    in_range = lit(True)
    if start is not None:
        in_range &= col("month") >= start
    if end is not None:
        in_range &= col("month") < end
    scan_end = None if end is None else end + timedelta(days=29)
    observations = _with_month(
        filter_date_range(warehouse.observations, start, scan_end)
    ).filter(in_range)
    stale_rollup = warehouse.read(MONTHLY_ROLLUP).filter(in_range)
    warehouse.rewrite(
        MONTHLY_ROLLUP,
        observations.select(*MONTHLY_ROLLUP.key).union(
            stale_rollup.select(*MONTHLY_ROLLUP.key)
        ),
        lambda stored: MONTHLY_ROLLUP.conform(stored.filter(~in_range)).union(
            monthly_rollup(observations)
        ),
    )


def refresh_touched(warehouse: Warehouse, changes: DataFrame) -> None:
    """Recompute only the (series, month) pairs affected by `changes`."""
    key = list(MONTHLY_ROLLUP.key)
    affected_keys = _with_month(changes).select(key).distinct()
    partition_paths = get_partition_paths(warehouse.laid_out(OBSERVATIONS), changes)
    # Join on the rollup's exact grouping expression so the rows are shuffled only once.
    in_month = bucket_start("observation_date", "month") == col("touched_month")
    observations = warehouse.read(OBSERVATIONS, partition_paths).join(
        affected_keys.toDF("touched_series", "touched_month"),
        (col("series_id") == col("touched_series")) & in_month,
        "left_semi",
    )
    warehouse.replace_keys(MONTHLY_ROLLUP, affected_keys, monthly_rollup(observations))
