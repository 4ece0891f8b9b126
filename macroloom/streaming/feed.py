"""Streaming jobs that upsert the observation feed and incrementally update a derived table.

Both jobs write to the observations table, which allows only one writer. To maintain both derived
tables in one warehouse, run a single `start_feed_merge` with both of their update functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import StreamingQuery

from macroloom.jobs import rollups
from macroloom.jobs.upsert import apply_changes
from macroloom.operators import fx
from macroloom.operators.merge import get_feed_changes
from macroloom.operators.selection import filter_observations_by_series
from macroloom.schemas import FEED, OBSERVATIONS, Table, by_year_and_series
from macroloom.sources.scratch import ScratchSpace
from macroloom.sources.warehouse import Warehouse, get_partition_paths
from macroloom.streaming.runner import StreamOptions, start_stream

USD_RATES = Table(
    "usd_rates",
    {
        "series_id": "bigint",
        "observation_date": "date",
        "usd_per_fx": "double",
        "transformation_type": "string",
        "usd_cad_rate_used": "double",
    },
    key=OBSERVATIONS.key,
    partitioning=by_year_and_series("observation_date"),
)


def start_feed_merge(
    name: str,
    warehouse: Warehouse,
    landing: str,
    update_fns: Sequence[Callable[[Warehouse, DataFrame], None]],
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert the feed into the observations and pass each micro-batch's changes to `update_fns`."""

    def process_batch(batch_df: DataFrame, _batch_key: str) -> None:
        with ScratchSpace(warehouse.spark, name) as scratch:
            changes = scratch.table(get_feed_changes(batch_df, warehouse.series))
            apply_changes(warehouse, changes, options.clock(), keep_newer=True)
            for update_fn in update_fns:
                update_fn(warehouse, changes)

    return start_stream(name, warehouse, landing, FEED, process_batch, options)


def start_monthly_rollup(
    warehouse: Warehouse, landing: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start a stream that updates the monthly rollup, recomputing only the affected months."""
    if not warehouse.holds(rollups.MONTHLY_ROLLUP):
        rollups.refresh_range(warehouse)
    update_fns = [rollups.refresh_touched]
    return start_feed_merge(
        rollups.MONTHLY_ROLLUP.name, warehouse, landing, update_fns, options
    )


def start_usd_rates(
    warehouse: Warehouse, landing: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start a stream that updates the USD rates table as FX quotes and anchor rates arrive."""
    if not warehouse.holds(USD_RATES):
        rates_df = fx.normalize_rates(warehouse.observations, warehouse.sourced_series)
        warehouse.replace(USD_RATES, rates_df)
    return start_feed_merge(
        USD_RATES.name, warehouse, landing, [restate_usd_rates], options
    )


def restate_usd_rates(warehouse: Warehouse, changes: DataFrame) -> None:
    """Recompute USD rates for changed quotes, and all rates on dates whose anchor rate changed."""
    key_cols = list(USD_RATES.key)
    fx_series_df = warehouse.sourced_series.filter(fx.has_fx_code())
    anchor_df = fx_series_df.filter(fx.ANCHOR_SERIES.matches())
    changed_keys_df = changes.join(fx_series_df, "series_id", "left_semi").select(
        key_cols
    )
    anchor_dates_df = (
        changed_keys_df.join(anchor_df, "series_id", "left_semi")
        .select("observation_date")
        .distinct()
    )
    years = [
        year
        for (year,) in anchor_dates_df.select(F.year("observation_date"))
        .distinct()
        .collect()
    ]
    # At most one row per calendar day, so it is safe to broadcast.
    same_day_df = warehouse.observations.filter(col("year").isin(years)).join(
        broadcast(anchor_dates_df), "observation_date", "left_semi"
    )
    with ScratchSpace(warehouse.spark, USD_RATES.name) as scratch:
        same_day_keys_df = same_day_df.join(
            fx_series_df, "series_id", "left_semi"
        ).select(key_cols)
        affected_keys_df = scratch.table(
            changed_keys_df.union(same_day_keys_df).distinct()
        )
        partitions = get_partition_paths(
            warehouse.laid_out(OBSERVATIONS), affected_keys_df
        )
        observations_df = warehouse.read(OBSERVATIONS, partitions)
        quotes_df = observations_df.join(affected_keys_df, key_cols, "left_semi").join(
            anchor_df, "series_id", "left_anti"
        )
        quotes_df = quotes_df.unionByName(
            filter_observations_by_series(warehouse.observations, anchor_df)
        )
        rates_df = fx.normalize_rates(quotes_df, fx_series_df).join(
            affected_keys_df, key_cols, "left_semi"
        )
        warehouse.replace_keys(USD_RATES, affected_keys_df, rates_df)
