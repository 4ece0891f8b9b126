"""Upsert changes into the observations table, rewriting only the affected partitions."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from macroloom.operators import merge
from macroloom.operators.constraints import WAREHOUSE_CONSTRAINTS, enforce_constraints
from macroloom.operators.merge import get_feed_changes, get_feed_rejects
from macroloom.schemas import FEED, OBSERVATIONS, SERIES, Table
from macroloom.session import limit_task_size, allow_subset_key_bucket_joins
from macroloom.sources.scratch import ScratchSpace
from macroloom.sources.warehouse import Warehouse

REJECTED_FEED = Table(
    "rejected_feed", {**FEED.columns, "reason": "string"}, key=FEED.key
)
_MAX_BROADCAST_KEYS = 1_000_000
_ROWS_PER_BUCKET = 1_000_000


def apply_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    run_time: datetime,
    *,
    keep_newer: bool = False,
) -> None:
    """Upsert one change per series and date; see `merge_observations`.

    For a small batch, the keys are broadcast. For a large one, the existing rows in the affected
    partitions are shuffled once, unless `bucket_observations` has bucketed them for the join.
    """
    with ScratchSpace(warehouse.spark, "changes") as scratch, limit_task_size(
        changes.sparkSession
    ):
        merge_fn, metrics = merge.merge_by_partition, {"keys": 0}
        if warehouse.holds(OBSERVATIONS):
            changes, metrics = scratch.measured_table(changes, keys=count("*"))
            if warehouse.laid_out(OBSERVATIONS).buckets:
                merge_fn = merge.merge_observations
            elif metrics["keys"] <= _MAX_BROADCAST_KEYS:
                merge_fn = merge.merge_with_broadcast
        is_partition_merge = merge_fn is merge.merge_by_partition
        shuffle_rows = (
            warehouse.observations.count() + metrics["keys"]
            if is_partition_merge
            else 0
        )
        with allow_subset_key_bucket_joins(warehouse.spark), limit_task_size(
            warehouse.spark, shuffle_rows
        ):
            warehouse.rewrite(
                OBSERVATIONS,
                changes,
                lambda stored: merge_fn(stored, changes, run_time, keep_newer),
                grouped=is_partition_merge,
            )


def bucket_observations(warehouse: Warehouse, buckets: int | None = None) -> None:
    """Bucket the observations by series in a one-time rewrite; 0 reverts to series id ranges.

    Subsequent loads shuffle only their own changes, regardless of batch size. One task merges each
    bucket, so the default is one bucket per million rows, with at least one per core.
    """
    if buckets is None:
        min_buckets = math.ceil(warehouse.observations.count() / _ROWS_PER_BUCKET)
        buckets = max(min_buckets, warehouse.spark.sparkContext.defaultParallelism)
    warehouse.rebucket(OBSERVATIONS, buckets)


def merge_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    run_time: datetime,
    strict: bool = False,
    series: DataFrame | None = None,
) -> None:
    """Validate a feed batch, quarantine rejected rows and upsert the latest row per key.

    If `strict`, any constraint violation rejects the entire batch with a `ConstraintError`.
    `series` limits which series the feed may update and defaults to all registered series.
    """
    series = warehouse.series if series is None else series
    if strict:
        rules = [rule for rule in WAREHOUSE_CONSTRAINTS if rule.table == FEED.name]
        enforce_constraints({FEED.name: feed, SERIES.name: series}, rules)
    warehouse.append_new(REJECTED_FEED, get_feed_rejects(feed, series))
    apply_changes(warehouse, get_feed_changes(feed, series), run_time)
