"""Last-write-wins upserts of incoming values into stored observations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct, when

from macroloom.functions.columns import ColumnOrName, as_column
from macroloom.schemas import OBSERVATIONS

OBSERVATION_KEY = ("series_id", "observation_date")
# Id ranges 2^20 apart share a partition directory but can be processed by different tasks.
_SERIES_HASH_BUCKET_SQL = "pmod(hash(shiftright(bigint(series_id), 20)), 16)"


def revision(delivery_id: ColumnOrName, position: ColumnOrName | None = None) -> Column:
    """Build a struct that orders deliveries by `fetched_at`, then id, then payload position."""
    position_col = lit(0) if position is None else as_column(position)
    return struct(
        "fetched_at",
        as_column(delivery_id).alias("delivery_id"),
        position_col.alias("position"),
    ).alias("revision")


def deduplicate_deliveries(
    deliveries: DataFrame, key: Sequence[str] = OBSERVATION_KEY
) -> DataFrame:
    """Return the latest `value` and `revision` per key, even if that value is null.

    Using an aggregate lets Spark reduce hot keys map-side, before the shuffle.
    """
    return (
        deliveries.groupBy(*key)
        .agg(F.max(struct("revision.*", "value")).alias("last"))
        .select(*key, "last.*")
        .select(*key, "value", revision("delivery_id", "position"))
    )


def get_feed_changes(feed: DataFrame, series: DataFrame) -> DataFrame:
    """Return the latest feed record per registered series and date."""
    versioned = feed.dropna(subset=OBSERVATION_KEY).select("*", revision("feed_id"))
    return deduplicate_deliveries(versioned).join(series, "series_id", "left_semi")


def get_feed_rejects(feed: DataFrame, series: DataFrame) -> DataFrame:
    """Return the invalid feed rows that `get_feed_changes` drops, each with its `reason`."""
    incomplete = feed.filter(
        "series_id IS NULL OR observation_date IS NULL"
    ).withColumn(
        "reason", expr("if(series_id IS NULL, 'missing_series_id', 'missing_date')")
    )
    unregistered = (
        feed.dropna(subset=OBSERVATION_KEY)
        .join(series, "series_id", "left_anti")
        .withColumn("reason", lit("unregistered_series"))
    )
    return incomplete.unionByName(unregistered)


def merge_observations(
    stored: DataFrame,
    changes: DataFrame,
    run_time: datetime,
    keep_newer: bool = False,
    key: Sequence[str] = OBSERVATION_KEY,
) -> DataFrame:
    """Upsert one change per key into the stored observations. No rows are deleted.

    A change sets `value` (even to null) and `updated_at`, and preserves `quality_flag` and
    `created_at`. With `keep_newer`, a change applies only if its revision is later than the stored
    one, which makes the result independent of the order in which batches arrive.
    """
    incoming = changes.selectExpr(
        *key, "value AS new_value", "revision AS new_revision"
    )
    should_apply = col("new_revision").isNotNull()
    if keep_newer:
        should_apply &= expr("revision IS NULL OR new_revision > revision")

    def apply_change(column: str, new_value: Column) -> Column:
        return when(should_apply, new_value).otherwise(col(column)).alias(column)

    now = lit(run_time)
    return (
        stored.withColumn("is_stored", lit(True))
        .join(incoming, list(key), "full")
        .select(
            *OBSERVATION_KEY,
            apply_change("value", col("new_value")),
            "quality_flag",
            when(col("is_stored"), col("created_at"))
            .otherwise(now)
            .alias("created_at"),
            apply_change("updated_at", now),
            apply_change("revision", col("new_revision")),
        )
    )


def merge_by_partition(
    stored: DataFrame, changes: DataFrame, run_time: datetime, keep_newer: bool = False
) -> DataFrame:
    """Run `merge_observations` with a single shuffle that also clusters rows by table partition.

    Execute it under `allow_subset_key_bucket_joins`, or Spark shuffles the rows again for the join.
    """
    partition_hash = expr(
        f"hash({', '.join(OBSERVATIONS.partitioning.values())}, {_SERIES_HASH_BUCKET_SQL})"
    )
    stored, changes = (
        df.withColumn("tile", partition_hash).repartition("tile")
        for df in (stored, changes)
    )
    return merge_observations(
        stored, changes, run_time, keep_newer, ("tile", *OBSERVATION_KEY)
    )


def merge_with_broadcast(
    stored: DataFrame, changes: DataFrame, run_time: datetime, keep_newer: bool = False
) -> DataFrame:
    """Run `merge_observations` without shuffling unaffected rows.

    The changed keys must be small enough to broadcast.
    """
    join_key = list(OBSERVATION_KEY)
    changed_keys = broadcast(changes.select(join_key))
    merged = merge_observations(
        stored.join(changed_keys, join_key, "left_semi"), changes, run_time, keep_newer
    )
    return (
        stored.join(changed_keys, join_key, "left_anti")
        .select(merged.columns)
        .union(merged)
    )
