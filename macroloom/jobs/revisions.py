"""Incrementally maintain the observation revision history from feed batches.

A late-arriving row can split a stored version at any point, so all deliveries are retained along
with the versions. Each batch recomputes the history of the affected observations, reading and
rewriting only their partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from macroloom.operators.merge import OBSERVATION_KEY
from macroloom.operators.revisions import build_version_history
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.schemas import VALUE_TYPE, Table, by_year_and_series
from macroloom.session import limit_task_size
from macroloom.sources.scratch import ScratchSpace
from macroloom.sources.warehouse import Warehouse, get_partition_paths

DELIVERIES = Table(
    "observation_deliveries",
    {
        "series_id": "bigint",
        "observation_date": "date",
        "feed_id": "bigint",
        "fetched_at": "timestamp",
        "value": VALUE_TYPE,
    },
    key=(*OBSERVATION_KEY, "feed_id"),
    partitioning=by_year_and_series("observation_date"),
)
VERSIONS = Table(
    "observation_versions",
    {
        "series_id": "bigint",
        "observation_date": "date",
        "version_no": "int",
        "value": VALUE_TYPE,
        "feed_id": "bigint",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "delivery_count": "bigint",
        "revision": "decimal(21,6)",
    },
    key=(*OBSERVATION_KEY, "version_no"),
    partitioning=DELIVERIES.partitioning,
)


def record_revisions(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Update the revision history with feed rows that have a date and a registered series.

    Returns the full stored history. The update is idempotent, and the result is independent of
    batch boundaries, batch order and duplicate rows.
    """
    key = list(OBSERVATION_KEY)
    salted_feed = SaltedRows(
        DELIVERIES.conform(feed).dropna(subset=key), ["series_id"], ["feed_id"]
    )
    batch = salted_feed.join(warehouse.series.select("series_id"), "left_semi")
    spark = warehouse.spark
    with ScratchSpace(spark, "revised") as scratch, limit_task_size(
        spark, feed.count()
    ):
        warehouse.append_new(DELIVERIES, batch)
        if warehouse.holds(VERSIONS):
            affected_keys = scratch.table(batch.select(key).distinct())
            partition_rows = warehouse.read(
                DELIVERIES, get_partition_paths(DELIVERIES, affected_keys)
            )
            deliveries = SaltedRows(partition_rows, key, ["feed_id"]).join(
                affected_keys, "left_semi"
            )
            warehouse.replace_keys(
                VERSIONS, affected_keys, build_version_history(deliveries)
            )
        else:
            warehouse.replace(
                VERSIONS, build_version_history(warehouse.read(DELIVERIES))
            )
    return VERSIONS.conform(warehouse.read(VERSIONS))
