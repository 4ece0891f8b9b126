"""Structured Streaming runner that applies each micro-batch to the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from macroloom.schemas import Table
from macroloom.sources.landing import stream_landing
from macroloom.sources.warehouse import Warehouse


def _now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming query.

    By default the query processes all new files and then stops. With an `interval` such as
    '5 minutes' it keeps running. The checkpoint location defaults to a path in the warehouse.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None
    checkpoint: str | None = None
    clock: Callable[[], datetime] = _now


def start_stream(
    name: str,
    warehouse: Warehouse,
    landing: str,
    table: Table,
    apply_batch: Callable[[DataFrame, str], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Stream `table` from `landing`, calling `apply_batch(batch_df, batch_key)` per micro-batch.

    Batch keys are stable across replays. Restarting from a new checkpoint generates new keys.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        apply_batch(batch_df, f"{query_id}/{batch_id}")

    if options.interval is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": options.interval}
    return (
        stream_landing(warehouse.spark, landing, table, options.max_files_per_batch)
        .writeStream.foreachBatch(process_batch)
        .option(
            "checkpointLocation",
            options.checkpoint or f"{warehouse.root}/_streams/{name}",
        )
        .trigger(**trigger)
        .start()
    )
