"""Sync the warehouse directly from the providers in a single job.

Responses are persisted before loading, so an interrupted job is safe to rerun: it requests only
codes with no stored response and loads only unfinished runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnotnull, lit

from macroloom.jobs import ingest
from macroloom.operators import ingestion
from macroloom.schemas import RESPONSES
from macroloom.sources import payloads
from macroloom.sources.fetch import REQUEST_KEY
from macroloom.sources.provider_source import ProviderSource
from macroloom.sources.providers import METADATA, OBSERVATIONS, PROVIDERS, Provider
from macroloom.sources.scratch import materialize, create_temp_folder
from macroloom.sources.transports import Transport
from macroloom.sources.warehouse import Warehouse

SYNCED_RESPONSES = replace(RESPONSES, name="synced_responses")
_SERIES_KEY = ["source_name", "source_series_id"]
_RUN_SERIES_KEY = ["run_id", *_SERIES_KEY]


def sync(
    warehouse: Warehouse,
    requested: DataFrame,
    transport: Transport,
    run_time: datetime,
    *,
    start: date | None = None,
    end: date | None = None,
    providers: Sequence[Provider] = PROVIDERS,
    recordings: DataFrame | None = None,
) -> ingest.LoadReport:
    """Fetch, register, upsert and log the requested series over an optional inclusive date range.

    `requested` has `run_id`, `source_name` and `source_series_id` columns; duplicate rows and
    sources not in `providers` are ignored. A code's observations are requested only if its metadata
    was fetched. Use new run ids to refetch. For a `RecordedTransport`, pass the output of
    `fetch.recorded_requests` as `recordings`.

    The report's `details` has one row per source and code, with `tries`, `is_registered`,
    `dates_stored` at this run time, and the overall `observation_count` and `value_sum`.
    """
    spark = warehouse.spark
    source_ids = ingestion.resolve_source_ids(
        warehouse.sources, (p.name for p in providers)
    )
    requested = payloads.filter_by_providers(
        RESPONSES.conform(requested), providers
    ).select(_RUN_SERIES_KEY)
    requested = materialize(requested.dropna().distinct(), "wanted-codes")

    requests = (
        requested.join(warehouse.read(SYNCED_RESPONSES), _RUN_SERIES_KEY, "left_anti")
        .withColumn("endpoint", explode(lit([METADATA, OBSERVATIONS])))
        .withColumn("needs_metadata", lit(True))
        .withColumns(
            {"start_date": lit(start).cast("date"), "end_date": lit(end).cast("date")}
        )
    )
    if recordings is not None:
        requests = requests.join(recordings, list(REQUEST_KEY), "left")
    source = ProviderSource(
        spark, create_temp_folder(spark, "requests"), transport, providers
    )
    source.ask(requests)
    warehouse.append(SYNCED_RESPONSES, source.responses())

    responses = warehouse.read(SYNCED_RESPONSES)
    runs = requested.select("run_id", "source_name").distinct()
    pending = ingest.get_unloaded_responses(
        warehouse, responses.join(runs, runs.columns, "left_semi")
    )
    # Reapply the date filter because some providers return data outside the requested range.
    report = ingest.ingest(
        warehouse, pending, run_time, providers=providers, start=start, end=end
    )
    ingest.mark_loaded(warehouse, pending)
    matched = ingestion.with_source_id(
        responses.join(requested, _RUN_SERIES_KEY, "left_semi"), source_ids
    )
    return replace(report, details=_compute_sync_stats(warehouse, matched, run_time))


def _compute_sync_stats(
    warehouse: Warehouse, responses: DataFrame, run_time: datetime
) -> DataFrame:
    written_this_run = (col("updated_at") == run_time) & isnotnull(
        "revision.delivery_id"
    )
    series_stats = warehouse.observations.groupBy("series_id").agg(
        count_if(written_this_run).alias("dates_stored"),
        count("*").alias("observation_count"),
        F.sum("value").alias("value_sum"),
    )
    return (
        responses.groupBy("source_id", *_SERIES_KEY)
        .agg(F.sum("attempt").alias("tries"))
        .join(warehouse.series, ingestion.NATURAL_KEY, "left")
        .join(series_stats, "series_id", "left")
        .withColumn("is_registered", isnotnull("series_id"))
        .fillna(0, ["dates_stored", "observation_count"])
        .select(*_SERIES_KEY, "tries", "is_registered", *series_stats.columns[1:])
    )
