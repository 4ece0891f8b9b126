"""Queries that initialize a warehouse and ingest provider responses and the feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from macroloom import sql
from macroloom.functions import codes
from macroloom.jobs import enrich, ingest, revisions, setup, sync, upsert
from macroloom.operators.selection import filter_date_range, join_series_metadata
from macroloom.plans.defaults import AS_OF, RUN_TIME, create_temp_warehouse
from macroloom.schemas import (
    CATALOG_LINES,
    FEED,
    OBSERVATIONS,
    RESPONSES,
    RUN_LOG,
    SERIES,
    SOURCES,
)
from macroloom.sources import fetch, payloads
from macroloom.sources.provider_source import ProviderSource
from macroloom.sources.providers import FRED, PROVIDERS, VALET, Provider
from macroloom.sources.scratch import materialize, create_temp_folder
from macroloom.sources.tables import Snapshot
from macroloom.sources.transports import RecordedTransport
from macroloom.sources.warehouse import Warehouse

SYNC_START = date(2020, 1, 1)
_SERIES_IN_VIEWS_SQL = """
    WITH rates AS (
        SELECT source_name, source_series_id, count(*) AS rate_count,
               max_by(usd_per_fx, observation_date) AS latest_usd_per_fx
        FROM fx_rates_normalized GROUP BY source_name, source_series_id)
    SELECT :stage AS stage, source_name, source_series_id, total_observations, null_count,
           quality.latest_date, freshness_status, latest_value, yoy_growth_pct,
           coalesce(rate_count, 0) AS fx_rate_count, latest_usd_per_fx
    FROM data_quality_dashboard AS quality
    LEFT JOIN macro_indicators_latest USING (source_name, source_series_id)
    LEFT JOIN rates USING (source_name, source_series_id)
"""


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse from the snapshot and return a storage report by source and year."""
    warehouse = Warehouse(spark, create_temp_folder(spark, "warehouse"))
    setup.initialize(warehouse, RUN_TIME, seed=Snapshot(spark, data_dir))
    return setup.storage_report(warehouse)


def register_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensure both providers are registered and return the series count per source."""
    warehouse = create_temp_warehouse(spark, data_dir)
    setup.register_sources(warehouse, RUN_TIME)
    series_counts = warehouse.series.groupBy("source_id").count()
    return warehouse.sources.join(series_counts, "source_id", "left").selectExpr(
        "source_id", "source_name", "coalesce(count, 0) AS series_count"
    )


def observations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write observations partitioned by year and read back only the 2020 to 2024 partitions."""
    warehouse = create_temp_warehouse(spark, data_dir)
    observations = warehouse.replace(OBSERVATIONS, warehouse.observations)
    return filter_date_range(observations, date(2020, 1, 1), date(2024, 12, 31)).drop(
        "revision"
    )


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the observations table and return the updated table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    upsert.merge_feed(warehouse, warehouse.read(FEED), RUN_TIME)
    return warehouse.observations.drop("revision", "year")


def bucketed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the observations table, upsert the feed in place, and return the updated table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    upsert.bucket_observations(warehouse)
    upsert.merge_feed(warehouse, warehouse.read(FEED), RUN_TIME)
    return warehouse.observations.drop("revision", "year")


def provider_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each request against its recorded responses and return its final outcome."""
    requests = fetch.recorded_requests(Snapshot(spark, data_dir).read(RESPONSES))
    responses = fetch.fetch(
        requests, RecordedTransport(), create_temp_folder(spark, "landing")
    )
    return responses.select(
        *fetch.REQUEST_KEY,
        col("attempt").alias("attempts"),
        "http_status",
        fetch.outcome().alias("outcome"),
        "body",
    )


def provider_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every recorded run from 2020 onwards and summarize the stored data per series code."""
    warehouse = create_temp_warehouse(spark, data_dir)
    runs = warehouse.read(RESPONSES)
    recordings = fetch.recorded_requests(runs)
    return sync.sync(
        warehouse,
        runs,
        RecordedTransport(),
        RUN_TIME,
        start=SYNC_START,
        recordings=recordings,
    ).details


def provider_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read recorded provider data as a table, pushing the date filter down to the requests."""
    source = ProviderSource(
        spark, create_temp_folder(spark, "requests"), RecordedTransport()
    )
    source.ask(fetch.recorded_requests(Snapshot(spark, data_dir).read(RESPONSES)))
    return (
        source.observations()
        .filter(col("observation_date") >= SYNC_START)
        .drop("run_id")
    )


def _parse_provider_responses(
    spark: SparkSession, data_dir: str, *providers: Provider
) -> DataFrame:
    responses = Snapshot(spark, data_dir).read(RESPONSES)
    return payloads.parse_responses(
        payloads.filter_by_providers(responses, providers), providers
    )


def fred_series_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract series metadata from each valid FRED metadata response."""
    return payloads.descriptions(_parse_provider_responses(spark, data_dir, FRED))


def valet_series_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract series metadata from each valid VALET metadata response."""
    return payloads.descriptions(_parse_provider_responses(spark, data_dir, VALET))


def fred_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid FRED response entries into typed rows without merging them."""
    return payloads.accepted_entries(_parse_provider_responses(spark, data_dir, FRED))


def valet_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid VALET response entries into typed rows without merging them."""
    return payloads.accepted_entries(_parse_provider_responses(spark, data_dir, VALET))


def standardize_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized frequency code for each valid metadata response."""
    metadata = payloads.descriptions(
        _parse_provider_responses(spark, data_dir, *PROVIDERS)
    )
    return metadata.select(
        "response_id", "source_name", "source_series_id", "frequency"
    )


def infer_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' stored units and the units inferred from its code."""
    inferred_units = codes.infer_units("source_series_id").alias("inferred_units")
    series = Snapshot(spark, data_dir).series
    return series.select("series_id", "source_series_id", "units", inferred_units)


def _register_provider_series(
    spark: SparkSession, data_dir: str, *providers: Provider
) -> DataFrame:
    warehouse = create_temp_warehouse(spark, data_dir)
    existing_series = warehouse.series.select("series_id", lit(False).alias("is_new"))
    ingest.register_only(warehouse, warehouse.read(RESPONSES), RUN_TIME, providers)
    return (
        payloads.filter_by_providers(warehouse.sourced_series, providers)
        .join(existing_series, "series_id", "left")
        .selectExpr(
            "source_name",
            "source_series_id",
            "series_id",
            "series_name",
            "series_description",
            "frequency",
            "units",
            "seasonal_adjustment",
            "geography",
            "is_active",
            "coalesce(is_new, true) AS is_new",
        )
    )


def register_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new series from both providers and return all their series."""
    return _register_provider_series(spark, data_dir, *PROVIDERS)


def register_fred_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new FRED series and return all FRED series."""
    return _register_provider_series(spark, data_dir, FRED).drop("source_name")


def register_valet_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new VALET series and return all VALET series."""
    return _register_provider_series(spark, data_dir, VALET).drop("source_name")


def _ingest_provider(
    spark: SparkSession, data_dir: str, provider: Provider
) -> DataFrame:
    warehouse = create_temp_warehouse(spark, data_dir)
    ingest.ingest_provider(warehouse, warehouse.read(RESPONSES), RUN_TIME, provider)
    series = warehouse.sourced_series.filter(col("source_name") == provider.name)
    return join_series_metadata(
        warehouse.observations, series, "source_series_id"
    ).select(
        "source_series_id", "observation_date", "value", "quality_flag", "updated_at"
    )


def ingest_fred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest FRED responses atomically per run and return all FRED observations."""
    return _ingest_provider(spark, data_dir, FRED)


def ingest_valet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest VALET responses, skipping invalid entries, and return all VALET observations."""
    return _ingest_provider(spark, data_dir, VALET)


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses and return the log entry for each run."""
    warehouse = create_temp_warehouse(spark, data_dir)
    return ingest.ingest(
        warehouse, warehouse.read(RESPONSES), RUN_TIME
    ).details.selectExpr(
        "bigint(run_key) AS run_id",
        "source_name",
        "series_count",
        "ingestion_start",
        "ingestion_end",
        "status",
        "records_inserted",
        "error_message",
    )


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses and aggregate the run log by source and status."""
    return (
        ingest_run_log(spark, data_dir)
        .groupBy("source_name", "status")
        .agg(
            count("*").alias("run_count"),
            F.sum("records_inserted").alias("records_inserted"),
        )
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed bodies and entries and return their locations and rejection reasons."""
    warehouse = create_temp_warehouse(spark, data_dir)
    ingest.quarantine(warehouse, _parse_provider_responses(spark, data_dir, *PROVIDERS))
    return warehouse.read(ingest.QUARANTINE).drop("fetched_at", "raw_text")


def bulk_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the series listed in the asset catalog and return the outcome for each."""
    warehouse = create_temp_warehouse(spark, data_dir)
    assets = warehouse.read(CATALOG_LINES)
    responses = warehouse.read(RESPONSES)
    return ingest.bulk_ingest(warehouse, assets, responses, RUN_TIME).details


def daily_update(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Ingest data from both providers, then count active series by freshness status."""
    warehouse = create_temp_warehouse(spark, data_dir)
    return ingest.daily_update(
        warehouse, warehouse.read(RESPONSES), RUN_TIME, as_of
    ).details


def ingest_to_views(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the views once and return their per-series results before and after a load."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(spark, create_temp_folder(spark, "warehouse"))
    setup.initialize(warehouse, RUN_TIME, seed=snapshot)
    sql.publish(warehouse, as_of)
    # Materialize this result now, because the load replaces its source files.
    before_load = materialize(
        spark.sql(_SERIES_IN_VIEWS_SQL, {"stage": "before"}), "before-load"
    )
    ingest.daily_update(warehouse, snapshot.read(RESPONSES), RUN_TIME, as_of)
    return before_load.union(spark.sql(_SERIES_IN_VIEWS_SQL, {"stage": "after"})).drop(
        "null_count"
    )


def assign_series_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new series, infer missing types from series codes, and return the stored types."""
    warehouse = create_temp_warehouse(spark, data_dir)
    ingest.register_only(warehouse, warehouse.read(RESPONSES), RUN_TIME)
    classified_series = enrich.assign_series_types(warehouse)
    return classified_series.select(
        "source_id", "source_series_id", "series_type", "action"
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each observation in the feed and return the revision history."""
    warehouse = create_temp_warehouse(spark, data_dir)
    return revisions.record_revisions(warehouse, warehouse.read(FEED))
