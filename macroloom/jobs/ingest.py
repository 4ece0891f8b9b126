"""Load landed provider responses: parse, validate, register, upsert and log.

All runs in a batch share one query plan. Response bodies are parsed once into a scratch table, and
runs are validated before loading, so a failed run writes no series or observations.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, struct, xxhash64

from macroloom.jobs.run_log import RunLog
from macroloom.jobs.upsert import apply_changes
from macroloom.operators import catalog, freshness, ingestion
from macroloom.operators.constraints import Unique, enforce_constraints
from macroloom.operators.merge import deduplicate_deliveries
from macroloom.operators.scaling.joins import broadcast_if_small, split_key_join
from macroloom.schemas import RESPONSES, SERIES, Table
from macroloom.session import limit_task_size
from macroloom.sources import payloads
from macroloom.sources.landing import read_landing
from macroloom.sources.providers import METADATA, PROVIDERS, Provider
from macroloom.sources.scratch import ScratchSpace
from macroloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

QUARANTINE = Table(
    "quarantine",
    {
        "response_id": "bigint",
        "position": "int",
        "source_name": "string",
        "source_series_id": "string",
        "fetched_at": "timestamp",
        "reason": "string",
        "raw_text": "string",
    },
    key=("response_id", "position"),
)
# Fully loaded runs. A run's digest changes if more of its responses arrive.
LOADED_RUNS = Table(
    "loaded_runs",
    {"source_name": "string", "run_id": "bigint", "digest": "bigint"},
    key=("source_name", "run_id", "digest"),
)


@dataclass(frozen=True)
class LoadReport:
    """Summary metrics for a load. `details` holds the job-specific results."""

    details: DataFrame
    runs: int
    failed_runs: int
    stored_entries: int
    skipped_entries: int

    @property
    def ok(self) -> bool:
        """True if no run failed."""
        return self.failed_runs == 0


def register_series(
    warehouse: Warehouse,
    metadata: DataFrame,
    ids: Mapping[str, int],
    run_time: datetime,
) -> None:
    """Append unregistered series from parsed metadata responses to the series table."""
    existing_series = warehouse.series
    with ScratchSpace(warehouse.spark, "new-series") as scratch:
        new_series = scratch.table(
            ingestion.new_series(metadata, existing_series, ids, run_time)
        )
        all_ids = existing_series.select("series_id").union(
            new_series.select("series_id")
        )
        enforce_constraints({SERIES.name: all_ids}, [Unique(SERIES.name, "series_id")])
        warehouse.append(SERIES, new_series)


def register_series_manually(
    warehouse: Warehouse, source_name: str, series: DataFrame, run_time: datetime
) -> None:
    """Register series from rows of source_series_id, series_name and any descriptive columns.

    Use this to supply attributes that providers omit, such as series_type or location.
    """
    fields = [name for name in series.columns if name != "source_series_id"]
    metadata = series.select(
        lit(source_name).alias("source_name"),
        "source_series_id",
        struct(*fields).alias("description"),
        lit(run_time).alias("fetched_at"),
        xxhash64(*fields).alias("response_id"),
    )
    ids = ingestion.resolve_source_ids(warehouse.sources, [source_name])
    register_series(warehouse, metadata, ids, run_time)


def quarantine(
    warehouse: Warehouse, parsed: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> None:
    """Write malformed response bodies and entries to the quarantine table with their raw text."""
    warehouse.append_new(QUARANTINE, payloads.rejected_entries(parsed, providers))


class _IngestBatch:
    """Parses, validates and loads a batch of responses that have a `run_key` column."""

    def __init__(
        self,
        warehouse: Warehouse,
        scratch: ScratchSpace,
        responses: DataFrame,
        providers: Sequence[Provider],
        start: date | None = None,
        end: date | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._providers = providers
        self._source_ids = ingestion.resolve_source_ids(
            warehouse.sources, (p.name for p in providers)
        )
        with limit_task_size(responses.sparkSession):
            self.parsed = scratch.table(
                payloads.parse_responses(responses, providers, start, end)
            )
        self.runs, self.counts = scratch.measured_table(
            ingestion.evaluate_runs(self.parsed, providers),
            runs=count("*"),
            failed_runs=expr("count_if(status = 'failed')"),
            stored_entries=expr("coalesce(sum(records_inserted), 0)"),
            skipped_entries=expr("coalesce(sum(records_skipped), 0)"),
        )

    def register(self, run_time: datetime) -> None:
        """Register new series from the runs that did not fail."""
        metadata = ingestion.filter_loadable_metadata(self.parsed, self.runs)
        register_series(self._warehouse, metadata, self._source_ids, run_time)

    def store(self, log: RunLog) -> None:
        """Write the batch, logging outcomes last so no run is marked complete prematurely."""
        quarantine(self._warehouse, self.parsed, self._providers)
        self.register(log.run_time)
        loadable = ingestion.filter_loadable_observations(self.parsed, self.runs)
        deliveries = ingestion.deliveries(
            loadable, self._warehouse.series, self._source_ids
        )
        with limit_task_size(deliveries.sparkSession, self.counts["stored_entries"]):
            apply_changes(
                self._warehouse, deduplicate_deliveries(deliveries), log.run_time
            )
        log.finish(self.runs)
        logger.info("%s finished: %s", log.job, self.counts)


def _with_run_key(responses: DataFrame) -> DataFrame:
    return responses.withColumn("run_key", col("run_id").cast("string"))


def _compute_run_digests(responses: DataFrame) -> DataFrame:
    response_ids = responses.select("source_name", "run_id", "response_id").distinct()
    digest = bit_xor(xxhash64("response_id")).alias("digest")
    return response_ids.groupBy("source_name", "run_id").agg(digest)


def mark_loaded(warehouse: Warehouse, responses: DataFrame) -> None:
    """Mark the runs as finished, recording a digest of each run's exact set of responses."""
    warehouse.append_new(LOADED_RUNS, _compute_run_digests(responses))


def get_unloaded_responses(
    warehouse: Warehouse, responses: DataFrame, reopen: bool = True
) -> DataFrame:
    """Return the responses of new and unfinished runs.

    If `reopen` is true, also include finished runs that have since received more responses.

    Pending runs are identified without reading response bodies. Their id range then filters the
    scan, so files that contain only older runs are skipped.
    """
    if not warehouse.holds(LOADED_RUNS):
        return responses
    join_keys = ["source_name", "run_id"]
    landed_runs = (
        _compute_run_digests(responses)
        if reopen
        else responses.select(join_keys).distinct()
    )
    unloaded_runs = landed_runs.join(
        warehouse.read(LOADED_RUNS), landed_runs.columns, "left_anti"
    )
    pending_runs, id_bounds = ScratchSpace(
        warehouse.spark, "pending-runs"
    ).measured_table(unloaded_runs, first=F.min("run_id"), last=F.max("run_id"))
    in_range = responses.filter(
        col("run_id").between(id_bounds["first"], id_bounds["last"])
    )
    return in_range.join(broadcast_if_small(pending_runs), join_keys, "left_semi")


def ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    run_time: datetime,
    *,
    providers: Sequence[Provider] = PROVIDERS,
    codes: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> LoadReport:
    """Load responses by run, optionally filtered by series code and an inclusive date range.

    Runs from sources not in `providers` are logged as failed. The report's `details` holds the log
    entries for this batch's runs.
    """
    if codes is not None:
        responses = responses.filter(col("source_series_id").isin(*codes))
    responses = _with_run_key(responses)
    log = RunLog(warehouse, "ingest", run_time)
    with log.running(responses), ScratchSpace(warehouse.spark, "ingest") as scratch:
        batch = _IngestBatch(warehouse, scratch, responses, providers, start, end)
        batch.store(log)
        if codes is None and start is None and end is None:
            mark_loaded(warehouse, batch.parsed)
    return LoadReport(log.runs(responses), **batch.counts)


def ingest_provider(
    warehouse: Warehouse,
    responses: DataFrame,
    run_time: datetime,
    provider: Provider,
    codes: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> LoadReport:
    """Run `ingest` on one provider's responses, ignoring all others."""
    filtered = payloads.filter_by_providers(responses, [provider])
    return ingest(
        warehouse,
        filtered,
        run_time,
        providers=[provider],
        codes=codes,
        start=start,
        end=end,
    )


def register_only(
    warehouse: Warehouse,
    responses: DataFrame,
    run_time: datetime,
    providers: Sequence[Provider] = PROVIDERS,
) -> None:
    """Register the same series as `ingest`, without loading their observations."""
    # Read observations only for strict providers, where an invalid one fails the whole run.
    is_required = (col("endpoint") == METADATA) | payloads.is_strict_provider(providers)
    filtered = _with_run_key(
        payloads.filter_by_providers(responses, providers).filter(is_required)
    )
    with ScratchSpace(warehouse.spark, "register") as scratch:
        _IngestBatch(warehouse, scratch, filtered, providers).register(run_time)


def load_new_runs(warehouse: Warehouse, landing: str, run_time: datetime) -> LoadReport:
    """Load all runs in a landing folder that are not marked as finished, regardless of age.

    Finished runs, including partial and failed ones, are never parsed again, so they cannot
    overwrite a later correction. Runs from an interrupted load count as unfinished.
    """
    responses = read_landing(warehouse.spark, landing, RESPONSES)
    return ingest(
        warehouse, get_unloaded_responses(warehouse, responses, reopen=False), run_time
    )


def daily_update(
    warehouse: Warehouse, responses: DataFrame, run_time: datetime, as_of: date
) -> LoadReport:
    """Load pending runs from all providers, then count active series by freshness status.

    Runs that were fully loaded or failed validation are not reprocessed, so they cannot overwrite
    a later correction. Failed runs do not block the others. The report's `ok` is false if any run
    in this batch failed; its `details` always holds the freshness summary.
    """
    report = ingest(warehouse, get_unloaded_responses(warehouse, responses), run_time)
    if not report.ok:
        logger.warning(
            "the daily update failed in %d of %d runs", report.failed_runs, report.runs
        )
    summary = freshness.summarize_by_status(
        warehouse.observations, warehouse.sourced_series, as_of
    )
    return replace(report, details=summary)


def bulk_ingest(
    warehouse: Warehouse,
    assets: DataFrame,
    responses: DataFrame,
    run_time: datetime,
    providers: Sequence[Provider] = PROVIDERS,
) -> LoadReport:
    """Load each series requested in the asset catalog as a separate run.

    The report's `details` holds the outcome of every requested series.
    """
    join_keys = ["source_name", "source_series_id"]
    requested = payloads.filter_by_providers(
        catalog.get_requested_series(assets), providers
    )
    matched = split_key_join(
        responses, requested, join_keys, "response_id", "left_semi"
    ).withColumn("run_key", col("source_series_id"))
    log = RunLog(warehouse, "bulk_ingest", run_time)
    with log.running(matched), ScratchSpace(warehouse.spark, "bulk-ingest") as scratch:
        batch = _IngestBatch(warehouse, scratch, matched, providers)
        batch.store(log)
        outcomes = warehouse.save(
            "bulk_ingest_outcomes",
            ingestion.summarize_series_outcomes(requested, batch.parsed, batch.runs),
        )
    report = LoadReport(outcomes, **batch.counts)
    if not report.ok:
        logger.warning(
            "%d of %d series failed to load", report.failed_runs, report.runs
        )
    totals = freshness.totals(warehouse.observations).first()
    logger.info("the warehouse now holds %d series with %d observations", *totals)
    return report
