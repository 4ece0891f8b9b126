"""Continuous ingestion of provider responses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from macroloom.jobs.ingest import quarantine, register_series
from macroloom.jobs.run_log import RunLog
from macroloom.jobs.upsert import apply_changes
from macroloom.operators import ingestion
from macroloom.operators.merge import deduplicate_deliveries
from macroloom.operators.scaling.joins import split_key_join
from macroloom.schemas import RESPONSES, VALUE_TYPE, Table
from macroloom.session import limit_task_size
from macroloom.sources.payloads import (
    filter_by_providers,
    is_strict_provider,
    parse_responses,
)
from macroloom.sources.providers import PROVIDERS, Provider
from macroloom.sources.scratch import ScratchSpace
from macroloom.sources.warehouse import Warehouse
from macroloom.streaming.runner import StreamOptions, start_stream

JOB = "incremental_ingest"

# Observation responses buffered until a metadata response registers their series code.
PENDING_RESPONSES = Table(
    "waiting_responses",
    {
        "response_id": "bigint",
        "source_name": "string",
        "source_series_id": "string",
        "fetched_at": "timestamp",
        "accepted": f"array<struct<position:int,observation_date:date,value:{VALUE_TYPE}>>",
    },
    key=("response_id",),
)
# Dead-letter table of fully rejected responses, recorded so that their requests can be retried.
DROPPED_RESPONSES = Table(
    "dropped_responses",
    {
        "response_id": "bigint",
        "source_name": "string",
        "source_series_id": "string",
        "endpoint": "string",
        "http_status": "int",
        "fetched_at": "timestamp",
        "reason": "string",
        "bad_body": "string",
    },
    key=("response_id",),
)


def start_ingestion(
    warehouse: Warehouse,
    landing: str,
    options: StreamOptions = StreamOptions(),
    providers: Sequence[Provider] = PROVIDERS,
) -> StreamingQuery:
    """Start a stream that ingests provider responses, accepting revisions of any age."""

    def process_batch(responses: DataFrame, batch_key: str) -> None:
        ingest_batch(warehouse, responses, batch_key, options.clock(), providers)

    return start_stream(JOB, warehouse, landing, RESPONSES, process_batch, options)


def ingest_batch(
    warehouse: Warehouse,
    responses: DataFrame,
    batch_key: str,
    run_time: datetime,
    providers: Sequence[Provider] = PROVIDERS,
) -> None:
    """Ingest a micro-batch, validating responses independently and logging one run per source.

    For strict providers, one invalid entry rejects the entire response. Responses for an
    unregistered series code are buffered until the series is registered.
    """
    source_ids = ingestion.resolve_source_ids(
        warehouse.sources, (provider.name for provider in providers)
    )
    responses = filter_by_providers(responses, providers).withColumn(
        "run_key", lit(batch_key)
    )
    run_log = RunLog(warehouse, JOB, run_time)
    with (
        limit_task_size(responses.sparkSession),
        run_log.running(responses),
        ScratchSpace(warehouse.spark, JOB) as scratch,
    ):
        parsed_df, metrics = scratch.measured_table(
            parse_responses(responses, providers)
            .withColumn("reason", _get_drop_reason(providers))
            .withColumn("usable", isnull("reason")),
            entries=expr("coalesce(sum(accepted_count), 0)"),
        )
        quarantine(warehouse, parsed_df, providers)
        warehouse.append_new(
            DROPPED_RESPONSES, DROPPED_RESPONSES.conform(parsed_df.filter("NOT usable"))
        )
        metadata = parsed_df.filter("usable AND description IS NOT NULL")
        register_series(warehouse, metadata, source_ids, run_time)

        series = warehouse.series
        incoming_df = PENDING_RESPONSES.conform(
            parsed_df.filter("usable AND accepted_count > 0")
        )
        candidate_df = warehouse.read(PENDING_RESPONSES).union(incoming_df)
        deliveries = ingestion.deliveries(candidate_df, series, source_ids)
        with limit_task_size(deliveries.sparkSession, metrics["entries"]):
            apply_changes(
                warehouse, deduplicate_deliveries(deliveries), run_time, keep_newer=True
            )
        # Remove responses from the pending table only after their entries have been written.
        with_source_id_df = ingestion.with_source_id(candidate_df, source_ids)
        unregistered_df = split_key_join(
            with_source_id_df, series, ingestion.NATURAL_KEY, "response_id", "left_anti"
        )
        warehouse.replace(
            PENDING_RESPONSES, unregistered_df.dropDuplicates(["response_id"])
        )
        run_log.finish(_summarize_batch_outcomes(parsed_df))


def _get_drop_reason(providers: Sequence[Provider]) -> Column:
    return (
        when(~col("http_status").eqNullSafe(200), "request_failed")
        .when(~col("good"), "bad_body")
        .when(is_strict_provider(providers) & (col("rejected_count") > 0), "bad_entry")
        .when(isnotnull("description") & isnull("description.series_name"), "no_title")
    )


def _summarize_batch_outcomes(parsed_df: DataFrame) -> DataFrame:
    unusable_count = count_if(~col("usable"))
    return parsed_df.groupBy(ingestion.RUN_KEY).agg(
        F.max("fetched_at").alias("ingestion_end"),
        when(unusable_count == 0, "success").otherwise("partial").alias("status"),
        expr("sum(accepted_count + rejected_count) AS records_fetched"),
        expr("sum(if(usable, accepted_count, 0)) AS records_inserted"),
        expr("sum(rejected_count + if(usable, 0, accepted_count)) AS records_skipped"),
        when(
            unusable_count > 0, format_string("%d unusable responses", unusable_count)
        ).alias("error_message"),
    )
