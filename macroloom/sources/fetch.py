"""Fetch series in parallel on executors, with retries and a rate limit shared by all tasks."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from macroloom.schemas import RESPONSES
from macroloom.sources import parquet
from macroloom.sources.providers import (
    METADATA,
    OBSERVATIONS,
    PROVIDERS,
    Provider,
    Request,
)
from macroloom.sources.transports import Reply, Transport

REQUEST_KEY = ("run_id", "source_name", "source_series_id", "endpoint")
MAX_ATTEMPTS = 4
# Timeouts (None) and retryable HTTP status codes.
RETRY_STATUSES = (None, 429, 500, 502, 503, 504)
_RESPONSE_COLUMNS = "attempt int, http_status int, fetched_at timestamp, body string"
_RESPONSE_TYPES = (pa.int32(), pa.int32(), pa.timestamp("us", "UTC"), pa.string())
_ROWS_PER_BATCH = 128


class RateLimitedWorker:
    """Sends one task's requests sequentially, within that task's share of the rate limit.

    A worker also waits before its first request, so a task restarted after executor loss cannot
    cause a burst. Retries count against the rate limit like any other request.
    """

    def __init__(
        self,
        transport: Transport,
        per_minute: Mapping[str, int],
        clock: Callable[[], float] = time.monotonic,
        sleep: Callable[[float], None] = time.sleep,
    ) -> None:
        self._transport = transport
        self._per_minute = per_minute
        self._clock, self._sleep = clock, sleep
        self._opened = clock()
        self._last_sent: dict[str, float] = {}

    def _wait_for_turn(self, source: str, attempt: int) -> None:
        min_interval = 60 / self._per_minute.get(source, min(self._per_minute.values()))
        throttle_delay = (
            self._last_sent.get(source, self._opened) + min_interval - self._clock()
        )
        backoff = 2 ** (attempt - 2) if attempt > 1 else 0
        self._sleep(max(throttle_delay, 0) + backoff)
        self._last_sent[source] = self._clock()

    def fetch(self, row: Mapping[str, Any]) -> tuple[int, Reply]:
        """Send a request with retries, and return the attempt count and the last response."""
        request = Request(
            row["source_name"],
            row["source_series_id"],
            row["endpoint"],
            row.get("start_date"),
            row.get("end_date"),
        )
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if self._transport.is_live:
                self._wait_for_turn(request.source_name, attempt)
            response = self._transport.send(request, attempt, row)
            if response.status not in RETRY_STATUSES:
                break
        return attempt, response


def split_quota(
    providers: Sequence[Provider], num_workers: int
) -> tuple[int, dict[str, int]]:
    """Return the allowed worker count and each worker's requests per minute for each provider."""
    num_workers = min(num_workers, *(p.requests_per_minute for p in providers))
    return num_workers, {
        p.name: p.requests_per_minute // num_workers for p in providers
    }


def build_requests(series_df: DataFrame, run_id: int) -> DataFrame:
    """Build a metadata and an observations request for each (source_name, source_series_id) row.

    Optional `start_date` and `end_date` columns are passed through to the provider.
    """
    return series_df.withColumn("run_id", lit(run_id).cast("bigint")).withColumn(
        "endpoint", explode(lit([METADATA, OBSERVATIONS]))
    )


def recorded_requests(responses: DataFrame) -> DataFrame:
    """Rebuild past requests, each with its recorded responses for `RecordedTransport` to replay."""
    response = struct("http_status", "body", "fetched_at", "response_id")
    attempt_responses = [
        min_by(response, when(col("attempt") == attempt, col("response_id")))
        for attempt in range(1, MAX_ATTEMPTS + 1)
    ]
    return responses.groupBy(*REQUEST_KEY).agg(
        array(*attempt_responses).alias("recorded")
    )


def fetch(
    requests: DataFrame,
    transport: Transport,
    landing_dir: str,
    providers: Sequence[Provider] = PROVIDERS,
    num_workers: int = 6,
) -> DataFrame:
    """Send the requests, write their final responses under `landing_dir`, and read them back.

    Each call writes to a new subdirectory. Live requests run in up to `num_workers` tasks that
    split each provider's rate limit evenly, so speculative execution must be disabled for this
    job. Failed requests also produce a row.
    """
    num_workers, rate_limits = split_quota(providers, num_workers)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = RateLimitedWorker(transport, rate_limits)
        for batch in batches:
            for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
                yield _answer(worker, batch.slice(offset, _ROWS_PER_BATCH))

    if transport.is_live:
        requests = requests.repartition(num_workers, *REQUEST_KEY)
    key_ddl = ", ".join(f"{name} {RESPONSES.columns[name]}" for name in REQUEST_KEY)
    responses = requests.mapInArrow(
        fetch_partition, f"{key_ddl}, {_RESPONSE_COLUMNS}"
    ).withColumn("response_id", xxhash64(*REQUEST_KEY, "fetched_at"))
    output_dir = f"{landing_dir}/fetch-{uuid.uuid4().hex}"
    parquet.write(RESPONSES.conform(responses), output_dir)
    return requests.sparkSession.read.schema(RESPONSES.ddl).parquet(output_dir)


def _answer(worker: RateLimitedWorker, requests: pa.RecordBatch) -> pa.RecordBatch:
    results = []
    for row in requests.to_pylist():
        attempts, response = worker.fetch(row)
        results.append((attempts, response.status, datetime.now(UTC), response.body))
    columns = [
        pa.array(values, dtype) for values, dtype in zip(zip(*results), _RESPONSE_TYPES)
    ]
    return pa.record_batch(
        [*requests.select(REQUEST_KEY).columns, *columns],
        names=[*REQUEST_KEY, "attempt", "http_status", "fetched_at", "body"],
    )


def outcome() -> Column:
    """Classify `http_status` as 'ok', 'rate_limited' or 'error'."""
    status = col("http_status")
    return (
        when(status == 200, "ok").when(status == 429, "rate_limited").otherwise("error")
    )
