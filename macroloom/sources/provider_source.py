"""A Spark data source for batch and streaming reads from the provider APIs.

Requests are queued as numbered batches in a shared directory. A batch read fetches all of them,
and a streaming offset is the number of batches processed so far. Tasks read and send the requests
themselves, so neither requests nor responses are funneled through a single process.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from itertools import islice
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroloom.functions.numbers import parse_value
from macroloom.schemas import RESPONSES
from macroloom.sources import files, parquet, task_files
from macroloom.sources.fetch import REQUEST_KEY, RateLimitedWorker, split_quota
from macroloom.sources.providers import METADATA, OBSERVATIONS, PROVIDERS, Provider
from macroloom.sources.transports import Transport

_ENTRY_COLUMNS = """response_id bigint, run_id bigint, source_name string, source_series_id string,
    fetched_at timestamp, position int, observation_date date, value string"""
_RUN_SERIES_KEY = REQUEST_KEY[:-1]
_REQUESTS_PER_BATCH = 128
_DATE_PATTERN = re.compile(r"(\d{4})-(\d\d?)-(\d\d?)", re.ASCII)
# Per filter type, the offsets in days from its date to the inclusive lower and upper bounds.
_FILTER_BOUND_OFFSETS = {
    datasource.EqualTo: (0, 0),
    datasource.GreaterThan: (1, None),
    datasource.GreaterThanOrEqual: (0, None),
    datasource.LessThan: (None, -1),
    datasource.LessThanOrEqual: (None, 0),
}


class ProviderSource:
    """A data source that fetches the requests in `queue`, registered in the session as `name`.

    Every read resends the requests. Live requests run in `lanes` tasks that split each provider's
    rate limit evenly, so run one read at a time, with speculative execution disabled.
    """

    def __init__(
        self,
        spark: SparkSession,
        queue: str,
        transport: Transport,
        providers: Sequence[Provider] = PROVIDERS,
        lanes: int = 6,
    ) -> None:
        self.name = f"providers_{uuid.uuid4().hex}"
        self._spark = spark
        self._queue = files.qualify_path(spark, queue)
        by_name = {provider.name: provider for provider in providers}
        config = _SourceConfig(
            self._queue, transport, by_name, *split_quota(providers, lanes)
        )
        spark.dataSource.register(_make_data_source_class(self.name, config))

    def ask(self, requests: DataFrame) -> None:
        """Enqueue a batch of requests from `fetch.build_requests`. The queue is single-writer.

        An observations request with `needs_metadata` set is only sent if the same batch received a
        valid metadata response for its run and series. All other columns go to the transport.
        """
        batch_id = f"{len(_list_complete_batches(self._queue)):09d}-{uuid.uuid4().hex}"
        df = requests.withColumn("lane_key", xxhash64(*_RUN_SERIES_KEY)).repartition(
            "lane_key"
        )
        parquet.write(
            df.sortWithinPartitions(*REQUEST_KEY), f"{self._queue}/requests/{batch_id}"
        )
        files.write_text(self._spark, f"{self._queue}/complete/{batch_id}", "")

    def responses(
        self,
        start: date | None = None,
        end: date | None = None,
        streaming: bool = False,
    ) -> DataFrame:
        """Return the final attempt of every request, including failures.

        `start` and `end` are inclusive and narrow each request's own date range.
        """
        return self._load("responses", start, end, streaming)

    def observations(
        self,
        start: date | None = None,
        end: date | None = None,
        streaming: bool = False,
    ) -> DataFrame:
        """Return every parseable entry in the date range, with its `observation_date` and `value`.

        Batch reads also push date filters down to the requests. This requires
        `spark.sql.python.filterPushdown.enabled`, which this method enables on the session. Spark
        keeps one set of pushed filters per call, so a query that reads the source twice with
        different filters must call this twice.
        """
        self._spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        # Always push a filter: a query with none would inherit the previous query's filters.
        entries = self._load("entries", start, end, streaming).where(
            "observation_date IS NOT NULL"
        )
        return entries.withColumn("value", parse_value("value")).where(
            "value IS NOT NULL"
        )

    def _load(
        self, row_type: str, start: date | None, end: date | None, streaming: bool
    ) -> DataFrame:
        bounds = {
            name: str(day) for name, day in (("start", start), ("end", end)) if day
        }
        reader = self._spark.readStream if streaming else self._spark.read
        return reader.format(self.name).options(rows=row_type, **bounds).load()


@dataclass(frozen=True)
class _SourceConfig:
    queue: str
    transport: Transport
    providers: Mapping[str, Provider]
    lanes: int
    per_minute: Mapping[str, int]


@dataclass
class _RequestPartition(datasource.InputPartition):
    """One task's input: the requests in `paths` where `lane_key % lanes == lane`."""

    paths: Sequence[str]
    lane: int = 0
    lanes: int = 1


def _make_data_source_class(
    name: str, config: _SourceConfig
) -> type[datasource.DataSource]:
    class ProviderDataSource(datasource.DataSource):
        """Supported options: `rows` ('responses' or 'entries'), `start` and `end`."""

        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return (
                _ENTRY_COLUMNS
                if self.options.get("rows") == "entries"
                else RESPONSES.ddl
            )

        def reader(self, schema: StructType) -> datasource.DataSourceReader:
            delegate = _ResponseReader(config, self.options, schema)
            return (
                _PushdownReader(delegate)
                if delegate.by_entry
                else _BatchReader(delegate)
            )

        def streamReader(self, schema: StructType) -> datasource.DataSourceStreamReader:
            return _StreamReader(_ResponseReader(config, self.options, schema))

    return ProviderDataSource


class _ResponseReader:
    """Partition planning and fetch logic shared by the batch and streaming readers."""

    def __init__(
        self, config: _SourceConfig, options: Mapping[str, str], schema: StructType
    ) -> None:
        self.setup = config
        self._schema = to_arrow_schema(schema)
        self.by_entry = options.get("rows") == "entries"
        self.start = date.fromisoformat(options.get("start", str(date.min)))
        self.end = date.fromisoformat(options.get("end", str(date.max)))

    def shares(self, batches: Sequence[str]) -> list[_RequestPartition]:
        """Plan one partition per rate-limited worker, or one per file if no rate limit applies."""
        folders = (f"{self.setup.queue}/requests/{batch}" for batch in batches)
        paths = [
            f"{folder}/{name}"
            for folder in folders
            for name in task_files.list_folder(folder)
        ]
        paths = [path for path in paths if path.endswith(".parquet")]
        if self.setup.transport.is_live:
            return [
                _RequestPartition(paths, index, self.setup.lanes)
                for index in range(self.setup.lanes)
            ]
        return [_RequestPartition([path]) for path in paths] or [_RequestPartition([])]

    def read(self, partition: _RequestPartition) -> Iterator[pa.RecordBatch]:
        """Read a partition as Arrow batches, buffering only a few responses at a time."""
        responses = self._responses(partition)
        if self.by_entry:
            chunks = (list(self._entries(response)) for response in responses)
        else:
            chunks = iter(lambda: list(islice(responses, _REQUESTS_PER_BATCH)), [])
        return (
            pa.RecordBatch.from_pylist(rows, self._schema) for rows in chunks if rows
        )

    def _requests(self, partition: _RequestPartition) -> Iterator[dict[str, Any]]:
        for path in partition.paths:
            with task_files.open_file(path) as file:
                for batch in pq.ParquetFile(file).iter_batches(_REQUESTS_PER_BATCH):
                    in_partition = (
                        batch["lane_key"].to_numpy() % partition.lanes == partition.lane
                    )
                    yield from batch.filter(in_partition).to_pylist()

    def _responses(self, partition: _RequestPartition) -> Iterator[dict[str, Any]]:
        """Fetch a partition's requests, which must be grouped by series with metadata first."""
        worker = RateLimitedWorker(self.setup.transport, self.setup.per_minute)
        last_metadata_key = None
        for request in self._requests(partition):
            series_key = [request[name] for name in _RUN_SERIES_KEY]
            start = max(self.start, request.get("start_date") or date.min)
            end = min(self.end, request.get("end_date") or date.max)
            missing_metadata = (
                request.get("needs_metadata") and last_metadata_key != series_key
            )
            if request["endpoint"] == OBSERVATIONS and (
                missing_metadata or start > end
            ):
                continue
            request["start_date"] = None if start == date.min else start
            request["end_date"] = None if end == date.max else end
            attempt, reply = worker.fetch(request)
            fetched_at = reply.fetched_at or datetime.now(UTC)
            generated_id = _stable_hash(*series_key, request["endpoint"], fetched_at)
            response = request | {
                "response_id": (
                    generated_id if reply.response_id is None else reply.response_id
                ),
                "attempt": attempt,
                "http_status": reply.status,
                "fetched_at": fetched_at,
                "body": reply.body,
            }
            if (
                request["endpoint"] == METADATA
                and _parse_document(response) is not None
            ):
                last_metadata_key = series_key
            yield response

    def _entries(self, response: Mapping[str, Any]) -> Iterator[dict[str, Any]]:
        provider = self.setup.providers.get(response["source_name"])
        if not provider or response["endpoint"] != OBSERVATIONS:
            return
        start = response["start_date"] or date.min
        end = response["end_date"] or date.max
        entries = provider.plain_entries(
            _parse_document(response) or {}, response["source_series_id"]
        )
        for position, (date_text, value) in enumerate(entries, start=1):
            if (
                isinstance(value, str)
                and (day := _day(date_text))
                and start <= day <= end
            ):
                yield {
                    **response,
                    "position": position,
                    "observation_date": day,
                    "value": value,
                }


class _BatchReader(datasource.DataSourceReader):
    def __init__(self, response_reader: _ResponseReader) -> None:
        self._answers = response_reader

    def partitions(self) -> list[_RequestPartition]:
        return self._answers.shares(_list_complete_batches(self._answers.setup.queue))

    def read(self, partition: _RequestPartition) -> Iterator[pa.RecordBatch]:
        return self._answers.read(partition)


class _PushdownReader(_BatchReader):
    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        """Narrow the date range using `observation_date` filters. Spark reapplies all filters."""
        for predicate in filters:
            if type(predicate) in _FILTER_BOUND_OFFSETS and predicate.attribute == (
                "observation_date",
            ):
                start_offset, end_offset = _FILTER_BOUND_OFFSETS[type(predicate)]
                with suppress(OverflowError):
                    if start_offset is not None:
                        lower_bound = predicate.value + timedelta(start_offset)
                        self._answers.start = max(self._answers.start, lower_bound)
                    if end_offset is not None:
                        self._answers.end = min(
                            self._answers.end, predicate.value + timedelta(end_offset)
                        )
        return filters


class _StreamReader(datasource.DataSourceStreamReader):
    def __init__(self, response_reader: _ResponseReader) -> None:
        self._answers = response_reader

    def initialOffset(self) -> dict:
        return {"batches": 0}

    def latestOffset(self) -> dict:
        return {"batches": len(_list_complete_batches(self._answers.setup.queue))}

    def partitions(self, start: dict, end: dict) -> list[_RequestPartition]:
        batches = _list_complete_batches(self._answers.setup.queue)
        return self._answers.shares(batches[start["batches"] : end["batches"]])

    def read(self, partition: _RequestPartition) -> Iterator[pa.RecordBatch]:
        return self._answers.read(partition)


def _list_complete_batches(queue: str) -> list[str]:
    return [
        name
        for name in task_files.list_folder(f"{queue}/complete")
        if name[0].isdigit()
    ]


def _stable_hash(*values: object) -> int:
    digest = hashlib.blake2b(
        repr(list(map(str, values))).encode(), digest_size=8
    ).digest()
    return int.from_bytes(digest, signed=True)


def _parse_document(response: Mapping[str, Any]) -> dict | None:
    """Parse a successful response as a JSON object, or return None.

    Numbers are kept as strings. NaN is rejected as invalid JSON.
    """
    if response["http_status"] == 200 and response["body"]:
        with suppress(ValueError, RecursionError):
            parsed = json.loads(
                response["body"], parse_int=str, parse_float=str, parse_constant=int
            )
            return parsed if isinstance(parsed, dict) else None
    return None


def _day(text: object) -> date | None:
    if match := isinstance(text, str) and _DATE_PATTERN.fullmatch(text):
        with suppress(ValueError):
            return date(*map(int, match.groups()))
    return None
