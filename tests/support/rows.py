"""Helpers for building small test DataFrames. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroloom import schemas
from macroloom.schemas import Table

TODAY = date(2025, 6, 30)
NOW = datetime(2025, 7, 1, tzinfo=UTC)
SOURCE_IDS = {"FRED": 1, "VALET": 2}


def day(text: str | date | None) -> date | None:
    """Parse an ISO date string, returning dates and None unchanged."""
    return date.fromisoformat(text) if isinstance(text, str) else text


def number(value: object) -> Decimal | None:
    """Convert an observation value to Decimal, preserving None."""
    return None if value is None else Decimal(str(value))


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(
    spark: SparkSession, table_def: Table, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame with the schema of the given table."""
    return make_df(spark, table_def.ddl, rows)


def observations(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an observations DataFrame from (series_id, date, value) tuples."""
    records = [
        (series_id, day(obs_date), number(value)) for series_id, obs_date, value in rows
    ]
    return table(spark, schemas.OBSERVATIONS, records)


def series(spark: SparkSession, *rows: Mapping | str) -> DataFrame:
    """Build series with `source_name` from dicts or codes, by default active with IDs from 1."""
    records = []
    for series_id, row in enumerate(rows, start=1):
        fields = {"source_series_id": row} if isinstance(row, str) else dict(row)
        code = fields.setdefault("source_series_id", f"S{series_id}")
        source = fields.setdefault(
            "source_name", "VALET" if code.startswith("FX") else "FRED"
        )
        defaults = {"series_id": series_id, "series_name": code, "is_active": True}
        records.append({**defaults, "source_id": SOURCE_IDS.get(source), **fields})
    return make_df(spark, f"{schemas.SERIES.ddl}, source_name string", records)


def feed(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build feed rows from (feed_id, series_id, date, value, fetch time in minutes after NOW)."""
    records = [
        (
            feed_id,
            series_id,
            day(obs_date),
            number(value),
            None,
            NOW + timedelta(minutes=offset),
        )
        for feed_id, series_id, obs_date, value, offset in rows
    ]
    return table(spark, schemas.FEED, records)


def links(spark: SparkSession, link_type: str, rows: Iterable[tuple]) -> DataFrame:
    """Build links of one type from (source, target, weight); weight sets strength and correlation."""
    records = [
        (i, src, dst, link_type, weight, None, weight)
        for i, (src, dst, weight) in enumerate(rows)
    ]
    return table(spark, schemas.LINKS, records)


def make_response(
    response_id: int,
    source: str,
    code: str,
    endpoint: str,
    body: object,
    **overrides: object,
) -> dict:
    """Build a provider response record. `fetched_at` increases with `response_id`."""
    return {
        "response_id": response_id,
        "run_id": 1,
        "source_name": source,
        "source_series_id": code,
        "endpoint": endpoint,
        "attempt": 1,
        "http_status": 200,
        "fetched_at": NOW - timedelta(days=1) + timedelta(seconds=response_id),
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **overrides,
    }


def metadata(
    response_id: int, source: str, code: str, title: str | None = "Title", **overrides
) -> dict:
    """Build a metadata response compatible with both providers' parsers."""
    body = {"seriess": [{"title": title}], "seriesDetail": {code: {"label": title}}}
    return make_response(response_id, source, code, "metadata", body, **overrides)


def values(
    response_id: int, source: str, code: str, entries: Iterable[tuple], **overrides
) -> dict:
    """Build an observations response from (date string, value string) tuples."""
    if source == "FRED":
        records = [{"date": obs_date, "value": value} for obs_date, value in entries]
    else:
        records = [{"d": obs_date, code: {"v": value}} for obs_date, value in entries]
    return make_response(
        response_id,
        source,
        code,
        "observations",
        {"observations": records},
        **overrides,
    )


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns (all by default) as sorted tuples, nulls first, preserving time zones."""
    arrow_table = (rows.select(*columns) if columns else rows).toArrow()
    records = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_as_dict(rows: DataFrame, key_column: str, value: str) -> dict:
    """Collect a key column and a value column into a dict."""
    return dict(collect_sorted_tuples(rows, key_column, value))
