"""Parse raw provider responses into typed rows. Malformed payloads never fail the job."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    isnotnull,
    lit,
    octet_length,
    regexp_replace,
    struct,
    transform,
    try_parse_json,
    when,
    zeroifnull,
)

from macroloom.functions.columns import map_lookup
from macroloom.functions.dates import parse_date
from macroloom.functions.numbers import parse_value
from macroloom.sources.providers import METADATA, OBSERVATIONS, PROVIDERS, Provider

_TASK_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 128
_ACCEPTED_ENTRIES_SQL = """transform(
    filter(entries, e -> e.observation_date IS NOT NULL AND e.value IS NOT NULL),
    e -> struct(e.position, e.observation_date, e.value))"""
_REJECTED_ENTRIES_SQL = """transform(
    filter(entries, e -> NOT e.is_gap AND (e.observation_date IS NULL OR e.value IS NULL)),
    e -> struct(
        e.position,
        if(e.observation_date IS NULL, 'bad_date', 'bad_value') AS reason,
        to_json(variant_get(document, entries_path || '[' || (e.position - 1) || ']'))
            AS raw_text))"""
# Match an unquoted JSON number that exceeds double precision, and the text up to the next one.
_MANY_DIGITS_PATTERN = r"[\d.]{16}"
_LONG_NUMBER_PATTERN = (
    rf"(?<=[:,\[\s])(?=-?{_MANY_DIGITS_PATTERN})"
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
)
_NEXT_LONG_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER_PATTERN})[^"])*+)({_LONG_NUMBER_PATTERN})'


def parse_responses(
    responses: DataFrame,
    providers: Sequence[Provider] = PROVIDERS,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Deduplicate and parse responses, replacing `body` with the following columns.

    - `good`: whether the status is 200 and the body is a JSON object.
    - `description`: the series metadata from a valid metadata response.
    - `accepted`: the (position, observation_date, value) of each valid entry.
    - `rejected`: the (position, reason, raw_text) of each malformed entry.
    - `accepted_count` and `rejected_count`.
    - `bad_body`: the raw body, if the status is 200 but `good` is false.

    Entries dated outside the optional, inclusive `start` and `end` bounds are dropped. For
    duplicate JSON keys the last value is used; this requires a session setting, which is enabled
    here. The call eagerly scans the responses once to determine the partition count.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    code = col("source_series_id")
    endpoint = col("endpoint")
    is_valid = isnotnull("document")
    description = _parse_by_provider(
        providers, lambda provider, body: provider.describe(body, code)
    )
    raw_entries = _parse_by_provider(
        providers, lambda provider, body: provider.entries(body, code)
    )
    parsed_columns = {
        "good": is_valid,
        "description": when(is_valid & (endpoint == METADATA), description),
        "entries": when(
            is_valid & (endpoint == OBSERVATIONS),
            _cast_entries(raw_entries, start, end),
        ),
        "entries_path": map_lookup(
            "source_name", {p.name: p.entries_path for p in providers}
        ),
        "bad_body": when((col("http_status") == 200) & ~is_valid, col("body")),
    }
    return (
        _with_document(_deduplicate_and_repartition(responses))
        .withColumns(parsed_columns)
        .selectExpr(
            "*",
            f"{_ACCEPTED_ENTRIES_SQL} AS accepted",
            f"{_REJECTED_ENTRIES_SQL} AS rejected",
        )
        .selectExpr(
            "* EXCEPT (body, document, entries, entries_path)",
            "coalesce(array_size(accepted), 0) AS accepted_count",
            "coalesce(array_size(rejected), 0) AS rejected_count",
        )
    )


def _deduplicate_and_repartition(responses: DataFrame) -> DataFrame:
    """Deduplicate by `response_id`, with enough partitions for the data and at least one per core.

    Bodies compress so well that file size is a poor estimate, so they are measured directly.
    Deduplication sorts the bodies, so it runs after repartitioning. Only skewed keys that exceed
    the target partition size are deduplicated first, and there are fewer of those than partitions.
    """
    key, size = col("response_id"), col("size")
    row_bytes = zeroifnull(octet_length("body")) + _ROW_OVERHEAD_BYTES
    total_bytes, skewed_keys = (
        responses.groupBy(key)
        .agg(F.sum(row_bytes).alias("size"))
        .agg(zeroifnull(F.sum(size)), collect_list(when(size > _TASK_BYTES, key)))
        .first()
    )
    if skewed_keys:
        deduplicated_df = responses.filter(key.isin(skewed_keys)).dropDuplicates(
            ["response_id"]
        )
        responses = responses.filter(key.isNull() | ~key.isin(skewed_keys)).union(
            deduplicated_df
        )
    cores = responses.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(cores, math.ceil(total_bytes / _TASK_BYTES))
    return responses.repartition(num_partitions, key).dropDuplicates(["response_id"])


def _with_document(responses: DataFrame) -> DataFrame:
    """Parse the body into a `document` variant if the status is 200 and it is a single JSON object.

    Spark's parser ignores trailing content after a complete value. To reject such bodies, the body
    is wrapped in an array with a trailing sentinel element, which must also be parsed.
    High-precision numbers are quoted first, because the parser would round them to doubles.
    """
    body = col("body")
    may_be_object = (col("http_status") == 200) & body.rlike(r"\A\s*\{")
    quoted = regexp_replace(body, _NEXT_LONG_NUMBER_PATTERN, '$1"$2"')
    lossless = when(body.rlike(_MANY_DIGITS_PATTERN), quoted).otherwise(body)
    wrapped = try_parse_json(concat(lit("["), lossless, lit(",0]"))).try_cast(
        "array<variant>"
    )
    return responses.withColumn("document", when(may_be_object, wrapped)).withColumn(
        "document", expr("if(size(document) = 2, document[0], NULL)")
    )


def _parse_by_provider(
    providers: Sequence[Provider], parse: Callable[[Provider, Column], Column]
) -> Column:
    """Cast each row's document to its provider's `body_type` and apply `parse` to it."""
    branches = []
    for provider in providers:
        body = col("document").try_cast(provider.body_type)
        branches.append(
            when(col("source_name") == provider.name, parse(provider, body))
        )
    return coalesce(*branches)


def _cast_entries(raw_entries: Column, start: date | None, end: date | None) -> Column:
    def cast_entry(entry: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("position"),
            parse_date(entry["date_text"]).alias("observation_date"),
            parse_value(entry["value_text"]).alias("value"),
            entry["is_gap"].alias("is_gap"),
        )

    def in_date_range(entry: Column) -> Column:
        entry_date = entry["observation_date"]
        return entry_date.isNull() | entry_date.between(
            start or entry_date, end or entry_date
        )

    entries = transform(raw_entries, cast_entry)
    return F.filter(entries, in_date_range) if start or end else entries


def filter_by_providers(rows: DataFrame, providers: Sequence[Provider]) -> DataFrame:
    """Return the rows whose `source_name` matches one of the providers."""
    return rows.filter(
        col("source_name").isin([provider.name for provider in providers])
    )


def is_strict_provider(providers: Sequence[Provider]) -> Column:
    """Return a predicate for rows whose provider rejects the whole load if any entry is invalid."""
    return col("source_name").isin(
        [provider.name for provider in providers if provider.strict]
    )


def descriptions(parsed_df: DataFrame) -> DataFrame:
    """Return one row per valid metadata response, with the series' fields as columns."""
    description_array = when(isnotnull("description"), array("description"))
    return _explode_items(
        parsed_df.filter(col("endpoint") == METADATA), description_array
    )


def accepted_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per valid entry, with its position, date and value."""
    return _explode_items(
        parsed_df.filter(col("endpoint") == OBSERVATIONS), col("accepted")
    )


def rejected_entries(
    parsed_df: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> DataFrame:
    """Return one row per malformed entry, and one at position 0 per malformed observations body."""
    bad_body = expr(
        "array(struct(0 AS position, 'bad_body' AS reason, bad_body AS raw_text))"
    )
    http_ok_df = filter_by_providers(parsed_df, providers).filter(
        (col("endpoint") == OBSERVATIONS) & (col("http_status") == 200)
    )
    return _explode_items(
        http_ok_df, when(col("good"), col("rejected")).otherwise(bad_body)
    )


def _explode_items(parsed_df: DataFrame, items: Column) -> DataFrame:
    """Return one row per item. A plain `explode` would add a filter that reparses each body."""
    lineage_columns = ["response_id", "source_name", "source_series_id", "fetched_at"]
    return (
        parsed_df.select(*lineage_columns, explode_outer(items).alias("item"))
        .filter("item IS NOT NULL")
        .select(*lineage_columns, "item.*")
    )
