"""Validation of parsed responses to determine which records can be loaded.

A run is the set of responses that share a `source_name` and a `run_key`. Runs are evaluated by
aggregating first per series code and then per run, which scales to runs of any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    format_string,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from macroloom.errors import UnknownSourceError
from macroloom.functions.columns import map_lookup
from macroloom.operators.merge import revision
from macroloom.operators.scaling.joins import split_key_join
from macroloom.operators.scaling.ranking import assign_surrogate_ids
from macroloom.sources.payloads import is_strict_provider
from macroloom.sources.providers import METADATA, OBSERVATIONS, Provider

RUN_KEY = ["source_name", "run_key"]
RUN_SERIES_KEY = [*RUN_KEY, "source_series_id"]
NATURAL_KEY = ["source_id", "source_series_id"]


def resolve_source_ids(sources: DataFrame, names: Iterable[str]) -> dict[str, int]:
    """Map source names to ids. Raise `UnknownSourceError` if any name is not registered."""
    names = list(names)
    matched = sources.filter(col("source_name").isin(names)).select(
        "source_name", "source_id"
    )
    source_ids = dict(sorted(matched.collect(), reverse=True))
    if missing := sorted(set(names) - source_ids.keys()):
        raise UnknownSourceError(
            f"not registered as a data source: {', '.join(missing)}"
        )
    return source_ids


def evaluate_runs(parsed: DataFrame, providers: Sequence[Provider]) -> DataFrame:
    """Compute each run's counts, `status` and `error_message` for the ingestion log.

    A series is loaded if its run has valid metadata for it. A run fails and stores nothing if its
    source is unknown, it has no valid metadata, a description has no name, or a strict provider
    sent an invalid entry for a loaded series. It is partial if any series lacks a valid response.
    """
    series_stats = parsed.groupBy(RUN_SERIES_KEY).agg(
        bool_or(col("good") & (col("endpoint") == METADATA)).alias("loaded"),
        bool_or(col("good") & (col("endpoint") == OBSERVATIONS)).alias("answered"),
        expr(
            "bool_or(description IS NOT NULL AND description.series_name IS NULL) AS unnamed"
        ),
        F.sum("accepted_count").alias("accepted"),
        F.sum("rejected_count").alias("rejected"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    run_stats = series_stats.groupBy(RUN_KEY).agg(
        count("*").alias("series_count"),
        F.min("first_fetch").alias("ingestion_start"),
        F.max("last_fetch").alias("ingestion_end"),
        count_if("loaded").alias("loaded"),
        count_if("unnamed").alias("unnamed"),
        expr("count_if(NOT (loaded AND answered)) AS incomplete"),
        expr("sum(accepted + rejected) AS records_fetched"),
        expr("sum(if(loaded, accepted, 0)) AS accepted"),
        expr("sum(if(loaded, rejected, 0)) AS records_skipped"),
    )
    source = col("source_name")
    failure_msg = (
        when(~source.isin([provider.name for provider in providers]), "unknown source")
        .when(col("loaded") == 0, "no series metadata was received")
        .when(col("unnamed") > 0, format_string("%d series without a title", "unnamed"))
        .when(
            is_strict_provider(providers) & (col("records_skipped") > 0),
            format_string("%d unreadable observations", "records_skipped"),
        )
    )
    partial_msg = when(
        col("incomplete") > 0,
        format_string(
            "%d of %d series lack a good response", "incomplete", "series_count"
        ),
    )
    return run_stats.withColumns(
        {"failure": failure_msg, "shortfall": partial_msg}
    ).selectExpr(
        *RUN_KEY,
        "series_count",
        "ingestion_start",
        "ingestion_end",
        """CASE WHEN failure IS NOT NULL THEN 'failed'
                WHEN shortfall IS NOT NULL THEN 'partial' ELSE 'success' END AS status""",
        "records_fetched",
        "if(failure IS NULL, accepted, 0) AS records_inserted",
        "records_skipped",
        "coalesce(failure, shortfall) AS error_message",
    )


def filter_loadable_metadata(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep valid metadata responses from runs that did not fail."""
    failed_runs = runs.filter("status = 'failed'")
    return parsed.filter("description IS NOT NULL").join(
        failed_runs, RUN_KEY, "left_anti"
    )


def filter_loadable_observations(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep non-empty observation responses whose series has loadable metadata in the same run."""
    loadable_keys = filter_loadable_metadata(parsed, runs).select(RUN_SERIES_KEY)
    non_empty = parsed.filter("accepted_count > 0")
    return split_key_join(
        non_empty, loadable_keys, RUN_SERIES_KEY, "response_id", "left_semi"
    )


def with_source_id(df: DataFrame, source_ids: Mapping[str, int]) -> DataFrame:
    """Add the `source_id` for each row's `source_name`."""
    return df.withColumn("source_id", map_lookup("source_name", source_ids, "bigint"))


def new_series(
    metadata: DataFrame,
    series: DataFrame,
    source_ids: Mapping[str, int],
    run_time: datetime,
) -> DataFrame:
    """Build series rows with new surrogate ids for unregistered codes in the parsed metadata.

    First write wins: each series takes its description from its earliest response.
    """
    earliest_description = min_by("description", struct("fetched_at", "response_id"))
    unregistered = (
        with_source_id(metadata, source_ids)
        .groupBy(NATURAL_KEY)
        .agg(earliest_description.alias("description"))
        .join(series, NATURAL_KEY, "left_anti")
        .select(*NATURAL_KEY, "description.*")
        .withColumns({"is_active": lit(True), "created_at": lit(run_time)})
    )
    return assign_surrogate_ids(unregistered, NATURAL_KEY, series, "series_id")


def deliveries(
    responses: DataFrame, series: DataFrame, source_ids: Mapping[str, int]
) -> DataFrame:
    """The accepted entries of registered codes as (series_id, observation_date, value, revision).

    Ids are looked up once per response, before its entries are spread into rows. The responses for
    a code that is fetched again and again are shared among the tasks.
    """
    registered = series.select("series_id", *NATURAL_KEY)
    return (
        split_key_join(
            with_source_id(responses, source_ids),
            registered,
            NATURAL_KEY,
            "response_id",
        )
        .select("series_id", "fetched_at", "response_id", inline("accepted"))
        .select(
            "series_id",
            "observation_date",
            "value",
            revision("response_id", "position"),
        )
    )


def summarize_series_outcomes(
    requested: DataFrame, parsed: DataFrame, runs: DataFrame
) -> DataFrame:
    """Summarize each requested series' outcome, assuming one run per series keyed by its code.

    Dates are counted only for series that loaded in full.
    """
    series_key = ["source_name", "source_series_id"]
    statuses = runs.selectExpr("source_name", "run_key AS source_series_id", "status")
    date_stats = (
        parsed.select(*series_key, explode("accepted.observation_date").alias("day"))
        .distinct()
        .groupBy(series_key)
        .agg(
            count("*").alias("dates_stored"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .withColumn("status", lit("success"))
    )
    return (
        requested.join(statuses, series_key, "left")
        .join(date_stats, [*series_key, "status"], "left")
        .selectExpr(
            *series_key,
            "coalesce(status, 'not_fetched') AS outcome",
            "coalesce(dates_stored, 0) AS dates_stored",
            "first_date",
            "last_date",
        )
    )
