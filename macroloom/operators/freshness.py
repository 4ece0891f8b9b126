"""Series coverage and freshness metrics under configurable freshness policies.

Observations are aggregated to one row per series before being joined to any metadata.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    desc,
    desc_nulls_last,
    greatest,
    lit,
    when,
)

from macroloom.functions.columns import map_lookup
from macroloom.functions.dates import age_in_days, utc_midnight
from macroloom.functions.numbers import rounded_percent

STALE = "🔴 STALE"
WARNING = "🟡 WARNING"
FRESH = "🟢 FRESH"
NO_DATA = "⚪ NO DATA"


@dataclass(frozen=True)
class FreshnessPolicy:
    """The (warning, stale) thresholds in days per frequency code, with a default for other codes."""

    limits: Mapping[str, tuple[int, int]]
    default: tuple[int, int] = (14, 30)

    def limits_of(self, frequency_col: str) -> Column:
        """Return the [warning, stale] thresholds array for the code in `frequency_col`."""
        return coalesce(
            map_lookup(frequency_col, self.limits, "array<int>"),
            lit(list(self.default)),
        )


DASHBOARD_POLICY = FreshnessPolicy(
    {
        "D": (3, 7),
        "B": (3, 7),
        "W": (7, 14),
        "M": (60, 120),
        "Q": (120, 215),
        "A": (365, 730),
    }
)
ALERTING_POLICY = FreshnessPolicy(
    {**DASHBOARD_POLICY.limits, "M": (30, 60), "Q": (60, 120)}
)


def compute_coverage(observations: DataFrame) -> DataFrame:
    """Return the row count, non-null value count and date range of each series."""
    return observations.groupBy("series_id").agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        F.min("observation_date").alias("earliest_date"),
        F.max("observation_date").alias("latest_date"),
    )


def with_coverage(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Add the `compute_coverage` metrics to every series. Empty series get counts of 0."""
    series_coverage = series.join(compute_coverage(observations), "series_id", "left")
    return series_coverage.fillna(0, ["row_count", "value_count"])


def with_freshness_status(
    series_coverage: DataFrame, as_of: date, policy: FreshnessPolicy
) -> DataFrame:
    """Add `age`, `warning_days`, `stale_days` and `status` columns to each series."""
    thresholds = policy.limits_of("frequency")
    age = col("age")
    status = (
        when(age.isNull(), NO_DATA)
        .when(age > col("stale_days"), STALE)
        .when(age > col("warning_days"), WARNING)
        .otherwise(FRESH)
    )
    freshness_cols = {
        "age": age_in_days("latest_date", as_of),
        "warning_days": thresholds[0],
        "stale_days": thresholds[1],
    }
    return series_coverage.withColumns(freshness_cols).withColumn("status", status)


def _with_null_rate(series_coverage: DataFrame) -> DataFrame:
    """Add `null_count` and `null_pct`. An empty series counts as one null, so it shows as 100% null."""
    row_count = greatest("row_count", lit(1))
    null_count = row_count - col("value_count")
    return series_coverage.withColumns(
        {"null_count": null_count, "null_pct": rounded_percent(null_count, row_count)}
    )


def build_dashboard(
    observations: DataFrame,
    series: DataFrame,
    as_of: date,
    policy: FreshnessPolicy = DASHBOARD_POLICY,
) -> DataFrame:
    """Return the coverage, null rate and freshness of every active series, most severe first.

    `series` must include a `source_name` column.
    """
    freshness = with_freshness_status(
        with_coverage(observations, series.filter("is_active")), as_of, policy
    )
    severity = array_position(
        lit([STALE, WARNING, FRESH, NO_DATA]), col("freshness_status")
    )
    return (
        _with_null_rate(freshness)
        .withColumn(
            "expected_update_by", utc_midnight(date_add("latest_date", "stale_days"))
        )
        .selectExpr(
            "source_name",
            "source_series_id",
            "series_name",
            "frequency",
            "geography",
            "row_count AS total_observations",
            "earliest_date",
            "latest_date",
            "datediff(latest_date, earliest_date) AS date_span_days",
            "null_count",
            "null_pct",
            "age AS days_since_last_update",
            "stale_days AS max_acceptable_lag_days",
            "warning_days AS warning_threshold_days",
            "status AS freshness_status",
            "expected_update_by",
            "stale_days - age AS days_until_stale",
        )
        .orderBy(
            severity, desc("days_since_last_update"), "source_name", "source_series_id"
        )
    )


def summarize_by_status(
    observations: DataFrame,
    series: DataFrame,
    as_of: date,
    policy: FreshnessPolicy = DASHBOARD_POLICY,
) -> DataFrame:
    """Count active series and their observations by freshness status."""
    freshness = with_freshness_status(
        with_coverage(observations, series.filter("is_active")), as_of, policy
    )
    return freshness.groupBy(col("status").alias("freshness_status")).agg(
        F.count("*").alias("series_count"),
        F.sum("row_count").alias("total_observations"),
    )


def bucket_by_age(observations: DataFrame, series: DataFrame, as_of: date) -> DataFrame:
    """Assign every series to one of four age buckets, regardless of frequency, newest first."""
    age = age_in_days("latest_date", as_of)
    age_bucket = (
        when(age <= 7, "fresh").when(age <= 30, "recent").when(age <= 90, "stale")
    )
    return (
        _with_null_rate(with_coverage(observations, series))
        .withColumns(
            {
                "days_since_update": age,
                "freshness_status": age_bucket.otherwise("very_stale"),
            }
        )
        .selectExpr(
            "series_id",
            "series_name",
            "source_series_id",
            "value_count AS total_observations",
            "earliest_date AS first_observation",
            "latest_date AS last_observation",
            "days_since_update",
            "freshness_status",
            "null_pct AS null_percentage",
        )
        .orderBy(asc_nulls_last("days_since_update"), "series_id")
    )


def classify_by_fixed_thresholds(
    observations: DataFrame,
    series: DataFrame,
    as_of: date,
    thresholds: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Classify every series against a single pair of (warning, stale) thresholds, oldest first.

    Status labels are plain text. `series` must include a `source_name` column.
    """
    plain_labels = {
        STALE: "STALE",
        WARNING: "WARNING",
        FRESH: "FRESH",
        NO_DATA: "NO DATA",
    }
    return (
        with_freshness_status(
            with_coverage(observations, series), as_of, FreshnessPolicy({}, thresholds)
        )
        .withColumn("freshness_status", map_lookup("status", plain_labels))
        .selectExpr(
            "source_name",
            "source_series_id",
            "series_name",
            "frequency",
            "geography",
            "row_count AS total_observations",
            "earliest_date",
            "latest_date",
            "age AS days_since_last_update",
            "freshness_status",
        )
        .orderBy(
            desc_nulls_last("days_since_last_update"), "source_name", "source_series_id"
        )
    )


def compute_staleness(
    observations: DataFrame,
    series: DataFrame,
    as_of: date,
    policy: FreshnessPolicy = ALERTING_POLICY,
) -> DataFrame:
    """Return the age and status of every series, using the stricter alerting policy by default."""
    return with_freshness_status(
        with_coverage(observations, series), as_of, policy
    ).selectExpr(
        "series_id",
        "source_series_id",
        "series_name",
        "latest_date AS last_observation_date",
        "age AS days_since_update",
        "frequency",
        "status",
    )


def find_lagging_series(
    observations: DataFrame, series: DataFrame, as_of: date, months: int = 6
) -> DataFrame:
    """Return the series whose latest observation is more than `months` calendar months old."""
    return (
        compute_coverage(observations)
        .filter(col("latest_date") < add_months(lit(as_of), -months))
        .join(series, "series_id")
        .select("source_series_id", "latest_date")
    )


def series_summary(
    observations: DataFrame, series: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return the observation count and date range of every series, including empty or inactive ones."""
    return (
        with_coverage(observations, series)
        .join(sources.select("source_id", "source_name"), "source_id", "left")
        .selectExpr(
            "series_id",
            "source_name",
            "source_series_id",
            "series_name",
            "frequency",
            "units",
            "geography",
            "is_active",
            "row_count AS observation_count",
            "earliest_date",
            "latest_date",
        )
    )


def totals(observations: DataFrame) -> DataFrame:
    """Return a single row with the distinct series count and total row count of `observations`."""
    return observations.agg(
        count_distinct("series_id").alias("series_count"),
        F.count("*").alias("observation_count"),
    )


def build_metric_report(
    observations: DataFrame, series: DataFrame, as_of: date
) -> DataFrame:
    """Return warehouse totals as (metric, value) string rows, scanning each table once."""
    registered = series.select("series_id", "frequency", lit(True).alias("registered"))
    series_coverage = registered.join(
        compute_coverage(observations), "series_id", "full"
    )
    metrics = {
        "Series Registered": F.count("registered"),
        "Series With Observations": F.count("row_count"),
        "Total Observations": coalesce(F.sum("row_count"), lit(0)),
        "Fresh Series": count_if(col("registered") & (col("status") == FRESH)),
    }
    return (
        with_freshness_status(series_coverage, as_of, ALERTING_POLICY)
        .agg(*(count.cast("string").alias(name) for name, count in metrics.items()))
        .unpivot([], list(metrics), "metric", "value")
    )
