"""Daily, weekly and monthly series rollups, and the reports built on them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    expr,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
)

from macroloom.functions.dates import bucket_start, utc_day, utc_midnight
from macroloom.functions.numbers import safe_divide
from macroloom.operators.merge import deduplicate_deliveries, revision
from macroloom.operators.selection import (
    SeriesName,
    filter_date_range,
    filter_observations_by_series,
)
from macroloom.sources.scratch import materialize


def summarize(
    df: DataFrame, bucket_cols: Sequence[str], time: str = "observation_date"
) -> DataFrame:
    """Aggregate `value` by series and `bucket_cols`. Spark prunes unused aggregates."""
    return df.groupBy("series_id", *bucket_cols).agg(
        count("*").alias("row_count"),
        count("value").alias("value_count"),
        F.sum("value").alias("total"),
        safe_divide(F.sum("value"), count("value")).alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        stddev_samp("value").alias("volatility"),
        min_by("value", time).alias("first_value"),
        max_by("value", time).alias("last_value"),
    )


def summarize_by_period(observations: DataFrame, period: str) -> DataFrame:
    """Apply `summarize` to the non-null values by 'week', 'month', 'quarter' or 'year'."""
    non_null = observations.filter("value IS NOT NULL")
    return summarize(
        non_null.withColumn(period, bucket_start("observation_date", period)), [period]
    )


def with_change(summary: DataFrame, bucket_col: str) -> DataFrame:
    """Add `previous_bucket`, `previous_avg` and `change` from the previous non-empty bucket.

    The change is computed from exact totals, because subtracting two rounded means would introduce
    rounding noise into a constant series.
    """
    window = Window.partitionBy("series_id").orderBy(bucket_col)
    lag_cols = {
        "previous_bucket": bucket_col,
        "previous_avg": "avg_value",
        "previous_total": "total",
        "previous_count": "value_count",
    }
    change = safe_divide(
        expr("total * previous_count - previous_total * value_count"),
        expr("value_count * previous_count"),
    )
    return summary.withColumns(
        {name: lag(column).over(window) for name, column in lag_cols.items()}
    ).withColumn("change", change)


def resample(
    observations: DataFrame, widths: Sequence[str | int] = ("month", 7)
) -> DataFrame:
    """Summarize every series at several bucket widths (calendar periods or days) in one pass."""
    buckets = [
        struct(
            lit(width if isinstance(width, str) else f"{width} days").alias("width"),
            bucket_start("observation_date", width).alias("bucket_start"),
        )
        for width in widths
    ]
    bucketed = observations.select("*", inline(array(*buckets)))
    return summarize(bucketed, ["width", "bucket_start"]).select(
        "series_id",
        "width",
        "bucket_start",
        "row_count",
        "avg_value",
        "min_value",
        "max_value",
        "volatility",
    )


def monthly_rollup(observations: DataFrame) -> DataFrame:
    """Compute monthly statistics with no cross-month dependencies, allowing incremental refresh."""
    return summarize_by_period(observations, "month").selectExpr(
        "series_id",
        "month",
        "value_count",
        "avg_value",
        "min_value",
        "max_value",
        "last_value AS month_end_value",
    )


def build_monthly_summary(observations: DataFrame) -> DataFrame:
    """Compute monthly statistics and the change from each series' previous month with a value."""
    return with_change(summarize_by_period(observations, "month"), "month").selectExpr(
        "series_id",
        "month",
        "avg_value",
        "min_value",
        "max_value",
        "first_value AS month_start_value",
        "last_value AS month_end_value",
        "change AS mom_change",
        "round(try_divide(100 * change, previous_avg), 2) AS mom_pct",
    )


def compute_weekly_rates(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Compute the weekly (Monday to Sunday) mean and closing value of the given series."""
    return summarize_by_period(
        observations.join(series, "series_id", "left_semi"), "week"
    ).selectExpr(
        "series_id",
        "week",
        "value_count",
        "avg_value AS avg_rate",
        "last_value AS week_end_rate",
    )


def compute_yield_spread(
    observations: DataFrame,
    series: DataFrame,
    as_of: date,
    weeks: int = 12,
    short_rate: SeriesName = SeriesName("FRED", "FEDFUNDS"),
    long_prefix: str = "DGS",
) -> DataFrame:
    """Compute the weekly spread between bond yields and the same provider's policy rate.

    Despite its name, `yield_spread_bps` is in percentage points. `series` must include a
    `source_name` column.
    """
    start_date = as_of - timedelta(weeks=weeks)
    recent = filter_date_range(observations, start_date, None)
    bonds = series.filter(
        (col("source_name") == short_rate.source)
        & col("source_series_id").startswith(long_prefix)
    )
    # A single series has one row per calendar week, so it is safe to broadcast.
    policy_rates = summarize_by_period(
        filter_observations_by_series(recent, series.filter(short_rate.matches())),
        "week",
    )
    return (
        compute_weekly_rates(recent, bonds)
        .filter(col("week") >= start_date)
        .join(
            broadcast(policy_rates.selectExpr("week", "avg_value AS fed_rate")), "week"
        )
        .join(bonds, "series_id")
        .selectExpr(
            "source_series_id",
            "week",
            "fed_rate",
            "avg_rate AS treasury_rate",
            "avg_rate - fed_rate AS yield_spread_bps",
        )
    )


def _aggregate_quotes_by_day(feed: DataFrame, series: DataFrame) -> DataFrame:
    """Deduplicate FX quotes and aggregate by day before any per-series step, to limit skew."""
    deliveries = feed.dropna(subset=["series_id", "quoted_at"]).select(
        "*", revision("feed_id")
    )
    quotes = deduplicate_deliveries(deliveries, ["series_id", "quoted_at"]).filter(
        "value IS NOT NULL"
    )
    daily_stats = summarize(
        quotes.withColumn("day", utc_day("quoted_at")), ["day"], time="quoted_at"
    )
    return daily_stats.join(
        series.filter("series_type = 'FX'"), "series_id", "left_semi"
    )


_DAILY_QUOTE_COLUMNS = (
    "series_id",
    "day",
    "value_count AS quote_count",
    "avg_value AS avg_rate",
    "min_value AS min_rate",
    "max_value AS max_rate",
    "volatility",
    "first_value AS open_rate",
    "last_value AS close_rate",
)


def build_daily_quote_rollup(feed: DataFrame, series: DataFrame) -> DataFrame:
    """Aggregate intraday exchange-rate quotes by series and UTC day.

    Only the latest delivery of each quote is used, and a null value retracts the quote.
    """
    return _aggregate_quotes_by_day(feed, series).selectExpr(*_DAILY_QUOTE_COLUMNS)


def build_daily_quote_summary(feed: DataFrame, series: DataFrame) -> DataFrame:
    """Extend `build_daily_quote_rollup` with the change in mean since the previous quoted day."""
    return with_change(_aggregate_quotes_by_day(feed, series), "day").selectExpr(
        *_DAILY_QUOTE_COLUMNS, "change AS daily_change"
    )


def build_recent_quote_summary(
    feed: DataFrame, series: DataFrame, start: date
) -> DataFrame:
    """Compute `build_daily_quote_summary` from `start` onward without aggregating all history.

    A one-week lookback covers the previous quoted day for nearly every series. The full feed is
    read only for the remaining series.
    """
    lookback_start = utc_midnight(lit(start - timedelta(weeks=1)))
    recent = build_daily_quote_summary(
        feed.filter(col("quoted_at") >= lookback_start), series
    )
    recent = materialize(recent.filter(col("day") >= start), "recent-quotes")
    missing_change = recent.filter("daily_change IS NULL")
    recomputed = build_daily_quote_summary(
        filter_observations_by_series(feed, missing_change), series
    )
    return recent.filter("daily_change IS NOT NULL").unionByName(
        recomputed.join(missing_change, ["series_id", "day"], "left_semi")
    )


def find_volatility_alerts(
    summary: DataFrame, series: DataFrame, start: date, threshold: float = 0.005
) -> DataFrame:
    """Return quote summary rows from `start` with volatility above `threshold`, highest first."""
    # Round so that floating-point error cannot push a value equal to the threshold above it.
    is_volatile = F.round("volatility", 12) > threshold
    return (
        summary.filter((col("day") >= start) & is_volatile)
        .join(series, "series_id")
        .select(
            "series_id",
            "source_series_id",
            "series_name",
            "day",
            "volatility",
            "daily_change",
        )
        .orderBy(desc("volatility"), "series_id", "day")
    )
