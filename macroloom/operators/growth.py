"""Year-over-year (YoY) growth by row offset, calendar date or nearest date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    desc,
    desc_nulls_first,
    element_at,
    first,
    last,
    least,
    lit,
    map_from_arrays,
    min_by,
    struct,
    unix_date,
    when,
)

from macroloom.functions.columns import map_lookup
from macroloom.functions.dates import year_earlier
from macroloom.functions.numbers import percent_change, rounded_percent_change
from macroloom.operators.history import get_latest_rows
from macroloom.operators.scaling.ranking import with_row_number

# Expected number of rows per year, by frequency code.
ROWS_PER_YEAR = {"D": 365, "B": 252, "W": 52, "M": 12, "Q": 4, "A": 1}
DEFAULT_ROWS_PER_YEAR = 12


def _lookback_window(max_days_back: int, min_days_back: int) -> WindowSpec:
    day_window = Window.partitionBy("series_id").orderBy("day_number")
    return day_window.rangeBetween(-max_days_back, -min_days_back)


def _with_day_index(observations: DataFrame) -> DataFrame:
    """Add `day_number` and `year_length` (365 or 366 days).

    These let range frames look back one calendar year without a self-join.
    """
    year_length = datediff("observation_date", year_earlier("observation_date"))
    return observations.withColumns(
        {"day_number": unix_date("observation_date"), "year_length": year_length}
    )


def with_year_ago(observations: DataFrame) -> DataFrame:
    """Add `value_year_ago`: the series' value exactly one calendar year earlier, if any."""
    value_year_ago = when(
        col("year_length") == 365, first("value").over(_lookback_window(365, 365))
    ).otherwise(first("value").over(_lookback_window(366, 366)))
    return _with_day_index(observations).select(
        *observations.columns, value_year_ago.alias("value_year_ago")
    )


def _build_growth_report(df: DataFrame) -> DataFrame:
    return df.select(
        "series_id",
        "observation_date",
        col("value").alias("current_value"),
        "value_year_ago",
        rounded_percent_change("value", "value_year_ago").alias("yoy_change_pct"),
        (col("value") - col("value_year_ago")).alias("yoy_change_absolute"),
    )


def compute_yoy_growth(observations: DataFrame) -> DataFrame:
    """Compute each observation's growth from the value exactly one calendar year earlier."""
    return _build_growth_report(with_year_ago(observations))


def compute_yoy_growth_at(observations: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Compute calendar YoY growth at given (series_id, observation_date) keys, observed or not."""
    values = observations.select("series_id", "observation_date", "value")
    base_values = values.toDF("series_id", "base_date", "value_year_ago")
    return _build_growth_report(
        lookup_keys.select("series_id", "observation_date")
        .join(values, ["series_id", "observation_date"], "left")
        .withColumn("base_date", year_earlier("observation_date"))
        .join(base_values, ["series_id", "base_date"], "left")
    )


def compute_nearest_date_growth(
    observations: DataFrame, within_days: int = 7
) -> DataFrame:
    """Compute growth from the value nearest to each year-ago date. Ties use the earlier date.

    The candidates are the two possible year-ago dates (365 and 366 days back), the last
    observation before them and the first observation after them.
    """
    if within_days < 1:
        raise ValueError("within_days must be at least 1")
    observation = struct("observation_date", "value")
    candidates = {
        "before": last(observation).over(_lookback_window(366 + within_days, 367)),
        "long_year": first(observation).over(_lookback_window(366, 365)),
        "short_year": last(observation).over(_lookback_window(366, 365)),
        "after": first(observation).over(_lookback_window(364, 365 - within_days)),
    }
    eligible_candidates = []
    for name in candidates:
        gap_days = F.abs(
            datediff(f"{name}.observation_date", year_earlier("observation_date"))
        )
        candidate = struct(
            gap_days.alias("gap"), f"{name}.observation_date", f"{name}.value"
        )
        eligible_candidates.append(when(gap_days <= within_days, candidate))
    return (
        _with_day_index(observations.filter("value IS NOT NULL"))
        .withColumns(candidates)
        .withColumn("base", least(*eligible_candidates))
        .select(
            "series_id",
            "observation_date",
            col("value").alias("current_value"),
            col("base.observation_date").alias("base_date"),
            col("base.value").alias("base_value"),
            rounded_percent_change("value", "base.value").alias("yoy_change_pct"),
        )
    )


def _get_latest_with_year_ago(observations: DataFrame) -> DataFrame:
    """Return each series' latest row with `value_year_ago`, which needs only the last 367 rows."""
    recency_window = Window.partitionBy("series_id").orderBy(desc("observation_date"))
    latest_date = first("observation_date").over(recency_window)
    is_base_date = col("observation_date") == year_earlier("latest_date")
    return (
        get_latest_rows(observations, 367)
        .withColumn("latest_date", latest_date)
        .groupBy("series_id")
        .agg(
            F.max("observation_date").alias("observation_date"),
            min_by("value", "recency").alias("value"),
            F.max(when(is_base_date, col("value"))).alias("value_year_ago"),
        )
    )


def compute_latest_yoy_growth(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Compute unrounded calendar YoY growth for each series' latest non-null value."""
    return (
        _get_latest_with_year_ago(observations.filter("value IS NOT NULL"))
        .join(series, "series_id")
        .select(
            "series_id",
            "series_name",
            "source_series_id",
            "observation_date",
            col("value").alias("current_value"),
            "value_year_ago",
            percent_change("value", "value_year_ago").alias("yoy_growth_pct"),
        )
    )


def get_latest_with_growth(
    observations: DataFrame,
    series: DataFrame,
    series_types: Sequence[str] = ("FX", "Macro"),
) -> DataFrame:
    """Return the latest row and its calendar YoY growth for each series of the given types.

    The latest row is used even if its value is null.
    """
    selected_series = series.filter(col("series_type").isin(*series_types))
    return (
        _get_latest_with_year_ago(
            observations.join(selected_series, "series_id", "left_semi")
        )
        .join(selected_series, "series_id")
        .select(
            "series_id",
            "source_series_id",
            "series_name",
            "series_type",
            "observation_date",
            col("value").alias("latest_value"),
            rounded_percent_change("value", "value_year_ago").alias("yoy_change_pct"),
        )
    )


def get_latest_indicators(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Return each active series' latest row, with YoY growth from a frequency-based row offset.

    The offset counts rows, so missing dates extend the lookback beyond a year. `series` must
    include `source_name`.
    """
    offsets = sorted({DEFAULT_ROWS_PER_YEAR, *ROWS_PER_YEAR.values()})
    lagged_values = [
        F.max(when(col("recency") == n + 1, col("value"))) for n in offsets
    ]
    latest_per_series = (
        get_latest_rows(observations, offsets[-1] + 1)
        .filter(col("recency").isin(1, *(n + 1 for n in offsets)))
        .groupBy("series_id")
        .agg(
            F.max("observation_date").alias("latest_date"),
            min_by("value", "recency").alias("latest_value"),
            map_from_arrays(lit(offsets), array(*lagged_values)).alias("rows_back"),
        )
    )
    offset = coalesce(
        map_lookup("frequency", ROWS_PER_YEAR, "int"), lit(DEFAULT_ROWS_PER_YEAR)
    )
    change = col("latest_value") - col("value_1y_ago")
    return (
        latest_per_series.join(series.filter("is_active"), "series_id")
        .withColumn("value_1y_ago", element_at("rows_back", offset))
        .select(
            "series_id",
            "source_name",
            "source_series_id",
            "series_name",
            "frequency",
            "units",
            "geography",
            "latest_date",
            "latest_value",
            "value_1y_ago",
            rounded_percent_change("latest_value", "value_1y_ago").alias(
                "yoy_growth_pct"
            ),
            F.round(change, 2).cast("double").alias("yoy_change_absolute"),
        )
    )


def rank_by_growth(indicators: DataFrame) -> DataFrame:
    """Rank the output of `get_latest_indicators` by descending growth, nulls first."""
    columns = [
        "series_id",
        "source_name",
        "source_series_id",
        "series_name",
        "latest_date",
        "latest_value",
        "yoy_growth_pct",
    ]
    order = [desc_nulls_first("yoy_growth_pct"), "series_id"]
    return with_row_number(indicators.select(columns), order, "position").select(
        "position", *columns
    )
