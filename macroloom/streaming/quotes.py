"""Daily statistics of the intraday exchange-rate quotes in the feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from macroloom.functions.dates import utc_day
from macroloom.operators.rollups import build_daily_quote_rollup
from macroloom.operators.scaling.joins import broadcast_if_small
from macroloom.schemas import BY_SERIES_RANGE, FEED, VALUE_TYPE, Table
from macroloom.session import limit_task_size
from macroloom.sources.scratch import ScratchSpace
from macroloom.sources.warehouse import Warehouse, get_partition_paths
from macroloom.streaming.runner import StreamOptions, start_stream

LOOKBACK = timedelta(days=7)
_BY_MONTH = {"month": "year(day) * 100 + month(day)", **BY_SERIES_RANGE}

# All quotes included in the daily rollup, retained so that a day can be recomputed.
QUOTES = Table(
    "fx_quotes", {**FEED.columns, "day": "date"}, ("day", "feed_id"), _BY_MONTH
)
LATE_QUOTES = Table("late_fx_quotes", QUOTES.columns, QUOTES.key, _BY_MONTH)
DAILY_RATES = Table(
    "fx_daily_rates",
    {
        "series_id": "bigint",
        "day": "date",
        "quote_count": "bigint",
        "avg_rate": "double",
        "min_rate": VALUE_TYPE,
        "max_rate": VALUE_TYPE,
        "volatility": "double",
        "open_rate": VALUE_TYPE,
        "close_rate": VALUE_TYPE,
    },
    key=("series_id", "day"),
    partitioning=_BY_MONTH,
)


def start_daily_rates(
    warehouse: Warehouse,
    landing: str,
    options: StreamOptions = StreamOptions(),
    lookback: timedelta = LOOKBACK,
) -> StreamingQuery:
    """Start the daily rollup stream, routing quotes fetched over `lookback` late to `LATE_QUOTES`.

    Lateness is computed from each row's timestamps rather than a watermark, so the result does not
    depend on arrival order.
    """
    delay_micros = unix_micros("fetched_at") - unix_micros("quoted_at")
    derived_columns = {
        "day": utc_day("quoted_at"),
        "too_late": delay_micros > lookback // timedelta.resolution,
    }

    def process_batch(batch_df: DataFrame, _batch_key: str) -> None:
        fx_series = warehouse.series.filter("series_type = 'FX'")
        quotes = batch_df.filter("quoted_at IS NOT NULL").join(
            fx_series, "series_id", "left_semi"
        )
        with ScratchSpace(warehouse.spark, DAILY_RATES.name) as scratch:
            quotes = scratch.table(quotes.withColumns(derived_columns))
            warehouse.append_new(LATE_QUOTES, quotes.filter("too_late"))
            _update_daily_rates(warehouse, quotes.filter("NOT too_late"))

    return start_stream(
        DAILY_RATES.name, warehouse, landing, FEED, process_batch, options
    )


def admit_late_quotes(warehouse: Warehouse) -> None:
    """Manually backfill late quotes into the daily rollup. Stop the stream before calling this."""
    _update_daily_rates(warehouse, warehouse.read(LATE_QUOTES))


def _update_daily_rates(warehouse: Warehouse, quotes: DataFrame) -> None:
    key_columns = list(DAILY_RATES.key)
    row_count = quotes.count()
    # A micro-batch has its own SparkSession, so configure both sessions.
    with limit_task_size(quotes.sparkSession, row_count), limit_task_size(
        warehouse.spark, row_count
    ):
        warehouse.append_new(QUOTES, quotes)
        affected_keys = broadcast_if_small(quotes.select(key_columns).distinct())
        affected_quotes = warehouse.read(
            QUOTES, get_partition_paths(QUOTES, quotes)
        ).join(affected_keys, key_columns, "left_semi")
        warehouse.replace_keys(
            DAILY_RATES,
            affected_keys,
            build_daily_quote_rollup(affected_quotes, warehouse.series),
        )
