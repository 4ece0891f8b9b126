"""Tests that streaming results are unaffected by arrival order, restarts and replays."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from macroloom.jobs import rollups, setup
from macroloom.jobs.ingest import QUARANTINE
from macroloom.operators.runs import get_latest_run_states
from macroloom.plans.statements import statement
from macroloom.schemas import FEED, OBSERVATIONS, RESPONSES, RUN_LOG, SERIES
from macroloom.sources.warehouse import Warehouse
from macroloom.streaming import feed as feed_streams
from macroloom.streaming import quotes, responses
from macroloom.streaming.runner import StreamOptions
from tests.support.compare import assert_same_result, run_sql
from tests.support.rows import (
    NOW,
    day,
    feed,
    metadata,
    number,
    observations,
    series,
    table,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a helper that lands each DataFrame as a file and streams them all, one per batch."""
    landing_dir = str(tmp_path / "landing")
    options = StreamOptions(max_files_per_batch=1, clock=lambda: NOW)

    def run_stream(start_stream, *batches):
        for batch_df in batches:
            batch_df.coalesce(1).write.mode("append").parquet(landing_dir)
        stream = start_stream(warehouse, landing_dir, options)
        stream.awaitTermination()
        return stream

    return run_stream


def test_buffers_observations_without_metadata_and_skips_stale_revisions(
    spark, warehouse, deliver
):
    setup.register_sources(warehouse, NOW)
    warehouse.replace(SERIES, series(spark, "KNOWN"))
    warehouse.replace(
        OBSERVATIONS, observations(spark, [(1, "1990-01-01", 0), (1, "1991-01-01", 0)])
    )
    first_batch = [
        values(5, "FRED", "KNOWN", [("1990-01-01", "5")]),
        values(6, "FRED", "KNOWN", [("1991-01-01", "6"), ("never", "6")]),
        values(7, "VALET", "NEW", [("2025-01-01", "7"), ("never", "7")]),
        values(8, "FRED", "UNTITLED", [("2025-01-01", "8")]),
    ]
    second_batch = [
        values(1, "FRED", "KNOWN", [("1990-01-01", "1")]),
        values(2, "VALET", "NEW", [("2025-01-01", "2")]),
        metadata(3, "VALET", "NEW"),
        metadata(4, "FRED", "UNTITLED", None),
        first_batch[1],
    ]
    deliver(responses.start_ingestion, table(spark, RESPONSES, first_batch))
    stream = deliver(responses.start_ingestion, table(spark, RESPONSES, second_batch))

    stored_df = warehouse.observations.join(warehouse.series, "series_id")
    assert collect_sorted_tuples(stored_df, "source_series_id", "value") == [
        ("KNOWN", 0),
        ("KNOWN", 5),
        ("NEW", 7),
    ]
    assert collect_sorted_tuples(
        warehouse.read(responses.PENDING_RESPONSES), "response_id"
    ) == [(8,)]
    dropped = collect_sorted_tuples(
        warehouse.read(responses.DROPPED_RESPONSES), "response_id", "reason"
    )
    assert dropped == [(4, "no_title"), (6, "bad_entry")]
    assert collect_sorted_tuples(
        warehouse.read(QUARANTINE), "response_id", "position"
    ) == [(6, 2), (7, 2)]
    assert collect_sorted_tuples(
        get_latest_run_states(warehouse.read(RUN_LOG)),
        "run_key",
        "source_name",
        "status",
    ) == [
        (f"{stream.id}/0", "FRED", "partial"),
        (f"{stream.id}/0", "VALET", "success"),
        (f"{stream.id}/1", "FRED", "partial"),
        (f"{stream.id}/1", "VALET", "success"),
    ]


def test_monthly_rollup_recovers_from_failure_between_writes(
    spark, warehouse, deliver, monkeypatch
):
    warehouse.replace(SERIES, series(spark, "A"))
    existing_rows = [
        (1, "2023-01-01", 1),
        (1, "2024-01-01", 2),
        (1, "2025-01-01", 3),
        (1, "2025-02-01", 4),
    ]
    warehouse.replace(OBSERVATIONS, observations(spark, existing_rows))
    newer_df = feed(spark, [(5, 1, "2024-01-01", None, 5), (6, 1, "2025-01-09", 5, 5)])
    older_df = feed(
        spark,
        [
            (1, 1, "2024-01-01", 9, 1),
            (2, 1, "2025-01-09", 9, 1),
            (3, 7, NOW.date(), 9, 1),
        ],
    )

    def simulate_failure(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(rollups, "refresh_touched", simulate_failure)
        deliver(feed_streams.start_monthly_rollup, newer_df)
    deliver(feed_streams.start_monthly_rollup, older_df)

    rollup_df = warehouse.read(rollups.MONTHLY_ROLLUP)
    assert collect_sorted_tuples(
        rollup_df, "month", "value_count", "avg_value", "month_end_value"
    ) == [
        (day("2023-01-01"), 1, 1.0, 1),
        (day("2025-01-01"), 2, 4.0, 5),
        (day("2025-02-01"), 1, 4.0, 4),
    ]


def test_anchor_rate_changes_update_insert_and_delete_same_day_rates(
    spark, warehouse, deliver
):
    setup.register_sources(warehouse, NOW)
    warehouse.replace(SERIES, series(spark, "FXUSDCAD", "FXEURCAD"))
    euro_rows = [(2, f"2025-01-0{n}", 4) for n in (1, 2, 3, 4)]
    anchor_rows = [(1, f"2025-01-0{n}", 1) for n in (1, 3, 4)]
    warehouse.replace(OBSERVATIONS, observations(spark, euro_rows + anchor_rows))
    deliver(
        feed_streams.start_usd_rates,
        feed(spark, [(3, 1, "2025-01-01", 2, 3), (4, 1, "2025-01-03", 0, 3)]),
        feed(spark, [(1, 1, "2025-01-01", 9, 1), (2, 1, "2025-01-02", 8, 1)]),
    )
    euro_rates_df = warehouse.read(feed_streams.USD_RATES).filter("series_id = 2")
    assert collect_sorted_tuples(euro_rates_df, "observation_date", "usd_per_fx") == [
        (day("2025-01-01"), 2.0),
        (day("2025-01-02"), 0.5),
        (day("2025-01-04"), 4.0),
    ]


def test_late_quotes_are_deferred_until_manual_refresh(spark, warehouse, deliver):
    def make_batch(*rows):
        feed_rows = [
            (
                feed_id,
                1,
                None,
                number(value),
                NOW + timedelta(days),
                NOW + timedelta(days) + delay,
            )
            for feed_id, days, value, delay in rows
        ]
        return table(spark, FEED, feed_rows)

    def collect_daily_rates():
        return collect_sorted_tuples(
            warehouse.read(quotes.DAILY_RATES), "day", "quote_count", "avg_rate"
        )

    warehouse.replace(SERIES, series(spark, {"series_type": "FX"}))
    hour, week = timedelta(hours=1), timedelta(days=7)
    deliver(
        quotes.start_daily_rates,
        make_batch((1, 0, 1, hour), (2, 40, 2, hour), (3, 1, 3, week)),
    )
    deliver(
        quotes.start_daily_rates,
        make_batch(
            (4, 0, 4, week + hour),
            (5, 40, None, 2 * hour),
            (6, 1, 6, hour),
            (1, 0, 1, hour),
        ),
    )
    assert collect_daily_rates() == [
        (day("2025-07-01"), 1, 1.0),
        (day("2025-07-02"), 1, 3.0),
    ]
    assert collect_sorted_tuples(warehouse.read(quotes.LATE_QUOTES), "feed_id") == [
        (4,)
    ]

    quotes.admit_late_quotes(warehouse)
    assert collect_daily_rates() == [
        (day("2025-07-01"), 1, 4.0),
        (day("2025-07-02"), 1, 3.0),
    ]


@pytest.fixture(scope="module")
def scrambled_feed(snapshot, tmp_path_factory):
    """Write the sample feed as two overlapping, out-of-order files and return their directory."""
    landing_dir = str(tmp_path_factory.mktemp("feed"))
    feed_df = snapshot.read(FEED)
    for excluded_bucket in (0, 1):
        batch_df = feed_df.filter(f"pmod(hash(feed_id), 3) != {excluded_bucket}")
        batch_df.coalesce(1).write.mode("append").parquet(landing_dir)
    return landing_dir


@pytest.mark.parametrize(
    ("start_stream", "result", "name"),
    [
        (
            feed_streams.start_monthly_rollup,
            rollups.MONTHLY_ROLLUP,
            "stream_monthly_rollup",
        ),
        (feed_streams.start_usd_rates, feed_streams.USD_RATES, "stream_fx_normalized"),
        (quotes.start_daily_rates, quotes.DAILY_RATES, "stream_fx_daily_summary"),
    ],
    ids=["monthly", "dollars", "daily"],
)
def test_out_of_order_micro_batches_match_batch_query(
    spark, snapshot, duck, tmp_path, scrambled_feed, start_stream, result, name
):
    warehouse = Warehouse(spark, str(tmp_path), base=snapshot)
    stream = start_stream(
        warehouse, scrambled_feed, StreamOptions(max_files_per_batch=1)
    )
    stream.awaitTermination()
    assert stream.lastProgress["batchId"] == 1
    assert_same_result(
        result.conform(warehouse.read(result)), run_sql(duck, statement(name))
    )
