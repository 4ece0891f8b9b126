"""Tests for the revision history of observations."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from macroloom import cli
from macroloom.jobs.revisions import record_revisions
from macroloom.operators.revisions import known_at, build_version_history
from macroloom.operators.scaling.ranking import SortedGroups
from macroloom.schemas import SERIES
from tests.support.rows import NOW, TODAY, feed, series, collect_sorted_tuples

FEED_ROWS = [
    (1, 1, TODAY, 10, 0),
    (2, 1, TODAY, 10, 1),
    (9, 1, TODAY, 12, 2),
    (4, 1, TODAY, 10, 3),
    (5, 1, TODAY, None, 3),
    (6, 1, TODAY, None, 4),
    (7, 2, "2024-01-01", None, 1),
]


def timestamp_at_minute(minute):
    return NOW + timedelta(minutes=minute)


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE coalescing disabled, so small sorts span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_history_handles_nulls_reverted_values_and_zero_duration_versions(spark):
    history = build_version_history(feed(spark, FEED_ROWS))
    assert collect_sorted_tuples(history.drop("observation_date")) == [
        (1, 1, 10, 1, timestamp_at_minute(0), timestamp_at_minute(2), 2, None),
        (1, 2, 12, 9, timestamp_at_minute(2), timestamp_at_minute(3), 1, 2),
        (1, 3, 10, 4, timestamp_at_minute(3), timestamp_at_minute(3), 1, -2),
        (1, 4, None, 5, timestamp_at_minute(3), None, 2, None),
        (2, 1, None, 7, timestamp_at_minute(1), None, 1, None),
    ]
    expected_by_minute = {
        -1: [],
        0: [(1, 10)],
        2: [(1, 12), (2, None)],
        3: [(1, None), (2, None)],
    }
    for minute, expected in expected_by_minute.items():
        assert (
            collect_sorted_tuples(
                known_at(history, timestamp_at_minute(minute)), "series_id", "value"
            )
            == expected
        )


def test_history_spanning_partitions_matches_sequential_reference(uncoalesced):
    rng = random.Random(7)
    values = (
        rng.choices([1, 2, None], k=150) + [3] * 400 + rng.choices([3, None], k=150)
    )
    rows = [(n, 2, TODAY, value, n // 3) for n, value in enumerate(values)]
    rows += [
        (1000 + n, 1 + n % 2 * 2, TODAY, rng.choice([1, 2]), n) for n in range(100)
    ]
    feed_df = feed(uncoalesced, rng.sample(rows, len(rows)))
    partitioned_df = SortedGroups(feed_df, ["series_id"], ["feed_id"]).rows.filter(
        "series_id = 2"
    )
    assert partitioned_df.select("_slice").distinct().count() > 4

    expected = []
    for series_id in (1, 2, 3):
        series_rows = [row for row in rows if row[1] == series_id]
        runs = [list(run) for _, run in groupby(series_rows, key=lambda row: row[3])]
        end_times = [timestamp_at_minute(run[0][4]) for run in runs[1:]] + [None]
        for version_no, (run, valid_to) in enumerate(zip(runs, end_times), start=1):
            expected.append((series_id, version_no, run[0][0], valid_to, len(run)))
    columns = ("series_id", "version_no", "feed_id", "valid_to", "delivery_count")
    assert collect_sorted_tuples(build_version_history(feed_df), *columns) == expected


def test_late_and_duplicate_batches_produce_same_history(
    spark, warehouse, tmp_path, capsys
):
    def list_2024_files():
        return sorted(
            tmp_path.glob("warehouse/observation_versions/year=2024/*/*.parquet")
        )

    warehouse.replace(SERIES, series(spark, "A", "B"))
    invalid_rows = [(20, 3, TODAY, 1, 0), (21, None, TODAY, 1, 0), (22, 1, None, 1, 0)]
    late_row = FEED_ROWS[2]
    on_time_rows = [row for row in FEED_ROWS if row != late_row]
    assert (
        record_revisions(
            warehouse, feed(spark, on_time_rows * 2 + invalid_rows)
        ).count()
        == 3
    )

    files_before = list_2024_files()
    expected = collect_sorted_tuples(build_version_history(feed(spark, FEED_ROWS)))
    for batch in ([late_row, on_time_rows[0]], []):
        assert (
            collect_sorted_tuples(record_revisions(warehouse, feed(spark, batch)))
            == expected
        )
    assert files_before and list_2024_files() == files_before

    landing_dir = str(tmp_path / "landing")
    base_args = ["--warehouse", warehouse.root]
    feed(spark, [late_row]).write.parquet(landing_dir)
    assert cli.main([*base_args, "record-revisions", "--landing", landing_dir]) == 0
    assert cli.main([*base_args, "known-at", "2025-07-01T00:02"]) == 0
    assert capsys.readouterr().out.count("12.000000") == 1
