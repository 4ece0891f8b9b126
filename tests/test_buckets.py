"""Tests that merges into bucketed observations are correct and do not shuffle the target table."""

import re
from pathlib import Path

import pytest

from macroloom.jobs import upsert
from macroloom.schemas import OBSERVATIONS, SERIES
from macroloom.sources import buckets, parquet
from macroloom.sources.warehouse import Warehouse
from tests.support.rows import (
    NOW,
    day,
    feed,
    observations,
    series,
    collect_sorted_tuples,
)

STORED_OBSERVATIONS = {
    (i, f"{year}-01-01"): i for i in range(1, 21) for year in (2023, 2024)
}


@pytest.fixture
def stored(spark, warehouse):
    warehouse.replace(SERIES, series(spark, *(f"S{i}" for i in range(25))))
    warehouse.replace(
        OBSERVATIONS,
        observations(spark, [(*k, v) for k, v in STORED_OBSERVATIONS.items()]),
    )
    return warehouse


def merge(warehouse, changes):
    rows = [
        (feed_id, *key, value, 0)
        for feed_id, (key, value) in enumerate(changes.items())
    ]
    upsert.merge_feed(warehouse, feed(warehouse.spark, rows), NOW)


def assert_stored_observations(warehouse, expected):
    actual = collect_sorted_tuples(
        warehouse.observations, "series_id", "observation_date", "value"
    )
    assert actual == sorted(
        (i, day(obs_date), value) for (i, obs_date), value in expected.items()
    )


def list_data_files(warehouse):
    return set(Path(warehouse.path(OBSERVATIONS)).glob("*/*/*.parquet"))


def test_bucketed_merge_does_not_shuffle_target(stored, monkeypatch, capsys):
    def with_explain(write):
        def spy(df, *args, **kwargs):
            if "quality_flag" in df.columns:
                df.explain()
            write(df, *args, **kwargs)

        return spy

    upsert.bucket_observations(stored, 4)
    for module in (parquet, buckets):
        monkeypatch.setattr(module, "write", with_explain(module.write))
    changes = {(i, f"{year}-01-01"): -i for i in range(10, 25) for year in (2024, 2025)}
    merge(Warehouse(stored.spark, stored.root), changes)

    _, staging_plan, publish_plan = capsys.readouterr().out.split("== Physical Plan ==")
    target_plan, changes_plan = staging_plan.split("Bucketed: true")
    assert "SortMergeJoin" in target_plan and "Exchange" not in target_plan
    assert re.search(r"Exchange hashpartitioning\(series_id#\d+L, 4\)", changes_plan)
    assert "Exchange" not in publish_plan
    assert_stored_observations(stored, STORED_OBSERVATIONS | changes)
    assert len(list_data_files(stored)) <= 3 * 4
    assert not [
        table for table in stored.spark.catalog.listTables() if not table.isTemporary
    ]


def test_bucketing_persists_across_writes_and_small_merge_rewrites_one_file(
    spark, stored
):
    upsert.bucket_observations(stored, 4)
    stored.replace(OBSERVATIONS, observations(spark, []))
    stored.append(
        OBSERVATIONS,
        observations(spark, [(*key, v) for key, v in STORED_OBSERVATIONS.items()]),
    )
    files_before = list_data_files(stored)
    merge(stored, {(7, "2024-01-01"): None})
    assert len(files_before - list_data_files(stored)) == 1
    assert_stored_observations(stored, STORED_OBSERVATIONS | {(7, "2024-01-01"): None})

    upsert.bucket_observations(stored, 0)
    merge(stored, {(7, "2024-01-01"): 7})
    assert {file.parent.name for file in list_data_files(stored)} == {"series_range=0"}
    assert_stored_observations(stored, STORED_OBSERVATIONS)


def test_merge_completes_interrupted_layout_migration(stored, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(buckets, "write")
        upsert.bucket_observations(stored, 3)
    merge(stored, {(1, "2023-01-01"): 9})
    assert stored.laid_out(OBSERVATIONS).buckets == 3
    assert_stored_observations(stored, STORED_OBSERVATIONS | {(1, "2023-01-01"): 9})


def test_bucket_count_scales_with_table_size(spark, warehouse, monkeypatch):
    monkeypatch.setattr(upsert, "_ROWS_PER_BUCKET", 2)
    parallelism = spark.sparkContext.defaultParallelism
    rows = {(n, "2024-01-01"): n for n in range(2 * parallelism + 3)}
    warehouse.replace(
        OBSERVATIONS, observations(spark, [(*key, v) for key, v in rows.items()])
    )
    upsert.bucket_observations(warehouse)
    assert warehouse.laid_out(OBSERVATIONS).buckets == parallelism + 2
    assert_stored_observations(warehouse, rows)
