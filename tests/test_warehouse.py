"""Tests for table writes, upserts and refreshes, including recovery from interrupted writes."""

import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from macroloom.errors import ConfigurationError, ConstraintError, UnfinishedWriteError
from macroloom.jobs import rollups, setup, upsert
from macroloom.schemas import OBSERVATIONS, RUN_LOG, SERIES, SOURCES
from macroloom.sources.scratch import ScratchSpace, get_checkpoint_dir
from macroloom.sources.warehouse import Warehouse
from tests.support.rows import (
    NOW,
    day,
    feed,
    number,
    observations,
    series,
    table,
    collect_sorted_tuples,
)

EARLIER = NOW - timedelta(days=100)


def list_table_files(warehouse, table_spec, pattern="*"):
    files = set(Path(warehouse.path(table_spec)).glob(f"{pattern}/**/*.parquet"))
    assert files
    return files


def test_initialize_adds_only_missing_provider_and_is_idempotent(spark, warehouse):
    warehouse.replace(
        SOURCES, table(spark, SOURCES, [(7, "FRED", "ours"), (3, "Valet", None)])
    )
    for _ in range(2):
        setup.initialize(warehouse, NOW)
    assert collect_sorted_tuples(
        warehouse.sources, "source_id", "source_name", "rate_limit_per_minute"
    ) == [
        (3, "Valet", None),
        (7, "FRED", None),
        (8, "VALET", 30),
    ]
    assert warehouse.holds(RUN_LOG) and warehouse.read(RUN_LOG).isEmpty()
    assert ("VALET", None, 0, 0, 0, None, None) in collect_sorted_tuples(
        setup.storage_report(warehouse)
    )


def test_merge_feed_upserts_valid_rows_and_rejects_invalid_rows(spark, warehouse):
    warehouse.replace(SERIES, series(spark, "A", "B"))
    existing_rows = [
        (1, day("2023-01-01"), number(1), None, EARLIER, EARLIER),
        (1, day("2024-01-01"), number(2), "est", EARLIER, EARLIER),
        (1, day("2024-01-02"), number(3), None, None, None),
        (2, day("2024-01-01"), number(4), None, EARLIER, EARLIER),
    ]
    warehouse.replace(OBSERVATIONS, table(spark, OBSERVATIONS, existing_rows))
    unaffected_files = list_table_files(warehouse, OBSERVATIONS, "year=2023")
    batch_df = feed(
        spark,
        [
            (2, 1, "2024-01-01", 9, 0),
            (1, 1, "2024-01-01", None, 1),
            (3, 1, "2024-01-02", 9, 0),
            (4, 1, "2024-01-02", 3, 0),
            (5, 2, "2025-01-01", 5, 0),
            (6, 99, "2024-01-01", 6, 0),
            (6, 99, "2024-01-01", 6, 0),
            (7, None, None, 7, 0),
            (8, 1, None, 8, 0),
        ],
    )
    with pytest.raises(ConstraintError):
        upsert.merge_feed(warehouse, batch_df, NOW, strict=True)
    assert (
        collect_sorted_tuples(warehouse.observations.drop("revision", "year"))
        == existing_rows
    )

    for feed_df in (batch_df, batch_df, batch_df.limit(0)):
        upsert.merge_feed(warehouse, feed_df, NOW)
        assert collect_sorted_tuples(
            warehouse.observations.drop("revision", "year")
        ) == [
            existing_rows[0],
            (1, day("2024-01-01"), None, "est", EARLIER, NOW),
            (1, day("2024-01-02"), 3, None, None, NOW),
            existing_rows[3],
            (2, day("2025-01-01"), 5, None, NOW, NOW),
        ]
    assert list_table_files(warehouse, OBSERVATIONS, "year=2023") == unaffected_files
    assert collect_sorted_tuples(
        warehouse.read(upsert.REJECTED_FEED), "feed_id", "reason"
    ) == [
        (6, "unregistered_series"),
        (7, "missing_series_id"),
        (8, "missing_date"),
    ]


@pytest.mark.parametrize("max_broadcast_keys", [0, 10])
def test_merge_feed_does_not_rewrite_other_series_range_partitions(
    spark, warehouse, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(upsert, "_MAX_BROADCAST_KEYS", max_broadcast_keys)
    ids = [1, 2, 5000, 9000]
    warehouse.replace(
        SERIES, series(spark, *({"series_id": series_id} for series_id in ids))
    )
    warehouse.replace(
        OBSERVATIONS, observations(spark, [(n, "2024-01-01", n) for n in ids])
    )
    unaffected_files = list_table_files(
        warehouse, OBSERVATIONS, "year=2024/series_range=[12]"
    )
    batch_df = feed(spark, [(1, 1, "2024-01-01", 7, 0), (2, 1, "2024-01-02", 8, 0)])
    upsert.merge_feed(warehouse, batch_df, NOW)
    assert (
        list_table_files(warehouse, OBSERVATIONS, "year=2024/series_range=[12]")
        == unaffected_files
    )
    assert collect_sorted_tuples(warehouse.observations, "value") == [
        (2,),
        (7,),
        (8,),
        (5000,),
        (9000,),
    ]


def test_merge_feed_migrates_year_only_partitioning(spark, warehouse):
    year_only_spec = replace(
        OBSERVATIONS, partitioning={"year": "year(observation_date)"}
    )
    warehouse.replace(SERIES, series(spark, "A"))
    warehouse.replace(
        year_only_spec,
        observations(spark, [(1, "2023-01-01", 1), (1, "2024-01-01", 2)]),
    )
    upsert.merge_feed(warehouse, feed(spark, [(1, 1, "2024-01-02", 3, 0)]), NOW)
    assert collect_sorted_tuples(warehouse.observations, "value") == [(1,), (2,), (3,)]
    assert list_table_files(warehouse, OBSERVATIONS) == list_table_files(
        warehouse, OBSERVATIONS, "*/series_range=0"
    )


def test_refresh_range_overwrites_only_months_in_range(spark, warehouse):
    dates = ["2023-11-30", "2023-12-01", "2024-06-15", "2025-01-31", "2025-02-01"]
    warehouse.replace(
        OBSERVATIONS, observations(spark, [(1, obs_date, 1) for obs_date in dates])
    )
    rollups.refresh_range(warehouse)
    revised_rows = [
        (1, obs_date, None if obs_date.startswith("2024") else 2) for obs_date in dates
    ]
    warehouse.replace(
        OBSERVATIONS, observations(spark, [*revised_rows, (2, "2025-01-01", 3)])
    )
    for _ in range(2):
        rollups.refresh_range(warehouse, day("2023-12-01"), day("2025-01-02"))
        assert collect_sorted_tuples(
            warehouse.read(rollups.MONTHLY_ROLLUP), "series_id", "month", "avg_value"
        ) == [
            (1, day("2023-11-01"), 1.0),
            (1, day("2023-12-01"), 2.0),
            (1, day("2025-01-01"), 2.0),
            (1, day("2025-02-01"), 1.0),
            (2, day("2025-01-01"), 3.0),
        ]


def test_writable_warehouse_recovers_interrupted_publish(spark, warehouse, monkeypatch):
    warehouse.replace(SERIES, series(spark, "A"))
    warehouse.replace(
        OBSERVATIONS, observations(spark, [(1, "2024-01-01", 1), (1, "2023-01-01", 0)])
    )

    def delete_partition_and_fail(*_args, **_kwargs):
        shutil.rmtree(Path(warehouse.path(OBSERVATIONS)) / "year=2024")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_publish", delete_partition_and_fail)
        upsert.merge_feed(warehouse, feed(spark, [(1, 1, "2024-01-02", 2, 0)]), NOW)

    with pytest.raises(UnfinishedWriteError):
        Warehouse(spark, warehouse.root, read_only=True).read(OBSERVATIONS)
    assert collect_sorted_tuples(
        Warehouse(spark, warehouse.root).observations, "value"
    ) == [(0,), (1,), (2,)]


def test_retrying_uncommitted_append_creates_no_duplicates(spark, warehouse):
    sources_df = table(spark, SOURCES, [(1, "one"), (2, "two")])
    warehouse.append_new(SOURCES, sources_df.filter("source_id = 1"))
    task_output_dir = f"{warehouse.path(SOURCES)}/_temporary/0/task_2025_0001_m_000000"
    sources_df.filter("source_id = 2").write.parquet(task_output_dir)

    warehouse.append_new(SOURCES, sources_df)
    assert collect_sorted_tuples(warehouse.sources, "source_id") == [(1,), (2,)]


def test_failed_overwrite_preserves_existing_table(spark, warehouse):
    warehouse.save("numbers", spark.range(2))
    with pytest.raises(Exception, match="broken"):
        warehouse.save(
            "numbers", spark.range(1).selectExpr("bigint(raise_error('broken')) AS id")
        )
    assert spark.read.parquet(f"{warehouse.root}/numbers").count() == 2


def test_warehouse_rejects_path_traversal_and_enforces_read_only(spark, warehouse):
    with pytest.raises(ValueError, match="table name"):
        warehouse.save("../elsewhere", spark.range(1))
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, warehouse.root, read_only=True)
    warehouse.save("numbers", spark.range(1))
    with pytest.raises(PermissionError):
        Warehouse(spark, warehouse.root, read_only=True).save("numbers", spark.range(1))


def test_parquet_files_are_sorted_by_key_for_data_skipping(snapshot, warehouse):
    warehouse.replace(OBSERVATIONS, snapshot.observations.repartition(4, "value"))
    for file in list_table_files(warehouse, OBSERVATIONS):
        keys = pq.ParquetFile(file).read(columns=OBSERVATIONS.key)
        assert keys.equals(
            keys.sort_by([(name, "ascending") for name in OBSERVATIONS.key])
        )


def test_save_does_not_overwrite_non_table_directory(spark, warehouse):
    unrelated_file = Path(warehouse.root) / "numbers" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not a table")
    with pytest.raises(FileExistsError):
        warehouse.save("numbers", spark.range(1))
    assert unrelated_file.exists()


def test_compaction_reduces_file_count_and_preserves_rows(spark, warehouse):
    for source_id in range(3):
        warehouse.append(SOURCES, table(spark, SOURCES, [(source_id, "name")]))
    warehouse.compact(SOURCES)
    assert len(warehouse.sources.inputFiles()) == 1
    assert collect_sorted_tuples(warehouse.sources, "source_id") == [(0,), (1,), (2,)]


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    with ScratchSpace(spark, "example") as scratch:
        assert scratch.table(spark.range(3)).count() == 3
        assert list(checkpoint_dir.glob("example-*"))
    assert not list(checkpoint_dir.glob("example-*"))


def test_checkpoint_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
