"""Tests that loads bound task size regardless of table size or skew, and avoid extra shuffles."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from macroloom import session, sql
from macroloom.jobs import ingest, revisions, rollups, setup, upsert
from macroloom.operators import ingestion, selection
from macroloom.operators.scaling.joins import split_key_join
from macroloom.plans.loading import queries
from macroloom.schemas import OBSERVATIONS, RESPONSES, SERIES
from macroloom.session import limit_task_size
from macroloom.sources import parquet, payloads
from macroloom.sources.providers import PROVIDERS
from macroloom.sources.scratch import materialize
from macroloom.sources.warehouse import Warehouse
from macroloom.streaming import quotes, responses
from tests.support import rows as made
from tests.support.rows import NOW, TODAY, collect_sorted_tuples

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
BOUNDED_PARTITION_SIZES = {str(16 * 2**20)}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LARGE_INPUT_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def configure(spark):
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)


@pytest.fixture
def writes(monkeypatch, capsys):
    """Record the path, columns, physical plan and partition settings of each Parquet write."""
    calls, original_write = [], parquet.write

    def spy(df, path, *args, **kwargs):
        df.explain()
        sizes = {
            df.sparkSession.conf.get(key)
            for key in (MAX_PARTITION_BYTES_KEY, ADVISORY_PARTITION_SIZE_KEY)
        }
        plan = capsys.readouterr().out
        calls.append(
            SimpleNamespace(path=path, columns=df.columns, plan=plan, sizes=sizes)
        )
        calls[-1].partitions = session.shuffle_partitions(df.sparkSession)
        original_write(df, path, *args, **kwargs)

    monkeypatch.setattr(parquet, "write", spy)
    return calls


def make_skewed_responses(spark):
    value_rows = [
        made.values(n, "VALET", "A", [("2024-01-02", str(n))]) for n in range(1, 201)
    ]
    return made.table(spark, RESPONSES, [made.metadata(0, "VALET", "A"), *value_rows])


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def test_hot_key_responses_are_distributed_across_partitions(spark, configure):
    parsed_df = materialize(
        payloads.parse_responses(make_skewed_responses(spark)), "parsed"
    )
    parsed_df = parsed_df.withColumn("run_key", col("source_series_id"))
    configure(LARGE_INPUT_CONF)
    loadable_df = ingestion.filter_loadable_observations(
        parsed_df, ingestion.evaluate_runs(parsed_df, PROVIDERS)
    )
    series_df = made.series(spark, {"source_series_id": "A", "source_name": "VALET"})
    for df in (
        loadable_df,
        ingestion.deliveries(loadable_df, series_df, made.SOURCE_IDS),
    ):
        row_counts = count_rows_per_partition(df)
        assert sum(row_counts) == 200 and max(row_counts) < 60


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_split_key_join_matches_plain_join_on_null_and_duplicate_keys(spark, how):
    left_rows = [(1, 1), (1, 1), (1, None), (1, 2), (2, 3), (None, 4)]
    left_df = made.make_df(spark, "k int, n int", left_rows)
    lookup_df = made.make_df(
        spark, "k int, v int", [(1, 7), (1, 7), (1, 8), (None, 9), (3, 9)]
    )
    assert collect_sorted_tuples(
        split_key_join(left_df, lookup_df, ["k"], "n", how)
    ) == collect_sorted_tuples(left_df.join(lookup_df, "k", how))


def test_limit_task_size_keeps_smaller_setting_and_restores_larger_one(
    spark, configure
):
    configure({MAX_PARTITION_BYTES_KEY: "1GB", ADVISORY_PARTITION_SIZE_KEY: "64k"})
    with limit_task_size(spark):
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY) in BOUNDED_PARTITION_SIZES
            and spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "64k"
        )
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1GB"


def test_daily_update_parses_and_merges_in_bounded_tasks(spark, warehouse, writes):
    setup.initialize(warehouse, NOW)
    writes.clear()
    ingest.daily_update(warehouse, make_skewed_responses(spark), NOW, TODAY)
    large_writes = [
        write for write in writes if {"accepted", "revision"} & set(write.columns)
    ]
    assert large_writes and all(
        write.sizes == BOUNDED_PARTITION_SIZES for write in large_writes
    )
    assert collect_sorted_tuples(warehouse.observations, "value") == [(200,)]


def test_series_metadata_join_does_not_shuffle_observations(spark, configure, capsys):
    configure(NO_BROADCAST_CONF)
    observations_df = made.observations(
        spark, [(1, TODAY, 5), (2, TODAY, 6), (3, TODAY, 7)]
    )
    joined_df = selection.join_series_metadata(
        observations_df, made.series(spark, "A", "B"), "source_series_id"
    )
    joined_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_tuples(joined_df, "source_series_id", "value") == [
        ("A", 5),
        ("B", 6),
    ]


def test_stream_finds_pending_responses_with_salted_anti_join(spark, warehouse, writes):
    setup.initialize(warehouse, NOW)
    responses.ingest_batch(warehouse, make_skewed_responses(spark), "first", NOW)
    (pending_write,) = (
        write
        for write in writes
        if write.path.endswith(responses.PENDING_RESPONSES.name)
    )
    assert re.search(r"Join .*_piece.*LeftAnti", pending_write.plan)
    assert warehouse.read(responses.PENDING_RESPONSES).isEmpty()
    assert collect_sorted_tuples(warehouse.observations, "value") == [(200,)]


def test_quotes_are_stored_and_summarized_in_bounded_tasks(
    spark, warehouse, writes, monkeypatch
):
    monkeypatch.setattr(session, "_TASK_ROWS", 1)
    warehouse.replace(SERIES, made.series(spark, {"series_type": "FX"}))
    late_quotes = [
        (n, 1, TODAY, made.number(n), NOW, NOW, NOW.date()) for n in (1, 2)
    ] * 6
    warehouse.replace(
        quotes.LATE_QUOTES, made.table(spark, quotes.LATE_QUOTES, late_quotes)
    )
    for _ in range(2):
        quotes.admit_late_quotes(warehouse)
    assert all(write.sizes == BOUNDED_PARTITION_SIZES for write in writes)
    assert writes[-1].partitions == 12
    assert collect_sorted_tuples(
        warehouse.read(quotes.DAILY_RATES), "quote_count", "close_rate"
    ) == [(1, 2)]


def test_large_merge_shuffles_each_side_once_and_writes_one_file_per_partition(
    spark, warehouse, writes, configure, monkeypatch
):
    monkeypatch.setattr(upsert, "_MAX_BROADCAST_KEYS", 0)
    warehouse.replace(SERIES, made.series(spark, *"ABCDEFGHIJ"))
    keys = [(n, f"{year}-01-01") for n in range(1, 11) for year in (2023, 2024)]
    warehouse.replace(
        OBSERVATIONS, made.observations(spark, [(*key, 0) for key in keys[:15]])
    )
    configure(LARGE_INPUT_CONF)
    changes_df = made.feed(spark, [(n, *key, 1, 0) for n, key in enumerate(keys[5:])])
    upsert.merge_feed(warehouse, changes_df, NOW)
    staging_write, publish_write = writes[-2:]
    assert (
        staging_write.plan.count("Exchange") == 2
        and "Exchange" not in publish_write.plan
    )
    assert len(list(Path(warehouse.path(OBSERVATIONS)).glob("*/*/*.zstd.parquet"))) == 2
    assert (
        collect_sorted_tuples(warehouse.observations, "value")
        == [(0,)] * 5 + [(1,)] * 15
    )


def test_fx_rates_view_filters_other_series_before_shuffle(spark, warehouse, capsys):
    setup.initialize(warehouse, NOW)
    ids = [1, 2, 1 + 2**20]
    warehouse.replace(
        SERIES, made.series(spark, "DEXUSEU", "GDP", {"series_id": ids[2]})
    )
    warehouse.replace(
        OBSERVATIONS, made.observations(spark, [(n, TODAY, 2) for n in ids])
    )
    reader_session = spark.newSession()
    sql.publish(Warehouse(reader_session, warehouse.root, read_only=True), TODAY)
    rates_df = reader_session.sql(
        "SELECT series_id, usd_per_fx FROM fx_rates_normalized"
    )
    rates_df.explain()
    assert re.search(
        r"BroadcastHashJoin \[pmod\(series_id.*LeftSemi", capsys.readouterr().out
    )
    assert collect_sorted_tuples(rates_df) == [(1, 2.0)]


def test_affected_months_are_selected_and_aggregated_with_one_shuffle(
    spark, warehouse, writes, configure
):
    rows = [
        (1, "2024-01-01", 1),
        (1, "2024-01-31", 3),
        (1, "2024-02-01", 9),
        (2, "2024-01-01", 9),
    ]
    warehouse.replace(OBSERVATIONS, made.observations(spark, rows))
    configure(NO_BROADCAST_CONF)
    rollups.refresh_touched(warehouse, made.observations(spark, rows[:1]))
    assert "partial_count" in writes[-1].plan
    assert not re.search(r"Exchange .*\n.*partial_count", writes[-1].plan)
    assert collect_sorted_tuples(
        warehouse.read(rollups.MONTHLY_ROLLUP), "series_id", "avg_value"
    ) == [(1, 2.0)]


def test_deliveries_are_stored_and_sorted_in_bounded_tasks(spark, warehouse, writes):
    warehouse.replace(SERIES, made.series(spark, "A"))
    feed_df = made.feed(
        spark, [(n, 1, TODAY, value, n) for n, value in enumerate([5, 5, 6])]
    )
    history_df = revisions.record_revisions(warehouse, feed_df)
    assert all(write.sizes == BOUNDED_PARTITION_SIZES for write in writes)
    assert collect_sorted_tuples(
        history_df, "version_no", "value", "delivery_count"
    ) == [(1, 5, 2), (2, 6, 1)]


def test_batch_load_partitions_scale_with_entry_count(
    spark, warehouse, writes, monkeypatch
):
    monkeypatch.setattr(session, "_TASK_ROWS", 10)
    setup.initialize(warehouse, NOW)
    original_partitions = session.shuffle_partitions(spark)
    ingest.ingest(warehouse, make_skewed_responses(spark), NOW)
    assert [write.partitions for write in writes if "/changes-" in write.path] == [20]
    assert session.shuffle_partitions(spark) == original_partitions


def test_streaming_load_partitions_scale_with_entry_count(
    spark, warehouse, writes, monkeypatch
):
    monkeypatch.setattr(session, "_TASK_ROWS", 10)
    setup.initialize(warehouse, NOW)
    responses.ingest_batch(warehouse, make_skewed_responses(spark), "first", NOW)
    assert [write.partitions for write in writes if "/changes-" in write.path] == [20]


def test_run_loaded_with_salted_join_is_logged_once(
    spark, warehouse, writes, configure
):
    setup.initialize(warehouse, NOW)
    configure(LARGE_INPUT_CONF)
    responses_df = make_skewed_responses(spark)
    run_log_df = ingest.ingest(warehouse, responses_df.union(responses_df), NOW).details
    (changes_write,) = (write for write in writes if "/changes-" in write.path)
    assert re.search(r"SortMergeJoin .*_piece.*Inner", changes_write.plan)
    assert collect_sorted_tuples(
        run_log_df, "status", "series_count", "records_inserted"
    ) == [("success", 1, 200)]


def test_ingested_fred_observations_are_read_without_shuffle(
    spark, data_dir, configure, capsys
):
    configure(NO_BROADCAST_CONF)
    queries.ingest_fred(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_parse_partitions_scale_with_payload_size(spark, monkeypatch):
    monkeypatch.setattr(payloads, "_TASK_BYTES", 40_000, raising=False)
    count = 20 * spark.sparkContext.defaultParallelism
    partition_counts = []
    for length in (4_000, 16_000):
        body = {"observations": [], "padding": "x" * length}
        rows = [
            made.make_response(n, "FRED", "A", "observations", body)
            for n in range(count)
        ]
        parsed_df = payloads.parse_responses(made.table(spark, RESPONSES, rows))
        assert collect_sorted_tuples(parsed_df, "response_id", "good") == [
            (n, True) for n in range(count)
        ]
        partition_counts.append(parsed_df.rdd.getNumPartitions())
    assert (
        partition_counts[0] >= count / 10
        and partition_counts[1] >= 3 * partition_counts[0]
    )


def test_payloads_are_shuffled_once_without_prior_sort(spark, capsys):
    payloads.parse_responses(make_skewed_responses(spark)).explain()
    _, *exchange_subplans = capsys.readouterr().out.split("+- Exchange")
    assert len(exchange_subplans) == 1 and "Sort" not in exchange_subplans[0]


def test_duplicates_exceeding_task_size_are_dropped_before_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(payloads, "_TASK_BYTES", 5_000, raising=False)
    hot_row = made.metadata(1, "FRED", "A")
    rare_row = made.metadata(2, "FRED", "B")
    null_id_row = made.metadata(3, "FRED", "C") | {"response_id": None, "body": None}
    responses_df = made.table(
        spark, RESPONSES, [hot_row] * 100 + [rare_row, rare_row, null_id_row]
    )
    parsed_df = payloads.parse_responses(responses_df)
    parsed_df.explain()
    assert "partial_first" in capsys.readouterr().out.partition("Union")[2]
    assert collect_sorted_tuples(parsed_df, "response_id", "good") == [
        (None, False),
        (1, True),
        (2, True),
    ]


@pytest.mark.parametrize("count", [2_000, 8_000])
def test_series_too_large_to_broadcast_are_joined_in_bounded_tasks(
    spark, monkeypatch, count
):
    monkeypatch.setattr(session, "_TASK_ROWS", 100)
    series_df = spark.range(8_000).selectExpr(
        "id AS series_id", "lpad(id, 9000, '0') AS series_name"
    )
    observations_df = spark.range(count).selectExpr("id AS series_id", "id AS value")
    joined_df = selection.join_series_metadata(
        observations_df, series_df, "series_name"
    )
    row_counts = count_rows_per_partition(
        joined_df.filter("bigint(series_name) - value = 0")
    )
    assert sum(row_counts) == count and max(row_counts) < 200
