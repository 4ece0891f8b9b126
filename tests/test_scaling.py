"""Tests for ranking and join helpers for large or skewed groups, run across multiple tasks."""

import statistics
from itertools import combinations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, desc, lit, spark_partition_id

from macroloom.operators.scaling import ranking
from macroloom.operators.scaling.joins import (
    SaltedRows,
    broadcast_if_small,
    generate_unordered_pairs,
)
from macroloom.sources.scratch import ScratchSpace
from tests.support.rows import collect_as_dict, collect_sorted_tuples


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with duplicate scores and a null group key in half of the rows."""
    return spark.range(3001).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 7) AS team", "double(id * 37 % 101) AS score"
    )


def test_row_numbers_are_consecutive_across_partitions(lopsided):
    ranked_df = ranking.with_row_number(lopsided, [desc("score"), "id"], "position")
    sorted_rows = sorted(lopsided.collect(), key=lambda row: (-row.score, row.id))
    assert collect_sorted_tuples(ranked_df, "position", "id") == list(
        enumerate((row.id for row in sorted_rows), start=1)
    )
    assert ranking.with_row_number(lopsided.limit(0), ["id"], "position").isEmpty()


def test_row_numbers_and_medians_for_groups_spanning_partitions(lopsided):
    rows_by_team = {}
    for team, score, row_id in collect_sorted_tuples(lopsided, "team", "score", "id"):
        rows_by_team.setdefault(team, []).append((score, row_id))
    ranked_df = ranking.with_group_row_number(
        lopsided, ["team"], ["score", "id"], "position"
    )
    assert collect_as_dict(ranked_df, "id", "position") == {
        row_id: position
        for rows in rows_by_team.values()
        for position, (_, row_id) in enumerate(rows, 1)
    }
    medians_df = ranking.exact_median(lopsided, ["team"], "score", ["id"])
    assert collect_as_dict(medians_df, "team", "median") == {
        team: statistics.median(score for score, _ in rows)
        for team, rows in rows_by_team.items()
    }


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    flaky_df = spark.range(0, 50_000, 1, 2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    with ScratchSpace(spark, "retries") as scratch:
        materialized_df, metrics = scratch.measured_table(flaky_df, rows=count("*"))
        assert materialized_df.count() == metrics["rows"] == 50_000
    ranked_df = ranking.with_row_number(flaky_df, ["id"], "position")
    assert ranked_df.filter("position = id + 1").count() == ranked_df.count() == 50_000


def test_surrogate_ids_are_unused_unique_and_deterministic(spark, lopsided):
    existing_ids_df = spark.range(-5, 500).toDF("new_id")
    first, second = (
        collect_as_dict(
            ranking.assign_surrogate_ids(df, ["id"], existing_ids_df, "new_id"),
            "id",
            "new_id",
        )
        for df in (lopsided, lopsided.repartition(3))
    )
    assert first == second
    assert len(set(first.values())) == len(first) and min(first.values()) >= 500


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS found")
    joined_df = SaltedRows(skewed_df, ["key"], ["id"], rows_per_salt=50).join(
        lookup_df, "left"
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert (
        max(collect_as_dict(partition_counts_df, "task", "count").values()) < 2000 / 2
    )


def test_salts_all_hot_keys_regardless_of_key_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    df = session.range(60_000).selectExpr("id", "id % 150 AS key")
    assert len(SaltedRows(df, ["key"], ["id"], rows_per_salt=100)._salts) == 150


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(2000, "Broadcast"), (1000, "SortMerge")]
)
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, capsys, max_bytes, join
):
    lookup_df = spark.range(10).withColumn("text", lit("x" * 100))
    spark.range(100).join(broadcast_if_small(lookup_df, max_bytes), "id").explain()
    assert join in capsys.readouterr().out


def test_generates_each_unordered_pair_once(spark):
    pairs_df = generate_unordered_pairs(spark.range(30), "id").selectExpr(
        "a.id AS low", "b.id AS high"
    )
    assert collect_sorted_tuples(pairs_df) == list(combinations(range(30), 2))
