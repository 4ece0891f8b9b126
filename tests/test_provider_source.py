"""Tests for batch and streaming reads of the provider data source, and for the sync job."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import pmod

from macroloom.jobs import ingest, setup, sync
from macroloom.operators.runs import get_latest_run_states
from macroloom.plans.loading import queries
from macroloom.plans.statements import statement
from macroloom.schemas import RESPONSES, RUN_LOG
from macroloom.sources import fetch
from macroloom.sources.provider_source import ProviderSource
from macroloom.sources.providers.fred import Fred
from macroloom.sources.transports import RecordedTransport, Reply
from tests.support.compare import assert_same_result, open_duckdb, run_sql
from tests.support.rows import NOW, make_df, collect_sorted_tuples

REQUESTED_SERIES_SCHEMA = "run_id long, source_name string, source_series_id string"


def make_fake_provider(request_log, live=False):
    """Return a fake FRED transport that ignores date bounds and logs every request to a file."""

    class FakeTransport:
        is_live = live

        def send(self, request, attempt, row):
            with open(request_log, "a") as file:
                file.write(
                    f"{request.code} {request.endpoint} {request.start} {request.end}\n"
                )
            entries = [{"date": f"2024-01-0{n}", "value": str(n)} for n in range(1, 6)]
            body = json.dumps(
                {"seriess": [{"title": "Title"}], "observations": entries}
            )
            return Reply(404) if request.code == "GONE" else Reply(200, body)

    return FakeTransport()


def test_batch_and_restarted_stream_reads_match_direct_fetch(
    spark, snapshot, data_dir, tmp_path
):
    def run_stream():
        writer = source.responses(streaming=True).writeStream
        stream = writer.start(
            f"{tmp_path}/out", "parquet", checkpointLocation=f"{tmp_path}/state"
        )
        stream.processAllAvailable()
        stream.stop()

    requests = fetch.recorded_requests(snapshot.read(RESPONSES))
    for parity in (0, 1):
        source = ProviderSource(spark, f"{tmp_path}/queue", RecordedTransport())
        source.ask(requests.filter(pmod("run_id", 2) == parity))
        run_stream()
    batch = source.responses().toArrow()
    assert_same_result(spark.read.parquet(f"{tmp_path}/out"), batch)
    fetched_df = queries.provider_fetch(spark, data_dir).withColumnRenamed(
        "attempts", "attempt"
    )
    assert_same_result(
        fetched_df.drop("outcome"), batch.select(fetched_df.drop("outcome").columns)
    )


def test_partitioned_read_pushes_date_filter_down_to_provider(spark, tmp_path):
    request_log = tmp_path / "journal"
    provider = Fred()
    provider.requests_per_minute = 60_000
    transport = make_fake_provider(request_log, live=True)
    source = ProviderSource(spark, f"{tmp_path}/queue", transport, [provider], lanes=3)
    source.ask(
        fetch.build_requests(
            make_df(
                spark, REQUESTED_SERIES_SCHEMA, [(1, "FRED", code) for code in "ABCD"]
            ),
            1,
        )
    )

    observations_df = source.observations(start=date(2000, 1, 1), end=date(2024, 1, 4))
    assert observations_df.rdd.getNumPartitions() == 3
    filtered_df = observations_df.filter("observation_date > DATE '2024-01-02'")
    assert collect_sorted_tuples(filtered_df, "source_series_id", "value") == [
        (c, n) for c in "ABCD" for n in (3, 4)
    ]
    logged_requests = [
        line for line in request_log.read_text().splitlines() if "observations" in line
    ]
    assert sorted(logged_requests) == [
        f"{code} observations 2024-01-03 2024-01-04" for code in "ABCD"
    ]
    assert collect_sorted_tuples(observations_df, "value") == [
        (n,) for n in (1, 2, 3, 4) for _ in "ABCD"
    ]


def test_interrupted_sync_resumes_without_duplicate_fetches_or_writes(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_sync():
        return sync.sync(
            warehouse,
            requested_df,
            make_fake_provider(request_log),
            NOW,
            start=date(2024, 1, 4),
        )

    request_log = tmp_path / "journal"
    requested_df = make_df(
        spark,
        REQUESTED_SERIES_SCHEMA,
        [(1, "FRED", "A")] * 2 + [(1, "FRED", "GONE"), (1, "ECB", "B")],
    )
    setup.register_sources(warehouse, NOW)
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(ingest, "apply_changes")
        run_sync()
    expected_details = [
        ("FRED", "A", 2, True, 2, 2, 9),
        ("FRED", "GONE", 1, False, 0, 0, None),
    ]
    assert collect_sorted_tuples(run_sync().details) == expected_details
    assert collect_sorted_tuples(
        get_latest_run_states(warehouse.read(RUN_LOG)), "status"
    ) == [("partial",)]
    expected_requests = ("A metadata", "A observations", "GONE metadata")
    assert sorted(request_log.read_text().splitlines()) == [
        f"{request} 2024-01-04 None" for request in expected_requests
    ]
    assert ingest.get_unloaded_responses(
        warehouse, warehouse.read(sync.SYNCED_RESPONSES)
    ).isEmpty()


def test_sync_query_matches_sql_load_of_provider_responses(spark, data_dir):
    def build_sql_since_2020(name):
        entries_sql = statement("response_entries")
        filtered_sql = f"FROM ({entries_sql}) WHERE (observation_date < DATE '2020-01-01') IS NOT TRUE"
        return statement(name).replace(entries_sql, filtered_sql)

    with open_duckdb(data_dir) as conn:
        conn.execute(f"""
            CREATE TABLE answers AS FROM ({statement("last_tries")})
                WHERE source_name IN ('FRED', 'VALET');
            CREATE OR REPLACE VIEW provider_responses AS FROM answers;
            DELETE FROM answers WHERE endpoint = 'observations'
                AND (run_id, source_name, source_series_id) NOT IN (
                    SELECT (run_id, source_name, source_series_id)
                    FROM ({statement("described_series")}))""")
        expected_sql = f"""
            SELECT source_name, source_series_id, tries, is_new IS NOT NULL AS is_registered,
                   count(*) FILTER (updated_at = TIMESTAMPTZ '{NOW}') AS dates_stored,
                   count(observation_date) AS observation_count,
                   sum(value)::DECIMAL(30, 6) AS value_sum
            FROM (SELECT source_name, source_series_id, sum(attempt)::BIGINT AS tries
                  FROM answers GROUP BY ALL)
            LEFT JOIN ({build_sql_since_2020("series_after_registration")})
                USING (source_name, source_series_id)
            LEFT JOIN ({build_sql_since_2020("observations_after_load")}) USING (source_name, source_series_id)
            GROUP BY ALL"""
        assert_same_result(
            queries.provider_sync(spark, data_dir), run_sql(conn, expected_sql)
        )
