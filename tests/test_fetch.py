"""Tests for fetching with retries and rate limiting. No network access is used."""

import io
import urllib.error
from collections import defaultdict

import pytest

from macroloom.plans.loading import queries
from macroloom.schemas import RESPONSES
from macroloom.sources import fetch
from macroloom.sources.landing import read_landing
from macroloom.sources.providers import Request
from macroloom.sources.providers.valet import Valet
from macroloom.sources.transports import HttpTransport, Reply
from tests.support.rows import day, make_df, collect_sorted_tuples

REQUEST = {"source_name": "FRED", "source_series_id": "GDP", "endpoint": "metadata"}


class ScriptedProvider:
    """Stub transport with a fake clock that returns the given HTTP statuses in order."""

    is_live = True

    def __init__(self, statuses):
        self.statuses = iter(statuses)
        self.now = 0.0
        self.sent_at = []

    def sleep(self, seconds):
        self.now += seconds

    def send(self, request, attempt, row):
        self.sent_at.append(self.now)
        return Reply(next(self.statuses), "body")

    def lane(self, per_minute):
        return fetch.RateLimitedWorker(
            self, {"FRED": per_minute}, lambda: self.now, self.sleep
        )


@pytest.mark.parametrize(
    ("statuses", "attempts"),
    [([200], 1), ([404], 1), ([429, None, 200], 3), ([503] * 9, 4)],
)
def test_retries_only_timeouts_and_transient_errors(statuses, attempts):
    actual_attempts, response = ScriptedProvider(statuses).lane(20).fetch(REQUEST)
    assert (actual_attempts, response.status) == (attempts, statuses[attempts - 1])


def test_worker_respects_rate_limit_and_backs_off_between_retries():
    provider = ScriptedProvider([200, 200, 500, 500, 500, 500])
    worker = provider.lane(per_minute=20)
    for _ in range(3):
        worker.fetch(REQUEST)
    delays = [
        current - previous
        for previous, current in zip([0, *provider.sent_at], provider.sent_at)
    ]
    assert delays == [3, 3, 3, 4, 5, 7]


def test_urls_include_date_range():
    # This is a dummy API key.
    transport = HttpTransport({"FRED": "made-up"})
    assert transport.url(
        Request("FRED", "GDP", "observations", day("2020-01-02"))
    ).endswith(
        "/series/observations?series_id=GDP&api_key=made-up&file_type=json"
        "&observation_start=2020-01-02"
    )
    valet_request = Request("VALET", "A/b", "observations", None, day("2021-03-04"))
    assert transport.url(valet_request).endswith(
        "/observations/A%2Fb/json?end_date=2021-03-04"
    )
    assert transport.url(valet_request._replace(endpoint="metadata")).endswith(
        "json?recent=1"
    )


def test_transport_returns_status_on_http_error_and_null_status_on_timeout():
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "slow down", {}, io.BytesIO(b"after %d" % timeout)
        )

    def raise_timeout(url, timeout):
        raise TimeoutError

    request = Request("VALET", "A", "metadata")
    assert HttpTransport(open_url=raise_http_error).send(request, 1, {}) == Reply(
        429, "after 30"
    )
    assert HttpTransport(open_url=raise_timeout).send(request, 1, {}) == Reply(
        None, None
    )


def test_live_fetch_runs_in_spark_tasks_and_writes_to_landing_zone(spark, tmp_path):
    class HighRateLimitValet(Valet):
        requests_per_minute = 60_000

    def fake_urlopen(url, timeout):
        response = io.BytesIO(url.rpartition("/")[2].encode())
        response.status = 200
        return response

    ddl = "source_name string, source_series_id string, start_date date"
    requests_df = fetch.build_requests(
        make_df(spark, ddl, [("VALET", "A", day("2024-01-01"))]), run_id=7
    )
    fetch.fetch(
        requests_df,
        HttpTransport(open_url=fake_urlopen),
        str(tmp_path),
        [HighRateLimitValet()],
    )
    assert collect_sorted_tuples(
        read_landing(spark, str(tmp_path), RESPONSES), "run_id", "endpoint", "body"
    ) == [
        (7, "metadata", "json?recent=1"),
        (7, "observations", "json?start_date=2024-01-01"),
    ]


def test_response_replay_matches_reference_implementation(spark, data_dir, snapshot):
    recordings = defaultdict(dict)
    for row in snapshot.read(RESPONSES).orderBy("response_id").collect():
        response = (row.http_status, None if row.http_status is None else row.body)
        recordings[tuple(row[name] for name in fetch.REQUEST_KEY)].setdefault(
            row.attempt, response
        )

    expected = []
    for request_key, responses in recordings.items():
        terminal_attempts = [
            n
            for n in (1, 2, 3)
            if responses.get(n, (None,))[0] not in fetch.RETRY_STATUSES
        ]
        attempts = min(terminal_attempts, default=4)
        status, body = responses.get(attempts, (None, None))
        outcome = {200: "ok", 429: "rate_limited"}.get(status, "error")
        expected.append((*request_key, attempts, status, outcome, body))
    assert collect_sorted_tuples(queries.provider_fetch(spark, data_dir)) == sorted(
        expected
    )
