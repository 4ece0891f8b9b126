"""Transports that send a request over HTTP or replay a recorded response."""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from http.client import HTTPException
from typing import Any, NamedTuple, Protocol
from urllib.parse import urlencode

from macroloom.sources.providers import PROVIDERS, Provider, Request

TIMEOUT_SECONDS = 30


class Reply(NamedTuple):
    """An HTTP status and body. Both are None if no response was received.

    Recorded responses also include their fetch timestamp and response ID.
    """

    status: int | None = None
    body: str | None = None
    fetched_at: datetime | None = None
    response_id: int | None = None


class Transport(Protocol):
    """Sends requests from inside Spark tasks, so implementations must be picklable."""

    # Whether requests reach a real provider and therefore need rate limiting and backoff.
    is_live: bool

    def send(self, request: Request, attempt: int, row: Mapping[str, Any]) -> Reply:
        """Send a request. `attempt` is 1-based, and `row` is the request's full input row."""


class HttpTransport:
    """Sends requests to the providers' public APIs."""

    is_live = True

    def __init__(
        self,
        api_keys: Mapping[str, str] | None = None,
        providers: Sequence[Provider] = PROVIDERS,
        open_url: Callable[..., Any] = urllib.request.urlopen,
    ) -> None:
        self._api_keys = dict(api_keys or {})
        self._providers = {provider.name: provider for provider in providers}
        self._open_url = open_url

    def url(self, request: Request) -> str:
        """Build the request URL. It may contain an API key, so do not log it."""
        provider = self._providers[request.source_name]
        path, query = provider.locate(request, self._api_keys.get(provider.name))
        params = {name: value for name, value in query.items() if value is not None}
        return f"{provider.base_url}/{path}?{urlencode(params)}".rstrip("?")

    def send(self, request: Request, attempt: int, row: Mapping[str, Any]) -> Reply:
        """Send a GET. Return an empty `Reply` on a timeout, connection error or unknown source."""
        if request.source_name not in self._providers:
            return Reply()
        try:
            try:
                response = self._open_url(self.url(request), timeout=TIMEOUT_SECONDS)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return Reply(response.status, response.read().decode(errors="replace"))
        except (OSError, HTTPException):
            return Reply()


class RecordedTransport:
    """Replays responses from the `recorded` column added by `fetch.recorded_requests`."""

    is_live = False

    def send(self, request: Request, attempt: int, row: Mapping[str, Any]) -> Reply:
        """Replay this attempt's response. A missing response or status counts as a timeout."""
        responses = row["recorded"] or [None] * attempt
        if (response := responses[attempt - 1]) is None:
            fetch_times = (recorded["fetched_at"] for recorded in responses if recorded)
            return Reply(fetched_at=max(fetch_times, default=None))
        body = None if response["http_status"] is None else response["body"]
        return Reply(
            response["http_status"],
            body,
            response["fetched_at"],
            response["response_id"],
        )
