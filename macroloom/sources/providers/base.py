"""The provider interface that jobs use to build requests and parse responses."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column

METADATA = "metadata"
OBSERVATIONS = "observations"


class Request(NamedTuple):
    """A request for a series' `METADATA`, or for its `OBSERVATIONS` in an optional date range."""

    source_name: str
    code: str
    endpoint: str
    start: date | None = None
    end: date | None = None


class Provider(ABC):
    """A provider's API and payload format. Column expressions parse the payloads in the JVM."""

    name: str
    description: str
    base_url: str
    api_key_required: bool
    requests_per_minute: int
    # Whether one malformed entry fails its entire load; otherwise the entry is skipped.
    strict: bool
    # The DDL schema of a response body. Fields that do not match it are parsed as null.
    body_type: str
    # The JSON path to the array of entries in a response body.
    entries_path: str = "$.observations"

    def __init__(self, strict: bool | None = None) -> None:
        if strict is not None:
            self.strict = strict

    @abstractmethod
    def locate(
        self, request: Request, api_key: str | None
    ) -> tuple[str, dict[str, object]]:
        """Return the path relative to `base_url` and the query parameters.

        Parameters set to None are not sent.
        """

    @abstractmethod
    def describe(self, body: Column, code: Column) -> Column:
        """Extract the series metadata from a metadata response body.

        Returns a struct of series_name, series_description, frequency, units, seasonal_adjustment
        and geography. Metadata without a series name is invalid.
        """

    @abstractmethod
    def entries(self, body: Column, code: Column) -> Column:
        """Extract the entries from an observations response body, preserving their order.

        Returns an array of structs of date_text, value_text and is_gap. is_gap is true when the
        provider explicitly marks the value as missing.
        """

    def plain_entries(self, body: dict, code: str) -> list[tuple[object, object]]:
        """Extract (date, value) pairs from a parsed body in Python, for use while fetching."""
        raw_entries = body.get("observations")
        entries = raw_entries if isinstance(raw_entries, list) else []
        return [
            self.plain_entry(entry if isinstance(entry, dict) else {}, code)
            for entry in entries
        ]

    def plain_entry(self, entry: dict, code: str) -> tuple[object, object]:
        """Return the date and value of one parsed entry."""
        return entry.get("date"), entry.get("value")
