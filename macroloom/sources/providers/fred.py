"""FRED, the economic data service of the Federal Reserve Bank of St. Louis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, struct, transform

from macroloom.sources.providers.base import METADATA, Provider, Request

MISSING_VALUE = "."


class Fred(Provider):
    """Parses `{"seriess": [...]}` and `{"observations": [{"date", "value"}]}` response bodies."""

    name = "FRED"
    description = "Federal Reserve Economic Data"
    base_url = "https://api.stlouisfed.org/fred"
    api_key_required = True
    requests_per_minute = 120
    strict = True
    body_type = """struct<
        seriess: array<struct<
            title: string, notes: string, frequency_short: string, units: string,
            seasonal_adjustment_short: string>>,
        observations: array<struct<date: string, value: string>>>"""

    def locate(
        self, request: Request, api_key: str | None
    ) -> tuple[str, dict[str, object]]:
        query = {"series_id": request.code, "api_key": api_key, "file_type": "json"}
        if request.endpoint == METADATA:
            return "series", query
        bounds = {"observation_start": request.start, "observation_end": request.end}
        return "series/observations", query | bounds

    def describe(self, body: Column, code: Column) -> Column:
        series = get(body["seriess"], 0)
        return struct(
            series["title"].alias("series_name"),
            series["notes"].alias("series_description"),
            series["frequency_short"].alias("frequency"),
            series["units"].alias("units"),
            series["seasonal_adjustment_short"].alias("seasonal_adjustment"),
            lit("USA").alias("geography"),
        )

    def entries(self, body: Column, code: Column) -> Column:
        def parse_entry(entry: Column) -> Column:
            return struct(
                entry["date"].alias("date_text"),
                entry["value"].alias("value_text"),
                entry["value"].eqNullSafe(MISSING_VALUE).alias("is_gap"),
            )

        return transform(body["observations"], parse_entry)
