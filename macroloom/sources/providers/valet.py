"""Valet, the data service of the Bank of Canada."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    struct,
    transform,
    try_element_at,
    try_variant_get,
)

from macroloom.functions.codes import infer_units, normalize_frequency
from macroloom.sources.providers.base import METADATA, Provider, Request


class Valet(Provider):
    """Parses response bodies that use the series code as a JSON key.

    Codes may contain dots, so they are looked up as map keys and never as JSON paths.
    """

    name = "VALET"
    description = "Bank of Canada Valet API"
    base_url = "https://www.bankofcanada.ca/valet"
    api_key_required = False
    requests_per_minute = 30
    strict = False
    body_type = """struct<
        seriesDetail: map<string, struct<label: string, description: string, frequency: string>>,
        observations: array<map<string, variant>>>"""

    def locate(
        self, request: Request, api_key: str | None
    ) -> tuple[str, dict[str, object]]:
        path = f"observations/{quote(request.code, safe='')}/json"
        if request.endpoint == METADATA:
            return path, {"recent": 1}
        return path, {"start_date": request.start, "end_date": request.end}

    def describe(self, body: Column, code: Column) -> Column:
        detail = try_element_at(body["seriesDetail"], code)
        return struct(
            coalesce(detail["label"], code).alias("series_name"),
            detail["description"].alias("series_description"),
            normalize_frequency(detail["frequency"]).alias("frequency"),
            infer_units(code).alias("units"),
            lit(None).cast("string").alias("seasonal_adjustment"),
            lit("CAN").alias("geography"),
        )

    def entries(self, body: Column, code: Column) -> Column:
        """Extract entries whose value is `code: {"v": x}`, `code: x` or, as a fallback, `"v": x`.

        The fallback applies only if the code key is absent: a JSON null under the code is a variant
        null, not a SQL null. An object without `v` yields its JSON text, which is not numeric.
        """

        def parse_entry(entry: Column) -> Column:
            series_value = try_element_at(entry, code)
            fallback = coalesce(series_value, entry["v"]).try_cast("string")
            return struct(
                entry["d"].try_cast("string").alias("date_text"),
                coalesce(
                    try_variant_get(series_value, "$.v", "string"), fallback
                ).alias("value_text"),
                lit(False).alias("is_gap"),
            )

        return transform(body["observations"], parse_entry)

    def plain_entry(self, entry: dict, code: str) -> tuple[object, object]:
        value = entry.get(code, entry)
        return entry.get("d"), value.get("v") if isinstance(value, dict) else value
