"""SQL interface to the analytics: temporary views, and lookups that can also be called per row.

Views and lookups are defined as SQL text, which Spark re-resolves on every query, including the
tables' file listings. They store no data and reflect all writes, even from other applications. A
lookup with a constant series ID reads only that series, because Spark pushes the predicate below
the view's window or aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import chain
from pathlib import Path
from string import Template

from macroloom.functions.columns import sql_string
from macroloom.functions.sphere import great_circle_sql
from macroloom.operators import freshness, fx, growth, housing
from macroloom.operators.geo import maps
from macroloom.schemas import BOUNDARIES, FEED, OBSERVATIONS, RUN_LOG, SERIES, SOURCES
from macroloom.sources.tables import TableStore, constant_rows
from macroloom.sql import spatial

_CORE_TABLES = (SOURCES, SERIES, OBSERVATIONS)
# These tables may not exist. Each has a SQL script of the same name that nothing else depends on.
_OPTIONAL_TABLES = (FEED, RUN_LOG, BOUNDARIES)


def prepare(store: TableStore) -> None:
    """Create any missing tables behind the views, so that readers can publish all views at once.

    A view published over an empty table picks up the initial load like any later write.
    """
    for table in (*_CORE_TABLES, *_OPTIONAL_TABLES):
        store.prepare_view(table)


def publish(store: TableStore, as_of: date) -> None:
    """Register the views and lookups in the store's Spark session. This is idempotent.

    They reflect later writes without being republished. The feed, run log and boundary views are
    skipped if their table does not exist yet; see `prepare`.
    """
    spark = store.spark
    optional_tables = [table for table in _OPTIONAL_TABLES if store.holds(table)]
    tables_by_view = {
        f"stored_{table.name}": table for table in (*_CORE_TABLES, *optional_tables)
    }
    for table in tables_by_view.values():
        store.prepare_view(table)
    # Spark analyzes each definition eagerly. Empty placeholder views avoid repeated file listings.
    for name, table in tables_by_view.items():
        table.with_folders(constant_rows(spark, [], table.ddl)).createOrReplaceTempView(
            name
        )
    try:
        substitutions = _build_placeholder_values(as_of)
        for script in ("views", "lookups", *(table.name for table in optional_tables)):
            sql_text = (
                Path(__file__).with_name(f"{script}.sql").read_text(encoding="utf-8")
            )
            for statement in sql_text.split(";\n")[:-1]:
                spark.sql(Template(statement).substitute(substitutions))
    finally:
        for name, table in tables_by_view.items():
            store.define_view(table, name)


def _build_placeholder_values(as_of: date) -> dict[str, str]:
    """Map each template placeholder to its SQL fragment, reusing the operators' constants."""
    constants = {
        "as_of": as_of,
        "anchor_source": fx.ANCHOR_SERIES.source,
        "anchor_code": fx.ANCHOR_SERIES.code,
        "direct_codes": fx.DIRECT_CODES,
        "inverted_codes": fx.INVERTED_CODES,
        "unlabelled_inverted_codes": fx.UNLABELLED_INVERTED_CODES,
        "rate_descriptions": fx.RATE_DESCRIPTIONS,
        "main_currencies": fx.MAIN_CURRENCIES,
        "strengthening": fx.STRENGTHENING,
        "weakening": fx.WEAKENING,
        "stable": fx.STABLE,
        "rows_per_year": growth.ROWS_PER_YEAR,
        "default_rows_per_year": growth.DEFAULT_ROWS_PER_YEAR,
        "most_rows_per_year": max(growth.ROWS_PER_YEAR.values()),
        "price_code": housing.PRICE_CODE_PATTERN,
        "income_code": housing.INCOME_CODE_PATTERN,
        "pilot_county": housing.PILOT_COUNTY,
        "dashboard_limits": freshness.DASHBOARD_POLICY.limits,
        "dashboard_default": freshness.DASHBOARD_POLICY.default,
        "alerting_limits": freshness.ALERTING_POLICY.limits,
        "alerting_default": freshness.ALERTING_POLICY.default,
        "stale": freshness.STALE,
        "warning": freshness.WARNING,
        "fresh": freshness.FRESH,
        "no_data": freshness.NO_DATA,
        "states": maps.STATES,
        "provinces": maps.PROVINCES,
        "country_of_layer": maps.COUNTRY_BY_LAYER,
    }
    return {name: _to_sql_literal(value) for name, value in constants.items()} | {
        "km_from_a_to_b": great_circle_sql("a.lon", "a.lat", "b.lon", "b.lat"),
        "series_cells": spatial.series_cells(),
        "series_within_km": spatial.series_within_km(),
        "nearest_series": spatial.nearest_series(),
    }


def _to_sql_literal(value: object) -> str:
    if isinstance(value, Mapping):
        return f"map({', '.join(map(_to_sql_literal, chain(*value.items())))})"
    if isinstance(value, tuple):
        return f"array({', '.join(map(_to_sql_literal, value))})"
    if isinstance(value, str):
        return sql_string(value)
    return f"DATE '{value}'" if isinstance(value, date) else str(value)
