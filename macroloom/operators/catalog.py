"""The manually maintained asset catalog, its controlled vocabulary and free-form series attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    trim,
    when,
    zeroifnull,
)

from macroloom.functions.dates import parse_utc_timestamp
from macroloom.functions.numbers import parse_integer
from macroloom.functions.text import parse_key_value_pairs, trim_to_null
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.schemas import CATALOG_LINES

_TEXT_FIELDS = [name for name in CATALOG_LINES.columns if name != "line_no"]
# Maps each controlled catalog field to the ontology domains (LIKE pattern) that define its terms.
FIELD_DOMAINS = {
    "asset_type": "Asset Type",
    "source": "Data Source",
    "category": "Industry Vertical",
    "sub_category": "%Sub-Domain",
    "granularity": "Geographic Granularity",
    "status": "Data Status",
}


def _clean_lines(lines: DataFrame) -> DataFrame:
    trimmed = lines.withColumns({field: trim_to_null(field) for field in _TEXT_FIELDS})
    return trimmed.dropna(how="all", subset=_TEXT_FIELDS)


def _should_ingest() -> Column:
    return expr(
        "asset_type = 'time-series' AND status IN ('Ingested', 'Planned') AND asset_id IS NOT NULL"
    )


def parse_catalog(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Trim and parse catalog lines, adding `source_id` and a `to_ingest` flag.

    Blank lines are dropped, unparseable fields become null, and source names are case-insensitive.
    """
    source_ids = sources.groupBy(lower("source_name").alias("source_key")).agg(
        F.min("source_id").alias("source_id")
    )
    to_ingest = _should_ingest() & isnotnull("source_id")
    return (
        _clean_lines(lines)
        .join(source_ids, lower("source") == col("source_key"), "left")
        .drop("source_key")
        .withColumns(
            {
                "sprint": parse_integer("sprint"),
                "created_timestamp": parse_utc_timestamp("created_timestamp"),
                "to_ingest": coalesce(to_ingest, lit(False)),
            }
        )
    )


def get_requested_series(catalog: DataFrame) -> DataFrame:
    """Return the distinct (source_name, source_series_id) to load from a raw or parsed catalog."""
    return (
        _clean_lines(catalog)
        .filter(_should_ingest() & isnotnull("source"))
        .selectExpr("upper(source) AS source_name", "asset_id AS source_series_id")
        .distinct()
    )


def reconciliation(
    assets: DataFrame, series: DataFrame, observations: DataFrame
) -> DataFrame:
    """Reconcile a parsed catalog's time series with the registered series.

    Each (source_id, source_series_id) gets one `finding`, based on its last catalog record:
    'uncatalogued' if it has no record, 'not_loaded' if it is marked Ingested but has no
    observations, 'not_marked' if it has observations but is not marked Ingested, and 'consistent'
    otherwise.
    """
    join_keys = ["source_id", "source_series_id"]
    latest_records = (
        assets.withColumnRenamed("asset_id", "source_series_id")
        .filter("asset_type = 'time-series'")
        .dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(
            F.max("line_no").alias("record_no"),
            max_by("status", "line_no").alias("status"),
        )
    )
    registered_series = series.select(*join_keys, "series_id").join(
        observations.groupBy("series_id").count(), "series_id", "left"
    )
    is_marked_ingested = col("status").eqNullSafe("Ingested")
    is_loaded = isnotnull("count")
    finding = (
        when(isnull("record_no"), "uncatalogued")
        .when(is_marked_ingested & ~is_loaded, "not_loaded")
        .when(is_loaded & ~is_marked_ingested, "not_marked")
        .otherwise("consistent")
    )
    return latest_records.join(registered_series, join_keys, "full").select(
        *latest_records.columns,
        "series_id",
        zeroifnull("count").alias("observation_count"),
        finding.alias("finding"),
    )


def find_vocabulary_violations(lines: DataFrame, ontology: DataFrame) -> DataFrame:
    """Find values that are not active ontology terms, and ids that duplicate an earlier line's."""
    catalog = _clean_lines(lines)
    fields = [
        when(col("domain").like(pattern), field)
        for field, pattern in FIELD_DOMAINS.items()
    ]
    terms = (
        ontology.withColumn("field", explode(array(*fields)))
        .groupBy("field", trim("term").alias("field_value"))
        .agg(bool_or(col("is_active").eqNullSafe(True)).alias("active"))
    )
    invalid_terms = (
        catalog.unpivot(
            ["line_no", "asset_id"], list(FIELD_DOMAINS), "field", "field_value"
        )
        .filter("field_value IS NOT NULL")
        .join(terms, ["field", "field_value"], "left")
        .filter("active IS NOT TRUE")
        .withColumn(
            "problem", expr("if(active IS NULL, 'unknown_term', 'inactive_term')")
        )
        .select("line_no", "asset_id", "field", "field_value", "problem")
    )

    ids = catalog.select("line_no", "asset_id").dropna()
    first_occurrences = (
        ids.groupBy("asset_id")
        .agg(F.min("line_no").alias("first_line"), count("*").alias("uses"))
        .filter("uses > 1")
    )
    duplicate_ids = (
        SaltedRows(ids, ["asset_id"], spread_by=["line_no"])
        .join(first_occurrences)
        .filter("line_no > first_line")
        .selectExpr(
            "line_no",
            "asset_id",
            "'asset_id' AS field",
            "asset_id AS field_value",
            "'duplicate_id' AS problem",
        )
    )
    return invalid_terms.unionByName(duplicate_ids)


def extract_series_attributes(series: DataFrame) -> DataFrame:
    """Explode `metadata_json` into one row per series and key, keeping each key's first value."""
    return (
        series.select(
            "series_id", parse_key_value_pairs("metadata_json").alias("pairs")
        )
        .selectExpr("series_id", "pairs", "pairs.key AS keys")
        .selectExpr("series_id", "keys", "posexplode_outer(pairs) AS (place, pair)")
        .filter("array_position(keys, pair.key) = place + 1")
        .selectExpr(
            "series_id", "pair.key AS attribute_key", "pair.value AS attribute_value"
        )
    )
