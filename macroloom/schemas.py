"""Schemas, keys and partitioning for the warehouse's core tables and raw inputs."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(20,6)"
POINT = "struct<lon:double,lat:double>"
MULTIPOLYGON = f"array<array<array<{POINT}>>>"
# Orders the versions of an observation: the highest revision is the latest write.
REVISION_TYPE = "struct<fetched_at:timestamp,delivery_id:bigint,position:int>"
EMBEDDING_DIMENSIONS = 384
TABLE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")

# Maps integer partition columns, outermost first, to the SQL expressions that compute them.
Partitioning = Mapping[str, str]
# Round-robin ranges of 4,096 IDs over 256 partitions, so updating a few series limits rewrites.
BY_SERIES_RANGE = {"series_range": "int(pmod(series_id DIV 4096, 256))"}


def by_year_and_series(date_column: str) -> Partitioning:
    """Return a spec that partitions by the calendar year of `date_column`, then by series range."""
    return {"year": f"year({date_column})", **BY_SERIES_RANGE}


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with SQL types, key and partitioning."""

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    partitioning: Partitioning = field(default_factory=dict)
    buckets: int = 0

    def __post_init__(self) -> None:
        if not TABLE_NAME.fullmatch(self.name):
            raise ValueError(f"{self.name!r} is not a valid table name")

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Create a table definition from the schema of `df`."""
        return cls(name, dict(df.dtypes))

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def stored_ddl(self) -> str:
        """The schema as a DDL string, including derived partition columns."""
        partition_fields = [
            f"{name} int" for name in self.partitioning if name not in self.columns
        ]
        return ", ".join([self.ddl, *partition_fields])

    def bucketed(self, buckets: int) -> Table:
        """Return this table hash-bucketed by series ID, or range-partitioned if `buckets` is 0.

        Partitions align with buckets, so each holds few files and small updates rewrite little.
        """
        if "series_range" not in self.partitioning:
            if buckets:
                raise ValueError(f"{self.name} is not divided by series")
            return self
        by_bucket = {"series_range": f"pmod(hash(bigint(series_id)), {buckets}) % 256"}
        partitioning = {
            **self.partitioning,
            **(by_bucket if buckets else BY_SERIES_RANGE),
        }
        return replace(self, partitioning=partitioning, buckets=buckets)

    def with_folders(self, df: DataFrame) -> DataFrame:
        """Add this table's partition columns to `df`."""
        return df.withColumns(
            {name: F.expr(expr) for name, expr in self.partitioning.items()}
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to this table's schema, filling missing columns with nulls."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({f'`{name}`' if name in input_columns else 'NULL'} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


SOURCES = Table(
    "data_sources",
    {
        "source_id": "bigint",
        "source_name": "string",
        "source_description": "string",
        "base_url": "string",
        "api_key_required": "boolean",
        "rate_limit_per_minute": "int",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "location_wkt": "string",
    },
    key=("source_id",),
)

SERIES = Table(
    "series_metadata",
    {
        "series_id": "bigint",
        "source_id": "bigint",
        "source_series_id": "string",
        "series_name": "string",
        "series_description": "string",
        "series_type": "string",
        "frequency": "string",
        "units": "string",
        "seasonal_adjustment": "string",
        "last_updated": "timestamp",
        "geography": "string",
        "category": "string",
        "created_at": "timestamp",
        "is_active": "boolean",
        "description_embedding": "array<float>",
        "location": POINT,
        "metadata_json": "string",
    },
    key=("series_id",),
)

OBSERVATIONS = Table(
    "economic_observations",
    {
        "series_id": "bigint",
        "observation_date": "date",
        "value": VALUE_TYPE,
        "quality_flag": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "revision": REVISION_TYPE,
    },
    key=("series_id", "observation_date"),
    partitioning=by_year_and_series("observation_date"),
)

# The log is append-only. A run's current state is its row with the highest event_no; `job`,
# `source_name` and `run_key` identify a run across reruns. Imported history lacks these fields.
RUN_LOG = Table(
    "ingestion_log",
    {
        "log_id": "bigint",
        "source_id": "bigint",
        "series_id": "bigint",
        "series_count": "bigint",
        "ingestion_start": "timestamp",
        "ingestion_end": "timestamp",
        "records_fetched": "bigint",
        "records_inserted": "bigint",
        "records_updated": "bigint",
        "status": "string",
        "error_message": "string",
        "created_at": "timestamp",
        "records_skipped": "bigint",
        "job": "string",
        "source_name": "string",
        "run_key": "string",
        "event_no": "int",
    },
    key=("log_id", "event_no"),
)

FEED = Table(
    "observation_feed",
    {
        "feed_id": "bigint",
        "series_id": "bigint",
        "observation_date": "date",
        "value": VALUE_TYPE,
        "quoted_at": "timestamp",
        "fetched_at": "timestamp",
    },
    key=("feed_id",),
)

RESPONSES = Table(
    "provider_responses",
    {
        "response_id": "bigint",
        "run_id": "bigint",
        "source_name": "string",
        "source_series_id": "string",
        "endpoint": "string",
        "attempt": "int",
        "http_status": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
    key=("response_id",),
)

CATALOG_LINES = Table(
    "asset_catalog",
    {
        "line_no": "bigint",
        "asset_id": "string",
        "asset_type": "string",
        "name": "string",
        "source": "string",
        "category": "string",
        "sub_category": "string",
        "granularity": "string",
        "status": "string",
        "rationale": "string",
        "sprint": "string",
        "created_timestamp": "string",
    },
    key=("line_no",),
)

ONTOLOGY = Table(
    "ontology_terms",
    {
        "line_no": "bigint",
        "domain": "string",
        "standard": "string",
        "term": "string",
        "parent_term": "string",
        "definition": "string",
        "scope": "string",
        "version": "int",
        "is_active": "boolean",
    },
    key=("line_no",),
)

BOUNDARIES = Table(
    "boundaries",
    {
        "region_id": "bigint",
        "layer": "string",
        "geoid": "string",
        "name": "string",
        "namelsad": "string",
        "statefp": "string",
        "prname": "string",
        "pruid": "string",
        "geom": MULTIPOLYGON,
        "course": f"array<{POINT}>",
    },
    key=("region_id",),
)

BOUNDARY_FILES = Table(
    "boundary_files",
    {
        "file_path": "string",
        "layer": "string",
        "modified_at": "timestamp",
        "content": "binary",
    },
    key=("file_path",),
)

LINKS = Table(
    "indicator_links",
    {
        "link_id": "bigint",
        "src_series_id": "bigint",
        "dst_series_id": "bigint",
        "link_type": "string",
        "strength": "double",
        "lag_months": "int",
        "correlation": "double",
    },
    key=("link_id",),
)

SEARCHES = Table(
    "search_requests",
    {
        "request_id": "bigint",
        "query_text": "string",
        "query_embedding": "array<float>",
        "lon": "double",
        "lat": "double",
        "radius_km": "double",
    },
    key=("request_id",),
)

DECLARED_TABLES = (
    SOURCES,
    SERIES,
    OBSERVATIONS,
    RUN_LOG,
    FEED,
    RESPONSES,
    CATALOG_LINES,
    ONTOLOGY,
    BOUNDARIES,
    BOUNDARY_FILES,
    LINKS,
    SEARCHES,
)
