"""Read access to warehouse tables and their plain Parquet snapshots."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit

from macroloom import schemas
from macroloom.errors import MissingTableError
from macroloom.functions.columns import map_lookup
from macroloom.schemas import Table
from macroloom.sources import files

_MAX_FOLDED_SOURCES = 50


def constant_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Build a small DataFrame of parameter rows, embedded in the query plan as a literal."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{ddl}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))


class TableStore(ABC):
    """Base class for storage backends that hold the warehouse tables."""

    spark: SparkSession

    @abstractmethod
    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this store."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""

    def prepare_view(self, table: Table) -> None:
        """Ensure that the table exists before `define_view` is called."""
        if not self.holds(table):
            raise MissingTableError(f"there is no table {table.name}")

    def define_view(self, table: Table, name: str) -> None:
        """Register a temporary view that stays current and includes the partition columns."""
        table.with_folders(self.read(table)).createOrReplaceTempView(name)

    @property
    def sources(self) -> DataFrame:
        """The data providers."""
        return self.read(schemas.SOURCES)

    @property
    def series(self) -> DataFrame:
        """All registered series."""
        return self.read(schemas.SERIES)

    @property
    def sourced_series(self) -> DataFrame:
        """Series with a known provider, enriched with `source_name`.

        A short provider list is inlined as a map literal, because a join would prevent Spark from
        estimating the size of the result.
        """
        sources_df = self.sources.select("source_id", "source_name")
        names_by_id = dict(sources_df.take(_MAX_FOLDED_SOURCES + 1))
        if len(names_by_id) > _MAX_FOLDED_SOURCES:
            return self.series.join(sources_df, "source_id")
        source_id = col("source_id")
        matched_df = self.series.filter(source_id.isin(*names_by_id))
        return matched_df.withColumn(
            "source_name", map_lookup(source_id.cast("string"), names_by_id)
        )

    @property
    def observations(self) -> DataFrame:
        """Observations, with one row per series and date."""
        return self.read(schemas.OBSERVATIONS)


class Snapshot(TableStore):
    """A read-only directory with one `<table>.parquet` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table.name}.parquet"

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in the snapshot."""
        return files.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema; columns missing from the files are null."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))
