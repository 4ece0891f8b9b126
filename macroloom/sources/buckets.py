"""Read and write tables bucketed by `series_id`, so that joins can avoid shuffling them.

Spark keeps bucketing metadata only in its catalog, so a directory is registered as an external
table for the duration of each read or write. This also prevents stale file listings. The files
remain plain Parquet to every other reader.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.columns import sql_string
from macroloom.schemas import Table
from macroloom.session import (
    batched_listing,
    allow_subset_key_bucket_joins,
    standard_parquet_timestamps,
)
from macroloom.sources import files, parquet


@contextmanager
def scan_bucketed_table(
    spark: SparkSession, table: Table, path: str
) -> Iterator[DataFrame]:
    """Yield the table. In this context, joins whose keys include `series_id` do not shuffle it."""
    with _temp_catalog_table(spark, table, path, {}) as table_name:
        with allow_subset_key_bucket_joins(spark), batched_listing(spark):
            spark.catalog.recoverPartitions(table_name)
            yield spark.table(table_name)


def write(rows: DataFrame, table: Table, path: str, mode: parquet.WriteMode) -> None:
    """Write without a shuffle. `rows` must have the table's columns, then its partition columns."""
    spark = rows.sparkSession
    with _temp_catalog_table(
        spark, table, path, parquet.options(rows, mode)
    ) as table_name:
        with standard_parquet_timestamps(spark):
            rows.write.insertInto(table_name, overwrite=mode != "append")


@contextmanager
def _temp_catalog_table(
    spark: SparkSession, table: Table, path: str, options: Mapping[str, str]
) -> Iterator[str]:
    table_name = f"macroloom_{uuid.uuid4().hex}"
    options = {**options, "path": files.qualify_path(spark, path)}
    options_sql = ", ".join(
        f"{sql_string(k)} = {sql_string(v)}" for k, v in options.items()
    )
    spark.sql(
        f"""CREATE TABLE {table_name} ({table.stored_ddl}) USING parquet OPTIONS ({options_sql})
            PARTITIONED BY ({", ".join(table.partitioning)})
            CLUSTERED BY (series_id) SORTED BY ({", ".join(table.key)})
            INTO {table.buckets} BUCKETS"""
    )
    try:
        yield table_name
    finally:
        # Dropping an external table does not delete its files.
        spark.sql(f"DROP TABLE {table_name}")
