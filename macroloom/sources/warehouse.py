"""A file-based warehouse with one Parquet table per subdirectory.

Parquet has no transactions, so two rules keep tables consistent. First, each table has a single
writer at a time. Second, replacement rows are fully staged before anything is overwritten, so an
interrupted write is recovered from the staged data the next time the table is accessed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom.errors import MissingTableError, UnfinishedWriteError
from macroloom.schemas import BY_SERIES_RANGE, DECLARED_TABLES, Table
from macroloom.session import batched_listing, limit_task_size
from macroloom.sources import buckets, files, parquet
from macroloom.sources.tables import Snapshot, TableStore

_TABLE_BUSY_MESSAGE = "{} is being replaced; try again later"
_COMPRESSION = "zstd"


class Warehouse(TableStore):
    """Writable tables under `root`.

    With a `base` snapshot, reads fall back to the snapshot until the table is first written here.
    The snapshot is never modified, which suits initial loads and trial runs. Sessions that only
    query a warehouse written by another job should open it with `read_only`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Snapshot | None = None,
        read_only: bool = False,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = base
        self.read_only = read_only
        if read_only and not files.exists(spark, self.root):
            raise FileNotFoundError(f"there is no warehouse at {self.root}")

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{table.name}"

    def holds(self, table: Table) -> bool:
        """Return whether the table exists here, after recovering any interrupted write."""
        self._finish_interrupted_write(table)
        return files.exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def stored_tables(self) -> list[Table]:
        """List all tables written to this warehouse, using their latest metadata."""
        filenames = files.list_folder(self.spark, f"{self.root}/_staged")
        tables = (
            self._described(name[:-5]) for name in filenames if name.endswith(".json")
        )
        return [table for table in tables if table and self.holds(table)]

    def laid_out(self, table: Table) -> Table:
        """Return the table definition with the bucket count from its stored metadata."""
        metadata = files.read_text(self.spark, self._description_path(table.name))
        return table.bucketed(
            json.loads(metadata)["buckets"] if _is_complete_json(metadata) else 0
        )

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions. A table that does not exist yet reads as empty."""
        if self.holds(table):
            df = self._scan(table, self.path(table))
        elif self.base is not None and self.base.holds(table):
            df = table.with_folders(self.base.read(table))
        else:
            df = table.with_folders(self._no_rows(table))
        return _only(table, df, partitions)

    def prepare_view(self, table: Table) -> None:
        """Materialize the table if it is not stored yet, so its view has a directory to read."""
        data_glob = self.path(table) + "/{*.parquet,*=*}"
        if not (self.holds(table) and files.glob_exists(self.spark, data_glob)):
            if self.read_only:
                raise MissingTableError(
                    f"{table.name} has not been written to {self.root} yet"
                )
            self.replace(table, self.read(table))

    def define_view(self, table: Table, name: str) -> None:
        """Register a view that refreshes the table's file listing on every query.

        A query that starts while the table is being replaced fails instead of reading partial data.
        """
        table_path, manifest_path = (
            p.replace("`", "``") for p in (self.path(table), self._note_path(table))
        )
        self.spark.sql(
            f"""CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{table_path}`
                WHERE (SELECT assert_true(count_if(length > 0) = 0, '{_TABLE_BUSY_MESSAGE.format(table.name)}')
                       FROM binaryFile.`{manifest_path}`) IS NULL"""
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read it back. `df` may derive from the same table."""
        self._finish_interrupted_write(table)
        target_table = self.laid_out(table)
        self._replace(target_table, _rebalance_by_partition(target_table, df))
        return self.read(table)

    def rebucket(self, table: Table, bucket_count: int) -> None:
        """Rebucket a table by series; 0 disables bucketing. Later writes keep the bucket count."""
        if bucket_count < 0:
            raise ValueError("the number of buckets cannot be negative")
        target_table = table.bucketed(bucket_count)
        self._replace(
            target_table, _rebalance_by_partition(target_table, self.read(table))
        )

    def compact(self, table: Table) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        self.replace(table, self.read(table).hint("rebalance"))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Save `df` as the table `name`, overwriting any existing one, and read it back."""
        return self.replace(Table.like(name, df), df)

    def rewrite(
        self,
        table: Table,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        grouped: bool = False,
    ) -> None:
        """Overwrite the partitions that `affected_df` maps to with `transform(existing rows)`.

        `transform` must only add rows to these partitions and pass rows from others through.
        Bucketed tables are read with a bucketed scan, so a join on series does not shuffle them.
        Set `grouped` if the output is already clustered by partition to avoid another shuffle.
        """
        has_partition_layout = self._has_folders(table)
        table = self.laid_out(table)

        def apply_transform(existing_df: DataFrame) -> DataFrame:
            return (
                transform(existing_df)
                if grouped
                else _rebalance_by_partition(table, transform(existing_df))
            )

        if not has_partition_layout:
            self._replace(table, apply_transform(self.read(table)))
            return
        if not (partitions := get_partition_paths(table, affected_df)):
            return
        if table.buckets:
            with buckets.scan_bucketed_table(
                self.spark, table, self.path(table)
            ) as existing_df:
                self._stage_and_publish(
                    table, transform(_only(table, existing_df, partitions)), partitions
                )
        else:
            self._stage_and_publish(
                table, apply_transform(self.read(table, partitions)), partitions
            )

    def replace_keys(self, table: Table, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete existing rows that match `keys_df` on all its columns, then insert `df`."""

        def delete_and_insert(existing_df: DataFrame) -> DataFrame:
            unmatched_df = existing_df.join(keys_df, keys_df.columns, "left_anti")
            return table.conform(unmatched_df).union(table.conform(df))

        self.rewrite(table, keys_df, delete_and_insert)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        if self._has_folders(table):
            table = self.laid_out(table)
            self._write(table, _rebalance_by_partition(table, df), "append")
        else:
            self.replace(
                table, table.conform(self.read(table)).unionByName(table.conform(df))
            )

    def append_new(self, table: Table, df: DataFrame) -> None:
        """Deduplicate `df` by key and append only new keys, making the call idempotent."""
        key_cols = list(table.key)
        can_prune = table.partitioning and self._has_folders(table)
        existing_df = self.read(
            table, get_partition_paths(self.laid_out(table), df) if can_prune else None
        )
        self.append(
            table, df.dropDuplicates(key_cols).join(existing_df, key_cols, "left_anti")
        )

    def _replace(self, table: Table, df: DataFrame) -> None:
        if self.holds(table):
            self._stage_and_publish(table, df, partitions=None)
        else:
            self._claim(table)
            self._overwrite(table, df)

    def _has_folders(self, table: Table) -> bool:
        """Return whether the table exists with all partition levels. If not, writes replace it."""
        table_exists = self.holds(table)
        path_glob = self.path(table)
        for name in table.partitioning:
            if files.glob_exists(self.spark, f"{path_glob}/*.parquet"):
                return False
            path_glob += f"/{name}=*"
        return table_exists

    def _description_path(self, name: str) -> str:
        return f"{self.root}/_tables/{name}.json"

    def _described(self, name: str) -> Table | None:
        """Load a table definition from metadata; legacy tables use a declared or inferred one."""
        metadata = files.read_text(self.spark, self._description_path(name))
        if _is_complete_json(metadata):
            return Table(**json.loads(metadata))
        if declared := next(
            (table for table in DECLARED_TABLES if table.name == name), None
        ):
            return declared
        if files.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
            reader = self.spark.read.option("recursiveFileLookup", True)
            return Table.like(name, reader.parquet(f"{self.root}/{name}"))
        return None

    def _no_rows(self, table: Table) -> DataFrame:
        return table.conform(self.spark.range(1).limit(0).drop("id"))

    def _scan(self, table: Table, path: str) -> DataFrame:
        with batched_listing(self.spark):
            return self.spark.read.schema(table.stored_ddl).parquet(path)

    def _write(self, table: Table, df: DataFrame, mode: parquet.WriteMode) -> None:
        """Write `df`, sorted if partitioned. If unbucketed, use `_rebalance_by_partition` first."""
        self._require_writable()
        df = table.with_folders(table.conform(df))
        partition_cols = list(table.partitioning)
        if table.buckets:
            # Rewritten partitions were staged per bucket, so they do not need a shuffle.
            if mode != "overwrite_partitions":
                df = df.repartition(table.buckets, "series_id")
            buckets.write(df, table, self.path(table), mode)
            return
        if partition_cols:
            df = df.sortWithinPartitions(*partition_cols, *table.key)
        with limit_task_size(df.sparkSession):
            parquet.write(
                df, self.path(table), mode, partition_cols, compression=_COMPRESSION
            )

    def _overwrite(self, table: Table, df: DataFrame) -> None:
        files.write_text(
            self.spark, self._description_path(table.name), json.dumps(asdict(table))
        )
        self._write(table, df, "overwrite")
        # Views infer the schema from the files, so even an empty table needs one.
        if table.partitioning and not files.glob_exists(
            self.spark, f"{self.path(table)}/*=*"
        ):
            placeholder_partition = "".join(
                f"/{name}=-1" for name in table.partitioning
            )
            parquet.write(
                self._no_rows(table), self.path(table) + placeholder_partition
            )

    def _require_writable(self) -> None:
        if self.read_only:
            raise PermissionError(f"the warehouse at {self.root} was opened read-only")

    def _note_path(self, table: Table) -> str:
        """Return the path of the staging manifest, which is empty unless a publish is pending."""
        return f"{self.root}/_staged/{table.name}.json"

    def _claim(self, table: Table) -> None:
        """Claim the path so a first write can overwrite failed attempts but not unrelated files."""
        self._require_writable()
        if not files.exists(self.spark, self._note_path(table)):
            if files.exists(self.spark, self.path(table)):
                raise FileExistsError(
                    f"{self.path(table)} is not a table of this warehouse"
                )
            files.write_text(self.spark, self._note_path(table), "")

    def _stage_and_publish(
        self, table: Table, df: DataFrame, partitions: list[str] | None
    ) -> None:
        self._require_writable()
        staging_name = f"{table.name}-{uuid.uuid4().hex}"
        staging_dir = files.ManagedFolder(
            self.spark, f"{self.root}/_staged/{staging_name}"
        )
        try:
            df = table.with_folders(table.conform(df))
            if table.partitioning:
                df = df.sortWithinPartitions(*table.partitioning, *table.key)
            with limit_task_size(df.sparkSession):
                parquet.write(df, f"{staging_dir.path}/rows", compression=_COMPRESSION)
        except Exception:
            staging_dir.remove()
            raise
        manifest = {
            "staged": staging_name,
            "partitions": partitions,
            "bucket_count": table.buckets,
        }
        files.write_text(self.spark, self._note_path(table), json.dumps(manifest))
        self._publish(table, **manifest)
        staging_dir.remove()

    def _publish(
        self,
        table: Table,
        staged: str,
        partitions: list[str] | None,
        bucket_count: int = 0,
    ) -> None:
        table = table.bucketed(bucket_count)
        staged_df = self._scan(table, f"{self.root}/_staged/{staged}/rows")
        if partitions is None:
            self._overwrite(table, staged_df)
        else:
            self._write(table, staged_df, "overwrite_partitions")
            # Dynamic partition overwrite skips partitions with no new rows, so clear them here.
            for empty_partition in set(partitions) - set(
                get_partition_paths(table, staged_df)
            ):
                partition_path = f"{self.path(table)}/{empty_partition}"
                if files.exists(self.spark, partition_path):
                    parquet.write(self._no_rows(table), partition_path, "overwrite")
        files.write_text(self.spark, self._note_path(table), "")

    def _finish_interrupted_write(self, table: Table) -> None:
        manifest = files.read_text(self.spark, self._note_path(table))
        # A truncated manifest means that publishing never started.
        if not _is_complete_json(manifest):
            return
        if self.read_only:
            raise UnfinishedWriteError(_TABLE_BUSY_MESSAGE.format(table.name))
        self._publish(table, **json.loads(manifest))


def get_partition_paths(table: Table, df: DataFrame) -> list[str]:
    """The folders of `table` that `rows` fall into, such as 'year=2024/series_range=0'."""
    paths_df = (
        df.select(_folder(table.partitioning).alias("folder")).dropna().distinct()
    )
    return sorted(path for (path,) in paths_df.collect())


def _rebalance_by_partition(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by the partition columns to avoid small files, splitting skewed partitions."""
    if table.buckets or not table.partitioning:
        return df
    return table.with_folders(table.conform(df)).hint("rebalance", *table.partitioning)


def _folder(partition_exprs: Mapping[str, str]) -> Column:
    return F.expr(
        " || '/' || ".join(
            f"'{name}=' || ({expr})" for name, expr in partition_exprs.items()
        )
    )


def _only(table: Table, df: DataFrame, partitions: Collection[str] | None) -> DataFrame:
    if partitions is not None:
        df = df.filter(
            _folder({name: name for name in table.partitioning}).isin(*partitions)
        )
    return df.drop(*BY_SERIES_RANGE)


def _is_complete_json(json_text: str) -> bool:
    """Return whether a JSON object was fully written, based on its braces being balanced."""
    return json_text.endswith("}") and json_text.count("{") == json_text.count("}")
