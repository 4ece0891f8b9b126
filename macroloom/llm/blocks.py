"""Share a table with every task as bounded-size blocks that are read one at a time."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod
from pyspark.sql.pandas.types import to_arrow_schema

from macroloom.sources import files, parquet, task_files
from macroloom.sources.scratch import create_temp_folder


class SharedBlocks:
    """A table partitioned into `count` blocks by the hash column `key`.

    The caller chooses `count` to bound the block size. A single block is broadcast. Multiple blocks
    are written to shared storage and read by tasks with PyArrow, so no machine ever holds the
    whole table.
    """

    def __init__(self, rows: DataFrame, key: str, count: int) -> None:
        spark = rows.sparkSession
        self.count = count
        self._schema = to_arrow_schema(rows.schema.toNullable())
        if count == 1:
            self._only = spark.sparkContext.broadcast(rows.toArrow())
        else:
            self._folder = files.qualify_path(
                spark, f"{create_temp_folder(spark, 'blocks')}/rows"
            )
            partitioned = rows.withColumn("block", pmod(key, count)).repartition(
                count, "block"
            )
            parquet.write(
                partitioned, self._folder, partition_by=["block"], compression="zstd"
            )

    def read(self, block_id: int) -> pa.Table:
        """Read one block as an Arrow table, which may be empty."""
        if self.count == 1:
            return self._only.value
        folder = f"{self._folder}/block={block_id}"
        tables = [self._schema.empty_table()]
        for name in task_files.list_folder(folder):
            if name.endswith(".parquet"):
                with task_files.open_file(f"{folder}/{name}") as file:
                    tables.append(
                        pq.ParquetFile(file).read(use_threads=False).cast(self._schema)
                    )
        return pa.concat_tables(tables)
