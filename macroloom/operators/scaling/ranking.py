"""Distributed row numbers, lag/lead, medians and surrogate ids for groups too large for a task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from macroloom.functions.columns import ColumnOrName, map_lookup
from macroloom.sources.scratch import materialize

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
_ROW_MASK = (1 << 33) - 1
_ID_BUCKETS = 1024


def _range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort rows, adding the partition id (`_slice`) and row index (`_place`).

    The result is materialized because Spark resamples the partition boundaries on every action.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    indexed = rows.orderBy(*order_by).withColumns(
        {"_slice": spark_partition_id(), "_place": row_index}
    )
    return materialize(indexed, "ranking")


def with_row_number(
    rows: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. `order_by` must break all ties."""
    partitioned = _range_partition_and_sort(rows, order_by)
    sizes = dict(sorted(partitioned.groupBy("_slice").count().collect()))
    offsets = dict(zip(sizes, accumulate(sizes.values(), initial=1)))
    offset = map_lookup(col("_slice").cast("string"), offsets, "bigint")
    return partitioned.withColumn(output_col, offset + col("_place")).drop(
        "_slice", "_place"
    )


def with_group_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, along with `group_size`.

    A group can span any number of partitions, and only its per-partition counts go through a
    single window. `order_by` must break all ties. Null is treated as a regular group value.
    """
    partitioned = _range_partition_and_sort(rows, [*group_cols, *order_by]).withColumn(
        "_group", struct(*group_cols)
    )
    group_window = Window.partitionBy("_group")
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(count("*").alias("rows"), F.max("_place").alias("last_place"))
        .select(
            "_group",
            "_slice",
            (
                F.sum("rows").over(group_window.orderBy("_slice")) - col("last_place")
            ).alias("_offset"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    position = (col("_offset") + col("_place")).alias(output_col)
    return partitioned.join(offsets, ["_group", "_slice"]).select(
        *rows.columns, position, "group_size"
    )


class SortedGroups:
    """Rows sorted within groups, where any group may be too large for one task.

    Rows are evenly range-partitioned, and window functions run within each partition. A group that
    crosses a boundary is the first group of the next partition, so there are fewer such groups
    than partitions and their boundary metadata is safe to broadcast.

    `group_cols` must be non-null, and `order_by` must break all ties.
    """

    def __init__(
        self, rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self.rows = _range_partition_and_sort(rows, [*group_cols, *order_by])
        self._group = list(group_cols)
        self._at_cuts = broadcast(self.rows.filter("_place = 0").select(*group_cols))

    def with_neighbors(
        self, rows: DataFrame, neighbor_cols: Sequence[str]
    ) -> DataFrame:
        """Add a 1-based `position`, `group_size`, and the `neighbor_cols` of adjacent rows.

        `rows` must be `self.rows` or a subset of it. The `previous` and `next` structs are null
        for a group's first and last row, respectively.
        """
        partition_key = [*self._group, "_slice"]
        row = struct(*neighbor_cols)
        group_window = Window.partitionBy(self._group)
        across_partitions = group_window.orderBy("_slice")
        boundary_info = struct(
            (F.sum("size").over(across_partitions) - col("size")).alias("earlier"),
            (F.sum("size").over(group_window) - col("size")).alias("others"),
            lag("last").over(across_partitions).alias("previous"),
            lead("first").over(across_partitions).alias("next"),
        )
        boundaries = (
            rows.join(self._at_cuts, self._group, "left_semi")
            .groupBy(partition_key)
            .agg(
                count("*").alias("size"),
                min_by(row, "_place").alias("first"),
                max_by(row, "_place").alias("last"),
            )
            .select(*partition_key, boundary_info.alias("_seam"))
        )
        local_window = Window.partitionBy(partition_key).orderBy("_place")
        full_frame = local_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_cols = {
            "position": F.row_number().over(local_window) + zeroifnull("_seam.earlier"),
            "group_size": count("*").over(full_frame) + zeroifnull("_seam.others"),
            "previous": coalesce(lag(row).over(local_window), "_seam.previous"),
            "next": coalesce(lead(row).over(local_window), "_seam.next"),
        }
        return (
            rows.join(broadcast(boundaries), partition_key, "left")
            .withColumns(new_cols)
            .drop("_seam")
        )


def exact_median(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Compute a non-null column's `median` per group, averaging the middle two for even counts."""
    projected = rows.select(*group_cols, value_col, *tie_breakers)
    return (
        with_group_row_number(
            projected, group_cols, [value_col, *tie_breakers], "position"
        )
        .filter("2 * position BETWEEN group_size AND group_size + 2")
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"))
    )


def assign_surrogate_ids(
    rows: DataFrame, key: Sequence[str], existing: DataFrame, id_col: str
) -> DataFrame:
    """Assign each row a surrogate id in `id_col` that is greater than every id in `existing`.

    Rows are hashed by their unique `key` into buckets that are numbered in parallel, each in its
    own residue class. Ids are deterministic and, like a database sequence, may have gaps.
    """
    max_id = existing.select(greatest(F.max(id_col), lit(0))).scalar()
    bucket = pmod(xxhash64(*key), _ID_BUCKETS)
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint")
    )
    return rows.withColumn(id_col, max_id + (row_number - 1) * _ID_BUCKETS + bucket + 1)
