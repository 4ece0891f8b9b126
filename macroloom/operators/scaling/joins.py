"""Broadcast joins, salted joins for skewed keys, and all-pairs generation."""

from __future__ import annotations

import copy
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from macroloom.functions.columns import ColumnOrName, map_lookup
from macroloom.session import shuffle_partitions

ROWS_PER_SALT = 250_000
_SALTS_PER_PARTITION = 8
_SPLITS_PER_KEY = 2**14
MAX_BROADCAST_BYTES = 64 * 2**20


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Estimate whether a DataFrame of numeric and string columns is small enough to broadcast."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{16 * len(rows.columns)}L", *string_sizes])
    (total_bytes,) = rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return total_bytes <= max_bytes


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if `rows` is small enough, and a sort-merge join hint otherwise.

    The size is measured from the data because Spark cannot estimate cardinality after a filter or
    an explode. Assumes numeric and string columns.
    """
    return rows.hint("broadcast" if fits_broadcast(rows, max_bytes) else "merge")


class SaltedRows:
    """A DataFrame prepared for salted many-to-one joins on skewed keys.

    Adaptive query execution splits a hot key only by byte size, and only between two freshly
    shuffled inputs. This class covers the other cases: lookups that come directly from an
    aggregation, and narrow rows that become wide or expensive after the join. Hot keys are counted
    once and reused across joins.

    Each key is split into salt buckets of `rows_per_salt` rows or an eighth of an average
    partition, whichever is larger. This salts every key that could skew the join while bounding
    the number of salted keys. Pass `counts` to reuse a precomputed `count` per key.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        spread_by: Sequence[ColumnOrName],
        rows_per_salt: int = ROWS_PER_SALT,
        counts: DataFrame | None = None,
    ) -> None:
        self._rows = rows
        self._key = list(key)
        self._spread_by = list(spread_by)
        self._fingerprint = xxhash64(*key).cast("string")
        max_salts = _SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
        counts = rows.groupBy(*key).count() if counts is None else counts
        large_keys = counts.filter(col("count") > rows_per_salt).select(
            self._fingerprint, "count"
        )
        # At most `max_salts` keys can each hold more than 1 / max_salts of the rows.
        hot_keys = dict(large_keys.orderBy(desc("count")).take(max_salts))
        bucket_size = (
            max(rows_per_salt, rows.count() / max_salts) if hot_keys else rows_per_salt
        )
        self._salts = {
            key_hash: math.ceil(size / bucket_size)
            for key_hash, size in hot_keys.items()
            if size > bucket_size
        }

    @classmethod
    def of_table(cls, table: DataFrame, key: Sequence[str]) -> SaltedRows:
        """Salt a Parquet table by file and row position, which also distributes duplicate rows."""
        return cls(table, key, [table.metadataColumn("_metadata")])

    def reuse_for(
        self, rows: DataFrame, key: Sequence[str] | None = None
    ) -> SaltedRows:
        """Salt another DataFrame with a similar key distribution, without recounting keys."""
        other = copy.copy(self)
        other._rows, other._key = rows, list(key or self._key)
        other._fingerprint = xxhash64(*other._key).cast("string")
        return other

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner-, semi- or left-join the rows to `lookup`. The join key types must match."""
        if not self._salts:
            return self._rows.join(lookup, self._key, how)
        num_salts = coalesce(
            map_lookup(self._fingerprint, self._salts, "bigint"), lit(1)
        )
        salted = self._rows.withColumn(
            "_salt", pmod(xxhash64(*self._spread_by), num_salts)
        )
        replicated = lookup.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self._key, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a one-off `SaltedRows` join, salting hot keys by a hash of all columns."""
    return SaltedRows(rows, [key], rows.columns).join(lookup, how)


def split_key_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner-, semi- or anti-join rows so wide that even a few thousand would overload a task.

    Every key is salted by the `spread_by` column. Only the distinct salted keys are joined to
    `lookup` on the original key; the full rows are shuffled by salted key.
    """
    salted_key = [*key, "_piece"]
    salted = rows.withColumn("_piece", pmod(xxhash64(spread_by), _SPLITS_PER_KEY))
    distinct_keys = salted.select(salted_key).distinct()
    matched = distinct_keys.join(
        lookup, list(key), "inner" if how == "inner" else "left_semi"
    )
    return salted.join(
        matched.repartition(*salted_key).hint("merge"), salted_key, how
    ).drop("_piece")


def generate_unordered_pairs(rows: DataFrame, key: str) -> DataFrame:
    """Return every unordered pair of rows as structs `a` and `b`, with the lower `key` in `a`.

    Intended for distance tables, which output every pair. Rows are hashed into blocks and each
    block pair has its own join key, so the pairs are distributed evenly across tasks.
    """
    num_blocks = math.ceil(
        2 * math.sqrt(rows.sparkSession.sparkContext.defaultParallelism)
    )
    block_id = pmod(F.hash(key), num_blocks)
    all_blocks = explode(sequence(lit(0), lit(num_blocks - 1)))
    row = struct(*rows.columns)
    left = rows.select(
        row.alias("a"), block_id.alias("block_a"), all_blocks.alias("block_b")
    )
    right = rows.select(
        row.alias("b"), all_blocks.alias("block_a"), block_id.alias("block_b")
    )
    return (
        left.join(right.hint("merge"), ["block_a", "block_b"])
        .filter(col("a")[key] < col("b")[key])
        .select("a", "b")
    )
