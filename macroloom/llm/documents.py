"""Build document keys and join per-document results back to the input rows.

Ids may be null or duplicated, so a document is keyed by its id and a hash of its text. Every
operator treats rows with the same key as one document and gives them the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from macroloom.sources.parquet import ensure_parallelism
from macroloom.sources.scratch import ScratchSpace

DOC_KEY = ["doc", "variant"]
_MAX_BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_ROW = 64


def doc_id_or_surrogate(doc_id: Column) -> Column:
    """Return the id or, if it is null, a surrogate id of at least 2^62 derived from the text."""
    surrogate_id = shiftrightunsigned(xxhash64("text"), 2) + 2**62
    return coalesce(doc_id.cast("bigint"), surrogate_id)


def key_columns() -> list[Column]:
    """Return the DOC_KEY columns, derived from `doc_id` and `text`."""
    return [
        doc_id_or_surrogate(col("doc_id")).alias("doc"),
        F.hash("text").alias("variant"),
    ]


def select_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and `text`, with enough parallelism for expensive per-row processing."""
    return ensure_parallelism(docs.select(*columns, "text"))


def materialize_for_join(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Materialize a DataFrame to be joined to the corpus, estimating its size during the write.

    Small results get a broadcast hint to avoid shuffling the corpus; larger ones get a merge hint.
    `extra_bytes` is the size of each row beyond a few numeric columns.
    """
    total_bytes = F.sum(lit(_BYTES_PER_ROW).cast("bigint") + extra_bytes)
    table, metrics = ScratchSpace(df.sparkSession, "side").measured_table(
        df, size=total_bytes
    )
    return table.hint(
        "broadcast" if (metrics["size"] or 0) <= _MAX_BROADCAST_BYTES else "merge"
    )


def nest_with_key(docs: DataFrame) -> DataFrame:
    """Add DOC_KEY and nest the input columns in a `row` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *key_columns())


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join `results`, which has one row per DOC_KEY, to the output of `nest_with_key(docs)`."""
    return nest_with_key(docs).join(results, DOC_KEY, how)
