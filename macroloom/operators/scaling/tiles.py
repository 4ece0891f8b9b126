"""Comparing two sets of rows with matrix products, in tiles of bounded size.

Exact similarity has no key to join on. Instead of turning pairs into rows, a kernel scores a block
of probes against a block of the corpus and emits only its matches. Both sides have a unique `id`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroloom.operators.scaling.ranking import with_row_number
from macroloom.sources.scratch import materialize

BLOCK_ROWS = 8192
TILE_KEY = ["probe_block", "corpus_block"]

# Takes non-empty probes and corpus, and yields the columns of its matches, a few at a time.
Kernel = Callable[[pa.Table, pa.Table], Iterator[list]]


def compare_all(
    probes: DataFrame,
    corpus: DataFrame,
    kernel: Kernel,
    columns: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run a kernel over all probes and the whole corpus.

    Probes that fit into one block are broadcast and the corpus is scanned where it lies. With
    more of them, both sides are shuffled into tiles.
    """
    few = probes.limit(block_rows + 1).toArrow()
    if few.num_rows > block_rows:
        everything = lit(0).alias("group")
        probes = probes.select("*", everything)
        corpus = corpus.select("*", everything)
        return compare_within_groups(
            probes, corpus, "group", kernel, columns, block_rows
        )
    return _score_broadcast(few, corpus, kernel, columns)


def compare_within_groups(
    probes: DataFrame,
    corpus: DataFrame,
    group: str,
    kernel: Kernel,
    columns: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run a kernel over the probes and corpus rows of each group, splitting large groups in tiles.

    Both inputs are read twice, once to count them, and there should be few groups.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(group).agg(ceil(count("*") / block_rows).alias(name))

    def tiled(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(sizes, group).select(
            # Renaming gives each side columns of its own, even if both come from one table.
            *(col(name).alias(name) for name in rows.columns),
            pmod(xxhash64("id"), col(f"{own}_blocks")).alias(f"{own}_block"),
            explode(sequence(lit(0), col(f"{other}_blocks") - 1)).alias(
                f"{other}_block"
            ),
        )

    # Written out, the sizes are known to be small and are joined without shuffling the rows.
    sizes = materialize(
        blocks(probes, "probe_blocks").join(blocks(corpus, "corpus_blocks"), group),
        "tile-sizes",
    )
    sides = tiled(probes, "probe", "corpus"), tiled(corpus, "corpus", "probe")
    return _score_tiles(*sides, [group, *TILE_KEY], kernel, columns)


def compare_overlapping(
    probes: DataFrame,
    corpus: DataFrame,
    min_overlap: int,
    kernel: Kernel,
    columns: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """As `compare_all`, for rows that match only if their spans share `min_overlap` numbers.

    A row's `span` is a struct of the whole numbers `first` and `last`, both included. The kernel
    meets every pair that overlaps enough once, and may meet others.
    """
    few = probes.limit(block_rows + 1).toArrow()
    if few.num_rows > block_rows:
        sides = assign_overlap_tiles(probes, corpus, min_overlap, block_rows)
        return _score_tiles(*sides, TILE_KEY, kernel, columns)
    return _score_broadcast(few, corpus, kernel, columns)


def assign_overlap_tiles(
    probes: DataFrame, corpus: DataFrame, min_overlap: int, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Both sides, with each row once for every TILE in which its `span` may find a partner.

    Rows of like span share a block. Two blocks are paired in the era, a stretch of `min_overlap`
    numbers, in which their overlap starts, so blocks of different eras never meet.
    """

    def era(number: Column) -> Column:
        return floor(number / max(min_overlap, 1))

    def overlap(one: str, other: str) -> Column:
        start = greatest(f"{one}.first", f"{other}.first")
        return least(f"{one}.last", f"{other}.last") - start + 1

    def blocked(rows: DataFrame, side: str) -> DataFrame:
        order = [era(col("span.last")), col("span.first"), "id"]
        block = expr(f"(position - 1) DIV {block_rows:d}").alias(f"{side}_block")
        return with_row_number(rows, order, "position").select(*rows.columns, block)

    def spans_by_era(rows: DataFrame, side: str) -> DataFrame:
        first = F.min("span.first")
        last = F.max("span.last")
        spans = rows.groupBy(f"{side}_block").agg(
            struct(first.alias("first"), last.alias("last")).alias(f"{side}_span"),
            sequence(era(first), era(last)).alias("era"),
        )
        return spans.withColumn("era", explode("era"))

    def tiled(rows: DataFrame, own: str, other: str) -> DataFrame:
        sent = rows.join(tiles, f"{own}_block")
        sent = sent.where(overlap("span", f"{other}_span") >= min_overlap)
        # Renaming gives each side tile numbers of its own, although both come from one table.
        return sent.select(
            *(col(name).alias(name) for name in [*rows.columns, f"{other}_block"])
        )

    probes = blocked(probes, "probe")
    corpus = blocked(corpus, "corpus")
    tiles = materialize(
        spans_by_era(probes, "probe")
        .join(spans_by_era(corpus, "corpus"), "era")
        .where(col("era") == era(greatest("probe_span.first", "corpus_span.first")))
        .where(overlap("probe_span", "corpus_span") >= min_overlap),
        "tiles",
    )
    return tiled(probes, "probe", "corpus"), tiled(corpus, "corpus", "probe")


def _score_broadcast(
    probes: pa.Table, corpus: DataFrame, kernel: Kernel, columns: str
) -> DataFrame:
    shared = corpus.sparkSession.sparkContext.broadcast(probes)
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _run_kernel(kernel, shared.value, pa.table(batch), schema)

    return corpus.mapInArrow(scan, columns)


def _score_tiles(
    probes: DataFrame, corpus: DataFrame, tile: list[str], kernel: Kernel, columns: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def score(probe_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _run_kernel(kernel, probe_block, corpus_block, schema), schema
        )

    return (
        probes.groupBy(tile).cogroup(corpus.groupBy(tile)).applyInArrow(score, columns)
    )


def _run_kernel(
    kernel: Kernel, probes: pa.Table, corpus: pa.Table, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    if probes.num_rows and corpus.num_rows:
        for columns in kernel(probes, corpus):
            yield pa.record_batch(columns, schema=schema)
