"""Approximate token counts, stored at one byte per cell in a table sized to the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from macroloom.llm.arrays import find_equal_runs
from macroloom.llm.packets import (
    PACKET_SCHEMA,
    Batches,
    as_records,
    pack,
    map_shards,
    task_number,
    unpack,
)
from macroloom.session import shuffle_partitions

TOKEN_BITS = 40
# The table is broadcast, so it is capped at 64 MB unless the caller requests more.
MIN_COUNTER_BITS, MAX_COUNTER_BITS = 16, 26
_TOKENS_PER_CELL = 8
_CELL_BITS_PER_SHARD = 22
# Merging partial counts is much cheaper than computing them.
_PARTITIONS_PER_SHARD = 16
_BUFFERED_TOKENS = 2**22
_LEVELS_PER_DOUBLING = 6
_COUNT_OF_LEVEL = np.append(0, np.exp2(np.arange(255) / _LEVELS_PER_DOUBLING))
_CELL_COUNT = np.dtype([("cell", np.uint32), ("count", np.uint32)])

TokenExtractor = Callable[[Batches], Iterator[np.ndarray]]


def counter_bits_for(n_tokens: int) -> int:
    """Return the log2 table size for `n_tokens`, chosen so collisions don't mask rare tokens."""
    bits = (n_tokens // _TOKENS_PER_CELL).bit_length()
    return min(max(bits, MIN_COUNTER_BITS), MAX_COUNTER_BITS)


class TokenCounts:
    """Upper bounds on token frequencies, stored in a broadcast table of 2^bits bytes.

    Tokens that hash to the same cell are counted together, and counts are quantized on a log scale.
    Both approximations affect only performance, not which lines match. Tasks count one buffer of
    tokens at a time and each shard sums a range of cells, so no task holds all the exact counts.
    """

    def __init__(self, rows: DataFrame, tokens_of: TokenExtractor, bits: int) -> None:
        if not 0 <= bits <= 32:
            raise ValueError("a table of counts must have between 2^0 and 2^32 cells")
        spark = rows.sparkSession
        parallelism_bits = (
            shuffle_partitions(spark) // _PARTITIONS_PER_SHARD
        ).bit_length()
        range_bits = min(max(bits - parallelism_bits, 0), _CELL_BITS_PER_SHARD)
        count_partition = partial(
            _count_tokens, tokens_of=tokens_of, bits=bits, range_bits=range_bits
        )
        levels_df = map_shards(
            rows.mapInArrow(count_partition, PACKET_SCHEMA),
            2 ** (bits - range_bits),
            partial(_quantize_shard_counts, cells=2**range_bits),
            "shard int, levels binary",
        )
        levels = np.zeros((2 ** (bits - range_bits), 2**range_bits), np.uint8)
        for shard, shard_levels in levels_df.collect():
            levels[shard] = np.frombuffer(shard_levels, np.uint8)
        self._levels = spark.sparkContext.broadcast(levels.ravel())
        self._shift = TOKEN_BITS - bits

    def level(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log-quantized count as a byte: 0 if never seen, 1 if seen once."""
        return self._levels.value[(tokens >> self._shift).view(np.int64)]

    def at_most(self, tokens: np.ndarray) -> np.ndarray:
        """Return an upper bound on each token's count."""
        return _COUNT_OF_LEVEL[self.level(tokens)]

    def total(self, other: TokenCounts) -> float:
        """Return an upper bound on the total count of tokens also seen in `other`.

        Both tables must be the same size.
        """
        levels, n_cells = np.unique_counts(self._levels.value[other._levels.value > 0])
        return float(_COUNT_OF_LEVEL[levels] @ n_cells)


def _count_tokens(
    batches: Batches, tokens_of: TokenExtractor, bits: int, range_bits: int
) -> Batches:
    def pack_counts(cell_arrays: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.concatenate(cell_arrays)
        cells.sort()
        starts, counts = find_equal_runs(cells)
        shard_ids, cell_offsets = np.divmod(cells[starts], 2**range_bits)
        return pack(as_records(_CELL_COUNT, cell_offsets, counts), shard_ids)

    buffer, n_buffered = [], 0
    for tokens in tokens_of(batches):
        buffer.append((tokens >> TOKEN_BITS - bits).astype(np.uint32))
        n_buffered += len(tokens)
        if n_buffered >= _BUFFERED_TOKENS:
            yield pack_counts(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pack_counts(buffer)


def _quantize_shard_counts(batches: Batches, cells: int) -> Batches:
    counts = np.zeros(cells, np.int64)
    for _, packets in unpack(batches, lambda _: _CELL_COUNT):
        for records in packets:
            counts[records["cell"]] += records["count"]
    levels = np.zeros(cells, np.uint8)
    seen = counts > 0
    levels[seen] = np.minimum(
        np.ceil(np.log2(counts[seen]) * _LEVELS_PER_DOUBLING) + 1, 255
    )
    if seen.any():
        shard = pa.array([task_number()], pa.int32())
        yield pa.record_batch({"shard": shard, "levels": pa.array([levels.tobytes()])})
