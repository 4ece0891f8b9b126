"""Shuffle large numbers of tiny records, such as one per word of a corpus.

Spark's per-row overhead is several times the size of such a record. Each task therefore batches the
records for each shard into one compressed row, a packet, and Spark shuffles the packets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from macroloom.llm.arrays import find_equal_runs
from macroloom.session import shuffle_partitions

# `kind` distinguishes the record types sent to the same shard.
PACKET_SCHEMA = "shard int, kind int, payload binary"
_MIN_ROWS_FOR_CODE_TABLE = 256
_CELL_COUNT = np.dtype([("cell", np.uint32), ("count", np.int64)])

Batches = Iterator[pa.RecordBatch]


def shard_count(spark: SparkSession, num_records: int, records_per_shard: int) -> int:
    """Return enough shards for full parallelism and at most about `records_per_shard` in each."""
    return max(shuffle_partitions(spark), math.ceil(num_records / records_per_shard))


def as_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one column per field; all but the first may be scalars."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def pack(records: np.ndarray, shard_ids: np.ndarray, kind: int = 0) -> pa.RecordBatch:
    """Compress records into one packet per shard in `shard_ids`, preserving order within each."""
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.argsort(shard_ids, kind="stable")
    starts, lengths = find_equal_runs(shard_ids[order])
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, length in zip(starts, lengths):
        # Transpose into byte planes: bytes at the same offset are similar and compress better together.
        planes = record_bytes.take(order[start : start + length], axis=0).T
        stream = compressor.compressobj(planes.size)
        parts = []
        for block in planes if length >= _MIN_ROWS_FOR_CODE_TABLE else [planes]:
            parts.append(stream.compress(np.ascontiguousarray(block).ravel()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        payloads.append(b"".join([*parts, stream.flush()]))
    schema = pa.schema(
        {"shard": pa.int32(), "kind": pa.int32(), "payload": pa.binary()}
    )
    return pa.record_batch(
        [shard_ids[order[starts]], [kind] * len(starts), payloads], schema=schema
    )


def unpack(
    batches: Iterable[pa.RecordBatch], dtype_for_kind: Callable[[int], np.dtype]
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Group consecutive packets by kind, yielding the kind and one lazily decoded array per packet."""
    decompressor = zstandard.ZstdDecompressor()

    def decode_packet(packet: dict) -> np.ndarray:
        dtype = dtype_for_kind(packet["kind"])
        planes = np.frombuffer(decompressor.decompress(packet["payload"]), np.uint8)
        return planes.reshape(dtype.itemsize, -1).T.ravel().view(dtype)

    packets = (
        row
        for batch in batches
        for i in range(len(batch))
        for row in batch[i : i + 1].to_pylist()
    )
    return (
        (kind, map(decode_packet, group))
        for kind, group in groupby(packets, itemgetter("kind"))
    )


def map_shards(
    packets: DataFrame, num_shards: int, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Partition packets by shard and stream each partition through `func`, sorted by kind."""
    partitioned = packets.repartitionById(num_shards, "shard").sortWithinPartitions(
        "kind"
    )
    return partitioned.mapInArrow(func, schema)


def task_number() -> int:
    """Return the current task's partition id. Inside a `map_shards` function, this is the shard id."""
    return TaskContext.get().partitionId()


def aggregate_counts(
    df: DataFrame, count_partition: Callable[[Batches], np.ndarray], cells: int
) -> np.ndarray:
    """Apply `count_partition` to each partition and sum the resulting arrays of length `cells`."""
    # Merging partial counts is much cheaper than computing them, so use fewer tasks.
    num_shards = math.ceil(shuffle_partitions(df.sparkSession) / 16)

    def pack_counts(counts: np.ndarray) -> Batches:
        nonzero = np.flatnonzero(counts != 0)
        yield pack(
            as_records(_CELL_COUNT, nonzero, counts[nonzero]),
            nonzero * num_shards // cells,
        )

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(cells, np.int64)
        for _, packets in unpack(batches, lambda _: _CELL_COUNT):
            for records in packets:
                counts[records["cell"]] += records["count"]
        return counts

    partials = df.mapInArrow(
        lambda batches: pack_counts(count_partition(batches)), PACKET_SCHEMA
    )
    totals = map_shards(
        partials,
        num_shards,
        lambda batches: pack_counts(sum_counts(batches)),
        PACKET_SCHEMA,
    )
    return sum_counts(totals.toArrow().to_batches())
