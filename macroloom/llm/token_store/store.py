"""Write a corpus as shards of token ids and fetch documents from them by key.

The texts are range-partitioned by document id in a single shuffle, and one task encodes and writes
each partition. Keys are hashed into buckets of bounded size, each with its own minimal perfect
hash. Only file names and sizes are collected to the driver.
"""

from __future__ import annotations

import math
import uuid
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from macroloom.functions.arrays import build_list_array
from macroloom.llm.arrays import slice_by_weight
from macroloom.llm.characters import iter_chunks
from macroloom.llm.packets import Batches, as_records, shard_count, task_number
from macroloom.llm.token_store import perfect_hash
from macroloom.llm.token_store.encoding import Encoder
from macroloom.llm.token_store.layout import (
    MANIFEST_FILE,
    SLOT_DTYPE,
    Manifest,
    assign_buckets,
)
from macroloom.session import eager_shuffle_cleanup
from macroloom.sources import files, parquet
from macroloom.sources.task_files import create_file

_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_DOCUMENT_SCHEMA = f"{_LOCATION_SCHEMA}, file string"
# Keep batches small, since encoding uses many times the input size in memory.
_TEXT_BATCH_BYTES = 2**21
_TOKEN_BATCH_SIZE = 2**20
_NUM_SALTS = 16


class TokenStore:
    """Reader for a completed token store. Its folder must be readable by all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.manifest = Manifest.load(folder)
        # Small enough to broadcast: one entry per task that wrote a file.
        self._shared = spark.sparkContext.broadcast(self.manifest)

    @property
    def documents(self) -> DataFrame:
        """The `doc_id`, `shard`, in-shard `offset`, `n_tokens` and `file` of every written row."""
        return self._spark.read.schema(_DOCUMENT_SCHEMA).parquet(
            f"{self.manifest.folder}/documents"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return each requested `doc_id` with its global token offset `start` and its token `ids`.

        Both are null for null or unknown keys. Duplicate keys each get a row, other columns are
        ignored, and empty input yields empty output. Cost scales with the keys, not the store size.
        """
        # Salt by input partition so that even lookups of one hot key spread across several tasks.
        salted_keys = keys.select(
            col("doc_id").cast("bigint"),
            (spark_partition_id() % _NUM_SALTS).alias("salt"),
        )
        locations = (
            salted_keys.withColumn("bucket", _bucket_column(len(self.manifest.buckets)))
            .repartition("bucket", "salt", pmod(F.hash("doc_id"), _NUM_SALTS))
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_locate_documents, manifest=self._shared),
                f"{_LOCATION_SCHEMA}, salt int",
            )
        )
        num_partitions = shard_count(self._spark, len(self.manifest.shards), 1)
        return (
            locations.repartition(
                num_partitions, "shard", expr(f"offset DIV {_TOKEN_BATCH_SIZE}"), "salt"
            )
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                partial(_read_token_ids, manifest=self._shared),
                "doc_id long, start long, ids array<int>",
            )
        )


def write_token_store(
    docs: DataFrame,
    tokenizer_file: str | Path,
    folder: str,
    end_id: int,
    shard_bytes: int = 2**28,
    bucket_keys: int = 2**20,
) -> TokenStore:
    """Encode each `text` in full, append `end_id`, and write the ids in ascending `doc_id` order.

    `tokenizer_file` is a `tokenizers` JSON file, read on the driver, and `folder` must not exist
    yet. Each shard covers up to roughly `shard_bytes` of text, and each index file up to roughly
    `bucket_keys` keys.

    Null or empty text is encoded as just `end_id`. All rows are written, including duplicates. Rows
    with the same id are stored contiguously, ordered by text hash, and only the first is indexed.
    Rows with a null id come first and are not indexed. Other columns are ignored, and empty input
    yields an empty store.
    """
    spark = docs.sparkSession
    folder = str(folder).rstrip("/")
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists; a token store needs a new folder")
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must lie between 0 and 2^31 - 1")
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    id_type = "<u2" if max(encoder.highest_id, end_id) < 2**16 else "<u4"
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    num_rows, text_bytes = texts.select(count("*"), F.sum(octet_length("text"))).first()

    tiebreakers = {"variant": xxhash64("text"), "origin": spark_partition_id()}
    write_shard = partial(
        _write_shard,
        folder=folder,
        encoder=spark.sparkContext.broadcast(encoder),
        end_id=end_id,
        id_type=id_type,
    )
    num_shards = shard_count(spark, text_bytes or 0, shard_bytes)
    partitioned = texts.withColumns(tiebreakers).repartitionByRange(
        num_shards, "doc_id", *tiebreakers
    )
    written = partitioned.sortWithinPartitions("doc_id", *tiebreakers).mapInArrow(
        write_shard, _DOCUMENT_SCHEMA
    )
    with eager_shuffle_cleanup(spark):
        parquet.write(written, f"{folder}/documents")
    locations = spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{folder}/documents")

    num_buckets = max(
        math.ceil(num_rows / bucket_keys), spark.sparkContext.defaultParallelism
    )
    first_location = F.min(struct("shard", "offset", "n_tokens")).alias("first")
    index_files = (
        locations.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(first_location)
        .select("doc_id", "first.*", _bucket_column(num_buckets).alias("bucket"))
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(
            partial(_write_bucket, folder=folder), "bucket long, file string, size long"
        )
    )
    shard_files = locations.groupBy("shard", "file").agg(F.sum("n_tokens"))
    manifest = Manifest(
        folder,
        id_type,
        end_id,
        _build_file_list(shard_files, num_shards),
        _build_file_list(index_files, num_buckets),
    )
    files.write_text(spark, f"{folder}/{MANIFEST_FILE}", manifest.as_json())
    return TokenStore(spark, folder)


def _build_file_list(
    files_df: DataFrame, num_partitions: int
) -> list[tuple[str | None, int]]:
    by_partition = {
        partition_id: (name, size) for partition_id, name, size in files_df.collect()
    }
    return [
        by_partition.get(partition_id, (None, 0))
        for partition_id in range(num_partitions)
    ]


def _bucket_column(num_buckets: int) -> Column:
    def compute_buckets(keys: pa.Array) -> pa.Array:
        return pa.array(assign_buckets(keys.fill_null(0).to_numpy(), num_buckets))

    return arrow_udf(compute_buckets, "int")("doc_id")


def _unique_file_name(subdir: str, extension: str) -> str:
    """Return a file name that is unique to the current task attempt."""
    return f"{subdir}/{task_number():06d}-{uuid.uuid4().hex}.{extension}"


def _write_shard(
    batches: Batches, folder: str, encoder: Broadcast, end_id: int, id_type: str
) -> Batches:
    chunks = iter_chunks(batches, _TEXT_BATCH_BYTES)
    name = _unique_file_name("ids", "bin")
    tokens_written = 0
    if (first_chunk := next(chunks, None)) is None:
        return
    with create_file(f"{folder}/{name}") as file:
        for chunk in chain([first_chunk], chunks):
            ids, counts = encoder.value.encode(chunk["text"])
            file.write(
                np.insert(ids, np.cumsum(counts), end_id).astype(id_type).tobytes()
            )
            offsets = tokens_written + np.cumulative_sum(
                counts + 1, include_initial=True
            )
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), task_number(), np.int32),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "file": pa.repeat(name, len(chunk)),
                }
            )
    # Spark keeps idle Python workers alive, and each would otherwise retain its peak memory.
    pa.default_memory_pool().release_unused()


def _write_bucket(batches: Batches, folder: str) -> Batches:
    if not (buffered := list(batches)):
        return
    locations = pa.Table.from_batches(buffered)
    fingerprints = perfect_hash.compute_fingerprints(locations["doc_id"].to_numpy())
    size = len(locations)
    pilots = perfect_hash.find_pilots(fingerprints)
    key_pilots = pilots[perfect_hash.assign_groups(fingerprints, size)]
    slots = np.empty(size, SLOT_DTYPE)
    slots[perfect_hash.compute_slots(fingerprints, key_pilots, size)] = as_records(
        SLOT_DTYPE,
        fingerprints,
        *(locations[name].to_numpy() for name in SLOT_DTYPE.names[1:]),
    )
    name = _unique_file_name("index", "mph")
    with create_file(f"{folder}/{name}") as file:
        file.write(pilots.tobytes() + slots.tobytes())
    yield pa.record_batch({"bucket": [task_number()], "file": [name], "size": [size]})


def _locate_documents(batches: Batches, manifest: Broadcast) -> Batches:
    for batch in batches:
        slots, found = manifest.value.locate(batch["doc_id"].fill_null(0).to_numpy())
        missing = ~found | batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": pa.array(slots["shard"], mask=missing),
                "offset": slots["offset"],
                "n_tokens": slots["n_tokens"].astype(np.int64) * ~missing,
                "salt": batch["salt"],
            }
        )


def _read_token_ids(batches: Batches, manifest: Broadcast) -> Batches:
    for batch in batches:
        for rows in slice_by_weight(batch["n_tokens"].to_numpy(), _TOKEN_BATCH_SIZE):
            chunk = batch[rows]
            missing = chunk["shard"].is_null()
            found = ~missing.to_numpy(zero_copy_only=False)
            shards = chunk["shard"].fill_null(0).to_numpy()
            offsets = chunk["offset"].to_numpy()
            counts = chunk["n_tokens"].to_numpy()
            ids = manifest.value.read(shards[found], offsets[found], counts[found])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "start": pa.array(
                        manifest.value.shard_starts[shards] + offsets, mask=~found
                    ),
                    "ids": build_list_array(
                        pa.array(ids.astype(np.int32)), counts, missing
                    ),
                }
            )
