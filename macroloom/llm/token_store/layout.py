"""File layout of a token store. All binary values are little-endian.

- `ids/*.bin`: raw token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
- `index/*.mph`: the minimal perfect hash for one bucket of keys, stored as pilots then slots.
- `documents/`: a Parquet table with the location of each written row.
- `manifest.json`: the ordered list of shards and buckets. It is written last and is the source of
  truth for which files are valid, so orphan files from failed or retried tasks are harmless.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from macroloom.llm.arrays import find_equal_runs, splitmix64
from macroloom.llm.token_store import perfect_hash
from macroloom.llm.token_store.perfect_hash import PILOT_DTYPE
from macroloom.sources.task_files import open_file

MANIFEST_FILE = "manifest.json"
# `offset` and `n_tokens` are measured in tokens, and `offset` is relative to the shard.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)
# Ranges at most this far apart are coalesced into a single read.
_MAX_GAP_BYTES = 2**12


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the bucket (index file) number for each key."""
    return (splitmix64(perfect_hash.compute_fingerprints(keys)) % num_buckets).astype(
        np.int32
    )


@dataclass(frozen=True)
class Manifest:
    """Token store metadata: its `folder`, token id dtype, shard files and index bucket files.

    It does not require a Spark session, so training jobs can also use it to read documents.
    """

    folder: str
    id_type: str
    end_id: int
    shards: list[tuple[str | None, int]]
    buckets: list[tuple[str | None, int]]

    @classmethod
    def load(cls, folder: str) -> Manifest:
        """Load the manifest of a completed store, even if it was moved after being written."""
        with open_file(f"{folder}/{MANIFEST_FILE}") as file:
            return cls(**json.loads(file.read()) | {"folder": folder})

    def as_json(self) -> str:
        """Serialize the manifest to JSON."""
        return json.dumps(asdict(self))

    @cached_property
    def shard_starts(self) -> np.ndarray:
        """The global token offset at which each shard starts."""
        sizes = np.array([size for _, size in self.shards], np.int64)
        return np.cumsum(sizes) - sizes

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes three reads at any store size."""
        slots, found = self.locate(np.array([key], np.int64))
        return (
            self.read(slots["shard"], slots["offset"], slots["n_tokens"])
            if found[0]
            else None
        )

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot and whether the stored fingerprint matches the key."""
        slots = np.zeros(len(keys), SLOT_DTYPE)
        found = np.zeros(len(keys), bool)
        for bucket, rows in _iter_run_slices(assign_buckets(keys, len(self.buckets))):
            name, size = self.buckets[bucket]
            if not size:
                continue
            fingerprints = perfect_hash.compute_fingerprints(keys[rows])
            ones = np.ones(len(fingerprints), np.int64)
            with open_file(f"{self.folder}/{name}") as file:
                pilots = _read_ranges(
                    file,
                    PILOT_DTYPE,
                    perfect_hash.assign_groups(fingerprints, size),
                    ones,
                )
                slot_idx = perfect_hash.compute_slots(fingerprints, pilots, size)
                slots_offset = perfect_hash.group_count(size) * PILOT_DTYPE.itemsize
                slots[rows] = _read_ranges(
                    file, SLOT_DTYPE, slot_idx, ones, slots_offset
                )
            found[rows] = slots["fingerprint"][rows] == fingerprints
        return slots, found

    def read(
        self, shards: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Read and concatenate the token ids at the given locations."""
        parts = [np.empty(0, self.id_type)]
        counts = counts.astype(np.int64)
        for shard, rows in _iter_run_slices(shards):
            with open_file(f"{self.folder}/{self.shards[shard][0]}") as file:
                parts.append(
                    _read_ranges(file, parts[0].dtype, offsets[rows], counts[rows])
                )
        return np.concatenate(parts)


def _iter_run_slices(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    for start, count in zip(*find_equal_runs(values)):
        yield values[start], slice(start, start + count)


def _read_ranges(
    file: pa.NativeFile,
    dtype: np.dtype,
    starts: np.ndarray,
    counts: np.ndarray,
    base_offset: int = 0,
) -> np.ndarray:
    """Read element ranges from the array stored at byte `base_offset`, in the requested order."""
    order = np.argsort(starts)
    low = starts[order]
    high = np.maximum.accumulate((starts + counts)[order])
    is_span_start = np.append(
        True, (low[1:] - high[:-1]) * dtype.itemsize > _MAX_GAP_BYTES
    )
    span_starts = low[is_span_start]
    sizes = high[np.roll(is_span_start, -1)] - span_starts
    spans = zip(
        (sizes * dtype.itemsize).tolist(),
        (base_offset + span_starts * dtype.itemsize).tolist(),
    )
    buffer = b"".join(file.read_at(size, offset) for size, offset in spans)
    if len(buffer) != sizes.sum() * dtype.itemsize:
        raise OSError("a file of the token store is cut off")
    span_idx = np.searchsorted(span_starts, starts, "right") - 1
    buffer_offsets = (
        (np.cumsum(sizes) - sizes - span_starts)[span_idx] + starts
    ) * dtype.itemsize
    slices = map(
        slice,
        buffer_offsets.tolist(),
        (buffer_offsets + counts * dtype.itemsize).tolist(),
    )
    return np.frombuffer(b"".join(map(buffer.__getitem__, slices)), dtype)
