"""Candidate pair generation using prefix, length and positional filters (Xiao et al., 2008).

Two similar lines must share one of their rarest tokens. Each line therefore emits one entry per
prefix token, partitioned by token, and probes that token's postings for lines of a compatible size.
Hot tokens are salted across several shards to limit skew.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from macroloom.llm.arrays import (
    find_equal_runs,
    concat_arrays,
    segment_ids,
    concat_ranges,
    splitmix64,
    slice_by_weight,
)
from macroloom.llm.lines.counters import TOKEN_BITS, TokenCounts
from macroloom.llm.lines.sketches import (
    LINE_POSITION_TYPE,
    LINE_POSITION_FIELDS,
    read_bitmaps,
    read_prefixes,
    scale_floor,
    scale_ceil,
    size_class,
)
from macroloom.llm.packets import (
    PACKET_SCHEMA,
    Batches,
    as_records,
    pack,
    map_shards,
    unpack,
)

# Role bit flags: the entry is indexed; it probes the index; it sees only one salt of its token.
_FINDABLE, _PROBING, _SEES_PART = 1, 2, 4
_SIZE_BITS = 64 - TOKEN_BITS
_MAX_PAIRS_PER_BATCH = 2**17
_BUFFER_BYTES = 2**25
_SALTED_PIECES_PER_SHARD = 4


class PrefixJoin:
    """Similarity self-join over line sketches, with about `shard_entries` entries per shard."""

    def __init__(
        self,
        sketches: DataFrame,
        threshold: Fraction,
        shard_entries: int,
        counter_bits: int,
    ) -> None:
        self._lines, self._threshold = sketches, threshold
        self._shard_entries = shard_entries
        self._counter_bits = counter_bits
        self._postings = self._count_prefixes(sketches)

    def candidates(self, limit: int, probes: DataFrame | None = None) -> DataFrame:
        """Return (`place`, `earlier`) pairs of line positions that pass the filters.

        `more` flags lines that may have additional candidates. Without `probes`, every line probes
        only its own salt bucket and keeps its `limit` nearest candidates, so large clusters of
        near-duplicates are resolved without being shuffled to a single task. Lines in `probes`
        search all salt buckets and keep `limit` candidates per shard; these are never gathered
        into a single task.
        """
        probe_counts = (
            self._postings if probes is None else self._count_prefixes(probes)
        )
        parallelism = self._lines.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            parallelism,
            math.ceil(self._postings.total(probe_counts) / self._shard_entries),
        )
        entries_per_salt = self._shard_entries / _SALTED_PIECES_PER_SHARD
        partitioner = _SketchPartitioner(
            self._threshold, n_shards, entries_per_salt, self._postings
        )
        if probes is None:
            packets = self._lines.mapInArrow(partitioner.deal, PACKET_SCHEMA)
        else:
            index_partitioner = replace(
                partitioner, roles=_FINDABLE, wanted=probe_counts
            )
            probe_packets = probes.mapInArrow(
                replace(partitioner, roles=_PROBING).deal, PACKET_SCHEMA
            )
            packets = self._lines.mapInArrow(
                index_partitioner.deal, PACKET_SCHEMA
            ).union(probe_packets)
        pairs = map_shards(
            packets,
            n_shards,
            partial(_search_shard, threshold=partitioner.threshold, limit=limit),
            f"place {LINE_POSITION_TYPE}, earlier {LINE_POSITION_TYPE}, distance float, more boolean",
        )
        if probes is not None:
            return pairs.groupBy("place", "earlier").agg(F.max("more").alias("more"))
        line_window = Window.partitionBy("place")
        return (
            pairs.repartition("place")
            .groupBy("place", "earlier")
            .agg(F.min("distance").alias("distance"), F.max("more").alias("more"))
            .select(
                "place",
                "earlier",
                (
                    F.max("more").over(line_window)
                    | (count("*").over(line_window) > limit)
                ).alias("more"),
                row_number()
                .over(line_window.orderBy("distance", "earlier"))
                .alias("rank"),
            )
            .filter(col("rank") <= limit)
            .drop("rank")
        )

    def _count_prefixes(self, sketches: DataFrame) -> TokenCounts:
        def extract_tokens(batches: Batches) -> Iterator[np.ndarray]:
            return (read_prefixes(batch["prefix"])[0] for batch in batches)

        return TokenCounts(
            sketches.select("prefix"), extract_tokens, self._counter_bits
        )


def _entry_dtype(kind: int) -> np.dtype:
    """Return the dtype of entries that are compared with lines of size class `kind`."""
    return np.dtype(
        [
            ("token", np.uint64),
            ("position", np.int32),
            ("role", np.uint8),
            ("size", np.int32),
            ("doc", np.int64),
            ("line", np.int32),
            ("variant", np.int32),
            ("bitmap", np.uint64, (2**kind,)),
        ]
    )


def _candidate_size_bounds(
    size: np.ndarray, position: np.ndarray, threshold: Fraction
) -> tuple:
    """Return the min and max size of a similar line whose first shared token is at `position`."""
    return (
        scale_ceil(size, threshold),
        scale_floor(size - position, 1 + 1 / threshold) - size,
    )


@dataclass(frozen=True)
class _SketchPartitioner:
    """Expands line sketches into prefix entries and packs them by target shard."""

    threshold: Fraction
    shards: int
    piece_entries: float
    postings: TokenCounts
    roles: int = _FINDABLE | _PROBING
    wanted: TokenCounts | None = None

    def deal(self, batches: Batches) -> Batches:
        buffers = defaultdict(list)
        for batch in batches:
            for kind, entries, shard_ids in self._entries(batch):
                buffers[kind].append((entries, shard_ids))
            if (
                sum(chunk.nbytes for chunks in buffers.values() for chunk, _ in chunks)
                > _BUFFER_BYTES
            ):
                yield from self._flush(buffers)
        yield from self._flush(buffers)

    @staticmethod
    def _flush(buffers: dict[int, list]) -> Batches:
        while buffers:
            kind, chunks = buffers.popitem()
            yield pack(*map(concat_arrays, zip(*chunks)), kind)

    def _entries(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        tokens, lengths = read_prefixes(batch["prefix"])
        can_match = self.postings.level(tokens) > 1
        if self.wanted:
            can_match &= self.wanted.level(tokens) > 0
        tokens, line_idx, position = (
            tokens[can_match],
            segment_ids(lengths)[can_match],
            concat_ranges(0, lengths)[can_match],
        )
        line_columns = [
            column.to_numpy() for column in (batch["size"], *batch["place"].flatten())
        ]
        size = line_columns[0].astype(np.int64)[line_idx]
        line_class = size_class(size)
        min_class, max_class = map(
            size_class, _candidate_size_bounds(size, position, self.threshold)
        )
        for kind in range(
            max(line_class.max(initial=-1), max_class.max(initial=-1)) + 1
        ):
            is_probe = (min_class <= kind) & (kind <= max_class)
            role = ((line_class == kind) * _FINDABLE | is_probe * _PROBING) & self.roles
            if len(selected := np.flatnonzero(role)):
                starts, repeats = find_equal_runs(selected_lines := line_idx[selected])
                bitmaps = read_bitmaps(
                    batch["bitmap"].take(selected_lines[starts]), 2**kind
                )
                entries = as_records(
                    _entry_dtype(kind),
                    *(column[selected] for column in (tokens, position, role)),
                    *(column[selected_lines] for column in line_columns),
                    np.repeat(bitmaps, repeats, axis=0),
                )
                yield kind, *self._salted(entries)

    def _salted(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Salt hot tokens and return the entries to shuffle with their target shard ids."""
        n_buckets = np.ceil(
            self.postings.at_most(entries["token"]) / self.piece_entries
        )
        n_salts = np.minimum(n_buckets, self.shards).astype(np.int64)
        shard_keys = entries["token"].astype(np.int64)
        if self.roles == _PROBING:
            return (
                np.repeat(entries, n_salts),
                concat_ranges(shard_keys, n_salts) % self.shards,
            )
        hot_idx = np.flatnonzero(n_salts > 1)
        line_hashes = splitmix64(
            splitmix64(entries["doc"][hot_idx]).view(np.int64)
            + entries["line"][hot_idx]
        )
        shard_keys[hot_idx] += line_hashes.view(np.int64) % n_salts[hot_idx]
        entries["role"][hot_idx] |= _SEES_PART
        return entries, shard_keys % self.shards


def _search_shard(batches: Batches, threshold: Fraction, limit: int) -> Batches:
    for _, packets in unpack(batches, _entry_dtype):
        yield from _Postings(concat_arrays(list(packets)), threshold).candidates(limit)


class _Postings:
    """Inverted index for one shard and size class, sorted by token and line size."""

    def __init__(self, entries: np.ndarray, threshold: Fraction) -> None:
        entries = entries.take(np.argsort(_sort_key(entries["token"], entries["size"])))
        self._token, self._role, self._position, self._bitmap = (
            entries[name].copy() for name in ("token", "role", "position", "bitmap")
        )
        self._size = entries["size"].astype(np.int64)
        self._place = [entries[name] for name in LINE_POSITION_FIELDS]
        self._threshold = threshold
        self._findable = np.flatnonzero(self._role & _FINDABLE)
        self._findable_keys = _sort_key(self._token, self._size)[self._findable]
        self._findable_bitmaps = self._bitmap.take(self._findable, axis=0)

    def candidates(self, limit: int) -> Batches:
        """Yield this shard's partial results for `PrefixJoin.candidates`."""
        all_probes = np.flatnonzero(self._role & _PROBING)
        for chunk in slice_by_weight(
            np.full(len(all_probes), limit), _MAX_PAIRS_PER_BATCH
        ):
            probes = all_probes[chunk]
            salted_probes = probes[self._role[probes] & _SEES_PART > 0]
            # A self-pair is a sentinel indicating that the entry may have unscanned candidates.
            pairs = [
                (salted_probes, salted_probes, np.full(len(salted_probes), np.inf))
            ]
            pairs += self._scan(probes, limit)
            yield self._best(*map(np.concatenate, zip(*pairs)), limit)

    def _scan(self, probes: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Scan each probe's postings in increasing steps until it has `limit` candidates."""
        size = self._size[probes]
        threshold = self._threshold
        min_size, max_size = _candidate_size_bounds(
            size, self._position[probes], threshold
        )
        low = np.searchsorted(
            self._findable_keys, _sort_key(self._token[probes], min_size)
        )
        high = np.searchsorted(
            self._findable_keys, _sort_key(self._token[probes], max_size), "right"
        )
        max_hamming = scale_floor(size + max_size, (1 - threshold) / (1 + threshold))
        n_candidates = np.zeros(len(probes), np.int64)
        step = 16
        active = np.flatnonzero(low < high)
        while len(active):
            lengths = np.minimum(high[active] - low[active], step)
            for chunk in slice_by_weight(
                lengths * self._bitmap.shape[1], _MAX_PAIRS_PER_BATCH
            ):
                active_idx = active[chunk]
                repeats = lengths[chunk]
                posting_idx = concat_ranges(low[active_idx], repeats)
                xor_bitmaps = self._findable_bitmaps.take(posting_idx, axis=0)
                xor_bitmaps ^= np.repeat(
                    self._bitmap.take(probes[active_idx], axis=0), repeats, axis=0
                )
                hamming = np.einsum(
                    "ij->i", np.bitwise_count(xor_bitmaps), dtype=np.int64
                )
                hits = np.flatnonzero(
                    hamming <= np.repeat(max_hamming[active_idx], repeats)
                )
                probe_idx = np.repeat(active_idx, repeats)[hits]
                candidate = self._findable[posting_idx[hits]]
                passes_filters = self._may_match(
                    probes[probe_idx], candidate, hamming[hits]
                )
                probe_idx = probe_idx[passes_filters]
                candidate = candidate[passes_filters]
                np.add.at(n_candidates, probe_idx, 1)
                distance = hamming[hits[passes_filters]] / (
                    size[probe_idx] + self._size[candidate]
                )
                yield probes[probe_idx], candidate, distance
            low[active] += lengths
            active = active[
                (low[active] < high[active]) & (n_candidates[active] < limit)
            ]
            step = min(2 * step, 256)
        unfinished = probes[low < high]
        yield unfinished, unfinished, np.full(len(unfinished), np.inf)

    def _may_match(
        self, probe: np.ndarray, candidate: np.ndarray, hamming: np.ndarray
    ) -> np.ndarray:
        """Check that each candidate precedes its probe and passes positional and bitmap filters."""
        total_size = self._size[probe] + self._size[candidate]
        min_overlap = scale_ceil(total_size, self._threshold / (1 + self._threshold))
        is_earlier = np.zeros(len(probe), bool)
        for field in reversed(self._place):
            probe_values = field[probe]
            candidate_values = field[candidate]
            is_earlier = (candidate_values < probe_values) | (
                candidate_values == probe_values
            ) & is_earlier
        has_enough_tokens = (
            self._size[candidate] - self._position[candidate] >= min_overlap
        )
        return (
            is_earlier & has_enough_tokens & (hamming <= total_size - 2 * min_overlap)
        )

    def _best(
        self, probe: np.ndarray, candidate: np.ndarray, distance: np.ndarray, limit: int
    ) -> pa.RecordBatch:
        """Return the `limit` nearest distinct candidates for each line."""
        probe_keys, candidate_keys = (
            [field[side] for field in self._place] for side in (probe, candidate)
        )
        order = np.lexsort([*candidate_keys, distance, *probe_keys])
        order = order[
            find_equal_runs(*(field[order] for field in probe_keys + candidate_keys))[0]
        ]
        starts, counts = find_equal_runs(*(field[order] for field in probe_keys))
        has_more = (counts > limit) | np.isinf(distance[order[starts + counts - 1]])
        counts = np.minimum(counts, limit)
        top_idx = order[concat_ranges(starts, counts)]
        line_positions = [
            pa.StructArray.from_arrays(
                [field[top_idx] for field in fields], LINE_POSITION_FIELDS
            )
            for fields in (probe_keys, candidate_keys)
        ]
        columns = [
            *line_positions,
            distance[top_idx].astype(np.float32),
            np.repeat(has_more, counts),
        ]
        return pa.record_batch(columns, ["place", "earlier", "distance", "more"])


def _sort_key(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return tokens << _SIZE_BITS | np.clip(sizes, 0, 2**_SIZE_BITS - 1).astype(np.uint64)
