"""Count all n-grams of the trusted text into tables sharded by context.

Trigrams (u, v, w) use raw occurrence counts. Lower-order n-grams use continuation counts (the
number of distinct preceding tokens), except at the start of a text, where they also use raw counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macroloom.llm.arrays import (
    rebatch_arrays,
    find_equal_runs,
    concat_arrays,
    splitmix64,
)
from macroloom.llm.characters import RollingHash, iter_chunks
from macroloom.llm.packets import (
    PACKET_SCHEMA,
    Batches,
    as_records,
    pack,
    map_shards,
    task_number,
    unpack,
)
from macroloom.llm.quality.vocabulary import (
    BOUNDARY_ID,
    Vocabulary,
    is_frequent_token,
    trigrams,
)
from macroloom.sources.scratch import ScratchSpace

UNIGRAMS, BIGRAMS, TRIGRAMS = 1, 2, 3
# Packet kind for a text's first token, which has a one-token context. Counted in the trigram pass.
_OPENINGS = 0
# An n-gram's token fields, from last to first. Unused fields of lower-order n-grams are 0.
TOKENS = ("w", "v", "u")
NGRAM_COUNT_DTYPE = np.dtype([(name, np.int64) for name in (*TOKENS, "count")])
BUFFER_RECORDS = 2**20
# Odd hash multipliers with good bit mixing.
_KEY_FACTOR = 0x2545F4914F6CDD1D
_SHARD_FACTOR = 0x5851F42D4C957F2D


@dataclass(frozen=True)
class Sharding:
    """Hash partitioning of a vocabulary's n-grams into the given number of `shards`."""

    vocabulary: Vocabulary
    shards: int

    def of(self, token: np.ndarray, neighbour: np.ndarray | int = 0) -> np.ndarray:
        """Return shard ids. A rare token maps to one shard; a frequent one is salted by `neighbour`."""
        hashes = (
            token * _KEY_FACTOR + neighbour * is_frequent_token(token)
        ) * _SHARD_FACTOR
        return ((hashes.view(np.uint64) >> 32) * self.shards >> 32).view(np.int64)

    def count(self, texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Count n-grams into packets of NGRAM_COUNT_DTYPE records.

        The packet kind is the n-gram order, and records with the same context are contiguous.
        """
        tables = [texts]
        for count_fn in (
            self._count_trigrams,
            self._count_bigrams,
            self._count_unigrams,
        ):
            packets = tables[-1].mapInArrow(count_fn, PACKET_SCHEMA)
            tables.append(
                scratch.table(
                    map_shards(packets, self.shards, _merge_counts, PACKET_SCHEMA)
                )
            )
        return reduce(DataFrame.union, tables[1:]).filter(col("kind") != _OPENINGS)

    def _count_trigrams(self, batches: Batches) -> Batches:
        hasher = RollingHash()
        encoded = (
            self.vocabulary.ids(chunk["text"], hasher) for chunk in iter_chunks(batches)
        )
        occurrences = (
            as_records(NGRAM_COUNT_DTYPE, *trigrams(ids), 1) for ids, _ in encoded
        )
        for grams in map(_sum_counts, rebatch_arrays(occurrences, BUFFER_RECORDS)):
            is_start = grams["v"] == BOUNDARY_ID
            start_grams = grams.compress(is_start)
            grams = sort_for_compression(grams.compress(~is_start))
            yield pack(start_grams, self.of(start_grams["w"]), _OPENINGS)
            yield pack(grams, self.of(grams["v"], grams["u"]), TRIGRAMS)

    def _count_bigrams(self, batches: Batches) -> Batches:
        for kind, higher_order in read_counts(batches):
            counts = higher_order["count"] if kind == _OPENINGS else 1
            grams = _sum_counts(
                as_records(
                    NGRAM_COUNT_DTYPE, higher_order["w"], higher_order["v"], 0, counts
                )
            )
            grams = sort_for_compression(grams)
            yield pack(grams, self.of(grams["v"], grams["w"]), BIGRAMS)

    def _count_unigrams(self, batches: Batches) -> Batches:
        for _, higher_order in read_counts(batches):
            grams = sort_for_compression(
                _sum_counts(as_records(NGRAM_COUNT_DTYPE, higher_order["w"], 0, 0, 1))
            )
            yield pack(grams, self.of(grams["w"]), UNIGRAMS)


def extend_ngram_key(key: np.ndarray, previous_token: np.ndarray) -> np.ndarray:
    """Return the 64-bit key of an n-gram with one token prepended. A unigram's key is its id."""
    return splitmix64(key * _KEY_FACTOR + previous_token).view(np.int64)


def sort_for_compression(grams: np.ndarray) -> np.ndarray:
    """Group n-grams by which positions hold long ids, so their zero bytes form compressible runs."""
    w, v, u = (is_frequent_token(grams[name]).view(np.uint8) for name in TOKENS)
    return grams.take(np.argsort(4 * w + 2 * v + u, kind="stable"))


def read_counts(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (kind, records) pairs, each covering one or more count packets."""
    for order, parts in unpack(batches, lambda _: NGRAM_COUNT_DTYPE):
        yield from (
            (order, grams) for grams in rebatch_arrays(parts, BUFFER_RECORDS // 4)
        )


def _sum_counts(grams: np.ndarray) -> np.ndarray:
    keys = reduce(extend_ngram_key, (grams[name] for name in TOKENS))
    sort_order = np.argsort(keys)
    starts, _ = find_equal_runs(keys[sort_order])
    distinct = grams.take(sort_order[starts])
    distinct["count"] = np.add.reduceat(grams["count"][sort_order], starts)
    return distinct


def _merge_counts(batches: Batches) -> Batches:
    for order, parts in unpack(batches, lambda _: NGRAM_COUNT_DTYPE):
        grams = np.empty(0, NGRAM_COUNT_DTYPE)
        for batch in rebatch_arrays(parts, BUFFER_RECORDS):
            grams = _sum_counts(concat_arrays([grams, batch]))
        grams = grams.take(np.lexsort([grams["w"], grams["u"], grams["v"]]))
        yield pack(grams, np.full(len(grams), task_number()), order)
