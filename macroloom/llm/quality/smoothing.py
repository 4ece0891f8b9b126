"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998), computed per shard.

Every count is discounted. A context's backoff weight g is the discounted fraction of its count,
which is redistributed to the next lower order. Define an n-gram's boost b as its count after
discounting, divided by its context's total discount. Unseen entries have b = 0 and g = 1. Then

    p(w | u, v) = g(u, v) g(v) [p(w) + b(v, w) + b(u, v, w) / g(v)]
    p(w) = g() [1 / (distinct tokens + 1) + b(w)]

A text's probability is a product over its tokens, so the two leading factors can be attributed to
the previous token. Each token's factor then depends only on n-grams that end in it, and these are
co-located in the shard of (v, w).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from macroloom.llm.arrays import find_equal_runs, concat_arrays, segment_ids
from macroloom.llm.packets import Batches, aggregate_counts, as_records
from macroloom.llm.quality.ngrams import (
    BIGRAMS,
    TOKENS,
    TRIGRAMS,
    UNIGRAMS,
    Sharding,
    extend_ngram_key,
    read_counts,
)
from macroloom.llm.quality.vocabulary import is_frequent_token

# Fallback discounts for counts of 0, 1, 2 and 3+, used when there is too little text to estimate.
DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Weight packet kinds: one per n-gram order, plus those for one-token and two-token contexts.
_CONTEXT_KINDS = {BIGRAMS: 4, TRIGRAMS: 5}
WEIGHT_KINDS = (UNIGRAMS, BIGRAMS, TRIGRAMS, *_CONTEXT_KINDS.values())
WEIGHT_DTYPE = np.dtype(
    [("key", np.int64), ("boost", np.float32), ("passed_on", np.float32)]
)
_UNSEEN_WEIGHT = np.array([(0, 0.0, 1.0)], WEIGHT_DTYPE)
_KEY_MASK = 2**48 - 1
# Counts are bucketed as 0, 1, 2, 3, 4 and 5+.
_COUNT_CLASSES = 6
# The histogram has one row per order, indexed by token v. This extra row indexes unigrams by w.
_BY_OWN_TOKEN = 0


class WeightTable:
    """A weight lookup table. N-grams whose 48-bit keys collide in a shard are treated as unseen."""

    def __init__(self, weights: np.ndarray) -> None:
        keys = pd.Index(weights["key"].copy())
        if not keys.is_unique:
            is_unique = ~keys.duplicated(keep=False)
            keys = keys[is_unique]
            weights = weights[is_unique]
        self._keys = keys
        self._weights = concat_arrays([weights, _UNSEEN_WEIGHT])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._weights.take(self._keys.get_indexer(keys & _KEY_MASK))


class Smoothing:
    """Global smoothing statistics aggregated across shards: discounts and frequent-token totals."""

    def __init__(self, counts: DataFrame, sharding: Sharding) -> None:
        self._sharding = sharding
        shape = (2, TRIGRAMS + 1, sharding.vocabulary.numbers + 1, _COUNT_CLASSES)
        histogram = aggregate_counts(
            counts, partial(_build_count_histogram, shape=shape), math.prod(shape)
        )
        counts_of_counts, summed_counts = histogram.reshape(shape)

        self._discounts = np.array(
            [discounts(row.sum(axis=0)) for row in counts_of_counts]
        )
        bucket_discounts = self._discounts.take(
            range(_COUNT_CLASSES), axis=1, mode="clip"
        )
        discount_mass = (counts_of_counts * bucket_discounts[:, None]).sum(axis=2)
        totals = summed_counts.sum(axis=2)
        discounted_counts = (totals - discount_mass)[_BY_OWN_TOKEN, :-1]
        discount_mass[totals == 0] = 1

        sums = np.stack([discount_mass, np.maximum(totals, 1)], axis=1).astype(
            np.float32
        )
        # Total discount and total count for each context that spans multiple shards.
        self._spread_sums = {
            UNIGRAMS: sums[UNIGRAMS, :, :1],
            BIGRAMS: sums[BIGRAMS, :, :-1],
        }
        self._frequent_boosts = (discounted_counts / discount_mass[UNIGRAMS, 0]).astype(
            np.float32
        )
        self._uniform = 1 / (int(counts_of_counts[UNIGRAMS].sum()) + 1)

    def weights(
        self, counts: Batches, shard_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (kind, weights, shard ids) for the shards selected by `shard_mask`."""
        for order, grams in read_counts(counts):
            discount = self._discounts[order].take(grams["count"], mode="clip")
            starts, lengths = find_equal_runs(grams["v"], grams["u"])
            context = segment_ids(lengths)
            discount_mass = np.bincount(context, discount)
            totals = np.bincount(context, grams["count"])
            if order in self._spread_sums:
                v = grams["v"][starts]
                is_frequent = is_frequent_token(v)
                discount_mass[is_frequent], totals[is_frequent] = self._spread_sums[
                    order
                ][:, v[is_frequent]]

            tokens, backoff = [
                grams[name] for name in TOKENS[:order]
            ], discount_mass / totals
            indices, keys, shards = self._choose(tokens, shard_mask)
            boost = (grams["count"][indices] - discount[indices]) / discount_mass[
                context[indices]
            ]
            # Only bigram records need to store their context's backoff weight g.
            context_backoff = backoff[context[indices]] if order == BIGRAMS else 1
            yield order, as_records(WEIGHT_DTYPE, keys, boost, context_backoff), shards
            if order in _CONTEXT_KINDS:
                indices, keys, shards = self._choose(
                    [token[starts] for token in tokens[1:]], shard_mask
                )
                yield _CONTEXT_KINDS[order], as_records(
                    WEIGHT_DTYPE, keys, 0, backoff[indices]
                ), shards

    def table(self, kind: int, shard_weights: Iterable[np.ndarray]) -> WeightTable:
        """Build a shard's lookup table for one kind from its own weights and the shared weights."""
        token_ids = np.arange(len(self._frequent_boosts))
        shared_weights = np.empty(0, WEIGHT_DTYPE)
        if kind == UNIGRAMS:
            shared_weights = as_records(
                WEIGHT_DTYPE, token_ids, self._frequent_boosts, 1
            )
        elif kind == _CONTEXT_KINDS[BIGRAMS]:
            shared_weights = as_records(
                WEIGHT_DTYPE, token_ids, 0, np.divide(*self._spread_sums[BIGRAMS])
            )
        return WeightTable(concat_arrays([shared_weights, *shard_weights]))

    def charges(
        self, tables: Mapping[int, WeightTable], trigrams: np.ndarray
    ) -> np.ndarray:
        """Return a factor per trigram in a shard. Their product over a text is its probability."""
        w = trigrams["w"].copy()
        vw = extend_ngram_key(w, trigrams["v"])
        backoff = np.divide(*self._spread_sums[UNIGRAMS])
        unigram = backoff * (self._uniform + tables[UNIGRAMS][w]["boost"])
        bigram = tables[BIGRAMS][vw]
        trigram = tables[TRIGRAMS][extend_ngram_key(vw, trigrams["u"])]
        return (
            (unigram + bigram["boost"] + trigram["boost"] / bigram["passed_on"])
            * tables[_CONTEXT_KINDS[BIGRAMS]][w]["passed_on"]
            * tables[_CONTEXT_KINDS[TRIGRAMS]][vw]["passed_on"]
        )

    def _choose(
        self, tokens: list[np.ndarray], shard_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row indices, keys and shard ids of the n-grams to shuffle.

        Frequent single tokens are skipped because every shard already has their weights.
        """
        shards = self._sharding.of(*tokens[:2])
        should_send = (
            shard_mask[shards]
            if len(tokens) > 1
            else shard_mask[shards] & ~is_frequent_token(tokens[0])
        )
        indices = np.flatnonzero(should_send)
        keys = reduce(extend_ngram_key, (token[indices] for token in tokens))
        return indices, keys & _KEY_MASK, shards[indices]


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with each count."""
    n = counts_of_counts[1:5].astype(float)
    if n.all():
        counts = np.arange(1, 4)
        estimates = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return np.append(0.0, estimates)
    return np.array(DEFAULT_DISCOUNTS)


def _build_count_histogram(counts: Batches, shape: tuple[int, ...]) -> np.ndarray:
    """Count n-grams and sum their counts by row, token and count bucket.

    Rare tokens share the last token index.
    """
    histogram = np.zeros(shape, np.int64)

    def accumulate(row: int, tokens: np.ndarray, count: np.ndarray) -> None:
        bins = np.ravel_multi_index((tokens, count), shape[2:], mode="clip")
        np.add.at(histogram[0, row].ravel(), bins, 1)
        np.add.at(histogram[1, row].ravel(), bins, count)

    for order, grams in read_counts(counts):
        accumulate(order, grams["v"], grams["count"])
        if order == UNIGRAMS:
            accumulate(_BY_OWN_TOKEN, grams["w"], grams["count"])
    return histogram.ravel()
