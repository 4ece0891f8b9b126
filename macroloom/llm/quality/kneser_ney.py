"""A trigram language model that keeps its counts in sharded tables, regardless of their size.

Scoring is a distributed join. Documents are tokenised once. Each trigram is then routed to one
shard and joined with the weights of its suffix n-grams, and its surprisal is summed by document.
Hot shards are replicated across several tasks to mitigate skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, exp

from macroloom.llm.arrays import (
    rebatch_arrays,
    find_equal_runs,
    concat_arrays,
    segment_ids,
    concat_ranges,
    splitmix64,
    sum_by_key,
)
from macroloom.llm.characters import RollingHash, iter_chunks
from macroloom.llm.packets import (
    PACKET_SCHEMA,
    Batches,
    aggregate_counts,
    as_records,
    pack,
    map_shards,
    shard_count,
    task_number,
    unpack,
)
from macroloom.llm.quality.ngrams import (
    BUFFER_RECORDS,
    TOKENS,
    Sharding,
    sort_for_compression,
)
from macroloom.llm.quality.smoothing import WEIGHT_DTYPE, WEIGHT_KINDS, Smoothing
from macroloom.llm.quality.vocabulary import Vocabulary, trigrams
from macroloom.sources.scratch import ScratchSpace, materialize

# Lookup requests have the highest packet kind, so a shard reads them after all its weights.
_REQUEST_KIND = max(WEIGHT_KINDS) + 1
_TOKEN_DTYPE = np.dtype([("w", np.int64), ("doc", np.int64)])
_REQUEST_DTYPE = np.dtype([(name, np.int64) for name in (*TOKENS, "doc")])
_SCORE_DTYPE = np.dtype([(name, np.int64) for name in ("doc", "tokens", "surprise")])
# Surprisal is summed in fixed point, so the result does not depend on summation order.
_STEPS_PER_NAT = 2**12
_LOOKUP_BATCH_SIZE = 2**16


class KneserNeyModel:
    """A Kneser-Ney trigram model trained on a DataFrame's `text` column.

    Each text is one sequence; texts without tokens are skipped. Every n-gram is counted, including
    those in duplicate rows. All out-of-vocabulary tokens are treated as one unknown token, so
    without any trusted text every perplexity is 1.

    `numbered_tokens` is the number of tokens that get short ids, and each shard holds the counts of
    about `shard_tokens` tokens. Neither affects the result. The counts are retained until the
    application ends or, when used as a context manager, until the `with` block exits.
    """

    def __init__(
        self,
        trusted_docs: DataFrame,
        numbered_tokens: int = 65_535,
        shard_tokens: int = 2_000_000,
    ) -> None:
        texts = trusted_docs.select("text")
        vocabulary = Vocabulary.learn(texts, numbered_tokens)
        num_shards = shard_count(texts.sparkSession, vocabulary.total, shard_tokens)
        self._sharding = Sharding(vocabulary, num_shards)
        self._scratch = ScratchSpace(texts.sparkSession, "n-grams")
        self._counts = self._sharding.count(texts, self._scratch)
        self._smoothing = Smoothing(self._counts, self._sharding)

    def __enter__(self) -> KneserNeyModel:
        return self

    def __exit__(self, *failure: object) -> None:
        self._scratch.__exit__(*failure)

    def perplexities(
        self, texts: DataFrame, passes: int = 3, task_tokens: int = 50_000_000
    ) -> DataFrame:
        """Return the `perplexity` of `text` per numeric `doc` key, omitting texts without tokens.

        The end of a text is predicted like a token. Texts are read once and stored as token ids.
        The join shuffles more bytes than the compressed corpus contains, so the shards are split
        across `passes` passes: each rereads the ids and releases its shuffle files. Lookups per
        task are capped at roughly `task_tokens`. Neither setting affects the result.
        """
        sharding = self._sharding
        num_shards = self._sharding.shards
        with ScratchSpace(texts.sparkSession, "token-ids") as scratch:
            tokens = scratch.table(
                texts.mapInArrow(partial(_encode, sharding=sharding), PACKET_SCHEMA)
            )
            loads = aggregate_counts(
                tokens, partial(_measure_load, sharding=sharding), num_shards
            )
            replica_counts = 1 + (
                loads // min(task_tokens, 2 * loads.mean() + 1)
            ).astype(np.int64)

            pass_ids = np.arange(num_shards) % passes
            partial_sums = []
            for pass_id in np.unique(pass_ids):
                join_pass = _JoinPass(
                    sharding, self._smoothing, replica_counts * (pass_ids == pass_id)
                )
                partial_sums.append(scratch.table(join_pass.sums(self._counts, tokens)))
            entropy = F.sum("surprise") / F.sum("tokens") / _STEPS_PER_NAT
            by_document = reduce(DataFrame.union, partial_sums).groupBy("doc")
            return materialize(
                by_document.agg(exp(entropy).alias("perplexity")), "perplexities"
            )


class CrossFittedModel:
    """Out-of-fold models of a DataFrame's `text`: no model scores a text it was trained on.

    Every text, trusted or not, is assigned to one of the `folds` by its CRC-32, and is scored by a
    `KneserNeyModel` trained on the trusted texts of the other folds. This prevents leakage for both
    trusted texts and their exact duplicates. Two folds cost as much as a single model, and each
    trains on half of the trusted text; more folds train on more of it, but count it more often.
    """

    def __init__(self, trusted_docs: DataFrame, folds: int = 2) -> None:
        if folds < 2:
            raise ValueError("folds must be 2 or more")
        self._trusted, self._folds = trusted_docs, folds

    def perplexities(self, texts: DataFrame) -> DataFrame:
        """See `KneserNeyModel.perplexities`. Only one fold's counts are on disk at a time."""
        text_fold = crc32("text") % self._folds
        scores = []
        for fold in range(self._folds):
            with KneserNeyModel(self._trusted.filter(text_fold != fold)) as model:
                scores.append(model.perplexities(texts.filter(text_fold == fold)))
        return reduce(DataFrame.union, scores)


class _JoinPass:
    """One join pass over a subset of shards. `copies` is each shard's task count, or 0 to skip it."""

    def __init__(
        self, sharding: Sharding, smoothing: Smoothing, copies: np.ndarray
    ) -> None:
        self._sharding = sharding
        self._smoothing = smoothing
        self._copies = copies
        self._first_tasks = np.cumsum(copies) - copies
        self._tasks = int(copies.sum())

    def sums(self, counts: DataFrame, tokens: DataFrame) -> DataFrame:
        """Return the `tokens` and `surprise` totals per `doc` for this pass's shards."""
        weights = counts.mapInArrow(self._send_weights, PACKET_SCHEMA)
        requests = tokens.mapInArrow(self._send_requests, PACKET_SCHEMA)
        scores = map_shards(
            requests.union(weights), self._tasks, self._answer, PACKET_SCHEMA
        )
        return map_shards(
            scores,
            self._tasks,
            _aggregate_scores,
            "doc long, tokens long, surprise long",
        )

    def _send_weights(self, counts: Batches) -> Batches:
        for kind, weights, shards in self._smoothing.weights(counts, self._copies > 0):
            packets = pack(weights, shards, kind)
            shards = packets["shard"].to_numpy()
            tasks = concat_ranges(self._first_tasks[shards], self._copies[shards])
            yield _assign_tasks(packets.take(segment_ids(self._copies[shards])), tasks)

    def _send_requests(self, tokens: Batches) -> Batches:
        for requests in map(
            sort_for_compression, rebatch_arrays(self._requests(tokens), BUFFER_RECORDS)
        ):
            packets = pack(
                requests, self._sharding.of(requests["w"], requests["v"]), _REQUEST_KIND
            )
            shards = packets["shard"].to_numpy()
            replica = task_number() % self._copies[shards]
            yield _assign_tasks(packets, self._first_tasks[shards] + replica)

    def _requests(self, tokens: Batches) -> Iterator[np.ndarray]:
        shard_mask = self._copies > 0
        for w, v, u, doc in _read_trigrams(tokens):
            indices = np.flatnonzero(shard_mask[self._sharding.of(w, v)])
            yield as_records(
                _REQUEST_DTYPE, *(column[indices] for column in (w, v, u, doc))
            )

    def _answer(self, packets: Batches) -> Batches:
        """Load a shard's weights, then score its requests in batches and sum by document."""

        def score_batch(requests: np.ndarray) -> np.ndarray:
            nats = -np.log(self._smoothing.charges(tables, requests))
            scaled_nats = np.rint(nats * _STEPS_PER_NAT).astype(np.int64)
            starts, token_counts = find_equal_runs(requests["doc"])
            return as_records(
                _SCORE_DTYPE,
                requests["doc"][starts],
                token_counts,
                np.add.reduceat(scaled_nats, starts),
            )

        tables = {kind: self._smoothing.table(kind, []) for kind in WEIGHT_KINDS}
        for kind, parts in unpack(
            packets,
            lambda kind: _REQUEST_DTYPE if kind == _REQUEST_KIND else WEIGHT_DTYPE,
        ):
            if kind != _REQUEST_KIND:
                tables[kind] = self._smoothing.table(kind, parts)
                continue
            scores = map(score_batch, rebatch_arrays(parts, _LOOKUP_BATCH_SIZE))
            for sums in map(_sum_by_doc, rebatch_arrays(scores, BUFFER_RECORDS)):
                # Keep adjacent documents in the same partition so that their keys compress well.
                yield pack(sums, splitmix64(sums["doc"] >> 8) % self._tasks)


def _encode(texts: Batches, sharding: Sharding) -> Batches:
    """Tokenise texts into packets of token ids, keeping each text whole and in order."""
    hasher = RollingHash()
    for chunk in iter_chunks(texts):
        ids, counts = sharding.vocabulary.ids(chunk["text"], hasher)
        tokens = as_records(
            _TOKEN_DTYPE, ids, np.repeat(chunk["doc"].to_numpy(), counts)
        )
        yield pack(tokens, np.zeros(len(tokens), np.uint8))


def _read_trigrams(packets: Batches) -> Iterator[tuple[np.ndarray, ...]]:
    for _, parts in unpack(packets, lambda _: _TOKEN_DTYPE):
        yield from ((*trigrams(tokens["w"].copy()), tokens["doc"]) for tokens in parts)


def _measure_load(tokens: Batches, sharding: Sharding) -> np.ndarray:
    loads = np.zeros(sharding.shards, np.int64)
    for w, v, *_ in _read_trigrams(tokens):
        np.add.at(loads, sharding.of(w, v), 1)
    return loads


def _assign_tasks(packets: pa.RecordBatch, tasks: Iterable[int]) -> pa.RecordBatch:
    return packets.set_column(0, "shard", pa.array(tasks, pa.int32()))


def _sum_by_doc(sums: np.ndarray) -> np.ndarray:
    return as_records(
        _SCORE_DTYPE, *sum_by_key(*(sums[name] for name in _SCORE_DTYPE.names))
    )


def _aggregate_scores(packets: Batches) -> Batches:
    for _, parts in unpack(packets, lambda _: _SCORE_DTYPE):
        sums = np.empty(0, _SCORE_DTYPE)
        for batch in rebatch_arrays(parts, BUFFER_RECORDS):
            sums = _sum_by_doc(concat_arrays([sums, batch]))
        yield pa.record_batch({name: sums[name].copy() for name in _SCORE_DTYPE.names})
