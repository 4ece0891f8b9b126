"""Compute exact counts of all frequent phrases using one FM-index per corpus shard.

The corpus is read once, and phrases then grow by one word per round: each shard extends the
globally frequent phrases, `summers` reducer tasks sum the counts across shards, and the phrases that
meet the threshold are sent back to the shards. A phrase is keyed by the ids of its prefix and suffix,
so hash collisions cannot merge two phrases, and nothing is broadcast or collected. Each phrase
produces at most one record per shard, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    size,
    zeroifnull,
)

from macroloom.functions.arrays import build_list_array, as_single_array
from macroloom.llm.arrays import find_equal_runs, concat_arrays, segment_ids, splitmix64
from macroloom.llm.characters import iter_chunks
from macroloom.llm.documents import select_texts
from macroloom.llm.packets import (
    PACKET_SCHEMA,
    Batches,
    as_records,
    pack,
    map_shards,
    shard_count,
    task_number,
    unpack,
)
from macroloom.llm.phrases import fm_index
from macroloom.llm.words import Words, is_one_of
from macroloom.sources.scratch import ScratchSpace

# Phrases never span any of these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_BLANKS = " \t"
_INDEX, _FREQUENT = 0, 1
_LOCATION_FIELDS = [
    ("shard", np.int32),
    *((name, np.uint32) for name in fm_index.Intervals._fields),
]
# Record types for a shard's report on a phrase, and the response it receives if the phrase is frequent.
_REPORT_DTYPE = np.dtype([("head", np.int64), ("tail", np.int64), *_LOCATION_FIELDS])
_RESPONSE_DTYPE = np.dtype([("id", np.int64), *_LOCATION_FIELDS])
_SHARDS_SCHEMA = """task int, serial int, payload binary, totals array<struct<lang: string, n: long>>,
    words array<struct<lang: string, word: binary, start: long, count: long>>"""
_WORD_SUMS_SCHEMA = f"{PACKET_SCHEMA}, lang string, word binary, id long, count long"
_PHRASE_SUMS_SCHEMA = f"{PACKET_SCHEMA}, head long, tail long, id long, count long"


class _RoundResult(NamedTuple):
    """The frequent phrases of one length, the responses to the shards, and the total occurrences."""

    frequent: DataFrame
    answers: DataFrame
    occurrences: int


class PhraseCounts:
    """Per-language counts of the words and phrases that occur at least `min_count` times.

    - `totals`: each `lang` with its total word count `n`.
    - `words`: the (id, lang, word, count) of the frequent words.
    - `phrases`: one DataFrame of (id, head, tail, count) per phrase length, from two words until no
      frequent phrases remain or `max_words` is reached. `head` and `tail` are the ids of the phrase
      without its last and first word, respectively.

    Each shard holds whole documents totaling about `shard_words` words, which bounds task memory.
    """

    def __init__(
        self, docs: DataFrame, min_count: int, max_words: int, shard_words: int
    ) -> None:
        self._spark = docs.sparkSession
        self._scratch = ScratchSpace(self._spark, "phrases")
        self._min_count = min_count
        self._shard_words = shard_words
        lang = coalesce(col("lang").cast("string"), lit("und")).alias("lang")
        build_indexes = partial(_index_shards, depth=max_words, shard_words=shard_words)
        shards, metrics = self._scratch.measured_table(
            select_texts(docs, lang).mapInArrow(build_indexes, _SHARDS_SCHEMA),
            count=count("*"),
            last_task=zeroifnull(F.max("task")),
            words=zeroifnull(F.sum(size("words"))),
        )
        shards = shards.withColumn(
            "shard", expr(f"serial * {metrics['last_task'] + 1} + task")
        )
        self._shard_count = max(metrics["count"], 1)
        self._indexes = shards.select("shard", lit(_INDEX).alias("kind"), "payload")
        self.totals = (
            shards.select(inline("totals")).groupBy("lang").agg(F.sum("n").alias("n"))
        )

        last_round = self._count_words(
            shards.select("shard", inline("words")), metrics["words"]
        )
        self.words, self.phrases = last_round.frequent, []
        for length in range(2, max_words + 1):
            last_round = self._grow(last_round, answer=length < max_words)
            self.phrases.append(last_round.frequent)
            if not last_round.occurrences:
                break

    def _count_words(self, reports: DataFrame, report_count: int) -> _RoundResult:
        num_reducers = shard_count(self._spark, report_count, self._shard_words)
        sum_counts = partial(
            _sum_words, summers=num_reducers, min_count=self._min_count
        )
        partitioned = reports.repartition(num_reducers, "lang", "word")
        return self._finish(partitioned.mapInArrow(sum_counts, _WORD_SUMS_SCHEMA))

    def _grow(self, previous_round: _RoundResult, answer: bool) -> _RoundResult:
        """Count phrases one word longer. The previous round's occurrences bound the report count."""
        num_reducers = shard_count(
            self._spark, previous_round.occurrences, self._shard_words
        )
        reports = (
            self._indexes.union(previous_round.answers)
            .repartitionById(self._shard_count, "shard")
            .sortWithinPartitions("shard", "kind")
            .mapInArrow(
                partial(_report_extensions, summers=num_reducers), PACKET_SCHEMA
            )
        )
        sum_counts = partial(
            _sum_phrases, summers=num_reducers, min_count=self._min_count, answer=answer
        )
        return self._finish(
            map_shards(reports, num_reducers, sum_counts, _PHRASE_SUMS_SCHEMA)
        )

    def _finish(self, sums: DataFrame) -> _RoundResult:
        sums, metrics = self._scratch.measured_table(
            sums, total=zeroifnull(F.sum("count"))
        )
        packet_columns = self._indexes.columns
        frequent = sums.filter("id IS NOT NULL")
        responses = sums.filter("id IS NULL")
        return _RoundResult(
            frequent.drop(*packet_columns),
            responses.select(packet_columns),
            metrics["total"],
        )


def _index_shards(batches: Batches, depth: int, shard_words: int) -> Batches:
    for serial, shard in enumerate(_build_shards(batches, shard_words)):
        tokens, langs = (shard[name].combine_chunks() for name in ("word", "lang"))
        lang_count = len(langs.dictionary)
        word_lang_keys = (
            tokens.indices.to_numpy() * np.int64(lang_count) + langs.indices.to_numpy()
        )
        vocabulary = pc.dictionary_encode(pa.array(word_lang_keys))
        word_ids = vocabulary.indices.to_numpy() + 1
        text = np.insert(
            word_ids, np.flatnonzero(shard["ends_piece"].to_numpy()) + 1, fm_index.BREAK
        )
        counts = np.bincount(text)
        token_indices, lang_indices = np.divmod(
            vocabulary.dictionary.to_numpy(), lang_count
        )
        words = {
            "lang": langs.dictionary.take(lang_indices),
            "word": tokens.dictionary.take(token_indices).cast(pa.binary()),
            "start": np.cumsum(counts)[:-1],
            "count": counts[1:],
        }
        totals = {
            "lang": langs.dictionary,
            "n": np.bincount(langs.indices, minlength=lang_count),
        }
        index = pack(fm_index.compute_bwts(text, depth), np.zeros(len(text), np.uint8))
        yield pa.record_batch(
            {
                "task": pa.array([task_number()], pa.int32()),
                "serial": pa.array([serial], pa.int32()),
                "payload": index["payload"],
                "totals": build_list_array(
                    pa.record_batch(totals).to_struct_array(), [lang_count]
                ),
                "words": build_list_array(
                    pa.record_batch(words).to_struct_array(), [len(lang_indices)]
                ),
            }
        )


def _build_shards(batches: Batches, shard_words: int) -> Iterator[pa.Table]:
    """Yield shards of whole documents with one row per word: text, language and segment-end flag."""
    buffered: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches, max(shard_words, 2**11)):
        words = Words(pc.ascii_lower(chunk["text"]), PHRASE_DELIMITERS + _BLANKS)
        if not len(words.starts):
            continue
        is_segment_end = np.logical_or.reduceat(
            is_one_of(words.data, PHRASE_DELIMITERS), words.starts
        )
        is_segment_end[np.cumsum(words.counts) - 1] = True
        columns = {
            "word": words.values.dictionary_encode(),
            "lang": chunk["lang"].dictionary_encode().take(segment_ids(words.counts)),
            "ends_piece": is_segment_end,
        }
        buffered.append(pa.record_batch(columns))
        if sum(map(len, buffered)) >= shard_words:
            shard = pa.Table.from_batches(buffered)
            buffered = []
            yield shard
    if buffered:
        yield pa.Table.from_batches(buffered)


def _report_extensions(batches: Batches, summers: int) -> Batches:
    """Report one-word extensions. Each shard's index must precede its frequent phrases, if any."""
    index = None
    for kind, packets in unpack(
        batches, {_INDEX: fm_index.BWT_DTYPE, _FREQUENT: _RESPONSE_DTYPE}.get
    ):
        if kind == _INDEX:
            *_, index = packets
            continue
        frequent = concat_arrays(list(packets))
        intervals = fm_index.Intervals(
            *(frequent[name] for name in fm_index.Intervals._fields)
        )
        heads, tails, extended_intervals = fm_index.join_overlapping_phrases(
            index, intervals
        )
        heads = frequent["id"][heads]
        tails = frequent["id"][tails]
        reports = as_records(
            _REPORT_DTYPE, heads, tails, frequent["shard"][0], *extended_intervals
        )
        yield pack(
            reports, splitmix64(splitmix64(heads) + tails.view(np.uint64)) % summers
        )


def _sum_words(batches: Batches, summers: int, min_count: int) -> Batches:
    """Sum word counts across shards. A single word has the same start in both suffix orders."""
    if buffered := list(batches):
        reports = pa.Table.from_batches(buffered)
        locations = [
            reports[name].to_numpy() for name in ("shard", "start", "start", "count")
        ]
        yield from _sum_shard_counts(
            reports.select(["lang", "word"]), locations, summers, min_count, answer=True
        )


def _sum_phrases(
    batches: Batches, summers: int, min_count: int, answer: bool
) -> Batches:
    for _, packets in unpack(batches, lambda _: _REPORT_DTYPE):
        reports = concat_arrays(list(packets))
        keys = pa.table({name: reports[name] for name in ("head", "tail")})
        yield from _sum_shard_counts(
            keys,
            [reports[name] for name, _ in _LOCATION_FIELDS],
            summers,
            min_count,
            answer,
        )


def _sum_shard_counts(
    keys: pa.Table,
    locations: list[np.ndarray],
    summers: int,
    min_count: int,
    answer: bool,
) -> list[pa.RecordBatch]:
    """Return totals for the frequent two-column `keys`, plus response packets if `answer` is set."""
    first, second = (
        as_single_array(column).dictionary_encode().indices.to_numpy()
        for column in keys.columns
    )
    packed_keys = first.astype(np.int64) << 32 | second
    order = np.argsort(packed_keys)
    group_starts, group_sizes = find_equal_runs(packed_keys[order])
    counts = np.add.reduceat(locations[-1][order], group_starts, dtype=np.int64)
    is_frequent = counts >= min_count
    ids = np.arange(is_frequent.sum()) * summers + task_number()
    sums = keys.take(order[group_starts[is_frequent]]).append_column("id", [ids])
    response_rows = order[np.repeat(is_frequent & answer, group_sizes)]
    response_ids = np.repeat(ids, group_sizes[is_frequent] * answer)
    responses = as_records(
        _RESPONSE_DTYPE, response_ids, *(column[response_rows] for column in locations)
    )
    packets = pa.table(pack(responses, responses["shard"], _FREQUENT))
    parts = [packets, sums.append_column("count", [counts[is_frequent]])]
    return pa.concat_tables(parts, promote_options="default").to_batches()
