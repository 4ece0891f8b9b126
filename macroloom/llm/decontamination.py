"""Detect benchmark contamination in a corpus using the q-gram lemma (Jokinen and Ukkonen, 1991).

If a passage of m characters matches with k edits, at least m + 1 - q(k + 1) of its q-grams are
preserved, all within k + 1 adjacent diagonals. Shared q-grams are therefore counted in a sliding
window along overlapping diagonal bands, and only passages that meet this bound are aligned. There
are no false negatives within the `MatchTolerance`, wherever a passage starts in its item.

The search scans the corpus once without shuffling it, regardless of benchmark size. Each task
buffers a bounded amount of text and matches it against one bounded-size benchmark block at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
)

from macroloom.llm.alignment import (
    align_banded,
    find_rows_within_edit_distance,
    extract_windows,
)
from macroloom.llm.arrays import (
    find_equal_runs,
    segment_ids,
    concat_ranges,
    slice_by_weight,
)
from macroloom.llm.blocks import SharedBlocks
from macroloom.llm.characters import (
    CharacterBuffer,
    RollingHash,
    iter_chunks,
    casefold_word_character,
)
from macroloom.llm.documents import (
    DOC_KEY,
    join_results,
    key_columns,
    materialize_for_join,
    select_texts,
)
from macroloom.llm.packets import Batches
from macroloom.sources.scratch import ScratchSpace

_MATCHES_SCHEMA = (
    "doc long, variant int, piece_id long, kind long, start long, end long, edits long"
)
_LINE_PATTERN = r"\S[^\n]*"
_MAX_CELLS_PER_BATCH = 2**20
_PASSAGES_PER_PIECE = 2**12
# About 16 million characters, so that indexing a block costs less than searching with it.
_MAX_BUFFERED_CHUNKS = 32
# Scripts that precede Thai in Unicode separate words with spaces.
_FIRST_UNSPACED_CODE_POINT = 0x0E00


@dataclass(frozen=True)
class MatchTolerance:
    """Leak detection thresholds. Matching ignores case and collapses word separators to one space.

    A passage is any `passage_chars` consecutive characters of a benchmark item, so partial quotes
    are detected too. A shorter item is a single passage. The edit distance may be up to `edit_rate`
    times the passage length, but must be less than the number of non-overlapping q-grams in the
    passage. An item shorter than two q-grams must therefore match exactly, and in space-delimited
    scripts it must start and end on word boundaries. Increase `min_chars` to exclude items, such
    as 'yes', that match by chance.

    Shorter quotes, such as one line of an item, count if they are near-exact: any run of
    `run_chars` characters is matched like a passage, but with `run_edit_rate` as its limit.
    """

    passage_chars: int = 100
    min_chars: int = 1
    edit_rate: float = 0.08
    q: int = 10
    run_chars: int = 50
    run_edit_rate: float = 0.04

    def __post_init__(self) -> None:
        if (
            not 1 < self.q <= min(self.run_chars, self.passage_chars)
            or self.min_chars < 1
        ):
            raise ValueError(
                "q must exceed 1 and fit a run and a passage; min_chars must exceed 0"
            )
        if not all(0 <= rate < 1 / self.q for _, rate in self.windows):
            raise ValueError(
                "each edit_rate must lie below 1 / q, or no q-gram need survive"
            )

    @property
    def windows(self) -> list[tuple[int, float]]:
        """The (width, edit rate) pairs for passages and runs, in that order."""
        return [
            (self.passage_chars, self.edit_rate),
            (self.run_chars, self.run_edit_rate),
        ]

    @property
    def widest(self) -> int:
        """The maximum number of item characters covered by a single match."""
        return max(self.passage_chars, self.run_chars)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return each row's `doc_id` and its `leaks` from the benchmark (`item_id`, `text`).

    `leaks` has one struct per matched item, sorted by id: `item_id`, the `start` and `end` (code
    points, end exclusive) of the span covering all its matches, and the `edits` of the best
    passage, or of the best run if no passage matches. Texts are searched in full. Null and empty
    texts never match, either as documents or as items. Items that share an id, including null, are
    reported as one. Null and duplicate document ids are preserved, other columns are ignored, and
    an empty benchmark produces an empty list for every row.

    Each task indexes about `block_chars` characters of the benchmark at a time, which also bounds
    the broadcast size. This setting does not affect the result.
    """
    leaks = _compute_leaks(docs, benchmark, tolerance, block_chars)
    return join_results(docs, leaks).select(
        "row.doc_id", coalesce("leaks", array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all columns."""
    leaks = _compute_leaks(docs, benchmark, tolerance, block_chars)
    return join_results(docs, leaks, "left_anti").select("row.*")


def drop_originally_contaminated(
    docs: DataFrame,
    originals: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Drop the rows derived from a contaminated original document, preserving all columns.

    Line removal can split a quote into fragments too short to detect. A row is therefore dropped
    if an original with the same id, including null, has a leak and contains the row's first
    non-blank line. Rows with no such line or no original are kept, including duplicates.
    """

    def line_key(line: Column) -> Column:
        return xxhash64(col("row.doc_id").cast("bigint"), line).alias("remnant")

    contaminated = join_results(
        originals, _compute_leaks(originals, benchmark, tolerance, block_chars), "semi"
    )
    lines = contaminated.select(
        "row", explode(regexp_extract_all("row.text", lit(_LINE_PATTERN), 0))
    )
    contaminated_keys = materialize_for_join(
        lines.select(line_key(col("col"))).distinct()
    )
    nested_docs = docs.select(struct("*").alias("row"))
    keyed_docs = nested_docs.select(
        "row", line_key(regexp_extract("row.text", _LINE_PATTERN, 0))
    )
    return keyed_docs.join(contaminated_keys, "remnant", "left_anti").select("row.*")


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance, block_chars: int
) -> DataFrame:
    split_udf = arrow_udf(
        lambda items: _split_long_items(items, tolerance), "array<string>"
    )
    pieces, metrics = ScratchSpace(docs.sparkSession, "pieces").measured_table(
        benchmark.select("item_id", explode(split_udf("text")).alias("text"))
        .distinct()
        .withColumn("piece_id", xxhash64("text")),
        chars=F.sum(F.length("text")),
    )
    num_blocks = math.ceil((metrics["chars"] or 1) / block_chars)
    blocks = SharedBlocks(
        pieces.select("piece_id", "text").distinct(), "piece_id", num_blocks
    )
    leak_struct = struct("item_id", "start", "end", "edits")
    leaks = (
        select_texts(docs, *key_columns())
        .mapInArrow(partial(_scan, blocks=blocks, tolerance=tolerance), _MATCHES_SCHEMA)
        .join(pieces.select("piece_id", "item_id"), "piece_id")
        .groupBy(*DOC_KEY, "item_id")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min(struct("kind", "edits"))["edits"].alias("edits"),
        )
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(leak_struct)).alias("leaks"))
    )
    return materialize_for_join(leaks, 48 * size("leaks"))


def _split_long_items(items: pa.Array, tolerance: MatchTolerance) -> pa.Array:
    """Normalize items and split long ones into pieces that fit in a block.

    Pieces overlap so that every passage is fully contained in one of them.
    """
    overlap = tolerance.widest - 1

    def split_item(text: str) -> list[str]:
        starts = range(0, max(len(text) - overlap, 1), _PASSAGES_PER_PIECE)
        pieces = [
            text[start : start + _PASSAGES_PER_PIECE + overlap] for start in starts
        ]
        return pieces if len(text) >= tolerance.min_chars else []

    buffers = (
        CharacterBuffer(chunk["text"])
        for chunk in iter_chunks([pa.record_batch({"text": items})])
    )
    pieces = [
        split_item(" ".join(words))
        for buffer in buffers
        for words in buffer.words(casefold_word_character)
    ]
    return pa.array(pieces, pa.list_(pa.string()))


def _scan(batches: Batches, blocks: SharedBlocks, tolerance: MatchTolerance) -> Batches:
    @lru_cache(maxsize=1)
    def get_indexes(block_id: int) -> list[_PassageIndex | _ShortItemIndex]:
        return _build_indexes(blocks.read(block_id), tolerance)

    normalized = map(_NormalizedTexts, iter_chunks(batches))
    while buffered := list(
        islice(normalized, _MAX_BUFFERED_CHUNKS if blocks.count > 1 else 1)
    ):
        for block_id in range(blocks.count):
            for index in get_indexes(block_id):
                for chunk in buffered:
                    yield from chunk.matches(index)


def _build_indexes(
    pieces: pa.Table, tolerance: MatchTolerance
) -> list[_PassageIndex | _ShortItemIndex]:
    lengths = pc.utf8_length(pieces["text"]).to_numpy()
    is_short = lengths < 2 * tolerance.q
    gram_lengths = np.minimum(lengths, tolerance.q)
    indexes = (
        [] if is_short.all() else [_PassageIndex(pieces.filter(~is_short), tolerance)]
    )
    for q in np.unique(gram_lengths[is_short]).tolist():
        indexes.append(
            _ShortItemIndex(pieces.filter(is_short & (gram_lengths == q)), q)
        )
    return indexes


class _NormalizedTexts:
    """Case-folded texts with one space after each word, and a mapping to the original offsets."""

    def __init__(self, chunk: pa.RecordBatch) -> None:
        buffer = CharacterBuffer(chunk["text"])
        normalized = buffer.translated(
            lambda c: casefold_word_character(c) or ord(" "), np.uint32
        )
        is_word_char = normalized != ord(" ")
        source_pos = np.flatnonzero(is_word_char | np.roll(is_word_char, 1))
        self._keys = chunk.select(DOC_KEY)
        self._bounds = buffer.offsets
        self._symbols = normalized[source_pos]
        self._origins = source_pos.astype(np.uint32)
        self._offsets = np.searchsorted(source_pos, buffer.offsets)

    def matches(self, index: _PassageIndex | _ShortItemIndex) -> Batches:
        """Yield matches from `index` as _MATCHES_SCHEMA batches, with original text offsets."""
        for kind, doc, piece_id, start, end, edits in index.matches(
            self._symbols, self._offsets
        ):
            doc_start = self._bounds[doc]
            doc_end = self._bounds[doc + 1] - 1
            yield pa.record_batch(
                {
                    **{name: self._keys[name].take(doc) for name in DOC_KEY},
                    "piece_id": piece_id,
                    "kind": np.full(len(doc), kind),
                    "start": self._origins[start] - doc_start,
                    "end": np.minimum(self._origins[end - 1] + 1, doc_end) - doc_start,
                    "edits": edits,
                }
            )


class _WindowParams:
    """Per-piece passage width, edit budget and minimum number of shared q-grams."""

    def __init__(
        self, lengths: np.ndarray, chars: int, edit_rate: float, q: int
    ) -> None:
        self.widths = np.minimum(lengths, chars)
        budgets = np.floor(self.widths * edit_rate + 1e-9).astype(int)
        self.budgets = np.minimum(budgets, self.widths // q - 1)
        self.needed = self.widths + 1 - q * (self.budgets + 1)


class _ShortItemIndex:
    """An exact-match index of items with at least q characters, keyed by their first q-gram."""

    def __init__(self, items: pa.Table, q: int) -> None:
        self._ids = items["piece_id"].to_numpy()
        self._hash = RollingHash()
        self._q = q
        buffer = CharacterBuffer(items["text"])
        starts = buffer.offsets[:-1]
        self._lengths = np.diff(buffer.offsets) - 1
        max_length = self._lengths.max()
        ends = starts + self._lengths
        self._patterns = extract_windows(buffer.codes, starts, max_length, starts, ends)
        grams = self._hash.windows(buffer.codes.view(np.uint64), q)[starts]
        self._order = np.argsort(grams)
        self._grams = grams[self._order]

    def matches(self, codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield matches in the format of `_PassageIndex.matches`, with one row per occurrence."""
        grams = self._hash.windows(codes, self._q)
        width = self._patterns.shape[1]
        positions = np.flatnonzero(pc.is_in(grams, pa.array(self._grams)))
        lower, upper = (
            np.searchsorted(self._grams, grams[positions], side)
            for side in ("left", "right")
        )
        for batch in slice_by_weight((upper - lower) * width, _MAX_CELLS_PER_BATCH):
            counts = upper[batch] - lower[batch]
            start = np.repeat(positions[batch], counts)
            item = self._order[concat_ranges(lower[batch], counts)]
            end = start + self._lengths[item]
            doc = np.searchsorted(offsets, start, "right") - 1
            doc_start = offsets[doc]
            doc_end = offsets[doc + 1]
            candidates = extract_windows(
                codes, start, width, doc_start, np.minimum(end, doc_end)
            )
            matched = (candidates == self._patterns[item]).all(axis=1)
            for boundary in (start, end):
                adjacent = extract_windows(codes, boundary - 1, 2, doc_start, doc_end)
                matched &= (
                    (adjacent <= ord(" ")) | (adjacent >= _FIRST_UNSPACED_CODE_POINT)
                ).any(axis=1)
            edits = np.zeros(matched.sum(), np.int64)
            yield 0, doc[matched], self._ids[item[matched]], start[matched], end[
                matched
            ], edits


class _PassageIndex:
    """A positional inverted index of all q-grams in a block of benchmark pieces."""

    def __init__(self, pieces: pa.Table, tolerance: MatchTolerance) -> None:
        self._pieces = CharacterBuffer(pieces["text"])
        self._hash = RollingHash()
        self._q = tolerance.q
        self._ids = pieces["piece_id"].to_numpy()
        self._lengths = np.diff(self._pieces.offsets) - 1
        self._longest = self._lengths.max(initial=0)
        self._windows = [
            _WindowParams(self._lengths, *window, self._q)
            for window in tolerance.windows
        ]
        self._needed = np.min([window.needed for window in self._windows], axis=0)
        # Diagonals are bucketed into lanes. A band spans two lanes, so any match fits in one band.
        self._lane = max(window.budgets.max(initial=0) for window in self._windows) + 1
        self._reach = tolerance.widest + 2 * self._lane

        counts = self._lengths - self._q + 1
        grams = self._hash.windows(self._pieces.codes.view(np.uint64), self._q)
        grams = grams[concat_ranges(self._pieces.offsets[:-1], counts)]
        order = np.argsort(grams)
        self._owners = segment_ids(counts)[order]
        self._places = concat_ranges(0, counts)[order]
        self._firsts, self._counts = find_equal_runs(grams[order])
        self._grams = grams[order][self._firsts]
        # A bitmap of hash prefixes rejects most document q-grams without a binary search.
        self._shift = 60 - len(self._grams).bit_length()
        self._possible = np.zeros(2 ** (64 - self._shift), bool)
        self._possible[self._grams >> self._shift] = True

    def matches(self, codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (window kind, doc index, piece id, start, end, edits) for the docs at `offsets`."""
        grams = self._hash.windows(codes, self._q)
        positions = np.flatnonzero(
            self._possible[(grams >> self._shift).view(np.int64)]
        )
        slots = np.minimum(
            np.searchsorted(self._grams, grams[positions]), len(self._grams) - 1
        )
        is_hit = self._grams[slots] == grams[positions]
        for hits in self._full_bands(positions[is_hit], slots[is_hit], offsets):
            for kind, window in enumerate(self._windows):
                for candidates in self._full_passages(window, *hits):
                    yield kind, *self._verify(window, codes, offsets, *candidates)

    def _full_bands(
        self, positions: np.ndarray, slots: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the q-gram hits of the bands that have enough hits to contain a match.

        Each batch is (band, position in the piece, doc index, piece index, diagonal, the band's
        minimum diagonal), sorted and deduplicated by band and position.
        """
        shape = (
            len(offsets),
            len(self._lengths),
            (offsets[-1] + self._longest) // self._lane + 2,
        )
        for batch in slice_by_weight(self._counts[slots], _MAX_CELLS_PER_BATCH // 4):
            # Overlap batches by a full match length so that no match is lost at a boundary.
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + self._reach),
            )
            counts = self._counts[slots[batch]]
            hits = concat_ranges(self._firsts[slots[batch]], counts)
            doc = np.repeat(
                np.searchsorted(offsets, positions[batch], "right") - 1, counts
            )
            piece = self._owners[hits]
            piece_pos = self._places[hits]
            diagonal = np.repeat(positions[batch], counts) - piece_pos
            lane = (diagonal + self._longest) // self._lane
            lane_keys = np.ravel_multi_index((doc, piece, lane), shape)
            order = np.argsort(lane_keys, stable=True)
            starts, hit_counts = find_equal_runs(lane_keys[order])
            hit_counts[:-1] += hit_counts[1:] * (np.diff(lane_keys[order[starts]]) == 1)
            has_enough_hits = hit_counts >= self._needed[piece[order[starts]]]
            starts = starts[has_enough_hits]
            hit_counts = hit_counts[has_enough_hits]
            min_diagonal = lane[order[starts]] * self._lane - self._longest
            band = segment_ids(hit_counts)
            hits = order[concat_ranges(starts, hit_counts)]
            _, unique_idx = np.unique(
                band * self._longest + piece_pos[hits], return_index=True
            )
            band, hits = band[unique_idx], hits[unique_idx]
            yield band, piece_pos[hits], doc[hits], piece[hits], diagonal[
                hits
            ], min_diagonal[band]

    def _full_passages(
        self,
        window: _WindowParams,
        band: np.ndarray,
        piece_pos: np.ndarray,
        doc: np.ndarray,
        piece: np.ndarray,
        diagonal: np.ndarray,
        min_diagonal: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate passages that meet the q-gram threshold in a band, batched by width.

        Each batch is (doc index, piece index, start in the piece, diagonal of the first shared
        q-gram, the band's minimum diagonal).
        """
        # To avoid duplicates, each hit generates only the passages in which it is the first hit.
        width = window.widths[piece]
        last_hit = np.arange(len(band)) + window.needed[piece] - 1
        has_enough_hits = (last_hit < len(band)) & (
            band.take(last_hit, mode="clip") == band
        )
        after_prev = np.where(
            np.diff(band, prepend=-1) == 0, np.roll(piece_pos, 1) + 1, 0
        )
        min_start = np.maximum(
            piece_pos.take(last_hit, mode="clip") + self._q - width, after_prev
        )
        counts = np.minimum(piece_pos, self._lengths[piece] - width) - min_start + 1
        seeds = np.flatnonzero(has_enough_hits & (counts > 0))
        for length in np.unique(width[seeds]):
            same_width = seeds[width[seeds] == length]
            for batch in slice_by_weight(
                counts[same_width] * length, _MAX_CELLS_PER_BATCH
            ):
                batch_seeds = same_width[batch]
                hit = np.repeat(batch_seeds, counts[batch_seeds])
                start = concat_ranges(min_start[batch_seeds], counts[batch_seeds])
                yield doc[hit], piece[hit], start, diagonal[hit], min_diagonal[hit]

    def _verify(
        self,
        window: _WindowParams,
        codes: np.ndarray,
        offsets: np.ndarray,
        doc: np.ndarray,
        piece: np.ndarray,
        piece_pos: np.ndarray,
        diagonal: np.ndarray,
        min_diagonal: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Verify equal-length candidates by aligning each in its band, padded by a lane per side.

        Exact matches skip alignment. Matches are aggregated into one per document and piece.
        """
        length = window.widths[piece[0]]
        doc_start = offsets[doc]
        doc_end = offsets[doc + 1]
        passages = sliding_window_view(self._pieces.codes, length)
        patterns = passages[self._pieces.offsets[piece] + piece_pos]
        start = diagonal + piece_pos
        end = diagonal + piece_pos + length
        edits = np.zeros(len(doc), int)
        matched = (
            patterns == extract_windows(codes, start, length, doc_start, doc_end)
        ).all(axis=1)
        inexact = np.flatnonzero(~matched)
        context_start = min_diagonal + piece_pos - self._lane
        if len(inexact):
            context_width = length + 4 * self._lane
            context = extract_windows(
                codes,
                context_start[inexact],
                context_width,
                doc_start[inexact],
                doc_end[inexact],
            )
            within_budget = find_rows_within_edit_distance(
                patterns[inexact], context, int(window.budgets[piece[0]])
            )
            inexact = inexact[within_budget]
            context = context[within_budget]
        if len(inexact):
            costs, starts = align_banded(patterns[inexact], context)
            rows = np.arange(len(inexact))
            best = costs.argmin(axis=1)
            start[inexact] = np.maximum(
                context_start[inexact] + starts[rows, best], doc_start[inexact]
            )
            end[inexact] = np.minimum(
                context_start[inexact] + best + length, doc_end[inexact]
            )
            edits[inexact], matched[inexact] = costs[rows, best], True
        matched = np.flatnonzero(matched)
        group_starts, _ = find_equal_runs(doc[matched], piece[matched])
        return (
            doc[matched[group_starts]],
            self._ids[piece[matched[group_starts]]],
            np.minimum.reduceat(start[matched], group_starts),
            np.maximum.reduceat(end[matched], group_starts),
            np.minimum.reduceat(edits[matched], group_starts),
        )
