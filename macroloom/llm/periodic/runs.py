"""Find all maximal periodic runs of words using Lyndon roots (Bannai et al., 2017).

Under one of two opposite word orderings, every run has a period that is the longest Lyndon word
starting at its position. Each such word is extended in both directions using the suffix trees of
the document and its reverse.

Every word of a run belongs to a short n-gram that recurs in the document. The gaps between these
n-grams cannot overlap a run, so each gap is replaced by one unique symbol before building the trees.
No shuffle is needed: documents are independent and are processed in their input partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macroloom.functions.arrays import build_list_array
from macroloom.llm.arrays import find_equal_runs, segment_ids, splitmix64
from macroloom.llm.characters import ASCII_SPACES, RollingHash, iter_chunks
from macroloom.llm.documents import select_texts
from macroloom.llm.packets import Batches
from macroloom.llm.periodic.suffix_tree import SuffixTree
from macroloom.llm.words import Words

_RESULT_SCHEMA = """doc_id long, n_words long,
    runs array<struct<start: long, length: long, period: long>>, collapsed binary"""


def find_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, periodic `runs` and `collapsed` text.

    Words are split on ASCII whitespace and compared byte by byte. A run has a `start` (a zero-based
    word index), a minimal `period`, and a `length` of at least `min_words` and two periods; it cannot
    be extended in either direction. Runs may overlap or nest, and are sorted by start, then period.
    The collapsed text drops each run's words after its first period and joins the rest with spaces.

    Null and empty texts have no words or runs, and collapse to ''. Long texts are not truncated.
    Null and duplicate ids pass through, other columns are ignored, and empty input produces empty
    output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_texts(docs, col("doc_id").cast("bigint"))
    result = texts.mapInArrow(
        partial(_find_runs_in_batches, min_words=min_words), _RESULT_SCHEMA
    )
    return result.withColumn("collapsed", col("collapsed").cast("string"))


def maximal_runs(symbols: list[int], min_length: int) -> np.ndarray:
    """Return sorted (start, period, length) rows for the runs in a list of non-negative integers."""
    size = len(symbols)
    forward_tree = SuffixTree(symbols)
    reverse_tree = SuffixTree(symbols[::-1])
    # The longest Lyndon word at a position ends where the next smaller suffix starts. In descending
    # order the empty suffix is the greatest, so no word ends there.
    asc_ends = _next_smaller(forward_tree.ranks[:size])
    desc_ends = _next_smaller(-forward_tree.ranks[:size])
    starts = np.append(np.arange(size), np.flatnonzero(desc_ends < size))
    ends = np.append(asc_ends, desc_ends[desc_ends < size])
    periods = ends - starts
    left_extensions = reverse_tree.common_extensions(size - starts, size - ends)
    lengths = left_extensions + periods + forward_tree.common_extensions(starts, ends)
    is_run = lengths >= np.maximum(2 * periods, min_length)
    runs = np.column_stack([starts - left_extensions, periods, lengths])[is_run]
    return runs[np.unique(runs[:, 0] * size + runs[:, 1], return_index=True)[1]]


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    values = [*ranks.tolist(), -math.inf]
    next_indices = list(range(1, len(values)))
    for index in reversed(range(len(next_indices))):
        candidate = index + 1
        while values[candidate] > values[index]:
            candidate = next_indices[candidate]
        next_indices[index] = candidate
    return np.array(next_indices)


def _find_runs_in_batches(batches: Batches, min_words: int) -> Batches:
    hasher = RollingHash()
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"], ASCII_SPACES)
        word_ids = words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
        doc_indices = segment_ids(words.counts)
        is_recurring = _recurring_ngram_mask(
            word_ids, doc_indices, math.ceil(min_words / 2), hasher
        )
        doc_runs = [
            np.empty((0, 3), np.int64),
            *_find_document_runs(word_ids, doc_indices, is_recurring, min_words),
        ]
        starts, periods, lengths = np.concatenate(doc_runs).T
        keep_mask = ~_coverage_mask(starts + periods, starts + lengths, len(word_ids))
        doc_offsets = np.cumsum(words.counts) - words.counts
        runs = {
            "start": starts - doc_offsets[doc_indices[starts]],
            "length": lengths,
            "period": periods,
        }
        count_by_doc = partial(np.bincount, minlength=len(chunk))
        remaining = build_list_array(
            words.values.filter(keep_mask).cast(pa.binary()),
            count_by_doc(doc_indices[keep_mask]),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "runs": build_list_array(
                    pa.record_batch(runs).to_struct_array(),
                    count_by_doc(doc_indices[starts]),
                ),
                "collapsed": pc.binary_join(remaining, b" "),
            }
        )


def _recurring_ngram_mask(
    word_ids: np.ndarray, doc_indices: np.ndarray, ngram_size: int, hasher: RollingHash
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs at least twice in their document.

    A run without its first period equals the run without its last, and each covers at least half
    of the run. Hash collisions are harmless because they only mark extra words.
    """
    hashes = hasher.windows(splitmix64(doc_indices << 32 | word_ids), ngram_size)
    order = np.argsort(hashes)
    _, counts = find_equal_runs(hashes[order])
    starts = order[np.repeat(counts > 1, counts)]
    return _coverage_mask(starts, starts + ngram_size, len(word_ids))


def _find_document_runs(
    word_ids: np.ndarray,
    doc_indices: np.ndarray,
    is_recurring: np.ndarray,
    min_words: int,
) -> Iterator[np.ndarray]:
    """Yield each document's runs, with starts given as word offsets into the chunk."""
    follows_recurring = np.roll(is_recurring, 1) & (
        doc_indices == np.roll(doc_indices, 1)
    )
    positions = np.flatnonzero(is_recurring | follows_recurring)
    symbols = np.where(
        is_recurring[positions], word_ids[positions], len(word_ids) + positions
    )
    for offset, size in zip(*find_equal_runs(doc_indices[positions])):
        if size >= min_words:
            runs = maximal_runs(symbols[offset : offset + size].tolist(), min_words)
            runs[:, 0] = positions[offset + runs[:, 0]]
            yield runs


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    start_counts, end_counts = (
        np.bincount(positions, minlength=size + 1) for positions in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0
