"""What one task does with two blocks of (id, vector) rows.

A matrix product only shortlists. Its last digits depend on where a row sits in its block, so the
shortlisted pairs are scored again one by one. Equal vectors then tie exactly in every partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from macroloom.functions.arrays import to_matrix
from macroloom.operators.scaling.tiles import Kernel

_PROBES_PER_PRODUCT = 256
_PAIRS_PER_RESCORE = 2048


class Metric(NamedTuple):
    """How to prepare vectors, how to score aligned rows of them, and which way scores improve."""

    prepare: Callable[[np.ndarray], np.ndarray]
    score: Callable[[np.ndarray, np.ndarray], np.ndarray]
    higher_is_closer: bool


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1. Dividing by the peak first makes multiples come out identical."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


COSINE = Metric(normalize_rows, lambda a, b: np.clip((a * b).sum(axis=1), -1, 1), True)
EUCLIDEAN = Metric(
    lambda vectors: vectors.astype(np.float64),
    lambda a, b: np.sqrt(((a - b) ** 2).sum(axis=1)),
    False,
)


def make_top_k_kernel(metric: Metric, count: int) -> Kernel:
    """A kernel that gives each probe's `count` closest rows as (probe id, corpus id, score)."""

    def kernel(probe_block: pa.Table, corpus_block: pa.Table) -> Iterator[list]:
        probe_ids, probes = _unpack_block(probe_block, metric)
        ids, corpus = _drop_excess_duplicates(
            *_unpack_block(corpus_block, metric), count
        )
        half_squares = (corpus * corpus).sum(axis=1) / 2
        place = max(len(corpus) - count, 0)
        for start in range(0, len(probes), _PROBES_PER_PRODUCT):
            some = probes[start : start + _PROBES_PER_PRODUCT]
            # For a given probe this falls as the distance grows; on unit vectors, with the angle.
            closeness = some @ corpus.T - half_squares
            bar = np.partition(closeness, place, axis=1)[:, place]
            bar -= 1e-11 * (np.abs(bar) + (some * some).sum(axis=1))
            rows, columns = np.nonzero(closeness >= bar[:, None])
            scores = rescore(metric, some, corpus, rows, columns)
            order = np.lexsort(
                (ids[columns], -scores if metric.higher_is_closer else scores, rows)
            )
            best = order[_index_in_group(rows) < count]
            yield [probe_ids[start + rows[best]], ids[columns[best]], scores[best]]

    return kernel


def _unpack_block(block: pa.Table, metric: Metric) -> tuple[np.ndarray, np.ndarray]:
    return block["id"].to_numpy(), metric.prepare(to_matrix(block["vector"]))


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ties go to the lower id, so only the first `count` copies of a vector can ever be chosen."""
    kinds: dict[bytes, int] = {}
    kind = np.array(
        [kinds.setdefault(vector.tobytes(), len(kinds)) for vector in vectors]
    )
    order = np.lexsort((ids, kind))
    keep = order[_index_in_group(kind[order]) < count]
    return ids[keep], vectors[keep]


def _index_in_group(sorted_groups: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_groups)) - np.searchsorted(sorted_groups, sorted_groups)


def rescore(
    metric: Metric,
    probes: np.ndarray,
    corpus: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """The scores of chosen pairs of rows, whatever else their blocks hold."""
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS_PER_RESCORE):
        some = slice(start, start + _PAIRS_PER_RESCORE)
        scores[some] = metric.score(probes[rows[some]], corpus[columns[some]])
    return scores
