"""Tests for periodic run detection and suffix trees, checked against brute-force search."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm.periodic.runs import find_periodic_runs, maximal_runs
from macroloom.llm.periodic.suffix_tree import SuffixTree
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text

SEQUENCES = st.integers(0, 3).flatmap(
    lambda max_symbol: st.lists(st.integers(0, max_symbol), min_size=1)
)


def reference_periodic_runs(words, min_length):
    """Try every period and return (start, length, period) runs sorted by start and period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(word_ids) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = bounds[::2]
        lengths = bounds[1::2] - bounds[::2] + period
        for index in np.flatnonzero(lengths >= max(min_length, 2 * period)):
            period_by_span.setdefault((int(starts[index]), int(lengths[index])), period)
    return sorted(
        ((*span, min_period) for span, min_period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_collapse_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@given(SEQUENCES)
def test_suffix_tree_computes_ranks_and_longest_common_prefixes(symbols):
    tree = SuffixTree(symbols)
    positions = range(len(symbols) + 1)
    assert np.argsort(tree.ranks).tolist() == sorted(
        positions, key=lambda i: symbols[i:]
    )
    left, right = np.triu_indices(len(positions), 1)
    lcp_lengths = [
        len(os.path.commonprefix([symbols[i:], symbols[j:]]))
        for i, j in zip(left, right)
    ]
    assert tree.common_extensions(left, right).tolist() == lcp_lengths


@settings(max_examples=500)
@given(SEQUENCES, st.integers(1, 12))
def test_maximal_runs_match_brute_force(symbols, min_length):
    actual = [
        (start, length, period)
        for start, period, length in maximal_runs(symbols, min_length)
    ]
    assert actual == reference_periodic_runs(symbols, min_length)


def generate_repetitive_texts():
    rng = random.Random(12)
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    yield fibonacci[-1]
    yield from ("x " * 11, "x\t" * 12, "p q r s t u\n" * 2, "A a " * 6, "é\xa0b " * 13)
    yield f"{generate_text(rng, 3000)} " * 2 + generate_text(rng, 2000)
    for _ in range(150):
        repeat_counts = rng.choices([1, 1, 2, 3, 8], k=4)
        parts = [
            f"{generate_text(rng, rng.randint(1, 9))} " * count
            for count in repeat_counts
        ]
        yield "".join(rng.choices(parts, k=rng.randint(1, 8)))


@pytest.mark.parametrize("min_words", [12, 5, 1])
def test_document_runs_and_collapsed_text_match_brute_force(spark, min_words):
    def build_expected_row(doc_id, text):
        runs = reference_periodic_runs(split_words(text), min_words)
        return (
            doc_id,
            len(split_words(text)),
            tuple(runs),
            reference_collapse_runs(split_words(text), runs),
        )

    rows = [*enumerate(generate_repetitive_texts()), *EDGE_CASE_ROWS]
    result_rows = find_periodic_runs(documents(spark, rows), min_words).collect()
    actual = (
        (r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed)
        for r in result_rows
    )
    assert to_multiset(actual) == to_multiset(build_expected_row(*row) for row in rows)


def test_long_repetition_is_detected_as_single_run(spark):
    docs_df = documents(spark, [(1, "start " + "tick tock " * 100_000)])
    (row,) = find_periodic_runs(docs_df).collect()
    assert (to_multiset(row.runs), row.collapsed) == (
        to_multiset([(1, 200_000, 2)]),
        "start tick tock",
    )


def test_empty_input_returns_no_rows(spark):
    assert find_periodic_runs(documents(spark, [])).count() == 0
