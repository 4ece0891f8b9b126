"""Tests for source mixing, checked against hand-computed targets and a brute-force knapsack."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm.mixing import cyclic_weights, fit_budget, mix_sources, plan_mix
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents

LENGTHS = st.sampled_from([12, 60, 20_000, 200_000]).flatmap(
    lambda max_length: st.dictionaries(
        st.integers(1, max_length), st.integers(1, 6), min_size=1, max_size=4
    )
)


@settings(deadline=None, database=None, max_examples=1000)
@given(LENGTHS, st.data())
def test_fit_budget_finds_nearest_subset_sum(counts_by_length, data):
    lengths, counts = np.array(list(counts_by_length.items())).T
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    subset_sums = {
        int(lengths @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    selected_counts = fit_budget(lengths, counts, budget)
    assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
    assert lengths @ selected_counts == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


@pytest.mark.parametrize(
    ("lengths", "count", "budget"),
    [
        ([31_000, 37_000, 85_000, 91_000], 1, 122_000),
        ([51_000, 103_000, 147_000], 1, 103_000),
        ([30_000, 30_001], 10**6, 30_000 * 10**6 + 12_345),
    ],
)
def test_feasible_budget_is_met_exactly_with_long_documents(lengths, count, budget):
    assert (
        lengths @ fit_budget(np.array(lengths), np.full(len(lengths), count), budget)
        == budget
    )


def test_source_with_few_long_documents_meets_target(spark):
    docs_df = documents(spark, [(n, "w " * n * 1000) for n in (31, 37, 85, 91)])
    plan = plan_mix(docs_df, cyclic_weights(docs_df, [1])).collect()
    assert sum(row.size * row.copies for row in plan) == 366_000


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(5, 4000)
    counts = np.full(3995, 10**6)
    budget = int(lengths @ counts) // 3 + 1
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert np.allclose(selected_counts / counts, 1 / 3, atol=0.02)


@pytest.fixture(scope="module")
def rows():
    """Return rows for sources B, a, b and null with 100, 900, 600 and 400 words, respectively."""
    rng, rows = random.Random(13), []
    for source, remaining_words in {"B": 100, "a": 900, "b": 600, None: 400}.items():
        while remaining_words:
            size = min(rng.randint(1, 25), remaining_words)
            rows.append((len(rows), "w\xa0w\t" * size, None, source))
            remaining_words -= size
    return rows


def test_excess_budget_of_capped_source_is_redistributed_by_weight(spark, rows):
    docs_df = documents(spark, rows)
    weights_df = cyclic_weights(docs_df, (5, 2, 1))
    assert dict(weights_df.collect()) == {"B": 5, "a": 2, "b": 1, None: 5}
    plan = plan_mix(docs_df, weights_df).collect()
    # With a 3,000-word budget, B and null hit their caps; a and b split the remaining 2,000 at 2:1.
    targets = {"B": 200, "a": 4000 / 3, "b": 2000 / 3, None: 800}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    words_by_source = Counter()
    for row in plan:
        words_by_source[row.source] += row.size * row.copies
    assert words_by_source == {
        source: round(target) for source, target in targets.items()
    }
    assert {row.copies for row in plan} == {1, 2}

    mixed_df = mix_sources(docs_df.repartition(3), weights_df)
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df, "doc_id") == Counter(
        {(row.doc_id,): row.copies for row in plan}
    )
    assert to_multiset(plan_mix(docs_df, weights_df, seed=1)) != to_multiset(plan)


def test_handles_edge_cases_and_unweighted_or_empty_sources(spark):
    rows = [
        (1, "w " * 300_000, None, "long"),
        (2, "", None, "empty"),
        (3, "w w", None, "unlisted"),
    ]
    docs_df = documents(spark, rows + [(4, "w", None, "same")] * 10 + EDGE_CASE_ROWS)
    weights = [("long", 1.0), ("empty", 1.0), ("same", 1.0), ("same", 1.0), (None, 1.0)]
    weights = spark.createDataFrame(weights, "source string, weight double")
    expected_copies = [(1, 1), (2, 0), (3, 0), *[(4, 2)] * 10]
    expected_copies += [
        (doc_id, 2 * bool(text and text.split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        plan_mix(docs_df, weights, budget=1.2), "doc_id", "copies"
    ) == to_multiset(expected_copies)
    assert mix_sources(docs_df, weights, budget=1.2).count() == sum(
        count for _, count in expected_copies
    )


def test_can_sample_subset_of_duplicate_rows(spark):
    docs_df = documents(spark, [(4, "w w", None, "same")] * 10)
    assert mix_sources(docs_df, cyclic_weights(docs_df, [1]), budget=0.3).count() == 3


def test_empty_input_returns_empty_plan(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, cyclic_weights(docs_df, [1])).count() == 0
