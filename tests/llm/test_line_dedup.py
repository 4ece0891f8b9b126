"""Tests for line deduplication via set-similarity join, checked against an all-pairs comparison."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from macroloom.llm import queries
from macroloom.llm.lines import counters, dedup
from macroloom.llm.lines.prefix_join import PrefixJoin
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def reference_line_dedup(texts, threshold):
    seen, results = [], []
    for doc_id, text in enumerate(texts):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            tokens = set(re.findall(r"[^\W_]+", line.lower()))
            if not tokens or not any(
                len(tokens & other) >= threshold * len(tokens | other) for other in seen
            ):
                kept_lines.append(line)
            seen.append(tokens)
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def generate_near_duplicates(rng):
    """Generate texts with lines of every size class and variants near the similarity threshold."""
    lines = ["", "---", "---"]
    for size in (1, 2, 4, 5, 9, 20, 45, 70, 79, 82, 100, 155, 170, 330, 700, 2700):
        base_words = [
            f"w{word_id}" for word_id in rng.sample(range(3 * size + 20), size)
        ]
        for _ in range(22 if size < 400 else 5):
            words = [
                word for word in base_words if rng.random() > rng.choice([0, 0.1, 0.25])
            ]
            words += [
                f"w{rng.randrange(9000)}" for _ in range(rng.randint(0, size // 7 + 1))
            ]
            lines.append(rng.choice([" ", ", "]).join(rng.sample(words, len(words))))
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 4)]


@pytest.fixture
def passes(monkeypatch):
    limits = []
    original_candidates = PrefixJoin.candidates

    def candidates_spy(self, limit, probes=None):
        limits.append(limit)
        return original_candidates(self, limit, probes)

    monkeypatch.setattr(PrefixJoin, "candidates", candidates_spy)
    return limits


@pytest.mark.parametrize("threshold", ["0.8", "0.6"])
def test_dedup_lines_matches_brute_force(spark, threshold):
    texts = generate_near_duplicates(random.Random(10))
    result_df = dedup.dedup_lines(
        documents(spark, enumerate(texts)), float(threshold), counter_bits=12
    )
    assert to_multiset(result_df) == to_multiset(
        reference_line_dedup(texts, Fraction(threshold))
    )


def test_token_salting_preserves_all_matches(spark, passes):
    rng = random.Random(11)
    vocabulary = [f"w{word_id}" for word_id in range(16)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(4, 9))) for _ in range(400)]
    result_df = dedup.dedup_lines(
        documents(spark, enumerate(texts)), shard_entries=60, counter_bits=12
    )
    assert to_multiset(result_df) == to_multiset(
        reference_line_dedup(texts, Fraction(4, 5))
    )
    assert len(passes) > 1


def test_handles_threshold_ties_chained_matches_and_edge_cases(spark):
    long_line = generate_text(random.Random(12), 200_000)
    rows = [
        (1, "a b c d\n\n}"),
        (2, "A, b; c d e\n\n}\nnew words"),
        (3, "b c d e"),
        (4, "a b c x\na b c x\r\n" + "again\n" * 5000 + long_line),
        (5, f"{long_line} more\nsolo"),
        (None, "new words\nlast of all"),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    expected = [
        (1, "a b c d\n\n}", 3, 0),
        (2, "\n}\nnew words", 4, 1),
        (3, "", 1, 1),
        (4, f"a b c x\nagain\n{long_line}", 5003, 5000),
        (5, "", 2, 2),
        (None, "last of all", 2, 1),
        *(
            (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
            for doc_id, text in EDGE_CASE_ROWS
        ),
    ]
    assert to_multiset(dedup.dedup_lines(docs_df)) == to_multiset(expected)
    deduped_df = dedup.drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(
        row[:2] for row in expected if row[0] not in (3, 5)
    )


def test_line_dedup_query_matches_brute_force(spark, tmp_path):
    texts = generate_near_duplicates(random.Random(13))
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(queries.line_dedup(spark, str(tmp_path))) == to_multiset(
        reference_line_dedup(texts, Fraction(4, 5))
    )


def test_counter_bits_scale_with_token_count_within_bounds():
    counter_bits = [
        counters.counter_bits_for(n_tokens)
        for n_tokens in (0, 10**6, 10**7, 10**8, 10**13)
    ]
    assert counter_bits == [
        counters.MIN_COUNTER_BITS,
        17,
        21,
        24,
        counters.MAX_COUNTER_BITS,
    ]


@pytest.mark.parametrize("bits", [0, 12, 24])
def test_token_counts_are_tight_upper_bounds_across_buffers_and_shards(spark, bits):
    def generate_tokens(seed):
        ranks = np.random.default_rng(seed).zipf(1.3, 1_500_000).astype(np.uint64)
        return ranks * np.uint64(0x9E3779B97F4A7C15) >> 64 - 40

    def iter_token_arrays(batches):
        return (
            generate_tokens(seed)
            for batch in batches
            for seed in batch["id"].to_pylist()
        )

    token_counts = counters.TokenCounts(
        spark.range(7, numPartitions=2), iter_token_arrays, bits
    )
    tokens = np.concatenate([generate_tokens(seed) for seed in range(7)])
    shift = counters.TOKEN_BITS - bits
    buckets, exact_counts = np.unique_counts(tokens >> shift)
    estimate_ratios = token_counts.at_most(buckets << shift) / exact_counts
    assert 1 <= estimate_ratios.min() and estimate_ratios.max() < 1.13
    assert 1 <= token_counts.total(token_counts) / len(tokens) < 1.13


def test_empty_input_returns_no_rows(spark):
    assert dedup.dedup_lines(documents(spark, [])).count() == 0


def test_distinguishes_words_with_polynomial_hash_collisions(spark):
    # The Thue-Morse word and its complement.
    word, complement = (
        "".join(alphabet[i.bit_count() % 2] for i in range(2048))
        for alphabet in ("ab", "ba")
    )
    result_df = dedup.dedup_lines(
        documents(spark, enumerate([word, complement, word.upper()]))
    )
    assert to_multiset(result_df, "doc_id", "n_removed") == to_multiset(
        [(0, 0), (1, 0), (2, 1)]
    )
