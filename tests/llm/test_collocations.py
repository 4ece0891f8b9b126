"""Test collocation mining and the FM-index against brute-force n-gram counts."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from macroloom.llm import queries
from macroloom.llm.phrases import fm_index
from macroloom.llm.phrases.collocations import (
    _WEAKEST_SPLIT_SQL,
    mine_collocations,
    top_collocations,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents
from tests.support.compare import assert_same_result, run_sql

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_collocations(rows, min_count, max_words=5, absorbed_percent=100):
    counts, word_totals = Counter(), Counter()
    for _, text, *extra_fields in rows:
        lang = (
            extra_fields[0] if extra_fields and extra_fields[0] is not None else "und"
        )
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            word_totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )
    frequent = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    absorbed = {
        (lang, words[i : i + size])
        for (lang, words), count in frequent.items()
        for size in range(2, len(words))
        for i in range(len(words) - size + 1)
        if 100 * count >= absorbed_percent * counts[lang, words[i : i + size]]
    }
    left_extensions = Counter((lang, words[1:]) for lang, words in frequent)
    right_extensions = Counter((lang, words[:-1]) for lang, words in frequent)
    for key in frequent.keys() - absorbed:
        (lang, words), count = key, frequent[key]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [
            1000 * count * word_totals[lang] // (prefix_count * suffix_count)
            for prefix_count, suffix_count in splits
        ]
        weakest_split = splits[scores.index(min(scores))]
        yield lang, " ".join(words), count, *weakest_split, word_totals[lang], min(
            scores
        ), left_extensions[key], right_extensions[key]


def corpus(seed):
    rng = random.Random(seed)
    words = [
        *"a b c d The the É é 東京 x\xa0y".split(" "),
        "New York",
        "one of a kind",
        "ha ha ha",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "?!"]

    def make_text(size):
        return "".join(rng.choice(words) + rng.choice(separators) for _ in range(size))

    rows = [
        (i, make_text(rng.randrange(80)), rng.choice(["en", "de", "und", None]))
        for i in range(300)
    ]
    return [
        *rows,
        *EDGE_CASE_ROWS * 3,
        (400, "same " * 3000, "en"),
        (401, make_text(5000), "de"),
    ]


@pytest.mark.parametrize(
    ("min_count", "max_words", "absorbed_percent", "shard_words"),
    [(3, 5, 100, 1000), (20, 7, 60, 2**20)],
)
def test_collocations_match_reference(
    spark, min_count, max_words, absorbed_percent, shard_words
):
    rows = corpus(min_count)
    docs = documents(spark, rows)
    actual = mine_collocations(
        docs, min_count, max_words, absorbed_percent, shard_words
    )
    expected = to_multiset(
        reference_collocations(rows, min_count, max_words, absorbed_percent)
    )
    assert len(expected) > 200 and to_multiset(actual) == expected


@given(st.lists(st.integers(0, 3), max_size=60), st.sampled_from([1, 2**20]))
def test_fm_index_enumerates_all_phrases_with_counts(token_ids, id_stride):
    text = np.array([*token_ids, fm_index.BREAK]) * id_stride
    index = fm_index.compute_bwts(text, depth=5)
    words, counts = np.unique(text, return_counts=True)
    starts = np.cumsum(counts)[:-1]
    intervals, phrases = fm_index.Intervals(starts, starts, counts[1:]), [
        (w,) for w in words[1:]
    ]
    for size in range(2, 6):
        heads, tails, intervals = fm_index.join_overlapping_phrases(index, intervals)
        assert all(
            phrases[head][1:] == phrases[tail][:-1] for head, tail in zip(heads, tails)
        )
        phrases = [
            (*phrases[head], phrases[tail][-1]) for head, tail in zip(heads, tails)
        ]
        windows = (tuple(text[i : i + size]) for i in range(len(text) - size + 1))
        assert dict(zip(phrases, intervals.count)) == Counter(filter(all, windows))


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 3 * 10**11 + 1
    total_words = 9 * 10**13 + 7
    prefix_count = 5 * 10**12 + 3
    suffix_count = 7 * 10**11 + 9
    splits_sql = f"array({prefix_count}, {suffix_count}) AS firsts, array({suffix_count}, {prefix_count}) AS rests"
    weakest_split = (
        spark.sql(f"SELECT {phrase_count} AS a, {total_words} AS n, {splits_sql}")
        .selectExpr(_WEAKEST_SPLIT_SQL)
        .first()[0]
    )
    assert (weakest_split.score, weakest_split.l) == (
        1000 * phrase_count * total_words // (prefix_count * suffix_count),
        prefix_count,
    )


def test_breaks_score_ties_by_count_then_byte_order(spark):
    rows = [("en", "é", 5, 9), ("en", "z", 5, 9), ("en", "zz", 6, 9), ("en", "a", 9, 1)]
    phrases = spark.createDataFrame(
        [*rows, ("de", "x", 1, 1)], ["lang", "phrase", "a", "score"]
    )
    ranked = to_multiset(top_collocations(phrases, 3), "rank", "phrase")
    assert ranked == to_multiset([(1, "zz"), (2, "z"), (3, "é"), (1, "x")])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS])
def test_corpus_without_frequent_phrases_returns_no_rows(spark, rows):
    assert top_collocations(mine_collocations(documents(spark, rows)), 10).count() == 0


def test_query_matches_reference_sql(spark, data_dir, duck):
    expected = run_sql(duck, queries.PHRASE_COLLOCATIONS_SQL)
    assert_same_result(queries.phrase_collocations(spark, data_dir), expected)
