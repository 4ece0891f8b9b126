"""Tests for Kneser-Ney perplexities and per-language cutoffs, checked against a reference model."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import arrow_udf

from macroloom.llm.quality.classifier import score_documents, filter_trusted_documents
from macroloom.llm.quality.kneser_ney import CrossFittedModel, KneserNeyModel
from macroloom.llm.quality.smoothing import WEIGHT_DTYPE, WeightTable
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def tokens(text):
    return re.findall(r"[^\W_]+|(?:[^\w\s]|_)+", (text or "").lower())


class ReferenceNgramModel:
    def __init__(self, texts):
        ngrams = Counter(ngram for text in texts for ngram in self.grams(text))
        trigrams = Counter(
            {ngram: count for ngram, count in ngrams.items() if len(ngram) == 3}
        )
        bigrams = Counter(ngram[1:] for ngram in trigrams) + (ngrams - trigrams)
        self.counts = {
            3: trigrams,
            2: bigrams,
            1: Counter(ngram[1:] for ngram in bigrams),
        }
        self.discounts = {}
        self.followers = defaultdict(list)
        for order, counts in self.counts.items():
            n = Counter(counts.values())
            self.discounts[order] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[order] = [0, *estimates]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)

    @staticmethod
    def grams(text):
        padded = ["<s>", *tokens(text), "<s>"]
        return [tuple(padded[:2]), *zip(padded, padded[1:], padded[2:])]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        follower_counts = self.followers[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        if not follower_counts:
            return backoff_prob
        count = self.counts[len(ngram)][ngram]
        discounts = self.discounts[len(ngram)]
        discount_mass = sum(
            discounts[min(follower_count, 3)] for follower_count in follower_counts
        )
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            follower_counts
        )

    def perplexity(self, text):
        ngrams = Counter(self.grams(text))
        neg_log_likelihood = -sum(
            n * math.log(self.probability(ngram)) for ngram, n in ngrams.items()
        )
        return math.exp(neg_log_likelihood / ngrams.total())


@pytest.fixture(scope="module")
def trusted():
    rng = random.Random(1)
    return [
        generate_text(rng, 120, "ka lo mi ne") + ". " + generate_text(rng, 30) + "."
        for _ in range(60)
    ]


def make_documents_df(spark, texts):
    return documents(spark, enumerate(texts)).selectExpr("doc_id AS doc", "text")


@pytest.mark.parametrize(("numbered_tokens", "passes"), [(0, 1), (12, 3), (10_000, 1)])
def test_perplexities_match_reference_model(spark, trusted, numbered_tokens, passes):
    reference_model = ReferenceNgramModel(trusted)
    assert reference_model.discounts[3] != [0, 0.5, 1, 1.5]
    unigrams = [*reference_model.counts[1], ("unknown",)]
    assert sum(
        reference_model.probability(("ka", "lo", *unigram)) for unigram in unigrams
    ) == pytest.approx(1)

    rng = random.Random(2)
    texts = [
        *trusted[:3],
        *(generate_text(rng, 50) for _ in range(9)),
        "KA!! 42 zz",
        "ka",
        "zz",
    ]
    # Skew the data heavily towards two bigrams so that their shards are replicated.
    texts += ["ka lo " * 200_000, *("ka lo " * repeats for repeats in range(400, 600))]
    model = KneserNeyModel(
        documents(spark, enumerate([*trusted, None, " "])), numbered_tokens, 700
    )
    scores_df = model.perplexities(make_documents_df(spark, [*texts, None, ""]), passes)
    expected = {
        doc_id: reference_model.perplexity(text) for doc_id, text in enumerate(texts)
    }
    assert dict(scores_df.collect()) == pytest.approx(expected, rel=2e-4)


def test_singleton_word_has_lower_perplexity_than_unknown_word(spark, trusted):
    model = KneserNeyModel(
        documents(spark, enumerate([*trusted, "ka hapax lo"])), numbered_tokens=3
    )
    scores = dict(
        model.perplexities(
            make_documents_df(spark, ["ka hapax lo", "ka nonce lo"]), 1
        ).collect()
    )
    assert 2 * scores[0] < scores[1]


def test_weight_table_treats_colliding_keys_as_unseen():
    table = WeightTable(
        np.array([(7, 0.5, 0.5), (8, 0.25, 0.5), (7, 2.0, 0.5)], WEIGHT_DTYPE)
    )
    weights = table[np.array([7, 8, 9])]
    assert weights["boost"].tolist() == [0, 0.25, 0] and weights[
        "passed_on"
    ].tolist() == [1, 0.5, 1]


def test_scoring_uses_per_language_cutoffs_and_handles_edge_cases(spark, trusted):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, 60, "ka lo mi ne"), "xx") for doc_id in range(8)
    ]
    # Synthetic, deliberately corrupted text.
    rows += [(8, "ZORK!! ### BLAT$$$ " * 9, "xx"), (9, "qq | ww | 77 | " * 9, "xx")]
    rows += [(10 + i, "words of quite another tongue", "yy") for i in range(5)]
    model = KneserNeyModel(documents(spark, enumerate(trusted)))
    scored_rows = score_documents(
        documents(spark, rows + EDGE_CASE_ROWS), model, quantile=0.8
    ).collect()

    assert to_multiset((row.doc_id,) for row in scored_rows) == to_multiset(
        row[:1] for row in rows + EDGE_CASE_ROWS
    )
    assert {row.doc_id for row in scored_rows if row.lang and not row.keep} == {8, 9}
    lang_scores = sorted(row.perplexity for row in scored_rows if row.lang == "xx")
    assert {row.cutoff for row in scored_rows if row.lang == "xx"} == {lang_scores[7]}
    unscored = to_multiset(
        (row.doc_id, row.keep) for row in scored_rows if row.perplexity is None
    )
    assert unscored == to_multiset(
        [(9001, False), (9002, False), (9003, False), (None, False)]
    )
    assert len({row.perplexity for row in scored_rows if row.doc_id == 9005}) == 1
    assert len({row.perplexity for row in scored_rows if row.doc_id == 9006}) == 2
    assert score_documents(documents(spark, []), model).count() == 0


def test_cross_fitted_scores_and_cutoffs_match_out_of_fold_reference(spark, trusted):
    def assign_fold(text):
        return zlib.crc32(text.encode()) % 3

    rng = random.Random(4)
    texts = [
        *trusted,
        *trusted[:5],
        *(generate_text(rng, 80, "ka lo mi ne") for _ in range(20)),
    ]
    rows = [
        (doc_id, text, ("xx", "yy", None)[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    reference_models = [
        ReferenceNgramModel([text for text in trusted if assign_fold(text) != k])
        for k in range(3)
    ]
    expected = {
        doc_id: reference_models[assign_fold(text)].perplexity(text)
        for doc_id, text, _ in rows
    }

    model = CrossFittedModel(documents(spark, enumerate([*trusted, None, ""])), folds=3)
    blank_rows = [(900, None, "xx"), (901, " ", "xx")]
    scored_rows = score_documents(
        documents(spark, rows + blank_rows), model, quantile=0.75
    ).collect()
    scores = {row.doc_id: row.perplexity for row in scored_rows}
    assert (scores.pop(900), scores.pop(901)) == (None, None)
    assert scores == pytest.approx(expected, rel=1e-3)
    for row in scored_rows:
        lang_scores = sorted(
            expected[doc_id] for doc_id, _, lang in rows if lang == row.lang
        )
        assert row.cutoff == pytest.approx(
            lang_scores[math.ceil(0.75 * len(lang_scores)) - 1], rel=1e-3
        )
        assert row.keep == (row.perplexity is not None and row.perplexity <= row.cutoff)
    with pytest.raises(ValueError):
        CrossFittedModel(documents(spark, []), folds=1)


def test_multi_pass_scoring_reads_input_once(spark, trusted):
    rows_read = spark.sparkContext.accumulator(0)

    @arrow_udf("string")
    def count_reads(texts):
        rows_read.add(len(texts))
        return texts

    docs_df = make_documents_df(spark, trusted).withColumn("text", count_reads("text"))
    with KneserNeyModel(documents(spark, enumerate(trusted))) as model:
        scores_df = model.perplexities(docs_df, passes=2)
    assert scores_df.count() == rows_read.value == len(trusted)


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    scored_df = score_documents(
        documents(spark, [(1, "any text, 12")]), KneserNeyModel(documents(spark, []))
    )
    assert scored_df.first().perplexity == pytest.approx(1, rel=1e-3)


def test_trusted_documents_require_quality_label_and_no_negative_labels(spark):
    labels_df = spark.createDataFrame(
        [
            (1, 1, 0),
            (1, 1, 0),
            (2, 1, 1),
            (3, 1, 0),
            (3, 0, 0),
            (4, 1, None),
            (5, None, 0),
            (None, 1, 0),
        ],
        "doc_id long, quality int, toxic int",
    )
    docs_df = documents(
        spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, 6, None)]
    )
    assert to_multiset(
        filter_trusted_documents(docs_df, labels_df), "doc_id"
    ) == to_multiset([(1,), (4,)])
