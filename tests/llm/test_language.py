"""Test rank-order n-gram language identification against a reference implementation."""

import random
import re
from collections import Counter

import pytest

from macroloom.llm.language import (
    identify_languages,
    keep_known_languages,
    learn_profiles,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text

SYLLABLES = {
    "aa": "ka lo mi ne ru",
    "bb": "sch ü ein ung te",
    "cc": "да ни ко ре",
    "twin": "ka lo mi ne ru",
}
SIZE = 60


def build_ngram_profile(texts):
    counts = Counter()
    for word, count in Counter(
        re.findall(r"[^\W\d_]+", " ".join(texts).lower())
    ).items():
        padded = f" {word} "
        for ngram in (
            padded[offset : offset + n]
            for n in (1, 2, 3)
            for offset in range(len(padded) - n + 1)
        ):
            counts[ngram] += count * (ngram != " ")
    return sorted(+counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:SIZE]


def out_of_place_distance(doc_profile, lang_profile):
    return sum(
        abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else SIZE
        for rank, ngram in enumerate(doc_profile)
    )


def predict_language(text, profiles):
    if not (doc_profile := build_ngram_profile([text or ""])):
        return "und", 0.0
    distance, lang = min(
        (out_of_place_distance(doc_profile, lang_profile), lang)
        for lang, lang_profile in profiles.items()
    )
    return lang, 1 - distance / (SIZE * len(doc_profile))


@pytest.fixture(scope="module")
def labelled():
    return [
        (n, generate_text(random.Random(n), 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]


def test_predictions_match_reference(spark, labelled):
    rng = random.Random(19)
    texts = [
        generate_text(rng, n, s).title() + ", 12x"
        for s in SYLLABLES.values()
        for n in (1, 5, 40)
    ]
    texts += [
        generate_text(rng, 200_000),
        "".join(map(chr, range(0x4E00, 0x6E00))),
        None,
        "",
        "12 -- ?",
    ]
    rows = [(n, text, "cc") for n, text in enumerate(texts)]
    profiles = learn_profiles(
        documents(spark, [*labelled, *EDGE_CASE_ROWS, (1, None, "dd")]), SIZE
    )
    reference_profiles = {
        lang: build_ngram_profile(text for _, text, label in labelled if label == lang)
        for lang in SYLLABLES
    }
    predictions = to_multiset(identify_languages(documents(spark, rows), profiles))
    assert predictions == to_multiset(
        (n, *predict_language(text, reference_profiles)) for n, text in enumerate(texts)
    )
    assert {lang for _, lang, _ in predictions} == {"aa", "bb", "cc", "und"}


def test_drops_texts_without_letters_or_in_unknown_script(spark, labelled):
    docs = documents(
        spark, [*labelled, *EDGE_CASE_ROWS, (1, "東京 大阪", "aa"), (2, "кода нире")]
    )
    filtered_df = keep_known_languages(
        docs, learn_profiles(documents(spark, labelled)), min_score=0.05
    )
    assert filtered_df.columns == docs.columns
    rows_with_letters = [
        row for row in EDGE_CASE_ROWS if re.search("[a-z]", row[1] or "")
    ]
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(
        row[:2] for row in [*labelled, *rows_with_letters, (2, "кода нире")]
    )
    assert filtered_df.filter("text = 'кода нире'").first().lang == "cc"


def test_drops_unknown_language_in_known_script(spark, labelled):
    rng = random.Random(22)
    known_lang_texts = [
        generate_text(rng, num_words, SYLLABLES[lang])
        for lang in ("aa", "bb")
        for num_words in (1, 8, 300)
    ]
    unknown_lang_texts = [
        generate_text(rng, num_words, "dzi wy prz sza cy go bra")
        for num_words in (8, 300)
    ]
    docs = documents(
        spark,
        enumerate([*known_lang_texts, *unknown_lang_texts, "xq7ZkP0vJw3YbN8mKfXz"]),
    )
    filtered_df = keep_known_languages(docs, learn_profiles(documents(spark, labelled)))
    assert to_multiset(filtered_df, "text") == to_multiset(
        (text,) for text in known_lang_texts
    )


def test_default_thresholds_keep_edge_case_rows_in_known_language(spark, labelled):
    profiles = learn_profiles(
        documents(spark, [*labelled, *((*row, "dd") for row in EDGE_CASE_ROWS)])
    )
    docs = documents(
        spark, [*labelled, *EDGE_CASE_ROWS, (1, "שלום עולם", "aa"), (2, "кода нире")]
    )
    filtered_df = keep_known_languages(docs, profiles)
    assert filtered_df.columns == docs.columns
    rows_with_letters = [
        row for row in EDGE_CASE_ROWS if re.search("[a-z]", row[1] or "")
    ]
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(
        row[:2] for row in [*labelled, *rows_with_letters, (2, "кода нире")]
    )
    assert filtered_df.filter("text = 'кода нире'").first().lang == "cc"


def test_keeps_short_and_large_alphabet_texts_in_known_languages(spark, labelled):
    rng = random.Random(27)
    # Two synthetic languages: one with 3,000 CJK characters and one with many Greek syllables.
    cjk_chars = [chr(0x4E00 + n) for n in range(3000)]
    weights = [1 / n for n in range(1, 3001)]
    syllables = " ".join(a + b for a in "βγδζθκλμνξπρστφχ" for b in "αεηιουω")

    def generate_cjk_text(length):
        return "".join(rng.choices(cjk_chars, weights, k=length))

    rows = [(n, generate_cjk_text(1000), "dd") for n in range(60)]
    rows += [(n, generate_text(rng, 200, syllables), "ee") for n in range(60)]
    known_lang_texts = [
        generate_cjk_text(length) for length in (20, 50, 200, 5000) for _ in range(20)
    ]
    known_lang_texts += generate_text(rng, 200, syllables).split()
    unknown_lang_texts = [
        generate_text(rng, 300, "dzi wy prz sza cy go bra"),
        "שלום עולם",
    ]
    profiles = learn_profiles(documents(spark, labelled + rows))
    filtered_df = keep_known_languages(
        documents(spark, enumerate(known_lang_texts + unknown_lang_texts)), profiles
    )
    assert to_multiset(filtered_df, "text") == to_multiset(
        (text,) for text in known_lang_texts
    )


def test_predicts_undetermined_without_training_data(spark):
    profiles = learn_profiles(documents(spark, []))
    predictions = identify_languages(documents(spark, EDGE_CASE_ROWS), profiles)
    assert to_multiset(predictions) == to_multiset(
        (doc_id, "und", 0.0) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert identify_languages(documents(spark, []), profiles).count() == 0
