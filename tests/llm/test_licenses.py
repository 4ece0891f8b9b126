"""Test license name matching against a brute-force search, and fuzzy matching of notices."""

import random
import re

import pytest

from macroloom.llm.licenses import NAMES, LicenseTemplate, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    min_substring_edit_distance,
    generate_text,
)


def words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_license_name_positions(text):
    tokens = words(text)
    phrases = [(words(name.text), name.label) for name in NAMES]
    return tuple(
        (start, label)
        for start in range(len(tokens))
        for phrase, label in phrases
        if tokens[start : start + len(phrase)] == phrase
    )


def test_license_names_match_all_exact_occurrences_only(spark):
    rng = random.Random(8)
    vocabulary = "GNU general Public license apache CC by MIT é licenseé - _ \n".split(
        " "
    )
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(40)]
    texts += [
        "cc by cc by CC-BY",
        "mit",
        "license",
        "GNU general_public\nLICENSE",
        "mıt lİcense",
    ]
    texts.append(f"MIT License {generate_text(rng, 200_000)} apache license")
    rows = [
        *enumerate(texts),
        (3, "cc by"),
        (None, "mit license"),
        (None, "mit license"),
        *EDGE_CASE_ROWS,
    ]
    assert to_multiset(
        (
            row.doc_id,
            row.n_words,
            tuple((m.start, m.label) for m in row.matches if m.is_name),
        )
        for row in scan_licenses(documents(spark, rows)).collect()
    ) == to_multiset(
        (doc_id, len(words(text)), find_license_name_positions(text))
        for doc_id, text in rows
    )


def test_reworded_notice_matches_iff_within_edit_tolerance(spark):
    rng = random.Random(9)
    notice = [f"w{n}" for n in range(30)]
    texts = []
    for edits in list(range(10)) * 8:
        edited_notice = list(notice)
        for _ in range(edits):
            offset = rng.randrange(len(edited_notice))
            edited_notice[offset : offset + 1] = rng.choice(
                [[], ["other"], [edited_notice[offset], "more"]]
            )
        texts.append(
            f"{generate_text(rng, rng.randrange(9))} {' '.join(edited_notice)} {generate_text(rng, rng.randrange(9))}"
        )
    result_df = scan_licenses(
        documents(spark, enumerate(texts)), [LicenseTemplate("x", " ".join(notice))]
    )
    for row in result_df.collect():
        edits = min_substring_edit_distance(notice, words(texts[row.doc_id]))
        assert [match.score for match in row.matches] == pytest.approx(
            [1 - edits / 30] * (edits <= 6)
        )


def test_notices_add_labels_and_spans(spark):
    notice = (
        "This is free and truly unencumbered software released into the public domain."
    )
    (row,) = scan_licenses(
        documents(spark, [(1, f"CC BY-NC 4.0. {notice} {notice}")])
    ).collect()
    assert [(match.start, match.end, match.label) for match in row.matches] == [
        (0, 2, "cc-by"),
        (0, 3, "cc-by-nc"),
        (5, 17, "unlicense"),
        (17, 29, "unlicense"),
    ]


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("x", "--")])
