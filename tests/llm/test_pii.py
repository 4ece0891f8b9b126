"""Tests for PII detection. All names, numbers, addresses and credentials here are synthetic."""

import random
import re
from collections import Counter

import pytest

from macroloom.llm.pii.detect import find_personal_data, vote_on_candidates
from macroloom.llm.pii.label_model import SpanClassifier
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def digits(span):
    return [int(char) for char in span if char.isdigit()]


def passes_luhn(card_digits):
    return (
        sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda span: 13 <= len(digits(span)) <= 19 and passes_luhn(digits(span)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span: 9 <= len(digits(span)) <= 15),
}


def find_strict_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_strict_spans_match_reference_regexes(spark):
    rng = random.Random(15)
    fragments = "a@b.c x_y @ . .. - + ( ) 0 1 25 255 256 0001 1.2 10.0.0.1 +1 555 🙂 é \n".split(
        " "
    )
    fragments += [
        " ",
        ".",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+44 20 7946 0000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        f"{generate_text(rng, 100_000)} z@z.zz",
    ]
    rows = [
        *enumerate(texts),
        (7, "q@r.st"),
        (None, "1.1.1.1"),
        (None, "1.1.1.1"),
        *EDGE_CASE_ROWS,
    ]
    assert to_multiset(
        (row.doc_id, tuple(span[:3] for span in row.spans if span.strict))
        for row in find_personal_data(documents(spark, rows)).collect()
    ) == to_multiset((doc_id, find_strict_spans(text)) for doc_id, text in rows)


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 10**6 + " @",
        "7" * 10**6,
        "1 " * 10**5,
        "a@b" + ".c" * 10**5,
        "+1" + " " * 10**6,
    ]
    docs_df = documents(spark, enumerate(texts))
    pii_rows = find_personal_data(docs_df).where("size(spans) > 0").collect()
    assert [(row.doc_id, row.spans[0][:3]) for row in pii_rows] == [
        (3, ("email", 0, 200_003))
    ]


def test_non_strict_spans_are_classified_by_votes(spark):
    cases = {
        "call me on (415) 555-0134 today": ["local_phone"],
        "order 115 555 0134 has shipped": [],
        "reach +1 (415) 555-0134 today": ["phone"],
        "my SSN is 123-45-6789.": ["ssn"],
        "serial 923-45-6789": [],
        'token = "0a1b2c3d4e5f6a7b8c9d0e1f"': ["secret"],
        "see commit 0a1b2c3d4e5f6a7b8c9d0e1f": [],
        "as Maria Exampleton wrote": ["name"],
        "signed: Quorra Exampleton": ["name"],
        "at Thomas Street we turn": [],
        "under the Apache License": [],
        "two Capitalised Words": [],
    }
    spans_by_doc = dict(
        find_personal_data(documents(spark, enumerate(cases))).collect()
    )
    assert {
        text: [span.kind for span in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(cases)
    } == cases


def test_label_model_recovers_reliabilities_and_feature_weights_without_labels():
    rng = random.Random(16)
    true_reliabilities = {"good": 0.95, "fair": 0.8, "poor": 0.6, "plain": 0.75}
    counts = Counter()
    for _ in range(20_000):
        label = rng.choice([1, -1])
        votes = [
            (rng.random() < 0.8) * (label if rng.random() < p else -label)
            for p in true_reliabilities.values()
        ]
        counts[
            tuple(votes), "telling" if rng.random() < 0.5 + 0.3 * label else "other"
        ] += 1
    vote_counts = [
        (dict(zip(true_reliabilities, votes)), [feature], n)
        for (votes, feature), n in counts.items()
    ]
    model = SpanClassifier.fit(vote_counts, list(true_reliabilities))
    assert model.reliabilities == pytest.approx(true_reliabilities, abs=0.03)
    assert model.weights["telling"] > 0.1 and model.weights["other"] < -0.1


def test_plans_have_no_python_operators_and_empty_input_returns_no_rows(
    spark, data_dir, capsys
):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    vote_on_candidates(docs_df).explain()
    find_personal_data(docs_df).explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)
    assert find_personal_data(documents(spark, [])).count() == 0
