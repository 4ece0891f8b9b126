"""Integration tests for the built-in corpus queries on a full snapshot."""

import hashlib
import statistics
import zlib

import pytest

from macroloom.llm import queries
from macroloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.corpora import to_multiset
from tests.llm.test_licenses import find_license_name_positions, words
from tests.llm.test_pii import REFERENCE_RULES, find_strict_spans
from tests.llm.test_simhash import fingerprint


@pytest.fixture(scope="module")
def docs(snapshot):
    return {row.doc_id: row for row in snapshot.read(DOCUMENTS).collect()}


@pytest.fixture(scope="module")
def rated(spark, data_dir, snapshot):
    return queries.perplexity_quality(spark, data_dir).join(
        snapshot.read(LABELS), "doc_id", "left"
    )


def test_trusted_and_unlabelled_documents_have_similar_perplexity(rated):
    trusted_median, unlabelled_median = (
        rated.filter(condition).selectExpr("median(perplexity)").first()[0]
        for condition in ("quality = 1 AND toxic = 0", "quality IS NULL")
    )
    assert trusted_median == pytest.approx(unlabelled_median, rel=0.25)


def test_perplexity_cutoff_rejects_most_low_quality_documents(rated):
    keep_rate_by_quality = dict(
        rated.selectExpr("quality", "int(keep) AS keep")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rate_by_quality[0] < 0.5 and keep_rate_by_quality[None] > 0.85


def test_fingerprints_are_sixteen_hex_digits(spark, data_dir, docs):
    actual = to_multiset(
        queries.simhash_duplicates(spark, data_dir), "doc_id", "fingerprint"
    )
    assert actual == to_multiset(
        (doc_id, f"{fingerprint(doc.text):016x}") for doc_id, doc in docs.items()
    )


def test_license_scan_summary_matches_reference(spark, data_dir, docs):
    for row in queries.license_scan(spark, data_dir).collect():
        text = docs[row.doc_id].text
        starts, labels = (
            zip(*find_license_name_positions(text))
            if find_license_name_positions(text)
            else ((), ())
        )
        match_stats = len(starts), min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(words(text)),
            *match_stats,
            ",".join(sorted(set(labels))),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )


def test_each_source_meets_its_target(spark, data_dir):
    mix_df = queries.source_mix(spark, data_dir)
    source_totals = (
        mix_df.groupBy("source", "source_size", "target").sum("size", "taken").collect()
    )
    _, sizes, targets, summed_sizes, sampled_sizes = zip(*source_totals)
    assert sizes == summed_sizes and sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_flags_documents_over_token_limit(spark, data_dir):
    flags_df = queries.token_counts(spark, data_dir).selectExpr(
        "over_limit", "n_tokens > 2048"
    )
    assert to_multiset(flags_df).keys() == {(True, True), (False, False)}


def test_pii_summary_matches_reference_strict_spans(spark, data_dir, docs):
    for row in queries.personal_data(spark, data_dir).collect():
        spans = find_strict_spans(docs[row.doc_id].text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        assert row[1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialized_spans)


def test_flags_exactly_the_documents_containing_benchmark_text(
    spark, data_dir, snapshot, docs
):
    benchmark_texts = [
        item.text.lower() for item in snapshot.read(BENCHMARK).dropna().collect()
    ]
    expected = [
        (doc_id,)
        for doc_id, doc in docs.items()
        if any(text in (doc.text or "").lower() for text in benchmark_texts)
    ]
    contaminated_df = queries.benchmark_leaks(spark, data_dir).filter("contaminated")
    assert expected and to_multiset(contaminated_df, "doc_id") == to_multiset(expected)


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir, docs):
    predictions = dict(
        queries.language_id(spark, data_dir)
        .filter("held_out")["doc_id", "lang_pred"]
        .collect()
    )
    assert predictions.keys() == {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    labelled_ids = [
        doc_id for doc_id in predictions if docs[doc_id].text and docs[doc_id].lang
    ]
    assert (
        statistics.mean(
            predictions[doc_id] == docs[doc_id].lang for doc_id in labelled_ids
        )
        > 0.98
    )
