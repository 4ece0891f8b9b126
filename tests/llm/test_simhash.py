"""Tests for SimHash fingerprints, the Gray-order index and clustering against brute force."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from macroloom.llm.arrays import spanning_forest_edges
from macroloom.llm.simhash import (
    GrayIndex,
    drop_near_duplicates,
    find_hamming_edges,
    cluster_by_simhash,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    find_component_min_ids,
    generate_text,
)


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(1 << bit for bit in range(64) if 2 * bits[:, bit].sum() > len(hashes))


def generate_clustered_fingerprints(count):
    rng = np.random.default_rng(5)
    fingerprints = rng.integers(0, 2**64, count // 20, np.uint64).repeat(20)
    for _ in range(3):
        fingerprints ^= rng.integers(0, 2, count, np.uint64) << rng.integers(
            0, 64, count, np.uint64
        )
    return np.unique(fingerprints)


@pytest.mark.parametrize("size", [1, 2, 5, 700])
@pytest.mark.parametrize("limit", [0, 2, 4])
def test_gray_index_matches_brute_force_hamming_search(size, limit):
    probes = generate_clustered_fingerprints(1000)
    index = GrayIndex(probes[:size])
    actual_pairs = sorted(
        pair for batch in index.search(probes, limit) for pair in zip(*batch)
    )
    within_limit = np.bitwise_count(probes[:, None] ^ probes[:size]) <= limit
    assert actual_pairs == list(zip(*within_limit.nonzero()))


def test_hamming_edges_across_cells_match_brute_force_connectivity(spark):
    fingerprints = generate_clustered_fingerprints(2000)
    signed_fingerprints = fingerprints.view(np.int64)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints.tolist()], "fingerprint long"
    )
    edges = np.array(find_hamming_edges(fingerprints_df, 2, cells=37).collect())
    expected = signed_fingerprints[
        np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2)
    ]
    assert len(edges) > 500 and np.array_equal(
        spanning_forest_edges(edges), spanning_forest_edges(expected)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = [generate_text(rng, 900) for _ in range(5)]
    texts += [
        f"{text} {generate_text(rng, n)}" for text in texts for n in (0, 1, 2, 3, 400)
    ]
    texts += [
        texts[0].upper().replace(" ", "\v\r"),
        "É a",
        "é A",
        "a\x1cb\xa0c d",
        generate_text(rng, 150_000),
    ]
    return list(enumerate(texts)) + EDGE_CASE_ROWS


def components(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    doc_ids = [doc_id for doc_id, _ in rows]
    return fingerprints, find_component_min_ids(
        doc_ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )


def test_clusters_match_brute_force(spark, rows):
    fingerprints, component_ids = components(rows)
    assert len(set(zip(fingerprints, component_ids))) > len(set(component_ids)) + 2
    result_rows = cluster_by_simhash(documents(spark, rows)).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    ) == to_multiset(zip((doc_id for doc_id, _ in rows), fingerprints, component_ids))


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    expected = {
        row
        for row, component_id in zip(rows, components(rows)[1])
        if row[0] == component_id
    }
    assert deduped_df.columns == docs_df.columns and to_multiset(
        deduped_df, "doc_id", "text"
    ) == to_multiset(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).count() == 0
