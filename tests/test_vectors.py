"""Tests for vector search against a brute-force NumPy baseline, and for the hashing encoder."""

import numpy as np
import pytest
from pytest import approx

from macroloom.jobs import enrich, text_search, vector_index
from macroloom.operators.search import clustering, index, vectors
from macroloom.operators.search.encoders import HashingEncoder
from macroloom.operators.search.kernels import COSINE, EUCLIDEAN
from macroloom.operators.search.prefix_index import PrefixIndex
from macroloom.plans.searches import queries
from macroloom.schemas import SEARCHES, SERIES
from macroloom.sources.warehouse import Warehouse
from tests.support.rows import (
    make_df,
    collect_as_dict,
    series,
    table,
    collect_sorted_tuples,
)


def matrix_to_df(spark, matrix):
    return make_df(spark, "id bigint, vector array<float>", enumerate(matrix.tolist()))


def df_to_matrix(df):
    ids, embeddings = zip(*collect_sorted_tuples(df, "id", "vector"))
    return np.array(ids), l2_normalize(np.array(embeddings))


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def clustered():
    """Return tight clusters with outliers; a third of the rows are multiples of one vector."""
    rng = np.random.default_rng(5)
    centroids = rng.integers(-40, 40, (12, 24))
    cluster_points = centroids[rng.integers(0, 12, 240)] + rng.integers(
        -12, 12, (240, 24)
    )
    scaled_copies = cluster_points[:1] * rng.integers(1, 4, (140, 1))
    return (
        rng.permutation(
            np.vstack([cluster_points, rng.integers(-40, 40, (40, 24)), scaled_copies])
        )
        * 1.0
    )


def test_valid_vectors_must_be_complete_and_finite(spark):
    inf, nan = float("inf"), float("nan")
    embeddings = [
        [1.0, -1.0],
        [0.0, -0.0],
        [1.0],
        None,
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, -inf],
    ]
    df = make_df(spark, "i bigint, v array<float>", enumerate(embeddings))
    assert collect_sorted_tuples(
        vectors.select_valid_vectors(df, "i", "v", dimensions=2), "id"
    ) == [(0,)]
    assert collect_sorted_tuples(
        vectors.select_valid_vectors(df, "i", "v", True, dimensions=2), "id"
    ) == [(0,), (1,)]


@pytest.mark.parametrize("block_rows", [25, 1000], ids=["tiled", "broadcast"])
@pytest.mark.parametrize("metric", [COSINE, EUCLIDEAN], ids=["cosine", "euclidean"])
def test_exact_knn_breaks_ties_by_id_when_tiled_or_broadcast(
    spark, clustered, metric, block_rows
):
    probes = clustered[:40]
    if metric is COSINE:
        distances = -(l2_normalize(probes) @ l2_normalize(clustered).T).round(12)
    else:
        distances = np.linalg.norm(probes[:, None] - clustered, axis=2)
    corpus_df = matrix_to_df(spark, clustered)
    result_df = vectors.exact_knn(
        matrix_to_df(spark, probes), corpus_df, metric, 5, block_rows
    )
    assert collect_sorted_tuples(result_df) == [
        (probe_id, rank, match_id, approx(abs(row[match_id])))
        for probe_id, row in enumerate(distances)
        for rank, match_id in enumerate(row.argsort(stable=True)[:5], start=1)
    ]


@pytest.mark.parametrize(
    ("block_rows", "threshold"), [(16, 0.8), (100, 0.8), (50, -0.1)]
)
def test_prefix_index_finds_all_pairs_above_threshold(
    spark, clustered, block_rows, threshold
):
    left, right = clustered[:120], clustered[120:]
    pairs_df = PrefixIndex(matrix_to_df(spark, right), threshold, block_rows).pairs(
        matrix_to_df(spark, left)
    )
    expected = np.argwhere(l2_normalize(left) @ l2_normalize(right).T > threshold)
    assert collect_sorted_tuples(pairs_df, "probe_id", "id") == list(
        map(tuple, expected)
    )


def test_prefix_index_finds_all_pairs_with_uninformative_sample(spark):
    left, right = np.random.default_rng(2).normal(size=(2, 300, 6))
    probes_df = matrix_to_df(spark, left)
    pairs_df = PrefixIndex(
        matrix_to_df(spark, right), 0.8, block_rows=64, sample_rows=2
    ).pairs(probes_df)
    expected = np.argwhere(l2_normalize(left) @ l2_normalize(right).T > 0.8)
    assert collect_sorted_tuples(pairs_df, "probe_id", "id") == list(
        map(tuple, expected)
    )
    assert PrefixIndex(probes_df.limit(0), 0.8).pairs(probes_df).isEmpty()


def test_prefix_index_prunes_candidates_despite_common_direction_and_outliers(spark):
    rng = np.random.default_rng(12)
    topics = np.tile(rng.normal(size=(12, 48)) + 0.6, (60, 1))
    points = np.vstack(
        [topics + 0.2 * rng.normal(size=topics.shape), rng.normal(size=(4, 48))]
    )
    left, right = points[:120], points[120:]
    prefix_index = PrefixIndex(matrix_to_df(spark, right), 0.8, block_rows=20)
    probes_df = matrix_to_df(spark, left)
    expected = np.argwhere(l2_normalize(left) @ l2_normalize(right).T > 0.8)
    assert collect_sorted_tuples(
        prefix_index.pairs(probes_df), "probe_id", "id"
    ) == list(map(tuple, expected))
    stats = prefix_index.work(probes_df)
    assert stats.pairs == len(left) * len(right) and stats.compared < 0.25 * stats.pairs
    assert len(expected) <= stats.verified < 2 * len(expected)


def test_centroids_are_independent_of_row_order_and_partitioning(spark, clustered):
    df = matrix_to_df(spark, clustered)
    shuffled_df = df.repartition(5, "vector")
    assert np.array_equal(
        clustering.train_centroids(df, 8), clustering.train_centroids(shuffled_df, 8)
    )


def test_duplicate_vectors_do_not_reduce_inverted_list_count(spark):
    distinct_vectors = np.random.default_rng(11).normal(size=(401, 16))
    df = matrix_to_df(
        spark, np.vstack([distinct_vectors, np.tile(distinct_vectors[0], (39_599, 1))])
    )
    assert (
        index.build_index(df, 100).members.select("list_id").distinct().count() == 100
    )
    assert (
        len(
            clustering.train_centroids(
                matrix_to_df(spark, np.tile(distinct_vectors[:7], (9, 1))), 100
            )
        )
        == 7
    )


def test_probing_all_inverted_lists_matches_exact_knn(spark, clustered):
    corpus_df = matrix_to_df(spark, clustered)
    probes_df = matrix_to_df(spark, clustered[:30] + 1)
    result_df = index.search_index(
        index.build_index(corpus_df, 7), probes_df, lists_per_probe=7
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        vectors.exact_knn(probes_df, corpus_df, COSINE, 10)
    )


def test_approximate_knn_excludes_self_and_breaks_ties_by_lowest_id(spark):
    result_df = index.approximate_knn(matrix_to_df(spark, np.ones((30, 4))), count=2)
    expected_neighbours = {i: [j for j in range(3) if j != i][:2] for i in range(30)}
    expected = [
        (i, j)
        for i, neighbour_ids in expected_neighbours.items()
        for j in neighbour_ids
    ]
    assert collect_sorted_tuples(result_df, "probe_id", "id") == expected


def test_searches_return_no_rows_for_empty_input(spark, warehouse):
    probes_df = matrix_to_df(spark, np.ones((1, 384)))
    vector_index.build_vector_index(warehouse)
    assert index.search_index(
        vector_index.read_vector_index(warehouse), probes_df
    ).isEmpty()
    assert index.approximate_knn(probes_df.limit(0)).isEmpty()
    assert vectors.exact_knn(probes_df.limit(0), probes_df, COSINE, 3).isEmpty()


def compute_recall_at_10(result_df, probe_ids, corpus_ids, similarities):
    """Return recall@10 after asserting that the scores match the exact cosine similarities."""
    result_probe_ids, _, match_ids, scores = map(
        np.array, zip(*collect_sorted_tuples(result_df))
    )
    row_indices = np.searchsorted(probe_ids, result_probe_ids)
    assert scores == approx(
        similarities[row_indices, np.searchsorted(corpus_ids, match_ids)]
    )
    return (scores >= np.sort(similarities)[row_indices, -10] - 1e-9).sum() / (
        10 * len(probe_ids)
    )


def test_stored_index_meets_clustering_quality_and_recall_targets(
    spark, snapshot, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), base=snapshot)
    vector_index.build_vector_index(warehouse)
    stored_index = vector_index.read_vector_index(warehouse)
    ids, corpus = df_to_matrix(vectors.series_vectors(snapshot.series))
    _, list_ids, similarities, list_sizes = map(
        np.array,
        zip(*collect_sorted_tuples(vector_index.list_assignments(stored_index))),
    )
    assert similarities == approx((corpus @ stored_index.centres.T).max(axis=1))
    assert np.array_equal(list_sizes, np.bincount(list_ids)[list_ids])

    def sum_by_cluster(labels):
        return np.array(
            [corpus[labels == label].sum(axis=0) for label in np.unique(labels)]
        )

    initial_centroids = np.random.default_rng(0).permutation(corpus)[:100]
    baseline_labels = (corpus @ initial_centroids.T).argmax(axis=1)
    for _ in range(50):
        baseline_labels = (
            corpus @ l2_normalize(sum_by_cluster(baseline_labels)).T
        ).argmax(axis=1)
    index_score, baseline_score = (
        np.linalg.norm(sum_by_cluster(labels), axis=1).sum()
        for labels in (list_ids, baseline_labels)
    )
    assert index_score >= 0.95 * baseline_score

    requests_df = vectors.request_vectors(snapshot.read(SEARCHES))
    probe_ids, probes = df_to_matrix(requests_df)
    assert (
        compute_recall_at_10(
            index.search_index(stored_index, requests_df),
            probe_ids,
            ids,
            probes @ corpus.T,
        )
        >= 0.9
    )


def test_similar_series_meets_recall_target(spark, data_dir, snapshot):
    ids, corpus = df_to_matrix(vectors.series_vectors(snapshot.series))
    similarities = corpus @ corpus.T - 9 * np.eye(len(ids))
    assert (
        compute_recall_at_10(
            queries.similar_series(spark, data_dir), ids, ids, similarities
        )
        >= 0.8
    )


def test_approximate_knn_meets_recall_target_when_refining_oversized_lists(spark):
    rng = np.random.default_rng(10)
    topics = np.repeat(rng.normal(size=(20, 32)), 10, axis=0) + 0.6 * rng.normal(
        size=(200, 32)
    )
    corpus_df = matrix_to_df(
        spark, np.repeat(topics, 15, axis=0) + 0.4 * rng.normal(size=(3000, 32))
    )
    ids, corpus = df_to_matrix(corpus_df)
    result_df = index.approximate_knn(corpus_df, max_list_size=40)
    assert (
        compute_recall_at_10(
            result_df, ids, ids, corpus @ corpus.T - 9 * np.eye(len(ids))
        )
        >= 0.9
    )


def test_embed_missing_preserves_existing_embeddings_and_is_idempotent(
    spark, warehouse
):
    texts = [
        "bond yield, ten years",
        "Bond yield (five years)",
        "retail sales",
        "",
        None,
    ]
    rows = [{"series_description": text} for text in [*texts, texts[0]]]
    embedded_row = {"series_description": "kept", "description_embedding": [0.0]}
    warehouse.replace(SERIES, series(spark, *rows, embedded_row))
    actions = [
        collect_as_dict(enrich.embed_missing(warehouse), "series_id", "action")
        for _ in range(2)
    ]
    assert list(actions[0].values()) == ["encoded"] * 4 + ["skipped", "encoded", "kept"]
    assert "encoded" not in actions[1].values()

    embeddings = collect_as_dict(warehouse.series, "series_id", "description_embedding")
    assert (embeddings[4], embeddings[5], embeddings[6], embeddings[7]) == (
        [0.0] * 384,
        None,
        embeddings[1],
        [0.0],
    )
    assert np.linalg.norm(embeddings[1]) == approx(1)
    assert (
        np.dot(embeddings[1], embeddings[2])
        > 0.5
        > np.dot(embeddings[1], embeddings[3])
    )


def test_text_search_ranks_by_word_overlap_without_truncating_descriptions(
    spark, warehouse
):
    series_df = series(
        spark,
        {"series_name": "Retail sales"},
        {
            "series_name": "Notes",
            "series_description": "notes " * 5000 + "long bond yield",
        },
        {"series_name": "Bond issues by large firms"},
    )
    requests_df = table(spark, SEARCHES, [(1, "LONG BOND YIELD"), (2, "?!"), (3, None)])
    warehouse.replace(SERIES, series_df)
    result_df = text_search.search_by_text(warehouse, requests_df, HashingEncoder())
    assert collect_sorted_tuples(result_df, "request_id", "rank", "series_id") == [
        (1, 1, 2),
        (1, 2, 3),
        (1, 3, 1),
    ]


def test_repeated_text_search_encodes_only_queries_and_changed_texts(spark, warehouse):
    class AllowlistEncoder(HashingEncoder):
        def load(self):
            encode = HashingEncoder().load()
            return lambda texts: encode(
                [{"sales": "sales", "rent": "rent"}[text] for text in texts]
            )

    requests_df = table(spark, SEARCHES, [(1, "sales")])
    warehouse.replace(SERIES, series(spark, "retail sales", "bond yield"))
    text_search.search_by_text(warehouse, requests_df, HashingEncoder())
    warehouse.replace(SERIES, series(spark, "retail sales", "rent"))
    result_df = text_search.search_by_text(warehouse, requests_df, AllowlistEncoder())
    assert collect_sorted_tuples(result_df, "rank", "series_id") == [(1, 1), (2, 2)]
    text_search.search_by_text(warehouse, requests_df, HashingEncoder(dimensions=8))
    counts_df = warehouse.read(text_search.TEXT_VECTORS).groupBy("encoder").count()
    assert collect_sorted_tuples(counts_df) == [
        ("word-hashes-384", 3),
        ("word-hashes-8", 2),
    ]
