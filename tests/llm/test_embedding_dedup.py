"""Test the epsilon grid order join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from macroloom.llm import queries
from macroloom.llm.embedding_dedup import (
    group_similar_vectors,
    find_nearby_intervals,
    filter_near_box,
)
from tests.llm.corpora import (
    to_multiset,
    find_component_min_ids,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"
EDGE_CASE_VECTORS = [
    (2001, None, 0),
    (2002, [], 0),
    (2003, [0.0, 0.0, 0.0], 0),
    (2004, [0.0, -0.0, 0.0], 0),
    (2005, [1.0, None, 0.0], 0),
    (2006, [1.0, math.nan, 0.0], 0),
    (2007, [1.0, -math.inf, 0.0], 0),
    (2008, [1.0, 2.0, 3.0], None),
    (2009, [1.0, 2.0, 3.0], None),
    (2010, [1.0, 2.0, 3.0], 7),
    (2010, [1.0, 2.0, 3.0], 7),
    (2010, [-1.0, 0.0, 0.0], 7),
    (2011, [2.0**100, 2.0**101, 2.0**102], 7),
    (2012, [1.0, 2.0, 3.0, 0.0], 7),
    (2013, [1.0] * 3000, 7),
    (2014, [1.0] * 2999 + [2.0], 7),
    (None, [2.0, 4.0, 6.0], 7),
    (None, [5.0, 1.0], 8),
]


def reference_embedding_dedup(rows, threshold):
    def normalize(vector, label):
        is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        is_valid = is_finite and label is not None
        return (
            np.array(vector) / math.hypot(*vector) if is_valid and any(vector) else None
        )

    def is_linked(i, j):
        a, b = unit_vectors[i], unit_vectors[j]
        is_comparable = a is not None and b is not None and rows[i][2] == rows[j][2]
        return i != j and is_comparable and len(a) == len(b) and a @ b >= threshold

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(*row[1:]) for row in rows]
    degrees = [sum(is_linked(i, j) for j in range(len(rows))) for i in range(len(rows))]
    return [
        (vec_id, degree, component_id, vec_id is not None and vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, degrees, find_component_min_ids(ids, is_linked)
        )
    ]


@pytest.mark.parametrize(("threshold", "block_rows"), [(0.93, 4096), (0.995, 20)])
def test_degrees_and_components_match_brute_force(spark, threshold, block_rows):
    points = np.random.default_rng(7).normal(size=(700, 3)).astype(np.float32)
    rows = [(n, point.tolist(), int(n % 7 == 0)) for n, point in enumerate(points)]
    rows += [(1000 + n, rows[5][1], 0) for n in range(200)] + EDGE_CASE_VECTORS
    vectors = with_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    actual = group_similar_vectors(vectors, threshold, block_rows=block_rows)
    assert to_multiset(actual) == to_multiset(
        reference_embedding_dedup(rows, threshold)
    )


def test_prunes_distant_intervals():
    points = np.linspace(-1, 1, 8192)[:, None]
    pairs = list(find_nearby_intervals(points, range(8192), range(8192), reach=0.01**2))
    assert len(pairs) == 32 + 31


def test_keeps_only_points_near_bounding_box():
    points = np.array([[0, 0], [1, 1], [0.5, 2], [2, 2], [0.5, 0.5], [-1.5, 0]])
    assert filter_near_box(points, range(2, 6), range(2), reach=1).tolist() == [2, 4]


def test_query_finds_injected_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(8)
    originals = rng.normal(size=(150, 64))
    near_duplicates = originals[:80] + np.linspace(0, 0.7, 80)[:, None] * rng.normal(
        size=(80, 64)
    )
    vectors = np.vstack([originals, near_duplicates]).astype(np.float32)
    rows = [(n, vector.tolist(), n % 3) for n, vector in enumerate(vectors)]
    spark.createDataFrame(rows, EMBEDDING_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = reference_embedding_dedup(rows, 0.93)
    assert 30 < sum(not is_kept for *_, is_kept in expected) < 60
    assert to_multiset(
        queries.embedding_duplicates(spark, str(tmp_path))
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        group_similar_vectors(spark.createDataFrame([], EMBEDDING_SCHEMA)).count() == 0
    )
