"""Tests for trigram search and the edit-distance join."""

import random

import pytest

from macroloom.operators.search import edit_distance, trigrams
from macroloom.plans.searches import queries
from macroloom.schemas import CATALOG_LINES, SEARCHES
from tests.support.rows import make_df, series, table, collect_sorted_tuples


def bounded_edit_distance(a, b, limit):
    """Return the Levenshtein distance between `a` and `b`, capped at `limit + 1`."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b and limit):
        return min(max(len(a), len(b)), limit + 1)
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return 1 + min(bounded_edit_distance(*pair, limit - 1) for pair in suffix_pairs)


def test_trigram_search_uses_best_matching_field_and_breaks_ties_by_id(spark):
    series_df = series(
        spark,
        {"series_name": "postgres"},
        {"series_name": "other", "series_description": "POSTGRESQL, postgresql!"},
        {"series_name": "Postgres."},
        {"series_name": "post office box"},
    )
    requests_df = table(spark, SEARCHES, [(1, "postgresql"), (2, "--"), (3, None)])
    matches_df = trigrams.search(requests_df, series_df)
    assert collect_sorted_tuples(
        matches_df, "request_id", "rank", "series_id", "similarity"
    ) == [
        (1, 1, 2, 1.0),
        (1, 2, 1, 8 / 12),
        (1, 3, 3, 8 / 12),
    ]


@pytest.mark.parametrize(
    ("max_edits", "comparisons_per_name"), [(2, 1000), (2, 0), (1, 2), (0, 0)]
)
def test_edit_distance_join_is_exact_for_any_split_threshold(
    spark, max_edits, comparisons_per_name
):
    rng = random.Random(max_edits)

    def generate_names():
        words = ["".join(rng.choices("aé𝒳", k=rng.randint(0, 6))) for _ in range(200)]
        return sorted(
            {rng.choice(["{}", "Rate {} b", "Rat {}b"]).format(word) for word in words}
        )

    left_names = generate_names()
    right_names = generate_names()
    left_df, right_df = (
        make_df(spark, "name string", zip([*names, None]))
        for names in (left_names * 2, right_names)
    )
    matches_df = edit_distance.edit_distance_join(
        left_df, right_df, max_edits, comparisons_per_name
    )
    distances = (
        (a, b, bounded_edit_distance(a, b, max_edits))
        for a in left_names
        for b in right_names
    )
    assert collect_sorted_tuples(matches_df) == [
        row for row in distances if row[2] <= max_edits
    ]


def test_catalog_name_matches_equal_brute_force_results(spark, data_dir, snapshot):
    lines = collect_sorted_tuples(
        snapshot.read(CATALOG_LINES).dropna(subset="name"), "line_no", "name"
    )
    names = collect_sorted_tuples(snapshot.series, "series_id", "series_name")
    distances = (
        (i, j, a, b, bounded_edit_distance(a, b, 2)) for i, a in lines for j, b in names
    )
    assert collect_sorted_tuples(queries.edit_distance_match(spark, data_dir)) == [
        d for d in distances if d[4] <= 2
    ]
