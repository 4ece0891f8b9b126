"""Property-based test of the merge's last-write-wins semantics."""

from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.operators.merge import get_feed_changes, merge_observations
from tests.support.rows import (
    NOW,
    feed,
    number,
    observations,
    series,
    collect_sorted_tuples,
)

DAYS = ["2024-12-31", "2025-01-01"]
# (series ID, observation date, value, fetch minute, IDs of the batches containing the row)
DELIVERY = st.tuples(
    st.sampled_from([1, 2, 99, None]),
    st.sampled_from([*DAYS, None]),
    st.none() | st.integers(-9, 9),
    st.integers(0, 2),
    st.sets(st.integers(0, 2), min_size=1),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(DELIVERY, min_size=12, max_size=40))
def test_last_write_wins_regardless_of_batching(spark, deliveries):
    merged_df = observations(spark, [(1, DAYS[0], 100)])
    series_df = series(spark, "A", "B")
    for batch_id in range(3):
        rows = [
            (i, *row)
            for i, (*row, batch_ids) in enumerate(deliveries)
            if batch_id in batch_ids
        ]
        changes_df = get_feed_changes(feed(spark, rows), series_df)
        merged_df = merge_observations(merged_df, changes_df, NOW, keep_newer=True)

    expected = {(1, DAYS[0]): 100}
    for series_id, obs_date, value, _, _ in sorted(
        deliveries, key=lambda delivery: delivery[3]
    ):
        if series_id in (1, 2) and obs_date:
            expected[series_id, obs_date] = number(value)
    actual = collect_sorted_tuples(merged_df, "series_id", "observation_date", "value")
    assert [((i, str(obs_date)), value) for i, obs_date, value in actual] == sorted(
        expected.items()
    )
