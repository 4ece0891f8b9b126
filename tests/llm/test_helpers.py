"""Test the array helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm.alignment import align_banded
from macroloom.llm.arrays import spanning_forest_edges
from macroloom.llm.characters import (
    CHUNK_ROWS,
    CharacterBuffer,
    RollingHash,
    iter_chunks,
    casefold_word_character,
)
from macroloom.llm.packets import aggregate_counts, as_records, pack, unpack
from tests.llm.corpora import min_substring_edit_distance, find_component_min_ids

RECORD_DTYPE = np.dtype(
    [("id", np.int64), ("flag", np.uint8), ("bits", np.uint64, (2,))]
)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.integers(0, 2000), st.integers(1, 300))
def test_pack_groups_records_by_shard_preserving_order(num_records, num_shards):
    rng = np.random.default_rng(num_records)
    ids = rng.integers(-(2**62), 2**62, num_records)
    bits = rng.integers(0, 99, (num_records, 2))
    columns = ids, np.arange(num_records) % 7, bits
    records = as_records(RECORD_DTYPE, *columns)
    shard_ids = rng.integers(0, num_shards, num_records)
    packets = pack(records, shard_ids, kind=5)
    assert packets["shard"].to_pylist() == sorted(set(shard_ids))
    for kind, parts in unpack([packets], lambda _: RECORD_DTYPE):
        for shard, part in zip(packets["shard"].to_pylist(), parts, strict=True):
            assert kind == 5 and np.array_equal(part, records[shard_ids == shard])


def test_aggregate_counts_sums_across_partitions(spark):
    def count_by_last_digit(batches):
        batch_counts = (
            np.bincount(batch["id"].to_numpy() % 10, minlength=12) for batch in batches
        )
        return sum(batch_counts, np.zeros(12, np.int64))

    counts = aggregate_counts(spark.range(0, 25, 1, 40), count_by_last_digit, 12)
    assert counts.tolist() == [3] * 5 + [2] * 5 + [0] * 2


def test_iter_chunks_preserves_rows_and_limits_chunk_size():
    texts = [None] * 5000 + ["x" * 3_000_000] + ["y" * 1000] * 2000
    chunks = list(iter_chunks([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= CHUNK_ROWS and len(chunks) > 6


@no_deadline
@given(
    st.lists(st.none() | st.text("abAB é1東,\n\0", max_size=12), min_size=1, max_size=6)
)
def test_word_hashes_match_iff_casefolded_words_match(texts):
    column = pa.array(texts, pa.string())
    words_per_text = CharacterBuffer(column).words(casefold_word_character)
    hashes, counts = RollingHash().words(column, casefold_word_character)
    words = [word for text_words in words_per_text for word in text_words]
    assert counts.tolist() == [len(text_words) for text_words in words_per_text]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_spanning_forest_edges_point_to_component_min_id(edges):
    min_ids = find_component_min_ids(
        range(20), lambda i, j: (i, j) in edges or (j, i) in edges
    )
    forest_edges = spanning_forest_edges(np.array(edges, np.int64).reshape(-1, 2))
    assert forest_edges.tolist() == [
        [node, root] for node, root in enumerate(min_ids) if node != root
    ]


@no_deadline
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=8),
    st.lists(st.integers(1, 3), max_size=14),
)
def test_wide_band_alignment_returns_min_edit_distance(pattern, text):
    padded = [0] * len(pattern) + text + [0] * len(pattern)
    edits, starts = align_banded(np.array([pattern]), np.array([padded]))
    best_index = edits.argmin()
    assert edits.min() == min_substring_edit_distance(pattern, text)
    assert edits.min() == min_substring_edit_distance(
        pattern, padded[starts[0, best_index] : best_index + len(pattern)]
    )
