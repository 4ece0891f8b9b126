"""Tests for the token store: exact round trips of token IDs and the perfect hash index."""

import os
import random
import tracemalloc
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macroloom.llm import queries
from macroloom.llm.tables import DOCUMENTS
from macroloom.llm.token_store import perfect_hash
from macroloom.llm.token_store.encoding import Encoder
from macroloom.llm.token_store.layout import Manifest
from macroloom.llm.token_store.store import TokenStore, _write_shard, write_token_store
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [*"aZéİßŉ1 \n.,'<|>=#\u0301\u0338", "'s", "'LL", "the", "<|endoftext|>"]
EDGE_CASE_TEXTS = [
    "It's <|endoftext|>here<|startoftext|> <|ENDOFTEXT|> we'RE # #",
    "é ́a ΟΔΟΣ ΟΔΟΣ. İ\xa0x y\x1cz\x85 \x00 1234\r\n\v\f'll",
    " ",
    "z" * 5000,
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def encoded(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def read_token_ids(store):
    manifest = store.manifest
    paths = [f"{manifest.folder}/{name}" for name, size in manifest.shards if size]
    return [
        token_id
        for path in paths
        for token_id in np.fromfile(path, manifest.id_type).tolist()
    ]


def compute_hash_slots(keys):
    fingerprints = perfect_hash.compute_fingerprints(np.array(keys, np.int64))
    pilots = perfect_hash.find_pilots(fingerprints)[
        perfect_hash.assign_groups(fingerprints, len(keys))
    ]
    return perfect_hash.compute_slots(fingerprints, pilots, len(keys))


@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, unique=True))
def test_perfect_hash_is_minimal(keys):
    assert sorted(compute_hash_slots(keys)) == list(range(len(keys)))


def test_perfect_hash_is_minimal_for_sequential_keys_and_rejects_duplicates():
    assert (np.sort(compute_hash_slots(range(200_000))) == np.arange(200_000)).all()
    with pytest.raises(ValueError):
        compute_hash_slots([1, 1])


@pytest.mark.parametrize(("name", "end_id"), [(WORD_BPE, 2), (BYTE_BPE, 70_000)])
def test_token_ids_round_trip_through_shards_and_index(spark, tmp_path, name, end_id):
    rng = random.Random(13)
    texts = [generate_text(rng, rng.randrange(60)) for _ in range(200)] + [
        generate_text(rng, 30_000)
    ]
    texts += [*EDGE_CASE_TEXTS, *(text for _, text in EDGE_CASE_ROWS)]
    keys = sorted(rng.sample(range(-(10**15), 10**15), len(texts)))
    docs_df = documents(spark, rng.sample(list(zip(keys, texts)), len(keys)))
    store = write_token_store(
        docs_df, get_tokenizer_path(name), tmp_path / "a", end_id, 2**14, 16
    )

    expected = encoded(name, texts, end_id)
    assert store.manifest.id_type == ("<u2" if end_id == 2 else "<u4")
    assert read_token_ids(store) == [token_id for ids in expected for token_id in ids]
    offsets = accumulate(map(len, expected), initial=0)
    assert sorted(map(tuple, store.fetch(docs_df).collect())) == list(
        zip(keys, offsets, expected)
    )
    manifest = Manifest.load(str(tmp_path / "a"))
    assert [manifest.get(key).tolist() for key in keys] == expected
    assert all(manifest.get(key + 1) is None for key in keys)


def test_per_word_encoding_requires_tokenizer_that_drops_whitespace():
    encoders = [
        Encoder(get_tokenizer_path(name).read_text("utf-8"))
        for name in (WORD_BPE, BYTE_BPE)
    ]
    assert [encoder.works_by_word for encoder in encoders] == [True, False]


@cache
def word_encoder():
    path = get_tokenizer_path(WORD_BPE)
    return Encoder(path.read_text("utf-8")), Tokenizer.from_file(str(path))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoder, tokenizer = word_encoder()
    token_ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (token_ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_writes_all_rows_and_fetches_first_occurrence_of_duplicate_key(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (0, "zero is a key, and null is not")]
    store = write_token_store(
        documents(spark, rows), get_tokenizer_path(WORD_BPE), tmp_path / "a", 2
    )
    token_ids = read_token_ids(store)
    entries = store.documents.orderBy("shard", "offset").collect()
    offsets = accumulate((entry.n_tokens for entry in entries), initial=0)
    written_rows = [
        (entry.doc_id, offset, token_ids[offset : offset + entry.n_tokens])
        for entry, offset in zip(entries, offsets)
    ]
    expected = encoded(WORD_BPE, [text for _, text in rows], 2)
    assert sorted(ids for *_, ids in written_rows) == sorted(expected)
    assert [doc_id for doc_id, *_ in written_rows[:5]] == [None, None, None, -7, 0]

    first_row_by_key = {
        row[0]: row for row in reversed(written_rows) if row[0] is not None
    }
    keys = [9005, 9005, 9006, 0, None, 12345]
    fetched_rows = store.fetch(documents(spark, [(key, "") for key in keys])).collect()
    expected_rows = [first_row_by_key.get(key, (key, None, None)) for key in keys]
    assert sorted(map(tuple, fetched_rows), key=str) == sorted(expected_rows, key=str)


def test_ignores_orphan_files_and_detects_truncated_shards(spark, tmp_path):
    docs_df = documents(spark, [(1, "one two"), (2, "three")])
    store_dir = tmp_path / "a"
    store = write_token_store(docs_df, get_tokenizer_path(WORD_BPE), store_dir, 2)
    expected = sorted(store.fetch(docs_df).collect())
    # Simulate an orphan file left by a task whose executor was lost.
    (store_dir / "ids" / "000000-lost.bin").write_bytes(b"\xff" * 9)
    assert (
        sorted(TokenStore(spark, str(store_dir)).fetch(docs_df).collect()) == expected
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, get_tokenizer_path(WORD_BPE), store_dir, 2)
    for shard in (store_dir / "ids").iterdir():
        shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(OSError, match="cut off"):
        Manifest.load(str(store_dir)).get(2)


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), get_tokenizer_path(WORD_BPE), tmp_path / "a", 2
    )
    assert store.fetch(store.documents).count() == 0
    assert store.fetch(documents(spark, [(1, "")])).collect() == [(1, None, None)]


def test_token_shards_query_returns_offset_and_checksum_per_document(
    spark, data_dir, snapshot
):
    keys, texts = zip(
        *sorted(snapshot.read(DOCUMENTS).select("doc_id", "text").collect())
    )
    encoded_docs = encoded(WORD_BPE, texts, 2)
    checksums = [
        zlib.crc32(np.array(token_ids, "<u4").tobytes()) for token_ids in encoded_docs
    ]
    expected = zip(
        keys,
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        checksums,
    )
    assert sorted(map(tuple, queries.token_shards(spark, data_dir).collect())) == list(
        expected
    )


def test_write_shard_limits_peak_memory_and_releases_unused_memory(
    tmp_path, monkeypatch
):
    texts = ["to be or not to be " * 100] * 5000
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    encoder_broadcast = SimpleNamespace(
        value=Encoder(get_tokenizer_path(WORD_BPE).read_text(encoding="utf-8"))
    )
    assert encoder_broadcast.value.works_by_word
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    monkeypatch.setattr("macroloom.llm.token_store.store.task_number", lambda: 0)
    tracemalloc.start()
    try:
        output_batches = list(
            _write_shard([batch], str(tmp_path), encoder_broadcast, 2, "<u2")
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * 2**20
    pool.release_unused.assert_called_once()
    token_ids = np.fromfile(tmp_path / output_batches[0]["file"][0].as_py(), "<u2")
    assert token_ids.tolist() == encoded(WORD_BPE, texts[:1], 2)[0] * len(texts)
