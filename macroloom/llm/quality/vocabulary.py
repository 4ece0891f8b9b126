"""Open vocabulary for the language model: every token gets its own id.

A token is a case-insensitive word or a run of other non-whitespace characters. Its id is 47 bits of
its hash. The most frequent tokens get small sequential ids instead, which reduces shuffle size and
lets them index small lookup tables. The choice of frequent tokens does not affect any probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, desc

from macroloom.llm.arrays import rebatch_arrays
from macroloom.llm.characters import (
    CharacterBuffer,
    RollingHash,
    iter_chunks,
    casefold_word_character,
)
from macroloom.llm.packets import Batches
from macroloom.session import eager_shuffle_cleanup

# Serves as both the start-of-text context and the end-of-text token.
BOUNDARY_ID = 0
_HASHED_FLAG = 2**47
_SYMBOL_FLAG = 2**21
_BUFFER_TOKENS = 2**22


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the frequent tokens, whose ids start at 1, and the total token count."""

    frequent: pd.Index
    total: int

    @classmethod
    def learn(cls, texts: DataFrame, top_k: int) -> Vocabulary:
        """Count the tokens in `text` and assign sequential ids to the `top_k` most frequent."""
        # The null-hash row holds the total token count, so it sorts first.
        top_tokens_df = (
            texts.mapInArrow(_count_tokens, "hash long, count long")
            .groupBy("hash")
            .agg(F.sum("count").alias("count"))
            .orderBy(desc("count"), asc_nulls_first("hash"))
            .limit(top_k + 1)
        )
        with eager_shuffle_cleanup(texts.sparkSession):
            top = top_tokens_df.toArrow()
        return cls(
            pd.Index(top["hash"][1:].to_numpy()), sum(top["count"][:1].to_pylist())
        )

    @property
    def numbers(self) -> int:
        """The number of sequential ids in use, including `BOUNDARY_ID`."""
        return len(self.frequent) + 1

    def ids(
        self, texts: pa.Array, hasher: RollingHash
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text counts. Texts with tokens end in `BOUNDARY_ID`."""
        hashes, counts = _tokenize(texts, hasher)
        frequent_ids = self.frequent.get_indexer(hashes) + 1
        ids = np.where(
            frequent_ids > 0, frequent_ids, hashes & (_HASHED_FLAG - 1) | _HASHED_FLAG
        )
        return np.insert(ids, np.cumsum(counts)[counts > 0], BOUNDARY_ID), counts + (
            counts > 0
        )


def trigrams(w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ids `w` of complete texts, with the ids one (`v`) and two (`u`) back."""
    v, u = np.roll(w, 1), np.roll(w, 2)
    u[v == BOUNDARY_ID] = BOUNDARY_ID
    return w, v, u


def is_frequent_token(ids: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ids that belong to frequent tokens."""
    return ids < _HASHED_FLAG


def _encode_character(character: str) -> int:
    if character.isspace():
        return 0
    return casefold_word_character(character) or ord(character) + _SYMBOL_FLAG


def _tokenize(texts: pa.Array, hasher: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token and the token count of each text."""
    characters = CharacterBuffer(texts)
    codes = characters.translated(_encode_character, np.uint32)
    char_classes = (codes > 0).view(np.uint8) + (codes >= _SYMBOL_FLAG)
    starts = np.flatnonzero(
        (char_classes != np.roll(char_classes, 1)) & (char_classes > 0)
    )
    return hasher.runs(codes, starts).view(np.int64), characters.per_text(starts)


def _count_tokens(batches: Batches) -> Batches:
    hasher = RollingHash()
    hash_chunks = (
        _tokenize(chunk["text"], hasher)[0] for chunk in iter_chunks(batches)
    )
    for hashes in rebatch_arrays(hash_chunks, _BUFFER_TOKENS):
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), ["hash", "count"]
        )
        yield pa.record_batch(
            [pa.nulls(1, pa.int64()), [len(hashes)]], ["hash", "count"]
        )
