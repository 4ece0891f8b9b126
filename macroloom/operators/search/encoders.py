"""Text encoders that produce embedding vectors."""

from __future__ import annotations

import hashlib
import importlib.util
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, isnotnull, when

from macroloom.functions.arrays import build_list_array
from macroloom.functions.columns import ColumnOrName
from macroloom.schemas import EMBEDDING_DIMENSIONS
from macroloom.sources.parquet import ensure_parallelism

EncodeFn = Callable[[Sequence[str]], np.ndarray]


class Encoder(Protocol):
    """A picklable specification of a text embedding model, loaded once per task."""

    @property
    def name(self) -> str:
        """The unique identifier of the embedding model."""

    def load(self) -> EncodeFn:
        """Return a function that encodes texts into a matrix with one row per text."""


@dataclass(frozen=True)
class SentenceEncoder:
    """A sentence-transformers model. The package must be installed on the executors."""

    model: str = "all-MiniLM-L6-v2"

    @property
    def name(self) -> str:
        """The sentence-transformers model name."""
        return self.model

    def load(self) -> EncodeFn:
        """Load the model."""
        model = importlib.import_module("sentence_transformers").SentenceTransformer(
            self.model
        )
        return lambda texts: model.encode(list(texts), normalize_embeddings=True)


@dataclass(frozen=True)
class HashingEncoder:
    """A deterministic, model-free fallback encoder that captures word overlap but not synonyms.

    Each word is hashed to a pseudo-random vector, and a text's embedding is the L2-normalized sum
    over its distinct words. A text without words maps to the zero vector.
    """

    dimensions: int = EMBEDDING_DIMENSIONS

    @property
    def name(self) -> str:
        """The encoder name, including its number of dimensions."""
        return f"word-hashes-{self.dimensions}"

    def load(self) -> EncodeFn:
        """Return the encoding function, with an LRU cache of word hashes."""

        @lru_cache(maxsize=50_000)
        def hash_word(word: str) -> bytes:
            return hashlib.shake_128(word.encode()).digest(self.dimensions)

        def encode(texts: Sequence[str]) -> np.ndarray:
            vectors = np.zeros((len(texts), self.dimensions))
            for row, text in enumerate(texts):
                if words := set(re.findall(r"[^\W_]+", text.casefold())):
                    word_vectors = np.frombuffer(
                        b"".join(map(hash_word, words)), np.uint8
                    )
                    total = word_vectors.reshape(len(words), -1).sum(
                        axis=0
                    ) - 127.5 * len(words)
                    vectors[row] = total / np.linalg.norm(total)
            return vectors

        return encode


def default_encoder() -> Encoder:
    """Return a `SentenceEncoder` if its package is installed, otherwise a `HashingEncoder`."""
    installed = importlib.util.find_spec("sentence_transformers") is not None
    return SentenceEncoder() if installed else HashingEncoder()


def encoded(text: ColumnOrName, encoder: Encoder) -> Column:
    """Return a column of text embeddings. Nulls are preserved and not passed to the encoder."""

    @arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        for texts in batches:
            non_null = texts.drop_null().to_pylist()
            vectors = np.asarray(encode(non_null) if non_null else [[]], np.float32)
            lengths = texts.is_valid().to_numpy(zero_copy_only=False) * vectors.shape[1]
            yield build_list_array(pa.array(vectors.ravel()), lengths, texts.is_null())

    # Mark the UDF nondeterministic, or Spark would inline it into later filters and encode twice.
    return embed.asNondeterministic()(text)


def fill_embeddings(series: DataFrame, encoder: Encoder) -> DataFrame:
    """Backfill missing description embeddings.

    Adds the `action` taken for each series: 'kept', 'encoded', or 'skipped' (null description).
    """
    has_embedding = isnotnull("description_embedding")
    new_embedding = encoded(when(~has_embedding, col("series_description")), encoder)
    action = when(has_embedding, "kept").when(
        isnotnull("series_description"), "encoded"
    )
    return ensure_parallelism(series).withColumns(
        {
            "description_embedding": coalesce("description_embedding", new_embedding),
            "action": action.otherwise("skipped"),
        }
    )
