"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word's symbols are stored in a linked list, with adjacent pairs in a min-heap ordered by merge
rank. The token count is the number of symbols minus the number of merges. The `tokenizers` package
is used only for normalization and pre-tokenization, as configured in the tokenizer file.
"""

from __future__ import annotations

import json
import re
from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, groupby, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from macroloom.llm.characters import iter_chunks, flatten_texts
from macroloom.llm.documents import select_texts
from macroloom.llm.packets import Batches

_CHUNK_BYTES = 2**23
_CACHE_SIZE = 2**19
_PIECES_PER_CALL = 64
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORD_START_PATTERN = re.compile(r" \S")
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return each row's `doc_id` with the `n_bytes` (UTF-8) and `n_tokens` of its full text.

    `tokenizer_path` is the JSON file of a byte-level BPE tokenizer that splits words on whitespace.
    It is read on the driver. No BOS or EOS token is added, and a special token in the text counts
    as one token. Pairs of equal rank merge left to right. Null and empty texts have a count of 0.
    Null and duplicate ids are preserved, other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_tokenizer(json.loads(definition))
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def count_partition(batches: Batches) -> Batches:
        counter = None
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            counter = counter or _TokenCounter(json.loads(broadcast_definition.value))
            columns = [chunk["doc_id"], *counter.count_texts(chunk["text"])]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens"])

    texts = select_texts(docs, col("doc_id").cast("bigint"))
    return texts.mapInArrow(count_partition, "doc_id long, n_bytes long, n_tokens long")


class MergeTable:
    """BPE merge rules, mapping each symbol pair to its rank and merged symbol."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
    ) -> None:
        # The last entry is for the sentinel symbol -1, which never merges.
        self._ranks = [{} for _ in range(max(vocabulary.values()) + 2)]
        self._products = [vocabulary[left + right] for left, right in merges]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocabulary[left]][vocabulary[right]] = rank

    def count_merges(self, symbols: Sequence[int]) -> int:
        """Count the merges applied by repeatedly merging the lowest-ranked adjacent pair."""
        ranks = self._ranks
        size = len(symbols)
        merge_count = 0
        # The sentinel -1 bounds both ends of the list and replaces symbols removed by a merge.
        symbols = [*symbols, -1]
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))
        # Each heap entry packs a pair's rank and position into one integer.
        heap = [
            rank * size + left
            for left in range(size - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, left = entry // size, entry % size
            right = next_index[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            merge_count += 1
            merged = symbols[left] = self._products[rank]
            symbols[right] = -1
            right = next_index[left] = next_index[right]
            prev_index[right] = left
            if (rank := ranks[symbols[prev_index[left]]].get(merged)) is not None:
                heappush(heap, rank * size + prev_index[left])
            if (rank := ranks[merged].get(symbols[right])) is not None:
                heappush(heap, rank * size + left)
        return merge_count


def _validate_tokenizer(definition: dict) -> None:
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in added_tokens)
    ]
    unsupported += [
        repr(token["content"]) for token in added_tokens if " " in token["content"]
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"cannot count for this {model['type']} tokenizer: {', '.join(unsupported)}"
        )


class _TokenCounter:
    """Per-task token counter. Caches recent counts because most words repeat."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(model["vocab"], pairs)
        self._ids = model["vocab"]
        self._suffix = model["end_of_word_suffix"] or ""
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]), reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps({**definition, "added_tokens": [], "model": empty_model})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._piece_tokens: dict[bytes, int] = {}
        self._word_tokens = lru_cache(_CACHE_SIZE)(self._count_word)

    def count_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return byte and token counts per text, splitting before each word's leading space."""
        data, offsets = flatten_texts(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        next_bytes = data[spaces + 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            spaces[(next_bytes > ord(" ")) & ~np.isin(next_bytes, _SPACE_LEAD_BYTES)]
        ] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        counts = self._count_pieces(pieces.dictionary.to_numpy(zero_copy_only=False))
        prefix_sums = np.cumulative_sum(
            counts[pieces.indices.to_numpy()], include_initial=True
        )
        return np.diff(offsets), np.diff(
            prefix_sums[np.searchsorted(boundaries, offsets)]
        )

    def _count_pieces(self, pieces: np.ndarray) -> np.ndarray:
        if len(self._piece_tokens) > _CACHE_SIZE:
            self._piece_tokens.clear()
        counts = np.fromiter(map(self._piece_tokens.get, pieces, repeat(-1)), np.int64)
        uncached = pieces[counts < 0]
        new_counts = list(
            self._count_afresh(piece.decode(errors="replace") for piece in uncached)
        )
        self._piece_tokens.update(zip(uncached, new_counts))
        counts[counts < 0] = new_counts
        return counts

    def _count_afresh(self, pieces: Iterator[str]) -> Iterator[int]:
        """Yield token counts, batching pieces that start a word and contain no special token."""
        for is_plain, group in groupby(pieces, self._is_plain):
            group = list(group)
            if is_plain:
                for start in range(0, len(group), _PIECES_PER_CALL):
                    yield from self._count_together(
                        group[start : start + _PIECES_PER_CALL]
                    )
            else:
                for parts in map(self._special.split, group):
                    yield len(parts) - 1 + sum(
                        self._count_together([part])[0] for part in parts
                    )

    def _is_plain(self, piece: str) -> bool:
        return bool(_WORD_START_PATTERN.match(piece)) and not self._special.search(
            piece
        )

    def _count_together(self, pieces: list[str]) -> list[int]:
        normalized = self._normalize("\0".join(pieces)).split("\0")
        if len(normalized) != len(pieces):
            normalized = list(map(self._normalize, pieces))
        ends = list(accumulate(map(len, normalized)))
        counts = [0] * len(pieces)
        for word, (start, _) in self._split("".join(normalized)):
            counts[bisect(ends, start)] += self._word_tokens(word)
        return counts

    def _count_word(self, word: str) -> int:
        symbols = list(map(self._ids.get, [*word[:-1], word[-1:] + self._suffix]))
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        return len(symbols) - self._merges.count_merges(symbols)
