"""Vectorized tokenization and hashing of text batches, represented as code point arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from macroloom.functions.arrays import as_single_array
from macroloom.llm.arrays import splitmix64, slice_by_weight

CHUNK_ROWS = 2048
ASCII_SPACES = " \t\n\v\f\r"
_HASH_BASE = 0x9E3779B97F4A7C15

# Maps a character to its normalized code, or to 0 if it is a word separator.
CharacterRule = Callable[[str], int]


def casefold_word_character(char: str) -> int:
    """Return the case-folded code point of a Unicode letter, digit or combining mark, else 0."""
    is_word_char = char.isalnum() or unicodedata.category(char)[0] == "M"
    casefolded = char.casefold()
    return (
        ord(casefolded if len(casefolded) == 1 else char.lower()[0])
        if is_word_char
        else 0
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of about `size` bytes of `text` and at most CHUNK_ROWS rows.

    Individual texts are never split.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[rows] for rows in slice_by_weight(lengths + size // CHUNK_ROWS, size)
        )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = as_single_array(texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each word, i.e. each run of nonzero codes."""
    boundaries = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


class CharacterBuffer:
    """The code points of concatenated texts, each terminated by a newline.

    Nulls are treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flatten_texts(texts)
        try:
            joined = str(np.insert(data, offsets[1:], ord("\n")), "utf-8")
            lengths = pc.utf8_length(texts).fill_null(0).to_numpy() + 1
        except UnicodeDecodeError:
            decoded = [
                text.decode(errors="replace") + "\n" for text in to_utf8_bytes(texts)
            ]
            joined, lengths = "".join(decoded), np.array(
                [len(text) for text in decoded]
            )
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.offsets = np.cumulative_sum(lengths, dtype=np.intp, include_initial=True)
        self.alphabet = np.flatnonzero(np.bincount(self.codes))

    def translated(self, rule: CharacterRule, dtype: type = np.uint64) -> np.ndarray:
        """Map every character through `rule`, calling it once per distinct character."""
        lookup = np.zeros(self.alphabet.max(initial=0) + 1, dtype)
        lookup[self.alphabet] = [rule(chr(code)) for code in self.alphabet.tolist()]
        return lookup[self.codes]

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall in each text. `positions` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def words(self, rule: CharacterRule) -> list[list[str]]:
        """Tokenize each text into words normalized by `rule`."""
        normalized = self.translated(lambda char: rule(char) or ord(" "), np.uint32)
        joined = normalized.tobytes().decode("utf-32-le")
        return [
            joined[start:end].split() for start, end in pairwise(self.offsets.tolist())
        ]


class RollingHash:
    """A 64-bit polynomial hash over array slices. Powers of the base are cached between calls."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def words(
        self, texts: pa.Array, rule: CharacterRule
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every word in `texts` and the word count of each text."""
        buffer = CharacterBuffer(texts)
        normalized = buffer.translated(rule)
        starts, _ = word_bounds(normalized)
        return self.runs(normalized, starts), buffer.per_text(starts)

    def runs(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash each segment from one start to the next. Zeros around a word have no effect."""
        sums = self._weighted(values)
        np.cumsum(sums, out=sums)
        last_idx = np.append(starts, len(values))[1:] - 1
        return splitmix64(
            np.diff(sums[last_idx], prepend=np.uint64(0)) * self._inverses[starts]
        )

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """Hash every sliding window of `width` values."""
        sums = np.cumulative_sum(self._weighted(values), include_initial=True)
        hashes = sums[width:] - sums[:-width]
        hashes *= self._inverses[: len(hashes)]
        return hashes

    def _weighted(self, values: np.ndarray) -> np.ndarray:
        if len(values) > len(self._powers):
            capacity = len(values) * 5 // 4
            self._powers = np.full(capacity, _HASH_BASE, np.uint64).cumprod()
            base_inverse = np.full(capacity, pow(_HASH_BASE, -1, 2**64), np.uint64)
            self._inverses = np.cumulative_prod(base_inverse, include_initial=True)
        return values * self._powers[: len(values)]
