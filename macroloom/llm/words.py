"""Vectorized word splitting on ASCII separators, using Arrow and NumPy."""

from __future__ import annotations

from string import ascii_letters

import numpy as np
import pyarrow as pa

from macroloom.llm.characters import flatten_texts


def is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of bytes in the ASCII `characters`. Multi-byte UTF-8 sequences never match."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(characters.encode("ascii"))] = True
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


class Words:
    """The words of a batch of texts, flattened in input order. Null texts have no words.

    Texts are split on `separators`, and before any `punctuation` that follows an ASCII letter.
    `data` holds the concatenated bytes of all texts, `values` each word's bytes, `starts` each
    word's offset in `data`, and `counts` the number of words per text.
    """

    def __init__(self, texts: pa.Array, separators: str, punctuation: str = "") -> None:
        self.data, offsets = flatten_texts(texts)
        is_separator = is_one_of(self.data, separators)
        can_start = np.append(True, is_separator)
        can_end = np.append(is_separator, True)
        can_start[offsets] = can_end[offsets] = True
        if punctuation:
            punct_positions = np.flatnonzero(is_one_of(self.data, punctuation))
            boundaries = punct_positions[
                is_one_of(self.data[punct_positions - 1], ascii_letters)
            ]
            can_start[boundaries] = can_end[boundaries] = True
        self.starts = np.flatnonzero(can_start[:-1] & ~is_separator)
        ends = np.flatnonzero(can_end[1:] & ~is_separator) + 1
        word_offsets = np.cumulative_sum(ends - self.starts, include_initial=True)
        buffers = [
            None,
            pa.py_buffer(word_offsets),
            pa.py_buffer(self.data[~is_separator]),
        ]
        self.values = pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)
        self.counts = np.diff(np.searchsorted(self.starts, offsets))
