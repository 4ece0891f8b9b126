"""Batch encoding of texts to token ids with the `tokenizers` library."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain, product
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from macroloom.functions.arrays import list_lengths, build_list_array
from macroloom.llm.characters import ASCII_SPACES, to_utf8_bytes
from macroloom.llm.words import Words

_MAX_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 1024
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
_PROBE_WORDS = ("a", "unBelievable,", "End.", "it's", "12", "--", "é", "\u0301", "東京")


class Encoder:
    """A tokenizer wrapper with special tokens, truncation and padding disabled.

    Some tokenizers discard whitespace and split punctuation from words, so encoding a text is
    equivalent to encoding its words separately. For those, each distinct word is encoded once and
    stored in a bounded cache. All other tokenizers encode full texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __reduce__(self) -> tuple:
        return Encoder, (self._definition,)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def highest_id(self) -> int:
        """The maximum token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table to model input for Latin letters that pre-tokenize to a single piece."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = map(
            normalizer.normalize_str if normalizer else str, _LATIN_LETTERS
        )
        splits = map((pre_tokenizer or WhitespaceSplit()).pre_tokenize_str, normalized)
        mapping = {
            letter: pieces[0][0]
            for letter, pieces in zip(_LATIN_LETTERS, splits)
            if len(pieces) == 1
        }
        return str.maketrans(mapping | {" ": " "})

    @cached_property
    def _added(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _marks(self) -> str:
        """Punctuation to split from words, excluding any in added tokens, which must stay intact."""
        return "".join(mark for mark in punctuation if mark not in "".join(self._added))

    @cached_property
    def works_by_word(self) -> bool:
        """Whether per-word encoding matches full-text encoding on every pair of probe words."""
        pairs = product(_PROBE_WORDS, ASCII_SPACES, _PROBE_WORDS)
        texts = [space.join(["", first, second, ""]) for first, space, second in pairs]
        texts += [*self._added, *(f"it{mark}s it{mark * 3}" for mark in self._marks)]
        expected = [i for text in texts for i in self._whole(text)]
        return self._by_word(pa.array(texts))[0].tolist() == expected

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text counts. Invalid UTF-8 is replaced with U+FFFD."""
        if self.works_by_word:
            return self._by_word(texts)
        ids = [self._whole(text) for text in _decode_texts(texts)]
        return np.fromiter(chain(*ids), np.int32), np.fromiter(map(len, ids), np.int64)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, ASCII_SPACES, self._marks)
        dict_encoded = words.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        word_offsets = np.cumulative_sum(list_lengths(ids), include_initial=True)
        text_offsets = word_offsets[
            np.cumulative_sum(words.counts, include_initial=True)
        ]
        return ids.values.to_numpy(), np.diff(text_offsets)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Building the hash table on the few requested words is much faster than on the whole cache.
        request_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[request_idx[request_idx >= 0]] = np.flatnonzero(request_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        pattern = rf"\A[{''.join(map(chr, self._spellings))}]+\z"
        uncached_words = words.take(misses).view(pa.large_string())
        is_latin = np.asarray(pc.match_substring_regex(uncached_words, pattern))
        latin_idx = misses[is_latin]
        other_idx = misses[~is_latin]
        ids = [
            encode(words.take(indices[start : start + _WORDS_PER_CALL]))
            for indices, encode in (
                (latin_idx, self._plain_words),
                (other_idx, self._other_words),
            )
            for start in range(0, len(indices), _WORDS_PER_CALL)
        ]
        new_idx = np.append(latin_idx, other_idx)
        cache_idx[new_idx] = len(self._words) + np.arange(len(new_idx))
        cached_words = pa.concat_arrays([self._words, words.take(new_idx)])
        self._words, self._ids = cached_words, pa.concat_arrays([self._ids, *ids])
        return self._ids.take(cache_idx)

    def _plain_words(self, words: pa.Array) -> pa.ListArray:
        """Encode Latin-only words, skipping the normalizer and pre-tokenizer that dominate runtime."""
        text = b" ".join(words.to_numpy(zero_copy_only=False)).decode()
        normalized = text.translate(self._spellings).split(" ")
        tokenized = map(self._tokenizer.model.tokenize, normalized)
        return pa.array(
            [[token.id for token in tokens] for tokens in tokenized], self._ids.type
        )

    def _other_words(self, words: pa.Array) -> pa.ListArray:
        decoded = _decode_texts(words)
        encoded = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        return build_list_array(pa.array(encoded.ids, pa.int32()), counts)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
