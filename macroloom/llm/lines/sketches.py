"""Line sketches for the similarity join: token count, rarest-token prefix and bitmap.

A token is 40 bits of a word's hash. Each token toggles one bit of the bitmap, so the Hamming
distance between two bitmaps is a lower bound on the number of tokens in which their lines differ
(Sandes, Teodoro and Melo, 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from macroloom.functions.arrays import list_lengths
from macroloom.llm.arrays import find_equal_runs, segment_ids, concat_ranges, splitmix64
from macroloom.llm.characters import (
    CharacterBuffer,
    RollingHash,
    iter_chunks,
    flatten_texts,
    casefold_word_character,
    word_bounds,
)
from macroloom.llm.documents import key_columns, select_texts
from macroloom.llm.lines.counters import TOKEN_BITS, TokenCounts, counter_bits_for
from macroloom.llm.packets import Batches

# A line's position in the corpus. These fields define the line order.
LINE_POSITION_TYPE = "struct<doc:bigint,line:int,variant:int>"
LINE_POSITION_FIELDS = ["doc", "line", "variant"]
_TOKEN_BYTES = TOKEN_BITS // 8
# A few common words make up most of a text, so counters are sized for one token per this many bytes.
_BYTES_PER_RARE_TOKEN = 32
# Maximum token count of each size class; the last is unbounded. Class c bitmaps have 2^c 64-bit words.
_CLASS_LIMITS = 80 * 2 ** np.arange(6)


def sketch_distinct_lines(
    docs: DataFrame, threshold: Fraction, counter_bits: int | None
) -> DataFrame:
    """Return the `place`, `size`, `bitmap` and `prefix` of each distinct line.

    Lines are deduplicated by word sequence, keeping the first occurrence. A line without words has
    size 0 and is never treated as a duplicate. If `counter_bits` is None, an extra pass over the
    texts sizes the token frequency table.
    """
    if counter_bits is None:
        (text_bytes,) = docs.select(F.sum(octet_length("text"))).first()
        counter_bits = counter_bits_for((text_bytes or 0) // _BYTES_PER_RARE_TOKEN)
    rarity = TokenCounts(select_texts(docs), _iter_token_hashes, counter_bits)
    sketches = select_texts(docs, *key_columns()).mapInArrow(
        partial(_sketch_lines, rarity=rarity, threshold=threshold),
        f"place {LINE_POSITION_TYPE}, digest binary, size int, bitmap binary, prefix binary",
    )
    duplicate_groups = sketches.groupBy("digest", "size", "bitmap", "prefix")
    return duplicate_groups.agg(F.min("place").alias("place")).drop("digest")


def prefix_length() -> Column:
    """Return the number of tokens in a line's `prefix`."""
    return expr(f"octet_length(prefix) DIV {_TOKEN_BYTES}")


def scale_ceil(values: np.ndarray, factor: Fraction) -> np.ndarray:
    """Multiply integers by a fraction, rounding up."""
    return -(-values * factor.numerator // factor.denominator)


def scale_floor(values: np.ndarray, factor: Fraction) -> np.ndarray:
    """Multiply integers by a fraction, rounding down."""
    return values * factor.numerator // factor.denominator


def size_class(sizes: np.ndarray) -> np.ndarray:
    """Map each line's distinct token count to its size class."""
    return np.searchsorted(_CLASS_LIMITS, sizes)


def read_prefixes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode prefixes into a flat token array and the token count of each prefix."""
    data, offsets = flatten_texts(column)
    padded_bytes = np.pad(
        data.reshape(-1, _TOKEN_BYTES), ((0, 0), (0, 8 - _TOKEN_BYTES))
    )
    return padded_bytes.view(np.uint64).ravel(), np.diff(offsets) // _TOKEN_BYTES


def read_bitmaps(column: pa.Array, num_words: int) -> np.ndarray:
    """Decode each bitmap into one row, XOR-folded to `num_words` 64-bit words."""
    data, offsets = flatten_texts(column)
    rows = data.view(np.uint64).reshape(-1, num_words)
    return np.bitwise_xor.reduceat(rows, offsets[:-1] // (8 * num_words))


def _iter_token_hashes(batches: Batches) -> Iterator[np.ndarray]:
    hasher = RollingHash()
    for chunk in iter_chunks(batches):
        yield hasher.words(chunk["text"], casefold_word_character)[0] >> 64 - TOKEN_BITS


def _split_lines(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, 2**22):
        lines = pc.split_pattern(chunk["text"], "\n")
        line_counts = list_lengths(lines)
        doc, variant = (
            chunk[name].take(segment_ids(line_counts)) for name in ("doc", "variant")
        )
        position = [doc, pa.array(concat_ranges(0, line_counts), pa.int32()), variant]
        yield pa.record_batch(
            {
                "place": pa.StructArray.from_arrays(position, LINE_POSITION_FIELDS),
                "text": lines.flatten(),
            }
        )


def _sketch_lines(
    batches: Batches, rarity: TokenCounts, threshold: Fraction
) -> Batches:
    hasher = RollingHash()
    for chunk in iter_chunks(_split_lines(batches)):
        characters = CharacterBuffer(chunk["text"])
        normalized = characters.translated(casefold_word_character)
        starts, _ = word_bounds(normalized)
        hashes = hasher.runs(normalized, starts)
        word_counts = characters.per_text(starts)
        digests = _compute_line_digests(normalized, characters.offsets)
        has_no_words = word_counts == 0
        for field in chunk["place"].filter(has_no_words).flatten():
            salt = field.to_numpy().astype(np.uint64)[:, None]
            digests[has_no_words] = splitmix64(digests[has_no_words] + salt)

        # A single sort orders each line's tokens by rarity and makes duplicates adjacent.
        tokens = hashes >> 64 - TOKEN_BITS
        line_keys = np.arange(len(chunk) + 1, dtype=np.uint64) << TOKEN_BITS + 8
        keys = np.repeat(line_keys[:-1], word_counts) | tokens
        keys |= rarity.level(tokens).astype(np.uint64) << TOKEN_BITS
        keys.sort()
        keys = keys[find_equal_runs(keys)[0]]
        offsets = np.searchsorted(keys, line_keys)
        sizes = np.diff(offsets)

        prefix_lengths = np.minimum(sizes - scale_ceil(sizes, threshold) + 1, sizes)
        prefixes = (
            keys[concat_ranges(offsets[:-1], prefix_lengths)]
            .view(np.uint8)
            .reshape(-1, 8)
        )
        # Size each bitmap for the longest line that could match.
        widths = 64 << size_class(scale_floor(sizes, 1 / threshold))
        bits = keys.view(np.int64) & np.repeat(widths - 1, sizes)
        bits += np.repeat(np.cumsum(widths) - widths, sizes)
        bitmaps = np.packbits(
            np.bincount(bits, minlength=widths.sum()).astype(np.uint8) & 1
        )
        yield pa.record_batch(
            {
                "place": chunk["place"],
                "digest": _to_binary_array(
                    digests.view(np.uint8).ravel(), np.full(len(chunk), 16)
                ),
                "size": sizes.astype(np.int32),
                "bitmap": _to_binary_array(bitmaps, widths // 8),
                "prefix": _to_binary_array(
                    prefixes[:, :_TOKEN_BYTES].ravel(), prefix_lengths * _TOKEN_BYTES
                ),
            }
        )


def _compute_line_digests(normalized: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 128-bit digest of each line's word sequence.

    Lines with equal digests are deduplicated without comparing their text, so the polynomial token
    hashes, which have known collisions, are unsuitable here.
    """
    in_word = normalized != 0
    keep_mask = in_word | np.roll(in_word, 1)
    word_bytes = normalized.astype(np.uint32)[keep_mask].tobytes()
    sizes = 4 * np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    bounds = pairwise(np.cumulative_sum(sizes, include_initial=True).tolist())
    digests = bytearray().join(
        xxhash.xxh3_128_digest(word_bytes[start:end]) for start, end in bounds
    )
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.cumulative_sum(lengths, include_initial=True).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
