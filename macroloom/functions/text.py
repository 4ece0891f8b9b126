"""String expressions: trimming, trigram extraction and key-value parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    struct,
    trim,
    when,
    zip_with,
)

from macroloom.functions.columns import ColumnOrName, as_column

# A key or value is either quoted, with backslash escapes, or unquoted. Possessive quantifiers
# prevent the regex engine from backtracking or recursing on long lists.
_TOKEN = r'(?:"(?:[^"\\]++|\\.)*+"|[^\s,"=>]++)'
_PAIR = rf"\s*+({_TOKEN})\s*+=>\s*+({_TOKEN})\s*+"


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams of the lowercased, padded words in `text`.

    A word is a run of letters and digits, padded with two leading spaces and one trailing space.
    This is implemented by joining words with two spaces and skipping trigrams that end in both.
    """
    words = regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "  ")
    padded = concat(lit("  "), words, lit(" "))
    return array_distinct(regexp_extract_all(padded, lit(r"(?=(.(?!  )..)).")))


def parse_key_value_pairs(text: ColumnOrName) -> Column:
    """Parse a `key=>value, ...` list into an array of (key, value) structs, preserving order.

    An unquoted NULL value is parsed as null. Returns null if any part of the list is malformed.
    """
    text = as_column(text)

    def extract_tokens(group: int) -> Column:
        return regexp_extract_all(text, lit(f"(?s){_PAIR}"), group)

    def unquote(token: Column) -> Column:
        return regexp_replace(token, r'(?s)\A"|"\z|\\(.)', "$1")

    def parse_pair(key: Column, value: Column) -> Column:
        return struct(
            when(key.startswith('"'), unquote(key)).otherwise(key).alias("key"),
            when(value.startswith('"'), unquote(value))
            .when(~value.rlike(r"(?i)\Anull\z"), value)
            .alias("value"),
        )

    is_well_formed = text.rlike(rf"(?s)\A{_PAIR}(?:,{_PAIR})*+\z")
    return when(
        is_well_formed, zip_with(extract_tokens(1), extract_tokens(2), parse_pair)
    )
