"""Licence name and notice detection using diagonal voting.

The word k-grams of each text are hashed and joined to an index of template k-grams. Each hit votes
for its diagonal: the word offset in the text at which the template would start. Insertions and
deletions shift the diagonal slightly, so votes are summed across neighbouring diagonals. Candidate
spans with enough votes are then verified by word-level alignment against the template.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    lag,
    posexplode,
    size,
)

from macroloom.functions.arrays import build_list_array
from macroloom.llm.alignment import align_banded, extract_windows
from macroloom.llm.arrays import concat_ranges
from macroloom.llm.characters import RollingHash, iter_chunks
from macroloom.llm.documents import (
    DOC_KEY,
    key_columns,
    materialize_for_join,
    select_texts,
)
from macroloom.llm.packets import Batches
from macroloom.operators.scaling.joins import broadcast_if_small
from macroloom.sources.tables import constant_rows


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a licence. Names must match exactly; notices allow fuzzy matches."""

    label: str
    text: str
    is_name: bool = False


# Common names of four licence families.
NAMES = (
    LicenseTemplate("gpl", "GNU General Public License", is_name=True),
    LicenseTemplate("apache", "Apache License", is_name=True),
    LicenseTemplate("cc-by", "CC BY", is_name=True),
    LicenseTemplate("mit", "MIT License", is_name=True),
)
# Boilerplate from common licences, and phrases that restrict or reserve rights.
NOTICES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2.0", "General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "General Public License, version 3"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_MATCH = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "is_name": pa.bool_(),
        "score": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NAMES + NOTICES,
    k: int = 3,
    min_score: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and licence `matches`, with matches sorted by position.

    Words are runs of ASCII letters, ASCII digits and any non-ASCII characters, with A-Z
    lowercased. Each match has `start` and `end` (zero-based word offsets, end exclusive), the
    template's `label` and `is_name`, and a `score` of 1 - word edit distance / template length.
    A notice must reach `min_score` and have fewer edits than it has non-overlapping `k`-grams. When
    matches of the same notice overlap, the highest score is reported, with ties going to the first.

    Null and empty texts have zero words. Null and duplicate ids are preserved, other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    patterns = [_CompiledTemplate.of(template, k, min_score) for template in templates]
    ngram_index = constant_rows(
        docs.sparkSession,
        [
            {
                "gram": ngram,
                "template": i,
                "offset": offset,
                "drift": p.edits,
                "needed": p.needed,
            }
            for i, p in enumerate(patterns)
            for offset, ngram in enumerate(p.grams())
        ],
        "gram long, template int, offset int, drift int, needed int",
    )
    corpus = select_texts(docs, col("doc_id").cast("bigint"), *key_columns())
    doc_ngrams = corpus.mapInArrow(
        partial(_hash_ngrams, widths={pattern.k for pattern in patterns}),
        "doc long, variant int, grams array<long>",
    )
    diagonal_window = Window.partitionBy(*DOC_KEY, "template").orderBy("diagonal")
    is_span_start = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "drift"
    )
    candidate_spans = (
        doc_ngrams.select(*DOC_KEY, posexplode("grams").alias("word", "gram"))
        .join(broadcast_if_small(ngram_index), "gram")
        .groupBy(
            *DOC_KEY,
            "template",
            "drift",
            "needed",
            expr("word - offset").alias("diagonal"),
        )
        .count()
        .repartition(*DOC_KEY)
        .withColumn("opens_span", is_span_start)
        .withColumn("span", count_if("opens_span").over(diagonal_window))
        .groupBy(*DOC_KEY, "template", "needed", "span")
        .agg(
            F.sum("count").alias("votes"),
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
        )
        .filter("votes >= needed")
        .groupBy(*DOC_KEY)
        .agg(flatten(collect_list(array("template", "low", "high"))).alias("spans"))
    )
    return corpus.join(
        materialize_for_join(candidate_spans, 4 * size("spans")), DOC_KEY, "left"
    ).mapInArrow(
        partial(_verify, patterns=patterns),
        "doc_id long, n_words long,"
        "matches array<struct<start:long,end:long,label:string,is_name:boolean,score:double>>",
    )


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template's word hashes, k-gram size, maximum edit distance and resulting minimum votes."""

    template: LicenseTemplate
    words: np.ndarray
    k: int
    edits: int
    needed: int

    @classmethod
    def of(
        cls, template: LicenseTemplate, k: int, min_score: float
    ) -> _CompiledTemplate:
        words, _ = RollingHash().words(
            pa.array([template.text]), _normalize_word_character
        )
        if not len(words):
            raise ValueError(f"the template {template.label!r} has no words")
        k = min(k, len(words))
        allowed_edits = math.floor(len(words) * (1 - min_score) + 1e-9)
        max_edits = 0 if template.is_name else min(allowed_edits, len(words) // k - 1)
        return cls(template, words, k, max_edits, len(words) + 1 - k * (max_edits + 1))

    def grams(self) -> list[int]:
        """Return the hash of the k-gram at each word offset."""
        return RollingHash().windows(self.words, self.k).view(np.int64).tolist()

    def matches(
        self, band_start: int, distances: np.ndarray, starts: np.ndarray, n_words: int
    ) -> Iterator[tuple]:
        """Yield the matches in an alignment band that begins at word offset `band_start`."""
        length = len(self.words)
        covered = np.zeros(len(distances) + len(self.words), bool)
        candidates = np.flatnonzero(distances <= self.edits)
        for diagonal in candidates[np.argsort(distances[candidates], kind="stable")]:
            span = slice(starts[diagonal], diagonal + length)
            if self.template.is_name or not covered[span].any():
                covered[span] = True
                bounds = max(band_start + span.start, 0), min(
                    band_start + span.stop, n_words
                )
                score = 1 - distances[diagonal] / length
                yield *bounds, self.template.label, self.template.is_name, score


def _normalize_word_character(character: str) -> int:
    if not character.isascii():
        return ord(character)
    return ord(character.lower()) if character.isalnum() else 0


def _hash_ngrams(batches: Batches, widths: set[int]) -> Batches:
    hasher = RollingHash()
    for chunk in iter_chunks(batches):
        words, word_counts = hasher.words(chunk["text"], _normalize_word_character)
        for k in widths:
            ngram_counts = np.maximum(word_counts - k + 1, 0)
            ngrams = hasher.windows(words, k)[
                concat_ranges(np.cumsum(word_counts) - word_counts, ngram_counts)
            ]
            ngrams_by_row = build_list_array(
                pa.array(ngrams.view(np.int64)), ngram_counts
            )
            yield chunk.select(DOC_KEY).append_column("grams", ngrams_by_row)


def _verify(batches: Batches, patterns: list[_CompiledTemplate]) -> Batches:
    hasher = RollingHash()
    for chunk in iter_chunks(batches):
        words, word_counts = hasher.words(chunk["text"], _normalize_word_character)
        offsets = np.cumulative_sum(word_counts, include_initial=True)
        span_groups = defaultdict(list)
        for row, spans in enumerate(chunk["spans"].to_pylist()):
            for template_id, low, high in np.reshape(spans or [], (-1, 3)):
                span_groups[template_id, high - low].append((row, low))

        matches_by_row = [[] for _ in word_counts]
        for (template_id, width), positions in span_groups.items():
            pattern, (rows, lows) = patterns[template_id], np.array(positions).T
            band_starts = lows - pattern.edits
            length = len(pattern.words) + width + 2 * pattern.edits
            starts, ends = offsets[rows], offsets[rows + 1]
            windows = extract_windows(words, starts + band_starts, length, starts, ends)
            for row, band_start, *band in zip(
                rows, band_starts, *align_banded(pattern.words[None], windows)
            ):
                matches_by_row[row] += pattern.matches(
                    band_start, *band, word_counts[row]
                )
        matches = pa.array(
            [sorted(set(row_matches)) for row_matches in matches_by_row],
            pa.list_(_MATCH),
        )
        yield pa.record_batch(
            [chunk["doc_id"], word_counts, matches], ["doc_id", "n_words", "matches"]
        )
