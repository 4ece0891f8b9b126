"""Near-duplicate line removal using an exact set-similarity join.

One earlier match is enough to remove a line, so the join never enumerates all pairs. Each line's
top-ranked candidates are verified first. A line is retried with a higher candidate limit only if
none of them match and it may have more. This repeats until every line is resolved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from macroloom.llm.characters import (
    CharacterBuffer,
    iter_chunks,
    casefold_word_character,
)
from macroloom.llm.documents import join_results, materialize_for_join
from macroloom.llm.lines.counters import counter_bits_for
from macroloom.llm.lines.prefix_join import PrefixJoin
from macroloom.llm.lines.sketches import (
    LINE_POSITION_TYPE,
    sketch_distinct_lines,
    prefix_length,
)
from macroloom.llm.packets import Batches
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.sources.scratch import ScratchSpace, materialize

_FIRST_LIMIT = 2
_LIMIT_GROWTH = 32


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shard_entries: int = 500_000,
    counter_bits: int | None = None,
) -> DataFrame:
    """Deduplicate lines across documents and return `doc_id`, `text`, `n_lines` and `n_removed`.

    Texts are split on line feeds. A line is removed if its word set has a Jaccard similarity of at
    least `threshold` with any earlier line, even one that is itself removed. Words are
    case-insensitive runs of letters and digits. Lines are ordered by `doc_id` (nulls last), then
    line number, then a hash of the text. Lines without words are always kept. Rows with the same id
    and text are treated as one document and get the same result. A null text stays null and has
    zero lines, other columns are ignored, and empty input returns an empty DataFrame.

    `shard_entries` bounds the work per task. The token count tables are sized to the corpus, up to
    64 MB each, unless `counter_bits` fixes them at 2^bits bytes. Neither setting affects the
    result.
    """
    rewritten = _rewrite_texts(docs, threshold, shard_entries, counter_bits)
    return rewritten.select("row.doc_id", "text", "n_lines", "n_removed")


def drop_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shard_entries: int = 500_000,
    counter_bits: int | None = None,
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, preserving all other columns.

    Documents that lose all their words are dropped.
    """
    return (
        _rewrite_texts(docs, threshold, shard_entries, counter_bits)
        .filter(col("keeps_words") | (col("n_removed") == 0))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _rewrite_texts(
    docs: DataFrame, threshold: float, shard_entries: int, counter_bits: int | None
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    with ScratchSpace(docs.sparkSession, "lines") as scratch:
        sketches, metrics = scratch.measured_table(
            sketch_distinct_lines(docs, threshold_ratio, counter_bits),
            tokens=F.sum(prefix_length()),
        )
        if counter_bits is None:
            counter_bits = counter_bits_for(metrics["tokens"] or 0)
        join = PrefixJoin(sketches, threshold_ratio, shard_entries, counter_bits)
        duplicates = reduce(
            DataFrame.union,
            _find_duplicate_positions(docs, sketches, join, threshold_ratio, scratch),
        )
        retained_lines = (
            sketches.join(materialize_for_join(duplicates), "place", "left_anti")
            .groupBy("place.doc", "place.variant")
            .agg(
                sort_array(collect_list("place.line")).alias("lines"),
                (F.max("size") > 0).alias("keeps_words"),
            )
        )
        # This has a row for nearly every document, so use a sort-merge join instead of a broadcast.
        retained_lines = materialize(retained_lines, "kept-lines").hint("merge")

    text = col("row.text")
    n_line_feeds = octet_length(text) - octet_length(replace(text, lit("\n")))
    n_lines = coalesce(n_line_feeds + 1, lit(0)).cast("bigint")
    n_removed = n_lines - coalesce(array_size("lines"), lit(0))
    deduped_text = concat_ws("\n", _pick_lines(lambda _, line: line))
    return join_results(docs, retained_lines).select(
        "row",
        when(n_removed == 0, text).otherwise(deduped_text).alias("text"),
        n_lines.alias("n_lines"),
        n_removed.alias("n_removed"),
        "keeps_words",
    )


def _find_duplicate_positions(
    docs: DataFrame,
    sketches: DataFrame,
    join: PrefixJoin,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass with the positions of lines that match an earlier line."""
    probes, limit = None, _FIRST_LIMIT
    while True:
        candidates = scratch.table(join.candidates(limit, probes))
        results, metrics = scratch.measured_table(
            _verify(docs, candidates, threshold, scratch),
            undecided=count_if("undecided"),
        )
        yield results.filter("matched").select("place")
        if not metrics["undecided"]:
            return
        undecided = materialize_for_join(results.filter("undecided").select("place"))
        probes = scratch.table(sketches.join(undecided, "place", "left_semi"))
        limit *= _LIMIT_GROWTH


def _verify(
    docs: DataFrame, candidates: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Compare candidate pairs' text and return `matched` and `undecided` flags for each `place`."""
    required_lines = (
        candidates.select(inline(array("place", "earlier")))
        .groupBy("doc", "variant")
        .agg(collect_set("line").alias("lines"))
    )
    line_structs = _pick_lines(
        lambda line_number, line: struct(
            struct("doc", line_number.alias("line"), "variant").alias("place"),
            line.alias("text"),
        )
    )
    source_docs = join_results(
        docs, materialize_for_join(required_lines, 4 * size("lines")), "inner"
    )
    line_texts = scratch.table(source_docs.select(inline(line_structs)).distinct())
    salted_by_earlier = SaltedRows(candidates, ["earlier"], spread_by=["place"])
    salted_by_place = SaltedRows(candidates, ["place"], spread_by=["earlier"])
    pairs = salted_by_place.reuse_for(
        salted_by_earlier.join(line_texts.toDF("earlier", "earlier_text"))
    ).join(line_texts)
    return (
        pairs.mapInArrow(
            partial(_verify_candidates, threshold=threshold),
            f"place {LINE_POSITION_TYPE}, earlier {LINE_POSITION_TYPE}, more boolean, similar boolean",
        )
        .groupBy("place")
        .agg(
            expr("any(similar AND earlier != place) AS matched"),
            F.max("more").alias("more"),
        )
        .selectExpr("place", "matched", "more AND NOT matched AS undecided")
    )


def _pick_lines(func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func(line_number, line)` to each line listed in the `lines` column.

    The outer lambda ensures the text is split only once.
    """
    split_text = array(split("row.text", "\n"))
    return transform(
        split_text,
        lambda all_lines: transform("lines", lambda n: func(n, all_lines[n])),
    )[0]


def _verify_candidates(batches: Batches, threshold: Fraction) -> Batches:
    for chunk in iter_chunks(batches):
        word_sets, earlier_word_sets = (
            map(set, CharacterBuffer(chunk[name]).words(casefold_word_character))
            for name in ("text", "earlier_text")
        )
        is_similar = [
            len(a & b) * threshold.denominator >= len(a | b) * threshold.numerator
            for a, b in zip(word_sets, earlier_word_sets)
        ]
        yield chunk.select(["place", "earlier", "more"]).append_column(
            "similar", pa.array(is_similar)
        )
