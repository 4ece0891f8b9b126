"""Score frequent phrases by their lowest-scoring split and rank them within each language."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, desc, expr, struct

from macroloom.llm.phrases.counting import PhraseCounts
from macroloom.operators.scaling.joins import SaltedRows, broadcast_if_small
from macroloom.operators.scaling.ranking import with_group_row_number
from macroloom.sources.scratch import ScratchSpace

# Use decimals because the product of two counts can overflow 64 bits.
_WEAKEST_SPLIT_SQL = """array_min(transform(arrays_zip(firsts, rests), (cut, k) -> struct(
    CAST(a AS decimal(38, 0)) * n * 1000 DIV (CAST(cut.firsts AS decimal(38, 0)) * cut.rests)
        AS score,
    k, cut.firsts AS l, cut.rests AS r)))"""


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    shard_words: int = 2**20,
) -> DataFrame:
    """Find each language's phrases of 2 to `max_words` words that occur at least `min_count` times.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases never span
    punctuation or line breaks. Each row has the `lang`, the `phrase` and its count `a`, including
    overlaps. A split into two parts that occur `l` and `r` times among the language's `n` words
    scores floor(1000 a n / (l r)); the lowest `score` is kept, with ties going to the earliest split.
    `n_left` and `n_right` count the frequent one-word extensions on each side. A phrase is dropped
    if a longer frequent phrase accounts for at least `absorbed_percent` percent of its occurrences.

    A null `lang` becomes 'und'. Null and empty texts have no words, long texts are not truncated,
    and duplicate rows are counted each time. All other columns, including ids, are ignored, and
    empty input produces empty output.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count >= 1 and max_words >= 2 are required")
    counts = PhraseCounts(docs, min_count, max_words, shard_words)
    scratch = ScratchSpace(docs.sparkSession, "collocations")
    # Common words begin and end many phrases, skewing the joins. Detect hot keys once for all lengths.
    join_keys = reduce(DataFrame.union, counts.phrases).selectExpr(
        "explode(array(head, tail)) AS part"
    )
    salted = SaltedRows(join_keys, ["part"], spread_by=["id"])
    levels = [_build_unigrams(counts)]
    for phrases in counts.phrases:
        levels.append(
            scratch.table(_with_words_and_split_counts(phrases, levels[-1], salted))
        )
    candidates = reduce(DataFrame.union, levels[1:])
    return (
        candidates.join(
            _aggregate_extensions(candidates).hint("merge"), ["id", "length"], "left"
        )
        .fillna(0, ["n_left", "n_right"])
        .filter(
            f"most_extended IS NULL OR 100 * most_extended < {absorbed_percent} * a"
        )
        .withColumn("cut", expr(_WEAKEST_SPLIT_SQL))
        .withColumn("phrase", array_join("words", " "))
        .select(
            "lang",
            "phrase",
            "a",
            "cut.l",
            "cut.r",
            "n",
            "cut.score",
            "n_left",
            "n_right",
        )
    )


def top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return each language's `top_n` phrases with their `rank`: by score, count, then UTF-8 bytes."""
    order = [desc("score"), desc("a"), "phrase"]
    ranked = with_group_row_number(collocations, ["lang"], order, "rank")
    other_columns = [name for name in collocations.columns if name != "lang"]
    return ranked.filter(col("rank") <= top_n).select("lang", "rank", *other_columns)


def _build_unigrams(counts: PhraseCounts) -> DataFrame:
    empty_splits = array().cast("array<bigint>")
    words = array(col("word").cast("string"))
    new_columns = {
        "words": words,
        "a": col("count"),
        "firsts": empty_splits,
        "rests": empty_splits,
    }
    return counts.words.join(broadcast_if_small(counts.totals), "lang").withColumns(
        new_columns
    )


def _with_words_and_split_counts(
    phrases: DataFrame, subphrases: DataFrame, salted: SaltedRows
) -> DataFrame:
    """Add each phrase's `words` and the prefix (`firsts`) and suffix (`rests`) counts per split."""
    joined = phrases
    attributes = struct("lang", "n", "words", "a", "firsts", "rests")
    for join_key, alias in (("head", "start"), ("tail", "end")):
        lookup = subphrases.select(col("id").alias(join_key), attributes.alias(alias))
        joined = salted.reuse_for(joined, [join_key]).join(lookup.hint("merge"))
    return joined.selectExpr(
        "id",
        "head",
        "tail",
        "size(start.words) + 1 AS length",
        "start.lang",
        "start.n",
        "count AS a",
        "array_append(start.words, element_at(end.words, -1)) AS words",
        "array_append(start.firsts, start.a) AS firsts",
        "array_prepend(end.rests, end.a) AS rests",
    )


def _aggregate_extensions(candidates: DataFrame) -> DataFrame:
    """Aggregate each phrase's frequent one-word extensions. Longer ones cannot be more frequent."""
    sides = "inline(array(struct(head AS id, 'right' AS side), struct(tail AS id, 'left' AS side)))"
    return (
        candidates.selectExpr(sides, "length - 1 AS length", "a")
        .groupBy("id", "length")
        .agg(
            expr("count_if(side = 'left') AS n_left"),
            expr("count_if(side = 'right') AS n_right"),
            F.max("a").alias("most_extended"),
        )
    )
