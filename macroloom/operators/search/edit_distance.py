"""An exact edit-distance join that avoids a cross join.

If a name is split into k + 1 segments, at most k edits leave one segment intact and only slightly
shifted, so candidates can be found by an equi-join on segments (Li, Deng, Wang and Feng,
"Pass-Join", 2011). However, series names follow templates, so common segments like "Home Price "
produce skewed buckets. For those buckets, the shared segment is removed and the same step is
applied to the remainder, until the distinguishing part of the names is reached.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, levenshtein

from macroloom.operators.scaling.joins import salted_join
from macroloom.sources.scratch import ScratchSpace, materialize

# A bucket is skewed (the `crowded` column) if it needs more comparisons per name than this.
COMPARISONS_PER_NAME = 100


def _explode_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Explode each text into one bucket per candidate segment, removing that segment from `rest`.

    Segment bounds are based on the right-hand text, which is `gap` shorter than the left-hand one.
    Some segment i is intact with at most i edits before it and k - i after it, which bounds its
    shift in the left-hand text.
    """
    num_segments = max_edits + 1
    return (
        texts.selectExpr("*", "length(rest) - gap AS size")
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS i")
        .selectExpr("*", "explode(if(is_left, sequence(-i, i), array(0))) AS shift")
        .filter(f"abs(gap - shift) <= {max_edits} - i")
        .selectExpr(
            "*",
            f"int(i * size DIV {num_segments}) + shift AS start",
            f"int((i + 1) * size DIV {num_segments}) + shift AS stop",
        )
        .filter("size >= 0 AND start >= 0 AND stop <= length(rest)")
        .selectExpr(
            "text",
            "is_left",
            "gap",
            "xxhash64(bucket, size, i, substr(rest, start + 1, stop - start)) AS bucket",
            "concat(substr(rest, 1, start), substr(rest, stop + 1)) AS rest",
        )
    )


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    comparisons_per_name: int = COMPARISONS_PER_NAME,
) -> DataFrame:
    """Return all (left_text, right_text, distance) within `max_edits` for two one-column inputs."""
    left_texts = left.toDF("text").dropna().distinct()
    right_texts = right.toDF("text").dropna().distinct()
    length_diffs = f"explode(sequence({-max_edits}, {max_edits})) AS gap"
    texts = (
        left_texts.selectExpr("text", "true AS is_left", length_diffs)
        .union(right_texts.selectExpr("text", "false", "0"))
        .selectExpr("*", "0L AS bucket", "text AS rest")
    )
    is_skewed = expr(
        f"double(lefts) * rights > {comparisons_per_name} * (lefts + rights)"
        f" AND shortest > {max_edits}"
    )
    candidates = []
    with ScratchSpace(left.sparkSession, "edit-distance") as scratch:
        while True:
            segments = scratch.table(_explode_segments(texts, max_edits))
            buckets, metrics = scratch.measured_table(
                segments.groupBy("bucket")
                .agg(
                    count_if("is_left").alias("lefts"),
                    expr("count_if(NOT is_left) AS rights"),
                    expr("min(length(rest) - gap) AS shortest"),
                )
                .filter("lefts > 0 AND rights > 0")
                .select("bucket", is_skewed.alias("crowded")),
                crowded=count_if("crowded"),
            )
            candidates.append(
                segments.join(buckets.filter("NOT crowded"), "bucket", "left_semi")
            )
            if not metrics["crowded"]:
                return materialize(
                    _verify(reduce(DataFrame.union, candidates), max_edits), "matches"
                )
            texts = segments.join(buckets.filter("crowded"), "bucket", "left_semi")


def _verify(candidates: DataFrame, max_edits: int) -> DataFrame:
    def select_side(prefix: str, condition: str) -> DataFrame:
        return candidates.filter(condition).selectExpr(
            "bucket", f"text AS {prefix}_text", f"rest AS {prefix}_rest"
        )

    return (
        select_side("left", "is_left")
        .join(select_side("right", "NOT is_left").hint("merge"), "bucket")
        .filter(levenshtein("left_rest", "right_rest", max_edits) >= 0)
        .select("left_text", "right_text")
        .distinct()
        .withColumn("distance", levenshtein("left_text", "right_text", max_edits))
        .filter("distance >= 0")
    )


def match_catalog_names(
    catalog: DataFrame, series: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each catalog line to every series whose name is within `max_edits` of its own.

    Names are compared without normalization, and are deduplicated before comparison.
    """
    name_matches = edit_distance_join(
        catalog.select("name"), series.select("series_name"), max_edits
    )
    pairs = name_matches.toDF("name", "series_name", "distance")
    lines = salted_join(catalog.select("line_no", "name"), pairs, "name")
    matched = salted_join(
        series.select("series_id", "series_name"), lines, "series_name"
    )
    return matched.select("line_no", "series_id", "name", "series_name", "distance")
