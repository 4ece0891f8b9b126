"""Detect PII spans in each document. No Python runs on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    lead,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from macroloom.llm.documents import (
    DOC_KEY,
    key_columns,
    materialize_for_join,
    select_texts,
)
from macroloom.llm.pii import labelers
from macroloom.llm.pii.label_model import SpanClassifier
from macroloom.llm.pii.labelers import PII_KINDS
from macroloom.sources.scratch import materialize

_CONTEXT_CHARS = 40


def find_personal_data(docs: DataFrame, min_probability: float = 0.75) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, in `labelers.PII_KINDS` order, then by start.

    A span has its `kind`, `start` and `end` (code points, end exclusive), the classifier's
    `probability`, and whether its kind is `strict`. Candidates of a kind are its leftmost,
    non-overlapping matches. Strict candidates (email, ip, card, phone) are reported if well-formed;
    malformed ones are not searched again. Other candidates must reach `min_probability`, and are
    dropped if they overlap a strict span. The classifier is fitted on all candidates in `docs`.

    Null and empty texts have no spans. Duplicate rows get the same spans and count once in the fit.
    Null and duplicate ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    candidates = materialize(vote_on_candidates(docs), "pii-candidates")
    probability = fit_classifier(candidates).probability(col("votes"), col("features"))
    is_strict = lit([kind.strict for kind in PII_KINDS])[col("kind")]
    is_strict_match = is_strict & (col("votes.regex_format") > 0)
    doc_window = Window.partitionBy(*DOC_KEY)
    prev_strict_end = F.max(when(is_strict_match, col("end"))).over(
        doc_window.orderBy("start")
    )
    next_strict_start = F.min(when(is_strict_match, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (prev_strict_end > col("start")) | (next_strict_start < col("end")), lit(False)
    )
    span = struct("kind", "start", "end", "probability", is_strict.alias("strict"))
    kind_names = lit([kind.name for kind in PII_KINDS])
    spans = (
        candidates.withColumn("probability", probability)
        .filter(is_strict_match | ~is_strict & (col("probability") >= min_probability))
        .withColumn("stays", is_strict_match | ~overlaps)
        .filter("stays")
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    named_spans = transform(
        "spans", lambda span: span.withField("kind", kind_names[span["kind"]])
    )
    return (
        docs.select("doc_id", *key_columns())
        .join(materialize_for_join(spans, 56 * size("spans")), DOC_KEY, "left")
        .select("doc_id", coalesce(named_spans, array()).alias("spans"))
    )


def vote_on_candidates(docs: DataFrame) -> DataFrame:
    """Return each candidate span's document key, `kind`, `start`, `end`, `votes` and `features`."""
    text = col("text")
    match_columns = {
        f"found_{n}": when(
            text.rlike(kind.hint), regexp_extract_all(text, lit(kind.pattern), 0)
        )
        for n, kind in enumerate(PII_KINDS)
    }
    # Splitting on a pattern gives the gaps between its matches, and their lengths give the offsets.
    gap_span_pairs = [
        when(
            array_size(name) > 0,
            arrays_zip(split(text, kind.pattern).alias("gap"), col(name).alias("span")),
        )
        for name, kind in zip(match_columns, PII_KINDS)
    ]
    match_window = Window.partitionBy(*DOC_KEY, "kind").orderBy("number")
    end = F.sum(col("gap_length") + length("span")).over(match_window)
    votes = struct(*(vote.alias(name) for name, vote in labelers.votes().items()))
    return (
        select_texts(docs, *key_columns())
        .withColumns(match_columns)
        .select(*DOC_KEY, posexplode(array(*gap_span_pairs)).alias("kind", "pieces"))
        .select(*DOC_KEY, "kind", posexplode("pieces").alias("number", "piece"))
        .select(
            *DOC_KEY,
            "kind",
            "number",
            "piece.span",
            length("piece.gap").alias("gap_length"),
            left("piece.gap", lit(_CONTEXT_CHARS)).alias("gap_start"),
            right("piece.gap", lit(_CONTEXT_CHARS)).alias("before"),
        )
        .distinct()
        .withColumns({"end": end, "after": lead("gap_start").over(match_window)})
        .filter(col("span").isNotNull())
        .select(
            *DOC_KEY,
            "kind",
            (col("end") - length("span")).alias("start"),
            "end",
            votes.alias("votes"),
            labelers.features().alias("features"),
        )
    )


def fit_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit labeler reliabilities and feature weights on all rows from `vote_on_candidates`."""
    count_rows = sorted(candidates.groupBy("votes", "features").count().collect())
    tallies = [
        (votes.asDict(), features, count) for votes, features, count in count_rows
    ]
    return SpanClassifier.fit(tallies, candidates.schema["votes"].dataType.names)
