"""Per-language perplexity filtering of documents, using a model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log, struct, when

from macroloom.llm.documents import (
    doc_id_or_surrogate,
    materialize_for_join,
    select_texts,
)
from macroloom.llm.quality.kneser_ney import CrossFittedModel, KneserNeyModel
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.sources.parquet import ensure_parallelism
from macroloom.sources.scratch import ScratchSpace

# Perplexities are quantised in 0.1% steps to keep each language's histogram small.
_GRID_STEPS_PER_NAT = 1000


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with at least one `quality` 1 label and no `quality` 0 or `toxic` 1 label."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("good"), F.max("toxic").alias("bad")
    )
    trusted_ids = doc_labels.filter("good = 1 AND bad IS DISTINCT FROM 1").select(
        "doc_id"
    )
    return ensure_parallelism(docs).join(
        materialize_for_join(trusted_ids), "doc_id", "left_semi"
    )


def score_documents(
    docs: DataFrame, model: KneserNeyModel | CrossFittedModel, quantile: float = 0.9
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `perplexity`, per-language `cutoff` and `keep` flag.

    The cutoff is the lowest perplexity that `quantile` of the language's rows do not exceed; all
    ties are kept. A null language has its own cutoff, and duplicate rows are each counted. A null
    or blank text has no perplexity and is not kept. Null and duplicate ids are preserved, other
    columns are ignored, and empty input returns no rows.

    If `docs` includes the trusted texts, pass a `CrossFittedModel` to avoid data leakage. A single
    model would memorise them, and their low scores would bias the cutoffs downward.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must lie in (0, 1]")
    scratch = ScratchSpace(docs.sparkSession, "quality")
    keyed_docs = _with_doc_key(docs)
    scores = model.perplexities(keyed_docs.select("doc", "text"))
    binned_scores = scores.select(
        "doc", F.round(log("perplexity") * _GRID_STEPS_PER_NAT).alias("step")
    )
    # Wrap the language in a struct to make the join key null-safe.
    rows = scratch.table(
        keyed_docs.select("doc", "doc_id", struct("lang").alias("group"))
    )
    rows = scratch.table(SaltedRows.of_table(rows, ["doc"]).join(binned_scores, "left"))

    lang_window = Window.partitionBy("group")
    cumulative_share = F.sum("count").over(lang_window.orderBy("step")) / F.sum(
        "count"
    ).over(lang_window)
    cutoffs = (
        rows.filter(col("step").isNotNull())
        .groupBy("group", "step")
        .count()
        .withColumn("share", cumulative_share)
        .filter(col("share") >= quantile)
        .groupBy("group")
        .agg(F.min("step").alias("last_step"))
    )
    return (
        SaltedRows.of_table(rows, ["group"])
        .join(scratch.table(cutoffs), "left")
        .select(
            "doc_id",
            "group.lang",
            exp(col("step") / _GRID_STEPS_PER_NAT).alias("perplexity"),
            exp(col("last_step") / _GRID_STEPS_PER_NAT).alias("cutoff"),
            coalesce(col("step") <= col("last_step"), lit(False)).alias("keep"),
        )
    )


def _with_doc_key(docs: DataFrame) -> DataFrame:
    """Add a `doc` key shared only by rows with the same text. It equals `doc_id` if that is unique."""
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    rows = select_texts(docs, "doc_id", "lang").join(
        materialize_for_join(duplicate_ids), "doc_id", "left"
    )
    return rows.withColumn(
        "doc", doc_id_or_surrogate(when(col("count").isNull(), col("doc_id")))
    )
