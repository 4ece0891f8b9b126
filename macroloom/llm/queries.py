"""Predefined queries, each applying one operator to a full snapshot table."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from macroloom.functions.arrays import items, list_lengths
from macroloom.llm import (
    decontamination,
    embedding_dedup,
    language,
    licenses,
    mixing,
    simhash,
    tokens,
)
from macroloom.llm.lines import dedup
from macroloom.llm.packets import Batches
from macroloom.llm.phrases import collocations
from macroloom.llm.pii import detect
from macroloom.llm.quality import classifier
from macroloom.llm.quality.kneser_ney import CrossFittedModel
from macroloom.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS
from macroloom.llm.token_store.store import write_token_store
from macroloom.sources.scratch import create_temp_folder
from macroloom.sources.tables import Snapshot

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
PHRASES_PER_LANGUAGE = 2000
PHRASE_COLLOCATIONS_SQL = (
    Path(__file__).with_name("phrase_collocations.sql").read_text("utf-8")
)


def perplexity_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model of other trusted documents."""
    snapshot = Snapshot(spark, sf_dir)
    docs = snapshot.read(DOCUMENTS)
    model = CrossFittedModel(
        classifier.filter_trusted_documents(docs, snapshot.read(LABELS))
    )
    return classifier.score_documents(docs, model)


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate cluster."""
    clusters = simhash.cluster_by_simhash(Snapshot(spark, sf_dir).read(DOCUMENTS))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its cluster's lowest id."""
    return embedding_dedup.group_similar_vectors(
        Snapshot(spark, sf_dir).read(EMBEDDINGS)
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's license name (base) matches and all labels, including notices."""
    name_matches = F.filter("matches", lambda match: match["is_name"])
    return licenses.scan_licenses(Snapshot(spark, sf_dir).read(DOCUMENTS)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("bigint").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(name_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join(sort_array(array_distinct("matches.label")), ",").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    return dedup.dedup_lines(Snapshot(spark, sf_dir).read(DOCUMENTS))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix sized at 150% of the corpus."""
    docs = Snapshot(spark, sf_dir).read(DOCUMENTS)
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    counts = tokens.count_tokens(Snapshot(spark, sf_dir).read(DOCUMENTS), path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, counts by kind, and a digest of the strict spans."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans.kind", lambda span_kind: span_kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detect.find_personal_data(Snapshot(spark, sf_dir).read(DOCUMENTS)).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(F.filter("spans", lambda span: span["strict"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and minimum edit distance."""
    snapshot = Snapshot(spark, sf_dir)
    return decontamination.find_leaks(
        snapshot.read(DOCUMENTS), snapshot.read(BENCHMARK)
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("item_ids"),
        array_min("leaks.start").alias("first_char"),
        array_max("leaks.end").alias("end_char"),
        array_min("leaks.edits").alias("min_edits"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the 25% `held_out` split."""
    docs = Snapshot(spark, sf_dir).read(DOCUMENTS)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top collocations of 2 to 5 words that occur at least 100 times."""
    phrases = collocations.mine_collocations(Snapshot(spark, sf_dir).read(DOCUMENTS))
    return collocations.top_collocations(
        phrases.drop("n_left", "n_right"), PHRASES_PER_LANGUAGE
    )


def token_shards(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, fetch every document by key, and return its location and checksum."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    docs = Snapshot(spark, sf_dir).read(DOCUMENTS)
    folder = create_temp_folder(spark, "tokens")
    store = write_token_store(docs, path, f"{folder}/store", END_OF_DOCUMENT_ID)
    digest_schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return store.fetch(store.documents).mapInArrow(_digest_ids, digest_schema)


def _digest_ids(batches: Batches) -> Batches:
    for batch in batches:
        counts = list_lengths(batch["ids"]).astype(np.int64)
        ids = np.split(
            items(batch["ids"]).to_numpy().astype("<u4"), np.cumsum(counts)[:-1]
        )
        checksums = np.fromiter(map(zlib.crc32, ids), np.int64, len(counts))
        missing = batch["ids"].is_null().to_numpy(zero_copy_only=False)
        digest_columns = [
            pa.array(column, mask=missing) for column in (counts, checksums)
        ]
        column_names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        yield pa.record_batch(
            [batch["doc_id"], batch["start"], *digest_columns], column_names
        )
