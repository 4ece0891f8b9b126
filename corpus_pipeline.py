"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output and the snapshot directory, and
returns a DataFrame of documents. All stages process text without truncation, pass through null
IDs and extra columns regardless of name, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from macroloom.llm import decontamination, language, mixing, simhash
from macroloom.llm.lines import dedup
from macroloom.llm.queries import SOURCE_WEIGHTS
from macroloom.llm.tables import BENCHMARK, DOCUMENTS
from macroloom.sources.scratch import materialize
from macroloom.sources.tables import Snapshot


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the language profiles learned from the corpus labels.

    Texts that are null, empty or contain no letters are dropped; duplicate rows are kept. A null
    `lang` is filled with the closest language, with ties broken by name. A corpus with no labels
    is returned unchanged.
    """
    return language.keep_known_languages(docs, language.learn_profiles(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines and drop documents that consist only of such lines.

    The first occurrence in ID order is kept, as are lines without words and null or empty texts.
    Rows with the same ID and text are treated as one document and get the same result.
    """
    return dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the lowest ID in each near-duplicate cluster.

    Exact duplicate rows are collapsed into one. Null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the snapshot's benchmark, before or after line deduplication.

    Null and empty texts are kept, and duplicate rows get the same result. An empty benchmark
    drops nothing.
    """
    snapshot = Snapshot(spark, sf_dir)
    benchmark = snapshot.read(BENCHMARK)
    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    if not snapshot.holds(DOCUMENTS):
        return clean_docs
    return decontamination.drop_originally_contaminated(
        clean_docs, snapshot.read(DOCUMENTS), benchmark
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, using each at most twice.

    A null source is treated as its own source, and texts without words are excluded. Duplicate
    rows count as separate documents. A seeded ordering breaks ties in document length.
    """
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materializing each result to shared storage."""
    docs = Snapshot(spark, sf_dir).read(DOCUMENTS)
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
