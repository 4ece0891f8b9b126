"""Integration tests that run the corpus pipeline stages in order."""

import random

import pytest

import corpus_pipeline
from macroloom.llm.tables import DOCUMENTS
from macroloom.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text


@pytest.fixture(scope="module")
def item():
    return generate_text(random.Random(20), 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, item):
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    benchmark_df = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark_df.write.parquet(str(snapshot_dir / "benchmark.parquet"))
    spark.createDataFrame([], DOCUMENTS.ddl).write.parquet(
        str(snapshot_dir / "documents.parquet")
    )
    return str(snapshot_dir)


def test_each_stage_removes_only_expected_documents(spark, folder, item):
    rng = random.Random(21)
    clean_texts = [
        f"{generate_text(rng, 40)}\n{generate_text(rng, 40)}" for _ in range(20)
    ] + [generate_text(rng, 100_000)]
    injected_texts = {
        101: "שלום עולם",
        102: clean_texts[0],
        103: f"{clean_texts[1].splitlines()[0]}\n{generate_text(rng, 40)}",
        # Line deduplication misses this copy because its line breaks differ; SimHash detects it.
        104: clean_texts[2].replace("\n", " "),
        105: f"{generate_text(rng, 40)} {item}",
    }
    rows = [
        (doc_id, text, "xx", f"src{doc_id % 3}")
        for doc_id, text in enumerate(clean_texts)
    ]
    rows += [*injected_texts.items(), *((*row, "yy") for row in EDGE_CASE_ROWS)]
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    removed_ids_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder), name)
        assert output_df.dtypes == docs_df.dtypes
        assert output_df.filter("n_chars != length(text)").isEmpty()
        removed_ids_by_stage[name] = {
            doc_id
            for (doc_id,) in to_multiset(docs_df, "doc_id")
            - to_multiset(output_df, "doc_id")
        }
        docs_df = output_df
    assert removed_ids_by_stage == {
        "language_id": {101, 9001, 9002, 9003, 9004, None},
        "line_dedup": {102},
        "simhash_near_dedup": {104, 9005},
        "benchmark_decontamination": {105},
    }
    assert (
        docs_df.filter("doc_id = 103").first().text
        == injected_texts[103].splitlines()[1]
    )

    mixed_rows = to_multiset(
        corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, folder)
    )
    assert (
        mixed_rows.keys() <= to_multiset(docs_df).keys()
        and max(mixed_rows.values()) == 2
    )


@pytest.mark.parametrize("last_chars", [56, 12])
def test_contamination_is_detected_after_line_dedup_removes_middle_lines(
    spark, tmp_path, last_chars
):
    rng = random.Random(26)
    first = generate_text(rng, 5)
    middle = generate_text(rng, 30)
    last = generate_text(rng, 30)[:last_chars].strip()
    benchmark_text = f"{first}\n{middle}\n{last}"
    texts = [
        f"{generate_text(rng, 40)} {benchmark_text} {generate_text(rng, 40)}"
        for _ in range(2)
    ]
    texts += [generate_text(rng, 80) for _ in range(10)]
    rows = [
        (doc_id, text, "xx", "src0", len(text)) for doc_id, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS.ddl)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    stage_outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        stage_outputs[name] = dict(docs_df["doc_id", "text"].collect())
    assert f"{first}\n{last}" in stage_outputs["simhash_near_dedup"][1]
    assert stage_outputs["benchmark_decontamination"].keys() == set(range(2, 12))
    assert stage_outputs["source_mixing"] and stage_outputs[
        "source_mixing"
    ].keys() <= set(range(2, 12))


def test_language_stage_leaves_unlabelled_corpus_unchanged(spark, folder, caplog):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert to_multiset(
        corpus_pipeline.keep_known_languages(spark, docs_df, folder)
    ) == to_multiset(docs_df)
    assert "no language was learned" in caplog.text


def test_pipeline_handles_empty_corpus(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == list(DOCUMENTS.columns) and result_df.isEmpty()
