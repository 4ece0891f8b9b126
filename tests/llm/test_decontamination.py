"""Test q-gram filtered decontamination against brute-force alignment."""

import random
from functools import cache

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import arrow_udf

from macroloom.llm.decontamination import MatchTolerance, drop_contaminated, find_leaks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    min_substring_edit_distance,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string")
    )


def corrupt_text(rng, text, num_edits):
    """Apply random character edits to produce deliberately corrupted synthetic test text."""
    for _ in range(num_edits):
        offset = rng.randrange(len(text))
        text = (
            text[:offset]
            + rng.choice(["", "z", text[offset] + "q"])
            + text[offset + 1 :]
        )
    return text


@cache
def min_window_edit_distance(item, text, window_size):
    """Return the minimum substring edit distance to `text` over all sliding windows of `item`."""
    text = " ".join(text.split()) + " "
    windows = [
        item[start : start + window_size]
        for start in range(max(len(item) - window_size, 0) + 1)
    ]
    has_exact_match = any(window in text for window in windows)
    return (
        0
        if has_exact_match
        else min(min_substring_edit_distance(window, text) for window in windows)
    )


def reference_leaks(texts, items):
    """Yield (doc_id, item_id, edits) by aligning all 100- and 50-char item windows to each text."""
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            width = min(len(item), 100)
            if (
                edits := min_window_edit_distance(item, text, 100)
            ) <= width * 8 // 100 and edits < width // 10:
                yield doc_id, item_id, edits
            elif (
                len(item) >= 50
                and (edits := min_window_edit_distance(item, text, 50)) <= 2
            ):
                yield doc_id, item_id, edits


def collect_detected_leaks(spark, texts, items):
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    return [
        (row.doc_id, leak.item_id, leak.edits)
        for row in leaks_df.collect()
        for leak in row.leaks
    ]


@pytest.mark.parametrize("block_chars", [2_000_000, 120])
def test_finds_exactly_the_matches_within_edit_tolerance(spark, block_chars):
    rng = random.Random(17)
    items = [generate_text(rng, 40)[:length].strip() for length in (31, 39, 64, 100)]
    texts = [
        " ".join(
            f"{generate_text(rng, n % 5)} {corrupt_text(rng, item, n % 12)} {generate_text(rng, n % 3)}".split()
        )
        for item in items
        for n in range(36)
    ]
    expected = list(reference_leaks(texts, items))
    docs = documents(spark, enumerate(texts))
    result_rows = find_leaks(
        docs, benchmark(spark, enumerate(items)), block_chars=block_chars
    ).collect()
    assert 40 < len(expected) < 120
    leaks = [
        (row.doc_id, leak.item_id, leak.edits)
        for row in result_rows
        for leak in row.leaks
    ]
    assert to_multiset(leaks) == to_multiset(expected)


def test_multiple_blocks_use_single_scan_without_broadcast(spark, monkeypatch):
    rng = random.Random(26)
    rows_read = spark.sparkContext.accumulator(0)

    @arrow_udf("string")
    def count_reads(texts):
        rows_read.add(len(texts))
        return texts

    def collect_scan_count_and_leaks(block_chars):
        rows_read.value = 0
        leaks_df = find_leaks(
            docs, benchmark(spark, enumerate(items)), block_chars=block_chars
        )
        return rows_read.value / len(items), dict(leaks_df.collect())

    items = [*(generate_text(rng, 30) for _ in range(12)), "Lima", "a very short item"]
    docs = documents(spark, enumerate(f"zzz {item}" for item in items))
    docs = docs.withColumn("text", count_reads("text"))
    expected = 1, {n: [(n, 4, 4 + len(item), 0)] for n, item in enumerate(items)}
    assert collect_scan_count_and_leaks(2_000_000) == expected
    monkeypatch.delattr(SparkContext, "broadcast")
    assert collect_scan_count_and_leaks(100) == expected


def test_finds_passage_length_excerpt_at_every_offset(spark):
    rng = random.Random(23)
    item = generate_text(rng, 60)[:160].strip()
    excerpts = [item[start : start + 100] for start in range(len(item) - 99)]
    texts = [f"xx{excerpt}xx" for excerpt in excerpts]
    texts += [
        corrupt_text(rng, excerpt, 5 + n % 12) for n, excerpt in enumerate(excerpts)
    ]
    expected = list(reference_leaks(texts, [item]))
    assert expected[: len(excerpts)] == [(n, 0, 0) for n in range(len(excerpts))]
    assert len(excerpts) + 10 < len(expected) < len(texts) - 10
    assert to_multiset(collect_detected_leaks(spark, texts, [item])) == to_multiset(
        expected
    )


def test_finds_short_near_exact_excerpt_at_every_offset(spark):
    rng = random.Random(25)
    item = generate_text(rng, 60)[:105].strip()
    excerpts = [item[start : start + 50] for start in range(len(item) - 49)]
    texts = [f"xx{excerpt}xx" for excerpt in excerpts]
    texts += [
        corrupt_text(rng, excerpt, 1 + n % 5) for n, excerpt in enumerate(excerpts)
    ]
    expected = list(reference_leaks(texts, [item]))
    assert expected[: len(excerpts)] == [(n, 0, 0) for n in range(len(excerpts))]
    assert len(excerpts) + 10 < len(expected) < len(texts) - 10
    assert to_multiset(
        collect_detected_leaks(spark, [*texts, generate_text(rng, 100_000)], [item])
    ) == to_multiset(expected)


def test_finds_passages_across_chunk_boundaries_of_long_item(spark):
    item = generate_text(random.Random(24), 800)
    # Deliberately corrupted synthetic text: every twelfth character is replaced.
    texts = [
        "xx"
        + "".join(
            "z" if n % 12 == 8 else c for n, c in enumerate(item[offset : offset + 100])
        )
        + "xx"
        for offset in [*range(3980, 4200), len(item) - 100]
    ]
    assert to_multiset(collect_detected_leaks(spark, texts, [item])) == to_multiset(
        (n, 0, 8) for n in range(len(texts))
    )


def test_handles_case_punctuation_truncation_and_edge_case_rows(spark):
    rng = random.Random(18)
    item = "Émile " + generate_text(rng, 70, "ba di fu go pe")
    filler = generate_text(rng, 200_000)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "a very short item"),
        (None, "a" * 200),
    ]
    rows = [
        (1, f"🙂 {item} and so on"),
        (2, item.upper().replace(" ", "!!\n ")),
        (3, item[130:290]),
        (4, f"{filler} {item}"),
        (5, "a" * 30_000),
        (6, item[:60]),
        (7, item[60:120]),
        (8, "a very short item"),
        (9, item[60:100]),
        (None, item),
        (9006, item),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    result_rows = find_leaks(docs, benchmark(spark, items)).collect()
    assert to_multiset(
        (row.doc_id, leak.item_id) for row in result_rows for leak in row.leaks
    ) == to_multiset(
        [
            (1, 1),
            (2, 1),
            (3, 1),
            (4, 1),
            (5, None),
            (6, 1),
            (7, 1),
            (8, 4),
            (None, 1),
            (9006, 1),
        ]
    )
    assert dict(result_rows)[1] == [(1, 2, 2 + len(item), 0)]
    assert len(result_rows) == len(rows + EDGE_CASE_ROWS)
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert clean_df.columns == docs.columns and to_multiset(
        clean_df, "doc_id", "text"
    ) == to_multiset(rows[8:9] + EDGE_CASE_ROWS)


def test_finds_short_items_quoted_in_full(spark):
    items = [
        "What is the capital of Peru?",
        "秘鲁的首都是哪里？",
        "Lima",
        "x",
        "rat race ends",
    ]
    texts = [
        "Quiz: what is the capital of Peru? Nobody knew.",
        "What is the capitol of Peru",
        "老师问秘鲁的首都是哪里呢",
        "LIMA",
        "the climate of Lima, limae and x-rays",
        "the climate, an axe and a brat race endspiel",
        "What is the capital of Chile? 智利的首都是哪里？",
        "so the rat race ends",
    ]
    expected = [
        (0, 0, 0),
        (1, 0, 1),
        (2, 1, 0),
        (3, 2, 0),
        (4, 2, 0),
        (4, 3, 0),
        (7, 4, 0),
    ]
    assert to_multiset(collect_detected_leaks(spark, texts, items)) == to_multiset(
        expected
    )


def test_short_items_match_only_on_word_boundaries(spark):
    rng = random.Random(27)
    items = [
        item
        for n in range(60)
        if len(item := generate_text(rng, n % 4 + 1, "a b")) < 20
    ]
    texts = [generate_text(rng, 6, "a b") for _ in range(200)]
    expected = [
        (doc_id, item_id, 0)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if f" {item} " in f" {text} "
    ]
    assert to_multiset(
        collect_detected_leaks(spark, texts, [*items, generate_text(rng, 40)])
    ) == to_multiset(expected)


def test_handles_empty_inputs_and_rejects_invalid_tolerance(spark):
    clean_df = drop_contaminated(documents(spark, EDGE_CASE_ROWS), benchmark(spark, []))
    assert to_multiset(clean_df, "doc_id", "text") == to_multiset(EDGE_CASE_ROWS)
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "word " * 20)])).count()
        == 0
    )
    with pytest.raises(ValueError, match="edit_rate"):
        MatchTolerance(edit_rate=0.2)
