"""Tests for token counting, checked against the `tokenizers` package."""

import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from macroloom.llm.tokens import MergeTable, count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text

FRAGMENTS = [
    *"the The it's I'LL can't unbelievable aaaaaaa 2024 ½ ٣ ... ''".split(),
    *"<|endoftext|> <|startoftext|>".split(),
    *"<|ENDOFTEXT|> <|endof é e\u0301 \u0301 İ ß ΟΔΟΣ Σ".split(" "),
    *"東京 한글 🙂 👩\u200d💻 ﬁ \0 \u200b \ufeff “a” ¿".split(" "),
    *[" "] * 12,
    *"\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_tokenizers_package(spark, name):
    rng = random.Random(14)
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(50)) for _ in range(100)
    ]
    rows = [
        *enumerate([*texts, generate_text(rng, 100_000), "ab" * 50_000]),
        *EDGE_CASE_ROWS,
    ]
    tokenizer = Tokenizer.from_file(str(path))
    assert to_multiset(count_tokens(documents(spark, rows), path)) == to_multiset(
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
    )
    assert count_tokens(documents(spark, []), path).count() == 0


def test_merges_lowest_rank_first_and_breaks_ties_left_to_right():
    vocabulary = {
        symbol: token_id for token_id, symbol in enumerate("a b c aa ab bc abc".split())
    }
    assert (
        MergeTable(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]).count_merges(
            [0, 1, 2]
        )
        == 1
    )
    assert (
        MergeTable(vocabulary, [("a", "a"), ("a", "b")]).count_merges([0, 0, 0, 1]) == 2
    )
    assert MergeTable(vocabulary, []).count_merges([]) == 0


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps({"model": {"type": "BPE", "dropout": 0.1}, "added_tokens": []})
    )
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(documents(spark, []), path)
