"""Token counts against the tokenizer's own encoding of whole texts."""

import os
import random
import sys
import unicodedata

import pytest

from dugout.llm.token_counts import WordCounts, count_tokens, whole_tokens
from dugout.llm.tokens import tokenizer_file

tokenizers = pytest.importorskip("tokenizers")
FILE = tokenizer_file("byte_bpe_50k.json")
#: Odd texts made up for the test.
TEXTS = [
    None, "", " ", "\n\n", "a", "  two  spaces ", "it's we'll 'tis", "tab\there\r\nnext", "x" * 5000, "é\x85ü\xa0ß\u3000漢字",
    "end<|endoftext|> of <|endoftext|>\n text <|endoftext", "1234 56,78 %$# \x1c!\x1d \x00", "!\x1c\x1c!", "🙂🙃 👩\u200d👩\u200d👧 e\u0301",
]


@pytest.fixture(scope="module")
def library():
    found = tokenizers.Tokenizer.from_file(FILE)
    return lambda text: len(found.encode(text or "", add_special_tokens=False).ids)


def test_whole_tokens_encode_as_one(library):
    whole = whole_tokens(FILE)
    assert len(whole) > 40_000
    assert all(library(s) == 1 for s in whole[::50])


def test_random_texts_equal_the_library(library):
    rng = random.Random(5)
    white = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace() or unicodedata.category(chr(c)) in ("Zs", "Zl", "Zp")]
    signs = [*white, *" \n ", "a", "The", "ing", "7", "'s", "!", "<|endoftext|>", "\u0558", "\u200b", "é", "\ufeff"]
    counts = WordCounts(FILE, whole_tokens(FILE))
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(1, 12)))
        assert counts.of_text(text) == library(text), repr(text)


def test_table(spark, library):
    rows = [(n, text, "other") for n, text in enumerate(TEXTS)] + [(None, "no id", None), (3, "\n\n", "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    found = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, FILE, limit=20).collect()}
    assert found == {(i, len((t or "").encode()), library(t), library(t) > 20) for i, t, _ in rows}
    assert count_tokens(docs.limit(0), FILE).collect() == []


def test_documents(spark, data_root, library):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = count_tokens(docs, FILE).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: library(t) for i, t in texts.items()}
