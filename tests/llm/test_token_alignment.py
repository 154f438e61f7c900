"""Token groups and links against a plain walk over the bytes of whole texts."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from dugout.llm import token_alignment
from dugout.llm.token_alignment import align_tokenizers, last_of_group
from dugout.llm.tokens import byte_level_tokens, tokenizer_file

tokenizers = pytest.importorskip("tokenizers")
sentencepiece = pytest.importorskip("sentencepiece")
A_FILE, B_FILE = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
#: Odd texts made up for the test.
TEXTS = [
    None, "", " ", "  ", "\n", "a", "a ", "a  ", " a", "the quick brown fox", "the quick fox", "<s>foo</s> <|endoftext|>", "x;\r\n y",
    "two  words\n\n  and more ", "a▁b", "漢字 かな\u3000 é\u0301", "🙂 🙃", "\x00\x1c x", "unbroken" * 3000, "the the the",
]


def whole_text_alignment(texts):
    """Per text the figures and groups, by comparing every token with every byte it covers."""
    a, b = tokenizers.Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a.encode_special_tokens = True
    a_bytes, found = byte_level_tokens(a), []

    def piece_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        ids = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        parts = [a_bytes[i] for i in ids[0]], [piece_bytes(i) for i in ids[1]]
        if not text or not b"".join(parts[0]) == (" " + text).encode() == b"".join(parts[1]):
            found.append(([], [], 0, [], ""))
            continue
        over = [[n for n, p in enumerate(side) for _ in p] for side in parts]
        links = sorted(set(zip(*over)))
        groups, x, y = [], 0, 0
        ends = [np.cumsum([len(p) for p in side]).tolist() for side in parts]
        for end in sorted(set(ends[0]) & set(ends[1])):
            i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, ids[0][x:i])) + "|" + ",".join(map(str, ids[1][y:j])))
            x, y = i, j
        found.append((*ids, len(groups), [(ids[0][i], ids[1][j]) for i, j in links], sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    highest = Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [
        (len(x), len(y), groups, len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), digest)
        for x, y, groups, links, digest in found
    ]


def test_pointers_reach_the_last_token_of_a_group():
    rng = random.Random(3)
    for _ in range(300):
        size = rng.randint(1, 60)
        a, b = (sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size}) for _ in "ab")
        common = sorted(set(a) & set(b))
        expected = [[a.index(min(c for c in common if c >= end)) for end in side] for side in (a, b)]
        assert [x.tolist() for x in last_of_group(np.array(a), np.array(b))] == expected


@pytest.mark.parametrize("words", [5, 10**6])
def test_odd_texts(spark, monkeypatch, words):
    monkeypatch.setattr(token_alignment, "WORDS_PER_CHUNK", words)
    rows = [(n, t, "x") for n, t in enumerate(TEXTS)] + [(None, "the fox", None), (9, "the quick brown fox", "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, chunk string").repartition(3)
    found = align_tokenizers(docs, A_FILE, B_FILE).collect()
    expected = [(i, *x) for (i, *_), x in zip(rows, whole_text_alignment([t for _, t, _ in rows]))]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rows = docs.select("doc_id", "text").collect()
    expected = [(r.doc_id, *x) for r, x in zip(rows, whole_text_alignment([r.text for r in rows]))]
    assert sorted(map(tuple, align_tokenizers(docs, A_FILE, B_FILE).collect())) == sorted(expected)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert align_tokenizers(docs, A_FILE, B_FILE).collect() == []
