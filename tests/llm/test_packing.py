"""Token pieces, against whole-text tokenising, and bins without avoidable slack."""

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from dugout.llm.packing import fullest_fill, pack_documents, plan_bins

tokenizers = pytest.importorskip("tokenizers")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_fullest_fill_is_the_best_of_all_choices():
    rng = random.Random(1)
    for _ in range(200):
        pieces = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        room = rng.randint(0, 60)
        counts = {p: pieces.count(p) for p in pieces}
        chosen = fullest_fill(counts, room)
        assert all(n <= counts[size] for size, n in chosen.items())
        sums = {sum(c) for k in range(len(pieces) + 1) for c in combinations(pieces, k)}
        assert sum(size * n for size, n in chosen.items()) == max(s for s in sums if s <= room)


def test_plan_places_every_piece_once():
    rng = random.Random(2)
    histogram = {size: rng.randint(1, 40) for size in rng.sample(range(1, 101), 60)}
    bins, placed = defaultdict(list), defaultdict(int)
    rows = list(plan_bins(histogram, 100).itertuples(index=False))
    later = defaultdict(list)
    for row in rows:
        later[row.size].append(row.first)
    for row in rows:
        end = min([f for f in later[row.size] if f > row.first], default=histogram[row.size])
        for nth in range(end - row.first):
            bins[row.bin + nth // row.each].append((row.offset + nth % row.each * row.size, row.size))
        placed[row.size] += end - row.first
    assert placed == histogram
    for pieces in bins.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= 100
    first_fit = []
    for size in sorted((s for s, n in histogram.items() for _ in range(n)), reverse=True):
        at = next((b for b, room in enumerate(first_fit) if room >= size), None)
        if at is None:
            first_fit.append(100 - size)
        else:
            first_fit[at] -= size
    assert len(bins) <= len(first_fit)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_packed_pieces_hold_the_ids_of_whole_texts(spark):
    rng = random.Random(4)
    parts = ["Hello,", "world", "it's", "I'LL", "é", "é", "H̱", "½", "12ab..", "\x1c", "\x85", " ", "<|endoftext|>", "\n", "\t", "𝒳"]
    texts = [None, "", " ", "word " * 9000] + [" ".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(150)]
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate([*texts, "twice"])] + [(len(texts), "twice", 0)], "doc_id bigint, text string, length int")
    found = pack_documents(docs, TOKENIZER, length=512).collect()
    tokenizer, expected = tokenizers.Tokenizer.from_file(TOKENIZER), []
    for doc_id, text in enumerate([*texts, "twice"]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = [(doc_id, n, at, ids[at : at + 512]) for n, at in enumerate(range(0, len(ids), 512))]
        expected += [(*p[:3], len(p[3]), zlib.crc32(np.array(p[3], "<u4").tobytes())) for p in pieces] * (1 + (text == "twice"))
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    ends = defaultdict(int)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512
    assert len(ends) <= -(-sum(ends.values()) // 512) + 1
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0
