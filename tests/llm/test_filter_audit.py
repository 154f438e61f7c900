"""The filter audit against running every order of the filters on every document."""

import re
from collections import Counter
from itertools import permutations

from dugout.llm import filter_audit
from dugout.llm.filter_audit import audit_filters, outcome, pack, unpack

FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(text, doc_id, others):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = doc_id is not None and any(i is not None and i < doc_id and t == text for i, t in others)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": copy,
    }


def brute_force(rows, labels):
    texts = [(i, t or "") for i, t, _ in rows]
    found, removals = Counter(), Counter()
    parts = {s or "" for *_, s in rows}
    for doc_id, text, source in rows:
        part, fails = source or "", failures(text or "", doc_id, texts)
        good, toxic = (doc_id is not None and any(i == doc_id and x[n] == 1 for i, *x in labels) for n in (0, 1))
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                key = part, "".join(order), step
                removed = fails[letter] and not gone
                found[key, "redundant"] += fails[letter] and gone
                gone |= fails[letter]
                found[key, "kept"] += not gone
                found[key, "removed"] += removed
                found[key, "unique_fails"] += fails[letter] and sum(fails.values()) == 1
                found[key, "good_lost"] += removed and good
                found[key, "toxic_lost"] += removed and toxic
                removals[part, letter] += removed
    keys = [(p, "".join(o), s) for p in parts for o in permutations("ABCDE") for s in range(1, 6)]
    return {k: [*(found[k, f] for f in FIGURES[:-1]), removals[k[0], k[1][k[2] - 1]]] for k in keys}


def test_equals_running_every_order(spark, monkeypatch):
    long = " ".join(f"word{n}" for n in range(60))
    rows = [
        (1, long, "a"), (2, long, "b"), (3, long + " 5%", "a"), (4, "SHORT", "a"), (5, None, None), (6, "", ""), (7, "again " * 70, "b"),
        (8, "again " * 70, "b"), (9, long.upper(), "c"), (10, " \t\n", "c"), (None, long, "c"), (11, long[:-1] + "\xa0x", "a"),
        (12, "AGAIN | " * 70, "a"), (12, "AGAIN | " * 70, "a"), (13, "é" * 40000, None),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (7, 1, 0), (7, 0, 0), (8, None, 1), (None, 1, 1), (99, 1, 1)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, text string, source string, mask int").repartition(3)
    marks = spark.createDataFrame([(*x, "x") for x in labels], "doc_id bigint, quality int, toxic int, source string")
    expected = brute_force(rows, labels)
    for held in (1, 1000):
        monkeypatch.setattr(filter_audit, "PARTS_HELD", held)
        found = audit_filters(docs, marks).collect()
        assert len(found) == len(expected) == 600 * 4
        assert {(r.part, r.filter_order, r.step): [r[f] for f in FIGURES] for r in found} == expected
    assert audit_filters(docs.limit(0), marks).collect() == []
    unlabelled = audit_filters(docs, marks.limit(0)).collect()
    assert len(unlabelled) == 2400 and all(r.good_lost == r.toxic_lost == 0 for r in unlabelled)


def test_fields_hold_large_sums():
    total = sum(pack(outcome(mask)) * (1 << 55) for mask in range(128))
    assert (unpack(total) == sum(outcome(mask).astype(object) for mask in range(128)) * (1 << 55)).all()
