"""Shared lines, against a plain version over small documents."""

import random
from collections import defaultdict

from dugout.llm.line_dedup import apply_keeps, line_keeps

WHITE = " \t\n\x0b\x0c\r"


def plain(rows):
    holders = defaultdict(set)
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(WHITE).translate(small)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    return {
        doc_id: "\n".join(x for x in (text or "").split("\n") if gone.get(key(x), doc_id) == doc_id) for doc_id, text in rows
    }


def test_matches_the_plain_version(spark):
    rng = random.Random(3)
    lines = ["A line that many documents hold", "  a line that MANY documents hold\t", "short", "", "É" + "x" * 19, "é" + "x" * 19,
             "y" * 20, "y" * 19, "once more, with feeling and a dot.", "İstanbul is long enough here"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for n in range(200)]
    rows += [(900, None), (901, ""), (902, "\n"), (903, "\n".join(lines * 3000))]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, keep string, n_lines int")
    keeps = line_keeps(docs)
    found = apply_keeps(docs, keeps).collect()
    assert {r.doc_id: r.text for r in found} == plain(rows)
    texts = dict(rows)
    for r in found:
        assert r.keep == "x" and r.n_lines == (texts[r.doc_id] or "").count("\n") + 1
    for r in keeps.collect():
        assert sum(run["count"] for run in r.keep) + r.n_dropped == texts[r.doc_id].count("\n") + 1


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert apply_keeps(docs, line_keeps(docs)).count() == 0
    line = "a line of more than twenty characters"
    docs = spark.createDataFrame([(None, line), (1, line), (2, line)], "doc_id bigint, text string")
    assert [r.text for r in apply_keeps(docs, line_keeps(docs)).collect()] == [line] * 3


def test_repeated_rows_are_one_document(spark):
    line = "a line of more than twenty characters"
    docs = spark.createDataFrame([(1, line), (2, line), (2, line)], "doc_id bigint, text string")
    assert [r.text for r in apply_keeps(docs, line_keeps(docs)).collect()] == [line] * 3
    more = docs.union(spark.createDataFrame([(3, line)], docs.schema))
    assert sorted((r.doc_id, r.text) for r in apply_keeps(more, line_keeps(more)).collect()) == [(1, ""), (2, ""), (2, ""), (3, line)]
