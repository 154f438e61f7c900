"""Near-duplicate groups, against all pairs of small documents."""

import random

import pytest

from dugout.llm import near_dedup
from dugout.llm.components import connected_components


def plain(rows, words):
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets, top = {}, {}
    for doc_id, text in rows:
        w = (text or "").translate(small).encode().split()
        sets[doc_id] = {tuple(w[n : n + words]) for n in range(max(1, len(w) - words + 1))} if w else set()
        top[doc_id] = doc_id

    def root(x):
        while top[x] != x:
            x = top[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                top[high] = low
    return {(d, len(s), root(d), root(d) == d) for d, s in sets.items()}


def edited(rng, words, share):
    return [rng.choice("abcdefgh") + str(rng.randint(0, 999)) if rng.random() < share else w for w in words]


@pytest.mark.parametrize(("words", "part"), [(2, 256), (5, 256), (2, 3)])
def test_groups_match_all_pairs(spark, monkeypatch, words, part):
    monkeypatch.setattr(near_dedup, "PART", part)  # with 3, most groups are cut
    rng = random.Random(words)
    texts = [None, "", " \n", "one", "One", "one two", "ONE  two", "one two three", "a b c d e", "a b c d f", "é É", "É é"]
    for size in (4, 6, 12, 40, 300):
        base = [f"w{rng.randint(0, 5000)}" for _ in range(size)]
        texts += [" ".join(edited(rng, base, share)) for share in (0, 0, 0.01, 0.02, 0.03, 0.04, 0.06, 0.1, 0.3) for _ in range(3)]
    texts.append("long " * 300_000)
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id bigint, text string, node string, size int")
    assert {tuple(r) for r in near_dedup.near_duplicates(docs, words).collect()} == plain(rows, words)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, ""), (5, None)], "doc_id bigint, text string")
    found = sorted(near_dedup.near_duplicates(docs).collect(), key=str)
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {(None, 4, False), (4, 4, True), (None, None, True), (5, 5, True)}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("similarity", [0.5, 0.6, 0.8, 0.95])
def test_pairs_at_the_limit_are_found(spark, similarity):
    rng, rows = random.Random(9), []
    for n in range(0, 600, 2):
        words = [f"{n}-{k}-{rng.random()}" for k in range(200)]
        own = int(200 * (1 - similarity) / (1 + similarity / 10))
        rows += [(n, " ".join(words)), (n + 1, " ".join(words[own:] + [f"new{k}" for k in range(own // 10)]))]
    sets = [set(text.split()) for _, text in rows]
    alike = [len(a & b) / len(a | b) >= similarity for a, b in zip(sets[::2], sets[1::2])]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 1, similarity)
    linked = {r.doc_id for r in found.where("NOT kept").collect()}
    assert linked == {2 * n + 1 for n, ok in enumerate(alike) if ok} and len(linked) in (0, 300)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(7, n) for n in range(200, 260)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {(r.node, r.component) for r in found} == {(n, 100) for n in range(100, 161)} | {(n, 7) for n in (7, *range(200, 260))}
    assert len(found) == 122
