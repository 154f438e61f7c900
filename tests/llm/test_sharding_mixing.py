"""Shards and mixes keep their promises on small tables built here."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dugout.llm.mixing import mix_sources, source_targets
from dugout.llm.sharding import jump_shards, shard_documents

DOCS = "doc_id bigint, text string, shard string, slot int"


def test_shards_hold_gapless_slots_and_grow_only_into_the_new_one(spark):
    texts = [None, "", "é" * 3, "same", "same", "x" * 100_000]
    rows = [(n, texts[n % len(texts)], "other", 7) for n in range(5000)]
    found = shard_documents(spark.createDataFrame(rows, DOCS), shards=8).collect()
    slots = defaultdict(list)
    for row in found:
        text = (texts[row.doc_id % len(texts)] or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert row.grown_shard in (row.shard, 8)
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.2 * 5000 / 8
    assert 0.8 * 5000 / 9 < sum(row.grown_shard == 8 for row in found) < 1.2 * 5000 / 9


def test_long_jump_walks_agree_with_adding_shards_one_by_one(spark):
    keys = spark.range(500)
    before = {r.id: r.grown_shard for r in jump_shards(keys, "id", 99).collect()}
    after = {r.id: r.shard for r in jump_shards(keys, "id", 100).collect()}
    assert before == after
    assert len(set(after.values())) > 90


def test_sharding_of_no_rows_repeated_rows_and_null_keys(spark):
    assert shard_documents(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(1, "a", None, 0)] * 3 + [(None, "a", None, 0)] * 2
    found = shard_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len({(r.shard, r.slot) for r in found}) == 5


def water_level(sizes, weights, share, most):
    """Targets by handing the excess round until none is left."""
    targets, free, rest = {}, dict(zip(sizes, weights)), share * sum(sizes.values())
    while free:
        unit = rest / sum(free.values())
        full = [s for s in free if unit * free[s] > most * sizes[s]]
        if not full:
            return targets | {s: unit * w for s, w in free.items()}
        for s in full:
            targets[s] = most * sizes[s]
            rest -= targets[s]
            del free[s]
    return targets


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "é": 90, None: 400}, {"a": 5}, {"a": 0, "b": 7, "c": 1, "d": 1000}])
def test_targets_stop_at_the_most_and_share_the_excess(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    found = {r.source: r.target for r in source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    assert found == pytest.approx(water_level(sizes, [3, 1, 2, 3], 1.5, 2.0))


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rows = [(n, " ".join(["w"] * (n % 50)), ["big", "mid", None][min(2, n % 9)], n) for n in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copies bigint")
    found = mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    for row in found:
        assert row.size == row.doc_id % 50 and row.taken in (0, row.size, 2 * row.size)
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert all(abs(taken[s] - target[s]) <= 25 for s in target)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_extra_copies_go_to_the_best_ranked(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('w ', int(pow(id % 40, 2))) AS text", "if(id % 4 = 0, 'a', 'b') AS source")
    draws = docs.select("doc_id", ((F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(17)), 11) + 0.5) / float(1 << 53)).alias("draw"))
    draws = dict(map(tuple, draws.collect()))
    found = mix_sources(docs).collect()
    for source in "ab":
        rows = [r for r in found if r.source == source]
        certain, chance = divmod(rows[0].target / rows[0].source_size, 1)
        odds = lambda r: draws[r.doc_id] / (1 - draws[r.doc_id]) / (r.size + 1) ** 0.5
        left = rows[0].target - certain * rows[0].source_size
        for r in sorted(rows, key=odds):
            assert r.copies == certain + (chance > 0 and r.size / 2 <= left) or r.size == 0
            left -= r.size


def test_mix_of_nothing_and_of_empty_texts(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id bigint, text string, source string")
    assert [r.taken for r in mix_sources(docs).collect()] == [0, 0]
    assert mix_sources(docs.where(F.lit(False))).count() == 0
