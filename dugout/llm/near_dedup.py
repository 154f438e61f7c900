"""Near-duplicate documents by bottom-k sketches.

A document is the set of its word shingles, and one hash function orders all
shingles.  The smallest hashes of a set are its sketch.  Documents whose
sketches share a value meet in that value's inverted list; the union of two
sketches, itself a sketch of the union, estimates their similarity; and what
passes is verified on the whole texts.

Documents with equal sets are one node from the start, so a thousand copies
cost as much as one.  Each set enters only the lists of its rarest values.  Lists
with the same nodes are compared once, and large ones part by part, so that no task
holds more than two parts; what leaves a task are links that connect what is
similar there, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import cut_lineage
from dugout.llm.components import connected_components
from dugout.llm.grams import combine, hash_words

#: Hashes in a sketch.
RETAINED = 32
#: Nodes of a group that are compared with as many others at a time.
PART = 256
#: Documents whose ids may be sent to every executor; 8 bytes each.
FEW_DOCUMENTS = 1_000_000


def least_shared(similarity: float) -> int:
    """Values of a full sketch that a pair at the limit has in common, but for one pair in a million."""
    chance, common = 0.0, 0
    while True:
        chance += math.comb(RETAINED, common) * similarity**common * (1 - similarity) ** (RETAINED - common)
        if chance > 1e-6:
            return common
        common += 1


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, A-Z lower-cased."""
    return np.unique(combine(hash_words((text or "").encode().lower()), words).view(np.int64))


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, fingerprint, sketch``; equal sets have equal fingerprints, empty ones none."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([s[:RETAINED] for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "fingerprint", "sketch"])

    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, sketch array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sketch, schema)


def inverted_lists(nodes: DataFrame, shared: float, similarity: float) -> DataFrame:
    """``value, node``: each node under the rarest values of its sketch.

    Of ``n`` values of which two similar nodes share ``m``, the ``n - m + 1`` rarest of
    either hold a common one.  Values that only one node has need no list.
    """
    values = nodes.select("node", F.explode("sketch").alias("value"))
    counts = values.groupBy("value").count().where("count > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "value")))["value"]
    listed = values.join(counts, "value").groupBy("node").agg(rarest_first.alias("values"))
    # Up to this size a similar node's sketch is its whole set, too.
    whole = F.col("size") <= math.floor(RETAINED * similarity)
    common = F.when(whole, F.ceil(F.col("size") * similarity)).otherwise(round(RETAINED * shared)).cast("int")
    left = F.size("values") - common + 1  # values of this node alone come first
    sized = nodes.select("node", "size").join(listed, "node").where(left > 0)
    return sized.select(F.explode(F.slice("values", F.lit(1), left)).alias("value"), "node")


def comparison_cells(lists: DataFrame) -> DataFrame:
    """``cell, part, node``: where nodes that share a list meet, never many at a time.

    One node stands for each list, the same one for lists with the same nodes, and
    all nodes of its lists form a group.  Groups are cut into parts, and every two parts of a group
    share a cell.
    """
    first = lists.groupBy("value").agg(F.min(F.struct(F.xxhash64("node"), "node"))["node"].alias("hub"))
    groups = cut_lineage(lists.join(first, "value").select("hub", "node").distinct())
    sizes = groups.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"), F.count(F.lit(1)).alias("n")).where("n > 1")
    parted = groups.join(sizes, "hub").withColumn("part", F.expr("pmod(xxhash64(node, 1), parts)"))
    met = parted.select("hub", "node", "part", F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
    return met.select(F.xxhash64("hub", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "part", "node")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each cell, from batches sorted by cell."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        starts = [0, *(np.flatnonzero(np.diff(rows.column(0).to_numpy())) + 1).tolist()]
        yield from (rows.slice(x, y - x) for x, y in zip(starts, starts[1:]))
        rest = rows.slice(starts[-1])
    if rest is not None and len(rest):
        yield rest


def likely_pairs(parts: np.ndarray, sizes: np.ndarray, sketches: list[np.ndarray], shared: float, similarity: float) -> np.ndarray:
    """How many values the sketches of each two rows of a cell have in common; 0 where these are too few.

    A union's sketch holds the smallest values of both, so the share of common
    values there estimates the similarity.  Nodes of one part meet in a cell of their own.
    """
    kept = np.array([len(s) for s in sketches])
    values, place, count = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
    column, often = np.cumsum(count > 1) - 1, count[place] > 1
    holds = np.zeros((len(parts), max(1, column[-1] + 1)), np.float32)
    holds[np.repeat(np.arange(len(parts)), kept)[often], column[place[often]]] = 1
    common = holds @ holds.T
    union = np.minimum(RETAINED, kept[:, None] + kept - common)
    alike = np.minimum.outer(sizes, sizes) >= similarity * np.maximum.outer(sizes, sizes)
    apart = (parts[:, None] != parts) | (parts == parts[0]).all()
    return np.triu(common * ((common >= shared * union) & alike & apart), 1)


def verified_links(parts: np.ndarray, nodes: np.ndarray, sets: list[np.ndarray], shared: float, similarity: float) -> list[tuple[int, int]]:
    """Links that join all rows of a cell which similar pairs connect, each verified on the whole sets."""
    likely = likely_pairs(parts, np.array(list(map(len, sets))), [s[:RETAINED] for s in sets], shared, similarity)
    left, right = np.nonzero(likely)
    group, links, percent = np.arange(len(sets)), [], round(100 * similarity)
    for n in np.argsort(-likely[left, right], kind="stable"):
        a, b = left[n], right[n]
        if group[a] != group[b]:  # else other links connect them already
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                links.append((nodes[a], nodes[b]))
                group[group == group[b]] = group[a]
    return links


def link_nodes(nodes: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """``node, component`` of every node that has a similar one."""
    shared = least_shared(similarity) / RETAINED

    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            if len(cell) > 1:
                sketches = cell.column(4)
                split = np.split(sketches.flatten().to_numpy(), np.cumsum(sketches.value_lengths().to_numpy())[:-1])
                pairs = likely_pairs(cell.column(1).to_numpy(), cell.column(3).to_numpy(), split, shared, similarity) > 0
                yield cell.filter(pa.array(pairs.any(0) | pairs.any(1))).select([0, 1, 2])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            sets = [shingle_set(text.as_py(), words) for text in cell.column(3)]
            links = verified_links(cell.column(1).to_numpy(), cell.column(2).to_numpy(), sets, shared, similarity)
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)] or [pa.array([], pa.int64())] * 2, names=["a", "b"])

    def in_cells(rows: DataFrame) -> DataFrame:
        return rows.repartition("cell").sortWithinPartitions("cell")

    cells = comparison_cells(inverted_lists(nodes, shared, similarity)).join(nodes, "node").select("cell", "part", "node", "size", "sketch")
    likely = cut_lineage(in_cells(cells).mapInArrow(with_partner, "cell bigint, part bigint, node bigint"))
    asked = likely.select(F.col("node").alias("doc_id")).distinct()
    if likely.count() <= FEW_DOCUMENTS:  # then the texts of all others stay where they are
        asked = F.broadcast(asked)
    texts = docs.select("doc_id", "text").join(asked, "doc_id", "left_semi")
    compared = likely.join(texts, F.col("node") == F.col("doc_id")).select("cell", "part", "node", "text")
    return connected_components(in_cells(compared).mapInArrow(link, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``similarity`` (in whole percent, 0.5 or more).
    A document with fewer words is one shingle; one without words is linked
    with nothing.  Returns ``doc_id, n_shingles, component_id, kept``, where
    ``component_id`` is the smallest ``doc_id`` that links lead to and ``kept`` marks that
    document.  Rows that share a ``doc_id`` count as one document; a row without
    one joins a group only by an equal set.
    """
    if not 0.5 <= similarity <= 1:
        raise ValueError("similarity must lie between 0.5 and 1")
    sketched = cut_lineage(sketch_documents(docs, words))
    # Empty sets get keys of their own: they are equal but not linked.
    own = F.coalesce("fingerprint", F.concat(F.lit("-"), F.col("doc_id").cast("string")).cast("binary"))
    keyed = sketched.withColumn("_key", own)
    groups = keyed.groupBy("_key").agg(F.min("doc_id").alias("node"))
    nodes = cut_lineage(
        keyed.join(groups, "_key").where("doc_id = node AND n_shingles > 0")
        .select("node", F.col("n_shingles").alias("size"), "sketch").dropDuplicates(["node"])
    )
    found = link_nodes(nodes, docs, words, similarity)
    named = groups.join(found, "node", "left").select("_key", F.coalesce("component", "node").alias("component_id"))
    return keyed.join(named, "_key", "left").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
