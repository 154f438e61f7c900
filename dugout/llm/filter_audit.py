"""What each filter of a cleaning chain removes, in every order the filters can have.

A document's outcome depends only on which filters it fails.  For each such
mask one wide integer holds the document's part in all results: a 64-bit field
for every order, step and figure.  Adding up the integers of a part's documents
adds up all fields at once, and no field can overflow into the next below
2^64 documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import cut_lineage

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: Figures of a step, in the order of their fields.
FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
GOOD, TOXIC = 1 << len(FILTERS), 2 << len(FILTERS)
FIELDS = len(ORDERS) * len(FILTERS) * len(FIGURES)
#: Parts whose sums a task holds at a time; about 30 kB each.
PARTS_HELD = 1000
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
PARTIAL = "part string, total binary"


def outcome(mask: int) -> np.ndarray:
    """What one document adds to each figure of each step of each order, given its failed filters and labels."""
    fails = [mask >> n & 1 for n in range(len(FILTERS))]
    found = np.zeros((len(ORDERS), len(FILTERS), len(FIGURES)), "<u8")
    for order, steps in zip(ORDERS, found):
        gone = 0
        for letter, step in zip(order, steps):
            failed = fails[FILTERS.index(letter)]
            removed = failed and not gone
            redundant, gone = failed and gone, gone or failed
            lost_good, lost_toxic = removed and mask & GOOD > 0, removed and mask & TOXIC > 0
            step[:] = not gone, removed, redundant, failed and sum(fails) == 1, lost_good, lost_toxic
    return found


def pack(figures: np.ndarray) -> int:
    return int.from_bytes(figures.astype("<u8").tobytes(), "little")


def unpack(total: int) -> np.ndarray:
    return np.frombuffer(total.to_bytes(8 * FIELDS, "little"), "<u8").reshape(len(ORDERS), len(FILTERS), len(FIGURES))


def own_failures(text: str) -> int:
    """The filters A to D that a text fails by itself, as a mask."""
    raw = text.encode()
    words = raw.split()  # bytes are split at ASCII white space alone
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * capitals > 5 * len(text)) << 2
        | (len(raw) > len(raw.translate(None, SYMBOLS))) << 3
    )


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, mask``: the filters that each document fails, ``E`` for copies of an earlier text included."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(2)]
            columns = [
                batch.column(0),
                batch.column(1),
                pa.array([own_failures(t) for t in texts], pa.int32()),
                pa.array([blake2b(t.encode(), digest_size=16).digest() for t in texts], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "mask", "digest"])

    empty = F.lit("")
    source = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.col("source").cast("string"), empty), F.coalesce("text", empty)
    )
    measured = cut_lineage(source.mapInArrow(measure, "doc_id bigint, part string, mask int, digest binary"))
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    return measured.join(firsts.select("digest", "first"), "digest", "left").select(
        "doc_id", "part", F.col("mask").bitwiseOR(F.shiftleft(copy, 4)).alias("mask")
    )


def _sum_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed integers of each part that a task meets."""
    wide: dict[int, int] = {}
    totals: dict[str, int] = {}
    for batch in batches:
        for part, mask in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if mask not in wide:
                wide[mask] = pack(outcome(mask))
            if part not in totals and len(totals) >= PARTS_HELD:
                yield _partial(totals)
                totals = {}
            totals[part] = totals.get(part, 0) + wide[mask]
    yield _partial(totals)


def _partial(totals: dict[str, int]) -> pa.RecordBatch:
    sums = [t.to_bytes(8 * FIELDS, "little") for t in totals.values()]
    return pa.RecordBatch.from_arrays([pa.array(totals, pa.string()), pa.array(sums, pa.binary())], names=["part", "total"])


def _unpack_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All steps of each part, from sums sorted by part."""
    last, total = None, 0
    for batch in batches:
        for part, partial in zip(batch.column(0).to_pylist(), batch.column(1)):
            if part != last and last is not None:
                yield _steps(last, total)
                total = 0
            last, total = part, total + int.from_bytes(partial.as_py(), "little")
    if last is not None:
        yield _steps(last, total)


def _steps(part: str, total: int) -> pa.RecordBatch:
    figures = unpack(total).astype(np.int64)
    letters = np.array([list(order) for order in ORDERS])
    removed = figures[:, :, FIGURES.index("removed")]
    shapley = np.zeros(letters.shape, np.int64)
    for letter in FILTERS:
        shapley[letters == letter] = removed[letters == letter].sum()
    steps = len(FILTERS)
    columns = {
        "part": pa.array([part] * shapley.size, pa.string()),
        "filter_order": pa.array(np.repeat(ORDERS, steps), pa.string()),
        "step": pa.array(np.tile(np.arange(1, steps + 1), len(ORDERS)), pa.int32()),
        **{name: pa.array(figures[:, :, n].ravel()) for n, name in enumerate(FIGURES)},
        "shapley": pa.array(shapley.ravel()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How five filters interact on ``docs``, for each source and each order of the filters.

    A document fails A with under 50 words, B if under 65% of its words are
    distinct, C if over 5% of its characters are A to Z, D if it holds one of
    ``#$%&*|``, and E if a document with a smaller ``doc_id`` has the same text.

    Returns one row per ``part`` (source), ``filter_order`` and ``step``, zeros
    included, with the number of documents ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing its filter but removed before), ``unique_fails``
    (failing this filter alone), ``good_lost`` and ``toxic_lost`` (removed ones that
    ``labels`` calls of good quality or toxic), and ``shapley``, the filter's
    removals added up over all orders.

    A null source is the empty one, a null text an empty text.  Repeated rows
    count one by one, and are no copies of each other; a row without an id has no
    label and is no copy.  Labels repeated for a document hold if any of them
    does.  Without documents there are no rows.
    """
    judged = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        (F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)) + F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0))).alias("label")
    )
    masks = failed_filters(docs).join(judged, "doc_id", "left")
    partial = masks.select("part", F.col("mask") + F.coalesce("label", F.lit(0))).mapInArrow(_sum_masks, PARTIAL)
    figures = ", ".join(f"{name} bigint" for name in [*FIGURES, "shapley"])
    return (
        partial.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_unpack_sums, f"part string, filter_order string, step int, {figures}")
    )
