"""Packing tokenised documents into training sequences with little padding.

Bins are filled one after the other by minimum slack: the longest piece left
opens a bin, and a subset-sum table over the lengths still available, one bit
per possible fill, finds the combination that leaves the least room.  The
search needs only how many pieces there are of each length, at most one number
per length, so the driver plans all bins from that histogram.  Executors
then look up each piece's place in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.common import cut_lineage

#: Words whose ids a worker remembers at a time; about 100 bytes each.
REMEMBERED_WORDS = 1_000_000
#: Pieces numbered together when those of one length are counted through.
PIECES_PER_BLOCK = 2000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordIds(dict):
    """Token ids of words, as bytes of little-endian 32-bit numbers, remembered once seen.

    Serves tokenizers that drop white space and never join tokens across it:
    there a text's ids are those of its words, one after the other.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        found = np.array(ids, "<u4").tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found
        return found

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_path: str) -> WordIds:
    return WordIds(tokenizer_path)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int) -> DataFrame:
    """Tokenise each text, close it with ``end_id`` and cut it into pieces of at most ``length`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32``.  A null or empty text
    is the end token alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = word_ids.of_text(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def fullest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with how many of each, that fill ``room`` as far as any choice from ``counts`` can.

    Bit ``f`` of ``reach`` says that fill ``f`` is possible with the lengths seen
    so far.  Longer ones come first, and the search ends at a perfect fill,
    which leaves short pieces for later bins.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left, share = min(counts[size], room // size), 1
        while left and not reach >> room & 1:
            share = min(share, left)
            steps.append((size, share, reach))
            reach |= reach << size * share & mask
            left, share = left - share, share * 2
        if reach >> room & 1:
            break
    fill, chosen = reach.bit_length() - 1, {}
    for size, share, before in reversed(steps):
        if not before >> fill & 1:
            chosen[size] = chosen.get(size, 0) + share
            fill -= size * share
    return chosen


def plan_bins(histogram: dict[int, int], length: int) -> pd.DataFrame:
    """Which pieces go where: runs of pieces of one length that enter equal bins.

    Bins with the same combination are planned at once, as many as the pieces
    last for.  Each such step leaves some length with fewer pieces than one bin
    can hold, so the number of steps depends on ``length`` and not on the data.

    Returns rows of ``size`` (a piece's length), ``first`` (number among the
    pieces of that length, from which on the row holds), ``each`` (such pieces
    per bin), ``bin`` (the first bin) and ``offset`` (place of the first one).
    """
    counts, used, rows, bins = dict(histogram), dict.fromkeys(histogram, 0), [], 0
    for longest in sorted(histogram, reverse=True):
        while longest in counts:
            counts[longest] -= 1
            chosen = fullest_fill({s: n for s, n in counts.items() if n}, length - longest)
            counts[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            times, offset = min(counts[s] // n for s, n in chosen.items()), 0
            for size, each in sorted(chosen.items(), reverse=True):
                rows.append((size, used[size], each, bins, offset))
                used[size] += times * each
                offset += size * each
                counts[size] -= times * each
                if not counts[size]:
                    del counts[size]
            bins += times
    return pd.DataFrame(rows, columns=["size", "first", "each", "bin", "offset"], dtype="int64")


def number_within_length(pieces: DataFrame) -> DataFrame:
    """Add ``nth``, which counts the pieces of each length from 0 without gaps.

    Pieces are numbered in blocks, so that a length most pieces have does not
    meet in one task.
    """
    blocks = max(1, pieces.count() // PIECES_PER_BLOCK)
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "_block").count().select(
        "length", "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first")
    )
    inside = Window.partitionBy("length", "_block").orderBy("doc_id", "piece", "ids_crc32")
    return (
        dealt.withColumn("_place", F.row_number().over(inside) - 1)
        .join(firsts, ["length", "_block"])
        .select(*pieces.columns, (F.col("_first") + F.col("_place")).alias("nth"))
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, length: int = 4096, end_id: int = 1
) -> DataFrame:
    """Place every document in sequences of at most ``length`` tokens.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names; all executors must be able to open it.  Only
    documents longer than a sequence are cut.  Returns ``doc_id, piece, start,
    length, ids_crc32, sequence_id, offset``, where the pieces of a sequence
    follow each other from offset 0 without gaps.  A repeated row is packed as
    often as it occurs; other columns are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_lineage(tokenize_pieces(docs, path, length, end_id))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_bins(histogram, length).sort_values(["size", "first"])
    sizes, firsts, each, bins, offsets = (plan[c].to_numpy() for c in ("size", "first", "each", "bin", "offset"))
    span = max([1, *histogram.values()])
    starts = sizes * span + firsts

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size: pd.Series, nth: pd.Series) -> pd.DataFrame:
        size, nth = size.to_numpy(), nth.to_numpy()
        row = np.searchsorted(starts, size * span + nth, "right") - 1
        turn, slot = np.divmod(nth - firsts[row], each[row])
        return pd.DataFrame({"sequence_id": bins[row] + turn, "offset": offsets[row] + slot * size})

    placed = number_within_length(pieces).withColumn("_at", place("length", "nth"))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")
