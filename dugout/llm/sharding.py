"""Stable assignment of documents to shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone: no
ring table, no state.  Appending one shard moves about ``1 / (shards + 1)`` of
the documents, all of them into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Jumps taken before the rare long walks continue on their own.
USUAL_JUMPS = 24
#: Rows numbered together when slots are dealt out.
ROWS_PER_BLOCK = 2000


def _jump(key: Column, state: Column, step: Column, shards: int) -> Column:
    """One jump: the next shard count at which the key would move."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
    onward = F.struct(
        state["at"].alias("before"),
        state["next"].alias("at"),
        F.floor((state["next"] + 1) / draw).cast("bigint").alias("next"),
    )
    return F.when(state["next"] < shards, onward).otherwise(state)


def jump_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` for ``shards`` shards and ``grown_shard`` for one more.

    A null key is a key like any other.  Each jump draws from a hash of key and
    jump number, so growing the number of shards never changes earlier jumps.
    Columns of these names are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    grown, usual = shards + 1, min(shards + 1, USUAL_JUMPS)
    start = F.struct(*(F.lit(v).cast("bigint").alias(n) for n, v in (("before", -1), ("at", -1), ("next", 0))))

    def walk(state: Column, first: int, last: int) -> Column:
        steps = F.sequence(F.lit(first), F.lit(last))
        return F.aggregate(steps, state, lambda s, i: _jump(F.col(key), s, i, grown))

    out = df.withColumn("_walk", walk(start, 1, usual))
    if usual < grown:
        rest = walk(F.col("_walk"), usual + 1, grown)
        out = out.withColumn("_walk", F.when(F.col("_walk.next") < grown, rest).otherwise(F.col("_walk")))
    at, before = F.col("_walk.at"), F.col("_walk.before")
    return out.select(
        *(c for c in df.columns if c not in ("shard", "grown_shard")),
        F.when(at == shards, before).otherwise(at).cast("int").alias("shard"),
        at.cast("int").alias("grown_shard"),
    )


def number_slots(df: DataFrame, key: str, rows: int, shards: int) -> DataFrame:
    """Add ``slot``, the place of each row in its ``shard``, without gaps from 0.

    Rows are numbered in small blocks dealt by a hash of the key; a running sum
    of the block sizes gives each block its first slot.
    """
    blocks = max(1, rows // (shards * ROWS_PER_BLOCK))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(blocks)))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first")
    )
    inside = Window.partitionBy("shard", "_block").orderBy(key, *(c for c in df.columns if c not in (key, "shard")))
    placed = dealt.withColumn("_place", F.row_number().over(inside) - 1)
    return placed.join(firsts, ["shard", "_block"]).select(*df.columns, (F.col("_first") + F.col("_place")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard, slot and size of every document, and its shard if one were appended.

    Returns ``doc_id, size, text_crc32, shard, grown_shard, slot``: size is the
    text's UTF-8 length plus 1, and the checksum tells whether the text that
    reaches a shard is the one that was sent.  A null text counts as empty, and
    repeated rows each get a slot.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return number_slots(jump_shards(sized, "doc_id", shards), "doc_id", docs.count(), shards)
