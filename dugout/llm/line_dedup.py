"""Removing lines that many documents share, such as menus, notices and licences.

Only fingerprints of lines travel through the shuffles.  They are partitioned
by range and sorted by document, so that the first row of each fingerprint
names the document that keeps the line.  The outcome is a run-length coded
bitmap of the lines each document keeps; texts stay where they are until the
bitmaps are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.common import ascii_lower, cut_lineage

#: Groups into which the holders of one line are counted before its rows meet.
HOLDER_GROUPS = 64
WHITE = " \t\n\x0b\x0c\r"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _line_key(line: Column, min_chars: int) -> Column:
    """Fingerprint of a line without outer white space and upper case; null if it is short."""
    bare = F.btrim(line, F.lit(WHITE))
    # Plain ASCII takes the fast path; elsewhere only A-Z may change.
    small = F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(ascii_lower(bare))
    return F.when(F.length(bare) >= min_chars, F.md5(small.cast("binary")))


def line_keeps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The lines that remain of each document that loses some.

    A line of at least ``min_chars`` characters found in at least ``min_docs``
    documents stays only in the one with the largest ``doc_id``, there as often
    as it occurs.  Returns ``doc_id, n_dropped, keep``; ``keep`` lists the runs of
    kept lines as ``first`` (from 0) and ``count``.  Documents that lose nothing
    have no row.  A null or empty text is one short line, and rows without a
    ``doc_id`` neither lose lines nor count as holders.  Repeated rows are one
    document.
    """
    keys = F.transform(_lines("text"), lambda line: _line_key(line, min_chars))
    keyed = cut_lineage(docs.where("doc_id IS NOT NULL").select("doc_id", keys.alias("keys")))

    holders = (
        keyed.select("doc_id", F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL")
        .withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(HOLDER_GROUPS)))
        .repartition("key", "_group")  # serves both steps: a repeated document counts once
        .distinct()
        .groupBy("key", "_group")
        .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))
    )
    same = Window.partitionBy("key")
    shared = (
        holders.repartitionByRange("key")
        .withColumn("_nth", F.row_number().over(same.orderBy(F.desc("last"))))
        .withColumn("_docs", F.sum("n").over(same.orderBy(F.desc("last")).rowsBetween(0, Window.unboundedFollowing)))
        .where((F.col("_nth") == 1) & (F.col("_docs") >= min_docs))
        .select("key", "last")
    )
    dropped = (
        keyed.select("doc_id", F.size("keys").alias("n_lines"), F.posexplode("keys").alias("at", "key"))
        .join(shared, "key")
        .where(F.col("doc_id") != F.col("last"))
        .groupBy("doc_id")
        .agg(F.max("n_lines").alias("n_lines"), F.sort_array(F.collect_set("at")).alias("gaps"))
    )
    starts = F.concat(F.array(F.lit(0)), F.transform("gaps", lambda at: at + 1))
    ends = F.concat("gaps", F.array("n_lines"))
    runs = F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("first"), (b - a).alias("count")))
    return dropped.select(
        "doc_id", F.size("gaps").alias("n_dropped"), F.filter(runs, lambda run: run["count"] > 0).alias("keep")
    )


def apply_keeps(docs: DataFrame, keeps: DataFrame) -> DataFrame:
    """``docs`` with only the kept lines in ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A document that loses every line stays, with an empty text.
    """
    rows = docs.select(F.struct("*").alias("row"))  # so that no column of theirs can clash with new ones
    lines = _lines("row.text")
    kept = F.flatten(F.transform("keep", lambda run: F.slice(lines, run["first"] + 1, run["count"])))
    text = F.when(F.col("keep").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return rows.join(keeps, F.col("row.doc_id") == F.col("doc_id"), "left").select(
        *others,
        text.alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
    )
