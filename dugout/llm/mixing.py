"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target size.  A document first gets its certain whole
copies, as many as fit into the source's expected copies per document.  The
fraction left over gives the odds of one copy more, which grow with the document's
length: documents are ranked by their random odds divided by their inclusion odds,
and the best ranked ones get that copy until the source's target is met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.common import WORD, cut_lineage

#: Parts into which each source's ranking is cut, so that no task ranks a whole source.
RANK_PARTS = 1 << 14


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources take the weights in turn, in code-point order with null last.  They
    share ``share`` times the total size by weight; none gets more than
    ``most`` times its own size, and what it can't take goes to the others.
    """
    if not 0 <= share <= most or not weights or min(weights) <= 0:
        raise ValueError("weights must be positive and share between 0 and most")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("_most", F.col("source_size") * most)
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
    )
    # Raise a common level: a source is full once level * weight reaches its most.
    order = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    total = F.sum("source_size").over(whole) * share
    filled = F.coalesce(F.sum("_most").over(before), F.lit(0.0)) + F.col("_full_at") * F.sum("_weight").over(onward)
    levelled = sources.withColumn("_total", total).withColumn("_full", filled < F.col("_total"))
    rest = F.col("_total") - F.sum(F.when(F.col("_full"), F.col("_most")).otherwise(0.0)).over(whole)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(whole)
    return levelled.select(
        "source",
        "source_size",
        F.when(F.col("_full"), F.col("_most"))
        .otherwise(F.least("_most", rest * F.col("_weight") / F.nullif(open_weight, F.lit(0.0))))
        .alias("target"),
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, taken, source, copies``; size
    counts words and ``taken`` is ``size * copies``.  Documents are taken whole,
    so a source misses its target by half a document at most.  Beyond their certain
    copies, documents are preferred by the square root of their size.  The random
    numbers are hashes of ``doc_id`` and ``seed``: reruns agree.  A null text
    has no words, documents without a source form one of their own, and an
    empty table gives an empty result.  Repeated rows count each by itself.  Other
    columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = cut_lineage(docs.select("doc_id", "source", size.alias("size")))
    targets = source_targets(sized, weights, share, most).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.col("_rate") - F.col("_certain")
    length = F.sqrt(F.col("size") + 1.0)  # only the ratios between documents of a source matter
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    ranked = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_rate", rate)
        .withColumn("_certain", F.floor("_rate"))
        .withColumn("_chance", chance)
        .withColumn("_draw", draw)
        # Random odds by inclusion odds, mapped from 0..infinity to 0..1 in the same order.
        .withColumn("_odds", F.col("_draw") * (1 - F.col("_chance")))
        .withColumn("_rank", F.col("_odds") / (F.col("_odds") + F.col("_chance") * length * (1 - F.col("_draw"))))
        .withColumn("_part", F.floor(F.col("_rank") * RANK_PARTS))
    )
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    key = F.struct(F.col("source"))
    firsts = (
        ranked.groupBy(key.alias("_key"), "_part").agg(F.sum("size").alias("_words"))
        .select("_key", "_part", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_first"))
    )
    inside = Window.partitionBy("_key", "_part").orderBy("_rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.col("target") - F.col("_certain") * F.col("source_size")
    before = F.col("_first") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    extra = (F.col("_chance") > 0) & (F.col("_before") + F.col("size") / 2 <= wanted)
    return (
        ranked.withColumn("_key", key)
        .join(firsts, ["_key", "_part"])
        .withColumn("_before", before)
        .withColumn("copies", F.col("_certain") + extra.cast("bigint"))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
    )
