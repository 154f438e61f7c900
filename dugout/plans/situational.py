"""Situational ("clutch") hitting: scoring position, late and close, bases loaded, two outs.

All splits come from one pass over plate appearances with conditional
aggregates.  A split's PA count is 0 when the batter never faced it, while
its hit total is NULL (a filtered sum over no rows), which keeps its
average NULL rather than 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.metrics import (
    _exact_ratio,
    bases_loaded,
    late_and_close,
    rate,
    risp,
    two_outs,
)

SPLITS = {
    "risp": risp,
    "late_close": late_and_close,
    "bases_loaded": bases_loaded,
    "two_out": two_outs,
}


def situational_splits(at_bats: DataFrame) -> DataFrame:
    """Per batter: totals and PA / hit counts in each situation, no thresholds."""
    hit = F.col("is_hit").cast("int")
    aggs = [
        F.count(F.lit(1)).alias("total_pa"),
        F.sum(hit).cast("bigint").alias("total_hits"),
        F.count_if(F.col("result").isin("walk", "hbp")).alias("total_walks"),
    ]
    for name, flag in SPLITS.items():
        cond = flag()
        aggs.append(F.count_if(cond).alias(f"{name}_pa"))
        aggs.append(F.sum(F.when(cond, hit)).cast("bigint").alias(f"{name}_hits"))
    return at_bats.groupBy("batter_id").agg(*aggs)


def clutch_hitting(
    at_bats: DataFrame, min_pa: int = 50, min_risp_pa: int = 10, n: int = 30
) -> DataFrame:
    """Top ``n`` qualifying batters by average with runners in scoring position.

    Overall average excludes walks and hit-by-pitches from its denominator;
    split averages keep them.  ``risp_rank`` ranks (with gaps) by the
    unrounded RISP ratio; ``clutch_delta`` subtracts the rounded averages.
    Ties at the cut are settled by batter id.
    """
    s = situational_splits(at_bats).where(
        (F.col("total_pa") >= min_pa) & (F.col("risp_pa") >= min_risp_pa)
    )
    overall = F.round(_exact_ratio("total_hits", F.col("total_pa") - F.col("total_walks")), 3)
    risp_avg = F.round(_exact_ratio("risp_hits", "risp_pa"), 3)
    ranked = s.withColumns(
        {
            "overall_avg": overall.cast("double"),
            "risp_avg": risp_avg.cast("double"),
            "late_close_avg": rate("late_close_hits", "late_close_pa"),
            "two_out_avg": rate("two_out_hits", "two_out_pa"),
            "bases_loaded_avg": rate("bases_loaded_hits", "bases_loaded_pa"),
            "clutch_delta": (risp_avg - overall).cast("double"),
            # A global rank; the filter below lets Spark keep only the top
            # rows of each partition before the single-partition exchange.
            "risp_rank": F.rank().over(
                Window.orderBy(F.desc_nulls_first(_exact_ratio("risp_hits", "risp_pa")))
            ),
        }
    ).where(F.col("risp_rank") <= n)
    return (
        ranked.select(
            "risp_rank",
            "batter_id",
            "total_pa",
            "overall_avg",
            "risp_pa",
            "risp_avg",
            "late_close_pa",
            "late_close_avg",
            "two_out_pa",
            "two_out_avg",
            "bases_loaded_pa",
            "bases_loaded_avg",
            "clutch_delta",
        )
        .orderBy("risp_rank", "batter_id")
        .limit(n)
    )
