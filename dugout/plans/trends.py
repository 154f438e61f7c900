"""Game logs, rolling 15-game form and hot/cold streak detection.

Rolling sums use one window specification per batter ordered by (game
date, game id), so all of them share a single exchange, sort and Window
operator.  The window runs over the per-game log, not over pitches: the
log is aggregated first (map-side combined), and a batter has at most a
couple of games per calendar day, so no window partition can grow beyond
the calendar however large the feed gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.metrics import rate, rate_sum, total_bases


def batter_game_log(at_bats: DataFrame) -> DataFrame:
    """One line per batter per game; walks include hit-by-pitches."""
    r = F.col("result")
    return (
        at_bats.where(F.col("game_date").isNotNull())
        .groupBy("batter_id", "game_id", "game_date")
        .agg(
            F.count(F.lit(1)).alias("pa"),
            F.count_if(F.col("is_hit")).alias("hits"),
            F.count_if(r == "home_run").alias("home_runs"),
            F.count_if(r.isin("walk", "hbp")).alias("walks"),
            F.count_if(r == "strikeout").alias("strikeouts"),
            F.sum(total_bases(r)).cast("bigint").alias("total_bases"),
        )
    )


def rolling_form(game_log: DataFrame, games: int = 15) -> DataFrame:
    """Game log plus ``game_seq`` and trailing sums over the last ``games`` games.

    Games are ordered by date, then game id (doubleheaders keep a stable
    order); frames count games played and run across seasons.
    """
    order = Window.partitionBy("batter_id").orderBy("game_date", "game_id")
    frame = order.rowsBetween(-(games - 1), Window.currentRow)
    sums = {
        "r_hits": "hits",
        "r_pa": "pa",
        "r_walks": "walks",
        "r_tb": "total_bases",
        "r_hr": "home_runs",
        "r_k": "strikeouts",
    }
    cols = {k: F.sum(v).over(frame) for k, v in sums.items()}
    cols["game_seq"] = F.row_number().over(order)
    return game_log.withColumns(cols)


def rolling_trends(at_bats: DataFrame, games: int = 15) -> DataFrame:
    """Each batter's rolling form, per game, once ``games`` games exist.

    Rolling OBP is (hits + walks) / PA with hit-by-pitches among walks;
    AVG and SLG divide by PA minus walks; rates are ratios of the window
    sums, not means of per-game rates.
    """
    r = rolling_form(batter_game_log(at_bats), games).where(F.col("game_seq") >= games)
    h, w, pa = F.col("r_hits"), F.col("r_walks"), F.col("r_pa")
    return r.select(
        "batter_id",
        "game_date",
        F.col("game_seq").cast("int").alias("game_seq"),
        "pa",
        "hits",
        rate("hits", F.col("pa") - F.col("walks")).alias("game_avg"),
        rate(h, pa - w).alias("rolling_avg"),
        rate(h + w, pa).alias("rolling_obp"),
        rate("r_tb", pa - w).alias("rolling_slg"),
        rate_sum(h + w, pa, "r_tb", pa - w).alias("rolling_ops"),
        rate("r_k", pa).alias("rolling_k_rate"),
        F.col("r_hr").cast("bigint").alias("rolling_15g_hr"),
    ).orderBy("batter_id", "game_date", "game_seq")


def hot_cold_streaks(
    at_bats: DataFrame,
    games: int = 15,
    hot_ops: float = 0.900,
    cold_ops: float = 0.550,
    min_streak: int = 3,
) -> DataFrame:
    """Hot and cold stretches from rolling ``games``-game OPS.

    A game is *hot* when the rolling OPS is at least ``hot_ops`` and *cold*
    when it is at most ``cold_ops`` (only once a full window exists).  A
    streak is a maximal run of consecutive games with the same status,
    found with the gaps-and-islands trick (game number minus the number of
    earlier games with that status is constant along a run); runs shorter
    than ``min_streak`` games are left out.  One row per streak: batter,
    kind, first and last game date and sequence number, games, and the
    best (hot) or worst (cold) rolling OPS within it.
    """
    trends = rolling_trends(at_bats, games)
    status = (
        F.when(F.col("rolling_ops") >= hot_ops, "hot")
        .when(F.col("rolling_ops") <= cold_ops, "cold")
    )
    flagged = trends.withColumn("streak_type", status).where(F.col("streak_type").isNotNull())
    by_status = Window.partitionBy("batter_id", "streak_type").orderBy("game_seq")
    islands = flagged.withColumn("_island", F.col("game_seq") - F.row_number().over(by_status))
    return (
        islands.groupBy("batter_id", "streak_type", "_island")
        .agg(
            F.min("game_date").alias("start_date"),
            F.max("game_date").alias("end_date"),
            F.min("game_seq").alias("start_seq"),
            F.max("game_seq").alias("end_seq"),
            F.count(F.lit(1)).alias("games"),
            F.max("rolling_ops").alias("peak_ops"),
            F.min("rolling_ops").alias("low_ops"),
        )
        .where(F.col("games") >= min_streak)
        .select(
            "batter_id",
            "streak_type",
            "start_date",
            "end_date",
            "start_seq",
            "end_seq",
            "games",
            F.when(F.col("streak_type") == "hot", F.col("peak_ops"))
            .otherwise(F.col("low_ops"))
            .alias("extreme_ops"),
        )
        .orderBy("batter_id", "start_seq")
    )
