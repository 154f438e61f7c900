"""Pitch-level effectiveness reports: matchups, zones, arsenals, profiles, mixes.

These aggregate cleaned pitch rows (repeats included) with counting
aggregates only, so each is a single partial + final hash aggregation.  The
feed's busiest pitcher throws about a tenth of all pitches; map-side
combining collapses his rows to one partial row per task before the
shuffle, so no reducer sees his raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.metrics import (
    is_called_strike,
    is_hit_label,
    is_home_run_label,
    is_in_play,
    is_swinging_strike,
    mean_places,
    rate,
)


def _mean_parts(col: str, prefix: str, where=None):
    c = F.col(col) if where is None else F.when(where, F.col(col))
    return [F.sum(c).alias(f"_{prefix}_sum"), F.count(c).alias(f"_{prefix}_n")]


def _mean(prefix: str):
    return mean_places(F.col(f"_{prefix}_sum"), F.col(f"_{prefix}_n"), 1)


def pitch_outcome_counts(pitches: DataFrame, keys: Sequence[str], min_pitches: int = 0) -> DataFrame:
    """Per ``keys``: pitches and the swinging, called, in-play, hit and home-run counts,
    plus sums for velocity, exit velocity and launch angle means."""
    out = pitches.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pitches_thrown"),
        F.count_if(is_swinging_strike()).alias("_swinging"),
        F.count_if(is_called_strike()).alias("_called"),
        F.count_if(is_in_play()).alias("balls_in_play"),
        F.count_if(is_hit_label()).alias("hits_allowed"),
        F.count_if(is_home_run_label()).alias("home_runs_allowed"),
        *_mean_parts("velocity_mph", "velo"),
        *_mean_parts("exit_velocity", "exit"),
        *_mean_parts("launch_angle", "angle"),
    )
    if min_pitches:
        out = out.where(F.col("pitches_thrown") >= min_pitches)
    return out


def pitcher_batter_matchups(pitches: DataFrame, min_pitches: int = 3) -> DataFrame:
    """Pitch effectiveness per pitcher, batter and pitch type with at least ``min_pitches``.

    Whiff rate divides swinging strikes by all pitches thrown; the strike
    rate adds swinging and called strikes only; BABIP counts home runs as
    hits on balls in play.
    """
    c = pitch_outcome_counts(
        pitches.where(F.col("pitch_type").isNotNull()),
        ["pitcher_id", "batter_id", "pitch_type"],
        min_pitches,
    )
    n = F.col("pitches_thrown")
    return c.select(
        "pitcher_id",
        "batter_id",
        "pitch_type",
        "pitches_thrown",
        _mean("velo").alias("avg_velocity"),
        rate("_swinging", n).alias("whiff_rate"),
        rate("_called", n).alias("called_strike_rate"),
        rate(F.col("_swinging") + F.col("_called"), n).alias("total_strike_rate"),
        "balls_in_play",
        "hits_allowed",
        rate("hits_allowed", "balls_in_play").alias("babip_allowed"),
        "home_runs_allowed",
        _mean("exit").alias("avg_exit_velo_allowed"),
        _mean("angle").alias("avg_launch_angle"),
    ).orderBy("pitcher_id", "batter_id", F.desc("pitches_thrown"), "pitch_type")


def zone_matchups(pitches: DataFrame, min_pitches: int = 3) -> DataFrame:
    """Matchup counts per pitcher, batter, pitch type and strike-zone cell, for heat maps."""
    c = pitch_outcome_counts(
        pitches.where(F.col("pitch_type").isNotNull() & F.col("zone").isNotNull()),
        ["pitcher_id", "batter_id", "pitch_type", "zone"],
        min_pitches,
    )
    n = F.col("pitches_thrown")
    return c.select(
        "pitcher_id",
        "batter_id",
        "pitch_type",
        "zone",
        "pitches_thrown",
        rate("_swinging", n).alias("whiff_rate"),
        rate("_called", n).alias("called_strike_rate"),
        "balls_in_play",
        "hits_allowed",
        rate("hits_allowed", "balls_in_play").alias("babip_allowed"),
    )


def batter_pitch_type_profile(pitches: DataFrame) -> DataFrame:
    """How each batter fares against each pitch type (no minimum)."""
    in_play = is_in_play()
    c = (
        pitches.where(F.col("pitch_type").isNotNull())
        .groupBy("batter_id", "pitch_type")
        .agg(
            F.count(F.lit(1)).alias("pitches_seen"),
            F.count_if(is_swinging_strike()).alias("_swinging"),
            F.count_if(is_called_strike()).alias("_called"),
            F.count_if(in_play).alias("balls_in_play"),
            F.count_if(is_hit_label()).alias("hits"),
            *_mean_parts("exit_velocity", "exit", where=in_play),
        )
    )
    n = F.col("pitches_seen")
    return c.select(
        "batter_id",
        "pitch_type",
        "pitches_seen",
        rate("_swinging", n).alias("whiff_rate"),
        rate("_called", n).alias("called_strike_rate"),
        "balls_in_play",
        "hits",
        _mean("exit").alias("avg_exit_velocity"),
    ).orderBy("batter_id", "pitch_type")


def pitcher_arsenal(pitches: DataFrame) -> DataFrame:
    """Each pitcher's mix: usage share, mean velocity and whiff rate per pitch type.

    Usage needs the pitcher's total; it is a window over the already
    aggregated (pitcher, pitch type) rows -- a handful per pitcher -- so it
    reuses the aggregation's partitioning when Spark can and never sees raw
    pitches.
    """
    c = (
        pitches.where(F.col("pitch_type").isNotNull())
        .groupBy("pitcher_id", "pitch_type")
        .agg(
            F.count(F.lit(1)).alias("pitches"),
            F.count_if(is_swinging_strike()).alias("_swinging"),
            *_mean_parts("velocity_mph", "velo"),
        )
    )
    total = F.sum("pitches").over(Window.partitionBy("pitcher_id"))
    return c.select(
        "pitcher_id",
        "pitch_type",
        "pitches",
        rate("pitches", total).alias("usage"),
        _mean("velo").alias("avg_velocity"),
        rate("_swinging", "pitches").alias("whiff_rate"),
    ).orderBy("pitcher_id", F.desc("pitches"), "pitch_type")


def pitch_type_summary(pitches: DataFrame) -> DataFrame:
    """Pitch count and mean velocity per pitch type (NULL its own group), most frequent first."""
    c = pitches.groupBy("pitch_type").agg(
        F.count(F.lit(1)).alias("pitches"), *_mean_parts("velocity_mph", "velo")
    )
    return c.select("pitch_type", "pitches", _mean("velo").alias("avg_velocity")).orderBy(
        F.desc("pitches"), F.asc_nulls_last("pitch_type")
    )


def pitch_mix_by_season(pitches: DataFrame) -> DataFrame:
    """League pitch mix per season: count, share of the season's pitches, mean velocity."""
    c = (
        pitches.where(F.col("pitch_type").isNotNull() & F.col("game_date").isNotNull())
        .groupBy(F.year("game_date").cast("int").alias("season"), "pitch_type")
        .agg(F.count(F.lit(1)).alias("pitches"), *_mean_parts("velocity_mph", "velo"))
    )
    total = F.sum("pitches").over(Window.partitionBy("season"))
    return c.select(
        "season",
        "pitch_type",
        "pitches",
        rate("pitches", total).alias("share"),
        _mean("velo").alias("avg_velocity"),
    ).orderBy("season", F.desc("pitches"), "pitch_type")


def pitcher_game_log(pitches: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Workload and results per pitcher per game, from pitches and plate appearances.

    Both sides are aggregated to one row per (pitcher, game) before they
    meet, so the outer join pairs rows one-to-one.
    """
    thrown = (
        pitches.groupBy(F.col("pitcher_id").cast("bigint").alias("pitcher_id"),
                        F.col("game_id").cast("bigint").alias("game_id"))
        .agg(F.count(F.lit(1)).alias("pitches"))
    )
    r = F.col("result")
    faced = at_bats.groupBy("pitcher_id", "game_id").agg(
        F.count(F.lit(1)).alias("batters_faced"),
        F.count_if(r == "strikeout").alias("strikeouts"),
        F.count_if(r == "walk").alias("walks"),
        F.count_if(F.col("is_hit")).alias("hits_allowed"),
        F.count_if(r == "home_run").alias("home_runs_allowed"),
    )
    counts = ["pitches", "batters_faced", "strikeouts", "walks", "hits_allowed", "home_runs_allowed"]
    return (
        thrown.join(faced, ["pitcher_id", "game_id"], "full_outer")
        .select("pitcher_id", "game_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


def approx_velocity_percentiles(pitches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile velocity per pitch type.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the busiest pitch type is summarised map-side and merged, never
    gathered; each returned value is an observed velocity whose rank is
    within ``n / accuracy`` of the exact one.
    """
    v = F.col("velocity_mph")
    q = F.percentile_approx(v, [0.1, 0.5, 0.9], accuracy)
    c = (
        pitches.where(F.col("pitch_type").isNotNull() & v.isNotNull())
        .groupBy("pitch_type")
        .agg(F.count(F.lit(1)).alias("pitches"), q.alias("_q"))
    )
    return c.select(
        "pitch_type",
        "pitches",
        F.col("_q")[0].cast("double").alias("p10"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p90"),
    ).orderBy("pitch_type")


def approx_exit_velocity_quantiles(pitches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile exit velocity of each batter's balls in play."""
    ev = F.col("exit_velocity")
    c = (
        pitches.where(is_in_play() & ev.isNotNull())
        .groupBy("batter_id")
        .agg(F.count(F.lit(1)).alias("batted_balls"), F.percentile_approx(ev, [0.5, 0.9], accuracy).alias("_q"))
    )
    return c.select(
        "batter_id",
        "batted_balls",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    ).orderBy("batter_id")


def approx_distinct_opponents(pitches: DataFrame) -> DataFrame:
    """Pitches seen and distinct pitchers faced per batter.

    Pitches are first counted per (batter, pitcher) pair and the pairs then
    per batter.  Both steps combine before they shuffle, so the count is
    exact at the price of an approximate one.
    """
    pairs = pitches.groupBy("batter_id", "pitcher_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        pairs.groupBy("batter_id")
        .agg(F.sum("_n").cast("bigint").alias("pitches"), F.count("pitcher_id").alias("distinct_pitchers"))
        .orderBy("batter_id")
    )
