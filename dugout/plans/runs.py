"""Runs by base-out state, run expectancy to the end of the half-inning, event values.

* :func:`run_expectancy` -- runs scored *during* each plate appearance,
  grouped by the 24 base-out states.
* :func:`re24_matrix` -- mean runs from each plate appearance to the end of
  its half-inning (the RE24 table).
* :func:`event_run_values` -- the change in run expectancy plus runs scored,
  averaged per plate-appearance result.

The state tables have at most 8 x 3 rows, so joining them back to plate
appearances is a broadcast of a size fixed by the game's rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.metrics import base_state, mean_places, rate


def _valid_outs(pas: DataFrame) -> DataFrame:
    return pas.where(F.col("outs_before").between(0, 2))


def run_expectancy(pa_runs: DataFrame) -> DataFrame:
    """Runs scored by base-out state, ranked within each out count.

    ``avg_runs_expected`` is the exact mean of non-NULL runs, rounded to 3
    places; ranks (with gaps) use that rounded value, NULL first.
    """
    runs = F.col("runs_scored")
    states = (
        _valid_outs(pa_runs)
        .groupBy(base_state().alias("base_state"), F.col("outs_before").cast("bigint").alias("outs"))
        .agg(
            F.count(F.lit(1)).alias("situations"),
            F.sum(runs).cast("bigint").alias("total_runs"),
            F.count(runs).alias("_n"),
            F.count_if(runs > 0).alias("_scored"),
            F.max(runs).alias("_max"),
        )
    )
    avg = mean_places(F.col("total_runs"), F.col("_n"), 3)
    out = states.select(
        "base_state",
        "outs",
        "situations",
        avg.alias("avg_runs_expected"),
        rate("_scored", "situations").alias("pct_scored"),
        F.col("_max").cast("double").alias("max_runs_scored"),
        "total_runs",
    )
    rank = F.rank().over(Window.partitionBy("outs").orderBy(F.desc_nulls_first("avg_runs_expected")))
    return out.withColumn("rank_within_outs", rank).orderBy(
        "outs", F.desc_nulls_first("avg_runs_expected"), "base_state"
    )


def half_inning_final_scores(pitches: DataFrame) -> DataFrame:
    """Per (game, inning, half): the batting side's largest post-pitch score."""
    half = F.col("half_inning")
    return (
        pitches.where(half.isin("top", "bot"))
        .groupBy(
            F.col("game_id").cast("bigint").alias("game_id"),
            F.col("inning").cast("bigint").alias("inning"),
            "half_inning",
        )
        .agg(
            F.max(F.when(half == "top", F.col("post_away_score")).otherwise(F.col("post_home_score")))
            .cast("bigint")
            .alias("half_final_score")
        )
    )


def runs_to_end_of_inning(pa_runs: DataFrame, pitches: DataFrame) -> DataFrame:
    """Plate appearances (valid outs, known half) with ``runs_to_end`` and ``base_state``.

    ``pa_runs`` must carry ``start_score`` (see ``derive_pa_runs``);
    ``pitches`` are the cleaned rows with post-pitch scores.  Runs to the
    end of the inning are the half-inning's final batting score minus the
    plate appearance's starting score.  Half-innings cut short by a
    walk-off or the game's end count as they are.
    """
    pas = _valid_outs(pa_runs).where(F.col("half_inning").isin("top", "bot"))
    finals = half_inning_final_scores(pitches)
    return pas.join(finals, ["game_id", "inning", "half_inning"], "left").withColumns(
        {
            "runs_to_end": F.col("half_final_score") - F.col("start_score"),
            "base_state": base_state(),
        }
    )


def _state_means(pas: DataFrame) -> DataFrame:
    return pas.groupBy("base_state", F.col("outs_before").alias("outs")).agg(
        F.count(F.lit(1)).alias("situations"),
        F.sum("runs_to_end").alias("_sum"),
        F.count("runs_to_end").alias("_n"),
    )


def re24_matrix(pa_runs: DataFrame, pitches: DataFrame) -> DataFrame:
    """Mean runs from each base-out state to the end of the half-inning."""
    m = _state_means(runs_to_end_of_inning(pa_runs, pitches))
    return m.select(
        "base_state",
        F.col("outs").cast("bigint").alias("outs"),
        "situations",
        mean_places(F.col("_sum"), F.col("_n"), 3).alias("avg_runs_to_end"),
    ).orderBy("outs", "base_state")


def state_values(pas: DataFrame) -> DataFrame:
    """``base_state, outs, start_value``: unrounded run expectancy of at most 24 base-out states."""
    count = F.col("_n").cast("decimal(20,0)")
    value = F.col("_sum").cast("decimal(20,0)") / F.when(count != 0, count)
    return _state_means(pas).select("base_state", "outs", value.alias("start_value"))


def pa_run_values(pa_runs: DataFrame, pitches: DataFrame) -> DataFrame:
    """Plate appearances with valid outs and a known half, with ``run_value``: end
    state value - start state value + runs.

    The start value is the unrounded run expectancy of the plate
    appearance's base-out state; the end value is that of the next plate
    appearance in the same half-inning, or 0 after the last one.
    """
    pas = runs_to_end_of_inning(pa_runs, pitches)
    means = state_values(pas)
    # At most 24 rows (8 base states x 3 out counts): a bounded broadcast.
    valued = pas.join(
        F.broadcast(means),
        (pas.base_state == means.base_state) & (pas.outs_before == means.outs),
        "left",
    ).drop(means.base_state, means.outs)
    half = Window.partitionBy("game_id", "inning", "half_inning").orderBy("at_bat_number")
    nxt = F.lead("start_value").over(half)
    has_next = F.lead(F.lit(1)).over(half).isNotNull() & F.col("inning").isNotNull()
    end_value = F.when(has_next, nxt).otherwise(F.lit(0).cast("decimal(38,18)"))
    return valued.withColumn("run_value", end_value - F.col("start_value") + F.col("runs_scored"))


def event_run_values(pa_runs: DataFrame, pitches: DataFrame) -> DataFrame:
    """Average run value of each plate-appearance result."""
    return (
        pa_run_values(pa_runs, pitches)
        .groupBy("result")
        .agg(
            F.count(F.lit(1)).alias("plate_appearances"),
            F.sum("run_value").alias("_sum"),
            F.count("run_value").alias("_n"),
        )
        .select(
            "result",
            "plate_appearances",
            F.round(F.col("_sum") / F.when(F.col("_n") != 0, F.col("_n")), 3)
            .cast("double")
            .alias("avg_run_value"),
        )
        .orderBy(F.desc("plate_appearances"), "result")
    )
