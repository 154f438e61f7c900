"""Who scored, drove in and let in every run.

The feed tells how many runs a plate appearance brought and who stood on base
before it.  Runners score in the order of their bases, the batter last.  A run is
charged to the pitcher against whom its runner came to bat in that half-inning,
who may have left the game since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.plate_appearances import derive_pa_runs

#: Raw columns with the runners' ids, in the order in which runners score.
RUNNERS = {"on_3b": "runner_id_3b", "on_2b": "runner_id_2b", "on_1b": "runner_id_1b"}
#: Results that bring the batter no run batted in, and the beginnings of others.
NO_RBI = ["strikeout", "strikeout_double_play", "field_error", "grounded_into_double_play"]
NO_RBI_PREFIXES = ["caught_stealing", "pickoff"]


def _at_first_pitch(runner: str) -> Column:
    """Aggregate: the runner on the first pitch (NULL pitch numbers last), the greatest id if that was repeated."""
    number, value = F.col("pitch_number"), F.col(runner)
    return F.min(F.struct(number.isNull(), number, value.isNull(), (-value).alias("negative"))).getField("negative") * -1


def credit_runs(pitches: DataFrame) -> DataFrame:
    """One row per run, with its runner, its batter, the pitcher charged and whether it was batted in.

    ``pitches`` are cleaned rows with post-pitch scores and the runners' ids
    (values of ``RUNNERS``).  Runs beyond those on base and the batter have no
    runner and are charged to the pitcher at the time.
    """
    pas = derive_pa_runs(pitches, also={name: _at_first_pitch(name) for name in RUNNERS.values()})
    # A half-inning has a few dozen plate appearances at most, so the list of earlier ones stays short.
    earlier = (
        Window.partitionBy("game_id", "inning", "half_inning").orderBy("at_bat_number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    on_base = F.filter(F.array(*RUNNERS.values()), lambda runner: runner.isNotNull())
    batted_in = ~F.col("hit_type").isin(*NO_RBI)
    for prefix in NO_RBI_PREFIXES:
        batted_in &= ~F.startswith("hit_type", F.lit(prefix))
    runs = (
        pas.withColumn("_earlier", F.collect_list(F.struct("batter_id", "pitcher_id")).over(earlier))
        .where("runs_scored > 0")
        .withColumn("_on_base", on_base)
        .withColumn("run_number", F.explode(F.sequence(F.lit(1), F.col("runs_scored").cast("int"))))
        .withColumn("_runner", F.get("_on_base", F.col("run_number") - 1))
    )
    times_at_bat = F.filter("_earlier", lambda pa: (pa["batter_id"] == F.col("_runner")) & F.col("inning").isNotNull())
    own_run = F.col("run_number") == F.size("_on_base") + 1
    return runs.select(
        "game_id",
        "at_bat_number",
        "run_number",
        F.when(own_run, F.col("batter_id")).otherwise(F.col("_runner")).alias("runner_id"),
        "batter_id",
        F.coalesce(F.try_element_at(times_at_bat, F.lit(-1))["pitcher_id"], "pitcher_id").alias("charged_pitcher_id"),
        F.coalesce(batted_in, F.lit(False)).alias("is_rbi"),
    )
