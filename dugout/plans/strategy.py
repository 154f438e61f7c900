"""Whether a manager's decisions pay: runs and wins gained from one game state to the next."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.metrics import base_state
from dugout.plans.batting import counts_for_woba, with_batting_team, with_slot, woba, woba_weight
from dugout.plans.runs import pa_run_values, runs_to_end_of_inning, state_values
from dugout.schemas import BASE_STATES

DECISION = (
    "decision string, base_state string, outs bigint, success_state string, success_outs bigint, success_runs int, "
    "failure_state string, failure_outs bigint"
)


def _state(bases: set[int]) -> str:
    return "".join(str(b) if b in bases else "_" for b in (1, 2, 3))


def decisions() -> Iterator[tuple]:
    """Every decision in every base-out state that allows it, with where it leads."""
    for state in BASE_STATES:
        bases = {int(b) for b in state if b != "_"}
        for outs in range(3):
            # The batter takes first; each runner moves only if the base behind them fills up.
            first_free = min({1, 2, 3, 4} - bases)
            after = bases | {first_free}
            yield "intent_walk", state, outs, _state(after), outs, int(first_free == 4), None, None
            if bases and outs < 2:
                yield "sac_bunt", state, outs, _state({b + 1 for b in bases}), outs + 1, int(3 in bases), None, None
            if bases and (3 not in bases or bases == {1, 3}):
                runner = 2 if 2 in bases else 1
                others = bases - {runner}
                yield "steal", state, outs, _state(others | {runner + 1}), outs, 0, _state(others), outs + 1


def strategy_run_values(pa_runs: DataFrame, pitches: DataFrame) -> DataFrame:
    """What sacrifice bunts, steals and intentional walks are worth in every base-out state.

    Values are run expectancies: of the state before (``hold_value``), after the decision
    works, and, for steals, after it fails; a third out leaves 0.  ``break_even`` is
    the success rate from which a steal gains runs.  Always 50 rows; what depends on a
    state that never occurred is NULL.  Rounded once, to 6 places.
    """
    values = state_values(runs_to_end_of_inning(pa_runs, pitches))
    table = pitches.sparkSession.createDataFrame(list(decisions()), DECISION)

    def value_of(df: DataFrame, state: str, outs: str, name: str) -> DataFrame:
        # At most 24 rows on the right.
        known = F.broadcast(values.select(F.col("base_state").alias(state), F.col("outs").alias(outs), F.col("start_value").alias(name)))
        third_out = F.when(F.col(outs) == 3, F.lit(0).cast("decimal(38,18)")).otherwise(F.col(name))
        return df.join(known, [state, outs], "left").withColumn(name, third_out)

    valued = value_of(table, "base_state", "outs", "hold")
    valued = value_of(valued, "success_state", "success_outs", "success")
    valued = value_of(valued, "failure_state", "failure_outs", "failure").withColumn("success", F.col("success") + F.col("success_runs"))
    hold, success, failure = F.col("hold"), F.col("success"), F.col("failure")
    figures = {
        "hold_value": hold,
        "success_value": success,
        "failure_value": failure,
        "run_change": success - hold,
        "break_even": (hold - failure) / F.when(success != failure, success - failure),
    }
    return valued.select(
        "decision", "base_state", "outs", *(F.round(value, 6).cast("double").alias(name) for name, value in figures.items())
    )


def win_probability_added(at_bats: DataFrame, games: DataFrame) -> DataFrame:
    """How much each batter's plate appearances changed their team's chance to win.

    ``games`` are records as :func:`dugout.plans.feed_health.derive_games_from_feed` makes them; games without a
    winner play no part.  A state is the inning, half, outs, runners and score
    difference; the home side's chance there is the share of its plate appearances whose game the
    home side won.  A plate appearance is credited with the chance at the game's next one, or the
    result after the last, minus its own.  Returns ``batter_id, plate_appearances, wpa``.
    """
    won = games.where("home_score != away_score").select(
        F.col("game_id").cast("bigint").alias("game_id"), (F.col("home_score") > F.col("away_score")).cast("int").alias("home_won")
    )
    state = ["inning", "half_inning", "outs_before", "bases", "lead"]
    known = at_bats.where(
        F.col("half_inning").isin("top", "bot")
        & F.col("outs_before").between(0, 2)
        & F.col("inning").isNotNull()
        & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull()
    )
    pas = known.withColumns({"bases": base_state(), "lead": F.col("home_score") - F.col("away_score")}).join(won, "game_id")
    pas = pas.select("game_id", "at_bat_number", "batter_id", "home_won", *state)
    chances = pas.groupBy(*state).agg(F.avg("home_won").alias("chance"))
    game = Window.partitionBy("game_id").orderBy("at_bat_number")
    change = F.coalesce(F.lead("chance").over(game), F.col("home_won")) - F.col("chance")
    signed = F.when(F.col("half_inning") == "top", -change).otherwise(change)
    return (
        pas.join(chances, state)
        .select("batter_id", signed.alias("change"))
        .groupBy("batter_id")
        .agg(F.count(F.lit(1)).alias("plate_appearances"), F.round(F.sum("change"), 6).alias("wpa"))
    )


def underperforming_lineup_slots(pa_runs: DataFrame, pitches: DataFrame, lineups: DataFrame) -> DataFrame:
    """Each team's batting order, slot by slot, against the league's same slot of that season.

    ``woba_gap`` is the slot's weighted on-base average minus the league's, both rounded,
    and ``gap_rank`` 1 the team's weakest slot.  ``run_contribution`` adds up the run values of
    its plate appearances.  Slots without plate appearances are absent.
    """
    keys = ["game_id", "at_bat_number"]
    values = pa_run_values(pa_runs, pitches).select(*keys, "run_value")
    pas = with_slot(with_batting_team(pa_runs, pitches).where("team IS NOT NULL"), lineups).join(values, keys, "left")
    slots = pas.groupBy("team", "season", "batting_order").agg(
        F.count(F.lit(1)).alias("plate_appearances"),
        F.count_if(counts_for_woba()).alias("counted"),
        F.sum(woba_weight()).alias("weighted"),
        F.round(F.sum("run_value"), 6).cast("double").alias("run_contribution"),
    )
    league = Window.partitionBy("season", "batting_order")
    rated = slots.withColumns(
        {
            "woba": woba("weighted", "counted"),
            "league_woba": woba(F.sum("weighted").over(league), F.sum("counted").over(league)),
        }
    ).withColumn("woba_gap", F.round(F.col("woba") - F.col("league_woba"), 3))
    rank = F.rank().over(Window.partitionBy("team", "season").orderBy(F.asc_nulls_last("woba_gap")))
    return rated.select(
        "team", "season", "batting_order", "plate_appearances", "woba", "run_contribution", "league_woba", "woba_gap",
        rank.alias("gap_rank"),
    )
