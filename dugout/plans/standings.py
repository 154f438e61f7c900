"""Season standings from the final scores of regular games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.metrics import rate

WHITE_SPACE = " \t\n\x0b\x0c\r"


def season_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Wins, losses, runs, games behind and rank of every team within its season, league and division.

    Exact repeats of a game count once; a game recorded in differing versions
    is left out, as nothing tells which one is right.  Only regular games
    between two known teams with a winner count.  Teams without a row in
    ``teams`` are not listed, but games against them count.
    """
    row = F.struct("game_type", "home_team_id", "away_team_id", "home_score", "away_score")
    known = (
        games.distinct().groupBy("game_id").agg(F.count(F.lit(1)).alias("_versions"), F.min(row).alias("_game"))
        .where("_versions = 1").select("_game.*")
        .where(F.lower(F.btrim("game_type", F.lit(WHITE_SPACE))) == "regular")
        .where("home_team_id != away_team_id AND home_score != away_score")
    )
    sides = [("home_team_id", "home_score", "away_score"), ("away_team_id", "away_score", "home_score")]
    played = known.select(
        F.inline(F.array(*(F.struct(*(F.col(c).alias(n) for c, n in zip(side, ("team_id", "own", "other")))) for side in sides)))
    )
    records = played.groupBy("team_id").agg(
        F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"),
        F.sum("own").cast("bigint").alias("runs_for"),
        F.sum("other").cast("bigint").alias("runs_against"),
    )
    division = Window.partitionBy("season_year", "league", "division")
    lead = F.col("wins") - F.col("losses")
    share = F.col("wins") / (F.col("wins") + F.col("losses"))
    return (
        teams.select("team_id", "season_year", "league", "division").join(records, "team_id")
        .select(
            "team_id",
            "season_year",
            "league",
            "division",
            "wins",
            "losses",
            rate("wins", F.col("wins") + F.col("losses")).alias("win_pct"),
            "runs_for",
            "runs_against",
            ((F.max(lead).over(division) - lead) / 2).cast("double").alias("games_behind"),
            F.rank().over(division.orderBy(share.desc())).alias("division_rank"),
        )
        .orderBy("season_year", "league", "division", "division_rank", "team_id")
    )
