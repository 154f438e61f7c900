"""One valid record for every player that any table mentions.

Lineups and pitches name players who are missing from the players table or
stand there with values that its rules forbid.  :func:`complete_player_records`
cleans what is known, fills gaps from where the player was listed and from how
they batted and threw, and makes a record for everybody else, so that all links
to players can be enforced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.schemas import DOMAINS, PLAYERS_SCHEMA, WIDTHS

WHITE = " \t\n\x0b\x0c\r"
_DETAILS = [f.name for f in PLAYERS_SCHEMA.fields if f.name != "player_id"]


def _clean_value(column: str) -> Column:
    """Text without outer white space, codes in upper case; NULL where the table's rules forbid the value."""
    widths, allowed = WIDTHS["players"], DOMAINS["players"]
    if column not in widths:
        return F.col(column)
    value = F.btrim(column, F.lit(WHITE))
    if column in allowed:
        value = F.upper(value)
        return F.when(value.isin(*allowed[column]), value)
    return F.when(F.char_length(value) <= widths[column], value)


def _hands(pitches: DataFrame) -> DataFrame:
    """Pitches of every batter by side and of every pitcher by hand, from one scan."""
    sides = F.array(
        F.struct(F.col("batter_id").alias("player_id"), F.col("stand").alias("bat"), F.lit(None).cast("string").alias("arm")),
        F.struct(F.col("pitcher_id").alias("player_id"), F.lit(None).cast("string").alias("bat"), F.col("p_throws").alias("arm")),
    )
    return pitches.select(F.inline(sides)).groupBy(F.col("player_id").cast("bigint").alias("player_id")).agg(
        *(F.count_if(F.col(what) == side).alias(f"{what}_{side}") for what in ("bat", "arm") for side in "LR")
    )


def complete_player_records(
    players: DataFrame, lineups: DataFrame, games: DataFrame, teams: DataFrame, pitches: DataFrame
) -> DataFrame:
    """A record for each id in ``players``, ``lineups`` or ``pitches``.

    ``pitches`` are cleaned rows that also carry ``stand`` and ``p_throws``.  Of
    several rows for one player the greatest cleaned one counts.  The team is
    that of the latest lineup; missing batting sides and throwing hands come
    from the pitches.  What nothing tells stays NULL.
    """
    known_teams = teams.select(F.col("team_id").alias("_team")).where("_team IS NOT NULL").distinct()
    records = (
        players.join(known_teams, F.col("team_id") == F.col("_team"), "left")
        .withColumn("team_id", F.col("_team"))
        .select("player_id", F.struct(*(_clean_value(c).alias(c) for c in _DETAILS)).alias("record"))
    )
    dates = games.groupBy(F.col("game_id").alias("_game")).agg(F.max("game_date").alias("_date"))
    listed = (
        lineups.join(known_teams, F.col("team_id") == F.col("_team"), "left")
        .join(dates, F.col("game_id") == F.col("_game"), "left")
        .select("player_id", F.when(F.col("_team").isNotNull(), F.struct("_date", "lineup_id", "_team")).alias("listed"))
    )
    hands = _hands(pitches)
    found = (
        records.unionByName(listed, allowMissingColumns=True).unionByName(hands, allowMissingColumns=True)
        .where("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(F.max("record").alias("record"), F.max("listed").alias("listed"),
             *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in hands.columns[1:]))
    )
    left, right = F.col("bat_L") > 0, F.col("bat_R") > 0
    filled = {
        "team_id": F.col("listed._team"),
        "bats": F.when(left & right, "S").when(left, "L").when(right, "R"),
        "throws": F.when(F.col("arm_L") > F.col("arm_R"), "L").when(F.col("arm_R") > 0, "R"),
    }
    known = {c: F.col(f"record.{c}") for c in _DETAILS}
    values = known | {
        "team_id": F.coalesce(filled["team_id"], known["team_id"]),
        "bats": F.coalesce(known["bats"], filled["bats"]),
        "throws": F.coalesce(known["throws"], filled["throws"]),
    }
    return found.select("player_id", *(values[c].cast(PLAYERS_SCHEMA[c].dataType).alias(c) for c in _DETAILS))
