"""Run credit and player records by hand; batting orders against every possible one."""

import datetime as dt
import random

import numpy as np
import pytest

from dugout.operators.clean import clean_pitches
from dugout.plans import players, run_credit
from dugout.schemas import DIMENSION_SCHEMAS
from tests.test_hand_cases import raw_feed


def credited(spark, rows):
    raw = raw_feed(spark, [{"inning": "1", "inning_topbot": "Top", "away_score": 0, "post_away_score": 0} | r for r in rows])
    raw = raw.withColumns({name: raw[on] for on, name in run_credit.RUNNERS.items()})
    found = run_credit.credit_runs(clean_pitches(raw, extra=["post_away_score", "post_home_score", *run_credit.RUNNERS.values()]))
    return [tuple(r) for r in found.orderBy("game_id", "at_bat_number", "run_number").collect()]


def test_runs_go_to_runners_and_their_pitchers(spark):
    homer = {"at_bat_number": 3, "batter": 13, "pitcher": 22, "on_1b": 12, "on_3b": 11, "events": "home_run", "post_away_score": 4}
    assert credited(spark, [
        {"at_bat_number": 1, "batter": 11, "pitcher": 21, "events": "triple"},
        {"at_bat_number": 2, "batter": 12, "pitcher": 22, "events": "walk", "on_3b": 11},
        {**homer, "pitch_number": "2"},
        {**homer, "pitch_number": "2"},  # delivered twice
        {**homer, "pitch_number": "1", "events": None, "post_away_score": 0},
        {**homer, "pitch_number": None, "on_2b": 99, "events": None, "post_away_score": 0},
    ]) == [
        (1, 3, 1, 11, 13, 21, True),
        (1, 3, 2, 12, 13, 22, True),
        (1, 3, 3, 13, 13, 22, True),
        (1, 3, 4, None, 13, 22, True),
    ]


def test_runs_without_rbi_or_known_inning(spark):
    rows = [{"at_bat_number": 1, "batter": 11, "pitcher": 21, "inning": None}]
    for n, event in enumerate(["field_error", "pickoff_error_3b", None, "sac_fly"], 2):
        rows.append({"at_bat_number": n, "batter": 12, "pitcher": 22, "inning": None, "on_3b": 11, "events": event, "post_away_score": 1})
    assert [(r[3], r[5], r[6]) for r in credited(spark, rows)] == [(11, 22, False)] * 3 + [(11, 22, True)]
    assert credited(spark, rows[:1]) == []


def test_players_are_completed(spark):
    def table(name, rows):
        fields = DIMENSION_SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], fields)

    teams = table("teams", [{"team_id": 1}, {"team_id": 2}, {"team_id": 2}])
    games = table("games", [{"game_id": 5, "game_date": dt.date(2024, 5, 1)}, {"game_id": 6, "game_date": dt.date(2024, 4, 1)}])
    lineups = table("lineups", [
        {"lineup_id": 1, "game_id": 5, "player_id": 7, "team_id": 2},
        {"lineup_id": 2, "game_id": 6, "player_id": 7, "team_id": 1},
        {"lineup_id": 3, "game_id": 5, "player_id": 7, "team_id": 77},
        {"lineup_id": 4, "game_id": 404, "player_id": 8, "team_id": 77},
    ])
    known = table("players", [
        {"player_id": 7, "team_id": 1, "first_name": " Ann\t", "bats": "b", "throws": "l", "position": "INFIELD"},
        {"player_id": 7, "team_id": 77, "first_name": "Zoe"},
        {"player_id": 6, "team_id": 1, "bats": " s"},
    ])
    feed = [{"stand": "L", "p_throws": "R"}, {"stand": "R", "p_throws": "L"}, {"batter": 9, "pitcher": 7, "stand": None}]
    pitches = clean_pitches(raw_feed(spark, feed), extra=["stand", "p_throws"])
    found = players.complete_player_records(known, lineups, games, teams, pitches)
    assert {r.player_id: tuple(r)[1:7] for r in found.collect()} == {
        6: (1, None, None, None, "S", None),
        7: (2, "Ann", None, None, "S", "L"),
        8: (None, None, None, None, None, None),
        9: (None, None, None, None, None, "R"),
    }


def play(order, chances, rng, games):
    """Mean runs of games drawn at random."""
    total = 0
    for _ in range(games):
        slot = 0
        for _ in range(9):
            outs, on = 0, [False] * 3
            while outs < 3:
                p = chances[order[slot % 9]]
                slot += 1
                end = rng.choices(range(6), [*p, 1 - sum(p)])[0]
                if end == 5:
                    outs += 1
                elif end == 4:
                    free = on.index(False) if False in on else 3
                    total += free == 3
                    on[: free + 1] = [True] * min(free + 1, 3)
                else:
                    line = [False] * end + [True] + on
                    total += sum(line[3:])
                    on = line[:3]
    return total / games
