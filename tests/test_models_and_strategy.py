"""Adjusted ratings, hit probabilities, win probabilities and decisions, against plain versions and by hand."""

import random

import numpy as np
import pytest

from dugout import jobs
from dugout.plans import hit_model, loading, runs, strategy
from dugout.schemas import PITCHES_SCHEMA
from tests.test_hand_cases import at_bats


def test_win_probability_of_two_games(spark):
    state = {"outs_before": 0, "inning": 9}
    pas = at_bats(spark, [
        {**state, "game_id": 1, "half_inning": "top", "batter_id": 1},
        {**state, "game_id": 1, "half_inning": "bot", "batter_id": 2},
        {**state, "game_id": 2, "half_inning": "top", "batter_id": 1},
        {**state, "game_id": 2, "half_inning": "bot", "batter_id": 3, "outs_before": 1},
        {**state, "game_id": 3, "half_inning": "top", "batter_id": 1},
    ])
    games = spark.createDataFrame([(1, 3, 2), (2, 1, 4), (3, 5, 5)], "game_id int, home_score bigint, away_score bigint")
    # The top of the ninth is won once and lost once: 0.5.  Game 1 goes on at 1 and is won, game 2 at 0 and is lost.
    found = {r.batter_id: (r.plate_appearances, r.wpa) for r in strategy.win_probability_added(pas, games).collect()}
    assert found == {1: (2, 0.0), 2: (1, 0.0), 3: (1, 0.0)}
    # Seen from one half alone, the changes of a game add up to its result minus the first chance.
    shared = at_bats(spark, [
        {**state, "game_id": g, "at_bat_number": n, "half_inning": "bot", "batter_id": g, "outs_before": outs}
        for g, outs_seen in ((1, [0, 1, 2]), (2, [0, 2, 1])) for n, outs in enumerate(outs_seen)
    ])
    assert {r.batter_id: r.wpa for r in strategy.win_probability_added(shared, games).collect()} == {1: 0.5, 2: -0.5}


def test_decisions_cover_every_allowed_state():
    rows = list(strategy.decisions())
    assert len(rows) == 50 and len({r[:3] for r in rows}) == 50
    leads = {(r[0], r[1]): r[3:] for r in rows if r[2] == 1}
    assert leads["intent_walk", "123"] == ("123", 1, 1, None, None)
    assert leads["intent_walk", "_2_"] == ("12_", 1, 0, None, None)
    assert leads["sac_bunt", "1_3"] == ("_2_", 2, 1, None, None)
    assert leads["steal", "12_"] == ("1_3", 1, 0, "1__", 2)
    assert leads["steal", "1_3"] == ("_23", 1, 0, "__3", 2)


def test_decisions_without_any_plate_appearance(spark, data_root):
    pitches = jobs._pitches(spark, f"{data_root}/sf0.001", jobs.POST_SCORES).limit(0)
    found = strategy.strategy_run_values(jobs._derive_pa_runs(pitches, keep_start_score=True), pitches).collect()
    assert len(found) == 50 and all(r.hold_value is None and r.run_change is None for r in found)
    assert runs.pa_run_values(jobs._derive_pa_runs(pitches, keep_start_score=True), pitches).count() == 0


def balls(spark, rows):
    """Batted balls from (season, speed, angle, event)."""
    fields = {f.name: None for f in PITCHES_SCHEMA.fields}
    made = [
        fields | {"game_id": n, "at_bat_number": 1, "pitch_number": 1, "pitch_result": "hit_into_play"}
        | {"exit_velocity": speed, "launch_angle": angle, "hit_type": event, "game_date": f"{season}-05-01"}
        for n, (season, speed, angle, event) in enumerate(rows)
    ]
    text = spark.createDataFrame([tuple(map(lambda v: None if v is None else str(v), r.values())) for r in made],
                                 ", ".join(f"{f} string" for f in fields))
    return text.select(*(text[f.name].cast(f.dataType) for f in PITCHES_SCHEMA.fields))


def test_hit_probabilities_follow_speed_and_angle(spark):
    rng = random.Random(8)

    def ball(season):
        speed, angle = rng.uniform(60, 115), rng.uniform(-40, 60)
        hit = rng.random() < (0.8 if speed > 95 and 10 < angle < 30 else 0.2)
        return season, round(speed, 1), round(angle), "single" if hit else "field_out"

    earlier, latest = [ball(2022 + n % 2) for n in range(5000)], [ball(2024) for _ in range(800)]
    odd = [(2024, 101.0, 20, "double"), (2024, 101.0, 20, "field_out"), (2024, 300.0, -89, None), (2024, 1.0, 80, "field_out")]
    found = hit_model.hit_probability_model(balls(spark, earlier + latest + odd)).collect()
    assert len(found) == len(latest) + 3
    rate = np.mean([b[3] == "single" for b in earlier])
    errors = np.array([((r.hit_probability - r.is_hit) ** 2, (rate - r.is_hit) ** 2) for r in found]).mean(0)
    assert errors[0] < 0.92 * errors[1]  # the true probabilities reach 0.88
    assert all(0 <= r.hit_probability <= 1 for r in found)
    by_id = {r.game_id: r.hit_probability for r in found}
    first = len(earlier) + len(latest)
    assert by_id[first] == by_id[first + 1] > 0.6
    assert hit_model.hit_probability_model(balls(spark, latest)).collect() == []
    assert hit_model.hit_probability_model(balls(spark, latest).limit(0)).collect() == []


def test_hit_model_on_the_feed(spark, data_root):
    raw = jobs._raw(spark, f"{data_root}/sf0.01")
    current = loading.latest_deliveries(loading.keyed_pitches(raw))
    rate = hit_model.batted_balls(current).where("season < 2024").selectExpr("avg(int(is_hit))").first()[0]
    found = hit_model.hit_probability_model(current).selectExpr(
        f"avg(pow(hit_probability - int(is_hit), 2)) / avg(pow({rate} - int(is_hit), 2)) AS ratio").first()
    assert found.ratio < 0.99


def test_hit_model_works_out_pitches_once(spark, data_root):
    # The result reads stored balls, not the feed again for each step.
    assert jobs.hit_probability_model(spark, f"{data_root}/sf0.01").inputFiles() == []
