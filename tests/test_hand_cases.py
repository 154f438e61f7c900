"""Hand-worked cases for semantics both engines could get wrong together."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dugout.functions.metrics import rate
from dugout.operators.clean import clean_pitches
from dugout.operators.plate_appearances import derive_at_bats
from dugout.plans import pitching, runs, situational, trends
from dugout.schemas import AT_BATS_SCHEMA, RAW_FEED_SCHEMA


def at_bats(spark, rows):
    """Plate-appearance rows from dicts; unspecified columns take neutral values."""
    base = {
        "game_id": 1, "at_bat_number": 1, "batter_id": 7, "pitcher_id": 9, "inning": 1,
        "half_inning": "top", "outs_before": 0, "runner_on_1b": False, "runner_on_2b": False,
        "runner_on_3b": False, "hit_type": None, "home_score": 0, "away_score": 0,
        "game_date": dt.datetime(2023, 5, 1), "result": "field_out", "is_hit": False,
        "runs_scored": 0, "is_rbi": False,
    }
    out = []
    for i, r in enumerate(rows):
        row = dict(base, at_bat_number=i + 1)
        row.update(r)
        row["is_hit"] = row["result"] in ("single", "double", "triple", "home_run")
        out.append(tuple(row[f.name] for f in AT_BATS_SCHEMA.fields))
    return spark.createDataFrame(out, AT_BATS_SCHEMA)


def raw_feed(spark, rows):
    base = {f.name: None for f in RAW_FEED_SCHEMA.fields}
    base.update({"game_pk": 1, "batter": 7, "pitcher": 9, "at_bat_number": 1, "pitch_number": "1",
                 "game_date": "2023-05-01", "description": "ball", "home_team": "AAA", "away_team": "BBB",
                 "landed_at": dt.datetime(2023, 5, 2, 6, 0)})
    return spark.createDataFrame([tuple(dict(base, **r)[f.name] for f in RAW_FEED_SCHEMA.fields) for r in rows],
                                 RAW_FEED_SCHEMA)


def test_rate_rounds_half_away_from_zero(spark):
    row = spark.range(1).select(
        rate(F.lit(201), F.lit(400)).alias("a"), rate(F.lit(5), F.lit(16)).alias("b"),
        rate(F.lit(1), F.lit(0)).alias("c"),
    ).first()
    assert (row.a, row.b, row.c) == (0.503, 0.313, None)


def test_clutch_delta_and_empty_split(spark):
    rows = []
    # 14 RISP PAs: 4 hits, 2 walks.
    rows += [{"result": "single", "runner_on_2b": True}] * 4 + [{"result": "walk", "runner_on_2b": True}] * 2
    rows += [{"result": "field_out", "runner_on_2b": True}] * 8
    # 36 other PAs: 11 hits, 2 walks, 1 hbp.
    rows += [{"result": "single"}] * 11 + [{"result": "walk"}] * 2 + [{"result": "hbp"}] + [{"result": "field_out"}] * 22
    r = situational.clutch_hitting(at_bats(spark, rows)).first()
    assert (r.overall_avg, r.risp_avg, r.clutch_delta) == (0.333, 0.286, -0.047)
    assert (r.bases_loaded_pa, r.bases_loaded_avg) == (0, None)


def test_risp_rank_has_gaps_and_needs_sample(spark):
    rows = []
    for batter, (hits, pa) in enumerate([(4, 10), (8, 20), (3, 10), (9, 9)], start=1):
        risp = [{"batter_id": batter, "result": "single", "runner_on_3b": True}] * hits
        risp += [{"batter_id": batter, "result": "field_out", "runner_on_3b": True}] * (pa - hits)
        rows += risp + [{"batter_id": batter, "result": "field_out"}] * (50 - pa)
    out = situational.clutch_hitting(at_bats(spark, rows)).collect()
    assert [(r.batter_id, r.risp_rank) for r in out] == [(1, 1), (2, 1), (3, 3)]


def test_matchup_means_and_rates(spark):
    labels = [("swinging_strike", None), ("swinging_strike_blocked", None), ("called_strike", None),
              ("ball", None), ("blocked_ball", None), ("foul", None),
              ("hit_into_play", "home_run"), ("hit_into_play", "field_out")]
    speeds = ["94.20"] * 4 + ["94.30"] * 4
    rows = []
    for i, ((desc, ev), v) in enumerate(zip(labels, speeds)):
        r = {"pitch_number": str(i + 1), "pitch_type": "FF", "description": desc, "events": ev, "release_speed": v}
        if desc == "hit_into_play":
            r.update({"launch_speed": "100.00" if ev == "home_run" else "90.10",
                      "launch_angle": "20.00" if ev == "home_run" else "-22.50"})
        rows.append(r)
    m = pitching.pitcher_batter_matchups(clean_pitches(raw_feed(spark, rows))).first()
    assert (m.avg_velocity, m.whiff_rate, m.called_strike_rate, m.total_strike_rate) == (94.3, 0.25, 0.125, 0.375)
    assert (m.babip_allowed, m.avg_exit_velo_allowed, m.avg_launch_angle) == (0.5, 95.1, -1.3)


def test_rolling_window_with_doubleheader(spark):
    rows = []
    for g in range(1, 17):
        day = dt.datetime(2023, 5, min(g, 15))
        hit = "home_run" if g == 1 else "single"
        for res in (hit, "walk", "strikeout", "field_out"):
            rows.append({"game_id": g, "game_date": day, "result": res})
    out = trends.rolling_trends(at_bats(spark, rows)).collect()
    assert [(r.game_seq, r.rolling_avg, r.rolling_obp, r.rolling_slg, r.rolling_ops, r.rolling_15g_hr) for r in out] == [
        (15, 0.333, 0.5, 0.4, 0.9, 1),
        (16, 0.333, 0.5, 0.333, 0.833, 0),
    ]


def test_run_expectancy_states(spark):
    full = {"runner_on_1b": True, "runner_on_2b": True, "runner_on_3b": True}
    first = {"runner_on_1b": True}
    rows = [dict(full, runs_scored=r) for r in (4, 0, 1)] + [dict(first, runs_scored=r) for r in (0, 2)]
    rows += [{"runner_on_2b": True, "runs_scored": 1}]
    rows += [{"runner_on_1b": True, "runner_on_2b": None, "runs_scored": 0}]
    rows += [{"outs_before": 3, "runs_scored": 5}]
    out = runs.run_expectancy(at_bats(spark, rows)).collect()
    got = [(r.base_state, r.avg_runs_expected, r.pct_scored, r.rank_within_outs) for r in out]
    assert got == [("123", 1.667, 0.667, 1), ("1__", 1.0, 0.5, 2), ("_2_", 1.0, 1.0, 2), ("___", 0.0, 0.0, 4)]


def test_last_known_value_per_column(spark):
    rows = [
        {"pitch_number": "3", "events": None, "on_1b": None},
        {"pitch_number": "1", "events": None, "on_1b": 42},
        {"pitch_number": "2", "events": "single", "on_1b": 42},
    ]
    pa = derive_at_bats(clean_pitches(raw_feed(spark, rows))).collect()
    assert len(pa) == 1
    assert (pa[0].result, pa[0].is_hit, pa[0].runner_on_1b, pa[0].runs_scored) == ("single", True, False, 0)


def test_unmapped_events_and_unkeyed_pitches(spark):
    rows = [
        {"at_bat_number": 1, "pitch_number": "1", "events": None},
        {"at_bat_number": 1, "pitch_number": "2", "events": None},
        {"at_bat_number": None, "pitch_number": "1", "events": "single"},
    ]
    clean = clean_pitches(raw_feed(spark, rows))
    assert clean.count() == 3
    pa = derive_at_bats(clean).collect()
    assert [(r.at_bat_number, r.result) for r in pa] == [(1, "other")]


@pytest.mark.parametrize("speed", ["n/a", "NaN", "1.5d", "", "null"])
def test_lenient_parsing(spark, speed):
    # Deliberately malformed feed values, made up for the test.
    rows = [
        {"release_speed": speed, "inning": "3.0", "inning_topbot": "Top\t", "on_1b": None},
        {"batter": None},
    ]
    out = clean_pitches(raw_feed(spark, rows)).collect()
    assert len(out) == 1
    assert (out[0].velocity_mph, out[0].inning, out[0].half_inning, out[0].runner_on_1b) == (None, 3, "top", False)


def test_numeric_text_with_space_and_sign(spark):
    rows = [{"release_speed": " 94.25 ", "plate_x": "-0.0005", "launch_angle": "+12"}]
    r = clean_pitches(raw_feed(spark, rows)).first()
    assert (float(r.velocity_mph), float(r.plate_x), float(r.launch_angle)) == (94.25, -0.001, 12.0)


def test_value_moving_to_the_next_column_is_a_new_version(spark):
    from dugout.plans.feed_health import duplicate_pitch_report

    schema = "game_pk bigint, at_bat_number bigint, pitch_number string, on_1b bigint, on_2b bigint, landed_at timestamp_ntz"
    row = lambda first, second: (1, 1, "1", first, second, None)
    moved = spark.createDataFrame([row(7, None), row(None, 7), row(None, 7)], schema)
    (found,) = duplicate_pitch_report(moved).collect()
    assert (found.deliveries, found.versions) == (3, 2)


def test_keys_beyond_the_packed_range_still_get_ids(spark):
    from dugout.operators.keys import assign_surrogate_keys

    keys = [(1, 1, 1), (1, 1, 1500), (1, 1, 1500), (1, 70000, 1), (1, 1, None), (1, 1, None), (1, None, 1)]
    rows = spark.createDataFrame([(*k, n) for n, k in enumerate(keys)], "game_id int, at_bat_number int, pitch_number int, x int")
    found = [r.pitch_id for r in assign_surrogate_keys(rows).collect()]
    assert found[1] == found[2] and found[4] == found[5]
    assert len(set(found)) == 5 and all(i < 0 for i in found[4:]) and all(i >= 0 for i in found[:4])


def test_dimension_load_defaults_and_repeats(spark, tmp_path):
    from dugout.plans.loading import load_dimension_tables

    players = spark.createDataFrame([(1, "A", "B"), (2, None, None)], "player_id bigint, first_name string, last_name string")
    lineups = spark.createDataFrame([(1, None, 1), (2, None, 1)], "lineup_id bigint, game_id bigint, player_id bigint")
    tables = {"players": players, "lineups": lineups}
    for _ in range(2):
        counts = {r.table_name: r.loaded + r.quarantined for r in load_dimension_tables(spark, tables, str(tmp_path)).collect()}
        assert counts == {"players": 2, "lineups": 2}
    explicit = lineups.selectExpr("*", "CAST(NULL AS boolean) AS is_starter")
    from dugout.sources.tables import conform_schema

    assert {r.is_starter for r in conform_schema(lineups, "lineups").collect()} == {True}
    assert {r.is_starter for r in conform_schema(explicit, "lineups").collect()} == {None}


def test_batter_who_loses_the_only_plate_appearance_disappears(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from dugout.streaming.feed_stream import read_batter_totals, stream_batter_totals

    feed = spark.read.parquet(f"{data_root}/sf0.001/pitch_feed.parquet").where("events = 'single' AND batter IS NOT NULL")
    pitch = feed.where("game_pk IS NOT NULL AND at_bat_number IS NOT NULL AND pitch_number IS NOT NULL").limit(1).cache()
    for batter, landed in ((1000, "2024-01-01"), (9_000_000, "2024-01-02")):
        moved = pitch.withColumn("batter", F.lit(batter).cast("bigint")).withColumn("landed_at", F.lit(landed).cast("timestamp_ntz"))
        moved.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        stream_batter_totals(spark, f"{tmp_path}/feed", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert [(r.batter_id, r.plate_appearances) for r in read_batter_totals(spark, str(tmp_path / "out")).collect()] == [(9_000_000, 1)]
