"""Queries without exact reference SQL, checked against brute-force versions."""

import math
import os

import duckdb
import pandas as pd
import pytest

from dugout import jobs
from dugout.operators.keys import assign_keys
from dugout.plans.reference import reference_sql


def _clean_df(data_dir):
    sql = reference_sql("clean_pitches")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pitch_feed AS SELECT * FROM read_parquet('{data_dir}/pitch_feed.parquet')")
    df = con.execute(sql).fetchdf()
    con.close()
    return df


def _rank_ok(values, got, q, tol):
    s = sorted(values)
    n = len(s)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= tol * n + 1e-9


@pytest.fixture(scope="module")
def clean_sf001(data_root):
    return _clean_df(f"{data_root}/sf0.01")


def test_velocity_percentiles(spark, data_root, clean_sf001):
    got = jobs.approx_velocity_percentiles(spark, f"{data_root}/sf0.01").collect()
    df = clean_sf001.dropna(subset=["pitch_type", "velocity_mph"])
    assert len(got) == df.pitch_type.nunique()
    for r in got:
        vals = [float(v) for v in df[df.pitch_type == r.pitch_type].velocity_mph]
        assert r.pitches == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, v, q, 0.01), (r.pitch_type, q, v)


def test_exit_velocity_quantiles(spark, data_root, clean_sf001):
    got = jobs.approx_exit_velocity_quantiles(spark, f"{data_root}/sf0.01").collect()
    df = clean_sf001[(clean_sf001.pitch_result == "hit_into_play") & clean_sf001.exit_velocity.notna()]
    assert len(got) == df.batter_id.nunique()
    for r in got:
        vals = [float(v) for v in df[df.batter_id == r.batter_id].exit_velocity]
        assert r.batted_balls == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, 0.01) and _rank_ok(vals, r.p90, 0.9, 0.01)


def test_distinct_opponents(spark, data_root, clean_sf001):
    got = {r.batter_id: r for r in jobs.approx_distinct_opponents(spark, f"{data_root}/sf0.01").collect()}
    exact = clean_sf001.groupby("batter_id").agg(pitches=("pitcher_id", "size"), d=("pitcher_id", "nunique"))
    assert set(got) == set(exact.index)
    for b, row in exact.iterrows():
        assert got[b].pitches == row.pitches
        if row.d <= 20:
            assert got[b].distinct_pitchers == row.d
        else:
            assert abs(got[b].distinct_pitchers - row.d) <= 0.15 * row.d


def test_surrogate_keys_are_stable_and_distinct(spark, data_root):
    df = jobs.assign_surrogate_keys(spark, f"{data_root}/odd")
    pdf = df.toPandas()
    complete = pdf.dropna(subset=["game_id", "at_bat_number", "pitch_number"])
    per_key = complete.groupby(["game_id", "at_bat_number", "pitch_number"]).pitch_id.nunique()
    assert (per_key == 1).all()
    assert complete.groupby("pitch_id")[["game_id", "at_bat_number", "pitch_number"]].nunique().max().max() == 1
    incomplete = pdf[pdf[["at_bat_number", "pitch_number"]].isna().any(axis=1)]
    assert incomplete.pitch_id.notna().all() and (incomplete.pitch_id < 0).all()
    assert (complete.pitch_id >= 0).all()
    assert pdf[pdf.at_bat_number.isna()].at_bat_id.isna().all()
    # Same ids under a different partitioning.
    again = assign_keys(jobs.clean_pitches(spark, f"{data_root}/odd").repartition(3)).toPandas()
    assert sorted(again.pitch_id) == sorted(pdf.pitch_id)


def test_hot_cold_streaks_match_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    streaks = jobs.hot_cold_streaks(spark, d).toPandas()
    trends = jobs.rolling_trends(spark, d).toPandas().sort_values(["batter_id", "game_seq"])
    expected = []
    for b, g in trends.groupby("batter_id"):
        status = ["hot" if o is not None and not pd.isna(o) and o >= 0.9 else
                  "cold" if o is not None and not pd.isna(o) and o <= 0.55 else None for o in g.rolling_ops]
        seqs = list(g.game_seq)
        i = 0
        while i < len(seqs):
            if status[i] is None:
                i += 1
                continue
            j = i
            while j + 1 < len(seqs) and status[j + 1] == status[i] and seqs[j + 1] == seqs[j] + 1:
                j += 1
            if j - i + 1 >= 3:
                expected.append((b, status[i], seqs[i], seqs[j]))
            i = j + 1
    got = sorted(zip(streaks.batter_id, streaks.streak_type, streaks.start_seq, streaks.end_seq))
    assert got == sorted(expected)
