"""Every job with reference SQL matches DuckDB on the small and the odd table sets."""

import pytest

from dugout import jobs
from dugout.plans.reference import available, reference_sql
from tests.compare import diff, duckdb_rows

# Jobs whose inputs the odd tables (NULLs, repeats, repeated keys) stress most.
ODD_SET = [
    "clean_pitches",
    "derive_at_bats",
    "derive_pa_runs",
    "batting_performance",
    "clutch_hitting",
    "pitcher_batter_matchups",
    "rolling_trends",
    "run_expectancy",
    "re24_matrix",
    "event_run_values",
    "check_primary_keys",
    "check_not_null",
    "duplicate_pitch_report",
    "reconcile_game_scores",
    "season_standings",
    "upsert_pitches",
    "archive_raw_feed",
    "stream_live_game_state",
    "nightly_load",
    "build_database",
    "strategy_run_values",
    "win_probability_added",
    "underperforming_lineup_slots",
    "credit_runs",
    "complete_player_records",
]


def _check(spark, data_dir, name):
    result = getattr(jobs, name)(spark, data_dir)
    rows = result.collect()
    cols, ref = duckdb_rows(data_dir, reference_sql(name))
    assert result.columns == cols
    problems = diff(rows, ref)
    assert not problems, problems


@pytest.mark.parametrize("name", available())
def test_matches_reference_sf0001(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_SET)
def test_matches_reference_odd(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)
