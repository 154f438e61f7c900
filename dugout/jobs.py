"""Runnable jobs: one function per named job, each taking ``(spark, data_dir)``.

``data_dir`` holds the landed tables as ``<name>.parquet`` (``pitch_feed``,
``teams``, ``players``, ``games``, ``lineups``).  Each job reads what it
needs, runs the library's operators and returns a DataFrame; nothing is
collected.  Jobs that write tables put them in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.clean import clean_pitches as _clean
from dugout.operators.keys import assign_surrogate_keys as _assign_surrogate_keys
from dugout.operators.plate_appearances import derive_at_bats as _derive_at_bats
from dugout.operators.plate_appearances import derive_pa_runs as _derive_pa_runs
from dugout.operators import quality
from dugout.plans import (
    adjusted,
    batting,
    feed_health,
    hit_model,
    lineup_order,
    pitching,
    players,
    run_credit,
    runs,
    situational,
    standings,
    strategy,
    trends,
)
from dugout.plans import loading
from dugout.schemas import PITCH_COLUMNS
from dugout.sources import feed as _feed
from dugout.sources.lasting import LastingTables
from dugout.sources.tables import (
    DIMENSIONS,
    new_run_root,
    read_dimensions,
    read_table,
    shared_root,
    table_path,
    write_clustered,
)
from dugout.streaming import feed_stream

# Raw columns that some jobs carry through cleaning.
POST_SCORES = ["post_home_score", "post_away_score"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pitch_feed")


def _lasting_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """The folder in which ``job`` keeps its tables for the feed in ``data_dir`` between calls."""
    return f"{shared_root(spark)}/dugout/{job}/{hashlib.sha256(data_dir.encode()).hexdigest()[:24]}"


def _pitches(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    return _clean(_raw(spark, data_dir), extra=extra)


def _at_bats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derive_at_bats(_pitches(spark, data_dir))


def _pa_runs(spark: SparkSession, data_dir: str, keep_start_score: bool = False) -> DataFrame:
    return _derive_pa_runs(_pitches(spark, data_dir, POST_SCORES), keep_start_score)


# --- cleaning and plate appearances ---------------------------------------


def clean_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pitch rows from the raw feed."""
    return _pitches(spark, data_dir)


def derive_at_bats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One plate-appearance row per game and at-bat number."""
    return _at_bats(spark, data_dir)


def derive_pa_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate appearances with the runs scored during each."""
    return _pa_runs(spark, data_dir)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable 64-bit ids for every cleaned pitch and its plate appearance."""
    return _assign_surrogate_keys(_pitches(spark, data_dir))


# --- the five core reports --------------------------------------------------


def batting_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate line per batter with at least 20 plate appearances."""
    return batting.batting_performance(_at_bats(spark, data_dir))


def clutch_hitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 30 batters by average with runners in scoring position."""
    return situational.clutch_hitting(_at_bats(spark, data_dir))


def pitcher_batter_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitch effectiveness per pitcher, batter and pitch type."""
    return pitching.pitcher_batter_matchups(_pitches(spark, data_dir))


def rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 15-game form per batter."""
    return trends.rolling_trends(_at_bats(spark, data_dir))


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs scored by base-out state."""
    return runs.run_expectancy(_pa_runs(spark, data_dir))


# --- more batting -------------------------------------------------------------


def batting_performance_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.batting_performance_by_season(_at_bats(spark, data_dir))


def batting_leaders_named(spark: SparkSession, data_dir: str) -> DataFrame:
    report = batting.batting_performance(_at_bats(spark, data_dir))
    return batting.batting_leaders_named(report, read_table(spark, data_dir, "players"))


def team_batting_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    pitches = _pitches(spark, data_dir)
    return batting.team_batting_by_season(
        _derive_at_bats(pitches), pitches, read_table(spark, data_dir, "teams")
    )


def optimize_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's nine regulars in the order that scores the most runs, per season."""
    pitches = _pitches(spark, data_dir)
    return lineup_order.optimize_lineups(batting.with_batting_team(_derive_at_bats(pitches), pitches))


def lineup_slot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.lineup_slot_performance(_at_bats(spark, data_dir), read_table(spark, data_dir, "lineups"))


def matchup_batting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.matchup_batting_lines(_at_bats(spark, data_dir))


def pitcher_allowed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.pitcher_allowed_lines(_at_bats(spark, data_dir))


def situational_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return situational.situational_splits(_at_bats(spark, data_dir))


def batter_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.batter_game_log(_at_bats(spark, data_dir))


def hot_cold_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hot_cold_streaks(_at_bats(spark, data_dir))


def woba_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.woba_leaders(_at_bats(spark, data_dir))


def result_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_health.result_distribution(_at_bats(spark, data_dir))


# --- pitching -------------------------------------------------------------------


def zone_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching.zone_matchups(_pitches(spark, data_dir))


def batter_pitch_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching.batter_pitch_type_profile(_pitches(spark, data_dir))


def pitcher_arsenal(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching.pitcher_arsenal(_pitches(spark, data_dir))


def pitch_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching.pitch_type_summary(_pitches(spark, data_dir))


def pitch_mix_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching.pitch_mix_by_season(_pitches(spark, data_dir))


def pitcher_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    pitches = _pitches(spark, data_dir)
    return pitching.pitcher_game_log(pitches, _derive_at_bats(pitches))


def approx_velocity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching.approx_velocity_percentiles(_pitches(spark, data_dir))


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching.approx_distinct_opponents(_pitches(spark, data_dir))


def approx_exit_velocity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching.approx_exit_velocity_quantiles(_pitches(spark, data_dir))


# --- run values -------------------------------------------------------------------


def re24_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    pitches = _pitches(spark, data_dir, POST_SCORES)
    return runs.re24_matrix(_derive_pa_runs(pitches, keep_start_score=True), pitches)


def credit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run with its runner, its batter and the pitcher it is charged to."""
    raw = _raw(spark, data_dir).withColumns({name: F.col(raw_name) for raw_name, name in run_credit.RUNNERS.items()})
    return run_credit.credit_runs(_clean(raw, extra=[*POST_SCORES, *run_credit.RUNNERS.values()]))


def event_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    pitches = _pitches(spark, data_dir, POST_SCORES)
    return runs.event_run_values(_derive_pa_runs(pitches, keep_start_score=True), pitches)


def strategy_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run values of bunts, steals and intentional walks in every base-out state."""
    pitches = _pitches(spark, data_dir, POST_SCORES)
    return strategy.strategy_run_values(_derive_pa_runs(pitches, keep_start_score=True), pitches)


def win_probability_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each batter added to their team's chances of winning."""
    pitches = _pitches(spark, data_dir, POST_SCORES)
    return strategy.win_probability_added(_derive_at_bats(pitches), feed_health.derive_games_from_feed(pitches))


def underperforming_lineup_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's batting-order slots against the league's."""
    pitches = _pitches(spark, data_dir, POST_SCORES)
    pas = _derive_pa_runs(pitches, keep_start_score=True)
    return strategy.underperforming_lineup_slots(pas, pitches, read_table(spark, data_dir, "lineups"))


def opponent_adjusted_woba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted on-base averages corrected for the opponents faced."""
    return adjusted.opponent_adjusted_woba(_at_bats(spark, data_dir))


def hit_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit probability of the latest season's batted balls, learnt from earlier seasons."""
    return hit_model.hit_probability_model(loading.latest_deliveries(loading.keyed_pitches(_raw(spark, data_dir))))


# --- feed health --------------------------------------------------------------------


def feed_coverage_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_health.feed_coverage_by_date(_pitches(spark, data_dir))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_health.late_row_report(_raw(spark, data_dir))


def duplicate_pitch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_health.duplicate_pitch_report(_raw(spark, data_dir))


def numeric_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_health.numeric_coercion_report(_raw(spark, data_dir))


def derive_games_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_health.derive_games_from_feed(_pitches(spark, data_dir, POST_SCORES))


def reconcile_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_health.reconcile_game_scores(
        _pitches(spark, data_dir, POST_SCORES), read_table(spark, data_dir, "games")
    )


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings of every season, league and division."""
    tables = read_dimensions(spark, data_dir, ["games", "teams"])
    return standings.season_standings(tables["games"], tables["teams"])


# --- data quality ------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(read_dimensions(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_domains(read_dimensions(spark, data_dir))


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_widths(read_dimensions(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_primary_keys(read_dimensions(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(read_dimensions(spark, data_dir))


def complete_player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """A valid record for every player named in the players, lineups or pitch tables."""
    dims = read_dimensions(spark, data_dir)
    pitches = _pitches(spark, data_dir, ["stand", "p_throws"])
    return players.complete_player_records(dims["players"], dims["lineups"], dims["games"], dims["teams"], pitches)


def audit_fact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = read_dimensions(spark, data_dir, ["players", "games"])
    return quality.audit_fact_links(_pitches(spark, data_dir), dims["players"], dims["games"])


def audit_lineup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_lineup_coverage(_at_bats(spark, data_dir), read_table(spark, data_dir, "lineups"))


# --- reading, archiving and loading ---------------------------------------------------

# The default range of read_pitch_feed: one regular season.
SEASON_START, SEASON_END = "2023-04-01", "2023-09-30"
# Landing time separating the first load from the late rows in merge_late_at_bats.
LATE_CUTOFF = "2024-07-01 00:00:00"


def read_pitch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pitch rows of the 2023 regular season (April 1 to September 30), uncleaned."""
    return _feed.read_pitch_feed(spark, table_path(data_dir, "pitch_feed"), SEASON_START, SEASON_END)


def backfill_pitch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole feed in weekly chunks; return the rows landed.

    The target folder belongs to the feed's files as they are now, so a call
    after a stop goes on with the missing chunks, and new files start afresh.
    """
    path = table_path(data_dir, "pitch_feed")
    target = f"{shared_root(spark)}/dugout/backfill_pitch_feed/{_feed.files_digest(spark, path)}"
    return _feed.backfill_pitch_feed(spark, path, target)


def archive_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw feed as CSV and return the archive read back with the feed's types."""
    root = new_run_root(spark, "archive_raw_feed")
    _feed.archive_raw_csv(_raw(spark, data_dir), f"{root}/archive")
    return _feed.read_archive(spark, f"{root}/archive")


def ingest_pitch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole feed into empty pitches and at_bats tables; return their counts."""
    root = new_run_root(spark, "ingest_pitch_feed")
    return loading.ingest(spark, table_path(data_dir, "pitch_feed"), root)


def write_pitches_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned pitches laid out for skipping; return the table read back."""
    root = new_run_root(spark, "write_pitches_clustered")
    path = f"{root}/pitches_clustered"
    write_clustered(_pitches(spark, data_dir), path)
    return spark.read.parquet(path).select(*PITCH_COLUMNS)


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five core reports as tables; return their row counts."""
    root = _lasting_root(spark, data_dir, "refresh_reports")
    return loading.refresh_reports(spark, _raw(spark, data_dir), root)


def load_dimension_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the dimension tables, quarantining failing rows."""
    root = new_run_root(spark, "load_dimension_tables")
    # Read as landed: only then can the load tell an absent column from a NULL.
    landed = {name: spark.read.parquet(table_path(data_dir, name)) for name in DIMENSIONS}
    return loading.load_dimension_tables(spark, landed, root)


def upsert_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into pitches_current one landing year at a time; return the table."""
    tables = LastingTables(spark, new_run_root(spark, "upsert_pitches"))
    raw = _raw(spark, data_dir)
    years = [r[0] for r in raw.select(F.year("landed_at").alias("y")).distinct().orderBy("y").collect()]
    for y in years:
        batch = raw.where(F.year("landed_at") == y) if y is not None else raw.where(F.col("landed_at").isNull())
        loading.upsert_pitches(tables, batch)
    return tables.read("pitches_current")


def merge_late_at_bats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build at_bats from rows landed by the cutoff, then merge the late rows in."""
    tables = LastingTables(spark, new_run_root(spark, "merge_late_at_bats"))
    raw = _raw(spark, data_dir)
    in_time = F.coalesce(F.col("landed_at") <= F.lit(LATE_CUTOFF).cast("timestamp_ntz"), F.lit(False))
    early, late = _clean(raw.where(in_time)), _clean(raw.where(~in_time))
    for history, landed in ((early, early), (_clean(raw), late)):
        loading.merge_at_bats(tables, history, landed, "at_bats_merged")
        tables.publish()
    return tables.read("at_bats_merged")


def nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load what has landed since the last call into this feed's lasting tables; return the log of all loads."""
    return loading.nightly_load(LastingTables(spark, _lasting_root(spark, data_dir, "nightly_load")), _raw(spark, data_dir))


def build_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six linked tables from all landed ones; return how many rows each took and turned away."""
    # Read as landed: only then can the load tell an absent column from a NULL.
    landed = {name: spark.read.parquet(table_path(data_dir, name)) for name in DIMENSIONS}
    tables = LastingTables(spark, _lasting_root(spark, data_dir, "build_database"))
    return loading.build_database(tables, landed, _raw(spark, data_dir))


# --- streaming ------------------------------------------------------------------------
#
# Calling one of these again goes on where the last call stopped.


def stream_ingest_pitch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _lasting_root(spark, data_dir, "stream_ingest_pitch_feed")
    feed_stream.stream_ingest(spark, table_path(data_dir, "pitch_feed"), f"{root}/pitches_stream", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/pitches_stream").select(*PITCH_COLUMNS)


def stream_at_bats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _lasting_root(spark, data_dir, "stream_at_bats_upsert")
    feed_stream.stream_at_bats(spark, table_path(data_dir, "pitch_feed"), root, f"{root}/_checkpoint")
    return feed_stream.read_at_bats_live(spark, root)


def stream_batter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _lasting_root(spark, data_dir, "stream_batter_totals")
    feed_stream.stream_batter_totals(spark, table_path(data_dir, "pitch_feed"), root, f"{root}/_checkpoint")
    return feed_stream.read_batter_totals(spark, root)


def stream_live_game_state(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _lasting_root(spark, data_dir, "stream_live_game_state")
    feed_stream.stream_game_state(spark, table_path(data_dir, "pitch_feed"), root, f"{root}/_checkpoint")
    return feed_stream.read_game_state(spark, root)
