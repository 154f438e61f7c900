"""Feed health: coverage by date, late landings, duplicates, coercions, games, scores.

These reports watch the landed feed itself -- what arrived, when, how
often, and whether it agrees with the games table -- so a backfill or a
late delivery can be checked before the batting reports are trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.parsing import date_from_text, lenient_int
from dugout.operators.clean import clean_pitches

_MICROS_PER_HOUR = 3_600_000_000


def result_distribution(at_bats: DataFrame) -> DataFrame:
    """Plate appearances per mapped result, most frequent first."""
    return (
        at_bats.groupBy("result")
        .agg(F.count(F.lit(1)).alias("plate_appearances"))
        .orderBy(F.desc("plate_appearances"), "result")
    )


def feed_coverage_by_date(pitches: DataFrame) -> DataFrame:
    """Per game date: distinct games, pitches and plate appearances held.

    Built as three algebraic roll-ups (per plate appearance, per game, per
    date) instead of distinct aggregates; each level is smaller than the
    one before, so only the first exchange carries pitch-scale data, and
    that one is map-side combined.
    """
    per_pa = (
        pitches.where(F.col("game_date").isNotNull())
        .groupBy("game_date", "game_id", "at_bat_number")
        .agg(F.count(F.lit(1)).alias("_pitches"))
    )
    per_game = per_pa.groupBy("game_date", "game_id").agg(
        F.sum("_pitches").alias("_pitches"), F.count("at_bat_number").alias("_pas")
    )
    return (
        per_game.groupBy("game_date")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("_pitches").cast("bigint").alias("pitches"),
            F.sum("_pas").cast("bigint").alias("plate_appearances"),
        )
        .orderBy("game_date")
    )


def late_row_report(raw: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per game date: rows landed, rows landed more than ``late_hours`` after the
    game's midnight, and the worst delay in whole hours (rounded down)."""
    d = date_from_text("game_date")
    delay = F.timestamp_diff("MICROSECOND", d.cast("timestamp_ntz"), F.col("landed_at"))
    return (
        raw.select(d.alias("game_date"), delay.alias("_delay"))
        .where(F.col("game_date").isNotNull())
        .groupBy("game_date")
        .agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.count_if(F.col("_delay") > late_hours * _MICROS_PER_HOUR).alias("late_rows"),
            F.max("_delay").alias("_max"),
        )
        .select(
            "game_date",
            "landed_rows",
            "late_rows",
            F.floor(F.col("_max") / F.lit(_MICROS_PER_HOUR)).cast("bigint").alias("max_delay_hours"),
        )
        .orderBy("game_date")
    )


def duplicate_pitch_report(raw: DataFrame) -> DataFrame:
    """Pitches delivered more than once, telling exact repeats from re-deliveries.

    ``versions`` counts distinct rows under a natural key comparing every
    column but ``landed_at``.  Rows are compared through a 96-bit
    fingerprint of those columns (xxhash64 plus murmur3), so the shuffle
    carries a few fixed-width columns per row instead of the whole row
    with its long play text.  Spark's hashes pass over NULLs, so which
    columns are NULL is hashed too: a value that moves to a neighbouring
    column makes a new version.
    """
    pn = lenient_int("pitch_number")
    columns = [c for c in raw.columns if c != "landed_at"]
    compared = [*columns, F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in columns))]
    keyed = raw.select(
        "game_pk",
        "at_bat_number",
        pn.alias("_pn"),
        F.xxhash64(*compared).alias("_h1"),
        F.hash(*compared).alias("_h2"),
        "landed_at",
    ).where(F.col("game_pk").isNotNull() & F.col("at_bat_number").isNotNull() & F.col("_pn").isNotNull())
    versions = keyed.groupBy("game_pk", "at_bat_number", "_pn", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("landed_at").alias("_first"),
        F.max("landed_at").alias("_last"),
    )
    return (
        versions.groupBy("game_pk", "at_bat_number", F.col("_pn").alias("pitch_number"))
        .agg(
            F.sum("_n").cast("bigint").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_landed"),
            F.max("_last").alias("last_landed"),
        )
        .where(F.col("deliveries") > 1)
    )


# Feed columns checked for values that cleaning turns into NULL.
COERCED_COLUMNS = {
    "release_speed": "velocity_mph",
    "plate_x": "plate_x",
    "plate_z": "plate_z",
    "launch_speed": "exit_velocity",
    "launch_angle": "launch_angle",
    "pitch_number": "pitch_number",
    "inning": "inning",
    "outs_when_up": "outs_before",
}


def numeric_coercion_report(raw: DataFrame) -> DataFrame:
    """Per feed column: non-NULL raw values that cleaning turned into NULL.

    The raw columns ride along through ``clean_pitches`` under a prefix, so
    the comparison is row by row with no join.  Only coerced values are
    exploded, and distinct texts are counted in two algebraic steps.
    """
    present = {r: c for r, c in COERCED_COLUMNS.items() if r in raw.columns}
    renamed = raw.withColumns({f"_raw_{r}": F.col(r) for r in present})
    clean = clean_pitches(renamed, extra=[f"_raw_{r}" for r in present])
    hits = [
        F.when(
            F.col(f"_raw_{r}").isNotNull() & F.col(c).isNull(),
            F.struct(F.lit(r).alias("column_name"), F.col(f"_raw_{r}").cast("string").alias("raw")),
        )
        for r, c in present.items()
    ]
    exploded = clean.select(F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("h"))
    per_text = exploded.groupBy("h.column_name", "h.raw").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_text.groupBy("column_name")
        .agg(F.sum("_n").cast("bigint").alias("coerced"), F.count(F.lit(1)).alias("distinct_values"))
        .orderBy("column_name")
    )


def derive_games_from_feed(pitches: DataFrame) -> DataFrame:
    """One game record per game from cleaned pitches with post-pitch scores.

    Date and teams are each the most frequent non-NULL value among the
    game's rows (ties: the smallest); the final score is the largest
    post-pitch score; plate appearances count distinct at-bat numbers.
    Per-game groups are a few hundred rows, so the mode's value counts stay
    small.
    """
    per_pa = pitches.groupBy("game_id", "at_bat_number").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("inning").alias("_inning"),
        F.max("post_home_score").alias("_home"),
        F.max("post_away_score").alias("_away"),
    )
    modes = pitches.groupBy("game_id").agg(
        F.mode("game_date", True).alias("game_date"),
        F.mode("home_team", True).alias("home_team"),
        F.mode("away_team", True).alias("away_team"),
    )
    totals = per_pa.groupBy("game_id").agg(
        F.max("_inning").cast("int").alias("inning_final"),
        F.max("_home").cast("bigint").alias("home_score"),
        F.max("_away").cast("bigint").alias("away_score"),
        F.sum("_n").cast("bigint").alias("pitches"),
        F.count("at_bat_number").alias("plate_appearances"),
    )
    return (
        modes.join(totals, "game_id")
        .select(
            "game_id",
            "game_date",
            "home_team",
            "away_team",
            "inning_final",
            "home_score",
            "away_score",
            "pitches",
            "plate_appearances",
        )
        .orderBy("game_id")
    )


def reconcile_game_scores(pitches: DataFrame, games: DataFrame) -> DataFrame:
    """Games whose final score in the feed disagrees with the games table, or that
    exist on one side only.

    The feed final is the largest post-pitch score per game.  Scores compare
    null-safely, so a NULL against a number is a mismatch.
    """
    feed = pitches.groupBy(F.col("game_id").cast("bigint").alias("game_id")).agg(
        F.max("post_home_score").cast("bigint").alias("feed_home"),
        F.max("post_away_score").cast("bigint").alias("feed_away"),
    )
    table_rows = games.select(
        F.col("game_id").cast("bigint").alias("game_id"),
        F.col("home_score").cast("int").alias("table_home"),
        F.col("away_score").cast("int").alias("table_away"),
    ).distinct()
    both = table_rows.withColumn("_listed", F.lit(True)).join(feed.withColumn("_played", F.lit(True)), "game_id", "full_outer")
    agree = F.col("table_home").eqNullSafe(F.col("feed_home")) & F.col("table_away").eqNullSafe(F.col("feed_away"))
    status = (
        F.when(F.col("_listed").isNull(), "missing_in_games")
        .when(F.col("_played").isNull(), "missing_in_feed")
        .when(~agree, "score_mismatch")
    )
    # A game that is only listed is reported once, with its largest scores.
    listed_only = F.col("status") == "missing_in_feed"
    version = F.when(~listed_only, F.struct("table_home", "table_away"))
    return (
        both.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .groupBy("game_id", "feed_home", "feed_away", "status", version.alias("_version"))
        .agg(F.max("table_home").alias("table_home"), F.max("table_away").alias("table_away"))
        .select("game_id", "feed_home", "feed_away", "table_home", "table_away", "status")
        .orderBy("game_id", "status")
    )
