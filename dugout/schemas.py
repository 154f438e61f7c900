"""Table schemas, the raw-feed column mapping and the coded vocabularies.

The raw feed arrives in the source's own column names and with numeric
looking text kept as text.  Cleaning keeps 25 of its columns under the
names of the ``pitches`` table; plate appearances are then derived from
those pitches.  Dimension tables (teams, players, games, lineups) are
validated against the widths and coded values declared here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw pitch feed, in landed column order, with landed types.
RAW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("game_pk", T.LongType()),
        T.StructField("game_date", T.StringType()),
        T.StructField("game_type", T.StringType()),
        T.StructField("batter", T.LongType()),
        T.StructField("pitcher", T.LongType()),
        T.StructField("at_bat_number", T.LongType()),
        T.StructField("pitch_number", T.StringType()),
        T.StructField("pitch_type", T.StringType()),
        T.StructField("release_speed", T.StringType()),
        T.StructField("release_spin_rate", T.LongType()),
        T.StructField("plate_x", T.StringType()),
        T.StructField("plate_z", T.StringType()),
        T.StructField("zone", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("events", T.StringType()),
        T.StructField("des", T.StringType()),
        T.StructField("launch_speed", T.StringType()),
        T.StructField("launch_angle", T.StringType()),
        T.StructField("stand", T.StringType()),
        T.StructField("p_throws", T.StringType()),
        T.StructField("inning", T.StringType()),
        T.StructField("inning_topbot", T.StringType()),
        T.StructField("outs_when_up", T.StringType()),
        T.StructField("on_1b", T.LongType()),
        T.StructField("on_2b", T.LongType()),
        T.StructField("on_3b", T.LongType()),
        T.StructField("home_score", T.LongType()),
        T.StructField("away_score", T.LongType()),
        T.StructField("post_home_score", T.LongType()),
        T.StructField("post_away_score", T.LongType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

RAW_FEED_COLUMNS = [f.name for f in RAW_FEED_SCHEMA.fields]

# Feed columns that must exist for pitches and plate appearances to be keyed.
REQUIRED_FEED_COLUMNS = ["game_pk", "batter", "pitcher", "at_bat_number", "pitch_number"]

# The 25 kept feed columns and their names in the pitches table.
PITCH_COLUMN_MAP = {
    "game_pk": "game_id",
    "batter": "batter_id",
    "pitcher": "pitcher_id",
    "pitch_number": "pitch_number",
    "pitch_type": "pitch_type",
    "release_speed": "velocity_mph",
    "plate_x": "plate_x",
    "plate_z": "plate_z",
    "zone": "zone",
    "description": "pitch_result",
    "events": "hit_type",
    "launch_angle": "launch_angle",
    "launch_speed": "exit_velocity",
    "at_bat_number": "at_bat_number",
    "inning": "inning",
    "inning_topbot": "half_inning",
    "outs_when_up": "outs_before",
    "on_1b": "runner_on_1b",
    "on_2b": "runner_on_2b",
    "on_3b": "runner_on_3b",
    "home_score": "home_score",
    "away_score": "away_score",
    "home_team": "home_team",
    "away_team": "away_team",
    "game_date": "game_date",
}

# Cleaned pitches, in table column order.
PITCHES_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.IntegerType()),
        T.StructField("batter_id", T.IntegerType()),
        T.StructField("pitcher_id", T.IntegerType()),
        T.StructField("at_bat_number", T.IntegerType()),
        T.StructField("pitch_number", T.IntegerType()),
        T.StructField("pitch_type", T.StringType()),
        T.StructField("velocity_mph", T.DecimalType(5, 2)),
        T.StructField("plate_x", T.DecimalType(6, 3)),
        T.StructField("plate_z", T.DecimalType(6, 3)),
        T.StructField("zone", T.IntegerType()),
        T.StructField("pitch_result", T.StringType()),
        T.StructField("hit_type", T.StringType()),
        T.StructField("launch_angle", T.DecimalType(6, 2)),
        T.StructField("exit_velocity", T.DecimalType(6, 2)),
        T.StructField("inning", T.IntegerType()),
        T.StructField("half_inning", T.StringType()),
        T.StructField("outs_before", T.IntegerType()),
        T.StructField("runner_on_1b", T.BooleanType()),
        T.StructField("runner_on_2b", T.BooleanType()),
        T.StructField("runner_on_3b", T.BooleanType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("game_date", T.DateType()),
    ]
)

PITCH_COLUMNS = [f.name for f in PITCHES_SCHEMA.fields]

# Plate appearances, in table column order.
AT_BATS_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("at_bat_number", T.LongType()),
        T.StructField("batter_id", T.LongType()),
        T.StructField("pitcher_id", T.LongType()),
        T.StructField("inning", T.LongType()),
        T.StructField("half_inning", T.StringType()),
        T.StructField("outs_before", T.LongType()),
        T.StructField("runner_on_1b", T.BooleanType()),
        T.StructField("runner_on_2b", T.BooleanType()),
        T.StructField("runner_on_3b", T.BooleanType()),
        T.StructField("hit_type", T.StringType()),
        T.StructField("home_score", T.LongType()),
        T.StructField("away_score", T.LongType()),
        T.StructField("game_date", T.TimestampNTZType()),
        T.StructField("result", T.StringType()),
        T.StructField("is_hit", T.BooleanType()),
        T.StructField("runs_scored", T.LongType()),
        T.StructField("is_rbi", T.BooleanType()),
    ]
)

AT_BAT_COLUMNS = [f.name for f in AT_BATS_SCHEMA.fields]

# Columns whose end-of-plate-appearance value is carried to the at_bats row.
AT_BAT_STATE_COLUMNS = [
    "batter_id",
    "pitcher_id",
    "inning",
    "half_inning",
    "outs_before",
    "runner_on_1b",
    "runner_on_2b",
    "runner_on_3b",
    "hit_type",
    "home_score",
    "away_score",
    "game_date",
]

# Raw event label -> plate-appearance result.  Labels not listed map to "other".
PA_RESULT_MAP = {
    "single": "single",
    "double": "double",
    "triple": "triple",
    "home_run": "home_run",
    "strikeout": "strikeout",
    "walk": "walk",
    "hit_by_pitch": "hbp",
    "field_out": "field_out",
    "grounded_into_double_play": "gdp",
    "force_out": "field_out",
    "sac_fly": "sac_fly",
    "sac_bunt": "sac_bunt",
}

HIT_RESULTS = ["single", "double", "triple", "home_run"]

# Pitch outcome labels counted by the pitch-effectiveness reports.
SWINGING_STRIKE_LABELS = ["swinging_strike", "swinging_strike_blocked"]
CALLED_STRIKE_LABELS = ["called_strike"]
BALL_LABELS = ["ball", "blocked_ball"]
IN_PLAY_LABELS = ["hit_into_play"]

# Base states, runner on first/second/third marked by its base number.
BASE_STATES = ["___", "1__", "_2_", "__3", "12_", "1_3", "_23", "123"]

# ---------------------------------------------------------------------------
# Dimension tables
# ---------------------------------------------------------------------------

TEAMS_SCHEMA = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("season_year", T.IntegerType()),
    ]
)

PLAYERS_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("bats", T.StringType()),
        T.StructField("throws", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("jersey_number", T.IntegerType()),
    ]
)

GAMES_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("home_team_id", T.LongType()),
        T.StructField("away_team_id", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("inning_final", T.IntegerType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("venue", T.StringType()),
        T.StructField("game_type", T.StringType()),
    ]
)

LINEUPS_SCHEMA = T.StructType(
    [
        T.StructField("lineup_id", T.LongType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("batting_order", T.IntegerType()),
        T.StructField("fielding_position", T.StringType()),
        T.StructField("is_starter", T.BooleanType()),
    ]
)

DIMENSION_SCHEMAS = {
    "teams": TEAMS_SCHEMA,
    "players": PLAYERS_SCHEMA,
    "games": GAMES_SCHEMA,
    "lineups": LINEUPS_SCHEMA,
}

# Each dimension table's key column.
DIMENSION_KEYS = {
    "teams": "team_id",
    "players": "player_id",
    "games": "game_id",
    "lineups": "lineup_id",
}

# Columns that must be non-NULL (beyond each table's key).
REQUIRED_COLUMNS = {
    "teams": ["team_id", "team_name", "abbreviation", "season_year"],
    "players": ["player_id"],
    "games": ["game_id", "game_date", "season_year"],
    "lineups": ["lineup_id"],
}

# Allowed coded values; NULL always passes.
DOMAINS = {
    "teams": {"league": ["AL", "NL"], "division": ["East", "West", "Central"]},
    "players": {"bats": ["L", "R", "S"], "throws": ["L", "R"]},
    "games": {"game_type": ["regular", "playoff", "wildcard"]},
}

# Inclusive integer ranges; NULL passes.
RANGES = {"lineups": {"batting_order": (1, 9)}}

# Maximum text lengths in characters.
WIDTHS = {
    "teams": {"team_name": 100, "abbreviation": 5, "league": 2, "division": 7},
    "players": {
        "first_name": 100,
        "last_name": 100,
        "position": 5,
        "bats": 1,
        "throws": 1,
    },
    "games": {"venue": 100, "game_type": 20},
    "lineups": {"fielding_position": 5},
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("players", "team_id", "teams", "team_id"),
    ("games", "home_team_id", "teams", "team_id"),
    ("games", "away_team_id", "teams", "team_id"),
    ("lineups", "game_id", "games", "game_id"),
    ("lineups", "player_id", "players", "player_id"),
    ("lineups", "team_id", "teams", "team_id"),
]

# Column defaults applied when a column is absent from the input.
COLUMN_DEFAULTS = {
    "lineups": {"is_starter": True},
    "pitches": {"runner_on_1b": False, "runner_on_2b": False, "runner_on_3b": False},
    "at_bats": {
        "runner_on_1b": False,
        "runner_on_2b": False,
        "runner_on_3b": False,
        "is_hit": False,
        "runs_scored": 0,
        "is_rbi": False,
    },
}
