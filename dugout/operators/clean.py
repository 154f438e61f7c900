"""Raw feed -> typed pitch rows.

Each step is a narrow transformation (no shuffle), so cleaning runs inside
the scan's whole-stage-codegen span and scales with the number of files.
``clean_pitches`` chains them in order: select and rename, flag runners,
normalise the half-inning, coerce numerics, parse the date, drop rows that
lack their ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.parsing import (
    date_from_text,
    lenient_decimal,
    lenient_int,
    strip_all_whitespace,
)
from dugout.schemas import PITCH_COLUMN_MAP, PITCHES_SCHEMA, REQUIRED_FEED_COLUMNS

# Target decimal types of the parsed measurement columns.
_DECIMALS = {
    "velocity_mph": (5, 2),
    "plate_x": (6, 3),
    "plate_z": (6, 3),
    "launch_angle": (6, 2),
    "exit_velocity": (6, 2),
}
# Text columns that hold whole numbers.
_TEXT_INTS = ["pitch_number", "inning", "outs_before"]
_RUNNERS = ["runner_on_1b", "runner_on_2b", "runner_on_3b"]


def require_feed_columns(columns: Sequence[str], required: Sequence[str] = REQUIRED_FEED_COLUMNS) -> None:
    """Raise ``ValueError`` naming any required feed column missing from ``columns``."""
    missing = [c for c in required if c not in columns]
    if missing:
        raise ValueError(f"pitch feed lacks required columns: {', '.join(missing)}")


def select_pitch_columns(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Keep the mapped feed columns that are present, renamed; pass ``extra`` through."""
    cols = [F.col(src).alias(dst) for src, dst in PITCH_COLUMN_MAP.items() if src in raw.columns]
    cols += [F.col(c) for c in extra if c in raw.columns]
    return raw.select(*cols)


def flag_runners(df: DataFrame) -> DataFrame:
    """A runner id on a base becomes true, an empty base false."""
    present = [c for c in _RUNNERS if c in df.columns]
    return df.withColumns({c: F.col(c).isNotNull() for c in present})


def normalize_half_inning(df: DataFrame) -> DataFrame:
    """Lower-case the half-inning and remove its white space; NULL stays NULL."""
    if "half_inning" not in df.columns:
        return df
    return df.withColumn("half_inning", strip_all_whitespace(F.lower("half_inning")))


def coerce_numerics(df: DataFrame) -> DataFrame:
    """Parse numeric text leniently; junk becomes NULL."""
    out = {}
    for name, (p, s) in _DECIMALS.items():
        if name in df.columns:
            out[name] = lenient_decimal(name, p, s)
    for name in _TEXT_INTS:
        if name in df.columns:
            out[name] = lenient_int(name)
    return df.withColumns(out)


def parse_game_date(df: DataFrame) -> DataFrame:
    """Parse ``YYYY-MM-DD`` text to a date."""
    if "game_date" not in df.columns:
        return df
    return df.withColumn("game_date", date_from_text("game_date"))


def drop_unkeyed_pitches(df: DataFrame) -> DataFrame:
    """Drop rows lacking pitcher, batter or game."""
    return df.where(
        F.col("pitcher_id").isNotNull() & F.col("batter_id").isNotNull() & F.col("game_id").isNotNull()
    )


def _to_pitch_types(df: DataFrame, extra: Sequence[str]) -> DataFrame:
    cols = []
    for field in PITCHES_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    cols += [F.col(c) for c in extra if c in df.columns]
    return df.select(*cols)


def clean_pitches(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Typed pitch rows from raw feed rows.

    Rows lacking game, batter or pitcher are dropped; every other row is
    kept, repeats and re-deliveries included.  ``extra`` names raw columns
    to carry along unchanged (for example ``post_home_score`` or
    ``landed_at``), which jobs that need them append after the pitch
    columns.
    """
    for c in ("game_pk", "batter", "pitcher"):
        if c not in raw.columns:
            raise ValueError(f"pitch feed lacks required column {c}")
    extra = [c for c in extra if c not in PITCH_COLUMN_MAP]
    return (
        raw.transform(lambda d: select_pitch_columns(d, extra))
        .where(
            F.col("pitcher_id").isNotNull()
            & F.col("batter_id").isNotNull()
            & F.col("game_id").isNotNull()
        )
        .transform(flag_runners)
        .transform(normalize_half_inning)
        .transform(coerce_numerics)
        .transform(parse_game_date)
        .transform(lambda d: _to_pitch_types(d, extra))
    )
