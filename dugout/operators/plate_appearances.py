"""Pitches -> plate appearances (one row per game and at-bat number).

A plate appearance carries the game state as of its end: for each state
column, the value on the latest pitch (by pitch number) where that column
is non-NULL.  A NULL pitch number ranks after every number and, among
pitches tied on position (repeats, re-deliveries), the greatest value wins,
so the result never depends on row order or partitioning.

The whole derivation is one aggregation keyed by ``(game_id,
at_bat_number)``: a single shuffle whose groups are one plate appearance's
pitches, so no key can grow hot.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.metrics import pa_result
from dugout.schemas import AT_BAT_STATE_COLUMNS, AT_BATS_SCHEMA, HIT_RESULTS

PA_KEYS = ["game_id", "at_bat_number"]


def last_known(column: str, order: str = "pitch_number") -> Column:
    """Aggregate: the column's value on the latest pitch where it is non-NULL.

    The ordering struct ``(order IS NULL, order, value)`` puts NULL
    positions last and settles ties by the greatest value; ``max`` skips
    the NULL structs of pitches where the column is NULL.
    """
    c, o = F.col(column), F.col(order)
    key = F.struct(o.isNull().alias("o_null"), o.alias("o"), c.alias("v"))
    return F.max(F.when(c.isNotNull(), key)).getField("v")


def _state_aggregates(pitches: DataFrame) -> list[Column]:
    return [last_known(c).alias(c) for c in AT_BAT_STATE_COLUMNS if c in pitches.columns]


def _finish(pas: DataFrame, runs: Column, extra: dict | None = None) -> DataFrame:
    result = pa_result("hit_type")
    cols = []
    for field in AT_BATS_SCHEMA.fields:
        name = field.name
        if name == "result":
            expr = result
        elif name == "is_hit":
            expr = result.isin(*HIT_RESULTS)
        elif name == "runs_scored":
            expr = runs
        elif name == "is_rbi":
            expr = F.lit(False)
        elif name in pas.columns:
            expr = F.col(name)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(field.dataType).alias(name))
    cols += [expr.alias(name) for name, expr in (extra or {}).items()]
    return pas.select(*cols)


def derive_at_bats(pitches: DataFrame) -> DataFrame:
    """One plate-appearance row per ``(game_id, at_bat_number)`` of cleaned pitches.

    Pitches with a NULL at-bat number make no plate appearance.  ``result``
    maps the raw event label, ``is_hit`` flags the four hits, and
    ``runs_scored`` / ``is_rbi`` are the 0 / false placeholders of the
    at_bats table (see :func:`derive_pa_runs` for actual runs).
    """
    pas = (
        pitches.where(F.col("at_bat_number").isNotNull())
        .groupBy(*PA_KEYS)
        .agg(*_state_aggregates(pitches))
    )
    return _finish(pas, F.lit(0))


def derive_pa_runs(
    pitches: DataFrame, keep_start_score: bool = False, also: Mapping[str, Column] | None = None
) -> DataFrame:
    """Plate appearances with the runs actually scored during each.

    ``pitches`` are cleaned rows that also carry ``post_home_score`` and
    ``post_away_score``.  The batting side is away in the top half and home
    in the bottom half; runs are its largest post-pitch score minus its
    smallest pre-pitch score over the plate appearance's pitches (NULLs
    ignored), NULL when the half is unknown or no score is known.

    With ``keep_start_score`` the result also carries ``start_score``, the
    batting side's smallest pre-pitch score over the plate appearance,
    which run-expectancy work measures the rest of the inning from.
    ``also`` names further aggregates over a plate appearance's pitches.
    """
    pas = (
        pitches.where(F.col("at_bat_number").isNotNull())
        .groupBy(*PA_KEYS)
        .agg(
            *_state_aggregates(pitches),
            F.max("post_away_score").alias("_max_post_away"),
            F.min("away_score").alias("_min_pre_away"),
            F.max("post_home_score").alias("_max_post_home"),
            F.min("home_score").alias("_min_pre_home"),
            *(expr.alias(name) for name, expr in (also or {}).items()),
        )
    )
    half = F.col("half_inning")
    runs = F.when(half == "top", F.col("_max_post_away") - F.col("_min_pre_away")).when(
        half == "bot", F.col("_max_post_home") - F.col("_min_pre_home")
    )
    extra = {name: F.col(name) for name in also or {}}
    if keep_start_score:
        start = F.when(half == "top", F.col("_min_pre_away")).when(
            half == "bot", F.col("_min_pre_home")
        )
        extra["start_score"] = start.cast("bigint")
    return _finish(pas, runs, extra)
