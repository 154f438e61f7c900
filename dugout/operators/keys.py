"""Stable 64-bit surrogate keys derived from natural keys.

Serial ids depend on load order and hide double loads.  Here the ids are
pure functions of the natural key, the same on every run, cluster and
partitioning, so a repeated pitch repeats its ``pitch_id`` and a uniqueness
check exposes it.

* ``at_bat_id = game_id * 2^16 + at_bat_number``  (at_bat_number < 65,536)
* ``pitch_id  = at_bat_id * 2^10 + pitch_number`` (pitch_number < 1,024)

Within those bounds ids are injective and below 2^62.  A complete key beyond
them gets a hash of its parts from 2^62 upwards; a key with a NULL part gets a
negative one.  The three ranges never meet, and equal keys get equal ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AT_BAT_BITS = 16
PITCH_BITS = 10


_HASHED = 1 << 62


def _in_range(c: Column, bits: int) -> Column:
    return c.between(0, (1 << bits) - 1)


def _hash_id(*parts: Column) -> Column:
    """62 bits of a hash of the parts and of which of them are NULL."""
    return F.xxhash64(*parts, *(p.isNull() for p in parts)).bitwiseAND(F.lit(_HASHED - 1))


def at_bat_id(game_id: Column | str = "game_id", at_bat_number: Column | str = "at_bat_number") -> Column:
    g = F.col(game_id) if isinstance(game_id, str) else game_id
    a = F.col(at_bat_number) if isinstance(at_bat_number, str) else at_bat_number
    packed = g.cast("bigint") * F.lit(1 << AT_BAT_BITS) + a.cast("bigint")
    return (
        F.when(a.isNull() | g.isNull(), F.lit(None).cast("bigint"))
        .when(_in_range(g, 31) & _in_range(a, AT_BAT_BITS), packed)
        .otherwise(F.lit(_HASHED) + _hash_id(g.cast("bigint"), a.cast("bigint")))
    )


def assign_keys(pitches: DataFrame) -> DataFrame:
    """Add ``at_bat_id`` and ``pitch_id`` to cleaned pitch rows."""
    g, a, p = (F.col(c).cast("bigint") for c in ("game_id", "at_bat_number", "pitch_number"))
    complete = g.isNotNull() & a.isNotNull() & p.isNotNull()
    packs = _in_range(g, 31) & _in_range(a, AT_BAT_BITS) & _in_range(p, PITCH_BITS)
    pid = (
        F.when(~complete, -1 - _hash_id(g, a, p))
        .when(packs, (g * F.lit(1 << AT_BAT_BITS) + a) * F.lit(1 << PITCH_BITS) + p)
        .otherwise(F.lit(_HASHED) + _hash_id(g, a, p))
    )
    return pitches.withColumns({"at_bat_id": at_bat_id(g, a), "pitch_id": pid})


def assign_surrogate_keys(pitches: DataFrame) -> DataFrame:
    """Natural key parts with their derived ``at_bat_id`` and ``pitch_id``."""
    return assign_keys(pitches).select("game_id", "at_bat_number", "pitch_number", "at_bat_id", "pitch_id")
