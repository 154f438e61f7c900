"""Batters and pitchers rated together, each corrected for the opponents they faced.

Every plate appearance's weight is explained by the league mean, the batter's
number and the pitcher's number; a penalty on the numbers' squares pulls
players with few plate appearances towards the mean.  That is a sparse system of
linear equations with one unknown per player.  Only the sums per (batter,
pitcher) pair enter it, so the plate appearances are aggregated once.  Batters
are eliminated by hand, and the pitchers' system is solved by conjugate
gradients: each step is two joins of the pair sums with one row per player, and
only a few scalars reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.plans.batting import counts_for_woba, woba_weight
from dugout.sources.tables import cut_lineage

#: Weight of the squares of the players' numbers.
PENALTY = 100.0
#: Steps after which a solution counts as out of reach; some tens are usual.
MOST_STEPS = 500


def _through_batters(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Per pitcher: ``values`` (``pitcher_id, v``) carried to the batters they faced and back."""
    per_batter = pairs.join(values, "pitcher_id").groupBy("batter_id").agg(
        (F.sum(F.col("n") * F.col("v")) / (F.first("batter_n") + PENALTY)).alias("w")
    )
    return pairs.join(per_batter, "batter_id").groupBy("pitcher_id").agg(F.sum(F.col("n") * F.col("w")).alias("back"))


def _dot(a: str, b: str, scale: Column | None = None) -> Column:
    product = F.col(a) * F.col(b)
    return F.sum(product if scale is None else product / scale)


def solve_pitchers(pairs: DataFrame, tolerance: float) -> DataFrame:
    """``pitcher_id, x``: the pitchers' numbers, off by less than ``tolerance``.

    ``pairs`` holds for every pair that met its plate appearances ``n`` and the sum
    ``s`` of their weights' distances from the mean, with ``batter_n`` and ``batter_s``
    summed over the batter.  The equations' smallest eigenvalue is at least the penalty, so
    the error is at most what the equations are off by, divided by it.
    """
    own = pairs.groupBy("pitcher_id").agg(
        (F.sum("n") + PENALTY).alias("weight"),
        F.sum(F.col("s") - F.col("n") * F.col("batter_s") / (F.col("batter_n") + PENALTY)).alias("off"),
    )
    weight = F.col("weight")
    state = own.select("pitcher_id", "weight", F.lit(0.0).alias("x"), "off", (F.col("off") / weight).alias("step"))
    for _ in range(MOST_STEPS):
        state = cut_lineage(state)
        moved = cut_lineage(
            state.join(_through_batters(pairs, state.select("pitcher_id", F.col("step").alias("v"))), "pitcher_id")
            .withColumn("change", weight * F.col("step") - F.col("back"))
            .drop("back")
        )
        told = moved.agg(
            _dot("off", "off").alias("error"),
            _dot("off", "off", weight).alias("now"),
            _dot("step", "change").alias("along"),
            _dot("off", "change", weight).alias("mixed"),
            _dot("change", "change", weight).alias("own"),
        ).first()
        if not told.error or told.error**0.5 <= tolerance * PENALTY:
            return state.select("pitcher_id", "x")
        length = told.now / told.along
        later = max(0.0, told.now - 2 * length * told.mixed + length**2 * told.own)
        off = F.col("off") - length * F.col("change")
        state = moved.select(
            "pitcher_id",
            "weight",
            (F.col("x") + length * F.col("step")).alias("x"),
            off.alias("off"),
            (off / weight + later / told.now * F.col("step")).alias("step"),
        )
    raise RuntimeError(f"no solution within {MOST_STEPS} steps")


def opponent_adjusted_woba(at_bats: DataFrame, weights: dict | None = None, tolerance: float = 1e-5) -> DataFrame:
    """Weighted on-base average of every batter and pitcher against an average opponent.

    Uses the plate appearances that count in :func:`dugout.plans.batting.woba_leaders`.  The
    players' numbers minimise the squared errors of all plate appearances plus
    ``PENALTY`` times the numbers' squares; that solution is unique.  Returns ``role,
    player_id, plate_appearances, adjusted_woba`` (the mean plus the player's number):
    high is good for batters and bad for pitchers.  Whoever does both has two rows.
    """
    counted = at_bats.where(counts_for_woba() & F.col("batter_id").isNotNull() & F.col("pitcher_id").isNotNull())
    sums = cut_lineage(
        counted.groupBy("batter_id", "pitcher_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(woba_weight(weights)).cast("double").alias("total")
        )
    )
    mean = sums.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    centred = sums.select("batter_id", "pitcher_id", "n", (F.col("total") - F.col("n") * mean).alias("s"))
    batters = centred.groupBy("batter_id").agg(F.sum("n").alias("batter_n"), F.sum("s").alias("batter_s"))
    pairs = cut_lineage(centred.join(batters, "batter_id"))
    pitchers = solve_pitchers(pairs, tolerance)

    faced = pairs.join(pitchers, "pitcher_id")
    number = (F.first("batter_s") - F.sum(F.col("n") * F.col("x"))) / (F.first("batter_n") + PENALTY)
    batting = faced.groupBy(F.col("batter_id").alias("player_id")).agg(
        F.sum("n").alias("plate_appearances"), (number + mean).alias("adjusted_woba")
    )
    pitching = faced.groupBy(F.col("pitcher_id").alias("player_id")).agg(
        F.sum("n").alias("plate_appearances"), (F.first("x") + mean).alias("adjusted_woba")
    )
    return batting.select(F.lit("batter").alias("role"), "*").unionByName(pitching.select(F.lit("pitcher").alias("role"), "*"))
