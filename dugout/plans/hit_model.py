"""How likely a batted ball is a hit, given how fast and how steeply it left the bat.

The plane of exit velocity and launch angle is divided into cells, coarse ones into
finer ones.  A cell's hit rate is drawn towards that of the cell around it, the
more so the fewer balls it holds, so thin regions fall back on their
surroundings and busy ones show their own shape.  The tables of cells are grouped
counts; their number depends on the range of the measurements, not on the balls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.plans.loading import PITCH_KEYS
from dugout.schemas import HIT_RESULTS
from dugout.sources.tables import cut_lineage

#: Sides of the cells, in mph and degrees, from coarse to fine.
CELLS = [40, 20, 10, 5]
#: Balls of its surroundings that each cell's own ones are mixed with.
BORROWED = 50


def batted_balls(pitches: DataFrame) -> DataFrame:
    """Balls in play with both measurements, an outcome and a date, with ``is_hit`` and ``season``."""
    measured = F.col("exit_velocity").isNotNull() & F.col("launch_angle").isNotNull()
    told = F.col("hit_type").isNotNull() & F.col("game_date").isNotNull()
    return pitches.where((F.col("pitch_result") == "hit_into_play") & measured & told).select(
        *PITCH_KEYS,
        "exit_velocity",
        "launch_angle",
        F.col("hit_type").isin(HIT_RESULTS).alias("is_hit"),
        F.year("game_date").alias("season"),
    )


def hit_probability_model(pitches: DataFrame) -> DataFrame:
    """Hit probability of every batted ball of the latest season, learnt from the earlier ones.

    ``pitches`` hold each pitch once.  Returns ``game_id, at_bat_number, pitch_number, is_hit,
    hit_probability``; nothing if there is no earlier season.  Only the two measurements count, so
    equal ones get equal probabilities.
    """
    balls = cut_lineage(batted_balls(pitches))
    latest = balls.agg(F.max("season")).first()[0]
    earlier, rated = balls.where(F.col("season") < latest), balls.where(F.col("season") == latest)
    overall = earlier.agg(F.avg(F.col("is_hit").cast("int"))).first()[0]
    rated = rated.withColumn("hit_probability", F.lit(overall).cast("double")).where("hit_probability IS NOT NULL")
    for side in CELLS:
        cell = {"across": F.floor(F.col("exit_velocity") / side), "up": F.floor(F.col("launch_angle") / side)}
        counts = earlier.withColumns(cell).groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_hit").alias("hits"))
        mixed = (F.coalesce("hits", F.lit(0)) + BORROWED * F.col("hit_probability")) / (F.coalesce("n", F.lit(0)) + BORROWED)
        rated = rated.withColumns(cell).join(counts, list(cell), "left").withColumn("hit_probability", mixed).drop("n", "hits", *cell)
    return rated.select(*PITCH_KEYS, "is_hit", "hit_probability")
