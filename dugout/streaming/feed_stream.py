"""Streaming ingest of the landed pitch feed.

The landed feed folder is read as a file stream; Spark's checkpoint records
which files each micro-batch consumed, so a restarted query resumes exactly
where it stopped.  Sinks are either Spark's file sink (exactly-once through
its own commit log) or lasting tables that remember the last micro-batch
they include.

* :func:`stream_ingest` appends cleaned pitches (file sink).
* :func:`stream_at_bats` keeps the plate-appearance table current, late
  and re-delivered pitches included (``foreachBatch`` merge).
* :func:`stream_batter_totals` keeps per-batter counting totals over the
  current plate appearances.
* :func:`stream_game_state` keeps each game's latest state with a native
  streaming aggregation (state store) and upserts the changed games.

No watermark is set: rows can land weeks late and must still update their
plate appearance or game, so state is kept per game (a few numbers each),
which a RocksDB state store holds comfortably at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.clean import clean_pitches
from dugout.plans.batting import batting_counts
from dugout.plans.loading import merge_at_bats
from dugout.schemas import AT_BAT_COLUMNS, PITCH_COLUMNS, RAW_FEED_SCHEMA
from dugout.sources.lasting import BLOCK, LastingTables, in_blocks, touched_blocks
from dugout.sources.tables import cut_lineage, is_file


#: Landed files that one micro-batch takes, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000


def read_feed_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The landed feed as a stream, bound to the feed's declared schema.

    ``feed_path`` is the landing folder; a single landed file is streamed
    through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(RAW_FEED_SCHEMA)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, feed_path):
        folder, name = feed_path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(feed_path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(spark: SparkSession, feed_path: str, target: str, checkpoint: str) -> None:
    """Clean every landed row and append it to ``target`` exactly once.

    Runs until the currently landed files are processed (``availableNow``)
    and stops; rerun it -- or schedule it -- to pick up new files.
    """
    cleaned = clean_pitches(read_feed_stream(spark, feed_path))
    q = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    _run(q)


def _each_batch(spark: SparkSession, rows: DataFrame, root: str, checkpoint: str, job: str, change, mode: str = "append") -> None:
    """Apply ``change(tables, batch)`` to the lasting tables under ``root`` for each micro-batch.

    The tables remember the last batch that they include, so one that is replayed after
    a stop between publishing and Spark's own bookkeeping isn't applied twice.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        tables = LastingTables(spark, root)
        if tables.done(job, batch_id):
            batch.write.format("noop").mode("overwrite").save()  # a stream with state must still update it
            return
        batch.persist()
        change(tables, batch)
        tables.publish(**{job: batch_id})
        batch.unpersist()

    q = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def _upsert_at_bats(tables: LastingTables, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add the batch's pitches to the history and update the plate appearances they touch."""
    stored = tables.append("pitch_history", in_blocks(batch.select(*PITCH_COLUMNS)))
    return merge_at_bats(tables, tables.read("pitch_history", stored.blocks), stored.rows, "at_bats_live")


def stream_at_bats(spark: SparkSession, feed_path: str, root: str, checkpoint: str) -> None:
    """Keep table ``at_bats_live`` equal to the plate appearances of all rows seen."""
    _each_batch(spark, clean_pitches(read_feed_stream(spark, feed_path)), root, checkpoint, "at_bats", _upsert_at_bats)


TOTALS = ["plate_appearances", "hits", "home_runs", "walks", "strikeouts", "total_bases", "times_on_base"]


def _update_totals(tables: LastingTables, batch: DataFrame) -> None:
    before, after = _upsert_at_bats(tables, batch)
    less = batting_counts(before, ["batter_id"]).select("batter_id", *((-F.col(c)).alias(c) for c in TOTALS))
    change = cut_lineage(in_blocks(batting_counts(after, ["batter_id"]).select("batter_id", *TOTALS).unionByName(less), "batter_id"))
    totals = change.drop(BLOCK)
    if "batter_totals" in tables.names():
        totals = totals.unionByName(tables.read("batter_totals", touched_blocks(change)))
    summed = totals.groupBy("batter_id").agg(*(F.sum(c).alias(c) for c in TOTALS))
    tables.replace("batter_totals", in_blocks(summed, "batter_id"))


def stream_batter_totals(spark: SparkSession, feed_path: str, root: str, checkpoint: str) -> None:
    """Keep per-batter totals over the current plate appearances.

    Each micro-batch changes the totals by the difference between the touched plate appearances
    as they are now and as they were, so its cost depends on what it touches, not on the history.
    """
    _each_batch(spark, clean_pitches(read_feed_stream(spark, feed_path)), root, checkpoint, "batter_totals", _update_totals)


def read_batter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of all batters who have a plate appearance."""
    return LastingTables(spark, root).read("batter_totals").where("plate_appearances > 0").select("batter_id", *TOTALS)


def game_state_aggregate(cleaned: DataFrame) -> DataFrame:
    """Per game: row count and the state at its latest pitch in game order.

    Game order is (at_bat_number, pitch_number); rows with either NULL are
    counted but never latest; ties go to the greatest values.
    """
    ab, pn = F.col("at_bat_number"), F.col("pitch_number")
    state = F.struct(
        ab.alias("ab"),
        pn.alias("pn"),
        F.col("inning").alias("inning"),
        F.col("half_inning").alias("half_inning"),
        F.col("outs_before").alias("outs_before"),
        F.col("post_home_score").alias("home_score"),
        F.col("post_away_score").alias("away_score"),
    )
    return cleaned.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.max(F.when(ab.isNotNull() & pn.isNotNull(), state)).alias("s"),
    )


def game_state_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "game_id",
        F.col("s.inning").alias("inning"),
        F.col("s.half_inning").alias("half_inning"),
        F.col("s.outs_before").alias("outs_before"),
        F.col("s.home_score").cast("bigint").alias("home_score"),
        F.col("s.away_score").cast("bigint").alias("away_score"),
        "pitches",
    )


def _update_games(tables: LastingTables, updates: DataFrame) -> None:
    changed = in_blocks(game_state_columns(updates))
    rows = changed.drop(BLOCK)
    if "game_state" in tables.names():
        rows = tables.read("game_state", touched_blocks(changed)).join(rows.select("game_id"), "game_id", "left_anti").unionByName(rows)
    tables.replace("game_state", in_blocks(rows))


def stream_game_state(spark: SparkSession, feed_path: str, root: str, checkpoint: str) -> None:
    """Keep table ``game_state`` at each game's latest known state.

    The aggregation runs in Spark's state store (update mode); each
    micro-batch emits only the games that changed, which replace their rows
    in the touched game blocks.
    """
    cleaned = clean_pitches(read_feed_stream(spark, feed_path), extra=["post_home_score", "post_away_score"])
    _each_batch(spark, game_state_aggregate(cleaned), root, checkpoint, "game_state", _update_games, "update")


def read_game_state(spark: SparkSession, root: str) -> DataFrame:
    return LastingTables(spark, root).read("game_state").select(
        "game_id", "inning", "half_inning", "outs_before", "home_score", "away_score", "pitches"
    )


def read_at_bats_live(spark: SparkSession, root: str) -> DataFrame:
    return LastingTables(spark, root).read("at_bats_live").select(*AT_BAT_COLUMNS)
