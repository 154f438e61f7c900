"""End-to-end loading jobs: ingest, report refresh, dimension loads and merges.

One-off loads write Parquet folders under a caller-given root.  Merges and
repeated loads go to lasting tables (:mod:`dugout.sources.lasting`) in blocks of
consecutive game ids: a merge rewrites only the blocks its batch touches, and
becomes visible in one step or not at all.  Merges are
idempotent: the merged state is a pure function of the rows seen, so
re-running a batch (after a failure, or twice by mistake) changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.clean import clean_pitches, require_feed_columns
from dugout.operators.keys import at_bat_id
from dugout.operators.plate_appearances import PA_KEYS, derive_at_bats, derive_pa_runs
from dugout.operators.quality import domain_rules, not_null_rules, width_rules
from dugout.plans import batting, pitching, runs, situational, trends
from dugout.schemas import (
    DIMENSION_KEYS,
    FOREIGN_KEYS,
    PITCH_COLUMNS,
)
from dugout.sources.feed import archive_raw_csv, read_pitch_feed
from dugout.sources.lasting import BLOCK, LastingTables, in_blocks, touched_blocks
from dugout.sources.tables import DIMENSIONS, conform_schema, cut_lineage, load_table, verify_load

POST_SCORES = ["post_home_score", "post_away_score"]
#: Pitches that one task groups into plate appearances: few enough to be sorted in memory.
PITCHES_PER_TASK = 1_000_000


def landed_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """The columns the landed files actually carry (from footers or the CSV header)."""
    if fmt == "csv":
        return spark.read.option("header", True).csv(path).columns
    return spark.read.parquet(path).columns


def ingest(
    spark: SparkSession,
    feed_path: str,
    root: str,
    start: str | None = None,
    end: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read, archive, clean, derive and load one date range; return table counts.

    Steps: check the landed files carry the required key columns (before
    anything is written), archive the raw rows as gzipped CSV, append the cleaned
    pitches to ``<root>/pitches`` under a new ``load_id``, derive plate
    appearances from exactly that load (reading back its typed columns, not
    re-parsing the raw feed) and append them to ``<root>/at_bats``.  Loading
    the same range twice doubles both tables -- appends never deduplicate,
    which is what the surrogate-key checks are for.
    """
    require_feed_columns(landed_columns(spark, feed_path, fmt))
    raw = read_pitch_feed(spark, feed_path, start, end, fmt)
    load_id = uuid.uuid4().hex
    archive_raw_csv(raw, f"{root}/archive/load_id={load_id}", "gzip")
    pitches = clean_pitches(raw).withColumn("load_id", F.lit(load_id))
    pitches.write.mode("append").partitionBy("load_id").parquet(f"{root}/pitches")
    loaded = spark.read.parquet(f"{root}/pitches/load_id={load_id}")
    tasks = max(1, -(-loaded.count() // PITCHES_PER_TASK))
    at_bats = derive_at_bats(loaded.repartition(tasks, *PA_KEYS)).withColumn("load_id", F.lit(load_id))
    at_bats.write.mode("append").partitionBy("load_id").parquet(f"{root}/at_bats")
    return verify_load(spark, {"pitches": f"{root}/pitches", "at_bats": f"{root}/at_bats"})


REPORT_NAMES = [
    "batting_performance",
    "clutch_hitting",
    "pitcher_batter_matchups",
    "rolling_trends",
    "run_expectancy",
]


def refresh_reports(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Rebuild the five core reports from the feed and save each as a table.

    Plate appearances (with real runs) are derived once and staged as a
    table, so the four reports that read them share one aggregation of the
    feed instead of recomputing it four times; the pitch report reads the
    cleaned feed directly.  Each report replaces its earlier version.
    Returns ``(report_name, row_count)``.
    """
    pitches = clean_pitches(raw, extra=POST_SCORES)
    stage = f"{root}/_stage/pa_runs_{uuid.uuid4().hex}"
    derive_pa_runs(pitches).write.mode("errorifexists").parquet(stage)
    pa_runs = spark.read.parquet(stage)
    at_bats = pa_runs.withColumn("runs_scored", F.lit(0).cast("bigint"))
    reports = {
        "batting_performance": batting.batting_performance(at_bats),
        "clutch_hitting": situational.clutch_hitting(at_bats),
        "pitcher_batter_matchups": pitching.pitcher_batter_matchups(pitches.select(*PITCH_COLUMNS)),
        "rolling_trends": trends.rolling_trends(at_bats),
        "run_expectancy": runs.run_expectancy(pa_runs),
    }
    paths = {}
    for name, df in reports.items():
        paths[name] = f"{root}/{name}"
        load_table(df, paths[name], "overwrite")
    return verify_load(spark, paths).withColumnRenamed("table_name", "report_name")


# ---------------------------------------------------------------------------
# Dimension tables
# ---------------------------------------------------------------------------


def validate_dimension(table: str, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of ``table`` with ``failed_rules``: every rule the row breaks.

    Rules: required values, coded domains, widths, key NULL or shared (all
    rows sharing a key fail, exact repeats included) and declared references
    with no parent.  Key counts and parent keys are aggregated before they
    are joined back, so the joins are one-to-one.
    """
    key = DIMENSION_KEYS[table]
    rules = not_null_rules(table, df) + domain_rules(table, df) + width_rules(table, df)
    shared = (
        df.groupBy(F.col(key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_k", F.lit(True).alias("_shared"))
    )
    out = df.join(shared, df[key] == shared["_k"], "left").drop("_k")
    rules.append(F.when(F.col(key).isNull() | F.col("_shared").isNotNull(), F.lit(f"primary_key:{key}")))
    links = [
        (col, tables[parent].select(pcol))
        for child, col, parent, pcol in FOREIGN_KEYS
        if child == table and parent in tables and col in df.columns
    ]
    return _require_parents(out, links, rules).select(*df.columns, "failed_rules")


def _require_parents(df: DataFrame, links: Sequence[tuple[str, DataFrame]], rules: Sequence[Column] = ()) -> DataFrame:
    """Add ``failed_rules``: those of ``rules``, and the links whose non-NULL value its parent's keys lack."""
    out, rules = df, list(rules)
    for i, (col, parent) in enumerate(links):
        alias = f"_p{i}"
        keys = parent.toDF(alias).where(F.col(alias).isNotNull()).distinct()
        out = out.join(keys, out[col] == keys[alias], "left")
        rules.append(F.when(F.col(col).isNotNull() & F.col(alias).isNull(), F.lit(f"fk:{col}")))
    failed = F.filter(F.array(*rules), lambda r: r.isNotNull()).alias("failed_rules")
    return out.select(*(df[c] for c in df.columns), failed)


def load_dimension_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Validate the dimension tables; load passing rows, quarantine failing ones.

    Passing rows go to ``<root>/<table>`` with the declared types; failing
    rows go to ``<root>/quarantine``, one folder per table, with their values
    (as JSON) and failed rules.  A later load replaces both.  Each validated table is staged once so the two
    writes do not validate twice.  Returns ``(table_name, loaded,
    quarantined)``.
    """
    run = uuid.uuid4().hex
    tables = {table: conform_schema(df, table) for table, df in tables.items()}
    for table, df in tables.items():
        stage = f"{root}/_stage/{table}_{run}"
        validate_dimension(table, df, tables).write.mode("errorifexists").parquet(stage)
        checked = spark.read.parquet(stage)
        passing = checked.where(F.size("failed_rules") == 0).drop("failed_rules")
        load_table(passing, f"{root}/{table}", "overwrite")
        failing = checked.where(F.size("failed_rules") > 0).select(
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_values"),
            "failed_rules",
        )
        load_table(failing, f"{root}/quarantine/table_name={table}", "overwrite")
    loaded = verify_load(spark, {t: f"{root}/{t}" for t in tables}).withColumnRenamed("row_count", "loaded")
    quarantined = (
        spark.read.parquet(f"{root}/quarantine")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("quarantined"))
    )
    return loaded.join(quarantined, "table_name", "left").select(
        "table_name", "loaded", F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined")
    )


# ---------------------------------------------------------------------------
# Merges keyed by natural keys
# ---------------------------------------------------------------------------

PITCH_KEYS = ["game_id", "at_bat_number", "pitch_number"]


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per natural key: the delivery with the latest ``landed_at``; ties go
    to the greatest clean values, compared left to right with NULL lowest.

    Rows in blocks stay in them.  Few pitches are delivered twice, so rows are dealt
    out before they are grouped: grouping each input file first would sort it whole
    and hardly make it smaller.
    """
    dealt = [BLOCK] if BLOCK in rows.columns else PITCH_KEYS
    keys = [*PITCH_KEYS, *(c for c in dealt if c not in PITCH_KEYS)]
    latest = F.max(F.struct("landed_at", *(c for c in PITCH_COLUMNS if c not in PITCH_KEYS)))
    found = rows.repartition(*dealt).groupBy(*keys).agg(latest.alias("_latest"))
    values = [F.col(c if c in keys else f"_latest.{c}").alias(c) for c in [*PITCH_COLUMNS, "landed_at"]]
    return found.select(*values, *(c for c in keys if c not in PITCH_KEYS))


def keyed_pitches(raw: DataFrame) -> DataFrame:
    """Cleaned rows that carry a complete natural key, with their ``landed_at``."""
    return clean_pitches(raw, extra=["landed_at"]).where(
        F.col("at_bat_number").isNotNull() & F.col("pitch_number").isNotNull()
    )


def upsert_pitches(tables: LastingTables, batch: DataFrame, name: str = "pitches_current") -> None:
    """Merge one landed batch into the table of current pitches.

    The batch is added to the game blocks it touches.  Only blocks that then hold a pitch
    twice, because an earlier batch had it too, are rewritten.
    """
    known = name in tables.names()
    stored = tables.append(name, latest_deliveries(in_blocks(keyed_pitches(batch))))
    if known:
        rows = in_blocks(tables.read(name, stored.blocks))
        twice = rows.groupBy(BLOCK, *PITCH_KEYS).count().where("count > 1")
        again = touched_blocks(twice)
        if again:
            tables.replace(name, latest_deliveries(in_blocks(tables.read(name, again))))
    tables.publish()


def merge_at_bats(tables: LastingTables, history: DataFrame, late: DataFrame, name: str = "at_bats") -> tuple[DataFrame, DataFrame]:
    """Recompute only the plate appearances that ``late`` pitches touch and merge them.

    ``history`` is every cleaned pitch known so far (old and new), at least of
    the touched games; ``late`` the newly landed cleaned pitches.  Touched plate appearances
    are recomputed from all of their pitches and replace their old rows;
    new ones are inserted; untouched game blocks are not rewritten.  Returns the touched ones as they
    were and as they are now.  The caller publishes the change.
    """
    touched = cut_lineage(
        in_blocks(late.where(F.col("at_bat_number").isNotNull()).select(*(F.col(k).cast("bigint") for k in PA_KEYS)).distinct())
    )
    keys = touched.select(*PA_KEYS)
    recomputed = derive_at_bats(history.join(keys, PA_KEYS, "left_semi"))
    old = tables.read(name, touched_blocks(touched)) if name in tables.names() else recomputed.limit(0)
    stored = tables.replace(name, in_blocks(old.join(keys, PA_KEYS, "left_anti").unionByName(recomputed)))
    return old.join(keys, PA_KEYS, "left_semi"), stored.rows.join(keys, PA_KEYS, "left_semi")


# ---------------------------------------------------------------------------
# Lasting databases
# ---------------------------------------------------------------------------

LOAD_LOG = "landed_date date, rows_landed bigint, rows_loaded bigint, rows_rejected bigint, plate_appearances bigint"


def nightly_load(tables: LastingTables, feed: DataFrame) -> DataFrame:
    """Load what landed on dates not loaded yet; return the log of all loads.

    The rows that landed on one calendar date are a batch.  New batches are cleaned and added to
    ``pitches``, the plate appearances they touch are recomputed in ``at_bats``, and
    ``load_log`` gets a row for each.  All three become visible in one step, so a run
    that breaks off can be repeated, and one without new batches changes nothing.
    """
    landed = F.to_date("landed_at")
    dates = feed.select(landed.alias("landed_date")).distinct()
    if "load_log" in tables.names():
        known = tables.read("load_log").select(F.col("landed_date").alias("known"))
        dates = dates.join(known, F.col("landed_date").eqNullSafe(F.col("known")), "left_anti")
    new = [r.landed_date for r in dates.collect()]  # as many as the calendar has days
    if new:
        timed = [d for d in new if d is not None]
        fresh = landed.isin(timed) if timed else F.lit(False)
        if timed:  # lets the scan skip files of other dates
            fresh &= F.col("landed_at").between(F.lit(min(timed)).cast("timestamp_ntz"), F.lit(max(timed) + dt.timedelta(1)).cast("timestamp_ntz"))
        batch = feed.where(fresh | F.col("landed_at").isNull() if None in new else fresh)
        stored = tables.append("pitches", in_blocks(clean_pitches(batch)))
        merge_at_bats(tables, tables.read("pitches", stored.blocks), stored.rows)
        keyed = F.col("game_pk").isNotNull() & F.col("batter").isNotNull() & F.col("pitcher").isNotNull()
        per_pa = batch.groupBy(landed.alias("landed_date"), "game_pk", "at_bat_number").agg(
            F.count(F.lit(1)).alias("landed"), F.count_if(keyed).alias("loaded")
        )
        log = per_pa.groupBy("landed_date").agg(
            F.sum("landed").alias("rows_landed"),
            F.sum("loaded").alias("rows_loaded"),
            F.sum(F.col("landed") - F.col("loaded")).alias("rows_rejected"),
            F.count_if((F.col("loaded") > 0) & F.col("at_bat_number").isNotNull()).alias("plate_appearances"),
        )
        tables.append("load_log", log)
        tables.publish()
    if "load_log" in tables.names():
        return tables.read("load_log")
    return feed.sparkSession.createDataFrame([], LOAD_LOG)


def _staged(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written once and read back, for steps that need them several times."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def build_database(tables: LastingTables, landed: Mapping[str, DataFrame], feed: DataFrame) -> DataFrame:
    """Build the six linked tables, parents first, from the landed tables and the raw feed.

    A row is loaded if it passes all rules of its table and every parent it names was itself
    loaded; so a bad team takes its players and games with it, and these their lineups and plate
    appearances.  The rest goes to ``rejected_<table>`` with its ``failed_rules``.  Omitted columns get
    their defaults, and pitches the ``at_bat_id`` of their plate appearance.  All tables
    replace earlier ones in one step.  Returns ``table_name, loaded, rejected``.
    """
    parents: dict[str, DataFrame] = {}

    def keep(table: str, checked: DataFrame) -> None:
        checked = _staged(checked, f"{tables.root}/_stage/{table}_{uuid.uuid4().hex}")
        parents[table] = tables.replace(table, checked.where(F.size("failed_rules") == 0).drop("failed_rules")).rows
        tables.replace(f"rejected_{table}", checked.where(F.size("failed_rules") > 0))

    for table in DIMENSIONS:
        keep(table, validate_dimension(table, conform_schema(landed[table], table), parents))
    pitches = clean_pitches(feed)
    players = parents["players"].select("player_id")
    people = [("batter_id", players), ("pitcher_id", players)]
    pas = conform_schema(derive_at_bats(pitches), "at_bats").withColumn("at_bat_id", at_bat_id())
    keep("at_bats", _require_parents(pas, [("game_id", parents["games"].select("game_id")), *people]))
    # Every numbered pitch has its plate appearance, and an id follows from its key.  So pitches need
    # only meet the few plate appearances that were turned away, not the many that were loaded.
    missing = tables.read("rejected_at_bats").select(*PA_KEYS, F.lit(True).alias("_missing"))
    loaded_id = F.when(F.col("_missing").isNull(), at_bat_id()).alias("at_bat_id")
    linked = conform_schema(pitches, "pitches").join(missing, PA_KEYS, "left").select(*PITCH_COLUMNS, loaded_id)
    orphan = F.when(F.col("at_bat_number").isNotNull() & F.col("at_bat_id").isNull(), F.lit("fk:at_bat_id"))
    keep("pitches", _require_parents(linked, people, [orphan]))
    tables.publish()
    counts = [
        tables.read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), "rows")
        for table in parents
        for kind, name in (("loaded", table), ("rejected", f"rejected_{table}"))
    ]
    return (
        reduce(DataFrame.unionAll, counts)
        .groupBy("table_name")
        .agg(*(F.sum(F.when(F.col("kind") == kind, F.col("rows"))).alias(kind) for kind in ("loaded", "rejected")))
    )
