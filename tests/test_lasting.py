"""Lasting tables: changes appear in one step, and jobs that stop half-way can be repeated."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from dugout import jobs
from dugout.operators.clean import clean_pitches
from dugout.operators.plate_appearances import derive_at_bats
from dugout.plans import loading
from dugout.schemas import AT_BAT_COLUMNS, PITCH_COLUMNS
from dugout.sources.feed import archive_raw_csv, read_archive
from dugout.sources.lasting import LastingTables, in_blocks
from dugout.sources.tables import new_run_root, read_table, write_clustered
from dugout.streaming import feed_stream
from tests.compare import diff
from tests.test_hand_cases import raw_feed


@pytest.fixture
def root(spark):
    return new_run_root(spark, "test")


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "pitch_feed")


class Stopped(Exception):
    pass


def stop_at(monkeypatch, step):
    """Let a job's writes to lasting tables fail from the ``step``-th on, publishing included."""
    calls = []
    for name in ("_store", "publish"):
        real = getattr(LastingTables, name)

        def counted(self, *args, real=real, **kwargs):
            calls.append(1)
            if len(calls) >= step:
                raise Stopped
            return real(self, *args, **kwargs)

        monkeypatch.setattr(LastingTables, name, counted)


def test_changes_show_when_published(spark, root):
    tables = LastingTables(spark, root)
    rows = spark.createDataFrame([(1, "a"), (1500, "b")], "game_id bigint, v string")
    assert tables.append("t", in_blocks(rows)).blocks == [0, 1]
    assert LastingTables(spark, root).names() == []
    tables.publish(job=4)
    tables.replace("t", in_blocks(spark.createDataFrame([(2, "c")], "game_id bigint, v string")))
    seen = LastingTables(spark, root)
    assert {r.v for r in seen.read("t").collect()} == {"a", "b"}
    assert [r.v for r in seen.read("t", [1, 7]).collect()] == ["b"]
    assert {r.v for r in tables.read("t").collect()} == {"c", "b"}
    assert seen.done("job", 4) and not seen.done("job", 5) and not seen.done("other", 0)
    tables.publish()
    with pytest.raises(RuntimeError):
        seen.publish()


def same_tables(tables, feed):
    pitches = clean_pitches(feed)
    assert not diff(tables.read("pitches").select(*PITCH_COLUMNS).collect(), pitches.collect())
    assert not diff(tables.read("at_bats").select(*AT_BAT_COLUMNS).collect(), derive_at_bats(pitches).collect())


def test_nightly_load_in_many_runs(spark, root, feed):
    cuts = [dt.datetime(2021, 8, 1), dt.datetime(2023, 5, 1), dt.datetime(2030, 1, 1)]
    for cut in cuts:
        log = loading.nightly_load(LastingTables(spark, root), feed.where(F.col("landed_at") < F.lit(cut).cast("timestamp_ntz")))
    same_tables(LastingTables(spark, root), feed)
    once = loading.nightly_load(LastingTables(spark, f"{root}-once"), feed)
    assert not diff(log.collect(), once.collect())
    before = LastingTables(spark, root)._number
    loading.nightly_load(LastingTables(spark, root), feed)
    assert LastingTables(spark, root)._number == before


@pytest.mark.parametrize("step", [1, 2, 3, 4])
def test_nightly_load_after_a_stop(spark, root, feed, step):
    first = feed.where(F.year("landed_at") < 2023)
    loading.nightly_load(LastingTables(spark, root), first)
    with pytest.MonkeyPatch.context() as patch:
        stop_at(patch, step)
        with pytest.raises(Stopped):
            loading.nightly_load(LastingTables(spark, root), feed)
    same_tables(LastingTables(spark, root), first)
    loading.nightly_load(LastingTables(spark, root), feed)
    same_tables(LastingTables(spark, root), feed)


def test_nothing_landed(spark, root, feed):
    assert loading.nightly_load(LastingTables(spark, root), feed.limit(0)).collect() == []


def test_upsert_keeps_rows_when_stopped(spark, root, feed):
    loading.upsert_pitches(LastingTables(spark, root), feed.where(F.year("landed_at") < 2023))
    before = LastingTables(spark, root).read("pitches_current").collect()
    with pytest.MonkeyPatch.context() as patch:
        stop_at(patch, 2)
        with pytest.raises(Stopped):
            loading.upsert_pitches(LastingTables(spark, root), feed)
    assert not diff(LastingTables(spark, root).read("pitches_current").collect(), before)


def test_upsert_rewrites_only_blocks_with_known_pitches(spark, root):
    def load(*rows):
        loading.upsert_pitches(LastingTables(spark, root), raw_feed(spark, list(rows)))
        found = LastingTables(spark, root).read("pitches_current")
        return found.inputFiles(), {(r.game_id, r.at_bat_number, r.batter_id) for r in found.collect()}

    first, _ = load({"game_pk": 1, "at_bat_number": 1, "batter": 7}, {"game_pk": 5001, "at_bat_number": 1, "batter": 7})
    second, rows = load({"game_pk": 1, "at_bat_number": 2, "batter": 7})
    assert set(first) < set(second) and len(rows) == 3
    third, rows = load({"game_pk": 1, "at_bat_number": 1, "batter": 8})  # the same landing time: the greater batter counts
    assert rows == {(1, 1, 8), (1, 2, 7), (5001, 1, 7)}
    assert len(set(second) & set(third)) == 1


@pytest.mark.parametrize(
    ("stream", "read"),
    [
        (feed_stream.stream_at_bats, feed_stream.read_at_bats_live),
        (feed_stream.stream_batter_totals, feed_stream.read_batter_totals),
        (feed_stream.stream_game_state, feed_stream.read_game_state),
    ],
)
def test_streams_restart(spark, root, feed, stream, read):
    landing = f"{root}-landing"
    feed.where(F.year("landed_at") < 2023).coalesce(1).write.parquet(landing)
    stream(spark, landing, root, f"{root}/_checkpoint")
    feed.where(F.year("landed_at") >= 2023).coalesce(1).write.mode("append").parquet(landing)
    with pytest.MonkeyPatch.context() as patch:
        # The tables are published, but the stream stops before it notes the batch as done.
        real = LastingTables.publish

        def publish_and_stop(self, **steps):
            real(self, **steps)
            raise Stopped

        patch.setattr(LastingTables, "publish", publish_and_stop)
        with pytest.raises(Exception, match="Stopped"):
            stream(spark, landing, root, f"{root}/_checkpoint")
    stream(spark, landing, root, f"{root}/_checkpoint")
    stream(spark, landing, f"{root}-once", f"{root}-once/_checkpoint")
    assert not diff(read(spark, root).collect(), read(spark, f"{root}-once").collect())


def test_ingest_keeps_undated_rows(spark, root):
    raw_feed(spark, [{}, {"game_date": None, "at_bat_number": 2}]).write.parquet(f"{root}/feed")
    counts = {r.table_name: r.row_count for r in loading.ingest(spark, f"{root}/feed", f"{root}/tables").collect()}
    assert counts == {"pitches": 2, "at_bats": 2}
    dated = loading.ingest(spark, f"{root}/feed", f"{root}/dated", "2023-05-01", "2023-05-01").collect()
    assert {r.row_count for r in dated} == {1}


def test_ingest_archives_every_value_in_little_space(spark, root, feed):
    feed.write.parquet(f"{root}/feed")
    loading.ingest(spark, f"{root}/feed", f"{root}/tables")
    (archive,) = glob.glob(f"{root.removeprefix('file:')}/tables/archive/*")
    assert not diff(read_archive(spark, archive).collect(), feed.collect())
    archive_raw_csv(feed, f"{root}/plain")
    sizes = [sum(map(os.path.getsize, glob.glob(f"{p}/part-*"))) for p in (archive, f"{root.removeprefix('file:')}/plain")]
    assert 0 < sizes[0] < sizes[1] / 3


def test_ingest_groups_pitches_in_parts_of_bounded_size(spark, root, feed, monkeypatch):
    monkeypatch.setattr(loading, "PITCHES_PER_TASK", 1000)
    feed.write.parquet(f"{root}/feed")
    loading.ingest(spark, f"{root}/feed", f"{root}/tables")
    at_bats = spark.read.parquet(f"{root}/tables/at_bats")
    pitches = clean_pitches(feed)
    assert len(at_bats.inputFiles()) == -(-pitches.count() // 1000) > 1
    assert not diff(at_bats.select(*AT_BAT_COLUMNS).collect(), derive_at_bats(pitches).collect())


def test_bad_team_takes_its_rows_with_it(spark, root):
    teams = spark.createDataFrame(
        [(1, "Ash", "AAA", "AL", "East", 2023), (2, "Bay", "BBB", "XL", "East", 2023), (3, "Cod", "CCC", None, None, 2023)],
        "team_id bigint, team_name string, abbreviation string, league string, division string, season_year int",
    )
    players = spark.createDataFrame([(7, 1), (8, 2), (9, 3), (10, None)], "player_id bigint, team_id bigint")
    day = dt.date(2023, 5, 1)
    games = spark.createDataFrame(
        [(1, 1, 3, day, 2023), (2, 1, 2, day, 2023)],
        "game_id bigint, home_team_id bigint, away_team_id bigint, game_date date, season_year int",
    )
    lineups = spark.createDataFrame([(1, 1, 7), (2, 2, 7), (3, 1, 8), (4, 1, 9)], "lineup_id bigint, game_id bigint, player_id bigint")
    feed = raw_feed(
        spark,
        [{}, {"at_bat_number": 2, "batter": 8}, {"game_pk": 2}, {"at_bat_number": None}, {"game_pk": 2, "at_bat_number": None}, {"batter": 10, "at_bat_number": 3}],
    )
    landed = {"teams": teams, "players": players, "games": games, "lineups": lineups}
    for _ in range(2):
        found = {r.table_name: (r.loaded, r.rejected) for r in loading.build_database(LastingTables(spark, root), landed, feed).collect()}
        assert found == {"teams": (2, 1), "players": (3, 1), "games": (1, 1), "lineups": (2, 2), "at_bats": (2, 2), "pitches": (4, 2)}
    tables = LastingTables(spark, root)
    assert {r.is_starter for r in tables.read("lineups").collect()} == {True}
    assert {(r.at_bat_number, r.at_bat_id is None) for r in tables.read("pitches").collect()} == {(1, False), (3, False), (None, True)}
    assert {r.failed_rules[0] for r in tables.read("rejected_lineups").collect()} == {"fk:game_id", "fk:player_id"}

def test_database_build_keeps_no_uncompressed_copies(spark, data_root, monkeypatch):
    def unexpected(rows):
        raise AssertionError("all rows would be stored uncompressed")

    monkeypatch.setattr(loading, "cut_lineage", unexpected)
    found = {r.table_name: r.loaded + r.rejected for r in jobs.build_database(spark, f"{data_root}/sf0.001").collect()}
    assert found["pitches"] == jobs.clean_pitches(spark, f"{data_root}/sf0.001").count()


def test_clustered_pitches_skip_by_every_column(spark, tmp_path, data_root):
    pyarrow = pytest.importorskip("pyarrow.parquet")
    pitches = clean_pitches(read_table(spark, f"{data_root}/sf0.01", "pitch_feed"))
    write_clustered(pitches, f"{tmp_path}/clustered", rows_per_file=500)
    files = [pyarrow.read_metadata(f) for f in glob.glob(f"{tmp_path}/clustered/*.parquet")]
    assert 60 < len(files) <= 100
    common = {c: pitches.where(f"{c} IS NOT NULL").groupBy(c).count().orderBy(F.desc("count")).first()[0]
              for c in ("game_date", "game_id", "pitcher_id", "batter_id", "pitch_type", "hit_type")}
    for column, value in common.items():
        read = 0
        for f in files:
            at = f.schema.names.index(column)
            stats = [f.row_group(g).column(at).statistics for g in range(f.num_row_groups)]
            read += sum(s.has_min_max and s.min <= value <= s.max for s in stats)
        assert read <= 0.8 * len(files), (column, value, read)  # one pitch type has a third of all rows
    assert spark.read.parquet(f"{tmp_path}/clustered").count() == pitches.count()
