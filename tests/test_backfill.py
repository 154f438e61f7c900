"""Backfill covers the whole range, skips unreadable chunks and resumes after a stop."""

import datetime as dt
from collections import Counter
import os
import threading

import pytest

from dugout import jobs
from dugout.sources import feed
from dugout.sources.feed import backfill_pitch_feed, date_chunks
from dugout.sources.tables import shared_root


def test_chunks_cover_every_date():
    for days in range(0, 30):
        start = dt.date(2023, 8, 1)
        end = start + dt.timedelta(days=days)
        chunks = date_chunks(start, end, 7)
        covered = set()
        for a, b in chunks:
            covered |= {a + dt.timedelta(days=i) for i in range((b - a).days + 1)}
        assert covered == {start + dt.timedelta(days=i) for i in range(days + 1)}
        assert all((b - a).days <= 6 for a, b in chunks)


def test_backfill_resumes_and_matches(spark, data_root, monkeypatch):
    src = f"{data_root}/sf0.001/pitch_feed.parquet"
    root = shared_root(spark) + f"/test-backfill-{os.getpid()}"
    full = backfill_pitch_feed(spark, src, f"{root}/a", "2023-04-01", "2023-09-30", chunks_per_job=4)
    expected = Counter(map(tuple, full.collect()))

    # Stop after the first wave: make every later wave fail hard.
    calls = {"n": 0}
    real = feed._write_chunks

    def flaky(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] > 1:
            raise KeyboardInterrupt("stopped")
        return real(*args, **kwargs)

    monkeypatch.setattr(feed, "_write_chunks", flaky)
    with pytest.raises(KeyboardInterrupt):
        backfill_pitch_feed(spark, src, f"{root}/b", "2023-04-01", "2023-09-30", chunks_per_job=4)
    monkeypatch.setattr(feed, "_write_chunks", real)
    resumed = backfill_pitch_feed(spark, src, f"{root}/b", "2023-04-01", "2023-09-30", chunks_per_job=4)
    assert Counter(map(tuple, resumed.collect())) == expected


def test_corrupt_file_costs_only_its_own_rows(spark, data_root, tmp_path):
    source = tmp_path / "pitch_feed.parquet"
    spark.read.parquet(f"{data_root}/sf0.001/pitch_feed.parquet").repartition(3).write.parquet(str(source))
    expected = Counter(map(tuple, backfill_pitch_feed(spark, str(source), f"{tmp_path}/good").collect()))
    (source / "part-99999-corrupt.parquet").write_bytes(b"deliberately not a Parquet file, made up for this test")
    found = backfill_pitch_feed(spark, str(source), f"{tmp_path}/with-bad-file")
    assert Counter(map(tuple, found.collect())) == expected


def test_sound_files_are_never_skipped(spark, data_root, tmp_path):
    source = tmp_path / "pitch_feed.parquet"
    feed_rows = spark.read.parquet(f"{data_root}/sf0.001/pitch_feed.parquet")
    feed_rows.write.parquet(str(source))
    feed_rows.withColumn("batter", feed_rows.batter.cast("string")).write.mode("append").parquet(str(source))
    with pytest.raises(Exception):
        backfill_pitch_feed(spark, str(source), f"{tmp_path}/target", "2023-04-01", "2023-09-30")
    assert not (tmp_path / "target" / "_done").exists()


def test_write_faults_fail_the_job(spark, data_root, tmp_path):
    (tmp_path / "taken").write_text("a file where the target folder should be")
    with pytest.raises(Exception):
        backfill_pitch_feed(spark, f"{data_root}/sf0.001/pitch_feed.parquet", f"{tmp_path}/taken")


def test_second_call_of_the_job_writes_nothing_new(spark, data_root, monkeypatch):
    first = jobs.backfill_pitch_feed(spark, f"{data_root}/sf0.001").count()

    def unexpected(*args):
        raise AssertionError("all chunks were complete")

    monkeypatch.setattr(feed, "_write_chunks", unexpected)
    assert jobs.backfill_pitch_feed(spark, f"{data_root}/sf0.001").count() == first


def test_waves_run_side_by_side(spark, data_root, tmp_path, monkeypatch):
    real, both = feed._write_chunks, threading.Barrier(2, timeout=60)

    def meet(*args):
        both.wait()  # fails unless a second wave starts before the first has ended
        return real(*args)

    monkeypatch.setattr(feed, "_write_chunks", meet)
    source = f"{data_root}/sf0.001/pitch_feed.parquet"
    found = backfill_pitch_feed(spark, source, f"{tmp_path}/target", "2023-04-01", "2023-09-30", chunks_per_job=14)
    expected = feed.read_pitch_feed(spark, source, "2023-04-01", "2023-09-30")
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))
