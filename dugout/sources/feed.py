"""Reading the landed pitch feed, archiving it, and backfilling long ranges.

The feed is landed as Parquet (or CSV) files.  Reads bind columns *by
name* to the feed's declared schema, so a file with extra or reordered
columns still reads correctly, and date-range filters are plain predicates
that Spark pushes into the scan.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import compress
from typing import TypeVar
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.parsing import date_from_text
from dugout.schemas import RAW_FEED_SCHEMA
from dugout.sources.files import FileSystem

#: Waves of a backfill that run at the same time.
WAVES = 4
log = logging.getLogger(__name__)
Result = TypeVar("Result")
FAULTS = (PySparkException, Py4JJavaError)
#: What errors say when a file's content is at fault, and when storage or memory is.
CORRUPT = (
    r"is not a Parquet file|ParquetDecodingException|can not read class org\.apache\.parquet|ChecksumException"
    r"|FAILED_TO_UNCOMPRESS|EOFException|ZipException"
)
STORAGE = r"(?i)timeout|timed out|connection re|no space left|OutOfMemoryError"


def conform_raw_feed(df: DataFrame, schema: T.StructType = RAW_FEED_SCHEMA) -> DataFrame:
    """Cast each declared feed column by name; declared columns that are absent become NULL."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_raw_feed(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """All landed feed rows under ``path`` with the declared schema, untouched.

    CSV files are read as text with a header and cast by column name (an
    explicit CSV schema would bind by position).
    """
    if fmt == "csv":
        return conform_raw_feed(_csv_reader(spark).csv(path))
    return spark.read.schema(RAW_FEED_SCHEMA).parquet(*([path] if isinstance(path, str) else path))


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def in_date_range(df: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Rows whose ``game_date`` text parses and lies in ``[start, end]``; all rows without either.

    With a start or an end, NULL or unparsable dates are excluded.  The comparison is on the parsed
    date, so a ``YYYY-MM-DD`` text compares as a date, never as a string.
    """
    if start is None and end is None:
        return df
    d = date_from_text("game_date")
    text = F.col("game_date")
    cond = d.isNotNull()
    # For valid YYYY-MM-DD text, string order is date order; the extra text
    # bounds change nothing but let Parquet skip row groups and files.
    if start is not None:
        cond = cond & (text >= F.lit(start)) & (d >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (text <= F.lit(end)) & (d <= F.to_date(F.lit(end)))
    return df.where(cond)


def read_pitch_feed(
    spark: SparkSession,
    path: str,
    start: str | None = None,
    end: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Raw pitch rows whose game date lies in the inclusive range, uncleaned."""
    return in_date_range(read_raw_feed(spark, path, fmt), start, end)


def union_feed_chunks(
    spark: SparkSession, paths: Sequence[str], added: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Feed exports whose columns changed over time as one feed, repeats included.

    Columns are matched by name; the result has all declared feed columns and
    those ``added`` since, whatever the files hold, and a column that a file lacks is
    NULL in its rows.  Parquet files are one scan however many there are.
    """
    schema = T.StructType(RAW_FEED_SCHEMA.fields + (added.fields if added else []))
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    chunks = [conform_raw_feed(spark.read.format(fmt).option("header", True).load(p), schema) for p in paths]
    return reduce(DataFrame.unionAll, chunks, spark.createDataFrame([], schema))


def archive_raw_csv(raw: DataFrame, path: str, compression: str = "none") -> None:
    """Save the untouched feed as CSV files with a header line and no index column.

    Fields are quoted where they need it and quotes are escaped by doubling, so
    leading and trailing white space, commas, quotes, newlines and non-ASCII text come
    back unchanged.  NULL is written as nothing and the empty string as two
    quotes, so they stay distinct; timestamps keep their microseconds.  With
    ``compression`` (such as ``gzip``) the files are the same text, compressed.
    """
    (
        raw.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("encoding", "UTF-8")
        .option("compression", compression)
        .option("zlib.compress.level", "BEST_SPEED")  # takes no longer than plain text
        .csv(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """An archive written by :func:`archive_raw_csv`, cast by name to the feed's types."""
    # Without a text that stands for NULL, only fields with nothing in them are NULL.
    return conform_raw_feed(_csv_reader(spark).option("nullValue", None).option("lineSep", "\n").csv(path))


def date_chunks(start: dt.date, end: dt.date, days: int = 7) -> list[tuple[dt.date, dt.date]]:
    """Consecutive, non-overlapping inclusive chunks of ``days`` dates covering
    ``[start, end]``, the last date included."""
    out = []
    cur = start
    while cur <= end:
        stop = min(cur + dt.timedelta(days=days - 1), end)
        out.append((cur, stop))
        cur = stop + dt.timedelta(days=1)
    return out


def backfill_pitch_feed(
    spark: SparkSession,
    path: str,
    target: str,
    start: str | None = None,
    end: str | None = None,
    chunk_days: int = 7,
    chunks_per_job: int = 16,
    fmt: str = "parquet",
) -> DataFrame:
    """Copy a long date range of the landed feed into ``target`` in weekly chunks.

    The range is cut into consecutive ``chunk_days`` chunks covering every
    date, the last one included.  Pending chunks are written in waves of up
    to ``chunks_per_job`` consecutive chunks, a few waves at a time: one distributed job per wave
    reads the wave's dates (text bounds let Parquet skip unrelated row
    groups) and writes them partitioned by chunk.  After a wave commits,
    a small marker per chunk records it complete.  If a wave fails, it is
    tried once more as it is.  If it fails again, every file is read by itself,
    and those whose content is corrupt are left out, with a warning, so a bad
    file costs only its own rows; any other fault ends the job, and the wave's
    chunks stay open.  A rerun with the same arguments skips chunks
    already marked complete, so an interrupted backfill resumes where it
    stopped and ends with the same rows as an uninterrupted one.  Returns
    every row landed for the range (possibly none).

    Without ``start``/``end`` the range is the feed's own first and last
    parseable game date, found by one aggregate over the scan.
    """
    feed = read_raw_feed(spark, path, fmt)
    if start is None or end is None:
        d = date_from_text("game_date")
        bounds = [F.min(d), F.max(d)]
        # Each text is parsed once, however many pitches a date has.
        lo, hi = _or_readable(
            lambda rows: rows.select("game_date").distinct().select(*bounds).first(), feed, fmt, "the feed's date range"
        )
        if lo is None:
            return spark.createDataFrame([], RAW_FEED_SCHEMA)
        start = start or lo.isoformat()
        end = end or hi.isoformat()
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    fs = FileSystem(spark, target)
    chunks = date_chunks(first, last, chunk_days)
    pending = [c for c in chunks if not fs.exists(_marker(target, c))]

    def copy(wave: list[tuple[dt.date, dt.date]]) -> None:
        landed = _or_readable(
            lambda rows: _write_chunks(rows, target, wave, first, chunk_days), feed, fmt, f"{wave[0][0]}..{wave[-1][1]}"
        )
        for c in wave:
            fs.write_text(_marker(target, c), json.dumps({"start": c[0].isoformat(), "end": c[1].isoformat(), "path": landed[c]}))

    # A wave may lie in a few files only, so several run at once to keep the cluster busy.
    with ThreadPoolExecutor(WAVES) as pool:
        running = [pool.submit(copy, pending[i : i + chunks_per_job]) for i in range(0, len(pending), chunks_per_job)]
        try:
            for wave in running:
                wave.result()
        except BaseException:
            pool.shutdown(cancel_futures=True)
            raise
    paths = []
    for c in chunks:
        m = _marker(target, c)
        if fs.exists(m):
            p = json.loads(fs.read_text(m)).get("path")
            if p and fs.exists(p):
                paths.append(p)
    if not paths:
        return spark.createDataFrame([], RAW_FEED_SCHEMA)
    return spark.read.schema(RAW_FEED_SCHEMA).parquet(*paths)


def _or_readable(action: Callable[[DataFrame], Result], feed: DataFrame, fmt: str, what: str) -> Result:
    """``action`` on the feed or, should it fail twice, on the files that aren't corrupt."""
    try:
        return action(feed)
    except FAULTS as fault:
        log.warning("backfill: reading %s failed; trying again: %s", what, fault)
    try:
        return action(feed)
    except FAULTS:
        files = [unquote(f) for f in feed.inputFiles()]
        with ThreadPoolExecutor(8) as pool:
            corrupt = set(compress(files, pool.map(lambda f: _is_corrupt(feed.sparkSession, f, fmt), files)))
        if not corrupt:
            raise
    log.warning("backfill: reading %s without corrupt files: %s", what, sorted(corrupt))
    sound = [f for f in files if f not in corrupt]
    return action(read_raw_feed(feed.sparkSession, sound, fmt) if sound else feed.sparkSession.createDataFrame([], RAW_FEED_SCHEMA))


def _is_corrupt(spark: SparkSession, file: str, fmt: str) -> bool:
    """Whether reading the whole file fails because of its content; any other fault is raised."""
    try:
        read_raw_feed(spark, file, fmt).write.format("noop").mode("overwrite").save()
        return False
    except FAULTS as fault:
        cause = fault.java_exception if isinstance(fault, Py4JJavaError) else getattr(fault, "_origin", None)
        told = [str(fault)]
        while cause is not None:
            told.append(cause.toString())
            cause = cause.getCause()
        if re.search(CORRUPT, "\n".join(told)) and not re.search(STORAGE, "\n".join(told)):
            return True
        raise


def files_digest(spark: SparkSession, path: str) -> str:
    """Short name for the state of the files under ``path``: their names, sizes and times."""
    return hashlib.sha256("\n".join(FileSystem(spark, path).files(path)).encode()).hexdigest()[:24]


def _chunk_name(c: tuple[dt.date, dt.date]) -> str:
    return f"{c[0].isoformat()}_{c[1].isoformat()}"


def _marker(target: str, c) -> str:
    return f"{target}/_done/{_chunk_name(c)}.json"


def _write_chunks(feed: DataFrame, target: str, wave, first: dt.date, chunk_days: int) -> dict:
    """One job: the wave's rows, partitioned by chunk, into a fresh attempt folder.

    Returns where each chunk landed; empty chunks have no folder.
    """
    lo, hi = wave[0][0], wave[-1][1]
    # A text is a date of the wave exactly if it is one of these, so no row's text needs parsing.
    dates = [(lo + dt.timedelta(days=i)).isoformat() for i in range((hi - lo).days + 1)]
    text = F.col("game_date")
    chunk_start = F.date_add(
        F.lit(first), (F.floor(F.datediff(text.try_cast("date"), F.lit(first)) / chunk_days) * chunk_days).cast("int")
    )
    attempt = f"{target}/attempt={uuid.uuid4().hex}"
    rows = feed.where(text.between(dates[0], dates[-1]) & text.isin(dates)).withColumn("_chunk", chunk_start.cast("string"))
    rows.write.mode("errorifexists").partitionBy("_chunk").parquet(attempt)
    return {c: f"{attempt}/_chunk={c[0].isoformat()}" for c in wave}
