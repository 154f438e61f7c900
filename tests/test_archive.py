"""The CSV archive gives back every value of the raw feed and adds little to its size."""

import glob

from pyspark.sql import functions as F

from dugout.schemas import RAW_FEED_SCHEMA
from dugout.sources.feed import archive_raw_csv, conform_raw_feed, read_archive

# Made up for the test: texts that CSV readers tend to change.
ODD = ["", " ", "\ta ", "a,b", '"', 'a"b', "\\", '\\"', "\r", "a\r\nb", "\n", "é", "#", "\u0000", "null", "\u0001"]


def test_nulls_and_odd_texts_come_back(spark, tmp_path):
    odd = F.element_at(F.array(*map(F.lit, ODD), F.lit(None)), (F.col("id") % (len(ODD) + 1) + 1).cast("int"))
    rows = spark.range(60_000).select(F.col("id").alias("game_pk"), odd.alias("des"), odd.alias("home_team"))
    # Most fields are NULL, and the file is longer than what a reader buffers at once.
    raw = conform_raw_feed(rows).coalesce(1)
    archive_raw_csv(raw, f"{tmp_path}/archive")
    found = read_archive(spark, f"{tmp_path}/archive")
    assert found.schema == RAW_FEED_SCHEMA
    assert found.count() == 60_000
    assert found.exceptAll(raw).isEmpty()


def test_plain_values_are_written_bare(spark, tmp_path):
    row = spark.range(1).select(F.lit(600001).alias("game_pk"), F.lit("2023-05-01").alias("game_date"), F.lit("").alias("des"))
    archive_raw_csv(conform_raw_feed(row).coalesce(1), f"{tmp_path}/archive")
    (file,) = glob.glob(f"{tmp_path}/archive/*.csv")
    header, line = open(file, encoding="utf-8").read().splitlines()
    assert header == ",".join(RAW_FEED_SCHEMA.names)
    assert line == "600001,2023-05-01" + "," * 14 + '""' + "," * 17
