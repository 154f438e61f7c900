"""From raw documents to packed training sequences.

Each stage works on all that the one before kept.  Except for the last they
take and return the columns of ``documents`` (``doc_id, text, lang, source,
n_chars``), so stages can be run, inspected and repeated one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import language, line_dedup, mixing, near_dedup, packing
from dugout.sources.tables import new_run_root, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told or is none that the collection declares."""
    sited = docs.withColumn("host", F.col("source"))
    judged = language.identify_languages(sited, language.train_languages(sited))
    return docs.join(judged.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave lines that three or more documents share in only one of them."""
    kept = line_dedup.apply_keeps(docs, line_dedup.line_keeps(docs))
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    copies = near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents until each source has its share of the mix.

    Rows without an id are repeated alike, as often as the one that is taken most.
    """
    copies = mixing.mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    rows = docs.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences of 4096."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("shared_lines", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is a table in the shared folder."""
    root = new_run_root(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
