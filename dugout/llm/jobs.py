"""Runnable jobs of the text operators, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents.parquet`` and, for some jobs, ``pages``,
``labels`` and ``embeddings``.  Every job covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import (
    filter_audit,
    language,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    secrets,
    sharding,
    token_alignment,
    token_counts,
    top_k,
    url_filter,
)
from dugout.llm.tokens import tokenizer_file
from dugout.sources.tables import read_table


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 8 shards, and its shard among 9."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes of every document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that at least three documents share, as a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.apply_keeps(docs, line_dedup.line_keeps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence and offset of every document's pieces, packed into 4096-token sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the credentials in every document."""
    docs = read_table(spark, data_dir, "documents")
    ratios = secrets.train_ratios(secrets.labelled_strings(docs))
    ranks = F.transform("spans", lambda s: s["rank"])
    known = F.filter("spans", lambda s: s["rank"] < secrets.KINDS.index("random"))
    return secrets.find_secrets(docs, ratios).select(
        "doc_id",
        *(
            (F.size(ranks) - F.size(F.array_remove(ranks, n))).cast("bigint").alias(f"n_{kind}")
            for n, kind in enumerate(secrets.KINDS[:3])
        ),
        F.sha2(secrets.listed(known).cast("binary"), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every 20th vector with all others."""
    vectors = top_k.whole_vectors(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document, and whether it passes the rules and the classifier."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        quality.score_quality(docs, model)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= quality.THRESHOLD))
        .select("doc_id", *quality.MEASURES, "base_failed", "kept", "probability")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page and every document, with one of ``doc_id`` and ``page_id`` set.

    Pages bring what their markup declares and their real host; for documents
    the source stands for the host.  Each table has its own model, as
    declarations are reliable to a different degree in each.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("host", F.col("source"))
    pages = language.page_evidence(read_table(spark, data_dir, "pages"))
    judged_docs, judged_pages = (language.identify_languages(t, language.train_languages(t)) for t in (docs, pages))
    none = F.lit(None).cast("bigint")
    return judged_docs.withColumn("page_id", none).unionByName(
        judged_pages.withColumnRenamed("doc_id", "page_id").withColumn("doc_id", none)
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those that share at least 80% of their word pairs."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), words=2)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's address is allowed or blocked, and the rule that says so."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.train_urls(pages))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer correspond in every document."""
    docs = read_table(spark, data_dir, "documents")
    return token_alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from every source, step by step, in each of their 120 orders."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds 1024."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
