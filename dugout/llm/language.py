"""Language identification from several kinds of evidence.

A text's character n-grams give a likelihood for each language.  Two more
sources speak where the text is short or ambiguous: the language its markup
declares, weighted by how often such declarations turn out right, and the
languages usual on its host.  A host with few documents borrows from its
address suffix, and a suffix from the whole collection.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import ascii_lower, cut_lineage
from dugout.llm.grams import char_grams

BUCKETS = 1 << 15
#: Overlapping n-grams repeat each other's evidence, so each counts for a third.
GRAM_WEIGHT = 1 / 3
#: Documents that a wider group's shares count for in a narrower one.
BORROWED = 20.0
#: Verdict for texts that look like none of the trained languages.
UNKNOWN = "und"
#: Probability of a language from which a document is kept.
THRESHOLD = 0.5


#: Digits, punctuation and control characters say nothing about a language.
SPACED = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
LETTER = r"[A-Za-z]|[^\x00-\x7F]"


def language_grams(text: str) -> np.ndarray:
    """Buckets of the n-grams in a text's letters, with single spaces around words."""
    words = text.lower().encode().translate(SPACED).split()
    return char_grams(b" %b " % b" ".join(words), BUCKETS) if words else np.zeros(0, np.uint32)


class LanguageModel(NamedTuple):
    """``languages``, the last one ``UNKNOWN``, and the log-probability of each n-gram in each."""

    languages: list[str]
    grams: np.ndarray

    def likelihoods(self, text: str) -> np.ndarray:
        """Log-likelihood of a text in each language."""
        counts = np.bincount(language_grams(text), minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        return GRAM_WEIGHT * (counts[seen] @ self.grams[seen])


def train_languages(docs: DataFrame, each: int = 1000) -> LanguageModel:
    """Learn every language that a document with letters in its text declares.

    All documents of a language count, or about ``each`` of them where it has more;
    a hash picks those, so none moves.  ``UNKNOWN`` gives every n-gram the same
    probability.
    """
    declared = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    sizes = declared.groupBy("lang").count().select(F.col("lang").alias("_lang"), (each / F.col("count")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 32)) / float(1 << 32)
    sample = declared.join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).where(drawn < F.col("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams, times = np.unique(language_grams(text.as_py()), return_counts=True)
                found.setdefault(lang, Counter()).update(dict(zip(grams.tolist(), times.tolist())))
            rows = [(lang, gram, n) for lang, counts in found.items() for gram, n in counts.items()]
            columns = zip(*rows) if rows else [[]] * 3
            kinds = (pa.string(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "gram", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, gram int, n bigint")
    totals = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages, places = np.unique(np.array(totals["lang"].to_pylist(), str), return_inverse=True)
    counts = np.full((BUCKETS, len(languages) + 1), 0.1)
    counts[totals["gram"].to_numpy(), places] += totals["n"].to_numpy()
    counts[:, -1] = 1
    return LanguageModel([*languages.tolist(), UNKNOWN], np.log(counts / counts.sum(0)))


def text_evidence(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, host, lang, evidence``: log-likelihoods in the order of ``model.languages``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.likelihoods(text.as_py() or "").tolist() for text in batch.column(3)]
            columns = [*batch.columns[:3], pa.array(found, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "host", "lang", "evidence"])

    columns = (F.col("doc_id").cast("bigint"), F.col("host").cast("string"), F.col("lang").cast("string"), F.col("text"))
    return docs.select(*columns).mapInArrow(weigh, "doc_id bigint, host string, lang string, evidence array<double>")


def _shares(counts: Column, wider: Column | None) -> Column:
    """Shares of a group's languages, smoothed by those of the group around it."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    if wider is None:
        return F.transform(counts, lambda n: (n + 1) / (total + F.size(counts)))
    return F.zip_with(counts, wider, lambda n, share: (n + BORROWED * share) / (total + BORROWED))


def host_priors(judged: DataFrame, languages: int) -> DataFrame:
    """``host, prior``: expected shares of the languages on each host.

    ``judged`` has a row per document with ``host`` and ``best``, the index of the
    language its text looks like.  The counts run over all documents.
    """
    suffix = F.substring_index("host", ".", -1)
    by_language = [F.count_if(F.col("best") == n).cast("double") for n in range(languages)]
    hosts = judged.groupBy("host").agg(F.array(*by_language).alias("counts")).withColumn("suffix", suffix)
    sums = [F.sum(F.col("counts")[n]) for n in range(languages)]
    suffixes = hosts.groupBy("suffix").agg(F.array(*sums).alias("suffix_counts"))
    whole = suffixes.agg(F.array(*(F.sum(F.col("suffix_counts")[n]) for n in range(languages))).alias("counts")).first()
    overall = _shares(F.array(*(F.lit(float(n or 0)) for n in whole["counts"])), None)
    wider = suffixes.select(F.col("suffix").alias("_suffix"), _shares(F.col("suffix_counts"), overall).alias("wider"))
    return hosts.join(wider, F.col("suffix").eqNullSafe(F.col("_suffix"))).select(
        "host", _shares(F.col("counts"), F.col("wider")).alias("prior")
    )


def declaration_weights(judged: DataFrame, languages: list[str]) -> dict[str, list[float]]:
    """Log-probability of each declared language, given the real one, from how texts and declarations agree."""
    known = [*languages[:-1]]
    counted = judged.where(F.col("lang").isin(known)).groupBy("lang", "best").count().collect()
    seen = Counter({(row["lang"], row["best"]): row["count"] for row in counted})
    totals = [sum(seen[lang, n] + 1 for lang in known) for n in range(len(languages))]
    return {lang: [math.log((seen[lang, n] + 1) / totals[n]) for n in range(len(languages))] for lang in known}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The most probable language of every document.

    ``docs`` has ``doc_id``, ``text``, ``lang`` (as declared) and ``host``, each of which may
    be null; a missing declaration says nothing, and documents without a host
    share one prior.  Returns ``doc_id, declared, language, probability, kept``:
    documents of no trained language, or of none with some certainty, are not
    kept.  An empty text follows its declaration and host.
    """
    size = len(model.languages)
    best = F.array_position("evidence", F.array_max("evidence")).cast("int") - 1
    judged = cut_lineage(text_evidence(docs, model).withColumn("best", best))
    weights = declaration_weights(judged, model.languages)
    silent = F.array(*[F.lit(0.0)] * size)
    declared = silent
    for lang, values in weights.items():
        declared = F.when(F.col("lang") == lang, F.array(*map(F.lit, values))).otherwise(declared)
    priors = host_priors(judged, size).withColumnRenamed("host", "_host")
    fused = judged.join(priors, F.col("host").eqNullSafe(F.col("_host"))).withColumn("declared", declared)
    logs = F.zip_with(
        F.zip_with("evidence", "declared", lambda a, b: a + b), F.transform("prior", lambda p: F.log(p)), lambda a, b: a + b
    )
    named = fused.withColumn("logs", logs).withColumn("most", F.array_max("logs"))
    total = F.aggregate("logs", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - F.col("most")))
    names = F.array(*map(F.lit, model.languages))
    return named.select(
        "doc_id",
        F.col("lang").alias("declared"),
        F.get(names, F.array_position("logs", F.col("most")).cast("int") - 1).alias("language"),
        (1 / total).alias("probability"),
    ).withColumn("kept", (F.col("language") != UNKNOWN) & (F.col("probability") >= THRESHOLD))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages (``page_id, url, html``) in the form that ``identify_languages`` takes.

    The declared language is the main part of the ``lang`` attribute of the
    ``html`` tag; scripts, styles, comments and tags are left out of the text.
    """
    hidden = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>"
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})""", 1)
    return pages.select(
        F.col("page_id").alias("doc_id"),
        F.regexp_replace("html", hidden, " ").alias("text"),
        F.nullif(ascii_lower(declared), F.lit("")).alias("lang"),
        F.nullif(ascii_lower(F.regexp_extract("url", "://([^/?#:]*)", 1)), F.lit("")).alias("host"),
    )
