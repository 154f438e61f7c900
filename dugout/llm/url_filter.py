"""Filtering web pages by their address.

Explicit rules decide first.  Other addresses are judged by the words in them:
names such as ``freecasinobets`` are split into words by a unigram model, and
multinomial naive Bayes weighs the words of host and path.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import ascii_lower, cut_lineage

#: Host, path and verdict of each rule.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Names made up as examples of gambling, adult, medicine, money, advertising, spam and piracy sites.
UNWANTED = """
    casino-royal online-casino casino-bonus live-casino casino-slots best-casino-games mega-slots slots-jackpot
    online-slots slots-bonus lucky-jackpot jackpot-bonus poker-stars-bonus poker-online live-poker poker-casino
    sports-bets bets-online live-bets bet-now bet-online sports-betting live-betting betting-tips betting-odds
    roulette-bonus online-roulette roulette-casino gambling-online gambling-bonus
    adult-video adult-cams adult-dating adult-chat xxx-video xxx-cams xxx-porn porn-tube free-porn porn-video
    porn-cams sex-cams live-sex sex-chat sex-video sex-dating escort-service hot-escort escort-girls hot-girls
    nude-girls nude-cams
    diet-pills pills-online sleeping-pills buy-pills viagra-online cheap-viagra buy-viagra cialis-pills
    buy-cialis cialis-online steroids-online buy-steroids
    payday-loans fast-payday payday-cash fast-cash cash-bonus easy-cash replica-watches cheap-replica
    replica-bags buy-followers cheap-followers
    ads-server click-ads popup-ads banner-ads ads-network adserver-click popup-banner banner-click ad-network
    spam-mail link-spam bulk-spam spam-links bulk-mail-spam
    warez-crack crack-serial keygen-crack free-warez warez-download torrent-crack serial-keygen keygen-download
    crack-download malware-download free-malware phishing-login phishing-bank hacked-accounts hacked-login
""".split()
#: Names made up as examples of ordinary sites.
ORDINARY = """
    daily-news world-news local-news news-online sports-news science-news city-library public-library library-online
    free-software open-software software-download software-network web-server mail-server web-network live-music
    music-video music-school video-school cooking-video science-video travel-blog my-travel travel-tips travel-photos
    city-travel garden-farm farm-shop farm-market garden-tips garden-shop book-shop online-shop book-market buy-books
    used-books watches-museum city-museum science-museum train-track running-track train-travel running-club
    school-chat public-school school-library health-service public-service weather-service city-weather local-weather
    student-loans student-union student-travel bank-login city-bank public-bank login-help mail-login cheap-flights
    cheap-hotels city-hotels best-hotels fast-food hot-soup local-food food-market food-blog diet-recipes best-recipes
    soup-recipes sports-club football-club football-tips football-news chess-club chess-games board-games card-games
    lucky-dog dog-club mega-store music-store royal-palace royal-museum stars-planets serial-stories short-stories
    link-list reading-list click-here diy-tube win-prize-science science-prize now-and-then university-press
    university-library science-journal medical-journal history-archive news-archive art-gallery photo-gallery
    photo-album family-photos forum-help student-forum garden-forum product-category product-help article-index
    girls-school girls-football adult-education adult-school cash-register easy-recipes easy-garden video-archive
""".split()
LONGEST_WORD = 24
#: Occurrences assumed of a word that one kind of labelled name lacks.
UNSEEN = 0.1
#: Share of unwanted addresses among those that no rule covers.
UNWANTED_SHARE = 0.1


class UrlModel(NamedTuple):
    """Log-probabilities of words, and how much each labelled one speaks for an unwanted site.

    ``words`` has the words in labelled names, and under ``""`` the base for unknown
    ones.  ``titles`` is a table ``word, chance`` of all words in titles.
    """

    words: dict[str, float]
    weights: dict[str, float]
    titles: DataFrame


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of an address; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    found = [F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)([^?#]*)", n) for n in (1, 2)]
    return ascii_lower(found[0]), found[1]


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """``rule, verdict`` of the longest rule for the host or a domain above it whose path begins the path."""
    longest_first = sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, start, verdict in reversed(longest_first):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def segment(name: str, words: dict[str, float]) -> list[str]:
    """The most probable split of a run of letters into words.

    An unknown word costs more the longer it is, but less than many short ones.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            chance = words.get(word, words[""] - 2.3 * len(word))
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    found, end = [], len(name)
    while end:
        found.append(name[best[end][1] : end])
        end = best[end][1]
    return found[::-1]


def train_urls(
    pages: DataFrame, unwanted: Sequence[str] = UNWANTED, ordinary: Sequence[str] = ORDINARY
) -> UrlModel:
    """Learn words from the titles of all ``pages``, and their weights from labelled names.

    The words in labelled names are known however rare they are in titles.
    """
    title = ascii_lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?is)<title[^>]*>(.*?)</title>", 1))
    counted = cut_lineage(
        pages.select(F.explode(F.regexp_extract_all(title, F.lit(r"(?<!\pL)[a-z]{2,24}(?!\pL)"), F.lit(0))).alias("word"))
        .groupBy("word").count()
    )
    # A labelled word is taken to be one in 10,000 at least, an unknown one never more than that.
    labelled = [Counter(word for name in names for word in name.split("-")) for names in (unwanted, ordinary)]
    total = (counted.agg(F.sum("count")).first()[0] or 0) + 1
    seen = counted.where(F.col("word").isin(*(labelled[0] | labelled[1]))).collect()
    counts = {word: total / 10_000 for word in labelled[0] | labelled[1]}
    for row in seen:
        counts[row["word"]] = max(counts[row["word"]], row["count"])
    words = {word: math.log(n / total) for word, n in counts.items()} | {"": -math.log(max(total, 10_000))}
    known = set(labelled[0] | labelled[1])
    sizes = [sum(c.values()) + UNSEEN * len(known) for c in labelled]
    logs = [{w: math.log((c[w] + UNSEEN) / size) for w in known} for c, size in zip(labelled, sizes)]
    weights = {w: logs[0][w] - logs[1][w] for w in known}
    return UrlModel(words, weights, counted.select("word", F.log(F.col("count") / total).alias("chance")))


def name_weights(model: UrlModel, names: DataFrame) -> DataFrame:
    """``name, weight`` of each different ``name``: how much its words speak for an unwanted site.

    Each name is split with the chances of all title words that occur in it.
    """
    names = names.distinct()
    starts = names.where(F.length("name") > 1).select("name", F.explode(F.sequence(F.lit(1), F.length("name") - 1)).alias("start"))
    longest = F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1)
    parts = starts.select("name", "start", F.explode(F.sequence(F.lit(2), longest)).alias("size"))
    words = parts.select("name", F.substring("name", F.col("start"), F.col("size")).alias("word"))
    found = words.join(model.titles, "word").select("name", "word", "chance")
    known = found.unionByName(names, allowMissingColumns=True).groupBy("name").agg(
        F.collect_set(F.when(F.col("word").isNotNull(), F.struct("word", "chance"))).alias("known")
    )
    labelled, weights = model.words, model.weights

    @F.pandas_udf("double")
    def weigh(names: pd.Series, words: pd.Series, chances: pd.Series) -> pd.Series:
        split = (segment(name, dict(zip(w, c)) | labelled) for name, w, c in zip(names, words, chances))
        return pd.Series([sum(weights.get(word, 0.0) for word in found) for found in split], dtype="float64")

    return known.select("name", weigh("name", "known.word", "known.chance").alias("weight"))


def unwanted_odds(model: UrlModel, parts: DataFrame) -> DataFrame:
    """``parts`` (with ``host`` and ``path``) and the log odds that each address is unwanted.

    Words outside the labelled names don't count, so only names that contain a
    labelled word are split.
    """
    prior = math.log(UNWANTED_SHARE / (1 - UNWANTED_SHARE))
    rows = cut_lineage(parts.withColumn("_row", F.monotonically_increasing_id()))
    letters = F.regexp_extract_all(F.concat_ws("/", "host", ascii_lower(F.col("path"))), F.lit("[a-z]+"), F.lit(0))
    names = rows.select("_row", F.explode(letters).alias("name")).where(F.col("name").rlike("|".join(sorted(model.weights))))
    weighed = names.join(name_weights(model, names.select("name")).where("weight != 0"), "name")
    sums = weighed.groupBy("_row").agg(F.sum("weight").alias("_sum"))
    odds = F.lit(prior) + F.coalesce("_sum", F.lit(0.0))
    return rows.join(sums, "_row", "left").withColumn("unwanted_odds", odds).drop("_row", "_sum")


def judge_urls(pages: DataFrame, model: UrlModel, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, unwanted_odds`` of every page.

    ``verdict`` is that of the longest fitting rule; without one, ``block`` if an
    unwanted site is the likelier explanation of the address.  An address that
    is null or has no ``://`` has an empty host and path, and is allowed.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    scored = unwanted_odds(model, ruled)
    guess = F.when(F.col("unwanted_odds") > 0, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", "_rule.rule", F.coalesce("_rule.verdict", guess).alias("verdict"), "unwanted_odds"
    )
