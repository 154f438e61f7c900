"""Finding credentials in texts.

Three patterns find secrets that announce themselves.  Beyond those, strings
that look drawn at random are told from ordinary identifiers by two character
Markov models, one trained on each kind: a string counts as a secret if the
first makes it far more likely than the second.  Everything runs as column
expressions, without a shuffle of the texts.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Characters of keys and identifiers; any other one ends the string.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Letters and short numbers, joined by signs.  Random strings mix digits and letters and don't match.
ORDINARY = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-])(?:[A-Za-z]*+[0-9]{0,8}+[+/_=-]++)*+[A-Za-z]*+[0-9]{0,8}+(?![A-Za-z0-9+/_=-])"
)
#: Signs that join words to names and paths.
JOINTS = "/_-"
#: Numbers for each word in names and paths, and their usual digits.
NUMBERS, DIGITS = 0.1, 3
#: Share of words that another one follows directly, with a capital letter.
CAPITALS = 0.1
#: Log-likelihood ratio from which a string is random: it outweighs odds of 1 to 20,000.
LEAST_RATIO = 10.0
#: Pairs that the usual shares count for after each character.
BORROWED = 5.0
SPAN = "struct<start:int,rank:int,end:int,value:string>"


def _found(text: Column, pattern: str, kind: str, value_group: int = 0, min_value: int = 0) -> Column:
    """Leftmost non-overlapping matches with their places in code points.

    The text between matches and the matches themselves alternate, so a running
    sum of their lengths gives each place.  A list is copied for each entry that it
    gains, so many matches are summed up in blocks, each as long as there are blocks.
    """
    regex = F.lit(pattern)
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, regex, F.lit(value_group)).alias("value"),
    )
    none = F.array().cast(f"array<{SPAN}>")

    def after(at: Column, part: Column) -> Column:
        return at + F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))

    def add_span(state: Column, part: Column) -> Column:
        last = after(state["at"], part)
        span = F.struct(
            (state["at"] + F.length(part["gap"])).alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            last.alias("end"),
            part["value"].alias("value"),
        )
        kept = F.length(part["value"]) >= min_value
        spans = F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(last.alias("at"), spans.alias("spans"))

    def place(parts: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(parts))).cast("int")
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,at:int>>").alias("blocks"))

        def add_block(state: Column, first: Column) -> Column:
            block = F.struct(first.alias("first"), state["at"].alias("at"))
            end = F.aggregate(F.slice(parts, first, width), state["at"], after)
            return F.struct(end.alias("at"), F.concat(state["blocks"], F.array(block)).alias("blocks"))

        def spans(block: Column) -> Column:
            opening = F.struct(block["at"].alias("at"), none.alias("spans"))
            return F.aggregate(F.slice(parts, block["first"], width), opening, add_span, lambda state: state["spans"])

        blocks = F.aggregate(F.sequence(F.lit(1), F.size(parts), width), start, add_block, lambda state: state["blocks"])
        return F.flatten(F.transform(blocks, spans))

    # As an element of an array, the parts are computed once and not for every block.
    return F.when(text.rlike(pattern), F.get(F.transform(F.array(parts), place), F.lit(0))).otherwise(none)


def _overlaps(span: Column, known: Column) -> Column:
    """Whether ``span`` overlaps one of ``known``, which are in order and apart from each other.

    A search by halves finds the last one that starts before the span ends.
    """

    def advance(at: Column, bit: Column) -> Column:
        further = at + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(known, further - 1)["start"] < span["end"], further).otherwise(at)

    bits = F.sequence(F.ceil(F.log2(F.size(known) + 1)).cast("int"), F.lit(0), F.lit(-1))
    last = F.aggregate(bits, F.lit(0), advance)
    return F.coalesce(F.get(known, last - 1)["end"] > span["start"], F.lit(False))


def labelled_strings(docs: DataFrame, digests: int = 4000) -> DataFrame:
    """Training strings ``value, is_random`` and how often each occurs, ``n``.

    Ordinary ones are the words, numbers, names, dates and paths of all
    documents, with a space on each side; random ones are digests in hexadecimal
    and base 64.
    """
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("word"))
    ordinary = found.groupBy("word").agg(F.count("*").alias("n")).select(
        F.concat(F.lit(" "), "word", F.lit(" ")).alias("value"), F.lit(False).alias("is_random"), "n"
    )
    digest = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    drawn = F.when(F.col("id") % 2 == 0, digest).otherwise(F.base64(F.unhex(digest)))
    random = docs.sparkSession.range(digests).select(drawn.alias("value"), F.lit(True).alias("is_random"), F.lit(1).alias("n"))
    return ordinary.unionByName(random)


def _codes(value: Column) -> Column:
    """Position of each character in the alphabet, from 1; 0 for any other character."""
    return F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _join_words(seen: dict[tuple[int, int], float]) -> dict[tuple[int, int], float]:
    """Character pairs of names, dates and paths, from those of words with a space (0) on each side.

    Plain prose holds few such strings, but they consist of its words: where a word
    ends or begins, a sign or a number can stand.
    """
    joined = Counter({pair: n for pair, n in seen.items() if 0 not in pair})
    signs = [ALPHABET.index(c) + 1 for c in JOINTS]
    digits = [ALPHABET.index(c) + 1 for c in "0123456789"]
    for (before, after), n in seen.items():
        if (before == 0) != (after == 0):
            for sign in signs:
                joined[before or sign, after or sign] += n / len(signs)
            for digit in digits:
                joined[before or digit, after or digit] += NUMBERS * n / len(digits)
    firsts = {after: n for (before, after), n in seen.items() if before == 0}
    for (before, after), n in seen.items():
        if before and after == 0:
            for first, times in firsts.items():
                capital = ALPHABET.index(ALPHABET[first - 1].upper()) + 1
                joined[before, capital] += CAPITALS * n * times / sum(firsts.values())
    numbers = NUMBERS * sum(firsts.values())
    for digit in digits:
        for sign in signs:
            joined[sign, digit] += numbers / len(digits) / len(signs)
            joined[digit, sign] += numbers / len(digits) / len(signs)
        for other in digits:
            joined[digit, other] += (DIGITS - 1) * numbers / len(digits) ** 2
    return joined


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random against ordinary.

    The pairs are counted in Spark; the counts that reach the driver are as many
    as the alphabet has pairs.  Pairs never seen count half.
    """
    width = len(ALPHABET) + 1
    codes = samples.where(F.length("value") > 1).select("is_random", "n", _codes(F.col("value")).alias("codes"))
    pairs = F.zip_with(
        F.slice("codes", F.lit(1), F.size("codes") - 1),
        F.slice("codes", F.lit(2), F.size("codes") - 1),
        lambda a, b: a * width + b,
    )
    counted = codes.select("is_random", "n", F.explode(pairs).alias("pair")).groupBy("is_random", "pair").agg(F.sum("n").alias("n"))
    found: dict[bool, dict[tuple[int, int], float]] = {True: {}, False: {}}
    for row in counted.collect():
        found[row["is_random"]][divmod(row["pair"], width)] = row["n"]
    found[False] = _join_words(found[False])
    logs = []
    for seen in (found[True], found[False]):
        follows = [sum(seen.get((before, c), 0) for before in range(width)) + 0.5 for c in range(width)]
        usual = [n / sum(follows) for n in follows]
        rows = [[seen.get((before, c), 0) for c in range(width)] for before in range(width)]
        logs.append([math.log((n + BORROWED * u) / (sum(row) + BORROWED)) for row in rows for n, u in zip(row, usual)])
    return [random - ordinary for random, ordinary in zip(*logs)]


def random_ratio(value: Column, ratios: list[float]) -> Column:
    """How much likelier ``value`` is as a random string than as an identifier, as a logarithm."""
    table = F.from_json(F.lit(str(ratios)), "array<double>")
    start = F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("sum"))

    def step(state: Column, code: Column) -> Column:
        pair = F.get(table, state["before"] * (len(ALPHABET) + 1) + code)
        added = F.when(state["before"] < 0, 0.0).otherwise(pair)
        return F.struct(code.alias("before"), (state["sum"] + added).alias("sum"))

    return F.aggregate(_codes(value), start, step, lambda state: state["sum"])


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Secrets of every document, as ``doc_id, spans``.

    A span has ``start`` and ``end`` in code points, ``rank`` (its kind's place in
    ``KINDS``) and ``value``.  Spans of one kind never overlap; random strings are
    listed only where no pattern matched.  A null or empty text has none, and
    repeated rows are searched each by itself.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = KINDS[:3]
    found = docs.select(
        "doc_id",
        _found(text, ASSIGN, "assign", value_group=2, min_value=12).alias("assign"),
        _found(text, ACCESS, "access").alias("access"),
        _found(text, HEX, "hex").alias("hex"),
        _found(text, CANDIDATE, "random").alias("candidates"),
    )

    def new(span: Column) -> Column:
        apart = F.lit(True)
        for kind in patterns:
            apart &= ~_overlaps(span, F.col(kind))
        return apart & (random_ratio(span["value"], ratios) >= LEAST_RATIO)

    return found.select("doc_id", F.array_sort(F.concat(*patterns, F.filter("candidates", new))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )
