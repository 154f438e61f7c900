"""Trained operators: accuracy on rows they haven't seen, and defined results for odd ones.

All texts, addresses and credentials here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest

from dugout.llm import jobs, language, quality, secrets, top_k, url_filter

STEMS = {
    "en": "the ing and tion er of ly ed".split(),
    "de": "der ung und keit ver sch ein ich".split(),
    "fr": "le eau et ment re éan ç oi".split(),
}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(STEMS[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rng():
    return random.Random(11)


def test_languages_from_text_declaration_and_host(spark, rng):
    schema = "doc_id bigint, text string, lang string, host string"
    rows = [(n, sentence(rng, lang := list(STEMS)[n % 3], 40), lang, f"{lang}{n % 5}.example.{lang}") for n in range(300)]
    model = language.train_languages(spark.createDataFrame(rows, schema))
    unseen = [
        (1000, sentence(rng, "de", 30), "en", "en1.example.en"),  # a wrong declaration doesn't outweigh a text
        (1001, None, "fr", "fr1.example.fr"),
        (1002, "", None, "de1.example.de"),
        (1003, "さようなら世界 " * 20, None, None),
        (1004, sentence(rng, "fr", 50_000), None, None),
        (1005, "12345 !!", None, "new.example.en"),
    ]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows + unseen, schema), model).collect()}
    assert all(found[n].language == lang and found[n].kept for n, _, lang, _ in rows)
    assert [found[n].language for n in range(1000, 1006)] == ["de", "fr", "de", "und", "fr", "en"]
    assert not found[1003].kept
    empty = spark.createDataFrame([], schema)
    assert language.identify_languages(empty, language.train_languages(empty)).count() == 0


def test_rare_languages_are_known_however_large_the_table(spark, rng):
    schema = "doc_id bigint, text string, lang string, host string"
    rows = [(n, sentence(rng, lang := "fr" if n in (700, 1900) else "en", 40), lang, "a.example.org") for n in range(2000)]
    docs = spark.createDataFrame(rows, schema)
    model = language.train_languages(docs, 50)
    assert model.languages == ["en", "fr", language.UNKNOWN]
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(found[n].language == lang and found[n].kept for n, _, lang, _ in rows)


def test_page_evidence_reads_markup_and_address(spark):
    html = '<!DOCTYPE html><HTML class="x" lang="FR-ca"><style>p{}</style><script>var a="<p>";</script><p>Un <b>eau</b><!-- en --></p>'
    rows = [(1, "https://News.Example.fr:80/a", html), (2, None, None)]
    found = language.page_evidence(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert (found[0].lang, found[0].host, found[0].text.split()) == ("fr", "news.example.fr", ["Un", "eau"])
    assert found[1][1:] == (None, None, None)


def test_language_job_covers_pages_and_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    found = jobs.identify_languages(spark, data_dir).collect()
    for table, key in (("documents", "doc_id"), ("pages", "page_id")):
        ids = [r[0] for r in spark.read.parquet(f"{data_dir}/{table}.parquet").select(key).collect()]
        assert sorted(r[key] for r in found if r[key] is not None) == sorted(ids)
    assert all(r.declared for r in found if r.page_id is not None)


def test_quality_measures_match_their_definitions(rng):
    for _ in range(300):
        text = "".join(rng.choices(["a", "b ", "é", "\n", " ", "# ", "|", "a b c ", "\x0b", "\x85"], k=rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        covered = {n + k for n, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert quality.measures(text.encode(), quality.hash_words(text.encode())) == expected


def test_quality_classifier_on_held_out_rows(spark, rng):
    good = lambda: sentence(rng, "en", 60)
    bad = lambda: " | ".join(sentence(rng, "en", 60).upper().split())
    rows = [(n, bad() if n % 3 == 0 else good(), n) for n in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "x" * 2_000_000, 0)], "doc_id bigint, text string, probability int")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(400)] + [(401, None)], "doc_id bigint, quality int")
    model = quality.train_quality(docs, labels)
    found = {r.doc_id: r for r in quality.score_quality(docs, model).collect()}
    right = [(found[n].probability >= quality.THRESHOLD) == (n % 3 > 0) for n in range(400, 600)]
    assert np.mean(right) > 0.95
    assert found[900].n_words == 0 and found[901].word_chars == 2_000_000
    assert quality.score_quality(docs.limit(0), model).count() == 0
    # Without both kinds of examples every document is judged as the examples are.
    for known, kept in (("quality = 1", True), ("quality = 0", False), ("doc_id < 0", True)):
        same = quality.score_quality(docs.limit(5), quality.train_quality(docs, labels.where(known))).collect()
        assert len(same) == 5 and {r.probability >= quality.THRESHOLD for r in same} == {kept}
    assert quality.score_quality(docs.limit(0), quality.train_quality(docs.limit(0), labels)).count() == 0


PATTERNS = (
    (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
    ("AKIA[A-Z0-9]+", 0, 0, 18),
    ("[0-9a-f]+", 0, 0, 16),
)


def test_secrets_match_plain_patterns_and_random_strings_stand_out(spark, rng):
    parts = ["password", "Token", "api_key", ":", "=", " ", '"', "'", "AKIA", "ABCDEF012345", "abcdef0123456789", "é", "𝒳", "xyzzyabcdefgh", "-", "\n"]
    texts = [None, ""] + ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    words = [(10**6 + n, "_".join(sentence(rng, "en", 30).split())) for n in range(100)]
    ratios = secrets.train_ratios(secrets.labelled_strings(spark.createDataFrame(words, "doc_id bigint, text string")))
    for row in secrets.find_secrets(docs, ratios).collect():
        expected = [
            (m.start(), rank, m.end())
            for rank, (pattern, flags, group, least) in enumerate(PATTERNS)
            for m in re.finditer(pattern, texts[row.doc_id] or "", flags)
            if len(m[group]) >= least
        ]
        assert [tuple(s)[:3] for s in row.spans if s.rank < 3] == sorted(expected)
    drawn = ["".join(rng.choices(secrets.ALPHABET[:62], k=32)) for _ in range(50)]
    named = ["_".join(sentence(rng, "en", 8).split()) for _ in range(50)]
    odd = spark.createDataFrame(list(enumerate(f"see {x} here" for x in drawn + named)), "doc_id bigint, text string")
    flagged = {r.doc_id for r in secrets.find_secrets(odd, ratios).collect() if r.spans}
    assert len(flagged & set(range(50))) >= 48 and len(flagged - set(range(50))) <= 1


def test_paths_dates_and_names_with_digits_are_no_secrets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    ratios = secrets.train_ratios(secrets.labelled_strings(docs))
    names = """path/to/some/directory/name /2024/01/15/some-article-title user_account_settings_v2 backup-2023-11-05-database
        getUserAccountSettingsByName report_20240115_final_version3""".split()
    drawn = "q7RzK0vXb2LmT9sYwE4h"  # made up for this test
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate([*names, drawn])), "doc_id bigint, text string"), ratios)
    assert {r.doc_id for r in found.collect() if r.spans} == {len(names)}


def test_secrets_of_a_text_with_very_many(spark, rng):
    # Digests and keys made up for this test, each kind far too many to compare all with all.
    digest = lambda: "".join(rng.choices("0123456789abcdef", k=16))
    drawn = lambda: "".join(rng.choices(secrets.ALPHABET[:62], k=32))
    words = [(x, "hex", 0) if n % 3 else (f"{drawn()}", "random", 0) for n, x in enumerate(digest() for _ in range(30_000))]
    words[10] = (f"{'Q' * 8}{digest()}", "hex", 8)  # a random string around a digest is no further span
    docs = spark.createDataFrame([(1, " ".join(w[0] for w in words)), (2, digest())], "doc_id bigint, text string")
    prose = spark.createDataFrame([(n, sentence(rng, "en", 30)) for n in range(100)], "doc_id bigint, text string")
    found = secrets.find_secrets(docs, secrets.train_ratios(secrets.labelled_strings(prose)))
    spans = {r.doc_id: [(s.start, s.end, secrets.KINDS[s.rank]) for s in r.spans] for r in found.collect()}
    at, expected = 0, []
    for word, kind, skip in words:
        expected.append((at + skip, at + len(word), kind))
        at += len(word) + 1
    assert [s for s in spans[1] if s[2] == "hex"] == [s for s in expected if s[2] == "hex"]
    assert set(spans[1]) <= set(expected) and len(spans[1]) > 0.99 * len(expected)
    assert spans[2] == [(0, 16, "hex")]


def test_repeated_vectors_take_one_rank(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (1, [5, 0]), (1, [5, 0]), (1, [4, 9]), (2, [3, 0]), (None, [9, 9])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    found = top_k.top_k(vectors, vectors.where("vec_id = 0 OR vec_id IS NULL"), 5)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 5), (0, 2, 2, 3)]


def test_top_k_matches_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CELL", (20, 60))
    draws = np.random.default_rng(5)
    rows = [(n, draws.normal(0, 0.1, 70).tolist(), "x") for n in range(400)]
    rows += [(n, rows[n - 400][1], "x") for n in range(400, 440)]  # copies tie
    rows += [(500, None, "x"), (520, [None] * 70, "x"), (540, [float("nan")] * 70, "x"), (560, [float("inf")] * 70, "x"), (580, [], "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string")
    vectors = top_k.whole_vectors(table, 64)
    found = top_k.top_k(vectors, vectors.where("vec_id % 20 = 0"), 7)
    ids = np.arange(440)
    whole = np.floor(64 * np.array([r[1] for r in rows[:440]], np.float32).astype(float))
    expected = set()
    for query in range(0, 440, 20):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:7]
        expected |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found.collect()} == expected
    few = top_k.top_k(vectors.where("vec_id < 3"), vectors.where("vec_id = 0"), 7)
    assert [r.rank for r in few.collect()] == [1, 2]
    assert top_k.top_k(vectors.limit(0), vectors, 7).count() == 0


def test_url_rules_and_words(spark):
    html = "<title>The best of news and good bets</title>"
    urls = {
        "https://WWW.Example.com/en/a?b#c": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "x://a.net/es/://b.com/": ("a.net", "/es/://b.com/", "net/es/", "block"),
        "http://freecasinobets.example.org/x": ("freecasinobets.example.org", "/x", None, "block"),
        "http://dailynews.example.org/poker": ("dailynews.example.org", "/poker", None, "allow"),
        "http://ÉA.org?x": ("Éa.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(n, u, html, "x") for n, u in enumerate(urls)], "page_id bigint, url string, html string, rule string")
    model = url_filter.train_urls(pages)
    found = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_urls(pages, model).collect()}
    assert [found[n] for n in range(len(urls))] == list(urls.values())
    assert url_filter.judge_urls(pages.limit(0), model).count() == 0


def test_rare_title_words_keep_names_whole(spark):
    letters = "bcdfghjklmnpqrtv"
    common = [a + b + c + d for a in letters for b in letters for c in letters for d in letters]
    titles = [" ".join(common[n::100]) for n in range(100)] * 2 + ["middle"] * 9 + ["Middlesex"]
    rows = [(n, "http://middlesex.org/", f"<title>{title}</title>") for n, title in enumerate(titles)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = url_filter.judge_urls(pages, url_filter.train_urls(pages)).collect()
    assert len(found) == len(rows) and {r.verdict for r in found} == {"allow"}


def test_url_words_learned_from_half_of_the_names_judge_the_other_half(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    bad, good = url_filter.UNWANTED, url_filter.ORDINARY
    model = url_filter.train_urls(pages, bad[::2], good[::2])
    joined = lambda name: url_filter.segment(name.replace("-", ""), model.words)
    odds = {n: [model.weights[w] for w in joined(n) if w in model.weights] for n in bad[1::2] + good[1::2]}
    right = [(sum(found) > 0) == (name in bad) for name, found in odds.items() if found]
    assert len(right) > 80 and sum(right) / len(right) > 0.8


def test_url_words_judge_names_never_learned_from(spark):
    # Names made up for the test; none is among the labelled ones.
    bad = ["casino-win", "free-bets", "cheap-pills", "ads-track", "spam-farm", "adult-x"]
    good = ["museum-shop", "travel-club", "recipes-archive", "football-school", "weather-blog", "music-library"]
    assert not {*bad, *good} & {*url_filter.UNWANTED, *url_filter.ORDINARY}
    rows = [(n, f"http://{name.replace('-', '')}.org/", "") for n, name in enumerate(bad + good)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = url_filter.judge_urls(pages, url_filter.train_urls(pages)).where("verdict = 'block'").collect()
    # Words that ordinary names use, too, leave some unwanted ones in doubt; these are allowed.
    assert {1, 2} <= {r.page_id for r in found} <= set(range(len(bad)))
