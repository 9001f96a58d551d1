"""Address rules against a plain reading of them, word splitting against all splits, and the
learned verdicts on made-up hosts."""

import math
import re

import pytest

from prospecta.llm import url_filter as uf


def _plain(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule, verdict in uf.RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


URLS = [
    None, "", "no scheme", "http://a.net", "http://A.Net/x?y#z", "https://www.example.net/en/1", "https://example.net/english",
    "https://example.com/de/", "https://notexample.com/de/", "http://x.org/fr/?q=a://b", "http://x.org?fr/", "x://y://z/w", "http://É.net/é",
    "http://x.net:80/", "//a.net/", "http://a.org/\nfr/", "http:///en/", "http://net/",
]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(k, u, "<p>x</p>", "mine") for k, u in enumerate(URLS)], "page_id int, url string, html string, verdict string")
    rows = uf.judged(pages.union(pages)).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        host, path, rule, verdict = _plain(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert uf.judged(pages.limit(0)).count() == 0


def _splits(name):
    return [[name]] + [[name[:i], *rest] for i in range(1, len(name)) for rest in _splits(name[i:])]


@pytest.mark.parametrize("name", ["freshnews", "newsnew", "xnews", "a", "dailydail"])
def test_best_split(name):
    counts = {"fresh": 40, "news": 60, "new": 55, "s": 3, "daily": 20, "ai": 1}
    places = {(i, n): counts[name[i : i + n]] for i in range(len(name)) for n in range(1, 21) if name[i : i + n] in counts}
    odds = lambda w: math.log(counts[w] / 500) if w in counts else math.log(10 / 500) - len(w) * math.log(10)
    best = max(sum(map(odds, words)) for words in _splits(name))
    assert math.isclose(sum(map(odds, uf.segment(name, places, 500))), best)


LONG = "donaudampfschifffahrtsgesellschaft"


def test_long_words_and_repeated_words(spark):
    hosts = spark.createDataFrame([(f"www.{LONG}news.news.com",), ("qqqqqqqqqqqqqqqqqqqqqqqqqqqqqq.com",), ("",), ("1.2",)], "host string")
    counts = spark.createDataFrame([(LONG, 5), (LONG[:20], 1), (LONG[:24] + "x", 9), ("news", 50), ("www", 9), ("com", 9)], "word string, n long")
    words = {r.host: sorted(r.words) for r in uf.host_words(hosts, counts).collect()}
    assert words == {f"www.{LONG}news.news.com": sorted(["www", LONG, "news", "news", "com"]), "qqqqqqqqqqqqqqqqqqqqqqqqqqqqqq.com": ["com", "q" * 30]}


def test_odds_equal_a_plain_naive_bayes(spark):
    rows = [("a", "/1", 3, ["x", "x", "y"], "block"), ("b", "/", 2, ["y", "z"], "allow"), ("c", "", 1, ["x", "y", "y", "new"], None), ("d", "", 9, [], None)]
    odds = {r.host: r.block_odds for r in uf.block_odds(spark.createDataFrame(rows, "host string, path string, n long, tokens array<string>, verdict string")).collect()}
    block, allow = {"x": 6, "y": 3, "z": 0}, {"x": 0, "y": 2, "z": 2}
    weight = {w: math.log((block[w] + 1) / 12) - math.log((allow[w] + 1) / 7) for w in block}
    for host, _, _, tokens, _ in rows:
        assert math.isclose(odds[host], math.log(4 / 3) + sum(weight.get(t, 0) for t in tokens), abs_tol=1e-8)


def test_other_columns_stay(spark):
    names = ["_host", "host_words", "tokens", "fits", "words", "of", "n", "page", "address"]
    pages = spark.createDataFrame([("http://a.net/x", "<p>a</p>", *names), (None, None, *names)], ", ".join(f"`{c}` string" for c in ["url", "html", *names]))
    out = uf.judged(pages)
    assert out.columns == ["url", *names, "host", "path", "rule", "verdict", "block_odds"]
    assert [[r[c] for c in names] for r in out.collect()] == [names, names]


def test_verdicts_carry_over_to_other_hosts(spark):
    text = "<p>" + "casino bonus garden recipes win home " * 20 + "</p>"
    urls = [f"http://casinobonus{k}.net/win" for k in range(20)] + [f"http://gardenrecipes{k}.org/fr/home" for k in range(20)]
    urls += ["http://bonuscasino.com/win", "http://recipesgarden.com/home"]
    pages = spark.createDataFrame([(k, u, text) for k, u in enumerate(urls)], "page_id int, url string, html string")
    verdicts = {r.page_id: r.verdict for r in uf.judged(pages).collect()}
    assert (verdicts[40], verdicts[41]) == ("block", "allow")
