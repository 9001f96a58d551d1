"""Verdicts on page addresses: by rules where one fits, by a learned model elsewhere.

Host names such as ``freshnewsdaily`` are split into words by the most likely sequence
under a unigram model, whose word counts come from the text of all pages. A multinomial
naive Bayes model then scores the words of host and path. It learns from the addresses
that the rules decide, so the rules' judgement carries over to hosts that they do not name.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.tables import stored, table
from prospecta.operators.joins import same

#: (rule, verdict). A rule is a host, which stands for its subdomains too, and a path start.
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
#: Words are looked up by so many first letters and compared in full after that.
HEAD = 20
_MARKUP = r"(?is)<script.*?</script>|<style.*?</style>|<[^>]*>|&\w+;"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, with A-Z in lower case, and ``path``; both are empty without a ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), _PARTS, k), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), ascii_uppercase, ascii_lowercase), "path": part(2)})


def fitting_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    fits = None
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        test = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(test, value) if fits is None else fits.when(test, value)
    return F.lit(None).cast("struct<rule: string, verdict: string>") if fits is None else fits


def word_counts(texts: Column, pages: DataFrame) -> DataFrame:
    """(word, n) over the text of all pages, in small letters, markup left out."""
    words = F.regexp_extract_all(F.lower(F.regexp_replace(texts, _MARKUP, " ")), F.lit(r"\p{L}+"), F.lit(0))
    return pages.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def segment(name: str, counts: dict[tuple[int, int], int], total: int) -> list[str]:
    """The most likely words of ``name`` (Viterbi). ``counts`` has the count of each known
    word by (start, length); unknown stretches cost ten times more for each letter."""
    known = defaultdict(list)
    for (start, size), n in counts.items():
        known[start + size].append((start, math.log(n / total)))
    letter, unknown = math.log(10), math.log(10 / total)
    best: list[tuple[float, int]] = [(0.0, 0)]
    stretch = (0.0, 0)  # where an unknown stretch that reaches the current end starts best
    for end in range(1, len(name) + 1):
        stretch = max(stretch, (best[end - 1][0] + (end - 1) * letter, end - 1))
        options = [(best[start][0] + odds, start) for start, odds in known[end]]
        best.append(max([*options, (stretch[0] + unknown - end * letter, stretch[1])]))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segmented(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for distinct names. Only the counts of their own parts are looked up,
    by a join, so neither the names nor the word list has to fit into memory."""
    total = max(counts.agg(F.sum("n")).first()[0] or 0, 1)
    start = F.explode(F.sequence(F.lit(1), F.length("name")))
    size = F.explode(F.sequence(F.lit(1), F.least(F.lit(HEAD), F.length("name") - F.col("start") + 1)))
    parts = names.filter(F.length("name") > 0).withColumn("start", start).withColumn("size", size)
    parts = parts.select("name", "start", F.substring("name", F.col("start"), F.col("size")).alias("part"))
    words = counts.select("word", "n", F.substring("word", 1, HEAD).alias("head"))
    here = (F.col("part") == F.col("head")) & (F.substring("name", F.col("start"), F.length("word")) == F.col("word"))
    place = F.struct(F.col("start"), F.length("word").alias("size"), F.col("n"))
    known = parts.join(words, here, "left").groupBy("name").agg(F.collect_list(F.when(F.col("n").isNotNull(), place)).alias("known"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words = [segment(name, {(k["start"] - 1, k["size"]): k["n"] for k in known}, total) for name, known in zip(rows["name"], rows["known"])]
            yield pd.DataFrame({"name": rows["name"], "words": words})

    return known.mapInPandas(split, "name string, words array<string>")


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """(host, words) for distinct hosts that have letters: the words of all parts of the
    name, each as often as it occurs."""
    names = F.explode(F.filter(F.split("host", r"[^\p{L}]+"), lambda n: n != ""))
    of_host = hosts.select("host", names.alias("name"))
    words = segmented(of_host.select("name").distinct(), counts)
    return of_host.join(words, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))


def block_odds(addresses: DataFrame) -> DataFrame:
    """(host, path, block_odds) of distinct addresses: the log-odds of "block" under a
    multinomial model with add-one smoothing. ``addresses`` has ``host``, ``path``, their
    ``tokens``, the number ``n`` of pages, and a ``verdict`` where the model can learn from
    one. Tokens that it never learned say nothing. The model stays a table, however many
    tokens it has."""
    count = lambda verdict: F.coalesce(F.sum(F.when(F.col("verdict") == verdict, F.col("n"))), F.lit(0))
    learned = addresses.filter(F.col("verdict").isNotNull())
    prior = learned.agg(count("block").alias("block"), count("allow").alias("allow")).first()
    tokens = stored(
        learned.select("verdict", "n", F.explode("tokens").alias("token")).groupBy("token").agg(count("block").alias("block"), count("allow").alias("allow")),
        "address-tokens",
    )
    total = tokens.agg(*(F.coalesce(F.sum(F.col(v) + 1), F.lit(1)).alias(v) for v in ("block", "allow"))).first()
    weight = F.log((F.col("block") + 1) / F.lit(total.block)) - F.log((F.col("allow") + 1) / F.lit(total.allow))
    weights = tokens.select(F.col("token").alias("known"), weight.alias("weight"))
    said = addresses.select("host", "path", F.explode_outer("tokens").alias("token")).join(weights, same((F.col("token"), F.col("known"))), "left")
    odds = F.lit(math.log((prior.block + 1) / (prior.allow + 1))) + F.coalesce(F.sum("weight"), F.lit(0.0))
    # Rounded, so that the order of adding up decides no tie.
    return said.groupBy("host", "path").agg(F.round(odds, 9).alias("block_odds"))


def judged(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url: str = "url", text: str = "html") -> DataFrame:
    """``pages`` without ``text``, with ``host``, ``path``, ``rule``, ``verdict`` and
    ``block_odds``, the model's log-odds. Every row is judged; one without an address gets
    the verdict that is more common. The added names replace columns that have them; all
    other columns stay as they are."""
    parts = with_parts(pages.drop(text, "rule", "verdict", "block_odds"), url)
    fits = fitting_rule(rules, F.col("host"), F.col("path"))
    addresses = stored(with_parts(pages.select(F.col(f"`{url}`").alias("url"))).groupBy("host", "path").agg(F.count(F.lit(1)).alias("n")), "addresses")
    words = stored(host_words(addresses.select("host").distinct(), stored(word_counts(F.col(f"`{text}`"), pages), "word-counts")), "host-words")
    of_path = F.transform(F.filter(F.split(F.lower("path"), r"[^\p{L}]+"), lambda w: w != ""), lambda w: F.concat(F.lit("/"), w))
    tokens = F.concat(F.coalesce("words", F.array().cast("array<string>")), of_path)
    known = addresses.join(words.withColumnRenamed("host", "of"), same((F.col("host"), F.col("of"))), "left")
    odds = stored(block_odds(known.select("host", "path", "n", tokens.alias("tokens"), fits["verdict"].alias("verdict"))), "address-odds")
    page, address = (lambda name: F.col(f"page.{name}")), (lambda name: F.col(f"address.{name}"))
    fits = fitting_rule(rules, page("host"), page("path"))
    return parts.alias("page").join(
        odds.alias("address"), same((page("host"), address("host")), (page("path"), address("path"))), "left"
    ).select(
        "page.*",
        fits["rule"].alias("rule"),
        F.coalesce(fits["verdict"], F.when(address("block_odds") > 0, "block").otherwise("allow")).alias("verdict"),
        address("block_odds").alias("block_odds"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address, and the rule it comes from, if one fits."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return judged(pages).select("page_id", "host", "path", "rule", "verdict", "block_odds")
