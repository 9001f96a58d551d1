"""Document quality rules that are stricter on hosts with a record of poor documents.

Every document is measured by a few text rules. The failures are counted per host, and
each host's failure rate is shrunk towards the corpus with a beta prior fitted to all
hosts, so a host with three documents is not condemned by one failure. Documents of
hosts whose shrunken rate is high must meet half the usual limits.

Everything is DataFrame expressions; the text is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.tables import stored, table

SPACE = r"[\x20\x09-\x0D]+"
NOT_SYMBOL = r"[^#*$%&|<>]+"
WINDOW = 5


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules, relative to the document's words or lines. A few repeated
    lines (a heading, a signature) are allowed whatever their share."""

    min_words: int = 10
    repeat_percent: int = 20
    symbols_per_100_words: int = 10
    dup_lines_percent: int = 30
    dup_lines_allowed: int = 3
    host_failure_rate: float = 0.5


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _next(items: Column) -> Column:
    """``items`` moved one place to the left, to pair each item with its successor."""
    return F.slice(items, 2, F.greatest(F.size(items), F.lit(1)))


def _covered(starts: Column) -> Column:
    """Words covered by windows that start at the sorted positions ``starts``."""
    gaps = F.zip_with(starts, _next(starts), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _starts_of_repeats(hashes: Column) -> Column:
    """Sorted positions of the windows whose hash occurs twice or more."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = lambda s: F.zip_with(s, _next(s), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    return F.array_sort(F.array_distinct(F.flatten(_bind(placed, twins))))


def repeated_words(words: Column) -> Column:
    """Words inside five-word windows that the text holds twice or more.

    Windows are compared by 64-bit hash within one document. Only documents with a
    repeated window pay for sorting.
    """
    windows = F.when(
        F.size(words) >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))
    count = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        _bind(_starts_of_repeats(h), _covered)
    )
    return _bind(windows, count)


def measures(text: Column) -> Column:
    """A struct of the counts that the rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda c, name: c.cast("long").alias(name)
    counts = lambda w: F.struct(
        long(F.size(w), "n_words"),
        long(F.length(F.array_join(w, "")), "word_chars"),
        long(repeated_words(w), "n_repeat_words"),
    )
    of_lines = lambda x: F.struct(long(F.size(x), "n_lines"), long(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines"))
    return F.struct(
        _bind(words, counts).alias("w"),
        _bind(lines, of_lines).alias("l"),
        long(F.length(F.regexp_replace(text, NOT_SYMBOL, "")), "n_symbols"),
    )


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def measured(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and a struct ``quality`` with the fields of ``MEASURES``."""
    flat = lambda m: F.struct(m["w"]["n_words"], m["w"]["word_chars"], m["n_symbols"], m["l"]["n_dup_lines"], m["w"]["n_repeat_words"], m["l"]["n_lines"])
    return docs.select(*keep, _bind(measures(F.col(text)), flat).alias("quality"))


def base_failed(q: Column, limits: QualityLimits) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (q["n_words"] < limits.min_words) | (100 * q["n_repeat_words"] > limits.repeat_percent * q["n_words"])


def exceeds(q: Column, limits: QualityLimits, share: float = 1.0) -> Column:
    """Whether a document breaks any rule when the limits are multiplied by ``share``."""
    return (
        base_failed(q, limits)
        | (100 * q["n_repeat_words"] > share * limits.repeat_percent * q["n_words"])
        | (100 * q["n_symbols"] > share * limits.symbols_per_100_words * q["n_words"])
        | ((q["n_dup_lines"] > limits.dup_lines_allowed)
           & (100 * q["n_dup_lines"] > share * limits.dup_lines_percent * q["n_lines"]))
    )


def strict_hosts(judged: DataFrame, limits: QualityLimits, host: str = "source") -> DataFrame:
    """Hosts whose shrunken failure rate exceeds the limit: (host, failure_rate).

    The prior Beta(a, b) has the mean and the spread of the hosts' own rates, less the
    spread that chance alone gives (method of moments over all hosts).
    """
    hosts = stored(
        judged.filter(F.col(host).isNotNull()).groupBy(host)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(exceeds(F.col("quality"), limits)).alias("failed")),
        "hosts",
    )
    rate = F.col("failed") / F.col("n")
    row = hosts.agg(
        F.avg(rate).alias("mean"), F.var_samp(rate).alias("var"), F.avg(1 / F.col("n")).alias("inverse_n")
    ).first()
    mean = min(max(row["mean"] or 0.0, 1e-4), 1 - 1e-4)
    chance = mean * (1 - mean)
    spread = min(max((row["var"] or 0.0) - chance * (row["inverse_n"] or 0.0), chance / 1000), chance / 2)
    strength = chance / spread - 1
    shrunk = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.select(host, shrunk.alias("failure_rate")).filter(F.col("failure_rate") > limits.host_failure_rate)


def judge(measured_docs: DataFrame, hosts: DataFrame, limits: QualityLimits, host: str = "source") -> DataFrame:
    """Add ``host_rejected``, ``base_failed`` and ``kept`` to documents with ``quality``."""
    verdicts = hosts.select(F.col(host).alias("_host"), F.lit(True).alias("host_rejected"))
    q = F.col("quality")
    strict = F.coalesce(F.col("host_rejected"), F.lit(False))
    return (
        measured_docs.join(verdicts, F.col(host) == F.col("_host"), "left").drop("_host")
        .withColumn("host_rejected", strict)
        .withColumn("base_failed", base_failed(q, limits))
        .withColumn("kept", ~F.when(F.col("host_rejected"), exceeds(q, limits, 0.5)).otherwise(exceeds(q, limits)))
    )


def keep_good(docs: DataFrame, limits: QualityLimits = QualityLimits(), host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns.

    A null text counts as empty and fails; a document without a host is judged by its own
    text alone; repeated rows are judged alike; an empty table stays empty.
    """
    hosts = strict_hosts(measured(docs, [host]), limits, host)
    everything = measured(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")), ["doc"], "doc.text")
    judged = judge(everything.withColumn("_source", F.col("doc")[host]), hosts.withColumnRenamed(host, "_source"), limits, "_source")
    return judged.filter("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule results and the verdict for every document."""
    limits = QualityLimits()
    docs = stored(measured(table(spark, folder, "documents"), ["doc_id", "source"]), "quality")
    judged = judge(docs, strict_hosts(docs, limits), limits)
    return judged.select(
        "doc_id", *(F.col("quality")[c].alias(c) for c in MEASURES[:5]), "base_failed", "kept", "source", "host_rejected"
    )
