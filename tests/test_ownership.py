"""Nearest tops of ownership chains against a search level by level."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from prospecta.operators import ownership
from tests.builders import extract_rows, lead, partner_rows
from tests.test_groups import key


def plain_tops(links):
    """{company: (top, levels)}: all owners of one level after the other."""
    owners = defaultdict(set)
    for company, owner in links:
        owners[company].add(owner)
    out = {}
    for company in owners:
        seen, level, at = {company}, 0, {company}
        while at and not any(c not in owners for c in at):
            at = {o for c in at for o in owners[c]} - seen
            seen |= at
            level += 1
        out[company] = (min(c for c in at if c not in owners), level) if at else (None, None)
    return out


def found(spark, links):
    rows = ownership.nearest_tops(spark.createDataFrame(sorted(links), "company string, owner string")).collect()
    assert len(rows) == len({r["company"] for r in rows})
    return {r["company"]: (r["top"], r["levels"]) for r in rows}


def test_chains_circles_ties_and_forks(spark):
    links = {(key(i), key(i + 1)) for i in range(10_000)}  # one chain of 10,000 owners
    links |= {("A", "B"), ("B", "C"), ("C", "A")}  # a circle, and one that has a way out
    links |= {("D", "E"), ("E", "D"), ("E", "F"), ("G", "D"), ("H", "A"), ("I", "I1"), ("I", "A")}
    links |= {("T", "T2"), ("T", "T1"), ("U", "T1"), ("U", "V"), ("V", "A0"), ("W", "T"), ("W", "V")}  # ties and detours
    links |= {("X", "Y"), ("X", "Z"), ("Y", "X"), ("Z", "X")}  # two owners, both owned in turn
    got = found(spark, links)
    expected = plain_tops({x for x in links if not x[0].isdigit()}) | {key(i): (key(10_000), 10_000 - i) for i in range(10_000)}
    assert got == expected
    assert got["A"] == got["X"] == (None, None) and got["D"] == ("F", 2) and got["T"] == ("T1", 1) and got["W"] == ("A0", 2)


def test_random_graphs(spark):
    rng = random.Random(11)
    for nodes, edges in ((40, 45), (300, 260), (200, 500)):
        links = {(f"{rng.randrange(nodes):03d}", f"{rng.randrange(nodes):03d}") for _ in range(edges)}
        links = {(a, b) for a, b in links if a != b}
        assert found(spark, links) == plain_tops(links)
    assert found(spark, set()) == {}


def test_companies_of_one_holding_are_split_over_tasks(spark, easily_skewed):
    company = F.lpad(F.col("id").cast("string"), 8, "0").alias("cnpj_basico")
    held = spark.range(1, 40_001, numPartitions=8).select(
        company, F.lit("1").alias("tipo_socio"), F.lit("99999999000199").alias("cpf_cnpj_socio")
    ).checkpoint()
    names = spark.createDataFrame([(key(99_999_999), "Holding")], "cnpj_basico string, razao_social string")
    tops = ownership.controlling_companies(held, held, names)
    rows = tops.collect()
    assert len(rows) == 40_000 and {tuple(r)[1:] for r in rows} == {(key(99_999_999), 1, "Holding")}
    assert "skew=true" in tops._jdf.queryExecution().executedPlan().toString()


def test_only_full_documents_of_companies_are_owners(spark):
    rows = [
        ("1", "00000009000155"), ("1", "00000009000155"), ("1", "00000001000100"), ("2", "00000008000155"),
        ("1", "0000000700015"), ("1", "***123456**"), ("1", None), (None, "00000008000155"), ("1", "00000009000236"),
    ]
    partners = partner_rows(spark, [{"cnpj_basico": key(1), "tipo_socio": kind, "cpf_cnpj_socio": doc} for kind, doc in rows])
    assert [tuple(r) for r in ownership.owner_links(partners).collect()] == [(key(1), key(9))]
    leads = extract_rows(spark, [lead(key(1)), lead(key(1)), lead(key(2))])
    companies = spark.createDataFrame([(key(2), "Two"), (key(2), "Two")], "cnpj_basico string, razao_social string")
    rows = {tuple(r) for r in ownership.controlling_companies(leads, partners, companies).collect()}
    assert rows == {(key(1), key(9), 1, None), (key(2), key(2), 0, "Two")}
