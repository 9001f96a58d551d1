"""Invariants of the lead table on the small tables, and plan checks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from prospecta.operators import features, segments
from prospecta.operators.ordering import with_position
from prospecta.plans import leads as jobs
from prospecta.plans.leads import LeadRun


def test_qualified_and_blacklist_partition_the_leads(spark, small):
    run = LeadRun(spark, small)
    good = {r["cnpj"] for r in segments.qualified(run.scored).collect()}
    bad = {r["cnpj"] for r in segments.blacklist(run.scored).collect()}
    every = {r["cnpj"] for r in run.extract.select("cnpj").collect()}
    assert good.isdisjoint(bad) and good | bad == every


def test_enrichment_keeps_rows_and_bounds_scores(spark, small):
    run = LeadRun(spark, small)
    table = run.leads
    assert table.count() == run.extract.count()
    stats = table.agg(F.min("lead_score"), F.max("lead_score"), F.countDistinct("cnpj")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 100.0
    assert stats[2] == table.count()


def test_positions_are_contiguous_and_follow_the_order(spark, small):
    run = LeadRun(spark, small)
    ranked = jobs.rank_leads(spark, small, "capital_social").orderBy("position").collect()
    assert [r["position"] for r in ranked] == list(range(1, len(ranked) + 1))
    values = [(-(r["value"] if r["value"] is not None else float("-inf")), r["cnpj"]) for r in ranked]
    assert values == sorted(values)
    seg = with_position(run.scored.select("uf", "cnpj", "lead_score"), [F.col("cnpj").asc()], ["uf"], partitions=5)
    per_state = {}
    for r in seg.collect():
        per_state.setdefault(r["uf"], []).append(r["position"])
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in per_state.values())


def test_approximate_percentile_stays_within_tolerance(spark, small):
    leads = features.with_filled_capital(LeadRun(spark, small).extract)
    exact = leads.join(
        features.capital_percentile(leads).drop("percentil_capital_uf"), ["uf", "capital_social"], "left"
    )
    counts = leads.groupBy("uf", "capital_social").agg(F.count(F.lit(1)).alias("ties"))
    sizes = leads.groupBy("uf").agg(F.count(F.lit(1)).alias("n"))
    below = (
        counts.alias("a").join(counts.alias("b"), (F.col("a.uf") == F.col("b.uf")) & (F.col("b.capital_social") < F.col("a.capital_social")), "left")
        .groupBy(F.col("a.uf").alias("uf"), F.col("a.capital_social").alias("capital_social"), F.col("a.ties").alias("ties"))
        .agg(F.coalesce(F.sum("b.ties"), F.lit(0)).alias("lt"))
        .join(sizes, "uf")
        .withColumn("exact", (F.col("lt") + (F.col("ties") + 1) / 2.0) / F.col("n"))
    )
    approx = features.approx_capital_percentile(leads).select("cnpj", "uf", "capital_social", "percentil_capital_uf")
    joined = approx.join(below, ["uf", "capital_social"], "left")
    worst = joined.agg(F.max(F.abs(F.col("percentil_capital_uf") - F.col("exact")))).first()[0]
    assert worst <= 0.01
    assert exact.count() == approx.count()
    assert joined.filter(F.col("uf").isNull() & F.col("percentil_capital_uf").isNotNull()).count() == 0


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lead_plans_stay_in_the_jvm_without_cartesian_products(spark, small):
    for name in ("sector_extract", "lead_score", "qualified_leads", "contact_list", "state_ranking", "run_summary"):
        plan = plan_text(getattr(jobs, name)(spark, small))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, f"{name} plan contains {bad}"


@pytest.mark.parametrize("name", ["capital_percentile_by_state", "run_summary", "partner_roster", "contact_list"])
def test_registry_tables_are_read_once(spark, small, name):
    """Counts in the final plan; what ran before it is read from checkpoints."""
    plan = plan_text(getattr(jobs, name)(spark, small))
    for source in ("establishments", "companies", "partners"):
        assert len(re.findall(rf"Location: .*{source}", plan)) <= 1, source


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = plan_text(jobs.sector_establishments(spark, small))
    assert "EqualTo(competencia," in plan and "EqualTo(situacao_cadastral,02)" in plan
    assert "StringContains(cnae_secundario,4110700)" in plan
    assert "ReadSchema: struct<cnpj_basico:string,cnpj_ordem:string,cnpj_dv:string,situacao_cadastral" in plan
    assert "nome_cidade_exterior" not in plan and "loaded_at" not in plan
    companies = plan_text(jobs.sector_extract(spark, small))
    assert "ente_federativo" not in companies and "loaded_at" not in companies


def test_approximate_percentile_on_skewed_states(spark):
    import random

    rng = random.Random(3)
    rows = [("SP", f"S{i:05d}", 0.0 if i % 5 < 2 else float(rng.randrange(1, 2000))) for i in range(6000)]
    rows += [("AC", "A1", 10.0), ("RR", "R1", 5.0), ("RR", "R2", 5.0), (None, "N1", 1.0)]
    leads = spark.createDataFrame(rows, "uf string, cnpj string, capital_social double")
    approx = {r["cnpj"]: r["percentil_capital_uf"] for r in features.approx_capital_percentile(leads).collect()}
    by_state = {}
    for uf, key, cap in rows:
        by_state.setdefault(uf, []).append((cap, key))
    for uf, members in by_state.items():
        for cap, key in members:
            if uf is None:
                assert approx[key] is None
                continue
            lt = sum(1 for c, _ in members if c < cap)
            eq = sum(1 for c, _ in members if c == cap)
            exact = (lt + (eq + 1) / 2) / len(members)
            assert abs(approx[key] - exact) <= 0.01, (uf, key, approx[key], exact)
    sp = sorted((cap, approx[key]) for uf, key, cap in rows if uf == "SP")
    assert all(a[1] <= b[1] for a, b in zip(sp, sp[1:]))


def test_running_sum_matches_brute_force_with_a_hot_group(spark):
    from prospecta.operators.ordering import with_running_sum

    rows = [("HOT", i, (i * 7) % 5 + 1) for i in range(3000)] + [("COLD", i, 2) for i in range(7)] + [("ONE", 0, 9)]
    df = spark.createDataFrame(rows, "g string, k long, w long")
    got = {(r["g"], r["k"]): r["running_sum"] for r in with_running_sum(df, [F.col("k").asc()], "w", ["g"], partitions=6).collect()}
    expected, totals = {}, {}
    for g, k, w in sorted(rows):
        totals[g] = totals.get(g, 0) + w
        expected[(g, k)] = totals[g]
    assert got == expected
