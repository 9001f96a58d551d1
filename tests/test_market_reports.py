"""Movement of leads, values to correct, thresholds to try and sectors, on hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prospecta.config import BLACKLIST_SETTINGS, BlacklistSetting
from prospecta.operators import extract, segments
from prospecta.plans import leads
from tests.builders import registry
from tests.test_groups import key

# Made-up contacts.
REACHED = {"email": "sales@firm.example", "telefone1": "33334444", "data_inicio_atividade": "20100101"}


def company(i: int, capital: str | None = "900000,00", **more) -> dict:
    return {"cnpj_basico": key(i), "razao_social": f"Company {i}", "capital_social": capital, **more}


def test_all_movements_of_leads(spark, scratch_dir):
    before, after = {"competencia": "2025-10"}, {"competencia": "2025-12"}
    site = lambda i, month, **more: {"cnpj_basico": key(i), **REACHED, **month, **more}
    sites = [
        site(1, before), site(1, after), site(2, after), site(2, after), site(3, before), site(3, after, situacao_cadastral="08"),
        site(4, before), site(5, before), site(5, after, email=None, telefone1=None), site(6, before, email=None, telefone1=None), site(6, after),
        site(7, {"competencia": "2025-09"}),
    ]
    companies = [company(i, **month) for i in range(1, 8) for month in (before, after, {"competencia": "2025-09"})]
    rows = {r["cnpj"][:8]: r for r in leads.monthly_lead_movement(spark, registry(spark, scratch_dir, sites, companies)).collect()}
    assert {k: (r["movement"], r["status_now"]) for k, r in rows.items()} == {
        key(1): ("kept", "02"), key(2): ("new", "02"), key(3): ("gone", "08"), key(4): ("gone", None), key(5): ("blacklisted", "02"), key(6): ("qualified", "02"),
    }
    assert rows[key(2)]["score_before"] is None and rows[key(4)]["score_now"] is None
    assert rows[key(1)]["score_before"] == rows[key(1)]["score_now"] > rows[key(5)]["score_now"]


def test_every_lead_of_the_only_month_is_new(spark, scratch_dir):
    folder = registry(spark, scratch_dir, [{"cnpj_basico": key(i)} for i in (1, 2)], [company(1), company(2)])
    rows = leads.monthly_lead_movement(spark, folder).collect()
    assert {(r["movement"], r["score_before"], r["status_now"]) for r in rows} == {("new", None, "02")} and len(rows) == 2


def test_values_to_correct(spark, scratch_dir):
    sites = [
        {"cnpj_basico": key(1)}, {"cnpj_basico": key(2), **REACHED}, {"cnpj_basico": key(3), "email": " a@b.example", "telefone1": "3333-4444"},
        {"cnpj_basico": key(4), "cnpj_ordem": "0002", "data_inicio_atividade": "20190230"}, {"cnpj_basico": key(4), "email": ""},
        {"cnpj_basico": key(5), "cnae_principal": "0000000", "email": "broken"},
    ]
    companies = [company(1, None), company(2), company(4, "1.500.000,00"), company(4, "1.500.000,00"), company(5, "N/D")]
    rows = leads.lead_data_problems(spark, registry(spark, scratch_dir, sites, companies)).collect()
    assert sorted(((r["cnpj"][:8], r["cnpj"][8:12], r["problem"], r["value"]) for r in rows), key=str) == sorted([
        (key(3), "0001", "no_company", None), (key(3), "0001", "email", " a@b.example"), (key(3), "0001", "phone", "3333-4444"),
        (key(4), "0002", "start_date", "20190230"), (key(4), "0001", "email", ""),
        (key(4), "0001", "capital", "1.500.000,00"), (key(4), "0002", "capital", "1.500.000,00"),
    ], key=str)


def test_a_missing_limit_switches_its_rule_off(spark, tiny):
    scored = leads.LeadRun(spark, tiny).scored
    off = BlacklistSetting("all off", None, None, None, False)
    result = segments.compare_settings(scored, [*BLACKLIST_SETTINGS, off, BlacklistSetting("strict", min_capital=1e12), BlacklistSetting("no young capital", young_capital=None)])
    rows = {r["setting"]: r for r in result.collect()}
    total = scored.count()
    assert all(r["qualified"] + r["blacklisted"] == total for r in rows.values())
    assert (rows["reference"]["gained"], rows["reference"]["lost"]) == (0, 0)
    assert rows["all off"]["qualified"] == total and rows["strict"]["qualified"] == 0 and rows["strict"]["lost"] == rows["reference"]["qualified"]
    assert rows["no young capital"]["qualified"] == rows["no_young_rule"]["qualified"]
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("establishments.parquet") == plan.count("companies.parquet") == 1
    assert {r["qualified"] for r in segments.compare_settings(scored.filter(F.lit(False)), BLACKLIST_SETTINGS).collect()} == {0}
    with pytest.raises(ValueError):
        segments.compare_settings(scored, [off, off])


def test_the_sites_of_a_sector_are_its_extract(spark, tiny):
    snap = leads.LeadRun(spark, tiny).snap
    rows = leads.sector_overview(spark, tiny).orderBy(F.desc("sites")).collect()
    assert len(rows) == len({r["cnae"] for r in rows}) > 3
    for r in rows[:3]:
        own = extract.sector_extract(extract.sector_sites(snap.establishments, r["cnae"]), snap.companies)
        assert (own.count(), own.select("cnpj_basico").distinct().count()) == (r["sites"], r["companies"])


def test_capital_counts_once_for_each_code_of_a_company(spark, scratch_dir):
    sites = [
        {"cnpj_basico": key(1), "uf": "SP", "cnae_secundario": "1,2,1", **REACHED}, {"cnpj_basico": key(1), "cnpj_ordem": "0002", "uf": "RJ", "cnae_secundario": "2,,4110700"},
        {"cnpj_basico": key(2), "cnae_principal": None, "cnae_secundario": "2"}, {"cnpj_basico": key(3), "situacao_cadastral": "08"}, {"cnpj_basico": key(4)},
    ]
    folder = registry(spark, scratch_dir, sites, [company(1, "100,50"), company(2, "N/D"), company(3)])
    rows = {r["cnae"]: tuple(r)[1:5] for r in leads.sector_overview(spark, folder).collect()}
    assert rows == {"4110700": (2, 1, 2, 100.5), "1": (1, 1, 1, 100.5), "2": (3, 2, 2, 100.5)}
