"""Non-default parameters of the jobs, against plain-Python versions of the same rules."""

from __future__ import annotations

import math

import pytest

from prospecta.plans import leads as jobs
from prospecta.plans.leads import LeadRun


@pytest.fixture(scope="module")
def table(spark, tiny):
    run = LeadRun(spark, tiny)
    return run, [r.asDict() for r in run.leads.collect()]


def view_order(rows):
    return sorted(rows, key=lambda r: (-r["lead_score"], r["cnpj"]))


def phone(r):
    digits = "".join(ch for ch in (r["ddd1"] or "") + (r["telefone1"] or "") if ch.isdigit())
    return digits if 8 <= len(digits) <= 11 else ""


def blacklisted(r):
    young = r["idade_anos"] is not None and r["idade_anos"] < 0.5 and r["capital_social"] < 500000
    return r["capital_social"] < 50000 or young or (not r["tem_email_valido"] and not r["tem_telefone_valido"])


def dedup(rows):
    seen, kept, phoneless = set(), [], []
    for r in view_order(rows):
        p = phone(r)
        if p == "":
            phoneless.append(r["cnpj"])
        elif p not in seen:
            seen.add(p)
            kept.append(r["cnpj"])
    return kept + phoneless


def test_contact_list_of_one_segment(spark, tiny, table):
    _, rows = table
    sp = [r for r in rows if not blacklisted(r) and r["uf"] == "SP"]
    got = jobs.contact_list(spark, tiny, segment="uf_sp").orderBy("position").collect()
    assert [r["cnpj"] for r in got] == dedup(sp)


def test_segment_kpis_of_one_segment(spark, tiny, table):
    _, rows = table
    bad = [r for r in rows if blacklisted(r)]
    got = jobs.segment_kpis(spark, tiny, segment="lista_negra").first()
    assert got["leads"] == len(bad)
    assert math.isclose(got["capital_total"], sum(r["capital_social"] for r in bad))
    assert math.isclose(got["score_mean"], sum(r["lead_score"] for r in bad) / len(bad))


def test_blacklist_profiles(spark, tiny, table):
    _, rows = table
    report = {r["cnpj"]: r["motivo_exclusao"] for r in jobs.blacklist_with_reasons(spark, tiny).collect()}
    explore = {r["cnpj"]: r["motivo_exclusao"] for r in jobs.blacklist_with_reasons(spark, tiny, "explore").collect()}
    assert set(report) == set(explore) == {r["cnpj"] for r in rows if blacklisted(r)}
    for r in rows:
        if not blacklisted(r):
            continue
        rules = [r["capital_social"] < 50000,
                 r["idade_anos"] is not None and r["idade_anos"] < 0.5 and r["capital_social"] < 500000,
                 not r["tem_email_valido"] and not r["tem_telefone_valido"]]
        assert report[r["cnpj"]] == "".join(t for t, ok in zip(
            ("capital<50k; ", "muito nova+capital<500k; ", "sem contato; "), rules) if ok)
        assert explore[r["cnpj"]] == " | ".join(t for t, ok in zip(
            ("capital<50k", "nova+capital<500k", "sem contato"), rules) if ok)


def test_pages_cover_the_deduplicated_view(spark, tiny, table):
    _, rows = table
    order = dedup(rows)
    size = 7
    pages = max(1, math.ceil(len(order) / size))
    seen = []
    for number in range(1, pages + 1):
        page = jobs.leads_page(spark, tiny, page=number, size=size).orderBy("position").collect()
        assert all(r["pages"] == pages for r in page)
        seen += [r["cnpj"] for r in page]
    assert seen == order
    assert jobs.leads_page(spark, tiny, page=pages + 1, size=size).count() == 0
    assert jobs.leads_page(spark, tiny, page=0, size=size).count() == 0


@pytest.mark.parametrize("name,cnpj", [("  empreendimentos ", ""), ("", "0001"), ("spe", "00"), ("", "")])
def test_lead_search_terms(spark, tiny, table, name, cnpj):
    _, rows = table
    term = name.strip().upper()
    expected = {
        r["cnpj"] for r in rows
        if (not term or term in (r["razao_social"] or "").upper() or term in (r["nome_fantasia"] or "").upper())
        and (not cnpj.strip() or cnpj.strip() in r["cnpj"])
    }
    got = {r["cnpj"] for r in jobs.lead_search(spark, tiny, name=name, cnpj=cnpj).collect()}
    assert got == expected


def test_filter_criteria_combine(spark, tiny, table):
    _, rows = table
    criteria = dict(ufs=["SP", "RJ"], capital_buckets=["grande (>10M)", "media (1M-10M)"], score_min=40.0,
                    score_max=90.0, needs_email=True, min_group_size=0)
    expected = {
        r["cnpj"] for r in rows
        if r["uf"] in ("SP", "RJ") and r["bucket_capital"] in ("grande (>10M)", "media (1M-10M)")
        and 40.0 <= r["lead_score"] <= 90.0 and r["tem_email_valido"] and r["qtd_empresas_grupo"] >= 0
    }
    got = {r["cnpj"] for r in jobs.filter_leads(spark, tiny, **criteria).collect()}
    assert got == expected and expected


def test_rank_by_site_count_and_unknown_measure(spark, tiny, table):
    _, rows = table
    got = [r["cnpj"] for r in jobs.rank_leads(spark, tiny, "qtd_estabelecimentos").orderBy("position").collect()]
    assert got == [r["cnpj"] for r in sorted(rows, key=lambda r: (-r["qtd_estabelecimentos"], r["cnpj"]))]
    with pytest.raises(ValueError):
        jobs.rank_leads(spark, tiny, "razao_social")


def test_group_siblings_of_a_chosen_lead(spark, tiny, table):
    _, rows = table
    grouped = [r for r in rows if r["nome_grupo_economico"] is not None]
    target = sorted(grouped, key=lambda r: r["cnpj"])[-1]
    expected = sorted(
        (r for r in rows if r["nome_grupo_economico"] == target["nome_grupo_economico"] and r["cnpj"] != target["cnpj"]),
        key=lambda r: (-r["capital_social"], r["cnpj"]),
    )
    got = jobs.group_siblings(spark, tiny, cnpj=target["cnpj"]).orderBy("position").collect()
    assert [r["cnpj"] for r in got] == [r["cnpj"] for r in expected]
    assert jobs.group_siblings(spark, tiny, cnpj="00000000000000").count() == 0


def test_detail_card_only_for_shortlisted_leads(spark, tiny, table):
    _, rows = table
    bad = sorted(r["cnpj"] for r in rows if blacklisted(r))[0]
    good = view_order([r for r in rows if not blacklisted(r)])[-1]
    assert jobs.lead_detail(spark, tiny, cnpj=bad).count() == 0
    card = jobs.lead_detail(spark, tiny, cnpj=good["cnpj"]).first()
    assert card["cnpj"] == good["cnpj"]
    assert card["razao_social"] == (good["razao_social"] if good["razao_social"] is not None else "(sem razão social)")
    assert card["email"] == (good["email"] or "")


def test_export_slice_options(spark, tiny, table):
    _, rows = table
    plain = jobs.export_slice(spark, tiny, n=50, dedup=False).orderBy("position").collect()
    assert [r["cnpj"] for r in plain] == [r["cnpj"] for r in view_order(rows)[:50]]
    every = jobs.export_slice(spark, tiny, n=None, dedup=True).orderBy("position").collect()
    assert [r["cnpj"] for r in every] == dedup(rows)
