"""Reports against rows written out by hand. All names and numbers are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prospecta.operators import changes, groups, reports
from tests.builders import extract_rows, lead, partner_rows

SEARCH = "https://www.google.com/search?q="


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_research_links_encode_accents_and_signs(spark):
    leads = extract_rows(spark, [
        lead("00000001", razao_social="SÃO *JOÃO* ~ & CIA"),
        lead("00000002", razao_social=None),
    ])
    name = "S%C3%83O+%2AJO%C3%83O%2A+~+%26+CIA"
    none = "%28sem+raz%C3%A3o+social%29"
    assert rows(reports.research_links(leads)) == [
        ("00000001000100", f"{SEARCH}{name}+00000001000100", f"{SEARCH}site:linkedin.com/company+{name}", f"{SEARCH}{name}&tbm=nws"),
        ("00000002000100", f"{SEARCH}{none}+00000002000100", f"{SEARCH}site:linkedin.com/company+{none}", f"{SEARCH}{none}&tbm=nws"),
    ]


def test_partner_links_leave_out_nameless_and_foreign_partners(spark):
    partners = partner_rows(spark, [
        {"cnpj_basico": "00000001", "nome_socio": "ZÉ D'ÁVILA"},
        {"cnpj_basico": "00000001", "nome_socio": "ZÉ D'ÁVILA"},
        {"cnpj_basico": "00000001", "nome_socio": None},
        {"cnpj_basico": "00000009", "nome_socio": "ANA"},
    ])
    assert rows(reports.partner_profile_links(partners, extract_rows(spark, [lead("00000001")]))) == [
        ("00000001", "ZÉ D'ÁVILA", f"{SEARCH}site:linkedin.com/in+Z%C3%89+D%27%C3%81VILA"),
    ]


@pytest.mark.parametrize("capital, whole, cents", [
    (1234567.5, "R$ 1,234,568", "R$ 1,234,567.50"),
    (2.5, "R$ 2", "R$ 2.50"),
    (3.5, "R$ 4", "R$ 3.50"),
    (0.0, "R$ 0", "R$ 0.00"),
    (None, None, None),
])
def test_money_labels_round_halves_to_even(spark, capital, whole, cents):
    leads = extract_rows(spark, [lead("00000001", capital_social=capital)])
    assert rows(reports.money_labels(leads)) == [("00000001000100", capital, whole, cents)]


def test_site_changes_compare_nulls(spark):
    columns = "competencia string, cnpj_basico string, cnpj_ordem string, cnpj_dv string, a string, b string"
    sites = spark.createDataFrame([
        ("2024-01", "00000001", "0001", "00", "x", None),
        ("2024-02", "00000001", "0001", "00", "x", "new"),
        ("2024-01", "00000002", "0001", "00", "old", None),
        ("2024-02", "00000002", "0001", "00", None, None),
        ("2024-02", "00000003", "0001", "00", "only now", None),
    ], columns)
    assert rows(changes.site_changes(sites, "2024-02", "2024-01", ("a", "b"))) == [
        ("00000001", "0001", "00", "b", None, "new"),
        ("00000002", "0001", "00", "a", "old", None),
    ]


def test_partner_hubs_count_companies_and_names(spark):
    partners = partner_rows(spark, [
        {"cnpj_basico": "00000001", "cpf_cnpj_socio": "12345678000199", "nome_socio": "ALFA"},
        {"cnpj_basico": "00000002", "cpf_cnpj_socio": "12345678000199", "nome_socio": "ALFA"},
        {"cnpj_basico": "00000002", "cpf_cnpj_socio": "12345678000199", "nome_socio": None},
        {"cnpj_basico": "00000001", "cpf_cnpj_socio": "strange", "nome_socio": "ANA"},
        {"cnpj_basico": "00000001", "cpf_cnpj_socio": None, "nome_socio": "BIA"},
    ])
    assert rows(reports.partner_hubs(partners)) == [
        ("12345678000199", "entity", 2, 1, 1),
        ("strange", "other", 1, 1, 2),
    ]


def test_group_summary_counts_each_companys_capital_once(spark):
    leads = spark.createDataFrame([
        ("00000001", "SP", 50.0, 100.0), ("00000001", "RJ", 70.0, 100.0),
        ("00000002", "SP", 10.0, None), ("00000003", "MG", 99.0, 5.0),
    ], "cnpj_basico string, uf string, lead_score double, capital_social double")
    companies = [("00000001", "ALFA", 100.0), ("00000002", "BETA", 0.0)]
    members = spark.createDataFrame([("00000001", "00000001"), ("00000002", "00000001")], "cnpj_basico string, group_id string")
    labels = groups.group_labels(members, spark.createDataFrame(companies, "cnpj_basico string, razao_social string, capital_social double"))
    row, = groups.group_summary(members, labels, leads, F.col("lead_score") >= 50).collect()
    found = {k: row[k] for k in ("qtd_estabelecimentos", "ufs_distintas", "best_lead_score", "qualified_leads", "capital_total")}
    assert found == {
        "qtd_estabelecimentos": 3, "ufs_distintas": 2, "best_lead_score": 70.0, "qualified_leads": 2, "capital_total": 100.0,
    }
