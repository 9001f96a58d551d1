"""Other companies of lead partners, and the history of a sector, on hand-built tables. All names
and documents are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from prospecta.operators import related_companies
from prospecta.plans import leads
from tests.builders import registry
from tests.test_groups import key


def _company(i: int, name: str = "Alfa SPE Ltda") -> dict:
    return {"cnpj_basico": key(i), "razao_social": name, "capital_social": "1,00"}


def _partner(i: int, document: str | None, name: str | None) -> dict:
    return {"cnpj_basico": key(i), "cpf_cnpj_socio": document, "nome_socio": name}


def test_companies_of_lead_partners(spark, scratch_dir):
    other = {"cnae_principal": "0111301"}
    sites = [{"cnpj_basico": key(i)} for i in (1, 2, 3)] + [
        {"cnpj_basico": key(4), **other}, {"cnpj_basico": key(4), **other}, {"cnpj_basico": key(4), "cnpj_ordem": "0002", **other},
        {"cnpj_basico": key(5), "situacao_cadastral": "08", **other}, {"cnpj_basico": key(6), "situacao_cadastral": None, **other},
        {"cnpj_basico": key(7), **other}, {"cnpj_basico": key(8), **other},
    ]
    companies = [_company(i) for i in (1, 2, 3, 4, 5, 6, 8, 9)] + [_company(7, "Padaria")]
    ana, rui = ("***111***", "ANA"), ("***222***", "RUI")
    partners = [_partner(i, *ana) for i in (1, 2, 4, 5, 7, 9)] + [_partner(i, *rui) for i in (1, 4, 4, 6)]
    partners += [_partner(8, "***111***", "EVA"), _partner(3, "***333***", None), _partner(8, "***333***", None), _partner(3, "12", "X"), _partner(8, "12", "X")]
    folder = registry(spark, scratch_dir, sites, companies, partners)
    missed = sorted((r.cnpj, r.shared_partners) for r in leads.missed_developers(spark, folder).collect())
    assert missed == [(key(4) + "000100", 2), (key(4) + "000200", 2)]
    record = {r.cnpj_basico: tuple(r)[1:] for r in leads.partner_track_record(spark, folder).collect()}
    assert record == {key(1): (6, 3, 2, 1), key(2): (5, 3, 1, 1), key(3): (0, 0, 0, 0)}


def test_track_record_of_a_partner_of_many_different_companies(spark):
    # 5 billion pairs, if they were listed.
    companies = spark.range(1, 100_001).select("id", F.lpad(F.col("id").cast("string"), 8, "0").alias("cnpj_basico"))
    own = F.concat(F.lit("D"), F.col("id"))
    partners = companies.select("cnpj_basico", F.explode(F.array(F.lit("***111***"), own)).alias("cpf_cnpj_socio"), F.lit("ANA").alias("nome_socio"))
    sites = companies.select("cnpj_basico", F.when(F.col("id") % 4 == 0, "08").otherwise("02").alias("situacao_cadastral"))
    known = companies.filter("id % 4 = 1")
    rows = related_companies.partner_track_record(known, sites, partners).groupBy("other_companies", "active", "inactive", "unknown").count()
    assert [tuple(r) for r in rows.collect()] == [(99_999, 74_999, 25_000, 0, 25_000)]


def test_openings_and_closures(spark, scratch_dir):
    def site(i, uf, start, status="02", end=None):
        return {"cnpj_basico": key(i), "uf": uf, "data_inicio_atividade": start, "situacao_cadastral": status, "data_situacao_cadastral": end}

    sites = [
        site(1, "SP", "20241015"), site(1, "SP", "20241015"), site(2, "SP", "20241031", "08", "20241031"), site(3, "SP", "20241201", None, "20251130"),
        site(4, "SP", None), site(5, "SP", "20250101", "08"), site(6, "SP", "20250102", "08", "20250101"), site(7, "SP", "20260101"),
        site(8, None, "20251201", "02", "20251201"), site(9, "SP", "20251101"), site(10, "RJ", "20260201"),
    ]
    rows = leads.sector_openings_and_closures(spark, registry(spark, scratch_dir, sites)).collect()
    found = {(r.uf, r.month): tuple(r)[2:] for r in rows}
    assert len(rows) == len(found) == 16
    assert found[None, "2025-12"] == (1, 0, 1, None)
    assert found["SP", "2024-10"] == (2, 1, 1, None) and found["SP", "2024-11"] == (0, 0, 1, None)
    assert found["SP", "2025-10"] == (0, 0, 2, 1.0) and found["SP", "2025-11"] == (1, 1, 2, 1.0) and found["SP", "2025-12"] == (0, 0, 2, 0.0)
