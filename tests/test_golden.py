"""Golden rows and boundary cases of the scoring rules, on hand-built leads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from prospecta.functions import dial_number, parse_capital, parse_start_date
from prospecta.operators import contacts, enrich, features, segments
from tests.builders import extract_rows, lead

# Five made-up leads covering every score term, and nulls.
GOLDEN = [
    lead("00000001", capital_social=50_000_000.0, data_inicio_atividade="20000101", uf="SP",
         email="a@example.com", telefone1="33334444"),
    lead("00000002", capital_social=0.0, data_inicio_atividade="00000000", matriz_filial="FILIAL"),
    lead("00000003", capital_social=1_000_000.0, data_inicio_atividade="20190702", uf="PR",
         email="c@gmail.com", telefone1="123"),
    lead("00000004", capital_social=100_000.0, matriz_filial="FILIAL", uf="DF", telefone1="999998888"),
    lead("00000005", capital_social=499_999.0, data_inicio_atividade="20251001", uf="BA",
         email="e@example.com"),
]


@pytest.fixture(scope="module")
def golden(spark):
    df = enrich.scored_leads(extract_rows(spark, GOLDEN))
    df = df.withColumn("blacklisted", segments.is_blacklisted())
    return {r["cnpj_basico"]: r for r in df.collect()}


@pytest.mark.parametrize("key,age,score,blacklisted", [
    ("00000001", 26.0, 100.0, False),
    ("00000002", None, 0.0, True),
    ("00000003", 6.5, 61.0, False),
    ("00000004", None, 31.2, False),
    ("00000005", 0.3, 53.8, True),
])
def test_golden_scores(golden, key, age, score, blacklisted):
    row = golden[key]
    assert row["idade_anos"] == age
    assert row["lead_score"] == score
    assert row["blacklisted"] is blacklisted


def test_golden_explanations(golden):
    assert golden["00000002"]["lead_score_motivos"] == "Sem sinais positivos"
    assert golden["00000003"]["lead_score_motivos"] == (
        "Capital R$1.0M | Matriz ✓ | 6 anos ✓ | Email genérico | PR ✓"
    )
    assert golden["00000003"]["bucket_capital"] == "pequena (100k-1M)"
    assert golden["00000001"]["lead_score_motivos"].startswith("Capital R$50.0M ✓ | Matriz ✓ | 26 anos ✓")


def test_age_and_capital_bands_are_right_closed(spark):
    df = spark.createDataFrame(
        [(-1.0, 100000.0), (2.0, 100000.01), (2.1, 1e15), (None, 1e16), (999.5, -1.0)],
        "idade_anos double, capital_social double",
    )
    rows = features.with_bands(df).collect()
    assert [r["bucket_idade"] for r in rows] == [None, "nascente (<2y)", "crescimento (2-7y)", None, None]
    assert [r["bucket_capital"] for r in rows] == [
        "micro (<100k)", "pequena (100k-1M)", "grande (>10M)", None, None,
    ]


def test_percentile_uses_mean_rank_and_half_even(spark):
    rows = [lead(f"0000001{i}", cnpj=f"C{i}", capital_social=c, uf="SP") for i, c in enumerate([1.0, 2.0, 2.0, 3.0])]
    rows.append(lead("00000020", cnpj="C9", capital_social=5.0, uf=None))
    df = features.with_capital_percentile(features.with_filled_capital(extract_rows(spark, rows)))
    got = {r["cnpj"]: r["percentil_capital_uf"] for r in df.collect()}
    assert got == {"C0": 0.25, "C1": 0.62, "C2": 0.62, "C3": 1.0, "C9": None}


@pytest.mark.parametrize("name,expected", [
    ("X SPE", True), ("X II", True), ("X IIIA", True), ("x spe ltda", True),
    ("ALFA EMPREENDIMENTOS", True), ("ESPERA", False), ("X V", False), ("X IX", False),
    ("A IÇARA", False), ("MIANARZA ESPERANÇA LTDA", False), (None, False),
])
def test_special_purpose_names(spark, name, expected):
    df = extract_rows(spark, [lead("00000001", razao_social=name)])
    assert features.with_structure(df).first()["parece_spe"] is expected


@pytest.mark.parametrize("ddd,phone,expected", [
    ("11", "3333-4444", "1133334444"), (None, "33334444", "33334444"),
    ("11", "1234567890", ""), (" 11", "987654321", "11987654321"), (None, None, ""),
])
def test_dialable_phone(spark, ddd, phone, expected):
    df = spark.createDataFrame([(ddd, phone)], "ddd string, tel string")
    assert df.select(dial_number(F.col("ddd"), F.col("tel"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("1500000,00", 1500000.0), ("0,00", 0.0), ("1.500.000,00", None), ("N/D", None),
    ("", None), (None, None), ("-5,5", -5.5),
])
def test_capital_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_capital(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("20190230", None), ("00000000", None), ("0", None), (None, None),
    ("20000101", dt.date(2000, 1, 1)), ("2000010", None), ("20000101 ", None),
])
def test_start_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_start_date(F.col("t"))).first()[0] == expected


def test_email_and_phone_signals(spark):
    rows = [
        lead("00000001", email="VENDAS@ALFA.COM.BR", telefone1="33334444"),
        lead("00000002", email=" a@alfa.com", telefone1="9999-9999"),
        lead("00000003", email="x@gmail.com", telefone1="123456789012"),
        lead("00000004", email="nao.informado", telefone1=None),
    ]
    got = {r["cnpj_basico"]: r for r in features.with_contact_signals(extract_rows(spark, rows)).collect()}
    assert (got["00000001"]["tem_email_valido"], got["00000001"]["email_dominio"],
            got["00000001"]["email_dominio_proprio"], got["00000001"]["score_contato"]) == (
        True, "alfa.com.br", True, 3)
    assert got["00000002"]["tem_email_valido"] is False and got["00000002"]["tem_telefone_valido"] is False
    assert got["00000003"]["email_dominio_proprio"] is False and got["00000003"]["score_contato"] == 1
    assert got["00000004"]["email_dominio"] == "nao.informado" and got["00000004"]["score_contato"] == 0


def test_shared_phone_dedup_keeps_best_and_appends_phoneless(spark):
    rows = [
        lead("00000001", cnpj="A", ddd1="11", telefone1="33334444", capital_social=1e6),
        lead("00000002", cnpj="B", ddd1=" 11", telefone1="33334444", capital_social=1e7),
        lead("00000003", cnpj="C", capital_social=1e8),
        lead("00000004", cnpj="D", telefone1="12", capital_social=1.0),
    ]
    scored = enrich.scored_leads(extract_rows(spark, rows))
    got = [(r["cnpj"], r["telefone"], r["position"]) for r in contacts.dedup_by_phone(scored).orderBy("position").collect()]
    assert got == [("B", "1133334444", 1), ("C", "", 2), ("D", "", 3)]


def test_null_age_does_not_blacklist(spark):
    df = enrich.scored_leads(extract_rows(spark, [lead("00000001", capital_social=60000.0, telefone1="33334444")]))
    assert df.select(segments.is_blacklisted()).first()[0] is False


def test_validation_needs_the_whole_text(spark):
    df = spark.createDataFrame(
        [("a@alfa.com\n", "33334444\n"), ("a@alfa.com", "33334444"), ("A@ALFA.COM ", " 33334444")],
        "email string, telefone1 string",
    )
    from prospecta.functions import valid_email, valid_phone

    got = [tuple(r) for r in df.select(valid_email(F.col("email")), valid_phone(F.col("telefone1"))).collect()]
    assert got == [(False, False), (True, True), (False, False)]
