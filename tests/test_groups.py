"""Corporate groups against a brute-force union-find on hand-built ownership graphs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from prospecta.operators import groups, reports
from prospecta.schemas import SECTOR_PARTNER_COLUMNS
from tests.builders import extract_rows, lead, partner_rows


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_doc = {}
    for doc, company in pairs:
        by_doc.setdefault(doc, []).append(company)
        find(company)
    for companies in by_doc.values():
        for c in companies[1:]:
            a, b = find(companies[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for c in parent:
        comps.setdefault(find(c), []).append(c)
    return {c: min(members) for members in comps.values() if len(members) >= 2 for c in members}


def components(spark, pairs, partitions=8):
    inc = spark.createDataFrame(pairs, "cpf_cnpj_socio string, cnpj_basico string").repartition(partitions)
    return {r["cnpj_basico"]: r["group_id"] for r in groups.corporate_groups(inc).collect()}


def key(i: int) -> str:
    return f"{i:08d}"


def test_chain_hub_and_cycle(spark):
    pairs = [(f"CHAIN{i}", key(i)) for i in range(1000)] + [(f"CHAIN{i}", key(i + 1)) for i in range(1000)]
    pairs += [("HUB", key(20_000 + i)) for i in range(10_000)]
    ring = [key(50_000 + i) for i in range(6)]
    pairs += [(f"RING{i}", ring[i]) for i in range(6)] + [(f"RING{i}", ring[(i + 1) % 6]) for i in range(6)]
    got = components(spark, pairs)
    assert got == union_find(pairs)
    assert len(set(got.values())) == 3
    assert got[key(1000)] == key(0) and got[key(29_999)] == key(20_000) and got[ring[3]] == ring[0]


def test_star_edges_are_linear(spark):
    pairs = [("HUB", key(i)) for i in range(5000)]
    inc = spark.createDataFrame(pairs, "cpf_cnpj_socio string, cnpj_basico string")
    assert groups.star_edges(inc).count() == 4999


def test_random_graphs_match_union_find_under_any_partitioning(spark):
    rng = random.Random(7)
    pairs = list({(f"D{rng.randrange(300)}", key(rng.randrange(600))) for _ in range(900)})
    expected = union_find(pairs)
    assert components(spark, pairs, 1) == expected
    assert components(spark, pairs, 13) == expected


def test_hubs_are_split_over_tasks(spark, easily_skewed):
    # Checkpoints keep Spark from folding the hub's constant key into the plan.
    table = lambda *columns: spark.range(1, 40_001, numPartitions=8).select(*columns).checkpoint()
    company = F.lpad(F.col("id").cast("string"), 8, "0")
    shared_partner = table(F.lit("***123456**").alias("cpf_cnpj_socio"), company.alias("cnpj_basico"))
    small_hub = table(company.alias("hi"), F.lit(key(0)).alias("lo"))
    large_hub = table(F.lit(key(99_999)).alias("hi"), company.alias("lo"))
    for edges in (groups.star_edges(shared_partner), groups._large_star(small_hub), groups._small_star(large_hub)):
        edges.collect()
        assert "skew=true" in edges._jdf.queryExecution().executedPlan().toString()


def test_partners_without_a_real_document_are_split_over_tasks(spark, easily_skewed):
    company = F.lpad(F.col("id").cast("string"), 8, "0").alias("cnpj_basico")
    document = F.when(F.col("id") % 2 == 0, "***000000**").alias("cpf_cnpj_socio")
    rest = [F.lit(c).alias(c) for c in SECTOR_PARTNER_COLUMNS if c not in ("cnpj_basico", "cpf_cnpj_socio")]
    partners = spark.range(1, 40_001, numPartitions=8).select(company, document, *rest).checkpoint()
    roster = reports.partner_roster(partners, partners)
    assert {(r["cpf_cnpj_socio"], r["qtd_outras_empresas"]) for r in roster.collect()} == {(None, 0), ("***000000**", 19_999)}
    assert "skew=true" in roster._jdf.queryExecution().executedPlan().toString()


def test_short_documents_link_nothing_and_repeats_count_once(spark):
    leads = extract_rows(spark, [lead(key(i)) for i in range(1, 7)])
    partners = partner_rows(spark, [
        {"cnpj_basico": key(1), "cpf_cnpj_socio": "***111111**", "nome_socio": "P1"},
        {"cnpj_basico": key(2), "cpf_cnpj_socio": "***111111**", "nome_socio": "P1"},
        {"cnpj_basico": key(2), "cpf_cnpj_socio": "***222222**", "nome_socio": "P2"},
        {"cnpj_basico": key(3), "cpf_cnpj_socio": "***222222**", "nome_socio": "P2"},
        {"cnpj_basico": key(4), "cpf_cnpj_socio": "***", "nome_socio": "P3"},
        {"cnpj_basico": key(5), "cpf_cnpj_socio": "***", "nome_socio": "P4"},
        {"cnpj_basico": key(6), "cpf_cnpj_socio": "***333333**", "nome_socio": "P5"},
        {"cnpj_basico": key(6), "cpf_cnpj_socio": "***333333**", "nome_socio": "P5", "data_entrada": "20200101"},
    ])
    inc = groups.partner_incidence(partners, leads)
    got = {r["cnpj_basico"]: r["group_id"] for r in groups.corporate_groups(inc).collect()}
    assert got == {key(1): key(1), key(2): key(1), key(3): key(1)}


def test_document_and_name_key_splits_strangers(spark):
    leads = extract_rows(spark, [lead(key(i)) for i in range(1, 5)])
    partners = partner_rows(spark, [
        {"cnpj_basico": key(1), "cpf_cnpj_socio": "***000000**", "nome_socio": "ANA"},
        {"cnpj_basico": key(2), "cpf_cnpj_socio": "***000000**", "nome_socio": "ANA"},
        {"cnpj_basico": key(3), "cpf_cnpj_socio": "***000000**", "nome_socio": "BIA"},
        {"cnpj_basico": key(4), "cpf_cnpj_socio": "***000000**", "nome_socio": None},
    ])
    by_doc = groups.corporate_groups(groups.partner_incidence(partners, leads))
    assert by_doc.count() == 4
    strict = groups.DOCUMENT_AND_NAME_KEY
    by_both = groups.corporate_groups(groups.partner_incidence(partners, leads, strict), strict)
    assert {r["cnpj_basico"] for r in by_both.collect()} == {key(1), key(2)}


def test_group_labels_pick_largest_capital_and_number_by_id(spark):
    members = spark.createDataFrame(
        [(key(1), key(1)), (key(2), key(1)), (key(5), key(5)), (key(6), key(5))],
        "cnpj_basico string, group_id string",
    )
    rollup = spark.createDataFrame(
        [(key(1), "ALFA", 10.0), (key(2), "BETA", 99.0), (key(5), None, 7.0), (key(6), "DELTA", 7.0)],
        "cnpj_basico string, razao_social string, capital_social double",
    )
    got = {r["group_id"]: r for r in groups.group_labels(members, rollup).collect()}
    assert got[key(1)]["nome_grupo_economico"] == "GRUPO 1: BETA"
    assert got[key(5)]["leader_cnpj_basico"] == key(5)
    assert got[key(5)]["nome_grupo_economico"] == "GRUPO 2: "
    assert got[key(1)]["qtd_empresas_grupo"] == 2
