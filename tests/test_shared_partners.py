"""Classes and pairs of companies with common partners, and the reach of contacts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from prospecta.operators import contact_reach
from tests.builders import extract_rows, lead
from tests.test_groups import key


def incidence(spark, held):
    return spark.createDataFrame([(d, c) for c, ds in held.items() for d in ds], "cpf_cnpj_socio string, cnpj_basico string")


def different_companies(spark, n):
    """Companies that share one document and have another of their own."""
    company = F.lpad(F.col("id").cast("string"), 8, "0").alias("cnpj_basico")
    own = F.concat(F.lit("D"), F.col("id"))
    return spark.range(1, n + 1).select(F.explode(F.array(F.lit("***123456**"), own)).alias("cpf_cnpj_socio"), company)


SITES = "cnpj_basico string, ddd1 string, telefone1 string, email string"


@pytest.mark.parametrize("most_sent", [0, 100])
def test_contacts_are_counted_once_for_each_company(spark, most_sent):
    # Made-up contacts.
    leads = extract_rows(spark, [
        lead(key(1), ddd1="11", telefone1="3333-4444", email="Office@Firm.example"), lead(key(2), telefone1="123", email=" a@b.example"),
        lead(key(3), ddd1="1", telefone1="133334444"),
    ])
    sites = spark.createDataFrame([
        (key(1), "11", "3333-4444", "office@firm.example"), (key(1), "11", "33334444", "OFFICE@firm.example"), (key(2), None, "123", " a@b.example"),
        (key(3), "1", "133334444", None), (key(8), None, "1133334444", "office@firm.example "), (key(9), "21", "33334444", "office@firm.EXAMPLE"),
    ], SITES)
    rows = {tuple(r)[1:] for r in contact_reach.lead_contact_reach(leads, sites, most_sent).collect()}
    assert rows == {("1133334444", 3, "office@firm.example", 2), ("", 0, "", 0), ("1133334444", 3, "", 0)}


def test_a_phone_of_a_third_of_all_sites_is_counted_in_many_tasks(spark, easily_skewed):
    company = F.lpad(F.col("id").cast("string"), 8, "0").alias("cnpj_basico")
    phone = F.when(F.col("id") % 3 == 0, "33334444").otherwise((F.col("id") + 10_000_000).cast("string")).alias("telefone1")
    sites = spark.range(1, 30_001, numPartitions=8).select(company, F.lit("11").alias("ddd1"), phone, F.lit(None).cast("string").alias("email")).checkpoint()
    leads = sites.withColumn("cnpj", F.col("cnpj_basico"))
    counts = contact_reach.companies_per_contact(leads, sites)
    assert counts.agg(F.max("companies")).first()[0] == 10_000
    # Sites are dealt by contact and company before they are counted.
    assert "hashpartitioning(kind" in (plan := counts._jdf.queryExecution().executedPlan().toString())
    assert any("hashpartitioning" in line and "cnpj_basico" in line for line in plan.splitlines())
    reach = contact_reach.lead_contact_reach(leads, sites)
    assert reach.filter(F.col("phone_companies") == 10_000).count() == 10_000
