"""All activity sectors of the registry compared as markets for leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta import config
from prospecta.functions import parse_capital, site_kind
from prospecta.operators.enrich import scored_leads
from prospecta.operators.segments import contactable_filter
from prospecta.session import checkpoint_dir


def site_codes() -> Column:
    """Every activity code of a site once: its main one and the items of the other list."""
    codes = F.concat(F.array("cnae_principal"), F.coalesce(F.split("cnae_secundario", ","), F.array().cast("array<string>")))
    return F.filter(F.array_distinct(codes), lambda code: code != F.lit(""))


def sector_overview(
    establishments: DataFrame, companies: DataFrame, cfg: config.LeadConfig = config.LeadConfig()
) -> DataFrame:
    """One row per activity code over the active sites that have a company.

    A site counts for each of its codes, and the capital of a company once for each code of
    its sites. Sites are scored before they are copied for their codes, and summed up by
    company first, so a code that most sites have is counted in many tasks.
    """
    checkpoint_dir(establishments.sparkSession)
    sites = establishments.filter(F.col("situacao_cadastral") == cfg.active_status).select(
        "cnpj_basico", "cnpj_ordem", "cnpj_dv", "matriz_filial", "cnae_principal", "cnae_secundario",
        "data_inicio_atividade", "uf", "telefone1", "email",
    ).distinct()
    owners = companies.select("cnpj_basico", "razao_social", F.col("capital_social").alias("capital_text")).distinct()
    known = sites.join(owners, "cnpj_basico").withColumn("matriz_filial", site_kind(F.col("matriz_filial")))
    scored = scored_leads(known.withColumn("capital_social", parse_capital(F.col("capital_text"))), cfg).select(
        site_codes().alias("codes"), "cnpj_basico", "uf", "capital_social", "lead_score", contactable_filter().alias("contactable")
    ).checkpoint()
    rows = scored.withColumn("cnae", F.explode("codes")).drop("codes")

    per_company = rows.groupBy("cnae", "cnpj_basico").agg(
        F.count(F.lit(1)).alias("sites"), F.max("capital_social").alias("capital"),
        F.sum("lead_score").alias("score"), F.count_if("contactable").alias("contactable"),
    )
    totals = per_company.groupBy("cnae").agg(
        F.sum("sites").alias("sites"), F.count(F.lit(1)).alias("companies"), F.sum("capital").alias("capital_total"),
        (F.sum("score") / F.sum("sites")).alias("score_mean"), F.sum("contactable").alias("contactable"),
    )
    states = rows.groupBy("cnae").agg(F.count_distinct("uf").alias("states"))
    return totals.join(states, "cnae").select(
        "cnae", "sites", "companies", "states", "capital_total", "score_mean", "contactable"
    )
