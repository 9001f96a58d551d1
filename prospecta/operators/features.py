"""Lead features: age, bands, location, structure, legal-name hints, contact signals,
company footprint, partner statistics and the capital percentile within a state.

Row-level features are narrow projections (no shuffle). Company-level features are
computed once per company with partial aggregation and joined back on ``cnpj_basico``,
so a company with thousands of sites costs one aggregate row, not a skewed window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospecta import config
from prospecta.functions import (
    age_band, age_years, capital_band, email_domain, in_states, looks_like_spe,
    own_domain, parse_start_date, region, round_half_even, valid_email, valid_phone,
)
from prospecta.operators.ordering import with_running_sum

def filled_capital():
    """Capital with null as 0."""
    return F.coalesce(F.col("capital_social"), F.lit(0.0))


def with_filled_capital(df: DataFrame) -> DataFrame:
    """Capital with null as 0, the value every rule uses."""
    return df.withColumn("capital_social", filled_capital())


def with_age(df: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Start date parsed from ``yyyyMMdd`` and the rounded age in years on ``as_of``."""
    start = parse_start_date(F.col("data_inicio_atividade"))
    return df.withColumn("data_inicio_atividade", start).withColumn(
        "idade_anos", age_years(F.col("data_inicio_atividade"), as_of)
    )


def with_bands(df: DataFrame) -> DataFrame:
    """Age and capital bands; expects the rounded age and the filled capital."""
    return df.withColumn("bucket_idade", age_band(F.col("idade_anos"))).withColumn(
        "bucket_capital", capital_band(F.col("capital_social"))
    )


def with_location(df: DataFrame) -> DataFrame:
    return df.withColumn("regiao", region(F.col("uf"))).withColumn(
        "uf_top_imobiliario", in_states(F.col("uf"), config.TOP_REAL_ESTATE_STATES)
    )


def with_structure(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "eh_matriz", F.coalesce(F.col("matriz_filial") == F.lit("MATRIZ"), F.lit(False))
    ).withColumn("parece_spe", looks_like_spe(F.col("razao_social")))


def with_contact_signals(df: DataFrame, free_domains=config.FREE_MAIL_DOMAINS) -> DataFrame:
    """E-mail and phone validity, e-mail domain, corporate domain and their count."""
    return (
        df.withColumn("tem_email_valido", valid_email(F.col("email")))
        .withColumn("tem_telefone_valido", valid_phone(F.col("telefone1")))
        .withColumn("email_dominio", email_domain(F.col("email")))
        .withColumn(
            "email_dominio_proprio",
            own_domain(F.col("tem_email_valido"), F.col("email_dominio"), free_domains),
        )
        .withColumn(
            "score_contato",
            F.col("tem_email_valido").cast("long")
            + F.col("tem_telefone_valido").cast("long")
            + F.col("email_dominio_proprio").cast("long"),
        )
    )


def company_stats(leads: DataFrame) -> DataFrame:
    """One row per company over the extract rows: footprint and rollup in one pass.

    qtd_estabelecimentos counts rows with a non-null cnpj, ufs_distintas the distinct
    non-null states, multi_estado is more than one state; razao_social is the company's
    name and max_capital its greatest capital (null as 0).
    """
    return leads.groupBy("cnpj_basico").agg(
        F.count("cnpj").alias("qtd_estabelecimentos"),
        F.countDistinct("uf").alias("ufs_distintas"),
        F.min("razao_social").alias("razao_social"),
        F.max(filled_capital()).alias("max_capital"),
    ).withColumn("multi_estado", F.col("ufs_distintas") > 1)


def company_footprint(leads: DataFrame) -> DataFrame:
    """Per lead: its company's extracted-site count, distinct states and multi-state flag."""
    stats = company_stats(leads).select(
        "cnpj_basico", "qtd_estabelecimentos", "ufs_distintas", "multi_estado"
    )
    return leads.select("cnpj", "cnpj_basico").join(stats, "cnpj_basico", "left").select(
        "cnpj", "cnpj_basico", "qtd_estabelecimentos", "ufs_distintas", "multi_estado"
    )


def company_rollup(leads: DataFrame) -> DataFrame:
    """Per company: its legal name and its greatest capital (null as 0)."""
    return company_stats(leads).select(
        "cnpj_basico", "razao_social", F.col("max_capital").alias("capital_social")
    )


def partner_stats(sector_partners: DataFrame) -> DataFrame:
    """Per company: named partner rows (not distinct) and whether any is a legal entity."""
    return sector_partners.groupBy("cnpj_basico").agg(
        F.count("nome_socio").alias("qtd_socios"),
        F.coalesce(F.bool_or(F.col("tipo_socio") == F.lit("1")), F.lit(False)).alias(
            "tem_socio_pj"
        ),
    )


def with_partner_stats(leads: DataFrame, sector_partners: DataFrame) -> DataFrame:
    """Attach partner count and legal-entity flag; companies without partners get 0, false."""
    stats = partner_stats(sector_partners)
    return (
        leads.join(stats, "cnpj_basico", "left")
        .withColumn("qtd_socios", F.coalesce(F.col("qtd_socios"), F.lit(0)).cast("long"))
        .withColumn("tem_socio_pj", F.coalesce(F.col("tem_socio_pj"), F.lit(False)))
    )


def capital_percentile(leads: DataFrame, by: str = "uf") -> DataFrame:
    """Mean-rank percentile of the filled capital within each non-null ``by`` group.

    Tied capitals share the mean of their ranks; the value is rank / group size, two
    decimals, halves to even. The ranking runs on the (group, capital) counts, which are
    far fewer than the leads; their running totals are computed over range partitions
    (a state holding a third of the leads is spread over many tasks), and the result
    joins back on (group, capital). Returns (by, capital_social, percentil_capital_uf).
    """
    counts = (
        leads.filter(F.col(by).isNotNull())
        .groupBy(by, filled_capital().alias("capital_social"))
        .agg(F.count(F.lit(1)).alias("ties"))
    )
    totals = with_running_sum(counts, [F.col("capital_social").asc()], "ties", partition_by=[by], name="upto")
    ranked = totals.join(totals.groupBy(by).agg(F.max("upto").alias("size")), by)
    pct = ((F.col("upto") - F.col("ties")) + (F.col("ties") + F.lit(1)) / F.lit(2.0)) / F.col("size")
    return ranked.select(by, "capital_social", round_half_even(pct, 2).alias("percentil_capital_uf"))


def with_capital_percentile(leads: DataFrame, by: str = "uf") -> DataFrame:
    """Attach ``percentil_capital_uf``; a null group gives null. Expects filled capital."""
    return leads.join(capital_percentile(leads, by), [by, "capital_social"], "left")


def approx_capital_percentile(
    leads: DataFrame, by: str = "uf", steps: int = 400, accuracy: int = 10_000
) -> DataFrame:
    """Capital percentile within each group from a mergeable quantile sketch.

    Each group's capital distribution is summarised by ``steps`` quantile cut points
    (``percentile_approx``, partial aggregation, so a group holding a third of all rows
    is no hot task). A capital c is placed by how many cut points lie below it and how
    many lie at or below it; with the group size n the estimate is
    (below + at_or_below) / (2 * steps) + 1 / (2n). Exact cut points put it within
    1/steps of the exact mean-rank percentile, and the sketch's rank error adds at most
    1/steps + 1/accuracy: about 0.005 with the defaults, inside the 0.01 target.
    Equal capitals get equal values and a larger capital never gets a smaller one.
    Returns the leads with ``percentil_capital_uf`` added.
    """
    probs = [i / steps for i in range(1, steps + 1)]
    sketch = (
        leads.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.percentile_approx(filled_capital(), probs, accuracy).alias("cuts"),
            F.count(F.lit(1)).alias("size"),
        )
    )
    capital = F.col("capital_social")
    # One pass over the cut points: one below the capital counts twice, an equal one once.
    count = lambda n, cut: n + F.when(cut < capital, 2).when(cut == capital, 1).otherwise(0)
    estimate = F.aggregate("cuts", F.lit(0), count) / F.lit(2.0 * steps) + F.lit(0.5) / F.col("size")
    return (
        leads.join(sketch, by, "left")
        .withColumn(
            "percentil_capital_uf",
            F.when(F.col(by).isNotNull(), F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))),
        )
        .drop("cuts", "size")
    )
