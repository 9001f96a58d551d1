"""Lead enrichment: the sector extract plus 22 feature, score and group columns.

Row-level features need no shuffle. Everything per company (footprint, legal name and
capital, partner statistics, group label) is gathered into one company table keyed by
``cnpj_basico`` and joined to the leads once; the state percentile joins on
(uf, capital). Blacklisted leads stay in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospecta import config
from prospecta.operators import features, groups, scoring
from prospecta.schemas import LEAD_COLUMNS


def scored_leads(extract: DataFrame, cfg: config.LeadConfig = config.LeadConfig()) -> DataFrame:
    """Extract rows with every row-level feature, the score and its explanation.

    Capital is null-filled with 0 and the start date is parsed; no shuffle is needed.
    """
    df = features.with_filled_capital(extract)
    df = features.with_age(df, cfg.as_of)
    df = features.with_bands(df)
    df = features.with_location(df)
    df = features.with_structure(df)
    df = features.with_contact_signals(df)
    df = scoring.with_score(df, cfg.weights)
    return scoring.with_explanation(df)


def company_features(
    extract: DataFrame,
    sector_partners: DataFrame,
    group_key=groups.DOCUMENT_KEY,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(per-company table, groups, group labels) for the leads of ``extract``."""
    stats = features.company_stats(extract)
    rollup = stats.select(
        "cnpj_basico", "razao_social", F.col("max_capital").alias("capital_social")
    )
    incidence = groups.partner_incidence(sector_partners, extract, group_key)
    members = groups.corporate_groups(incidence, group_key)
    labels = groups.group_labels(members, rollup)
    per_company = (
        stats.drop("razao_social", "max_capital")
        .join(features.partner_stats(sector_partners), "cnpj_basico", "left")
        .join(groups.company_groups(members, labels), "cnpj_basico", "left")
    )
    return per_company, members, labels


def qualify(
    extract: DataFrame,
    sector_partners: DataFrame,
    cfg: config.LeadConfig = config.LeadConfig(),
    per_company: DataFrame | None = None,
) -> DataFrame:
    """The enriched lead table: one row per extract row, 45 columns.

    ``per_company`` is the first table of :func:`company_features`, when already built.
    """
    leads = scored_leads(extract, cfg)
    if per_company is None:
        per_company, _, _ = company_features(extract, sector_partners)
    # The percentile needs only state and capital: rank the row-level leads, so the
    # company and group tables are not part of its plan.
    percentile = features.capital_percentile(leads)
    leads = leads.join(per_company, "cnpj_basico", "left").join(
        percentile, ["uf", "capital_social"], "left"
    )
    return leads.select(
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            if c in ("qtd_socios", "qtd_empresas_grupo")
            else F.coalesce(F.col(c), F.lit(False)).alias(c)
            if c == "tem_socio_pj"
            else F.col(c)
            for c in LEAD_COLUMNS
        ]
    )
