"""Sector extraction: select the target activity's active sites, join their companies,
and collect their partners.

At scale the establishments table is by far the largest input. The sector filter is a
plain predicate on the scan, de-duplication runs only on the rows it keeps, and the
company join is an equi-join on ``cnpj_basico`` that adaptive execution may turn into
a broadcast when the sector side turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospecta import config
from prospecta.functions import cnpj_number, parse_capital, site_kind
from prospecta.schemas import SECTOR_PARTNER_COLUMNS

SECTOR_SITE_COLUMNS = (
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "cnae_principal", "cnae_secundario",
    "situacao_cadastral",
)


SITE_KEY = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")


def code_filter(code: str = config.SECTOR_CODE):
    """The code is the primary activity or a substring of the secondary list."""
    return (F.col("cnae_principal") == F.lit(code)) | F.col("cnae_secundario").contains(code)


def sector_filter(code: str = config.SECTOR_CODE, status: str = config.ACTIVE_STATUS):
    """Status matches exactly AND the site has the code. Exact text comparisons; null never
    matches."""
    return (F.col("situacao_cadastral") == F.lit(status)) & code_filter(code)


# Establishment columns the sector extract needs.
EXTRACT_SITE_COLUMNS = (
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "matriz_filial", "nome_fantasia",
    "cnae_principal", "cnae_secundario", "situacao_cadastral", "data_inicio_atividade",
    "tipo_logradouro", "logradouro", "numero", "complemento", "bairro", "cep", "uf",
    "municipio", "ddd1", "telefone1", "email",
)


def sector_sites(
    establishments: DataFrame,
    code: str = config.SECTOR_CODE,
    status: str = config.ACTIVE_STATUS,
    columns: tuple[str, ...] = EXTRACT_SITE_COLUMNS,
) -> DataFrame:
    """``columns`` of the selected current-month sites, each site once.

    Rows equal in the site key within a month are exact copies, so projecting first and
    then a hash ``distinct`` removes the repeats; the scan reads only ``columns``.
    """
    return establishments.filter(sector_filter(code, status)).select(*columns).distinct()


def sector_establishments(
    establishments: DataFrame,
    code: str = config.SECTOR_CODE,
    status: str = config.ACTIVE_STATUS,
) -> DataFrame:
    """Key and activity columns of the selected sites."""
    return sector_sites(establishments, code, status, SECTOR_SITE_COLUMNS)


def sector_extract(sites: DataFrame, companies: DataFrame) -> DataFrame:
    """Selected sites joined to their company: the 23 lead columns.

    Sites without a company row drop out (inner join).
    """
    comp = companies.select(
        "cnpj_basico", "razao_social", F.col("capital_social").alias("capital_text"),
        "porte", "natureza_juridica",
    ).distinct()
    joined = sites.join(comp, "cnpj_basico", "inner")
    return joined.select(
        cnpj_number(F.col("cnpj_basico"), F.col("cnpj_ordem"), F.col("cnpj_dv")).alias("cnpj"),
        "razao_social", "nome_fantasia",
        parse_capital(F.col("capital_text")).alias("capital_social"),
        "porte", "natureza_juridica",
        site_kind(F.col("matriz_filial")).alias("matriz_filial"),
        "cnae_principal", "cnae_secundario", "situacao_cadastral", "data_inicio_atividade",
        "tipo_logradouro", "logradouro", "numero", "complemento", "bairro", "cep", "uf",
        "municipio", "ddd1", "telefone1", "email", "cnpj_basico",
    )


def sector_partners(partners: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct partner rows (10 columns) of companies with a selected site.

    The company table is not consulted: partners of a company without a company row
    are kept. The semi join only needs the distinct company keys of the sites.
    """
    keys = sites.select("cnpj_basico").distinct()
    return (
        partners.join(keys, "cnpj_basico", "left_semi")
        .select(*SECTOR_PARTNER_COLUMNS)
        .distinct()
    )


def company_capital(companies: DataFrame) -> DataFrame:
    """Each company's capital text, the parsed number, and the number with null as 0."""
    capital = parse_capital(F.col("capital_social"))
    return companies.select("cnpj_basico", "capital_social").distinct().select(
        "cnpj_basico",
        F.col("capital_social").alias("capital_text"),
        capital.alias("capital_social"),
        F.coalesce(capital, F.lit(0.0)).alias("capital_filled"),
    )
