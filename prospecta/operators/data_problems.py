"""Stored values that cost a selected site its place or points among the leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions import cnpj_number, parse_capital, parse_start_date, valid_email, valid_phone

#: What :func:`lead_data_problems` needs of a site.
CHECKED_SITE_COLUMNS = ("cnpj_basico", "cnpj_ordem", "cnpj_dv", "data_inicio_atividade", "email", "telefone1")


def lead_data_problems(sites: DataFrame, companies: DataFrame) -> DataFrame:
    """One row for each broken value: (cnpj, problem, value as stored).

    Problems are ``no_company`` (without a value), ``capital``, ``start_date``, ``email`` and
    ``phone``. A missing value is no problem. A company's capital is listed for each of its
    selected sites, since all of them lose by it.
    """
    owners = companies.select("cnpj_basico", F.col("capital_social").alias("capital"), F.lit(True).alias("known")).distinct()

    def problem(name: str, value: str, understood: Column) -> Column:
        broken = F.col(value).isNotNull() & ~understood
        return F.when(broken, F.struct(F.lit(name).alias("problem"), F.col(value).alias("value")))

    nothing = F.struct(F.lit("no_company").alias("problem"), F.lit(None).cast("string").alias("value"))
    problems = F.array(
        F.when(F.col("known").isNull(), nothing),
        problem("capital", "capital", parse_capital(F.col("capital")).isNotNull()),
        problem("start_date", "data_inicio_atividade", parse_start_date(F.col("data_inicio_atividade")).isNotNull()),
        problem("email", "email", valid_email(F.col("email"))),
        problem("phone", "telefone1", valid_phone(F.col("telefone1"))),
    )
    return sites.join(owners, "cnpj_basico", "left").select(
        cnpj_number(F.col("cnpj_basico"), F.col("cnpj_ordem"), F.col("cnpj_dv")).alias("cnpj"),
        F.inline(F.array_compact(problems)),
    )
