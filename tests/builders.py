"""Small hand-built inputs for tests. All names, numbers and contacts are made up."""

from __future__ import annotations

from pyspark.sql import SparkSession

from prospecta.schemas import EXTRACT_COLUMNS, GROUP_COLUMNS, GROUP_TABLES, SECTOR_PARTNER_COLUMNS, extract_schema, string_schema


def extract_rows(spark: SparkSession, rows: list[dict]):
    """A sector extract DataFrame; unspecified columns are null."""
    full = [tuple(r.get(c) for c in EXTRACT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, extract_schema())


def partner_rows(spark: SparkSession, rows: list[dict]):
    full = [tuple(r.get(c) for c in SECTOR_PARTNER_COLUMNS) for r in rows]
    return spark.createDataFrame(full, string_schema(SECTOR_PARTNER_COLUMNS))


def lead(key: str, **values) -> dict:
    """An extract row for company ``key`` (8 digits) with site '0001' + '00'."""
    base = {"cnpj_basico": key, "cnpj": key + "000100", "matriz_filial": "MATRIZ"}
    base.update(values)
    return base


def registry(spark: SparkSession, folder: str, sites=(), companies=(), partners=(), month: str = "2025-12") -> str:
    """A folder with the three registry tables; rows are dicts, and what they leave out is
    null, except that sites are active head offices of the sector and rows are of ``month``."""
    site = {"cnpj_ordem": "0001", "cnpj_dv": "00", "situacao_cadastral": "02", "cnae_principal": "4110700", "matriz_filial": "1"}
    given = {"establishments": [site | r for r in sites], "companies": companies, "partners": partners}
    for group, table in GROUP_TABLES.items():
        columns = (*GROUP_COLUMNS[group], "competencia")
        rows = [tuple(({"competencia": month} | r).get(c) for c in columns) for r in given[table]]
        spark.createDataFrame(rows, string_schema(columns)).write.parquet(f"{folder}/{table}.parquet")
    return folder
