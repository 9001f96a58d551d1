"""Fixed column lists of the registry files and the tables derived from them."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

ESTABLISHMENT_COLUMNS = (
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "matriz_filial", "nome_fantasia",
    "situacao_cadastral", "data_situacao_cadastral", "motivo_situacao",
    "nome_cidade_exterior", "pais", "data_inicio_atividade", "cnae_principal",
    "cnae_secundario", "tipo_logradouro", "logradouro", "numero", "complemento",
    "bairro", "cep", "uf", "municipio", "ddd1", "telefone1", "ddd2", "telefone2",
    "ddd_fax", "fax", "email", "situacao_especial", "data_situacao_especial",
)
COMPANY_COLUMNS = (
    "cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
    "capital_social", "porte", "ente_federativo",
)
PARTNER_COLUMNS = (
    "cnpj_basico", "tipo_socio", "nome_socio", "cpf_cnpj_socio", "qualificacao_socio",
    "data_entrada", "pais", "cpf_representante", "nome_representante",
    "qualificacao_representante", "faixa_etaria",
)

# Raw column lists by archive group, in file order.
GROUP_COLUMNS = {
    "Estabelecimentos": ESTABLISHMENT_COLUMNS,
    "Empresas": COMPANY_COLUMNS,
    "Socios": PARTNER_COLUMNS,
}
# Table each archive group lands in.
GROUP_TABLES = {"Estabelecimentos": "establishments", "Empresas": "companies", "Socios": "partners"}

SITE_KEY = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")

# The sector extract: one row per selected establishment joined to its company.
EXTRACT_COLUMNS = (
    "cnpj", "razao_social", "nome_fantasia", "capital_social", "porte", "natureza_juridica",
    "matriz_filial", "cnae_principal", "cnae_secundario", "situacao_cadastral",
    "data_inicio_atividade", "tipo_logradouro", "logradouro", "numero", "complemento",
    "bairro", "cep", "uf", "municipio", "ddd1", "telefone1", "email", "cnpj_basico",
)

# Partner columns kept in the sector partner extract (the representative's document dropped).
SECTOR_PARTNER_COLUMNS = (
    "cnpj_basico", "tipo_socio", "nome_socio", "cpf_cnpj_socio", "qualificacao_socio",
    "data_entrada", "pais", "nome_representante", "qualificacao_representante",
    "faixa_etaria",
)

# Columns the enrichment adds to the extract, in table order.
LEAD_FEATURE_COLUMNS = (
    "idade_anos", "bucket_idade", "bucket_capital", "percentil_capital_uf", "regiao",
    "uf_top_imobiliario", "eh_matriz", "qtd_estabelecimentos", "ufs_distintas",
    "multi_estado", "parece_spe", "qtd_socios", "tem_socio_pj", "tem_email_valido",
    "tem_telefone_valido", "email_dominio", "email_dominio_proprio", "score_contato",
    "lead_score", "lead_score_motivos", "nome_grupo_economico", "qtd_empresas_grupo",
)
LEAD_COLUMNS = EXTRACT_COLUMNS + LEAD_FEATURE_COLUMNS


def string_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def extract_schema() -> StructType:
    """Schema of the stored extract CSV: keys, codes and phones stay text."""
    from pyspark.sql.types import DoubleType

    return StructType([
        StructField(c, DoubleType() if c == "capital_social" else StringType(), True)
        for c in EXTRACT_COLUMNS
    ])
