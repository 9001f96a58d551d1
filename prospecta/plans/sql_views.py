"""Ad hoc SQL over the leads: two temporary views and seven saved queries.

``leads`` is the enriched lead table with the start date as 'yyyy-MM-dd' text, and
``partners`` is the sector partner table. Saved queries are Spark SQL; the partner
search takes a named parameter ``:nome``. Short lists number their rows in SQL; the
others may return most leads and are numbered by ``run_saved`` in many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.operators.ordering import by_capital, by_score, with_position
from prospecta.operators.segments import group_order

LEADS_VIEW = "leads"
PARTNERS_VIEW = "partners"

SAVED_QUERIES = {
    "top_leads": """
        SELECT lead_score, razao_social, cnpj, capital_social, uf, municipio, telefone1, email,
               lead_score_motivos, row_number() OVER (ORDER BY lead_score DESC, cnpj) AS position
        FROM leads ORDER BY lead_score DESC, cnpj LIMIT 100""",
    "large_established_leads": """
        SELECT razao_social, cnpj, capital_social, idade_anos, uf, municipio, telefone1, email
        FROM leads
        WHERE capital_social > 10000000 AND idade_anos > 10 AND matriz_filial = 'MATRIZ'""",
    "newly_founded_leads": """
        SELECT razao_social, cnpj, capital_social, idade_anos, uf, municipio, telefone1, email
        FROM leads WHERE idade_anos < 1 AND capital_social > 500000""",
    "contactable_leads": """
        SELECT lead_score, razao_social, cnpj, capital_social, uf, municipio, telefone1, email,
               lead_score_motivos
        FROM leads WHERE lead_score >= 60 AND tem_email_valido AND tem_telefone_valido""",
    "group_member_leads": """
        SELECT nome_grupo_economico, qtd_empresas_grupo, razao_social, cnpj, uf, capital_social,
               lead_score
        FROM leads WHERE qtd_empresas_grupo >= 3""",
    "state_ranking": """
        SELECT uf, qtd_empresas, capital_total_bi, capital_medio_mi, score_medio,
               row_number() OVER (ORDER BY capital_total_bi DESC, uf ASC NULLS LAST) AS position
        FROM (SELECT uf, count(*) AS qtd_empresas,
                     round(sum(capital_social) / 1e9, 2) AS capital_total_bi,
                     round(avg(capital_social) / 1e6, 2) AS capital_medio_mi,
                     round(avg(lead_score), 1) AS score_medio
              FROM leads GROUP BY uf)""",
    "search_by_partner_name": """
        SELECT razao_social, cnpj, uf, capital_social, lead_score, nome_socio, qualificacao_socio,
               row_number() OVER (ORDER BY lead_score DESC, cnpj, nome_socio, qualificacao_socio) AS position
        FROM (SELECT l.razao_social, l.cnpj, l.uf, l.capital_social, l.lead_score,
                     p.nome_socio, p.qualificacao_socio
              FROM leads l JOIN partners p ON l.cnpj_basico = p.cnpj_basico
              WHERE translate(p.nome_socio, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                    LIKE translate(concat('%', replace(:nome, '\\\\', '\\\\\\\\'), '%'),
                                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
              ORDER BY l.lead_score DESC, l.cnpj, p.nome_socio, p.qualificacao_socio LIMIT 100)""",
}


#: Order of the saved queries that ``run_saved`` numbers.
NUMBERED = {
    "large_established_leads": by_capital,
    "newly_founded_leads": by_capital,
    "contactable_leads": by_score,
    "group_member_leads": group_order,
}


def lead_view(leads: DataFrame) -> DataFrame:
    """The lead table with the start date as 'yyyy-MM-dd' text; nulls stay null."""
    return leads.withColumn(
        "data_inicio_atividade", F.date_format(F.col("data_inicio_atividade"), "yyyy-MM-dd")
    )


def register_views(spark: SparkSession, leads: DataFrame, sector_partners: DataFrame) -> DataFrame:
    """Register ``leads`` and ``partners`` as temporary views; returns the lead view."""
    view = lead_view(leads)
    view.createOrReplaceTempView(LEADS_VIEW)
    sector_partners.createOrReplaceTempView(PARTNERS_VIEW)
    return view


def run_saved(spark: SparkSession, name: str, **params) -> DataFrame:
    """Run a saved query over the registered views with named parameters."""
    rows = spark.sql(SAVED_QUERIES[name], args=params or None)
    return with_position(rows, NUMBERED[name]()) if name in NUMBERED else rows
