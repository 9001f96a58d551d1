"""The lead jobs restated as DuckDB SQL over the registry tables.

Each constant is one self-contained query over views named ``establishments``,
``companies`` and ``partners`` and computes the same rows as the job of the same name
in :mod:`prospecta.plans.leads` with default parameters. The test suite runs both and
compares them; the SQL favours plain, obviously-correct formulations (whole-table
windows, all-pairs closures) that suit test-sized data only.
"""

from __future__ import annotations


def _rint(expr: str) -> str:
    """Round half to even on a double, like IEEE rint."""
    return (
        f"(CASE WHEN ({expr}) - floor({expr}) = 0.5 THEN 2 * round(({expr}) / 2) "
        f"ELSE round({expr}) END)"
    )


def _round_even(expr: str, digits: int) -> str:
    scale = f"{10 ** digits}.0"
    return f"({_rint(f'CAST({expr} AS DOUBLE) * {scale}')} / {scale})"


_WORD = r"[\p{L}\p{N}_]"
_NOT_WORD = r"[^\p{L}\p{N}_]"
_SPE = (
    rf"(?i)(^|{_NOT_WORD})SPE({_NOT_WORD}|$)|EMPREENDIMENTO|\sIII"
    rf"|\s(I|II|IV|IVV|VI|VII|VIII)({_NOT_WORD}|$)"
)
_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
_FREE = (
    "'gmail.com', 'hotmail.com', 'yahoo.com', 'yahoo.com.br', 'outlook.com', "
    "'outlook.com.br', 'uol.com.br', 'bol.com.br', 'live.com', 'icloud.com', "
    "'terra.com.br', 'ig.com.br', 'globo.com'"
)
_AS_OF = "DATE '2026-01-01'"

_EXTRACT_COLUMNS = (
    "cnpj, razao_social, nome_fantasia, capital_social, porte, natureza_juridica, "
    "matriz_filial, cnae_principal, cnae_secundario, situacao_cadastral, "
    "data_inicio_atividade, tipo_logradouro, logradouro, numero, complemento, bairro, cep, "
    "uf, municipio, ddd1, telefone1, email, cnpj_basico"
)

# Current month, sector sites, extract and sector partners.
_BASE = rf"""
month AS (SELECT max(competencia) AS m FROM establishments),
sites AS (
  SELECT DISTINCT e.* FROM establishments e JOIN month ON e.competencia = month.m
  WHERE e.situacao_cadastral = '02'
    AND (e.cnae_principal = '4110700' OR contains(e.cnae_secundario, '4110700'))
),
cur_companies AS (
  SELECT DISTINCT c.* FROM companies c JOIN month ON c.competencia = month.m
),
extract AS (
  SELECT s.cnpj_basico || s.cnpj_ordem || s.cnpj_dv AS cnpj, c.razao_social, s.nome_fantasia,
    CASE WHEN regexp_full_match(replace(c.capital_social, ',', '.'), '[+-]?[0-9]+(\.[0-9]*)?')
         THEN CAST(replace(c.capital_social, ',', '.') AS DOUBLE) END AS capital_social,
    c.porte, c.natureza_juridica,
    CASE s.matriz_filial WHEN '1' THEN 'MATRIZ' WHEN '2' THEN 'FILIAL' END AS matriz_filial,
    s.cnae_principal, s.cnae_secundario, s.situacao_cadastral, s.data_inicio_atividade,
    s.tipo_logradouro, s.logradouro, s.numero, s.complemento, s.bairro, s.cep, s.uf,
    s.municipio, s.ddd1, s.telefone1, s.email, s.cnpj_basico
  FROM sites s JOIN cur_companies c ON s.cnpj_basico = c.cnpj_basico
),
sector_partners AS (
  SELECT DISTINCT p.cnpj_basico, p.tipo_socio, p.nome_socio, p.cpf_cnpj_socio,
    p.qualificacao_socio, p.data_entrada, p.pais, p.nome_representante,
    p.qualificacao_representante, p.faixa_etaria
  FROM partners p JOIN month ON p.competencia = month.m
  WHERE p.cnpj_basico IN (SELECT cnpj_basico FROM sites)
)"""

# Row-level features and the score.
_SCORED = rf"""{_BASE},
dated AS (
  SELECT * REPLACE (
    coalesce(capital_social, 0.0) AS capital_social,
    CASE WHEN regexp_full_match(data_inicio_atividade, '[0-9]{{8}}')
         THEN CAST(try_strptime(data_inicio_atividade, '%Y%m%d') AS DATE) END
      AS data_inicio_atividade)
  FROM extract
),
flagged AS (
  SELECT *,
    {_round_even(f"date_diff('day', data_inicio_atividade, {_AS_OF}) / 365.25", 1)} AS idade_anos,
    coalesce(matriz_filial = 'MATRIZ', false) AS eh_matriz,
    coalesce(uf IN ('SP', 'RJ', 'MG', 'PR', 'SC'), false) AS uf_top_imobiliario,
    coalesce(regexp_full_match(email, '{_EMAIL}'), false) AS tem_email_valido,
    coalesce(regexp_full_match(telefone1, '[0-9]{{8,11}}'), false) AS tem_telefone_valido,
    coalesce(string_split(lower(email), '@')[-1], '') AS email_dominio
  FROM dated
),
scored AS (
  SELECT *,
    CASE WHEN idade_anos > -1 AND idade_anos <= 2 THEN 'nascente (<2y)'
         WHEN idade_anos > 2 AND idade_anos <= 7 THEN 'crescimento (2-7y)'
         WHEN idade_anos > 7 AND idade_anos <= 15 THEN 'madura (7-15y)'
         WHEN idade_anos > 15 AND idade_anos <= 999 THEN 'consolidada (>15y)' END AS bucket_idade,
    CASE WHEN capital_social > -1 AND capital_social <= 100000 THEN 'micro (<100k)'
         WHEN capital_social > 100000 AND capital_social <= 1000000 THEN 'pequena (100k-1M)'
         WHEN capital_social > 1000000 AND capital_social <= 10000000 THEN 'media (1M-10M)'
         WHEN capital_social > 10000000 AND capital_social <= 1e15 THEN 'grande (>10M)' END
      AS bucket_capital,
    CASE WHEN uf IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
         WHEN uf IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
         WHEN uf IN ('DF', 'GO', 'MT', 'MS') THEN 'Centro-Oeste'
         WHEN uf IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
         WHEN uf IN ('PR', 'RS', 'SC') THEN 'Sul' ELSE 'Outro' END AS regiao,
    coalesce(regexp_matches(razao_social, '{_SPE}'), false) AS parece_spe,
    tem_email_valido AND email_dominio NOT IN ({_FREE}) AS email_dominio_proprio,
    CAST(tem_email_valido AS BIGINT) + CAST(tem_telefone_valido AS BIGINT)
      + CAST(tem_email_valido AND email_dominio NOT IN ({_FREE}) AS BIGINT) AS score_contato,
    {_round_even(
        "25 * (ln(1 + least(greatest(capital_social, 0.0), 5e7)) / ln(1 + 5e7))"
        " + 15 * (least(greatest(coalesce(idade_anos, 0.0), 0.0), 15.0) / 15)"
        " + 15 * CAST(eh_matriz AS INTEGER)"
        " + 10 * CAST(tem_email_valido AS INTEGER)"
        " + 10 * CAST(tem_telefone_valido AS INTEGER)"
        f" + 10 * CAST(tem_email_valido AND email_dominio NOT IN ({_FREE}) AS INTEGER)"
        " + 10 * CAST(uf_top_imobiliario AS INTEGER)"
        " + 5 * CAST(coalesce(uf IN ('SP', 'RJ', 'MG', 'DF', 'RS'), false) AS INTEGER)", 1)}
      AS lead_score,
    coalesce(nullif(concat_ws(' | ',
      CASE WHEN capital_social >= 1e6 THEN 'Capital R$' || printf('%.1f', capital_social / 1e6) || 'M'
        || CASE WHEN capital_social >= 1e7 THEN ' ✓' ELSE '' END END,
      CASE WHEN eh_matriz THEN 'Matriz ✓' END,
      CASE WHEN idade_anos >= 5 THEN printf('%.0f', idade_anos) || ' anos ✓' END,
      CASE WHEN tem_email_valido AND email_dominio NOT IN ({_FREE}) THEN 'Email corporativo ✓'
           WHEN tem_email_valido THEN 'Email genérico' END,
      CASE WHEN tem_telefone_valido THEN 'Tel ✓' END,
      CASE WHEN uf_top_imobiliario THEN uf || ' ✓' END), ''), 'Sem sinais positivos')
      AS lead_score_motivos,
    NOT (capital_social < 50000
         OR coalesce(idade_anos < 0.5 AND capital_social < 500000, false)
         OR (NOT tem_email_valido AND NOT tem_telefone_valido)) AS is_qualified
  FROM flagged
)"""

# Corporate groups: label propagation over all sharing pairs (fine for test data).
_GROUPS = rf"""{_SCORED},
incidence AS (
  SELECT DISTINCT cpf_cnpj_socio, cnpj_basico FROM sector_partners
  WHERE cpf_cnpj_socio IS NOT NULL AND length(cpf_cnpj_socio) >= 4
    AND cnpj_basico IN (SELECT cnpj_basico FROM extract)
),
pair_edges AS (
  SELECT DISTINCT a.cnpj_basico AS src, b.cnpj_basico AS dst
  FROM incidence a JOIN incidence b ON a.cpf_cnpj_socio = b.cpf_cnpj_socio
),
reach AS (
  SELECT node, min(comp) AS group_id, count(*) AS size FROM (
    WITH RECURSIVE r(node, comp) AS (
      SELECT src, src FROM pair_edges
      UNION
      SELECT r.node, e.dst FROM r JOIN pair_edges e ON r.comp = e.src
    ) SELECT * FROM r
  ) GROUP BY node
),
corporate_groups AS (SELECT node AS cnpj_basico, group_id FROM reach WHERE size >= 2),
rollup AS (
  SELECT cnpj_basico, min(razao_social) AS razao_social, max(capital_social) AS capital_social
  FROM scored GROUP BY cnpj_basico
),
group_labels AS (
  SELECT l.group_id, l.qtd_empresas_grupo, l.leader_cnpj_basico, l.group_number,
    'GRUPO ' || l.group_number || ': ' || coalesce(r.razao_social, '') AS nome_grupo_economico
  FROM (
    SELECT g.group_id, count(*) AS qtd_empresas_grupo,
      arg_min(g.cnpj_basico, (-coalesce(r.capital_social, 0.0), g.cnpj_basico)) AS leader_cnpj_basico,
      row_number() OVER (ORDER BY g.group_id) AS group_number
    FROM corporate_groups g LEFT JOIN rollup r ON g.cnpj_basico = r.cnpj_basico
    GROUP BY g.group_id
  ) l LEFT JOIN rollup r ON l.leader_cnpj_basico = r.cnpj_basico
),
company_groups AS (
  SELECT g.cnpj_basico, l.nome_grupo_economico, l.qtd_empresas_grupo
  FROM corporate_groups g JOIN group_labels l ON g.group_id = l.group_id
),
leads AS (
  SELECT s.*,
    round_pct AS percentil_capital_uf,
    f.qtd_estabelecimentos, f.ufs_distintas, f.ufs_distintas > 1 AS multi_estado,
    coalesce(ps.qtd_socios, 0) AS qtd_socios, coalesce(ps.tem_socio_pj, false) AS tem_socio_pj,
    cg.nome_grupo_economico, coalesce(cg.qtd_empresas_grupo, 0) AS qtd_empresas_grupo
  FROM (
    SELECT *, CASE WHEN uf IS NOT NULL THEN {_round_even(
        "(rank() OVER (PARTITION BY uf ORDER BY capital_social)"
        " + (count(*) OVER (PARTITION BY uf, capital_social) - 1) / 2.0)"
        " / count(*) OVER (PARTITION BY uf)", 2)} END AS round_pct
    FROM scored
  ) s
  LEFT JOIN (SELECT cnpj_basico, count(cnpj) AS qtd_estabelecimentos,
                    count(DISTINCT uf) AS ufs_distintas FROM scored GROUP BY cnpj_basico) f
    ON s.cnpj_basico = f.cnpj_basico
  LEFT JOIN (SELECT cnpj_basico, count(nome_socio) AS qtd_socios,
                    bool_or(tipo_socio = '1') AS tem_socio_pj FROM sector_partners GROUP BY cnpj_basico) ps
    ON s.cnpj_basico = ps.cnpj_basico
  LEFT JOIN company_groups cg ON s.cnpj_basico = cg.cnpj_basico
)"""

_LEAD_COLUMNS = (
    _EXTRACT_COLUMNS + ", idade_anos, bucket_idade, bucket_capital, percentil_capital_uf, "
    "regiao, uf_top_imobiliario, eh_matriz, qtd_estabelecimentos, ufs_distintas, multi_estado, "
    "parece_spe, qtd_socios, tem_socio_pj, tem_email_valido, tem_telefone_valido, "
    "email_dominio, email_dominio_proprio, score_contato, lead_score, lead_score_motivos, "
    "nome_grupo_economico, qtd_empresas_grupo"
)

_PHONE = (
    "CASE WHEN length(regexp_replace(coalesce(ddd1, '') || coalesce(telefone1, ''), '[^0-9]', '', 'g')) "
    "BETWEEN 8 AND 11 THEN regexp_replace(coalesce(ddd1, '') || coalesce(telefone1, ''), '[^0-9]', '', 'g') "
    "ELSE '' END"
)

SECTOR_ESTABLISHMENTS_SQL = f"""WITH {_BASE}
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, cnae_principal, cnae_secundario, situacao_cadastral FROM sites"""

SECTOR_EXTRACT_SQL = f"WITH {_BASE}\nSELECT {_EXTRACT_COLUMNS} FROM extract"

SECTOR_PARTNERS_SQL = f"WITH {_BASE}\nSELECT * FROM sector_partners"

COMPANY_CAPITAL_SQL = rf"""WITH month AS (SELECT max(competencia) AS m FROM establishments)
SELECT DISTINCT c.cnpj_basico, c.capital_social AS capital_text,
  CASE WHEN regexp_full_match(replace(c.capital_social, ',', '.'), '[+-]?[0-9]+(\.[0-9]*)?')
       THEN CAST(replace(c.capital_social, ',', '.') AS DOUBLE) END AS capital_social,
  coalesce(CASE WHEN regexp_full_match(replace(c.capital_social, ',', '.'), '[+-]?[0-9]+(\.[0-9]*)?')
       THEN CAST(replace(c.capital_social, ',', '.') AS DOUBLE) END, 0.0) AS capital_filled
FROM companies c JOIN month ON c.competencia = month.m"""

LEAD_AGE_SQL = f"WITH {_SCORED}\nSELECT cnpj, data_inicio_atividade, idade_anos FROM scored"

AGE_AND_CAPITAL_BUCKETS_SQL = (
    f"WITH {_SCORED}\nSELECT cnpj, idade_anos, capital_social, bucket_idade, bucket_capital FROM scored"
)

REGION_AND_TOP_STATE_SQL = f"WITH {_SCORED}\nSELECT cnpj, uf, regiao, uf_top_imobiliario FROM scored"

LOOKS_LIKE_SPE_SQL = f"WITH {_SCORED}\nSELECT cnpj, razao_social, parece_spe FROM scored"

CONTACT_SIGNALS_SQL = f"""WITH {_SCORED}
SELECT cnpj, tem_email_valido, tem_telefone_valido, email_dominio, email_dominio_proprio,
  score_contato FROM scored"""

COMPANY_FOOTPRINT_SQL = f"""WITH {_BASE}
SELECT e.cnpj, e.cnpj_basico, f.n AS qtd_estabelecimentos, f.u AS ufs_distintas, f.u > 1 AS multi_estado
FROM extract e JOIN (SELECT cnpj_basico, count(cnpj) AS n, count(DISTINCT uf) AS u
                     FROM extract GROUP BY cnpj_basico) f ON e.cnpj_basico = f.cnpj_basico"""

PARTNER_STATS_SQL = f"""WITH {_BASE}
SELECT e.cnpj, e.cnpj_basico, coalesce(p.n, 0) AS qtd_socios, coalesce(p.pj, false) AS tem_socio_pj
FROM extract e LEFT JOIN (SELECT cnpj_basico, count(nome_socio) AS n, bool_or(tipo_socio = '1') AS pj
                          FROM sector_partners GROUP BY cnpj_basico) p ON e.cnpj_basico = p.cnpj_basico"""

CAPITAL_PERCENTILE_BY_STATE_SQL = (
    f"WITH {_GROUPS}\nSELECT cnpj, uf, capital_social, percentil_capital_uf FROM leads"
)

LEAD_SCORE_SQL = f"WITH {_SCORED}\nSELECT cnpj, lead_score FROM scored"

SCORE_EXPLANATION_SQL = f"WITH {_SCORED}\nSELECT cnpj, lead_score_motivos FROM scored"

COMPANY_ROLLUP_SQL = f"WITH {_GROUPS}\nSELECT * FROM rollup"

QUALIFY_LEADS_SQL = f"WITH {_GROUPS}\nSELECT {_LEAD_COLUMNS} FROM leads"

PARTNER_INCIDENCE_SQL = f"WITH {_GROUPS}\nSELECT * FROM incidence"

CORPORATE_GROUPS_SQL = f"WITH {_GROUPS}\nSELECT * FROM corporate_groups"

CORPORATE_GROUP_LABELS_SQL = f"WITH {_GROUPS}\nSELECT * FROM group_labels"

LEADS_WITH_GROUPS_SQL = f"""WITH {_GROUPS}
SELECT cnpj, cnpj_basico, nome_grupo_economico, qtd_empresas_grupo FROM leads"""

CORPORATE_GROUPS_BY_DOCUMENT_AND_NAME_SQL = f"""WITH {_BASE},
inc2 AS (
  SELECT DISTINCT cpf_cnpj_socio, nome_socio, cnpj_basico FROM sector_partners
  WHERE cpf_cnpj_socio IS NOT NULL AND length(cpf_cnpj_socio) >= 4 AND nome_socio IS NOT NULL
    AND cnpj_basico IN (SELECT cnpj_basico FROM extract)
),
edges2 AS (
  SELECT DISTINCT a.cnpj_basico AS src, b.cnpj_basico AS dst FROM inc2 a JOIN inc2 b
    ON a.cpf_cnpj_socio = b.cpf_cnpj_socio AND a.nome_socio = b.nome_socio
),
reach2 AS (
  SELECT node, min(comp) AS group_id, count(*) AS size FROM (
    WITH RECURSIVE r(node, comp) AS (
      SELECT src, src FROM edges2
      UNION
      SELECT r.node, e.dst FROM r JOIN edges2 e ON r.comp = e.src
    ) SELECT * FROM r
  ) GROUP BY node
)
SELECT node AS cnpj_basico, group_id FROM reach2 WHERE size >= 2"""

PARTNER_PORTFOLIO_SQL = f"""WITH {_BASE}
SELECT cpf_cnpj_socio, count(DISTINCT cnpj_basico) AS qtd_empresas FROM sector_partners
WHERE cpf_cnpj_socio IS NOT NULL GROUP BY cpf_cnpj_socio"""

PARTNER_ROSTER_SQL = f"""WITH {_BASE},
portfolio AS (
  SELECT cpf_cnpj_socio, count(DISTINCT cnpj_basico) AS n FROM sector_partners
  WHERE cpf_cnpj_socio IS NOT NULL GROUP BY cpf_cnpj_socio
)
SELECT p.cnpj_basico, p.nome_socio, p.tipo_socio, p.qualificacao_socio, p.data_entrada,
  p.faixa_etaria, p.cpf_cnpj_socio, coalesce(f.n, 1) - 1 AS qtd_outras_empresas
FROM sector_partners p LEFT JOIN portfolio f ON p.cpf_cnpj_socio = f.cpf_cnpj_socio
WHERE p.cnpj_basico IN (SELECT cnpj_basico FROM extract)"""

GROUP_SIBLINGS_SQL = f"""WITH {_GROUPS},
target AS (
  SELECT cnpj, nome_grupo_economico FROM leads WHERE nome_grupo_economico IS NOT NULL
  ORDER BY lead_score DESC, cnpj LIMIT 1
)
SELECT l.razao_social, l.cnpj, l.uf, l.capital_social, l.lead_score,
  row_number() OVER (ORDER BY l.capital_social DESC, l.cnpj) AS position
FROM leads l JOIN target t ON l.nome_grupo_economico = t.nome_grupo_economico AND l.cnpj <> t.cnpj"""

SEARCH_BY_PARTNER_NAME_SQL = f"""WITH {_SCORED}
SELECT razao_social, cnpj, uf, capital_social, lead_score, nome_socio, qualificacao_socio,
  row_number() OVER (ORDER BY lead_score DESC, cnpj, nome_socio, qualificacao_socio) AS position
FROM (
  SELECT s.razao_social, s.cnpj, s.uf, s.capital_social, s.lead_score, p.nome_socio, p.qualificacao_socio
  FROM scored s JOIN sector_partners p ON s.cnpj_basico = p.cnpj_basico
  WHERE translate(p.nome_socio, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') LIKE '%HOLDING%'
  ORDER BY s.lead_score DESC, s.cnpj, p.nome_socio, p.qualificacao_socio LIMIT 100
)"""

BLACKLIST_WITH_REASONS_SQL = f"""WITH {_SCORED}
SELECT cnpj, lead_score, capital_social, idade_anos,
  CASE WHEN capital_social < 50000 THEN 'capital<50k; ' ELSE '' END
  || CASE WHEN coalesce(idade_anos < 0.5 AND capital_social < 500000, false) THEN 'muito nova+capital<500k; ' ELSE '' END
  || CASE WHEN NOT tem_email_valido AND NOT tem_telefone_valido THEN 'sem contato; ' ELSE '' END AS motivo_exclusao,
  row_number() OVER (ORDER BY lead_score DESC, cnpj) AS position
FROM scored WHERE NOT is_qualified"""

QUALIFIED_LEADS_SQL = f"""WITH {_SCORED}
SELECT cnpj, lead_score, capital_social, uf, row_number() OVER (ORDER BY lead_score DESC, cnpj) AS position
FROM scored WHERE is_qualified"""

RUN_SUMMARY_SQL = f"""WITH {_GROUPS}
SELECT (SELECT m FROM month) AS competencia, (SELECT count(*) FROM extract) AS leads,
  (SELECT count(DISTINCT cnpj_basico) FROM extract) AS companies,
  (SELECT count(*) FROM sector_partners) AS partners,
  (SELECT count(*) FROM scored WHERE is_qualified) AS qualified,
  (SELECT count(*) FROM scored WHERE NOT is_qualified) AS blacklisted,
  (SELECT count(*) FROM group_labels) AS groups"""

TOP_LEADS_SQL = f"""WITH {_SCORED}
SELECT lead_score, razao_social, cnpj, capital_social, uf, municipio, telefone1, email,
  lead_score_motivos, row_number() OVER (ORDER BY lead_score DESC, cnpj) AS position
FROM scored ORDER BY lead_score DESC, cnpj LIMIT 100"""

_LIST = "razao_social, cnpj, capital_social, idade_anos, uf, municipio, telefone1, email"

NEWLY_FOUNDED_LEADS_SQL = f"""WITH {_SCORED}
SELECT {_LIST}, row_number() OVER (ORDER BY capital_social DESC, cnpj) AS position
FROM scored WHERE idade_anos < 1 AND capital_social > 500000"""

LARGE_ESTABLISHED_LEADS_SQL = f"""WITH {_SCORED}
SELECT {_LIST}, row_number() OVER (ORDER BY capital_social DESC, cnpj) AS position
FROM scored WHERE capital_social > 10000000 AND idade_anos > 10 AND matriz_filial = 'MATRIZ'"""

CONTACTABLE_LEADS_SQL = f"""WITH {_SCORED}
SELECT lead_score, razao_social, cnpj, capital_social, uf, municipio, telefone1, email,
  lead_score_motivos, row_number() OVER (ORDER BY lead_score DESC, cnpj) AS position
FROM scored WHERE lead_score >= 60 AND tem_email_valido AND tem_telefone_valido"""

CONTACTABLE_BY_SIGNALS_SQL = f"""WITH {_SCORED}
SELECT cnpj, lead_score, score_contato, row_number() OVER (ORDER BY lead_score DESC, cnpj) AS position
FROM scored WHERE is_qualified AND lead_score >= 60 AND score_contato >= 2"""

GROUP_MEMBER_LEADS_SQL = f"""WITH {_GROUPS}
SELECT nome_grupo_economico, qtd_empresas_grupo, razao_social, cnpj, uf, capital_social, lead_score,
  row_number() OVER (ORDER BY qtd_empresas_grupo DESC, nome_grupo_economico, lead_score DESC, cnpj) AS position
FROM leads WHERE qtd_empresas_grupo >= 3"""

STATE_LEADS_SQL = f"""WITH {_SCORED}
SELECT cnpj, uf, lead_score, row_number() OVER (ORDER BY lead_score DESC, cnpj) AS position
FROM scored WHERE is_qualified AND uf = 'SP'"""

SEGMENT_MEMBERSHIP_SQL = f"""WITH {_GROUPS},
q AS (SELECT * FROM leads WHERE is_qualified),
tagged AS (
  SELECT 'top_100' AS segment, cnpj, lead_score, NULL AS motivo_exclusao,
    row_number() OVER (ORDER BY lead_score DESC, cnpj) AS position FROM q QUALIFY position <= 100
  UNION ALL SELECT 'recem_criadas', cnpj, lead_score, NULL, row_number() OVER (ORDER BY lead_score DESC, cnpj)
    FROM q WHERE idade_anos < 1 AND capital_social > 500000
  UNION ALL SELECT 'grandes_consolidadas', cnpj, lead_score, NULL, row_number() OVER (ORDER BY lead_score DESC, cnpj)
    FROM q WHERE capital_social > 1e7 AND idade_anos > 10 AND matriz_filial = 'MATRIZ'
  UNION ALL SELECT 'contataveis', cnpj, lead_score, NULL, row_number() OVER (ORDER BY lead_score DESC, cnpj)
    FROM q WHERE lead_score >= 60 AND score_contato >= 2
  UNION ALL SELECT 'grupos_economicos', cnpj, lead_score, NULL,
    row_number() OVER (ORDER BY qtd_empresas_grupo DESC, nome_grupo_economico, lead_score DESC, cnpj)
    FROM q WHERE qtd_empresas_grupo >= 2
  UNION ALL SELECT 'base_completa', cnpj, lead_score, NULL, row_number() OVER (ORDER BY lead_score DESC, cnpj) FROM q
  UNION ALL SELECT 'uf_' || lower(uf), cnpj, lead_score, NULL,
    row_number() OVER (PARTITION BY uf ORDER BY lead_score DESC, cnpj)
    FROM q WHERE uf IN ('SP', 'RJ', 'MG', 'PR', 'SC')
  UNION ALL SELECT 'lista_negra', cnpj, lead_score,
    CASE WHEN capital_social < 50000 THEN 'capital<50k; ' ELSE '' END
    || CASE WHEN coalesce(idade_anos < 0.5 AND capital_social < 500000, false) THEN 'muito nova+capital<500k; ' ELSE '' END
    || CASE WHEN NOT tem_email_valido AND NOT tem_telefone_valido THEN 'sem contato; ' ELSE '' END,
    row_number() OVER (ORDER BY lead_score DESC, cnpj) FROM leads WHERE NOT is_qualified
)
SELECT segment, cnpj, position, lead_score, motivo_exclusao FROM tagged"""

CONTACT_PHONE_SQL = f"""WITH {_BASE}
SELECT cnpj, telefone, CASE WHEN telefone = '' THEN '' ELSE '+55' || telefone END AS telefone_e164,
  CASE WHEN telefone = '' THEN '' ELSE 'https://wa.me/55' || telefone END AS whatsapp_url
FROM (SELECT cnpj, {_PHONE} AS telefone FROM extract)"""

_PHONE_DEDUP = f"""phoned AS (
  SELECT *, {_PHONE} AS telefone FROM scored
),
kept AS (
  SELECT * FROM phoned
  QUALIFY telefone = '' OR row_number() OVER (PARTITION BY telefone ORDER BY lead_score DESC, cnpj) = 1
)"""

DEDUP_BY_PHONE_SQL = f"""WITH {_SCORED}, {_PHONE_DEDUP}
SELECT cnpj, telefone, lead_score,
  row_number() OVER (ORDER BY telefone = '', lead_score DESC, cnpj) AS position FROM kept"""

CONTACT_LIST_SQL = f"""WITH {_SCORED}, {_PHONE_DEDUP}
SELECT razao_social, cnpj, telefone,
  CASE WHEN telefone = '' THEN '' ELSE '+55' || telefone END AS telefone_e164,
  CASE WHEN telefone = '' THEN '' ELSE 'https://wa.me/55' || telefone END AS whatsapp_url,
  coalesce(email, '') AS email, uf, municipio, capital_social, lead_score,
  row_number() OVER (ORDER BY telefone = '', lead_score DESC, cnpj) AS position FROM kept"""

EXPORT_SLICE_SQL = f"""WITH {_SCORED},
head AS (SELECT *, {_PHONE} AS telefone FROM scored ORDER BY lead_score DESC, cnpj LIMIT 100),
kept AS (
  SELECT * FROM head
  QUALIFY telefone = '' OR row_number() OVER (PARTITION BY telefone ORDER BY lead_score DESC, cnpj) = 1
)
SELECT cnpj, telefone, lead_score,
  row_number() OVER (ORDER BY telefone = '', lead_score DESC, cnpj) AS position FROM kept"""

PHONE_LIST_SQL = f"""WITH {_SCORED}, {_PHONE_DEDUP}
SELECT telefone, row_number() OVER (ORDER BY lead_score DESC, cnpj) AS position
FROM kept WHERE telefone <> ''"""

EMAIL_LIST_SQL = f"""WITH {_SCORED}
SELECT email, row_number() OVER (ORDER BY lead_score DESC, cnpj) AS position FROM (
  SELECT trim(email) AS email, lead_score, cnpj FROM scored
  WHERE regexp_full_match(email, '{_EMAIL}')
  QUALIFY row_number() OVER (PARTITION BY trim(email) ORDER BY lead_score DESC, cnpj) = 1
)"""

MONEY_LABELS_SQL = f"""WITH {_SCORED}
SELECT cnpj, capital_social, 'R$ ' || printf('%,.0f', capital_social) AS capital_list,
  'R$ ' || printf('%,.2f', capital_social) AS capital_detail FROM scored"""

RANK_LEADS_SQL = f"""WITH {_SCORED}
SELECT cnpj, lead_score AS value, row_number() OVER (ORDER BY lead_score DESC NULLS LAST, cnpj) AS position
FROM scored"""

LEADS_PAGE_SQL = f"""WITH {_SCORED}, {_PHONE_DEDUP},
view AS (SELECT cnpj, lead_score, row_number() OVER (ORDER BY telefone = '', lead_score DESC, cnpj) AS position FROM kept)
SELECT cnpj, lead_score, position, CAST(greatest(1, ceil((SELECT count(*) FROM view) / 100.0)) AS BIGINT) AS pages
FROM view WHERE position BETWEEN 1 AND 100"""

LEAD_DETAIL_SQL = f"""WITH {_GROUPS},
best AS (SELECT cnpj FROM leads WHERE is_qualified ORDER BY lead_score DESC, cnpj LIMIT 1)
SELECT cnpj, coalesce(razao_social, '(sem razão social)') AS razao_social,
  coalesce(nome_fantasia, '') AS nome_fantasia, coalesce(email, '') AS email,
  coalesce(bairro, '') AS bairro, coalesce(cep, '') AS cep,
  coalesce(lead_score_motivos, '') AS lead_score_motivos, lead_score,
  'R$ ' || printf('%,.2f', capital_social) AS capital_detail, idade_anos,
  coalesce(nome_grupo_economico, '') AS nome_grupo_economico, qtd_empresas_grupo,
  CASE WHEN coalesce(ddd1, '') <> '' AND coalesce(telefone1, '') <> ''
       THEN 'https://wa.me/55' || ddd1 || telefone1 ELSE '' END AS whatsapp_url
FROM leads WHERE cnpj IN (SELECT cnpj FROM best)"""

SELECT_LEADS_BY_KEY_SQL = f"""WITH {_GROUPS}
SELECT {_LEAD_COLUMNS} FROM leads
WHERE cnpj IN (SELECT cnpj_basico || cnpj_ordem || cnpj_dv FROM sites)"""

SEGMENT_KPIS_SQL = f"""WITH {_SCORED}
SELECT count(*) AS leads, avg(lead_score) AS score_mean, sum(capital_social) AS capital_total,
  avg(capital_social) AS capital_mean, printf('%.1f', avg(lead_score)) AS score_label,
  CASE WHEN sum(capital_social) >= 1e9 THEN 'R$ ' || printf('%.2f', sum(capital_social) / 1e9) || 'B'
       ELSE 'R$ ' || printf('%.1f', sum(capital_social) / 1e6) || 'M' END AS capital_total_label,
  'R$ ' || printf('%.1f', avg(capital_social) / 1e6) || 'M' AS capital_mean_label
FROM scored HAVING count(*) > 0"""

FACET_COUNTS_SQL = f"""WITH {_SCORED}
SELECT 'leads' AS source, 'uf' AS facet, uf AS value, count(*) AS count FROM scored GROUP BY uf
UNION ALL SELECT 'leads', 'regiao', regiao, count(*) FROM scored GROUP BY regiao
UNION ALL SELECT 'leads', 'bucket_capital', bucket_capital, count(*) FROM scored GROUP BY bucket_capital
UNION ALL SELECT 'leads', 'bucket_idade', bucket_idade, count(*) FROM scored GROUP BY bucket_idade
UNION ALL SELECT 'leads', 'matriz_filial', matriz_filial, count(*) FROM scored GROUP BY matriz_filial
UNION ALL SELECT 'partners', 'qualificacao_socio', qualificacao_socio, count(*) FROM sector_partners GROUP BY qualificacao_socio
UNION ALL SELECT 'partners', 'tipo_socio', tipo_socio, count(*) FROM sector_partners GROUP BY tipo_socio"""

STATE_RANKING_SQL = f"""WITH {_SCORED}
SELECT uf, qtd_empresas, capital_total_bi, capital_medio_mi, score_medio,
  row_number() OVER (ORDER BY capital_total_bi DESC, uf ASC NULLS LAST) AS position
FROM (
  SELECT uf, count(*) AS qtd_empresas, round(sum(capital_social) / 1e9, 2) AS capital_total_bi,
    round(avg(capital_social) / 1e6, 2) AS capital_medio_mi, round(avg(lead_score), 1) AS score_medio
  FROM scored GROUP BY uf
)"""

DISPLAY_COLUMNS_SQL = f"""WITH {_GROUPS}
SELECT lead_score, lead_score_motivos, razao_social, nome_fantasia, cnpj, capital_social,
  bucket_capital, idade_anos, bucket_idade, matriz_filial, qtd_estabelecimentos, ufs_distintas,
  uf, municipio, regiao, bairro, logradouro, numero, ddd1, telefone1, email,
  email_dominio_proprio, qtd_socios, tem_socio_pj, nome_grupo_economico, qtd_empresas_grupo,
  cnae_principal, cnae_secundario, parece_spe, data_inicio_atividade, cnpj_basico
FROM leads"""

LEAD_SEARCH_SQL = f"WITH {_SCORED}\nSELECT cnpj, razao_social, nome_fantasia, lead_score FROM scored"

FILTER_LEADS_SQL = f"""WITH {_GROUPS}
SELECT cnpj, uf, regiao, bucket_capital, bucket_idade, lead_score, qtd_empresas_grupo FROM leads"""


GROUP_SUMMARY_SQL = f"""WITH {_GROUPS},
per_site AS (
  SELECT g.group_id, count(*) AS qtd_estabelecimentos, count(DISTINCT s.uf) AS ufs_distintas,
    max(s.lead_score) AS best_lead_score, count(*) FILTER (WHERE s.is_qualified) AS qualified_leads
  FROM scored s JOIN corporate_groups g ON s.cnpj_basico = g.cnpj_basico GROUP BY g.group_id
),
per_company AS (
  SELECT g.group_id, sum(r.capital_social) AS capital_total
  FROM rollup r JOIN corporate_groups g ON r.cnpj_basico = g.cnpj_basico GROUP BY g.group_id
)
SELECT l.group_id, l.nome_grupo_economico, l.qtd_empresas_grupo, l.leader_cnpj_basico,
  p.qtd_estabelecimentos, p.ufs_distintas, c.capital_total, p.best_lead_score, p.qualified_leads,
  row_number() OVER (ORDER BY l.qtd_empresas_grupo DESC, c.capital_total DESC, l.group_id) AS position
FROM group_labels l JOIN per_site p ON l.group_id = p.group_id JOIN per_company c ON l.group_id = c.group_id"""

SITE_CHANGES_SQL = """WITH months AS (
  SELECT max(competencia) AS m,
    (SELECT max(competencia) FROM establishments
     WHERE competencia < (SELECT max(competencia) FROM establishments)) AS p
  FROM establishments
),
now AS (SELECT DISTINCT cnpj_basico, cnpj_ordem, cnpj_dv, situacao_cadastral, email, cnae_principal
        FROM establishments WHERE competencia = (SELECT m FROM months)),
before AS (SELECT DISTINCT cnpj_basico, cnpj_ordem, cnpj_dv, situacao_cadastral, email, cnae_principal
           FROM establishments WHERE competencia = (SELECT p FROM months)),
pairs AS (
  SELECT b.cnpj_basico, b.cnpj_ordem, b.cnpj_dv,
    b.situacao_cadastral AS s0, n.situacao_cadastral AS s1, b.email AS e0, n.email AS e1,
    b.cnae_principal AS c0, n.cnae_principal AS c1
  FROM before b JOIN now n USING (cnpj_basico, cnpj_ordem, cnpj_dv)
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, 'situacao_cadastral' AS field, s0 AS previous, s1 AS current
  FROM pairs WHERE s0 IS DISTINCT FROM s1
UNION ALL SELECT cnpj_basico, cnpj_ordem, cnpj_dv, 'email', e0, e1 FROM pairs WHERE e0 IS DISTINCT FROM e1
UNION ALL SELECT cnpj_basico, cnpj_ordem, cnpj_dv, 'cnae_principal', c0, c1 FROM pairs WHERE c0 IS DISTINCT FROM c1"""

PARTNER_HUBS_SQL = rf"""WITH {_BASE}
SELECT cpf_cnpj_socio,
  CASE WHEN cpf_cnpj_socio = '***000000**' THEN 'placeholder'
       WHEN regexp_full_match(cpf_cnpj_socio, '\*\*\*[0-9]{{6}}\*\*') THEN 'person'
       WHEN regexp_full_match(cpf_cnpj_socio, '[0-9]{{14}}') THEN 'entity' ELSE 'other' END AS kind,
  count(DISTINCT cnpj_basico) AS qtd_empresas, count(DISTINCT nome_socio) AS qtd_nomes,
  row_number() OVER (ORDER BY count(DISTINCT cnpj_basico) DESC, cpf_cnpj_socio) AS position
FROM sector_partners WHERE cpf_cnpj_socio IS NOT NULL GROUP BY cpf_cnpj_socio"""

SHARED_PARTNER_PAIRS_SQL = f"""WITH {_GROUPS}
SELECT a.cnpj_basico AS company_a, b.cnpj_basico AS company_b, count(*) AS shared_documents
FROM incidence a JOIN incidence b ON a.cpf_cnpj_socio = b.cpf_cnpj_socio AND a.cnpj_basico < b.cnpj_basico
GROUP BY ALL"""

SHARED_PARTNER_CLASSES_SQL = f"""WITH {_GROUPS},
held AS (SELECT cnpj_basico, list_sort(list(cpf_cnpj_socio)) AS documents FROM incidence GROUP BY cnpj_basico)
SELECT cnpj_basico, min(cnpj_basico) OVER (PARTITION BY documents) AS class_id,
  count(*) OVER (PARTITION BY documents) AS class_companies,
  (SELECT count(*) FROM pair_edges WHERE src = held.cnpj_basico AND dst <> src) AS linked_companies
FROM held"""

CONTROLLING_COMPANIES_SQL = rf"""WITH {_BASE},
owners AS (
  SELECT DISTINCT p.cnpj_basico AS company, left(p.cpf_cnpj_socio, 8) AS owner
  FROM partners p JOIN month ON p.competencia = month.m
  WHERE p.tipo_socio = '1' AND regexp_full_match(p.cpf_cnpj_socio, '[0-9]{{14}}') AND p.cnpj_basico <> left(p.cpf_cnpj_socio, 8)
),
tops AS (
  SELECT company, arg_min(node, (levels, node)) AS top, min(levels) AS levels FROM (
    WITH RECURSIVE way(company, node, levels, seen) AS (
      SELECT DISTINCT cnpj_basico, cnpj_basico, 0, [cnpj_basico] FROM extract
      UNION ALL
      SELECT way.company, o.owner, levels + 1, list_append(seen, o.owner)
      FROM way JOIN owners o ON way.node = o.company WHERE NOT list_contains(seen, o.owner)
    ) SELECT * FROM way WHERE node NOT IN (SELECT company FROM owners)
  ) GROUP BY company
)
SELECT e.cnpj_basico, t.top AS top_cnpj_basico, CAST(t.levels AS BIGINT) AS levels, c.razao_social AS top_razao_social
FROM (SELECT DISTINCT cnpj_basico FROM extract) e
LEFT JOIN tops t ON e.cnpj_basico = t.company
LEFT JOIN (SELECT DISTINCT cnpj_basico, razao_social FROM cur_companies) c ON t.top = c.cnpj_basico"""

_CONTACTS = f"{_PHONE} AS telefone, CASE WHEN regexp_full_match(email, '{_EMAIL}') THEN lower(email) ELSE '' END AS email"

LEAD_CONTACT_REACH_SQL = f"""WITH {_BASE},
used AS (SELECT DISTINCT cnpj_basico, {_CONTACTS} FROM establishments JOIN month ON competencia = m)
SELECT cnpj, telefone,
  (SELECT count(DISTINCT cnpj_basico) FROM used u WHERE u.telefone = l.telefone AND l.telefone <> '') AS phone_companies,
  email, (SELECT count(DISTINCT cnpj_basico) FROM used u WHERE u.email = l.email AND l.email <> '') AS email_companies
FROM (SELECT cnpj, {_CONTACTS} FROM extract) l"""

_R1, _R2 = "capital_social < 50000", "coalesce(idade_anos < 0.5 AND capital_social < 500000, false)"
_R3 = "(NOT tem_email_valido AND NOT tem_telefone_valido)"

COMPARE_BLACKLIST_SETTINGS_SQL = f"""WITH {_SCORED},
judged AS (
  SELECT 'reference' AS setting, is_qualified AS was, is_qualified AS ok FROM scored
  UNION ALL SELECT 'no_min_capital', is_qualified, NOT ({_R2} OR {_R3}) FROM scored
  UNION ALL SELECT 'no_young_rule', is_qualified, NOT ({_R1} OR {_R3}) FROM scored
  UNION ALL SELECT 'no_contact_rule', is_qualified, NOT ({_R1} OR {_R2}) FROM scored
)
SELECT setting, count(*) FILTER (ok) AS qualified, count(*) FILTER (NOT ok) AS blacklisted,
  count(*) FILTER (ok AND NOT was) AS gained, count(*) FILTER (was AND NOT ok) AS lost
FROM judged GROUP BY setting"""

_BEFORE = _SCORED.replace(
    "max(competencia) AS m FROM establishments",
    "max(competencia) AS m FROM establishments WHERE competencia < (SELECT max(competencia) FROM establishments)",
)

MONTHLY_LEAD_MOVEMENT_SQL = f"""SELECT cnpj,
  CASE WHEN b.lead_score IS NULL THEN 'new' WHEN n.lead_score IS NULL THEN 'gone'
       WHEN n.is_qualified AND NOT b.is_qualified THEN 'qualified'
       WHEN b.is_qualified AND NOT n.is_qualified THEN 'blacklisted' ELSE 'kept' END AS movement,
  b.lead_score AS score_before, n.lead_score AS score_now, s.situacao_cadastral AS status_now
FROM (WITH {_BEFORE} SELECT * FROM scored) b FULL JOIN (WITH {_SCORED} SELECT * FROM scored) n USING (cnpj)
LEFT JOIN (
  SELECT DISTINCT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, situacao_cadastral FROM establishments
  WHERE competencia = (SELECT max(competencia) FROM establishments)
) s USING (cnpj)"""

LEAD_DATA_PROBLEMS_SQL = rf"""WITH {_BASE},
checked AS (
  SELECT s.cnpj_basico || s.cnpj_ordem || s.cnpj_dv AS cnpj, s.data_inicio_atividade AS start, s.email, s.telefone1,
    c.cnpj_basico AS company, c.capital_social AS capital
  FROM sites s LEFT JOIN cur_companies c ON s.cnpj_basico = c.cnpj_basico
)
SELECT cnpj, 'no_company' AS problem, NULL AS value FROM checked WHERE company IS NULL
UNION ALL SELECT cnpj, 'capital', capital FROM checked
  WHERE NOT regexp_full_match(replace(capital, ',', '.'), '[+-]?[0-9]+(\.[0-9]*)?')
UNION ALL SELECT cnpj, 'start_date', start FROM checked
  WHERE start IS NOT NULL AND (NOT regexp_full_match(start, '[0-9]{{8}}') OR try_strptime(start, '%Y%m%d') IS NULL)
UNION ALL SELECT cnpj, 'email', email FROM checked WHERE NOT regexp_full_match(email, '{_EMAIL}')
UNION ALL SELECT cnpj, 'phone', telefone1 FROM checked WHERE NOT regexp_full_match(telefone1, '[0-9]{{8,11}}')"""

# All active sites are scored, whatever their activity.
_ALL_SCORED = _SCORED.replace(
    "\n    AND (e.cnae_principal = '4110700' OR contains(e.cnae_secundario, '4110700'))", ""
)

SECTOR_OVERVIEW_SQL = f"""WITH {_ALL_SCORED},
coded AS (
  SELECT DISTINCT cnpj, cnpj_basico, uf, capital_social, lead_score, tem_email_valido AND tem_telefone_valido AS reachable,
    unnest(list_concat([cnae_principal], string_split(coalesce(cnae_secundario, ''), ','))) AS cnae
  FROM scored
)
SELECT c.cnae, count(*) AS sites, count(DISTINCT cnpj_basico) AS companies, count(DISTINCT uf) AS states,
  any_value(t.capital_total) AS capital_total, avg(lead_score) AS score_mean, count(*) FILTER (reachable AND lead_score >= 60) AS contactable
FROM coded c JOIN (
  SELECT cnae, sum(capital) AS capital_total FROM (SELECT cnae, max(capital_social) AS capital FROM coded GROUP BY cnae, cnpj_basico) GROUP BY cnae
) t ON c.cnae = t.cnae
WHERE c.cnae <> '' GROUP BY c.cnae"""

_RANKED = "SELECT {view} AS view, *, row_number() OVER (PARTITION BY {view} ORDER BY {order}, cnpj) AS place FROM leads WHERE {rule}"
_VIEWS = (
    ("'recem'", "capital_social DESC", "idade_anos < 1 AND capital_social > 500000"),
    ("'grandes'", "capital_social DESC", "capital_social > 1e7 AND idade_anos > 10 AND matriz_filial = 'MATRIZ'"),
    ("'contataveis'", "lead_score DESC", "lead_score >= 60 AND tem_email_valido AND tem_telefone_valido"),
    ("'grupos'", "qtd_empresas_grupo DESC, nome_grupo_economico, lead_score DESC", "qtd_empresas_grupo >= 2"),
    ("'uf_' || lower(uf)", "lead_score DESC", "is_qualified AND uf IN ('SP', 'RJ', 'MG', 'PR', 'SC')"),
    ("'base'", "lead_score DESC", "is_qualified"), ("'lista_negra'", "lead_score DESC", "NOT is_qualified"),
)

EXPORT_LEAD_VIEWS_SQL = f"""WITH {_GROUPS},
placed AS (
  SELECT * FROM ({_RANKED.format(view="'top_100'", order="lead_score DESC", rule="true")}) WHERE place <= 100
  UNION ALL {" UNION ALL ".join(_RANKED.format(view=v, order=o, rule=r) for v, o, r in _VIEWS)}
),
called AS (SELECT *, {_PHONE} AS telefone FROM placed),
kept AS (SELECT * FROM called QUALIFY telefone = '' OR row_number() OVER (PARTITION BY view, telefone ORDER BY place) = 1)
SELECT view, cnpj, row_number() OVER (PARTITION BY view ORDER BY telefone = '', place) AS position, telefone, lead_score,
  CASE WHEN view = 'lista_negra' THEN concat_ws(' | ', CASE WHEN {_R1} THEN 'capital<50k' END,
    CASE WHEN {_R2} THEN 'nova+capital<500k' END, CASE WHEN {_R3} THEN 'sem contato' END) END AS motivo_exclusao
FROM kept"""

_HELD = """held AS (
  SELECT DISTINCT p.cnpj_basico, p.cpf_cnpj_socio AS doc, p.nome_socio AS name FROM partners p JOIN month ON p.competencia = month.m
  WHERE length(p.cpf_cnpj_socio) >= 4 AND p.nome_socio IS NOT NULL
),
known AS (SELECT DISTINCT cnpj_basico FROM extract)"""

MISSED_DEVELOPERS_SQL = f"""WITH {_BASE},
{_HELD},
shared AS (
  SELECT cnpj_basico, count(*) AS shared_partners FROM held
  WHERE cnpj_basico NOT IN (FROM known) AND (doc, name) IN (SELECT (doc, name) FROM held WHERE cnpj_basico IN (FROM known))
  GROUP BY cnpj_basico
)
SELECT DISTINCT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, cnpj_basico, razao_social, cnae_principal, shared_partners
FROM establishments e JOIN month ON e.competencia = m JOIN shared USING (cnpj_basico)
JOIN (SELECT DISTINCT cnpj_basico, razao_social FROM cur_companies) USING (cnpj_basico)
WHERE situacao_cadastral = '02' AND regexp_matches(razao_social, '{_SPE}')"""

PARTNER_TRACK_RECORD_SQL = f"""WITH {_BASE},
{_HELD},
others AS (
  SELECT DISTINCT a.cnpj_basico, b.cnpj_basico AS other FROM held a JOIN held b ON a.doc = b.doc AND a.name = b.name AND a.cnpj_basico <> b.cnpj_basico
),
states AS (
  SELECT cnpj_basico AS other, bool_or(coalesce(situacao_cadastral = '02', false)) AS open
  FROM establishments JOIN month ON competencia = m GROUP BY cnpj_basico
)
SELECT k.cnpj_basico, count(o.other) AS other_companies, count(*) FILTER (s.open) AS active, count(*) FILTER (NOT s.open) AS inactive,
  count(o.other) FILTER (s.open IS NULL) AS unknown
FROM known k LEFT JOIN others o ON k.cnpj_basico = o.cnpj_basico LEFT JOIN states s ON o.other = s.other GROUP BY k.cnpj_basico"""

_DAY = "CASE WHEN regexp_full_match({0}, '[0-9]{{8}}') THEN CAST(try_strptime({0}, '%Y%m%d') AS DATE) END"

SECTOR_OPENINGS_AND_CLOSURES_SQL = f"""WITH month AS (SELECT max(competencia) AS m FROM establishments),
dated AS (
  SELECT DISTINCT cnpj_basico, cnpj_ordem, cnpj_dv, uf, coalesce(situacao_cadastral = '02', false) AS active,
    {_DAY.format("data_inicio_atividade")} AS started, {_DAY.format("data_situacao_cadastral")} AS ended
  FROM establishments JOIN month ON competencia = m WHERE cnae_principal = '4110700' OR contains(cnae_secundario, '4110700')
),
events AS (
  SELECT coalesce(uf, '?') AS state, uf, active, strftime(started, '%Y-%m') AS started, strftime(ended, '%Y-%m') AS ended
  FROM dated WHERE started IS NOT NULL AND (active OR ended >= started)
),
months AS (
  SELECT state, uf, strftime(unnest(generate_series(CAST(min(started) || '-01' AS DATE), CAST(any_value(m) || '-01' AS DATE), INTERVAL 1 MONTH)), '%Y-%m') AS period
  FROM events, month GROUP BY state, uf
),
totals AS (
  SELECT c.state, c.uf, c.period, count(*) FILTER (e.started = c.period) AS opened, count(*) FILTER (NOT e.active AND e.ended = c.period) AS closed,
    count(*) FILTER (e.started <= c.period AND (e.active OR e.ended > c.period)) AS open_at_end
  FROM months c JOIN events e ON c.state = e.state GROUP BY ALL
)
SELECT uf, period AS month, opened, closed, open_at_end,
  open_at_end / nullif(lag(open_at_end, 12) OVER (PARTITION BY state ORDER BY period), 0) - 1 AS growth
FROM totals"""
