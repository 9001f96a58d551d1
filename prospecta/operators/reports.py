"""Reports and lookups over the enriched leads: rankings, KPIs, facets, display labels,
research links, partner rosters, searches, pages and detail cards."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospecta.functions import (
    ascii_upper, form_encode, label_billions, label_millions, like_pattern, money_cents,
    money_whole, plain_decimals,
)
from prospecta.operators.joins import same
from prospecta.operators.ordering import by_capital, by_score, top_k, with_position

NO_NAME = "(sem razão social)"
_ASCII_UPPER = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SEARCH_URL = "https://www.google.com/search?q="

REPORT_PRESET = (
    "lead_score", "lead_score_motivos", "razao_social", "nome_fantasia", "cnpj",
    "capital_social", "bucket_capital", "idade_anos", "bucket_idade", "matriz_filial",
    "qtd_estabelecimentos", "ufs_distintas", "uf", "municipio", "regiao", "bairro",
    "logradouro", "numero", "ddd1", "telefone1", "email", "email_dominio_proprio",
    "qtd_socios", "tem_socio_pj", "nome_grupo_economico", "qtd_empresas_grupo",
    "cnae_principal", "cnae_secundario", "parece_spe", "data_inicio_atividade", "cnpj_basico",
)
LIST_PRESET = (
    "lead_score", "razao_social", "nome_fantasia", "cnpj", "capital_social", "bucket_capital",
    "idade_anos", "uf", "municipio", "telefone1", "email", "email_dominio_proprio",
    "qtd_socios", "nome_grupo_economico", "lead_score_motivos",
)
PRESETS = {"report": REPORT_PRESET, "list": LIST_PRESET}

RANK_MEASURES = ("lead_score", "capital_social", "idade_anos", "qtd_estabelecimentos")


def display_columns(leads: DataFrame, preset: str = "report", extra: Sequence[str] = ()) -> DataFrame:
    """Project onto a column preset, ``extra`` columns first, each once, absent ones skipped."""
    wanted, seen = [], set()
    for c in list(extra) + list(PRESETS[preset]):
        if c in leads.columns and c not in seen:
            wanted.append(c)
            seen.add(c)
    return leads.select(*wanted)


def money_labels(leads: DataFrame) -> DataFrame:
    """Capital as list text ('R$ 1,234,568') and detail text ('R$ 1,234,567.50')."""
    return leads.select(
        "cnpj", "capital_social",
        money_whole(F.col("capital_social")).alias("capital_list"),
        money_cents(F.col("capital_social")).alias("capital_detail"),
    )


def research_links(leads: DataFrame) -> DataFrame:
    """Web, company-profile and news search links from the legal name and number."""
    name = form_encode(F.coalesce(F.col("razao_social"), F.lit(NO_NAME)))
    return leads.select(
        "cnpj",
        F.concat(F.lit(SEARCH_URL), name, F.lit("+"), form_encode(F.col("cnpj"))).alias("web_url"),
        F.concat(F.lit(SEARCH_URL + "site:linkedin.com/company+"), name).alias("profile_url"),
        F.concat(F.lit(SEARCH_URL), name, F.lit("&tbm=nws")).alias("news_url"),
    )


def partner_profile_links(sector_partners: DataFrame, leads: DataFrame) -> DataFrame:
    """Profile search link for every named partner of every lead company."""
    companies = leads.select("cnpj_basico").distinct()
    return (
        sector_partners.filter(F.col("nome_socio").isNotNull())
        .join(companies, "cnpj_basico", "left_semi")
        .select(
            "cnpj_basico", "nome_socio",
            F.concat(
                F.lit(SEARCH_URL + "site:linkedin.com/in+"), form_encode(F.col("nome_socio"))
            ).alias("profile_url"),
        )
        .distinct()
    )


def partner_portfolio(sector_partners: DataFrame) -> DataFrame:
    """Distinct sector companies per non-null partner document."""
    return (
        sector_partners.filter(F.col("cpf_cnpj_socio").isNotNull())
        .groupBy("cpf_cnpj_socio")
        .agg(F.countDistinct("cnpj_basico").alias("qtd_empresas"))
    )


def document_kind(doc: Column) -> Column:
    """Kind of a partner document: 'placeholder' (the shared masked ***000000**),
    'person' (a masked person document ***NNNNNN**), 'entity' (14 digits), else 'other'."""
    return (
        F.when(doc == F.lit("***000000**"), F.lit("placeholder"))
        .when(doc.rlike(r"^\*\*\*[0-9]{6}\*\*$"), F.lit("person"))
        .when(doc.rlike(r"^[0-9]{14}$"), F.lit("entity"))
        .otherwise(F.lit("other"))
    )


def partner_hubs(sector_partners: DataFrame) -> DataFrame:
    """Partner documents by the number of sector companies listing them, with their kind
    and the number of distinct names seen with them; many names on one document point
    to a masked or placeholder document that would merge unrelated companies."""
    per_doc = (
        sector_partners.filter(F.col("cpf_cnpj_socio").isNotNull())
        .groupBy("cpf_cnpj_socio")
        .agg(
            F.countDistinct("cnpj_basico").alias("qtd_empresas"),
            F.countDistinct("nome_socio").alias("qtd_nomes"),
        )
        .withColumn("kind", document_kind(F.col("cpf_cnpj_socio")))
    )
    order = [F.col("qtd_empresas").desc(), F.col("cpf_cnpj_socio").asc()]
    return with_position(per_doc, order).select(
        "cpf_cnpj_socio", "kind", "qtd_empresas", "qtd_nomes", "position"
    )


def partner_roster(sector_partners: DataFrame, leads: DataFrame) -> DataFrame:
    """Partners of every lead company with how many other sector companies each holds."""
    companies = leads.select("cnpj_basico").distinct()
    rows = sector_partners.join(companies, "cnpj_basico", "left_semi")
    held = partner_portfolio(sector_partners).withColumnRenamed("cpf_cnpj_socio", "document")
    return rows.join(held, same((F.col("cpf_cnpj_socio"), F.col("document"))), "left").select(
        "cnpj_basico", "nome_socio", "tipo_socio", "qualificacao_socio", "data_entrada",
        "faixa_etaria", "cpf_cnpj_socio",
        (F.coalesce(F.col("qtd_empresas"), F.lit(1)) - F.lit(1)).cast("long").alias(
            "qtd_outras_empresas"
        ),
    )


def group_siblings(leads: DataFrame, cnpj: Column | str) -> DataFrame:
    """Other leads of the same corporate group as ``cnpj``, largest capital first.

    ``cnpj`` is a literal key or a one-row column expression; a lead without a group
    or an unknown key gives no rows.
    """
    target = leads.filter(F.col("cnpj") == (F.lit(cnpj) if isinstance(cnpj, str) else cnpj))
    group = target.filter(F.col("nome_grupo_economico").isNotNull()).select(
        F.col("nome_grupo_economico").alias("_g"), F.col("cnpj").alias("_self")
    )
    rows = leads.join(group, leads["nome_grupo_economico"] == group["_g"], "inner").filter(
        F.col("cnpj") != F.col("_self")
    )
    out = rows.select("razao_social", "cnpj", "uf", "capital_social", "lead_score")
    return with_position(out, by_capital())


def search_by_partner_name(
    leads: DataFrame, sector_partners: DataFrame, nome: str, limit: int = 100
) -> DataFrame:
    """Best-scored (lead, partner) pairs whose partner name matches '%nome%'.

    '%' and '_' are wildcards; only ASCII letters compare case-insensitively.
    """
    pattern = like_pattern(nome).translate(_ASCII_UPPER)
    matches = sector_partners.filter(
        ascii_upper(F.col("nome_socio")).like(pattern)
    ).select("cnpj_basico", "nome_socio", "qualificacao_socio")
    pairs = leads.select("cnpj_basico", "razao_social", "cnpj", "uf", "capital_social", "lead_score").join(
        matches, "cnpj_basico", "inner"
    )
    order = by_score() + [F.col("nome_socio").asc_nulls_last(), F.col("qualificacao_socio").asc_nulls_last()]
    return top_k(pairs.drop("cnpj_basico"), order, limit)


def matches_search(name: str = "", cnpj: str = "") -> Column:
    """Whether the upper-cased legal or trade name contains ``name`` and the number contains
    ``cnpj``; blank terms match everything."""
    name_term, cnpj_term = name.strip().upper(), cnpj.strip()
    cond = F.lit(True)
    if name_term:
        cond = cond & (
            F.upper(F.coalesce(F.col("razao_social"), F.lit(""))).contains(name_term)
            | F.upper(F.coalesce(F.col("nome_fantasia"), F.lit(""))).contains(name_term)
        )
    if cnpj_term:
        cond = cond & F.col("cnpj").contains(cnpj_term)
    return cond


def lead_search(leads: DataFrame, name: str = "", cnpj: str = "") -> DataFrame:
    """Names and scores of the leads that match both terms."""
    return leads.filter(matches_search(name, cnpj)).select("cnpj", "razao_social", "nome_fantasia", "lead_score")


def filter_leads(
    leads: DataFrame,
    ufs: Iterable[str] | None = None,
    regioes: Iterable[str] | None = None,
    capital_buckets: Iterable[str] | None = None,
    age_buckets: Iterable[str] | None = None,
    score_min: float | None = None,
    score_max: float | None = None,
    needs_email: bool = False,
    needs_phone: bool = False,
    min_group_size: int | None = None,
) -> DataFrame:
    """Leads meeting every given criterion; a null value fails a criterion on it."""
    cond = F.lit(True)
    for column, values in (("uf", ufs), ("regiao", regioes), ("bucket_capital", capital_buckets),
                           ("bucket_idade", age_buckets)):
        if values is not None:
            cond = cond & F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    if score_min is not None:
        cond = cond & F.coalesce(F.col("lead_score") >= F.lit(float(score_min)), F.lit(False))
    if score_max is not None:
        cond = cond & F.coalesce(F.col("lead_score") <= F.lit(float(score_max)), F.lit(False))
    if needs_email:
        cond = cond & F.coalesce(F.col("tem_email_valido"), F.lit(False))
    if needs_phone:
        cond = cond & F.coalesce(F.col("tem_telefone_valido"), F.lit(False))
    if min_group_size is not None:
        cond = cond & F.coalesce(F.col("qtd_empresas_grupo") >= F.lit(min_group_size), F.lit(False))
    return leads.filter(cond).select(
        "cnpj", "uf", "regiao", "bucket_capital", "bucket_idade", "lead_score", "qtd_empresas_grupo"
    )


def rank_leads(leads: DataFrame, by: str = "lead_score") -> DataFrame:
    """Every lead with the chosen measure as a double, largest first, nulls last."""
    if by not in RANK_MEASURES:
        raise ValueError(f"rank by one of {RANK_MEASURES}, not {by!r}")
    rows = leads.select("cnpj", F.col(by).cast("double").alias("value"))
    return with_position(rows, [F.col("value").desc_nulls_last(), F.col("cnpj").asc()])


def state_ranking(leads: DataFrame) -> DataFrame:
    """Per state: sites, total capital (billions), mean capital (millions), mean score.

    Totals repeat the company capital on every branch, as the leads do. The grouped table
    has one row per state, so its ranking window is tiny.
    """
    per_state = leads.groupBy("uf").agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.round(F.sum("capital_social") / F.lit(1e9), 2).alias("capital_total_bi"),
        F.round(F.avg("capital_social") / F.lit(1e6), 2).alias("capital_medio_mi"),
        F.round(F.avg("lead_score"), 1).alias("score_medio"),
    )
    order = Window.orderBy(F.col("capital_total_bi").desc(), F.col("uf").asc_nulls_last())
    return per_state.withColumn("position", F.row_number().over(order).cast("long"))


def segment_kpis(leads: DataFrame) -> DataFrame:
    """Count, mean score, total and mean capital of a view, with display labels."""
    kpis = leads.agg(
        F.count(F.lit(1)).alias("leads"),
        F.avg("lead_score").alias("score_mean"),
        F.sum("capital_social").alias("capital_total"),
        F.avg("capital_social").alias("capital_mean"),
    ).filter(F.col("leads") > 0)
    total = F.col("capital_total")
    return kpis.select(
        "leads", "score_mean", "capital_total", "capital_mean",
        plain_decimals(F.col("score_mean"), 1).alias("score_label"),
        F.when(total >= F.lit(1e9), label_billions(total)).otherwise(label_millions(total)).alias(
            "capital_total_label"
        ),
        label_millions(F.col("capital_mean")).alias("capital_mean_label"),
    )


LEAD_FACETS = ("uf", "regiao", "bucket_capital", "bucket_idade", "matriz_filial")
PARTNER_FACETS = ("qualificacao_socio", "tipo_socio")


def _facets(df: DataFrame, source: str, facets: Sequence[str]) -> DataFrame:
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in facets
    ])).alias("p")
    return (
        df.select(pairs)
        .groupBy(F.col("p.facet").alias("facet"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit(source).alias("source"), "facet", "value", "count")
    )


def facet_counts(leads: DataFrame, sector_partners: DataFrame) -> DataFrame:
    """Value counts of every browsing facet, one scan per source; null is its own value."""
    return _facets(leads, "leads", LEAD_FACETS).unionByName(
        _facets(sector_partners, "partners", PARTNER_FACETS)
    )


def lead_detail(leads: DataFrame, qualified_top: DataFrame, cnpj: Column | str) -> DataFrame:
    """Detail card of one lead among ``qualified_top`` (the first 1000 qualified)."""
    key = F.lit(cnpj) if isinstance(cnpj, str) else cnpj
    chosen = qualified_top.filter(F.col("cnpj") == key).select("cnpj")
    row = leads.join(chosen, "cnpj", "left_semi")
    blank = F.lit("")
    ddd, tel = F.col("ddd1"), F.col("telefone1")
    has_phone = ddd.isNotNull() & tel.isNotNull() & (ddd != blank) & (tel != blank)
    return row.select(
        "cnpj",
        F.coalesce(F.col("razao_social"), F.lit(NO_NAME)).alias("razao_social"),
        *[F.coalesce(F.col(c), blank).alias(c) for c in ("nome_fantasia", "email", "bairro", "cep", "lead_score_motivos")],
        "lead_score",
        money_cents(F.col("capital_social")).alias("capital_detail"),
        "idade_anos",
        F.coalesce(F.col("nome_grupo_economico"), blank).alias("nome_grupo_economico"),
        "qtd_empresas_grupo",
        F.when(has_phone, F.concat(F.lit("https://wa.me/55"), ddd, tel)).otherwise(blank).alias(
            "whatsapp_url"
        ),
    )


def page(view: DataFrame, number: int = 1, size: int = 100) -> DataFrame:
    """One page of a positioned view with the page count on every row.

    The page count needs the view's row count, one scalar for the driver; positions
    are contiguous from 1, so the page is a range filter on them.
    """
    rows = view.count()
    pages = max(1, -(-rows // size))
    low, high = (number - 1) * size + 1, number * size
    return view.filter(F.col("position").between(low, high)).withColumn(
        "pages", F.lit(pages).cast("long")
    )


def select_by_key(leads: DataFrame, keys: DataFrame | Iterable[str]) -> DataFrame:
    """Full rows of the leads whose cnpj is among ``keys`` (repeats and unknowns allowed)."""
    if not isinstance(keys, DataFrame):
        keys = leads.sparkSession.createDataFrame([(k,) for k in keys], "cnpj string")
    return leads.join(keys.select("cnpj").distinct(), "cnpj", "left_semi")


def run_summary(
    month: str, leads: DataFrame, sector_partners: DataFrame, labels: DataFrame, blacklisted_rule: Column
) -> DataFrame:
    """One row of headline counts for the month.

    Each source is reduced to one row by its own global aggregate, the rows are stacked,
    and one more aggregate folds them into a single row: no joins between the counts.
    """
    names = ("leads", "companies", "partners", "qualified", "blacklisted", "groups")

    def one(df: DataFrame, **aggs: Column) -> DataFrame:
        cols = [aggs[n].cast("long").alias(n) if n in aggs else F.lit(None).cast("long").alias(n) for n in names]
        return df.agg(*cols)

    stacked = (
        one(
            leads, leads=F.count(F.lit(1)), companies=F.countDistinct("cnpj_basico"),
            qualified=F.count_if(~blacklisted_rule), blacklisted=F.count_if(blacklisted_rule),
        )
        .unionByName(one(sector_partners, partners=F.count(F.lit(1))))
        .unionByName(one(labels, groups=F.count(F.lit(1))))
    )
    return stacked.agg(
        F.lit(month).alias("competencia"), *[F.max(n).cast("long").alias(n) for n in names]
    )
