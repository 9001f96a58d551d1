"""Sales segments over the scored leads: blacklist, qualified leads and named views.

Every segment is a filter plus an order. Orders end with ``cnpj`` so that top-k lists
and positions are reproducible. A missing age never satisfies an age test.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta import config
from prospecta.operators.ordering import by_capital, by_score, top_k, with_position

REPORT_REASONS = ("capital<50k; ", "muito nova+capital<500k; ", "sem contato; ")
EXPLORE_REASONS = ("capital<50k", "nova+capital<500k", "sem contato")

SEGMENT_NAMES = (
    "top_100", "recem_criadas", "grandes_consolidadas", "contataveis", "grupos_economicos",
    "base_completa", "uf_sp", "uf_rj", "uf_mg", "uf_pr", "uf_sc", "lista_negra",
)


def blacklist_rules(rules: config.BlacklistRules = config.BlacklistRules()) -> list[Column]:
    """The three exclusion rules, each false (never null) when an input is missing."""
    capital, age = F.col("capital_social"), F.col("idade_anos")
    low_capital = capital < F.lit(rules.min_capital)
    young = F.coalesce(
        (age < F.lit(rules.young_age)) & (capital < F.lit(rules.young_min_capital)), F.lit(False)
    )
    no_contact = ~F.col("tem_email_valido") & ~F.col("tem_telefone_valido")
    return [F.coalesce(low_capital, F.lit(False)), young, F.coalesce(no_contact, F.lit(False))]


def is_blacklisted(rules: config.BlacklistRules = config.BlacklistRules()) -> Column:
    r1, r2, r3 = blacklist_rules(rules)
    return r1 | r2 | r3


def exclusion_reason(profile: str = "report", rules: config.BlacklistRules = config.BlacklistRules()) -> Column:
    """Text naming every rule that holds: 'report' concatenates tagged reasons, 'explore'
    joins short reasons with ' | '. The texts name the default thresholds."""
    conds = blacklist_rules(rules)
    if profile == "report":
        return F.concat(*[F.when(c, F.lit(t)).otherwise(F.lit("")) for c, t in zip(conds, REPORT_REASONS)])
    if profile == "explore":
        return F.concat_ws(" | ", *[F.when(c, F.lit(t)) for c, t in zip(conds, EXPLORE_REASONS)])
    raise ValueError(f"unknown profile {profile!r}: use 'report' or 'explore'")


def blacklist(
    leads: DataFrame, profile: str = "report", rules: config.BlacklistRules = config.BlacklistRules()
) -> DataFrame:
    """Excluded leads with every rule that excluded them, best score first."""
    out = leads.filter(is_blacklisted(rules)).select(
        "cnpj", "lead_score", "capital_social", "idade_anos",
        exclusion_reason(profile, rules).alias("motivo_exclusao"),
    )
    return with_position(out, by_score())


def compare_settings(
    leads: DataFrame,
    settings: Sequence[config.BlacklistSetting],
    rules: config.BlacklistRules = config.BlacklistRules(),
) -> DataFrame:
    """How many leads each setting qualifies and blacklists, and how many it gains and loses
    against ``rules``. The settings are data: one pass over the leads tries all of them."""
    names = [s.name for s in settings]
    if len(set(names)) < len(names):
        raise ValueError("settings need names of their own")
    limits = "name string, min_capital double, young_age double, young_capital double, need_contact boolean"
    table = leads.sparkSession.createDataFrame([dataclasses.astuple(s) for s in settings], limits)
    tried = F.array(*(F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(dataclasses.astuple(s), table.schema))) for s in settings))

    capital, age = F.col("capital_social"), F.col("idade_anos")
    broken = [
        capital < F.col("s.min_capital"),
        (age < F.col("s.young_age")) & (capital < F.col("s.young_capital")),
        F.col("s.need_contact") & ~F.col("tem_email_valido") & ~F.col("tem_telefone_valido"),
    ]
    out = F.lit(False)
    for rule in broken:  # a limit that is null switches its rule off
        out = out | F.coalesce(rule, F.lit(False))
    judged = leads.select(
        "capital_social", "idade_anos", "tem_email_valido", "tem_telefone_valido", is_blacklisted(rules).alias("was_out"), F.explode(tried).alias("s")
    ).select(F.col("s.name").alias("name"), "was_out", out.alias("out"))
    counts = judged.groupBy("name").agg(
        F.count_if(~F.col("out")).alias("qualified"), F.count_if("out").alias("blacklisted"),
        F.count_if(F.col("was_out") & ~F.col("out")).alias("gained"), F.count_if(~F.col("was_out") & F.col("out")).alias("lost"),
    )
    return table.select("name").join(counts, "name", "left").select(
        F.col("name").alias("setting"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("qualified", "blacklisted", "gained", "lost"))
    )


def qualified_rows(leads: DataFrame, rules: config.BlacklistRules = config.BlacklistRules()) -> DataFrame:
    """Leads fit for selling: the complement of the blacklist."""
    return leads.filter(~is_blacklisted(rules))


def qualified(leads: DataFrame, rules: config.BlacklistRules = config.BlacklistRules()) -> DataFrame:
    out = qualified_rows(leads, rules).select("cnpj", "lead_score", "capital_social", "uf")
    return with_position(out, by_score())


LIST_COLUMNS = ("razao_social", "cnpj", "capital_social", "idade_anos", "uf", "municipio", "telefone1", "email")
SCORE_LIST_COLUMNS = (
    "lead_score", "razao_social", "cnpj", "capital_social", "uf", "municipio", "telefone1",
    "email", "lead_score_motivos",
)


def top_leads(leads: DataFrame, k: int = 100) -> DataFrame:
    """The k best-scored leads (blacklisted included) with contact and explanation."""
    return top_k(leads.select(*SCORE_LIST_COLUMNS), by_score(), k)


def newly_founded_filter() -> Column:
    return F.coalesce(F.col("idade_anos") < F.lit(1.0), F.lit(False)) & (
        F.col("capital_social") > F.lit(500_000.0)
    )


def large_established_filter() -> Column:
    return (
        (F.col("capital_social") > F.lit(10_000_000.0))
        & F.coalesce(F.col("idade_anos") > F.lit(10.0), F.lit(False))
        & F.coalesce(F.col("matriz_filial") == F.lit("MATRIZ"), F.lit(False))
    )


def newly_founded(leads: DataFrame) -> DataFrame:
    """Young leads (age < 1) with capital above 500k, largest capital first."""
    return with_position(leads.filter(newly_founded_filter()).select(*LIST_COLUMNS), by_capital())


def large_established(leads: DataFrame) -> DataFrame:
    """Head offices older than 10 years with capital above 10M, largest capital first."""
    return with_position(
        leads.filter(large_established_filter()).select(*LIST_COLUMNS), by_capital()
    )


def contactable_filter(min_score: float = 60.0) -> Column:
    return (F.col("lead_score") >= F.lit(min_score)) & F.col("tem_email_valido") & F.col("tem_telefone_valido")


def contactable(leads: DataFrame, min_score: float = 60.0) -> DataFrame:
    """Leads scoring at least ``min_score`` with a valid e-mail and a valid phone."""
    return with_position(leads.filter(contactable_filter(min_score)).select(*SCORE_LIST_COLUMNS), by_score())


def by_signals_filter(min_score: float = 60.0, min_signals: int = 2) -> Column:
    return (F.col("lead_score") >= F.lit(min_score)) & (
        F.col("score_contato") >= F.lit(min_signals)
    )


def contactable_by_signals(leads: DataFrame, min_score: float = 60.0, min_signals: int = 2) -> DataFrame:
    """Qualified leads scoring at least ``min_score`` with ``min_signals`` contact signals."""
    rows = qualified_rows(leads).filter(by_signals_filter(min_score, min_signals))
    return with_position(rows.select("cnpj", "lead_score", "score_contato"), by_score())


def group_order() -> list[Column]:
    return [
        F.col("qtd_empresas_grupo").desc_nulls_last(),
        F.col("nome_grupo_economico").asc_nulls_last(),
        F.col("lead_score").desc_nulls_last(),
        F.col("cnpj").asc_nulls_last(),
    ]


def group_members(leads: DataFrame, min_size: int = 3) -> DataFrame:
    """Leads of groups with at least ``min_size`` companies, biggest groups first."""
    rows = leads.filter(F.col("qtd_empresas_grupo") >= F.lit(min_size)).select(
        "nome_grupo_economico", "qtd_empresas_grupo", "razao_social", "cnpj", "uf",
        "capital_social", "lead_score",
    )
    return with_position(rows, group_order())


def state_leads(leads: DataFrame, uf: str = "SP") -> DataFrame:
    """Qualified leads of one state, best score first."""
    rows = qualified_rows(leads).filter(F.col("uf") == F.lit(uf))
    return with_position(rows.select("cnpj", "uf", "lead_score"), by_score())


def segment_rows(leads: DataFrame, rules: config.BlacklistRules = config.BlacklistRules()) -> DataFrame:
    """(segment, lead columns..., motivo_exclusao, sort keys) for the twelve segments.

    One pass over the leads: each lead gets the array of segments it belongs to and is
    exploded into one row per segment. Membership of the top 100 comes from a broadcast
    of those 100 keys (a size fixed by the segment's definition).
    """
    blacklisted = is_blacklisted(rules)
    good = ~blacklisted
    top = top_k(leads.filter(good).select("cnpj", "lead_score"), by_score(), 100).select(
        "cnpj", F.lit(True).alias("_top")
    )
    rows = leads.join(F.broadcast(top), "cnpj", "left")
    def score_keys():
        return [
            (-F.col("lead_score")).alias("_k1"), F.col("cnpj").alias("_k2"),
            F.lit(0.0).alias("_k3"), F.lit("").alias("_k4"),
        ]

    group_keys = [
        (-F.col("qtd_empresas_grupo").cast("double")).alias("_k1"),
        F.col("nome_grupo_economico").alias("_k2"),
        (-F.col("lead_score")).alias("_k3"), F.col("cnpj").alias("_k4"),
    ]

    def tag(name: str, cond, keys=None):
        return F.when(cond, F.struct(F.lit(name).alias("segment"), *(keys or score_keys())))

    tags = [
        tag("top_100", F.coalesce(F.col("_top"), F.lit(False))),
        tag("recem_criadas", good & newly_founded_filter()),
        tag("grandes_consolidadas", good & large_established_filter()),
        tag("contataveis", good & by_signals_filter()),
        tag("grupos_economicos", good & (F.col("qtd_empresas_grupo") >= F.lit(2)), group_keys),
        tag("base_completa", good),
    ]
    for uf in config.TOP_REAL_ESTATE_STATES:
        tags.append(tag(f"uf_{uf.lower()}", good & (F.col("uf") == F.lit(uf))))
    tags.append(tag("lista_negra", blacklisted))
    memberships = F.filter(F.array(*tags), lambda t: t.isNotNull())
    exploded = rows.withColumn(
        "motivo_exclusao",
        F.when(blacklisted, exclusion_reason("report", rules)).otherwise(F.lit(None).cast("string")),
    ).select("*", F.explode(memberships).alias("_t"))
    return exploded.select(
        F.col("_t.segment").alias("segment"), *leads.columns, "motivo_exclusao",
        *[F.col(f"_t.{k}").alias(k) for k in ("_k1", "_k2", "_k3", "_k4")],
    )


def segment_membership(
    leads: DataFrame, rules: config.BlacklistRules = config.BlacklistRules(), columns: Sequence[str] | None = None
) -> DataFrame:
    """Every (segment, lead) pair with the lead's place in the segment's order.

    Leads are copied for each of their segments to be sorted and numbered, so name the
    ``columns`` to return if not all are needed.
    """
    keys = ["_k1", "_k2", "_k3", "_k4"]
    rows = segment_rows(leads, rules)
    if columns is not None:
        rows = rows.select("segment", *columns, *keys)
    return with_position(rows, [F.col(k).asc_nulls_last() for k in keys], partition_by=["segment"]).drop(*keys)
