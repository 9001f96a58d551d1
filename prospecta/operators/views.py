"""The twelve sales views over a lead table, all in one pass.

Views differ from the segments of the monthly report: each follows the rule and the order of
the list of the same purpose, so a blacklisted lead may be in a view that has no rule on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta import config
from prospecta.operators import segments
from prospecta.operators.contacts import first_in_view, with_contact_phone
from prospecta.operators.ordering import by_score, top_k, with_position

VIEW_NAMES = (
    "top_100", "recem", "grandes", "contataveis", "grupos", *(f"uf_{uf.lower()}" for uf in config.TOP_REAL_ESTATE_STATES),
    "base", "lista_negra",
)
_KEYS = ("_k1", "_k2", "_k3", "_k4")


def _memberships(rules: config.BlacklistRules) -> Column:
    """The views of a lead with its sort values in each. ``_top`` marks the best leads."""
    score, cnpj, nothing = -F.col("lead_score"), F.col("cnpj"), (F.lit(0.0), F.lit(""))
    first_by_score = (score, cnpj, *nothing)
    first_by_capital = (-F.col("capital_social"), cnpj, *nothing)
    first_by_group = (-F.col("qtd_empresas_grupo").cast("double"), F.coalesce("nome_grupo_economico", F.lit("")), score, cnpj)
    out = segments.is_blacklisted(rules)
    views = {
        "top_100": (F.col("_top"), first_by_score),
        "recem": (segments.newly_founded_filter(), first_by_capital),
        "grandes": (segments.large_established_filter(), first_by_capital),
        "contataveis": (segments.contactable_filter(), first_by_score),
        "grupos": (F.col("qtd_empresas_grupo") >= 2, first_by_group),
        **{f"uf_{uf.lower()}": (~out & (F.col("uf") == uf), first_by_score) for uf in config.TOP_REAL_ESTATE_STATES},
        "base": (~out, first_by_score),
        "lista_negra": (out, first_by_score),
    }
    return F.array_compact(F.array(*(
        F.when(rule, F.struct(F.lit(name).alias("view"), *(k.alias(n) for k, n in zip(order, _KEYS))))
        for name, (rule, order) in views.items()
    )))


def lead_views(
    leads: DataFrame, n: int | None = None, dedup: bool = True, rules: config.BlacklistRules = config.BlacklistRules()
) -> DataFrame:
    """(view, cnpj, position, telefone, lead_score, motivo_exclusao) for every lead of a view.

    Each view keeps its first ``n`` leads, or all. With ``dedup``, only the first lead of each
    phone stays, and leads without a phone come last. The best of a phone is a grouped
    minimum, so a phone that many leads share is no hot task.
    """
    best = top_k(leads.select("cnpj", "lead_score"), by_score(), 100).select("cnpj", F.lit(True).alias("_top"))
    reason = F.when(segments.is_blacklisted(rules), segments.exclusion_reason("explore", rules))
    rows = (
        with_contact_phone(leads).join(F.broadcast(best), "cnpj", "left")
        .select("cnpj", "telefone", "lead_score", reason.alias("reason"), F.inline(_memberships(rules)))
    )
    placed = with_position(rows, [F.col(k) for k in _KEYS], partition_by=["view"]).drop(*_KEYS)
    if n is not None:
        placed = placed.filter(F.col("position") <= n)
    if dedup:
        phoned = F.col("telefone") != F.lit("")
        kept = first_in_view(placed, "telefone").unionByName(placed.filter(~phoned))
        order = [phoned.desc(), F.col("position").asc()]
        placed = with_position(kept, order, partition_by=["view"], name="_place").drop("position").withColumnRenamed("_place", "position")
    return placed.select(
        "view", "cnpj", "position", "telefone", "lead_score", F.when(F.col("view") == "lista_negra", F.col("reason")).alias("motivo_exclusao")
    )
