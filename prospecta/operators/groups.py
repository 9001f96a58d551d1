"""Corporate groups: companies linked through shared partner documents.

The ownership graph is bipartite (company, partner key). Instead of linking every pair
of companies that share a key, which grows with the square of a hub's size, each key
links its companies to the smallest of them (a star), so the edge list stays linear in
the incidence rows. Connected components then come from alternating large-star and
small-star rounds (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014), which converge in O(log^2 n) rounds. Every round is checkpointed, and the
driver only sees one count per round.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.operators.joins import same
from prospecta.operators.ordering import with_position
from prospecta.session import checkpoint_dir

_log = logging.getLogger(__name__)

DOCUMENT_KEY = ("cpf_cnpj_socio",)
DOCUMENT_AND_NAME_KEY = ("cpf_cnpj_socio", "nome_socio")
MIN_DOCUMENT_LENGTH = 4


def partner_incidence(
    sector_partners: DataFrame,
    leads: DataFrame,
    key: Sequence[str] = DOCUMENT_KEY,
    min_length: int = MIN_DOCUMENT_LENGTH,
) -> DataFrame:
    """Distinct (key..., cnpj_basico) pairs of lead companies with a usable partner key.

    The document must be non-null and at least ``min_length`` characters; every other
    key column must be non-null. Keys are compared as exact text.
    """
    companies = leads.select("cnpj_basico").distinct()
    usable = F.length(F.col("cpf_cnpj_socio")) >= F.lit(min_length)
    for c in key:
        usable = usable & F.col(c).isNotNull()
    return (
        sector_partners.filter(usable)
        .select(*key, "cnpj_basico")
        .join(companies, "cnpj_basico", "left_semi")
        .distinct()
        .select(*key, "cnpj_basico")
    )


def star_edges(incidence: DataFrame, key: Sequence[str] = DOCUMENT_KEY) -> DataFrame:
    """Edges (hi, lo) linking every company of a key to the key's smallest company."""
    hubs = incidence.groupBy(*(F.col(k).alias(f"hub_{k}") for k in key)).agg(F.min("cnpj_basico").alias("lo"))
    return (
        incidence.join(hubs, same(*((F.col(k), F.col(f"hub_{k}")) for k in key)), "inner")
        .filter(F.col("cnpj_basico") != F.col("lo"))
        .select(F.col("cnpj_basico").alias("hi"), "lo")
        .distinct()
    )


def _smallest_lower(edges: DataFrame) -> DataFrame:
    """Per node with a smaller neighbour: the smallest such neighbour."""
    return edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node to the smallest node around its smaller neighbour."""
    m = _smallest_lower(edges)
    return (
        edges.join(m, same((F.col("lo"), F.col("node"))), "left")
        .select("hi", F.coalesce(F.col("m"), F.col("lo")).alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Re-attach each node's smaller neighbours (and itself) to the smallest of them."""
    m = _smallest_lower(edges)
    joined = edges.join(m, same((F.col("hi"), F.col("node"))), "inner")
    spokes = joined.filter(F.col("lo") != F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo")
    )
    centres = m.select(F.col("node").alias("hi"), F.col("m").alias("lo"))
    return spokes.unionByName(centres).distinct()


def _unsettled(edges: DataFrame) -> int:
    """Nodes that break the star-forest shape: several smaller neighbours, or a node
    that has a smaller neighbour and is itself some node's smaller neighbour."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("as_hi")).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("as_hi"))
    )
    per_node = ends.groupBy("node").agg(
        F.sum("as_hi").alias("lowers"), F.min("as_hi").alias("min_role")
    )
    bad = (F.col("lowers") > 1) | ((F.col("lowers") >= 1) & (F.col("min_role") == 0))
    return per_node.filter(bad).count()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, group_id) for every node of an edge list (hi, lo), hi > lo; group_id is the
    smallest node of the component. Raises if it does not settle in ``max_rounds``."""
    checkpoint_dir(edges.sparkSession)
    current = edges
    for rounds in range(1, max_rounds + 1):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        if _unsettled(current) == 0:
            _log.info("connected components settled after %d rounds", rounds)
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    members = current.select(F.col("hi").alias("node"), F.col("lo").alias("group_id"))
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("group_id"))
    return members.unionByName(roots).distinct()


def corporate_groups(incidence: DataFrame, key: Sequence[str] = DOCUMENT_KEY) -> DataFrame:
    """(cnpj_basico, group_id) for companies in a component of two or more companies."""
    components = connected_components(star_edges(incidence, key))
    return components.select(F.col("node").alias("cnpj_basico"), "group_id")


def group_labels(groups: DataFrame, rollup: DataFrame) -> DataFrame:
    """Size, leader, number and display name of every group.

    The leader has the greatest capital, ties to the smallest key; groups are numbered
    by ascending group_id; the name is 'GRUPO n: ' + the leader's legal name.
    """
    members = groups.join(rollup, "cnpj_basico", "left")
    leader = F.min(
        F.struct(
            (-F.coalesce(F.col("capital_social"), F.lit(0.0))).alias("neg_capital"),
            F.col("cnpj_basico").alias("key"),
            F.col("razao_social").alias("name"),
        )
    )
    per_group = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("qtd_empresas_grupo"), leader.alias("leader")
    )
    numbered = with_position(per_group, [F.col("group_id").asc()], name="group_number")
    return numbered.select(
        "group_id",
        "qtd_empresas_grupo",
        F.col("leader.key").alias("leader_cnpj_basico"),
        "group_number",
        F.concat(
            F.lit("GRUPO "), F.col("group_number").cast("string"), F.lit(": "),
            F.coalesce(F.col("leader.name"), F.lit("")),
        ).alias("nome_grupo_economico"),
    )


def company_groups(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Per grouped company: its group's name and size."""
    return groups.join(labels, "group_id", "inner").select(
        "cnpj_basico", "nome_grupo_economico", "qtd_empresas_grupo"
    )


def with_groups(leads: DataFrame, per_company: DataFrame) -> DataFrame:
    """Attach group name and size; companies in no group get null and 0."""
    return leads.join(per_company, "cnpj_basico", "left").withColumn(
        "qtd_empresas_grupo", F.coalesce(F.col("qtd_empresas_grupo"), F.lit(0)).cast("long")
    )


def group_summary(members: DataFrame, labels: DataFrame, leads: DataFrame, qualified: Column) -> DataFrame:
    """One row per corporate group for account-level selling: its label, sites, states,
    total company capital, best lead score and number of qualified sites.

    Company capital is counted once per company (the greatest capital of its sites), so
    branches do not inflate the total. Every aggregate is partial, so a group holding a
    third of all companies is no hot task.
    """
    sites = leads.join(members, "cnpj_basico", "inner").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("qtd_estabelecimentos"),
        F.countDistinct("uf").alias("ufs_distintas"),
        F.max("lead_score").alias("best_lead_score"),
        F.count_if(qualified).alias("qualified_leads"),
    )
    capital = (
        leads.groupBy("cnpj_basico").agg(F.max(F.coalesce(F.col("capital_social"), F.lit(0.0))).alias("c"))
        .join(members, "cnpj_basico", "inner")
        .groupBy("group_id").agg(F.sum("c").alias("capital_total"))
    )
    rows = labels.join(sites, "group_id", "inner").join(capital, "group_id", "inner")
    order = [
        F.col("qtd_empresas_grupo").desc(), F.col("capital_total").desc(), F.col("group_id").asc(),
    ]
    return with_position(rows, order).select(
        "group_id", "nome_grupo_economico", "qtd_empresas_grupo", "leader_cnpj_basico",
        F.col("qtd_estabelecimentos").cast("long"), F.col("ufs_distintas").cast("long"),
        "capital_total", "best_lead_score", F.col("qualified_leads").cast("long"), "position",
    )
