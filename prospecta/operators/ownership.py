"""The company at the top of each company's chain of corporate owners.

Companies and their corporate owners form a directed graph that may branch and run in
circles. A search level by level would take as many rounds as the longest chain, so chains
are shortened first: a company with one owner only passes on what is found for the owner,
and following these steps doubles their length each round. What is left are the companies
with several owners, linked by what lies between them. They exchange their nearest tops
until none changes, which takes as many rounds as the most such companies on a shortest way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.operators.joins import same
from prospecta.session import checkpoint_dir

ENTITY = "1"


def owner_links(partners: DataFrame) -> DataFrame:
    """Distinct (company, owner) pairs of partners that are companies, which a full document
    of 14 digits names. A company that lists itself is no owner."""
    document = F.col("cpf_cnpj_socio")
    return (
        partners.filter((F.col("tipo_socio") == F.lit(ENTITY)) & document.rlike(r"^[0-9]{14}\z"))
        .select(F.col("cnpj_basico").alias("company"), F.substring(document, 1, 8).alias("owner"))
        .filter(F.col("company") != F.col("owner"))
        .distinct()
    )


def _followed(steps: DataFrame) -> DataFrame:
    """(company, at, levels) with ``at`` the end of the chain of single owners that starts at
    each company. Companies whose chain runs in circles are left out."""
    count, steps = None, steps.withColumn("moving", F.lit(True))
    while True:
        ahead = steps.select(F.col("company").alias("via"), F.col("at").alias("next"), F.col("levels").alias("more"))
        steps = (
            steps.join(ahead, same((F.col("at"), F.col("via"))), "left")
            .select(
                "company", F.coalesce("next", "at").alias("at"),
                (F.col("levels") + F.coalesce("more", F.lit(0))).alias("levels"), F.col("via").isNotNull().alias("moving"),
            )
            .checkpoint()
        )
        # Each round brings some chain to its end, unless only circles are left.
        left = steps.filter("moving").count()
        if left in (0, count):
            return steps.filter(~F.col("moving")).drop("moving")
        count = left


def _nearest() -> Column:
    return F.min(F.struct("levels", "top")).alias("nearest")


def _settled(jumps: DataFrame) -> DataFrame:
    """(fork, levels, top): the nearest top of every company with several owners, given the
    ways from each to tops and to others of them (fork, at, levels, top or null)."""
    direct = jumps.filter(F.col("top").isNotNull()).select("fork", "levels", "top")
    between = jumps.filter(F.col("top").isNull()).select("fork", "at", F.col("levels").alias("way"))
    found, before = direct, None
    while True:
        nearest = found.groupBy("fork").agg(_nearest()).select("fork", "nearest.*").checkpoint()
        state = nearest.agg(F.count(F.lit(1)), F.sum("levels"), F.sum(F.xxhash64("fork", "levels", "top").cast("decimal(38,0)"))).first()
        if state == before:
            return nearest
        before = state
        known = nearest.select(F.col("fork").alias("end"), "levels", "top")
        further = between.join(known, same((F.col("at"), F.col("end")))).select("fork", (F.col("way") + F.col("levels")).alias("levels"), "top")
        found = direct.unionByName(further)


def nearest_tops(links: DataFrame) -> DataFrame:
    """(company, top, levels) for every company with an owner in ``links`` (company, owner).

    A top is an owner without owners. Of several, the one over the fewest links counts, and
    of these the smallest key. Both values are null where every chain runs in circles.
    """
    checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    owners = links.groupBy("company").agg(F.count(F.lit(1)).alias("owners"), F.min("owner").alias("owner")).checkpoint()
    single = owners.filter(F.col("owners") == 1).select("company", F.col("owner").alias("at"), F.lit(1).cast("long").alias("levels"))
    chains = _followed(single)
    forks = owners.filter(F.col("owners") > 1).select(F.col("company").alias("fork"))

    ways = links.join(forks, F.col("company") == F.col("fork"), "left_semi")
    kinds = owners.select(F.col("company").alias("owned"), "owners")
    ends = chains.select(F.col("company").alias("via"), F.col("at").alias("end"), F.col("levels").alias("more"))
    jumps = (
        ways.join(kinds, same((F.col("owner"), F.col("owned"))), "left")
        .join(ends, same((F.col("owner"), F.col("via"))), "left")
        # An owner with a single owner that has no end is part of a circle.
        .filter(F.col("owners").isNull() | (F.col("owners") > 1) | F.col("end").isNotNull())
        .select(F.col("company").alias("fork"), F.coalesce("end", "owner").alias("at"), (1 + F.coalesce("more", F.lit(0))).cast("long").alias("levels"))
        .filter(F.col("fork") != F.col("at"))
        .groupBy("fork", "at").agg(F.min("levels").alias("levels"))
    )
    is_fork = forks.select(F.col("fork").alias("other"))
    top = F.when(F.col("other").isNull(), F.col("at")).alias("top")
    settled = _settled(jumps.join(is_fork, same((F.col("at"), F.col("other"))), "left").select("fork", "at", "levels", top).checkpoint())

    known = settled.select(F.col("fork").alias("known"), F.col("levels").alias("rest"), F.col("top").alias("found"))
    of_chains = (
        chains.join(known, same((F.col("at"), F.col("known"))), "left")
        .join(is_fork, same((F.col("at"), F.col("other"))), "left")
        .filter(F.col("other").isNull() | F.col("known").isNotNull())
        .select("company", F.coalesce("found", "at").alias("top"), (F.col("levels") + F.coalesce("rest", F.lit(0))).alias("levels"))
    )
    reached = of_chains.unionByName(settled.select(F.col("fork").alias("company"), "top", "levels"))
    return owners.select("company").join(reached, "company", "left")


def controlling_companies(leads: DataFrame, partners: DataFrame, companies: DataFrame) -> DataFrame:
    """The nearest top of every lead company, with its levels and its name if it has one.

    A company without owners is its own top, at level 0.
    """
    tops = nearest_tops(owner_links(partners))
    owned = F.col("company").isNotNull()
    found = leads.select("cnpj_basico").distinct().join(tops, F.col("cnpj_basico") == F.col("company"), "left").select(
        "cnpj_basico",
        F.when(owned, F.col("top")).otherwise(F.col("cnpj_basico")).alias("top_cnpj_basico"),
        F.when(owned, F.col("levels")).otherwise(F.lit(0)).cast("long").alias("levels"),
    )
    names = companies.select(F.col("cnpj_basico").alias("named"), F.col("razao_social").alias("top_razao_social")).distinct()
    return found.join(names, same((F.col("top_cnpj_basico"), F.col("named"))), "left").drop("named")
