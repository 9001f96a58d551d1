"""Companies that the partners of lead companies also own, in the sector or outside it.

A partner is one document with one name, since masked documents alone are shared by
strangers. The partner table covers the whole registry, so only rows of partners that a
lead company has go into the joins that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospecta import config
from prospecta.functions import cnpj_number, looks_like_spe
from prospecta.operators.groups import DOCUMENT_AND_NAME_KEY, MIN_DOCUMENT_LENGTH
from prospecta.operators.joins import same
from prospecta.operators.shared_partners import checkpointed_classes, linked_totals
from prospecta.session import checkpoint_dir


def holdings_of_lead_partners(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """(cnpj_basico, partner) once for every company of each partner that one of
    ``companies`` (cnpj_basico) lists. ``partner`` is the document and the name as JSON."""
    usable = (F.length("cpf_cnpj_socio") >= MIN_DOCUMENT_LENGTH) & F.col("nome_socio").isNotNull()
    held = partners.filter(usable).select("cnpj_basico", F.to_json(F.struct(*DOCUMENT_AND_NAME_KEY)).alias("partner"))
    sought = held.join(companies, "cnpj_basico", "left_semi").select(F.col("partner").alias("sought")).distinct()
    return held.join(sought, same((F.col("partner"), F.col("sought"))), "left_semi").distinct()


def missed_developers(leads: DataFrame, establishments: DataFrame, companies: DataFrame, partners: DataFrame,
                      status: str = config.ACTIVE_STATUS) -> DataFrame:
    """Active sites of project companies that are no leads but share a partner with one, and
    how many different partners they share."""
    known = leads.select("cnpj_basico").distinct()
    shared = (
        holdings_of_lead_partners(partners, known).join(known, "cnpj_basico", "left_anti")
        .groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("shared_partners"))
    )
    projects = companies.filter(looks_like_spe(F.col("razao_social"))).select("cnpj_basico", "razao_social").distinct()
    sites = establishments.filter(F.col("situacao_cadastral") == status).select(
        "cnpj_basico", "cnpj_ordem", "cnpj_dv", "cnae_principal"
    )
    return sites.join(shared.join(projects, "cnpj_basico"), "cnpj_basico").distinct().select(
        cnpj_number(F.col("cnpj_basico"), F.col("cnpj_ordem"), F.col("cnpj_dv")).alias("cnpj"),
        "cnpj_basico", "razao_social", "cnae_principal", "shared_partners",
    )


def partner_track_record(leads: DataFrame, establishments: DataFrame, partners: DataFrame,
                         status: str = config.ACTIVE_STATUS) -> DataFrame:
    """How many other companies the partners of each lead company have: with an active site,
    with closed ones only, and without any site.

    Companies with equal partners are counted together as a class, so a partner of n
    companies does not make n * n pairs.
    """
    checkpoint_dir(leads.sparkSession)
    known = leads.select("cnpj_basico").distinct().checkpoint()
    held = holdings_of_lead_partners(partners, known).withColumnRenamed("partner", "cpf_cnpj_socio")
    held, classes = checkpointed_classes(held)

    state = establishments.join(classes, "cnpj_basico", "left_semi").groupBy(F.col("cnpj_basico").alias("_company")).agg(
        F.max(F.coalesce(F.col("situacao_cadastral") == status, F.lit(False))).alias("open")
    )
    sizes = classes.join(state, F.col("cnpj_basico") == F.col("_company"), "left").groupBy("class_id").agg(
        F.count_if("open").alias("active"), F.count_if(~F.col("open")).alias("inactive"), F.count_if(F.col("open").isNull()).alias("unknown")
    )
    # A lead company is active, and is none of its own other companies.
    totals = linked_totals(classes, held, sizes).withColumn("active", F.col("active") - 1).withColumnRenamed("class_id", "of")
    own = known.join(classes.select("cnpj_basico", "class_id"), "cnpj_basico", "left")
    count = lambda name: F.coalesce(name, F.lit(0))
    return own.join(totals, same((F.col("class_id"), F.col("of"))), "left").select(
        "cnpj_basico", (count("active") + count("inactive") + count("unknown")).alias("other_companies"),
        *(count(name).alias(name) for name in ("active", "inactive", "unknown")),
    )
