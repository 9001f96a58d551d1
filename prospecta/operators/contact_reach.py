"""How many companies of the whole registry use the phone and the e-mail of each lead.

A contact that many companies give is often their accountant's. The registry is far larger
than the leads, so its contacts are dropped at the scan unless a lead has them too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions import dial_number, valid_email
from prospecta.operators.joins import same
from prospecta.session import checkpoint_dir

#: The contacts of the leads are sent to every task up to this number, some 100 MB.
MOST_SENT = 2_000_000


def contact_email() -> Column:
    """The e-mail in small letters, or '' if it is not valid as stored."""
    return F.when(valid_email(F.col("email")), F.lower("email")).otherwise(F.lit(""))


def _contacts(sites: DataFrame) -> DataFrame:
    """(cnpj_basico, kind, contact) for every phone and e-mail that a site gives."""
    given = F.array(
        F.struct(F.lit("phone").alias("kind"), dial_number(F.col("ddd1"), F.col("telefone1")).alias("contact")),
        F.struct(F.lit("email").alias("kind"), contact_email().alias("contact")),
    )
    return sites.select("cnpj_basico", F.inline(given)).filter(F.col("contact") != F.lit(""))


def companies_per_contact(leads: DataFrame, establishments: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """(kind, contact, companies) for the contacts of ``leads``, over all ``establishments``.

    Companies are counted once each, by contact and company first, so a contact that a third
    of all sites give is counted in many tasks.
    """
    checkpoint_dir(leads.sparkSession)
    sought = _contacts(leads).select("kind", "contact").distinct().checkpoint()
    keys = F.broadcast(sought) if sought.count() <= most_sent else sought
    used = _contacts(establishments).join(keys, ["kind", "contact"], "left_semi")
    return used.groupBy("kind", "contact").agg(F.count_distinct("cnpj_basico").alias("companies"))


def lead_contact_reach(leads: DataFrame, establishments: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """The phone and the e-mail of every lead with the companies that use them, its own
    included; 0 for a contact that is missing or not valid."""
    counts = companies_per_contact(leads, establishments, most_sent).checkpoint()
    out = leads.select("cnpj", dial_number(F.col("ddd1"), F.col("telefone1")).alias("telefone"), contact_email().alias("email"))
    for kind, column in (("phone", "telefone"), ("email", "email")):
        own = counts.filter(F.col("kind") == kind).select(F.col("contact").alias(f"_{kind}"), F.col("companies").alias(f"{kind}_companies"))
        out = out.join(own, same((F.col(column), F.col(f"_{kind}"))), "left")
    reach = lambda kind: F.coalesce(f"{kind}_companies", F.lit(0)).alias(f"{kind}_companies")
    return out.select("cnpj", "telefone", reach("phone"), "email", reach("email"))
