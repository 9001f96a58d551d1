"""Contact lists: dialable phones, phone de-duplication, dialer and mailing files.

De-duplication picks, for each phone, its first row in the view order with a grouped
minimum (partial aggregation), not a window per phone: a phone shared by thousands of
branches of one company then costs one aggregate row instead of a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospecta import config
from prospecta.functions import dial_number
from prospecta.operators.ordering import by_score, top_k, with_position
from prospecta.session import checkpoint_dir


def with_contact_phone(leads: DataFrame) -> DataFrame:
    """Add telefone (8-11 digits of area code + phone, else ''), its +55 form and a
    messaging link."""
    phone = F.col("telefone")
    has = phone != F.lit("")
    return (
        leads.withColumn("telefone", dial_number(F.col("ddd1"), F.col("telefone1")))
        .withColumn("telefone_e164", F.when(has, F.concat(F.lit("+55"), phone)).otherwise(F.lit("")))
        .withColumn(
            "whatsapp_url",
            F.when(has, F.concat(F.lit("https://wa.me/55"), phone)).otherwise(F.lit("")),
        )
    )


def contact_phone(leads: DataFrame) -> DataFrame:
    return with_contact_phone(leads).select("cnpj", "telefone", "telefone_e164", "whatsapp_url")


def _first_per_phone(rows: DataFrame) -> DataFrame:
    """Keep the best row (highest score, then smallest cnpj) of every non-empty phone and
    all phoneless rows. The rows are stored first, so pass only the columns in use."""
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    phoned = rows.filter(F.col("telefone") != F.lit(""))
    winners = phoned.groupBy("telefone").agg(
        F.min(F.struct((-F.col("lead_score")).alias("s"), F.col("cnpj").alias("c"))).alias("w")
    ).select(F.col("w.c").alias("cnpj"))
    kept = phoned.join(winners, "cnpj", "left_semi")
    phoneless = rows.filter(F.col("telefone") == F.lit(""))
    return phoneless.unionByName(kept)


def first_in_view(rows: DataFrame, value: str) -> DataFrame:
    """Of the rows of each view with the same ``value``, not '', the first by position."""
    given = rows.filter(F.col(value) != F.lit(""))
    first = given.groupBy("view", value).agg(F.min("position").alias("position")).drop(value)
    return given.join(first, ["view", "position"], "left_semi")


def phone_view_order():
    """Phone rows first, then phoneless rows; each by score descending, cnpj ascending."""
    return [(F.col("telefone") == F.lit("")).asc()] + by_score()


def dedup_by_phone(leads: DataFrame, columns=("cnpj", "telefone", "lead_score")) -> DataFrame:
    """One lead per phone in view order, then every phoneless lead, with positions."""
    rows = with_contact_phone(leads).select(*columns)
    return with_position(_first_per_phone(rows), phone_view_order())


CONTACT_COLUMNS = (
    "razao_social", "cnpj", "telefone", "telefone_e164", "whatsapp_url", "email", "uf",
    "municipio", "capital_social", "lead_score",
)


def contact_list(leads: DataFrame) -> DataFrame:
    """Sales contact list: one row per phone (best score), phoneless rows last."""
    rows = with_contact_phone(leads).withColumn("email", F.coalesce(F.col("email"), F.lit("")))
    return with_position(_first_per_phone(rows.select(*CONTACT_COLUMNS)), phone_view_order())


def export_slice(leads: DataFrame, n: int | None = 100, dedup: bool = True) -> DataFrame:
    """The first ``n`` leads of the score view (all when ``n`` is None), then, with
    ``dedup``, one row per phone with phoneless rows last; positions renumbered."""
    rows = with_contact_phone(leads).select("cnpj", "telefone", "lead_score")
    if n is not None:
        rows = top_k(rows, by_score(), n).drop("position")
    if dedup:
        return with_position(_first_per_phone(rows), phone_view_order())
    return with_position(rows, by_score())


def phone_list(leads: DataFrame) -> DataFrame:
    """Distinct non-empty phones in first-seen order of the score view."""
    rows = with_contact_phone(leads).filter(F.col("telefone") != F.lit(""))
    first = rows.groupBy("telefone").agg(
        F.min(F.struct((-F.col("lead_score")).alias("s"), F.col("cnpj").alias("c"))).alias("f")
    )
    return with_position(first, [F.col("f").asc()]).select("telefone", "position")


def email_list(leads: DataFrame) -> DataFrame:
    """Distinct valid e-mails (tested as stored, then trimmed; case kept) in first-seen
    order of the score view."""
    rows = leads.filter(F.col("email").rlike(config.EMAIL_PATTERN)).withColumn(
        "email", F.regexp_replace(F.col("email"), r"^\s+|\s+$", "")
    )
    first = rows.groupBy("email").agg(
        F.min(F.struct((-F.col("lead_score")).alias("s"), F.col("cnpj").alias("c"))).alias("f")
    )
    return with_position(first, [F.col("f").asc()]).select("email", "position")
