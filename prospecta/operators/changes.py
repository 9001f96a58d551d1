"""Month-over-month changes: which sites changed status, e-mail or activity between the
previous snapshot and the current one, and which leads came, went or changed sides.

Both months are reduced to one row per site key (copies are identical rows), joined on
the key, and compared null-safely; one output row per changed field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.schemas import SITE_KEY

TRACKED = ("situacao_cadastral", "email", "cnae_principal")


def previous_month(establishments: DataFrame, month: str) -> str | None:
    """Greatest snapshot month before ``month`` (one scalar), or None."""
    return (
        establishments.filter(F.col("competencia") < F.lit(month))
        .agg(F.max("competencia").alias("m")).first()["m"]
    )


def site_changes(establishments: DataFrame, month: str, before: str | None,
                 fields: tuple[str, ...] = TRACKED) -> DataFrame:
    """(site key, field, previous value, current value) for every tracked field that
    differs, null-safely, between month ``before`` and ``month``."""
    cols = list(SITE_KEY) + list(fields)

    def one(m: str | None, suffix: str) -> DataFrame:
        rows = establishments.filter(F.col("competencia") == F.lit(m)).select(*cols).distinct()
        return rows.select(*SITE_KEY, *[F.col(f).alias(f + suffix) for f in fields])

    joined = one(before, "_before").join(one(month, "_now"), list(SITE_KEY), "inner")
    pairs = F.explode(F.array(*[
        F.struct(
            F.lit(f).alias("field"), F.col(f + "_before").alias("previous"), F.col(f + "_now").alias("current"),
        )
        for f in fields
    ])).alias("c")
    return (
        joined.select(*SITE_KEY, pairs)
        .select(*SITE_KEY, "c.field", "c.previous", "c.current")
        .filter(~F.col("previous").eqNullSafe(F.col("current")))
    )


def lead_movement(before: DataFrame, now: DataFrame, sites_now: DataFrame, blacklisted: Column) -> DataFrame:
    """What a month changed for every lead of that month or the one before it.

    ``before`` and ``now`` are the scored leads of both months, and ``sites_now`` has the
    sites of the later month, leads or not. ``movement`` is new, gone, qualified, blacklisted
    or kept; ``status_now`` tells why a lead is gone, and is null if the site itself is.
    """

    def side(leads: DataFrame, name: str, *more: Column) -> DataFrame:
        return leads.select("cnpj", F.col("lead_score").alias(f"score_{name}"), blacklisted.alias(f"out_{name}"), *more)

    # Only the earlier leads can be gone, so only their sites are looked up.
    key = F.concat(*SITE_KEY).alias("cnpj")
    status = sites_now.select(key, F.col("situacao_cadastral").alias("status_now")).join(before.select("cnpj"), "cnpj", "left_semi").distinct()
    known = side(before, "before").join(status, "cnpj", "left")
    new, gone = F.col("out_before").isNull(), F.col("out_now").isNull()
    movement = (
        F.when(new, "new").when(gone, "gone").when(F.col("out_before") & ~F.col("out_now"), "qualified")
        .when(~F.col("out_before") & F.col("out_now"), "blacklisted").otherwise("kept")
    )
    current = side(now, "now", F.col("situacao_cadastral").alias("lead_status"))
    return known.join(current, "cnpj", "full").select(
        "cnpj", movement.alias("movement"), "score_before", "score_now", F.coalesce("lead_status", "status_now").alias("status_now")
    )
