"""Openings and closures of a sector's sites, month by month and state by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospecta import config
from prospecta.functions import parse_start_date


def openings_and_closures(sites: DataFrame, month: str, status: str = config.ACTIVE_STATUS) -> DataFrame:
    """One row per state and month, from the state's first opening to ``month`` (YYYY-MM).

    ``sites`` has each site once, of any status. One that is not active closed on the date of
    its status. Sites without a start date are left out, as are closed ones whose closing
    date is missing or before the start. Sites are summed up by state and month first, so
    the running totals only see one row for each.
    """
    opened, closed = parse_start_date(F.col("data_inicio_atividade")), parse_start_date(F.col("data_situacao_cadastral"))
    active = F.col("situacao_cadastral").eqNullSafe(status)
    dated = sites.select("uf", opened.alias("start"), F.when(~active, closed).alias("end"), active.alias("active"))
    events = F.array(
        F.struct(F.trunc("start", "month").alias("first"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.trunc("end", "month").alias("first"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    last = F.to_date(F.lit(f"{month}-01"))
    counted = (
        dated.filter(F.col("start").isNotNull() & (F.col("active") | (F.col("end") >= F.col("start"))))
        .select("uf", F.inline(events)).filter(F.col("first") <= last)
        .groupBy("uf", "first").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    # Months without events: each row also stands for the quiet months up to the next one.
    by_state = Window.partitionBy("uf").orderBy("first")
    following = F.coalesce(F.add_months(F.lead("first").over(by_state), -1), last)
    months = F.explode(F.sequence("first", "until", F.expr("interval 1 month")))
    full = counted.withColumn("until", following).withColumn("at", months)
    event = F.col("at") == F.col("first")
    full = full.select("uf", "at", *(F.when(event, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("opened", "closed")))
    in_order = Window.partitionBy("uf").orderBy("at")
    total = full.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(in_order))
    year_ago = F.lag("open_at_end", 12).over(in_order)
    growth = F.when(year_ago != 0, F.col("open_at_end") / year_ago - 1)
    return total.select("uf", F.date_format("at", "yyyy-MM").alias("month"), "opened", "closed", "open_at_end", growth.alias("growth"))
