"""Rebuilding the leads of a month, or of every month, from the archives in the landing folder.

Outputs live under ``<out>/outputs/competencia=<month>/``; only that month's folder is
rewritten, so other months are neither read nor changed. A rerun skips landed archives
(see :mod:`prospecta.plans.ingest`) and rewrites identical outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta import config, sinks
from prospecta.operators import reports, segments
from prospecta.plans import ingest
from prospecta.plans.leads import LeadRun
from prospecta.session import scratch_path
from prospecta.sources import landing
from prospecta.sources.registry import snapshot

SUMMARY_COLUMNS = ("competencia", "leads", "partners", "qualified", "blacklisted", "groups")
HISTORY = "history"
CALENDAR_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def month_leads(spark: SparkSession, out: str, month: str, cfg: config.LeadConfig) -> tuple[DataFrame, DataFrame]:
    """Store the extracts and leads of a landed month; returns the leads and a row of counts."""
    tables = [ingest.read_landed(spark, out, table, month) for table in ("establishments", "companies", "partners")]
    run = LeadRun(spark, None, cfg, snap=snapshot(*tables, month))
    leads = run.store(f"{out}/outputs/competencia={month}")
    blacklisted = segments.is_blacklisted(cfg.blacklist)
    partners, groups = run.shared_partners.count(), run.group_labels.count()
    counts = leads.agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(~blacklisted).alias("qualified"),
        F.count_if(blacklisted).alias("blacklisted"),
    ).withColumns({"competencia": F.lit(month), "partners": F.lit(partners).cast("long"), "groups": F.lit(groups).cast("long")})
    return leads, counts.select(*SUMMARY_COLUMNS)


def refresh(spark: SparkSession, files: DataFrame, out: str, cfg: config.LeadConfig | None = None) -> DataFrame:
    """Run the whole newest month under ``out``, segments included, and return its one-row summary."""
    cfg = cfg or config.LeadConfig()
    month, _ = ingest.ingest_month(spark, files, out)
    leads, counts = month_leads(spark, out, month, cfg)
    # Only keys and sort values are sorted and numbered; the columns to show join them last.
    places = segments.segment_membership(leads, cfg.blacklist, ["cnpj", "motivo_exclusao"])
    members = places.join(leads.select(*reports.REPORT_PRESET), "cnpj")
    display = [*reports.REPORT_PRESET, "motivo_exclusao"]
    sinks.write_segments(members, display, segments.SEGMENT_NAMES, f"{out}/outputs/competencia={month}/segments")
    return counts


def monthly_refresh(spark: SparkSession, root: str, out: str | None = None,
                    as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Refresh the newest month of ``<root>/landing_files.parquet`` into ``out``
    (default: a new folder under the checkpoint folder)."""
    out = out or scratch_path(spark, "refresh")
    return refresh(spark, ingest.read_landing(spark, root), out, config.LeadConfig(as_of=as_of))


def months_listed(files: DataFrame) -> dict[str, str]:
    """Every calendar month with a selected archive, and a checksum of what is listed for it."""
    listed = landing.selected_archives(files.drop("content")).filter(F.col("month").rlike(CALENDAR_MONTH))
    archive = F.to_json(F.struct("path", "length", "modification_time"))
    state = listed.groupBy("month").agg(F.sha2(F.to_json(F.sort_array(F.collect_list(archive))), 256).alias("state"))
    return {r["month"]: r["state"] for r in state.orderBy("month").collect()}


def backfill(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Land and rebuild every month of the listing, each from its own rows alone and as of the
    first day of the month after it; returns one row of counts per month.

    Months are finished one after the other, so a run that was stopped goes on where it was,
    and only months whose archives have changed since are built again.
    """
    months = months_listed(files)
    if not months:
        raise ValueError("the landing folder holds no registry archive in a month folder")
    for month, state in months.items():
        folder = f"{out}/{HISTORY}/competencia={month}"
        done = ingest.read_if_there(spark, folder)
        if done is not None and done.first()["state"] == state:
            continue
        ingest.ingest_month(spark, files, out, month)
        as_of = (dt.date.fromisoformat(f"{month}-01") + dt.timedelta(days=31)).replace(day=1)
        _, counts = month_leads(spark, out, month, config.LeadConfig(as_of=as_of))
        counts.drop("competencia").withColumn("state", F.lit(state)).coalesce(1).write.mode("overwrite").parquet(folder)
    columns = "competencia string, " + ", ".join(f"{c} long" for c in SUMMARY_COLUMNS[1:])
    rows = spark.read.schema(columns).parquet(f"{out}/{HISTORY}")
    return rows.filter(F.col("competencia").isin(list(months))).select(*SUMMARY_COLUMNS)


def backfill_registry_months(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The history of leads, partners and groups over every month of
    ``<root>/landing_files.parquet``, built in ``out`` (default: a new folder under the
    checkpoint folder)."""
    return backfill(spark, ingest.read_landing(spark, root), out or scratch_path(spark, "backfill"))
