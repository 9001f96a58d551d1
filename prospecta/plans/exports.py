"""File exports of a month's leads: the export slice, the contact list and the dialer
and mailing files. Each writes in view order; range partitioning keeps files ordered."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta import sinks
from prospecta.operators import contacts, reports, views
from prospecta.plans.leads import LeadRun, qualify_leads
from prospecta.session import scratch_path
from prospecta.sources.extracts import read_leads


def export_slice_table(run: LeadRun, n: int | None = 100, dedup: bool = True) -> DataFrame:
    """The slice's leads with the 15-column list preset, in slice order."""
    chosen = contacts.export_slice(run.scored, n, dedup).select("cnpj", "position")
    rows = run.leads.join(chosen, "cnpj", "inner")
    return reports.display_columns(rows, "list", ["position"]).orderBy("position")


def write_export_slice(spark: SparkSession, root: str, path: str, n: int | None = 100, dedup: bool = True) -> None:
    """Header CSV of the first ``n`` leads (then one per phone) with the list preset."""
    sinks.write_csv(export_slice_table(LeadRun(spark, root), n, dedup).drop("position"), path)


def write_contact_list(spark: SparkSession, root: str, path: str) -> None:
    """Header CSV of the sales contact list, in list order."""
    rows = contacts.contact_list(LeadRun(spark, root).scored)
    sinks.write_csv(rows.orderBy("position").drop("position"), path)


def write_view(view: DataFrame, folder: str, n: int | None = 100, dedup: bool = True) -> None:
    """All four exports of a view of stored leads, each in its own folder under ``folder``:
    ``slice``, ``contacts``, ``phones`` and ``emails``."""
    chosen = contacts.export_slice(view, n, dedup).select("cnpj", "position")
    rows = reports.display_columns(view.join(chosen, "cnpj"), "list", ["position"])
    sinks.write_csv(rows.orderBy("position").drop("position"), f"{folder}/slice")
    sinks.write_csv(contacts.contact_list(view).orderBy("position").drop("position"), f"{folder}/contacts")
    sinks.write_lines(contacts.phone_list(view), "telefone", f"{folder}/phones")
    sinks.write_lines(contacts.email_list(view), "email", f"{folder}/emails")


def write_phone_list(spark: SparkSession, root: str, path: str) -> None:
    """Dialer file: one distinct phone per line, in score order."""
    sinks.write_lines(contacts.phone_list(LeadRun(spark, root).scored), "telefone", path)


def write_email_list(spark: SparkSession, root: str, path: str) -> None:
    """Mailing file: one distinct valid e-mail per line, in score order."""
    sinks.write_lines(contacts.email_list(LeadRun(spark, root).scored), "email", path)


def exported_count(spark: SparkSession, path: str) -> int:
    """Rows of an exported header CSV; quoted line breaks stay inside their row."""
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()


#: What some views show before the columns of the list preset.
LEADING_COLUMNS = {"grupos": ["nome_grupo_economico", "qtd_empresas_grupo"], "lista_negra": ["motivo_exclusao"]}


#: Leads of a view in one file.
FILE_LEADS = 100_000


def _in_files(members: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` in view order, ``FILE_LEADS`` of one view in each partition. The positions of
    ``members`` tell where a row belongs, so no sample of the joined rows is needed."""
    sizes = members.groupBy("view").agg(F.max("position").alias("size")).orderBy("view").collect()
    first, files = F.lit(0), 0
    for r in sizes:
        first = F.when(F.col("view") == r["view"], files).otherwise(first)
        files += -(-r["size"] // FILE_LEADS)
    place = first + F.floor((F.col("position") - 1) / FILE_LEADS)
    return rows.repartitionById(max(files, 1), place.cast("int")).sortWithinPartitions("view", "position")


def write_views(members: DataFrame, leads: DataFrame, folder: str, dedup: bool = False) -> None:
    """Files of all views under ``folder``, in view order: ``leads`` (a header CSV for each view
    with the list preset), ``contacts``, ``phones`` and ``emails``, each in a ``view=<name>``
    folder. ``members`` are the rows of :func:`~prospecta.operators.views.lead_views`, made with
    the same ``dedup``: then phones occur once in a view and leads without one come last.

    The leads are joined and put in order once, and all files are written from these rows.
    """
    leading = [c for columns in LEADING_COLUMNS.values() for c in columns if c != "motivo_exclusao"]
    used = dict.fromkeys([*reports.LIST_PRESET, *contacts.CONTACT_COLUMNS, *leading, "ddd1", "tem_email_valido"])
    joined = members.select("view", "position", "cnpj", "motivo_exclusao").join(leads.select(*(c for c in used if c in leads.columns)), "cnpj")
    rows = _in_files(members, joined).persist(StorageLevel.DISK_ONLY)

    def ordered(view_rows: DataFrame, *first: Column) -> DataFrame:
        order = ["view", *first, "position"]
        return view_rows.repartitionByRange(*order).sortWithinPartitions(*order)

    try:
        plain = ~F.col("view").isin(list(LEADING_COLUMNS))
        lists = [(plain, [])] + [(F.col("view") == name, columns) for name, columns in LEADING_COLUMNS.items()]
        for chosen, columns in lists:
            shown = reports.display_columns(rows, "list", columns).columns
            sinks.write_csv(rows.filter(chosen).select("view", *shown), f"{folder}/leads", "append", ["view"])
        listed = contacts.with_contact_phone(rows).withColumn("email", F.coalesce("email", F.lit("")))
        phoneless = F.col("telefone") == ""
        called = listed.filter(~phoneless)
        if not dedup:
            called = contacts.first_in_view(listed, "telefone")
            listed = ordered(called.unionByName(listed.filter(phoneless)), phoneless)
            called = ordered(called)
        sinks.write_csv(listed.select("view", *contacts.CONTACT_COLUMNS), f"{folder}/contacts", "append", ["view"])
        called.select("view", "telefone").write.partitionBy("view").text(f"{folder}/phones")
        valid = rows.filter(F.col("tem_email_valido") & (F.col("email") != ""))
        mailed = ordered(valid.groupBy("view", "email").agg(F.min("position").alias("position")))
        mailed.select("view", "email").write.partitionBy("view").text(f"{folder}/emails")
    finally:
        rows.unpersist()


def export_lead_views(
    spark: SparkSession, root: str, name: str = "", cnpj: str = "", n: int | None = None, dedup: bool = True,
    stored: str | None = None, out: str | None = None,
) -> DataFrame:
    """Export every sales view of the leads that match the search terms; returns their rows.

    The leads are read from the table in ``stored``; without it, the lead table of ``root`` is
    built and stored first. Files go to ``out`` (default: a new folder under the checkpoint
    folder).
    """
    leads = read_leads(spark, stored) if stored else qualify_leads(spark, root)
    found = leads.filter(reports.matches_search(name, cnpj))
    members = views.lead_views(found, n, dedup).checkpoint()
    write_views(members, found, out or scratch_path(spark, "views"), dedup)
    return members
