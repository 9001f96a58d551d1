"""Searches, pages, cards and exports that read the stored lead table alone."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from prospecta import config, sinks
from prospecta.operators import contacts, reports, segments, views
from prospecta.plans import exports, stored_leads
from prospecta.plans.leads import LeadRun
from prospecta.sources import extracts


@pytest.fixture(scope="module")
def stored(spark, small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stored") / "leads")
    sinks.write_leads(LeadRun(spark, small).leads, path)
    return path, extracts.read_leads(spark, path)


def _excluded(r, min_capital=50_000):
    young = r["idade_anos"] is not None and r["idade_anos"] < 0.5 and r["capital_social"] < 500_000
    return r["capital_social"] < min_capital or young or not (r["tem_email_valido"] or r["tem_telefone_valido"])


def _named(r, term):
    return term in (r["razao_social"] or "").upper() or term in (r["nome_fantasia"] or "").upper()


def _best(rows):
    return sorted(rows, key=lambda r: (-r["lead_score"], r["cnpj"]))


@pytest.mark.parametrize("term", ["", "a"])
def test_search_comes_before_the_segment(stored, term):
    path, leads = stored
    view = stored_leads.lead_view(leads, "top_100", name=term)
    good = [r for r in leads.collect() if not _excluded(r) and _named(r, term.upper())]
    assert good
    assert sorted(view.collect(), key=repr) == sorted(_best(good)[:100], key=repr)
    assert view.inputFiles() and all(path in f for f in view.inputFiles())


def test_unknown_segment_is_an_error(stored):
    with pytest.raises(ValueError):
        stored_leads.lead_view(stored[1], "top_10")


def test_card_reads_the_stored_table(stored):
    path, leads = stored
    rows = leads.collect()
    best = _best([r for r in rows if not _excluded(r)])[0]["cnpj"]
    card = stored_leads.lead_card(leads, best)
    assert [r["cnpj"] for r in card.collect()] == [best]
    assert all(path in f for f in card.inputFiles())
    bad = next(r["cnpj"] for r in rows if _excluded(r))
    assert stored_leads.lead_card(leads, bad).count() == 0


def test_pages_and_exports_of_a_searched_segment(spark, stored, scratch_dir):
    view = stored_leads.lead_view(stored[1], "base_completa", name="a")
    exports.write_view(view, scratch_dir, n=None, dedup=False)
    good = _best([r for r in stored[1].collect() if not _excluded(r) and _named(r, "A")])
    written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch_dir}/slice")
    assert [r["cnpj"] for r in written.collect()] == [r["cnpj"] for r in good]
    phone = lambda r: "".join(c for c in (r["ddd1"] or "") + (r["telefone1"] or "") if c.isdigit())
    phones = list(dict.fromkeys(phone(r) for r in good if 8 <= len(phone(r)) <= 11))
    assert [r["value"] for r in spark.read.text(f"{scratch_dir}/phones").collect()] == phones
    page = stored_leads.view_page(view, 1, 10).orderBy("position").collect()
    assert [r["position"] for r in page] == list(range(1, len(page) + 1)) and len(page) == 10


def test_configured_thresholds_decide_who_is_excluded(stored):
    rules = config.BlacklistRules(min_capital=2_000_000.0)
    rows = stored[1].collect()
    good = {r["cnpj"] for r in rows if not _excluded(r, 2_000_000)}
    assert good < {r["cnpj"] for r in rows if not _excluded(r)}
    assert {r["cnpj"] for r in segments.qualified(stored[1], rules).collect()} == good
    assert {r["cnpj"] for r in stored_leads.lead_view(stored[1], "base_completa", rules=rules).collect()} == good


def test_large_segment_is_written_by_several_tasks_in_order(spark, stored, scratch_dir):
    members = segments.segment_membership(stored[1]).select("segment", "position", "cnpj")
    sinks.write_segments(members, ["cnpj"], segments.SEGMENT_NAMES, scratch_dir)
    folder = os.path.join(scratch_dir, "segment=base_completa")
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    assert len(files) > 1
    positions = [r["position"] for f in files for r in spark.read.parquet(os.path.join(folder, f)).collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_all_views_are_exported_from_the_stored_table_alone(spark, stored, scratch_dir):
    path, leads = stored
    out = os.path.join(scratch_dir, "views")
    # The folder of the raw tables does not exist, so nothing can be read from it.
    rows = exports.export_lead_views(spark, "/nowhere", name="a", n=40, stored=path, out=out).collect()
    found = leads.filter(reports.matches_search("a", "")).checkpoint()
    by_view = {name: sorted((r for r in rows if r["view"] == name), key=lambda r: r["position"]) for name in views.VIEW_NAMES}
    assert all([r["position"] for r in view] == list(range(1, len(view) + 1)) for view in by_view.values())

    # Each view equals the list of the same purpose, cut to 40 leads and then to one for each phone.
    single = {
        "recem": segments.newly_founded(found), "grandes": segments.large_established(found), "contataveis": segments.contactable(found),
        "grupos": segments.group_members(found, 2), "uf_sp": segments.state_leads(found, "SP"), "base": segments.qualified(found),
        "top_100": segments.top_leads(found), "lista_negra": segments.blacklist(found, "explore"),
    }
    phones = {r["cnpj"]: r["telefone"] for r in contacts.contact_phone(found).collect()}
    for name, view in single.items():
        order = [r["cnpj"] for r in view.orderBy("position").limit(40).collect()]
        first = {phones[c]: c for c in reversed(order)}
        expected = [c for c in order if phones[c] and first[phones[c]] == c] + [c for c in order if not phones[c]]
        assert [r["cnpj"] for r in by_view[name]] == expected, name
        listed = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out}/leads/view={name}") if expected else None
        if listed:
            assert sorted(r["cnpj"] for r in listed.collect()) == sorted(expected)
            leading = exports.LEADING_COLUMNS.get(name, [])
            assert listed.columns[: len(leading)] == leading and len(listed.columns) == 15 + len(set(leading) - set(reports.LIST_PRESET))
            called = [r["value"] for r in spark.read.text(f"{out}/phones/view={name}").collect()]
            assert sorted(called) == sorted(phones[c] for c in expected if phones[c])
            assert spark.read.option("header", True).option("multiLine", True).csv(f"{out}/contacts/view={name}").count() == len(expected)
    mails = [r["value"] for r in spark.read.text(f"{out}/emails/view=contataveis").collect()]
    assert mails and len(mails) == len(set(mails)) and all("@" in m for m in mails)


@pytest.mark.parametrize("dedup", [False, True])
def test_files_of_all_views_are_in_order_and_come_from_one_read_of_the_leads(spark, stored, scratch_dir, monkeypatch, dedup):
    monkeypatch.setattr(exports, "FILE_LEADS", 50)
    read = spark.sparkContext.accumulator(0)

    def counted(value):
        read.add(1)
        return value

    leads = stored[1].checkpoint()
    members = views.lead_views(leads, dedup=dedup).checkpoint()
    exports.write_views(members, leads.withColumn("lead_score_motivos", F.udf(counted)("lead_score_motivos")), scratch_dir, dedup)
    assert read.value == leads.count()

    def written(kind, view):
        folder = os.path.join(scratch_dir, kind, f"view={view}")
        for name in sorted(f for f in os.listdir(folder) if f.startswith("part")):
            with open(os.path.join(folder, name), newline="", encoding="utf-8") as file:
                yield from csv.DictReader(file) if kind in ("leads", "contacts") else file.read().splitlines()

    rows = sorted(members.collect(), key=lambda r: r["position"])
    for view in {r["view"] for r in rows}:
        order = [(r["cnpj"], r["telefone"]) for r in rows if r["view"] == view]
        assert [r["cnpj"] for r in written("leads", view)] == [c for c, _ in order]
        first = {phone: c for c, phone in reversed(order) if phone}
        called = [(c, phone) for c, phone in order if first.get(phone) == c]
        assert [r["cnpj"] for r in written("contacts", view)] == [c for c, _ in called] + [c for c, phone in order if not phone]
        if called:
            assert list(written("phones", view)) == [phone for _, phone in called]
