"""Saved SQL queries over the registered views against the jobs they restate."""

from __future__ import annotations

import pytest

from prospecta.operators import reports, segments
from prospecta.plans import sql_views
from prospecta.plans.leads import LeadRun


@pytest.fixture(scope="module")
def views(spark, tiny):
    run = LeadRun(spark, tiny)
    view = sql_views.register_views(spark, run.leads, run.sector_partners)
    return run, view


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lead_view_serves_dates_as_text(views):
    run, view = views
    assert dict(view.dtypes)["data_inicio_atividade"] == "string"
    assert view.count() == run.leads.count()


@pytest.mark.parametrize("name,job", [
    ("top_leads", lambda run: segments.top_leads(run.leads)),
    ("large_established_leads", lambda run: segments.large_established(run.leads)),
    ("newly_founded_leads", lambda run: segments.newly_founded(run.leads)),
    ("contactable_leads", lambda run: segments.contactable(run.leads)),
    ("group_member_leads", lambda run: segments.group_members(run.leads, 3)),
    ("state_ranking", lambda run: reports.state_ranking(run.leads)),
])
def test_saved_queries_match_jobs(spark, views, name, job):
    run, _ = views
    assert rows(sql_views.run_saved(spark, name)) == rows(job(run))


@pytest.mark.parametrize("term", ["holding", "a_b", "%", "\\", "ÇÃO"])
def test_saved_partner_search_matches_job(spark, views, term):
    run, _ = views
    saved = sql_views.run_saved(spark, "search_by_partner_name", nome=term)
    assert rows(saved) == rows(reports.search_by_partner_name(run.leads, run.sector_partners, term))
