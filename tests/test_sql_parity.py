"""Every lead job against its DuckDB SQL statement over the same tables."""

from __future__ import annotations

import pytest

from prospecta.plans import exports, leads, leads_sql
from tests.frames import diff, duckdb_rows

JOBS = sorted(n[: -len("_SQL")].lower() for n in dir(leads_sql) if n.endswith("_SQL"))

# Jobs also checked on the dirty copy of the tables (nulls, repeats, repeated keys).
CORE = (
    "sector_extract", "sector_partners", "qualify_leads", "blacklist_with_reasons",
    "segment_membership", "contact_list", "email_list", "corporate_groups",
    "corporate_group_labels", "capital_percentile_by_state", "state_ranking", "facet_counts",
    "shared_partner_pairs", "shared_partner_classes", "controlling_companies", "lead_contact_reach", "partner_roster",
    "compare_blacklist_settings", "monthly_lead_movement", "lead_data_problems", "sector_overview",
    "export_lead_views", "missed_developers", "partner_track_record", "sector_openings_and_closures",
)


def check(spark, folder: str, name: str) -> None:
    df = getattr(leads, name, None) or getattr(exports, name)
    df = df(spark, folder)
    cols, rows = duckdb_rows(getattr(leads_sql, name.upper() + "_SQL"), folder)
    assert df.columns == cols
    report = diff([tuple(r) for r in df.collect()], rows)
    assert report == "", f"{name} differs from its SQL:\n{report}"


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_tiny_tables(spark, tiny, name):
    check(spark, tiny, name)


@pytest.mark.parametrize("name", CORE)
def test_matches_sql_on_dirty_tables(spark, odd, name):
    check(spark, odd, name)
