"""Lookups over a stored lead table, such as the one a monthly refresh writes.

The leads are enriched once a month; searches, pages, cards and exports then read that
table alone. Every job takes the table as ``sources.extracts.read_leads`` returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospecta import config
from prospecta.operators import contacts, reports, segments
from prospecta.operators.ordering import by_score, top_k


def lead_view(
    leads: DataFrame,
    segment: str | None = None,
    name: str = "",
    cnpj: str = "",
    rules: config.BlacklistRules = config.BlacklistRules(),
) -> DataFrame:
    """Full rows of the leads that match the search terms and belong to ``segment``.

    The search comes first, so ``top_100`` holds the 100 best leads among the matches.
    """
    found = leads.filter(reports.matches_search(name, cnpj))
    if segment is None:
        return found
    if segment not in segments.SEGMENT_NAMES:
        raise ValueError(f"unknown segment {segment!r}: use one of {', '.join(segments.SEGMENT_NAMES)}")
    return segments.segment_rows(found, rules).filter(F.col("segment") == segment).select(*leads.columns)


def view_page(view: DataFrame, number: int = 1, size: int = 100) -> DataFrame:
    """One page of a view, one lead per phone, with the page count."""
    rows = reports.page(contacts.export_slice(view, None), number, size)
    return rows.select("cnpj", "lead_score", "position", "pages")


def lead_card(leads: DataFrame, cnpj: str, rules: config.BlacklistRules = config.BlacklistRules()) -> DataFrame:
    """Detail card of one of the 1000 best qualified leads; no row for any other."""
    qualified = segments.qualified_rows(leads, rules).select("cnpj", "lead_score")
    return reports.lead_detail(leads, top_k(qualified, by_score(), 1000), cnpj)
