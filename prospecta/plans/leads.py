"""Lead jobs over a folder of registry tables.

Each public function takes ``(spark, root)`` plus optional parameters and returns one
DataFrame. ``root`` holds ``establishments.parquet``, ``companies.parquet`` and
``partners.parquet``. The jobs share one :class:`LeadRun`, which builds each stage once:
current snapshot -> sector sites -> extract -> scored leads -> enriched leads.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta import config, sinks
from prospecta.operators import (
    changes, contact_reach, contacts, data_problems, enrich, extract, features, groups, ownership, related_companies, reports, sectors,
    segments, shared_partners, site_history,
)
from prospecta.operators.ordering import by_score, top_k
from prospecta.session import scratch_path
from prospecta.sources import extracts
from prospecta.sources.registry import Snapshot, latest_month, read_snapshot, read_table


class LeadRun:
    """The stages of one month's lead build, each created on first use."""

    def __init__(self, spark: SparkSession, root: str | None, cfg: config.LeadConfig | None = None,
                 month: str | None = None, snap: Snapshot | None = None):
        self.spark = spark
        self.cfg = cfg or config.LeadConfig()
        self.snap = snap if snap is not None else read_snapshot(spark, root, month)

    @property
    def month(self) -> str:
        return self.snap.month

    @cached_property
    def sites(self) -> DataFrame:
        return extract.sector_sites(self.snap.establishments, self.cfg.sector_code, self.cfg.active_status)

    @cached_property
    def extract(self) -> DataFrame:
        return extract.sector_extract(self.sites, self.snap.companies)

    @cached_property
    def sector_partners(self) -> DataFrame:
        return extract.sector_partners(self.snap.partners, self.sites)

    @cached_property
    def scored(self) -> DataFrame:
        """Extract rows with row-level features and the score (no partner or group data)."""
        return enrich.scored_leads(self.extract, self.cfg)

    @cached_property
    def shared_extract(self) -> DataFrame:
        """The extract checkpointed once for the enrichment, which reads it four times
        (graph input, company statistics, row features, state percentile)."""
        return self.extract.checkpoint(eager=True)

    @cached_property
    def shared_partners(self) -> DataFrame:
        """The sector partners checkpointed once for the enrichment (graph input and
        partner statistics)."""
        return self.sector_partners.checkpoint(eager=True)

    @cached_property
    def company_tables(self):
        return enrich.company_features(self.shared_extract, self.shared_partners)

    @cached_property
    def leads_plan(self) -> DataFrame:
        """The enriched 45-column lead table as a plan."""
        return enrich.qualify(self.shared_extract, self.shared_partners, self.cfg, self.company_tables[0])

    @cached_property
    def leads(self) -> DataFrame:
        """The enriched lead table, checkpointed once because most reports and every
        segment read it."""
        return self.leads_plan.checkpoint(eager=True)

    @cached_property
    def grouped(self) -> DataFrame:
        """Scored rows with the name and size of their corporate group, without the other
        company values and the percentile of the whole lead table."""
        per_company = groups.company_groups(self.groups, self.group_labels)
        return groups.with_groups(enrich.scored_leads(self.shared_extract, self.cfg), per_company)

    def store(self, out: str) -> DataFrame:
        """Write the sector extract and its partners as CSV and, from these files, the lead
        table as Parquet, each replacing an earlier one in ``out``; returns the lead table.

        The extracts take the place of checkpoints, so nothing is computed twice for them.
        """
        sinks.write_csv(self.extract, f"{out}/extract")
        sinks.write_csv(self.sector_partners, f"{out}/partners")
        self.shared_extract = extracts.read_extract(self.spark, f"{out}/extract")
        self.shared_partners = extracts.read_sector_partners(self.spark, f"{out}/partners")
        sinks.write_leads(self.leads_plan, f"{out}/leads")
        return extracts.read_leads(self.spark, f"{out}/leads")

    @cached_property
    def incidence(self) -> DataFrame:
        return groups.partner_incidence(self.sector_partners, self.extract)

    @cached_property
    def groups(self) -> DataFrame:
        return self.company_tables[1]

    @cached_property
    def group_labels(self) -> DataFrame:
        return self.company_tables[2]


# -- extraction ---------------------------------------------------------------------


def sector_establishments(spark, root, code=config.SECTOR_CODE, status=config.ACTIVE_STATUS) -> DataFrame:
    """Active sites of the target activity in the current month."""
    run = LeadRun(spark, root)
    return extract.sector_establishments(run.snap.establishments, code, status)


def sector_extract(spark, root) -> DataFrame:
    """Selected sites joined to their companies: the 23 extract columns."""
    return LeadRun(spark, root).extract


def sector_partners(spark, root) -> DataFrame:
    """Distinct partners of every company with a selected site."""
    return LeadRun(spark, root).sector_partners


def company_capital(spark, root) -> DataFrame:
    """Each current company's capital text parsed to a number."""
    return extract.company_capital(LeadRun(spark, root).snap.companies)


# -- features -----------------------------------------------------------------------


def lead_age(spark, root, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Parsed start date and age in years on ``as_of``."""
    df = features.with_age(LeadRun(spark, root).extract, as_of)
    return df.select("cnpj", "data_inicio_atividade", "idade_anos")


def age_and_capital_buckets(spark, root) -> DataFrame:
    """Age band and capital band of every lead."""
    return LeadRun(spark, root).scored.select(
        "cnpj", "idade_anos", "capital_social", "bucket_idade", "bucket_capital"
    )


def region_and_top_state(spark, root) -> DataFrame:
    """Macro-region and top real-estate state flag of every lead."""
    return LeadRun(spark, root).scored.select("cnpj", "uf", "regiao", "uf_top_imobiliario")


def looks_like_spe(spark, root) -> DataFrame:
    """Whether each lead's legal name suggests a special-purpose company."""
    return LeadRun(spark, root).scored.select("cnpj", "razao_social", "parece_spe")


def contact_signals(spark, root) -> DataFrame:
    """E-mail and phone validity, domain, corporate-domain flag and contact score."""
    return LeadRun(spark, root).scored.select(
        "cnpj", "tem_email_valido", "tem_telefone_valido", "email_dominio",
        "email_dominio_proprio", "score_contato",
    )


def company_footprint(spark, root) -> DataFrame:
    """Extracted sites and distinct states of each lead's company."""
    return features.company_footprint(LeadRun(spark, root).extract)


def partner_stats(spark, root) -> DataFrame:
    """Partner count and legal-entity flag of each lead's company."""
    run = LeadRun(spark, root)
    leads = features.with_partner_stats(run.extract.select("cnpj", "cnpj_basico"), run.sector_partners)
    return leads.select("cnpj", "cnpj_basico", "qtd_socios", "tem_socio_pj")


def capital_percentile_by_state(spark, root) -> DataFrame:
    """Exact mean-rank percentile of each lead's capital within its state."""
    leads = features.with_filled_capital(LeadRun(spark, root).extract)
    return features.with_capital_percentile(leads).select(
        "cnpj", "uf", "capital_social", "percentil_capital_uf"
    )


def approx_capital_percentile_by_state(spark, root) -> DataFrame:
    """Sketch-based percentile of each lead's capital within its state (error <= 0.01)."""
    leads = features.with_filled_capital(LeadRun(spark, root).extract)
    return features.approx_capital_percentile(leads).select(
        "cnpj", "uf", "capital_social", "percentil_capital_uf"
    )


def lead_score(spark, root) -> DataFrame:
    """The 0-100 lead score of every lead."""
    return LeadRun(spark, root).scored.select("cnpj", "lead_score")


def score_explanation(spark, root) -> DataFrame:
    """The text of each lead's positive signals."""
    return LeadRun(spark, root).scored.select("cnpj", "lead_score_motivos")


def company_rollup(spark, root) -> DataFrame:
    """Legal name and greatest capital of each lead company."""
    return features.company_rollup(LeadRun(spark, root).extract)


def qualify_leads(spark, root, as_of=config.DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The enriched lead table (45 columns), blacklisted leads included, as stored in ``out``
    with the extracts that it was made from (default: a new folder under the checkpoint folder)."""
    return LeadRun(spark, root, config.LeadConfig(as_of=as_of)).store(out or scratch_path(spark, "leads"))


# -- groups ---------------------------------------------------------------------------


def partner_incidence(spark, root) -> DataFrame:
    """Distinct (document, company) pairs of lead companies with a usable document."""
    return LeadRun(spark, root).incidence


def corporate_groups(spark, root) -> DataFrame:
    """Companies in corporate groups with their group id (smallest member)."""
    return LeadRun(spark, root).groups


def corporate_group_labels(spark, root) -> DataFrame:
    """Size, leader, number and name of every corporate group."""
    return LeadRun(spark, root).group_labels


def leads_with_groups(spark, root) -> DataFrame:
    """Group name and size attached to every lead."""
    run = LeadRun(spark, root)
    per_company = groups.company_groups(run.groups, run.group_labels)
    return groups.with_groups(run.extract.select("cnpj", "cnpj_basico"), per_company).select(
        "cnpj", "cnpj_basico", "nome_grupo_economico", "qtd_empresas_grupo"
    )


def corporate_groups_by_document_and_name(spark, root) -> DataFrame:
    """Corporate groups where partners match on document and name together."""
    run = LeadRun(spark, root)
    incidence = groups.partner_incidence(run.sector_partners, run.extract, groups.DOCUMENT_AND_NAME_KEY)
    return groups.corporate_groups(incidence, groups.DOCUMENT_AND_NAME_KEY)


def shared_partner_pairs(spark, root) -> DataFrame:
    """Every pair of lead companies that share a partner document."""
    return shared_partners.company_pairs(LeadRun(spark, root).incidence)


def shared_partner_classes(spark, root) -> DataFrame:
    """Lead companies by equal partners, with how many companies each shares a partner."""
    return shared_partners.company_links(LeadRun(spark, root).incidence)


def controlling_companies(spark, root) -> DataFrame:
    """The company at the top of each lead company's chain of corporate owners."""
    run = LeadRun(spark, root)
    return ownership.controlling_companies(run.extract, run.snap.partners, run.snap.companies)


def partner_portfolio(spark, root) -> DataFrame:
    """Number of sector companies per partner document."""
    return reports.partner_portfolio(LeadRun(spark, root).sector_partners)


def partner_roster(spark, root) -> DataFrame:
    """Partners of every lead company with their other sector companies."""
    run = LeadRun(spark, root)
    return reports.partner_roster(run.shared_partners, run.extract)


def group_siblings(spark, root, cnpj: str | None = None) -> DataFrame:
    """Other leads of one lead's corporate group, largest capital first.

    Without ``cnpj`` the best-scored lead that belongs to a group is used.
    """
    columns = ["cnpj", "razao_social", "uf", "capital_social", "lead_score", "nome_grupo_economico"]
    leads = LeadRun(spark, root).grouped.select(*columns).checkpoint()
    if cnpj is None:
        first = top_k(leads.filter(F.col("nome_grupo_economico").isNotNull()), by_score(), 1).first()
        cnpj = first["cnpj"] if first else ""
    return reports.group_siblings(leads, cnpj)


def search_by_partner_name(spark, root, nome: str = "holding") -> DataFrame:
    """Best-scored leads having a partner whose name contains ``nome``."""
    run = LeadRun(spark, root)
    return reports.search_by_partner_name(run.scored, run.sector_partners, nome)


# -- segments -------------------------------------------------------------------------


def blacklist_with_reasons(spark, root, profile: str = "report", cfg: config.LeadConfig | None = None) -> DataFrame:
    """Excluded leads with every rule that excluded them."""
    run = LeadRun(spark, root, cfg)
    return segments.blacklist(run.scored, profile, run.cfg.blacklist)


def compare_blacklist_settings(
    spark, root, settings: Sequence[config.BlacklistSetting] = config.BLACKLIST_SETTINGS
) -> DataFrame:
    """What other exclusion thresholds would do to the leads."""
    return segments.compare_settings(LeadRun(spark, root).scored, settings)


def qualified_leads(spark, root, cfg: config.LeadConfig | None = None) -> DataFrame:
    """Leads fit for selling, best score first."""
    run = LeadRun(spark, root, cfg)
    return segments.qualified(run.scored, run.cfg.blacklist)


def run_summary(spark, root) -> DataFrame:
    """Headline counts of the month: leads, companies, partners, qualified, groups."""
    run = LeadRun(spark, root)
    return reports.run_summary(
        run.month, enrich.scored_leads(run.shared_extract, run.cfg), run.shared_partners, run.group_labels,
        segments.is_blacklisted(run.cfg.blacklist),
    )


def top_leads(spark, root, k: int = 100) -> DataFrame:
    """The k best-scored leads with contact and explanation."""
    return segments.top_leads(LeadRun(spark, root).scored, k)


def newly_founded_leads(spark, root) -> DataFrame:
    """Young leads with capital above 500k, largest capital first."""
    return segments.newly_founded(LeadRun(spark, root).scored)


def large_established_leads(spark, root) -> DataFrame:
    """Large, long-established head offices, largest capital first."""
    return segments.large_established(LeadRun(spark, root).scored)


def contactable_leads(spark, root, min_score: float = 60.0) -> DataFrame:
    """Well-scored leads with a valid e-mail and a valid phone."""
    return segments.contactable(LeadRun(spark, root).scored, min_score)


def contactable_by_signals(spark, root) -> DataFrame:
    """Qualified leads scoring 60+ with two or more contact signals."""
    return segments.contactable_by_signals(LeadRun(spark, root).scored)


def group_member_leads(spark, root, min_size: int = 3) -> DataFrame:
    """Leads of corporate groups with at least ``min_size`` companies."""
    return segments.group_members(LeadRun(spark, root).leads, min_size)


def state_leads(spark, root, uf: str = "SP") -> DataFrame:
    """Qualified leads of one state, best score first."""
    return segments.state_leads(LeadRun(spark, root).scored, uf)


def segment_membership(spark, root, cfg: config.LeadConfig | None = None) -> DataFrame:
    """The twelve report segments, one row per (segment, lead)."""
    run = LeadRun(spark, root, cfg)
    rows = segments.segment_membership(run.leads, run.cfg.blacklist, ["cnpj", "lead_score", "motivo_exclusao"])
    return rows.select("segment", "cnpj", "position", "lead_score", "motivo_exclusao")


# -- contacts ---------------------------------------------------------------------------


def contact_phone(spark, root) -> DataFrame:
    """Dialable phone, +55 form and messaging link of every lead."""
    return contacts.contact_phone(LeadRun(spark, root).extract)


def lead_contact_reach(spark, root) -> DataFrame:
    """How many companies of the whole registry use each lead's phone and e-mail."""
    run = LeadRun(spark, root)
    return contact_reach.lead_contact_reach(run.extract, run.snap.establishments)


def dedup_by_phone(spark, root) -> DataFrame:
    """One lead per phone in score order, phoneless leads last."""
    return contacts.dedup_by_phone(LeadRun(spark, root).scored)


def _segment_view(run: LeadRun, segment: str | None) -> DataFrame:
    if segment is None:
        return run.scored
    members = segments.segment_rows(run.leads, run.cfg.blacklist).filter(F.col("segment") == F.lit(segment))
    return run.scored.join(members.select("cnpj"), "cnpj", "left_semi")


def contact_list(spark, root, segment: str | None = None) -> DataFrame:
    """Sales contact list of all leads or of one segment."""
    return contacts.contact_list(_segment_view(LeadRun(spark, root), segment))


def export_slice(spark, root, n: int | None = 100, dedup: bool = True) -> DataFrame:
    """First ``n`` leads of the score view, then one per phone."""
    return contacts.export_slice(LeadRun(spark, root).scored, n, dedup)


def phone_list(spark, root) -> DataFrame:
    """Distinct dialable phones in score order."""
    return contacts.phone_list(LeadRun(spark, root).scored)


def email_list(spark, root) -> DataFrame:
    """Distinct valid e-mails in score order."""
    return contacts.email_list(LeadRun(spark, root).scored)


# -- reports ------------------------------------------------------------------------------


def money_labels(spark, root) -> DataFrame:
    """Capital display texts of every lead."""
    return reports.money_labels(features.with_filled_capital(LeadRun(spark, root).extract))


def research_links(spark, root) -> DataFrame:
    """Web, profile and news search links of every lead."""
    return reports.research_links(LeadRun(spark, root).extract)


def partner_profile_links(spark, root) -> DataFrame:
    """Profile search link of every named partner of every lead company."""
    run = LeadRun(spark, root)
    return reports.partner_profile_links(run.sector_partners, run.extract)


def rank_leads(spark, root, by: str = "lead_score") -> DataFrame:
    """Every lead ranked by one measure of the enriched table. Only the number of sites
    needs a shuffle before the ranking, and none needs the corporate groups."""
    run = LeadRun(spark, root)
    leads = run.scored
    if by not in leads.columns:
        leads = leads.select("cnpj").join(features.company_footprint(run.extract).drop("cnpj_basico"), "cnpj")
    return reports.rank_leads(leads, by)


def leads_page(spark, root, page: int = 1, size: int = 100) -> DataFrame:
    """One page of the phone-deduplicated score view, with the page count."""
    view = contacts.export_slice(LeadRun(spark, root).scored, None, True)
    return reports.page(view, page, size).select("cnpj", "lead_score", "position", "pages")


def lead_detail(spark, root, cnpj: str | None = None) -> DataFrame:
    """Detail card of one of the top 1000 qualified leads (default: the best one)."""
    run = LeadRun(spark, root)
    shortlist = top_k(segments.qualified_rows(run.scored).select("cnpj", "lead_score"), by_score(), 1000)
    if cnpj is None:
        first = shortlist.filter(F.col("position") == 1).first()
        cnpj = first["cnpj"] if first else ""
    return reports.lead_detail(run.grouped, shortlist, cnpj)


def select_leads_by_key(spark, root, keys: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Full enriched rows of a set of leads.

    Without ``keys``, the keys are every selected site of the month as stored: repeated
    rows repeat a key, and sites without a company row give keys the lead table lacks.
    """
    run = LeadRun(spark, root)
    if keys is None:
        sites = run.snap.establishments.filter(
            extract.sector_filter(run.cfg.sector_code, run.cfg.active_status)
        )
        keys = sites.select(F.concat("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("cnpj"))
    return reports.select_by_key(run.leads_plan, keys)


def segment_kpis(spark, root, segment: str | None = None) -> DataFrame:
    """Count, mean score and capital of all leads or of one segment."""
    return reports.segment_kpis(_segment_view(LeadRun(spark, root), segment))


def facet_counts(spark, root) -> DataFrame:
    """Lead and partner counts by every browsing facet."""
    run = LeadRun(spark, root)
    return reports.facet_counts(run.scored, run.sector_partners)


def state_ranking(spark, root) -> DataFrame:
    """States ranked by the total capital of their leads."""
    return reports.state_ranking(LeadRun(spark, root).scored)


def display_columns(spark, root, preset: str = "report", extra=()) -> DataFrame:
    """Enriched leads projected onto a column preset."""
    return reports.display_columns(LeadRun(spark, root).leads_plan, preset, extra)


def lead_search(spark, root, name: str = "", cnpj: str = "") -> DataFrame:
    """Leads by part of the legal or trade name and part of the number."""
    return reports.lead_search(LeadRun(spark, root).scored, name, cnpj)


def filter_leads(spark, root, **criteria) -> DataFrame:
    """Enriched leads meeting every given criterion (none: all leads)."""
    return reports.filter_leads(LeadRun(spark, root).leads_plan, **criteria)


def sql_views_of_leads(spark, root) -> DataFrame:
    """Register the lead and partner views with their saved queries; returns the lead view."""
    from prospecta.plans import sql_views

    run = LeadRun(spark, root)
    return sql_views.register_views(spark, run.leads, run.sector_partners)


def group_summary(spark, root) -> DataFrame:
    """One row per corporate group: label, sites, states, total capital, best score."""
    run = LeadRun(spark, root)
    return groups.group_summary(run.groups, run.group_labels, run.scored, ~segments.is_blacklisted(run.cfg.blacklist))


def site_changes(spark, root) -> DataFrame:
    """Sites whose status, e-mail or activity changed since the previous snapshot."""
    table = read_table(spark, root, "establishments")
    month = latest_month(table)
    return changes.site_changes(table, month, changes.previous_month(table, month))


def monthly_lead_movement(spark, root, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Leads that are new, gone, newly qualified or newly blacklisted since the month before."""
    cfg = config.LeadConfig(as_of=as_of)
    run = LeadRun(spark, root, cfg)
    earlier = changes.previous_month(read_table(spark, root, "establishments"), run.month)
    before = LeadRun(spark, root, cfg, earlier).scored if earlier else run.scored.filter(F.lit(False))
    return changes.lead_movement(before, run.scored, run.snap.establishments, segments.is_blacklisted(cfg.blacklist))


def lead_data_problems(spark, root) -> DataFrame:
    """Stored values to correct, as they cost selected sites their place or points."""
    run = LeadRun(spark, root)
    sites = extract.sector_sites(
        run.snap.establishments, run.cfg.sector_code, run.cfg.active_status, data_problems.CHECKED_SITE_COLUMNS
    )
    return data_problems.lead_data_problems(sites, run.snap.companies)


def sector_overview(spark, root, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """All activity codes compared as lead markets."""
    snap = read_snapshot(spark, root)
    return sectors.sector_overview(snap.establishments, snap.companies, config.LeadConfig(as_of=as_of))


def missed_developers(spark, root) -> DataFrame:
    """Active project companies outside the extract that partners of lead companies own."""
    run = LeadRun(spark, root)
    return related_companies.missed_developers(run.extract, run.snap.establishments, run.snap.companies, run.snap.partners)


def partner_track_record(spark, root) -> DataFrame:
    """How many other companies each lead company's partners have, and how many are active."""
    run = LeadRun(spark, root)
    return related_companies.partner_track_record(run.extract, run.snap.establishments, run.snap.partners)


def sector_openings_and_closures(spark, root) -> DataFrame:
    """Sites of the sector that opened, closed and stayed, by state and month."""
    run = LeadRun(spark, root)
    codes = extract.code_filter(run.cfg.sector_code)
    columns = (*extract.SITE_KEY, "uf", "situacao_cadastral", "data_inicio_atividade", "data_situacao_cadastral")
    sites = run.snap.establishments.filter(codes).select(*columns).distinct()
    return site_history.openings_and_closures(sites, run.month, run.cfg.active_status)


def partner_hubs(spark, root) -> DataFrame:
    """Partner documents ranked by the number of sector companies listing them."""
    return reports.partner_hubs(LeadRun(spark, root).sector_partners)
