"""Business parameters of the lead pipeline, with their default values.

Every operator takes these as arguments; the defaults below describe the
real-estate developer use case (activity code 4110700, active status '02').
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Activity code of real-estate developers and the registry status of an active site.
SECTOR_CODE = "4110700"
ACTIVE_STATUS = "02"

# Reference day for ages, so results do not depend on the wall clock.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)

# Brazilian states (UF) by macro-region.
REGION_BY_STATE = {
    "AC": "Norte", "AP": "Norte", "AM": "Norte", "PA": "Norte", "RO": "Norte",
    "RR": "Norte", "TO": "Norte",
    "AL": "Nordeste", "BA": "Nordeste", "CE": "Nordeste", "MA": "Nordeste",
    "PB": "Nordeste", "PE": "Nordeste", "PI": "Nordeste", "RN": "Nordeste",
    "SE": "Nordeste",
    "DF": "Centro-Oeste", "GO": "Centro-Oeste", "MT": "Centro-Oeste",
    "MS": "Centro-Oeste",
    "ES": "Sudeste", "MG": "Sudeste", "RJ": "Sudeste", "SP": "Sudeste",
    "PR": "Sul", "RS": "Sul", "SC": "Sul",
}
OTHER_REGION = "Outro"

# The five strongest real-estate states, and the states that earn the 5-point bonus.
TOP_REAL_ESTATE_STATES = ("SP", "RJ", "MG", "PR", "SC")
BONUS_STATES = ("SP", "RJ", "MG", "DF", "RS")

# Free e-mail providers: an address on one of these is not a corporate domain.
FREE_MAIL_DOMAINS = (
    "gmail.com", "hotmail.com", "yahoo.com", "yahoo.com.br", "outlook.com",
    "outlook.com.br", "uol.com.br", "bol.com.br", "live.com", "icloud.com",
    "terra.com.br", "ig.com.br", "globo.com",
)

# Validation patterns: e-mail (ASCII letters in any case) and a bare 8-11 digit phone.
# Both are anchored at the very end of the text (\z), so a trailing line break fails.
EMAIL_PATTERN = r"(?i)^[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}\z"
PHONE_PATTERN = r"^[0-9]{8,11}\z"

# Age bands (years) and capital bands (BRL): right-closed intervals (low, high] with labels.
AGE_BANDS = (
    (-1.0, 2.0, "nascente (<2y)"),
    (2.0, 7.0, "crescimento (2-7y)"),
    (7.0, 15.0, "madura (7-15y)"),
    (15.0, 999.0, "consolidada (>15y)"),
)
CAPITAL_BANDS = (
    (-1.0, 100_000.0, "micro (<100k)"),
    (100_000.0, 1_000_000.0, "pequena (100k-1M)"),
    (1_000_000.0, 10_000_000.0, "media (1M-10M)"),
    (10_000_000.0, 1e15, "grande (>10M)"),
)


@dataclass(frozen=True)
class ScoreWeights:
    """Points of each lead-score term; the defaults add up to 100."""

    capital: float = 25.0
    capital_cap: float = 50_000_000.0
    age: float = 15.0
    age_cap: float = 15.0
    head_office: float = 15.0
    valid_email: float = 10.0
    valid_phone: float = 10.0
    corporate_email: float = 10.0
    top_state: float = 10.0
    bonus_state: float = 5.0
    top_states: tuple = TOP_REAL_ESTATE_STATES
    bonus_states: tuple = BONUS_STATES


@dataclass(frozen=True)
class BlacklistRules:
    """Thresholds that exclude a lead from selling."""

    min_capital: float = 50_000.0
    young_age: float = 0.5
    young_min_capital: float = 500_000.0


@dataclass(frozen=True)
class BlacklistSetting:
    """Thresholds to try out. A limit that is None switches its rule off."""

    name: str
    min_capital: float | None = 50_000.0
    young_age: float | None = 0.5
    young_capital: float | None = 500_000.0
    need_contact: bool = True


# The thresholds in use, and each of their rules switched off.
BLACKLIST_SETTINGS = (
    BlacklistSetting("reference"),
    BlacklistSetting("no_min_capital", min_capital=None),
    BlacklistSetting("no_young_rule", young_age=None),
    BlacklistSetting("no_contact_rule", need_contact=False),
)


@dataclass(frozen=True)
class LeadConfig:
    """All parameters of one pipeline run."""

    sector_code: str = SECTOR_CODE
    active_status: str = ACTIVE_STATUS
    as_of: _dt.date = DEFAULT_AS_OF
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    blacklist: BlacklistRules = field(default_factory=BlacklistRules)
