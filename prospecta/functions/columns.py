"""Scalar column expressions of the lead pipeline.

Each function takes and returns ``pyspark.sql.Column`` objects, so the work stays in
Spark's generated code. Rounding follows "halves to even on the exact double", the rule
of the report this data feeds; ``format_number`` does that for text.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from prospecta import config

__all__ = [
    "round_half_even", "plain_decimals", "cnpj_number", "parse_capital", "site_kind",
    "parse_start_date", "age_years", "banded", "age_band", "capital_band", "region",
    "in_states", "looks_like_spe", "valid_email", "valid_phone", "email_domain",
    "own_domain", "dial_number", "form_encode", "money_whole", "money_cents",
    "label_millions", "label_billions", "ascii_upper", "like_pattern",
]

# Legal-name hints of a special-purpose company: the word SPE, EMPREENDIMENTO, or a
# roman-numeral suffix (I, II, III..., IV, IVV, VI, VII, VIII) after whitespace.
_WORD = r"[\p{L}\p{N}_]"
SPE_PATTERN = (
    r"(?iu)"
    rf"(?<!{_WORD})SPE(?!{_WORD})"
    r"|EMPREENDIMENTO"
    r"|\p{IsWhite_Space}III"
    rf"|\p{{IsWhite_Space}}(?:I|II|IV|IVV|VI|VII|VIII)(?!{_WORD})"
)


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` places, halves to even on the scaled value."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def plain_decimals(col: Column, digits: int) -> Column:
    """Fixed-point text with ``digits`` decimals, halves to even, no digit grouping."""
    return F.regexp_replace(F.format_number(col, digits), ",", "")


def cnpj_number(basico: Column, ordem: Column, dv: Column) -> Column:
    """Full 14-digit company number; null when any part is null."""
    return F.concat(basico, ordem, dv)


def parse_capital(text: Column) -> Column:
    """Decimal-comma capital text to double; null when not a plain decimal number."""
    dotted = F.regexp_replace(text, ",", ".")
    return F.when(dotted.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?\z"), dotted.try_cast("double"))


def site_kind(code: Column) -> Column:
    """Registry site code: '1' head office (MATRIZ), '2' branch (FILIAL), else null."""
    return F.when(code == "1", F.lit("MATRIZ")).when(code == "2", F.lit("FILIAL"))


def parse_start_date(text: Column) -> Column:
    """``yyyyMMdd`` text to a date; anything but 8 digits forming a real date is null."""
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def age_years(start: Column, as_of: _dt.date) -> Column:
    """Age in years on ``as_of``: days / 365.25, one decimal, halves to even."""
    days = F.datediff(F.lit(as_of), start).cast("double")
    return round_half_even(days / F.lit(365.25), 1)


def banded(value: Column, bands: Iterable[tuple[float, float, str]]) -> Column:
    """Label of the right-closed band (low, high] holding ``value``; null outside all bands."""
    expr = None
    for low, high, label in bands:
        cond = (value > F.lit(low)) & (value <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_band(age: Column) -> Column:
    return banded(age, config.AGE_BANDS)


def capital_band(capital: Column) -> Column:
    return banded(capital, config.CAPITAL_BANDS)


def region(uf: Column, regions: dict[str, str] | None = None) -> Column:
    """Macro-region of a state code; unknown, 'EX' and null give 'Outro'."""
    regions = regions or config.REGION_BY_STATE
    pairs = []
    for state, name in regions.items():
        pairs += [F.lit(state), F.lit(name)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), uf), F.lit(config.OTHER_REGION))


def in_states(uf: Column, states: Iterable[str]) -> Column:
    """True when ``uf`` is one of ``states`` (exact text); false for null."""
    return F.coalesce(uf.isin(list(states)), F.lit(False))


def looks_like_spe(name: Column) -> Column:
    """Legal name suggests a special-purpose project company; null name is false."""
    return F.coalesce(name.rlike(SPE_PATTERN), F.lit(False))


def valid_email(email: Column) -> Column:
    """E-mail matches the address pattern as stored (no trimming); null is false."""
    return F.coalesce(email.rlike(config.EMAIL_PATTERN), F.lit(False))


def valid_phone(phone: Column) -> Column:
    """Phone alone is 8 to 11 digits and nothing else; null is false."""
    return F.coalesce(phone.rlike(config.PHONE_PATTERN), F.lit(False))


def email_domain(email: Column) -> Column:
    """Lower-cased text after the last '@' (the whole text without one); '' for null."""
    return F.coalesce(F.substring_index(F.lower(email), "@", -1), F.lit(""))


def own_domain(email_ok: Column, domain: Column, free: Iterable[str] | None = None) -> Column:
    """Valid address on a domain that is not a free mail provider."""
    free = list(free or config.FREE_MAIL_DOMAINS)
    return email_ok & ~domain.isin(free)


def dial_number(ddd: Column, phone: Column) -> Column:
    """Digits of area code + phone when they are 8 to 11 long, else ''."""
    digits = F.regexp_replace(
        F.concat(F.coalesce(ddd, F.lit("")), F.coalesce(phone, F.lit(""))), "[^0-9]", ""
    )
    return F.when(F.length(digits).between(8, 11), digits).otherwise(F.lit(""))


def form_encode(text: Column) -> Column:
    """Encode text as an HTML form value: UTF-8, space as '+', only A-Z a-z 0-9 _ . - ~ kept."""
    encoded = F.url_encode(text)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def money_whole(value: Column) -> Column:
    """'R$ 1,234,568': whole reais with thousands separators, halves to even."""
    return F.concat(F.lit("R$ "), F.format_number(value, 0))


def money_cents(value: Column) -> Column:
    """'R$ 1,234,567.50': two decimals with thousands separators."""
    return F.concat(F.lit("R$ "), F.format_number(value, 2))


def label_millions(value: Column, digits: int = 1) -> Column:
    return F.concat(F.lit("R$ "), plain_decimals(value / F.lit(1e6), digits), F.lit("M"))


def label_billions(value: Column, digits: int = 2) -> Column:
    return F.concat(F.lit("R$ "), plain_decimals(value / F.lit(1e9), digits), F.lit("B"))


def ascii_upper(text: Column) -> Column:
    """Upper-case ASCII letters only; accented letters stay as they are."""
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def like_pattern(term: str) -> str:
    """SQL LIKE pattern '%term%' where '%' and '_' in the term stay wildcards.

    The backslash is Spark's escape character, so a literal backslash is doubled.
    """
    return "%" + term.replace("\\", "\\\\") + "%"
