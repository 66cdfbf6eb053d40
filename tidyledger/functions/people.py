"""Email, quantity, country, category and region rules as column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyledger import rules
from tidyledger.functions.text import col_, is_missing, title_case, trim_space


# ---------------------------------------------------------------- emails
def email_is_missing(email: Column | str, tokens: Iterable[str] | None = None) -> Column:
    """NULL, empty or the text ``NULL`` (never NULL itself)."""
    return is_missing(email, rules.MISSING_EMAIL_TOKENS if tokens is None else tokens)


def clean_email(
    email: Column | str,
    customer_id: Column | str,
    bare_domains: Iterable[str] | None = None,
    tokens: Iterable[str] | None = None,
) -> Column:
    """Impute a missing email from the customer id, else repair a malformed one.

    A missing email becomes ``customer_<id>@inferred.com`` (the id as received).
    Otherwise the first rule wins, case-sensitively and untrimmed: a bare web-mail
    domain gets ``.com``; a trailing ``@`` gets ``domain.com``; an ``@`` with no
    dot after it gets ``.com``; anything else is lower-cased.
    """
    email, customer_id = col_(email), col_(customer_id)
    domains = list(rules.BARE_MAIL_DOMAINS if bare_domains is None else bare_domains)
    bare = F.lit(False)
    for d in domains:
        bare = bare | email.endswith("@" + d)
    imputed = F.concat(F.lit("customer_"), F.coalesce(customer_id, F.lit("")), F.lit("@inferred.com"))
    at = F.instr(email, "@")
    no_dot_after_at = (at > 0) & ~F.substr(email, at + 1).contains(".")
    return (
        F.when(email_is_missing(email, tokens), imputed)
        .when(bare, F.concat(email, F.lit(".com")))
        .when(email.endswith("@"), F.concat(email, F.lit("domain.com")))
        .when(no_dot_after_at, F.concat(email, F.lit(".com")))
        .otherwise(F.lower(email))
    )


def yes_no(cond: Column) -> Column:
    """``'Y'`` when ``cond`` is true, ``'N'`` when false or NULL."""
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


# ---------------------------------------------------------------- quantities
def parse_whole_number(raw: Column | str) -> Column:
    """A whole number with optional outer white space, sign and leading zeros, as ``int``.

    Decimals, words, empty text and values beyond the 32-bit range are NULL.
    """
    text = trim_space(raw)
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def quantity_in_range(raw: Column | str, lo: int = rules.QUANTITY_MIN, hi: int = rules.QUANTITY_MAX) -> Column:
    """True when the raw quantity reads as a whole number within ``[lo, hi]``; never NULL."""
    return F.coalesce(parse_whole_number(raw).between(lo, hi), F.lit(False))


def clean_quantity(
    raw: Column | str,
    lo: int = rules.QUANTITY_MIN,
    hi: int = rules.QUANTITY_MAX,
    default: int = rules.QUANTITY_DEFAULT,
) -> Column:
    """The readable in-range quantity, else ``default`` (a reset, not a clamp)."""
    return F.when(quantity_in_range(raw, lo, hi), parse_whole_number(raw)).otherwise(F.lit(default))


# ---------------------------------------------------------------- places
def literal_map(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def standardize_country(raw: Column | str, aliases: Mapping[str, str] | None = None) -> Column:
    """Look up the trimmed, upper-cased spelling; on a miss title-case the raw value."""
    raw = col_(raw)
    aliases = rules.country_aliases() if aliases is None else aliases
    found = F.try_element_at(literal_map(aliases), F.upper(trim_space(raw)))
    return F.when(raw.isNotNull(), F.coalesce(found, title_case(raw)))


def standardize_category(
    raw: Column | str,
    aliases: Mapping[str, str] | None = None,
    missing: str = rules.MISSING_CATEGORY,
) -> Column:
    """Fill NULL or empty, merge case-insensitive aliases, keep everything else as received."""
    raw = col_(raw)
    aliases = rules.CATEGORY_ALIASES if aliases is None else aliases
    return F.when(raw.isNull() | (raw == ""), F.lit(missing)).otherwise(
        F.coalesce(F.try_element_at(literal_map(aliases), F.upper(raw)), raw)
    )


def region_of(country: Column | str, regions: Mapping[str, list[str]] | None = None) -> Column:
    """Region of an exact standard country name; anything else, NULL included, is ``Other``."""
    regions = rules.REGIONS if regions is None else regions
    flat = {c: region for region, countries in regions.items() for c in countries}
    return F.coalesce(F.try_element_at(literal_map(flat), col_(country)), F.lit(rules.OTHER_REGION))


def size_band(amount: Column | str, bands=None) -> Column:
    """Band of a USD unit amount by exclusive upper bounds; NULL amount gives NULL."""
    amount = col_(amount)
    bands = rules.SIZE_BANDS if bands is None else bands
    out = None
    for upper, label in bands:
        cond = amount.isNotNull() if upper is None else amount < F.lit(upper)
        out = (F.when if out is None else out.when)(cond, F.lit(label))
    return out


def segment_of(transactions: Column | str, segments=None) -> Column:
    """Customer segment by transaction count; below the lowest band (e.g. 0) gives NULL."""
    transactions = col_(transactions)
    segments = rules.SEGMENTS if segments is None else segments
    out = None
    for lowest, label in sorted(segments, key=lambda s: -s[0]):
        out = (F.when if out is None else out.when)(transactions >= lowest, F.lit(label))
    return out
