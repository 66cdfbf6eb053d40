"""Default rule tables of the sales-preparation workload.

Every operator takes its rules as a parameter; these are the defaults.  They
are kept as plain Python literals so that callers can copy and amend them, and
they are turned into Spark literal maps or ``CASE`` chains (never joins), so a
lookup stays inside whole-stage codegen and cannot multiply rows.
"""

from __future__ import annotations

from decimal import Decimal

# Leading amount symbol -> ISO currency code.
CURRENCY_SYMBOLS: dict[str, str] = {"$": "USD", "€": "EUR", "£": "GBP", "¥": "JPY"}

# Fixed USD value of one unit of each currency; any other code converts at 1.
FIXED_USD_RATES: dict[str, Decimal] = {
    "USD": Decimal("1"),
    "EUR": Decimal("1.08"),
    "GBP": Decimal("1.26"),
    "JPY": Decimal("0.0067"),
    "CAD": Decimal("0.74"),
}

# Standard country names and their accepted spellings (trimmed, upper-cased).
# Each standard name also matches its own upper-cased form.
COUNTRY_NAMES: dict[str, list[str]] = {
    "United States": ["USA", "US", "U.S.", "U.S.A.", "UNITED STATES OF AMERICA", "AMERICA"],
    "United Kingdom": ["UK", "ENGLAND", "SCOTLAND"],
    "Canada": ["CA"],
    "Germany": ["DE", "DEUTSCHLAND"],
    "France": ["FR"],
    "Spain": ["ES", "ESPANA"],
    "Italy": ["IT"],
    "Netherlands": ["NL"],
    "Belgium": ["BE", "BELGIQUE"],
    "Australia": ["AU", "AUS"],
    "Japan": ["JP"],
    "South Korea": ["KR"],
    "India": ["IN"],
    "Mexico": ["MX", "MÉXICO"],
}


def country_aliases(names: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Flatten ``names`` into an upper-cased alias -> standard name mapping."""
    names = COUNTRY_NAMES if names is None else names
    out: dict[str, str] = {}
    for standard, spellings in names.items():
        for key in [standard.upper(), *spellings]:
            if key in out and out[key] != standard:
                raise ValueError(f"alias {key!r} maps to both {out[key]!r} and {standard!r}")
            out[key] = standard
    return out


# Category used for a missing value, and case-insensitive category merges.
MISSING_CATEGORY = "Uncategorized"
CATEGORY_ALIASES: dict[str, str] = {"HOME": "Home & Garden", "TOYS & GAMES": "Toys"}

# Web-mail domains that are often received without their ".com".
BARE_MAIL_DOMAINS: list[str] = ["gmail", "yahoo", "hotmail", "outlook"]

# Raw email spellings that mean "no email" (besides NULL).
MISSING_EMAIL_TOKENS: list[str] = ["", "NULL"]

# Accepted quantity range; anything else is reset to the default.
QUANTITY_MIN, QUANTITY_MAX, QUANTITY_DEFAULT = 1, 100, 1

# Transaction size bands on the USD unit amount: (upper bound exclusive, label).
SIZE_BANDS: list[tuple[Decimal | None, str]] = [
    (Decimal("50"), "Small"),
    (Decimal("250"), "Medium"),
    (Decimal("1000"), "Large"),
    (None, "Enterprise"),
]

# Region of each standard country name; anything else is "Other".
REGIONS: dict[str, list[str]] = {
    "North America": ["United States", "Canada", "Mexico"],
    "Europe": ["United Kingdom", "Germany", "France", "Spain", "Italy", "Netherlands", "Belgium"],
    "Asia": ["Japan", "South Korea", "India"],
    "Oceania": ["Australia"],
}
OTHER_REGION = "Other"

# Customer segments on distinct transactions: (lowest count inclusive, label).
SEGMENTS: list[tuple[int, str]] = [
    (7, "Frequent"),
    (4, "Regular"),
    (2, "Occasional"),
    (1, "One-time"),
]

# Validation defaults.
DATE_RANGE = ("2024-01-01", "2024-12-31")
AMOUNT_CEILING = Decimal("100000")
COUNTRY_CARDINALITY_LIMIT = 20
OUTLIER_SIGMAS = 3

# Raw-value shape labels used by the profiling reports.
DATE_SHAPES: list[tuple[str, str]] = [
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/DD/YYYY"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "DD-MM-YYYY"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "YYYY/MM/DD"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "YYYY-MM-DD"),
]
OTHER_DATE_SHAPE = "OTHER"

# Raw quantity values treated as sentinels by the profiling report.
QUANTITY_SENTINELS: list[str] = ["0", "-1", "-2", "-5", "999", "99999"]
