"""String helpers built only from native Spark expressions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
# A zero-width split point after every character that is not a letter or digit.
_AFTER_NON_ALNUM = r"(?<=[^\p{L}\p{N}])"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove outer white space, not only the blanks that a plain ``trim`` removes."""
    return F.trim(col_(c), F.lit(WHITE_SPACE))


def is_missing(c: Column | str, tokens: Iterable[str] = ("",)) -> Column:
    """True when the value is NULL or exactly one of ``tokens``; never NULL."""
    c = col_(c)
    tokens = list(tokens)
    cond = c.isNull()
    if tokens:
        cond = cond | c.isin(*tokens)
    return F.coalesce(cond, F.lit(False))


def is_blank(c: Column | str, tokens: Iterable[str] = ("NULL",)) -> Column:
    """True when NULL, empty, only white space, or exactly one of ``tokens``."""
    c = col_(c)
    return F.coalesce(c.isNull() | (trim_space(c) == "") | c.isin(*list(tokens)), F.lit(False))


def title_case(c: Column | str) -> Column:
    """Upper-case a letter at the start or after a non-alphanumeric character.

    All other letters are lower-cased, so ``guinea-bissau`` becomes
    ``Guinea-Bissau`` and ``côte d'ivoire`` becomes ``Côte D'Ivoire``.  Spark's
    ``initcap`` only starts words after spaces.
    """
    pieces = F.split(col_(c), _AFTER_NON_ALNUM, -1)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(p.substr(F.lit(1), F.lit(1))), F.lower(p.substr(F.lit(2), F.length(p)))),
    )
    return F.array_join(cased, "")


def matches_email_shape(c: Column | str) -> Column:
    """SQL ``LIKE '%@%.%'``: an '@' with a '.' somewhere after it; NULL stays NULL.

    A dot after any '@' is also after the first one, so two string searches
    decide it without a regular expression.
    """
    c = col_(c)
    at = F.instr(c, "@")
    return (at > 0) & (F.locate(".", F.substr(c, at + 1)) > 0)


def sorted_distinct_list(c: Column | str, sep: str = ", ") -> Column:
    """Aggregate: distinct non-NULL values in code-point order joined by ``sep``; NULL if none."""
    values = F.array_sort(F.collect_set(col_(c)))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour (0-23) of a timestamp, whatever the session time zone."""
    return F.floor(F.pmod(F.unix_seconds(col_(ts)), F.lit(86400)) / 3600).cast("int")


def utc_timestamp_literal(moment) -> Column:
    """A timestamp literal for a ``datetime`` taken as UTC, independent of the session time zone."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(aware.timestamp()) * 1_000_000 + aware.microsecond))
