"""Order-date parsing and shape labels as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyledger import rules
from tidyledger.functions.text import col_

_SLASH_MDY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_DASH_DMY = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
_SLASH_YMD = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
_DASH_YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_order_date(raw: Column | str) -> Column:
    """Read a raw order date written in one of the feed's numeric layouts.

    ``nn/nn/yyyy`` is month first unless the first field exceeds 12;
    ``nn-nn-yyyy`` is day first; ``yyyy/nn/nn`` and ``yyyy-nn-nn`` are ISO order.
    The whole untrimmed text must match, with two-digit day and month, and the
    date must exist.  Anything else is NULL.
    """
    return date_from_iso(iso_date_text(raw))


def iso_date_text(raw: Column | str) -> Column:
    """The raw date rearranged as ``yyyy-MM-dd`` text when it has a known layout, else NULL."""
    s = col_(raw)
    first, second, year = F.substring(s, 1, 2), F.substring(s, 4, 2), F.substring(s, 7, 4)
    iso = (
        F.when(s.rlike(_SLASH_MDY) & (first.cast("int") > 12), F.concat_ws("-", year, second, first))
        .when(s.rlike(_SLASH_MDY), F.concat_ws("-", year, first, second))
        .when(s.rlike(_DASH_DMY), F.concat_ws("-", year, second, first))
        .when(
            s.rlike(_SLASH_YMD) | s.rlike(_DASH_YMD),
            F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 6, 2), F.substring(s, 9, 2)),
        )
    )
    return iso


def date_from_iso(iso: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date when that date exists, else NULL."""
    iso = col_(iso)
    # Year 0000 is not a calendar year, although ISO parsing would accept it.
    return F.when(~iso.startswith("0000"), F.try_to_date(iso, "yyyy-MM-dd"))


def date_shape(raw: Column | str) -> Column:
    """Label a raw date by its shape alone (``MM/DD/YYYY`` ... or ``OTHER``)."""
    s = col_(raw)
    out = None
    for pattern, label in rules.DATE_SHAPES:
        out = (F.when if out is None else out.when)(s.rlike(pattern), F.lit(label))
    return out.otherwise(F.lit(rules.OTHER_DATE_SHAPE))
