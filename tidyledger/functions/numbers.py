"""Exact decimal arithmetic for ratios, means and percentages.

Spark's decimal ``/`` keeps only six to twelve fractional digits before a
final ``round``, and ``avg`` of a decimal first rounds to six places.  Both
double-round.  The helpers below round a quotient half away from zero in one
step, using only exact decimal ``%``, ``-`` and ``/`` of integral values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyledger.functions.text import col_

_INT = "decimal(38,0)"


def div_half_up(numer: Column | str, denom: Column | str, scale: int = 2, factor: int = 1) -> Column:
    """``factor * numer / denom`` rounded half away from zero to ``scale`` decimals.

    ``numer`` and ``denom`` must be exact numbers with at most two decimals
    (counts or money).  The result is ``decimal(38, scale)``; it is NULL when
    either input is NULL or ``denom`` is 0.
    """
    numer, denom = col_(numer), col_(denom)
    n = (numer.cast("decimal(38,2)") * F.lit(100 * factor * 10**scale)).cast(_INT)
    d = F.nullif((denom.cast("decimal(38,2)") * F.lit(100)).cast(_INT), F.lit(0).cast(_INT))
    an, ad = F.abs(n), F.abs(d)
    rem = an % ad
    whole = ((an - rem) / ad).cast(_INT)
    magnitude = whole + F.when(rem * 2 >= ad, F.lit(1)).otherwise(F.lit(0))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return (signed.cast(f"decimal(38,{scale})") / F.lit(10**scale)).cast(f"decimal(38,{scale})")


def pct(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL for a zero ``whole``."""
    return div_half_up(part, whole, scale=scale, factor=100)


def plain_2dp(c: Column | str) -> Column:
    """A number as plain text with exactly two decimals (``-1234.50``); NULL stays NULL."""
    return col_(c).cast("decimal(38,2)").cast("string")


def to_money(c: Column | str, precision: int = 18) -> Column:
    """Round half away from zero to cents and fit ``decimal(precision, 2)``; NULL on overflow."""
    return F.round(col_(c), 2).try_cast(f"decimal({precision},2)")
