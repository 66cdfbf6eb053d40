"""Dated currency conversion: each order at the latest published rate on or before its date.

Spark has no as-of join.  Rates are published per business day, so the
as-of lookup is turned into an equi-join: the valid rates are carried forward
onto a dense calendar of (currency, day), whose size is bounded by currencies
times days rather than by the sales volume.  That calendar is broadcast only
after its row count has been checked; beyond the limit it is joined with a
regular shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.functions.numbers import to_money

RATE = "decimal(18,8)"
# Largest dense rate calendar that is broadcast (rows); larger ones are shuffle-joined.
BROADCAST_ROW_LIMIT = 2_000_000


def valid_rates(fx: DataFrame) -> DataFrame:
    """One rate per (currency, rate_date): the non-NULL publication with the latest ``published_at``.

    Revisions and repeated deliveries collapse here; pairs with no non-NULL
    rate are dropped.
    """
    published = fx.where(F.col("usd_rate").isNotNull())
    return published.groupBy("currency", "rate_date").agg(
        F.max_by("usd_rate", "published_at").cast(RATE).alias("usd_rate")
    )


def rate_calendar(rates: DataFrame) -> DataFrame:
    """Every (currency, day) from a currency's first to its last rate date, with the rate in force.

    ``rate_date`` is the latest date on or before the day that has a rate.
    The window is partitioned by currency and spans that currency's days.
    """
    spans = rates.groupBy("currency").agg(F.min("rate_date").alias("_lo"), F.max("rate_date").alias("_hi"))
    days = spans.select("currency", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    joined = days.join(rates, (days["currency"] == rates["currency"]) & (days["day"] == rates["rate_date"]), "left").select(
        days["currency"], "day", "rate_date", "usd_rate"
    )
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "currency",
        "day",
        F.last("rate_date", ignorenulls=True).over(w).alias("rate_date"),
        F.last("usd_rate", ignorenulls=True).over(w).alias("usd_rate"),
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its counted size is at most ``max_rows``, else ``df`` unchanged."""
    return F.broadcast(df) if df.count() <= max_rows else df


def convert_dated(
    lines: DataFrame,
    fx: DataFrame,
    amount: str = "amount_numeric",
    currency: str = "currency_detected",
    day: str = "order_date_clean",
    base: str = "USD",
) -> DataFrame:
    """Add ``rate_date``, ``usd_rate`` and ``amount_usd_dated`` to ``lines``.

    The base currency converts at 1 with ``rate_date`` equal to the order date.
    Other currencies use the calendar lookup; a day after a currency's last
    rate uses that last rate, and a day before its first rate, an unknown code
    or a NULL date gives NULL.
    """
    rates = valid_rates(fx)
    calendar = rate_calendar(rates)
    last_day = rates.groupBy("currency").agg(F.max("rate_date").alias("_last"))
    calendar = broadcast_if_small(
        calendar.join(last_day, "currency").select(
            F.col("currency").alias("_cur"), F.col("day").alias("_day"), "_last",
            F.col("rate_date").alias("_rate_date"), F.col("usd_rate").alias("_usd_rate"),
        )
    )
    last = broadcast_if_small(last_day.select(F.col("currency").alias("_lcur"), F.col("_last").alias("_cap")))
    capped = lines.join(last, lines[currency] == F.col("_lcur"), "left").withColumn(
        "_lookup", F.when(F.col(day) > F.col("_cap"), F.col("_cap")).otherwise(F.col(day))
    )
    looked = capped.join(
        calendar, (F.col(currency) == F.col("_cur")) & (F.col("_lookup") == F.col("_day")), "left"
    )
    is_base = F.col(currency) == base
    rate = F.when(is_base, F.lit(1).cast(RATE)).otherwise(F.col("_usd_rate"))
    return looked.withColumns(
        {
            "rate_date": F.when(is_base, F.col(day)).otherwise(F.col("_rate_date")),
            "usd_rate": rate,
            "amount_usd_dated": to_money(F.col(amount) * rate),
        }
    ).drop("_lcur", "_cap", "_lookup", "_cur", "_day", "_last", "_rate_date", "_usd_rate")
