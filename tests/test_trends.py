"""Follow-up reports on small made-up rows, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tidyledger.operators import validation
from tidyledger.operators.cleaning import CLEANED_SCHEMA
from tidyledger.operators.reports import approx_amount_quantiles, approx_daily_unique_customers, segment_category_mix

D = dt.date


def cleaned(spark, rows):
    """rows: (transaction_id, customer_id, email, amount, date, category, inferred); other fields fixed."""
    full = [
        (t, c, e, "P1", 1, None if a is None else Decimal(a), "USD", d, "Germany", "PayPal", k, i, "N")
        for t, c, e, a, d, k, i in rows
    ]
    return spark.createDataFrame(full, CLEANED_SCHEMA)


RATES = "currency string, rate_date date, usd_rate decimal(18,8), published_at timestamp, source string"


def rates(spark, rows):
    return spark.createDataFrame([(c, d, r and Decimal(r), dt.datetime(2024, 1, 31), "made up") for c, d, r in rows], RATES)


def test_segment_counts_orders_over_all_categories(spark):
    rows = [(f"a{n}", "a", "x", "2", None, "k" if n else "other", "N") for n in range(3)] + [("b", "b", "x", "1", None, "k", "N")]
    got = {tuple(r)[1:] for r in segment_category_mix(cleaned(spark, rows)).collect()}
    assert got == {("k", 1, 2, Decimal("4.00")), ("other", 1, 1, Decimal("2.00")), ("k", 1, 1, Decimal("1.00"))}


def test_approximate_reports_are_exact_on_few_rows(spark):
    table = cleaned(spark, [(str(n), f"c{n % 2}", "x", str(n), D(2024, 1, 1), "k", "N") for n in range(1, 5)])
    quantiles = approx_amount_quantiles(table).collect()
    assert [tuple(r) for r in quantiles] == [("k", 4, Decimal("1.00"), Decimal("2.00"), Decimal("3.00"), Decimal("4.00"))]
    assert [tuple(r) for r in approx_daily_unique_customers(table).collect()] == [(D(2024, 1, 1), 4, 2)]


def test_failing_suite(spark):
    # Made-up rows: a repeated id, a missing customer, a malformed address and a negative amount.
    table = cleaned(spark, [("1", "a", "a@x.io", "5", None, "k", "N"), ("1", None, "a", "-5", None, "k", "N")])
    results = validation.validation_suite(table)
    assert [r.issue_count for r in results.orderBy("test_order").collect()] == [1, 1, 1, 1, 0]
    assert validation.validation_score(results).first()[0] == "Overall Validation Score: 20.0% (1/5 tests passed)"
