"""Checks pass and fail as documented; marts on small hand-built cleaned tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidyledger.operators import validation
from tidyledger.operators.cleaning import CLEANED_SCHEMA


def cleaned(spark, rows):
    """rows: (transaction_id, customer_id, amount, order_date); other columns fixed."""
    full = [
        (tid, cid, "a@b.co", "P1", 1, None if a is None else Decimal(a), "USD", d, "Canada", "PayPal", "Books", "N", "N")
        for tid, cid, a, d in rows
    ]
    return spark.createDataFrame(full, CLEANED_SCHEMA)


def test_unique_counts_keys_not_surplus_rows(spark):
    df = cleaned(spark, [("T1", "C", "1", None)] * 3 + [("T2", "C", "1", None)])
    assert validation.check_unique(df).first().issue_count == 1


def test_amount_range_edges(spark):
    df = cleaned(spark, [("T1", "C", "0", None), ("T2", "C", "100000.01", None), ("T3", "C", "0.01", None),
                         ("T4", "C", "100000", None), ("T5", "C", None, None)])
    r = validation.check_amount_range(df).first()
    assert (r.status, r.issue_count) == ("FAILED", 2)


def test_outliers(spark):
    df = cleaned(spark, [(f"T{i}", "C", "10", None) for i in range(20)] + [("X", "C", "1000", None)])
    assert validation.check_outliers(df).first().issue_count == 1
    assert validation.check_outliers(cleaned(spark, [("T1", "C", "5", None)])).first().issue_count == 0
    same = cleaned(spark, [(f"T{i}", "C", "5", None) for i in range(4)])
    assert validation.check_outliers(same).first().issue_count == 0


def test_empty_table_passes_suite(spark):
    results = validation.validation_suite(cleaned(spark, []))
    assert [r.status for r in results.collect()] == ["PASSED"] * 5
    assert validation.validation_score(results).first()[0] == "Overall Validation Score: 100.0% (5/5 tests passed)"
