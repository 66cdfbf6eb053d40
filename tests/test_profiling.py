"""Profiles and validation texts against values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from tidyledger.operators import profiling, validation


def test_profiles_of_a_few_rows(spark):
    # Made-up rows: T1 twice, a null id, and gaps in the other columns.
    rows = [("T1", "a@b.co", "USD", None), ("T1", None, "USD", "Home"), (None, None, "EUR", None), ("T2", "", None, None)]
    raw = spark.createDataFrame(rows, "transaction_id string, customer_email string, currency string, category string")
    assert profiling.record_count(raw).first()[0] == 4
    assert tuple(profiling.key_duplication(raw).first()) == (4, 2, 2)
    assert [tuple(r) for r in profiling.null_profile(raw).collect()] == [
        ("category", 4, 1, 3, Decimal("75.00")),
        ("customer_email", 4, 2, 2, Decimal("50.00")),
        ("currency", 4, 3, 1, Decimal("25.00")),
    ]


def test_validation_texts(spark):
    verdicts = [(3, "C", "PASSED", 0, "✓"), (1, "A", "FAILED", 1, "✗"), (2, "B", "FAILED", 1200, "✗"),
                (4, "D", "PASSED", 0, "✓"), (5, "E", "PASSED", 0, "✓")]
    results = spark.createDataFrame(verdicts, "test_order int, test_name string, status string, issue_count long, symbol string")
    assert [tuple(r) for r in validation.validation_details(results).collect()] == [
        ("A", "FAILED", "1 issues found", "✗"), ("B", "FAILED", "1200 issues found", "✗"),
        ("C", "PASSED", "No issues found", "✓"), ("D", "PASSED", "No issues found", "✓"), ("E", "PASSED", "No issues found", "✓"),
    ]
    assert validation.validation_score(results).first()[0] == "Overall Validation Score: 60.0% (3/5 tests passed)"
    two_of_three = results.where("test_order in (2, 3, 4)")
    assert validation.validation_score(two_of_three).first()[0] == "Overall Validation Score: 66.7% (2/3 tests passed)"
