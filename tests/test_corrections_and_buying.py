"""Suggested corrections, reorder chances, product pairs and kept validation runs, on made-up rows and against plain searches."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

import pytest

from tidyledger.operators import buying, corrections
from tidyledger.plans import jobs, validation_runs
from tidyledger.sources.table_set import TableSet
from tidyledger.sources.tables import SALES_RECORDS_SCHEMA, read_sales_records


def test_ambiguous_dates_take_the_later_reading_before_arrival(spark):
    received = datetime(2024, 5, 9, 23, 30, tzinfo=timezone.utc)
    expected = {
        "05/08/2024": ("2024-05-08", "2024-05-08", "N"), "08/05/2024": ("2024-08-05", "2024-05-08", "Y"),
        "05-08-2024": ("2024-08-05", "2024-05-08", "Y"), "03/04/2024": ("2024-03-04", "2024-04-03", "Y"),
        "11/12/2024": ("2024-11-12", None, "N"), "05/09/2024": ("2024-05-09", "2024-05-09", "N"),
    }
    one_reading = ["05/05/2024", "13/05/2024", "05/13/2024", "2024-05-08", "05-08/2024", " 05/08/2024", "05/08/2024 10:00", "00/05/2024", None]
    rows = [("a.csv", i, text, received) for i, text in enumerate([*expected, *one_reading])]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, order_date string, received_at timestamp")
    got = {r.order_date: (str(r.order_date_clean), r.resolved_date and str(r.resolved_date), r.was_misread)
           for r in corrections.ambiguous_dates(lines).collect()}
    assert got == expected


def test_country_suggestions_need_most_of_the_customers(spark):
    rows = [("WALES", f"c{i}") for i in range(10)] + [(" wales ", "c0"), ("Wales", None)]
    rows += [("uk", f"c{i}") for i in range(4)] * 3 + [("England", f"c{i}") for i in range(8)] + [("FR", "c9")]
    # Two countries with equal support: the smaller name wins.  Half of the customers are not enough.
    rows += [("Bavaria", "d1"), ("DE", "d1"), ("Canada", "d1"), ("Half", "c0"), ("Half", "x"), ("Lone", None), ("", "c1"), (None, "c1")]
    lines = spark.createDataFrame(rows, "ship_country string, customer_id string")
    assert {tuple(r) for r in corrections.country_suggestions(lines).collect()} == {
        ("WALES", 12, 10, 8, "United Kingdom"), ("BAVARIA", 1, 1, 1, "Canada"), ("HALF", 2, 2, 1, None), ("LONE", 1, 0, 0, None)}


def test_products_get_their_most_frequent_category_in_its_usual_spelling(spark):
    sold = {
        "A": ["Books", "books ", "Toys", "Uncategorized"],
        "B": ["Books", "Books", "toys"],
        "tie": ["Toys", "Beauty"],
        "none": ["Uncategorized", "Uncategorized"],
        "alias": ["home ", "Home & Garden"],
        None: ["Books"],
    }
    sales = spark.createDataFrame([(sku, c) for sku, found in sold.items() for c in found], "product_sku string, category string")
    assert {tuple(r) for r in corrections.product_categories(sales).collect()} == {
        ("A", "Books", 4, 3), ("B", "Books", 3, 1), ("tie", "Beauty", 2, 1), ("none", None, 2, 0), ("alias", "Home & Garden", 2, 1)}


@pytest.mark.parametrize("one_in", [5000, 40, 15])
def test_product_pairs_equal_a_plain_count(spark, one_in):
    # A few customers buy nearly everything, so their baskets are the large ones.
    rng = random.Random(one_in)
    baskets = {f"c{i}": {f"p{int(rng.paretovariate(0.7)) % 30:02}" for _ in range(4)} for i in range(200)}
    baskets |= {f"all{i}": {f"p{n:02}" for n in range(30) if n != i} for i in range(6)}
    rows = [(c, p) for c, basket in baskets.items() for p in basket] * 2 + [(None, "p01"), ("c1", None)]
    sales = spark.createDataFrame(rows, "customer_id string, product_sku string")
    single = Counter(p for basket in baskets.values() for p in basket)
    both = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    n = len(baskets)
    expected = {(a, b, single[a], single[b], k, k * n / (single[a] * single[b])) for (a, b), k in both.items() if k * one_in >= n}
    assert expected and {tuple(r) for r in buying.product_pairs(sales, one_in).collect()} == expected
    assert buying.product_pairs(sales.where("false")).count() == 0


def test_reorder_chances_tell_regular_customers_apart_and_ignore_later_sales(spark):
    start, known, until = date(2024, 1, 1), date(2024, 11, 30), date(2024, 12, 31)
    rows = [(f"regular{i}", start + timedelta(days=20 * n + i % 20)) for i in range(60) for n in range(18)]
    rows += [(f"once{i}", start + timedelta(days=3 * i)) for i in range(100)] + [("new", until), (None, start), ("undated", None)]

    def chances(kept):
        sales = spark.createDataFrame(kept, "customer_id string, order_date date")
        return {r.customer_id: (round(r.reorder_probability, 9), r.reordered) for r in buying.reorder_probabilities(sales, known, until).collect()}

    found = chances(rows)
    assert len(found) == 160 and all(0 <= p <= 1 for p, _ in found.values())
    assert all((again == "Y") == c.startswith("regular") for c, (_, again) in found.items())
    assert min(p for c, (p, _) in found.items() if c.startswith("regular")) > max(p for c, (p, _) in found.items() if c.startswith("once"))
    before = chances([r for r in rows if r[1] is None or r[1] <= known])
    assert {c: p for c, (p, _) in before.items()} == {c: p for c, (p, _) in found.items()}
    assert chances([("a", known)]) == {"a": (0.5, "N")} and chances(rows[:0]) == {}


def test_reorder_chances_of_the_feed_are_calibrated(spark, data_root):
    rows = jobs.predict_reorders(spark, f"{data_root}/sf0.1").collect()
    by_chance = defaultdict(Counter)
    for r in rows:
        by_chance[r.reorder_probability][r.reordered] += 1
    below = wins = 0
    for chance in sorted(by_chance):
        again, gone = by_chance[chance]["Y"], by_chance[chance]["N"]
        wins, below = wins + again * (below + gone / 2), below + gone
    again = len(rows) - below
    assert wins / (again * below) >= 0.6
    assert abs(sum(r.reorder_probability for r in rows) / len(rows) - again / len(rows)) < 0.1


def test_failing_rows_agree_with_the_verdicts_and_name_their_line(spark, small_dir):
    failures = jobs.trace_validation_failures(spark, small_dir).collect()
    verdicts = jobs.last_verdicts(spark, small_dir).collect()
    assert Counter(r.test_name for r in failures) == Counter({r.test_name: r.issue_count for r in verdicts if r.issue_count})
    kept = {(r.transaction_id, r.source_file, r.line_no) for r in jobs.choose_survivors(spark, small_dir).collect()}
    raw = {tuple(r) for r in read_sales_records(spark, small_dir).select(
        "source_file", "line_no", "customer_id", "customer_email", "amount").collect()}
    assert failures and all((r.transaction_id, r.source_file, r.line_no) in kept for r in failures)
    assert all((r.source_file, r.line_no, r.customer_id, r.customer_email, r.amount) in raw for r in failures)


def test_kept_verdicts_are_read_until_the_input_changes(spark, tmp_path, monkeypatch):
    # Made-up sales.
    def deliver(amount, line_no):
        sale = (f"T{line_no}", "CUST_1", "c@x.com", "PROD_A", "1", amount, "USD", "2024-01-05", "France", "PayPal", "Toys",
                "a.csv", line_no, datetime(2024, 1, 6))
        spark.createDataFrame([sale], SALES_RECORDS_SCHEMA).write.mode("append").parquet(f"{tmp_path}/in/sales_records.parquet")

    def read(table):
        return validation_runs.read_run(spark, f"{tmp_path}/in", TableSet(spark, f"{tmp_path}/kept"), table).collect()

    runs = []
    validate = validation_runs.validate
    monkeypatch.setattr(validation_runs, "validate", lambda *args: runs.append(1) or validate(*args))
    deliver("5.00", 2)
    assert read(validation_runs.FAILURES) == [] and [r.issue_count for r in read(validation_runs.VERDICTS)] == [0] * 5
    assert len(runs) == 1
    deliver("-5.00", 3)
    assert [(r.transaction_id, r.amount) for r in read(validation_runs.FAILURES)] == [("T3", "-5.00")]
    assert sorted(r.issue_count for r in read(validation_runs.VERDICTS)) == [0, 0, 0, 0, 1] and len(runs) == 2
