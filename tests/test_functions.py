"""Row-level rules on hand-written values, including odd ones (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidyledger.functions.amounts import convert_fixed, detect_currency, parse_amount, with_amount_numeric
from tidyledger.functions.dates import date_shape, parse_order_date
from tidyledger.functions.numbers import div_half_up
from tidyledger.functions.people import (
    clean_email,
    clean_quantity,
    email_is_missing,
    quantity_in_range,
    region_of,
    segment_of,
    size_band,
    standardize_category,
    standardize_country,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_amounts(spark):
    cases = {
        "$7,410.25": Decimal("7410.25"), "7,410": Decimal("7410.00"), "(58.10)": Decimal("-58.10"),
        "7410,25": Decimal("7410.25"), "7.410,25": Decimal("7410.25"), "7,410,250.75": Decimal("7410250.75"),
        "7.410": Decimal("7.41"), " 12 ": Decimal("12.00"), "EUR 12.00": None, "12.00-": None, "n/a": None,
        "": None, None: None, "¥123450": Decimal("123450.00"), "1,234,56": None, "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"), "99999999999999999.99": None, "()": None, "€(5)": Decimal("-5.00"),
    }
    got = one_col(spark, list(cases), parse_amount)
    assert got == list(cases.values())
    df = spark.createDataFrame([(k,) for k in cases], "amount string")
    staged = [r.amount_numeric for r in with_amount_numeric(df).collect()]
    assert staged == list(cases.values())


def test_currency_and_fixed_rates(spark):
    rows = [("€200", None, "EUR", "216.00"), ("£200", "USD", "GBP", "252.00"), ("¥150", "JPY", "JPY", "1.01"),
            ("200", "cad", "CAD", "148.00"), ("$200", "CAD", "USD", "200.00"), ("200", "CHF", "CHF", "200.00"),
            ("200", "", "USD", "200.00"), ("(€200)", None, "USD", "-200.00"), ("5", " eur ", " EUR ", "5.00"),
            ("n/a", "EUR", "EUR", None)]
    df = spark.createDataFrame([r[:2] for r in rows], "a string, c string")
    out = df.select(detect_currency("a", "c").alias("cur"), convert_fixed(parse_amount("a"), detect_currency("a", "c")).alias("usd"))
    got = [(r.cur, None if r.usd is None else str(r.usd)) for r in out.collect()]
    assert got == [(r[2], r[3]) for r in rows]


def test_dates(spark):
    d = dt.date(2024, 7, 19)
    cases = {"07/19/2024": d, "19/07/2024": d, "19-07-2024": d, "2024/07/19": d, "2024-07-19": d,
             "06/07/2024": dt.date(2024, 6, 7), "06-07-2024": dt.date(2024, 7, 6), "07-19-2024": None,
             "02/30/2024": None, "7/9/2024": None, " 2024-07-19": None, "2024-07-19 10:00": None,
             "00/00/0000": None, "01/01/0000": None, "2024/07-19": None, "TBD": None, None: None,
             "2024-02-29": dt.date(2024, 2, 29)}
    assert one_col(spark, list(cases), parse_order_date) == list(cases.values())
    shapes = one_col(spark, ["02/30/2024", "30-02-2024", "2024/01/01", "2024-01-01", "1/1/2024", None], date_shape)
    assert shapes == ["MM/DD/YYYY", "DD-MM-YYYY", "YYYY/MM/DD", "YYYY-MM-DD", "OTHER", "OTHER"]


def test_emails(spark):
    # Made-up addresses.
    rows = [(None, "C7"), ("", "C7"), ("NULL", "C7"), ("Ann@gmail", "x"), ("ann@", "x"), ("ann@corp", "x"),
            ("Ann@Example.ORG", "x"), ("Ann.Lee", "x"), ("N/A", "x"), (" A@x.io ", "x"), (None, None),
            ("a@b@c", "x"), ("null", "x")]
    df = spark.createDataFrame(rows, "e string, c string")
    out = df.select(clean_email("e", "c").alias("v"), email_is_missing("e").alias("m")).collect()
    assert [r.v for r in out] == [
        "customer_C7@inferred.com", "customer_C7@inferred.com", "customer_C7@inferred.com", "Ann@gmail.com",
        "ann@domain.com", "ann@corp.com", "ann@example.org", "ann.lee", "n/a", " a@x.io ",
        "customer_@inferred.com", "a@b@c.com", "null",
    ]
    assert [r.m for r in out] == [True, True, True] + [False] * 7 + [True, False, False]


def test_countries(spark):
    cases = {" u.s. ": "United States", "méxico": "Mexico", "new zealand": "New Zealand",
             "guinea-bissau": "Guinea-Bissau", "ESPAÑA": "España", None: None, "côte d'ivoire": "Côte D'Ivoire",
             "germany ": "Germany", "  ": "  ", "3rd world": "3rd World", "": ""}
    assert one_col(spark, list(cases), standardize_country) == list(cases.values())


def test_quantities(spark):
    cases = {"100": 100, "02": 2, " 3 ": 3, "+4": 4, "101": 1, "0": 1, "-3": 1, "two": 1, "2.0": 1, "": 1,
             None: 1, "99999999999": 1, "1": 1}
    assert one_col(spark, list(cases), clean_quantity) == list(cases.values())
    flags = one_col(spark, list(cases), quantity_in_range)
    assert flags == [True, True, True, True, False, False, False, False, False, False, False, False, True]


def test_categories(spark):
    cases = {"home": "Home & Garden", "toys & games": "Toys", "": "Uncategorized", None: "Uncategorized",
             "books": "books", "Home ": "Home ", "TOYS & GAMES": "Toys"}
    assert one_col(spark, list(cases), standardize_category) == list(cases.values())


def test_bands_regions_segments(spark):
    amounts = [Decimal("49.99"), Decimal("50"), Decimal("250"), Decimal("1000"), None]
    assert one_col(spark, amounts, size_band, "decimal(18,2)") == ["Small", "Medium", "Large", "Enterprise", None]
    assert one_col(spark, [1, 3, 4, 6, 7, 0], segment_of, "long") == [
        "One-time", "Occasional", "Regular", "Regular", "Frequent", None]
    assert one_col(spark, ["Canada", "India", "Brazil", None, "canada"], region_of) == [
        "North America", "Asia", "Other", "Other", "Other"]


def test_exact_half_up_division(spark):
    rows = [(1, 8, "0.13"), (-1, 8, "-0.13"), (1, 3, "0.33"), (2, 3, "0.67"), (5, 0, None), (None, 2, None),
            (10001, 20002, "0.50")]
    df = spark.createDataFrame([r[:2] for r in rows], "n long, d long")
    got = [None if r[0] is None else str(r[0]) for r in df.select(div_half_up("n", "d")).collect()]
    assert got == [r[2] for r in rows]
    money = spark.createDataFrame([(Decimal("100.00"), 20001)], "s decimal(28,2), n long")
    assert money.select(div_half_up("s", "n")).first()[0] == Decimal("0.00")
