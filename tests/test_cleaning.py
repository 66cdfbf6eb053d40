"""Survivor choice, staging and cleaned-table invariants on made-up rows and on the shared tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidyledger.operators import cleaning
from tidyledger.sources.tables import SALES_RECORDS_SCHEMA

T0 = dt.datetime(2024, 5, 1, 12, 0)


def raw_rows(spark, rows):
    """rows: (transaction_id, customer_email, order_date, source_file, line_no); other fields fixed."""
    full = [
        (tid, "C1", email, "P1", "1", "10.00", "USD", date, "US", "PayPal", "Books", sf, ln, T0)
        for tid, email, date, sf, ln in rows
    ]
    return spark.createDataFrame(full, SALES_RECORDS_SCHEMA)


def kept(spark, rows):
    out = cleaning.choose_survivors(cleaning.standardize(raw_rows(spark, rows)))
    return {r.transaction_id: (r.source_file, r.line_no, r.copies) for r in out.collect()}


def test_valid_email_beats_earlier_date(spark):
    # Made-up addresses.
    got = kept(spark, [("T1", "x", "2024-01-01", "a", 2), ("T1", "x@y.com", "2024-06-01", "a", 3)])
    assert got["T1"] == ("a", 3, 2)


def test_earlier_date_then_null_date_loses(spark):
    got = kept(spark, [("T1", "x@y.com", "2024-06-01", "a", 2), ("T1", "x@y.com", "2024-01-01", "b", 2),
                       ("T1", "x@y.com", None, "c", 2)])
    assert got["T1"] == ("b", 2, 3)


def test_unrepaired_email_beats_repaired_on_tie(spark):
    # Both clean to an address with a dot; only the second was received that way.
    got = kept(spark, [("T1", "x@gmail", "2024-01-01", "a", 2), ("T1", "x@gmail.com", "2024-01-01", "z", 9)])
    assert got["T1"] == ("z", 9, 2)


def test_identical_copies_count_once_and_null_ids_group(spark):
    got = kept(spark, [("T1", "x@y.com", "2024-01-01", "a", 2), ("T1", "x@y.com", "2024-01-01", "a", 2),
                       (None, "x@y.com", "2024-01-02", "a", 3), (None, "x@y.com", "2024-01-01", "b", 4)])
    assert got["T1"] == ("a", 2, 1)
    assert got[None] == ("b", 4, 2)


def test_packed_text_sorts_like_its_columns_and_reads_back(spark):
    # Made-up values with the characters that packing uses itself.
    values = [None, "", "a", "a\0", "a\0\0b", "a\1", "ab", "\0", "\1x", "\2", "é", "😀"]
    df = spark.createDataFrame([(a, b) for a in values for b in values], "a string, b string")
    keyed = df.withColumn("k", cleaning.packed(["a", "b"]))
    order = [tuple(r) for r in keyed.orderBy("k").select("a", "b").collect()]
    assert order == [tuple(r) for r in df.orderBy(F.asc_nulls_last("a"), F.asc_nulls_last("b")).collect()]
    back = cleaning.unpacked(keyed.select("k", F.struct("a", "b").alias("was")), "k", ["a", "b"]).collect()
    assert len(back) == len(values) ** 2 and all((r.a, r.b) == tuple(r.was) for r in back)
