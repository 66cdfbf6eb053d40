"""Feed loading, CSV export round trip, incremental upserts and the streaming validator."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidyledger.operators import cleaning
from tidyledger.operators.reports import line_failures
from tidyledger.plans import incremental, jobs
from tidyledger.session import lasting_path
from tidyledger.sources.feed import load_accounting, parse_feed_lines
from tidyledger.sources.table_set import TableSet
from tidyledger.sources.tables import RAW_COLUMNS, read_feed_lines, read_sales_records
from tidyledger.streaming.validation import daily_failure_counts, run_stream_validation

T0 = dt.datetime(2024, 1, 1)


def test_feed_lines_parse_and_quarantine(spark):
    # Made-up feed lines: header with a byte-order mark, quoted commas and quotes, a shifted row,
    # a short row, an unclosed quote, blank lines and carriage returns.
    lines = [
        (1, "﻿transaction_id,customer_id,customer_email,product_sku,quantity,amount,currency,order_date,ship_country,payment_method,category\r"),
        (2, 'T1,C1,"a,b",P,1,"1,234.50",USD,2024-01-01,US,PayPal,""\r'),
        (3, "T2,C1,,P,1,1,234.50,USD,2024-01-01,US,PayPal,Home"),
        (4, 'T3,C1,"say ""hi""",P,1,2,USD,2024-01-01,US,PayPal'),
        (5, ""),
        (6, "\r"),
        (7, 'T4,"unclosed,C,x,P,1,2,USD,2024-01-01,US,PayPal,Home'),
        (8, 'T5,C1,"say ""hi""",P, 1 ,2,USD,2024-01-01,US,PayPal,Home '),
    ]
    df = spark.createDataFrame([("f", n, t, T0) for n, t in lines], "source_file string, line_no long, line string, received_at timestamp")
    parsed = {r.line_no: r for r in parse_feed_lines(df).collect()}
    assert sorted(parsed) == [2, 3, 4, 7, 8]
    assert parsed[2].status == "ok" and parsed[2].customer_email == "a,b" and parsed[2].amount == "1,234.50"
    assert parsed[2].category == "" and parsed[2].line is None
    assert parsed[8].customer_email == 'say "hi"' and parsed[8].quantity == " 1 " and parsed[8].category == "Home "
    for n in (3, 4, 7):
        assert parsed[n].status == "rejected" and parsed[n].line == dict(lines)[n]
        assert all(getattr(parsed[n], c) is None for c in RAW_COLUMNS)


def test_feed_accounting_law(spark, medium_dir):
    lines = read_feed_lines(spark, medium_dir)
    acc = load_accounting(lines, parse_feed_lines(lines)).first()
    assert acc.accepted + acc.rejected + acc.headers + acc.empty_lines == acc.input_lines
    assert acc.rejected > 0


def test_incremental_restart_and_replay(spark, small_dir):
    raw = read_sales_records(spark, small_dir)
    state = tempfile.mkdtemp(prefix="upsert-")
    files = raw.select("source_file").distinct().count()
    assert incremental.apply_files(raw, state, max_files=2) == 2
    assert incremental.apply_files(raw, state, max_files=1) == 1
    assert incremental.apply_files(raw, state) == files - 3
    assert incremental.apply_files(raw, state) == 0
    target = incremental.upserted_table(spark, state)
    expected = cleaning.build_cleaned(raw)
    assert target.exceptAll(expected).count() == 0 and expected.exceptAll(target).count() == 0
    # A file delivered again changes nothing.
    again = raw.where(F.col("source_file") == raw.first().source_file).withColumn("source_file", F.lit("replay.csv"))
    assert incremental.apply_files(raw.unionByName(again), state) == 1
    after = incremental.upserted_table(spark, state)
    assert after.exceptAll(expected).count() == 0 and expected.exceptAll(after).count() == 0


def test_incremental_compaction_keeps_the_table(spark, small_dir):
    raw = read_sales_records(spark, small_dir)
    state = tempfile.mkdtemp(prefix="upsert-compact-")
    incremental.apply_files(raw, state, max_files=3)
    incremental.apply_files(raw, state, max_files=1)
    incremental.merge_parts(TableSet(spark, state))
    incremental.apply_files(raw, state)
    target = incremental.upserted_table(spark, state)
    expected = cleaning.build_cleaned(raw)
    assert target.exceptAll(expected).count() == 0 and expected.exceptAll(target).count() == 0


def test_stream_equals_batch(spark, small_dir):
    checkpoint = tempfile.mkdtemp(prefix="stream-")
    streamed = run_stream_validation(spark, small_dir, checkpoint)
    batch = daily_failure_counts(read_sales_records(spark, small_dir))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # A restart from the same checkpoint finds nothing new and keeps the same result.
    again = run_stream_validation(spark, small_dir, checkpoint)
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_failure_flags_never_null(spark):
    raw = spark.createDataFrame([tuple([None] * 11) + ("f", 2, T0)], read_sales_records.__globals__["SALES_RECORDS_SCHEMA"])
    std = cleaning.standardize(raw)
    row = std.select(*line_failures(std)).first()
    assert all(v is not None for v in row)


def test_read_raw_csv_files(spark):
    # Made-up delivery files: a quoted comma, a shifted row and a trailing empty line.
    folder = tempfile.mkdtemp(prefix="landing-")
    header = ",".join(RAW_COLUMNS)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("﻿" + header + "\r\n")
        f.write('T1,C1,x@y.com,P,1,"1,234.50",USD,2024-01-01,US,PayPal,Home\r\n')
        f.write("T2,C1,x@y.com,P,1,1,234.50,USD,2024-01-01,US,PayPal,Home\r\n")
        f.write("\r\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\nT3,C2,,P,2,5,EUR,01/02/2024,DE,Debit Card,\n")
    from tidyledger.sources.feed import read_raw_csv

    rows = {(os.path.basename(r.source_file), r.line_no): r for r in read_raw_csv(spark, folder).collect()}
    assert sorted(rows) == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2)]
    assert rows[("a.csv", 2)].status == "ok" and rows[("a.csv", 2)].amount == "1,234.50"
    assert rows[("a.csv", 3)].status == "rejected"
    assert rows[("b.csv", 2)].customer_email is None and rows[("b.csv", 2)].category is None


def test_line_numbers_are_exact_in_files_read_in_splits(spark, tmp_path):
    from tidyledger.sources.feed import read_csv_lines

    # Made-up lines of uneven length; some are empty, and one file lacks the final line break.
    texts = {f"{name}.csv": [f"{name}{i}" * (i * seed % 7) for i in range(300)] + ["end"] for name, seed in (("a", 3), ("b", 5))}
    for name, end in (("a.csv", "\n"), ("b.csv", "")):
        (tmp_path / name).write_text("\n".join(texts[name]) + end, encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = read_csv_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
        found = {(os.path.basename(r.source_file), r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {(name, i + 1): line for name, some in texts.items() for i, line in enumerate(some)}


def test_reject_reasons_cover_exactly_the_quarantined_lines(spark, medium_dir):
    from tidyledger.sources.feed import rejects_by_reason

    lines = read_feed_lines(spark, medium_dir)
    rejected = parse_feed_lines(lines).where(F.col("status") == "rejected").count()
    by_reason = rejects_by_reason(lines)
    assert by_reason.agg(F.sum("rejected_lines")).first()[0] == rejected
    assert {r.reason for r in by_reason.collect()} <= {"unclosed quote", "too many fields", "too few fields"}


def test_stream_counts_agree_for_one_file_and_many(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/sales_records.parquet")
    raw.repartition(6).write.parquet(f"{tmp_path}/many/sales_records.parquet")
    one = jobs.stream_validation_by_day(spark, small_dir).collect()
    assert len(one) > 0 and jobs.stream_validation_by_day(spark, f"{tmp_path}/many").collect() == one
    assert jobs.stream_validation_by_day(spark, f"{tmp_path}/many").collect() == one


def test_feed_files_are_loaded_once_and_upserts_resume(spark, small_dir):
    rows = jobs.load_sales_feed(spark, small_dir).count()
    table = f"{lasting_path(spark, small_dir, 'feed')}/sales_records"
    loaded = spark.read.parquet(table).count()
    assert jobs.load_sales_feed(spark, small_dir).count() == rows and spark.read.parquet(table).count() == loaded > 0
    first = jobs.incremental_merge_cleaned(spark, small_dir)
    assert jobs.incremental_merge_cleaned(spark, small_dir).exceptAll(first).count() == 0


def test_shares_of_a_small_total_are_null_instead_of_failing(spark, tmp_path):
    # Made-up sales of 1,000.00 and -999.00 in one month.
    rows = [(f"TRX_000000000{i}", f"CUST_{i}", f"c{i}@x.com", "PROD_ABC00001", "1", amount, "USD", "2024-05-02", country, "PayPal", "Home",
             "drop/a.csv", i + 2) for i, (amount, country) in enumerate([("1000.00", "France"), ("(999.00)", "Japan")])]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", source_file string, line_no long")
    raw.withColumn("received_at", F.lit("2024-05-03").cast("timestamp")).write.parquet(f"{tmp_path}/sales_records.parquet")
    assert jobs.revenue_by_region_month(spark, str(tmp_path)).count() == 2
    assert jobs.revenue_by_currency(spark, str(tmp_path)).count() == 1
