"""Tables that last between runs: monthly closes, published deliveries, and customer pseudonyms in exports."""

from __future__ import annotations

import csv
import glob
import hashlib
import hmac
import os
import subprocess
import sys
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tidyledger.operators import cleaning, privacy, validation
from tidyledger.plans import closes, deliveries, incremental, jobs
from tidyledger.sources.table_set import TableSet
from tidyledger.sources.tables import SALES_RECORDS_SCHEMA, read_feed_lines, read_sales_records


def line(transaction_id, amount, day, n, file="a.csv", email="c@x.com"):
    return (transaction_id, "CUST_1", email, "PROD_A", "1", amount, "USD", "2024-01-0" + str(n % 9 + 1), "France", "PayPal", "Toys",
            file, n, datetime.fromisoformat(day + "T12:00:00+00:00"))


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def all_compressed(rows) -> bool:
    files = rows.inputFiles()
    return bool(files) and all(f.endswith(".zstd.parquet") for f in files)


def test_parts_are_compressed_well(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    whole, parted = tables.stage("a", spark.range(3)), tables.stage_by("b", spark.range(3), "id")
    assert all_compressed(tables.read_parts([whole])) and all_compressed(tables.read_parts(parted))
    assert sorted(part.label for part in parted) == ["0", "1", "2"]


def test_cleaned_rows_are_kept_compressed_for_later_steps(spark, small_dir):
    kept = jobs.cleaned_once(spark, small_dir, "transaction_id", "amount_usd")
    assert all_compressed(kept)
    assert rows_of(kept) == rows_of(jobs.cleaned_sales(spark, small_dir).select("transaction_id", "amount_usd"))


def test_commits_add_and_remove_parts_together(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    assert tables.read("a") is None and tables.parts("a") == []
    first, other = tables.stage("a", spark.range(3), "x"), tables.stage("b", spark.range(1))
    assert tables.read("a") is None
    tables.commit([first, other])
    second = tables.stage("a", spark.range(5))
    assert tables.read("a").count() == 3
    tables.commit([second], removed=[first, other])
    assert TableSet(spark, str(tmp_path)).read("a").count() == 5 and tables.read("b") is None


def test_closes_show_how_late_deliveries_restate_months(spark, tmp_path):
    # Made-up sales: T1 is delivered again in March with an earlier order date and another amount.
    rows = [line("T1", "10.00", "2024-01-05", 4), line("T2", "5.00", "2024-01-31", 3), line(None, "n/a", "2024-03-01", 5, "b.csv"),
            line("T1", "12.50", "2024-03-02", 2, "c.csv"), line("T2", "5.00", "2024-03-02", 7, "c.csv")]
    raw = spark.createDataFrame(rows, SALES_RECORDS_SCHEMA)
    tables = TableSet(spark, str(tmp_path))
    found = [(r[0], r[1], float(r[2]), r[3], r[4], float(r[5])) for r in closes.close_months(raw, tables).orderBy("close_month").collect()]
    assert found == [(date(2024, 1, 1), 2, 15.0, 2, 0, 0.0), (date(2024, 3, 1), 3, 17.5, 1, 1, 2.5)]
    january = TableSet(spark, str(tmp_path))
    assert {r.transaction_id: float(r.amount_usd) for r in closes.read_close(january, date(2024, 1, 1)).collect()} == {"T1": 10.0, "T2": 5.0}
    with pytest.raises(ValueError, match="2024-02-01"):
        closes.read_close(january, date(2024, 2, 1))
    trend = closes.validation_trend(tables.read(closes.VERDICTS)).orderBy("close_month", "test_order").collect()
    assert [(r.issue_count, r.issues_change) for r in trend] == [(0, None)] * 5 + [(1, 1), (0, 0), (0, 0), (0, 0), (0, 0)]


def test_each_close_equals_a_build_of_that_month_and_is_made_once(spark, small_dir, tmp_path, monkeypatch):
    raw = read_sales_records(spark, small_dir)
    tables = TableSet(spark, str(tmp_path))
    last = raw.agg(F.max("received_at")).first()[0]
    early = raw.where(F.col("received_at") < F.lit(last.replace(day=1, hour=0, minute=0, second=0, microsecond=0)))

    with monkeypatch.context() as stopped:
        stopped.setattr(TableSet, "commit", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            closes.close_months(early, tables)
    assert tables.read(closes.REPORT) is None
    before = rows_of(closes.close_months(early, tables))
    report = closes.close_months(raw, tables)
    assert before <= rows_of(report)  # a later close leaves the earlier ones as they were

    months = sorted(r.close_month for r in report.collect())
    for month in (months[0], months[len(months) // 2], months[-1]):
        end = date(month.year + month.month // 12, month.month % 12 + 1, 1)
        expected = cleaning.build_cleaned(raw.where(F.col("received_at") < F.lit(f"{end} 00:00:00").cast("timestamp")))
        close = closes.read_close(tables, month)
        assert rows_of(close) == rows_of(expected)
        verdicts = tables.read(closes.VERDICTS).where(F.col("close_month") == F.lit(month)).drop("close_month")
        assert rows_of(verdicts) == rows_of(validation.validation_suite(expected))

    monkeypatch.setattr(TableSet, "stage", lambda *_: 1 / 0)
    monkeypatch.setattr(TableSet, "stage_by", lambda *_: 1 / 0)
    assert rows_of(closes.close_months(raw, tables)) == rows_of(report)  # nothing is validated or written again


def test_each_delivery_reports_what_it_changed(spark, small_dir, tmp_path):
    loaded, lines, tables = read_sales_records(spark, small_dir), read_feed_lines(spark, small_dir), TableSet(spark, str(tmp_path))
    names = [r.source_file for r in lines.groupBy("source_file").agg(F.min("received_at").alias("t")).orderBy("t", "source_file").collect()]
    again = lines.where(F.col("source_file") == names[0]).withColumn("source_file", F.lit(loaded.first().source_file))
    first = deliveries.publish_deliveries(loaded, lines.where(F.col("source_file").isin(names[:5])).unionByName(again), tables)
    assert {r.source_file for r in first.collect()} == set(names[:5])  # a file that was loaded before gives no row
    report = {r.source_file: r for r in deliveries.publish_deliveries(loaded, lines, tables).collect()}
    assert set(report) == set(names)
    assert {r.source_file: r for r in deliveries.publish_deliveries(loaded, lines, tables).collect()} == report

    accepted = jobs.feed.accepted_rows(jobs.feed.parse_feed_lines(lines))

    def built(n: int) -> dict:
        rows = loaded.unionByName(accepted.where(F.col("source_file").isin(names[:n])))
        return {r.transaction_id: r for r in cleaning.build_cleaned(rows).collect()}

    def revenue(rows: dict):
        return sum(r.amount_usd or 0 for r in rows.values())

    for n in (1, 6, len(names)):
        before, after, row = built(n - 1), built(n), report[names[n - 1]]
        assert row.new_transactions == len(after.keys() - before.keys())
        assert row.changed_transactions == sum(before[k] != after[k] for k in before)
        assert row.revenue_change_usd == revenue(after) - revenue(before)
    assert rows_of(deliveries.cleaned_table(tables)) == Counter(map(tuple, built(len(names)).values()))
    assert deliveries.raw_table(loaded, tables).count() == loaded.count() + accepted.count()


def test_a_stop_between_any_two_writes_adds_no_file_twice(spark, small_dir, tmp_path, monkeypatch):
    loaded, lines = read_sales_records(spark, small_dir).limit(300), read_feed_lines(spark, small_dir)
    accepted = jobs.feed.accepted_rows(jobs.feed.parse_feed_lines(lines)).count()
    tables, stage = TableSet(spark, str(tmp_path)), TableSet.stage
    for writes in range(5):
        left = iter(range(writes))

        def stopping(self, *args):
            next(left)  # the run ends when no write is left
            return stage(self, *args)

        with monkeypatch.context() as patch:
            patch.setattr(TableSet, "stage", stopping)
            with pytest.raises(StopIteration):
                deliveries.publish_deliveries(loaded, lines, tables)
        assert tables.read(deliveries.RAW) is None
    for _ in range(2):
        deliveries.publish_deliveries(loaded, lines, tables)
        assert tables.read(deliveries.RAW).count() == accepted


def test_a_run_with_one_new_file_writes_only_its_changes(spark, small_dir, tmp_path):
    raw, state = read_sales_records(spark, small_dir), str(tmp_path)
    files = raw.select("source_file").distinct().count()
    incremental.apply_files(raw, state, max_files=files - 1)
    tables = TableSet(spark, state)
    whole = tables.parts(incremental.CLEANED)
    assert incremental.apply_files(raw, state) == 1
    first, added = tables.parts(incremental.CLEANED)
    assert [first] == whole
    last = incremental.pending_files(raw, None).orderBy(F.desc("seq")).first().source_file
    assert tables.read_parts([added]).count() <= raw.where(F.col("source_file") == last).count()
    incremental.merge_parts(tables)
    assert len(tables.parts(incremental.CLEANED)) == 1
    assert rows_of(incremental.upserted_table(spark, state)) == rows_of(cleaning.build_cleaned(raw))


def test_pseudonyms_are_keyed_hashes(spark):
    rows = [("CUST_1",), ("cust_1",), (None,), ("CUST_1",)]
    found = spark.createDataFrame(rows, "c string").select(privacy.pseudonym(F.col("c"), b"k1").alias("k")).collect()
    own = hmac.new(b"k1", b"CUST_1", hashlib.sha256).hexdigest()
    assert [r.k for r in found].count(own) == 2 and len({r.k for r in found}) == 3 and None in {r.k for r in found}
    with pytest.raises(ValueError):
        privacy.pseudonym(F.col("c"), b"")


EXPORT = """
import sys
from tidyledger.plans import jobs
from tidyledger.session import build_session
base, folder = sys.argv[1:]
spark = build_session(master="local[2]", shuffle_partitions=2, extra={
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": folder + "/events", "spark.eventLog.compress": "false",
    "spark.checkpoint.dir": folder + "/work"})
exported = jobs.export_pseudonymized_sales(spark, base, b"made-up secret", folder + "/out")
exported.explain("extended")
assert exported.inputFiles() and all(f.endswith(".zstd.parquet") for f in exported.inputFiles()), "the rows are kept uncompressed"
spark.stop()
"""


def test_an_export_and_its_event_log_hold_no_secret(spark, small_dir, tmp_path):
    (tmp_path / "events").mkdir()
    run = subprocess.run([sys.executable, "-c", EXPORT, small_dir, str(tmp_path)], capture_output=True, check=True, timeout=300)
    files = [f for f in glob.glob(f"{tmp_path}/**", recursive=True) if os.path.isfile(f)]
    assert any("events" in f for f in files)
    for content in (run.stdout, run.stderr, *(open(f, "rb").read() for f in files)):
        assert b"made-up secret" not in content and b"made-up secret".hex().encode() not in content
    exported = [row for f in glob.glob(f"{tmp_path}/out/*.csv") for row in csv.DictReader(open(f, encoding="utf-8"))]
    cleaned = jobs.cleaned_sales(spark, small_dir).collect()
    keys = {r.customer_id: hmac.new(b"made-up secret", r.customer_id.encode(), hashlib.sha256).hexdigest() for r in cleaned if r.customer_id}
    assert Counter(r["customer_key"] for r in exported) == Counter(keys.get(r.customer_id, "") for r in cleaned)
    assert "customer_email" not in exported[0] and "customer_id" not in exported[0]
