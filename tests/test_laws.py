"""Cross-table laws the reports promise, on the smallest shared tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidyledger.plans import jobs


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_feed_reconciliation_laws(spark, small_dir):
    rec = jobs.feed_reconciliation(spark, small_dir)
    raw = jobs.raw_sales(spark, small_dir)
    assert rec.where(F.col("raw_rows") != F.col("survivors") + F.col("duplicates") + F.col("repeated_rows")).count() == 0
    assert total(rec, "raw_rows") == raw.count()
    assert total(rec, "survivors") == jobs.cleaned_sales(spark, small_dir).count()


def test_revenue_agrees_across_tables(spark, small_dir):
    rows = jobs.revenue_reconciliation(spark, small_dir).collect()
    assert len(rows) == 5 and len({r.revenue_usd for r in rows}) == 1


def test_duplicate_timing_laws(spark, small_dir):
    timing = jobs.duplicate_timing(spark, small_dir)
    lines = jobs.raw_sales(spark, small_dir).select("source_file", "line_no").distinct().count()
    assert total(timing, "lines") == lines
    impact = {r.metric: r.rows for r in jobs.cleaning_impact(spark, small_dir).collect()}
    assert total(timing, "duplicates") == impact["Duplicate Rows"]


def test_segment_mix_and_currency_laws(spark, small_dir):
    fact = jobs.fact_table(spark, small_dir)
    mix = jobs.segment_category_mix(spark, small_dir)
    assert total(mix, "transactions") == fact.select("transaction_id").where("transaction_id IS NOT NULL").distinct().count()
    assert total(mix, "revenue_usd") == total(fact, "amount_usd")
    assert total(jobs.revenue_by_currency(spark, small_dir), "revenue_usd") == total(fact, "amount_usd")


def test_outlier_flags_match_outlier_check(spark, small_dir):
    flagged = jobs.flag_amount_outliers(spark, small_dir).where(F.col("is_outlier") == "Y").count()
    assert flagged == jobs.check_amount_outliers(spark, small_dir).first().issue_count


def test_stream_totals_equal_raw_rows(spark, small_dir):
    counts = jobs.stream_validation_by_day(spark, small_dir)
    assert total(counts, "rows") == jobs.raw_sales(spark, small_dir).count()


def test_refresh_row_counts(spark, small_dir):
    counts = {r.table_name: r.row_count for r in jobs.refresh_sales_marts(spark, small_dir).collect()}
    assert counts["cleaned_sales_data"] == counts["sales_fact"]
    assert counts["validation_results"] == 5 and counts["data_quality_metrics"] == 4
