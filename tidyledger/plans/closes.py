"""Month-end closes of the cleaned table, each readable as it stood, with its figures and verdicts.

A close is kept as the rows that its month inserted or replaced, so all closes
together take little more room than the last one.  Its figures and its
validation counts are those of the close before plus what these rows changed:
no close is read or validated as a whole.  A run closes only months that are
new or whose deliveries changed, and all that belongs to them takes effect in
one commit.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.functions.text import utc_date
from tidyledger.operators import cleaning, validation
from tidyledger.plans.incremental import (
    batch_changes, change_figures, current_rows, keyed_rows, with_cleaned, with_old_and_new,
)
from tidyledger.sources.table_set import Part, TableSet
from tidyledger.sources.tables import LINE_KEY

CHANGES, REPORT, VERDICTS = "changed_rows", "closes", "close_verdicts"
REPORT_SCHEMA = (
    "close_month date, transactions long, revenue_usd decimal(28,2), new_transactions long, changed_transactions long, "
    "restated_usd decimal(28,2), received_lines string, issues array<long>"
)
REPORT_COLUMNS = ["close_month", "transactions", "revenue_usd", "new_transactions", "changed_transactions", "restated_usd"]


def received_months(raw: DataFrame) -> DataFrame:
    """Each month of arrival (UTC) with a digest of the lines received in it."""
    month = F.trunc(utc_date("received_at"), "month").alias("close_month")
    lines = F.sum(F.xxhash64(*LINE_KEY).cast("decimal(38,0)"))
    return raw.where("received_at is not null").groupBy(month).agg(
        F.concat_ws(":", F.count(F.lit(1)), lines).alias("received_lines"))


def _issue_changes() -> list:
    """Per check of the validation suite, by how much the changed rows alter its number of issues."""
    new, old = validation.suite_issues("v."), validation.suite_issues("old.")
    known = F.col("old").isNotNull()
    return [(F.count_if(a) - F.count_if(known & b)).alias(f"issues_{i}") for i, (a, b) in enumerate(zip(new, old))]


def close_months(raw: DataFrame, tables: TableSet) -> DataFrame:
    """Close every month in which rows of ``raw`` were received, and report all closes, one row per month.

    Months whose deliveries, and those of all months before, are as at their
    close are left alone.
    """
    spark = raw.sparkSession
    months = sorted(tuple(r) for r in received_months(raw).collect())  # one row per month
    report = tables.read(REPORT)
    kept = sorted(report.collect()) if report is not None else []
    same = 0
    while same < min(len(months), len(kept)) and (kept[same].close_month, kept[same].received_lines) == months[same]:
        same += 1
    if same == len(months) == len(kept):
        return spark.createDataFrame(kept, REPORT_SCHEMA).select(REPORT_COLUMNS)

    done, open_ = kept[:same], months[same:]
    parts = tables.parts(CHANGES)
    valid = [p for p in parts if done and p.label <= str(done[-1].close_month)]
    added: list[Part] = []
    figures: dict[date, tuple] = {}
    if open_:
        month = F.trunc(utc_date("received_at"), "month")
        rows = raw.withColumn("close_month", month).where(F.col("close_month") >= F.lit(open_[0][0]))
        current = current_rows(tables.read_parts(valid), rows)
        changes = batch_changes(keyed_rows(rows, "close_month"), "close_month", current)
        # Sorted before the values are added, which would make the rows several times wider.
        changes = changes.sortWithinPartitions("close_month")
        added = tables.stage_by(CHANGES, with_old_and_new(changes), "close_month")
        changes = tables.read_parts(added)
        counted = change_figures(changes, "close_month").join(changes.groupBy("close_month").agg(*_issue_changes()), "close_month")
        figures = {r.close_month: tuple(r)[1:] for r in counted.collect()}  # one row per month

    transactions, revenue = (done[-1].transactions, done[-1].revenue_usd) if done else (0, Decimal(0))
    issues = list(done[-1].issues) if done else [0] * len(validation.SUITE)
    for close_month, received in open_:
        new, changed, gained, restated, *more = figures.get(close_month, (0, 0, Decimal(0), Decimal(0), *[0] * len(issues)))
        transactions, revenue = transactions + new, revenue + gained
        issues = [a + b for a, b in zip(issues, more)]
        done.append((close_month, transactions, revenue, new, changed, restated, received, issues))
    closed = spark.createDataFrame(done, REPORT_SCHEMA)
    counts = closed.select("close_month", *[F.col("issues")[i].alias(f"_i{i + 1}") for i in range(len(validation.SUITE))])
    added += [tables.stage(REPORT, closed), tables.stage(VERDICTS, validation.suite_verdicts(counts, "close_month"))]
    stale = [p for p in parts if p not in valid]
    tables.commit(added, removed=[*stale, *tables.parts(REPORT), *tables.parts(VERDICTS)])
    return closed.select(REPORT_COLUMNS)


def read_close(tables: TableSet, month: date) -> DataFrame:
    """The cleaned table as it stood at the end of ``month`` (its first day); an error if that month wasn't closed."""
    closed = tables.read(REPORT)
    if closed is None or closed.where(F.col("close_month") == F.lit(month)).isEmpty():
        raise ValueError(f"no close of {month}")
    current = current_rows(tables.read_parts(p for p in tables.parts(CHANGES) if p.label <= str(month)))
    return with_cleaned(current).select("v.*")


def validation_trend(verdicts: DataFrame) -> DataFrame:
    """Kept verdicts of all closes, with the change of each check's issues since the close before."""
    before = F.lag("issue_count").over(Window.partitionBy("test_order").orderBy("close_month"))
    return verdicts.select(
        "close_month", "test_order", "test_name", "status", "issue_count", (F.col("issue_count") - before).alias("issues_change"))
