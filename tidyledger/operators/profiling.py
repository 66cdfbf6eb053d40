"""Profiling of the raw feed: counts, formats, spelling variants, duplicates and anomalies.

Each report is one scan with a single (map-side combined) aggregate; reports
that list several metrics compute them in one ``agg`` and reshape with
``inline`` instead of scanning once per metric.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger import rules
from tidyledger.functions.amounts import amount_notation
from tidyledger.functions.dates import date_shape
from tidyledger.functions.numbers import pct
from tidyledger.functions.people import email_is_missing, parse_whole_number
from tidyledger.functions.text import is_missing, matches_email_shape, sorted_distinct_list


def inline_rows(names: list[str], rows: list[tuple[Column, ...]]) -> Column:
    """An ``inline`` generator turning one aggregated row into several rows, in order."""
    return F.inline(F.array(*[F.struct(*[c.alias(n) for n, c in zip(names, row)]) for row in rows]))


def metric_rows(pairs: list[tuple[str, Column]], name: str = "metric", value: str = "value") -> Column:
    """(metric, value) rows from one aggregated row, in order."""
    return inline_rows([name, value], [(F.lit(m), v) for m, v in pairs])


def record_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("total_records"))


def key_duplication(raw: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows, distinct non-NULL keys, and their difference (NULL keys count as duplicates)."""
    stats = raw.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(key).alias("unique_transactions"))
    return stats.withColumn("duplicate_count", F.col("total_rows") - F.col("unique_transactions"))


def null_profile(raw: DataFrame, columns: Iterable[str] = ("customer_email", "currency", "category")) -> DataFrame:
    """True NULL counts and shares per column, highest share first."""
    columns = list(columns)
    stats = raw.agg(F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(f"_nn_{i}") for i, c in enumerate(columns)])
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("_n").alias("total_records"),
                    F.col(f"_nn_{i}").alias("non_null_records"),
                    (F.col("_n") - F.col(f"_nn_{i}")).alias("null_records"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    out = stats.select(rows).withColumn(
        "null_percentage", pct("null_records", "total_records").cast("decimal(5,2)")
    )
    return out.orderBy(F.col("null_percentage").desc_nulls_last(), F.col("column_name"))


def top_values(raw: DataFrame, column: str, n: int, label: Column, label_name: str) -> DataFrame:
    """The ``n`` most frequent raw values (NULL a value), ties by value ascending, NULL last."""
    counts = raw.groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col(column).asc_nulls_last()).limit(n)
    return top.withColumn(label_name, label)


def date_format_profile(raw: DataFrame, column: str = "order_date", n: int = 10) -> DataFrame:
    out = top_values(raw, column, n, date_shape(column), "date_format")
    return out.select(column, "occurrences", "date_format")


def amount_format_profile(raw: DataFrame, column: str = "amount", n: int = 15) -> DataFrame:
    out = top_values(raw, column, n, amount_notation(column), "amount_format")
    return out.select(column, "amount_format", "occurrences")


def value_counts(raw: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of every exact value (NULL is a value), most frequent first."""
    counts = raw.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_last())


def case_variants(raw: DataFrame, column: str = "ship_country") -> DataFrame:
    """Upper-cased (untrimmed) groups holding two or more distinct spellings."""
    grouped = raw.groupBy(F.upper(column).alias("country_upper")).agg(
        F.count(F.lit(1)).alias("count"),
        F.collect_set(column).alias("_spellings"),
    )
    kept = grouped.where(F.size("_spellings") >= 2)
    return kept.select(
        "country_upper", "count", F.array_join(F.array_sort("_spellings"), ", ").alias("variations")
    ).orderBy("country_upper")


def duplicate_conflicts(
    raw: DataFrame,
    key: str = "transaction_id",
    columns: tuple[str, str, str] = ("customer_email", "amount", "order_date"),
) -> DataFrame:
    """For each key delivered more than once: rows and the distinct values of three columns."""
    names = ["email_variations", "amount_variations", "date_variations"]
    grouped = raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("duplicate_count"),
        *[sorted_distinct_list(c).alias(n) for c, n in zip(columns, names)],
    )
    return grouped.where(F.col("duplicate_count") > 1)


def suspicious_quantities(
    raw: DataFrame, column: str = "quantity", sentinels: Iterable[str] | None = None
) -> DataFrame:
    """Sentinel values and values that are not plain digit strings; NULL excluded."""
    sentinels = list(rules.QUANTITY_SENTINELS if sentinels is None else sentinels)
    q = F.col(column)
    odd = q.isNotNull() & (q.isin(*sentinels) | ~q.rlike(r"^[0-9]+\z"))
    return value_counts(raw.where(odd), column, "occurrences")


def email_issue(email: Column | str) -> Column:
    """First matching issue label, case-sensitive and untrimmed; NULL when the email is fine."""
    e = F.col(email) if isinstance(email, str) else email
    return (
        F.when(e.isNull(), F.lit("NULL"))
        .when(~e.contains("@"), F.lit("Missing @"))
        .when(~matches_email_shape(e), F.lit("Invalid Domain"))
        .when(e.endswith("@"), F.lit("Ends with @"))
    )


def email_issues(raw: DataFrame, column: str = "customer_email") -> DataFrame:
    labelled = raw.select(column, email_issue(column).alias("email_issue")).where(F.col("email_issue").isNotNull())
    counts = labelled.groupBy(column, "email_issue").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.orderBy(F.col("occurrences").desc(), F.col(column).asc_nulls_last())


def quality_summary(raw: DataFrame) -> DataFrame:
    """Eight headline counts of the raw feed in one pass."""
    qty = parse_whole_number("quantity")
    stats = raw.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("transaction_id").alias("unique"),
        F.count_if(email_is_missing("customer_email")).alias("emails"),
        F.count_if(is_missing("currency")).alias("currency"),
        F.count_if(is_missing("category")).alias("category"),
        F.count_if(qty < 0).alias("negative"),
        F.count_if(F.col("quantity") == "0").alias("zero"),
    )
    return stats.select(
        metric_rows(
            [
                ("Total Records", F.col("total")),
                ("Unique Transactions", F.col("unique")),
                ("Duplicate Records", F.col("total") - F.col("unique")),
                ("Missing Emails", F.col("emails")),
                ("Missing Currency", F.col("currency")),
                ("Missing Category", F.col("category")),
                ("Negative Quantities", F.col("negative")),
                ("Zero Quantities", F.col("zero")),
            ]
        )
    )


def format_shares(raw: DataFrame, date_col: str = "order_date", amount_col: str = "amount") -> DataFrame:
    """Share of all rows in each date layout and each amount notation."""
    labelled = raw.select(date_shape(date_col).alias("_date"), amount_notation(amount_col).alias("_amount"))
    stacked = labelled.select(
        inline_rows(["dimension", "label"], [(F.lit("date_format"), F.col("_date")), (F.lit("amount_format"), F.col("_amount"))])
    )
    counts = stacked.groupBy("dimension", "label").agg(F.count(F.lit(1)).alias("rows"))
    totals = raw.agg(F.count(F.lit(1)).alias("_all"))
    out = counts.crossJoin(F.broadcast(totals))
    return out.select("dimension", "label", "rows", pct("rows", "_all").cast("decimal(5,2)").alias("share_pct"))
