"""Data-quality checks on the cleaned table.

Every check returns ``(test_name, status, issue_count)`` so checks compose by
``unionByName``.  A NULL value violates no range or format check.  All row
predicates of the suite share one aggregate; uniqueness adds one shuffle by id
and the outlier test one more pass with a broadcast one-row summary.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger import rules
from tidyledger.functions.numbers import div_half_up
from tidyledger.functions.text import matches_email_shape

PASSED, FAILED, WARNING, INFO = "PASSED", "FAILED", "WARNING", "INFO"


def verdict(issues: Column, test_name: str, fail_status: str = FAILED, passed: Column | None = None) -> list[Column]:
    ok = (issues == 0) if passed is None else passed
    return [
        F.lit(test_name).alias("test_name"),
        F.when(ok, F.lit(PASSED)).otherwise(F.lit(fail_status)).alias("status"),
        issues.alias("issue_count"),
    ]


def _count_check(df: DataFrame, bad: Column, test_name: str, fail_status: str = FAILED) -> DataFrame:
    counted = df.agg(F.count_if(F.coalesce(bad, F.lit(False))).alias("_issues"))
    return counted.select(*verdict(F.col("_issues"), test_name, fail_status))


def not_null_predicate(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def check_not_null(
    df: DataFrame,
    columns: tuple[str, ...] = ("transaction_id", "customer_id", "customer_email", "order_date", "amount_usd"),
) -> DataFrame:
    return _count_check(df, not_null_predicate(list(columns)), "NULL Check")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Number of key values (NULL is one value) that occur on more than one row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).alias("_issues"))


def check_unique(df: DataFrame, key: str = "transaction_id", test_name: str = "Duplicate Check") -> DataFrame:
    return repeated_keys(df, key).select(*verdict(F.col("_issues"), test_name))


def bad_email_predicate(column: str) -> Column:
    e = F.col(column)
    return e.isNotNull() & (~matches_email_shape(e) | e.startswith("@") | e.endswith("@") | (F.length(e) < 5))


def check_email_format(df: DataFrame, column: str = "customer_email") -> DataFrame:
    return _count_check(df, bad_email_predicate(column), "Email Format Check")


def check_date_range(df: DataFrame, column: str = "order_date", lo: str = rules.DATE_RANGE[0],
                     hi: str = rules.DATE_RANGE[1]) -> DataFrame:
    d = F.col(column)
    lo_d, hi_d = F.lit(date.fromisoformat(lo)), F.lit(date.fromisoformat(hi))
    return _count_check(df, (d < lo_d) | (d > hi_d), "Date Range Check")


def bad_amount_predicate(column: str = "amount_usd", hi: Decimal = rules.AMOUNT_CEILING) -> Column:
    a = F.col(column)
    return (a <= 0) | (a > F.lit(hi))


def check_amount_range(df: DataFrame, column: str = "amount_usd", hi: Decimal = rules.AMOUNT_CEILING) -> DataFrame:
    return _count_check(df, bad_amount_predicate(column, hi), "Amount Validation")


def bad_quantity_predicate(column: str = "quantity", hi: int = rules.QUANTITY_MAX) -> Column:
    q = F.col(column)
    return (q <= 0) | (q > hi)


def check_quantity_range(df: DataFrame, column: str = "quantity", hi: int = rules.QUANTITY_MAX) -> DataFrame:
    return _count_check(df, bad_quantity_predicate(column, hi), "Quantity Check")


def check_cardinality(df: DataFrame, column: str = "ship_country", limit: int = rules.COUNTRY_CARDINALITY_LIMIT,
                      allowed: DataFrame | None = None) -> DataFrame:
    """Distinct non-NULL values; more than ``limit`` is a warning.

    With ``allowed`` (a one-column DataFrame of accepted values) the count is
    of values outside it, found with a ``left_anti`` join.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    if allowed is not None:
        accepted = allowed.select(F.col(allowed.columns[0]).alias(column))
        values = values.join(accepted, on=column, how="left_anti")
    counted = values.agg(F.count_distinct(column).alias("_issues"))
    issues = F.col("_issues")
    return counted.select(*verdict(issues, "Country Standardization", WARNING, passed=issues <= limit))


def check_populated(df: DataFrame, column: str = "original_currency") -> DataFrame:
    return _count_check(df, F.col(column).isNull(), "Currency Tracking", WARNING)


def completeness_score(df: DataFrame) -> DataFrame:
    """100 x (present ids + present emails + emails not inferred) / (3 x rows), two decimals."""
    stats = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("transaction_id").alias("_a"),
        F.count("customer_email").alias("_b"),
        F.count_if(F.col("email_was_inferred") == "N").alias("_c"),
    )
    score = div_half_up(F.col("_a") + F.col("_b") + F.col("_c"), F.col("_n") * 3, factor=100)
    return stats.select(F.lit("Data Completeness Score").alias("test_name"), score.cast("decimal(5,2)").alias("score_pct"))


def amount_stats(df: DataFrame, column: str = "amount_usd") -> DataFrame:
    """One row: mean and sample standard deviation of the non-NULL amounts (as doubles)."""
    a = F.col(column)
    return df.agg(
        (F.sum(a).cast("double") / F.count(a)).alias("_mean"),
        F.stddev_samp(a.cast("double")).alias("_sd"),
    )


def outlier_predicate(column: str = "amount_usd", k: int = rules.OUTLIER_SIGMAS) -> Column:
    """Beyond mean +/- k sample deviations; false when the deviation is NULL or 0."""
    a = F.col(column).cast("double")
    usable = F.col("_sd").isNotNull() & (F.col("_sd") != 0)
    far = (a > F.col("_mean") + k * F.col("_sd")) | (a < F.col("_mean") - k * F.col("_sd"))
    return F.coalesce(usable & far, F.lit(False))


def with_outlier_stats(df: DataFrame, column: str = "amount_usd") -> DataFrame:
    return df.crossJoin(F.broadcast(amount_stats(df, column)))


def check_outliers(df: DataFrame, column: str = "amount_usd", k: int = rules.OUTLIER_SIGMAS) -> DataFrame:
    return _count_check(with_outlier_stats(df, column), outlier_predicate(column, k), "Statistical Outliers", INFO)


# ------------------------------------------------------------------ the suite
SUITE = [
    "Critical Fields NULL Check",
    "Duplicate Transaction IDs",
    "Email Format Validation",
    "Amount Range Validation",
    "Quantity Validation",
]


def suite_issues(prefix: str = "") -> list[Column]:
    """Per check of the suite, whether a row is an issue by itself; repeated ids are not found that way.

    ``prefix`` names the struct that holds the columns of the cleaned table, such as ``v.``.
    """
    ids = [f"{prefix}{c}" for c in ("transaction_id", "customer_id", "customer_email")]
    found = [
        not_null_predicate(ids),
        F.lit(False),
        ~matches_email_shape(f"{prefix}customer_email"),
        bad_amount_predicate(f"{prefix}amount_usd"),
        bad_quantity_predicate(f"{prefix}quantity"),
    ]
    return [F.coalesce(c, F.lit(False)) for c in found]


def failing_rows(df: DataFrame) -> DataFrame:
    """Rows of ``df`` once for each check of the suite that counts them as an issue, with its order and name.

    Repeated ids are an issue of the table, not of a row, so that check gives none.
    """
    failed = [
        F.when(bad, F.struct(F.lit(i + 1).alias("test_order"), F.lit(name).alias("test_name")))
        for i, (name, bad) in enumerate(zip(SUITE, suite_issues()))
    ]
    return df.select(F.inline(F.array_compact(F.array(*failed))), "*")


def suite_verdicts(counts: DataFrame, *keep: str) -> DataFrame:
    """Verdicts with symbols from rows that hold the checks' issue counts as ``_i1``, ``_i2`` and so on."""
    checks = [
        F.struct(F.lit(i + 1).alias("test_order"), F.lit(name).alias("test_name"), F.col(f"_i{i + 1}").alias("issue_count"))
        for i, name in enumerate(SUITE)
    ]
    passed = F.col("issue_count") == 0
    return counts.select(*keep, F.inline(F.array(*checks))).select(
        *keep,
        "test_order",
        "test_name",
        F.when(passed, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("status"),
        "issue_count",
        F.when(passed, F.lit("✓")).otherwise(F.lit("✗")).alias("symbol"),
    )


def validation_suite(df: DataFrame) -> DataFrame:
    """Five PASSED/FAILED verdicts with symbols, in test order."""
    counts = [F.count_if(c).alias(f"_i{i + 1}") for i, c in enumerate(suite_issues()) if i != 1]
    repeated = repeated_keys(df, "transaction_id").withColumnRenamed("_issues", "_i2")
    return suite_verdicts(df.agg(*counts).crossJoin(repeated))


def validation_details(results: DataFrame) -> DataFrame:
    details = F.when(F.col("issue_count") == 0, F.lit("No issues found")).otherwise(
        F.concat(F.col("issue_count").cast("string"), F.lit(" issues found"))
    )
    return results.orderBy("test_order").select("test_name", "status", details.alias("details"), "symbol")


def validation_score(results: DataFrame) -> DataFrame:
    stats = results.agg(F.count_if(F.col("status") == PASSED).alias("_p"), F.count(F.lit(1)).alias("_n"))
    score = div_half_up(F.col("_p"), F.col("_n"), scale=1, factor=100).cast("decimal(5,1)")
    text = F.concat(
        F.lit("Overall Validation Score: "),
        F.coalesce(score.cast("string"), F.lit("")),
        F.lit("% ("),
        F.col("_p").cast("string"),
        F.lit("/"),
        F.col("_n").cast("string"),
        F.lit(" tests passed)"),
    )
    return stats.select(text.alias("validation_summary"))
