"""Reports on cleaning impact, distributions, repeat buying, revenue splits and delivery health.

All of them reduce large inputs with map-side-combined aggregates first and
only then join or window the (much smaller) grouped results.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger import rules
from tidyledger.functions.numbers import div_half_up, pct
from tidyledger.functions.people import email_is_missing, segment_of, yes_no
from tidyledger.functions.text import is_blank, utc_hour
from tidyledger.operators.ranking import exact_median
from tidyledger.operators.validation import bad_amount_predicate, outlier_predicate, with_outlier_stats
from tidyledger.sources.tables import RAW_COLUMNS

TOTAL = "decimal(28,2)"
MONEY = "decimal(18,2)"
PCT = "decimal(5,2)"


# ------------------------------------------------------------ amounts
def impute_median(cleaned: DataFrame, column: str = "amount_usd", key: str = "transaction_id") -> DataFrame:
    """Fill NULL amounts with the exact table median and flag the filled rows."""
    median = exact_median(cleaned, column)
    out = cleaned.select(key, column).crossJoin(F.broadcast(median))
    filled = F.coalesce(F.col(column), F.col("median"))
    return out.select(
        key,
        column,
        filled.cast(MONEY).alias(f"{column}_filled"),
        yes_no(F.col(column).isNull() & F.col("median").isNotNull()).alias("amount_was_imputed"),
    )


def flag_outliers(cleaned: DataFrame, column: str = "amount_usd", key: str = "transaction_id") -> DataFrame:
    """Mark rows beyond mean +/- 3 sample deviations (the rows the outlier check counts)."""
    return with_outlier_stats(cleaned.select(key, column), column).select(
        key, column, yes_no(outlier_predicate(column)).alias("is_outlier")
    )


def most_frequent(df: DataFrame, column: str) -> DataFrame:
    """One row: the most frequent non-NULL value (ties to the smallest) and its count."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col(column).alias("v"))).alias("_b"))
    return best.select(F.col("_b.v").alias(f"top_{column}"), (-F.col("_b.neg")).alias(f"top_{column}_count"))


def transaction_distribution(cleaned: DataFrame) -> DataFrame:
    """Count, mean, exact median and range of amounts; most common category and country."""
    a = F.col("amount_usd")
    stats = cleaned.agg(
        F.count(F.lit(1)).alias("transactions"),
        div_half_up(F.sum(a), F.count(a)).cast(MONEY).alias("avg_amount"),
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
    )
    median = exact_median(cleaned, "amount_usd").withColumnRenamed("median", "median_amount")
    cat = most_frequent(cleaned, "category")
    ctry = most_frequent(cleaned, "ship_country").select(
        F.col("top_ship_country").alias("top_country"), F.col("top_ship_country_count").alias("top_country_count")
    )
    joined = stats.crossJoin(median).crossJoin(cat).crossJoin(ctry)
    return joined.select(
        "transactions", "avg_amount", "median_amount", "min_amount", "max_amount",
        "top_category", "top_category_count", "top_country", "top_country_count",
    )


def approx_amount_quantiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact count and approximate quartiles and 95th percentile of amounts.

    ``percentile_approx`` keeps a bounded sketch per group, so a large category
    costs no more memory than a small one; rank error is at most 1/accuracy.
    """
    a = F.col("amount_usd")
    qs = F.percentile_approx(a, [0.25, 0.5, 0.75, 0.95], accuracy)
    grouped = cleaned.groupBy("category").agg(F.count(a).alias("amounts"), qs.alias("_q"))
    return grouped.select(
        "category",
        "amounts",
        *[F.col("_q")[i].cast(MONEY).alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


def approx_daily_unique_customers(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order date: exact rows and a HyperLogLog estimate of distinct customers."""
    grouped = cleaned.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("customer_id", rsd).alias("_approx"),
        F.count("customer_id").alias("_with_customer"),
    )
    return grouped.select("order_date", "transactions", F.least("_approx", "_with_customer").alias("approx_customers"))


# ------------------------------------------------------------- customers
def repeat_customer_stats(cleaned: DataFrame) -> DataFrame:
    """Customers, transactions per customer, and the number and share of repeat buyers."""
    known = cleaned.where(F.col("customer_id").isNotNull())
    per_customer = known.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("transaction_id").alias("_ids")
    )
    stats = per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("transactions"),
        F.count_if(F.col("_ids") >= 2).alias("repeat_customers"),
    )
    return stats.select(
        "customers",
        "transactions",
        div_half_up("transactions", "customers").cast(MONEY).alias("avg_transactions_per_customer"),
        "repeat_customers",
        pct("repeat_customers", "customers").try_cast(PCT).alias("repeat_share_pct"),
    )


# --------------------------------------------------------- cleaning impact
def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def cleaning_impact(staging: DataFrame) -> DataFrame:
    """Rows, share and USD revenue touched by each cleaning rule, in one aggregate."""
    rules_ = [
        ("Emails Inferred", F.col("email_was_inferred") == "Y"),
        ("Emails Repaired", (F.col("email_was_inferred") == "N") & _differs("email_clean", "customer_email")),
        ("Quantities Adjusted", F.col("quantity_was_adjusted") == "Y"),
        ("Dates Unreadable", F.col("order_date_clean").isNull()),
        ("Amounts Unparsable", F.col("amount_usd").isNull()),
        ("Countries Changed", _differs("country_clean", "ship_country")),
        ("Categories Changed", _differs("category_clean", "category")),
        ("Foreign Currency", ~F.col("original_currency").eqNullSafe(F.lit("USD"))),
        ("Duplicate Rows", F.col("is_duplicate") == "Y"),
    ]
    aggs = [F.count(F.lit(1)).alias("_all")]
    for i, (_, cond) in enumerate(rules_):
        hit = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(hit).alias(f"_n{i}"), F.sum(F.when(hit, F.col("amount_usd"))).alias(f"_r{i}")]
    stats = staging.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("metric"),
                    F.col(f"_n{i}").alias("rows"),
                    pct(F.col(f"_n{i}"), F.col("_all")).try_cast(PCT).alias("pct"),
                    F.col(f"_r{i}").cast(TOTAL).alias("revenue_usd"),
                )
                for i, (name, _) in enumerate(rules_)
            ]
        )
    )
    return stats.select(rows)


# Raw field -> matching column of the cleaned table.
CLEANED_FIELD = {c: c for c in RAW_COLUMNS} | {"amount": "amount_usd", "currency": "original_currency"}


def field_completeness(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Share of present values per raw field before cleaning and in the cleaned table."""

    def present_counts(df: DataFrame, names: list[str], prefix: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias(f"{prefix}_all"),
            *[F.count_if(~is_blank(F.col(n).cast("string"))).alias(f"{prefix}_{i}") for i, n in enumerate(names)],
        )

    before = present_counts(raw, RAW_COLUMNS, "b")
    after = present_counts(cleaned, [CLEANED_FIELD[c] for c in RAW_COLUMNS], "a")
    both = before.crossJoin(after)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("field"),
                    pct(F.col(f"b_{i}"), F.col("b_all")).try_cast(PCT).alias("before_pct"),
                    pct(F.col(f"a_{i}"), F.col("a_all")).try_cast(PCT).alias("after_pct"),
                )
                for i, c in enumerate(RAW_COLUMNS)
            ]
        )
    )
    return both.select(rows)


# ----------------------------------------------------------------- revenue
def revenue_reconciliation(cleaned, fact, customers, products, daily) -> DataFrame:
    """Revenue and row count of the cleaned table, the fact and the three marts."""
    parts = [
        ("cleaned_sales_data", cleaned, "amount_usd"),
        ("sales_fact", fact, "amount_usd"),
        ("customer_summary", customers, "total_spent_usd"),
        ("product_performance", products, "total_revenue_usd"),
        ("daily_sales_summary", daily, "daily_revenue_usd"),
    ]
    out = None
    for name, df, col in parts:
        one = df.agg(F.sum(col).cast(TOTAL).alias("revenue_usd"), F.count(F.lit(1)).alias("rows"))
        one = one.select(F.lit(name).alias("table_name"), "revenue_usd", "rows")
        out = one if out is None else out.unionByName(one)
    return out


def revenue_by_region_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue, transactions and items per region, with the region's share of the month."""
    grouped = fact.groupBy("order_year", "order_month", "region").agg(
        F.count("transaction_id").alias("transactions"),
        F.sum("quantity").cast("long").alias("items"),
        F.sum("amount_usd").cast(TOTAL).alias("revenue_usd"),
    )
    month = Window.partitionBy("order_year", "order_month")
    share = pct(F.col("revenue_usd"), F.sum("revenue_usd").over(month)).try_cast(PCT)
    return grouped.withColumn("revenue_share_pct", share)


def segment_category_mix(cleaned: DataFrame) -> DataFrame:
    """Buyers, transactions and revenue of each product category within each customer segment.

    Rows are first reduced to one per (customer, category).  A customer's
    segment follows from the sum of those counts, so no join is needed.
    """
    per_pair = cleaned.groupBy("customer_id", "category").agg(
        F.count("transaction_id").alias("_tx"), F.sum("amount_usd").alias("_rev")
    )
    orders = F.sum("_tx").over(Window.partitionBy("customer_id"))
    return per_pair.withColumn("_orders", orders).groupBy(segment_of("_orders").alias("customer_segment"), "category").agg(
        F.count("customer_id").alias("customers"),
        F.coalesce(F.sum("_tx"), F.lit(0)).cast("long").alias("transactions"),
        F.sum("_rev").cast(TOTAL).alias("revenue_usd"),
    )


def revenue_by_payment_method(fact: DataFrame) -> DataFrame:
    """Monthly transactions, USD revenue and mean transaction value per payment method as received."""
    grouped = fact.groupBy("order_year", "order_month", "payment_method").agg(
        F.count("transaction_id").alias("transactions"),
        F.sum("amount_usd").cast(TOTAL).alias("revenue_usd"),
        F.count("amount_usd").alias("_amounts"),
    )
    return grouped.select(
        "order_year", "order_month", "payment_method", "transactions", "revenue_usd",
        div_half_up("revenue_usd", "_amounts").cast(MONEY).alias("avg_transaction_value"),
    )


def revenue_by_currency(survivors: DataFrame) -> DataFrame:
    """Per original currency of the kept rows: count, local amount, USD revenue, unparsed, USD share.

    ``survivors`` has one row per transaction id with ``original_currency``,
    ``amount_numeric`` and ``amount_usd``.
    """
    grouped = survivors.groupBy("original_currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount_numeric").cast(TOTAL).alias("amount_local"),
        F.sum("amount_usd").cast(TOTAL).alias("revenue_usd"),
        F.count_if(F.col("amount_numeric").isNull()).alias("unparsed"),
    )
    # The window holds one row per currency.
    out = grouped.withColumn("_total", F.sum("revenue_usd").over(Window.partitionBy()))
    return out.select(
        "original_currency", "transactions", "amount_local", "revenue_usd", "unparsed",
        pct("revenue_usd", "_total").try_cast(PCT).alias("usd_share_pct"),
    )


# ---------------------------------------------------------------- deliveries
def survivor_changes(std: DataFrame, kept: DataFrame) -> DataFrame:
    """For ids delivered in two or more files: the first-arrived record against the kept one.

    ``std`` is the standardized raw table; ``kept`` has one row per id with
    ``source_file``, ``amount_usd`` and ``order_date`` of its survivor.  The
    first arrival is the earliest (received_at, source_file, line_no).  Both
    sides are one row per id from map-side-combined aggregates, so the join
    carries no hot key.
    """
    first = std.groupBy("transaction_id").agg(
        F.min(
            F.struct("received_at", "source_file", "line_no", "amount_usd", F.col("order_date_clean").alias("order_date"))
        ).alias("_f"),
        F.count_distinct("source_file").alias("deliveries"),
    )
    repeated = first.where(F.col("deliveries") >= 2)
    kept = kept.select(
        F.col("transaction_id").alias("_id"),
        F.col("source_file").alias("kept_source_file"),
        F.col("amount_usd").alias("kept_amount_usd"),
        F.col("order_date").alias("kept_order_date"),
    )
    joined = repeated.join(kept, repeated["transaction_id"].eqNullSafe(kept["_id"]), "left")
    same = F.col("_f.amount_usd").eqNullSafe(F.col("kept_amount_usd")) & F.col("_f.order_date").eqNullSafe(
        F.col("kept_order_date")
    )
    return joined.select(
        "transaction_id",
        "deliveries",
        F.col("_f.source_file").alias("first_source_file"),
        "kept_source_file",
        F.col("_f.amount_usd").alias("first_amount_usd"),
        "kept_amount_usd",
        F.col("_f.order_date").alias("first_order_date"),
        "kept_order_date",
        yes_no(~same).alias("changed"),
    )



def duplicate_timing(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Per UTC arrival hour: distinct lines, duplicate lines, reloaded copies and duplicate share.

    ``staging`` must carry ``received_at``.
    """
    lines = staging.groupBy(utc_hour("received_at").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_duplicate") == "Y").alias("duplicates")
    )
    rows = raw.groupBy(utc_hour("received_at").alias("arrival_hour")).agg(F.count(F.lit(1)).alias("_rows"))
    joined = lines.join(rows, "arrival_hour", "left")
    return joined.select(
        F.col("arrival_hour").cast("int"),
        "lines",
        "duplicates",
        (F.col("_rows") - F.col("lines")).alias("reloaded_rows"),
        pct("duplicates", "lines").try_cast(PCT).alias("duplicate_pct"),
    ).orderBy("arrival_hour")


def feed_reconciliation(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Per delivered file: rows = survivors + duplicates + identical repeats."""
    lines = staging.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("is_duplicate") == "N").alias("survivors"),
        F.count_if(F.col("is_duplicate") == "Y").alias("duplicates"),
    )
    rows = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"))
    joined = rows.join(lines, "source_file", "left")
    return joined.select(
        "source_file", "raw_rows", (F.col("raw_rows") - F.col("_lines")).alias("repeated_rows"), "survivors", "duplicates"
    )


def line_failures(std: DataFrame) -> list[Column]:
    """Per-row failure predicates shared by the batch and streaming checks (never NULL)."""
    lo, hi = (F.lit(date.fromisoformat(d)) for d in rules.DATE_RANGE)
    d = F.col("order_date_clean")
    return [
        email_is_missing("customer_email").alias("missing_email"),
        F.coalesce(F.col("amount_usd").isNull() | bad_amount_predicate("amount_usd"), F.lit(True)).alias("bad_amount"),
        F.coalesce(d.isNull() | (d < lo) | (d > hi), F.lit(True)).alias("bad_date"),
        (F.col("quantity_was_adjusted") == "Y").alias("adjusted_quantity"),
    ]


def batch_quality_checks(raw: DataFrame, std_lines: DataFrame) -> DataFrame:
    """Per delivered file: size, repeated and already-seen ids, and rows needing repair.

    ``std_lines`` is the standardized table of distinct lines (with
    ``received_at``).  "Seen before" compares each id's earliest delivery
    (arrival time, then file name) with this file; the window runs over the
    distinct (file, id) pairs of one id, bounded by its number of deliveries.
    """
    flags = std_lines.select("source_file", "received_at", "transaction_id", "line_no", *line_failures(std_lines))
    per_file = flags.groupBy("source_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.count_if(F.col(c)).alias(c) for c in ["missing_email", "bad_amount", "bad_date", "adjusted_quantity"]],
    )
    pairs = flags.where(F.col("transaction_id").isNotNull()).groupBy("source_file", "received_at", "transaction_id").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    arrival = F.struct("received_at", "source_file")
    first_seen = F.min(arrival).over(Window.partitionBy("transaction_id"))
    pairs = pairs.withColumn("_seen_before", first_seen < arrival)
    per_file_ids = pairs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("_lines") >= 2).alias("ids_repeated_in_file"),
        F.count_if("_seen_before").alias("ids_seen_before"),
    )
    rows = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    out = rows.join(per_file, "source_file", "left").join(per_file_ids, "source_file", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "source_file", "received_at", "rows", "distinct_rows",
        F.coalesce("ids", zero).alias("ids"),
        F.coalesce("ids_repeated_in_file", zero).alias("ids_repeated_in_file"),
        F.coalesce("ids_seen_before", zero).alias("ids_seen_before"),
        "missing_email", "bad_amount", "bad_date", "adjusted_quantity",
    )
