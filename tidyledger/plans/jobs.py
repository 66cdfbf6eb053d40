"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads ``sales_records`` (and ``fx_rates`` or ``feed_lines`` where
noted) from ``base_dir``, composes operators, and returns a DataFrame without
collecting it.  Jobs that publish a table write it under the session's shared
working folder (see :func:`tidyledger.session.lasting_path`) and return the
table as read back.

Default parameters: reports are computed as of :data:`AS_OF`, and the fact
table is stamped with :data:`PROCESSED_AT`, so reruns are reproducible.
"""

from __future__ import annotations

import os
import secrets
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidyledger.functions.amounts import convert_fixed, detect_currency as detect_currency_expr, parse_amount
from tidyledger.functions.dates import parse_order_date
from tidyledger.functions.people import (
    clean_email,
    clean_quantity,
    email_is_missing,
    quantity_in_range,
    standardize_category,
    standardize_country,
    yes_no,
)
from tidyledger.operators import (
    buying, cleaning, corrections, fx, linking, marts, privacy, profiling, reports, trends, validation,
)
from tidyledger.plans import closes, deliveries, incremental, refresh, validation_runs
from tidyledger.session import fresh_work_path, lasting_path, materialize_table
from tidyledger.sources import feed
from tidyledger.sources.sinks import export_csv, replace_table
from tidyledger.sources.table_set import TableSet
from tidyledger.sources.tables import LINE_KEY, read_feed_lines, read_fx_rates, read_sales_records
from tidyledger.streaming.validation import COUNT_COLUMNS, daily_failure_counts, run_stream_validation

AS_OF = date(2025, 1, 31)
PROCESSED_AT = datetime(2025, 1, 31, 0, 0, 0)
# Demand is fitted on the days from the first to the second date and forecast up to the third.
FORECAST_DAYS = (date(2024, 1, 1), date(2024, 11, 30), date(2024, 12, 31))


# ------------------------------------------------------------ shared inputs
def raw_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_sales_records(spark, base_dir)


def lines_of(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Distinct (source_file, line_no) with the raw ``columns``, pruned before the shuffle."""
    return raw_sales(spark, base_dir).select(*LINE_KEY, *columns).distinct()


def cleaned_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.build_cleaned(raw_sales(spark, base_dir))


def cleaned_once(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """``columns`` of the cleaned table (all by default) written once, for jobs that read it more than once.

    Branches of one plan prune different columns, so Spark cannot reuse the
    survivor aggregation between them; the written table computes it once.
    """
    cleaned = cleaned_sales(spark, base_dir)
    return materialize_table(cleaned.select(*columns) if columns else cleaned, "cleaned")


def staging_sales(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return cleaning.build_staging(raw_sales(spark, base_dir), keep=keep)


def fact_table(spark: SparkSession, base_dir: str, processed_at: datetime = PROCESSED_AT) -> DataFrame:
    return marts.sales_fact(cleaned_sales(spark, base_dir), processed_at)


def table_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where the table ``name`` built from ``base_dir`` is published; see :func:`sinks.read_published`."""
    return lasting_path(spark, base_dir, "published", name)


# ------------------------------------------------------- per-row cleaning
def normalize_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = lines_of(spark, base_dir, "amount")
    return lines.select(*LINE_KEY, "amount", parse_amount("amount").alias("amount_numeric"))


def detect_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = lines_of(spark, base_dir, "amount", "currency")
    return lines.select(*LINE_KEY, "amount", "currency", detect_currency_expr("amount", "currency").alias("currency_detected"))


def convert_currency_fixed(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = lines_of(spark, base_dir, "amount", "currency").select(
        *LINE_KEY,
        parse_amount("amount").alias("amount_numeric"),
        detect_currency_expr("amount", "currency").alias("currency_detected"),
    )
    return lines.withColumn("amount_usd", convert_fixed("amount_numeric", "currency_detected"))


def standardize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = lines_of(spark, base_dir, "order_date")
    return lines.select(*LINE_KEY, "order_date", parse_order_date("order_date").alias("order_date_clean"))


def clean_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = lines_of(spark, base_dir, "customer_email", "customer_id")
    return lines.select(
        *LINE_KEY,
        "customer_email",
        clean_email("customer_email", "customer_id").alias("email_clean"),
        yes_no(email_is_missing("customer_email")).alias("email_was_inferred"),
    )


def standardize_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = lines_of(spark, base_dir, "ship_country")
    return lines.select(*LINE_KEY, "ship_country", standardize_country("ship_country").alias("country_clean"))


def repair_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = lines_of(spark, base_dir, "quantity")
    return lines.select(
        *LINE_KEY,
        "quantity",
        clean_quantity("quantity").alias("quantity_clean"),
        yes_no(~quantity_in_range("quantity")).alias("quantity_was_adjusted"),
    )


def standardize_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = lines_of(spark, base_dir, "category")
    return lines.select(*LINE_KEY, "category", standardize_category("category").alias("category_clean"))


# ------------------------------------------------- survivors and staging
def choose_survivors(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.choose_survivors(cleaning.standardize(raw_sales(spark, base_dir)))


def audit_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.audit_flags(staging_sales(spark, base_dir))


def build_staging_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return replace_table(staging_sales(spark, base_dir), table_dir(spark, base_dir, "staging_sales_data"))


def build_cleaned_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return replace_table(cleaned_sales(spark, base_dir), table_dir(spark, base_dir, "cleaned_sales_data"))


def cleaning_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.cleaning_summary(raw_sales(spark, base_dir), cleaned_sales(spark, base_dir))


# --------------------------------------------------------------- profiling
def record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.record_count(raw_sales(spark, base_dir))


def key_duplication(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.key_duplication(raw_sales(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.null_profile(raw_sales(spark, base_dir))


def date_format_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.date_format_profile(raw_sales(spark, base_dir))


def currency_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.value_counts(raw_sales(spark, base_dir), "currency")


def amount_format_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.amount_format_profile(raw_sales(spark, base_dir))


def country_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.case_variants(raw_sales(spark, base_dir))


def duplicate_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.duplicate_conflicts(raw_sales(spark, base_dir))


def suspicious_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.suspicious_quantities(raw_sales(spark, base_dir))


def email_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.email_issues(raw_sales(spark, base_dir))


def raw_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.quality_summary(raw_sales(spark, base_dir))


def format_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.format_shares(raw_sales(spark, base_dir))


# -------------------------------------------------------------- validation
def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.check_not_null(cleaned_sales(spark, base_dir))


def check_unique_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.check_unique(cleaned_sales(spark, base_dir))


def check_email_format(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.check_email_format(cleaned_sales(spark, base_dir))


def check_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.check_date_range(cleaned_sales(spark, base_dir))


def check_amount_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.check_amount_range(cleaned_sales(spark, base_dir))


def check_quantity_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.check_quantity_range(cleaned_sales(spark, base_dir))


def check_country_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.check_cardinality(cleaned_sales(spark, base_dir))


def check_currency_populated(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.check_populated(cleaned_sales(spark, base_dir))


def completeness_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.completeness_score(cleaned_sales(spark, base_dir))


def check_amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.check_outliers(cleaned_once(spark, base_dir, "amount_usd"))


def kept_validation(spark: SparkSession, base_dir: str) -> TableSet:
    """The verdicts and failing rows of the last validation run."""
    return TableSet(spark, lasting_path(spark, base_dir, "validation"))


def validation_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the cleaned table now and keep the run for the three jobs below."""
    tables = kept_validation(spark, base_dir)
    validation_runs.validate(spark, base_dir, tables)
    return replace_table(tables.read(validation_runs.VERDICTS), table_dir(spark, base_dir, "validation_results"))


def last_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation_runs.read_run(spark, base_dir, kept_validation(spark, base_dir), validation_runs.VERDICTS)


def validation_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.validation_details(last_verdicts(spark, base_dir))


def validation_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.validation_score(last_verdicts(spark, base_dir))


def trace_validation_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned row that a check counts as an issue, with the delivered line behind it."""
    return validation_runs.read_run(spark, base_dir, kept_validation(spark, base_dir), validation_runs.FAILURES)


# ------------------------------------------------------------------- marts
def build_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return replace_table(fact_table(spark, base_dir), table_dir(spark, base_dir, "sales_fact"))


def build_customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    table = marts.customer_summary(cleaned_sales(spark, base_dir), AS_OF)
    return replace_table(table, table_dir(spark, base_dir, "customer_summary"))


def build_product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    table = marts.product_performance(cleaned_sales(spark, base_dir))
    return replace_table(table, table_dir(spark, base_dir, "product_performance"))


def build_daily_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    table = marts.daily_sales_summary(cleaned_sales(spark, base_dir))
    return replace_table(table, table_dir(spark, base_dir, "daily_sales_summary"))


def daily_sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily trend mart without publishing it (the flagship read-only query)."""
    return marts.daily_sales_summary(cleaned_sales(spark, base_dir))


def build_data_quality_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    table = marts.data_quality_metrics(raw_sales(spark, base_dir), cleaned_sales(spark, base_dir))
    return replace_table(table, table_dir(spark, base_dir, "data_quality_metrics"))


def executive_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.executive_kpis(fact_table(spark, base_dir))


def top_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.top_entities(cleaned_once(spark, base_dir, "customer_id", "product_sku", "ship_country", "amount_usd"))


def quality_improvements(spark: SparkSession, base_dir: str) -> DataFrame:
    metrics = marts.data_quality_metrics(raw_sales(spark, base_dir), cleaned_sales(spark, base_dir))
    return marts.quality_improvements(metrics)


# ----------------------------------------------------------------- reports
def impute_median_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.impute_median(cleaned_once(spark, base_dir, "transaction_id", "amount_usd"))


def flag_amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.flag_outliers(cleaned_once(spark, base_dir, "transaction_id", "amount_usd"))


def transaction_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.transaction_distribution(cleaned_once(spark, base_dir, "amount_usd", "category", "ship_country"))


def repeat_customer_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.repeat_customer_stats(cleaned_sales(spark, base_dir))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_amount_quantiles(cleaned_sales(spark, base_dir))


def approx_daily_unique_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_daily_unique_customers(cleaned_sales(spark, base_dir))


def cleaning_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cleaning_impact(staging_sales(spark, base_dir))


def field_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.field_completeness(raw_sales(spark, base_dir), cleaned_sales(spark, base_dir))


def revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = cleaned_once(spark, base_dir)
    return reports.revenue_reconciliation(
        cleaned,
        marts.sales_fact(cleaned, PROCESSED_AT),
        marts.customer_summary(cleaned, AS_OF),
        marts.product_performance(cleaned),
        marts.daily_sales_summary(cleaned),
    )


def revenue_by_region_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_by_region_month(fact_table(spark, base_dir))


def segment_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.segment_category_mix(cleaned_sales(spark, base_dir))


def survivor_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids delivered more than once: first-arrived record against the kept one."""
    raw = raw_sales(spark, base_dir)
    kept = cleaning.build_cleaned(raw, extra=("source_file",))
    return reports.survivor_changes(cleaning.standardize(raw), kept)


def revenue_by_payment_method(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_by_payment_method(fact_table(spark, base_dir))


def feed_rejects_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined landed-feed lines per file and cause."""
    return feed.rejects_by_reason(read_feed_lines(spark, base_dir))


def revenue_by_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    survivors = cleaning.build_cleaned(raw_sales(spark, base_dir), extra=("amount_numeric",))
    return reports.revenue_by_currency(survivors)


def duplicate_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_sales(spark, base_dir)
    return reports.duplicate_timing(raw, cleaning.build_staging(raw, keep=("received_at",)))


def feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_sales(spark, base_dir)
    return reports.feed_reconciliation(raw, cleaning.build_staging(raw))


def batch_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_sales(spark, base_dir)
    return reports.batch_quality_checks(raw, cleaning.standardize(cleaning.distinct_lines(raw)))


def convert_currency_dated(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = lines_of(spark, base_dir, "amount", "currency", "order_date").select(
        *LINE_KEY,
        parse_amount("amount").alias("amount_numeric"),
        detect_currency_expr("amount", "currency").alias("currency_detected"),
        parse_order_date("order_date").alias("order_date_clean"),
    )
    converted = fx.convert_dated(lines, read_fx_rates(spark, base_dir))
    return converted.select(
        *LINE_KEY, "currency_detected", "order_date_clean", "rate_date", "usd_rate", "amount_usd_dated"
    )


# ------------------------------------------------------- follow-up reports
def currency_errors_by_payment_method(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.currency_errors(lines_of(spark, base_dir, "payment_method", "amount", "currency"))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.cohort_retention(cleaned_sales(spark, base_dir))


def recover_customer_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = ("transaction_id", "customer_id", "customer_email", "email_was_inferred")
    return trends.recover_emails(cleaned_once(spark, base_dir, *columns))


def exchange_rate_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    survivors = cleaning.build_cleaned(raw_sales(spark, base_dir), extra=("amount_numeric",))
    return trends.exchange_rate_effect(survivors, read_fx_rates(spark, base_dir))


def fx_rate_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = lines_of(spark, base_dir, "amount", "currency", "order_date").select(
        detect_currency_expr("amount", "currency").alias("currency_detected"),
        parse_order_date("order_date").alias("order_date_clean"),
    )
    return trends.rate_gaps(read_fx_rates(spark, base_dir), lines)


def quality_drift_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.drift_alerts(daily_failure_counts(raw_sales(spark, base_dir)), COUNT_COLUMNS)


def forecast_regional_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.forecast_demand(fact_table(spark, base_dir), *FORECAST_DAYS)


# ------------------------------------------------ corrections and marketing
def resolve_ambiguous_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return corrections.ambiguous_dates(lines_of(spark, base_dir, "order_date", "received_at"))


def suggest_country_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return corrections.country_suggestions(lines_of(spark, base_dir, "ship_country", "customer_id"))


def assign_product_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return corrections.product_categories(cleaned_once(spark, base_dir, "product_sku", "category"))


def predict_reorders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's chance of an order in December 2024, learned from the sales before."""
    return buying.reorder_probabilities(cleaned_sales(spark, base_dir), *FORECAST_DAYS[1:])


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return buying.product_pairs(cleaned_sales(spark, base_dir))


# ------------------------------------------------------- loading and publishing
def load_sales_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse landed feed lines, append accepted rows to a raw table and rejects to a quarantine table.

    The tables last, and a file that a table already has rows of is not
    appended again.  The parsed lines are written once so both writes and
    the returned rows come from one parse.
    """
    parsed = materialize_table(feed.parse_feed_lines(read_feed_lines(spark, base_dir)), "parsed")
    loaded = lasting_path(spark, base_dir, "feed")
    feed.ingest_feed(parsed, f"{loaded}/sales_records", f"{loaded}/quarantine")
    return parsed.drop("received_at")


def refresh_sales_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild all published tables from the raw feed and report their row counts."""
    tables = refresh.refresh_tables(raw_sales(spark, base_dir), lasting_path(spark, base_dir, "published"), AS_OF, PROCESSED_AT)
    return refresh.row_counts(spark, tables)


def export_sales_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the cleaned, fact, customer and product tables as checked CSV folders under ``out_dir``.

    Without it they go to a new folder.  Exports that are there already are not replaced.
    """
    cleaned = replace_table(cleaned_sales(spark, base_dir), fresh_work_path(spark, "export_source"))
    tables = {
        "cleaned_sales_data": cleaned,
        "sales_fact": marts.sales_fact(cleaned, PROCESSED_AT),
        "customer_summary": marts.customer_summary(cleaned, AS_OF),
        "product_performance": marts.product_performance(cleaned),
    }
    return refresh.export_tables(spark, tables, out_dir or fresh_work_path(spark, "exports"))


def incremental_merge_cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert every file not applied yet, in arrival order, into the lasting cleaned table and return it."""
    state = lasting_path(spark, base_dir, "incremental")
    incremental.apply_files(raw_sales(spark, base_dir), state)
    return incremental.upserted_table(spark, state)


def stream_validation_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream new files of the raw table and keep running failure counts per arrival day."""
    checkpoint = lasting_path(spark, base_dir, "stream_validation")
    return run_stream_validation(spark, base_dir, checkpoint)


def publish_new_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add newly landed files to the lasting raw, quarantine and cleaned tables, and report what each changed."""
    tables = TableSet(spark, lasting_path(spark, base_dir, "deliveries"))
    return deliveries.publish_deliveries(raw_sales(spark, base_dir), read_feed_lines(spark, base_dir), tables)


def monthly_closes(spark: SparkSession, base_dir: str) -> TableSet:
    """The kept closes of the cleaned table; :func:`closes.read_close` reads one by its month."""
    return TableSet(spark, lasting_path(spark, base_dir, "closes"))


def close_sales_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close every month that is new or had its deliveries changed, and report all closes."""
    return closes.close_months(raw_sales(spark, base_dir), monthly_closes(spark, base_dir))


def validation_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation verdicts from close to close; only months that aren't closed yet are validated."""
    tables = monthly_closes(spark, base_dir)
    closes.close_months(raw_sales(spark, base_dir), tables)
    return closes.validation_trend(tables.read(closes.VERDICTS))


def find_hidden_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned sales that are probably still counted twice, in groups."""
    columns = ("transaction_id", "customer_id", "product_sku", "order_date", "quantity", "amount_usd")
    return linking.hidden_duplicates(cleaned_once(spark, base_dir, *columns))


def export_pseudonymized_sales(
    spark: SparkSession, base_dir: str, secret: bytes | None = None, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned sales with customer pseudonyms as headed CSV files, and return the exported rows.

    ``secret`` defaults to the environment variable ``TIDYLEDGER_SECRET``.
    Without one, a random secret is drawn and forgotten, so that the keys of
    this export match no other.  ``out_dir`` must not exist yet, and defaults to
    a new folder.
    """
    secret = secret or os.environ.get("TIDYLEDGER_SECRET", "").encode() or secrets.token_bytes(32)
    exported = replace_table(privacy.pseudonymized(cleaned_sales(spark, base_dir), secret), fresh_work_path(spark, "pseudonymized_source"))
    export_csv(exported, out_dir or fresh_work_path(spark, "pseudonymized_sales"))
    return exported
