"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each constant is a complete statement over the raw tables registered as views
under their own names (``sales_records``, ``fx_rates``).  The SQL restates the
cleaning rules independently of the Spark code, row by row with windows, so a
test that compares the two catches a misreading in either.  Ratios are rounded
half away from zero in exact integer arithmetic.
"""

from __future__ import annotations


def _hdiv(num: str, den: str, scale: int = 2, factor: int = 1, width: int = 38) -> str:
    """SQL for factor * num / den rounded half away from zero; num and den have at most 2 decimals."""
    n = f"CAST(({num}) * {100 * factor * 10**scale} AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs(NULLIF({d}, 0)))))"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({scale + 1},{scale})) AS DECIMAL({width},{scale}))"


_RAW = (
    "transaction_id, customer_id, customer_email, product_sku, quantity, amount, currency, "
    "order_date, ship_country, payment_method, category"
)

_COUNTRY_CASE = r"""CASE upper(regexp_replace(ship_country, '^\s+|\s+$', '', 'g'))
        WHEN 'UNITED STATES' THEN 'United States'
        WHEN 'USA' THEN 'United States'
        WHEN 'US' THEN 'United States'
        WHEN 'U.S.' THEN 'United States'
        WHEN 'U.S.A.' THEN 'United States'
        WHEN 'UNITED STATES OF AMERICA' THEN 'United States'
        WHEN 'AMERICA' THEN 'United States'
        WHEN 'UNITED KINGDOM' THEN 'United Kingdom'
        WHEN 'UK' THEN 'United Kingdom'
        WHEN 'ENGLAND' THEN 'United Kingdom'
        WHEN 'SCOTLAND' THEN 'United Kingdom'
        WHEN 'CANADA' THEN 'Canada'
        WHEN 'CA' THEN 'Canada'
        WHEN 'GERMANY' THEN 'Germany'
        WHEN 'DE' THEN 'Germany'
        WHEN 'DEUTSCHLAND' THEN 'Germany'
        WHEN 'FRANCE' THEN 'France'
        WHEN 'FR' THEN 'France'
        WHEN 'SPAIN' THEN 'Spain'
        WHEN 'ES' THEN 'Spain'
        WHEN 'ESPANA' THEN 'Spain'
        WHEN 'ITALY' THEN 'Italy'
        WHEN 'IT' THEN 'Italy'
        WHEN 'NETHERLANDS' THEN 'Netherlands'
        WHEN 'NL' THEN 'Netherlands'
        WHEN 'BELGIUM' THEN 'Belgium'
        WHEN 'BE' THEN 'Belgium'
        WHEN 'BELGIQUE' THEN 'Belgium'
        WHEN 'AUSTRALIA' THEN 'Australia'
        WHEN 'AU' THEN 'Australia'
        WHEN 'AUS' THEN 'Australia'
        WHEN 'JAPAN' THEN 'Japan'
        WHEN 'JP' THEN 'Japan'
        WHEN 'SOUTH KOREA' THEN 'South Korea'
        WHEN 'KR' THEN 'South Korea'
        WHEN 'INDIA' THEN 'India'
        WHEN 'IN' THEN 'India'
        WHEN 'MEXICO' THEN 'Mexico'
        WHEN 'MX' THEN 'Mexico'
        WHEN 'MÉXICO' THEN 'Mexico'
    END"""

_TITLE_CASE = r"""array_to_string(list_transform(
        regexp_extract_all(ship_country, '[\pL\pN]+|[^\pL\pN]+'),
        lambda x: CASE WHEN regexp_matches(x, '^[\pL\pN]') THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END
    ), '')"""

# Distinct raw lines with every cleaned value (one row per source_file, line_no).
STANDARDIZED_LINES_CTE = rf"""
lines AS (
    SELECT DISTINCT {_RAW}, source_file, line_no, received_at FROM sales_records
),
std0 AS (
    SELECT *,
        regexp_replace(amount, '^\s+|\s+$|[$€£¥]', '', 'g') AS _amt_body,
        CASE
            WHEN regexp_matches(order_date, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') AND CAST(substring(order_date, 1, 2) AS INTEGER) > 12
                THEN substring(order_date, 7, 4) || '-' || substring(order_date, 4, 2) || '-' || substring(order_date, 1, 2)
            WHEN regexp_matches(order_date, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
                THEN substring(order_date, 7, 4) || '-' || substring(order_date, 1, 2) || '-' || substring(order_date, 4, 2)
            WHEN regexp_matches(order_date, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$')
                THEN substring(order_date, 7, 4) || '-' || substring(order_date, 4, 2) || '-' || substring(order_date, 1, 2)
            WHEN regexp_matches(order_date, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') OR regexp_matches(order_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                THEN substring(order_date, 1, 4) || '-' || substring(order_date, 6, 2) || '-' || substring(order_date, 9, 2)
        END AS _iso,
        CASE WHEN regexp_matches(quantity, '^\s*[+-]?[0-9]+\s*$')
             THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS INTEGER) END AS _qty
    FROM lines
),
std1 AS (
    SELECT *,
        regexp_matches(_amt_body, '^\((.*)\)$') AS _amt_neg,
        regexp_replace(_amt_body, '^\((.*)\)$', '\1') AS _amt_inner
    FROM std0
),
std2 AS (
    SELECT *,
        CASE WHEN regexp_matches(_amt_inner, ',[0-9]{{1,2}}$')
             THEN regexp_replace(replace(_amt_inner, '.', ''), ',([0-9]{{1,2}})$', '.\1')
             ELSE replace(_amt_inner, ',', '') END AS _amt_text
    FROM std1
),
std3 AS (
    SELECT *,
        CASE WHEN regexp_matches(_amt_text, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
             THEN CASE WHEN _amt_neg THEN -TRY_CAST(_amt_text AS DECIMAL(18,2)) ELSE TRY_CAST(_amt_text AS DECIMAL(18,2)) END
        END AS amount_numeric,
        CASE WHEN left(amount, 1) = '$' THEN 'USD'
             WHEN left(amount, 1) = '€' THEN 'EUR'
             WHEN left(amount, 1) = '£' THEN 'GBP'
             WHEN left(amount, 1) = '¥' THEN 'JPY'
             WHEN currency IS NOT NULL AND currency <> '' THEN upper(currency)
             ELSE 'USD' END AS currency_detected
    FROM std2
),
std AS (
    SELECT *,
        CAST(round(amount_numeric * CASE currency_detected
            WHEN 'USD' THEN CAST(1 AS DECIMAL(18,8)) WHEN 'EUR' THEN CAST(1.08 AS DECIMAL(18,8))
            WHEN 'GBP' THEN CAST(1.26 AS DECIMAL(18,8)) WHEN 'JPY' THEN CAST(0.0067 AS DECIMAL(18,8))
            WHEN 'CAD' THEN CAST(0.74 AS DECIMAL(18,8)) ELSE CAST(1 AS DECIMAL(18,8)) END, 2) AS DECIMAL(18,2)) AS amount_usd,
        CASE WHEN _iso NOT LIKE '0000%' THEN CAST(try_strptime(_iso, '%Y-%m-%d') AS DATE) END AS order_date_clean,
        CASE WHEN customer_email IS NULL OR customer_email IN ('', 'NULL')
                THEN 'customer_' || coalesce(customer_id, '') || '@inferred.com'
             WHEN regexp_matches(customer_email, '@(gmail|yahoo|hotmail|outlook)$') THEN customer_email || '.com'
             WHEN customer_email LIKE '%@' THEN customer_email || 'domain.com'
             WHEN regexp_matches(customer_email, '^[^@]*@[^.]*$') THEN customer_email || '.com'
             ELSE lower(customer_email) END AS email_clean,
        CASE WHEN customer_email IS NULL OR customer_email IN ('', 'NULL') THEN 'Y' ELSE 'N' END AS email_was_inferred,
        CASE WHEN ship_country IS NOT NULL THEN coalesce({_COUNTRY_CASE}, {_TITLE_CASE}) END AS country_clean,
        CASE WHEN _qty BETWEEN 1 AND 100 THEN _qty ELSE 1 END AS quantity_clean,
        CASE WHEN _qty BETWEEN 1 AND 100 THEN 'N' ELSE 'Y' END AS quantity_was_adjusted,
        CASE WHEN category IS NULL OR category = '' THEN 'Uncategorized'
             WHEN upper(category) = 'HOME' THEN 'Home & Garden'
             WHEN upper(category) = 'TOYS & GAMES' THEN 'Toys'
             ELSE category END AS category_clean
    FROM std3
),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY (email_clean LIKE '%@%.%') DESC, order_date_clean ASC NULLS LAST,
                     coalesce(customer_email LIKE '%@%.%', false) DESC,
                     transaction_id ASC NULLS LAST, customer_id ASC NULLS LAST, customer_email ASC NULLS LAST,
                     product_sku ASC NULLS LAST, quantity ASC NULLS LAST, amount ASC NULLS LAST, currency ASC NULLS LAST,
                     order_date ASC NULLS LAST, ship_country ASC NULLS LAST, payment_method ASC NULLS LAST,
                     category ASC NULLS LAST, source_file, line_no) AS _rn,
        count(*) OVER (PARTITION BY transaction_id) AS _copies
    FROM std
),
staging AS (
    SELECT source_file, line_no, {_RAW}, amount_usd, currency_detected AS original_currency, order_date_clean,
           email_clean, country_clean, quantity_clean, category_clean, email_was_inferred, quantity_was_adjusted,
           CASE WHEN _rn = 1 THEN 'N' ELSE 'Y' END AS is_duplicate, received_at, amount_numeric
    FROM ranked
),
cleaned AS (
    SELECT transaction_id, customer_id, email_clean AS customer_email, product_sku, quantity_clean AS quantity,
           amount_usd, original_currency, order_date_clean AS order_date, country_clean AS ship_country,
           payment_method, category_clean AS category, email_was_inferred, quantity_was_adjusted
    FROM staging WHERE is_duplicate = 'N'
)"""

_WITH = "WITH " + STANDARDIZED_LINES_CTE

FACT_CTE = """,
fact AS (
    SELECT transaction_id, customer_id, product_sku, order_date,
        CAST(year(order_date) AS INTEGER) AS order_year, CAST(quarter(order_date) AS INTEGER) AS order_quarter,
        CAST(month(order_date) AS INTEGER) AS order_month, CAST(weekofyear(order_date) AS INTEGER) AS order_week,
        monthname(order_date) AS order_month_name, dayname(order_date) AS order_day_name,
        CASE WHEN dayofweek(order_date) IN (0, 6) THEN 'Weekend' WHEN order_date IS NOT NULL THEN 'Weekday' END AS day_type,
        quantity, amount_usd, CAST(amount_usd * quantity AS DECIMAL(28,2)) AS total_amount_usd,
        customer_email, ship_country, payment_method, category, original_currency, email_was_inferred, quantity_was_adjusted,
        CASE WHEN amount_usd < 50 THEN 'Small' WHEN amount_usd < 250 THEN 'Medium' WHEN amount_usd < 1000 THEN 'Large'
             WHEN amount_usd IS NOT NULL THEN 'Enterprise' END AS transaction_size,
        CASE WHEN ship_country IN ('United States', 'Canada', 'Mexico') THEN 'North America'
             WHEN ship_country IN ('United Kingdom', 'Germany', 'France', 'Spain', 'Italy', 'Netherlands', 'Belgium') THEN 'Europe'
             WHEN ship_country IN ('Japan', 'South Korea', 'India') THEN 'Asia'
             WHEN ship_country = 'Australia' THEN 'Oceania' ELSE 'Other' END AS region,
        TIMESTAMP '2025-01-31 00:00:00' AS processed_at
    FROM cleaned
)"""

CUSTOMER_CTE = f""",
cust_pref AS (
    SELECT customer_id,
        first(ship_country ORDER BY n_country DESC, ship_country ASC) FILTER (WHERE ship_country IS NOT NULL) AS primary_shipping_country
    FROM (SELECT customer_id, ship_country, count(*) AS n_country FROM cleaned GROUP BY ALL) GROUP BY customer_id
),
cust_pay AS (
    SELECT customer_id,
        first(payment_method ORDER BY n_pay DESC, payment_method ASC) FILTER (WHERE payment_method IS NOT NULL) AS preferred_payment_method
    FROM (SELECT customer_id, payment_method, count(*) AS n_pay FROM cleaned GROUP BY ALL) GROUP BY customer_id
),
cust_base AS (
    SELECT customer_id, min(customer_email) AS customer_email,
        count(DISTINCT transaction_id) AS total_transactions,
        count(DISTINCT product_sku) AS unique_products_purchased,
        count(DISTINCT category) AS unique_categories_purchased,
        CAST(sum(quantity) AS BIGINT) AS total_items_purchased,
        CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_spent_usd,
        count(amount_usd) AS _amounts,
        min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date
    FROM cleaned GROUP BY customer_id
),
customers AS (
    SELECT b.customer_id, b.customer_email, b.total_transactions, b.unique_products_purchased,
        b.unique_categories_purchased, b.total_items_purchased, b.total_spent_usd,
        {_hdiv("b.total_spent_usd", "b._amounts", width=18)} AS avg_transaction_value,
        b.first_purchase_date, b.last_purchase_date,
        CAST(b.last_purchase_date - b.first_purchase_date AS INTEGER) AS customer_lifetime_days,
        p.primary_shipping_country, q.preferred_payment_method,
        CASE WHEN b.total_transactions >= 7 THEN 'Frequent' WHEN b.total_transactions >= 4 THEN 'Regular'
             WHEN b.total_transactions >= 2 THEN 'Occasional' WHEN b.total_transactions >= 1 THEN 'One-time' END AS customer_segment,
        CAST(DATE '2025-01-31' - b.last_purchase_date AS INTEGER) AS days_since_last_purchase,
        b.total_transactions AS purchase_frequency,
        CAST(ntile(5) OVER (ORDER BY b.total_spent_usd ASC NULLS FIRST, b.customer_id ASC NULLS LAST) AS INTEGER) AS monetary_quintile
    FROM cust_base b
    JOIN cust_pref p ON b.customer_id IS NOT DISTINCT FROM p.customer_id
    JOIN cust_pay q ON b.customer_id IS NOT DISTINCT FROM q.customer_id
)"""

PRODUCT_CTE = f""",
prod_base AS (
    SELECT product_sku, category,
        count(DISTINCT transaction_id) AS times_ordered,
        count(DISTINCT customer_id) AS unique_customers,
        CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
        CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_revenue_usd,
        count(amount_usd) AS _amounts,
        min(amount_usd) AS min_selling_price, max(amount_usd) AS max_selling_price,
        stddev_samp(CAST(amount_usd AS DOUBLE)) AS price_volatility
    FROM cleaned GROUP BY product_sku, category
),
sku_mean AS (
    SELECT sum(r) AS s, count(r) AS k FROM (SELECT product_sku, sum(total_revenue_usd) AS r FROM prod_base GROUP BY product_sku)
),
products AS (
    SELECT product_sku, category, times_ordered, unique_customers, total_quantity_sold, total_revenue_usd,
        {_hdiv("total_revenue_usd", "_amounts", width=18)} AS avg_selling_price,
        min_selling_price, max_selling_price, price_volatility,
        CAST(rank() OVER (ORDER BY total_revenue_usd DESC NULLS LAST) AS BIGINT) AS revenue_rank,
        CAST(rank() OVER (ORDER BY times_ordered DESC) AS BIGINT) AS popularity_rank,
        CASE WHEN k > 0 AND total_revenue_usd * k > s THEN 'Above Average' ELSE 'Below Average' END AS performance_category
    FROM prod_base CROSS JOIN sku_mean
)"""

DAILY_CTE = f""",
daily_base AS (
    SELECT order_date, count(DISTINCT transaction_id) AS num_transactions, count(DISTINCT customer_id) AS unique_customers,
        CAST(sum(quantity) AS BIGINT) AS items_sold, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS daily_revenue_usd,
        count(amount_usd) AS _amounts
    FROM cleaned GROUP BY order_date
),
daily_win AS (
    SELECT *,
        sum(daily_revenue_usd) OVER (ORDER BY order_date ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _cum,
        sum(daily_revenue_usd) OVER (ORDER BY order_date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS _s7,
        count(daily_revenue_usd) OVER (ORDER BY order_date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS _n7,
        lag(daily_revenue_usd) OVER (ORDER BY order_date ASC NULLS LAST) AS _prev
    FROM daily_base
),
daily AS (
    SELECT order_date, dayname(order_date) AS day_name, num_transactions, unique_customers, items_sold, daily_revenue_usd,
        {_hdiv("daily_revenue_usd", "_amounts", width=18)} AS avg_transaction_value,
        CAST(_cum AS DECIMAL(28,2)) AS cumulative_revenue,
        {_hdiv("_s7", "_n7", width=28)} AS moving_avg_7day_revenue,
        CAST(_prev AS DECIMAL(28,2)) AS previous_day_revenue,
        {_hdiv("daily_revenue_usd - _prev", "_prev", factor=100, width=28)} AS day_over_day_growth_pct
    FROM daily_win
)"""

QUALITY_CTE = f""",
raw_counts AS (
    SELECT count(*) AS raw_rows, count(DISTINCT transaction_id) AS raw_ids,
        count(*) FILTER (WHERE customer_email IS NULL OR customer_email IN ('', 'NULL')) AS raw_missing_emails,
        count(*) FILTER (WHERE currency IS NULL OR currency = '') AS raw_missing_currency
    FROM sales_records
),
clean_counts AS (
    SELECT count(*) AS clean_rows, count(DISTINCT transaction_id) AS clean_ids,
        count(*) FILTER (WHERE email_was_inferred = 'Y') AS clean_inferred
    FROM cleaned
),
quality AS (
    SELECT 1 AS _o, 'Records Processed' AS metric, CAST(raw_rows AS DECIMAL(28,2)) AS before_cleaning,
        CAST(clean_rows AS DECIMAL(28,2)) AS after_cleaning, CAST(raw_rows - clean_rows AS DECIMAL(28,2)) AS difference,
        {_hdiv("raw_rows - clean_rows", "raw_rows", factor=100, width=28)} AS change_pct
    FROM raw_counts, clean_counts
    UNION ALL
    SELECT 2, 'Unique Transactions', CAST(raw_ids AS DECIMAL(28,2)), CAST(clean_ids AS DECIMAL(28,2)),
        CAST(raw_ids - clean_ids AS DECIMAL(28,2)), CAST(0 AS DECIMAL(28,2))
    FROM raw_counts, clean_counts
    UNION ALL
    SELECT 3, 'Missing Emails', CAST(raw_missing_emails AS DECIMAL(28,2)), CAST(clean_inferred AS DECIMAL(28,2)),
        CAST(raw_missing_emails - clean_inferred AS DECIMAL(28,2)),
        {_hdiv("raw_missing_emails - clean_inferred", "raw_missing_emails", factor=100, width=28)}
    FROM raw_counts, clean_counts
    UNION ALL
    SELECT 4, 'Data Completeness %', c, CAST(100 AS DECIMAL(28,2)), CAST(100 - c AS DECIMAL(28,2)), CAST(0 AS DECIMAL(28,2))
    FROM (SELECT {_hdiv("raw_rows - raw_missing_emails - raw_missing_currency", "raw_rows", factor=100, width=28)} AS c FROM raw_counts)
)"""

_LINE = "source_file, line_no"

NORMALIZE_AMOUNTS = _WITH + f"\nSELECT {_LINE}, amount, amount_numeric FROM std"
DETECT_CURRENCY = _WITH + f"\nSELECT {_LINE}, amount, currency, currency_detected FROM std"
CONVERT_CURRENCY_FIXED = _WITH + f"\nSELECT {_LINE}, amount_numeric, currency_detected, amount_usd FROM std"
STANDARDIZE_DATES = _WITH + f"\nSELECT {_LINE}, order_date, order_date_clean FROM std"
CLEAN_EMAILS = _WITH + f"\nSELECT {_LINE}, customer_email, email_clean, email_was_inferred FROM std"
STANDARDIZE_COUNTRIES = _WITH + f"\nSELECT {_LINE}, ship_country, country_clean FROM std"
REPAIR_QUANTITIES = _WITH + f"\nSELECT {_LINE}, quantity, quantity_clean, quantity_was_adjusted FROM std"
STANDARDIZE_CATEGORIES = _WITH + f"\nSELECT {_LINE}, category, category_clean FROM std"
CHOOSE_SURVIVORS = _WITH + "\nSELECT transaction_id, source_file, line_no, _copies AS copies FROM ranked WHERE _rn = 1"
AUDIT_FLAGS = _WITH + f"\nSELECT {_LINE}, transaction_id, email_was_inferred, quantity_was_adjusted, is_duplicate FROM staging"
BUILD_STAGING_SALES = _WITH + f"""
SELECT {_LINE}, {_RAW}, amount_usd, original_currency, order_date_clean, email_clean, country_clean, quantity_clean,
    category_clean, email_was_inferred, quantity_was_adjusted, is_duplicate
FROM staging"""
BUILD_CLEANED_SALES = _WITH + "\nSELECT * FROM cleaned"
INCREMENTAL_MERGE_CLEANED = BUILD_CLEANED_SALES
CLEANING_SUMMARY = _WITH + """
SELECT * FROM (
    SELECT 'Raw Records' AS metric, (SELECT count(*) FROM sales_records) AS value
    UNION ALL SELECT 'Cleaned Records', (SELECT count(*) FROM cleaned)
    UNION ALL SELECT 'Duplicates Removed', (SELECT count(*) FROM sales_records) - (SELECT count(*) FROM cleaned)
    UNION ALL SELECT 'Emails Inferred', (SELECT count(*) FROM cleaned WHERE email_was_inferred = 'Y')
    UNION ALL SELECT 'Quantities Adjusted', (SELECT count(*) FROM cleaned WHERE quantity_was_adjusted = 'Y')
)"""

# ------------------------------------------------------------------ profiling
RECORD_COUNT = "SELECT count(*) AS total_records FROM sales_records"
KEY_DUPLICATION = """
SELECT count(*) AS total_rows, count(DISTINCT transaction_id) AS unique_transactions,
    count(*) - count(DISTINCT transaction_id) AS duplicate_count
FROM sales_records"""
NULL_PROFILE = f"""
WITH c AS (
    SELECT 'customer_email' AS column_name, count(*) AS total_records, count(customer_email) AS non_null_records FROM sales_records
    UNION ALL SELECT 'currency', count(*), count(currency) FROM sales_records
    UNION ALL SELECT 'category', count(*), count(category) FROM sales_records
)
SELECT column_name, total_records, non_null_records, total_records - non_null_records AS null_records,
    CAST({_hdiv("total_records - non_null_records", "total_records", factor=100, width=5)} AS DECIMAL(5,2)) AS null_percentage
FROM c ORDER BY null_percentage DESC NULLS LAST, column_name"""

_DATE_SHAPE = """CASE WHEN regexp_matches(order_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN 'MM/DD/YYYY'
         WHEN regexp_matches(order_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN 'DD-MM-YYYY'
         WHEN regexp_matches(order_date, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') THEN 'YYYY/MM/DD'
         WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN 'YYYY-MM-DD'
         ELSE 'OTHER' END"""
_AMOUNT_SHAPE = """CASE WHEN left(amount, 1) = '$' THEN 'USD Symbol' WHEN left(amount, 1) = '€' THEN 'EUR Symbol'
         WHEN left(amount, 1) = '£' THEN 'GBP Symbol' WHEN left(amount, 1) = '¥' THEN 'JPY Symbol'
         WHEN contains(amount, ',') THEN 'Contains Comma' WHEN starts_with(amount, '(') THEN 'Negative (Parentheses)'
         WHEN regexp_matches(amount, '^[0-9.]+$') THEN 'Clean Numeric' ELSE 'Other Format' END"""

DATE_FORMAT_PROFILE = f"""
SELECT order_date, count(*) AS occurrences, {_DATE_SHAPE} AS date_format
FROM sales_records GROUP BY order_date ORDER BY occurrences DESC, order_date ASC NULLS LAST LIMIT 10"""
AMOUNT_FORMAT_PROFILE = f"""
SELECT amount, {_AMOUNT_SHAPE} AS amount_format, count(*) AS occurrences
FROM sales_records GROUP BY amount ORDER BY occurrences DESC, amount ASC NULLS LAST LIMIT 15"""
CURRENCY_COUNTS = "SELECT currency, count(*) AS count FROM sales_records GROUP BY currency ORDER BY count DESC, currency"
COUNTRY_CASE_VARIANTS = """
SELECT upper(ship_country) AS country_upper, count(*) AS count,
    array_to_string(list_sort(list_distinct(list(ship_country))), ', ') AS variations
FROM sales_records GROUP BY upper(ship_country)
HAVING count(DISTINCT ship_country) >= 2 ORDER BY country_upper"""
DUPLICATE_CONFLICTS = """
SELECT transaction_id, count(*) AS duplicate_count,
    CASE WHEN count(customer_email) > 0 THEN array_to_string(list_sort(list_distinct(list(customer_email))), ', ') END AS email_variations,
    CASE WHEN count(amount) > 0 THEN array_to_string(list_sort(list_distinct(list(amount))), ', ') END AS amount_variations,
    CASE WHEN count(order_date) > 0 THEN array_to_string(list_sort(list_distinct(list(order_date))), ', ') END AS date_variations
FROM sales_records GROUP BY transaction_id HAVING count(*) > 1"""
SUSPICIOUS_QUANTITIES = """
SELECT quantity, count(*) AS occurrences FROM sales_records
WHERE quantity IN ('0', '-1', '-2', '-5', '999', '99999') OR NOT regexp_matches(quantity, '^[0-9]+$')
GROUP BY quantity ORDER BY occurrences DESC"""
EMAIL_ISSUES = """
SELECT customer_email,
    CASE WHEN customer_email IS NULL THEN 'NULL' WHEN NOT contains(customer_email, '@') THEN 'Missing @'
         WHEN customer_email NOT LIKE '%@%.%' THEN 'Invalid Domain' WHEN customer_email LIKE '%@' THEN 'Ends with @' END AS email_issue,
    count(*) AS occurrences
FROM sales_records
WHERE customer_email IS NULL OR customer_email NOT LIKE '%@%.%' OR customer_email LIKE '%@'
GROUP BY customer_email ORDER BY occurrences DESC"""
RAW_QUALITY_SUMMARY = """
WITH s AS (
    SELECT count(*) AS total, count(DISTINCT transaction_id) AS uniq,
        count(*) FILTER (WHERE customer_email IS NULL OR customer_email IN ('', 'NULL')) AS emails,
        count(*) FILTER (WHERE currency IS NULL OR currency = '') AS cur,
        count(*) FILTER (WHERE category IS NULL OR category = '') AS cat,
        count(*) FILTER (WHERE regexp_matches(quantity, '^\\s*[+-]?[0-9]+\\s*$')
                           AND TRY_CAST(regexp_replace(quantity, '^\\s+|\\s+$', '', 'g') AS INTEGER) < 0) AS neg,
        count(*) FILTER (WHERE quantity = '0') AS zero
    FROM sales_records
)
SELECT 'Total Records' AS metric, total AS value FROM s
UNION ALL SELECT 'Unique Transactions', uniq FROM s
UNION ALL SELECT 'Duplicate Records', total - uniq FROM s
UNION ALL SELECT 'Missing Emails', emails FROM s
UNION ALL SELECT 'Missing Currency', cur FROM s
UNION ALL SELECT 'Missing Category', cat FROM s
UNION ALL SELECT 'Negative Quantities', neg FROM s
UNION ALL SELECT 'Zero Quantities', zero FROM s"""
FORMAT_SHARES = f"""
WITH labelled AS (
    SELECT 'date_format' AS dimension, {_DATE_SHAPE} AS label FROM sales_records
    UNION ALL SELECT 'amount_format', {_AMOUNT_SHAPE} FROM sales_records
), total AS (SELECT count(*) AS n FROM sales_records)
SELECT dimension, label, count(*) AS rows,
    CAST({_hdiv("count(*)", "any_value(n)", factor=100, width=5)} AS DECIMAL(5,2)) AS share_pct
FROM labelled, total GROUP BY dimension, label"""

# ----------------------------------------------------------------- validation
def _check(name: str, cond: str, fail: str = "FAILED") -> str:
    return _WITH + f"""
SELECT '{name}' AS test_name, CASE WHEN n = 0 THEN 'PASSED' ELSE '{fail}' END AS status, n AS issue_count
FROM (SELECT count(*) FILTER (WHERE {cond}) AS n FROM cleaned)"""


CHECK_NOT_NULL = _check(
    "NULL Check",
    "transaction_id IS NULL OR customer_id IS NULL OR customer_email IS NULL OR order_date IS NULL OR amount_usd IS NULL",
)
CHECK_UNIQUE_IDS = _WITH + """
SELECT 'Duplicate Check' AS test_name, CASE WHEN n = 0 THEN 'PASSED' ELSE 'FAILED' END AS status, n AS issue_count
FROM (SELECT count(*) AS n FROM (SELECT transaction_id FROM cleaned GROUP BY transaction_id HAVING count(*) > 1))"""
CHECK_EMAIL_FORMAT = _check(
    "Email Format Check",
    "customer_email NOT LIKE '%@%.%' OR customer_email LIKE '@%' OR customer_email LIKE '%@' OR length(customer_email) < 5",
)
CHECK_DATE_RANGE = _check("Date Range Check", "order_date < DATE '2024-01-01' OR order_date > DATE '2024-12-31'")
CHECK_AMOUNT_RANGE = _check("Amount Validation", "amount_usd <= 0 OR amount_usd > 100000")
CHECK_QUANTITY_RANGE = _check("Quantity Check", "quantity <= 0 OR quantity > 100")
CHECK_COUNTRY_CARDINALITY = _WITH + """
SELECT 'Country Standardization' AS test_name, CASE WHEN n <= 20 THEN 'PASSED' ELSE 'WARNING' END AS status, n AS issue_count
FROM (SELECT count(DISTINCT ship_country) AS n FROM cleaned)"""
CHECK_CURRENCY_POPULATED = _check("Currency Tracking", "original_currency IS NULL", "WARNING")
COMPLETENESS_SCORE = _WITH + f"""
SELECT 'Data Completeness Score' AS test_name,
    CAST({_hdiv("a + b + c", "3 * n", factor=100, width=5)} AS DECIMAL(5,2)) AS score_pct
FROM (SELECT count(*) AS n, count(transaction_id) AS a, count(customer_email) AS b,
             count(*) FILTER (WHERE email_was_inferred = 'N') AS c FROM cleaned)"""
_OUTLIER_STATS = """,
ostats AS (
    SELECT CAST(sum(amount_usd) AS DOUBLE) / count(amount_usd) AS m, stddev_samp(CAST(amount_usd AS DOUBLE)) AS s FROM cleaned
)"""
_OUTLIER = "(s IS NOT NULL AND s <> 0 AND (CAST(amount_usd AS DOUBLE) > m + 3 * s OR CAST(amount_usd AS DOUBLE) < m - 3 * s))"
CHECK_AMOUNT_OUTLIERS = _WITH + _OUTLIER_STATS + f"""
SELECT 'Statistical Outliers' AS test_name, CASE WHEN n = 0 THEN 'PASSED' ELSE 'INFO' END AS status, n AS issue_count
FROM (SELECT count(*) FILTER (WHERE coalesce({_OUTLIER}, false)) AS n FROM cleaned, ostats)"""
FLAG_AMOUNT_OUTLIERS = _WITH + _OUTLIER_STATS + f"""
SELECT transaction_id, amount_usd, CASE WHEN coalesce({_OUTLIER}, false) THEN 'Y' ELSE 'N' END AS is_outlier
FROM cleaned, ostats"""

_SUITE_CTE = """,
suite AS (
    SELECT test_order, test_name, CASE WHEN issue_count = 0 THEN 'PASSED' ELSE 'FAILED' END AS status, issue_count,
        CASE WHEN issue_count = 0 THEN '✓' ELSE '✗' END AS symbol
    FROM (
        SELECT 1 AS test_order, 'Critical Fields NULL Check' AS test_name,
            (SELECT count(*) FROM cleaned WHERE transaction_id IS NULL OR customer_id IS NULL OR customer_email IS NULL) AS issue_count
        UNION ALL SELECT 2, 'Duplicate Transaction IDs',
            (SELECT count(*) FROM (SELECT transaction_id FROM cleaned GROUP BY transaction_id HAVING count(*) > 1))
        UNION ALL SELECT 3, 'Email Format Validation', (SELECT count(*) FROM cleaned WHERE customer_email NOT LIKE '%@%.%')
        UNION ALL SELECT 4, 'Amount Range Validation', (SELECT count(*) FROM cleaned WHERE amount_usd <= 0 OR amount_usd > 100000)
        UNION ALL SELECT 5, 'Quantity Validation', (SELECT count(*) FROM cleaned WHERE quantity <= 0 OR quantity > 100)
    )
)"""
VALIDATION_SUITE = _WITH + _SUITE_CTE + "\nSELECT test_order, test_name, status, issue_count, symbol FROM suite"
VALIDATION_DETAILS = _WITH + _SUITE_CTE + """
SELECT test_name, status,
    CASE WHEN issue_count = 0 THEN 'No issues found' ELSE CAST(issue_count AS VARCHAR) || ' issues found' END AS details, symbol
FROM suite ORDER BY test_order"""
VALIDATION_SCORE = _WITH + _SUITE_CTE + f"""
SELECT 'Overall Validation Score: ' || CAST({_hdiv("p", "n", scale=1, factor=100, width=5)} AS VARCHAR)
    || '% (' || CAST(p AS VARCHAR) || '/' || CAST(n AS VARCHAR) || ' tests passed)' AS validation_summary
FROM (SELECT count(*) FILTER (WHERE status = 'PASSED') AS p, count(*) AS n FROM suite)"""

# ---------------------------------------------------------------------- marts
BUILD_SALES_FACT = _WITH + FACT_CTE + "\nSELECT * FROM fact"
BUILD_CUSTOMER_SUMMARY = _WITH + CUSTOMER_CTE + "\nSELECT * FROM customers"
BUILD_PRODUCT_PERFORMANCE = _WITH + PRODUCT_CTE + "\nSELECT * FROM products"
BUILD_DAILY_SALES_SUMMARY = _WITH + DAILY_CTE + "\nSELECT * FROM daily ORDER BY order_date ASC NULLS LAST"
BUILD_DATA_QUALITY_METRICS = _WITH + QUALITY_CTE + \
    "\nSELECT metric, before_cleaning, after_cleaning, difference, change_pct FROM quality ORDER BY _o"

_PLAIN = "CAST(CAST({x} AS DECIMAL(38,2)) AS VARCHAR)"
QUALITY_IMPROVEMENTS = _WITH + QUALITY_CTE + f"""
SELECT metric,
    'Before: ' || coalesce({_PLAIN.format(x="before_cleaning")}, '') || ' | After: ' || coalesce({_PLAIN.format(x="after_cleaning")}, '')
    || ' | Improvement: ' || CASE WHEN change_pct > 0 THEN '+' ELSE '' END || coalesce({_PLAIN.format(x="change_pct")}, '') || '%' AS details
FROM quality ORDER BY _o"""

EXECUTIVE_KPIS = _WITH + FACT_CTE + """
SELECT metric, value FROM (
    SELECT 1 AS o, 'Total Transactions Processed: ' || CAST(count(DISTINCT transaction_id) AS VARCHAR) AS metric,
        'Date Range: ' || coalesce(strftime(min(order_date), '%Y-%m-%d'), '') || ' to ' || coalesce(strftime(max(order_date), '%Y-%m-%d'), '') AS value
    FROM fact
    UNION ALL SELECT 2, 'Total Revenue (USD): ', '$' || coalesce(format('{:,.2f}', sum(amount_usd)), '') FROM fact
    UNION ALL SELECT 3, 'Unique Customers: ', CAST(count(DISTINCT customer_id) AS VARCHAR) FROM fact
    UNION ALL SELECT 4, 'Unique Products: ', CAST(count(DISTINCT product_sku) AS VARCHAR) FROM fact
    UNION ALL SELECT 5, 'Countries Served: ', CAST(count(DISTINCT ship_country) AS VARCHAR) FROM fact
) ORDER BY o"""


def _top(label: str, key: str) -> str:
    return f"""SELECT '{label}' AS metric, coalesce(k, '') || ' ($' || coalesce({_PLAIN.format(x="r")}, '') || ')' AS value
    FROM (SELECT {key} AS k, sum(amount_usd) AS r FROM fact GROUP BY {key}
          ORDER BY r DESC NULLS LAST, k ASC NULLS LAST LIMIT 1)"""


TOP_ENTITIES = _WITH + FACT_CTE + f"""
{_top("Top Customer: ", "customer_id")}
UNION ALL {_top("Top Product: ", "product_sku")}
UNION ALL {_top("Top Market: ", "ship_country")}"""

# -------------------------------------------------------------------- reports
_MEDIAN = """
    SELECT CAST(CASE WHEN n = 0 THEN NULL ELSE
        (sign(lo + hi) * ((abs(CAST((lo + hi) * 100 AS HUGEINT)) + 1) // 2)) END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS median
    FROM (SELECT count(*) AS n,
                 max(a) FILTER (WHERE r = (n_all + 1) // 2) AS lo, max(a) FILTER (WHERE r = n_all // 2 + 1) AS hi
          FROM (SELECT amount_usd AS a, row_number() OVER (ORDER BY amount_usd) AS r, count(*) OVER () AS n_all
                FROM cleaned WHERE amount_usd IS NOT NULL))"""
IMPUTE_MEDIAN_AMOUNTS = _WITH + f""",
med AS ({_MEDIAN})
SELECT transaction_id, amount_usd, CAST(coalesce(amount_usd, median) AS DECIMAL(18,2)) AS amount_usd_filled,
    CASE WHEN amount_usd IS NULL AND median IS NOT NULL THEN 'Y' ELSE 'N' END AS amount_was_imputed
FROM cleaned, med"""
TRANSACTION_DISTRIBUTION = _WITH + f""",
med AS ({_MEDIAN}),
topcat AS (SELECT category AS top_category, count(*) AS top_category_count FROM cleaned WHERE category IS NOT NULL
           GROUP BY category ORDER BY top_category_count DESC, category LIMIT 1),
topctry AS (SELECT ship_country AS top_country, count(*) AS top_country_count FROM cleaned WHERE ship_country IS NOT NULL
            GROUP BY ship_country ORDER BY top_country_count DESC, ship_country LIMIT 1),
base AS (SELECT count(*) AS transactions, {_hdiv("sum(amount_usd)", "count(amount_usd)", width=18)} AS avg_amount,
                min(amount_usd) AS min_amount, max(amount_usd) AS max_amount FROM cleaned)
SELECT transactions, avg_amount, CAST(median AS DECIMAL(18,2)) AS median_amount, min_amount, max_amount,
    top_category, top_category_count, top_country, top_country_count
FROM base, med LEFT JOIN topcat ON true LEFT JOIN topctry ON true"""
REPEAT_CUSTOMER_STATS = _WITH + f"""
SELECT customers, transactions, {_hdiv("transactions", "customers", width=18)} AS avg_transactions_per_customer,
    repeat_customers, CAST({_hdiv("repeat_customers", "customers", factor=100, width=5)} AS DECIMAL(5,2)) AS repeat_share_pct
FROM (SELECT count(*) AS customers, coalesce(sum(n_rows), 0) AS transactions, count(*) FILTER (WHERE n_ids >= 2) AS repeat_customers
      FROM (SELECT customer_id, count(*) AS n_rows, count(DISTINCT transaction_id) AS n_ids
            FROM cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id))"""


def _impact(name: str, cond: str) -> str:
    return f"""SELECT '{name}' AS metric, count(*) FILTER (WHERE {cond}) AS rows,
        CAST({_hdiv(f"count(*) FILTER (WHERE {cond})", "count(*)", factor=100, width=5)} AS DECIMAL(5,2)) AS pct,
        CAST(sum(amount_usd) FILTER (WHERE {cond}) AS DECIMAL(28,2)) AS revenue_usd FROM staging"""


CLEANING_IMPACT = _WITH + "\n" + "\nUNION ALL ".join(
    _impact(n, c)
    for n, c in [
        ("Emails Inferred", "email_was_inferred = 'Y'"),
        ("Emails Repaired", "email_was_inferred = 'N' AND email_clean IS DISTINCT FROM customer_email"),
        ("Quantities Adjusted", "quantity_was_adjusted = 'Y'"),
        ("Dates Unreadable", "order_date_clean IS NULL"),
        ("Amounts Unparsable", "amount_usd IS NULL"),
        ("Countries Changed", "country_clean IS DISTINCT FROM ship_country"),
        ("Categories Changed", "category_clean IS DISTINCT FROM category"),
        ("Foreign Currency", "original_currency IS DISTINCT FROM 'USD'"),
        ("Duplicate Rows", "is_duplicate = 'Y'"),
    ]
)

_FIELDS = [
    ("transaction_id", "transaction_id"), ("customer_id", "customer_id"), ("customer_email", "customer_email"),
    ("product_sku", "product_sku"), ("quantity", "quantity"), ("amount", "amount_usd"), ("currency", "original_currency"),
    ("order_date", "order_date"), ("ship_country", "ship_country"), ("payment_method", "payment_method"),
    ("category", "category"),
]


def _present(col: str) -> str:
    c = f"CAST({col} AS VARCHAR)"
    return f"({c} IS NOT NULL AND regexp_replace({c}, '^\\s+|\\s+$', '', 'g') <> '' AND {c} <> 'NULL')"


FIELD_COMPLETENESS = _WITH + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{raw}' AS field,
        CAST({_hdiv(f"(SELECT count(*) FILTER (WHERE {_present(raw)}) FROM sales_records)", "(SELECT count(*) FROM sales_records)", factor=100, width=5)} AS DECIMAL(5,2)) AS before_pct,
        CAST({_hdiv(f"(SELECT count(*) FILTER (WHERE {_present(clean)}) FROM cleaned)", "(SELECT count(*) FROM cleaned)", factor=100, width=5)} AS DECIMAL(5,2)) AS after_pct"""
    for raw, clean in _FIELDS
)

REVENUE_BY_REGION_MONTH = _WITH + FACT_CTE + f"""
SELECT order_year, order_month, region, transactions, items, revenue_usd,
    CAST({_hdiv("revenue_usd", "sum(revenue_usd) OVER (PARTITION BY order_year, order_month)", factor=100, width=5)} AS DECIMAL(5,2)) AS revenue_share_pct
FROM (SELECT order_year, order_month, region, count(DISTINCT transaction_id) AS transactions, CAST(sum(quantity) AS BIGINT) AS items,
             CAST(sum(amount_usd) AS DECIMAL(28,2)) AS revenue_usd
      FROM fact GROUP BY order_year, order_month, region)"""
SEGMENT_CATEGORY_MIX = _WITH + FACT_CTE + CUSTOMER_CTE + """
SELECT c.customer_segment, f.category, count(DISTINCT f.customer_id) AS customers,
    count(DISTINCT f.transaction_id) AS transactions, CAST(sum(f.amount_usd) AS DECIMAL(28,2)) AS revenue_usd
FROM fact f LEFT JOIN customers c ON f.customer_id IS NOT DISTINCT FROM c.customer_id
GROUP BY c.customer_segment, f.category"""
REVENUE_BY_CURRENCY = _WITH + f"""
SELECT original_currency, transactions, amount_local, revenue_usd, unparsed,
    CAST({_hdiv("revenue_usd", "sum(revenue_usd) OVER ()", factor=100, width=5)} AS DECIMAL(5,2)) AS usd_share_pct
FROM (SELECT original_currency, count(*) AS transactions, CAST(sum(amount_numeric) AS DECIMAL(28,2)) AS amount_local,
             CAST(sum(amount_usd) AS DECIMAL(28,2)) AS revenue_usd, count(*) FILTER (WHERE amount_numeric IS NULL) AS unparsed
      FROM staging WHERE is_duplicate = 'N' GROUP BY original_currency)"""
DUPLICATE_TIMING = _WITH + f"""
SELECT CAST(l.h AS INTEGER) AS arrival_hour, l.lines, l.duplicates, r.n - l.lines AS reloaded_rows,
    CAST({_hdiv("l.duplicates", "l.lines", factor=100, width=5)} AS DECIMAL(5,2)) AS duplicate_pct
FROM (SELECT hour(received_at AT TIME ZONE 'UTC') AS h, count(*) AS lines, count(*) FILTER (WHERE is_duplicate = 'Y') AS duplicates
      FROM staging GROUP BY ALL) l
JOIN (SELECT hour(received_at AT TIME ZONE 'UTC') AS h, count(*) AS n FROM sales_records GROUP BY ALL) r ON l.h = r.h
ORDER BY arrival_hour"""
FEED_RECONCILIATION = _WITH + """
SELECT r.source_file, r.raw_rows, r.raw_rows - l.n_lines AS repeated_rows, l.survivors, l.duplicates
FROM (SELECT source_file, count(*) AS raw_rows FROM sales_records GROUP BY source_file) r
JOIN (SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE is_duplicate = 'N') AS survivors,
             count(*) FILTER (WHERE is_duplicate = 'Y') AS duplicates FROM staging GROUP BY source_file) l
  ON r.source_file = l.source_file"""
_BAD = """
    count(*) FILTER (WHERE email_was_inferred = 'Y') AS missing_email,
    count(*) FILTER (WHERE amount_usd IS NULL OR amount_usd <= 0 OR amount_usd > 100000) AS bad_amount,
    count(*) FILTER (WHERE order_date_clean IS NULL OR order_date_clean < DATE '2024-01-01' OR order_date_clean > DATE '2024-12-31') AS bad_date,
    count(*) FILTER (WHERE quantity_was_adjusted = 'Y') AS adjusted_quantity"""
BATCH_QUALITY_CHECKS = _WITH + f""",
pairs AS (
    SELECT source_file, received_at, transaction_id, count(*) AS n_lines FROM std
    WHERE transaction_id IS NOT NULL GROUP BY ALL
),
firsts AS (SELECT transaction_id, min((received_at, source_file)) AS first_seen FROM pairs GROUP BY transaction_id),
ids AS (
    SELECT p.source_file, count(*) AS ids, count(*) FILTER (WHERE n_lines >= 2) AS ids_repeated_in_file,
        count(*) FILTER (WHERE f.first_seen < (p.received_at, p.source_file)) AS ids_seen_before
    FROM pairs p JOIN firsts f ON p.transaction_id = f.transaction_id GROUP BY p.source_file
),
per_file AS (SELECT source_file, max(received_at) AS received_at, count(*) AS distinct_rows, {_BAD} FROM std GROUP BY source_file)
SELECT r.source_file, f.received_at, r.rows, f.distinct_rows, coalesce(i.ids, 0) AS ids,
    coalesce(i.ids_repeated_in_file, 0) AS ids_repeated_in_file, coalesce(i.ids_seen_before, 0) AS ids_seen_before,
    f.missing_email, f.bad_amount, f.bad_date, f.adjusted_quantity
FROM (SELECT source_file, count(*) AS rows FROM sales_records GROUP BY source_file) r
JOIN per_file f ON r.source_file = f.source_file
LEFT JOIN ids i ON r.source_file = i.source_file"""
STREAM_VALIDATION_BY_DAY = _WITH + """,
all_rows AS (
    SELECT s.* FROM sales_records r JOIN std s ON r.source_file = s.source_file AND r.line_no = s.line_no
)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, count(*) AS rows,
    count(*) FILTER (WHERE email_was_inferred = 'Y') AS missing_email,
    count(*) FILTER (WHERE amount_usd IS NULL OR amount_usd <= 0 OR amount_usd > 100000) AS bad_amount,
    count(*) FILTER (WHERE order_date_clean IS NULL OR order_date_clean < DATE '2024-01-01' OR order_date_clean > DATE '2024-12-31') AS bad_date,
    count(*) FILTER (WHERE quantity_was_adjusted = 'Y') AS adjusted_quantity,
    count(*) FILTER (WHERE transaction_id IS NULL OR transaction_id = '') AS missing_id
FROM all_rows GROUP BY ALL ORDER BY arrival_date"""
CONVERT_CURRENCY_DATED = _WITH + """,
valid AS (
    SELECT currency, rate_date, arg_max(usd_rate, published_at) AS usd_rate
    FROM fx_rates WHERE usd_rate IS NOT NULL GROUP BY currency, rate_date
)
SELECT s.source_file, s.line_no, s.currency_detected, s.order_date_clean,
    CASE WHEN s.currency_detected = 'USD' THEN s.order_date_clean ELSE v.rate_date END AS rate_date,
    CAST(CASE WHEN s.currency_detected = 'USD' THEN 1 ELSE v.usd_rate END AS DECIMAL(18,8)) AS usd_rate,
    CAST(round(s.amount_numeric * CAST(CASE WHEN s.currency_detected = 'USD' THEN 1 ELSE v.usd_rate END AS DECIMAL(18,8)), 2) AS DECIMAL(18,2)) AS amount_usd_dated
FROM std s ASOF LEFT JOIN valid v ON s.currency_detected = v.currency AND s.order_date_clean >= v.rate_date"""
REVENUE_RECONCILIATION = _WITH + FACT_CTE + CUSTOMER_CTE + PRODUCT_CTE + DAILY_CTE + """
SELECT 'cleaned_sales_data' AS table_name, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS revenue_usd, count(*) AS rows FROM cleaned
UNION ALL SELECT 'sales_fact', CAST(sum(amount_usd) AS DECIMAL(28,2)), count(*) FROM fact
UNION ALL SELECT 'customer_summary', CAST(sum(total_spent_usd) AS DECIMAL(28,2)), count(*) FROM customers
UNION ALL SELECT 'product_performance', CAST(sum(total_revenue_usd) AS DECIMAL(28,2)), count(*) FROM products
UNION ALL SELECT 'daily_sales_summary', CAST(sum(daily_revenue_usd) AS DECIMAL(28,2)), count(*) FROM daily"""
REFRESH_SALES_MARTS = _WITH + FACT_CTE + CUSTOMER_CTE + PRODUCT_CTE + DAILY_CTE + QUALITY_CTE + """
SELECT 'staging_sales_data' AS table_name, count(*) AS row_count FROM staging
UNION ALL SELECT 'cleaned_sales_data', count(*) FROM cleaned
UNION ALL SELECT 'validation_results', 5
UNION ALL SELECT 'sales_fact', count(*) FROM fact
UNION ALL SELECT 'customer_summary', count(*) FROM customers
UNION ALL SELECT 'product_performance', count(*) FROM products
UNION ALL SELECT 'daily_sales_summary', count(*) FROM daily
UNION ALL SELECT 'data_quality_metrics', count(*) FROM quality"""
EXPORT_SALES_CSV = _WITH + CUSTOMER_CTE + PRODUCT_CTE + """
SELECT 'cleaned_sales_data' AS table_name, count(*) AS rows_written FROM cleaned
UNION ALL SELECT 'sales_fact', count(*) FROM cleaned
UNION ALL SELECT 'customer_summary', count(*) FROM customers
UNION ALL SELECT 'product_performance', count(*) FROM products"""

REVENUE_BY_PAYMENT_METHOD = _WITH + FACT_CTE + f"""
SELECT order_year, order_month, payment_method, count(DISTINCT transaction_id) AS transactions,
    CAST(sum(amount_usd) AS DECIMAL(28,2)) AS revenue_usd,
    {_hdiv("sum(amount_usd)", "count(amount_usd)", width=18)} AS avg_transaction_value
FROM fact GROUP BY order_year, order_month, payment_method"""
FEED_REJECTS_BY_REASON = r"""
WITH t AS (
    SELECT source_file, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text FROM feed_lines
), c AS (
    SELECT source_file, line_no, length(text) - length(replace(text, '"', '')) AS quotes,
        length(regexp_replace(text, '"[^"]*"', '', 'g'))
            - length(replace(regexp_replace(text, '"[^"]*"', '', 'g'), ',', '')) + 1 AS fields
    FROM t WHERE line_no <> 1 AND text <> ''
), r AS (
    SELECT source_file, line_no,
        CASE WHEN quotes % 2 = 1 THEN 'unclosed quote' WHEN fields > 11 THEN 'too many fields'
             WHEN fields < 11 THEN 'too few fields' END AS reason
    FROM c
)
SELECT source_file, reason, count(*) AS rejected_lines, min(line_no) AS first_line_no
FROM r WHERE reason IS NOT NULL GROUP BY source_file, reason"""

SURVIVOR_CHANGES = _WITH + """,
firsts AS (
    SELECT transaction_id, count(DISTINCT source_file) AS deliveries,
        arg_min_null(source_file, (received_at, source_file, line_no)) AS first_source_file,
        arg_min_null(amount_usd, (received_at, source_file, line_no)) AS first_amount_usd,
        arg_min_null(order_date_clean, (received_at, source_file, line_no)) AS first_order_date
    FROM std GROUP BY transaction_id HAVING count(DISTINCT source_file) >= 2
)
SELECT f.transaction_id, f.deliveries, f.first_source_file, k.source_file AS kept_source_file,
    f.first_amount_usd, k.amount_usd AS kept_amount_usd, f.first_order_date, k.order_date_clean AS kept_order_date,
    CASE WHEN f.first_amount_usd IS NOT DISTINCT FROM k.amount_usd AND f.first_order_date IS NOT DISTINCT FROM k.order_date_clean
         THEN 'N' ELSE 'Y' END AS changed
FROM firsts f LEFT JOIN (SELECT * FROM staging WHERE is_duplicate = 'N') k ON f.transaction_id IS NOT DISTINCT FROM k.transaction_id"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "normalize_amounts": NORMALIZE_AMOUNTS,
    "detect_currency": DETECT_CURRENCY,
    "convert_currency_fixed": CONVERT_CURRENCY_FIXED,
    "standardize_dates": STANDARDIZE_DATES,
    "clean_emails": CLEAN_EMAILS,
    "standardize_countries": STANDARDIZE_COUNTRIES,
    "repair_quantities": REPAIR_QUANTITIES,
    "standardize_categories": STANDARDIZE_CATEGORIES,
    "choose_survivors": CHOOSE_SURVIVORS,
    "audit_flags": AUDIT_FLAGS,
    "build_staging_sales": BUILD_STAGING_SALES,
    "build_cleaned_sales": BUILD_CLEANED_SALES,
    "incremental_merge_cleaned": INCREMENTAL_MERGE_CLEANED,
    "cleaning_summary": CLEANING_SUMMARY,
    "record_count": RECORD_COUNT,
    "key_duplication": KEY_DUPLICATION,
    "null_profile": NULL_PROFILE,
    "date_format_profile": DATE_FORMAT_PROFILE,
    "amount_format_profile": AMOUNT_FORMAT_PROFILE,
    "currency_counts": CURRENCY_COUNTS,
    "country_case_variants": COUNTRY_CASE_VARIANTS,
    "duplicate_conflicts": DUPLICATE_CONFLICTS,
    "suspicious_quantities": SUSPICIOUS_QUANTITIES,
    "email_issues": EMAIL_ISSUES,
    "raw_quality_summary": RAW_QUALITY_SUMMARY,
    "format_shares": FORMAT_SHARES,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique_ids": CHECK_UNIQUE_IDS,
    "check_email_format": CHECK_EMAIL_FORMAT,
    "check_date_range": CHECK_DATE_RANGE,
    "check_amount_range": CHECK_AMOUNT_RANGE,
    "check_quantity_range": CHECK_QUANTITY_RANGE,
    "check_country_cardinality": CHECK_COUNTRY_CARDINALITY,
    "check_currency_populated": CHECK_CURRENCY_POPULATED,
    "completeness_score": COMPLETENESS_SCORE,
    "check_amount_outliers": CHECK_AMOUNT_OUTLIERS,
    "flag_amount_outliers": FLAG_AMOUNT_OUTLIERS,
    "validation_suite": VALIDATION_SUITE,
    "validation_details": VALIDATION_DETAILS,
    "validation_score": VALIDATION_SCORE,
    "build_sales_fact": BUILD_SALES_FACT,
    "build_customer_summary": BUILD_CUSTOMER_SUMMARY,
    "build_product_performance": BUILD_PRODUCT_PERFORMANCE,
    "build_daily_sales_summary": BUILD_DAILY_SALES_SUMMARY,
    "build_data_quality_metrics": BUILD_DATA_QUALITY_METRICS,
    "quality_improvements": QUALITY_IMPROVEMENTS,
    "executive_kpis": EXECUTIVE_KPIS,
    "top_entities": TOP_ENTITIES,
    "impute_median_amounts": IMPUTE_MEDIAN_AMOUNTS,
    "transaction_distribution": TRANSACTION_DISTRIBUTION,
    "repeat_customer_stats": REPEAT_CUSTOMER_STATS,
    "cleaning_impact": CLEANING_IMPACT,
    "field_completeness": FIELD_COMPLETENESS,
    "revenue_by_region_month": REVENUE_BY_REGION_MONTH,
    "segment_category_mix": SEGMENT_CATEGORY_MIX,
    "revenue_by_currency": REVENUE_BY_CURRENCY,
    "duplicate_timing": DUPLICATE_TIMING,
    "feed_reconciliation": FEED_RECONCILIATION,
    "batch_quality_checks": BATCH_QUALITY_CHECKS,
    "stream_validation_by_day": STREAM_VALIDATION_BY_DAY,
    "convert_currency_dated": CONVERT_CURRENCY_DATED,
    "revenue_reconciliation": REVENUE_RECONCILIATION,
    "refresh_sales_marts": REFRESH_SALES_MARTS,
    "export_sales_csv": EXPORT_SALES_CSV,
    "revenue_by_payment_method": REVENUE_BY_PAYMENT_METHOD,
    "feed_rejects_by_reason": FEED_REJECTS_BY_REASON,
    "survivor_changes": SURVIVOR_CHANGES,
}
