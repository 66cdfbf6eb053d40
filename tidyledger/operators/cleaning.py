"""Cleaning: standardize every raw row, pick one survivor per transaction, flag the rest.

Shape of the work at scale:

* :func:`standardize` is one narrow projection of native expressions (no
  shuffle, no Python), so it fuses into the scan's whole-stage codegen.
* :func:`choose_survivors` and :func:`build_cleaned` are a single
  ``groupBy(transaction_id)`` with the minimum of a sort key: each map task keeps one
  candidate per id before the shuffle, so a hot id (the NULL group, a replayed
  file) shrinks to one row per task instead of landing whole on one reducer.
* :func:`build_staging` joins every distinct line with the survivor ids on the
  line key, which is evenly spread, instead of a window over the skewed id.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger import rules
from tidyledger.functions.amounts import convert_fixed, detect_currency, with_amount_numeric
from tidyledger.functions.dates import date_from_iso, iso_date_text
from tidyledger.functions.people import (
    clean_email,
    email_is_missing,
    parse_whole_number,
    standardize_category,
    standardize_country,
    yes_no,
)
from tidyledger.functions.text import matches_email_shape
from tidyledger.operators.profiling import metric_rows
from tidyledger.sources.tables import LINE_KEY, RAW_COLUMNS

# Columns added by :func:`standardize`, in order.
STANDARD_COLUMNS: list[str] = [
    "amount_numeric",
    "currency_detected",
    "amount_usd",
    "order_date_clean",
    "email_clean",
    "email_was_inferred",
    "country_clean",
    "quantity_clean",
    "quantity_was_adjusted",
    "category_clean",
]

# Final columns of the cleaned table and where each comes from.
CLEANED_COLUMNS: list[tuple[str, str]] = [
    ("transaction_id", "transaction_id"),
    ("customer_id", "customer_id"),
    ("customer_email", "email_clean"),
    ("product_sku", "product_sku"),
    ("quantity", "quantity_clean"),
    ("amount_usd", "amount_usd"),
    ("original_currency", "currency_detected"),
    ("order_date", "order_date_clean"),
    ("ship_country", "country_clean"),
    ("payment_method", "payment_method"),
    ("category", "category_clean"),
    ("email_was_inferred", "email_was_inferred"),
    ("quantity_was_adjusted", "quantity_was_adjusted"),
]

CLEANED_SCHEMA = (
    "transaction_id string, customer_id string, customer_email string, product_sku string, quantity int, "
    "amount_usd decimal(18,2), original_currency string, order_date date, ship_country string, "
    "payment_method string, category string, email_was_inferred string, quantity_was_adjusted string"
)

STAGING_COLUMNS: list[str] = [
    *LINE_KEY,
    *RAW_COLUMNS,
    "amount_usd",
    "original_currency",
    "order_date_clean",
    "email_clean",
    "country_clean",
    "quantity_clean",
    "category_clean",
    "email_was_inferred",
    "quantity_was_adjusted",
    "is_duplicate",
]


def standardize(
    raw: DataFrame,
    rates: Mapping[str, Decimal] | None = None,
    country_aliases: Mapping[str, str] | None = None,
    category_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the cleaned value of every raw field, keeping the raw columns unchanged.

    Intermediate values used by several outputs are computed in their own
    projection first, so each regular expression runs once per row.
    """
    staged = with_amount_numeric(raw).withColumns(
        {
            "currency_detected": detect_currency("amount", "currency"),
            "_date_iso": iso_date_text("order_date"),
            "_qty": parse_whole_number("quantity"),
        }
    )
    in_range = F.coalesce(F.col("_qty").between(rules.QUANTITY_MIN, rules.QUANTITY_MAX), F.lit(False))
    out = staged.withColumns(
        {
            "amount_usd": convert_fixed("amount_numeric", "currency_detected", rates),
            "order_date_clean": date_from_iso("_date_iso"),
            "email_clean": clean_email("customer_email", "customer_id"),
            "email_was_inferred": yes_no(email_is_missing("customer_email")),
            "country_clean": standardize_country("ship_country", country_aliases),
            "quantity_clean": F.when(in_range, F.col("_qty")).otherwise(F.lit(rules.QUANTITY_DEFAULT)),
            "quantity_was_adjusted": yes_no(~in_range),
            "category_clean": standardize_category("category", category_aliases),
        }
    )
    return out.drop("_date_iso", "_qty")


# Ends a value within a packed text.  Inside a value a NUL is followed by \1, so that a shorter text still sorts first.
_END = "\0\0"


def packed(columns: list[str]) -> Column:
    """Text columns as one text that sorts like them in turn, by code point and NULL last; see :func:`unpacked`.

    It takes half the room of a struct, in shuffles as in sorts.
    """
    values = [F.concat(F.lit("\1"), F.replace(F.col(c), F.lit("\0"), F.lit("\0\1"))) for c in columns]
    return F.concat_ws(_END, *[F.coalesce(v, F.lit("\2")) for v in values])


def unpacked(df: DataFrame, column: str, columns: list[str], skip: int = 0) -> DataFrame:
    """``df`` with the ``columns`` that :func:`packed` put into ``column`` after ``skip`` other values."""
    split = df.withColumn("_values", F.split(column, _END, -1)).drop(column)
    value = {c: F.col("_values")[i + skip] for i, c in enumerate(columns)}
    texts = {c: F.when(v.startswith("\1"), F.replace(F.substr(v, F.lit(2)), F.lit("\0\1"), F.lit("\0"))) for c, v in value.items()}
    return split.withColumns(texts).drop("_values")


def survivor_key(id_column: str = "transaction_id") -> Column:
    """Text whose minimum within an id is the record to keep; :func:`survivor_rows` reads the record back from it.

    In order: a cleaned email shaped ``%@%.%`` first; the earlier readable
    date, NULL last; a raw email shaped ``%@%.%`` first; the raw columns in
    feed order, ascending by code point, NULL last.  The id itself is left out.
    Rows with equal keys hold equal values and differ in file and line only.
    """
    clean, raw = [F.when(matches_email_shape(c), F.lit("0")).otherwise(F.lit("1")) for c in ("email_clean", "customer_email")]
    day = F.coalesce(F.col("order_date_clean").cast("string"), F.lit("~"))
    return F.concat_ws(_END, F.concat(clean, day, raw), packed([c for c in RAW_COLUMNS if c != id_column]))


def survivor_rows(kept: DataFrame, column: str = "k") -> DataFrame:
    """The raw columns of the records whose :func:`survivor_key` is in ``column``, beside their ``transaction_id``."""
    return unpacked(kept, column, [c for c in RAW_COLUMNS if c != "transaction_id"], skip=1)


def with_survivor_key(std: DataFrame, *keep: str, key: str = "transaction_id") -> DataFrame:
    """The id, ``keep`` and the survivor key ``k`` of every row.

    A plain projection would be merged into the aggregate that follows, whose
    sort would then carry all raw columns; an exploded value stays apart.
    """
    return std.select(key, *keep, F.explode(F.array(survivor_key(key))).alias("k"))


def _id_groups(key: str) -> list[Column]:
    """Grouping columns for one group per id: a hash of the id, then the id.

    The hash is a function of the id (NULL ids still form one group), so the
    groups are unchanged; it gives the sort-based aggregate a well-spread sort
    prefix where ids share a long common prefix.
    """
    return [F.xxhash64(F.col(key)).alias("_id_hash"), F.col(key)]


def least_per_id(keyed: DataFrame, *line: str, key: str = "transaction_id", by: tuple[str, ...] = ()) -> DataFrame:
    """The smallest ``k`` of each id (and ``by``), NULL ids forming one group; of equal ones, that with the smallest ``line``."""
    if not line:
        return keyed.groupBy(*_id_groups(key), *by).agg(F.min("k").alias("k")).drop("_id_hash")
    best = keyed.groupBy(*_id_groups(key), *by).agg(F.min(F.struct("k", *line)).alias("_best"))
    return best.select(key, *by, "_best.*")


def survivor_lines(std: DataFrame, key: str = "transaction_id") -> DataFrame:
    """The kept line of each id (NULL ids form one group)."""
    return least_per_id(with_survivor_key(std, *LINE_KEY, key=key), *LINE_KEY, key=key).drop("k")


def choose_survivors(std: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per id (NULL ids form one group): the kept line and its number of copies.

    ``std`` is the output of :func:`standardize`; repeated identical lines may
    be present and count once in ``copies``.  Copies are counted on the id and
    the line key alone; the wide sort key is reduced to one candidate per id
    and task before its shuffle.
    """
    copies = std.select(F.col(key).alias("_id"), *LINE_KEY).distinct().groupBy("_id").agg(F.count(F.lit(1)).alias("copies"))
    kept = survivor_lines(std, key)
    return kept.join(copies, kept[key].eqNullSafe(copies["_id"])).select(key, "source_file", "line_no", "copies")


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); rows sharing it are identical copies.

    A line has as many copies as its file was loaded, so the keys are spread
    evenly.  Copies are dropped after the shuffle: before it, every row would be
    sorted, and spilled, to find few of them.  The result is partitioned by the
    line key, which the staging join then reuses.
    """
    return raw.repartition(*LINE_KEY).dropDuplicates(LINE_KEY)


def build_staging(raw: DataFrame, rates=None, country_aliases=None, category_aliases=None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct raw line with its cleaned values and audit flags, losers included.

    ``keep`` names further input columns (such as ``received_at``) to carry along.
    """
    lines = standardize(distinct_lines(raw), rates, country_aliases, category_aliases)
    # Survivors come straight from the raw rows: identical copies cannot change a
    # minimum, so they need no de-duplication, and the two branches share only the scan.
    survivors = survivor_lines(standardize(raw, rates, country_aliases, category_aliases))
    kept = survivors.select(*LINE_KEY, F.lit(True).alias("_kept"))
    staged = lines.join(kept, on=LINE_KEY, how="left")
    return staged.select(
        *LINE_KEY,
        *RAW_COLUMNS,
        "amount_usd",
        F.col("currency_detected").alias("original_currency"),
        "order_date_clean",
        "email_clean",
        "country_clean",
        "quantity_clean",
        "category_clean",
        "email_was_inferred",
        "quantity_was_adjusted",
        yes_no(F.col("_kept").isNull()).alias("is_duplicate"),
        *keep,
    )


def audit_flags(staging: DataFrame) -> DataFrame:
    """The three audit flags of every distinct raw line."""
    return staging.select(
        *LINE_KEY, "transaction_id", "email_was_inferred", "quantity_was_adjusted", "is_duplicate"
    )


def build_cleaned(raw: DataFrame, rates=None, country_aliases=None, category_aliases=None,
                  extra: tuple[str | Column, ...] = ()) -> DataFrame:
    """One standardized, converted row per raw transaction id, from its survivor.

    Identical repeated rows need no separate de-duplication: they carry the
    same key, so the minimum picks one of them.  The sort key holds the raw
    columns, so it alone is shuffled, and the values are standardized for the
    survivors only.  ``extra`` names further columns of the survivor (raw or
    standardized) to append; file and line are carried if it has their names.
    """
    line = LINE_KEY if any(isinstance(c, str) and c in LINE_KEY for c in extra) else []
    keyed = with_survivor_key(standardize(raw, rates, country_aliases, category_aliases), *line)
    std = standardize(survivor_rows(least_per_id(keyed, *line)), rates, country_aliases, category_aliases)
    return std.select(*[F.col(src).alias(dst) for dst, src in CLEANED_COLUMNS], *extra)


def cleaning_summary(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Raw and cleaned counts, duplicates removed, and flags counted on survivors only."""
    raw_count = raw.agg(F.count(F.lit(1)).alias("raw"))
    clean_stats = cleaned.agg(
        F.count(F.lit(1)).alias("clean"),
        F.count_if(F.col("email_was_inferred") == "Y").alias("inferred"),
        F.count_if(F.col("quantity_was_adjusted") == "Y").alias("adjusted"),
    )
    both = raw_count.crossJoin(clean_stats)
    return both.select(
        metric_rows(
            [
                ("Raw Records", F.col("raw")),
                ("Cleaned Records", F.col("clean")),
                ("Duplicates Removed", F.col("raw") - F.col("clean")),
                ("Emails Inferred", F.col("inferred")),
                ("Quantities Adjusted", F.col("adjusted")),
            ]
        )
    )
