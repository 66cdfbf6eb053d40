"""Corrections that the feed itself suggests: misread dates, country spellings without an alias, and product categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger import rules
from tidyledger.functions.dates import date_from_iso, parse_order_date
from tidyledger.functions.people import standardize_category, standardize_country, yes_no
from tidyledger.functions.text import trim_space, utc_date

# A day and a month that can change places.
_TWO_READINGS = r"^(0[1-9]|1[0-2])([/-])(0[1-9]|1[0-2])\2[0-9]{4}\z"


def ambiguous_dates(lines: DataFrame) -> DataFrame:
    """Lines whose order date can be read month first or day first, with the reading that fits their arrival.

    ``lines`` has the line key, ``order_date`` and ``received_at``.  Orders
    arrive soon after they are placed and never before, so the later reading
    that isn't after the arrival (UTC) is taken; NULL if both are after it.
    """
    first, second, year = (F.substring("order_date", at, n) for at, n in ((1, 2), (4, 2), (7, 4)))
    arrived = utc_date("received_at")
    readings = [date_from_iso(F.concat_ws("-", year, *fields)) for fields in ((first, second), (second, first))]
    resolved = F.greatest(*[F.when(day <= arrived, day) for day in readings])
    found = lines.where(F.col("order_date").rlike(_TWO_READINGS) & (first != second)).select(
        "source_file", "line_no", "order_date",
        parse_order_date("order_date").alias("order_date_clean"),
        resolved.alias("resolved_date"),
    )
    return found.withColumn("was_misread", yes_no(F.col("resolved_date") != F.col("order_date_clean")))


def country_suggestions(lines: DataFrame, names: dict[str, list[str]] | None = None) -> DataFrame:
    """For each country spelling without an alias, the standard country to which most of its customers also ship.

    ``lines`` has one row per raw line with ``ship_country`` and
    ``customer_id``.  A country is suggested when more than half of the
    spelling's customers support it.  Customers are reduced to the set of their
    known countries first, so an account with many lines joins as one row.
    """
    names = rules.COUNTRY_NAMES if names is None else names
    country = standardize_country("ship_country", rules.country_aliases(names))
    read = lines.select("customer_id", F.upper(trim_space("ship_country")).alias("spelling"), country.alias("_country"))
    known = F.col("_country").isin(*names)
    unknown = read.where(~known & (F.col("spelling") != "")).groupBy("spelling", "customer_id").agg(F.count(F.lit(1)).alias("_lines"))
    shipped = read.where(known & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.collect_set("_country").alias("_known"))
    # The smallest of these structs has the most supporters, then the smallest name.
    votes = [
        F.struct((-F.count_if(F.array_contains("_known", name))).alias("less"), F.lit(name).alias("name")) for name in names
    ]
    counted = unknown.join(shipped, "customer_id", "left").groupBy("spelling").agg(
        F.sum("_lines").alias("lines"), F.count("customer_id").alias("customers"), F.array_min(F.array(*votes)).alias("_top")
    )
    supporters = -F.col("_top.less")
    return counted.select(
        "spelling", "lines", "customers", supporters.alias("supporters"),
        F.when(supporters * 2 > F.col("customers"), F.col("_top.name")).alias("suggested_country"),
    )


def product_categories(sales: DataFrame) -> DataFrame:
    """One category per product: the most frequent among its sales, in its usual spelling.

    ``sales`` has ``product_sku`` and the cleaned ``category``.  Spellings that
    differ in case or outer spaces are one category, and a missing category
    never wins.  Everything after the first count works on one row per product
    and spelling.
    """
    label = standardize_category(F.trim("category"))
    counts = sales.where("product_sku is not null").groupBy("product_sku", "category").agg(F.count(F.lit(1)).alias("_n"))
    named = counts.select("product_sku", "_n", label.alias("_label"), F.lower(label).alias("_key")).where(
        F.col("_key") != rules.MISSING_CATEGORY.lower())

    def most_frequent(groups: DataFrame, by: str, value: str) -> DataFrame:
        sums = groups.groupBy(by, value).agg(F.sum("_n").alias("_n"))
        return sums.groupBy(by).agg(F.min(F.struct(-F.col("_n"), value))[value].alias(value))

    spelled = most_frequent(named, "_key", "_label").withColumnRenamed("_label", "product_category")
    chosen = most_frequent(named, "product_sku", "_key").join(spelled, "_key").drop("_key")
    other = F.when(F.col("category") != F.col("product_category"), F.col("_n"))
    return counts.join(chosen, "product_sku", "left").groupBy("product_sku", "product_category").agg(
        F.sum("_n").alias("sales"), F.coalesce(F.sum(other), F.lit(0)).alias("relabelled"))
