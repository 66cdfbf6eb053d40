"""What customers will buy: who orders again, and which products go together."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.people import yes_no
from tidyledger.session import materialize

# Earlier periods from which the chance of another order is learned, and the periods over which orders are counted.
LEARNED_PERIODS = 5
HISTORY_PERIODS = (3, 12)
# Customers by which the overall share counts in the share of a group.
PRIOR_CUSTOMERS = 20
# A pair of products needs one customer in so many.
ONE_CUSTOMER_IN = 5000
# Most customers whose baskets are compared by lists instead of pair by pair.
MOST_LARGE_BASKETS = 1000


def reorder_probabilities(sales: DataFrame, known_until: date, until: date) -> DataFrame:
    """Per customer with an order up to ``known_until``: the chance of another one after it and up to ``until``.

    Customers are grouped by their orders of late, by those of a longer time
    and by the days since the last one, each on a scale of doubling steps.  A
    group's chance is the share of its members that ordered again, over several
    earlier periods of the same length, as single months differ much.  It is
    drawn towards the overall share where the group is small, and all chances
    are scaled to average that share.  Later sales only fill ``reordered``.
    Without any earlier customer the chance is 0.5.
    """
    period = until - known_until
    day = F.col("order_date")

    def group(last: date) -> Column:
        """The customer's group as of ``last``; NULL before the first order."""
        seen = F.when(day <= F.lit(last), day)
        counts = [F.count(F.when(day > F.lit(last - n * period), seen)) for n in HISTORY_PERIODS]
        steps = [F.floor(F.log2(n + 1)).alias(f"step{i}") for i, n in enumerate([*counts, F.datediff(F.lit(last), F.max(seen))])]
        return F.when(F.count(seen) > 0, F.struct(*steps))

    def orders_after(last: date) -> Column:
        return F.count_if((day > F.lit(last)) & (day <= F.lit(last + period))) > 0

    earlier = [known_until - n * period for n in range(1, LEARNED_PERIODS + 1)]
    examples = F.array(*[F.struct(group(last).alias("_group"), orders_after(last).alias("again")) for last in earlier])
    customers = sales.where("customer_id is not null and order_date is not null").groupBy("customer_id").agg(
        examples.alias("_examples"), group(known_until).alias("_group"), orders_after(known_until).alias("_reordered"))
    customers = materialize(customers.where("_group is not null"))
    groups = customers.select(F.inline("_examples")).where("_group is not null").groupBy("_group").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("again").alias("_again"))
    overall = groups.agg((F.sum("_again") / F.sum("_n")).alias("_share"))
    # Doubling steps leave a few thousand groups at most, however many customers there are.
    n, again, share = F.coalesce("_n", F.lit(0)), F.coalesce("_again", F.lit(0)), F.coalesce("_share", F.lit(0.5))
    scored = customers.join(F.broadcast(groups), "_group", "left").crossJoin(F.broadcast(overall)).select(
        "customer_id", "_reordered", share.alias("_share"), ((again + share * PRIOR_CUSTOMERS) / (n + PRIOR_CUSTOMERS)).alias("_chance"))
    # Histories are longer now than in the periods learned from, which alone would raise the chances.
    mean = scored.agg(F.nullif(F.avg("_chance"), F.lit(0.0)).alias("_mean"))
    chance = F.coalesce(F.least(F.lit(1.0), F.col("_chance") * F.col("_share") / F.col("_mean")), F.lit(0.0))
    return scored.crossJoin(F.broadcast(mean)).select(
        "customer_id", chance.alias("reorder_probability"), yes_no(F.col("_reordered")).alias("reordered"))


def product_pairs(sales: DataFrame, one_in: int = ONE_CUSTOMER_IN, most_large: int = MOST_LARGE_BASKETS) -> DataFrame:
    """Pairs of products that at least one customer, and one in ``one_in``, bought both of, with their lift.

    Products with too few customers can't be in such a pair and go first.  The
    customers with the largest baskets would yield nearly all pairs, so a few
    of them, at most half the number that a pair needs, are left out of the
    pairing.  Every pair that qualifies is then still found among the others
    with at least the remaining half, and the large baskets are added from a
    bounded list per product.  The counts are exact.
    """
    baskets = materialize(sales.where("customer_id is not null and product_sku is not null").select("customer_id", "product_sku").distinct())
    n_customers = baskets.agg(F.count_distinct("customer_id")).first()[0]
    needed = max(1, -(-n_customers // one_in))
    n_large = min(needed // 2, most_large)

    products = baskets.groupBy("product_sku").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= needed)
    kept = baskets.join(products.select("product_sku"), "product_sku", "left_semi")
    sizes = kept.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_size"))
    large = F.broadcast(materialize(sizes.orderBy(F.desc("_size"), "customer_id").limit(n_large).select("customer_id")))
    usual = kept.join(large, "customer_id", "left_anti")
    pairs = (
        usual.withColumnRenamed("product_sku", "product_a")
        .join(usual.withColumnRenamed("product_sku", "product_b"), "customer_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("_usual"))
        .where(F.col("_usual") >= needed - n_large)
    )
    in_large = kept.join(large, "customer_id").groupBy("product_sku").agg(F.collect_set("customer_id").alias("large"))
    known = products.join(in_large, "product_sku", "left")
    for side in ("a", "b"):
        pairs = pairs.join(known.select(*[F.col(c).alias(f"{name}_{side}") for c, name in (
            ("product_sku", "product"), ("customers", "customers"), ("large", "_large"))]), f"product_{side}")
    both = F.col("_usual") + F.coalesce(F.size(F.array_intersect("_large_a", "_large_b")), F.lit(0))
    lift = F.col("customers_both").cast("double") * n_customers / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return pairs.withColumn("customers_both", both).where(F.col("customers_both") >= needed).select(
        "product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))
