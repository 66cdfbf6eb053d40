"""Groups of rows that are linked directly or through other rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.session import materialize

#: Most links of a node that one task joins, and how many of the nodes with more links are split into blocks of that size.
BLOCK_LINKS, HUBS = 1000, 1000


def _both_ends(edges: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """One row (``u``, ``v``) for each of the ``pairs`` of columns, read in one pass over ``edges``."""
    rows = F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in pairs])
    return edges.select(F.explode(rows).alias("edge")).select("edge.*")


def _least_neighbours(edges: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """``edges`` with ``m``, the smallest neighbour of their ``u``.

    A hub would fill one task, so its neighbours are dealt into blocks, and
    ``hubs`` brings the smallest neighbour that it had when the round began.
    """
    if hubs is None:
        return edges.withColumn("m", F.min("v").over(Window.partitionBy("u")))
    edges = edges.join(F.broadcast(hubs), F.col("u") == F.col("node"), "left")
    edges = edges.withColumn("block", F.pmod(F.xxhash64("v"), F.coalesce("blocks", F.lit(1))))
    least = F.min("v").over(Window.partitionBy("u", "block"))
    return edges.select("u", "v", F.least(least, "hub_least").alias("m"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row (``node``, ``component``) for each linked node; ``component`` is the smallest node it reaches.

    Every round points each node's larger neighbours, then its smaller ones, at
    its smallest neighbour, so distances shrink by a factor each time.  It ends
    when every node points at one other that points at none.  Each round is
    written to the shared checkpoint folder.  A link of a node to itself keeps
    that node in the result; null nodes are left out.
    """
    edges = links.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    edges = materialize(edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct())
    loops, edges = edges.where("u = v"), edges.where("u <> v")
    while True:
        ends = _both_ends(edges, ("u", "v"), ("v", "u"))
        smaller = F.sum((F.col("v") < F.col("u")).cast("int"))
        nodes = ends.groupBy(F.col("u").alias("node")).agg(F.count(F.lit(1)).alias("n"), smaller.alias("out"), F.min("v").alias("hub_least"))
        unsettled = (F.col("out") > 1) | ((F.col("out") > 0) & (F.col("n") > F.col("out")))
        state = nodes.agg(F.max(unsettled).alias("unsettled"), F.max("n").alias("most")).first()
        if not state["unsettled"]:
            break
        hubs = None
        if state["most"] > BLOCK_LINKS:
            hubs = nodes.where(F.col("n") > BLOCK_LINKS).orderBy(F.desc("n"), "node").limit(HUBS)
            hubs = hubs.select("node", "hub_least", F.ceil(F.col("n") / BLOCK_LINKS).alias("blocks"))
        larger = _least_neighbours(ends, hubs).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        edges = materialize(_both_ends(_least_neighbours(larger, hubs), ("u", "m"), ("v", "m")).where("u <> v").distinct())
    found = _both_ends(edges, ("u", "v"), ("v", "v")).unionByName(loops)
    return found.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def shared_key_links(rows: DataFrame, node: str, keys: list[Column]) -> DataFrame:
    """Links (``node``, ``hub``) between rows that share a non-NULL value of any key.

    All rows of a key are linked to its smallest node, so there are no more links than rows and keys.
    """
    keyed = rows.select(F.col(node).alias("node"), F.explode(F.array_compact(F.array(*keys))).alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(hubs, "key").select("node", "hub")


def hidden_duplicates(cleaned: DataFrame) -> DataFrame:
    """Cleaned sales that are probably counted twice, with the group of each.

    Two rows are linked when their ids differ in nothing but case and outer
    spaces, or when the same customer bought the same quantity of a product on
    the same day at the same positive amount.  Links add up to groups.  A blank
    id or customer links nothing.  Of each group, the row with the smallest id
    is not an extra.
    """
    def plain(column: str) -> Column:
        text = F.upper(F.trim(column))
        return F.when(text != "", text)

    purchase = ["product_sku", "order_date", "quantity", "amount_usd"]
    whole = plain("customer_id").isNotNull() & (F.col("amount_usd") > 0)
    for column in purchase:
        whole = whole & F.col(column).isNotNull()
    # Both kinds of key have one type; a NULL customer marks keys made of the transaction id.
    same_purchase = F.struct(plain("customer_id").alias("customer"), *purchase)
    missing = [F.lit(None).cast(cleaned.schema[c].dataType).alias(c) for c in purchase[1:]]
    same_id = F.struct(F.lit(None).cast("string").alias("customer"), plain("transaction_id").alias("product_sku"), *missing)
    rows = cleaned.select("*", F.coalesce(F.concat(F.lit("="), "transaction_id"), F.lit("")).alias("_node"))  # NULL is one id
    links = shared_key_links(rows, "_node", [F.when(plain("transaction_id").isNotNull(), same_id), F.when(whole, same_purchase)])
    members = rows.join(connected_components(links, "node", "hub"), F.col("_node") == F.col("node"))
    groups = members.groupBy("component").agg(F.min("transaction_id").alias("group_id"), F.count(F.lit(1)).alias("group_rows"))
    extra = F.when(F.col("transaction_id").eqNullSafe(F.col("group_id")), F.lit("N")).otherwise(F.lit("Y"))
    return members.join(groups, "component").select("transaction_id", "group_id", "group_rows", extra.alias("is_extra"), "amount_usd")
