"""Linked groups: plain components, and sales that are counted twice."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidyledger.operators import linking
from tidyledger.operators.cleaning import CLEANED_SCHEMA
from tidyledger.plans import jobs


def groups_of(links) -> dict:
    """Each node's group by following links one by one."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_components_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(5000, i) for i in range(5001, 5400)]
    links = chain + star + [(rng.randrange(300), rng.randrange(300)) for _ in range(250)] + [(9000, 9000)]
    frame = spark.createDataFrame([*links, (None, 3), (4, None)], "a long, b long")
    for most in (1000, 7):
        monkeypatch.setattr(linking, "BLOCK_LINKS", most)
        assert dict(map(tuple, linking.connected_components(frame, "a", "b").collect())) == groups_of(links)
    assert linking.connected_components(frame.where("false"), "a", "b").count() == 0


def sale(transaction_id, customer="CUST_1", sku="PROD_A", day="2024-05-01", quantity=2, amount="9.50"):
    return (transaction_id, customer, "a@x.com", sku, quantity, amount, "USD", day, "France", "PayPal", "Toys", "N", "N")


def test_sales_linked_by_spelling_or_purchase_form_groups(spark):
    # Made-up sales.
    rows = [
        sale("TRX_7", day="2024-01-07"), sale("trx_7", day="2024-01-08"), sale("TRX_7 ", day="2024-01-09"),
        # TRX_1 and TRX_2 are one purchase, and TRX_2 and trx_2 one id, so the three form a chain.
        sale("TRX_1"), sale("TRX_2", customer=" cust_1"), sale("trx_2", sku="PROD_B"),
        sale("TRX_3", quantity=3), sale("TRX_4", amount="0.00", sku="PROD_C"), sale("TRX_5", amount="0.00", sku="PROD_C"),
        sale("TRX_6", customer=None, sku="PROD_D"), sale("TRX_8", customer=None, sku="PROD_D"),
        sale("", sku="PROD_E"), sale("  ", sku="PROD_F"), sale(None, sku="PROD_G"), sale("TRX_9", sku="PROD_G"),
    ]
    text = CLEANED_SCHEMA.replace("decimal(18,2)", "string").replace("order_date date", "order_date string")
    cleaned = spark.createDataFrame(rows, text).withColumns({
        "amount_usd": F.col("amount_usd").cast("decimal(18,2)"), "order_date": F.col("order_date").cast("date")})
    found = {r[0]: tuple(r)[1:4] for r in linking.hidden_duplicates(cleaned).collect()}
    assert found == {
        "TRX_7": ("TRX_7", 3, "N"), "trx_7": ("TRX_7", 3, "Y"), "TRX_7 ": ("TRX_7", 3, "Y"),
        "TRX_1": ("TRX_1", 3, "N"), "TRX_2": ("TRX_1", 3, "Y"), "trx_2": ("TRX_1", 3, "Y"),
        None: ("TRX_9", 2, "Y"), "TRX_9": ("TRX_9", 2, "N"),
    }


def test_hidden_duplicates_of_the_feed_equal_a_plain_search(spark, medium_dir):
    cleaned = jobs.cleaned_sales(spark, medium_dir).collect()
    keys = defaultdict(list)
    for i, r in enumerate(cleaned):
        spelled, customer = ((x or "").strip(" ").upper() for x in (r.transaction_id, r.customer_id))
        if spelled:
            keys[spelled].append(i)
        purchase = (customer, r.product_sku, r.order_date, r.quantity, r.amount_usd)
        if customer and None not in purchase and r.amount_usd > 0:
            keys[purchase].append(i)
    members = defaultdict(list)
    for i, group in groups_of((own[0], other) for own in keys.values() for other in own[1:]).items():
        members[group].append(cleaned[i])
    expected = set()
    for rows in members.values():
        first = min(r.transaction_id for r in rows if r.transaction_id is not None)
        expected |= {(r.transaction_id, first, len(rows), "N" if r.transaction_id == first else "Y", r.amount_usd) for r in rows}
    assert expected and {tuple(r) for r in jobs.find_hidden_duplicates(spark, medium_dir).collect()} == expected
