"""Frequent sets of products against a count of every combination; the orders are made up."""

import random
from collections import Counter
from itertools import combinations

import pytest

from shelfwise.operators.baskets import frequent_baskets


@pytest.mark.parametrize("one_in", [10_000, 20])
def test_frequent_baskets_match_brute_force(spark, one_in):
    rng = random.Random(4)
    kits = [(1, 2, 3, 4, 5), (4, 9, 10), (2, 30, 100)]
    orders = {i: {*rng.choice(kits)[: rng.randint(1, 5)], *rng.choices(range(1, 12), k=rng.randint(0, 3))} for i in range(300)}
    rows = [(order, product) for order, products in orders.items() for product in products for _ in range(rng.randint(1, 2))]
    got = frequent_baskets(spark.createDataFrame(rows, "sales_order_id bigint, product_id bigint"), one_in=one_in).collect()
    held = Counter(frozenset(s) for products in orders.values() for k in range(1, len(products) + 1) for s in combinations(products, k))
    want = {}
    for items, n in held.items():
        if len(items) > 2 and n >= max(5, len(orders) / one_in):
            for product in items:
                rate = n / held[items - {product}]
                want[",".join(map(str, sorted(items - {product}))), product] = (n, pytest.approx(rate), pytest.approx(rate / held[frozenset([product])] * len(orders)))
    assert {(r.lead_products, r.attached_product): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert max(len(lead.split(",")) for lead, _ in want) == 4


def test_no_orders_and_no_frequent_sets(spark):
    schema = "sales_order_id bigint, product_id bigint"
    assert frequent_baskets(spark.createDataFrame([], schema)).count() == 0
    assert frequent_baskets(spark.createDataFrame([(1, 1), (1, 2), (1, 3)], schema)).count() == 0
