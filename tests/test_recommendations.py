"""Product recommendations against a plain recount; customers and orders are made up."""

import random
from collections import Counter, defaultdict

import pytest

from builders import bundle, line, order, product, shopper, store
from shelfwise.operators.insights import product_recommendations
from shelfwise.operators.warehouse import Warehouse


def _recount(baskets, owners, best, least):
    held, both, bought = Counter(), Counter(), defaultdict(set)
    for key, products in baskets.items():
        bought[owners[key]] |= products
        held.update(products)
        both.update((a, b) for a in products for b in products if a != b)
    rows = set()
    for customer, own in bought.items():
        scores = {}
        for (a, b), n in both.items():
            if n >= least and a in own and b not in own:
                scores[b] = max(scores.get(b, 0), n / held[a])
        ranked = sorted(scores, key=lambda b: (-scores[b], b))[:best]
        rows |= {(customer, rank, b, scores[b]) for rank, b in enumerate(ranked, 1)}
    return rows


@pytest.mark.parametrize("best,least", [(5, 5), (2, 1), (5, 2)])
def test_recommendations_equal_a_recount(spark, best, least):
    rng = random.Random(best)
    # One customer places a third of the orders and owns most products; a few own one.
    owners = {key: 1 if key % 3 == 0 else rng.randint(2, 60) for key in range(240)}
    baskets = {key: set(rng.choices(range(1, 41), weights=range(40, 0, -1), k=rng.randint(1, 6))) for key in owners}
    rows = [(key, p) for key, products in baskets.items() for p in products for _ in range(rng.randint(1, 2))]
    tables = bundle(
        spark, product=[product(p) for p in range(1, 41)], retail_store=[store(1)],
        shopper=[shopper(c) for c in range(1, 61)], sales_order=[order(key, cid=c) for key, c in owners.items()],
        sales_order_line=[line(i, key, p) for i, (key, p) in enumerate(rows)])
    got = [tuple(r) for r in product_recommendations(Warehouse(tables), best, least).collect()]
    assert set(got) == _recount(baskets, owners, best, least) and len(got) == len(set(got)) > 0
