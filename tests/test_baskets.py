"""Pairs of products in one order against a count of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from omspark.plans import baskets


def plain(lines, min_orders):
    orders = {}
    for order, product in lines:
        orders.setdefault(order, set()).add(product)
    single = Counter(p for basket in orders.values() for p in basket)
    pairs = Counter(pair for basket in orders.values() for pair in combinations(sorted(basket), 2))
    return sorted(
        (a, b, n, single[a], single[b], round(n * len(orders) / (single[a] * single[b]), 9))
        for (a, b), n in pairs.items()
        if n >= min_orders
    )


@pytest.mark.parametrize("min_orders", [1, 2, 5, 10])
def test_pairs_equal_a_plain_count(spark, monkeypatch, min_orders):
    rng = random.Random(min_orders)
    monkeypatch.setattr(baskets, "PART_PRODUCTS", 7)
    # Product 1 is in most orders; some orders hold every product, one holds a single product many times.
    lines = [(o, p) for o in range(300) for p in [1] * (o % 3 > 0) + [int(rng.paretovariate(0.7)) % 60 for _ in range(rng.randrange(8))]]
    lines += [(o, p) for o in range(1000, 1004) for p in range(60)] + [(2000, 5)] * 50 + lines[:40]
    frame = spark.createDataFrame([(o, p, 1) for o, p in lines], "orderid long, productid long, quantity int")
    got = baskets.products_bought_together(frame, min_orders)
    assert sorted((*r[:5], round(r[5], 9)) for r in got.collect()) == plain(lines, min_orders)


def test_no_orders(spark):
    assert baskets.products_bought_together(spark.createDataFrame([], "orderid long, productid long")).collect() == []
