"""Connected components equal a plain walk over the links, also around nodes with very many links."""

from __future__ import annotations

import random

from omspark.llm.components import components
from tests.llm.brute import smallest_reachable


def test_chains_hubs_and_odd_links(spark):
    draw = random.Random(4)
    hub = [(500, k) for k in range(501, 900)] + [(k, 950) for k in range(300, 400)]
    chain = [(k, k + 1) for k in range(1000, 1040)]
    few = [(draw.randrange(1, 300), draw.randrange(1, 300)) for _ in range(120)]
    links = hub + chain + few + few[:9] + [(b, a) for a, b in hub[:9]]
    draw.shuffle(links)
    rows = [*links, (None, 1), (2, None), (7, 7)]
    found = components(spark.createDataFrame(rows, "left long, right long").repartition(5)).collect()
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert sorted(tuple(r) for r in found) == sorted((n, low) for n, low in expected.items() if n != low)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
