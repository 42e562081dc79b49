"""Vector links against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from omspark.llm.vectors import vector_groups
from tests.llm.brute import smallest_reachable


def rows(size=16):
    draw = np.random.default_rng(4)
    out = []
    for label in (1, 1, 2, None):
        centres = draw.standard_normal((6, size))
        for spread in (0, 0.1, 0.3, 0.4):
            for c in centres:
                out.append((label, (c + spread * draw.standard_normal(size)).tolist()))
    out += [out[0]] * 5 + [(1, [2 * x for x in out[0][1]]), (1, [1e200 * x for x in out[0][1]])]
    out += [(1, None), (1, []), (1, [0.0] * size), (1, [float("nan")] * size), (1, [float("inf")] + [1.0] * (size - 1))]
    out += [(1, [None] + [1.0] * (size - 1)), (1, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [-3.0]), (2, [-1.0]), (2, [1.0])]
    return [(i * 13 % 997, label, v) for i, (label, v) in enumerate(out)]


def brute(data, cosine=0.93):
    unit = {}
    for i, label, v in data:
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v):
            x = np.array(v) / np.abs(v).max()
            unit[i] = (label, x / np.linalg.norm(x))
    links = [
        (a, b)
        for a in unit
        for b in unit
        if a < b and unit[a][0] == unit[b][0] and len(unit[a][1]) == len(unit[b][1]) and unit[a][1] @ unit[b][1] >= cosine
    ]
    ids = {i for i, *_ in data}
    reach = smallest_reachable(ids, links)
    return sorted((i, sum(i in x for x in links), reach[i], reach[i] == i) for i in ids)


@pytest.mark.parametrize("size", [3, 16])
def test_links_equal_all_pairs(spark, size):
    data = rows(size)
    table = [(i, label, v, 1) for i, label, v in data] + [(*data[3], 1)]
    vectors = spark.createDataFrame(table, "vec_id long, label int, embedding array<double>, links int")
    assert sorted(map(tuple, vector_groups(vectors.repartition(3)).collect())) == brute(data)


def test_empty_and_null_ids(spark):
    vectors = spark.createDataFrame([(None, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    assert list(map(tuple, vector_groups(vectors).collect())) == [(None, 0, None, False)]
    assert vector_groups(vectors.limit(0)).collect() == []


def test_tiles_change_nothing(spark, monkeypatch):
    from omspark.llm import vectors as module

    monkeypatch.setattr(module, "TILE", 8)
    data = rows(8)
    vectors = spark.createDataFrame(data, "vec_id long, label int, embedding array<double>")
    assert sorted(map(tuple, vector_groups(vectors).collect())) == brute(data)
