"""Repeated-passage removal against a plain version over all windows."""

from __future__ import annotations

import random

from omspark.llm.substrings import drop_repeated_passages


def plain(rows, length=13):
    words = {i: (t or "").encode().split() for i, t in rows if i is not None}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k : k + length]), i)
    out = []
    for i, t in rows:
        own = (t or "").encode().split()
        gone = set()
        for k in range(len(own) - length + 1):
            if i is not None and first[tuple(own[k : k + length])] < i:
                gone.update(range(k, k + length))
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        out.append((i, kept, len(own), len(gone)))
    return sorted(out, key=str)


def check(spark, rows, **settings):
    docs = spark.createDataFrame([(i, t, "z", 1) for i, t in rows], "doc_id long, text string, places string, known int")
    got = drop_repeated_passages(docs.repartition(5), **settings).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)


def corpus():
    rng = random.Random(8)
    words = [f"w{k}é" for k in range(40)] + ["The", "the", "a"]
    passages = [[rng.choice(words) for _ in range(n)] for n in (12, 13, 14, 60)]
    rows = [(900, None), (901, ""), (902, " \n"), (None, " ".join(passages[3])), (903, "again " * 3000)]
    for i in range(80):
        text = []
        for _ in range(rng.randrange(5)):
            text += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randrange(30))]
        rows.append((i * 7 % 80, rng.choice([" ", "\n", "\t "]).join(text)))
    return rows + [rows[20], rows[21]]


def test_passages_equal_plain_version(spark):
    check(spark, corpus())


def test_a_sketch_that_is_too_small_changes_nothing(spark):
    check(spark, corpus(), row_bits=16)


def test_empty_table(spark):
    check(spark, [])
