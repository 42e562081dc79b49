"""Common-line removal against a plain version over all lines."""

from __future__ import annotations

import random
from collections import defaultdict

from omspark.llm.lines import drop_common_lines


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain(rows):
    key = lambda line: lower(line.strip(" \t\n\r\x0b\x0c"))
    found = defaultdict(set)
    for i, text in rows:
        if i is not None and text is not None:
            for line in text.split("\n"):
                if len(key(line)) >= 40:
                    found[key(line)].add(i)
    gone = {k: max(v) for k, v in found.items() if len(v) >= 5}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or gone.get(key(x), i) == i]
        out.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def check(spark, rows):
    docs = spark.createDataFrame([(t, i, 7, "a", 1) for i, t in rows], "text string, doc_id long, high int, dropped string, N_lines int")
    got = drop_common_lines(docs)
    assert got.columns == ["text", "doc_id", "high", "dropped", "n_lines", "n_dropped"]
    assert sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()), key=str) == plain(rows)


def test_lines_equal_plain_version(spark):
    rng = random.Random(3)
    common = [f"Common line number {k} É with enough letters to be judged" for k in range(8)]
    edge = ["x" * 39, "x" * 40, "é" * 39, "É" * 40, "é" * 40, "", " ", "\r"]
    rows = [(100, None), (101, ""), (None, common[0]), (102, "\n" * 30_000 + common[0])]
    for i in range(60):
        lines = [rng.choice(common + edge + [f"own line {rng.random()} of this document, long enough"]) for _ in range(rng.randrange(12))]
        lines = [rng.choice([x, x.upper() if x.isascii() else x, f" \t{x}\x0b", f" {x}"]) for x in lines]
        rows.append((i, "\n".join(lines)))
    rows += [rows[10], rows[11]]
    check(spark, rows)


def test_empty_table(spark):
    check(spark, [])
