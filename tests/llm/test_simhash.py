"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import xxhash

from omspark.llm.simhash import simhash_groups
from tests.llm.brute import smallest_reachable

SPACE = " \t\n\r\x0b\x0c"


def plain_fingerprint(text: str) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in SPACE else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, bits int")
    got = sorted((r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash_groups(docs).collect())
    marks = {i: plain_fingerprint(t) for i, t in rows}
    links = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 3]
    reach = smallest_reachable(marks, links)
    assert got == sorted((i, f"{marks[i]:016x}", reach[i]) for i, _ in rows)


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{k}É" for k in range(300)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "  x")]
    for group in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([5, 60, 400]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows.append((len(rows), "long " * 50_000))
    rows.append(rows[9])
    check(spark, rows)


def test_empty_table(spark):
    check(spark, [])


def test_tiles_connect_a_chain(spark, monkeypatch):
    from omspark.llm import simhash

    monkeypatch.setattr(simhash, "TILE", 4)
    chain = [((1 << k) - 1) << 40 for k in range(20)]
    marks = spark.createDataFrame([(m, i) for i, m in enumerate(chain)], "bits long, doc_id long")
    links = [(r["a"], r["b"]) for r in simhash.close_links(marks).collect()]
    assert set(smallest_reachable(range(20), links).values()) == {0}
