"""Weights, scores and ranks against a plain computation over all texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from omspark.llm.resampling import features, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return len(words), [crc32(run.encode()) for run in runs]


def plain(docs, target, percent, shortest, buckets=10_000):
    s, t = Counter(), Counter()
    for counts, texts in ((s, [text for _, text in docs]), (t, target)):
        for text in texts:
            counts.update(h % buckets for h in plain_features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    rows = []
    for i, text in docs:
        words, runs = plain_features(text)
        weight = sum(gain(h % buckets) for h in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([i, words, len(runs), weight, score, None])
    able = sorted((r for r in rows if r[1] >= shortest), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=str)


def frames(spark, docs, target):
    rows = [(i, text, 0, "x") for i, text in docs]
    return (
        spark.createDataFrame(rows, "doc_id long, text string, score int, bucket string"),
        spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"),
    )


def test_checksums_of_words_and_pairs():
    rng = random.Random(1)
    texts = ["".join(rng.choice("aB9 é,.\x00-漢zZ") for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += ["", "a" * 70 + " " + "b" * 100 + " " + "c" * 64 + " " + "d" * 65 + " e", "ÿ", "É"]
    sums, text, words = features([t.encode() for t in texts])
    expected = [plain_features(t) for t in texts]
    assert words.tolist() == [n for n, _ in expected]
    assert sorted(zip(text.tolist(), sums.tolist())) == sorted((i, h) for i, (_, runs) in enumerate(expected) for h in runs)


def test_draw_equals_a_plain_computation(spark):
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(300)] + ["Été", "漢字", "ÿ"]
    target = [" ".join(rng.choice(vocabulary[:40]) for _ in range(50)) for _ in range(10)] + [None, ""]
    docs = [(i, " ".join(rng.choice(vocabulary[: rng.choice([40, 303])]) for _ in range(rng.randrange(60)))) for i in range(500)]
    docs += [(500, None), (501, ""), (502, " ,;\n"), (503, "漢" * 3000), (504, "long Words " * 40_000), docs[0], docs[0]]
    got = resample(*frames(spark, docs, target), percent=25, shortest=20)
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, target, 25, 20)


def test_equal_scores_are_ranked_by_id(spark, monkeypatch):
    docs = [(i, "same few words") for i in range(3000)]
    rows = resample(*frames(spark, docs, []), percent=50, shortest=1).where("rank IS NOT NULL").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 1501))
    order = [(-r["score"], r["doc_id"]) for r in rows]
    assert order == sorted(order) and len({s for s, _ in order}) < len(order)


def test_missing_ids_and_empty_tables(spark):
    rows = resample(*frames(spark, [(None, "a b c"), (1, "a b c")], ["a b"]), percent=100, shortest=2).collect()
    assert {(r["doc_id"], r["score"] is None, r["rank"]) for r in rows} == {(None, True, None), (1, False, 1)}
    assert resample(*frames(spark, [], ["a"])).collect() == []
    assert resample(*frames(spark, [], [])).collect() == []
