"""Quality scores: held-out labels, weights against a plain fit, odd rows; texts are made up for the test."""

from __future__ import annotations

import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from omspark.llm.jobs import document_quality
from omspark.llm.quality import CUT, measures, preference_weights, quality_scores


def text(rng: random.Random, good: bool) -> str:
    words = ["river", "stone", "morning", "walks", "bright", "house,", "over", "the"]
    if good:
        return " ".join(rng.choice(words) for _ in range(rng.randrange(30, 90))) + "."
    return " ".join(rng.choice(["BUY", "NOW!!", "$$$", "###", "buy"]) for _ in range(rng.randrange(10, 60)))


def frames(spark, docs, labels):
    return (
        spark.createDataFrame([(i, t, 1.0, 0) for i, t in docs], "doc_id long, text string, score double, labelled int"),
        spark.createDataFrame([(i, q, "x") for i, q in labels], "doc_id long, quality int, features string"),
    )


def test_held_out_labels_are_predicted(spark):
    rng = random.Random(1)
    docs = [(i, text(rng, i % 3 > 0)) for i in range(600)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    documents, labels = frames(spark, docs, [(i, int(i % 3 > 0)) for i, _ in docs])
    documents.write.parquet(f"{root}/documents.parquet")
    # Labels of the held-out fifth are turned round: a model that read them would be wrong elsewhere.
    aside = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels.withColumn("quality", F.when(aside, 1 - F.col("quality")).otherwise(F.col("quality"))).write.parquet(f"{root}/labels.parquet")
    rows = document_quality(spark, root).collect()
    held = [r for r in rows if r["held_out"]]
    assert len(rows) == 600 and 60 < len(held) < 180
    assert all(r["predicted"] == int(r["doc_id"] % 3 > 0) == int(r["score"] >= CUT) for r in rows)


def test_weights_equal_a_plain_fit():
    draw = np.random.default_rng(3)
    good, poor = draw.normal(0.4, 1, (80, 3)), draw.normal(0, 1, (50, 3))
    found = preference_weights(good, poor, pairs_each=8, ridge=0.01)
    draw = np.random.default_rng(7)
    winners = [*list(range(80)) * 8, *draw.integers(80, size=400)]
    losers = [*draw.integers(50, size=640), *list(range(50)) * 8]
    plain = np.zeros(3)
    for _ in range(4000):
        slope = -0.01 * plain
        gaps = good[winners] - poor[losers]
        slope += (gaps / (1 + np.exp(gaps @ plain))[:, None]).mean(axis=0)
        plain += slope
    assert np.abs(found - plain).max() < 1e-5


def test_odd_rows(spark):
    rng = random.Random(2)
    docs = [(i, text(rng, i % 2 > 0)) for i in range(100)] + [(200, None), (201, ""), (None, text(rng, True)), (202, "word " * 100_000)]
    docs += [docs[1]] * 3
    labels = [(i, i % 2) for i in range(100)] + [(1, 1), (1, 1), (2, None), (3, 7), (None, 1), (999, 0)]
    rows = quality_scores(*frames(spark, docs, labels)).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(i) for i, _ in docs)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert len({r["score"] for r in rows if r["doc_id"] == 1}) == 1
    assert len({r["score"] for r in rows if r["doc_id"] in (200, 201)}) == 1
    assert len(measures(b"")) == len(measures(b"Some text.")) == 16


def test_empty_tables_and_one_kind_of_label(spark):
    assert quality_scores(*frames(spark, [], [(1, 1)])).collect() == []
    for labels in ([], [(1, 1)], [(1, None)]):
        assert [r["score"] for r in quality_scores(*frames(spark, [(1, "a b")], labels)).collect()] == [CUT]


def test_the_sample_sent_to_the_driver_is_bounded(spark, monkeypatch):
    from omspark.llm import quality

    seen = []
    monkeypatch.setattr(quality, "preference_weights", lambda good, poor: seen.append(len(good) + len(poor)) or np.zeros(16))
    n = 6000
    docs = spark.range(0, n, 1, 50).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words "), "id").alias("text"))
    labels = spark.range(0, n, 1, 50).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    assert quality_scores(docs, labels, most_labels=500).count() == n
    assert 400 < seen[0] < 600
