"""The corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_each_stage_takes_effect(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice(["river", "stone", "the", "of", "morning", "walks", "bright", "house,"]) + rng.choice(["", "s", "ly", "er", "ing"]) for _ in range(n)) + "."
    shared = "This line stands in every one of the documents and says little."
    item = prose(30)
    docs = [(i, f"{prose(120)}\n{shared}") for i in range(40)]
    docs += [(100 + i, "BUY!! ### NOW!! $$$ " * 40) for i in range(20)]
    docs += [(200, docs[3][1]), (201, f"{prose(60)} {item} {prose(60)}"), (202, None), (203, f"{prose(80)}\n{shared}"), (None, prose(80))]
    docs += [(None, "BUY!! ### NOW!! $$$ " * 40), (None, f"{prose(60)} {item} {prose(60)}"), (None, docs[3][1])]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in docs], "doc_id long, text string, score string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i, _ in docs[:60]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns
        docs = after
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
        assert docs.where("doc_id IS NULL").count() == 4
    good, lines, single, clean = kept
    assert set(range(40)) | {200, 201} <= set(good) and not set(range(100, 120)) & set(good)
    assert sum(shared in (t or "") for i, t in lines.items() if i is not None) == 1
    assert 200 not in single and set(range(40)) <= set(single)
    assert set(single) - set(clean) == {201}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()} == set(clean)


def test_empty_tables(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in (("documents", "doc_id long, text string"), ("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    assert corpus_pipeline.run(spark, root).collect() == []
