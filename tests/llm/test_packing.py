"""Packing: exact ids, no token lost, sequences full, and cuts of least cost."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from omspark.llm.packing import best_cuts, pack_sequences

ODD = [
    None, "", " \n\t", "It's the DOG'S, isn't it?", "ÉTÉ à l'œuvre—naïve…", "é combining", "ΟΔΟΣ Σ", "İstanbul K",
    "x" * 5000, "<|endoftext|> <|startoftext|>", "12345 a1b2 3.14 $5!!!", "漢字 かな 한글 🙂🙂", "non breaking space",
    "word... word?! (word) \"word\"", "ß ÿ ÷ ×", "\x00\x1f\x85",
]


def check(spark, texts, length=2048):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_sequences(docs, length=length).collect()
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        whole[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        got = []
        for r in sorted(whole[i], key=lambda r: r["start"]):
            assert r["start"] == len(got) and r["doc_tokens"] == len(ids) and r["length"] > 0
            got += np.frombuffer(r["ids"], "<u4").tolist()
        assert got == ids, text
    for pieces in sequences.values():
        size = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == size
            size += r["length"]
        assert size <= length
    return sum(r["length"] for r in rows) / max(1, length * len(sequences))


def test_every_id_lies_in_one_piece(spark):
    rng = random.Random(1)
    words = ["the", "Übung", "thstion,", "eréai.", "of", "queeau", "end.", "X9", "it's"]
    texts = ODD + [" ".join(rng.choice(words) for _ in range(rng.choice([3, 50, 900]))) for _ in range(300)]
    texts += ["word " * 40_000]
    assert check(spark, texts) > 0.9
    check(spark, texts[:60], length=300)


def test_empty_table(spark):
    check(spark, [])


def test_cuts_have_the_least_cost():
    rng = random.Random(2)
    for _ in range(200):
        length = rng.randrange(5, 30)
        cuts = [0]
        while len(cuts) < 12:
            cuts.append(cuts[-1] + rng.randrange(1, length + 1))
        costs = [rng.choice([0, 3, 9]) for _ in cuts]
        least = {0: 0}
        for k in range(1, len(cuts)):
            least[k] = min(least[i] + length - cuts[k] + cuts[i] + costs[k] for i in range(k) if cuts[k] - cuts[i] <= length)
        path = best_cuts(np.array(cuts), np.array(costs), length)
        at, paid = 0, 0
        for stop in path:
            assert stop - at <= length
            paid += length - (stop - at) + costs[cuts.index(stop)]
            at = stop
        assert at == cuts[-1] and paid == least[len(cuts) - 1]
