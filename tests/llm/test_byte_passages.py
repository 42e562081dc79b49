"""Removed bytes against a comparison of all strings; suffix arrays against sorted suffixes."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from omspark.llm import byte_passages
from omspark.llm.byte_passages import drop_repeated_bytes
from omspark.llm.sketch import Sketch
from omspark.llm.suffixes import common_prefixes, suffix_array


def plain(rows, length):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1 if i is not None else 0):
            first[data[k : k + length]] = min(i, first.get(data[k : k + length], i))
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1 if i is not None else 0):
            if first[data[k : k + length]] < i:
                gone[k : k + length] = [True] * length
        runs = sum(g and not before for before, g in zip([False, *gone], gone))
        out.append((i, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs))
    return sorted(out, key=str)


def check(spark, rows, length=50):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, data string, key int")
    got = sorted(((r[0], bytes(r[1]), *r[2:]) for r in drop_repeated_bytes(docs, length, row_bits=17).collect()), key=str)
    assert got == plain(rows, length)


def documents(seed: int):
    """Texts made of shared passages, runs of one character, copies with changes, and odd rows."""
    rng = random.Random(seed)
    letters = "abcdeé漢 \n\x00"
    word = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [word(rng.choice([30, 49, 50, 51, 90, 300])) for _ in range(12)] + ["a" * 200, "ab" * 80, "=" * 60]
    rows = [(0, None), (1, ""), (2, "x" * 49), (3, "x" * 50), (4, "x" * 51), (5, "y" + "x" * 50)]
    for i in range(6, 90):
        parts = [rng.choice([rng.choice(passages), word(rng.randrange(80))]) for _ in range(rng.randrange(8))]
        rows.append((rng.choice([i, 1000 - i]), "".join(parts)))
    copied = rows[20][1] + rows[21][1] + passages[11]
    rows += [(2000 + i, copied[: rng.randrange(len(copied))] + word(1) + copied) for i in range(20)]
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_removed_bytes_equal_a_plain_comparison(spark, seed):
    check(spark, documents(seed))


def test_repeated_rows_and_missing_ids(spark):
    passage = "a passage of well over fifty bytes that several rows hold, word for word"
    check(spark, [(7, passage), (7, passage), (None, passage), (9, "so: " + passage), (9, "so: " + passage)])


@pytest.mark.parametrize("length", [2, 5, 8, 12, 17])
def test_other_lengths(spark, length):
    rng = random.Random(length)
    check(spark, [(i, "".join(rng.choice("abc") for _ in range(rng.randrange(60)))) for i in range(40)], length)


def test_long_texts_in_parts_and_small_shards(spark, monkeypatch):
    for rows in (documents(5), [(1, "long " * 3000), (2, "b" * 9000), (3, "c" + "b" * 7000), (4, "long" * 3 + " long" * 500)]):
        monkeypatch.setattr(byte_passages, "_PART", 700)
        monkeypatch.setattr(byte_passages, "_SHARD", 2000)
        docs = sorted({i: t for i, t in rows}.items())
        batch = pa.record_batch([pa.array([i for i, _ in docs]), pa.array([t or "" for _, t in docs])], ["doc_id", "text"])
        sketch = type("Broadcast", (), {"value": Sketch(np.full((2 << 17) >> 3, 255, np.uint8), 17)})
        found = pa.Table.from_batches(list(byte_passages._candidates(50, sketch)([batch])))
        found = found.sort_by("key").to_batches(max_chunksize=7)
        removed = {i: set() for i, _ in docs}
        for ranges in byte_passages._repeats(50)(found):
            for i, a, b in zip(*(c.to_pylist() for c in ranges.columns)):
                removed[i].update(range(a, b))
        assert [(i, len(removed[i])) for i, _ in docs] == sorted((r[0], r[3]) for r in plain(docs, 50))


def test_empty_table(spark):
    check(spark, [])


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(2)
    for trial in range(400):
        text = [rng.randrange(rng.choice([1, 2, 3, 250])) for _ in range(rng.randrange(1, 60))]
        text = text[:7] * 9 if trial % 5 == 0 else [0] * 40 + text + [0] * 40 if trial % 7 == 0 else text
        data = bytes(text)
        order = sorted(range(len(data)), key=lambda k: data[k:])
        numbers = np.frombuffer(data, np.uint8)
        found = suffix_array(np.append(numbers.astype(np.uint16) + np.uint16(1), np.uint16(0)))[1:]
        assert found.tolist() == order
        shared = common_prefixes(numbers, found)
        for one, two in zip(order, order[1:]):
            a, b = data[one:], data[two:]
            assert shared[two] == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
