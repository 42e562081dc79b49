"""Remove passages that an earlier document already holds.

A window is a run of consecutive words. Almost all windows of a corpus occur
once, so a count-min sketch first finds those that may repeat, and only these
are grouped exactly:

1. Each task counts its windows in a sketch of two rows of small counters. A
   window is counted through the shorter run of words in it with the smallest
   hash, which equal windows share, so a count can be too high, never too low.
2. The sketches of all tasks are merged, block by block, into one bit per
   counter: counted more than once or not. Its size is fixed.
3. Windows whose counters all have the bit are grouped by a 96-bit hash. A
   task hands on each window once, for the smallest ``doc_id`` that it saw with
   it, so a passage in very many documents stays a small group.

A sketch too small for a corpus lets more windows through to the exact step; it
does not change the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omspark.llm.frames import slices, text_bytes
from omspark.llm.hashing import WordHasher, mix, run_hashes, word_bounds
from omspark.llm.sketch import ROWS, Sketch, repeat_sketch


@cache
def _hasher() -> WordHasher:
    return WordHasher(13)


class _Windows:
    """The windows of a batch of texts, each text ending in white space."""

    def __init__(self, batch: pa.RecordBatch, length: int):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends = word_bounds(data)
        self.words = _hasher().words(data, starts, ends)
        self.first = np.searchsorted(starts, offsets)
        self.row = np.repeat(np.arange(batch.num_rows), np.diff(self.first))
        count = max(0, len(starts) - length + 1)
        self.inside = self.row[:count] == self.row[length - 1 :] if count else np.zeros(0, bool)
        short = max(1, length - 5)
        runs = run_hashes(self.words, short)
        low = runs[:count].copy()
        for k in range(1, length - short + 1):
            np.minimum(low, runs[k : k + count], out=low)
        change = np.ones(count, bool)
        change[1:] = (low[1:] != low[:-1]) | (self.row[1:count] != self.row[: count - 1])
        self.change, self.low = change, low

    def counted(self) -> np.ndarray:
        """Hashes to count: one for each stretch of windows that share it."""
        groups = np.cumsum(self.change) - 1
        used = np.zeros(groups[-1] + 1 if len(groups) else 0, bool)
        used[groups[self.inside]] = True
        return self.low[self.change][used]

    def repeated(self, sketch: Sketch) -> np.ndarray:
        """Positions of the windows that the sketch has counted more than once."""
        low = self.low[self.change]
        many = sketch.may_repeat(low)
        return np.flatnonzero(self.inside & many[np.cumsum(self.change) - 1]) if len(low) else low.astype(int)

    def keys(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes, of 64 and 32 bits, of the windows at these positions."""
        high, low = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
        for k in range(length):
            word = self.words[at + k]
            high = high * ROWS[0] + word
            low = (low ^ word) * ROWS[1] + (word >> np.uint64(32))
        return mix(high).view(np.int64), (mix(low) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _counted(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slices(batches):
            yield _Windows(batch, length).counted()

    return run


def _positions(order: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary values holding the int32 positions from each start to the next."""
    offsets = (np.append(starts, len(order)) * 4).astype(np.int32)
    data = order.astype("<i4").tobytes()
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _candidates(length: int, sketch):
    """Windows that may repeat: a row per window and batch, for the smallest ``doc_id`` with it.

    The windows of the batch's other documents are known to repeat: a row per
    document, under a key of its own.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            windows = _Windows(batch, length)
            at = windows.repeated(sketch.value)
            if not len(at):
                continue
            high, low = windows.keys(at, length)
            ids = batch.column("doc_id").to_numpy()[windows.row[at]]
            place = at - windows.first[windows.row[at]]
            order = np.lexsort((place, ids, low, high))
            high, low, ids, place = high[order], low[order], ids[order], place[order]
            key = np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
            heads = np.flatnonzero(key)
            first = ids == np.repeat(ids[heads], np.diff(np.append(heads, len(ids))))
            starts = np.flatnonzero(key[first])
            yield pa.record_batch(
                [high[heads], low[heads], ids[heads], pa.array(np.zeros(len(heads), bool)), _positions(place[first], starts)],
                ["high", "low", "doc_id", "known", "places"],
            )
            later = np.flatnonzero(~first)
            if len(later):
                later = later[np.argsort(ids[later], kind="stable")]
                ids, place = ids[later], place[later]
                starts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
                yield pa.record_batch(
                    [ids[starts], np.zeros(len(starts), np.int32), ids[starts], pa.array(np.ones(len(starts), bool)), _positions(place, starts)],
                    ["high", "low", "doc_id", "known", "places"],
                )

    return run


def _rest(length: int):
    """Texts without the words in the windows listed beside them, with word counts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, before, gone = [], [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                words = text.as_py().encode().split()
                before.append(len(words))
                if places.is_valid:
                    at = np.frombuffer(b"".join(places.as_py()), "<i4")
                    count = np.bincount(at[at < len(words)], minlength=len(words)).astype(np.int32)
                    edge = np.zeros(len(words) + length, np.int32)
                    edge[: len(words)] += count
                    edge[length:] -= count
                    stays = np.cumsum(edge[: len(words)]) == 0
                    words = [w for w, stay in zip(words, stays.tolist()) if stay]
                kept.append(b" ".join(words))
                gone.append(before[-1] - len(words))
            columns = [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "text", "n_words", "n_removed"])

    return run


def drop_repeated_passages(docs: DataFrame, length: int = 13, row_bits: int = 27) -> DataFrame:
    """Remove every word in a window of ``length`` words that a smaller ``doc_id`` also holds.

    Words end at ASCII white space and are compared as they are; windows are
    judged on the input. Reads ``doc_id`` and ``text``, ignores other columns.
    Returns per row ``doc_id``, ``text`` (the words left, joined by one space),
    ``n_words`` (before) and ``n_removed``. Null text has no words. A row
    without ``doc_id`` keeps its words and counts for nothing. A repeated
    ``doc_id`` must repeat its text and is the same document. The sketch has two
    rows of ``2 ** row_bits`` counters (32 MB for all tasks at the default).
    """
    spark = docs.sparkSession
    own = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = own.where("doc_id IS NOT NULL").select("doc_id", F.concat("text", F.lit("\n")).alias("text"))
    sketch = spark.sparkContext.broadcast(repeat_sketch(texts, _counted(length), row_bits))
    found = texts.mapInArrow(
        _candidates(length, sketch), "high long, low int, doc_id long, known boolean, places binary"
    )
    same = Window.partitionBy("high", "low")
    repeats = (
        found.withColumn("earliest", F.min("doc_id").over(same))
        .where("known OR doc_id > earliest")
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.collect_list("places").alias("places"))
    )
    return (
        own.join(repeats, own["doc_id"] == repeats["of"], "left")
        .select("doc_id", "text", "places")
        .mapInArrow(_rest(length), "doc_id long, text string, n_words long, n_removed long")
    )
