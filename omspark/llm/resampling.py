"""Draw documents that resemble a target text collection, by importance weights of words and word pairs.

Every word and every pair of neighbouring words falls into one of a fixed number
of buckets. A bucket weighs as much as it is more frequent in the target than in
the documents, and a document as much as the mean of its buckets. Adding Gumbel
noise to the weights and taking the highest sums draws documents without
replacement in proportion to their importance.

The texts of a batch are joined with separators that no text can hold, so one
regular expression finds all words of the batch at once. The places of the
separators tell which document a word belongs to, and which pairs would reach
from one document into the next.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omspark.llm.frames import slices, written

#: Words of UTF-8 text in lower case: letters and digits, and everything outside ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: A byte that occurs in no UTF-8 text, found as a word of its own.
_MARK = b"\xff"
#: Words up to this length extend a checksum by table.
_TABLED = 64


@cache
def _extension() -> tuple[np.ndarray, np.ndarray]:
    """Tables that turn the checksum of a text into that of the text, a space and a word.

    CRC-32 is linear: the checksum of two texts put together is that of the
    first, carried over as many zero bytes as the second has, combined with that
    of the second.
    """
    carried = np.zeros((_TABLED + 1, 4, 256), np.uint32)
    space = np.zeros(_TABLED + 1, np.uint32)
    for size in range(_TABLED + 1):
        zeros = bytes(size + 1)
        none = crc32(zeros)
        carried[size] = [[crc32(zeros, value << 8 * k) ^ none for value in range(256)] for k in range(4)]
        space[size] = crc32(b" " + bytes(size)) ^ crc32(bytes(size))
    return carried, space


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Checksums of all words and pairs of neighbouring words, the text each is from, and words per text."""
    found = _WORD.findall((b" " + _MARK + b" ").join(texts).lower())
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    sums = np.fromiter(map(crc32, found), np.uint32, len(found))
    marks = np.flatnonzero((sizes == 1) & (sums == crc32(_MARK)))
    words = np.delete(np.arange(len(found)), marks)
    text = np.searchsorted(marks, words)
    pair = np.flatnonzero(text[1:] == text[:-1])
    first, second = words[pair], words[pair + 1]
    carried, space = _extension()
    size = np.minimum(sizes[second], _TABLED)
    before = sums[first]
    pairs = sums[second] ^ space[size]
    for k in range(4):
        pairs ^= carried[size, k, before >> np.uint32(8 * k) & np.uint32(255)]
    for at in np.flatnonzero(sizes[second] > _TABLED).tolist():
        pairs[at] = crc32(found[second[at]], crc32(b" ", int(before[at])))
    counts = np.bincount(text, minlength=len(texts))
    return np.concatenate((sums[words], pairs)), np.concatenate((text, text[pair])), counts


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.large_binary()).to_pylist()


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts; each task sends on at most one row per bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            total += np.bincount(features(_texts(batch))[0] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([used, total[used]], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def _weigh(gains: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sums, text, words = features(_texts(batch))
            number = np.bincount(text, minlength=batch.num_rows)
            total = np.bincount(text, gains[sums % len(gains)], batch.num_rows).astype(np.int64)
            columns = [batch.column("doc_id"), words, number, total // np.maximum(number, 1)]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_features", "weight"])

    return run


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, shortest: int = 20, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``shortest`` words, preferring those like ``target``.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``, and
    ignores other columns. Returns per document ``doc_id``, ``n_words``,
    ``n_features`` (words and pairs of neighbouring words), ``weight`` (mean of a
    thousand times the log ratio of frequencies, rounded down), ``score``
    (weight and noise, which follows from ``seed`` and ``doc_id``) and ``rank``
    (1 for the highest score, equal scores by ``doc_id``; null if not drawn).

    Null and empty texts have no features and weigh 0. Repeated rows are
    documents of their own that share a score. A document without ``doc_id`` has
    no score and is never drawn, but counts for the frequencies.
    """
    s, t = _bucket_counts(docs, buckets), _bucket_counts(target, buckets)
    ratio = (t + 1.0) * (s.sum() + buckets) / ((s + 1.0) * (t.sum() + buckets))
    gains = np.floor(1000 * np.log(ratio))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    weighed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _weigh(gains), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    )
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 2.0**32)))
    scored = written(weighed.withColumn("score", F.col("weight") + gumbel), "scores")
    able = (F.col("n_words") >= shortest) & F.col("score").isNotNull()
    # Scores are whole numbers within a fixed range, so this table stays small however many documents there are.
    counts = scored.where(able).groupBy(F.col("score").alias("of")).agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("of"))) - F.col("n")
    drawn = F.expr(f"sum(n) OVER () * {int(percent)} DIV 100")
    places = counts.select("of", above.alias("above"), drawn.alias("drawn")).where("above < drawn")
    among = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    place = F.col("above") + among
    high = scored.where(able).join(F.broadcast(places), F.col("score") == F.col("of"), "left")
    ranked = high.where("of IS NOT NULL").withColumn("rank", F.when(place <= F.col("drawn"), place))
    rest = high.where("of IS NULL").union(
        scored.where(~able).select("*", *[F.lit(None).cast("long").alias(c) for c in places.columns])
    )
    return ranked.drop(*places.columns).union(rest.drop(*places.columns).withColumn("rank", F.lit(None).cast("long")))
