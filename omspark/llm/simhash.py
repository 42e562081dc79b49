"""Near-duplicate documents by SimHash fingerprints, found through shared fingerprint blocks.

A fingerprint has 64 bits, cut into six blocks. Two fingerprints that differ in
at most three bits agree on at least three whole blocks, so documents meet in
buckets keyed by every choice of three blocks (32 bits or so) and only there
are distances taken. Equal fingerprints are merged first; a large bucket is cut
into tiles that are compared pair by pair, and each comparison hands on at most
one link per fingerprint, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.llm.components import components
from omspark.llm.frames import groups, written

#: Fingerprints of one bucket that a task compares with as many others at once.
TILE = 2048


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """SimHash of one UTF-8 text: the majority of each bit over its shingles' XXH64 with seed 42.

    A-Z count as a-z and words end at ASCII white space. A text with fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[words_per_shingle - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    cut = map(joined.__getitem__, map(slice, first, last))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, cut, repeat(42)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 15):
        part = hashes[k : k + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed bigint) of every document; null text is empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter(
                (fingerprint((t.as_py() or "").encode(), words_per_shingle) for t in batch.column(1)),
                np.uint64,
                batch.num_rows,
            )
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def _block_masks(distance: int) -> list[int]:
    """One mask per choice of blocks that close fingerprints may agree on."""
    blocks = distance + 3
    edges = [64 * k // blocks for k in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, 3)]


def _close(distance: int):
    """Links that connect what lies within ``distance`` in each bucket, one per fingerprint at most."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, 4):
            bits = rows.column("bits").to_numpy().view(np.uint64)
            ids = rows.column("doc_id").to_numpy()
            a, b = [], []
            left = np.arange(1, len(bits))
            waiting = [0]
            while len(left):
                at = waiting.pop() if waiting else left[0]
                if not waiting and at == left[0]:
                    left = left[1:]
                near = np.bitwise_count(bits[left] ^ bits[at]) <= distance
                found = left[near]
                if len(found):
                    a.append(np.full(len(found), ids[at]))
                    b.append(ids[found])
                    waiting.extend(found.tolist())
                    left = left[~near]
            if a:
                yield pa.record_batch([np.concatenate(a), np.concatenate(b)], ["a", "b"])

    return run


def close_links(marks: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between ``doc_id``s that connect all ``bits`` within ``distance``.

    ``marks`` has one row per fingerprint. Fingerprints are connected by these
    links exactly if a chain of close pairs connects them.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in _block_masks(distance)]
    keyed = marks.select(
        "bits",
        "doc_id",
        F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "key"),
    )
    sizes = (
        keyed.groupBy("choice", "key")
        .agg(F.ceil(F.count("*") / TILE).alias("tiles"), F.count("*").alias("members"))
        .where("members > 1")
        .select(F.col("choice").alias("of"), F.col("key").alias("at"), "tiles")
    )
    tile = F.pmod(F.xxhash64("bits"), F.col("tiles"))
    pairs = (
        keyed.join(sizes, (F.col("choice") == F.col("of")) & (F.col("key") == F.col("at")))
        .select("choice", "key", "bits", "doc_id", tile.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select("choice", "key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "bits", "doc_id")
    )
    order = ["choice", "key", "one", "two"]
    return (
        pairs.repartition(*order).sortWithinPartitions(*order).mapInArrow(_close(distance), "a long, b long")
    )


def simhash_groups(docs: DataFrame, words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of at most ``distance`` differing bits.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per row of ``docs``: ``doc_id``, ``fingerprint`` (16 lower-case hex digits)
    and ``component_id``, the smallest ``doc_id`` of the group. Null and blank
    texts have fingerprint zero and form a group with whatever is close to it.
    A row without ``doc_id`` gets its group's id but never names a group.
    """
    marks = written(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = written(marks.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct_fingerprints")
    found = components(close_links(distinct.where(F.col("doc_id").isNotNull()), distance))
    named = distinct.join(found, distinct["doc_id"] == found["node"], "left").select(
        F.col("bits").alias("mark"), F.coalesce("component", "doc_id").alias("component_id")
    )
    return marks.join(named, marks["bits"] == named["mark"]).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
