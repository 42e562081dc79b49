"""Remove runs of bytes that an earlier document already holds, with suffix arrays.

A suffix array shows which strings of a text start equally, but no array can hold
a whole corpus. So the texts are cut up in such a way that equal strings meet:

1. Every string of ``length`` bytes is known by the smallest hash among the short
   strings in it. Neighbouring strings mostly share it and stay together as one
   fragment. Equal strings have equal hashes wherever they stand.
2. A sketch of all these hashes drops the fragments whose hash occurs once.
3. The others are gathered by hash into shards of a few megabytes. Equal
   fragments are merged, and the suffix array of the rest, with the lengths of
   common prefixes, gives all strings that repeat and the first document of each.

A task hands on equal fragments of its documents once, for the smallest
``doc_id``; the others are known to repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.llm.frames import slices, text_bytes
from omspark.llm.hashing import WordHasher, mix
from omspark.llm.sketch import ROWS, repeat_sketch
from omspark.llm.suffixes import common_prefixes, suffix_array

#: Bytes of the short strings that are hashed, of text cut up at once, and of a shard; strings in one fragment.
_SHORT, _PART, _SHARD, _LONGEST = 20, 2 << 20, 4 << 20, 1024
_FRAGMENTS = "key int, doc_id long, start int, stop int, data binary"


@cache
def _hasher() -> WordHasher:
    return WordHasher(11)


class _Fragments:
    """The strings of ``length`` bytes in some texts, gathered by the smallest hash in them."""

    def __init__(self, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int, before: int = 0):
        self.data = data
        count = max(0, len(data) - length + 1)
        short = min(_SHORT, length)
        eights = np.ndarray(len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))
        unread = np.uint64(8 * (8 - min(short, 8)))
        hashes = mix(eights << unread)
        for at in range(8, short, 8):
            at = min(at, short - 8)
            hashes = mix(hashes[: len(data) - at] + eights[at:] * ROWS[0])
        reach, wanted = 1, length - short + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            reach += step
        keys = hashes[:count]
        row = np.repeat(np.arange(len(ids)), np.diff(offsets))[:count]
        inside = np.arange(count) + length <= offsets[row + 1]
        change = np.ones(count, bool)
        change[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
        starts = np.flatnonzero(change)
        sizes = np.diff(np.append(starts, count))
        pieces = -(-sizes // _LONGEST)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        stops = np.minimum(np.repeat(starts, pieces) + (nth + 1) * _LONGEST, np.repeat(starts + sizes, pieces))
        starts = np.repeat(starts, pieces) + nth * _LONGEST
        held = inside[starts]
        self.starts, self.stops = starts[held], stops[held] + length - 1
        self.keys, row = keys[self.starts], row[self.starts]
        self.ids, self.place = ids[row], self.starts - offsets[row] + before

    def keep(self, which: np.ndarray) -> None:
        for name in ("starts", "stops", "keys", "ids", "place"):
            setattr(self, name, getattr(self, name)[which])


def _cut(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[_Fragments]:
    """Fragments of all texts; a text too long for one step is taken in parts that overlap."""
    for batch in slices(batches, size=_PART):
        data, offsets = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        for first in range(0, max(len(data) - length + 1, 1), _PART) if len(ids) == 1 else [0]:
            part = data[first : first + _PART + length - 1] if len(ids) == 1 else data
            yield _Fragments(ids, part, np.array([0, len(part)]) if len(ids) == 1 else offsets, length, first)


def _keys(length: int):
    return lambda batches: (fragments.keys for fragments in _cut(batches, length))


def _equal(keys: np.ndarray, ids: np.ndarray, data: np.ndarray, starts: np.ndarray, stops: np.ndarray):
    """An order that puts equal fragments together, smallest ``doc_id`` first, and the place of the first of each."""
    content = _hasher().words(data, starts, stops) + (stops - starts).astype(np.uint64)
    order = np.lexsort((ids, content, keys))
    keys, content = keys[order], content[order]
    new = np.concatenate((np.ones(min(1, len(keys)), bool), (keys[1:] != keys[:-1]) | (content[1:] != content[:-1])))
    return order, np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def _ranges(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.RecordBatch:
    """Byte ranges to remove, those of a document that touch joined into one."""
    order = np.lexsort((stops, starts, ids))
    ids, starts, stops = ids[order], starts[order], stops[order]
    apart = np.ones(len(ids), bool)
    apart[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > stops[:-1])
    first = np.flatnonzero(apart)
    reach = np.maximum.reduceat(stops, first) if len(first) else stops
    columns = [ids[first].astype(np.int32), ids[first], starts[first].astype(np.int32), reach.astype(np.int32)]
    return pa.record_batch([*columns, pa.nulls(len(first), pa.binary())], ["key", "doc_id", "start", "stop", "data"])


def _copied(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ranges one after the other, and where each begins."""
    sizes = stops - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    return data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)], offsets


def _candidates(length: int, sketch):
    """Fragments that may repeat, by start and data, and ranges known to repeat, by start and stop."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _cut(batches, length):
            found.keep(sketch.value.may_repeat(found.keys))
            order, first = _equal(found.keys, found.ids, found.data, found.starts, found.stops)
            found.keep(order)
            later = found.ids != found.ids[first]
            stops = found.place + found.stops - found.starts
            yield _ranges(found.ids[later], found.place[later], stops[later])
            own = np.flatnonzero(~later)
            own = own[np.argsort(found.starts[own])]  # neighbours of one document compress well
            data, offsets = _copied(found.data, found.starts[own], found.stops[own])
            texts = pa.Array.from_buffers(
                pa.binary(), len(own), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
            )
            columns = [found.keys[own].astype(np.uint32).view(np.int32), found.ids[own], found.place[own].astype(np.int32), np.zeros(len(own), np.int32)]
            yield pa.record_batch([*columns, texts], ["key", "doc_id", "start", "stop", "data"])

    return run


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All rows of as many keys as fit a shard, from a stream sorted by key."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= _SHARD:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield table.slice(0, whole)
            held = table.slice(whole).to_batches()
            size = sum(b.nbytes for b in held) if whole else 0  # a key larger than a shard grows by shards
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _repeats(length: int):
    """Byte ranges in which every string of ``length`` bytes also starts in a document with a smaller id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _shards(batches):
            known = table.filter(table.column("data").is_null()).combine_chunks()
            yield from known.select(["doc_id", "start", "stop"]).to_batches()
            table = table.filter(table.column("data").is_valid()).combine_chunks()
            if not table.num_rows:
                continue
            keys, ids, place = (table.column(c).to_numpy() for c in ("key", "doc_id", "start"))
            data, offsets = text_bytes(table.column("data").chunk(0))
            order, first = _equal(keys, ids, data, offsets[:-1], offsets[1:])
            keys, ids, place, starts, stops = keys[order], ids[order], place[order], offsets[:-1][order], offsets[1:][order]
            later = ids != ids[first]
            found = [_ranges(ids[later], place[later], (place + stops - starts)[later])]
            # Fragments that differ can still share strings, if they have the same key.
            heads = np.flatnonzero(first == np.arange(len(first)))
            alone = np.ones(len(heads) + 1, bool)
            alone[1:-1] = keys[heads[1:]] != keys[heads[:-1]]
            heads = heads[~(alone[1:] & alone[:-1])]
            if len(heads):
                text, begin = _copied(data, starts[heads], stops[heads])
                fragment, a, b = _repeated_in(text, begin, ids[heads], length)
                # Copies within the first document share the fate of its fragment.
                twins = np.flatnonzero(~later & np.isin(first, heads))
                twin_of = np.searchsorted(heads, first[twins])
                counts = np.bincount(fragment, minlength=len(heads))
                each = counts[twin_of]
                at = np.repeat((np.cumsum(counts) - counts)[twin_of] - (np.cumsum(each) - each), each) + np.arange(each.sum())
                twins = np.repeat(twins, each)
                found.append(_ranges(ids[twins], place[twins] + a[at], place[twins] + b[at]))
            for ranges in found:
                yield ranges.select(["doc_id", "start", "stop"])

    return run


def _repeated_in(text: np.ndarray, begin: np.ndarray, ids: np.ndarray, length: int):
    """Repeated ranges of fragments put together: which fragment, and from where to where in it."""
    order = suffix_array(np.append(text.astype(np.uint16) + np.uint16(1), np.uint16(0)))[1:]
    shared = common_prefixes(text, order)
    fragment = np.repeat(np.arange(len(ids)), np.diff(begin))
    whole = np.arange(len(text)) + length <= begin[fragment + 1]  # no string reaches into the next fragment
    owner = np.where(whole, ids[fragment], np.iinfo(np.int64).max)[order]
    group = np.flatnonzero(shared[order] < length)
    earliest = np.repeat(np.minimum.reduceat(owner, group), np.diff(np.append(group, len(order))))
    repeated = np.zeros(len(text) + 1, bool)
    repeated[order] = owner > earliest
    repeated[:-1] &= whole
    edge = np.diff(np.concatenate(([False], repeated)).astype(np.int8))
    a, b = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
    of = fragment[a]
    return of, a - begin[of], b - begin[of] + length - 1


def _rest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the ranges listed beside them, with their sizes and the number of runs removed."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        kept, removed, spans = [], [], []
        for begin, end, ranges in zip(offsets.tolist(), offsets[1:].tolist(), batch.column("ranges")):
            if not ranges.is_valid:
                kept.append(data[begin:end].tobytes())
                removed.append(0)
                spans.append(0)
                continue
            packed = np.sort(ranges.values.to_numpy())
            starts, stops = packed >> 32, np.maximum.accumulate(packed & 0xFFFFFFFF)
            first = np.flatnonzero(np.concatenate(([True], starts[1:] > stops[:-1])))
            starts, stops = starts[first], np.append(stops[first[1:] - 1], stops[-1])
            edges = np.concatenate(([0], np.stack((starts, stops), axis=1).reshape(-1), [end - begin])) + begin
            kept.append(b"".join(data[a:b].tobytes() for a, b in edges.reshape(-1, 2).tolist()))
            removed.append(int((stops - starts).sum()))
            spans.append(len(starts))
        columns = [batch.column("doc_id"), pa.array(kept, pa.binary()), np.diff(offsets), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        yield pa.record_batch(columns, ["doc_id", "content", "n_bytes", "n_removed", "n_spans"])


def drop_repeated_bytes(docs: DataFrame, length: int = 50, row_bits: int = 28) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts in a document with a smaller ``doc_id``.

    Texts are taken as UTF-8 and never joined; strings are judged on the input.
    Reads ``doc_id`` and ``text``, ignores other columns. Returns per row
    ``doc_id``, ``content`` (the bytes left, which may break a character),
    ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (runs removed). Null text
    has no bytes. A row without ``doc_id`` keeps its text and counts for nothing.
    A repeated ``doc_id`` must repeat its text and is the same document. The
    sketch has two rows of ``2 ** row_bits`` counters (64 MB for all tasks at the
    default); one too small for a corpus lets more fragments through and does not
    change the result.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    spark = docs.sparkSession
    own = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = own.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    sketch = spark.sparkContext.broadcast(repeat_sketch(texts, _keys(length), row_bits))
    ranges = (
        texts.mapInArrow(_candidates(length, sketch), _FRAGMENTS)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_repeats(length), "doc_id long, start int, stop int")
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("stop")).alias("ranges"))
    )
    return (
        own.join(ranges, own["doc_id"] == ranges["of"], "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(_rest, "doc_id long, content binary, n_bytes long, n_removed long, n_spans long")
    )
