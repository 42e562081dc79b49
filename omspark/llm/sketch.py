"""A count-min sketch of hashes over a whole table, merged into one bit per counter: counted more than once or not.

Each task counts its hashes in two rows of small counters. Hashes that share a
counter can make a count too high, never too low, so a hash without both bits
occurs once in the table. The sketch has a fixed size, whatever the table's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from omspark.llm.hashing import mix

#: Multipliers that give the sketch's two rows independent counters.
ROWS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_BLOCK_BITS = 16


def _cells(hashes: np.ndarray, row_bits: int) -> list[np.ndarray]:
    """The counter of each hash in each row of the sketch."""
    return [
        (mix(hashes * odd) >> np.uint64(64 - row_bits)).astype(np.int64) + (row << row_bits)
        for row, odd in enumerate(ROWS)
    ]


def _count(hashes: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]], row_bits: int):
    """Sketch of a partition: per block of counters the offsets counted, at most twice each."""

    def blocks(parts: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.sort(np.concatenate(parts))
        cells = cells[np.concatenate((np.ones(min(2, len(cells)), bool), cells[2:] != cells[:-2]))]
        block = cells >> _BLOCK_BITS
        starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        data = (cells & ((1 << _BLOCK_BITS) - 1)).astype("<u2").tobytes()
        offsets = (np.append(starts, len(cells)) * 2).astype(np.int32)
        counted = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return pa.record_batch([pa.array(block[starts].astype(np.int32)), counted], ["block", "counted"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for found in hashes(batches):
            parts += _cells(found, row_bits)
            held += 2 * len(found)
            if held > 1 << 23:
                yield blocks(parts)
                parts, held = [], 0
        if held:
            yield blocks(parts)

    return run


def _merge(sketches: pa.Table) -> pa.Table:
    """One bit for each counter of a block that all sketches together have counted more than once."""
    total = np.zeros(1 << _BLOCK_BITS, np.int64)
    for part in sketches.column("counted"):
        total += np.bincount(np.frombuffer(part.as_py(), "<u2"), minlength=len(total))
    many = np.packbits(total > 1, bitorder="little").tobytes()
    return pa.table({"block": sketches.column("block")[:1], "many": pa.array([many], pa.binary())})


class Sketch:
    """The merged sketch; it travels compressed, since most of its bits are unset in all but the largest corpora."""

    def __init__(self, bits: np.ndarray, row_bits: int):
        self._packed, self._row_bits = pa.compress(bits.tobytes(), "zstd", asbytes=True), row_bits
        self._bits: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_bits": None}

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash has been counted more than once."""
        if self._bits is None:
            size = (2 << self._row_bits) >> 3
            self._bits = np.frombuffer(pa.decompress(self._packed, size, "zstd"), np.uint8)
        many = np.ones(len(hashes), bool)
        for cells in _cells(hashes, self._row_bits):
            many &= (self._bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        return many


def repeat_sketch(
    df: DataFrame, hashes: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]], row_bits: int
) -> Sketch:
    """The sketch of all hashes that ``hashes`` finds in ``df``, with ``2 ** row_bits`` counters in each row."""
    merged = (
        df.mapInArrow(_count(hashes, row_bits), "block int, counted binary")
        .groupBy("block")
        .applyInArrow(_merge, "block int, many binary")
    )
    bits = np.zeros((2 << row_bits) >> 3, np.uint8)
    size = (1 << _BLOCK_BITS) >> 3
    for row in merged.toLocalIterator():
        bits[row["block"] * size : (row["block"] + 1) * size] = np.frombuffer(row["many"], np.uint8)
    return Sketch(bits, row_bits)
