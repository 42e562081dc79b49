"""Pack tokenised documents, in their order, into training sequences of bounded length.

The tokens of a partition form one stream. Where to cut it is a shortest-path
problem over the allowed cuts: each sequence pays for its padding and for what
its end cuts in two. The cheapest start for a sequence that ends at a given cut
is the minimum over a sliding range of earlier cuts, which a monotone queue
yields in constant time.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.llm.frames import slices

#: What a sequence's end costs, in tokens of padding: within a sentence, or between two.
WITHIN_SENTENCE, BETWEEN_SENTENCES = 128, 16
#: A longer stretch without a sentence end gets a cut after every so many tokens.
LONGEST_STRETCH = 256
#: Sequences planned at once.
PLANNED = 256

#: Latin letters, then at most three ASCII marks other than an apostrophe, which may start a suffix of its own.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\\[-`{-~]{0,3})")


class WordTokens(dict):
    """Token ids of words between white space, as little-endian 32-bit bytes, for a tokenizer that treats each alone.

    Frequent words are remembered. Plain words skip the tokenizer's general
    text handling: they are lower-cased here and go to its merge table directly.
    """

    def __init__(self, tokenizer_json: str, most: int = 1 << 19):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.most = most
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = map(chr, [*range(0x61, 0x7B), *range(0xDF, 0x100)])
        self.spelled = str.maketrans({c: byte_level.pre_tokenize_str(c)[0][0] for c in letters})
        self.marks: dict[str, bytes] = {}
        sample = "Été, the ÀB straße; no!? naïve. x".split()
        self.direct = all(self._plain(w) == self._full(w) for w in sample)

    def _full(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _plain(self, word: str) -> bytes | None:
        if not (parts := _PLAIN.fullmatch(word)):
            return None
        letters, marks = parts.groups()
        letters = letters.lower()
        ids = self.get(letters.encode()) if letters != word else None
        if ids is None:
            ids = array("I", [p.id for p in self.model.tokenize(letters.translate(self.spelled))]).tobytes()
        if marks:
            if marks not in self.marks:
                self.marks[marks] = self._full(marks)
            ids += self.marks[marks]
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        ids = self._plain(text) if self.direct else None
        if ids is None:
            ids = self._full(text)
        if len(word) < 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


def best_cuts(cuts: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Positions among ``cuts`` that end the sequences, from the first cut to the last.

    ``cuts`` ascend by at most ``length``; ending a sequence at one costs what
    ``costs`` says plus one for each place it leaves empty. The result has the
    smallest total cost. The last sequence's padding counts like any other.
    """
    at, cost = cuts.tolist(), costs.tolist()
    total, before = [0] * len(at), [0] * len(at)
    queue: deque[int] = deque()
    for k in range(1, len(at)):
        worth = total[k - 1] + at[k - 1]
        while queue and total[queue[-1]] + at[queue[-1]] >= worth:
            queue.pop()
        queue.append(k - 1)
        while at[queue[0]] < at[k] - length:
            queue.popleft()
        best = queue[0]
        total[k] = total[best] + at[best] + length - at[k] + cost[k]
        before[k] = best
    path, k = [], len(at) - 1
    while k > 0:
        path.append(at[k])
        k = before[k]
    return path[::-1]


class _Stream:
    """Documents waiting to be packed; yields their pieces, sequence by sequence."""

    def __init__(self, length: int, stops: np.ndarray):
        self.length, self.stops = length, stops
        self.docs: list[tuple] = []  # doc_id, ids not yet packed, tokens packed before them, tokens in all
        self.size = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids, 0, len(ids)))
        self.size += len(ids)

    def _cuts(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.flatnonzero(np.isin(ids, self.stops)) + 1
        known = np.union1d(np.append(0, ends), inner)
        gaps = np.diff(known)
        wide = np.flatnonzero(gaps > LONGEST_STRETCH)
        extra = [np.arange(known[k] + LONGEST_STRETCH, known[k + 1], LONGEST_STRETCH) for k in wide]
        cuts = np.union1d(known, np.concatenate(extra)) if extra else known
        costs = np.full(len(cuts), WITHIN_SENTENCE)
        costs[np.searchsorted(cuts, known)] = BETWEEN_SENTENCES
        costs[np.searchsorted(cuts, np.append(0, ends))] = 0
        return cuts, costs

    def pack(self, all_of_it: bool) -> Iterator[list[tuple]]:
        """Sequences as lists of pieces; unless ``all_of_it``, what the last one holds stays for later."""
        if not self.docs:
            return
        ids = np.concatenate([d[1] for d in self.docs])
        ends = np.cumsum([len(d[1]) for d in self.docs])
        path = best_cuts(*self._cuts(ids, ends), self.length)
        done = 0
        k = 0
        for stop in path if all_of_it else path[:-1]:
            pieces = []
            while done < stop:
                doc_id, own, skipped, total = self.docs[k]
                first = done - (int(ends[k]) - len(own))
                last = min(len(own), first + stop - done)
                pieces.append((doc_id, skipped + first, own[first:last], total))
                done += last - first
                k += last == len(own)
            yield pieces
        left = self.docs[k:]
        if left:
            doc_id, own, skipped, total = left[0]
            first = done - (int(ends[k]) - len(own))
            left[0] = (doc_id, own[first:], skipped + first, total)
        self.docs, self.size = left, len(ids) - done


def _pack(tokenizer, length: int, end_id: int):
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [*[pa.int64()] * 6, pa.binary()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = WordTokens(tokenizer.value)
        end = np.array([end_id], "<u4").tobytes()
        stops = np.unique(np.frombuffer(words.text(". ! ?"), "<u4"))
        stream = _Stream(length, stops)
        number = TaskContext.get().partitionId() << 40

        def rows(all_of_it: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number
            found = []
            for pieces in stream.pack(all_of_it):
                offset = 0
                for doc_id, start, ids, total in pieces:
                    found.append((doc_id, start, len(ids), total, number, offset, ids.tobytes()))
                    offset += len(ids)
                number += 1
            if found:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream.add(doc_id, np.frombuffer(words.text(text.as_py() or "") + end, "<u4"))
                if stream.size >= PLANNED * length:
                    yield from rows(False)
        yield from rows(True)

    return run


def pack_sequences(docs: DataFrame, tokenizer_file: str | None = None, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents into pieces and lay them end to end in sequences of at most ``length`` tokens.

    A document is its text's ids, without special tokens, then ``end_id``.
    ``tokenizer_file`` is a ``tokenizers`` JSON file whose words end at white
    space; by default ``word_bpe_49k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names. Sequences follow the order of each
    partition of ``docs``, which must hold the same rows in the same order if
    Spark reads it again, as a scan of files does.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns a row per
    piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (the sequence's tokens before
    it) and ``ids`` (little-endian unsigned 32-bit). Null and blank texts hold
    ``end_id`` alone. A row with a null or repeated ``doc_id`` is packed like
    any other.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    tokenizer = docs.sparkSession.sparkContext.broadcast(path.read_text())
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pack(tokenizer, length, end_id),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
