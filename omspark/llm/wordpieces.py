"""Count the word pieces of texts in one pass over their characters.

Greedy segmentation takes the longest piece that a word starts with, then the
longest that the rest starts with, and so on. Here the vocabulary is a trie with
failure links: where no longer piece can follow, a link leads to the node of the
characters not yet covered, and its number says how many pieces are complete by
then. No character is read twice and no piece is built.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.llm.frames import slices


class PieceCounter:
    """Number of greedy pieces per word, for pieces that start a word and pieces that continue one."""

    def __init__(self, starting: Iterable[str], continuing: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]
        self.start, self.inner = 0, 1
        complete: set[int] = set()
        for root, pieces in ((self.start, starting), (self.inner, continuing)):
            for piece in pieces:
                node = root
                for character in piece:
                    if character not in self.next[node]:
                        self.next[node][character] = len(self.next)
                        self.next.append({})
                    node = self.next[node][character]
                if piece or root == self.start:
                    complete.add(node)
        self.link: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        if self.start in complete:
            self.link[self.start], self.popped[self.start] = self.inner, 1
        waiting = deque((root, c, n) for root in (self.start, self.inner) for c, n in self.next[root].items())
        while waiting:
            parent, character, node = waiting.popleft()
            if node in complete:
                self.link[node], self.popped[node] = self.inner, 1
            else:
                at, count = self.link[parent], self.popped[parent]
                while at is not None and character not in self.next[at]:
                    count += self.popped[at]
                    at = self.link[at]
                if at is not None:
                    self.link[node], self.popped[node] = self.next[at][character], count
            waiting.extend((node, c, n) for c, n in self.next[node].items())

    def count(self, word: str) -> int:
        """Pieces of a word; 0 if no sequence of greedy pieces covers it."""
        following, link, popped = self.next, self.link, self.popped
        node, count = self.start, 0
        for character in word:
            while (after := following[node].get(character)) is None:
                count += popped[node]
                node = link[node]
                if node is None:
                    return 0
            node = after
        while node != self.inner:
            count += popped[node]
            node = link[node]
            if node is None:
                return 0
        return count


def vocabulary(model_file: str | None = None) -> tuple[list[str], list[str]]:
    """Pieces of a SentencePiece model that start a word (without their mark), and those that continue one.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names. Control and byte pieces are
    left out.
    """
    from sentencepiece import SentencePieceProcessor

    path = Path(model_file or Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_proto=path.read_bytes())
    plain = [
        model.id_to_piece(k)
        for k in range(model.get_piece_size())
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))
    ]
    return [p[1:] for p in plain if p[0] == "▁"], [p for p in plain if "▁" not in p]


class _Known(dict):
    """Counts of the words seen lately."""

    def __init__(self, counter: PieceCounter, most: int = 1 << 18):
        self.counter, self.most = counter, most

    def __missing__(self, word: bytes) -> int:
        count = self.counter.count(word.decode())
        if len(word) < 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = count
        return count


def _count(pieces):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(PieceCounter(*pieces.value))
        for batch in slices(batches):
            rows = []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                counts = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                rows.append((len(words), int(np.maximum(counts, 1).sum()), int((counts == 0).sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_words", "n_tokens", "n_unknown"])

    return run


def count_pieces(docs: DataFrame, starting: Iterable[str], continuing: Iterable[str]) -> DataFrame:
    """Words and greedy word pieces of every whole text.

    Words end at ASCII white space. A word that no pieces cover counts as one
    unknown token. Reads ``doc_id`` and ``text`` and ignores other columns;
    returns ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row.
    Null text has no tokens.
    """
    pieces = docs.sparkSession.sparkContext.broadcast((list(starting), list(continuing)))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _count(pieces), "doc_id long, n_words long, n_tokens long, n_unknown long"
    )
