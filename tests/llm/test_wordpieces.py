"""Piece counts against greedy segmentation that builds every piece."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from omspark.llm.wordpieces import PieceCounter, count_pieces, vocabulary


def greedy(word: str, starting: set[str], continuing: set[str]) -> int:
    at, count, pieces = 0, 0, starting
    while at < len(word) or count == 0:
        for end in range(len(word), at - 1, -1):
            if word[at:end] in pieces and (end > at or count == 0):
                break
        else:
            return 0
        at, count, pieces = end, count + 1, continuing
    return count


pieces = st.sets(st.text("abc", min_size=1, max_size=5), max_size=12)


@settings(max_examples=600, deadline=None)
@given(st.text("abcd", min_size=1, max_size=14), pieces, pieces, st.booleans())
def test_counts_equal_greedy_pieces(word, starting, continuing, alone):
    starting = starting | {""} if alone else starting
    assert PieceCounter(starting, continuing).count(word) == greedy(word, starting, continuing)


def test_documents(spark):
    starting, continuing = vocabulary()
    texts = [None, "", " \n", "The thstion, of Éreai", "漢字 🙂 the", "x" * 300, "word " * 20_000, "The thstion, of Éreai"]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    first, rest = set(starting), set(continuing)
    expected = []
    for i, text in enumerate(texts):
        counts = [greedy(w, first, rest) for w in (text or "").split()]
        expected.append((i, len(counts), sum(max(1, c) for c in counts), counts.count(0)))
    assert sorted(map(tuple, count_pieces(docs, starting, continuing).collect())) == expected
    assert count_pieces(docs.limit(0), starting, continuing).collect() == []
