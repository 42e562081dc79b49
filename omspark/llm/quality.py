"""Rank documents by quality with a Bradley-Terry model of preference pairs.

Every document is reduced to a few measures of its whole text. A labelled good
document is preferred to a labelled poor one; the weights maximise the
likelihood of these preferences under a logistic loss on feature differences.
The score's cut is the quantile that separates the labelled sample in the
proportion of its labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omspark.llm.frames import slices, written

#: The score at which a document counts as good.
CUT = 0.3

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _MARK, _SYMBOL, _OTHER = range(8)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SYMBOL)
    kinds[0x80:] = _OTHER
    for kind, characters in (
        (_LOWER, "abcdefghijklmnopqrstuvwxyz"),
        (_UPPER, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        (_DIGIT, "0123456789"),
        (_SPACE, " \t\n\x0b\x0c\r"),
        (_STOP, ".?"),
        (_MARK, ",;:'\"-()"),
    ):
        kinds[list(characters.encode())] = kind
    return kinds


_KINDS = _byte_kinds()
FEATURES = 16


def measures(text: bytes) -> list[float]:
    """Measures of a whole UTF-8 text: shares of kinds of characters, and how its words vary and repeat."""
    data = np.frombuffer(text, np.uint8)
    kinds = np.zeros(8)
    for k in range(0, len(data), 1 << 22):
        kinds += np.bincount(_KINDS[data[k : k + (1 << 22)]], minlength=8)
    words = text.split()
    count = max(1, len(words))
    letters = max(1.0, kinds[_LOWER] + kinds[_UPPER] + kinds[_OTHER])
    distinct = len(set(words))
    twice = sum(map(eq, words, words[1:])) / count
    marked = kinds[_SYMBOL] / count
    return [
        kinds[_UPPER] / letters,
        float(np.log1p(50 * kinds[_UPPER] / letters)),
        min(2.0, marked),
        float(np.log1p(50 * marked)),
        kinds[_DIGIT] / max(1, len(data)),
        kinds[_STOP] / count,
        kinds[_MARK] / count,
        kinds[_OTHER] / letters,
        min(20.0, letters / count),
        twice,
        float(np.log1p(50 * twice)),
        distinct / count,
        float(np.log(distinct + 1) / np.log(count + 1)) if len(words) else 0.0,
        float(np.log1p(count)),
        float(count < 20),
        float(not words),
    ]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every document; null text is empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [measures((t.as_py() or "").encode()) for t in batch.column(1)]
            flat = pa.array(np.array(rows, np.float64).reshape(-1))
            features = pa.FixedSizeListArray.from_arrays(flat, FEATURES).cast(pa.list_(pa.float64()))
            yield pa.record_batch([batch.column(0), features], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, features array<double>")


def preference_weights(good: np.ndarray, poor: np.ndarray, pairs_each: int = 8, ridge: float = 1e-3) -> np.ndarray:
    """Weights under which good rows win against poor ones, by Newton steps on the logistic loss.

    Each row of either kind is paired with ``pairs_each`` rows of the other.
    """
    draw = np.random.default_rng(7)
    winners = np.append(np.tile(np.arange(len(good)), pairs_each), draw.integers(len(good), size=len(poor) * pairs_each))
    losers = np.append(draw.integers(len(poor), size=len(good) * pairs_each), np.tile(np.arange(len(poor)), pairs_each))
    difference = good[winners] - poor[losers]
    weights = np.zeros(good.shape[1])
    for _ in range(30):
        wins = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (1 - wins) / len(difference) - ridge * weights
        curve = (difference * (wins * (1 - wins))[:, None]).T @ difference / len(difference)
        step = np.linalg.solve(curve + ridge * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def quality_scores(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> DataFrame:
    """Score every document between 0 and 1; from ``CUT`` up it counts as good.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``quality``
    (0 or 1) of ``labels``; other columns, and labels that are null, are
    ignored. The weights come from about ``most_labels`` labelled documents at
    most, chosen by a hash of ``doc_id``; only their measures reach the driver. An
    id labelled both good and poor counts as one of each; repeated rows of an id
    count once. The score covers every text as a whole. Without labels of both
    kinds every score is ``CUT``. Returns ``doc_id``, ``score`` and ``predicted``
    (1 or 0) per row, also for repeated rows and those without ``doc_id``; null
    text scores as empty.
    """
    features = written(measured(docs), "quality_features")
    known = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("long").alias("labelled"), "quality")
        .distinct()
    )
    share = min(1.0, most_labels / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 40)) < int(share * (1 << 40)))
    sample = (
        features.join(drawn, features["doc_id"] == drawn["labelled"])
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .collect()
    )
    sample.sort(key=lambda r: (r["doc_id"], r["quality"]))  # the same pairs are drawn in every run
    quality = np.array([r["quality"] for r in sample])
    score: Column = F.lit(CUT)
    if len(set(quality.tolist())) == 2:
        rows = np.array([r["features"] for r in sample])
        middle, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-9
        rows = (rows - middle) / spread
        weights = preference_weights(rows[quality == 1], rows[quality == 0])
        cut = float(np.quantile(rows @ weights, np.mean(quality == 0)))
        factors = weights / spread
        total = sum((F.get("features", F.lit(k)) * F.lit(float(w)) for k, w in enumerate(factors)), F.lit(0.0))
        beyond = total - F.lit(float(middle @ factors) + cut)
        score = 1 / (1 + F.exp(-beyond) * F.lit((1 - CUT) / CUT))
    return features.select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= CUT).cast("int")
    )
