"""Drop lines that many documents repeat.

Each document's lines are normalised and hashed, documents are counted per
hash, and documents lose the lines whose hash is too common, except in one
document that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.llm.frames import column, slices, unused, written

#: White space stripped from both ends of a line before it is compared.
EDGES = " \t\n\x0b\x0c\r"


def _keys(text: str, shortest: int) -> list[bytes | None]:
    """128-bit key of each line of a text; None for lines too short to be judged."""
    keys = []
    for line in text.split("\n"):
        key = line.strip(EDGES)
        keys.append(xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= shortest else None)
    return keys


def _line_keys(docs: DataFrame, shortest: int) -> DataFrame:
    """One row for each document and distinct line key in it, as two bigints."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = set(_keys(text.as_py(), shortest))
                found.discard(None)
                ids.extend([doc_id] * len(found))
                keys.extend(found)
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                ["doc_id", "high", "low"],
            )

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .where("doc_id IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(run, "doc_id long, high long, low long")
    )


def _without(shortest: int):
    """Texts without the lines whose keys are listed beside them, and their line counts."""

    def run(texts, dropped):
        import pandas as pd

        kept, before, gone = [], [], []
        for text, keys in zip(texts, dropped):
            lines = text.split("\n")
            before.append(len(lines))
            if keys is not None and len(keys):
                bad = {np.array([k["high"], k["low"]], np.int64).tobytes() for k in keys}
                lines = [x for x, k in zip(lines, _keys(text, shortest)) if k not in bad]
                text = "\n".join(lines)
            kept.append(text)
            gone.append(before[-1] - len(lines))
        return pd.DataFrame({"text": kept, "n_lines": before, "n_dropped": gone})

    return F.pandas_udf(run, "text string, n_lines long, n_dropped long")


def drop_common_lines(docs: DataFrame, shortest: int = 40, documents: int = 5) -> DataFrame:
    """Remove lines found in at least ``documents`` documents, except from the largest ``doc_id`` with them.

    Lines are compared without white space at their ends and with A-Z as a-z;
    lines under ``shortest`` characters always stay. Returns the columns of
    ``docs`` with the remaining ``text``, and ``n_lines`` (before) and
    ``n_dropped`` in place of any columns of these names. A document may end
    up empty. Null text stays null and counts as one empty line. A row without
    ``doc_id`` keeps all its lines and counts for nothing. Rows that repeat a
    ``doc_id`` count as one document.
    """
    lines = _line_keys(docs, shortest)
    common = written(  # a scan, so that the join below can split a line that very many documents hold
        lines.groupBy(F.col("high").alias("h"), F.col("low").alias("l"))
        .agg(F.count_distinct("doc_id").alias("found"), F.max("doc_id").alias("keeper"))
        .where(F.col("found") >= documents),
        "common_lines",
    )
    marks, of = unused(docs, "dropped"), unused(docs, "of_document")
    dropped = (
        lines.join(common, (lines["high"] == common["h"]) & (lines["low"] == common["l"]))
        .where("doc_id != keeper")
        .groupBy(F.col("doc_id").alias(of))
        .agg(F.collect_set(F.struct("high", "low")).alias(marks))
    )
    new = unused(docs, "left_over")
    counts = ("n_lines", "n_dropped")
    return (
        docs.join(dropped, docs["doc_id"].cast("long") == dropped[of], "left")
        .withColumn(new, _without(shortest)(F.coalesce(docs["text"], F.lit("")), F.col(marks)))
        .select(
            *[
                F.when(column(c).isNotNull(), F.col(f"{new}.text")).alias(c) if c == "text" else column(c)
                for c in docs.columns
                if c.lower() not in counts
            ],
            *[F.col(f"{new}.{c}").alias(c) for c in counts],
        )
    )
