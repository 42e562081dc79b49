"""Whiten vectors: rotate them onto the axes of their covariance and scale each axis to unit variance.

The covariance is summed over all vectors by Spark; only this square matrix of
their dimensions reaches the driver. Its eigenvectors are found in single
precision and then refined by matrix multiplications in extended precision
(the iteration of Ogita and Aishima), which doubles the number of right digits
each time. Eigenvalues too close to tell apart are solved for again within the
space that their vectors span.

Vector entries are turned into whole numbers first. Their sums are exact, in
whatever order Spark adds them, so every run gives the same axes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows multiplied at once, and the most refinement steps taken.
_ROWS, _STEPS = 8192, 20
#: Whole numbers beyond this are set to it.
_LARGEST = 1 << 61


def refined_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix.

    ``matrix`` is in extended precision; the result is right to double precision
    wherever the matrix determines it. Vectors of equal eigenvalues span the
    right space. Each vector's largest entry is positive.
    """
    size = len(matrix)
    scale = np.abs(matrix).max() or np.longdouble(1)
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    norm = np.linalg.norm(a.astype(float), 2)
    last = np.inf
    for _ in range(_STEPS):
        r = np.eye(size, dtype=np.longdouble) - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        near = 2 * (np.linalg.norm(off.astype(float), 2) + norm * np.linalg.norm(r.astype(float), 2))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        change = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ change
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        clusters = np.split(np.arange(size), np.flatnonzero(values[:-1] - values[1:] > near) + 1)
        for cluster in clusters:
            if len(cluster) > 1:
                own = x[:, cluster]
                inner = own.T @ (a @ own - values[cluster].mean() * own)
                spread = np.abs(inner).max() or np.longdouble(1)
                turn = np.linalg.eigh((inner / spread).astype(float))[1][:, ::-1]
                x[:, cluster] = own @ turn.astype(np.longdouble)
        largest = np.abs(change).max()
        stuck = len(clusters) == size and largest > last / 2  # as near as the matrix' own digits allow
        if largest < 1e-15 or stuck:
            break
        last = largest
    x = x + x @ (np.eye(size, dtype=np.longdouble) - x.T @ x) / 2
    x = x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(size)])
    values = np.diag(x.T @ matrix @ x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _matrix(vectors: DataFrame, size: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of all ``prepare``-d vectors; a task holds one such matrix."""

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for k in range(0, batch.num_rows, _ROWS):
                rows = prepare(_rows(batch.slice(k, _ROWS)))
                total += rows.T @ rows
        yield _numbered(total, np.arange(size))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((size, size)), np.zeros(size, bool)
        for batch in batches:
            at = batch.column("row").to_numpy()
            seen[at] = True
            np.add.at(total, at, _flat(batch.column("entries")).reshape(-1, size))
        yield _numbered(total[seen], np.flatnonzero(seen))

    schema = "row long, entries array<double>"
    out = np.zeros((size, size))
    for row, entries in vectors.mapInArrow(multiply, schema).repartition("row").mapInArrow(add, schema).collect():
        out[row] = entries
    return out


def _numbered(matrix: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1])
    return pa.record_batch([rows, pa.ListArray.from_arrays(offsets, matrix.reshape(-1))], ["row", "entries"])


def _flat(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return _flat(batch.column("vector")).reshape(batch.num_rows, -1)


def _deviations(centred: np.ndarray, n: int, rest: list[int]) -> list[int | None]:
    """Exact squared length of ``n * centred - rest`` for each row, or None beyond 38 digits."""
    largest = float(np.abs(centred).max(initial=0))
    exact = max(largest, 1) * max(largest, n) * centred.shape[1] < 2.0**62
    rows = centred if exact else centred.astype(object)
    own = np.array(rest, np.int64 if exact else object)
    squares, mixed = (rows * rows).sum(axis=1).tolist(), (rows * own).sum(axis=1).tolist()
    left = sum(r * r for r in rest)
    found = [n * n * a - 2 * n * b + left for a, b in zip(squares, mixed)]
    return [value if value < 10**38 else None for value in found]


def whiten(vectors: DataFrame, components: int = 32, grid: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whitened coordinates of every vector along the axes of greatest variance.

    Reads ``vec_id`` and ``embedding``, ignores other columns. An entry ``c``
    becomes the whole number ``floor(grid * c) + offset``, the first part being
    at most 2^61. Covariances are over all vectors returned, with their number as
    divisor.

    Returns per vector ``vec_id``; ``n``, the number of vectors; ``deviation``
    (decimal), the squared distance of ``n`` times the vector from the sum of all,
    exact, null beyond 38 digits; ``whitened``, up to ``components`` coordinates
    by falling variance; ``explained``, each axis' share of the variance; and
    ``identity_error``, the largest entry by which the covariance of the whitened
    vectors differs from the identity. The last two are the same for all rows.

    Vectors that are null or empty or hold a null or non-finite entry are left
    out, as are those of another length than most (the greater one, if two are
    equally frequent). Repeated rows all count. Along an axis without variance,
    coordinates are null. No vectors give no rows.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    bounded = lambda c: F.greatest(F.least(F.floor(grid * c), F.lit(_LARGEST)), F.lit(-_LARGEST))
    whole = F.transform(numbers, lambda c: bounded(c) + offset)
    usable = vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", whole.alias("vector"))
    type_of_id = vectors.schema["vec_id"].dataType.simpleString()
    schema = (
        f"vec_id {type_of_id}, n long, deviation decimal(38,0), whitened array<double>, "
        "explained array<double>, identity_error double"
    )
    lengths = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = common
    usable = usable.where(F.size("vector") == size)

    sums = (
        usable.select(F.posexplode("vector").alias("at", "entry"))
        .groupBy("at")
        .agg(F.sum(F.col("entry").cast("decimal(38,0)")).alias("total"))
    )
    total = [int(row["total"]) for row in sums.orderBy("at").collect()]
    # The mean, rounded to whole numbers, is taken off before multiplying. What the rounding leaves is known exactly.
    middle = [(2 * t + n) // (2 * n) for t in total]
    rest = [t - n * m for t, m in zip(total, middle)]
    centre = np.array(middle, np.int64)
    products = _matrix(usable, size, lambda rows: (rows - centre).astype(float))
    left = np.array(rest, np.longdouble) / n
    covariance = products.astype(np.longdouble) / n - np.outer(left, left)
    values, axes = refined_axes(covariance)

    shown = min(components, size)
    values, axes = values[:shown], axes[:, :shown]
    solid = values > max(float(np.trace(covariance)), 0) * size * np.finfo(float).eps
    turn = (axes[:, solid] / np.sqrt(values[solid])).astype(float)
    shift = left.astype(float)
    project = lambda rows: (rows - centre - shift) @ turn
    kept = int(solid.sum())
    error = float(np.abs(_matrix(usable, kept, project) / n - np.eye(kept)).max()) if kept else None
    variance = np.trace(covariance)
    explained = (values / variance if variance > 0 else values * 0).astype(float)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, _ROWS):
                part = batch.slice(k, _ROWS)
                rows = _rows(part)
                out = np.full((len(rows), shown), np.nan)
                out[:, solid] = project(rows)
                lists = [
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(rows) + 1, dtype=np.int32) * shown),
                        pa.array(entries.reshape(-1), from_pandas=True),
                    )
                    for entries in (out, np.tile(explained, (len(rows), 1)))
                ]
                far = pa.array(_deviations(rows - centre, n, rest), pa.decimal128(38, 0))
                columns = [part.column("vec_id"), pa.repeat(n, len(rows)), far, *lists, pa.repeat(pa.scalar(error, pa.float64()), len(rows))]
                yield pa.record_batch(columns, ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(run, schema)
