"""Near-duplicate vectors by cosine, found through low-dimensional blocks.

Unit vectors with a cosine of at least ``c`` lie within a squared distance of
``2 - 2c``. After a fixed random rotation, which spreads the distance evenly, the
coordinates are cut into blocks; each gets a share of that distance in
proportion to its dimensions. Two close vectors must keep to the share in at
least one block, so each block is joined by range: vectors fall into cells along
the block's first coordinate, as wide as the share allows, and meet those in
their own and the next cell. Pairs within a block's share are verified on the
original vectors. Equal vectors are merged first, and large cells are compared
tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.llm.components import components
from omspark.llm.frames import groups, written

#: Blocks per vector, vectors compared with as many others at once, and rows of a comparison held in memory.
BLOCKS, TILE, ROWS = 4, 4096, 256


@cache
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


class _Blocks:
    """Unit vectors, their rotated coordinates and the blocks these are cut into."""

    def __init__(self, vectors: pa.Array, cosine: float):
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        rows = flat.reshape(len(vectors), -1)
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        self.unit = rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
        size = rows.shape[1]
        self.turned = self.unit @ _rotation(size)
        edges = [size * k // min(BLOCKS, size) for k in range(min(BLOCKS, size) + 1)]
        self.blocks = list(zip(edges, edges[1:]))
        self.shares = [(2 - 2 * cosine) * (b - a) / size + 1e-9 for a, b in self.blocks]

    def cells(self) -> np.ndarray:
        """The cell of each vector in each block."""
        return np.stack(
            [np.floor(self.turned[:, a] / (share**0.5 * (1 + 1e-6))) for (a, _), share in zip(self.blocks, self.shares)],
            axis=1,
        ).astype(np.int64)


def _cells(cosine: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                cells = _Blocks(part.column("vector"), cosine).cells()
                lists = pa.FixedSizeListArray.from_arrays(pa.array(cells.reshape(-1)), cells.shape[1])
                yield pa.record_batch([*part.columns, lists.cast(pa.list_(pa.int64()))], [*part.schema.names, "cells"])

    return run


class _Forest:
    """Remembers which rows are connected and which of the links given were needed for it."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def add(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Positions of links that connect what was not connected before."""
        needed = []
        while True:
            x, y = self.root[a], self.root[b]
            high, low = np.maximum(x, y), np.minimum(x, y)
            open_ = np.flatnonzero(high != low)
            if not len(open_):
                return np.concatenate(needed) if needed else open_
            roots, first = np.unique(high[open_], return_index=True)
            needed.append(open_[first])
            parent = np.arange(len(self.root))
            parent[roots] = low[open_[first]]
            while (parent[parent] != parent).any():
                parent = parent[parent]
            self.root = parent[self.root]


def _verify(cosine: float):
    """Per tile pair: how many vectors each class is linked to, and links that connect the linked ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, 6):
            _, _, block, _, one, two = (rows.column(k)[0].as_py() for k in range(6))
            ids, copies, own = (rows.column(c).to_numpy() for c in ("vec_id", "copies", "own"))
            home = rows.column("home").to_numpy().astype(bool)
            given = _Blocks(rows.column("vector").combine_chunks(), cosine)
            a, b = given.blocks[block]
            part = given.turned[:, a:b]
            norms = np.einsum("ij,ij->i", part, part)
            links, forest, pairs = np.zeros(len(ids), np.int64), _Forest(len(ids)), []
            for k in range(0, len(ids), ROWS):
                near = norms[k : k + ROWS, None] + norms[k:] - 2 * part[k : k + ROWS] @ part[k:].T
                x, y = np.nonzero(near <= given.shares[block] + 1e-9)
                x, y = x + k, y + k
                fit = (x < y) & (home[x] | home[y]) & ((own[x] != own[y]) | (one == two))
                x, y = x[fit], y[fit]
                for m in range(0, len(x), 1 << 16):
                    p, q = x[m : m + (1 << 16)], y[m : m + (1 << 16)]
                    linked = np.einsum("ij,ij->i", given.unit[p], given.unit[q]) >= cosine
                    p, q = p[linked], q[linked]
                    apart = (given.turned[p] - given.turned[q]) ** 2
                    counted = apart[:, a:b].sum(axis=1) <= given.shares[block]
                    for (c, d), share in zip(given.blocks[:block], given.shares):
                        counted &= apart[:, c:d].sum(axis=1) > share  # else that block counts the pair
                    p, q = p[counted], q[counted]
                    links += np.bincount(p, copies[q], len(ids)).astype(np.int64)
                    links += np.bincount(q, copies[p], len(ids)).astype(np.int64)
                    used = forest.add(p, q)
                    pairs.append((ids[p[used]], ids[q[used]]))
            at = np.flatnonzero(links)
            if len(at):
                x, y = (np.concatenate(c) for c in zip(*pairs))
                none = pa.nulls(len(at), pa.int64())
                yield pa.record_batch([pa.array(ids[at]), none, pa.array(links[at])], ["a", "b", "links"])
                yield pa.record_batch([x, y, np.zeros(len(x), np.int64)], ["a", "b", "links"])

    return run


def _links(classes: DataFrame, cosine: float) -> DataFrame:
    """Links counted per class (``a``, ``links``) and links ``a``-``b`` that connect linked classes."""
    placed = classes.select("of_label", F.size("same").alias("size"), "vec_id", "copies", F.col("same").alias("vector"))
    schema = placed.select("*", F.array(F.lit(0).cast("long")).alias("cells")).schema
    celled = placed.mapInArrow(_cells(cosine), schema)
    met = (
        celled.select("*", F.posexplode("cells").alias("block", "own_cell"))
        .withColumn("home", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn("cell", F.col("own_cell") + F.when(F.col("home"), 0).otherwise(1))
        .drop("cells", "own_cell")
    )
    bucket = ["of_label", "size", "block", "cell"]
    counts = met.groupBy(*[F.col(c).alias(f"{c}_") for c in bucket]).agg(
        F.ceil(F.count("*") / TILE).alias("tiles"), F.max("home").alias("any_home"), F.count("*").alias("members")
    ).where("any_home AND members > 1")
    same = [met[c] == counts[f"{c}_"] for c in bucket]
    tiled = (
        met.join(counts, same)
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .select(
            *bucket,
            F.least("own", "other").alias("one"),
            F.greatest("own", "other").alias("two"),
            "own", "home", "vec_id", "copies", "vector",
        )
    )
    order = [*bucket, "one", "two"]
    return tiled.repartition(*order).sortWithinPartitions(*order).mapInArrow(
        _verify(cosine), "a long, b long, links long"
    )


def vector_groups(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of the same label with a cosine of at least ``cosine`` and group what links connect.

    Reads ``vec_id``, ``label`` and ``embedding`` and ignores other columns.
    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors it is
    linked to), ``component_id`` (smallest ``vec_id`` that links lead to) and
    ``kept`` (the vector is that one). A vector links with nothing if it is
    null, empty or zero, holds a null or non-finite number, or has no label or
    ``vec_id``; only vectors of one length are compared. Rows repeated in full
    are one vector.
    """
    own = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector")
    ).distinct()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    usable = F.coalesce(usable, F.lit(False))
    marked = written(own.withColumn("usable", usable), "vectors")
    classes = written(
        marked.where("usable")
        .groupBy(F.col("label").alias("of_label"), F.col("vector").alias("same"))
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "vector_classes",
    )
    found = written(_links(classes, cosine), "vector_links")
    reached = components(found.where("b IS NOT NULL").select("a", "b"))
    linked = found.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    groups_of = (
        classes.join(linked, classes["vec_id"] == linked["linked"], "left")
        .join(reached, classes["vec_id"] == reached["node"], "left")
        .select(
            "of_label",
            "same",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    key = F.when(marked["usable"], marked["vector"])
    return marked.join(
        groups_of, (marked["label"] == groups_of["of_label"]) & (key == groups_of["same"]), "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
