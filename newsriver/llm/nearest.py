"""Approximate nearest neighbours by cross-polytope hashing.

A random rotation sends each unit vector near one end of one axis, and close
vectors tend to end up near the same one.  Sign flips and fast Hadamard
transforms stand in for the rotation.  Each of ``TABLES`` rotations makes one
table, with a cell for each end of each axis.  A query looks not only into its
own cell but into the ``PROBES`` whose axis ends are nearest to it, and every
vector found there is compared with it exactly.

The largest inner product is the smallest angle only among vectors of one
length.  So the vectors are divided into bands of nearly equal length, and those
of a band get one more component that makes them all as long as its longest.
All bands share the cells, so a query searches every band at once.  Bands of few
vectors, such as the longest ones, are compared with every query.  A query that
still finds too few is compared with all vectors.

Each cell meets its queries in a task of its own.  Cells with many vectors or
queries are cut into parts, so a task's size is bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsriver.llm.rows import stored
from newsriver.session import ship_package

TABLES, PROBES = 8, 24
#: Most vectors and most queries of a cell in one task.
PART = 20_000
#: Lengths in a band differ by at most this factor.
BAND = 1.1
#: Most vectors of a band that every query is compared with.
FEW = 2_000
#: The cell of vectors that every query is compared with.
EVERY = -1
SEED = 11


def hadamard(x: np.ndarray) -> np.ndarray:
    """Each row times the orthogonal Hadamard matrix; its length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), n // (2 * half), 2, half)
        x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row as a unit vector, and the logarithm of its length; neither overflows."""
    most = np.abs(vectors).max(1)
    scaled = vectors / most[:, None]
    length = np.sqrt((scaled ** 2).sum(1))
    return scaled / length[:, None], np.log(most) + np.log(length)


def bands(lengths: np.ndarray) -> np.ndarray:
    """The number of the band for each logarithm of a length."""
    return np.rint(lengths / np.log(BAND)).astype(np.int64)


def nearest_ends(units: np.ndarray, shares: np.ndarray, query: bool) -> np.ndarray:
    """For each row and table, the nearest axis ends, nearest first: one for a stored vector, ``PROBES`` for a query.

    ``shares`` are the lengths as parts of the longest in the band; one more
    component makes up for the rest.  Queries have a share of 1.
    """
    rest = np.sqrt(np.maximum(0, 1 - shares ** 2))
    width = padded(units.shape[1])
    x = np.pad(np.column_stack([units * shares[:, None], rest]), ((0, 0), (0, width - units.shape[1] - 1)))
    rng, out = np.random.default_rng(SEED), []
    for table in range(TABLES):
        turned = x
        for _ in range(3):
            turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
        ends = np.concatenate([turned, -turned], axis=1)
        k = min(PROBES, 2 * width) if query else 1
        out.append(np.argpartition(-ends, k - 1, axis=1)[:, :k] + table * 2 * width)
    return np.concatenate(out, axis=1)


def padded(size: int) -> int:
    """The least power of two above ``size``."""
    return 1 << int(size).bit_length()


def usable(vector: Column, size: int) -> Column:
    """Not null, of the common length, all components finite, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (F.size(vector) == size) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def search(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` nearest found of each row for which ``queries`` holds.

    ``score`` is the inner product in double precision, over all rows but the
    query's own; ties go to the smaller id.  Vectors that are null, zero, of
    another length than most, or hold null or non-finite components take no
    part, and neither do null ids.  Repeated ids count once if their vectors
    are equal.  Of equal vectors only the ``k + 1`` smallest ids are compared,
    since no others can be among the ``k`` nearest of anything.
    """
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("query")).filter("id is not null")
    size = rows.filter("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(usable(F.col("vector"), size.n if size else 0))
    longest = large_bands(rows.select("vector"))
    copies = Window.partitionBy(F.xxhash64("vector")).orderBy("id")
    stored_rows = rows.dropDuplicates(["id", "vector"]).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    sides = [stored(in_cells(side.select("id", "vector"), longest, query), name)
             for side, query, name in ((stored_rows, False, "vector_cells"), (rows.filter("query").dropDuplicates(["id"]), True, "query_cells"))]
    found = stored(compared(*sides, k), "neighbours")
    short = sides[1].filter(F.col("cell") == EVERY).join(found.filter(F.col("rank") == k).select("query_id"), F.col("id") == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return found
    # The first table and the cell for every query hold each vector once.
    once = sides[0].filter(F.col("cell") < 2 * padded(size.n)).withColumn("cell", F.lit(EVERY))
    enough = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti")
    return enough.unionByName(compared(once, short, k))


def compared(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the vectors that share a cell with each query."""
    # At most TABLES times twice the padded length of a vector: always small.
    parts = None
    for side, name in ((vectors, "of_vectors"), (queries, "of_queries")):
        count = side.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias(name))
        parts = count if parts is None else parts.join(count, "cell")
    parts = F.broadcast(parts)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    there = vectors.join(parts, "cell").withColumn("v", own("of_vectors")).withColumn("q", each("of_queries")).select("cell", "v", "q", "id", "vector")
    asked = queries.join(parts, "cell").withColumn("q", own("of_queries")).withColumn("v", each("of_vectors")).select("cell", "v", "q", "id", "vector")
    ship_package(vectors.sparkSession)
    met = (asked.groupBy("cell", "v", "q").cogroup(there.groupBy("cell", "v", "q"))
           .applyInArrow(lambda a, b: nearest(a, b, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def large_bands(vectors: DataFrame) -> dict[int, float]:
    """The bands of more than ``FEW`` vectors, with the logarithm of their greatest length."""
    ship_package(vectors.sparkSession)

    def run(batches):
        for batch in batches:
            if len(batch):
                lengths = directions(matrix(batch.column("vector")))[1]
                found, band, count = np.unique(bands(lengths), return_inverse=True, return_counts=True)
                longest = np.full(len(found), -np.inf)
                np.maximum.at(longest, band, lengths)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count), pa.array(longest)], ["band", "n", "longest"])

    every = vectors.mapInArrow(run, "band long, n long, longest double").groupBy("band").agg(F.sum("n").alias("n"), F.max("longest").alias("longest"))
    return {r.band: r.longest for r in every.filter(F.col("n") > FEW).collect()}


def in_cells(rows: DataFrame, longest: dict[int, float], query: bool) -> DataFrame:
    """Each row once for each cell that it lies in or looks into; ``longest`` is that of :func:`large_bands`."""
    ship_package(rows.sparkSession)

    def cells_of(vectors: np.ndarray) -> list[np.ndarray]:
        units, lengths = directions(vectors)
        if query:
            ends = nearest_ends(units, np.ones(len(units)), query)
            return list(np.column_stack([ends, np.full(len(ends), EVERY)]).astype(np.int32))
        most = np.array([longest.get(b, np.inf) for b in bands(lengths).tolist()])
        ends = nearest_ends(units, np.exp(lengths - most), query).astype(np.int32)
        return [e if hashed else np.array([EVERY], np.int32) for e, hashed in zip(ends, np.isfinite(most), strict=True)]

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.slice(start, 2048)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("vector"), pa.array(cells_of(matrix(part.column("vector"))), pa.list_(pa.int32()))],
                                                 ["id", "vector", "cells"])

    cells = rows.mapInArrow(run, "id long, vector array<double>, cells array<int>")
    return cells.select(F.explode("cells").alias("cell"), "id", "vector")


def matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest(asked: pa.Table, there: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of ``there`` to each of ``asked``."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(asked) and len(there):
        ids, vectors, query_ids = there["id"].to_numpy(), matrix(there["vector"]), asked["id"].to_numpy()
        queries = matrix(asked["vector"])
        step = max(1, 4_000_000 // len(ids))
        for a in range(0, len(queries), step):
            near = queries[a:a + step] @ vectors.T
            near[query_ids[a:a + step, None] == ids] = -np.inf
            last = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            # The product of matrices adds in any order; the scores that count are summed again, one component after the other.
            q, v = np.nonzero((near >= (last - 1e-9 * np.abs(last))[:, None]) & (near > -np.inf))
            score = np.zeros(len(q))
            for i in range(vectors.shape[1]):
                score += queries[a + q, i] * vectors[v, i]
            order = np.lexsort((ids[v], -score, q))
            q, v, score = q[order], v[order], score[order]
            kept = np.arange(len(q)) - np.searchsorted(q, q) < k
            found.append((query_ids[a + q[kept]], ids[v[kept]], score[kept]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)), strict=True)))
