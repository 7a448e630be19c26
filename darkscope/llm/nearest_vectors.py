"""Nearest neighbours by largest inner product, as a block matrix join.

Queries and stored vectors are dealt to blocks, and every block of queries meets every block of vectors
in one task. There all vectors are rounded to 8-bit numbers with a scale of their own, and matrix products
of these give approximate inner products. What rounding took from a vector is known, so every approximate
product has an error bound. A pair whose upper bound lies below the query's k-th best so far is out; the
others are computed again from the original numbers in double precision and pushed on the query's heap of
k results. The best k of all blocks are the result. So it is exact, whatever the vectors look like.

Vectors that are null, empty, zero or hold null or non-finite components take no part, nor do rows without
an id. Only vectors of equal length are compared. An id counts once: of rows that repeat it, the greatest
vector stands. Equal scores are ordered by the smaller id. Other columns are ignored.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkscope.llm.tables import Scratch
from darkscope.sources.tables import read_table

#: Results per query, and the share of ids that ask: those divisible by this number.
NEIGHBOURS, QUERY_STEP = 20, 20
#: Components of the vectors in one block of queries and in one of stored vectors.
QUERY_NUMBERS, STORED_NUMBERS = 1 << 17, 1 << 20
#: Queries and vectors of one matrix product.
TILE_QUERIES, TILE_VECTORS = 256, 2048
#: Components whose 8-bit products are summed at once; such a sum is exact in single precision.
EXACT_COMPONENTS = 1024


class Rounded:
    """Vectors as 8-bit numbers with one scale each, and the lengths of what is kept and what is lost."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.codes = np.rint(vectors / np.maximum(self.scale, np.finfo(float).tiny)[:, None]).astype(np.int8)
        kept = self.codes * self.scale[:, None]
        self.lost = np.linalg.norm(vectors - kept, axis=1)
        self.length = np.linalg.norm(vectors, axis=1)
        self.kept = np.linalg.norm(kept, axis=1)


def rounded_products(a: Rounded, b: Rounded, rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
    """Approximate inner products of one tile, and how far they can be off."""
    total = np.zeros((len(a.scale[rows]), len(b.scale[columns])))
    for at in range(0, a.codes.shape[1], EXACT_COMPONENTS):
        part = slice(at, at + EXACT_COMPONENTS)
        total += a.codes[rows, part].astype(np.float32) @ b.codes[columns, part].astype(np.float32).T
    total *= a.scale[rows, None]
    total *= b.scale[None, columns]
    error = np.outer(a.lost[rows], b.kept[columns]) + np.outer(a.length[rows], b.lost[columns])
    return total, error + 1e-12 * np.outer(a.length[rows], b.length[columns])


def nearest_in_block(queries: np.ndarray, asking: np.ndarray, vectors: np.ndarray, names: np.ndarray,
                     k: int) -> list[list[tuple[float, int]]]:
    """A heap of ``(score, -id)`` for every query: its k best vectors of the block."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in asking]
    if not len(vectors):
        return heaps
    a, b = Rounded(queries), Rounded(vectors)
    for top in range(0, len(asking), TILE_QUERIES):
        rows = slice(top, min(top + TILE_QUERIES, len(asking)))
        for left in range(0, len(names), TILE_VECTORS):
            columns = slice(left, min(left + TILE_VECTORS, len(names)))
            product, error = rounded_products(a, b, rows, columns)
            other = asking[rows, None] != names[None, columns]
            floor = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps[rows]])
            if product.shape[1] > k:  # k others in this tile reach at least this, so worse ones are out
                least = np.where(other, product - error, -np.inf)
                floor = np.fmax(floor, np.partition(least, -k, axis=1)[:, -k])
            q, v = np.nonzero(other & ~(product + error < floor[:, None]))
            for at in range(0, len(q), 1 << 14):
                some_q, some_v = q[at:at + (1 << 14)] + top, v[at:at + (1 << 14)] + left
                scores = (queries[some_q] * vectors[some_v]).sum(axis=1)
                for i, score, name in zip(some_q.tolist(), scores.tolist(), names[some_v].tolist(), strict=True):
                    if len(heaps[i]) < k:
                        heappush(heaps[i], (score, -name))
                    elif (score, -name) > heaps[i][0]:
                        heappushpop(heaps[i], (score, -name))
    return heaps


def usable(vectors: DataFrame) -> DataFrame:
    """One row per id with its vector in double precision and the vector's length, if it can be compared."""
    numbers = F.col("embedding").cast("array<double>")
    good = F.exists(numbers, lambda x: x != 0) & F.forall(
        numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & good)
            .groupBy("vec_id").agg(F.max("embedding").alias("embedding")).withColumn("size", F.size("embedding")))


def nearest_vectors(vectors: DataFrame, asks: F.Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best vectors for every row where ``asks`` holds."""
    scratch = Scratch(vectors.sparkSession, "nearest_vectors")
    stored = scratch.store(usable(vectors.select("vec_id", "embedding")))
    asking = stored.where(asks)

    def blocks(rows: DataFrame, numbers: int, name: str) -> DataFrame:
        return rows.groupBy("size").agg(F.ceil(F.count("*") * F.col("size") / numbers).cast("int").alias(name))

    counts = blocks(asking, QUERY_NUMBERS, "m").join(blocks(stored, STORED_NUMBERS, "n"), "size")
    every_query, every_vector = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in "mn")
    asking = asking.join(counts, "size").withColumn("i", F.pmod(F.xxhash64("vec_id"), "m").cast("int")).withColumn("j", every_vector)
    stored = stored.join(counts, "size").withColumn("j", F.pmod(F.xxhash64("vec_id"), "n").cast("int")).withColumn("i", every_query)
    columns = ("size", "i", "j", "vec_id", "embedding")
    tiles = asking.select(*columns, F.lit(True).alias("asks")).unionByName(stored.select(*columns, F.lit(False).alias("asks")))

    def search(block: pa.Table) -> pa.Table:
        sides = []
        for side in (block.filter(block["asks"]), block.filter(pa.compute.invert(block["asks"]))):
            flat = side["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sides += [flat.reshape(len(side), -1) if len(side) else flat.reshape(0, 0), side["vec_id"].to_numpy()]
        heaps = nearest_in_block(*sides, k)
        found = [entry for heap in heaps for entry in heap]
        return pa.table({"query_id": np.repeat(sides[1], [len(heap) for heap in heaps]).astype(np.int64),
                         "vec_id": pa.array([-name for _, name in found], pa.int64()),
                         "score": pa.array([score for score, _ in found], pa.float64())})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tiles.groupBy("size", "i", "j").applyInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    vectors = read_table(spark, tables_dir, "embeddings", ("vec_id", "embedding"))
    return nearest_vectors(vectors, F.col("vec_id") % QUERY_STEP == 0)
