"""Near-duplicate vectors by product quantisation with exact reranking.

Vectors are scaled to length one and dealt to the nearest of a set of coarse centres. What is left
after the centre is subtracted is cut into subspaces, and each part is replaced by its nearest code.
A vector searches its own list and every list whose border is near enough for a similar vector to
lie behind it. There a lookup table per query gives approximate distances to all codes; with each
vector's known rounding error they rule out pairs that cannot be similar, and the rest get an exact
cosine in double precision. So the index, fitted on a bounded sample, decides speed but not results.

Only vectors with equal labels are compared. Vectors that are null, zero, of an odd length, or hold
null or non-finite components, and vectors without a label, are linked with nothing. Equal vectors
are searched once and counted as often as they occur. Ids must be unique and not null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkscope.llm.tables import Scratch
from darkscope.operators.graph import component_roots
from darkscope.sources.tables import read_table

#: Cosine from which two vectors are linked, and the distance of unit vectors that it stands for.
COSINE = 0.98
REACH = float(np.sqrt(2 - 2 * COSINE)) + 1e-6
#: Vectors that the index is fitted on, coarse centres, subspaces and codes of each.
SAMPLE, CENTRES, SUBSPACES, CODES = 4096, 64, 8, 64
#: Vectors of a list that one task compares with as many others.
BLOCK_ROWS = 4096
QUERIES_AT_ONCE = 256


def k_means(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    draw = np.random.default_rng(seed)
    centres = points[draw.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(12):
        nearest = squared_distances(points, centres).argmin(axis=1)
        for c in range(len(centres)):
            if (nearest == c).any():
                centres[c] = points[nearest == c].mean(axis=0)
    return centres


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


class Quantiser:
    """Coarse centres and the codes of what is left in every subspace."""

    def __init__(self, sample: np.ndarray):
        self.centres = k_means(sample, CENTRES, 0)
        rest = sample - self.centres[squared_distances(sample, self.centres).argmin(axis=1)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.codes = [k_means(rest[:, p], CODES, i) for i, p in enumerate(self.parts)]
        self.gaps = np.sqrt(squared_distances(self.centres, self.centres))

    def lists(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Own list of each vector, and which lists can hold a vector within reach."""
        distance = squared_distances(vectors, self.centres)
        own = distance.argmin(axis=1)
        behind = distance - distance[np.arange(len(own)), own][:, None]
        return own, behind <= 2 * REACH * self.gaps[own] + 1e-9

    def encode(self, vectors: np.ndarray, centre: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes and rounding error of vectors of one list."""
        rest = vectors - self.centres[centre]
        codes = np.column_stack([squared_distances(rest[:, p], c).argmin(axis=1)
                                 for p, c in zip(self.parts, self.codes, strict=True)])
        rounded = np.column_stack([c[codes[:, i]] for i, c in enumerate(self.codes)])
        return codes, np.sqrt(((rest - rounded) ** 2).sum(axis=1))

    def distances(self, queries: np.ndarray, codes: np.ndarray, centre: int) -> np.ndarray:
        """Distances from queries to encoded vectors, summed from one lookup table per subspace."""
        rest = queries - self.centres[centre]
        return np.sqrt(sum(squared_distances(rest[:, p], c)[:, codes[:, i]]
                           for i, (p, c) in enumerate(zip(self.parts, self.codes, strict=True))))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column of equal lengths, scaled to length one."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    return unit(rows)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def comparable(vectors: DataFrame) -> DataFrame:
    """Rows that can be linked: labelled, finite, not zero, and of the usual length."""
    numbers = F.col("embedding").cast("array<double>")
    good = vectors.where(F.col("label").isNotNull() & F.exists(numbers, lambda x: x != 0) & F.forall(
        numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (length["n"] if length else 0))


def near_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every vector."""
    scratch = Scratch(vectors.sparkSession, "vector_copies")
    rows = vectors.select("vec_id", "label", "embedding")
    good = comparable(rows)
    unique = scratch.store(good.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    sample = [r["embedding"] for r in unique.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("embedding").collect()]
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    quantiser = Quantiser(unit(np.array(sample, np.float64)))

    @F.arrow_udf("own int, near array<int>")
    def lists(embedding: pa.Array) -> pa.Array:
        own, near = quantiser.lists(matrix(embedding)) if len(embedding) else (np.zeros(0, int), np.zeros((0, 1), bool))
        offsets = np.concatenate(([0], np.cumsum(near.sum(axis=1)))).astype(np.int32)
        found = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.nonzero(near)[1].astype(np.int32)))
        return pa.StructArray.from_arrays([pa.array(own.astype(np.int32)), found], ["own", "near"])

    def compare(block: pa.Table) -> pa.Table:
        """Number of linked vectors per query of one block of a list, and links that join its groups."""
        queries, stored = block.filter(block["query"]), block.filter(pa.compute.invert(block["query"]))
        none = {"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "other": pa.array([], pa.int64())}
        if not len(queries) or not len(stored):
            return pa.table(none)
        centre = block["list"][0].as_py()
        data, copies = matrix(stored["embedding"]), stored["copies"].to_numpy()
        names, askers, asked = stored["node"].to_numpy(), queries["node"].to_numpy(), matrix(queries["embedding"])
        codes, error = quantiser.encode(data, centre)
        label = np.arange(len(names))
        nodes, links, others = [], [], []
        for start in range(0, len(asked), QUERIES_AT_ONCE):
            part, ids = asked[start:start + QUERIES_AT_ONCE], askers[start:start + QUERIES_AT_ONCE]
            near = quantiser.distances(part, codes, centre) <= REACH + error
            q, d = np.nonzero(near & (ids[:, None] != names[None, :]))
            similar = np.zeros(len(q), bool)
            for at in range(0, len(q), 1 << 16):
                piece = slice(at, at + (1 << 16))
                similar[piece] = np.einsum("ij,ij->i", part[q[piece]], data[d[piece]]) >= COSINE
            q, d = q[similar], d[similar]
            count = np.bincount(q, copies[d], len(ids)).astype(np.int64)
            for i, found in zip(*split_by(q, d), strict=True):
                # one link to every group met so far is enough; then these groups are one
                groups, first = np.unique(label[found], return_index=True)
                nodes.append(np.full(len(groups), ids[i]))
                links.append(np.concatenate(([count[i]], np.zeros(len(groups) - 1, np.int64))))
                others.append(names[found[first]])
                if len(groups) > 1:
                    label[np.isin(label, groups)] = groups[0]
        if not nodes:
            return pa.table(none)
        return pa.table({"node": np.concatenate(nodes), "links": np.concatenate(links), "other": np.concatenate(others)})

    placed = scratch.store(unique.withColumn("lists", lists("embedding")))
    stored = placed.select("label", F.col("lists.own").alias("list"), "node", "copies", "embedding")
    asking = placed.select("label", F.explode("lists.near").alias("list"), "node", "copies", "embedding")
    blocks = stored.groupBy("label", "list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    stored = stored.join(blocks, ["label", "list"]).withColumn("i", own).withColumn("j", every)
    asking = asking.join(blocks, ["label", "list"]).withColumn("j", own).withColumn("i", every)
    found = scratch.store(
        stored.withColumn("query", F.lit(False)).unionByName(asking.withColumn("query", F.lit(True)))
        .groupBy("label", "list", "i", "j").applyInArrow(compare, "node long, links long, other long"))

    groups = component_roots(found.select(F.col("node").alias("node_a"), F.col("other").alias("node_b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (unique.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    linked = good.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def split_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct values of sorted keys, and the values that belong to each."""
    names, first = np.unique(keys, return_index=True)
    return names, np.split(values, first[1:]) if len(names) else []


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every vector, and whether it is the one its group keeps."""
    groups = near_vectors(read_table(spark, tables_dir, "embeddings", ("vec_id", "embedding", "label")))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
