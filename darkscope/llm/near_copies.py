"""Near-duplicate documents by similarity sketching, banding and exact verification.

Every document's set of distinct five-word shingles is sketched in rounds: a round hashes each
shingle to one bin, and a bin keeps the smallest value of the earliest round that reached it. Once a
round for every bin has passed without filling all of them, round i of a second series puts every
shingle into bin i, so each coordinate is filled whatever the size of the set. Bands of coordinates
propose pairs, and a pair is linked only if the full shingle sets are similar enough.

Equal sets are collapsed before banding. Within a bucket every member is compared with one hub, the
member that shares buckets with most others; then all pairs are compared whose members are still in
different groups. No pair within a group that is already connected needs a test.

A null or empty text has an empty set and is linked with nothing. Ids must be unique and not null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from darkscope.llm.shingles import mixed, shingle_sets
from darkscope.llm.tables import Scratch, byte_buffer, read_documents, row_blocks
from darkscope.operators.graph import component_roots

#: Percent of the union that two linked sets share at least.
SIMILARITY_PERCENT = 75
#: A pair at the threshold shares no band with a probability of 5 in a million.
BANDS, BAND_SIZE = 32, 4
BINS = BANDS * BAND_SIZE
#: Documents and shingles that are compared at once within a bucket.
BLOCK_ROWS, BLOCK_COLUMNS = 512, 4096


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` coordinates per set; rows of empty sets are meaningless."""
    empty = np.uint64(2**64 - 1)
    sketch = np.full(len(sets) * BINS, empty)
    sizes = np.array([len(s) for s in sets], np.int64)
    items = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    for turn in range(2 * BINS):
        if not len(items):
            break
        draw = mixed(items, turn + 100)
        bins = (draw % np.uint64(BINS)).astype(np.int64) if turn < BINS else turn - BINS
        value = (draw >> np.uint64(9)) | np.uint64(turn << 55)
        np.minimum.at(sketch, owner * BINS + bins, value)
        open_rows = (sketch.reshape(-1, BINS) == empty).any(axis=1)
        if not open_rows.all():
            rest = open_rows[owner]
            items, owner = items[rest], owner[rest]
    return sketch.reshape(-1, BINS)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """Hash of each band of coordinates, different for equal values in different bands."""
    bands = sketch.reshape(len(sketch), BANDS, BAND_SIZE)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sketch), BANDS)).copy()
    for j in range(BAND_SIZE):
        keys = mixed(keys + bands[:, :, j], j + 1)
    return keys


SIGNATURE = StructType([StructField("n_shingles", LongType()), StructField("set_a", LongType()),
                        StructField("set_b", LongType()), StructField("bands", ArrayType(LongType()))])


@F.arrow_udf(SIGNATURE)
def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size, two fingerprints and band keys of the shingle set of a text."""
    for texts in batches:
        columns = [[np.zeros(0, np.int64)] for _ in range(4)]
        for begin, end in row_blocks(texts):
            sets = shingle_sets(*byte_buffer(texts[begin:end]))
            sizes = np.array([len(s) for s in sets], np.int64)
            columns[0].append(sizes)
            for k in (1, 2):
                columns[k].append(np.array([mixed(s, k).sum(dtype=np.uint64) for s in sets]).view(np.int64))
            columns[3].append(band_keys(sketches(sets)).view(np.int64).ravel())
        flat = [pa.array(np.concatenate(c)) for c in columns]
        offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS)
        yield pa.StructArray.from_arrays(
            [*flat[:3], pa.ListArray.from_arrays(offsets, flat[3])], ["n_shingles", "set_a", "set_b", "bands"])


@F.arrow_udf(ArrayType(LongType()))
def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The shingle set of a text."""
    for texts in batches:
        sets = [s for begin, end in row_blocks(texts) for s in shingle_sets(*byte_buffer(texts[begin:end]))]
        offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
        yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def similar(a: Column, b: Column) -> Column:
    """Whether two shingle sets share enough of their union."""
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= SIMILARITY_PERCENT * (F.size(a) + F.size(b) - shared)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(node_a, node_b)`` whose sets are similar."""
    a = sets.select(F.col("doc_id").alias("node_a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("node_b"), F.col("shingles").alias("set_b"))
    return (pairs.join(a, "node_a").join(b, "node_b")
            .where(similar(F.col("set_a"), F.col("set_b"))).select("node_a", "node_b"))


def links_between_parts(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Similar pairs that share a bucket but belong to different parts, found by exact comparison.

    A large bucket is dealt into blocks of rows, and every two blocks meet in one group; only the
    links leave the task.
    """
    sizes = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"),
        F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (
        members.join(sizes, "bucket").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", "doc_id", "part", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    return (dealt.join(sets, "doc_id").groupBy("bucket", "i", "j")
            .applyInArrow(compare_block, "node_a long, node_b long").distinct())


def compare_block(block: pa.Table) -> pa.Table:
    """Similar pairs of a block whose parts differ.

    Intersections are counted as products of 0/1 matrices over the shingles that occur repeatedly.
    """
    ids, part, own = (block[c].to_numpy() for c in ("doc_id", "part", "own"))
    lists = block["shingles"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    names, column, counts = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(ids)), sizes)
    repeated = counts > 1
    column, row = (np.cumsum(repeated) - 1)[column[repeated[column]]], row[repeated[column]]
    labels, at = np.unique(part, return_inverse=True)
    rest = np.flatnonzero(at != np.bincount(at).argmax())  # every pair of two parts has a member outside the largest
    shared = np.zeros((len(rest), len(ids)), np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for start in range(0, int(repeated.sum()), BLOCK_COLUMNS):
        a, b = np.searchsorted(column, (start, start + BLOCK_COLUMNS))
        has = np.zeros((len(ids), BLOCK_COLUMNS), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        shared += has[rest] @ has.T
    union = sizes[rest][:, None] + sizes[None, :] - shared
    linked = (100 * shared >= SIMILARITY_PERCENT * union) & (part[rest][:, None] != part[None, :])
    if (own != own[0]).any():
        linked &= own[rest][:, None] != own[None, :]
    x, y = np.nonzero(linked)
    x = rest[x]
    return pa.table({"node_a": np.minimum(ids[x], ids[y]), "node_b": np.maximum(ids[x], ids[y])})


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the document's group."""
    scratch = Scratch(docs.sparkSession, "near_copies")
    texts = docs.select("doc_id", "text")
    signed = scratch.store(texts.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"))
    content = ["n_shingles", "set_a", "set_b"]
    classes = scratch.store(
        signed.where("n_shingles > 0").groupBy(*content)
        .agg(F.min(F.struct("doc_id", "bands")).alias("first")).select(*content, "first.*"))

    places = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = scratch.store(places.join(shared, "bucket"))
    rank = members.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    ranked = scratch.store(members.join(rank, "doc_id").select("bucket", "doc_id", "reach"))
    sets = scratch.store(texts.join(rank, "doc_id", "left_semi").select("doc_id", shingles("text").alias("shingles")))

    hubs = ranked.groupBy("bucket").agg(F.max(F.struct("reach", "doc_id")).alias("hub"))
    tested = scratch.store(
        ranked.join(hubs, "bucket").where(F.col("doc_id") != F.col("hub.doc_id"))
        .select(F.least("doc_id", "hub.doc_id").alias("node_a"), F.greatest("doc_id", "hub.doc_id").alias("node_b"))
        .distinct())
    links = scratch.store(verified(tested, sets))
    roots = component_roots(links)

    others = ranked.join(hubs, "bucket").where(F.col("doc_id") != F.col("hub.doc_id")).select("bucket", "doc_id") \
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    more = scratch.store(links_between_parts(others, sets))
    groups = component_roots(links.unionByName(more))

    owners = classes.select(*content, F.col("doc_id").alias("node")).join(groups, "node", "left") \
        .select(*content, F.coalesce("component", "node").alias("component"))
    return signed.join(owners, content, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one its group keeps."""
    groups = near_copy_groups(read_documents(spark, tables_dir))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that are near copies of one with a smaller id."""
    extra = near_copy_groups(docs).where(F.col("doc_id") != F.col("component_id"))
    return docs.join(extra, "doc_id", "left_anti")
