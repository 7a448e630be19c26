"""Long byte strings that occur more than once in a corpus, found with a sparse suffix array.

Suffixes are taken at anchors only: the position with the smallest hash of a short byte string in
any stretch as long as a repeat can spare, so every long enough repeat has an anchor, the same one
in each occurrence. Suffixes of equal anchors meet in one group. There they are sorted, and a stack
scan over the lengths of the common prefixes of neighbours visits every interval of the suffix
array, that is every group of occurrences with a common continuation. Within an interval the
occurrences are compared by what precedes them: where these left extensions differ, the repeat
ends; where two agree far enough, both occurrences are covered. So an occurrence is matched with
all others, not only with its neighbours in the array.

Texts that occur as a whole several times are searched once. Anchors with more occurrences than one
task should hold are settled by counting the hashes of all strings around them.

A null or short text has no repeats. Matches never cross texts. Ids must be unique and not null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from darkscope.llm.shingles import POWERS, mixed
from darkscope.llm.tables import Scratch, byte_buffer, read_documents, row_blocks

#: Bytes from which a repeated string is removed.
REPEAT_BYTES = 400
#: Text hashed at once; a task holds about 130 bytes for each byte of it.
HASH_BYTES = 1 << 20
#: Occurrences of an anchor that are sorted in one group.
GROUP_ROWS = 2000
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64), 7)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the byte string of the given length at every position."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = POWERS.upto(len(data))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * up[:len(data)])))
    return mixed((total[length:] - total[:n]) * down[:n])


def sliding(best: np.ufunc, values: np.ndarray, span: int, filler: int) -> np.ndarray:
    """Best value of every window of ``span`` neighbours, from running values within blocks."""
    n = len(values)
    full = np.full(-(-n // span) * span, np.uint64(filler))
    full[:n] = values
    rows = full.reshape(-1, span)
    ahead = best.accumulate(rows, axis=1).ravel()
    back = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:n - span + 1], ahead[span - 1:n])


def anchor_positions(hashes: np.ndarray, span: int) -> np.ndarray:
    """Positions that hold the smallest hash of any window of ``span`` neighbours."""
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    least = sliding(np.minimum, hashes, span, 2**64 - 1)
    around = np.zeros(len(least) + 2 * (span - 1), np.uint64)
    around[span - 1:span - 1 + len(least)] = least
    return np.flatnonzero(sliding(np.maximum, around, span, 0) == hashes)


def covered(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Mask of the bytes inside any of the spans."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(stops, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


class Occurrences:
    """Anchor occurrences with the bytes around them, for comparison in both directions."""

    def __init__(self, table: pa.Table, length: int, across: bool):
        self.across = across
        self.doc, self.at = table["doc_id"].to_numpy(), table["at"].to_numpy()
        self.keys = table["key"].to_numpy()
        before, after = (table[c].combine_chunks() for c in ("before", "after"))
        self.left, self.left_size = self.padded(before, length, backwards=True)
        self.right, self.right_size = self.padded(after, length)
        self.length = length
        self.reach_left = np.zeros(len(self.at), np.int64)
        self.reach_right = np.zeros(len(self.at), np.int64)

    @staticmethod
    def padded(values: pa.Array, width: int, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = byte_buffer_of(values)
        sizes = np.diff(offsets)
        rows = np.zeros((len(sizes), width), np.uint8)
        column = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
        if backwards:
            column = np.repeat(sizes, sizes) - 1 - column
        rows[np.repeat(np.arange(len(sizes)), sizes), column] = data
        return rows, sizes

    def common(self, rows: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        differs = rows[a] != rows[b]
        same = np.where(differs.any(axis=1), differs.argmax(axis=1), self.length)
        return np.minimum(same, np.minimum(sizes[a], sizes[b]))

    def match(self, a: np.ndarray, b: np.ndarray, right: np.ndarray | int) -> None:
        """Note how far the occurrences a agree with b, if the common string is long enough."""
        left = self.common(self.left, self.left_size, a, b)
        enough = left + right >= self.length
        right = np.broadcast_to(right, len(a))[enough]
        for side in (a[enough], b[enough]):
            np.maximum.at(self.reach_left, side, left[enough])
            np.maximum.at(self.reach_right, side, right)

    def settle(self, first: np.ndarray, last: np.ndarray) -> None:
        """Compare all groups, given by their first and last rows."""
        pairs = last - first == 1
        a, b = first[pairs], last[pairs]
        if self.across:
            other = self.doc[a] != self.doc[b]
            a, b = a[other], b[other]
        self.match(a, b, self.common(self.right, self.right_size, a, b))
        for a, b in zip(first[last - first > 1], last[last - first > 1], strict=True):
            self.scan_intervals(np.arange(a, b + 1))

    def scan_intervals(self, rows: np.ndarray) -> None:
        order = rows[np.argsort(self.right[rows].view(f"S{self.length}").ravel(), kind="stable")]
        by_left = np.argsort(self.left[order].view(f"S{self.length}").ravel(), kind="stable")
        left_rank = np.empty(len(order), np.int64)
        left_rank[by_left] = np.arange(len(order))
        prefix = [*self.common(self.right, self.right_size, order[:-1], order[1:]).tolist(), -1]
        stack: list[tuple[int, int]] = []  # common prefix and first row of the open intervals
        for i, depth in enumerate(prefix):
            begin = i
            while stack and stack[-1][0] > depth:
                common, begin = stack.pop()
                members = order[begin:i + 1][np.argsort(left_rank[begin:i + 1])]
                if self.across:
                    # the nearest neighbours from other texts are those around the run of the own text
                    edges = np.flatnonzero(np.diff(self.doc[members])) + 1
                    runs = np.searchsorted(edges, np.arange(len(members)), "right")
                    bounds = np.concatenate(([0], edges, [len(members)]))
                    before, after = bounds[runs] - 1, bounds[runs + 1]
                    self.match(members[before >= 0], members[before[before >= 0]], common)
                    inner = after < len(members)
                    self.match(members[inner], members[after[inner]], common)
                else:
                    self.match(members[:-1], members[1:], common)
            if depth >= 0 and (not stack or stack[-1][0] < depth):
                stack.append((depth, begin))

    def spans(self) -> dict[str, np.ndarray]:
        hit = self.reach_left + self.reach_right >= self.length
        return {"doc_id": self.doc[hit], "start": self.at[hit] - self.reach_left[hit],
                "stop": self.at[hit] + self.reach_right[hit]}


def byte_buffer_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def repeated_spans(texts: DataFrame, length: int, across: bool = False) -> DataFrame:
    """Spans of bytes covered by a string of ``length`` bytes that also starts elsewhere.

    ``texts`` has ``doc_id``, ``text`` and ``scope``; only texts of equal scope are compared. Returns
    ``doc_id`` and ``spans``, an array of ``start`` and ``stop``, which may overlap. With ``across``,
    only strings that also occur in a different text count: equal texts are one, and so share their spans.
    """
    scratch = Scratch(texts.sparkSession, "repeats")
    word = min(32, length // 2)
    span = length - word + 1

    @F.arrow_udf("array<struct<at: int, hash: long>>")
    def anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            places, hashes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
            for begin, end in row_blocks(column, HASH_BYTES):
                data, offsets = byte_buffer(column[begin:end])
                codes = string_hashes(data, word)
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    own = codes[a:max(b - word + 1, a)]
                    at = anchor_positions(own, span)
                    places.append(at)
                    hashes.append(own[at])
                    counts.append(len(at))
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            items = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(hashes).view(np.int64))],
                ["at", "hash"])
            yield pa.ListArray.from_arrays(pa.array(offsets), items)

    marked = scratch.store(texts.select(
        "doc_id", "scope", F.octet_length("text").alias("size"), F.xxhash64("text").alias("text_a"),
        F.xxhash64(F.lit("b"), "text").alias("text_b"), anchors("text").alias("anchors")).where(F.col("size") >= length))
    content = ["scope", "size", "text_a", "text_b"]
    classes = marked.groupBy(*content).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    placed = marked.join(classes, content)
    whole = placed.where("copies > 1").select("doc_id", F.lit(0).alias("start"), F.col("size").alias("stop"))

    places = placed.where("doc_id = first").select("doc_id", "scope", F.explode("anchors").alias("a")) \
        .select("doc_id", "a.at", F.xxhash64("a.hash", "scope").alias("key"))
    sizes = places.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    repeated = scratch.store(places.join(sizes, "key"))
    few, many = repeated.where(F.col("size") <= GROUP_ROWS), repeated.where(F.col("size") > GROUP_ROWS)

    at = F.col("place.at")
    data = F.col("text").cast("binary")
    around = (
        texts.select("doc_id", "text")
        .join(few.groupBy("doc_id").agg(F.collect_list(F.struct("key", "at")).alias("places")), "doc_id")
        .select("doc_id", "text", F.explode("places").alias("place"))
        .select("doc_id", "place.key", "place.at",
                F.substring(data, F.greatest(at - length, F.lit(0)) + 1, F.least(at, F.lit(length))).alias("before"),
                F.substring(data, at + 1, F.lit(length)).alias("after")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            keys = waiting["key"].to_numpy()
            ready = int(np.searchsorted(keys, keys[-1], "left")) if len(keys) else 0
            if ready:
                yield from compared(waiting.slice(0, ready))
                waiting = waiting.slice(ready)
        if waiting is not None and len(waiting):
            yield from compared(waiting)

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = Occurrences(table, length, across)
        first = np.flatnonzero(np.concatenate(([True], rows.keys[1:] != rows.keys[:-1])))
        rows.settle(first, np.concatenate((first[1:], [len(rows.keys)])) - 1)
        found = rows.spans()
        yield pa.RecordBatch.from_arrays(
            [pa.array(found["doc_id"]), pa.array(found["start"].astype(np.int32)), pa.array(found["stop"].astype(np.int32))],
            ["doc_id", "start", "stop"])

    spans = around.repartition("key").sortWithinPartitions("key").mapInArrow(
        compare, "doc_id long, start int, stop int")
    if many.limit(1).count():
        spans = spans.unionByName(frequent_spans(texts, many, length, across))
    if not across:
        spans = spans.unionByName(whole)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    if across:
        spans = placed.select("doc_id", "first").join(spans.withColumnRenamed("doc_id", "first"), "first") \
            .select("doc_id", "spans")
    return scratch.store(spans)


def frequent_spans(texts: DataFrame, places: DataFrame, length: int, across: bool) -> DataFrame:
    """Repeated strings around very frequent anchors: all but those whose hash is counted once.

    With ``across``, a hash is counted once for each text.

    Only the exceptions travel back to their texts, so a string that many texts share costs no join.
    """

    @F.arrow_udf("array<struct<at: int, hash_a: long, hash_b: long>>")
    def strings(text: pa.Array, anchors: pa.Array) -> pa.Array:
        rows, counts = [[], [], []], []
        for i in range(len(text)):
            data, _ = byte_buffer(text[i:i + 1])
            at = anchors[i].values.to_numpy()
            n = len(data) - length + 1
            begins = np.flatnonzero(covered(np.clip(at - length + 1, 0, n), np.clip(at + 1, 0, n), n))
            codes = string_hashes(data, length)[begins]
            ends = string_hashes(data, length // 2)[begins]
            for column, values in zip(rows, (begins.astype(np.int32), codes.view(np.int64), ends.view(np.int64)), strict=True):
                column.append(values)
            counts.append(len(begins))
        offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
        kinds = (np.int32, np.int64, np.int64)
        items = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, k), *c])) for c, k in zip(rows, kinds, strict=True)],
            ["at", "hash_a", "hash_b"])
        return pa.ListArray.from_arrays(pa.array(offsets), items)

    anchors = places.groupBy("doc_id").agg(F.collect_list("at").alias("anchors"))
    found = (texts.select("doc_id", "scope", "text").join(anchors, "doc_id")
             .select("doc_id", "scope", F.explode(strings("text", "anchors")).alias("s")).select("doc_id", "scope", "s.*"))
    if across:
        found = found.groupBy("scope", "hash_a", "hash_b", "doc_id").agg(F.collect_list("at").alias("at"))
    single = found.groupBy("scope", "hash_a", "hash_b").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("place")).where("n = 1").select("place.*")
    if across:
        single = single.select("doc_id", F.explode("at").alias("at"))

    @F.arrow_udf("array<struct<start: int, stop: int>>")
    def repeated(size: pa.Array, anchors: pa.Array, singles: pa.Array) -> pa.Array:
        spans = []
        for i, n in enumerate((size.to_numpy() - length + 1).tolist()):
            at = anchors[i].values.to_numpy()
            again = covered(np.clip(at - length + 1, 0, n), np.clip(at + 1, 0, n), n)
            if singles[i].is_valid:
                again[singles[i].values.to_numpy()] = False
            edges = np.flatnonzero(np.diff(np.concatenate(([0], again.astype(np.int8), [0]))))
            spans.append([{"start": a, "stop": b - 1 + length} for a, b in edges.reshape(-1, 2).tolist()])
        return pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))

    return (
        texts.select("doc_id", F.octet_length("text").alias("size")).join(anchors, "doc_id")
        .join(single.groupBy("doc_id").agg(F.collect_list("at").alias("singles")), "doc_id", "left")
        .select("doc_id", F.explode(repeated("size", "anchors", "singles")).alias("s")).select("doc_id", "s.*"))


REMAINDER = StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()),
                        StructField("n_spans", LongType())])


@F.arrow_udf(REMAINDER)
def without_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """What remains of a text without the given spans, and how much went in how many runs."""
    kept, removed, runs = [], [], []
    for i in range(len(text)):
        data, _ = byte_buffer(text[i:i + 1])
        cut = spans[i].values
        gone = covered(cut.field("start").to_numpy(), cut.field("stop").to_numpy(), len(data))
        kept.append(data[~gone].tobytes())
        removed.append(int(gone.sum()))
        runs.append(int((gone & ~np.concatenate(([False], gone[:-1]))).sum()))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
        ["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``doc_id``, the remaining bytes ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit(0).alias("scope"))
    spans = repeated_spans(texts, length)
    size = F.octet_length("text").cast("long").alias("n_bytes")
    cut = texts.join(spans, "doc_id").select("doc_id", size, without_spans("text", "spans").alias("r")) \
        .select("doc_id", "n_bytes", "r.*")
    untouched = texts.join(spans, "doc_id", "left_anti").select(
        "doc_id", size, F.col("text").cast("binary").alias("kept"),
        F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    return cut.unionByName(untouched)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes and digest of every document without its long repeated strings."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
