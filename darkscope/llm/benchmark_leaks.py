"""Documents that contain benchmark items, also slightly edited ones.

Texts and items are sequences of word hashes. Windows the size of an item begin at anchor words, the
smallest hashes among any five neighbours, which an item and its copy have in common. A random walk
embeds each window: every step writes the current word and moves on or stays, depending on the word
and the step, so that a few edits change few of the written words. Hash tables over sampled steps of
several independent walks propose an item for a window, and an exact edit distance decides.

An item leaks if a stretch of the document turns into it with word edits for at most a fifth of its
words. Items under ten words are also found wherever they occur word for word. Null and empty texts or
items match nothing. Repeated item ids count as separate texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkscope.llm.shingles import mixed, word_hashes
from darkscope.llm.tables import byte_buffer, read_documents, row_blocks
from darkscope.sources.tables import collect_bounded, read_table

#: Edited words of an item that still count as the item.
EDITED_SHARE = 0.2
#: Words among which the one with the smallest hash is an anchor.
ANCHOR_SPAN = 5
#: Independent walks, their steps, and the steps sampled of each besides the first.
WALKS, STEPS, SAMPLED = 8, 14, 3
#: Items with fewer words have too few anchors for the walks; every window of a document is compared with them.
SHORT_ITEM = 10
#: Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000


def anchors(words: np.ndarray) -> np.ndarray:
    """Positions of the words with the smallest hash of any window of neighbours."""
    n = len(words) - ANCHOR_SPAN + 1
    if n <= 0:
        return np.flatnonzero(words == words.min()) if len(words) else np.zeros(0, np.int64)
    least = words[:n].copy()
    for k in range(1, ANCHOR_SPAN):
        np.minimum(least, words[k:n + k], out=least)
    chosen = np.zeros(len(words), bool)
    for k in range(ANCHOR_SPAN):
        chosen[k:n + k] |= words[k:n + k] == least
    return np.flatnonzero(chosen)


def walk_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, walk: int) -> np.ndarray:
    """Hash of the first and the sampled steps of one random walk from every start."""
    sampled = np.random.default_rng(walk).choice(np.arange(1, STEPS), SAMPLED, replace=False)
    at, keys = starts.copy(), mixed(words[starts], walk + 1)
    for step in range(1, max(sampled) + 1):
        here = np.where(at < ends, words[np.minimum(at, len(words) - 1)], np.uint64(0))
        if step in sampled:
            keys = mixed(keys + here, step)
        at += (mixed(here, 1000 * (walk + 1) + step) & np.uint64(1)).astype(np.int64)
    return keys


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every window of ``size`` words."""
    count = max(0, len(words) - size + 1)
    hashes = words[:count].copy()
    for k in range(1, size):
        hashes = mixed(hashes + words[k:count + k], k)
    return hashes


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits that turn some stretch of the text into the item."""
    column = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for word in item:
        best = row + 1
        best[1:] = np.minimum(best[1:], row[:-1] + (text != word))
        row = np.minimum.accumulate(best - column) + column
    return int(row.min())


class ItemIndex:
    """Hash tables of the walks from every anchor of every item."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.words, self.bounds = word_hashes(*byte_buffer(pa.array([t for _, t in items], pa.string())))
        sizes = np.diff(self.bounds)
        parts = [anchors(self.words[a:b]) + a for a, b in zip(self.bounds[:-1], self.bounds[1:], strict=True)]
        self.starts = np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        self.owner = np.repeat(np.arange(len(items)), [len(p) for p in parts])
        self.first = np.zeros(1 << 16, bool)
        self.first[(self.words[self.starts] & np.uint64(0xFFFF)).astype(np.int64)] = True
        self.limit = (sizes * EDITED_SHARE).astype(int)
        self.distinct = [set(self.words[a:b].tolist()) for a, b in zip(self.bounds[:-1], self.bounds[1:], strict=True)]
        self.tables = []
        for walk in range(WALKS):
            keys = walk_keys(self.words, self.starts, self.bounds[self.owner + 1], walk) if len(self.starts) else \
                np.zeros(0, np.uint64)
            order = np.argsort(keys)
            self.tables.append((keys[order], order))
        self.short = {}
        for size in np.unique(sizes[(sizes > 0) & (sizes < SHORT_ITEM)]).tolist():
            items_of_size = np.flatnonzero(sizes == size)
            keys = np.array([window_hashes(self.words[a:a + size], size)[0] for a in self.bounds[items_of_size]])
            order = np.argsort(keys)
            self.short[size] = keys[order], items_of_size[order]

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[dict[int, int]]:
        """Edit distance of every item found in each text."""
        found: list[dict[int, int]] = [{} for _ in range(len(offsets) - 1)]
        words, bounds = word_hashes(data, offsets)
        if not len(words) or not len(self.starts):
            return found
        for size, (known, short) in self.short.items():
            keys = window_hashes(words, size)
            low, high = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
            for start in np.flatnonzero(high > low).tolist():
                row = int(np.searchsorted(bounds, start, "right")) - 1
                if start + size <= bounds[row + 1]:
                    found[row].update((int(item), 0) for item in short[low[start]:high[start]])
        starts = anchors(words)
        starts = starts[self.first[(words[starts] & np.uint64(0xFFFF)).astype(np.int64)]]
        text = np.searchsorted(bounds, starts, "right") - 1
        proposals = [np.zeros((0, 2), np.int64)]
        for walk, (known, order) in enumerate(self.tables):
            keys = walk_keys(words, starts, bounds[text + 1], walk)
            low, high = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
            hit = np.flatnonzero(high > low)
            count = high[hit] - low[hit]
            entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low[hit], count)
            proposals.append(np.column_stack((np.repeat(hit, count), order[entry])))
        for hit, entry in np.unique(np.concatenate(proposals), axis=0).tolist():
            item, row = self.owner[entry], int(text[hit])
            if found[row].get(int(item)) == 0:
                continue
            a, b = self.bounds[item], self.bounds[item + 1]
            begin = starts[hit] - (self.starts[entry] - a)
            slack = self.limit[item]
            piece = words[max(begin - slack, bounds[row]):min(begin + b - a + slack, bounds[row + 1])]
            same = begin >= bounds[row] and np.array_equal(words[begin:begin + b - a], self.words[a:b]) \
                and begin + b - a <= bounds[row + 1]
            if not same and len(self.distinct[item].difference(piece.tolist())) > slack:
                continue  # every word that the piece lacks costs an edit
            distance = 0 if same else edit_distance(self.words[a:b], piece)
            if distance <= slack:
                found[row][int(item)] = min(distance, found[row].get(int(item), distance))
        return found


def leaked_items(items: list[tuple[int, str]], text: Column | str) -> Column:
    """Items that a text contains, each with its edit distance."""

    @F.arrow_udf("array<struct<item_id: long, edits: long>>")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(items)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int64())]))
        for texts in batches:
            found = [f for begin, end in row_blocks(texts) for f in index.search(*byte_buffer(texts[begin:end]))]
            yield pa.array([[{"item_id": int(index.ids[i]), "edits": d} for i, d in sorted(f.items())] for f in found], kind)

    return leaks(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` of every benchmark item found in a document."""
    benchmark = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    result = None
    for k in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        items = [tuple(r) for r in collect_bounded(part, 2 * ITEMS_PER_PASS, "pass over the benchmark")]
        found = docs.select("doc_id", F.explode(leaked_items(items, "text")).alias("leak")).select("doc_id", "leak.*")
        result = found if result is None else result.unionByName(found)
    return result


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark", ("item_id", "text")))


def remove_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
