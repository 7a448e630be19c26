"""Stretches of text that repeat one phrase over and over, found with an enhanced suffix array of words.

A run is a stretch of words in which words ``period`` apart are equal, with the smallest such period,
that no neighbouring word extends. Looping generators, stuck keys and broken scrapers leave long runs.

Every text gets a suffix array over its words, with the longest common prefixes (LCP) of neighbouring
suffixes. Suffixes that share ``depth`` words form an interval of the array, which falls into children
where the next word differs. If two suffixes ``depth`` words apart lie in different children, the phrase
between them stands there twice in a row and not a third time: a square that ends its run. For every
suffix of the smaller child, the inverse suffix array tells whether its partner ``depth`` words before
or behind lies in the other child, so no tree is built and the work is n log n. Shifting a square to the
left as long as the words agree gives the whole run, and squares of several periods merge into it.

Words are runs of characters other than ASCII white space and are compared exactly. A null or empty
text has no runs and collapses to an empty text. Texts are judged one by one, so repeated rows get equal
results, and other columns are ignored. One task holds about 100 bytes per word of its longest text.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkscope.llm.tables import row_blocks

#: A run repeats its phrase at least so many times and has at least so many words.
MIN_REPEATS, MIN_WORDS = 4, 6
#: Text whose words are sorted at once, and text that is split into words at once.
BLOCK_BYTES, PIECE_BYTES = 1 << 20, 1 << 20
WHITE_SPACE = b" \t\n\r\x0b\x0c"


def number_words(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The words of a text as numbers in order of first appearance, and the distinct words."""
    numbers = defaultdict(count().__next__)
    parts, start = [np.zeros(0, np.int32)], 0
    while start < len(text):
        stop = min(start + PIECE_BYTES, len(text))
        while stop < len(text) and text[stop] not in WHITE_SPACE:
            stop += 1
        words = text[start:stop].split()
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        start = stop
    return np.concatenate(parts), list(numbers)


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes, and the place of each in it. The last symbol must occur only once.

    Suffixes that agree so far are sorted by the place of what follows, which doubles the compared
    length each time; those that are settled take no further part.
    """
    order = np.argsort(symbols, kind="stable")
    place = np.empty(len(order), np.int64)
    slots, keys, length = np.arange(len(order)), symbols[order], 1
    while len(slots):
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        group = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        place[order[slots]] = group
        alone = new & np.concatenate((new[1:], [True]))
        slots, group = slots[~alone], group[~alone]
        keys = group * len(order) + place[order[slots] + length]
        resorted = np.argsort(keys, kind="stable")
        order[slots], keys = order[slots][resorted], keys[resorted]
        length *= 2
    return order, place


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal elements at the start of two arrays, read in growing steps."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        stop = min(at + step, end)
        differ = a[at:stop] != b[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, step = stop, step * 2
    return end


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """LCP of every suffix with its predecessor in the order; 0 for the first.

    If the symbols before two neighbouring suffixes agree, their LCP is one less than that of the
    suffixes one symbol earlier. Only the others are compared, and their LCPs sum up to n log n at most.
    """
    before = np.empty(len(order), np.int64)
    before[order[0]], before[order[1:]] = -1, order[:-1]
    at = np.arange(len(order))
    compared = (at == 0) | (before <= 0) | (symbols[at - 1] != symbols[before - 1])
    prefix = np.zeros(len(order), np.int64)
    left = np.flatnonzero(compared & (before >= 0))
    for length in range(16):
        left = left[symbols[left + length] == symbols[before[left] + length]]
        prefix[left] += 1
    for i in left.tolist():
        prefix[i] += agreement(symbols[i + 16:], symbols[before[i] + 16:])
    last = np.maximum.accumulate(np.where(compared, at, 0))
    return (prefix[last] - (at - last))[order]


def nearest_lower(values: np.ndarray, ties: bool) -> np.ndarray:
    """Nearest earlier index with a lower value (with ``ties``: or an equal one). The first value must be the lowest."""
    found = np.arange(-1, len(values) - 1)
    left = np.arange(1, len(values))
    while len(left):
        reached = values[found[left]]
        further = reached > values[left] if ties else (reached >= values[left]) & (found[left] > 0)
        left = left[further]
        found[left] = found[found[left]]
    return found


def branching_squares(order: np.ndarray, place: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next symbol does not continue."""
    bounded = np.concatenate(([-1], lcp[1:], [-1]))
    first = nearest_lower(bounded, ties=False)
    last = len(lcp) - nearest_lower(bounded[::-1], ties=True)[::-1]
    split = np.flatnonzero(lcp > 0)
    first, last, depth = first[split], last[split], lcp[split]
    small_left = split - first <= last - split
    begin, size = np.where(small_left, first, split), np.where(small_left, split - first, last - split)
    other, other_end = np.where(small_left, split, first), np.where(small_left, last, split)
    starts, periods = [], []
    ends = np.cumsum(size)
    at = 0
    while at < len(split):  # the smaller children, about a million suffixes at a time
        stop = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (1 << 20), "right")), at + 1)
        node = np.repeat(np.arange(at, stop), size[at:stop])
        offset = np.arange(len(node)) - np.repeat(ends[at:stop] - size[at:stop] - (ends[at - 1] if at else 0), size[at:stop])
        suffix = order[begin[node] + offset]
        for partner, start in ((suffix + depth[node], suffix), (suffix - depth[node], suffix - depth[node])):
            there = place[np.maximum(partner, 0)]
            square = (partner >= 0) & (there >= other[node]) & (there < other_end[node])
            starts.append(start[square])
            periods.append(depth[node][square])
        at = stop
    return (np.concatenate(starts), np.concatenate(periods)) if starts else (np.zeros(0, int), np.zeros(0, int))


def find_runs(symbols: np.ndarray, repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs with so many repeats. The last symbol must occur only once."""
    order, place = suffix_array(symbols)
    start, period = branching_squares(order, place, common_prefixes(symbols, order))
    for back in range(1, repeats - 1):  # the phrase must also stand before the square, often enough
        long = start - back * period >= 0
        start, period = start[long], period[long]
        same = symbols[start - back * period] == symbols[start]
        start, period = start[same], period[same]
    runs: list[tuple[int, int, int]] = []
    ending: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for i in np.argsort(period, kind="stable").tolist():
        at, p = int(start[i]), int(period[i])
        end = at + 2 * p
        if any(p % q == 0 and length >= 2 * p for length, q in ending[end]):
            continue  # several phrases of a run that is known already
        length = 2 * p + agreement(symbols[:at][::-1], symbols[:at + p][::-1])
        if length >= repeats * p:
            ending[end].append((length, p))
            runs.append((end - length, length, p))
    return runs


def text_runs(texts: list[bytes], repeats: int, least: int) -> list[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of every text in order, and the text without the repeats.

    A word inside a run occurs as often as the run's phrase at least. Rarer words only part the others,
    so one number that occurs nowhere else stands for all rare words between two frequent ones.
    """
    numbered = [number_words(text) for text in texts]
    symbols, places, owners, fresh = [], [], [], 0
    for k, (numbers, words) in enumerate(numbered):
        frequent = np.concatenate((np.bincount(numbers, minlength=len(words))[numbers] >= repeats, [False]))
        kept = np.flatnonzero(frequent | np.concatenate(([False], frequent[:-1])))
        own = np.concatenate((numbers, [0]))[kept].astype(np.int64) + fresh
        fresh += len(words)
        parting = ~frequent[kept]
        own[parting] = fresh + np.arange(parting.sum())
        fresh += int(parting.sum())
        symbols.append(own)
        places.append(kept)
        owners.append(np.full(len(kept), k))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    joined, place, owner = np.concatenate(symbols), np.concatenate(places), np.concatenate(owners)
    if len(joined):
        for start, length, period in find_runs(joined, repeats):
            if length >= least:
                runs[owner[start]].append((int(place[start]), length, period))
    results = []
    for found, (numbers, words) in zip(runs, numbered, strict=True):
        found.sort(key=lambda run: (run[0], run[2]))
        kept = np.ones(len(numbers), bool)
        for start, length, period in found:
            kept[start + period:start + length] = False
        results.append((found, b" ".join(map(words.__getitem__, numbers[kept].tolist()))))
    return results


def periodic_runs(docs: DataFrame, repeats: int = MIN_REPEATS, least: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, its ``runs`` by start and period, and ``collapsed``, the text that keeps one phrase of each run.

    Places and lengths count words from 0; the words of a collapsed text are joined by single spaces.
    """
    if repeats < 2:
        raise ValueError("a run repeats its phrase at least twice")

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(text: pa.Array) -> pa.Array:
        found, collapsed, counts = [], [], [0]
        for start, stop in row_blocks(text, BLOCK_BYTES):
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in text[start:stop]]
            for runs, rest in text_runs(texts, repeats, least):
                found.extend(runs)
                counts.append(len(found))
                collapsed.append(rest)
        columns = np.array(found, np.int64).reshape(-1, 3)
        items = pa.StructArray.from_arrays([pa.array(columns[:, i]) for i in range(3)], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(counts, pa.int32()), items), pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["runs", "collapsed"])

    return docs.select("doc_id", search("text").alias("found")).select("doc_id", "found.*")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every text, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period. A text without runs has
    nulls there. ``exponent_milli`` tells how often the phrase is repeated, in thousandths.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("rest"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listing = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.rest")).alias("length"),
        "longest.period", F.expr("-1000 * longest.rest div longest.period").alias("exponent_milli"),
        F.sha2(listing.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
