"""Exact order statistics of groups of any size, without sorting a group in one task.

The value at a given rank is found by narrowing the range that holds it. A quantile sketch proposes
two cuts close to the rank, one count per part tells exactly which part holds it, and the next pass
looks at that part only. A range of few values is gathered and read off. The driver keeps a few numbers
per group and rank, and no task holds more than a sketch or one short range.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Values of a range that are gathered instead of being narrowed further.
GATHERED = 4096
#: Parts that a sketch cuts a range into, and its accuracy (ranks are off by one in so many at most).
PARTS, ACCURACY = 500, 10_000


@dataclass(frozen=True)
class Range:
    """Where one wanted value lies: strictly between two bounds (None: open), at a rank counted from 0."""

    group: object
    wanted: int
    rank: int
    count: int
    low: object = None
    high: object = None


def _inside(values: DataFrame, ranges: list[Range], extra: list[tuple] | None = None,
            extra_fields: tuple[T.StructField, ...] = ()) -> DataFrame:
    """The values of every range with its number ``r``; the ranges are a few rows that the driver made."""
    kinds = {f.name: f.dataType for f in values.schema.fields}
    schema = T.StructType([T.StructField("of", kinds["group"]), T.StructField("r", T.IntegerType()),
                           T.StructField("low", kinds["value"]), T.StructField("high", kinds["value"]), *extra_fields])
    rows = [(a.group, i, a.low, a.high, *(extra[i] if extra else ())) for i, a in enumerate(ranges)]
    table = F.broadcast(values.sparkSession.createDataFrame(rows, schema))
    within = F.coalesce(F.col("value") > F.col("low"), F.lit(True)) & F.coalesce(F.col("value") < F.col("high"), F.lit(True))
    return values.join(table, F.col("group").eqNullSafe(F.col("of")) & within)


def _narrowed(values: DataFrame, ranges: list[Range], found: dict) -> list[Range]:
    """Shorter ranges for the wanted values; those that a cut hits exactly go to ``found``."""
    sketch = F.percentile_approx("value", [i / PARTS for i in range(PARTS + 1)], ACCURACY)
    cuts = {r["r"]: r["cuts"] for r in _inside(values, ranges).groupBy("r").agg(sketch.alias("cuts")).collect()}
    around = []
    for i, a in enumerate(ranges):
        part = a.rank * PARTS // a.count
        around.append((cuts[i][max(part - 1, 0)], cuts[i][min(part + 2, PARTS)]))
    kind = values.schema["value"].dataType
    v, first, last = F.col("value"), F.col("first"), F.col("last")
    counts = _inside(values, ranges, around, (T.StructField("first", kind), T.StructField("last", kind))).groupBy("r").agg(
        F.count_if(v < first).alias("below"), F.count_if(v == first).alias("at_first"),
        F.count_if((v > first) & (v < last)).alias("between"), F.count_if((v == last) & (first < last)).alias("at_last"))
    left = []
    for row in counts.collect():
        a, (first, last) = ranges[row["r"]], around[row["r"]]
        above = a.count - row["below"] - row["at_first"] - row["between"] - row["at_last"]
        rank = a.rank
        for count, low, high in ((row["below"], a.low, first), (row["at_first"], first, first),
                                 (row["between"], first, last), (row["at_last"], last, last), (above, last, a.high)):
            if rank >= count:
                rank -= count
                continue
            if low is not None and low == high:
                found[a.group, a.wanted] = low
            else:
                left.append(replace(a, rank=rank, count=count, low=low, high=high))
            break
    return left


def values_at_ranks(values: DataFrame, ranks: dict[object, list[tuple[int, int]]]) -> dict[tuple[object, int], object]:
    """The value at each rank, counted from 0 in ascending order, of every group.

    ``values`` has the columns ``group`` and ``value`` and is read several times. Values are neither null
    nor NaN, and whole numbers stay below 2**53, as sketches hold them in double precision.
    ``ranks`` names ``(rank, size of the group)`` pairs; the result is keyed by group and rank.
    """
    found: dict[tuple[object, int], object] = {}
    ranges = [Range(group, rank, rank, size) for group, wanted in ranks.items() for rank, size in wanted]
    while ranges:
        short = [a for a in ranges if a.count <= GATHERED]
        if short:
            rows = _inside(values, short).groupBy("r").agg(F.sort_array(F.collect_list("value")).alias("sorted"))
            for row in rows.collect():
                a = short[row["r"]]
                found[a.group, a.wanted] = row["sorted"][a.rank]
        long = [a for a in ranges if a.count > GATHERED]
        ranges = _narrowed(values, long, found) if long else []
    return found


def exact_quantile(rows: DataFrame, value: str, q: float, by: Column | None = None) -> dict[object, tuple[int, float]]:
    """``{group: (number of values, quantile)}``, linearly interpolated between the two nearest ranks.

    Nulls are left out, and a group without values has no entry. Without ``by``, the group is None.
    Groups must be few, as one entry of each is kept on the driver. The rows are read several times, so
    checkpoint them first if they are costly to compute.
    """
    group = F.lit(None).cast("string") if by is None else by
    values = rows.select(group.alias("group"), F.col(value).cast("double").alias("value")).where(F.col("value").isNotNull())
    sizes = {r["group"]: r["count"] for r in values.groupBy("group").count().collect()}
    places = {g: q * (n - 1) for g, n in sizes.items()}
    at = values_at_ranks(values, {g: [(k, sizes[g]) for k in sorted({math.floor(h), math.ceil(h)})] for g, h in places.items()})
    out = {}
    for g, h in places.items():
        low, high = at[g, math.floor(h)], at[g, math.ceil(h)]
        out[g] = (sizes[g], low + (h - math.floor(h)) * (high - low))
    return out
