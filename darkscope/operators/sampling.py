"""Seeded, partition-independent ordering and an exact stratified split.

Rows are ordered by the MD5 of a seeded key. An exact rank within a class would need the
whole class in one window; instead the ordering key's leading hex digits cut each class
into buckets, the bucket sizes (a table of at most ``classes * 16**digits`` rows) give the
rank at which each bucket starts, and only the rows of the single bucket that holds the
cut are ranked with a window. Every other row is placed by its bucket alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darkscope.operators.order_statistics import values_at_ranks

BUCKET_DIGITS = 3
# Leading hex digits of a digest that are compared as one number, which a double holds exactly.
NUMBER_DIGITS = 13


def digest_number(digest: str) -> Column:
    """The leading digits of a hex digest as a number; it keeps their order."""
    return F.conv(F.substring(digest, 1, NUMBER_DIGITS), 16, 10).cast("long")


def first_rows(rows: DataFrame, digest: str, n: int, ties: list[Column]) -> DataFrame:
    """The first ``n`` rows by a hex digest column, equal ones by ``ties``, or all rows if there are fewer.

    Only the digest is read to find the cut. Rows are sorted only if their leading digits equal the cut's.
    """
    numbers = rows.select(F.lit(None).cast("string").alias("group"), digest_number(digest).alias("value"))
    total = numbers.count() if n > 0 else 0
    if n <= 0 or total <= n:
        return rows.limit(0) if n <= 0 else rows
    cut = values_at_ranks(numbers, {None: [(n - 1, total)]})[None, n - 1]
    below = rows.where(digest_number(digest) < cut)
    at_cut = rows.where(digest_number(digest) == cut).orderBy(digest, *ties).limit(n - below.count())
    return below.unionByName(at_cut)


def split_by_rank(df: DataFrame, label: str, key: Column, tiebreak: list[Column],
                  fraction: float, store: Callable[[DataFrame], DataFrame] | None = None,
                  flag: str = "is_test", digits: int = BUCKET_DIGITS) -> DataFrame:
    """Flag the first ``ceil(fraction * n_c)`` rows of each label value ``c`` by ``key``.

    Ties in ``key`` are broken by ``tiebreak``; rows equal in all of them are
    interchangeable. ``store`` may write the few rows that a window ranks, so that jobs which read the
    result several times neither rank them nor read the whole table for them again.
    """
    staged = df.withColumn("_key", key).withColumn("_bucket", F.substring("_key", 1, digits))
    sizes = staged.groupBy(label, "_bucket").agg(F.count("*").alias("_n")).collect()
    by_label: dict = {}
    for r in sizes:
        by_label.setdefault(r[label], []).append((r["_bucket"], r["_n"]))
    cut = {}
    for value, buckets in by_label.items():
        buckets.sort()
        total = sum(n for _, n in buckets)
        need = math.ceil(fraction * total)
        seen = 0
        for b, n in buckets:
            if seen + n >= need:
                cut[value] = (b, need - seen)
                break
            seen += n
        else:
            cut[value] = (None, 0)
    flag_expr = F.lit(False)
    boundary_cond = F.lit(False)
    for value, (b, _) in cut.items():
        is_value = F.col(label).eqNullSafe(F.lit(value))
        if b is None:
            continue
        flag_expr = F.when(is_value & (F.col("_bucket") < F.lit(b)), True).otherwise(flag_expr)
        boundary_cond = boundary_cond | (is_value & (F.col("_bucket") == F.lit(b)))
    rest = staged.where(~boundary_cond).withColumn(flag, flag_expr)
    boundary = staged.where(boundary_cond)
    w = Window.partitionBy(label).orderBy("_key", *tiebreak)
    need_col = F.lit(None).cast("long")
    for value, (b, need) in cut.items():
        need_col = F.when(F.col(label).eqNullSafe(F.lit(value)), F.lit(need)).otherwise(need_col)
    ranked = boundary.withColumn(flag, F.row_number().over(w) <= need_col)
    if store:
        ranked = store(ranked)
    return rest.unionByName(ranked).drop("_key", "_bucket")
