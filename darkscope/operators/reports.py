"""Aggregate reports: per-category counts, shares, top-k rankings, histograms and trends.

Per-category counts are computed as one conditional aggregate per category in a single
``groupBy`` (or global aggregate), so rows are never exploded before the shuffle and partial
aggregation keeps the shuffle at one row per group and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darkscope.functions.text import col_of
from darkscope.sources.tables import Taxonomy


def has_category(categories, name: str) -> Column:
    return F.array_contains(col_of(categories), F.lit(name))


def _slot(i: int) -> str:
    return f"_c{i}"


def category_stack(agg: DataFrame, keep: list[str], taxonomy: Taxonomy,
                   value_names: list[str]) -> DataFrame:
    """Turn per-category aggregate columns ``_c{i}_{value}`` into one row per category."""
    rows = [F.struct(F.lit(name).alias("category"), F.lit(pos).alias("category_pos"),
                     *[F.col(f"{_slot(i)}_{v}").alias(v) for v in value_names])
            for i, (name, pos, _) in enumerate(taxonomy.categories)]
    return (agg.select(*keep, F.explode(F.array(*rows)).alias("_r"))
            .select(*keep, "_r.*"))


def category_counts(df: DataFrame, categories: str, taxonomy: Taxonomy,
                    count_name: str) -> DataFrame:
    """Rows tagged with each category (zeros kept), with ``category_pos``."""
    aggs = [F.count_if(has_category(categories, name)).alias(f"{_slot(i)}_{count_name}")
            for i, (name, _, _) in enumerate(taxonomy.categories)]
    return category_stack(df.agg(*aggs), [], taxonomy, [count_name])


def ranked(df: DataFrame, order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based rank; the sort is a distributed top-k."""
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    # The window runs over at most k rows once the limit has been applied.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_counts(df: DataFrame, key: str, k: int, count_name: str) -> DataFrame:
    """Rows per non-null key, the k largest, ties by key ascending, with a rank."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(count_name))
    out = ranked(counts, [F.col(count_name).desc(), F.col(key).asc()], k)
    return out.select("rank", key, count_name)


def with_share(df: DataFrame, count_col: str, share_col: str = "share",
               total: Column | None = None) -> DataFrame:
    """Add ``count / total``; by default the total is the sum over this (small) result."""
    if total is None:
        total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(share_col, F.col(count_col) / total)


def label_distribution(df: DataFrame, label: Column, count_name: str) -> DataFrame:
    """Rows and share of all rows per label value that occurs."""
    counts = df.groupBy(label.alias("label")).agg(F.count("*").alias(count_name))
    return with_share(counts, count_name).select("label", count_name, "share")


def month_end(ts) -> Column:
    return F.last_day(F.to_date(col_of(ts)))


def fill_months(counts: DataFrame, month_col: str = "month_end") -> DataFrame:
    """Every month from the first to the last of ``counts`` (which is already small), as
    ``month_end`` dates, left-joined with the counts."""
    bounds = counts.agg(F.min(month_col).alias("lo"), F.max(month_col).alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))).alias("_m"))
    months = months.select(F.last_day("_m").alias(month_col))
    return months.join(counts, month_col, "left")


def monthly_category_counts(df: DataFrame, ts_col: str, categories: str,
                            taxonomy: Taxonomy) -> DataFrame:
    """Tagged rows per month end and category, with empty months in range filled as 0."""
    aggs = [F.count_if(has_category(categories, name)).alias(f"{_slot(i)}_posts")
            for i, (name, _, _) in enumerate(taxonomy.categories)]
    # One row per month: checkpointed so the month range and the join read it once.
    per_month = df.groupBy(month_end(ts_col).alias("month_end")).agg(*aggs).checkpoint(eager=True)
    filled = fill_months(per_month)
    return (category_stack(filled, ["month_end"], taxonomy, ["posts"])
            .select("month_end", "category", "category_pos",
                    F.coalesce("posts", F.lit(0)).cast("long").alias("posts")))


def linear_trend(series: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x per key, and the value one step after the last x."""
    agg = series.groupBy(key).agg(
        F.count("*").alias("months"),
        F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("_slope"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("_icpt"),
        F.first(F.col(y), ignorenulls=True).cast("double").alias("_y0"),
    )
    single = F.col("months") < 2
    slope = F.when(single, F.lit(0.0)).otherwise(F.coalesce("_slope", F.lit(0.0)))
    icpt = F.when(single, F.col("_y0")).otherwise(F.col("_icpt"))
    return (agg.select(key, "months", slope.alias("slope"), icpt.alias("intercept"))
            .withColumn("next_month", F.col("intercept") + F.col("slope") * F.col("months")))


def equal_width_histogram(values: DataFrame, value_col: str, bins: int, lo: float,
                          hi: float, count_name: str) -> DataFrame:
    """Counts per equal-width bin between known bounds; the maximum falls in the last bin."""
    spark = values.sparkSession
    width = (hi - lo) / bins
    v = F.col(value_col)
    if hi == lo:
        b = F.lit(1)
    else:
        b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = values.groupBy(b.alias("bin")).agg(F.count("*").alias(count_name))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width) + F.lit(width)).alias("bin_end"),
                    F.coalesce(count_name, F.lit(0)).cast("long").alias(count_name)))
