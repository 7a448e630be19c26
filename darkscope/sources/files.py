"""Readers for the file formats the crawlers export: Latin-1 CSV tables and a JSON taxonomy.

CSV rules: a header line; comma separated; double quotes enclose fields, a doubled quote is
a literal quote and quoted line breaks are kept; short rows are padded with nulls; rows with
more fields than the header and blank lines are dropped, as are the lines after a quote that
is never closed; the usual missing-value tokens become null.

A large file is read in byte ranges by many tasks. Whether a range starts within a quoted field
follows from the ranges before it, as for dumps that are stored line by line.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from darkscope.sources.dumps import missing_to_null, parsed_records
from darkscope.sources.tables import Taxonomy, collect_bounded, taxonomy_from_rows

LISTING_HEADER = {"Title": "title", "Description": "description", "Price": "price",
                  "Seller": "seller", "Category": "category", "Seller Location": "seller_location",
                  "Availability": "availability", "Quantity in Stock": "quantity_in_stock"}
POST_HEADER = {"Forum Name": "forum_name", "Thread Title": "thread_title", "Username": "username",
               "User Type": "user_type", "Post Content": "post_content", "datetime": "datetime"}


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files below ``path``: its file ``dump_id``, ``block``, ``line_no`` and bytes ``line``.

    A block is one byte range of a file. Line numbers rise within a file and start at 1, but leave gaps:
    a range cannot hold more lines than bytes, so its lines are numbered from its first byte on.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("dump_id"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("line"))
    number = F.row_number().over(Window.partitionBy("dump_id", "block").orderBy("place"))
    first = F.col("block") + (F.col("block") > 0).cast("long")
    return lines.select("dump_id", "block", (first + number).alias("line_no"), "line")


def read_export_csv(spark: SparkSession, path: str, header: dict[str, str]) -> DataFrame:
    """Read CSV export files whose header holds ``header``'s keys, renamed to its values.

    Columns named in the file but not in ``header`` are kept under their own names. All files must
    have the same header; reading fails at a file with another one.
    """
    first = spark.read.option("lineSep", "\n").text(path).select(
        F.decode(F.col("value").cast("binary"), "ISO-8859-1")).first()
    if first is None:
        raise ValueError(f"no rows in {path}")
    names = next(csv.reader([first[0].rstrip("\r")]))
    missing = [h for h in header if h not in names]
    if missing:
        raise ValueError(f"the header lacks columns: {', '.join(missing)}")
    records, _ = parsed_records(file_lines(spark, path), block=F.col("block"))
    other = F.raise_error(F.concat(F.lit("another header in "), "dump_id")).cast("boolean")
    is_header = F.when(F.col("fields") == F.lit(names), True).otherwise(other)
    kept = records.where(~F.when(F.col("first_line_no") == 1, is_header).otherwise(False) & (F.size("fields") <= len(names)))
    return kept.select(*[missing_to_null(F.get("fields", i)).alias(header.get(n, n)) for i, n in enumerate(names)])


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_export_csv(spark, path, LISTING_HEADER)


def read_post_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_export_csv(spark, path, POST_HEADER)


def taxonomy_table_from_json(spark: SparkSession, path: str) -> DataFrame:
    """A JSON object mapping each category to its keyword list, as taxonomy rows.

    Object key order gives ``category_pos`` and list order ``keyword_pos``.
    """
    doc = spark.read.option("wholetext", True).text(path)
    parsed = doc.select(F.from_json("value", T.MapType(T.StringType(), T.ArrayType(T.StringType())))
                        .alias("m"))
    cats = parsed.select(F.posexplode(F.map_entries("m")).alias("cpos", "entry"))
    return cats.select(F.col("entry.key").alias("category"),
                       (F.col("cpos") + 1).cast("int").alias("category_pos"),
                       F.posexplode("entry.value").alias("kpos", "keyword")) \
        .select("category", "category_pos", F.lower("keyword").alias("keyword"),
                (F.col("kpos") + 1).cast("int").alias("keyword_pos"))


def taxonomy_from_json(spark: SparkSession, path: str) -> Taxonomy:
    return taxonomy_from_rows(collect_bounded(taxonomy_table_from_json(spark, path), what="taxonomy"))
