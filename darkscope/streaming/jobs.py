"""Streaming jobs: threat alerts, de-duplication, running daily counts and listing state.

Sources are folders (or globs) of Parquet files in the raw table layout; each run processes
what has arrived (``availableNow``) and stops. Progress and operator state live in a
checkpoint under the storage folder, so a stopped job restarted with the same
checkpoint resumes exactly where it stopped:

* alerts and de-duplicated rows go to file sinks, which commit each micro-batch once;
* running counts and listing state are merged per micro-batch into versioned snapshot
  tables keyed by the batch id, so a batch replayed after a failure is skipped.

Exact repeats of a crawl carry the same ``crawled_at`` and arrive together in crawl order,
so de-duplication keeps the key of every crawl it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkscope.operators.state import _fs, input_fingerprint, is_complete
from darkscope.operators.tagging import risk_level, tag_categories
from darkscope.functions.parsing import post_time
from darkscope.functions.text import combined_text
from darkscope.plans.state_jobs import LISTING_STATE_COLUMNS, listing_state_table
from darkscope.session import storage_path
from darkscope.sources.tables import LISTINGS, POSTS, Inputs, Taxonomy, read_table, table_path
from darkscope.plans.reference_sql import POSTED_AT, POSTS_TEXT, ROW_CATS, TAGS, with_ctes


def stream_of(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def unique_crawls(posts: DataFrame) -> DataFrame:
    """Drop exact re-deliveries: rows equal in ``post_id`` and ``crawled_at`` are copies.

    Crawls can arrive any time after they were made, so the keys seen are kept for good and no
    watermark discards a late one.
    """
    return posts.dropDuplicates(["post_id", "crawled_at"])


def tagged(posts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    df = posts.withColumn("combined_text", combined_text("thread_title", "post_content"))
    return tag_categories(df, "combined_text", taxonomy)


def run_post_threat_alerts(spark: SparkSession, source: str, taxonomy: Taxonomy, out_root: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Append one alert per newly crawled threat post to ``out_root/alerts``."""
    schema = spark.read.parquet(source).schema
    posts = unique_crawls(stream_of(spark, source, schema, files_per_batch))
    alerts = (tagged(posts, taxonomy).where("is_threat")
              .select("post_id", "crawled_at", "forum_name", "username",
                      F.col("threat_categories").alias("categories"),
                      risk_level("threat_categories", "MEDIUM").alias("risk_level")))
    _run(alerts.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out_root}/checkpoint").option("path", f"{out_root}/alerts"))
    return spark.read.parquet(f"{out_root}/alerts")


def run_dedup_posts(spark: SparkSession, source: str, out_root: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Write every distinct crawl once to ``out_root/posts``."""
    schema = spark.read.parquet(source).schema
    posts = unique_crawls(stream_of(spark, source, schema, files_per_batch))
    _run(posts.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out_root}/checkpoint").option("path", f"{out_root}/posts"))
    return spark.read.parquet(f"{out_root}/posts")


class KeyedResultTable:
    """A small result table replaced key by key from each micro-batch's updated rows.

    Snapshot ``v<batch_id>`` is the previous snapshot with the batch's keys replaced; an
    existing complete snapshot means the batch was already applied and is skipped.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), keys

    def _versions(self) -> list[int]:
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v") and name[1:].isdigit() and is_complete(self.spark, f"{self.root}/{name}"):
                out.append(int(name[1:]))
        return sorted(out)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        target = f"{self.root}/v{batch_id}"
        if is_complete(self.spark, target):
            return
        prev = [v for v in self._versions() if v < batch_id]
        merged = updates
        if prev:
            old = self.spark.read.parquet(f"{self.root}/v{prev[-1]}")
            merged = old.join(updates.select(*self.keys), self.keys, "left_anti").unionByName(updates)
        merged.write.mode("overwrite").parquet(target)

    def read(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            raise ValueError(f"no result under {self.root}")
        return self.spark.read.parquet(f"{self.root}/v{versions[-1]}")


def run_daily_threat_counts(spark: SparkSession, source: str, taxonomy: Taxonomy, out_root: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Keep ``(day, category) -> posts`` current as crawls arrive; late rows count in their day.

    The running counts are aggregation state (one row per day and category, no watermark
    on the posting day, so late rows are never dropped); each micro-batch's updated counts
    replace their keys in the result table.
    """
    schema = spark.read.parquet(source).schema
    posts = unique_crawls(stream_of(spark, source, schema, files_per_batch))
    tagged_rows = tagged(posts.withColumn("posted_at", post_time("datetime")), taxonomy)
    counts = (tagged_rows.where(F.col("is_threat") & F.col("posted_at").isNotNull())
              .select(F.to_date("posted_at").alias("day"),
                      F.explode("threat_categories").alias("category"))
              .groupBy("day", "category").agg(F.count("*").alias("posts")))
    table = KeyedResultTable(spark, f"{out_root}/counts", ["day", "category"])
    _run(counts.writeStream.outputMode("update")
         .option("checkpointLocation", f"{out_root}/checkpoint")
         .foreachBatch(lambda batch, batch_id: table.apply(batch, batch_id)))
    return table.read()


def run_listing_state(spark: SparkSession, source: str, out_root: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Merge each micro-batch of scrapes into the keyed current-state listing table."""
    schema = spark.read.parquet(source).schema
    table = listing_state_table(spark, f"{out_root}/state")
    scrapes = stream_of(spark, source, schema, files_per_batch)
    _run(scrapes.writeStream.option("checkpointLocation", f"{out_root}/checkpoint")
         .foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id)))
    return table.read().select(*LISTING_STATE_COLUMNS)


def table_stream_source(tables_dir: str, name: str) -> str:
    """A glob naming one stored table, usable as a file-stream source.

    File streams watch folders; a table stored as a single file is matched through a
    one-character class so that its folder becomes the watched base path.
    """
    path = table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def _root(spark: SparkSession, name: str, tables_dir: str, table: str) -> str:
    """Folder of a stream's progress and results.

    A table kept as a folder gains files, and its stream goes on where it stopped. One kept as a
    single file can only be replaced, which starts a stream of its own.
    """
    fs, path = _fs(spark, table_path(tables_dir, table))
    version = [] if fs.getFileStatus(path).isDirectory() else [input_fingerprint(read_table(spark, tables_dir, table))]
    return storage_path(spark, "streams", name, *version, source=tables_dir)


def stream_post_threat_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of every threat crawl of the forum table, read as a stream."""
    src = table_stream_source(tables_dir, POSTS)
    return run_post_threat_alerts(spark, src, Inputs(spark, tables_dir).taxonomy(),
                                  _root(spark, "post_threat_alerts", tables_dir, POSTS))


def stream_dedup_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct crawl of the forum table, read as a stream."""
    src = table_stream_source(tables_dir, POSTS)
    return run_dedup_posts(spark, src, _root(spark, "dedup_posts", tables_dir, POSTS))


def stream_daily_threat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running threat-post counts per posting day and category, read as a stream."""
    src = table_stream_source(tables_dir, POSTS)
    return run_daily_threat_counts(spark, src, Inputs(spark, tables_dir).taxonomy(),
                                   _root(spark, "daily_threat_counts", tables_dir, POSTS))


def stream_listing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listing state merged batch by batch from the listing table read as a stream."""
    src = table_stream_source(tables_dir, LISTINGS)
    return run_listing_state(spark, src, _root(spark, "listing_state", tables_dir, LISTINGS))


# Reference SQL (DuckDB) of the final results of the streaming jobs.

STREAM_DEDUP_POSTS_SQL = "SELECT DISTINCT * FROM forum_posts"

STREAM_POST_THREAT_ALERTS_SQL = with_ctes(POSTS_TEXT, TAGS, ROW_CATS) + """
SELECT DISTINCT p.post_id, p.crawled_at, p.forum_name, p.username, c.categories,
       CASE WHEN len(c.categories) >= 2 THEN 'HIGH' ELSE 'MEDIUM' END AS risk_level
FROM p JOIN cats c ON c._rid = p._rid WHERE len(c.categories) > 0"""

STREAM_DAILY_THREAT_COUNTS_SQL = with_ctes(POSTS_TEXT, TAGS) + """
, d AS (SELECT DISTINCT p.post_id, p.crawled_at, t.category,
               CAST(""" + POSTED_AT.replace("datetime", "p.datetime") + """ AS DATE) AS day
        FROM p JOIN tags t ON t._rid = p._rid)
SELECT day, category, count(*) AS posts FROM d WHERE day IS NOT NULL GROUP BY 1, 2"""
