"""Current-state tables and histories built from repeated crawls and scrapes.

Each job keeps one stored table for every data folder and merges the input into it under a
fingerprint of the input files: new or changed files add to what is stored, and a run over the
same files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from darkscope.operators.state import (CurrentStateTable, complete_runs, input_fingerprint, materialize,
                                       read_runs, run_digest, validity_intervals)
from darkscope.session import storage_path
from darkscope.sources.tables import LISTING_COLUMNS, POST_COLUMNS, Inputs

POST_VERSION_COLUMNS = (*POST_COLUMNS, "versions")
LISTING_STATE_COLUMNS = (*LISTING_COLUMNS, "first_seen", "scrapes")


def post_versions_table(spark: SparkSession, root: str) -> CurrentStateTable:
    return CurrentStateTable(spark, root, "post_id", "crawled_at", "versions")


def listing_state_table(spark: SparkSession, root: str) -> CurrentStateTable:
    return CurrentStateTable(spark, root, "listing_id", "scraped_at", "scrapes", "first_seen")


def upsert_post_versions(spark: SparkSession, tables_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    """The latest crawl of every post with the number of distinct crawls seen."""
    posts = Inputs(spark, tables_dir).posts()
    root = state_dir or storage_path(spark, "state", "post_versions", source=tables_dir)
    table = post_versions_table(spark, root)
    table.merge(posts, input_fingerprint(posts))
    return table.read().select(*POST_VERSION_COLUMNS)


def upsert_listing_state(spark: SparkSession, tables_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    """The latest scrape of every listing with its first scrape time and scrape count."""
    listings = Inputs(spark, tables_dir).listings()
    root = state_dir or storage_path(spark, "state", "listing_state", source=tables_dir)
    table = listing_state_table(spark, root)
    table.merge(listings, input_fingerprint(listings))
    return table.read().select(*LISTING_STATE_COLUMNS)


def listing_price_history(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Validity intervals of each listing's price text, written as a history table.

    The scraped prices of every input are kept, so that a scrape that arrives late can still
    split an interval; the history is derived from all of them.
    """
    listings = Inputs(spark, tables_dir).listings()
    root = out_dir or storage_path(spark, "history", "listing_price", source=tables_dir)
    prices = f"{root}/scrapes"
    materialize(listings.select("listing_id", "scraped_at", "price").distinct(), prices, input_fingerprint(listings))
    history = validity_intervals(read_runs(spark, prices), "listing_id", "scraped_at", "price")
    return materialize(history.repartition("listing_id").sortWithinPartitions("listing_id", "valid_from"),
                       f"{root}/intervals", run_digest(complete_runs(spark, prices)))


# Reference SQL (DuckDB) stating what the state jobs return.
UPSERT_POST_VERSIONS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY crawled_at DESC) AS rn,
                  count(DISTINCT crawled_at) OVER (PARTITION BY post_id) AS versions
           FROM forum_posts)
SELECT post_id, forum_name, thread_title, username, user_type, post_content, datetime, crawled_at, versions
FROM r WHERE rn = 1"""

UPSERT_LISTING_STATE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) AS rn,
                  count(DISTINCT scraped_at) OVER (PARTITION BY listing_id) AS scrapes,
                  min(scraped_at) OVER (PARTITION BY listing_id) AS first_seen
           FROM market_listings)
SELECT listing_id, title, description, price, seller, category, seller_location, availability,
       quantity_in_stock, scraped_at, first_seen, scrapes
FROM r WHERE rn = 1"""

LISTING_PRICE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT listing_id, scraped_at, price FROM market_listings),
s AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS prev,
             lag(scraped_at) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS prev_at FROM d),
starts AS (SELECT listing_id, price, scraped_at FROM s
           WHERE prev_at IS NULL OR prev IS DISTINCT FROM price)
SELECT listing_id, price, scraped_at AS valid_from,
       lead(scraped_at) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS valid_to,
       lead(scraped_at) OVER (PARTITION BY listing_id ORDER BY scraped_at) IS NULL AS is_current
FROM starts"""
