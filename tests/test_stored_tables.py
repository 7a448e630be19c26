"""Stored tables over several runs: new sessions, growing inputs, late rows and repeats."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from darkscope.plans import  listings, state_jobs
from darkscope.session import fresh_work_path, storage_path
from darkscope.sources import dumps
from darkscope.sources.tables import LISTING_COLUMNS, LISTINGS, POST_COLUMNS, POSTS, table_path

DAYS = [dt.datetime(2024, 1, d) for d in range(1, 6)]


@pytest.fixture()
def tables(small_dir, scratch):
    """A data folder with the small configuration tables, to which a test adds its own rows."""
    for name in ("threat_taxonomy", "term_lists", "sentiment_lexicon"):
        os.symlink(table_path(small_dir, name), table_path(scratch, name))
    return scratch


def add_listings(spark, tables, rows, mode="append"):
    names = {"listing_id": "long", "scraped_at": "timestamp_ntz"}
    schema = ", ".join(f"{c} {names.get(c, 'string')}" for c in LISTING_COLUMNS)
    full = [tuple(r.get(c) for c in LISTING_COLUMNS) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode(mode).parquet(table_path(tables, LISTINGS))


def scrape(listing_id, day, price="5", title="made-up ransomware kit"):
    return {"listing_id": listing_id, "title": title, "price": price, "scraped_at": DAYS[day]}


def test_storage_outlives_the_checkpoint_folder(spark):
    stored, passing = storage_path(spark, "t", source="/data"), fresh_work_path(spark, "t")
    given = spark.sparkContext.getCheckpointDir().rpartition("/")[0]
    spark.sparkContext.setCheckpointDir(given.removeprefix("file:"))  # as every new session does
    assert storage_path(spark, "t", source="/data/") == stored
    assert fresh_work_path(spark, "t").split("/t/")[0] != passing.split("/t/")[0]
    assert storage_path(spark, "t", source="/other") != stored


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_listing_state_and_prices_merge_new_scrapes(spark, tables, scratch, order):
    batches = [[scrape(1, 0), scrape(1, 2), scrape(2, 1)], [scrape(1, 1, "7"), scrape(1, 1, "7"), scrape(2, 3, None)]]
    state, history = os.path.join(scratch, "state"), os.path.join(scratch, "history")
    for step in order:
        add_listings(spark, tables, batches[step])
        for _ in range(2):  # a repeated run changes nothing
            rows = state_jobs.upsert_listing_state(spark, tables, state).collect()
            prices = state_jobs.listing_price_history(spark, tables, history).collect()
    assert sorted((r.listing_id, r.price, r.scraped_at, r.first_seen, r.scrapes) for r in rows) == [
        (1, "5", DAYS[2], DAYS[0], 3), (2, None, DAYS[3], DAYS[1], 2)]
    assert sorted(map(tuple, prices), key=lambda r: (r[0], r[2])) == [
        (1, "5", DAYS[0], DAYS[1], False), (1, "7", DAYS[1], DAYS[2], False), (1, "5", DAYS[2], None, True),
        (2, "5", DAYS[1], DAYS[3], False), (2, None, DAYS[3], None, True)]


def test_a_replaced_post_table_adds_its_crawls(spark, scratch):
    schema = ", ".join(f"{c} {'long' if c == 'post_id' else 'timestamp_ntz' if c == 'crawled_at' else 'string'}"
                       for c in POST_COLUMNS)
    for day, forum in ((2, "new"), (0, "old")):
        row = tuple({"post_id": 1, "forum_name": forum, "crawled_at": DAYS[day]}.get(c) for c in POST_COLUMNS)
        spark.createDataFrame([row], schema).write.mode("overwrite").parquet(table_path(scratch, POSTS))
        got = state_jobs.upsert_post_versions(spark, scratch, os.path.join(scratch, "state")).collect()
    assert [(r.post_id, r.forum_name, r.versions) for r in got] == [(1, "new", 2)]


def test_alert_table_holds_every_threat_row_once(spark, tables, scratch):
    out = os.path.join(scratch, "alerts")
    add_listings(spark, tables, [scrape(1, 0), scrape(2, 0), scrape(2, 0), scrape(3, 0, title="a plain book")])
    listings.listing_alert_feed(spark, tables, out)
    add_listings(spark, tables, [scrape(1, 1), scrape(2, 0)])
    for _ in range(2):
        feed = listings.listing_alert_feed(spark, tables, out).collect()
    stored = listings.listing_alerts(spark, tables, out).read_all().collect()
    key = lambda r: (r.listing_id, r.scraped_at)
    assert sorted(map(key, stored)) == sorted(map(key, feed)) == [
        (1, DAYS[0]), (1, DAYS[1]), (2, DAYS[0]), (2, DAYS[0]), (2, DAYS[0])]


def test_alerts_of_a_replaced_table_are_not_given_again(spark, tables, scratch):
    out = os.path.join(scratch, "alerts")
    add_listings(spark, tables, [scrape(1, 0), scrape(2, 0)])
    listings.listing_alert_feed(spark, tables, out)
    add_listings(spark, tables, [scrape(2, 0), scrape(3, 1)], "overwrite")
    assert len(listings.listing_alert_feed(spark, tables, out).collect()) == 2
    stored = listings.listing_alerts(spark, tables, out).read_all().collect()
    assert sorted((r.listing_id, r.scraped_at) for r in stored) == [(1, DAYS[0]), (2, DAYS[0]), (3, DAYS[1])]


def add_posts(spark, tables, rows):
    kinds = {"post_id": "long", "crawled_at": "timestamp_ntz"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in POST_COLUMNS)
    spark.createDataFrame([tuple({"crawled_at": DAYS[0], **r}.get(c) for c in POST_COLUMNS) for r in rows], schema) \
        .write.mode("append").parquet(table_path(tables, POSTS))


def test_trending_threats_of_an_empty_table(spark, tables):
    add_listings(spark, tables, [])
    assert {(r.listings, r.pct) for r in listings.trending_threats(spark, tables).collect()} == {(0, 0.0)}


def test_dump_lines_keep_what_they_hold(spark):
    # Made-up export lines with deliberately odd line ends, quotes and lengths.
    lines = [",".join(dumps.DUMP_HEADER) + "\r", "one\rtwo,t,u,v,c,2020-01-01\r\r", "", "\r",
             'f,"a ""b"", c', 'd\r', 'e",u,NULL,,x', "short,row", "1,2,3,4,5,6,7", "f,t,u,v," + "x" * 140_000 + ",d"]
    df = spark.createDataFrame([(1, i, bytearray(t, "latin-1")) for i, t in enumerate(lines, 1)],
                               "dump_id long, line_no int, line binary")
    records, states = dumps.parsed_records(df, block_size=3)
    got = {r.first_line_no: tuple(r)[2:] for r in dumps.post_rows(records).collect()}
    assert got == {2: ("one\rtwo", "t", "u", "v", "c", "2020-01-01\r"),
                   5: ("f", 'a "b", c\nd\ne', "u", None, None, "x"),
                   8: ("short", "row", None, None, None, None),
                   10: ("f", "t", "u", "v", "x" * 140_000, "d")}
    assert [(r.line_no, r.raw_text) for r in dumps.quarantined_rows(records).collect()] == [(9, "1,2,3,4,5,6,7")]
    quality = dumps.dump_quality(records, states).first().asDict()
    assert quality == {"dump_id": 1, "lines": 10, "records": 4, "quarantined": 1, "padded": 1, "blank_lines": 2,
                       "null_fields": 2}


def test_lines_after_an_unclosed_quote_are_rejected_one_by_one(spark):
    # made-up export whose line 5 opens a quote that nothing closes
    lines = [",".join(dumps.DUMP_HEADER), 'f,t,u,v,"two', 'lines",d', "f,t,u,v,w,d", 'f,t,u,v,"open,d', "f,t,u,v,w,d", "", "g,t,u,v,w,d"]
    df = spark.createDataFrame([(k, i + 1, text.encode()) for k, n in ((1, 8), (2, 4)) for i, text in enumerate(lines[:n])],
                               "dump_id long, line_no long, line binary")
    records, states = dumps.parsed_records(df, block_size=2)
    assert sorted((r.dump_id, r.first_line_no, r.post_content) for r in dumps.post_rows(records).collect()) == [
        (1, 2, "two\nlines"), (1, 4, "w"), (2, 2, "two\nlines"), (2, 4, "w")]
    assert sorted((r.dump_id, r.line_no, r.raw_text, r.n_fields) for r in dumps.quarantined_rows(records).collect()) == [
        (1, i + 1, lines[i], None) for i in range(4, 8)]
    quality = {r.dump_id: (r.lines, r.records, r.quarantined, r.blank_lines) for r in dumps.dump_quality(records, states).collect()}
    assert quality == {1: (8, 2, 0, 0), 2: (4, 2, 0, 0)}
    assert dumps.header_problems(records).count() == 0
