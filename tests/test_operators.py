"""Operator cases on small tables built by the tests, and properties of whole-table jobs."""

from __future__ import annotations

import math
import os
import random
import shutil
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from darkscope.operators import graph as G
from darkscope.operators import reports as R
from darkscope.operators.state import CurrentStateTable, validity_intervals
from darkscope.plans.classifier import LISTINGS, Model, report_from_cells, train_listing_threat_classifier
from darkscope.sources.tables import taxonomy_from_rows


def test_graph_collapse_self_loop_and_density(spark):
    pairs = spark.createDataFrame([("a", "b", 3), ("b", "a", 2), ("a", "a", 1)], "s string, d string, weight long")
    collapsed = {(r.node_a, r.node_b): r.weight for r in G.collapse_undirected(pairs, "s", "d").collect()}
    assert collapsed == {("a", "b"): 2, ("a", "a"): 1}
    rows = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "a"), ("a", "b")], "s string, d string")
    edges = G.undirected_edges(rows, "s", "d")
    deg = {r.node: (r.degree, r.neighbours) for r in G.node_degrees(edges).collect()}
    assert deg == {"a": (3, 2), "b": (1, 1)}
    summary = G.graph_summary(edges).first()
    assert (summary.nodes, summary.edges, summary.density) == (2, 2, 2.0)


def test_connected_components(spark):
    rows = spark.createDataFrame([("u1", "f1"), ("u2", "f1"), ("u3", "f2"), ("u4", "u4")], "s string, d string")
    comp = {r.node: (r.component, r.size) for r in G.connected_components(G.undirected_edges(rows, "s", "d")).collect()}
    assert comp == {"u1": ("f1", 3), "u2": ("f1", 3), "f1": ("f1", 3), "u3": ("f2", 2), "f2": ("f2", 2),
                    "u4": ("u4", 1)}


def test_monthly_counts_fill_empty_months(spark):
    import datetime as dt
    tax = taxonomy_from_rows([{"category": "malware", "category_pos": 1, "keyword": "malware", "keyword_pos": 1}])
    df = spark.createDataFrame([(dt.datetime(2020, 1, 5), ["malware"]), (dt.datetime(2020, 3, 9), ["malware"])],
                               "ts timestamp_ntz, cats array<string>")
    out = sorted((r.month_end.isoformat(), r.posts) for r in R.monthly_category_counts(df, "ts", "cats", tax).collect())
    assert out == [("2020-01-31", 1), ("2020-02-29", 0), ("2020-03-31", 1)]


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "p double")
    out = {r.bin: r.listings for r in R.equal_width_histogram(df, "p", 50, 1.0, 10.0, "listings").collect()}
    assert len(out) == 50 and out[1] == 1 and out[50] == 1 and sum(out.values()) == 4


def test_classification_report_by_hand(spark):
    cells = spark.createDataFrame([(True, True, 6), (True, False, 2), (False, True, 3), (False, False, 9)],
                                  "actual boolean, predicted boolean, rows long")
    report = {r.label: tuple(r)[1:] for r in report_from_cells(cells).collect()}
    assert report["true"] == pytest.approx((6 / 9, 6 / 8, 12 / 17, 8))
    assert report["false"] == pytest.approx((9 / 11, 9 / 12, 18 / 23, 12))
    assert report["accuracy"] == pytest.approx((0.75, 0.75, 0.75, 20))
    assert report["macro avg"] == pytest.approx(((6 / 9 + 9 / 11) / 2, 0.75, (12 / 17 + 18 / 23) / 2, 20))
    assert report["weighted avg"] == pytest.approx(
        ((8 * 6 / 9 + 12 * 9 / 11) / 20, 0.75, (8 * 12 / 17 + 12 * 18 / 23) / 20, 20))


def test_listing_classifier_beats_the_commonest_label(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    result = train_listing_threat_classifier(spark, tables, out := tempfile.mkdtemp() + "/model").collect()
    labels = Model(spark, tables, LISTINGS).split().groupBy("is_threat").count().collect()
    assert Counter(r.actual for r in result) == {r["is_threat"]: -(-r["count"] // 5) for r in labels}
    right = sum(r.actual == r.predicted for r in result)
    cells = {(r.actual, r.predicted): r.rows for r in spark.read.parquet(f"{out}/confusion_matrix").collect()}
    assert cells[True, True] + cells[False, False] == right
    assert right > max(Counter(r.actual for r in result).values())
    assert spark.read.parquet(f"{out}/top_terms").count() == 20



def test_current_state_is_order_and_replay_independent(spark, scratch):
    import datetime as dt
    t = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    rows = [(1, "a", t[0]), (1, None, t[2]), (1, "b", t[1]), (2, "x", t[3]), (2, "x", t[3])]
    schema = "listing_id long, price string, scraped_at timestamp_ntz"
    whole = CurrentStateTable(spark, os.path.join(scratch, "whole"), "listing_id", "scraped_at", "scrapes", "first_seen")
    whole.merge(spark.createDataFrame(rows, schema), 0)
    parts = CurrentStateTable(spark, os.path.join(scratch, "parts"), "listing_id", "scraped_at", "scrapes", "first_seen")
    for i, chunk in enumerate([rows[3:], rows[:2], rows[2:3]]):
        parts.merge(spark.createDataFrame(chunk, schema), i)
    parts.merge(spark.createDataFrame(rows[3:], schema), 1)   # a replayed batch id is skipped
    def state(t_):
        return sorted(tuple(r) for r in t_.read().select("listing_id", "price", "scraped_at", "first_seen", "scrapes").collect())
    assert state(whole) == state(parts)
    assert state(whole)[0] == (1, None, t[2], t[0], 3)


def test_validity_intervals(spark):
    import datetime as dt
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [(1, "5", t[0]), (1, "5", t[1]), (1, None, t[2]), (1, None, t[3]), (1, "6", t[4]), (1, "6", t[4])]
    df = spark.createDataFrame(rows, "listing_id long, price string, scraped_at timestamp_ntz")
    out = sorted((tuple(r) for r in validity_intervals(df, "listing_id", "scraped_at", "price").collect()),
                 key=lambda r: r[2])
    assert out == [(1, "5", t[0], t[2], False), (1, None, t[2], t[4], False), (1, "6", t[4], None, True)]


def test_split_is_exact_and_complete(spark, small_dir):
    from darkscope.plans.classifier import Model
    split = Model(spark, small_dir).split()
    counts = {(r.is_threat, r.is_test): r.n for r in split.groupBy("is_threat", "is_test").agg(F.count("*").alias("n")).collect()}
    for label in (False, True):
        n_c = counts.get((label, True), 0) + counts.get((label, False), 0)
        assert counts.get((label, True), 0) == math.ceil(n_c / 5)
    assert split.count() == spark.read.parquet(os.path.join(small_dir, "forum_posts.parquet")).count()


def test_the_split_is_ranked_once(spark, small_dir):
    split = Model(spark, small_dir).split()
    assert "Window" not in split._jdf.queryExecution().optimizedPlan().toString()


def test_the_split_reads_no_text_again(spark, small_dir, monkeypatch):
    from darkscope.plans import classifier
    read, split = [], classifier.split_by_rank

    def watched(rows, *args):
        read.extend(rows.inputFiles())
        return split(rows, *args)

    monkeypatch.setattr(classifier, "split_by_rank", watched)
    Model(spark, small_dir).split()
    assert read and not any("forum_posts" in path for path in read)


def test_confusion_cells_sum_to_test_rows(spark, small_dir):
    from darkscope.plans.classifier import Model, confusion_cells
    model = Model(spark, small_dir)
    cells = confusion_cells(model.predictions()).collect()
    assert len(cells) == 4
    assert sum(r.rows for r in cells) == model.split().where("is_test").count()


def test_a_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(210)], "node_a long, node_b long")
    rows = G.connected_components(chain).select("component", "size").distinct().collect()
    assert [tuple(r) for r in rows] == [(0, 211)]
