"""Order statistics and samples against sorted Python lists; all values are made up."""

from __future__ import annotations

import hashlib
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from darkscope.operators import order_statistics as stats
from darkscope.operators.sampling import first_rows


@pytest.fixture(params=[4096, 3])
def gathered(request, monkeypatch):
    """Short ranges are gathered as usual, or hardly at all, so that narrowing does the work."""
    monkeypatch.setattr(stats, "GATHERED", request.param)


def groups():
    draw = random.Random(4)
    return {"all different": [draw.lognormvariate(2, 3) for _ in range(6001)],
            "two values": [1.0] * 2500 + [2.0] * 2500, "one value": [7.0] * 5000,
            "outlier": [float(i % 3) for i in range(4999)] + [1e300], "pair": [1.0, 4.0], None: [3.0]}


@pytest.mark.parametrize("q", [0.5, 0.95, 0.0, 1.0])
def test_quantiles_match_sorting(spark, gathered, q):
    rows = [(g, v) for g, values in groups().items() for v in values] + [("pair", None), ("empty", None)]
    random.Random(1).shuffle(rows)
    found = stats.exact_quantile(spark.createDataFrame(rows, "g string, v double"), "v", q, F.col("g"))
    assert found.keys() == groups().keys()
    for g, values in groups().items():
        assert found[g] == (len(values), pytest.approx(float(np.quantile(values, q)), rel=1e-12)), g


def test_median_of_all_rows(spark, gathered):
    values = [float(v) for v in random.Random(2).sample(range(100_000), 9000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert stats.exact_quantile(rows, "v", 0.5) == {None: (9000, statistics.median(values))}
    assert stats.exact_quantile(rows.where("v < 0"), "v", 0.5) == {}


@pytest.mark.parametrize("n", [0, 1, 700, 4000, 9000])
def test_first_rows_by_digest(spark, gathered, n):
    rows = [(i % 5000, i // 5000) for i in range(6000)]  # the first thousand digests occur twice
    table = spark.createDataFrame(rows, "k int, copy int").withColumn("digest", F.md5(F.col("k").cast("string")))
    expected = sorted((hashlib.md5(str(k).encode()).hexdigest(), copy, k) for k, copy in rows)[:n]
    found = first_rows(table, "digest", n, [F.col("copy")]).collect()
    assert sorted((r.digest, r.copy, r.k) for r in found) == expected
