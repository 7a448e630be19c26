"""Runs of repeated phrases against a plain version that tries every period; all texts are invented."""

import hashlib
import random

import pytest

from darkscope.llm.periodic_runs import periodic_runs, run_report


def plain_runs(words, repeats, least):
    """Longest stretches for every period, without those that a smaller period explains."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= repeats * period:
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= least)


def texts():
    draw = random.Random(5)
    few = [" ".join(draw.choice("ab") for _ in range(draw.randint(1, 80))) for _ in range(150)]
    loops = []
    for _ in range(60):
        phrase = [draw.choice("abcd") for _ in range(draw.randint(1, 9))]
        loops.append(" ".join([draw.choice("abcdef") for _ in range(draw.randint(0, 20))] + phrase * draw.randint(1, 12)
                              + phrase[:draw.randint(0, len(phrase))] + [draw.choice("abcdef") for _ in range(9)]))
    return few + loops + [None, "", " \n ", "a", "x\ty\nx\x0by\x0cx\ry x  y", "é é é é " * 5, "no no no no",
                          "spam " * 5000, "one two three " * 700 + "end", "A a " * 4]


@pytest.mark.parametrize("repeats, least", [(4, 6), (2, 2), (3, 1)])
def test_runs_match_trying_every_period(spark, repeats, least):
    rows = list(enumerate(texts()))
    result = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"), repeats, least).collect()}
    assert len(result) == len(rows)
    for i, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        expected = plain_runs(words, repeats, least) if len(words) < 3000 else [
            (0, len(words) - ("end" in words), len(set(words) - {"end"}))]
        assert [tuple(r) for r in result[i].runs] == expected, text
        dropped = {j for s, n, p in expected for j in range(s + p, s + n)}
        assert result[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)


def test_report_of_known_text(spark):
    docs = spark.createDataFrame([(1, "go " + "on and " * 5 + "stop", 0), (2, None, 0)], "doc_id long, text string, runs int")
    looping, empty = run_report(docs).orderBy("doc_id").collect()
    assert looping[1:6] == (1, 1, 10, 2, 5000)
    assert looping.runs_sha256 == hashlib.sha256(b"1,10,2\n").hexdigest()
    assert looping.collapsed_sha256 == hashlib.sha256(b"go on and stop").hexdigest()
    assert empty[1:6] == (0, None, None, None, None)
    assert empty.runs_sha256 == empty.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_documents(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
