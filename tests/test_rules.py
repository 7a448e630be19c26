"""Hand-worked cases of the column rules: text, prices, times, tagging, sentiment, risk."""

from __future__ import annotations

import datetime as dt

import pytest

from darkscope.functions.parsing import digits_and_dots_number, first_number, post_time
from darkscope.functions.text import combined_text
from darkscope.operators.risk import (printf_two_decimals, risk_columns, tone_columns, tone_explanation, tone_factors,
                                      with_risk_explanation)
from darkscope.operators.sentiment import FORUM_CUTS, MARKET_CUTS, score_text, sentiment_label
from darkscope.operators.tagging import tag_categories
from darkscope.sources.tables import Inputs, taxonomy_from_rows

TAXONOMY_ROWS = [
    {"category": c, "category_pos": i + 1, "keyword": k, "keyword_pos": j + 1}
    for i, (c, kws) in enumerate([
        ("malware", ["malware", "trojan"]), ("rat", ["rat", "remote access"]),
        ("crypter", ["crypter", "fud", "encrypt"]), ("stealer", ["stealer"]),
        ("botnet", ["botnet", "c2"]), ("exploit", ["exploit", "zero-day"]),
        ("phishing", ["phishing", "scam"])])
    for j, k in enumerate(kws)]
TAXONOMY = taxonomy_from_rows(TAXONOMY_ROWS)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr).collect()]


def test_combined_text(spark):
    df = spark.createDataFrame([("Hello", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(combined_text("a", "b")).collect()] == ["hello ", " "]


def test_first_number_price(spark):
    got = one_column(spark, ["USD 12.50", "$1,299.00", "0.005 BTC", ".5", "-5", "ask", None,
                             "10.5 USD (0.002 BTC)"], first_number("v"))
    assert got == [12.5, 1.0, 0.005, 5.0, 5.0, None, None, 10.5]


def test_digits_and_dots_price(spark):
    got = one_column(spark, ["$1,299.00", "10.5 USD (0.002 BTC)", "$5", "ask", None],
                     digits_and_dots_number("v"))
    assert got == [1299.0, None, 5.0, None, None]


def test_post_time(spark):
    got = one_column(spark, ["2020-01-02 03:04:05", " 2019-02-22T06:32:20.000Z ", "2019-01-10",
                             "not a date", "01/13/2023 20:00", "0000-00-00 00:00:00",
                             "2021-02-30 10:00:00", "", None], post_time("v"))
    assert got == [dt.datetime(2020, 1, 2, 3, 4, 5), dt.datetime(2019, 2, 22, 6, 32, 20),
                   dt.datetime(2019, 1, 10), None, None, None, None, None, None]


@pytest.mark.parametrize("text,expected", [
    ("a rat.", ["rat"]), ("remote access", ["rat"]), ("zero-day scam", ["exploit", "phishing"]),
    ("pirate", []), ("rat_x", []), ("érat", []), ("encrypted", []), ("zero day", []),
    ("remote  access", []), ("c2 botnet and a fud crypter", ["crypter", "botnet"]),
])
def test_whole_word_categories(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = tag_categories(df, "t", TAXONOMY).first()
    assert row["threat_categories"] == expected
    assert row["is_threat"] == bool(expected)


@pytest.mark.parametrize("text,expected", [
    ("good", 0.4404), ("very good", 0.4927), ("not good", -0.3412), ("", 0.0), ("plain words", 0.0),
])
def test_sentiment_hand_worked(text, expected):
    assert score_text(text, {"good": 1.9}, {"very"}, {"not"}) == expected


def test_sentiment_but_and_punctuation():
    lex = {"good": 1.9, "bad": -2.5}
    # good before "but" is halved, bad after it grows by half; two "!" add 0.584.
    s = 1.9 * 0.5 - 2.5 * 1.5 - 0.584
    assert score_text("good but bad!!", lex, set(), set()) == round(s / (s * s + 15) ** 0.5, 4)


def test_sentiment_scales(spark):
    market = one_column(spark, [0.0, 0.3, 0.7, 0.71], sentiment_label("v", MARKET_CUTS), "double")
    forum = one_column(spark, [-0.11, -0.1, 0.1, 0.11], sentiment_label("v", FORUM_CUTS), "double")
    assert market == ["negative", "neutral", "neutral", "positive"]
    assert forum == ["negative", "neutral", "neutral", "positive"]


@pytest.fixture(scope="module")
def lists(spark, small_dir):
    """The word lists as their table has them."""
    return Inputs(spark, small_dir).term_lists()


@pytest.mark.parametrize("title,description,price,score,band,factors", [
    ("FUD crypter", "bypass tool, limited offer", "$5", 29, "significant",
     ["categories", "high_risk", "medium_risk"]),
    ("Botnet stealer", "well known", "$1,299.00", 40, "significant", ["categories", "high_risk", "price"]),
    ("Trojan", "api database network", "10.5 USD (0.002 BTC)", 20, "moderate", ["categories", "technical"]),
    ("Recipe book", "plain", None, 0, "minimal", []),
])
def test_risk_score(spark, lists, title, description, price, score, band, factors):
    df = spark.createDataFrame([(title, description, price)], "title string, description string, price string")
    df = tag_categories(df.withColumn("t", combined_text("title", "description")), "t", TAXONOMY)
    cols = risk_columns("t", "price", "threat_categories", lists)
    row = df.select(*[c.alias(n) for n, c in cols.items()]).first()
    assert (row["risk_score"], row["risk_band"], row["top_factors"]) == (score, band, factors)


def test_tone_factors(spark, lists):
    df = spark.createDataFrame([("Premium tested", "support hack hidden")], "title string, description string")
    df = df.withColumn("t", combined_text("title", "description"))
    cols = tone_columns("t", lists)
    row = df.select(*[c.alias(n) for n, c in cols.items()], tone_factors(cols).alias("f")).first()
    assert [row[k] for k in ("positive", "service", "negative", "concealment", "technical")] == [2, 1, 1, 1, 0]
    assert row["content_score"] == pytest.approx(0.03)
    assert row["f"] == ["positive", "service", "negative"]


@pytest.mark.parametrize("title,description,price,explanation", [
    ("FUD crypter", "bypass tool, limited offer", "$5",
     "Risk assessment score: 29/100. This posting presents significant security threats. Key factors: "
     "Single threat category (crypter) detected with focused malicious intent; Contains 1 high-risk keywords indicating "
     "explicit malicious activities; Contains 1 medium-risk technical terms suggesting tool-based threats."),
    ("Recipe book", "plain", "0.015",
     "Risk assessment score: 5/100. This posting has minimal threat indicators. Key factors: "
     "Extremely low price ($0.01) suggests scam or mass-distribution tactics."),
    ("Recipe book", None, None, "Risk assessment score: 0/100. This posting has minimal threat indicators. "
                                "No significant risk factors identified in content analysis."),
])
def test_risk_in_sentences(spark, lists, title, description, price, explanation):
    df = spark.createDataFrame([(title, description, price)], "title string, description string, price string")
    df = tag_categories(df.withColumn("t", combined_text("title", "description")), "t", TAXONOMY)
    assert with_risk_explanation(df, "t", "price", "threat_categories", lists).first()["explanation"] == explanation


def test_tone_in_sentences(spark, lists):
    df = spark.createDataFrame([("premium tested hack", 0.8, "positive"), ("plain", 0.5, "neutral")], "t string, s double, b string")
    loud, plain = (r[0] for r in df.select(tone_explanation("s", "b", tone_columns("t", lists))).collect())
    assert loud.startswith("Positive sentiment detected (score: 0.80). This indicates optimistic")
    assert ("customers. Content analysis reveals: 2 positive marketing terms (quality/reliability focus); 1 aggressive/hostile "
            "terms indicating malicious intent. High positive sentiment") in loud
    assert "bias. Neutral sentiment may" in plain and "reveals" not in plain


def test_printf_two_decimals_matches_c(spark):
    values = [0.125, -0.125, 0.445, 0.455, 0.475, 0.005, -0.005, 0.375, 0.4404, -0.3412, 0.0, 1.0, 0.995]
    got = one_column(spark, values, printf_two_decimals("v"), "double")
    assert got == ["%.2f" % v for v in values]


def test_empty_keyword_list_is_rejected():
    with pytest.raises(ValueError):
        taxonomy_from_rows([{"category": "x", "category_pos": 1, "keyword": "", "keyword_pos": 1}])


def test_capped_sentiment_scores_the_first_texts_by_hash(spark, small_dir):
    import hashlib
    from darkscope.plans.listings import listing_sentiment_capped
    rows = listing_sentiment_capped(spark, small_dir, cap=5).collect()
    raw = spark.read.parquet(f"{small_dir}/market_listings.parquet").collect()
    texts = {((r.title or "") + " " + (r.description or "")).lower() for r in raw}
    first = sorted(texts, key=lambda t: (hashlib.md5(("42:" + t).encode()).hexdigest(), t.encode()))[:5]
    by_key = {}
    for r in raw:
        by_key[(r.listing_id, r.scraped_at)] = ((r.title or "") + " " + (r.description or "")).lower()
    scored = {by_key[(r.listing_id, r.scraped_at)] for r in rows if r.scored}
    assert scored == set(first)
    assert all(r.sentiment == 0.0 for r in rows if not r.scored)
