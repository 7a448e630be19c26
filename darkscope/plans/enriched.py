"""Lazy enriched views of the two large tables, shared by the jobs.

The views add every derived column (combined text, parsed price or time, threat categories,
threat flag, sentiment). Jobs select only what they need; column pruning then removes the
derived expressions, and the Parquet scan reads only the columns those expressions touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from darkscope.functions.parsing import first_number, post_time
from darkscope.functions.text import combined_text
from darkscope.operators.sentiment import score_sentiment, sentiment_score
from darkscope.operators.tagging import tag_categories
from darkscope.sources.tables import Inputs

POST_KEY = ["post_id", "crawled_at"]
LISTING_KEY = ["listing_id", "scraped_at"]


def sentiment_of_text(inp: Inputs, text_col: str):
    return sentiment_score(text_col, inp.lexicon(), inp.term_list("booster"),
                           inp.term_list("negation"))


def with_sentiment(inp: Inputs, df: DataFrame, text_col: str = "combined_text",
                   out: str = "sentiment") -> DataFrame:
    return score_sentiment(df, text_col, inp.lexicon(), inp.term_list("booster"),
                           inp.term_list("negation"), out)


def posts_view(inp: Inputs, posts: DataFrame | None = None, sentiment: bool = True) -> DataFrame:
    """Forum posts with ``combined_text``, ``posted_at``, ``threat_categories``, ``is_threat``
    and (optionally) ``sentiment``."""
    df = inp.posts() if posts is None else posts
    df = df.withColumn("combined_text", combined_text("thread_title", "post_content"))
    df = df.withColumn("posted_at", post_time("datetime"))
    df = tag_categories(df, "combined_text", inp.taxonomy())
    if sentiment:
        df = with_sentiment(inp, df)
    return df


def listings_view(inp: Inputs, listings: DataFrame | None = None,
                  sentiment: bool = True) -> DataFrame:
    """Market listings with ``combined_text``, ``price_usd``, ``threat_categories``,
    ``is_threat`` and (optionally) ``sentiment``."""
    df = inp.listings() if listings is None else listings
    df = df.withColumn("combined_text", combined_text("title", "description"))
    df = df.withColumn("price_usd", first_number("price"))
    df = tag_categories(df, "combined_text", inp.taxonomy())
    if sentiment:
        df = with_sentiment(inp, df)
    return df
