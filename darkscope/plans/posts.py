"""Forum-post jobs: parsing, tagging, sentiment, profiles, distributions and trends."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkscope.functions.text import combined_text, conditional_list, md5_order_key
from darkscope.operators import reports as R
from darkscope.operators.export import export_csv
from darkscope.operators.sampling import first_rows
from darkscope.operators.sentiment import FORUM_CUTS, sentiment_band_filter, sentiment_label
from darkscope.operators.state import set_aside
from darkscope.operators.tagging import category_keyword_rows, risk_level
from darkscope.plans.enriched import POST_KEY, posts_view
from darkscope.session import storage_path
from darkscope.sources.tables import POST_COLUMNS, Inputs
from darkscope.plans.reference_sql import POSTED_AT, POSTS_TEXT, ROW_CATS, SENTIMENT, TAGS, with_ctes


def _view(spark: SparkSession, tables_dir: str, sentiment: bool = False):
    inp = Inputs(spark, tables_dir)
    return inp, posts_view(inp, sentiment=sentiment)


def parse_post_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posting-time text next to the parsed wall-clock timestamp (null when unparseable)."""
    _, v = _view(spark, tables_dir)
    return v.select(*POST_KEY, "datetime", "posted_at")


def tag_post_threats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post row and matching threat category, with the keywords that matched."""
    inp = Inputs(spark, tables_dir)
    df = inp.posts().withColumn("combined_text", combined_text("thread_title", "post_content"))
    return category_keyword_rows(df, "combined_text", inp.taxonomy(), POST_KEY)


def score_post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound lexicon-and-rule sentiment of every post row."""
    _, v = _view(spark, tables_dir, sentiment=True)
    return v.select(*POST_KEY, "sentiment")


def post_sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment and its label on the forum scale (cuts -0.1 and 0.1)."""
    _, v = _view(spark, tables_dir, sentiment=True)
    return v.select(*POST_KEY, "sentiment", sentiment_label("sentiment", FORUM_CUTS).alias("label"))


def threat_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per threat label, and whether the classifier has enough data."""
    _, v = _view(spark, tables_dir)
    counts = v.groupBy("is_threat").agg(F.count("*").alias("rows"))
    # Windows over the (at most two-row) aggregate give the totals without another scan.
    w = F.sum("rows").over(_all())
    threats = F.sum(F.when(F.col("is_threat"), F.col("rows")).otherwise(0)).over(_all())
    return counts.select("is_threat", "rows", (F.col("rows") / w).alias("share"),
                         ((w > 10) & (threats > 0)).alias("trainable"))


def _all():
    return Window.partitionBy()


def forum_threat_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forum: posts, threat posts, threat share and the most frequent threat category."""
    inp, v = _view(spark, tables_dir)
    tax = inp.taxonomy()
    aggs = [F.count_if(R.has_category("threat_categories", name)).alias(f"_n{i}")
            for i, (name, _, _) in enumerate(tax.categories)]
    per = (v.where(F.col("forum_name").isNotNull()).groupBy("forum_name")
           .agg(F.count("*").alias("posts"), F.count_if("is_threat").alias("threat_posts"), *aggs))
    best = F.greatest(*[F.struct(F.col(f"_n{i}").alias("n"), F.lit(-pos).alias("p"),
                                 F.lit(name).alias("c"))
                        for i, (name, pos, _) in enumerate(tax.categories)])
    return per.select("forum_name", "posts", "threat_posts",
                      (F.col("threat_posts") / F.col("posts")).alias("share"),
                      F.when(F.col("threat_posts") > 0, best["c"]).alias("top_category"))


def _category_flags(tax, categories: str = "threat_categories"):
    return [F.bool_or(R.has_category(categories, name)).alias(f"_h{i}")
            for i, (name, _, _) in enumerate(tax.categories)]


def _flags_to_list(tax):
    return conditional_list([(F.col(f"_h{i}"), F.lit(name))
                             for i, (name, _, _) in enumerate(tax.categories)])


def user_threat_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: posts, threat posts, forums used, first and last posting time, categories."""
    inp, v = _view(spark, tables_dir)
    tax = inp.taxonomy()
    per = (v.where(F.col("username").isNotNull()).groupBy("username")
           .agg(F.count("*").alias("posts"), F.count_if("is_threat").alias("threat_posts"),
                F.count_distinct("forum_name").alias("forums"),
                F.min("posted_at").alias("first_posted"), F.max("posted_at").alias("last_posted"),
                *_category_flags(tax)))
    return per.select("username", "posts", "threat_posts", "forums", "first_posted",
                      "last_posted", _flags_to_list(tax).alias("categories"))


def category_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per threat category: tagged posts, their mean sentiment and their negative share."""
    inp, v = _view(spark, tables_dir, sentiment=True)
    tax = inp.taxonomy()
    neg = F.col("sentiment") < FORUM_CUTS[0]
    aggs = []
    for i, (name, _, _) in enumerate(tax.categories):
        h = R.has_category("threat_categories", name)
        aggs += [F.count_if(h).alias(f"_c{i}_posts"),
                 F.avg(F.when(h, F.col("sentiment"))).alias(f"_c{i}_mean_sentiment"),
                 F.count_if(h & neg).alias(f"_c{i}_neg")]
    out = R.category_stack(v.agg(*aggs), [], tax, ["posts", "mean_sentiment", "neg"])
    return (out.where(F.col("posts") > 0)
            .select("category", "posts", "mean_sentiment",
                    (F.col("neg") / F.col("posts")).alias("negative_share")))


def monthly_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: posts, mean sentiment and counts per forum-scale label."""
    _, v = _view(spark, tables_dir, sentiment=True)
    label = sentiment_label("sentiment", FORUM_CUTS)
    return (v.where(F.col("posted_at").isNotNull())
            .groupBy(R.month_end("posted_at").alias("month_end"))
            .agg(F.count("*").alias("posts"), F.avg("sentiment").alias("mean_sentiment"),
                 F.count_if(label == "positive").alias("positive"),
                 F.count_if(label == "neutral").alias("neutral"),
                 F.count_if(label == "negative").alias("negative")))


def monthly_threat_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threat posts per month and category, empty months in range filled with 0."""
    inp, v = _view(spark, tables_dir)
    threats = v.where(F.col("is_threat") & F.col("posted_at").isNotNull())
    out = R.monthly_category_counts(threats, "posted_at", "threat_categories", inp.taxonomy())
    return out.select("month_end", "category", "posts")


def threat_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of each category's monthly threat posts and next month's value."""
    inp, v = _view(spark, tables_dir)
    threats = v.where(F.col("is_threat") & F.col("posted_at").isNotNull())
    series = R.monthly_category_counts(threats, "posted_at", "threat_categories", inp.taxonomy())
    first = F.min("month_end").over(_all())
    # The series has one row per month and category, so this window is over a small table.
    series = series.withColumn("x", F.months_between(F.trunc("month_end", "month"),
                                                      F.trunc(first, "month")).cast("int"))
    return R.linear_trend(series, "category", "x", "posts")


def posts_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, distinct users and distinct forums."""
    posts = Inputs(spark, tables_dir).posts()
    return posts.agg(F.count("*").alias("posts"), F.count_distinct("username").alias("users"),
                     F.count_distinct("forum_name").alias("forums"))


def post_threat_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts tagged with each taxonomy category, zeros kept."""
    inp, v = _view(spark, tables_dir)
    return R.category_counts(v, "threat_categories", inp.taxonomy(), "posts") \
        .select("category", "category_pos", "posts")


def daily_post_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per calendar day of the parsed posting time; no gap filling."""
    _, v = _view(spark, tables_dir)
    return (v.where(F.col("posted_at").isNotNull()).groupBy(F.to_date("posted_at").alias("day"))
            .agg(F.count("*").alias("posts")))


def post_sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and share per forum-scale sentiment label."""
    _, v = _view(spark, tables_dir, sentiment=True)
    return R.label_distribution(v, sentiment_label("sentiment", FORUM_CUTS), "posts")


def user_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and share per user-type spelling, over posts with a user type."""
    posts = Inputs(spark, tables_dir).posts().where(F.col("user_type").isNotNull())
    counts = posts.groupBy("user_type").agg(F.count("*").alias("posts"))
    return R.with_share(counts, "posts").select("user_type", "posts", "share")


def top_forums(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k forums with the most posts."""
    return R.top_counts(Inputs(spark, tables_dir).posts(), "forum_name", k, "posts")


def filter_posts_by_sentiment_band(spark: SparkSession, tables_dir: str,
                                   band: str = "negative") -> DataFrame:
    """Threat posts whose sentiment lies in a 0.3/0.7 search band."""
    _, v = _view(spark, tables_dir, sentiment=True)
    return (v.where(F.col("is_threat") & sentiment_band_filter("sentiment", band))
            .select(*POST_KEY, "forum_name", "sentiment"))


def filter_posts_by_categories_and_time(
        spark: SparkSession, tables_dir: str, categories=("ransomware", "stealer"),
        start: dt.datetime = dt.datetime(2023, 1, 1), end: dt.datetime = dt.datetime(2024, 1, 1),
) -> DataFrame:
    """Threat posts tagged with any selected category and posted in ``[start, end)``."""
    _, v = _view(spark, tables_dir)
    selected = list(categories)
    cats = F.col("threat_categories")
    matched = F.filter(cats, lambda c: c.isin(selected)) if selected else cats
    ts = F.col("posted_at")
    return (v.where(F.col("is_threat")).withColumn("matched", matched)
            .where((F.size("matched") > 0) & (ts >= F.lit(start).cast("timestamp_ntz"))
                   & (ts < F.lit(end).cast("timestamp_ntz")))
            .select(*POST_KEY, "posted_at", "matched"))


POST_DISPLAY = ("forum_name", "thread_title", "username", "user_type", "post_content", "datetime", "sentiment")


def search_threat_posts(
        spark: SparkSession, tables_dir: str, categories=("ransomware", "stealer"), band: str = "negative",
        start: dt.datetime | None = dt.datetime(2023, 1, 1), end: dt.datetime | None = dt.datetime(2024, 1, 1),
        columns=POST_DISPLAY, out_dir: str | None = None) -> DataFrame:
    """Threat posts in any selected category (none selected: all), in a sentiment band and posted in ``[start, end)``.

    Without either bound, posts of unknown time match as well. Every match is exported with all columns
    as CSV to a new folder, and their number is logged. ``columns`` chooses what is returned besides the
    key; an empty choice returns everything.
    """
    _, v = _view(spark, tables_dir, sentiment=True)
    cond = F.col("is_threat") & sentiment_band_filter("sentiment", band)
    if categories:
        cond = cond & F.arrays_overlap("threat_categories", F.lit(list(categories)))
    if start is not None:
        cond = cond & (F.col("posted_at") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("posted_at") < F.lit(end).cast("timestamp_ntz"))
    hits = set_aside(v.where(cond).select(
        *POST_COLUMNS, "posted_at", F.col("threat_categories").alias("categories"), "sentiment"), "post_search")
    export_csv(hits, out_dir or storage_path(spark, "exports", "post_search", uuid.uuid4().hex))
    return hits.select(*POST_KEY, *[c for c in columns or hits.columns if c not in POST_KEY])


def seeded_post_sample(spark: SparkSession, tables_dir: str, n: int = 10000,
                       seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` post rows, chosen by a seeded hash order that does not depend
    on partitioning."""
    posts = Inputs(spark, tables_dir).posts()
    key = md5_order_key(F.lit(f"{seed}:"), F.col("post_id").cast("string"), F.lit(":"),
                        F.date_format("crawled_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    rest = [c for c in POST_COLUMNS if c not in ("post_id", "crawled_at")]
    return first_rows(posts.withColumn("_k", key), "_k", n, [F.col(c).asc_nulls_first() for c in rest]).select(*POST_COLUMNS)


def category_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts in which each unordered pair of distinct threat categories is detected together."""
    _, v = _view(spark, tables_dir)
    cats = F.col("threat_categories")
    n = F.size(cats)
    pairs = F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                                  lambda i: F.transform(F.slice(cats, i + 1, F.greatest(n - i, F.lit(1))),
                                                        lambda b: F.struct(F.element_at(cats, i).alias("a"),
                                                                           b.alias("b")))))
    return (v.where(n >= 2).select(F.explode(pairs).alias("p"))
            .where(F.col("p.a") != F.col("p.b"))
            .groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
            .agg(F.count("*").alias("posts")))


def approx_forum_user_counts(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per forum: a HyperLogLog++ estimate of distinct users and the exact post count."""
    posts = Inputs(spark, tables_dir).posts().where(F.col("forum_name").isNotNull())
    return posts.groupBy("forum_name").agg(
        F.approx_count_distinct("username", rsd).alias("users_estimate"),
        F.count("*").alias("posts"))


def post_threat_alert_rows(df: DataFrame) -> DataFrame:
    """Alert records of threat post rows: categories and risk level (HIGH from two)."""
    return (df.where(F.col("is_threat"))
            .select(*POST_KEY, "forum_name", "username",
                    F.col("threat_categories").alias("categories"),
                    risk_level("threat_categories", "MEDIUM").alias("risk_level")))



# Reference SQL (DuckDB) stating what the jobs above return.

POSTS_OVERVIEW_SQL = """
SELECT count(*) AS posts, count(DISTINCT username) AS users, count(DISTINCT forum_name) AS forums
FROM forum_posts"""

TOP_FORUMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY posts DESC, forum_name) AS INT) AS rank, forum_name, posts
FROM (SELECT forum_name, count(*) AS posts FROM forum_posts
      WHERE forum_name IS NOT NULL GROUP BY forum_name)
ORDER BY posts DESC, forum_name LIMIT 10"""

USER_TYPE_DISTRIBUTION_SQL = """
SELECT user_type, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share
FROM forum_posts WHERE user_type IS NOT NULL GROUP BY user_type"""

PARSE_POST_TIME_SQL = "SELECT post_id, crawled_at, datetime, " + POSTED_AT + " AS posted_at FROM forum_posts"

DAILY_POST_ACTIVITY_SQL = """
SELECT CAST(posted_at AS DATE) AS day, count(*) AS posts
FROM (SELECT """ + POSTED_AT + """ AS posted_at FROM forum_posts)
WHERE posted_at IS NOT NULL GROUP BY 1"""

TAG_POST_THREATS_SQL = with_ctes(POSTS_TEXT, TAGS) + """
SELECT p.post_id, p.crawled_at, kw.category, list(kw.keyword ORDER BY kw.keyword_pos) AS matched_keywords
FROM p JOIN kw ON contains(p._marked, kw._mk)
GROUP BY p._rid, p.post_id, p.crawled_at, kw.category"""

POST_THREAT_CATEGORY_COUNTS_SQL = with_ctes(POSTS_TEXT, TAGS) + """
SELECT k.category, k.category_pos, count(t._rid) AS posts
FROM (SELECT DISTINCT category, category_pos FROM threat_taxonomy) k
LEFT JOIN tags t ON t.category = k.category
GROUP BY k.category, k.category_pos"""

THREAT_CLASS_BALANCE_SQL = with_ctes(POSTS_TEXT, TAGS, ROW_CATS) + """
, g AS (SELECT len(categories) > 0 AS is_threat, count(*) AS rows FROM cats GROUP BY 1)
SELECT is_threat, rows, rows / sum(rows) OVER () AS share,
       (sum(rows) OVER () > 10 AND sum(CASE WHEN is_threat THEN rows ELSE 0 END) OVER () > 0) AS trainable
FROM g"""

FORUM_THREAT_SHARE_SQL = with_ctes(POSTS_TEXT, TAGS, ROW_CATS) + """
, fr AS (SELECT p.forum_name, count(*) AS posts, count(*) FILTER (WHERE len(c.categories) > 0) AS threat_posts
         FROM p JOIN cats c ON c._rid = p._rid WHERE p.forum_name IS NOT NULL GROUP BY 1),
fc AS (SELECT p.forum_name, t.category, row_number() OVER (
         PARTITION BY p.forum_name ORDER BY count(*) DESC, min(t.category_pos)) AS rn
       FROM p JOIN tags t ON t._rid = p._rid WHERE p.forum_name IS NOT NULL GROUP BY 1, 2)
SELECT fr.forum_name, posts, threat_posts, threat_posts / posts AS share,
       CASE WHEN threat_posts > 0 THEN fc.category END AS top_category
FROM fr LEFT JOIN fc ON fc.forum_name = fr.forum_name AND fc.rn = 1"""

USER_THREAT_PROFILE_SQL = with_ctes(POSTS_TEXT, TAGS, ROW_CATS) + """
, u AS (SELECT p.username, count(*) AS posts, count(*) FILTER (WHERE len(c.categories) > 0) AS threat_posts,
               count(DISTINCT p.forum_name) AS forums,
               min(""" + POSTED_AT.replace("datetime", "p.datetime") + """) AS first_posted,
               max(""" + POSTED_AT.replace("datetime", "p.datetime") + """) AS last_posted
        FROM p JOIN cats c ON c._rid = p._rid WHERE p.username IS NOT NULL GROUP BY 1),
uc AS (SELECT username, list(category ORDER BY category_pos) AS categories
       FROM (SELECT DISTINCT p.username, t.category, t.category_pos FROM p JOIN tags t ON t._rid = p._rid
             WHERE p.username IS NOT NULL) GROUP BY 1)
SELECT u.username, posts, threat_posts, forums, first_posted, last_posted,
       coalesce(uc.categories, []) AS categories
FROM u LEFT JOIN uc ON uc.username = u.username"""

MONTHLY_THREAT_TREND_SQL = with_ctes(POSTS_TEXT, TAGS) + """
, th AS (SELECT t.category, last_day(x.pt) AS month_end
         FROM tags t JOIN (SELECT _rid, """ + POSTED_AT + """ AS pt FROM p) x ON x._rid = t._rid
         WHERE x.pt IS NOT NULL),
bounds AS (SELECT min(month_end) AS lo, max(month_end) AS hi FROM th),
months AS (SELECT last_day(CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                                                       CAST(date_trunc('month', hi) AS TIMESTAMP),
                                                       INTERVAL 1 MONTH)) AS DATE)) AS month_end
           FROM bounds WHERE lo IS NOT NULL),
counts AS (SELECT month_end, category, count(*) AS posts FROM th GROUP BY 1, 2)
SELECT m.month_end, k.category, coalesce(c.posts, 0) AS posts
FROM months m CROSS JOIN (SELECT DISTINCT category FROM threat_taxonomy) k
LEFT JOIN counts c ON c.month_end = m.month_end AND c.category = k.category"""

THREAT_TREND_FORECAST_SQL = "WITH series AS (" + MONTHLY_THREAT_TREND_SQL + """
), x AS (SELECT category, posts,
                datediff('month', min(month_end) OVER (), month_end) AS xi FROM series),
f AS (SELECT category, count(*) AS months, regr_slope(posts, xi) AS s, regr_intercept(posts, xi) AS i,
             any_value(posts) AS y FROM x GROUP BY category)
SELECT category, months,
       CASE WHEN months < 2 THEN 0.0 ELSE coalesce(s, 0.0) END AS slope,
       CASE WHEN months < 2 THEN y ELSE i END AS intercept,
       CASE WHEN months < 2 THEN y ELSE i + coalesce(s, 0.0) * months END AS next_month
FROM f"""

CATEGORY_COOCCURRENCE_SQL = with_ctes(POSTS_TEXT, TAGS) + """
SELECT a.category AS category_a, b.category AS category_b, count(*) AS posts
FROM tags a JOIN tags b ON a._rid = b._rid AND a.category_pos < b.category_pos
GROUP BY 1, 2"""

FILTER_POSTS_BY_CATEGORIES_AND_TIME_SQL = with_ctes(POSTS_TEXT, TAGS) + """
, sel AS (SELECT _rid, list(category ORDER BY category_pos) AS matched FROM tags
          WHERE category IN ('ransomware', 'stealer') GROUP BY _rid),
pt AS (SELECT _rid, post_id, crawled_at, """ + POSTED_AT + """ AS posted_at FROM p)
SELECT pt.post_id, pt.crawled_at, pt.posted_at, sel.matched
FROM pt JOIN sel ON sel._rid = pt._rid
WHERE pt.posted_at >= TIMESTAMP '2023-01-01 00:00:00' AND pt.posted_at < TIMESTAMP '2024-01-01 00:00:00'"""

SEARCH_THREAT_POSTS_SQL = with_ctes(POSTS_TEXT, TAGS, SENTIMENT) + """
SELECT p.post_id, p.crawled_at, p.forum_name, p.thread_title, p.username, p.user_type, p.post_content, p.datetime, sent.sentiment
FROM p JOIN sent ON sent._rid = p._rid
WHERE p._rid IN (SELECT _rid FROM tags WHERE category IN ('ransomware', 'stealer')) AND sent.sentiment < 0.3
  AND """ + POSTED_AT.replace("datetime", "p.datetime") + """ >= TIMESTAMP '2023-01-01 00:00:00'
  AND """ + POSTED_AT.replace("datetime", "p.datetime") + """ < TIMESTAMP '2024-01-01 00:00:00'"""

SEEDED_POST_SAMPLE_SQL = """
SELECT post_id, forum_name, thread_title, username, user_type, post_content, datetime, crawled_at
FROM forum_posts
ORDER BY md5('42:' || CAST(post_id AS VARCHAR) || ':' || strftime(crawled_at, '%Y-%m-%d %H:%M:%S.%f')),
         forum_name NULLS FIRST, thread_title NULLS FIRST, username NULLS FIRST, user_type NULLS FIRST,
         post_content NULLS FIRST, datetime NULLS FIRST
LIMIT 10000"""

SCORE_POST_SENTIMENT_SQL = with_ctes(POSTS_TEXT, SENTIMENT) + """
SELECT p.post_id, p.crawled_at, sent.sentiment FROM p JOIN sent ON sent._rid = p._rid"""

_FORUM_LABEL = "CASE WHEN sentiment > 0.1 THEN 'positive' WHEN sentiment < -0.1 THEN 'negative' ELSE 'neutral' END"

POST_SENTIMENT_LABELS_SQL = with_ctes(POSTS_TEXT, SENTIMENT) + """
SELECT p.post_id, p.crawled_at, sent.sentiment, """ + _FORUM_LABEL + """ AS label
FROM p JOIN sent ON sent._rid = p._rid"""

POST_SENTIMENT_DISTRIBUTION_SQL = with_ctes(POSTS_TEXT, SENTIMENT) + """
SELECT """ + _FORUM_LABEL + """ AS label, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share
FROM sent GROUP BY 1"""

CATEGORY_SENTIMENT_SUMMARY_SQL = with_ctes(POSTS_TEXT, TAGS, SENTIMENT) + """
SELECT t.category, count(*) AS posts, avg(sent.sentiment) AS mean_sentiment,
       count(*) FILTER (WHERE sent.sentiment < -0.1) / count(*) AS negative_share
FROM tags t JOIN sent ON sent._rid = t._rid GROUP BY t.category"""

MONTHLY_SENTIMENT_TREND_SQL = with_ctes(POSTS_TEXT, SENTIMENT) + """
, m AS (SELECT last_day(""" + POSTED_AT.replace("datetime", "p.datetime") + """) AS month_end, sent.sentiment
        FROM p JOIN sent ON sent._rid = p._rid)
SELECT month_end, count(*) AS posts, avg(sentiment) AS mean_sentiment,
       count(*) FILTER (WHERE sentiment > 0.1) AS positive,
       count(*) FILTER (WHERE sentiment BETWEEN -0.1 AND 0.1) AS neutral,
       count(*) FILTER (WHERE sentiment < -0.1) AS negative
FROM m WHERE month_end IS NOT NULL GROUP BY 1"""

FILTER_POSTS_BY_SENTIMENT_BAND_SQL = with_ctes(POSTS_TEXT, TAGS, ROW_CATS, SENTIMENT) + """
SELECT p.post_id, p.crawled_at, p.forum_name, sent.sentiment
FROM p JOIN cats c ON c._rid = p._rid JOIN sent ON sent._rid = p._rid
WHERE len(c.categories) > 0 AND sent.sentiment < 0.3"""
