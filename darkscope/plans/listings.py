"""Marketplace-listing jobs: prices, threat search and export, risk, tone, alerts, profiles."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkscope.functions.text import combined_text, conditional_list, md5_order_key
from darkscope.operators import reports as R
from darkscope.operators.export import export_csv
from darkscope.operators.order_statistics import exact_quantile
from darkscope.operators.risk import (printf_two_decimals, risk_columns, tone_columns, tone_explanation, tone_factors,
                                      with_risk_explanation)
from darkscope.operators.sampling import first_rows
from darkscope.operators.sentiment import MARKET_CUTS, sentiment_band_filter, sentiment_label
from darkscope.operators.tagging import risk_level
from darkscope.plans.enriched import LISTING_KEY, listings_view, sentiment_of_text
from darkscope.plans.reference_sql import LISTINGS_TEXT, ROW_CATS, SENTIMENT, TAGS, with_ctes
from darkscope.operators.state import FileByFileTable, set_aside
from darkscope.session import storage_path
from darkscope.sources.tables import LISTING_COLUMNS, LISTINGS, Inputs, read_table, spread

DEFAULT_DISPLAY = ("title", "price", "seller", "category", "seller_location", "availability",
                   "quantity_in_stock")
# Upper bound of the price filter when no threat listing has a positive price.
NO_PRICE_DEFAULT_HIGH = 1000


def _view(spark: SparkSession, tables_dir: str, sentiment: bool = False):
    inp = Inputs(spark, tables_dir)
    return inp, listings_view(inp, sentiment=sentiment)


def parse_listing_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first number of the price text, without currency conversion."""
    _, v = _view(spark, tables_dir)
    return v.select(*LISTING_KEY, "price", "price_usd")


def label_listing_threats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching taxonomy categories and the threat flag of every listing row."""
    _, v = _view(spark, tables_dir)
    return v.select(*LISTING_KEY, F.col("threat_categories").alias("categories"), "is_threat")


def listing_risk_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected categories in taxonomy order and the implied risk level."""
    _, v = _view(spark, tables_dir)
    return v.select(*LISTING_KEY, F.col("threat_categories").alias("detected"),
                    risk_level("threat_categories").alias("risk_level"))


def threat_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings matching at least one taxonomy category, with their categories."""
    _, v = _view(spark, tables_dir)
    return v.where("is_threat").select("listing_id", "title", "description", "price", "seller",
                                       "category", "scraped_at",
                                       F.col("threat_categories").alias("categories"))


def listings_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, distinct sellers and distinct product categories."""
    df = Inputs(spark, tables_dir).listings()
    return df.agg(F.count("*").alias("listings"), F.count_distinct("seller").alias("sellers"),
                  F.count_distinct("category").alias("categories"))


def listing_threat_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings tagged with each taxonomy category, zeros kept."""
    inp, v = _view(spark, tables_dir)
    return R.category_counts(v, "threat_categories", inp.taxonomy(), "listings") \
        .select("category", "category_pos", "listings")


def trending_threats(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top k threat categories of the marketplace with their percentage of all listings."""
    inp, v = _view(spark, tables_dir)
    tax = inp.taxonomy()
    aggs = [F.count_if(R.has_category("threat_categories", name)).alias(f"_c{i}_listings")
            for i, (name, _, _) in enumerate(tax.categories)]
    per = R.category_stack(v.agg(F.count("*").alias("_all"), *aggs), ["_all"], tax, ["listings"])
    per = per.withColumn("pct", F.coalesce(F.round(F.try_divide(F.col("listings") * 100.0, F.col("_all")), 1), F.lit(0.0)))
    out = R.ranked(per, [F.col("listings").desc(), F.col("category_pos").asc()], k)
    return out.select("rank", "category", "listings", "pct")


def positive_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, v = _view(spark, tables_dir)
    return v.where(F.col("price_usd") > 0).select("price_usd")


def price_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Counts of positive prices in equal-width bins from the minimum to the maximum."""
    values = positive_prices(spark, tables_dir)
    bounds = values.agg(F.min("price_usd").alias("lo"), F.max("price_usd").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "bin int, bin_start double, bin_end double, listings long")
    return R.equal_width_histogram(values, "price_usd", bins, float(bounds["lo"]),
                                   float(bounds["hi"]), "listings")


def price_quantile_95(spark: SparkSession, tables_dir: str, q: float = 0.95) -> DataFrame:
    """Linearly interpolated percentile of positive prices, and their number."""
    n, price = exact_quantile(positive_prices(spark, tables_dir), "price_usd", q).get(None, (0, None))
    return spark.createDataFrame([(price, n)], "p95 double, n long")


def approx_listing_price_quantiles(spark: SparkSession, tables_dir: str,
                                   qs=(0.5, 0.9, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketch of positive prices: rank error below 1/accuracy."""
    values = positive_prices(spark, tables_dir)
    est = values.agg(F.count("*").alias("n"),
                     F.percentile_approx("price_usd", list(qs), accuracy).alias("p"))
    return (est.where(F.col("n") > 0)
            .select(F.explode(F.arrays_zip(F.lit(list(qs)).alias("q"), F.col("p").alias("price")))
                    .alias("r"))
            .select(F.col("r.q").alias("q"), F.col("r.price").alias("price")))


def priced_threats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threat listings with a parsed price, zeros included."""
    _, v = _view(spark, tables_dir)
    return v.where(F.col("is_threat") & F.col("price_usd").isNotNull())


def price_stats(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Number, mean, median and maximum of the prices of all rows, or of each group."""
    rows = rows.select(*([by] if by else []), "price_usd").checkpoint()  # tagged once, read by several passes
    medians = exact_quantile(rows, "price_usd", 0.5, F.col(by) if by else None)
    stats = (rows.groupBy(by) if by else rows).agg(
        F.count("price_usd").alias("priced"), F.avg("price_usd").alias("mean_price"), F.max("price_usd").alias("max_price"))
    if by:
        kind = rows.schema[by].dataType.simpleString()
        table = rows.sparkSession.createDataFrame([(g, m) for g, (_, m) in medians.items()], f"{by} {kind}, median_price double")
        stats = stats.join(F.broadcast(table), by)
    else:
        stats = stats.withColumn("median_price", F.lit(medians.get(None, (0, None))[1]).cast("double"))
    return stats.select(*([by] if by else []), "priced", "mean_price", "median_price", "max_price")


def threat_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, median and maximum parsed price of threat listings (zeros included)."""
    return price_stats(priced_threats(spark, tables_dir))


def category_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics of the priced listings of each threat category."""
    # Each priced threat row appears once per category; at most the taxonomy's size.
    rows = priced_threats(spark, tables_dir).select(F.explode("threat_categories").alias("category"), "price_usd")
    return price_stats(rows, "category")


def monthly_listing_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, mean and median of the prices of each threat category in each month of scraping."""
    rows = priced_threats(spark, tables_dir).select(
        F.last_day("scraped_at").alias("month_end"), F.explode("threat_categories").alias("category"), "price_usd")
    # one text names month and category, as groups are told apart by one value
    rows = rows.select(F.concat_ws(" ", "month_end", "category").alias("month_of_category"), "price_usd")
    stats = price_stats(rows, "month_of_category")
    return stats.select(F.substring("month_of_category", 1, 10).cast("date").alias("month_end"),
                        F.expr("substring(month_of_category, 12)").alias("category"), "priced", "mean_price", "median_price")


def listing_sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and share per marketplace-scale sentiment label (cuts 0.3 and 0.7)."""
    _, v = _view(spark, tables_dir, sentiment=True)
    return R.label_distribution(v, sentiment_label("sentiment", MARKET_CUTS), "listings")


def top_product_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent product categories, with their share within those k."""
    top = R.top_counts(Inputs(spark, tables_dir).listings(), "category", k, "listings")
    return R.with_share(top, "listings").select("rank", "category", "listings", "share")


def top_sellers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k sellers with the most listings and their mean parsed price."""
    _, v = _view(spark, tables_dir)
    per = (v.where(F.col("seller").isNotNull()).groupBy("seller")
           .agg(F.count("*").alias("listings"), F.avg("price_usd").alias("mean_price")))
    out = R.ranked(per, [F.col("listings").desc(), F.col("seller").asc()], k)
    return out.select("rank", "seller", "listings", "mean_price")


def preview_listings(spark: SparkSession, tables_dir: str, n: int = 50,
                     columns=DEFAULT_DISPLAY) -> DataFrame:
    """The first n listing rows by listing id and scrape time, with the chosen columns (none chosen: all)."""
    if not 10 <= n <= 1000:
        raise ValueError("preview size must be between 10 and 1000 rows")
    df = Inputs(spark, tables_dir).listings()
    cols = [c for c in columns or df.columns if c in df.columns and c not in LISTING_KEY and not c.startswith("_c")]
    order = [F.col("listing_id").asc(), F.col("scraped_at").asc()]
    out = R.ranked(df, order, n, "ordinal")
    return out.select("ordinal", *LISTING_KEY, *cols)


def default_price_high(threats: DataFrame) -> int:
    """Floor of the largest threat price, or the fallback bound without a positive price."""
    top = threats.agg(F.max("price_usd").alias("m")).first()["m"]
    if top is None or top <= 0:
        return NO_PRICE_DEFAULT_HIGH
    return int(math.floor(top))


def filter_listings_by_price(spark: SparkSession, tables_dir: str, low: float = 0,
                             high: float | None = None) -> DataFrame:
    """Threat listings with a parsed price in ``[low, high]``; null prices are dropped."""
    _, v = _view(spark, tables_dir)
    threats = v.where("is_threat")
    if high is None:
        high = default_price_high(threats)
    return (threats.where(F.col("price_usd").between(F.lit(low), F.lit(high)))
            .select(*LISTING_KEY, "price", "price_usd"))


EXPORT_COLUMNS = (*LISTING_COLUMNS, "price_usd", "threat_categories", "sentiment")
SEARCH_COLUMNS = ("title", "price_usd", "categories", "sentiment")


def threat_search(enriched: DataFrame, categories=(), band: str = "all", low: float = 0,
                  high: float | None = None) -> DataFrame:
    """Threat rows matching the categories (any; none selected keeps all), the sentiment
    band and the inclusive price range, which always drops null prices.

    The listings are read once: their threats, or with a given upper price the matches only, are set
    aside, and the default upper price and the match count come from there.
    """
    price = F.col("price_usd")
    cond = sentiment_band_filter("sentiment", band) & (price >= F.lit(low))
    if categories:
        cond = cond & F.arrays_overlap("threat_categories", F.lit(list(categories)))
    threats = enriched.where("is_threat").select(*EXPORT_COLUMNS)
    if high is not None:
        return set_aside(threats.where(cond & (price <= F.lit(high))), "threat_search")
    threats = set_aside(threats, "threat_search")
    return threats.where(cond & (price <= F.lit(default_price_high(threats))))


def search_threat_listings(spark: SparkSession, tables_dir: str, categories=(), band: str = "all",
                           low: float = 0, high: float | None = None, columns=SEARCH_COLUMNS) -> DataFrame:
    """Combined threat search with the number of matches on every row.

    ``columns`` chooses what is shown besides the key and that number; an empty choice shows everything.
    """
    _, v = _view(spark, tables_dir, sentiment=True)
    hits = threat_search(v, categories, band, low, high).withColumnRenamed("threat_categories", "categories")
    matches = hits.count()
    shown = [c for c in columns or hits.columns if c not in LISTING_KEY]
    return hits.select(*LISTING_KEY, *shown, F.lit(matches).cast("long").alias("matches"))


def export_threat_search(spark: SparkSession, tables_dir: str, categories=(), band: str = "all",
                         low: float = 0, high: float | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Write every matching row, all columns, as CSV to a new folder; returns the rows.

    The number of matches is logged.
    """
    _, v = _view(spark, tables_dir, sentiment=True)
    hits = threat_search(v, categories, band, low, high)
    export_csv(hits, out_dir or storage_path(spark, "exports", "threat_search", uuid.uuid4().hex))
    return hits


def listing_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive rule score, its band and the first three factors that fired."""
    inp, v = _view(spark, tables_dir)
    cols = risk_columns("combined_text", "price", "threat_categories", inp.term_lists())
    return v.select(*LISTING_KEY, *[c.alias(n) for n, c in cols.items()])


def listing_risk_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk score and band, with a sentence for each of the first three factors that fired."""
    inp, v = _view(spark, tables_dir)
    return with_risk_explanation(v, "combined_text", "price", "threat_categories", inp.term_lists()).select(
        *LISTING_KEY, "risk_score", "risk_band", "explanation")


def listing_tone_in_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tone band, with what the sentiment score means and which terms shape it in sentences."""
    inp, v = _view(spark, tables_dir, sentiment=True)
    band = sentiment_label("sentiment", MARKET_CUTS)
    return v.select(*LISTING_KEY, "sentiment", "combined_text", band.alias("tone_band")).select(
        *LISTING_KEY, "tone_band",
        tone_explanation("sentiment", "tone_band", tone_columns("combined_text", inp.term_lists())).alias("explanation"))


def listing_tone_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of present tone terms per list, and the weighted content score."""
    inp, v = _view(spark, tables_dir)
    cols = tone_columns("combined_text", inp.term_lists())
    return v.select(*LISTING_KEY, *[c.alias(n) for n, c in cols.items()])


def listing_tone_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketplace-scale tone band, two-decimal score and the first three tone factors."""
    inp, v = _view(spark, tables_dir, sentiment=True)
    cols = tone_columns("combined_text", inp.term_lists())
    return v.select(*LISTING_KEY, "sentiment",
                    sentiment_label("sentiment", MARKET_CUTS).alias("tone_band"),
                    printf_two_decimals("sentiment").alias("score_text"),
                    tone_factors(cols).alias("tone_factors"))


DESCRIPTION_MAX = 200


def alert_rows(enriched: DataFrame, lists, extra: tuple[str, ...] = ()) -> DataFrame:
    """One alert record per threat listing row."""
    d = F.coalesce(F.col("description"), F.lit(""))
    short = F.when(F.length(d) > DESCRIPTION_MAX,
                   F.concat(F.substring(d, 1, DESCRIPTION_MAX), F.lit("..."))).otherwise(d)
    risk = risk_columns("combined_text", "price", "threat_categories", lists)
    return (enriched.where("is_threat")
            .select(*LISTING_KEY, *extra, "title", short.alias("description_short"), "price", "seller",
                    "category", F.col("threat_categories").alias("detected_categories"),
                    risk_level("threat_categories").alias("risk_level"),
                    risk["risk_score"].alias("risk_score"), risk["risk_band"].alias("risk_band"),
                    sentiment_label("sentiment", MARKET_CUTS).alias("tone_band")))


def listing_alerts(spark: SparkSession, tables_dir: str, alerts_dir: str | None = None) -> FileByFileTable:
    """The table of all alerts given so far for the listings of one folder."""
    return FileByFileTable(spark, alerts_dir or storage_path(spark, "alerts", "listing_alerts", source=tables_dir))


def listing_alert_feed(spark: SparkSession, tables_dir: str,
                       alerts_dir: str | None = None) -> DataFrame:
    """Alert records of every threat listing, appended to the alert table.

    Only the listings of new and changed files are judged for the table. It gets one alert for each of
    their rows, unless the same scrape has had its alert in a file that was since replaced or removed.
    """
    inp, v = _view(spark, tables_dir, sentiment=True)
    lists = inp.term_lists()
    listing_alerts(spark, tables_dir, alerts_dir).update(
        read_table(spark, tables_dir, LISTINGS, LISTING_COLUMNS),
        lambda rows: alert_rows(listings_view(inp, spread(rows, LISTING_KEY)), lists, ("source_file",)), known=tuple(LISTING_KEY))
    return alert_rows(v, lists)


def seller_threat_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges from sellers to the threat categories of their listings, weighted by rows."""
    _, v = _view(spark, tables_dir)
    return (v.where(F.col("seller").isNotNull() & F.col("is_threat"))
            .select("seller", F.explode("threat_categories").alias("threat_category"))
            .groupBy("seller", "threat_category").agg(F.count("*").alias("weight")))


def seller_threat_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: listings, threat listings, mean price, highest risk score, categories."""
    inp, v = _view(spark, tables_dir)
    tax = inp.taxonomy()
    risk = risk_columns("combined_text", "price", "threat_categories", inp.term_lists())
    flags = [F.bool_or(R.has_category("threat_categories", name)).alias(f"_h{i}")
             for i, (name, _, _) in enumerate(tax.categories)]
    per = (v.where(F.col("seller").isNotNull()).groupBy("seller")
           .agg(F.count("*").alias("listings"), F.count_if("is_threat").alias("threat_listings"),
                F.avg("price_usd").alias("mean_price"),
                F.max(risk["risk_score"]).alias("max_risk_score"), *flags))
    cats = conditional_list([(F.col(f"_h{i}"), F.lit(name))
                             for i, (name, _, _) in enumerate(tax.categories)])
    return per.select("seller", "listings", "threat_listings", "mean_price", "max_risk_score",
                      cats.alias("categories"))


def listing_sentiment_capped(spark: SparkSession, tables_dir: str, cap: int = 25000,
                             seed: int = 42) -> DataFrame:
    """Sentiment scored for at most ``cap`` distinct texts; other texts get 0.0.

    The scored texts are the first ``cap`` distinct texts by ``md5(seed:text)``. The digest of the last
    one is found by counting, every row is marked by comparing its own digest with it, and only the
    marked texts are handed to the scorer.
    """
    inp = Inputs(spark, tables_dir)
    df = inp.listings().select(*LISTING_KEY, combined_text("title", "description").alias("combined_text"))
    df = df.withColumn("digest", md5_order_key(F.lit(f"{seed}:"), "combined_text"))
    digests = df.select("digest").distinct().checkpoint()
    last = first_rows(digests, "digest", cap, []).agg(F.max("digest").alias("last")).first()["last"]
    scored = F.col("digest") <= F.lit(last) if last is not None else F.lit(False)
    df = df.withColumn("scored", scored).withColumn("scored_text", F.when(F.col("scored"), F.col("combined_text")).otherwise(""))
    score = sentiment_of_text(inp, "scored_text")  # an empty text scores 0.0 at once
    return df.select(*LISTING_KEY, score.alias("sentiment"), "scored")


# Reference SQL (DuckDB) stating what the jobs above return.
LISTINGS_OVERVIEW_SQL = """
SELECT count(*) AS listings, count(DISTINCT seller) AS sellers, count(DISTINCT category) AS categories
FROM market_listings"""

PARSE_LISTING_PRICE_SQL = with_ctes(LISTINGS_TEXT) + "SELECT listing_id, scraped_at, price, price_usd FROM p"

TOP_PRODUCT_CATEGORIES_SQL = """
WITH c AS (SELECT category, count(*) AS listings FROM market_listings
           WHERE category IS NOT NULL GROUP BY 1 ORDER BY listings DESC, category LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY listings DESC, category) AS INT) AS rank, category, listings,
       listings / sum(listings) OVER () AS share
FROM c"""

TOP_SELLERS_SQL = with_ctes(LISTINGS_TEXT) + """
, s AS (SELECT seller, count(*) AS listings, avg(price_usd) AS mean_price FROM p
        WHERE seller IS NOT NULL GROUP BY 1 ORDER BY listings DESC, seller LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY listings DESC, seller) AS INT) AS rank, seller, listings, mean_price
FROM s"""

LABEL_LISTING_THREATS_SQL = with_ctes(LISTINGS_TEXT, TAGS, ROW_CATS) + """
SELECT p.listing_id, p.scraped_at, c.categories, len(c.categories) > 0 AS is_threat
FROM p JOIN cats c ON c._rid = p._rid"""

LISTING_RISK_LEVEL_SQL = with_ctes(LISTINGS_TEXT, TAGS, ROW_CATS) + """
SELECT p.listing_id, p.scraped_at, c.categories AS detected,
       CASE WHEN len(c.categories) >= 2 THEN 'HIGH' WHEN len(c.categories) = 1 THEN 'MEDIUM' ELSE 'LOW' END
         AS risk_level
FROM p JOIN cats c ON c._rid = p._rid"""

THREAT_LISTINGS_SQL = with_ctes(LISTINGS_TEXT, TAGS, ROW_CATS) + """
SELECT p.listing_id, p.title, p.description, p.price, p.seller, p.category, p.scraped_at, c.categories
FROM p JOIN cats c ON c._rid = p._rid WHERE len(c.categories) > 0"""

LISTING_THREAT_CATEGORY_COUNTS_SQL = with_ctes(LISTINGS_TEXT, TAGS) + """
SELECT k.category, k.category_pos, count(t._rid) AS listings
FROM (SELECT DISTINCT category, category_pos FROM threat_taxonomy) k
LEFT JOIN tags t ON t.category = k.category
GROUP BY k.category, k.category_pos"""

TRENDING_THREATS_SQL = "WITH c AS (" + LISTING_THREAT_CATEGORY_COUNTS_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY listings DESC, category_pos) AS INT) AS rank, category, listings,
       round(100.0 * listings / (SELECT count(*) FROM market_listings), 1) AS pct
FROM c ORDER BY listings DESC, category_pos LIMIT 5"""

PRICE_QUANTILE_95_SQL = with_ctes(LISTINGS_TEXT) + """
SELECT quantile_cont(price_usd, 0.95) AS p95, count(*) AS n FROM p WHERE price_usd > 0"""

THREAT_PRICE_STATS_SQL = with_ctes(LISTINGS_TEXT, TAGS, ROW_CATS) + """
SELECT count(price_usd) AS priced, avg(price_usd) AS mean_price, quantile_cont(price_usd, 0.5) AS median_price,
       max(price_usd) AS max_price
FROM p JOIN cats c ON c._rid = p._rid WHERE len(c.categories) > 0 AND p.price_usd IS NOT NULL"""

CATEGORY_PRICE_STATS_SQL = with_ctes(LISTINGS_TEXT, TAGS) + """
SELECT t.category, count(*) AS priced, avg(p.price_usd) AS mean_price,
       quantile_cont(p.price_usd, 0.5) AS median_price, max(p.price_usd) AS max_price
FROM p JOIN tags t ON t._rid = p._rid WHERE p.price_usd IS NOT NULL GROUP BY 1"""

MONTHLY_LISTING_PRICE_TREND_SQL = with_ctes(LISTINGS_TEXT, TAGS) + """
SELECT last_day(p.scraped_at) AS month_end, t.category, count(*) AS priced, avg(p.price_usd) AS mean_price,
       quantile_cont(p.price_usd, 0.5) AS median_price
FROM p JOIN tags t ON t._rid = p._rid WHERE p.price_usd IS NOT NULL GROUP BY 1, 2"""

FILTER_LISTINGS_BY_PRICE_SQL = with_ctes(LISTINGS_TEXT, TAGS, ROW_CATS) + """
, th AS (SELECT p.* FROM p JOIN cats c ON c._rid = p._rid WHERE len(c.categories) > 0),
b AS (SELECT CASE WHEN max(price_usd) > 0 THEN floor(max(price_usd)) ELSE 1000 END AS hi FROM th)
SELECT listing_id, scraped_at, price, price_usd FROM th, b
WHERE price_usd IS NOT NULL AND price_usd BETWEEN 0 AND b.hi"""

PRICE_HISTOGRAM_SQL = with_ctes(LISTINGS_TEXT) + """
, v AS (SELECT price_usd AS x FROM p WHERE price_usd > 0),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM v),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((x - b.lo) / b.w) AS INT) + 1, 50) END AS bin,
             count(*) AS n
      FROM v, b GROUP BY 1)
SELECT CAST(g.bin AS INT) AS bin, b.lo + (g.bin - 1) * b.w AS bin_start, b.lo + (g.bin - 1) * b.w + b.w AS bin_end,
       coalesce(c.n, 0) AS listings
FROM (SELECT unnest(range(1, 51)) AS bin) g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
WHERE b.lo IS NOT NULL"""

SELLER_THREAT_GRAPH_SQL = with_ctes(LISTINGS_TEXT, TAGS) + """
SELECT p.seller, t.category AS threat_category, count(*) AS weight
FROM p JOIN tags t ON t._rid = p._rid WHERE p.seller IS NOT NULL GROUP BY 1, 2"""

LISTING_TONE_FACTORS_SQL = with_ctes(LISTINGS_TEXT) + """
, hits AS (SELECT p._rid, l.list_name, count(*) AS n
           FROM p JOIN term_lists l ON l.list_name LIKE 'tone_%' AND contains(p._text, l.term)
           GROUP BY 1, 2),
w AS (SELECT p._rid, p.listing_id, p.scraped_at,
             CAST(coalesce(sum(n) FILTER (WHERE list_name = 'tone_positive'), 0) AS INT) AS positive,
             CAST(coalesce(sum(n) FILTER (WHERE list_name = 'tone_service'), 0) AS INT) AS service,
             CAST(coalesce(sum(n) FILTER (WHERE list_name = 'tone_negative'), 0) AS INT) AS negative,
             CAST(coalesce(sum(n) FILTER (WHERE list_name = 'tone_concealment'), 0) AS INT) AS concealment,
             CAST(coalesce(sum(n) FILTER (WHERE list_name = 'tone_technical'), 0) AS INT) AS technical
      FROM p LEFT JOIN hits h ON h._rid = p._rid GROUP BY 1, 2, 3)
SELECT listing_id, scraped_at, positive, service, negative, concealment, technical,
       0.1 * positive + 0.08 * service - 0.15 * negative - 0.1 * concealment AS content_score
FROM w"""

LISTING_RISK_SCORE_SQL = with_ctes(LISTINGS_TEXT, TAGS, ROW_CATS) + """
, hits AS (SELECT p._rid, l.list_name, count(*) AS n
           FROM p JOIN term_lists l ON l.list_name LIKE 'risk_%' AND contains(p._text, l.term) GROUP BY 1, 2),
pr AS (SELECT _rid, regexp_replace(price, '[^0-9.]', '', 'g') AS kept FROM p),
pn AS (SELECT _rid, CASE WHEN regexp_full_match(kept, '[0-9]*\\.?[0-9]*') AND regexp_matches(kept, '[0-9]')
                         THEN TRY_CAST(kept AS DOUBLE) END AS v FROM pr),
pts AS (SELECT p._rid, p.listing_id, p.scraped_at,
               CASE WHEN len(c.categories) >= 2 THEN 30 WHEN len(c.categories) = 1 THEN 15 ELSE 0 END AS categories,
               5 * coalesce((SELECT n FROM hits h WHERE h._rid = p._rid AND h.list_name = 'risk_high'), 0) AS high_risk,
               2 * coalesce((SELECT n FROM hits h WHERE h._rid = p._rid AND h.list_name = 'risk_medium'), 0) AS medium_risk,
               CASE WHEN pn.v < 10 THEN 5 WHEN pn.v > 500 THEN 3 ELSE 0 END AS price,
               2 * coalesce((SELECT n FROM hits h WHERE h._rid = p._rid AND h.list_name = 'risk_urgency'), 0) AS urgency,
               CASE WHEN coalesce((SELECT n FROM hits h WHERE h._rid = p._rid AND h.list_name = 'risk_technical'), 0) >= 3
                    THEN 5 ELSE 0 END AS technical
        FROM p JOIN cats c ON c._rid = p._rid JOIN pn ON pn._rid = p._rid)
SELECT listing_id, scraped_at,
       CAST(categories + high_risk + medium_risk + price + urgency + technical AS INT) AS risk_score,
       CASE WHEN categories + high_risk + medium_risk + price + urgency + technical >= 25 THEN 'significant'
            WHEN categories + high_risk + medium_risk + price + urgency + technical >= 10 THEN 'moderate'
            ELSE 'minimal' END AS risk_band,
       list_filter([CASE WHEN categories > 0 THEN 'categories' END, CASE WHEN high_risk > 0 THEN 'high_risk' END,
                    CASE WHEN medium_risk > 0 THEN 'medium_risk' END, CASE WHEN price > 0 THEN 'price' END,
                    CASE WHEN urgency > 0 THEN 'urgency' END, CASE WHEN technical > 0 THEN 'technical' END],
                   lambda x: x IS NOT NULL)[1:3] AS top_factors
FROM pts"""

SELLER_THREAT_PROFILE_SQL = with_ctes(LISTINGS_TEXT, TAGS, ROW_CATS) + """
, r AS (SELECT DISTINCT listing_id, scraped_at, risk_score FROM (""" + LISTING_RISK_SCORE_SQL + """)),
s AS (SELECT p.seller, count(*) AS listings, count(*) FILTER (WHERE len(c.categories) > 0) AS threat_listings,
             avg(p.price_usd) AS mean_price, max(r.risk_score) AS max_risk_score
      FROM p JOIN cats c ON c._rid = p._rid
      JOIN r ON r.listing_id = p.listing_id AND r.scraped_at = p.scraped_at
      WHERE p.seller IS NOT NULL GROUP BY p.seller),
sc AS (SELECT seller, list(category ORDER BY category_pos) AS categories
       FROM (SELECT DISTINCT p.seller, t.category, t.category_pos FROM p JOIN tags t ON t._rid = p._rid
             WHERE p.seller IS NOT NULL) GROUP BY seller)
SELECT s.seller, listings, threat_listings, mean_price, max_risk_score, coalesce(sc.categories, []) AS categories
FROM s LEFT JOIN sc ON sc.seller = s.seller"""

LISTING_SENTIMENT_DISTRIBUTION_SQL = with_ctes(LISTINGS_TEXT, SENTIMENT) + """
SELECT CASE WHEN sentiment > 0.7 THEN 'positive' WHEN sentiment < 0.3 THEN 'negative' ELSE 'neutral' END AS label,
       count(*) AS listings, count(*) / sum(count(*)) OVER () AS share
FROM sent GROUP BY 1"""

SEARCH_THREAT_LISTINGS_SQL = with_ctes(LISTINGS_TEXT, TAGS, ROW_CATS, SENTIMENT) + """
, th AS (SELECT p.*, c.categories, sent.sentiment FROM p JOIN cats c ON c._rid = p._rid
         JOIN sent ON sent._rid = p._rid WHERE len(c.categories) > 0),
b AS (SELECT CASE WHEN max(price_usd) > 0 THEN floor(max(price_usd)) ELSE 1000 END AS hi FROM th),
k AS (SELECT th.* FROM th, b WHERE price_usd IS NOT NULL AND price_usd BETWEEN 0 AND b.hi)
SELECT listing_id, scraped_at, title, price_usd, categories, sentiment, count(*) OVER () AS matches FROM k"""

ENRICH_LISTINGS_SQL = with_ctes(LISTINGS_TEXT, TAGS, ROW_CATS, SENTIMENT) + """
SELECT p.listing_id, p.scraped_at, p.seller, p.category, p.price, p.price_usd, p._text AS combined_text,
       c.categories AS threat_categories, len(c.categories) > 0 AS is_threat, sent.sentiment
FROM p JOIN cats c ON c._rid = p._rid JOIN sent ON sent._rid = p._rid"""

EXPORT_THREAT_SEARCH_SQL = with_ctes(LISTINGS_TEXT, TAGS, ROW_CATS, SENTIMENT) + """
, th AS (SELECT p.*, c.categories, sent.sentiment FROM p JOIN cats c ON c._rid = p._rid
         JOIN sent ON sent._rid = p._rid WHERE len(c.categories) > 0),
b AS (SELECT CASE WHEN max(price_usd) > 0 THEN floor(max(price_usd)) ELSE 1000 END AS hi FROM th)
SELECT listing_id, title, description, price, seller, category, seller_location, availability,
       quantity_in_stock, scraped_at, price_usd, categories AS threat_categories, sentiment
FROM th, b WHERE price_usd IS NOT NULL AND price_usd BETWEEN 0 AND b.hi"""

_TONE_COUNTS = """
, hits AS (SELECT p._rid, l.list_name, count(*) AS n
           FROM p JOIN term_lists l ON l.list_name LIKE 'tone_%' AND contains(p._text, l.term) GROUP BY 1, 2),
tone AS (SELECT p._rid,
                coalesce(sum(n) FILTER (WHERE list_name = 'tone_positive'), 0) AS positive,
                coalesce(sum(n) FILTER (WHERE list_name = 'tone_service'), 0) AS service,
                coalesce(sum(n) FILTER (WHERE list_name = 'tone_negative'), 0) AS negative,
                coalesce(sum(n) FILTER (WHERE list_name = 'tone_concealment'), 0) AS concealment,
                coalesce(sum(n) FILTER (WHERE list_name = 'tone_technical'), 0) AS technical
         FROM p LEFT JOIN hits h ON h._rid = p._rid GROUP BY 1)"""
_MARKET_BAND = "CASE WHEN sent.sentiment > 0.7 THEN 'positive' WHEN sent.sentiment < 0.3 THEN 'negative' ELSE 'neutral' END"

LISTING_TONE_EXPLANATION_SQL = with_ctes(LISTINGS_TEXT, SENTIMENT) + _TONE_COUNTS + """
SELECT p.listing_id, p.scraped_at, sent.sentiment, """ + _MARKET_BAND + """ AS tone_band,
       printf('%.2f', sent.sentiment) AS score_text,
       list_filter([CASE WHEN positive > 0 THEN 'positive' END, CASE WHEN service > 0 THEN 'service' END,
                    CASE WHEN negative > 0 THEN 'negative' END, CASE WHEN concealment > 0 THEN 'concealment' END,
                    CASE WHEN technical > 2 THEN 'technical' END], lambda x: x IS NOT NULL)[1:3] AS tone_factors
FROM p JOIN sent ON sent._rid = p._rid JOIN tone ON tone._rid = p._rid"""

LISTING_ALERT_FEED_SQL = with_ctes(LISTINGS_TEXT, TAGS, ROW_CATS, SENTIMENT) + """
, r AS (SELECT DISTINCT listing_id, scraped_at, risk_score, risk_band FROM (""" + LISTING_RISK_SCORE_SQL + """))
SELECT p.listing_id, p.scraped_at, p.title,
       CASE WHEN length(coalesce(p.description, '')) > 200 THEN substring(p.description, 1, 200) || '...'
            ELSE coalesce(p.description, '') END AS description_short,
       p.price, p.seller, p.category, c.categories AS detected_categories,
       CASE WHEN len(c.categories) >= 2 THEN 'HIGH' ELSE 'MEDIUM' END AS risk_level,
       r.risk_score, r.risk_band, """ + _MARKET_BAND + """ AS tone_band
FROM p JOIN cats c ON c._rid = p._rid JOIN sent ON sent._rid = p._rid
JOIN r ON r.listing_id = p.listing_id AND r.scraped_at = p.scraped_at
WHERE len(c.categories) > 0"""

PREVIEW_LISTINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY listing_id, scraped_at) AS INT) AS ordinal, listing_id, scraped_at,
       title, price, seller, category, seller_location, availability, quantity_in_stock
FROM market_listings ORDER BY listing_id, scraped_at LIMIT 50"""

LISTING_SENTIMENT_CAPPED_SQL = with_ctes(LISTINGS_TEXT, SENTIMENT) + """
, texts AS (SELECT _text, row_number() OVER (ORDER BY md5('42:' || _text), _text) AS k
            FROM (SELECT DISTINCT _text FROM p))
SELECT p.listing_id, p.scraped_at, CASE WHEN t.k <= 25000 THEN sent.sentiment ELSE 0.0 END AS sentiment,
       t.k <= 25000 AS scored
FROM p JOIN sent ON sent._rid = p._rid JOIN texts t ON t._text = p._text"""
