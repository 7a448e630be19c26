"""Threat classifier of posts or listings: taxonomy labels, a seeded stratified split, a TF-IDF
vocabulary fitted on the training rows, multinomial naive Bayes, hold-out predictions and their evaluation.

Model parameters (vocabulary, idf, class totals) are small, bounded by ``max_features``,
and are collected to score documents where they lie.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkscope.functions.text import md5_order_key, word_tokens
from darkscope.operators.reports import ranked
from darkscope.operators.sampling import split_by_rank
from darkscope.operators.textstats import naive_bayes_udf, term_totals, token_weights_udf, weight_totals
from darkscope.plans.enriched import LISTING_KEY, POST_KEY, listings_view, posts_view
from darkscope.plans.reference_sql import POSTS_TEXT, ROW_CATS, TAGS, with_ctes
from darkscope.session import fresh_work_path, storage_path
from darkscope.sources.tables import LISTING_COLUMNS, POST_COLUMNS, Inputs

TEST_FRACTION = 0.2
SPLIT_SEED = 42
MAX_FEATURES = 1000
MIN_TRAIN_ROWS = 10


@dataclass(frozen=True)
class Corpus:
    """A table to learn from: its two key columns, all its columns and its tagged view."""

    name: str
    key: tuple[str, str]
    columns: tuple[str, ...]
    view: Callable[[Inputs], DataFrame]


POSTS = Corpus("posts", tuple(POST_KEY), POST_COLUMNS, lambda inp: posts_view(inp, sentiment=False))
LISTINGS = Corpus("listings", tuple(LISTING_KEY), LISTING_COLUMNS, lambda inp: listings_view(inp, sentiment=False))


class Model:
    """Everything fitted from one table of a data folder, built lazily and shared by the jobs."""

    def __init__(self, spark: SparkSession, tables_dir: str, corpus: Corpus = POSTS, max_features: int = MAX_FEATURES,
                 seed: int = SPLIT_SEED):
        self.spark, self.inp, self.corpus = spark, Inputs(spark, tables_dir), corpus
        self.max_features, self.seed = max_features, seed
        self._split = self._sizes = self._vocab = self._params = None

    @property
    def stop_words(self):
        return self.inp.term_list("stop_words")

    def stored(self, rows: DataFrame) -> DataFrame:
        """The same rows, written once."""
        path = fresh_work_path(self.spark, "classifier", self.corpus.name)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def split(self) -> DataFrame:
        """Every row with its ``tokens``, ``is_threat`` and ``is_test``."""
        if self._split is None:
            name, time = self.corpus.key
            key = md5_order_key(F.lit(f"{self.seed}:"), F.col(name).cast("string"))
            rest = [F.col(c).asc_nulls_first() for c in (time, *self.corpus.columns) if c != name]
            # Ranking and every later step read the tags and tokens, so the rows are stored with them
            # and no text is tagged or tokenised twice. Tagging cuts the text into the same words.
            tagged = self.corpus.view(self.inp).select(
                *self.corpus.columns, "is_threat", word_tokens("combined_text").alias("tokens"))
            split = split_by_rank(self.stored(tagged), "is_threat", key, rest, TEST_FRACTION, self.stored)
            self._split = split.select(*self.corpus.key, "tokens", "is_threat", "is_test")
        return self._split

    def training(self) -> DataFrame:
        return self.split().where(~F.col("is_test"))

    def class_sizes(self) -> dict[bool, int]:
        """Training rows of each label."""
        if self._sizes is None:
            sizes = self.training().groupBy("is_threat").agg(F.count("*").alias("n_c"))
            self._sizes = {r["is_threat"]: r["n_c"] for r in sizes.collect()}
        return self._sizes

    def vocabulary(self) -> DataFrame:
        """The most frequent training terms with counts, document frequencies and idf."""
        if self._vocab is None:
            train = self.training()
            order = F.col("count").desc(), F.col("term")
            n = sum(self.class_sizes().values())
            terms = term_totals(train).where((F.length("term") > 1) & ~F.col("term").isin(list(self.stop_words)))
            top = terms.orderBy(*order).limit(self.max_features).select(
                "term", "count", "df", (F.log((1.0 + n) / (1.0 + F.col("df"))) + 1.0).alias("idf"))
            # At most max_features rows: kept on the driver once and reused.
            self._vocab = self.spark.createDataFrame(top.collect(), top.schema)
        return self._vocab

    def idf(self) -> dict[str, float]:
        return {r["term"]: r["idf"] for r in self.vocabulary().collect()}

    def vectors(self, rows: DataFrame | None = None) -> DataFrame:
        """``row columns + vector``: each row's L2-normalised TF-IDF weights."""
        rows = self.split() if rows is None else rows
        return rows.withColumn("vector", token_weights_udf(self.idf())("tokens"))

    def parameters(self) -> DataFrame:
        """``is_threat, term, log_prob, log_prior`` for every trained class and term."""
        if self._params is None:
            idf = self.idf()
            vocab, V = list(idf), len(idf)
            per = weight_totals(self.training(), "is_threat", idf).withColumnRenamed("weight", "w_tc")
            counted = self.class_sizes()
            classes = self.spark.createDataFrame(list(counted.items()), "is_threat boolean, n_c long")
            n = sum(counted.values())
            grid = classes.select("is_threat", "n_c", F.explode(F.lit(vocab).cast("array<string>"))
                                  .alias("term")) if V else classes.select(
                "is_threat", "n_c", F.lit(None).cast("string").alias("term")).where("false")
            full = grid.join(per, ["is_threat", "term"], "left").fillna(0.0, ["w_tc"])
            totals = full.groupBy("is_threat").agg(F.sum("w_tc").alias("w_c"))
            params = full.join(totals, "is_threat").select(
                "is_threat", "term",
                F.log((F.col("w_tc") + 1.0) / (F.col("w_c") + F.lit(float(V)))).alias("log_prob"),
                F.log(F.col("n_c") / F.lit(float(max(n, 1)))).alias("log_prior"))
            # Two classes by at most max_features terms.
            self._params = self.spark.createDataFrame(params.collect(), params.schema)
        return self._params

    def trainable(self) -> bool:
        counts = {r["is_threat"]: r["n"] for r in
                  self.split().groupBy("is_threat").agg(F.count("*").alias("n")).collect()}
        return sum(counts.values()) > MIN_TRAIN_ROWS and counts.get(True, 0) > 0

    def predictions(self) -> DataFrame:
        """The key, ``actual`` and ``predicted`` for every test row."""
        params = self.parameters().collect()
        prior, prob = {}, {}
        for r in params:
            prior[r["is_threat"]] = r["log_prior"]
            prob.setdefault(r["is_threat"], {})[r["term"]] = r["log_prob"]
        test = self.vectors(self.split().where("is_test"))
        if not prior:
            return test.select(*self.corpus.key, F.col("is_threat").alias("actual"),
                               F.lit(False).alias("predicted"))
        predict = naive_bayes_udf(prior, prob)
        return test.select(*self.corpus.key, F.col("is_threat").alias("actual"),
                           predict("vector").alias("predicted"))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split per threat label: the first fifth of each class by hash is test."""
    return Model(spark, tables_dir).split().select(*POST_KEY, "is_threat", "is_test")


def tfidf_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1000 most frequent training terms with document frequency and smoothed idf."""
    return Model(spark, tables_dir).vocabulary()


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of every post row's L2-normalised TF-IDF weights."""
    v = Model(spark, tables_dir).vectors()
    return v.select(*POST_KEY, F.explode("vector").alias("e")).select(*POST_KEY, "e.term", "e.weight")


def naive_bayes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes log-probabilities and unsmoothed log-priors."""
    return Model(spark, tables_dir).parameters()


def naive_bayes_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted threat label of every test post."""
    return Model(spark, tables_dir).predictions()


def confusion_cells(pred: DataFrame) -> DataFrame:
    """Counts of all four (actual, predicted) cells, zeros included."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (False, True) for p in (False, True)],
                                 "actual boolean, predicted boolean")
    counts = pred.groupBy("actual", "predicted").agg(F.count("*").alias("rows"))
    return grid.join(counts, ["actual", "predicted"], "left") \
        .select("actual", "predicted", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def report_from_cells(cells: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy and both averages."""
    spark = cells.sparkSession
    c = {(r["actual"], r["predicted"]): r["rows"] for r in cells.collect()}
    total = sum(c.values())

    def div(a, b):
        return a / b if b else 0.0

    rows = []
    per = {}
    for cls in (False, True):
        tp = c.get((cls, cls), 0)
        predicted = c.get((False, cls), 0) + c.get((True, cls), 0)
        support = c.get((cls, False), 0) + c.get((cls, True), 0)
        p, r = div(tp, predicted), div(tp, support)
        f1 = div(2 * p * r, p + r)
        per[cls] = (p, r, f1, support)
        rows.append(("true" if cls else "false", p, r, f1, support))
    acc = div(c.get((False, False), 0) + c.get((True, True), 0), total)
    rows.append(("accuracy", acc, acc, acc, total))
    rows.append(("macro avg", *[sum(per[k][i] for k in per) / 2 for i in range(3)], total))
    rows.append(("weighted avg", *[div(sum(per[k][i] * per[k][3] for k in per), total)
                                   for i in range(3)], total))
    return spark.createDataFrame(rows, "label string, precision double, recall double, "
                                       "f1 double, support long")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual-by-predicted counts of the test posts, zero cells included."""
    return confusion_cells(Model(spark, tables_dir).predictions())


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, per-class precision/recall/F1/support and macro and weighted averages."""
    return report_from_cells(confusion_cells(Model(spark, tables_dir).predictions()))


def threat_terms(parameters: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms with the largest threat minus non-threat log-probability."""
    t = parameters.where("is_threat").select("term", F.col("log_prob").alias("lt"))
    f = parameters.where("not is_threat").select("term", F.col("log_prob").alias("lf"))
    diff = t.join(f, "term").select("term", (F.col("lt") - F.col("lf")).alias("diff"))
    return ranked(diff, [F.col("diff").desc(), F.col("term").asc()], k).select("rank", "term", "diff")


def top_predictive_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Terms with the largest threat minus non-threat log-probability."""
    return threat_terms(Model(spark, tables_dir).parameters(), k)


def train_and_store(model: Model, root: str, terms: int = 20) -> DataFrame:
    """Fit and evaluate; stores vocabulary, parameters, top terms, predictions, matrix and report under ``root``.

    Returns the hold-out predictions, or no rows when there is too little data to train.
    """
    spark = model.spark
    if not model.trainable():
        return model.split().select(*model.corpus.key, F.col("is_threat").alias("actual"),
                                    F.col("is_threat").alias("predicted")).limit(0)
    model.vocabulary().write.parquet(f"{root}/vocabulary")
    model.parameters().write.parquet(f"{root}/parameters")
    threat_terms(model.parameters(), terms).write.parquet(f"{root}/top_terms")
    model.predictions().write.parquet(f"{root}/predictions")
    stored = spark.read.parquet(f"{root}/predictions")
    cells = confusion_cells(stored)
    cells.write.parquet(f"{root}/confusion_matrix")
    report_from_cells(cells).write.parquet(f"{root}/classification_report")
    return stored


def train_threat_classifier(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Label posts, split them, fit and evaluate; everything is stored in a new folder.

    Returns the hold-out predictions, or no rows when there is too little data to train.
    """
    return train_and_store(Model(spark, tables_dir), out_dir or storage_path(spark, "classifier", "posts", uuid.uuid4().hex))


def train_listing_threat_classifier(spark: SparkSession, tables_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """The same for listings, by title and description."""
    return train_and_store(Model(spark, tables_dir, LISTINGS),
                           out_dir or storage_path(spark, "classifier", "listings", uuid.uuid4().hex))


# Reference SQL (DuckDB) of the split: rank within each label by the seeded hash.
STRATIFIED_SPLIT_SQL = with_ctes(POSTS_TEXT, TAGS, ROW_CATS) + """
, l AS (SELECT p.*, len(c.categories) > 0 AS is_threat FROM p JOIN cats c ON c._rid = p._rid),
r AS (SELECT *, row_number() OVER (PARTITION BY is_threat ORDER BY md5('42:' || CAST(post_id AS VARCHAR)),
                                   crawled_at, forum_name NULLS FIRST, thread_title NULLS FIRST,
                                   username NULLS FIRST, user_type NULLS FIRST, post_content NULLS FIRST,
                                   datetime NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY is_threat) AS n_c FROM l)
SELECT post_id, crawled_at, is_threat, rn <= ceil(n_c / 5.0) AS is_test FROM r"""

TFIDF_VOCABULARY_SQL = "WITH s AS (" + STRATIFIED_SPLIT_SQL + """),
copies AS (SELECT post_id, crawled_at, count(*) FILTER (WHERE NOT is_test) AS c FROM s GROUP BY 1, 2),
texts AS (SELECT DISTINCT post_id, crawled_at,
                 lower(coalesce(thread_title, '') || ' ' || coalesce(post_content, '')) AS _text
          FROM forum_posts),
tr AS (SELECT t.post_id, t.crawled_at, t._text, c.c FROM texts t JOIN copies c
         ON c.post_id = t.post_id AND c.crawled_at = t.crawled_at WHERE c.c > 0),
stop AS (SELECT term FROM term_lists WHERE list_name = 'stop_words'),
tok AS (SELECT post_id, crawled_at, c, unnest(regexp_extract_all(_text, '[\\pL\\pN_]{2,}')) AS term FROM tr),
per_doc AS (SELECT post_id, crawled_at, term, any_value(c) AS c, count(*) AS tf FROM tok
            WHERE term NOT IN (SELECT term FROM stop) GROUP BY 1, 2, 3),
st AS (SELECT term, sum(tf * c) AS count, sum(c) AS df FROM per_doc GROUP BY term),
n AS (SELECT sum(c) AS n FROM tr)
SELECT term, CAST(count AS BIGINT) AS count, CAST(df AS BIGINT) AS df, ln((1 + n.n) / (1 + df)) + 1 AS idf
FROM st, n ORDER BY count DESC, term LIMIT 1000"""

TFIDF_VECTORS_SQL = "WITH v AS (" + TFIDF_VOCABULARY_SQL + """),
d AS (SELECT row_number() OVER () AS _rid, post_id, crawled_at,
             lower(coalesce(thread_title, '') || ' ' || coalesce(post_content, '')) AS _text FROM forum_posts),
tok AS (SELECT _rid, post_id, crawled_at, unnest(regexp_extract_all(_text, '[\\pL\\pN_]{2,}')) AS term FROM d),
tf AS (SELECT _rid, any_value(post_id) AS post_id, any_value(crawled_at) AS crawled_at, tok.term, count(*) AS tf
       FROM tok JOIN v ON v.term = tok.term GROUP BY _rid, tok.term),
raw AS (SELECT tf.*, tf.tf * v.idf AS r FROM tf JOIN v ON v.term = tf.term)
SELECT post_id, crawled_at, term, r / sqrt(sum(r * r) OVER (PARTITION BY _rid)) AS weight FROM raw"""

NAIVE_BAYES_MODEL_SQL = "WITH s AS (" + STRATIFIED_SPLIT_SQL + "), vec AS (" + TFIDF_VECTORS_SQL + """),
v AS (SELECT term FROM (""" + TFIDF_VOCABULARY_SQL + """)),
keys AS (SELECT post_id, crawled_at, any_value(is_threat) AS is_threat,
                count(*) FILTER (WHERE NOT is_test) AS c FROM s GROUP BY 1, 2),
w1 AS (SELECT post_id, crawled_at, term, any_value(weight) AS weight FROM vec GROUP BY 1, 2, 3),
wtc AS (SELECT k.is_threat, w1.term, sum(k.c * w1.weight) AS w_tc
        FROM w1 JOIN keys k ON k.post_id = w1.post_id AND k.crawled_at = w1.crawled_at GROUP BY 1, 2),
cls AS (SELECT is_threat, sum(c) AS n_c FROM keys GROUP BY 1 HAVING sum(c) > 0),
grid AS (SELECT cls.is_threat, cls.n_c, v.term, coalesce(wtc.w_tc, 0) AS w_tc
         FROM cls CROSS JOIN v LEFT JOIN wtc ON wtc.is_threat = cls.is_threat AND wtc.term = v.term),
tot AS (SELECT is_threat, sum(w_tc) AS w_c FROM grid GROUP BY 1)
SELECT g.is_threat, g.term, ln((g.w_tc + 1) / (t.w_c + (SELECT count(*) FROM v))) AS log_prob,
       ln(g.n_c / (SELECT sum(n_c) FROM cls)) AS log_prior
FROM grid g JOIN tot t ON t.is_threat = g.is_threat"""

TOP_PREDICTIVE_TERMS_SQL = "WITH m AS (" + NAIVE_BAYES_MODEL_SQL + """),
d AS (SELECT a.term, a.log_prob - b.log_prob AS diff FROM m a JOIN m b ON a.term = b.term
      WHERE a.is_threat AND NOT b.is_threat)
SELECT CAST(row_number() OVER (ORDER BY diff DESC, term) AS INT) AS rank, term, diff
FROM d ORDER BY diff DESC, term LIMIT 20"""

NAIVE_BAYES_PREDICTIONS_SQL = "WITH s AS (" + STRATIFIED_SPLIT_SQL + "), m AS (" + NAIVE_BAYES_MODEL_SQL + \
    "), vec AS (" + TFIDF_VECTORS_SQL + """),
keys AS (SELECT post_id, crawled_at, any_value(is_threat) AS actual,
                count(*) FILTER (WHERE is_test) AS c FROM s GROUP BY 1, 2 HAVING count(*) FILTER (WHERE is_test) > 0),
w1 AS (SELECT post_id, crawled_at, term, any_value(weight) AS weight FROM vec GROUP BY 1, 2, 3),
pri AS (SELECT DISTINCT is_threat, log_prior FROM m),
sc AS (SELECT k.post_id, k.crawled_at, pri.is_threat,
              any_value(pri.log_prior) + coalesce(sum(w1.weight * m.log_prob), 0) AS score
       FROM keys k CROSS JOIN pri
       LEFT JOIN w1 ON w1.post_id = k.post_id AND w1.crawled_at = k.crawled_at
       LEFT JOIN m ON m.is_threat = pri.is_threat AND m.term = w1.term
       GROUP BY 1, 2, 3),
pred AS (SELECT post_id, crawled_at,
                coalesce(max(score) FILTER (WHERE is_threat), -1e308) >
                coalesce(max(score) FILTER (WHERE NOT is_threat), -1e308) AS predicted
         FROM sc GROUP BY 1, 2)
SELECT k.post_id, k.crawled_at, k.actual, p.predicted
FROM keys k JOIN pred p ON p.post_id = k.post_id AND p.crawled_at = k.crawled_at, range(k.c) AS r(i)"""

CONFUSION_MATRIX_SQL = "WITH pr AS (" + NAIVE_BAYES_PREDICTIONS_SQL + """)
SELECT g.actual, g.predicted, count(pr.actual) AS rows
FROM (SELECT a AS actual, b AS predicted FROM (VALUES (false), (true)) x(a), (VALUES (false), (true)) y(b)) g
LEFT JOIN pr ON pr.actual = g.actual AND pr.predicted = g.predicted
GROUP BY 1, 2"""
