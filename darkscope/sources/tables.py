"""Reading the input tables.

The three large tables (forum posts, market listings, raw dump lines) are read lazily as
DataFrames so that Spark can prune columns and push filters into the Parquet scan. The three
configuration tables (taxonomy, term lists, lexicon) are small and fixed in size; they are
collected once, with a checked size bound, and compiled into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTS = "forum_posts"
LISTINGS = "market_listings"
DUMP_LINES = "post_dump_lines"
TAXONOMY = "threat_taxonomy"
TERM_LISTS = "term_lists"
LEXICON = "sentiment_lexicon"

POST_COLUMNS = ("post_id", "forum_name", "thread_title", "username", "user_type",
                "post_content", "datetime", "crawled_at")
LISTING_COLUMNS = ("listing_id", "title", "description", "price", "seller", "category",
                   "seller_location", "availability", "quantity_in_stock", "scraped_at")
DUMP_COLUMNS = ("dump_id", "line_no", "line")

# Names the number of partitions that the large tables are dealt to after reading. Unset, they
# keep the splits of their files, which suits tables of many files or row groups.
SCAN_PARTITIONS_SETTING = "spark.darkscope.scan.partitions"

# Upper bound on the rows of any configuration table that is compiled into expressions.
MAX_CONFIG_ROWS = 200_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               required: tuple[str, ...] = ()) -> DataFrame:
    """Read one Parquet table and check that the named columns exist."""
    df = spark.read.parquet(table_path(root, name))
    require_columns(df, required, name)
    return df


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Deal a scan anew by its row key if the session asks for it.

    A table stored as one large row group is read by one task, whatever the number of cores; one
    shuffle then lets all of them share the work. Hashing on the row key keeps the placement the
    same when a task is retried.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS_SETTING, None)
    return df.repartition(int(partitions), *keys) if partitions else df


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, POSTS, POST_COLUMNS), ("post_id", "crawled_at"))


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, LISTINGS, LISTING_COLUMNS), ("listing_id", "scraped_at"))


def read_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, DUMP_LINES, DUMP_COLUMNS), ("dump_id", "line_no"))


def collect_bounded(df: DataFrame, max_rows: int = MAX_CONFIG_ROWS, what: str = "table"):
    """Collect a small table, refusing one that is larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not a configuration table")
    return rows


@dataclass(frozen=True)
class Taxonomy:
    """Threat categories in ``category_pos`` order, each with its keywords in ``keyword_pos`` order."""

    categories: tuple[tuple[str, int, tuple[str, ...]], ...]

    @property
    def names(self) -> list[str]:
        return [c[0] for c in self.categories]

    @property
    def positions(self) -> dict[str, int]:
        return {c[0]: c[1] for c in self.categories}

    def keywords(self) -> list[str]:
        seen: dict[str, None] = {}
        for _, _, kws in self.categories:
            for k in kws:
                seen.setdefault(k, None)
        return list(seen)


def taxonomy_from_rows(rows) -> Taxonomy:
    """Build a :class:`Taxonomy` from ``(category, category_pos, keyword, keyword_pos)`` rows."""
    by_cat: dict[str, dict] = {}
    for r in rows:
        entry = by_cat.setdefault(r["category"], {"pos": r["category_pos"], "kws": []})
        entry["kws"].append((r["keyword_pos"], r["keyword"].lower()))
    cats = []
    for name, entry in by_cat.items():
        kws = tuple(k for _, k in sorted(entry["kws"]) if k)
        if not kws:
            raise ValueError(f"taxonomy category {name!r} has no keywords")
        cats.append((name, entry["pos"], kws))
    if not cats:
        raise ValueError("the taxonomy is empty")
    cats.sort(key=lambda c: (c[1], c[0]))
    return Taxonomy(tuple(cats))


def load_taxonomy(df: DataFrame) -> Taxonomy:
    require_columns(df, ("category", "category_pos", "keyword", "keyword_pos"), "taxonomy")
    rows = collect_bounded(df.select("category", "category_pos", "keyword", "keyword_pos"),
                           what="taxonomy")
    return taxonomy_from_rows(rows)


def load_term_lists(df: DataFrame) -> dict[str, tuple[str, ...]]:
    """All named word lists, each in ``term_pos`` order."""
    require_columns(df, ("list_name", "term_pos", "term"), "term lists")
    rows = collect_bounded(df.select("list_name", "term_pos", "term"), what="term lists")
    lists: dict[str, list] = {}
    for r in rows:
        lists.setdefault(r["list_name"], []).append((r["term_pos"], r["term"]))
    return {k: tuple(t for _, t in sorted(v)) for k, v in lists.items()}


def load_lexicon(df: DataFrame) -> dict[str, float]:
    require_columns(df, ("term", "valence"), "sentiment lexicon")
    rows = collect_bounded(df.select("term", "valence"), what="sentiment lexicon")
    return {r["term"]: float(r["valence"]) for r in rows}


@dataclass
class Inputs:
    """Lazy access to every table of one data folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def posts(self) -> DataFrame:
        return read_posts(self.spark, self.root)

    def listings(self) -> DataFrame:
        return read_listings(self.spark, self.root)

    def dump_lines(self) -> DataFrame:
        return read_dump_lines(self.spark, self.root)

    def taxonomy_table(self) -> DataFrame:
        return read_table(self.spark, self.root, TAXONOMY)

    def term_lists_table(self) -> DataFrame:
        return read_table(self.spark, self.root, TERM_LISTS)

    def lexicon_table(self) -> DataFrame:
        return read_table(self.spark, self.root, LEXICON)

    def taxonomy(self) -> Taxonomy:
        if "taxonomy" not in self._cache:
            self._cache["taxonomy"] = load_taxonomy(self.taxonomy_table())
        return self._cache["taxonomy"]

    def term_lists(self) -> dict[str, tuple[str, ...]]:
        if "terms" not in self._cache:
            self._cache["terms"] = load_term_lists(self.term_lists_table())
        return self._cache["terms"]

    def term_list(self, name: str) -> tuple[str, ...]:
        return self.term_lists().get(name, ())

    def lexicon(self) -> dict[str, float]:
        if "lexicon" not in self._cache:
            self._cache["lexicon"] = load_lexicon(self.lexicon_table())
        return self._cache["lexicon"]

    def empty_posts(self) -> DataFrame:
        return self.posts().where(F.lit(False))
