"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from importlib import import_module

import duckdb

TABLES = ("forum_posts", "market_listings", "post_dump_lines", "threat_taxonomy", "term_lists",
          "sentiment_lexicon")
JOB_MODULES = ("darkscope.plans.posts", "darkscope.plans.listings", "darkscope.plans.graphs",
               "darkscope.plans.state_jobs", "darkscope.plans.classifier",
               "darkscope.plans.text_mining", "darkscope.plans.topics", "darkscope.plans.similarity",
               "darkscope.plans.ingest", "darkscope.streaming.jobs")


def job(name: str):
    for m in JOB_MODULES:
        mod = import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, digits: int = 6):
    if isinstance(v, float):
        return round(v, digits) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if type(v).__name__ == "Decimal":
        return round(float(v), digits)
    return v


def canon(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def mismatch(spark_rows, duck, limit: int = 3) -> str:
    """Empty when both row sets agree; floats agree within 1e-9 (summation order differs)."""
    a, b = canon(spark_rows, 12), canon(duck, 12)
    if len(a) == len(b):
        ka = sorted(a, key=lambda r: repr(_norm(r, 3)))
        kb = sorted(b, key=lambda r: repr(_norm(r, 3)))
        if all(_close(x, y) for x, y in zip(ka, kb)):
            return ""
    a, b = canon(spark_rows), canon(duck)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    return (f"{len(a)} vs {len(b)} rows; only in Spark: {sorted(sa - sb, key=repr)[:limit]}; "
            f"only in DuckDB: {sorted(sb - sa, key=repr)[:limit]}")
