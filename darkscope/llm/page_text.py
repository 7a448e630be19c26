"""Main text of web pages, without the text that a site repeats around it.

A page is read as a stream of blocks. Menus, headers, footers, sidebars, notices, adverts, forms and
comments go by their element or its class; all other text inside a marked article is its text. The
blocks outside marked articles, of all pages of a host, are compared with a suffix array: a block that
mostly consists of long strings which also occur on different pages is part of the site. On pages
without a marked article such blocks go, and the unique ones stay. Pages with equal streams are one
page under several addresses, and repeats within a page do not count. Text of a marked article is
never judged by repetition, because articles are reprinted and quoted.

A null or empty page has the empty text. Page ids must be unique and not null.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkscope.llm.repeats import covered, repeated_spans
from darkscope.llm.tables import Scratch
from darkscope.sources.tables import read_table

#: Bytes from which a string that a host repeats marks boilerplate.
BOILERPLATE_BYTES = 48

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SITE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|sidebar|menu|nav\w*|breadcrumbs?"
    r"|comments?|disqus|repl(?:y|ies)|related|share|sharing|social|newsletter|subscribe|popup|modal|footer|masthead"
    r"|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
SITE_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
ARTICLE_ELEMENTS = {"article", "main"}
VOID_ELEMENTS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "li", "dd", "dt", "td", "th"}
BLOCKS = PROSE | SITE_ELEMENTS | ARTICLE_ELEMENTS | {
    "address", "body", "caption", "center", "details", "div", "dl", "fieldset", "figure", "header", "hr", "html", "ol",
    "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}


def page_blocks(page: str) -> list[tuple[str, bool]]:
    """Visible blocks outside site elements, each with whether it is known to be article text."""
    blocks: list[tuple[str, bool]] = []
    pieces: list[str] = []
    stack: list[tuple[str, bool, bool]] = [("", False, False)]  # element, inside the site's own parts, inside an article

    def close() -> None:
        _, site, article = stack[-1]
        text = " ".join(html.unescape("".join(pieces)).split())
        if text and not site:
            blocks.append((text, article))
        pieces.clear()

    at = 0
    for token in TOKEN.finditer(page):
        pieces.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        if name in BLOCKS:
            close()
        if name in VOID_ELEMENTS:
            continue
        if not token[2]:
            _, site, article = stack[-1]
            labels = " ".join(a or b or c for a, b, c in NAMES.findall(token[4])) if token[4] else ""
            site = site or name in SITE_ELEMENTS or (name == "header" and not article) or (
                name in BLOCKS and name not in ARTICLE_ELEMENTS | {"body", "html"} and bool(SITE_NAME.search(labels)))
            if name in BLOCKS and name not in PROSE or site != stack[-1][1]:
                stack.append((name, site, article or name in ARTICLE_ELEMENTS))
        elif any(name == open_name for open_name, _, _ in stack):
            while stack.pop()[0] != name:
                pass
    pieces.append(page[at:] if "<" not in page[at:] else page[at:page.index("<", at)])
    close()
    return blocks


def block_column(pages: DataFrame) -> DataFrame:
    @F.arrow_udf("array<struct<text: string, known: boolean>>")
    def blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("known", pa.bool_())]))
        for column in batches:
            yield pa.array([[{"text": t, "known": k} for t, k in page_blocks(page.as_py() or "")] for page in column], kind)

    return pages.select("page_id", "url", blocks("html").alias("blocks"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""

    @F.arrow_udf("string")
    def unique_text(blocks: pa.Array, spans: pa.Array) -> pa.Array:
        texts = []
        for page, repeats in zip(blocks.to_pylist(), spans.to_pylist(), strict=True):
            sizes = [0 if b["known"] else len(b["text"].encode()) + 1 for b in page]
            ends = np.cumsum(sizes)
            bounds = np.array([[s["start"], s["stop"]] for s in repeats or []], np.int64).reshape(-1, 2)
            gone = covered(bounds[:, 0], bounds[:, 1], int(ends[-1]) if len(ends) else 0)
            marked = any(b["known"] for b in page)
            texts.append("\n".join(b["text"] for b, n, end in zip(page, sizes, ends, strict=True)
                                   if b["known"] or not marked and 2 * gone[end - n:end].sum() < n))
        return pa.array(texts, pa.string())

    scratch = Scratch(pages.sparkSession, "page_text")
    read = scratch.store(block_column(pages))
    unknown = F.filter("blocks", lambda b: ~b["known"])
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    streams = read.where(F.size(unknown) > 0).select(
        F.col("page_id").alias("doc_id"), F.xxhash64(host).alias("scope"),
        F.concat(F.array_join(F.transform(unknown, lambda b: b["text"]), "\n"), F.lit("\n")).alias("text"))
    spans = repeated_spans(streams, BOILERPLATE_BYTES, across=True).withColumnRenamed("doc_id", "page_id")
    return read.join(spans, "page_id", "left").select("page_id", "url", F.when(
        F.size(unknown) > 0, unique_text("blocks", "spans")).otherwise(F.array_join("blocks.text", "\n")).alias("text"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages", ("page_id", "url", "html"))
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
