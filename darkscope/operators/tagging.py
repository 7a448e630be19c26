"""Whole-word matching of text against the threat taxonomy.

A keyword made only of word characters matches exactly when it equals one token of the
text, so those keywords are matched by one tokenisation and a hash-set membership test per
token. Keywords with other characters (``zero-day``, ``remote access``) are matched with one
look-around regular expression each. Everything is one projection; nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkscope.functions.text import col_of, conditional_list, is_word, whole_word_pattern, word_tokens
from darkscope.sources.tables import Taxonomy


def matched_keywords(text, taxonomy: Taxonomy, tokens=None) -> Column:
    """Distinct taxonomy keywords that occur in the (lower-cased) text as whole words."""
    t = col_of(text)
    toks = word_tokens(t) if tokens is None else col_of(tokens)
    kws = taxonomy.keywords()
    single = [k for k in kws if is_word(k)]
    other = [k for k in kws if not is_word(k)]
    parts = []
    if single:
        # A hash-based, code-generated set intersection with the keyword literal.
        parts.append(F.array_intersect(toks, F.lit(single)))
    if other:
        # A plain substring test first: the look-around pattern only runs on texts that
        # contain the phrase at all.
        parts.append(conditional_list(
            [((F.instr(t, k) > 0) & t.rlike(whole_word_pattern(k)), F.lit(k)) for k in other]))
    if not parts:
        return F.array().cast("array<string>")
    return reduce(F.array_union, parts)


def categories_from_keywords(matched, taxonomy: Taxonomy) -> Column:
    """Categories with at least one matched keyword, in ``category_pos`` order.

    The matched-keyword array is referenced once: each keyword is mapped to the indexes of
    its categories, which are sorted and turned into names. Referencing it once matters
    because predicates on the categories are pushed down by substituting this expression,
    and one reference per category would multiply its size by the number of categories.
    """
    index: dict[str, list[int]] = {}
    for i, (_, _, kws) in enumerate(taxonomy.categories):
        for k in kws:
            index.setdefault(k, []).append(i)
    keys = sorted(index)
    kw_map = F.map_from_arrays(F.lit(keys).cast("array<string>"),
                               F.lit([index[k] for k in keys]).cast("array<array<int>>"))
    names = F.lit(taxonomy.names).cast("array<string>")
    idx = F.array_sort(F.array_distinct(F.flatten(
        F.transform(col_of(matched), lambda k: F.coalesce(F.try_element_at(kw_map, k),
                                                          F.array().cast("array<int>"))))))
    return F.transform(idx, lambda i: F.element_at(names, i + 1))


def tag_categories(df: DataFrame, text_col: str, taxonomy: Taxonomy,
                   out: str = "threat_categories", flag: str | None = "is_threat") -> DataFrame:
    """Add the matched categories (``array<string>``) and, optionally, the threat flag.

    The matched keywords are staged in their own column first, so the per-category tests
    read one materialised array instead of re-tokenising the text once per category.
    """
    staged = df.withColumn("_kw", matched_keywords(text_col, taxonomy))
    staged = staged.withColumn(out, categories_from_keywords("_kw", taxonomy))
    if flag:
        # every keyword has a category, so the flag needs no categories where only it is read
        staged = staged.withColumn(flag, F.size("_kw") > 0)
    return staged.drop("_kw")


def category_keyword_rows(df: DataFrame, text_col: str, taxonomy: Taxonomy,
                          keep: list[str]) -> DataFrame:
    """Long form: one row per input row and matching category, with its matched keywords.

    ``matched_keywords`` lists the category's keywords found in the text, in keyword order.
    """
    staged = df.select(*keep, matched_keywords(text_col, taxonomy).alias("_kw"))
    per_cat = conditional_list(
        [(F.arrays_overlap(F.col("_kw"), F.lit(list(kws))),
          F.struct(F.lit(name).alias("category"),
                   conditional_list([(F.array_contains(F.col("_kw"), F.lit(k)), F.lit(k))
                                     for k in kws]).alias("matched_keywords")))
         for name, _, kws in taxonomy.categories],
        "struct<category:string,matched_keywords:array<string>>")
    return (staged.select(*keep, F.explode(per_cat).alias("_m"))
            .select(*keep, "_m.category", "_m.matched_keywords"))


def risk_level(categories, none_level: str = "LOW") -> Column:
    """HIGH for two or more detected categories, MEDIUM for one, else ``none_level``."""
    n = F.size(col_of(categories))
    return F.when(n >= 2, "HIGH").when(n == 1, "MEDIUM").otherwise(F.lit(none_level))
