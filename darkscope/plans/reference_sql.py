"""Shared pieces of the DuckDB reference SQL that states what several jobs return.

Tables are read as views named after them. Whole-word tests wrap every character that is
not a letter, digit or underscore (RE2's ``\\pL``/``\\pN`` classes) in a pair of ``\\x01``
markers, and the term the same way; a term then occurs as a whole word exactly where
``\\x01 term \\x01`` occurs in the marked text, so plain substring search and counting
replace per-row regular expressions.
"""

# The marked form of a text expression.
def marked(expr: str) -> str:
    return ("(chr(1) || regexp_replace(" + expr + ", '([^\\pL\\pN_])', chr(1) || '\\1' || chr(1), 'g')"
            " || chr(1))")

# Post rows with a row id (repeated rows stay distinct) and their lower-cased text.
POSTS_TEXT = """
p AS (
  SELECT *, row_number() OVER () AS _rid,
         lower(coalesce(thread_title, '') || ' ' || coalesce(post_content, '')) AS _text
  FROM forum_posts)"""
POSTS_TEXT = POSTS_TEXT.replace("AS _text", "AS _text, " + marked(
    "lower(coalesce(thread_title, '') || ' ' || coalesce(post_content, ''))") + " AS _marked")

LISTINGS_TEXT = """
p AS (
  SELECT *, row_number() OVER () AS _rid,
         lower(coalesce(title, '') || ' ' || coalesce(description, '')) AS _text,
         """ + marked("lower(coalesce(title, '') || ' ' || coalesce(description, ''))") + """ AS _marked,
         TRY_CAST(nullif(regexp_extract(price, '([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE) AS price_usd
  FROM market_listings)"""

# One row per (row id, matching category) of the rows of ``p``.
TAGS = """
kw AS (SELECT category, category_pos, keyword, keyword_pos, """ + marked("keyword") + """ AS _mk
       FROM threat_taxonomy),
tags AS (
  SELECT p._rid, kw.category, min(kw.category_pos) AS category_pos
  FROM p JOIN kw ON contains(p._marked, kw._mk)
  GROUP BY p._rid, kw.category)"""

# Matched categories of every row of ``p``, in category order (empty when none).
ROW_CATS = """
cats AS (
  SELECT p._rid, coalesce(list(t.category ORDER BY t.category_pos)
                          FILTER (WHERE t.category IS NOT NULL), []) AS categories
  FROM p LEFT JOIN tags t ON t._rid = p._rid
  GROUP BY p._rid)"""

POSTED_AT = """
CASE WHEN regexp_matches(regexp_replace(datetime, '^\\s+|\\s+$', '', 'g'),
       '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z?)?$')
     THEN TRY_CAST(regexp_replace(replace(regexp_replace(datetime, '^\\s+|\\s+$', '', 'g'), 'T', ' '),
                                  'Z$', '') AS TIMESTAMP) END"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


# Sentiment of every row of ``p`` as ``sent(_rid, sentiment)``: tokens with their 1-based
# positions, the lexicon joined on each token, booster and negation words among the three
# tokens before it, the weight around the first "but", then emphasis and normalisation.
def _look_back(list_cte: str, value: float | None) -> str:
    steps = (0.293, 0.27835, 0.2637)
    parts = []
    for j in (1, 2, 3):
        hit = f"(u.i > {j} AND list_contains({list_cte}.w, u.toks[u.i - {j}]))"
        parts.append(f"CASE WHEN {hit} THEN {steps[j - 1] if value is None else value} ELSE 0 END")
    return " + ".join(parts)


SENTIMENT = """
boost AS (SELECT coalesce(list(term), []) AS w FROM term_lists WHERE list_name = 'booster'),
neg AS (SELECT coalesce(list(term), []) AS w FROM term_lists WHERE list_name = 'negation'),
tk AS (SELECT _rid, _text, regexp_extract_all(_text, '[\\pL\\pN_'']+') AS toks FROM p),
u AS (SELECT _rid, toks, coalesce(list_position(toks, 'but'), 0) AS bp,
             unnest(range(1, len(toks) + 1)) AS i FROM tk),
v AS (SELECT u.*, l.valence AS v FROM u JOIN sentiment_lexicon l ON l.term = u.toks[u.i]),
c AS (SELECT u._rid,
             (u.v + sign(u.v) * (""" + _look_back("boost", None).replace("u.toks", "u.toks") + """))
             * pow(-0.74, """ + _look_back("neg", 1) + """)
             * CASE WHEN u.bp = 0 THEN 1.0 WHEN u.i < u.bp THEN 0.5 WHEN u.i > u.bp THEN 1.5 ELSE 1.0 END AS x
      FROM v AS u, boost, neg),
s AS (SELECT _rid, sum(x) AS s FROM c GROUP BY _rid),
e AS (SELECT tk._rid, s.s,
             least(length(tk._text) - length(replace(tk._text, '!', '')), 4) * 0.292
             + CASE WHEN length(tk._text) - length(replace(tk._text, '?', '')) > 3 THEN 0.96
                    WHEN length(tk._text) - length(replace(tk._text, '?', '')) > 1
                    THEN (length(tk._text) - length(replace(tk._text, '?', ''))) * 0.18 ELSE 0 END AS emph
      FROM tk LEFT JOIN s ON s._rid = tk._rid),
sent AS (SELECT _rid,
                CASE WHEN s IS NULL THEN 0.0
                     ELSE round((CASE WHEN s > 0 THEN s + emph WHEN s < 0 THEN s - emph ELSE 0 END)
                                / sqrt(pow(CASE WHEN s > 0 THEN s + emph WHEN s < 0 THEN s - emph ELSE 0 END, 2) + 15), 4)
                END AS sentiment
         FROM e)"""
