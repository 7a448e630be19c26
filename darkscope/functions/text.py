"""Text and token column functions.

Word characters are Unicode letters, digits and the underscore, as in Python's ``\\w``. All
tokenising is done with Java regular expressions inside the JVM, so it stays in whole-stage
code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CLASS = r"\p{L}\p{N}_"
WORD_RUN = rf"[{WORD_CLASS}]+"
# Runs of two or more word characters: the token rule of the TF-IDF vectoriser.
LONG_WORD_RUN = rf"[{WORD_CLASS}]{{2,}}"
# Sentiment tokens also keep apostrophes, so that "don't" stays one token.
SENTIMENT_RUN = rf"[{WORD_CLASS}']+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def combined_text(title, body) -> Column:
    """Lower-cased ``title + ' ' + body`` with nulls read as empty text; two nulls give ' '."""
    return F.lower(F.concat(F.coalesce(col_of(title), F.lit("")), F.lit(" "),
                            F.coalesce(col_of(body), F.lit(""))))


def word_tokens(text) -> Column:
    """Maximal runs of word characters, in text order."""
    return F.regexp_extract_all(col_of(text), F.lit(WORD_RUN), 0)


def long_word_tokens(text) -> Column:
    return F.regexp_extract_all(col_of(text), F.lit(LONG_WORD_RUN), 0)


def sentiment_tokens(text) -> Column:
    return F.regexp_extract_all(col_of(text), F.lit(SENTIMENT_RUN), 0)


def is_word(term: str) -> bool:
    """True when a term is made only of word characters, so it equals one whole token."""
    return bool(term) and all(ch.isalnum() or ch == "_" for ch in term)


def regex_literal(term: str) -> str:
    """Escape a term for a Java regular expression: every non-alphanumeric gets a backslash."""
    return "".join(ch if ch.isalnum() or ch == "_" else "\\" + ch for ch in term)


def whole_word_pattern(term: str) -> str:
    """Pattern for ``term`` with no word character just before or after it."""
    return rf"(?<![{WORD_CLASS}]){regex_literal(term)}(?![{WORD_CLASS}])"


def count_char(text, ch: str) -> Column:
    """How many times one character occurs in the text."""
    t = col_of(text)
    return F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))


def term_counts(tokens) -> Column:
    """Distinct tokens of an array with their counts, as ``array<struct<term, tf>>``.

    The tokens are sorted once; the start index of every run of equal tokens gives each term
    and its count in one linear pass, so long documents stay cheap and nothing is shuffled.
    """
    s = F.array_sort(col_of(tokens))
    n = F.size(s)
    starts = F.when(n > 0, F.filter(F.sequence(F.lit(0), n - 1),
                                    lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)))) \
        .otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda p, j: F.struct(
        F.get(s, p).alias("term"),
        (F.coalesce(F.get(starts, j + 1), n) - p).alias("tf")))


def md5_order_key(*parts) -> Column:
    """Lower-case hex MD5 of the parts concatenated as UTF-8 text: the seeded ordering key."""
    return F.md5(F.concat(*[col_of(p) for p in parts]))


def conditional_list(items, element_type: str = "string") -> Column:
    """Array of the values whose condition holds, in the given order.

    ``items`` are ``(condition, value)`` pairs. Built from ``concat`` of one-element arrays,
    which stays inside whole-stage code generation (``array_compact`` is a lambda and does not).
    """
    empty = F.array().cast(f"array<{element_type}>")
    parts = [F.when(cond, F.array(val)).otherwise(empty) for cond, val in items]
    if not parts:
        return empty
    return F.concat(*parts) if len(parts) > 1 else parts[0]
