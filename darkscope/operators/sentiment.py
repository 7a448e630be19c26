"""Lexicon-and-rule compound sentiment.

Rules, applied to the lower-cased text's tokens (runs of word characters and apostrophes):

* a token in the lexicon contributes its valence ``v``;
* a booster word 1, 2 or 3 tokens before it adds 0.293, 0.27835 or 0.2637 times ``sign(v)``;
* each negation word among the 3 tokens before it multiplies the result by -0.74;
* when the token ``but`` occurs, contributions before its first occurrence are halved and
  those after it are multiplied by 1.5;
* a non-zero sum ``s`` grows in magnitude by 0.292 per ``!`` (at most 4), and by 0.18 per
  ``?`` when there are 2 or 3 of them, or 0.96 when there are more;
* the score is ``s / sqrt(s*s + 15)`` rounded to 4 decimals, 0.0 without lexicon tokens.

The rules look at each token's neighbours and at hash lookups in the lexicon, which Spark's
higher-order functions can only run interpreted, with a linear scan per map lookup. The
scorer is therefore a small Arrow-batched pandas UDF: rows are scored where they lie, in
parallel, with no shuffle; the lexicon and word lists travel with the function.
"""

from __future__ import annotations

import math

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from darkscope.functions.text import SENTIMENT_RUN, col_of

# Constants of the scoring rules.
BOOSTER_STEPS = (0.293, 0.27835, 0.2637)
NEGATION_FACTOR = -0.74
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAIM_STEP = 0.292
EXCLAIM_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MANY = 0.96
NORMALISER = 15.0

# Cuts of the two sentiment scales.
MARKET_CUTS = (0.3, 0.7)
FORUM_CUTS = (-0.1, 0.1)

_TOKEN = regex.compile(SENTIMENT_RUN)


def score_text(text: str | None, lexicon: dict[str, float], boosters, negations) -> float:
    """Compound score of one lower-cased text."""
    if not text:
        return 0.0
    toks = _TOKEN.findall(text)
    try:
        but_at = toks.index("but")
    except ValueError:
        but_at = -1
    total, found = 0.0, False
    for i, tok in enumerate(toks):
        v = lexicon.get(tok)
        if v is None:
            continue
        found = True
        sign = (v > 0) - (v < 0)
        for j, step in enumerate(BOOSTER_STEPS, start=1):
            if i - j >= 0 and toks[i - j] in boosters:
                v += step * sign
        for j in (1, 2, 3):
            if i - j >= 0 and toks[i - j] in negations:
                v *= NEGATION_FACTOR
        if but_at >= 0:
            if i < but_at:
                v *= BEFORE_BUT
            elif i > but_at:
                v *= AFTER_BUT
        total += v
    if not found:
        return 0.0
    if total != 0:
        emphasis = min(text.count("!"), EXCLAIM_MAX) * EXCLAIM_STEP
        q = text.count("?")
        if q > 3:
            emphasis += QUESTION_MANY
        elif q > 1:
            emphasis += q * QUESTION_STEP
        total = total + emphasis if total > 0 else total - emphasis
    return round(total / math.sqrt(total * total + NORMALISER), 4)


def sentiment_udf(lexicon: dict[str, float], boosters, negations):
    """A pandas UDF scoring a column of lower-cased texts."""
    lex = {str(k): float(v) for k, v in lexicon.items()}
    boost, neg = frozenset(boosters), frozenset(negations)

    @F.pandas_udf(T.DoubleType())
    def _score(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(t, lex, boost, neg) for t in texts], dtype="float64")

    return _score


def sentiment_score(text, lexicon: dict[str, float], boosters, negations) -> Column:
    """Compound score in [-1, 1] of one (lower-cased) text column."""
    return sentiment_udf(lexicon, boosters, negations)(col_of(text))


def score_sentiment(df: DataFrame, text_col: str, lexicon: dict[str, float], boosters,
                    negations, out: str = "sentiment") -> DataFrame:
    """Add the compound score of ``text_col``."""
    return df.withColumn(out, sentiment_score(text_col, lexicon, boosters, negations))


def sentiment_label(score, cuts: tuple[float, float]) -> Column:
    """``positive`` above the upper cut, ``negative`` below the lower cut, else ``neutral``."""
    s = col_of(score)
    low, high = cuts
    return F.when(s > high, "positive").when(s < low, "negative").otherwise("neutral")


def sentiment_band_filter(score, band: str) -> Column:
    """Predicate of the 0.3/0.7 search bands: positive, negative, neutral or all."""
    s = col_of(score)
    low, high = MARKET_CUTS
    if band == "positive":
        return s > high
    if band == "negative":
        return s < low
    if band == "neutral":
        return s.between(low, high)
    if band == "all":
        return F.lit(True)
    raise ValueError(f"unknown sentiment band {band!r}")
