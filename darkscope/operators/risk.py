"""Rule-based risk score and tone factors of listings.

Terms are tested by substring presence in the lower-cased text (``now`` is present in
``known``), and each term counts at most once. Every rule is a column expression over one
row, so scoring is a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkscope.functions.parsing import digits_and_dots_number
from darkscope.functions.text import col_of, conditional_list

# Points of the risk rules.
TWO_CATEGORY_POINTS = 30
ONE_CATEGORY_POINTS = 15
HIGH_RISK_POINTS = 5
MEDIUM_RISK_POINTS = 2
CHEAP_PRICE, CHEAP_POINTS = 10.0, 5
DEAR_PRICE, DEAR_POINTS = 500.0, 3
URGENCY_POINTS = 2
TECHNICAL_MIN, TECHNICAL_POINTS = 3, 5
# Score bands.
SIGNIFICANT_FROM = 25
MODERATE_FROM = 10
# Weights of the content score of the tone factors.
TONE_WEIGHTS = {"positive": 0.1, "service": 0.08, "negative": -0.15, "concealment": -0.1}
TONE_TECHNICAL_MIN = 3
TONE_LISTS = ("positive", "service", "negative", "concealment", "technical")


def present_count(text, terms) -> Column:
    """Number of distinct terms that occur in the text as substrings."""
    t = col_of(text)
    terms = list(dict.fromkeys(terms))
    if not terms:
        return F.lit(0)
    return sum((F.instr(t, term) > 0).cast("int") for term in terms)


def risk_factors(text, price, categories, lists: dict[str, tuple[str, ...]]) -> list[tuple[str, Column, Column]]:
    """Code, points and sentence of every risk factor, in the order in which they are named."""
    cats = col_of(categories)
    n_cat = F.size(cats)
    cat_pts = F.when(n_cat >= 2, TWO_CATEGORY_POINTS).when(n_cat == 1, ONE_CATEGORY_POINTS).otherwise(0)
    high, medium, urgency, technical = (present_count(text, lists.get(f"risk_{name}", ()))
                                        for name in ("high", "medium", "urgency", "technical"))
    p = digits_and_dots_number(price)
    price_pts = F.when(p < CHEAP_PRICE, CHEAP_POINTS).when(p > DEAR_PRICE, DEAR_POINTS).otherwise(0)
    # a lambda binds the price, so that it is parsed once and not for every use within the formatting
    money = F.get(F.transform(F.array(p), printf_two_decimals), 0)

    def filled(before: str, value: Column, after: str) -> Column:
        return F.concat(F.lit(before), value.cast("string"), F.lit(after))

    return [
        ("categories", cat_pts, F.when(n_cat >= 2, filled(
            "Multiple threat categories (", n_cat, ") indicate sophisticated malicious operations")).otherwise(filled(
                "Single threat category (", F.get(cats, 0), ") detected with focused malicious intent"))),
        ("high_risk", high * HIGH_RISK_POINTS, filled(
            "Contains ", high, " high-risk keywords indicating explicit malicious activities")),
        ("medium_risk", medium * MEDIUM_RISK_POINTS, filled(
            "Contains ", medium, " medium-risk technical terms suggesting tool-based threats")),
        ("price", price_pts, F.when(p < CHEAP_PRICE, filled(
            "Extremely low price ($", money, ") suggests scam or mass-distribution tactics")).otherwise(filled(
                "High price ($", money, ") indicates premium malicious services"))),
        ("urgency", urgency * URGENCY_POINTS, filled(
            "Uses ", urgency, " urgency tactics to pressure potential victims")),
        ("technical", F.when(technical >= TECHNICAL_MIN, TECHNICAL_POINTS).otherwise(0), filled(
            "Technical sophistication (", technical, " advanced terms) suggests professional criminal operations")),
    ]


def risk_columns(text, price, categories, lists: dict[str, tuple[str, ...]]) -> dict[str, Column]:
    """Score, band and the first three factors that fired, as a dict of columns."""
    factors = risk_factors(text, price, categories, lists)
    score = sum(points for _, points, _ in factors).cast("int")
    band = (F.when(score >= SIGNIFICANT_FROM, "significant")
            .when(score >= MODERATE_FROM, "moderate").otherwise("minimal"))
    fired = conditional_list([(points > 0, F.lit(code)) for code, points, _ in factors])
    return {"risk_score": score, "risk_band": band, "top_factors": F.slice(fired, 1, 3)}


# What the bands of the risk score say about a posting.
RISK_BAND_WORDS = {"significant": "presents significant security threats", "moderate": "shows moderate threat indicators",
                   "minimal": "has minimal threat indicators"}


def with_risk_explanation(rows: DataFrame, text: str, price: str, categories: str,
                          lists: dict[str, tuple[str, ...]]) -> DataFrame:
    """Add ``risk_score``, ``risk_band`` and an ``explanation``: both, and the first three factors that fired, in sentences.

    The score and the sentences become columns first, as each is used several times.
    """
    cols = risk_columns(text, price, categories, lists)
    fired = conditional_list([(points > 0, sentence) for _, points, sentence in risk_factors(text, price, categories, lists)])
    rows = rows.withColumns({"risk_score": cols["risk_score"], "risk_band": cols["risk_band"], "explanation": F.slice(fired, 1, 3)})
    reasons = F.when(F.size("explanation") > 0, F.concat(F.lit("Key factors: "), F.array_join("explanation", "; "), F.lit("."))) \
        .otherwise("No significant risk factors identified in content analysis.")
    return rows.withColumn("explanation", F.concat(
        F.lit("Risk assessment score: "), F.col("risk_score").cast("string"), F.lit("/100. This posting "),
        band_text(F.col("risk_band"), RISK_BAND_WORDS), F.lit(". "), reasons))


def band_text(band: Column, words: dict[str, str]) -> Column:
    """The text that belongs to a band."""
    return F.coalesce(*[F.when(band == name, text) for name, text in words.items()])


def tone_columns(text, lists: dict[str, tuple[str, ...]]) -> dict[str, Column]:
    """Counts of present tone terms per list and the weighted content score."""
    counts = {name: present_count(text, lists.get(f"tone_{name}", ())).cast("int")
              for name in TONE_LISTS}
    content = sum(counts[k] * w for k, w in TONE_WEIGHTS.items())
    return {**counts, "content_score": content.cast("double")}


def fired_tones(counts: dict[str, Column], labels: dict[str, Column]) -> Column:
    """Labels of the first three tone factors that fired, in list order; technical needs three terms."""
    fired = [(counts[name] > (TONE_TECHNICAL_MIN - 1 if name == "technical" else 0), labels[name])
             for name in TONE_LISTS]
    return F.slice(conditional_list(fired), 1, 3)


def tone_factors(counts: dict[str, Column]) -> Column:
    """Names of the first three tone factors that fired."""
    return fired_tones(counts, {name: F.lit(name) for name in TONE_LISTS})


# What follows the number of terms of a tone factor.
TONE_WORDS = {
    "positive": "positive marketing terms (quality/reliability focus)",
    "service": "customer service oriented terms",
    "negative": "aggressive/hostile terms indicating malicious intent",
    "concealment": "concealment/evasion terms",
    "technical": "technical terms suggesting professional approach",
}
# What a tone band means, and how to read it on a criminal market.
TONE_MEANING = {
    "positive": "This indicates optimistic or promotional language designed to attract customers.",
    "negative": "This reflects hostile, aggressive, or explicitly harmful language patterns.",
    "neutral": "This suggests factual, technical, or business-like communication without strong emotional bias.",
}
TONE_READING = {
    "positive": "High positive sentiment in criminal contexts often indicates sophisticated marketing tactics "
                "to build trust and credibility.",
    "negative": "Negative sentiment typically correlates with explicit criminal intent and aggressive cyber activities.",
    "neutral": "Neutral sentiment may indicate professional criminal services attempting to appear legitimate "
               "through objective descriptions.",
}


def tone_explanation(score, band, counts: dict[str, Column]) -> Column:
    """Tone band, score, the first three tone factors with their term counts and the reading of the band."""
    tone = col_of(band)
    fired = fired_tones(counts, {name: F.concat(counts[name].cast("string"), F.lit(" " + TONE_WORDS[name])) for name in TONE_LISTS})
    analysis = F.when(F.size(fired) > 0, F.concat(F.lit("Content analysis reveals: "), F.array_join(fired, "; "), F.lit(". "))) \
        .otherwise("")
    return F.concat(F.initcap(tone), F.lit(" sentiment detected (score: "), printf_two_decimals(score), F.lit("). "),
                    band_text(tone, TONE_MEANING), F.lit(" "), analysis, band_text(tone, TONE_READING))


def printf_two_decimals(value) -> Column:
    """``printf('%.2f')`` of a double, rounding on its exact binary value like C does.

    A value whose shortest decimal form ends in 5 at the third decimal is a tie only in
    appearance; whether it rounds up depends on the binary value being just above or below
    it. Such values are resolved with exact integer arithmetic on the double's mantissa.
    """
    v = col_of(value).cast("double")
    a = F.abs(v)
    k = F.round(a * 10000).cast("long")
    tie = (F.abs(a * 10000 - k) < 1e-6) & (F.pmod(k, F.lit(100)) == 50)
    e = F.floor(F.log2(a)).cast("int")
    e = F.when(F.pow(F.lit(2.0), e) > a, e - 1).when(F.pow(F.lit(2.0), e + 1) <= a, e + 1).otherwise(e)
    shift = F.lit(52) - e
    mantissa = (a * F.pow(F.lit(2.0), shift)).cast("decimal(20,0)")
    # 2**shift built from two factors below 2**53, so each converts to a decimal exactly.
    half = F.floor(shift / 2)
    scale = (F.pow(F.lit(2.0), half).cast("decimal(20,0)")
             * F.pow(F.lit(2.0), shift - half).cast("decimal(20,0)"))
    diff = mantissa * F.lit(10000).cast("decimal(20,0)") - k.cast("decimal(20,0)") * scale
    m = (k - 50) / 100
    down = m.cast("long")
    even_up = F.pmod(down, F.lit(2)) == 1
    rounded = (F.when(diff > 0, down + 1).when(diff < 0, down)
               .otherwise(F.when(even_up, down + 1).otherwise(down)))
    signed = F.when(v < 0, -rounded / 100.0).otherwise(rounded / 100.0)
    fixed = F.when(tie & (a > 0), signed).otherwise(v)
    return F.format_string("%.2f", fixed)
