"""Removal of near-duplicate lines across documents, by an exact set-similarity join in Spark SQL.

A line is a set of five-word shingles. Shingles get a global order by rarity, from counters over the
whole corpus. Two lines can only be similar enough if they share a shingle among the first quarter
of each, at positions that leave room for the required overlap, and if their sizes are close. A sketch of the
full sets then shows for most remaining pairs that they differ in too many shingles; only pairs that
pass all these filters are verified on their full sets, and none of the filters drops a similar pair. A line is removed if an earlier line, by
document id and then position, is at least 75 percent similar (Jaccard).

A line of one to four words has one shingle, its whole word sequence, so it only goes if it repeats an
earlier line word for word. The same holds for lines in scripts without spaces, which count as one word.
Blank lines stay. A null text stays null; a document whose lines all go keeps an empty text. Ids must be
unique and not null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkscope.llm.tables import Scratch, read_documents
from darkscope.sources.tables import collect_bounded

#: Lines are similar from this Jaccard similarity on.
SIMILARITY = 0.75
SHINGLE_WORDS = 5
#: Counters of shingle frequency. Their number bounds what is sent to the tasks.
COUNTERS = 1 << 12
#: Numbers of 64 bits in the sketch of a line.
SKETCH_NUMBERS = 4
WHITE_SPACE = " \t\n\x0b\f\r"


def text_lines(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank: ``doc_id``, ``line_no`` and ``line``."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(r"\S")))


def line_words() -> Column:
    return F.split(F.btrim(F.lower("line"), F.lit(WHITE_SPACE)), r"\s+")


def shingle_hash(words: Column | str, start: Column) -> Column:
    """Hash of the shingle that starts at this word; one that reaches beyond the last word is shorter."""
    return F.xxhash64(*[F.get(words, start + k) for k in range(SHINGLE_WORDS)])


def last_start(words: Column | str) -> Column:
    return F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))


def with_shingles(lines: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` and the shingle hashes of every line."""
    # a lambda binds the words, so that a line is split once and not again for every shingle
    shingles = F.transform(F.array(line_words()), lambda w: F.array_distinct(F.transform(
        F.sequence(F.lit(0), last_start(w)), lambda i: shingle_hash(w, i))))
    return lines.select("doc_id", "line_no", F.explode(shingles).alias("shingles"))


def rarity_classes(lines: DataFrame) -> Column:
    """Array literal with the frequency class (up to 126, in thirds of powers of two) of every counter."""
    # one row per shingle, as hashes are made much faster in rows than in arrays
    words = lines.select(line_words().alias("words"))
    starts = words.select("words", F.explode(F.sequence(F.lit(0), last_start("words"))).alias("start"))
    counts = (
        starts.select(shingle_hash("words", F.col("start")).alias("s"))
        .groupBy(F.pmod("s", F.lit(COUNTERS)).alias("counter")).agg(F.count("*").alias("n")))
    classes = [0] * COUNTERS
    for r in collect_bounded(counts.select("counter", F.least(F.floor(3 * F.log2("n")), F.lit(126)).alias("c")),
                             2 * COUNTERS, "shingle counters"):
        classes[r["counter"]] = r["c"]
    return F.expr(f"array({', '.join(f'{c}L' for c in classes)})")


def by_rarity(shingles: str, classes: Column) -> Column:
    """Shingles as numbers whose order is that of their rarity; equal classes are ordered by hash."""
    return F.sort_array(F.transform(
        shingles,
        lambda s: F.shiftleft(F.get(classes, F.pmod(s, F.lit(COUNTERS)).cast("int")), 56)
        .bitwiseOR(F.shiftrightunsigned(s, 8))))


def required_overlap(a: Column | str, b: Column | str) -> Column:
    """Shingles that two sets of these sizes share at least if they are similar."""
    return F.ceil(SIMILARITY * (F.col(a) + F.col(b)) / (1 + SIMILARITY))


def sketch(shingles: str) -> Column:
    """A set as a few numbers in which every shingle flips one bit.

    Sketches of two sets differ in at most as many bits as the sets differ in shingles.
    """
    def flipped(number: int) -> Column:
        return F.aggregate(
            F.filter(shingles, lambda s: F.pmod(s, F.lit(SKETCH_NUMBERS)) == number), F.lit(0).cast("long"),
            lambda bits, s: bits.bitwiseXOR(F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(s, 8), F.lit(64)).cast("int"))))

    return F.struct(*[flipped(k).alias(f"bits_{k}") for k in range(SKETCH_NUMBERS)])


def differing_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.bits_{k}").bitwiseXOR(F.col(f"{b}.bits_{k}"))) for k in range(SKETCH_NUMBERS)),
               F.lit(0))


def lines_to_keep(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id`` and ``kept lines``, the numbers of the lines that resemble no earlier one.

    Blank lines are left out. Every stored table goes after its last reader, as together they would take
    several times the space of the texts.
    """
    lines = text_lines(docs)
    ordered = with_shingles(lines).select(
        "doc_id", "line_no", by_rarity("shingles", rarity_classes(lines)).alias("shingles"))
    n = F.size("shingles")
    keyed = ordered.select(
        "doc_id", "line_no", n.alias("n"), F.xxhash64("shingles").alias("set_hash"),
        F.slice("shingles", 1, (n - F.ceil(SIMILARITY * n) + 1).cast("int")).alias("rare"))

    # of lines with equal sets, only the first is compared further
    firsts = scratch.store(
        keyed.groupBy("set_hash", "n").agg(F.min(F.struct("doc_id", "line_no", "rare")).alias("first"))
        .select("n", "first.*"))

    # sets of one or two shingles are similar to equal sets only
    prefixes = firsts.where("n > 2").select("doc_id", "line_no", "n", F.posexplode("rare").alias("at", "token"))
    shared = scratch.store(prefixes.groupBy("token").agg(F.count("*").alias("lines")).where("lines > 1"))
    place = F.struct("doc_id", "line_no").alias("place")
    sharing = scratch.store(prefixes.join(shared, "token").select("token", "lines", "n", "at", place))
    places = scratch.store(firsts.select("doc_id", "line_no"))
    scratch.discard(firsts, shared)

    wanted = sharing.select("place.*").distinct()
    sets = scratch.store(with_shingles(text_lines(docs).join(wanted, ["doc_id", "line_no"], "left_semi"))
                         .select(place, "shingles"))
    common = scratch.store(sharing.join(sets.select("place", sketch("shingles").alias("sketch")), "place"))
    scratch.discard(sharing)

    # the filters come before any shuffle of pairs, as frequent shingles propose many that are not similar
    near = F.least("n", "n_a") >= SIMILARITY * F.greatest("n", "n_a")
    room = F.least(F.col("n") - F.col("at"), F.col("n_a") - F.col("at_a")) >= required_overlap("n", "n_a")
    alike = near & room & (
        differing_bits("sketch", "sketch_a") <= F.col("n") + F.col("n_a") - 2 * required_overlap("n", "n_a"))
    earlier = common.select("token", *[F.col(c).alias(f"{c}_a") for c in ("place", "n", "at", "sketch")])
    hubs = common.groupBy("token").agg(F.min_by(F.struct("place", "n", "at", "sketch"), "place").alias("hub")).select(
        "token", *[F.col(f"hub.{c}").alias(f"{c}_a") for c in ("place", "n", "at", "sketch")])
    with_hub = scratch.store(
        common.join(hubs, "token").where((F.col("place") != F.col("place_a")) & alike)
        .select("place", "place_a").distinct())
    found = scratch.store(verified(with_hub, sets))
    # lines unlike the first one with their token are compared with all others that have it
    rest = scratch.store(
        common.where("lines > 2").join(found, "place", "left_anti").join(earlier, "token")
        .where((F.col("place_a") < F.col("place")) & alike)
        .select("place", "place_a").distinct().join(with_hub, ["place", "place_a"], "left_anti"))
    scratch.discard(common, with_hub)
    others = scratch.store(verified(rest, sets))
    scratch.discard(sets, rest)
    copies = found.unionByName(others).select("place.*")
    kept = scratch.store(places.join(copies, ["doc_id", "line_no"], "left_anti")
                         .groupBy("doc_id").agg(F.collect_list("line_no").alias("kept lines")))
    scratch.discard(places, found, others)
    return kept


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Lines (``place``) of the pairs whose full sets are similar."""
    a = sets.select(F.col("place").alias("place_a"), F.col("shingles").alias("set_a")).join(
        pairs.select("place_a").distinct(), "place_a", "left_semi")
    overlap = F.size(F.array_intersect("shingles", "set_a"))
    return (pairs.join(sets, "place").join(a, "place_a")
            .where(overlap >= SIMILARITY * (F.size("shingles") + F.size("set_a") - overlap))
            .select("place").distinct())


def remove_line_copies(docs: DataFrame, drop_emptied: bool = False) -> DataFrame:
    """The documents without the lines that resemble an earlier one; all columns stay.

    With ``drop_emptied``, documents that lose all their text this way go too.
    """
    scratch = Scratch(docs.sparkSession, "line_copies")
    numbers = "kept lines"
    while numbers.lower() in (c.lower() for c in docs.columns):
        numbers += "_"
    kept = lines_to_keep(docs.select("doc_id", "text"), scratch).withColumnRenamed("kept lines", numbers)

    def without_copies(lines: Column) -> Column:
        every = F.sequence(F.lit(0), F.size(lines) - 1)
        blank = F.filter(every, lambda i: ~F.get(lines, i).rlike(r"\S"))
        order = F.array_sort(F.array_union(blank, F.coalesce(F.col(numbers), F.array().cast("array<int>"))))
        return F.array_join(F.transform(order, lambda i: F.get(lines, i)), "\n")

    # a lambda binds the lines, so that the text is split once
    text = F.get(F.transform(F.array(F.split("text", "\n")), without_copies), 0)
    remaining = docs.join(kept, "doc_id", "left")
    if drop_emptied:
        remaining = remaining.where(
            F.col(numbers).isNotNull() | F.col("text").isNull() | ~F.col("text").rlike(r"\S"))
    return remaining.withColumn("text", F.when(F.col("text").isNotNull(), text)).select(
        *[F.col(f"`{c.replace('`', '``')}`") for c in docs.columns])


def documents_without_line_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, remaining text and number of removed lines of every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", F.length("text").alias("n_chars"))
    return remove_line_copies(docs).select(
        "doc_id", "text", (F.col("n_chars") - F.length("text")).cast("long").alias("n_chars_removed"))
