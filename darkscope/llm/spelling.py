"""Spelling variants: words of a corpus one edit apart, and the usual form that a rare one stands for.

Letters are hashed to a few symbols, so the vocabulary shrinks to far fewer reduced words. Two words that
one inserted, deleted or replaced letter parts are reduced to equal words or to words one edit apart. The
full one-edit neighbourhood of every reduced word is therefore joined with the reduced vocabulary, and the
words behind each pair found are compared as they are written. Every pair is looked up from one side only.

Words are counted over all rows. Null words and those that are too short or too rare are left out; without
any word left, the result is empty. A task holds about 100 bytes per letter of the longest word.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkscope.llm.shingles import MULTIPLIER
from darkscope.llm.tables import Scratch

#: Letters and occurrences that a word needs.
MIN_LETTERS, MIN_COUNT = 7, 2
#: A near word is the form of another if it occurs so many times as often.
FORM_RATIO = 10
#: Symbols that letters are hashed to.
SYMBOLS = 4
#: Neighbours that are generated at once.
NEIGHBOURS_AT_ONCE = 1 << 20


def letter_runs(docs: DataFrame, letters: int = MIN_LETTERS) -> DataFrame:
    """One row per run of so many Latin letters or more, with A to Z in lower case: ``doc_id`` and ``word``."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def symbols_of(words: list[str], length: int) -> np.ndarray:
    """Symbols 1 to ``SYMBOLS`` of the letters of equally long words."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)
    distinct, place = np.unique(letters, return_inverse=True)
    hashed = np.array([zlib.crc32(int(c).to_bytes(4, "little")) % SYMBOLS + 1 for c in distinct], np.uint64)
    return hashed[place].reshape(letters.shape)


def neighbourhoods(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every reduced word, and those of all words that differ from it by one edit at most.

    The hash of a word is the sum of its symbols times powers of a fixed number, so that of a neighbour
    follows from the sums before and behind the edited place.
    """
    rows, length = symbols.shape
    base = np.uint64(MULTIPLIER)
    power = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(length, base))))
    terms = symbols * power[:length]
    before = np.concatenate((np.zeros((rows, 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)), axis=1)
    own = before[:, -1:]
    shorter = before[:, :-1] + (own - before[:, 1:]) * np.uint64(pow(MULTIPLIER, -1, 2**64))
    opened = before + (own - before) * base
    every = [own, shorter]
    for symbol in range(1, SYMBOLS + 1):
        every += [own - terms + np.uint64(symbol) * power[:length], opened + np.uint64(symbol) * power]
    return own[:, 0], np.concatenate(every, axis=1)


def reduced_hashes(words: pa.Array) -> pa.Array:
    """Hash of the reduced form of every word."""
    texts = words.to_pylist()
    lengths = np.array([len(w) for w in texts])
    hashes = np.zeros(len(texts), np.uint64)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        power = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(length - 1, MULTIPLIER, np.uint64))))
        hashes[at] = (symbols_of([texts[i] for i in at.tolist()], length) * power).sum(axis=1, dtype=np.uint64)
    return pa.array(hashes.view(np.int64))


def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a word of every reduced form, the neighbours ``key`` that are not below its own hash."""
    for batch in batches:
        texts = batch["word"].to_pylist()
        lengths = np.array([len(w) for w in texts], int)
        for length in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == length).tolist()
            step = max(NEIGHBOURS_AT_ONCE // (2 * (SYMBOLS + 1) * length), 1)
            for start in range(0, len(at), step):
                own, near = neighbourhoods(symbols_of([texts[i] for i in at[start:start + step]], length))
                near = np.sort(near.view(np.int64), axis=1)
                own = own.view(np.int64)
                once = np.concatenate((np.ones((len(own), 1), bool), near[:, 1:] != near[:, :-1]), axis=1)
                row, column = np.nonzero(once & (near >= own[:, None]))
                yield pa.record_batch({"own": own[row], "key": near[row, column]})


def near_words(vocabulary: DataFrame, scratch: Scratch) -> DataFrame:
    """Both directions of every pair of words one edit apart: ``word``, ``n``, ``near`` and ``near_n``."""
    reduce_word = F.arrow_udf(reduced_hashes, "long")
    vocabulary = scratch.store(vocabulary.withColumn("own", reduce_word("word")))
    reduced = scratch.store(vocabulary.groupBy("own").agg(F.min("word").alias("word")))
    pairs = (reduced.select("word").mapInArrow(lookups, "own long, key long")
             .join(reduced.select(F.col("own").alias("key")), "key"))
    asking = pairs.join(vocabulary, "own")
    asked = vocabulary.select(F.col("own").alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = asking.join(asked, "key").where(
        ((F.col("own") != F.col("key")) | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.inline(both))


def last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow forms to the last one: ``word`` and ``root`` for every word that has a form.

    Each pass doubles the steps taken. A form is several times as frequent as its word, so chains are short.
    """
    roots = scratch.store(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = scratch.store(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, letters: int = MIN_LETTERS, least: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """Every word with its count ``n``, the number of near words, its ``form`` and the ``root`` of its forms.

    The form is the most frequent near word (of equals the first in code-point order), if it occurs
    ``ratio`` times as often as the word. Without one, form and ``form_n`` are null and the word is its root.
    """
    if letters < 2 or ratio < 2:
        raise ValueError("words need two letters at least, and a form must be twice as frequent at least")
    scratch = Scratch(words.sparkSession, "spelling")
    vocabulary = scratch.store(words.where(F.length("word") >= letters).groupBy("word")
                               .agg(F.count("*").alias("n")).where(F.col("n") >= least))
    best = F.min(F.struct((-F.col("near_n")).alias("rest"), F.col("near").alias("near")))
    near = near_words(vocabulary, scratch).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rest") >= ratio * F.col("n")
    near = scratch.store(near.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                                     F.when(usual, -F.col("best.rest")).alias("form_n")))
    roots = last_forms(near.where(F.col("form").isNotNull()), scratch)
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
