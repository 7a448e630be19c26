"""Language identification by cross-parsing.

A suffix automaton is built over sample text of every language. A document is parsed against each
automaton into longest matches; the language in which it needs the fewest phrases, normalised by
the size of the sample, wins. Parsing runs over many stretches of text at once, so a very long
document is spread over as many lanes as it has stretches; whole texts are always parsed.

A null text, or one without any letter, has the language ``und`` and score 0. Equal phrase counts
go to the alphabetically first language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkscope.llm.tables import byte_buffer, held_out, read_documents, row_blocks
from darkscope.sources.tables import collect_bounded, require_columns

#: Sample of labelled text per language: so many documents, and characters of each. This bounds
#: the models whatever the size of the corpus.
SAMPLE_DOCUMENTS = 64
SAMPLE_CHARACTERS = 600
MAX_LANGUAGES = 500
UNKNOWN = "und"
#: Bytes of a stretch that one lane parses; a phrase ends with its stretch.
STRETCH = 192


def folded_bytes() -> np.ndarray:
    """Byte values with case folded, and 0 for everything that is no part of a letter."""
    fold = np.zeros(256, dtype=np.uint8)
    fold[ord("a"):ord("z") + 1] = fold[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    fold[0x80:] = np.arange(0x80, 0x100)
    fold[0x80:0xA0] += 0x20  # upper and lower case of accented Latin letters differ by this bit
    return fold


FOLD = folded_bytes()
GAP = 1


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded letters of texts, with one gap for whatever stands between two words."""
    folded = FOLD[data]
    gap = folded == 0
    kept = np.ones(len(data), bool)
    kept[1:] = ~(gap[1:] & gap[:-1])
    folded[gap] = GAP
    return folded[kept], np.concatenate(([0], np.cumsum(kept)))[offsets]


class SuffixAutomaton:
    """Accepts every substring of a symbol sequence; ``table[state, symbol]`` is 0 where none follows."""

    def __init__(self, symbols: list[int], alphabet: int):
        moves: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in symbols:
            new = len(moves)
            moves.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and c not in moves[p]:
                moves[p][c] = new
                p = link[p]
            if p >= 0:
                q = moves[p][c]
                if length[q] == length[p] + 1:
                    link[new] = q
                else:
                    clone = len(moves)
                    moves.append(dict(moves[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    link[q] = link[new] = clone
                    while p >= 0 and moves[p].get(c) == q:
                        moves[p][c] = clone
                        p = link[p]
            last = new
        self.table = np.zeros((len(moves), alphabet), np.int32)
        for state, row in enumerate(moves):
            for c, target in row.items():
                self.table[state, c] = target


class LanguageModels:
    """One automaton per language over a shared alphabet; symbol 0 is never matched."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        coded = {k: [letters(*byte_buffer(pa.array([t])))[0] for t in v] for k, v in samples.items()}
        seen = np.unique(np.concatenate([np.zeros(0, np.uint8), *(t for v in coded.values() for t in v)]))
        self.symbol = np.zeros(256, np.uint8)
        self.symbol[seen] = np.arange(1, len(seen) + 1)
        self.alphabet = len(seen) + 1
        self.tables, self.bits = [], []
        for k in self.languages:
            text = [s for t in coded[k] for s in self.symbol[t].tolist()]
            self.tables.append(SuffixAutomaton(text, self.alphabet).table.ravel())
            self.bits.append(math.log2(len(text) + 2))

    def phrase_bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Cross-parsing cost in bits of every text (rows) in every language (columns)."""
        data, offsets = letters(data, offsets)
        lanes = -(-np.diff(offsets) // STRETCH)
        row = np.repeat(np.arange(len(lanes)), lanes)
        start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * STRETCH
        stop = np.minimum(start + STRETCH, offsets[row + 1])
        order = np.argsort(start - stop, kind="stable")  # longest first, so that finished lanes are a tail
        row, start, stop = row[order], start[order], stop[order]
        running = np.searchsorted(start - stop, -np.arange(STRETCH), "left")
        symbols = self.symbol[data]
        cost = np.zeros((len(lanes), len(self.languages)))
        states = [np.zeros(len(row), np.int32) for _ in self.tables]
        phrases = [np.ones(len(row), np.int32) for _ in self.tables]
        for step in range(STRETCH if len(row) else 0):
            n = running[step]
            if not n:
                break
            c = symbols[start[:n] + step]
            for table, state, count in zip(self.tables, states, phrases, strict=True):
                follow = table[state[:n] * self.alphabet + c]
                ended = np.flatnonzero(follow == 0)
                follow[ended] = table[c[ended]]
                count[ended] += 1
                state[:n] = follow
        for k, (count, bits) in enumerate(zip(phrases, self.bits, strict=True)):
            cost[:, k] = np.bincount(row, count, len(lanes)) * bits
        return cost


def sample_texts(docs: DataFrame) -> dict[str, list[str]]:
    """A bounded sample of text per language, the same in every run."""
    require_columns(docs, ("doc_id", "text", "lang"), "documents")
    shuffled = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", "doc_id", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))
        .withColumn("n", F.row_number().over(shuffled)).where(F.col("n") <= SAMPLE_DOCUMENTS)
        .select("lang", "n", "text")
    )
    samples: dict[str, list[str]] = {}
    for r in sorted(collect_bounded(chosen, SAMPLE_DOCUMENTS * MAX_LANGUAGES, "language sample")):
        samples.setdefault(r["lang"], []).append(r["text"])
    return samples


def predicted_language(samples: dict[str, list[str]], text: Column | str) -> Column:
    """Struct of the predicted language ``lang`` and its ``score`` for a text column."""

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = LanguageModels(samples)
        names = np.array(models.languages, object)
        for texts in batches:
            found, scores = [np.zeros(0, object)], [np.zeros(0)]
            for begin, end in row_blocks(texts):
                cost = models.phrase_bits(*byte_buffer(texts[begin:end]))
                best = cost.min(axis=1, keepdims=True)
                found.append(names[cost.argmin(axis=1)])
                # how little the other languages explain of what the best one does
                scores.append(1 / np.exp2(-8 * (cost / np.maximum(best, 1) - 1)).sum(axis=1))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(found), pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, samples: dict[str, list[str]]) -> DataFrame:
    """The documents with ``lang_pred`` and ``score``; columns of these names are replaced."""
    if not samples:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("prediction", predicted_language(samples, F.when(readable, F.col("text"))))
        .withColumn("lang_pred", F.when(readable, F.col("prediction.lang")).otherwise(UNKNOWN))
        .withColumn("score", F.when(readable, F.col("prediction.score")).otherwise(0.0))
        .drop("prediction")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    samples = sample_texts(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), samples).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
