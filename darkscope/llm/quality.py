"""Document quality from a small convolutional network over bytes, in numpy.

A text is cut into cells of 256 bytes. Learned filters slide over each cell; their mean activations
over two neighbouring cells describe one chunk, so chunks overlap and cover the whole document. One
more input says how often four bytes repeat within the last 32, which no fixed filter can see. A
hidden layer reads every chunk, its outputs are max-pooled over the document, and a logistic unit
turns them into the probability of good quality.

The network is fitted on a bounded sample of labelled documents. An empty or null text is one empty
chunk. Without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkscope.llm.tables import byte_buffer, held_out, read_documents, row_blocks
from darkscope.sources.tables import collect_bounded, read_table

#: Labelled documents per class that the network learns from, and the characters taken of each.
SAMPLE_DOCUMENTS = 1500
SAMPLE_CHARACTERS = 4000
#: Scores from here on count as good quality.
GOOD_SCORE = 0.3

CELL, WIDTH, STRIDE, FILTERS, HIDDEN = 256, 8, 4, 8, 8
REPEAT_LAGS = range(2, 33)
STEPS, BATCH, LEARNING_RATE, DECAY = 500, 64, 0.01, 1e-4
PADDING = 0


def byte_symbols() -> np.ndarray:
    """The network's input alphabet: each ASCII byte but the digits, and two kinds of other bytes."""
    symbols = np.arange(1, 257)
    symbols[ord("0"):ord("9") + 1] = ord("0") + 1
    symbols[0x80:0xC0], symbols[0xC0:] = 129, 130
    return symbols.astype(np.uint8)


SYMBOLS = byte_symbols()
ALPHABET = 131


@dataclass
class Cells:
    """Texts as rows of symbols; ``first`` holds each document's first cell."""

    symbols: np.ndarray
    repeats: np.ndarray
    first: np.ndarray


def cut_cells(data: np.ndarray, offsets: np.ndarray) -> Cells:
    sizes = np.diff(offsets)
    cells = np.maximum(-(-sizes // CELL), 1)
    first = np.cumsum(cells) - cells
    padded = np.zeros(int(cells.sum()) * CELL, np.uint8)
    padded[np.arange(len(data)) + np.repeat(first * CELL - offsets[:-1], sizes)] = data
    symbols = SYMBOLS[padded]
    symbols[padded == 0] = PADDING
    rows = len(padded) // CELL
    words = np.ndarray((rows, CELL - 3), "<u4", padded, strides=(CELL, 1))
    here = words[:, REPEAT_LAGS.stop - 1::8]
    again = np.zeros(here.shape, bool)
    for lag in REPEAT_LAGS:
        again |= here == words[:, REPEAT_LAGS.stop - 1 - lag:-lag:8][:, :here.shape[1]]
    filled = here != 0
    return Cells(symbols.reshape(rows, CELL), (again & filled).sum(1) / np.maximum(filled.sum(1), 1), first)


def chunk_means(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of every cell and the next one of the same document."""
    total = values.copy()
    joined = np.ones(len(values), bool)
    joined[np.concatenate((first[1:], [len(values)])) - 1] = False
    at = np.flatnonzero(joined)
    total[at] += values[at + 1]
    return total


class Network:
    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.weights = {
            "filters": draw.normal(0, 0.3, (WIDTH, ALPHABET, FILTERS)).astype(np.float32),
            "offsets": np.full(FILTERS, 0.1, np.float32),
            "hidden": draw.normal(0, 0.5, (FILTERS + 1, HIDDEN)).astype(np.float32),
            "hidden_offsets": np.zeros(HIDDEN, np.float32),
            "out": draw.normal(0, 0.5, HIDDEN).astype(np.float32),
            "out_offset": np.zeros(1, np.float32),
        }

    def forward(self, cells: Cells) -> dict[str, np.ndarray]:
        w = self.weights
        views = [cells.symbols[:, j:CELL - WIDTH + 1 + j:STRIDE] for j in range(WIDTH)]
        act = np.broadcast_to(w["offsets"], (*views[0].shape, FILTERS)).copy()
        for table, view in zip(w["filters"], views, strict=True):
            act += table[view]
        np.maximum(act, 0, out=act)
        used = views[0] != PADDING
        act *= used[:, :, None]
        count = np.maximum(chunk_means(used.sum(1).astype(np.float32), cells.first), 1)
        means = chunk_means(act.sum(1), cells.first) / count[:, None]
        repeats = chunk_means(np.stack((cells.repeats, used.any(1)), 1), cells.first)
        x = np.column_stack((means, repeats[:, 0] / np.maximum(repeats[:, 1], 1))).astype(np.float32)
        h = np.maximum(x @ w["hidden"] + w["hidden_offsets"], 0)
        pooled = np.maximum.reduceat(h, cells.first)
        z = pooled @ w["out"] + w["out_offset"]
        return {"act": act, "count": count, "x": x, "h": h, "pooled": pooled, "p": 1 / (1 + np.exp(-z))}

    def gradients(self, cells: Cells, target: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(cells)
        dz = ((f["p"] - target) / len(target)).astype(np.float32)
        doc = np.repeat(np.arange(len(target)), np.diff(np.append(cells.first, len(cells.symbols))))
        top = (f["h"] == f["pooled"][doc]) & (f["h"] > 0)
        ties = np.maximum(np.add.reduceat(top, cells.first, dtype=np.float32), 1)
        dh = top * (dz[:, None] * w["out"] / ties)[doc]
        dx = (dh @ w["hidden"].T)[:, :FILTERS] / f["count"][:, None]
        dcell = dx.copy()  # a cell takes part in its own chunk and in the one before
        inner = np.setdiff1d(np.arange(len(dx)), cells.first, assume_unique=True)
        dcell[inner] += dx[inner - 1]
        dact = (f["act"] > 0) * dcell[:, None, :]
        dfilters = np.zeros_like(w["filters"])
        for j in range(WIDTH):
            symbols = cells.symbols[:, j:CELL - WIDTH + 1 + j:STRIDE].ravel()
            for k in range(FILTERS):
                dfilters[j, :, k] = np.bincount(symbols, dact[:, :, k].ravel(), ALPHABET)
        return {
            "filters": dfilters, "offsets": dact.sum((0, 1)), "hidden": f["x"].T @ dh,
            "hidden_offsets": dh.sum(0), "out": f["pooled"].T @ dz, "out_offset": dz.sum(keepdims=True),
        }

    def fit(self, texts: list[str], labels: list[int], seed: int = 1) -> Network:
        """Adam over batches with as many good as bad documents."""
        draw = np.random.default_rng(seed)
        target = np.array(labels, np.float32)
        classes = [np.flatnonzero(target == c) for c in (0, 1)]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            pick = np.concatenate([draw.choice(c, BATCH // 2) for c in classes])
            cells = cut_cells(*byte_buffer(pa.array([texts[i] for i in pick], pa.string())))
            rate = LEARNING_RATE * (1 - step / (STEPS + 1))
            for k, g in self.gradients(cells, target[pick]).items():
                g = g + DECAY * self.weights[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                change = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                self.weights[k] -= rate * change
        return self


def labelled_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[str, int]]:
    """Text and quality label of a bounded number of documents per class, the same in every run."""
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int"))
    shuffled = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        marked.distinct().withColumn("n", F.row_number().over(shuffled))
        .where(F.col("n") <= SAMPLE_DOCUMENTS)
    )
    text = F.coalesce("text", F.lit(""))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length(text) - SAMPLE_CHARACTERS, F.lit(0)) + 1) + 1
    pieces = docs.select("doc_id", text.substr(start.cast("int"), F.lit(SAMPLE_CHARACTERS)).alias("text"))
    rows = collect_bounded(
        pieces.join(F.broadcast(chosen), "doc_id").select("quality", "n", "text"),
        4 * SAMPLE_DOCUMENTS, "labelled sample")
    return [(r["text"], r["quality"]) for r in sorted(rows)]


def fit_network(sample: list[tuple[str, int]]) -> Network | float:
    """A fitted network, or one constant score where the labels hold fewer than two classes."""
    labels = [q for _, q in sample]
    if len(set(labels)) < 2:
        return float(labels[0]) if labels else 0.5
    return Network().fit([t for t, _ in sample], labels)


def quality_score(network: Network | float, text: Column | str) -> Column:
    """Probability that a text is of good quality."""
    if isinstance(network, float):
        return F.lit(network)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [network.forward(cut_cells(*byte_buffer(texts[begin:end])))["p"]
                      for begin, end in row_blocks(texts, 1 << 20)]
            yield pa.array(np.concatenate([np.zeros(0), *scores]).astype(np.float64))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with ``score``; learns from the labels of four fifths of the documents."""
    network = fit_network(labelled_sample(docs.where(~held_out()), labels.where(~held_out())))
    return docs.withColumn("score", quality_score(network, "text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and predicted label of every document."""
    labels = read_table(spark, tables_dir, "labels", ("doc_id", "quality"))
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return score_documents(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of good quality, with the columns they came with."""
    columns = docs.columns
    scored = docs.withColumn("quality score", quality_score(
        fit_network(labelled_sample(docs.where(~held_out()), labels.where(~held_out()))), "text"))
    return scored.where(F.col("quality score") >= GOOD_SCORE).select(*columns)
