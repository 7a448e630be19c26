"""Byte-pair encoding and decoding of whole texts with a given public vocabulary.

Texts are split into words by the vocabulary's split pattern. The distinct words of a task are
laid out in one symbol array, and an index maps every mergeable pair to all its positions there.
The active pairs are taken in ascending rank; a merge is applied at all positions of its pair at
once, and only the lists of the neighbouring pairs change.

Null and empty texts have no tokens and decode to the empty text.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from darkscope.llm.tables import byte_buffer, read_documents, row_blocks, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"
#: How byte-level vocabularies split text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text encoded at once: a merge costs less per position when it has many.
ENCODE_BYTES = 4 << 20
#: Distinct words whose tokens a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level vocabulary file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        to_byte = byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        pieces = [b""] * self.size
        for token, i in ids.items():
            pieces[i] = bytes(to_byte[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.starts = np.concatenate(([0], np.cumsum([len(p) for p in pieces]))).astype(np.int64)
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in to_byte.items():
            self.byte_ids[b] = ids[c]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.left = np.array([ids[a] for a, _ in pairs])
        self.right = np.array([ids[b] for _, b in pairs])
        self.merged = np.array([ids[a + b] for a, b in pairs])
        keys = self.left * self.size + self.right
        self.rank_order = np.argsort(keys, kind="stable")
        self.pair_keys = keys[self.rank_order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 where the vocabulary has no such merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.rank_order[at], -1)


class PairIndex:
    """Positions of every mergeable pair in the symbols of many words."""

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        self.vocabulary = vocabulary
        data, self.starts = byte_buffer(pa.array(words, pa.large_string()))
        n = len(data)
        self.symbols = vocabulary.byte_ids[data]
        self.next = np.arange(1, n + 1)
        self.previous = np.arange(-1, n - 1)
        self.next[self.starts[1:] - 1] = -1
        self.previous[self.starts[:-1]] = -1
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self.add(np.flatnonzero(self.next >= 0))

    def add(self, at: np.ndarray) -> None:
        """List the pairs that begin at the given positions."""
        ranks = self.vocabulary.ranks(self.symbols[at], self.symbols[self.next[at]])
        known = ranks >= 0
        at, ranks = at[known], ranks[known]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for rank, part in zip(ranks[np.concatenate(([0], cuts))].tolist(), np.split(at, cuts), strict=True):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(part)

    def merge_all(self) -> None:
        while self.active:
            rank = heapq.heappop(self.active)
            self.merge(rank, np.unique(np.concatenate(self.positions.pop(rank))))

    def merge(self, rank: int, at: np.ndarray) -> None:
        left, right = self.vocabulary.left[rank], self.vocabulary.right[rank]
        after = self.next[at]
        at = at[(self.symbols[at] == left) & (after >= 0) & (self.symbols[after] == right)]
        if left == right and len(at) > 1:  # in a run of equal symbols, every second pair is free
            i = np.arange(len(at))
            fresh = np.concatenate(([True], self.next[at[:-1]] != at[1:]))
            at = at[(i - np.maximum.accumulate(np.where(fresh, i, 0))) % 2 == 0]
        if not len(at):
            return
        gone = self.next[at]
        after = self.next[gone]
        self.symbols[at] = self.vocabulary.merged[rank]
        self.symbols[gone] = -1
        self.next[at] = after
        follows = after >= 0
        self.previous[after[follows]] = at[follows]
        before = self.previous[at]
        self.add(np.concatenate((before[before >= 0], at[follows])))

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in order, and how many each word has."""
        kept = self.symbols >= 0
        ends = np.concatenate(([0], np.cumsum(kept)))
        return self.symbols[kept], np.diff(ends[self.starts])


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate runs of ``values`` given by their starts and lengths."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class Encoder:
    """Encodes texts and remembers the tokens of the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(WORDS)
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.forget()

    def forget(self) -> None:
        special = self.vocabulary.special
        self.known = {word: i for i, word in enumerate(special)}
        self.ids = np.fromiter(special.values(), np.int64, len(special))
        self.lengths = np.ones(len(special), np.int64)

    def split(self, text: str) -> list[str]:
        if self.marks is None or not self.marks.search(text):
            return self.words.findall(text)
        special = self.vocabulary.special
        return [w for part in self.marks.split(text) for w in ([part] if part in special else self.words.findall(part))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and how many each text has."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        split = [self.split(t) if t else [] for t in texts]
        new = list(set().union(*split).difference(self.known))
        if new:
            index = PairIndex(self.vocabulary, new)
            index.merge_all()
            ids, lengths = index.tokens()
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.ids, self.lengths = np.concatenate((self.ids, ids)), np.concatenate((self.lengths, lengths))
        starts = np.cumsum(self.lengths) - self.lengths
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        counts = self.lengths[words]
        totals = np.concatenate(([0], np.cumsum(counts)))
        ends = np.cumsum([len(part) for part in split], dtype=np.int64)
        return gather_runs(self.ids, starts[words], counts), np.diff(totals[np.concatenate(([0], ends))])


def token_ids(vocabulary_json: str, text: Column | str) -> Column:
    """Token ids of a text column, as an array of integers."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(vocabulary_json))
        for texts in batches:
            ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for start, stop in row_blocks(texts, ENCODE_BYTES):
                part, lengths = encoder.encode(texts[start:stop].to_pylist())
                ids.append(part.astype(np.int32))
                counts.append(lengths)
            offsets = np.concatenate(([0], np.cumsum(np.concatenate(counts)))).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))

    return encode(text)


def decoded_text(vocabulary_json: str, ids: Column | str) -> Column:
    """Text of a column of token ids; bytes that are no UTF-8 become the replacement character."""

    @F.arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(vocabulary_json)
        lengths = np.diff(vocabulary.starts)
        for lists in batches:
            yield pa.array([
                gather_runs(vocabulary.bytes, vocabulary.starts[row], lengths[row]).tobytes().decode("utf-8", "replace")
                for row in (np.asarray(x.values) if x.is_valid else np.zeros(0, np.int64) for x in lists)
            ], pa.string())

    return decode(ids)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """The documents with ``token_ids`` and the text ``decoded`` from them.

    Columns of these names that the input already has are replaced.
    """
    return docs.withColumn("token_ids", token_ids(vocabulary_json, "text")) \
               .withColumn("decoded", decoded_text(vocabulary_json, "token_ids"))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    vocabulary = read_vocabulary(tokenizer_file(VOCABULARY))
    encoded = encode_documents(read_documents(spark, tables_dir).select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
