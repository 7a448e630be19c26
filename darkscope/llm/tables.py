"""Helpers shared by the corpus operators: reading tables, stored intermediates, text buffers."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkscope.session import fresh_work_path
from darkscope.sources.tables import read_table

# Text handled at once inside a task; numpy work arrays are a small multiple of this.
BLOCK_BYTES = 4 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents", ("doc_id", "text"))


#: Lets Spark delete the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Intermediate tables of one run, written below the session's shared checkpoint folder.

    A stored table cuts the lineage, so a lost executor costs a reread and not a recomputation. The
    shuffle files behind it are of no more use and go at once.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_work_path(spark, "llm", name)
        self.tables: list[DataFrame | None] = []

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.tables) + 1}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self.tables.append(self.spark.read.schema(df.schema).parquet(path))
        return self.tables[-1]

    def discard(self, *tables: DataFrame) -> None:
        """Delete stored tables that nothing will read again."""
        for i, stored in enumerate(self.tables):
            if any(stored is table for table in tables):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{i + 1}")
                path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
                self.tables[i] = None


def held_out() -> F.Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the offsets of its rows; a null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Split the rows of a string array into runs of about ``block_bytes`` of text each."""
    _, offsets = byte_buffer(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop
