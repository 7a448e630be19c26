"""Stored tables: fingerprinted materialisation, tables derived file by file, current-state merges
and validity-interval histories.

All writes go through Spark's file committer, which writes ``_SUCCESS`` only after every
task has committed. A folder without that marker is an interrupted write and is rewritten,
so a stopped job can simply be run again without losing or doubling rows.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkscope.session import fresh_work_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder holds a finished write (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def input_files(df: DataFrame) -> dict[str, str]:
    """Version (size and modification time) of every file that a DataFrame reads.

    Each folder is listed once, however many files it holds.
    """
    spark = df.sparkSession
    files = {f.rpartition("/")[::2]: f for f in df.inputFiles()}
    versions = {}
    for folder in sorted({folder for folder, _ in files}):
        fs, p = _fs(spark, unquote(folder))
        for st in fs.listStatus(p):
            f = files.get((folder, quote(st.getPath().getName())))
            if f is not None:
                versions[f] = f"{st.getLen()}-{st.getModificationTime()}"
    return {f: versions.get(f, "") for f in sorted(files.values())}


def input_fingerprint(df: DataFrame, extra: str = "") -> str:
    """Digest of the files a DataFrame reads (path, size, modification time) and ``extra``."""
    blob = json.dumps([sorted(input_files(df).items()), extra]).encode()
    return hashlib.sha256(blob).hexdigest()[:24]


class FileByFileTable:
    """Rows derived from the files of a growing input, each file computed once.

    Every update derives the rows of new and changed files only and adds them as one more run below
    ``root``: ``rows`` with the ``source_file`` of each, and ``files``, the versions that it covers. That
    list is written last, so a run that was interrupted does not count. Stored runs are never rewritten;
    of a file that several runs cover, the latest holds.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _runs(self) -> list[str]:
        """Names of the complete runs, oldest first."""
        fs, p = _fs(self.spark, self.root)
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(n for n in names if is_complete(self.spark, f"{self.root}/{n}/files"))

    def _covered(self, runs: list[str]) -> dict[str, tuple[str, str]]:
        """Run and version that hold for every file."""
        held = {}
        for run in runs:
            for r in self.spark.read.parquet(f"{self.root}/{run}/files").collect():
                held[r["file"]] = (run, r["version"])
        return held

    def update(self, source: DataFrame, derive: Callable[[DataFrame], DataFrame], partition_by: tuple[str, ...] = (),
               known: tuple[str, ...] = ()) -> None:
        """Store what ``derive`` makes of the new and changed files of ``source``, a plain Parquet scan.

        ``derive`` gets the columns of the source and ``source_file``, which it must keep. Rows equal in the
        ``known`` columns to one stored for a file that was since replaced or removed are not stored again.
        """
        runs, files = self._runs(), input_files(source)
        covered = self._covered(runs)
        new = [f for f, version in files.items() if covered.get(f, ("", ""))[1] != version]
        if not new:
            return
        rows = derive(self.spark.read.schema(source.schema).parquet(*map(unquote, new))
                      .withColumn("source_file", F.regexp_replace("_metadata.file_path", "^file:/+", "file:///")))
        gone = [f for f in covered if f in new or f not in files]
        if known and gone:
            stored = self.read_all().join(F.broadcast(self._names(gone)), "source_file", "left_semi")
            rows = rows.join(stored.select(*known), list(known), "left_anti")
        run = f"{self.root}/{len(runs):08d}-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(f"{run}/rows")
        self.spark.createDataFrame([(f, files[f]) for f in new], "file string, version string").coalesce(1).write.parquet(f"{run}/files")

    def _names(self, files: list[str]) -> DataFrame:
        return self.spark.createDataFrame([(f,) for f in files], "source_file string")

    def read_all(self) -> DataFrame:
        """All rows ever stored, also those of files that are gone."""
        runs = [self.spark.read.parquet(f"{self.root}/{run}/rows") for run in self._runs()]
        if not runs:
            raise ValueError(f"nothing is stored below {self.root}")
        return reduce(DataFrame.unionByName, runs)

    def read(self, source: DataFrame) -> DataFrame:
        """The rows of the files that ``source`` reads now."""
        runs, files = self._runs(), input_files(source)
        covered = self._covered(runs)
        parts = []
        for run in runs:
            listed = {r["file"] for r in self.spark.read.parquet(f"{self.root}/{run}/files").collect()}
            outdated = [f for f in listed if covered[f][0] != run or f not in files]
            if len(outdated) < len(listed):
                rows = self.spark.read.parquet(f"{self.root}/{run}/rows")
                parts.append(rows.join(F.broadcast(self._names(outdated)), "source_file", "left_anti") if outdated else rows)
        if not parts:
            raise ValueError(f"nothing is stored below {self.root} for these files")
        return reduce(DataFrame.unionByName, parts).drop("source_file")


def set_aside(df: DataFrame, name: str) -> DataFrame:
    """Write rows once below the checkpoint folder and read them back, so that several steps share them."""
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, root: str, fingerprint: str, partition_by=()) -> DataFrame:
    """Store ``df`` once under ``root/<fingerprint>`` and read the stored table back.

    A completed write for the same fingerprint is reused as it is; a missing or interrupted
    one is (re)written in full.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{fingerprint}"
    if not is_complete(spark, path):
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)


def complete_runs(spark: SparkSession, root: str) -> list[str]:
    """Names of the completed writes under ``root``, one for each input that was applied."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted(n for n in names if is_complete(spark, f"{root.rstrip('/')}/{n}"))


def run_digest(runs: list[str]) -> str:
    """Short name of a set of runs."""
    return hashlib.sha256("/".join(sorted(runs)).encode()).hexdigest()[:24]


def read_runs(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows that completed runs have written under ``root``, or None before the first."""
    runs = complete_runs(spark, root)
    return spark.read.parquet(*[f"{root.rstrip('/')}/{n}" for n in runs]) if runs else None


def latest_per_key(rows: DataFrame, key: str, ts: str, counter: str,
                   first_seen: str | None = None) -> DataFrame:
    """Current state per key: the row with the latest ``ts``, the number of distinct ``ts``
    values and, optionally, the earliest ``ts``.

    The latest row is a ``max`` over a struct led by ``ts``, so it is partially aggregated
    before the shuffle and needs no sort, which keeps very frequent keys cheap. Replaying
    rows or splitting them into batches does not change the result.
    """
    others = [c for c in rows.columns if c not in (key, ts)]
    latest = F.max(F.struct(F.col(ts).alias("_ts"), *[F.col(c) for c in others]))
    aggs = [latest.alias("_last"), F.count_distinct(ts).alias(counter)]
    if first_seen:
        aggs.append(F.min(ts).alias(first_seen))
    out = rows.groupBy(key).agg(*aggs)
    cols = [F.col(key), *[F.col(f"_last.{c}").alias(c) for c in others], F.col("_last._ts").alias(ts)]
    if first_seen:
        cols.append(F.col(first_seen))
    cols.append(F.col(counter))
    return out.select(*cols)


class CurrentStateTable:
    """A keyed current-state table kept as versioned snapshots.

    Snapshot ``v<number>-<batch_id>`` holds ``state`` (the latest row per key) and ``keys``
    (every distinct ``(key, ts)`` seen, from which the version count and first time come).
    ``merge(batch, batch_id)`` builds it from the newest snapshot and the batch, whatever name
    the batch has. A batch id that already has a complete snapshot is skipped, so replaying a
    batch after a restart changes nothing, and the merge is order- and split-independent.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, ts: str, counter: str,
                 first_seen: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.key, self.ts, self.counter, self.first_seen = key, ts, counter, first_seen

    def _snapshots(self) -> dict[str, int]:
        """Number of the complete snapshot of every batch applied, in order."""
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return {}
        found = []
        for st in fs.listStatus(p):
            number, _, batch = st.getPath().getName().removeprefix("v").partition("-")
            if number.isdigit() and is_complete(self.spark, f"{self._path(int(number), batch)}/state"):
                found.append((int(number), batch))
        return {batch: number for number, batch in sorted(found)}

    def _path(self, number: int, batch: str) -> str:
        return f"{self.root}/v{number}-{batch}"

    def current_path(self) -> str | None:
        snaps = self._snapshots()
        return self._path(*max((n, b) for b, n in snaps.items())) if snaps else None

    def merge(self, batch: DataFrame, batch_id: int | str) -> None:
        snaps = self._snapshots()
        if str(batch_id) in snaps:
            return
        base = self.current_path()
        target = self._path(max(snaps.values(), default=-1) + 1, str(batch_id))
        cols = batch.columns
        rows, keys = batch.select(*cols), batch.select(self.key, self.ts)
        if base:
            rows = self.spark.read.parquet(f"{base}/state").select(*cols).unionByName(rows)
            keys = self.spark.read.parquet(f"{base}/keys").unionByName(keys)
        keys.dropDuplicates().write.mode("overwrite").parquet(f"{target}/keys")
        kept = self.spark.read.parquet(f"{target}/keys")
        latest = latest_per_key(rows, self.key, self.ts, "_n").drop("_n")
        stats = kept.groupBy(self.key).agg(F.count("*").alias(self.counter),
                                           F.min(self.ts).alias("_first"))
        if self.first_seen:
            stats = stats.withColumnRenamed("_first", self.first_seen)
        else:
            stats = stats.drop("_first")
        latest.join(stats, self.key, "left").write.mode("overwrite").parquet(f"{target}/state")

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise ValueError(f"no snapshot under {self.root}")
        return self.spark.read.parquet(f"{path}/state")


def validity_intervals(rows: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Intervals over which ``value`` stayed the same per key, ordered by ``ts``.

    A new interval starts at the first row and wherever the value differs (null-safe) from
    the previous row's. ``valid_to`` is the next interval's start, null for the current one.
    """
    distinct = rows.select(key, ts, value).dropDuplicates()
    w = Window.partitionBy(key).orderBy(ts)
    changed = ~F.lag(value).over(w).eqNullSafe(F.col(value)) | F.lag(ts).over(w).isNull()
    starts = distinct.withColumn("_start", changed).where("_start")
    w2 = Window.partitionBy(key).orderBy(ts)
    return starts.select(
        key, value, F.col(ts).alias("valid_from"),
        F.lead(ts).over(w2).alias("valid_to"),
        F.lead(ts).over(w2).isNull().alias("is_current"))
