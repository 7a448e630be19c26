"""Spark session defaults, the storage folder of lasting tables and the work folder of single runs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: UTC wall-clock times, adaptive execution with skew
# handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# Names the folder of stored tables and stream checkpoints.
STORAGE_SETTING = "spark.darkscope.storage.dir"


def build_session(master: str | None = None, app_name: str = "darkscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Raises when the session has none: intermediate results must live on storage that every
    executor and the driver can reach.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that checkpoint")
    return root.rstrip("/")


def storage_root(spark: SparkSession) -> str:
    """The folder of tables and stream checkpoints that outlive a session.

    It is named by ``spark.darkscope.storage.dir``, or else lies beside the session's own folder
    in the one given as checkpoint folder: Spark makes a new folder there for every session, so
    nothing kept inside that one would be found again.
    """
    root = spark.conf.get(STORAGE_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.getCheckpointDir():
        root = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not root:
        raise RuntimeError(f"set {STORAGE_SETTING} to a shared folder before running stored jobs")
    return root.rstrip("/")


def storage_path(spark: SparkSession, *parts: str, source: str | None = None) -> str:
    """A lasting path for a stored table; tables kept for one ``source`` folder get their own."""
    own = [hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]] if source else []
    return "/".join([storage_root(spark), "darkscope", *parts, *own])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder with a unique last level, so runs never share a folder."""
    return "/".join([checkpoint_root(spark), "darkscope", *parts, uuid.uuid4().hex])
